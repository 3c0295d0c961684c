"""Per-bar research features within each symbol-day.

All windows share one specification, partitioned by (sym, day) and ordered by bar, so
Spark evaluates them with one shuffle and one sort of the bars. A partition holds at
most one day of bars of one symbol (1,440 at 60 s), whatever the tick volume. Counts
``w`` and ``h`` are in existing bars, not time; values are computed first and the
warm-up and tail rows are trimmed last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.bars import BAR_COLUMNS, QUOTE_BAR_COLUMNS

FEATURE_COLUMNS = BAR_COLUMNS + QUOTE_BAR_COLUMNS[3:] + ["ret", "rvol", "imbAvg", "fwdRet", "label"]


def day_window() -> Window:
    return Window.partitionBy("sym", "day").orderBy("bar")


def _trailing(w: int) -> Window:
    if w < 1:
        raise ValueError(f"w must be at least 1, got {w}")
    return day_window().rowsBetween(1 - w, Window.currentRow)


def log_ratio(num: Column, den: Column) -> Column:
    """ln(num/den); null when either is null, the divisor is 0 or the ratio is not positive."""
    ratio = F.try_divide(num, den)
    return F.when(ratio > 0, F.log(ratio))


def with_log_return(bars: DataFrame) -> DataFrame:
    """ret = ln(close / previous close) within the symbol-day; null on its first bar."""
    return bars.withColumn("ret", log_ratio(F.col("close"), F.lag("close").over(day_window())))


def with_rolling_volatility(bars: DataFrame, w: int = 20) -> DataFrame:
    """rvol = population standard deviation of the non-null ret over the current and
    w-1 previous bars; null if none, 0 if exactly one."""
    return bars.withColumn("rvol", F.stddev_pop("ret").over(_trailing(w)))


def with_rolling_imbalance(bars: DataFrame, w: int = 20) -> DataFrame:
    """imbAvg = mean of non-null imbalance over the current and w-1 previous bars."""
    return bars.withColumn("imbAvg", F.avg("imbalance").over(_trailing(w)))


def with_forward_return(bars: DataFrame, h: int = 1) -> DataFrame:
    """fwdRet = ln(mid h bars ahead / mid) within the symbol-day, on mid and not close."""
    if h < 0:
        raise ValueError(f"h must not be negative, got {h}")
    return bars.withColumn("fwdRet", log_ratio(F.lead("mid", h).over(day_window()), F.col("mid")))


def cost_label(fwd: Column, cost: float) -> Column:
    """+1 if fwd > cost, -1 if fwd < -cost, 0 otherwise (strict bounds); null with fwd."""
    return (F.when(fwd > F.lit(cost), F.lit(1))
            .when(fwd < F.lit(-cost), F.lit(-1))
            .when(fwd.isNotNull(), F.lit(0))
            .cast("int"))


def with_label(df: DataFrame, cost: float = 0.002) -> DataFrame:
    return df.withColumn("label", cost_label(F.col("fwdRet"), cost))


def with_positions(bars: DataFrame) -> DataFrame:
    """position 1..n of each bar within its symbol-day, and n."""
    whole = Window.partitionBy("sym", "day")
    return bars.withColumns({
        "position": F.row_number().over(day_window()).cast("int"),
        "n": F.count(F.lit(1)).over(whole).cast("int"),
    })


def trim_warmup_tail(bars: DataFrame, w: int = 20, h: int = 1) -> DataFrame:
    """Keep bars with w < position <= n - h; a day with n <= w + h keeps nothing."""
    p = with_positions(bars)
    return p.where((F.col("position") > F.lit(w)) & (F.col("position") <= F.col("n") - F.lit(h)))


def join_bars_quotes(trade_bars: DataFrame, quote_bars: DataFrame) -> DataFrame:
    """Left join of trade bars to quote bars of the same (sym, day, bar); quote-only
    buckets vanish and quotes are not carried forward. Both sides are aggregated on the
    join key, so the join reuses their partitioning."""
    q = quote_bars.select(*QUOTE_BAR_COLUMNS)
    return trade_bars.select(*BAR_COLUMNS).join(q, ["sym", "day", "bar"], "left")


def feature_table(trade_bars: DataFrame, quote_bars: DataFrame, h: int = 1, w: int = 20,
                  cost: float = 0.002, keep_tail: bool = False) -> DataFrame:
    """Bars joined with quote state, then ret, rvol, imbAvg, fwdRet and label, computed
    over all bars of each symbol-day and trimmed to positions w < p <= n - h. With
    ``keep_tail`` the last h bars, whose forward return isn't known yet, stay."""
    if w < 1 or h < 0:
        raise ValueError(f"need w >= 1 and h >= 0, got w={w}, h={h}")
    df = join_bars_quotes(trade_bars, quote_bars)
    df = with_log_return(df)
    df = with_rolling_volatility(df, w)
    df = with_rolling_imbalance(df, w)
    df = with_forward_return(df, h)
    df = with_label(df, cost)
    df = trim_warmup_tail(df, w, 0 if keep_tail else h)
    return df.select(*FEATURE_COLUMNS)
