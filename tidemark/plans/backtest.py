"""Backtests that hold positions for some bars instead of trading every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.features import feature_table
from tidemark.plans.evaluation import with_imbalance_signal


def exit_bars(trade_bars: DataFrame, h: int) -> DataFrame:
    """(sym, day, bar, position, exit_bar): each bar's place in its day, and the bar h bars later."""
    day = Window.partitionBy("sym", "day").orderBy("bar")
    return trade_bars.select("sym", "day", "bar", F.row_number().over(day).alias("position"), F.lead("bar", h).over(day).alias("exit_bar"))


def single_positions(candidates: DataFrame, h: int) -> DataFrame:
    """The candidates that can be traded with one position at a time.

    Taken in bar order within each (sym, day), a candidate counts unless an earlier one that
    counts is less than ``h`` bars old, so each choice depends on the last. All columns stay; a
    group is one day of bars at most."""
    row = F.struct("position", *[c for c in candidates.columns if c not in ("sym", "day", "position")])
    days = candidates.groupBy("sym", "day").agg(F.sort_array(F.collect_list(row)).alias("rows"))
    taken = F.aggregate(
        "rows", F.struct(F.lit(-h).alias("last"), F.array().cast("array<int>").alias("taken")),
        lambda state, r: F.when(r["position"] >= state["last"] + h, F.struct(
            r["position"].alias("last"), F.array_append(state["taken"], r["position"]).alias("taken"))).otherwise(state),
        lambda state: state["taken"])
    chosen = days.withColumn("taken", taken).select("sym", "day", F.explode(
        F.filter("rows", lambda r: F.array_contains("taken", r["position"]))).alias("row"))
    return chosen.select("sym", "day", "row.*")


def with_equity(ledger: DataFrame) -> DataFrame:
    """Number the positions of each symbol by entry, and add its running profit and drawdown.

    A symbol has at most one position per ``h`` bars, so its window stays small beside its ticks."""
    so_far = Window.partitionBy("sym").orderBy("entry_bar").rowsBetween(Window.unboundedPreceding, 0)
    numbered = ledger.withColumns({"trade_no": F.count("*").over(so_far), "equity": F.sum("net_return").over(so_far)})
    return numbered.withColumn("drawdown", F.greatest(F.lit(0.0), F.max("equity").over(so_far)) - F.col("equity"))


def single_position_backtest(trade_bars: DataFrame, quote_bars: DataFrame, h: int = 5, w: int = 20,
                             cost: float = 0.002, threshold: float = 0.1) -> DataFrame:
    """Ledger of the imbalance rule with at most one open position per symbol.

    A row with a signal and a forward return opens a position, which closes ``h`` bars later; the
    closing bar may open the next. Symbols without a position have no rows."""
    rows = with_imbalance_signal(feature_table(trade_bars, quote_bars, h=h, w=w, cost=cost), threshold)
    candidates = (rows.where("signal <> 0 and fwdRet is not null").select("sym", "day", "bar", "signal", "fwdRet")
                  .join(exit_bars(trade_bars, h), ["sym", "day", "bar"]))
    ledger = single_positions(candidates, h).select(
        "sym", "day", F.col("bar").alias("entry_bar"), "exit_bar", F.col("signal").alias("side"),
        (F.col("signal") * F.col("fwdRet")).alias("gross_return"), (F.col("signal") * F.col("fwdRet") - cost).alias("net_return"))
    return with_equity(ledger).select("sym", "trade_no", "day", "entry_bar", "exit_bar", "side", "gross_return",
                                      "net_return", "equity", "drawdown")
