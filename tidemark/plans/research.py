"""Research tables over a day range: features, model-ready rows and label mix."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import bars, features
from tidemark.operators.sliced import number_rows
from tidemark.session import broadcast_if_small, materialize
from tidemark.sources.store import TickStore

log = logging.getLogger(__name__)

DEFAULT_FEATURES = ("ret", "rvol", "imbAvg", "imbalance", "qimb", "spread", "vol", "trades")


def as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def check_range(start, end) -> tuple[dt.date | None, dt.date | None]:
    start, end = as_date(start), as_date(end)
    if start is not None and end is not None and end < start:
        raise ValueError(f"end {end} is before start {start}")
    return start, end


def in_days(df: DataFrame, start, end, time_col: str = "time") -> DataFrame:
    """Rows whose UTC day of ``time_col`` lies in [start, end].

    The stored ``date`` is the day on which a row was filed and can be any number of days
    away, so it isn't used. The bounds are plain comparisons of the time, which Parquet's
    statistics answer for whole row groups."""
    start, end = check_range(start, end)
    midnight = dt.time(tzinfo=dt.timezone.utc)
    if start is not None:
        df = df.where(F.col(time_col) >= F.lit(dt.datetime.combine(start, midnight)))
    if end is not None:
        df = df.where(F.col(time_col) < F.lit(dt.datetime.combine(end + dt.timedelta(days=1), midnight)))
    return df


def with_copies(ticks: DataFrame, id_col: str, start, end) -> DataFrame:
    """Ticks of [start, end] and all other rows that can hold copies of them.

    A copy has the same symbol and id, so it lies in the range of ids that the symbol has on
    those days. Deduplicating these rows gives each tick of the days the same copy as
    deduplicating the whole table; the few rows of other days are to be dropped after it."""
    if start is None and end is None:
        return ticks
    ids = in_days(ticks, start, end).groupBy("sym").agg(F.min(id_col).alias("_low"), F.max(id_col).alias("_high"))
    return (ticks.join(broadcast_if_small(ids), "sym").where(F.col(id_col).between(F.col("_low"), F.col("_high")))
            .select(*ticks.columns))


def feature_rows(store: TickStore, start=None, end=None, width_s: float = 60, h: int = 1,
                 w: int = 20, cost: float = 0.002) -> DataFrame:
    """feature_table rows for days in [start, end]. Features never look across days, so
    restricting the tick scans to the range is exact."""
    tb = bars.bars_with_fallback(in_days(store.bars_1m(), start, end),
                                 with_copies(store.trades(), "tradeID", start, end), width_s)
    qb = bars.quote_bars_with_fallback(in_days(store.quote_bars_1m(), start, end),
                                       with_copies(store.quotes(), "updateID", start, end), width_s)
    return features.feature_table(in_days(tb, start, end, "bar"), in_days(qb, start, end, "bar"), h=h, w=w, cost=cost)


def feature_matrix(feature_rows_df: DataFrame, feature_cols: Sequence[str] = DEFAULT_FEATURES,
                   label_col: str = "label", fwd_col: str = "fwdRet", keep: bool = True) -> DataFrame:
    """Rows with every feature, the label and the forward return present (non-null and
    not NaN), numbered ``idx`` 0, 1, ... per symbol by (day, bar) across days.

    The complete rows are materialised once (``keep``) because the numbering reads them
    twice; the result is read again by every fold and metric of an evaluation."""
    cols = list(feature_cols)
    missing = [c for c in cols + [label_col, fwd_col] if c not in feature_rows_df.columns]
    if missing:
        raise ValueError(f"feature column(s) {missing} not in {feature_rows_df.columns}")
    df = feature_rows_df.select("sym", "day", "bar", *cols, label_col, fwd_col)
    for c in cols + [fwd_col]:
        df = df.withColumn(c, F.col(c).cast("double"))
    complete = F.lit(True)
    for c in cols + [fwd_col]:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(c)
    complete = complete & F.col(label_col).isNotNull()
    kept = df.where(complete)
    if keep:
        kept = materialize(kept)
    numbered = number_rows(kept, ["sym"], ["day"], ["bar"], "idx")
    out = numbered.select("sym", "day", "bar", "idx", *cols, label_col, fwd_col)
    return materialize(out) if keep else out


def label_mix(feature_rows_df: DataFrame) -> DataFrame:
    """Rows per (sym, label) among feature rows, null labels as their own group."""
    return feature_rows_df.groupBy("sym", "label").agg(F.count(F.lit(1)).alias("rows"))


def days_without_rows(spark, feature_rows_df: DataFrame, start, end) -> DataFrame:
    """Days of [start, end] for which no feature row exists (skipped days)."""
    start, end = check_range(start, end)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    have = feature_rows_df.select("day").distinct()
    return days.join(have, "day", "left_anti")


def multi_day_load(store: TickStore, start, end, width_s: float = 60, h: int = 1, w: int = 20,
                   cost: float = 0.002) -> DataFrame:
    """Feature rows for an inclusive day range in one pass. end before start and a range
    without any feature row are errors; a log message lists days of the range without rows. The rows are computed once into the checkpoint
    folder, so the emptiness check and the caller read the same stored result instead
    of running the bar and window plan twice."""
    start, end = check_range(start, end)
    if start is None or end is None:
        raise ValueError("multi_day_load needs both start and end days")
    rows = materialize(feature_rows(store, start, end, width_s, h, w, cost))
    if rows.isEmpty():
        raise ValueError(f"no feature rows between {start} and {end}")
    skipped = days_without_rows(rows.sparkSession, rows, start, end).orderBy("day").collect()
    if skipped:
        log.warning("days without feature rows: %s", ", ".join(str(r.day) for r in skipped))
    return rows
