"""Store maintenance: merging new ticks, materialising days, archive backfill,
retention and the start-up catch-up.

The store is plain Parquet partitioned by ``date``. Jobs never modify or delete the
tables they are given: each writes a new version of the affected table into a fresh
folder under the session's shared scratch root (``spark.checkpoint.dir``) and returns
it, so a failed or repeated run leaves the previous version intact. Writes within a
date are range-partitioned on (date, sym, time), so no single task holds a whole day
of a hot symbol.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.timeexpr import utc_day
from tidemark.operators import bars as bar_ops
from tidemark.operators import integrity, joins
from tidemark.operators.dedup import unique_quotes, unique_trades
from tidemark.plans import versions
from tidemark.session import broadcast_if_small, fresh_path, materialize
from tidemark.sources import archive

TRADE_COLUMNS = [f.name for f in schemas.STORED["trades"].fields]
QUOTE_COLUMNS = [f.name for f in schemas.STORED["quotes"].fields]


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def write_touched_dates(spark: SparkSession, stored: DataFrame, added: DataFrame, path: str) -> DataFrame:
    """Append ``added`` trade rows to ``stored`` by writing only the dates they touch.

    Each touched date is written whole under ``path`` (its stored rows, every symbol,
    plus the added rows), partitioned by date and sorted by sym, time, tradeID, so the
    written partitions can replace the stored ones. Returns the store after the
    append: untouched dates read from ``stored``, touched dates from ``path``."""
    touched = broadcast_if_small(added.select("date").distinct())
    base = stored.select(*TRADE_COLUMNS)
    write_table(base.join(touched, "date", "left_semi").unionByName(added.select(*TRADE_COLUMNS)),
                path, ["sym", "time", "tradeID"])
    return base.join(touched, "date", "left_anti").unionByName(read_written(spark, path, "trades"))


def write_table(df: DataFrame, path: str, sort_cols: list[str], mode: str = "errorifexists") -> None:
    """Write a table partitioned by date and sorted within each date by ``sort_cols``."""
    (df.repartitionByRange("date", *sort_cols).sortWithinPartitions("date", *sort_cols)
     .write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(path))


def read_written(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.STORED[name]).parquet(path)


def merge_trades(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The trade store after merging ``new_rows`` (dated by UTC day of time).

    Dates without new rows keep their stored rows exactly. Stored rows of the other dates
    are dated anew by the UTC day of their time. Of these and the new rows, one is kept per
    (date, sym, tradeID): a stored copy wins, and among copies of one kind the first by
    (time, price, qty, eventTime). Writing the same rows twice equals
    writing them once."""
    untouched, merged = split_merge(stored, new_rows)
    return untouched.unionByName(merged)


def split_merge(stored: DataFrame, new_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(stored rows of untouched dates, merged rows of the touched dates) for
    ``merge_trades``. The touched dates are broadcast once counted, so the stored rows
    are split without a shuffle, and only the touched dates are deduplicated."""
    new = new_rows.select(*[c for c in TRADE_COLUMNS if c != "date"]).withColumn("date", utc_day("time"))
    touched = broadcast_if_small(new.select("date").distinct())
    untouched = stored.join(touched, "date", "left_anti").select(*TRADE_COLUMNS)
    hit = stored.join(touched, "date", "left_semi").withColumn("date", utc_day("time")).select(*TRADE_COLUMNS)
    candidates = (hit.withColumn("_rank", F.lit(0))
                  .unionByName(new.select(*TRADE_COLUMNS).withColumn("_rank", F.lit(1))))
    best = candidates.groupBy("date", "sym", "tradeID").agg(F.min(F.struct(
        "_rank", "time", "price", "qty", "eventTime", "venue", "buyerMaker")).alias("_b"))
    merged = best.select(F.col("_b.time").alias("time"), "sym", F.col("_b.venue").alias("venue"),
                         "tradeID", F.col("_b.price").alias("price"), F.col("_b.qty").alias("qty"),
                         F.col("_b.eventTime").alias("eventTime"),
                         F.col("_b.buyerMaker").alias("buyerMaker"), "date")
    return untouched, merged.select(*TRADE_COLUMNS)


def store_write(spark: SparkSession, stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Merge new trade ticks into the trade store and return the store after the merge.

    Only the touched dates are written: their merged rows are staged in a fresh folder
    under the scratch root, partitioned by date and sorted by sym, time, tradeID. The
    result reads the untouched dates from the existing store and the touched dates from
    the staged folder, so a merge of one day writes one day, not the whole store. The
    existing store is not modified; a deployment replaces its touched date partitions
    with the staged ones. A staged partition of a date that received no new row holds
    only stored rows re-dated to it from a touched date; it is added to that date's
    stored rows, not swapped for them."""
    staging = fresh_path(spark, "trades-staged")
    untouched, merged = split_merge(stored, new_rows)
    write_table(merged, staging, ["sym", "time", "tradeID"])
    return untouched.unionByName(read_written(spark, staging, "trades"))


def materialize_day(spark: SparkSession, trades: DataFrame, quotes: DataFrame, days=None,
                    out_root: str | None = None) -> DataFrame:
    """Write each day's trades, quotes and one-minute trade and quote bars, partitioned by
    date and sorted by sym then time; report rows written per (day, table_name). Rerunning
    a day replaces exactly that day (dynamic partition overwrite). Empty tables of a day
    write nothing."""
    root = out_root or fresh_path(spark, "materialized")
    wanted = None if days is None else [_as_date(d) for d in days]

    def written(name: str, df: DataFrame, order: list[str]) -> DataFrame:
        write_table(df, f"{root}/{name}", order, mode="overwrite")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    def of_run(saved: DataFrame, ticks: DataFrame) -> DataFrame:
        """Of the saved ticks, those of this run's days: ``out_root`` may hold others."""
        if wanted is not None:
            return saved.where(F.col("date").isin(wanted))
        if out_root is None:
            return saved
        here = broadcast_if_small(ticks.select(utc_day("time").alias("_day")).distinct())
        return saved.join(here, F.col("date").eqNullSafe(F.col("_day")), "left_semi")

    t = unique_trades(trades).withColumn("date", utc_day("time"))
    q = unique_quotes(quotes).withColumn("date", utc_day("time"))
    if wanted is not None:
        t = t.where(F.col("date").isin(wanted))
        q = q.where(F.col("date").isin(wanted))
    t = written("trade", t.select(*TRADE_COLUMNS), ["sym", "time", "tradeID"])
    q = written("quote", q.select(*QUOTE_COLUMNS), ["sym", "time", "updateID"])
    # Bars are built from the saved ticks: these are deduplicated, and sorted by time, so that
    # each task sums up whole minutes before anything is shuffled.
    b = bar_ops.trade_bars(of_run(t, trades), 60, deduplicate=False).select(
        F.col("bar").alias("time"), "sym", "open", "high", "low", "close", "vwap", "vol", "trades",
        "buyVol", "sellVol", "imbalance", F.col("day").alias("date"))
    qb = bar_ops.quote_bars(of_run(q, quotes), 60, deduplicate=False).select(
        F.col("bar").alias("time"), "sym", "bid", "ask", "bidSize", "askSize", F.col("day").alias("date"))
    tables = {"trade": t, "quote": q, "bar": written("bar", b, ["sym", "time"]),
              "quoteBar": written("quoteBar", qb, ["sym", "time"])}
    return functools.reduce(DataFrame.unionByName, [
        df.groupBy(F.col("date").alias("day")).count()
        .select("day", F.lit(name).alias("table_name"), F.col("count").alias("rows")) for name, df in tables.items()])


def backfill_loads(plan: DataFrame, audit: DataFrame, status: DataFrame, files: DataFrame,
                   venue: str) -> DataFrame:
    """Decoded trade rows (with file_name) of the files a backfill loads: files of planned
    symbol-days that passed the checksum audit and open as a usable zip.

    The files are chosen before decoding, so archives of days already stored or of
    rejected files are never unzipped, and the rows are computed once into the
    checkpoint folder: the per-file counts of the status report and the store write
    read the same decoded rows."""
    chosen = (audit.where("passed").select("file_name", "sym", F.col("day").alias("date"))
              .join(status.where("usable").select("file_name"), "file_name", "left_semi")
              .join(plan.select("sym", "date"), ["sym", "date"], "left_semi")
              .select("file_name"))
    picked = files.join(broadcast_if_small(chosen), "file_name", "left_semi")
    return materialize(archive.archive_trades(picked, venue))


def backfill_status(plan: DataFrame, audit: DataFrame, status: DataFrame,
                    loaded_rows: DataFrame) -> DataFrame:
    """Per planned (sym, date): missing (no file), failed (checksum or zip) or loaded with
    the rows its file yields."""
    files = (audit.select("file_name", "sym", F.col("day").alias("date"), "passed")
             .join(status.select("file_name", "usable"), "file_name", "left"))
    per_file = loaded_rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("_rows"))
    files = files.join(per_file, "file_name", "left")
    per_day = files.groupBy("sym", "date").agg(
        F.max(F.col("passed") & F.coalesce("usable", F.lit(False))).alias("_ok"),
        F.sum(F.when(F.col("passed") & F.col("usable"), F.coalesce("_rows", F.lit(0)))).alias("_rows"))
    j = plan.join(per_day, ["sym", "date"], "left")
    st = (F.when(F.col("_ok").isNull(), F.lit("missing"))
          .when(~F.col("_ok"), F.lit("failed")).otherwise(F.lit("loaded")))
    return j.select("sym", "date", st.alias("status"),
                    F.when(st == "loaded", F.coalesce("_rows", F.lit(0))).otherwise(F.lit(0))
                    .cast("long").alias("rows"))


def backfill_summary(status: DataFrame, window_days: int) -> DataFrame:
    """written days (a planned day with a loaded file), skipped days (days of the
    window with nothing planned), missing and failed symbol-days, and rows loaded, as
    one aggregation over the per symbol-day status."""
    return status.agg(
        F.count_distinct(F.when(F.col("status") == "loaded", F.col("date"))).alias("written"),
        (F.lit(int(window_days)) - F.count_distinct("date")).alias("skipped"),
        F.count_if(F.col("status") == "missing").alias("missing"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"))


def retention_split(tables: dict[str, DataFrame], today, days: int = 30):
    """(kept tables, report): rows dated before cutoff = today - days are removed from
    every table; report has one row per (table_name, date) removed with rows and cutoff."""
    if days < 0:
        raise ValueError(f"days must not be negative, got {days}")
    cutoff = _as_date(today) - dt.timedelta(days=days)
    kept, report = {}, None
    for name, df in tables.items():
        kept[name] = df.where(F.col("date") >= F.lit(cutoff))
        gone = (df.where(F.col("date") < F.lit(cutoff)).groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("table_name"), "date", "rows", F.lit(cutoff).alias("cutoff")))
        report = gone if report is None else report.unionByName(gone)
    return kept, report


def retention_prune(spark: SparkSession, tables: dict[str, tuple[str, DataFrame]], today, days: int = 30,
                    path: str | None = None) -> DataFrame:
    """Drop the dates before ``today`` - ``days`` from every table (name: folder and rows).

    A manifest of the dates that stay is written to ``path``; no retained row is copied, and the
    expired folders are left to the owner of the storage. Returns one row per (table_name, date)
    dropped."""
    manifest = materialize(functools.reduce(DataFrame.unionByName, [
        versions.list_dates(name, source, rows) for name, (source, rows) in tables.items()]))
    kept, removed = versions.prune_dates(manifest, _as_date(today), days)
    kept.write.parquet(path or fresh_path(spark, "manifest"))
    return removed


def write_day_bars(trades: DataFrame, added: DataFrame, path: str) -> None:
    """One-minute bars, of all symbols, of the UTC days that ``added`` trades lie on, by date."""
    days = broadcast_if_small(added.select(utc_day("time").alias("_day")).distinct())
    bars = bar_ops.trade_bars(trades.join(days, utc_day("time") == F.col("_day"), "left_semi"), 60)
    write_table(bars.select(F.col("bar").alias("time"), "sym", *STORED_MEASURES["bar"], F.col("day").alias("date")), path, ["sym", "time"])


def recovery_steps(instruments: DataFrame, trades: DataFrame, audit: DataFrame, status: DataFrame,
                   files: DataFrame, venue: str, history_trades: DataFrame, live_trades: DataFrame,
                   today, backfill_days: int = 30, retention_days: int = 30):
    """Start-up catch-up as one lazy plan: prune, backfill, bridge to the live feed, fill
    holes, each over the store left by the previous step. Returns (retained store, rows
    the later steps add to it, report); the store after recovery is their union, and
    ``write_touched_dates`` writes it without rewriting untouched dates."""
    kept, _ = retention_split({"trades": trades}, today, retention_days)
    cutoff = _as_date(today) - dt.timedelta(days=retention_days)
    pruned = trades.where(F.col("date") < F.lit(cutoff)).groupBy("sym").agg(F.count(F.lit(1)).alias("pruned_rows"))
    store1 = kept["trades"]
    landed = audit.select("sym", "day").withColumnRenamed("day", "date")
    plan = joins.backfill_plan(instruments, store1, landed.withColumnRenamed("date", "day"),
                               today, backfill_days)
    decoded = backfill_loads(plan, audit, status, files, venue)
    st = backfill_status(plan, audit, status, decoded)
    loaded = decoded.select(*TRADE_COLUMNS)
    store2 = store1.unionByName(loaded)
    bridged = joins.gap_bridge(store2, history_trades, live_trades)
    bridged_rows = history_trades.join(bridged.select("sym", "tradeID"), ["sym", "tradeID"], "left_semi")
    store3 = store2.unionByName(bridged_rows.select(*TRADE_COLUMNS))
    filled = joins.hole_fill(integrity.trade_id_gaps(store3), history_trades)
    filled_rows = history_trades.join(filled.select("sym", "tradeID"), ["sym", "tradeID"], "left_semi")
    added = (loaded.unionByName(bridged_rows.select(*TRADE_COLUMNS))
             .unionByName(filled_rows.select(*TRADE_COLUMNS)))

    def per_sym(df, name):
        return df.groupBy("sym").agg(F.count(F.lit(1)).alias(name))

    report = instruments.select("sym").distinct()
    parts = [pruned,
             st.groupBy("sym").agg(F.sum("rows").alias("backfilled_rows"),
                                   F.count_if(F.col("status") == "missing").alias("missing_days"),
                                   F.count_if(F.col("status") == "failed").alias("failed_days")),
             per_sym(bridged, "bridged_rows"), per_sym(filled, "filled_rows")]
    for p in parts:
        report = report.join(p, "sym", "left")
    cols = ["pruned_rows", "backfilled_rows", "missing_days", "failed_days", "bridged_rows", "filled_rows"]
    report = report.select("sym", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
    return store1, added, report


def archive_backfill(spark: SparkSession, instruments: DataFrame, trades: DataFrame, audit: DataFrame,
                     status: DataFrame, files: DataFrame, venue: str, today, days: int = 30,
                     out_root: str | None = None) -> tuple[DataFrame, DataFrame, str]:
    """Load the planned symbol-days from verified, usable archives.

    Loaded rows are dated by the UTC date of their time. Only the dates they touch are
    written, under ``<root>/trades``: each such date's stored rows (other symbols
    included) plus the loaded rows, so the folder holds whole date partitions that
    replace the stored ones; one-minute bars of those days, of all symbols, go to
    ``<root>/bars_1m``. A line without a usable time can't be dated and is left out. A file loads whole or not at all (its status is decided before
    any row is read); one bad file does not stop the rest; only the files of planned
    days that pass both checks are decoded (``backfill_loads``). Returns (per
    symbol-day status, the trade store after the backfill, root). Running again on that
    store plans only what is still missing or failed."""
    root = out_root or fresh_path(spark, "backfilled")
    plan = joins.backfill_plan(instruments, trades, audit.select("sym", "day").distinct(), today, days)
    decoded = backfill_loads(plan, audit, status, files, venue)
    st = backfill_status(plan, audit, status, decoded)
    loaded = decoded.where("time is not null").select(*TRADE_COLUMNS).withColumn("date", utc_day("time"))
    after = write_touched_dates(spark, trades, loaded, f"{root}/trades")
    write_day_bars(after, loaded, f"{root}/bars_1m")
    return st, after, root


# Measures that stored one-minute bars hold, by table.
STORED_MEASURES = {
    "bar": ["open", "high", "low", "close", "vwap", "vol", "trades", "buyVol", "sellVol", "imbalance"],
    "quoteBar": ["bid", "ask", "bidSize", "askSize"],
}


def _differs(stored: Column, fresh: Column) -> Column:
    """Whether a stored measure is off by more than a billionth of the larger of 1 and its size."""
    off = F.abs(stored - fresh) > F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs(stored))
    return ~stored.eqNullSafe(fresh) & F.coalesce(off, F.lit(True))


def compare_bars(fresh: DataFrame, stored_bars: DataFrame, table: str) -> DataFrame:
    """State of the stored one-minute bars of each symbol-day against ``fresh`` ones.

    ``missing`` minutes are only in the fresh bars, ``extra`` ones only in the stored, and a minute
    is ``changed`` if any stored copy of it differs in a measure. Stored rows belong to the UTC day
    of their time, whatever date they are filed under."""
    measures = STORED_MEASURES[table]
    ours = fresh.select("sym", F.col("bar").alias("time"), F.struct(*measures).alias("_fresh"))
    theirs = stored_bars.select("sym", "time", F.struct(*measures).alias("_stored"))
    differs = functools.reduce(operator.or_, [_differs(F.col(f"_stored.{c}").cast("double"), F.col(f"_fresh.{c}").cast("double")) for c in measures])
    minutes = theirs.join(ours, ["sym", "time"], "full").groupBy("sym", "time").agg(
        F.bool_or(F.col("_fresh").isNotNull()).alias("_f"), F.bool_or(F.col("_stored").isNotNull()).alias("_s"),
        F.bool_or(F.col("_fresh").isNotNull() & F.col("_stored").isNotNull() & differs).alias("_c"))
    days = minutes.groupBy("sym", utc_day("time").alias("day")).agg(
        F.count_if("_f").alias("fresh_bars"), F.count_if("_s").alias("stored_bars"), F.count_if(F.expr("_f and not _s")).alias("missing"),
        F.count_if(F.expr("_s and not _f")).alias("extra"), F.count_if("_c").alias("changed"))
    status = (F.when(F.col("fresh_bars") == 0, "no_ticks").when(F.col("stored_bars") == 0, "absent")
              .when(F.expr("missing + extra + changed > 0"), "stale").otherwise("current"))
    return days.select(F.lit(table).alias("table_name"), "*", status.alias("status"))


def refresh_bars(fresh: DataFrame, stored_bars: DataFrame, table: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Bring stored one-minute bars up to date; returns (report, the table after it).

    The report is that of ``compare_bars``. Absent and stale symbol-days get their fresh bars.
    Only dates that lose or gain rows are written, under ``path``, each with the kept bars of
    other symbols; the other dates are read from the stored table as they are."""
    spark = fresh.sparkSession
    fresh = materialize(fresh)
    report = materialize(compare_bars(fresh, stored_bars, table))
    due = broadcast_if_small(report.where("status in ('absent', 'stale')").select("sym", F.col("day").alias("_day")))
    outdated = lambda df, how: df.join(due, (df["sym"] == due["sym"]) & (utc_day(df["time"]) == due["_day"]), how)
    new = fresh.select(F.col("bar").alias("time"), "sym", *STORED_MEASURES[table], F.col("day").alias("date"))
    new = outdated(new, "left_semi").select(*stored_bars.columns)
    dates = broadcast_if_small(outdated(stored_bars, "left_semi").select("date").union(new.select("date")).distinct())
    on_date = lambda df, how: df.join(dates, df["date"].eqNullSafe(dates["date"]), how)
    kept = outdated(on_date(stored_bars, "left_semi"), "left_anti")
    write_table(kept.unionByName(new), path, ["sym", "time"])
    written = spark.read.schema(stored_bars.schema).parquet(path)
    return report, on_date(stored_bars, "left_anti").unionByName(written)
