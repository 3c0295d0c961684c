"""Live bars that close as the clock of the feed moves on.

The watermark of a batch is the latest tick time of earlier batches less a delay. A tick from
before its own batch's watermark comes too late and is dropped, so a bar whose end the
watermark has passed is final. A micro-batch may hold many batches of the feed. What it needs of
earlier ones lies in small tables with one partition per micro-batch: the latest time, and the kept
ticks of bars still open. A micro-batch that runs again after a failure replaces its own partitions
and reads only those before it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.functions.timeexpr import bucket_start, check_width, floor_div
from tidemark.operators import bars
from tidemark.operators.dedup import QUOTE_BAR_INPUT, TRADE_BAR_INPUT
from tidemark.sources import feed
from tidemark.streaming.sources import bus_stream, run_until_caught_up, start_stream

# Ids whose arrival one state entry remembers, a bit each.
ID_BLOCK = 4096


def first_copies(ticks: DataFrame, id_col: str) -> DataFrame:
    """``ticks`` with ``first``: whether a row is the first copy of its (sym, id), by seq.

    Ids seen are kept in checkpointed state, one bit each, in entries of ``ID_BLOCK`` ids, so a
    busy symbol is spread over many keys and a copy is known however late it comes.
    """
    def step(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(pdfs), ignore_index=True).sort_values("seq", kind="mergesort")
        seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8)) if state.exists else np.zeros(ID_BLOCK, np.uint8)
        place = (rows[id_col] % ID_BLOCK).to_numpy()
        first = ~rows[id_col].duplicated().to_numpy() & (seen[place] == 0)
        seen[place] = 1
        state.update((np.packbits(seen).tobytes(),))
        yield rows.drop(columns="id_block").assign(first=first)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ticks.schema)
    return (ticks.withColumn("id_block", floor_div(F.col(id_col), ID_BLOCK)).groupBy("sym", "id_block")
            .applyInPandasWithState(step, f"{schema}, first boolean", "seen binary", "append", GroupStateTimeout.NoTimeout))


def _write(df: DataFrame, path: str, batch: int) -> None:
    (df.withColumn("batch", F.lit(batch).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def _earlier(spark: SparkSession, path: str, ddl: str, batches: Column) -> DataFrame:
    """Rows of earlier batches; none before the first batch has written."""
    try:
        return spark.read.schema(f"{ddl}, batch long").parquet(path).where(batches).drop("batch")
    except AnalysisException:
        return spark.createDataFrame([], ddl)


def in_time(rows: DataFrame, before: dt.datetime | None, delay: dt.timedelta) -> DataFrame:
    """Rows not older than the watermark of their batch, ``before`` being the latest time of earlier micro-batches."""
    batches = rows.groupBy("feed_batch").agg(F.max("time").alias("_latest"))
    earlier = F.max("_latest").over(Window.orderBy("feed_batch").rowsBetween(Window.unboundedPreceding, -1))
    marks = batches.select(F.col("feed_batch").alias("_batch"),
                           (F.greatest(earlier, F.lit(before).cast("timestamp")) - F.lit(delay)).alias("_mark"))
    return (rows.join(F.broadcast(marks), F.col("feed_batch").eqNullSafe(F.col("_batch")))
            .where(F.col("_mark").isNull() | (F.col("time") >= F.col("_mark"))).drop("_batch", "_mark"))


def run_bar_stream(spark: SparkSession, bus_path: str, out_path: str, checkpoint: str, kind: str = "trade",
                   width_s: int = 60, delay: dt.timedelta = dt.timedelta(minutes=10),
                   max_files_per_trigger: int = 1) -> DataFrame:
    """Run the live trade (or quote) bars over a landed bus folder and return all bars closed so far.

    One tick counts per (sym, id), the one with the smallest seq; if that one is late, so are its
    copies. A bar is written once, when the watermark passes its end; bars after it are withheld.
    """
    width = dt.timedelta(seconds=check_width(width_s))
    ticks_of, columns, build = {"trade": (feed.ticks_to_trades, TRADE_BAR_INPUT, bars.trade_bars),
                                "quote": (feed.ticks_to_quotes, QUOTE_BAR_INPUT, bars.quote_bars)}[kind]
    id_col = columns[2]
    flagged = first_copies(ticks_of(bus_stream(spark, bus_path, max_files_per_trigger)).select(*columns, "seq", "feed_batch"), id_col)
    ticks_ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in flagged.schema if f.name in columns)
    open_path, clock_path = f"{checkpoint}-open", f"{checkpoint}-clock"

    def sink(batch_df: DataFrame, epoch: int) -> None:
        spark, rows = batch_df.sparkSession, batch_df.persist()
        before = _earlier(spark, clock_path, "latest timestamp", F.col("batch") < epoch).agg(F.max("latest")).first()[0]
        latest = max(filter(None, [before, rows.agg(F.max("time")).first()[0]]), default=None)
        kept = in_time(rows, before, delay).where("first").select(*columns)
        waiting = _earlier(spark, open_path, ticks_ddl, F.col("batch") == epoch - 1).select(*columns).unionByName(kept)
        if latest is not None:
            closed = bucket_start("time", width_s) <= F.lit(latest - delay - width)
            _write(build(waiting.where(closed), width_s, deduplicate=False), out_path, epoch)
            waiting = waiting.where(~closed)
        _write(waiting, open_path, epoch)
        _write(spark.createDataFrame([(latest,)], "latest timestamp"), clock_path, epoch)
        rows.unpersist()

    run_until_caught_up(start_stream(spark, flagged.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)))
    names = bars.BAR_COLUMNS if kind == "trade" else bars.QUOTE_BAR_COLUMNS
    whole = build(spark.createDataFrame([], ticks_ddl), width_s).schema
    found = _earlier(spark, out_path, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in whole), F.lit(True))
    return found.select(*names)
