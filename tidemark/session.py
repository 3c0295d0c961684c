"""Session helpers: building a session and finding the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str = "local[*]", app_name: str = "tidemark",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the library assumes: UTC clock, AQE, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint directory.

    On a cluster this is set by the deployment (``spark.checkpoint.dir``) and lives on
    shared storage, so written tables survive the loss of any executor. Only a local
    session (tests, a laptop) without one gets a fresh local folder; a cluster session
    without one is an error, since a machine-local folder is not shared by executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder (e.g. on HDFS or an "
                               "object store) before running jobs that write intermediates")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="tidemark-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the scratch root for one run of one job."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, cutting its
    lineage. Used for intermediates that later steps read several times (feature rows,
    chart bars), so their plan is not recomputed per reader and a lost executor does
    not replay the whole upstream plan."""
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder as Parquet and read again from there. For
    whole texts, which take less room than in a checkpoint, and a third less with Zstandard than
    with Parquet's usual compression. Numbers given to the rows before
    are kept in their column, however the files are cut into partitions later."""
    path = fresh_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Largest small side, in rows, that joins broadcast. The small sides joined to ticks
# (per-symbol bounds, covered symbol-days, touched dates) hold a few narrow columns,
# so this stays well under the executors' broadcast memory.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder and marked for broadcast
    when it holds at most ``max_rows`` rows; beyond that it is returned unmarked and the
    join shuffles both sides (adaptive execution splits skewed keys).

    The planner's size estimate for an aggregate over a large scan is the scan's size,
    so without a measured count a join of ticks to a small per-symbol table would be
    planned as a sort-merge join that shuffles every tick by symbol."""
    kept = materialize(df)
    return F.broadcast(kept) if kept.count() <= max_rows else kept
