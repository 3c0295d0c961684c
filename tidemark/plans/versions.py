"""Versions of the store: a manifest lists which folder holds each date of each table.

A job that changes some dates writes only these, into a folder of its own, and then a manifest
in which they point there. Dropping dates writes a manifest and nothing else. Earlier manifests
stay readable; folders that no manifest in use names can be deleted by whoever owns the storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFEST = "table_name string, date date, source string, rows long"


def list_dates(name: str, source: str, table: DataFrame) -> DataFrame:
    """Manifest rows for all dates of ``table``, which lies in ``source``. Only the date column is read."""
    return table.groupBy("date").agg(F.count("*").alias("rows")).select(
        F.lit(name).alias("table_name"), "date", F.lit(source).alias("source"), "rows")


def replace_dates(manifest: DataFrame, written: DataFrame) -> DataFrame:
    """``manifest`` with the dates of ``written`` (manifest rows) taken from there."""
    same = (manifest["table_name"] == written["table_name"]) & manifest["date"].eqNullSafe(written["date"])
    return manifest.join(written, same, "left_anti").unionByName(written)


def prune_dates(manifest: DataFrame, today: dt.date, days: int) -> tuple[DataFrame, DataFrame]:
    """(manifest without the dates before ``today`` - ``days``, its removed rows with the ``cutoff``).

    The cutoff day itself stays, and so do rows without a date."""
    if days < 0:
        raise ValueError(f"days must not be negative, got {days}")
    cutoff = F.lit(today - dt.timedelta(days=days))
    expired = F.coalesce(F.col("date") < cutoff, F.lit(False))
    return manifest.where(~expired), manifest.where(expired).select("table_name", "date", "rows", cutoff.alias("cutoff"))


def read_version(spark: SparkSession, manifest: DataFrame, name: str, schema: StructType) -> DataFrame:
    """The table ``name`` as a manifest describes it.

    The driver sees one row per date, as a list of days that prunes each folder's partitions."""
    folders: dict[str, list] = {}
    for row in manifest.where(F.col("table_name") == name).select("source", "date").collect():
        folders.setdefault(row["source"], []).append(row["date"])
    table = spark.createDataFrame([], schema)
    for source, dates in sorted(folders.items()):
        known = [d for d in dates if d is not None]
        wanted = F.col("date").isin(known) | F.col("date").isNull() if len(known) < len(dates) else F.col("date").isin(known)
        table = table.unionByName(spark.read.schema(schema).parquet(source).where(wanted))
    return table
