"""Reading the tick store: date-partitioned Parquet tables with declared schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas


def table_path(root: str, name: str) -> str:
    """Location of a table under a store root (a file or a date-partitioned folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored or landed table with its declared schema (no inference)."""
    if name not in schemas.ALL_TABLES:
        raise KeyError(f"unknown table {name!r}; known: {sorted(schemas.ALL_TABLES)}")
    return spark.read.schema(schemas.ALL_TABLES[name]).parquet(table_path(root, name))


class TickStore:
    """Handle on a store root holding the tick, bar and landed tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def trades(self) -> DataFrame:
        return self.table("trades")

    def quotes(self) -> DataFrame:
        return self.table("quotes")

    def bars_1m(self) -> DataFrame:
        return self.table("bars_1m")

    def quote_bars_1m(self) -> DataFrame:
        return self.table("quote_bars_1m")


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def store_scan(df: DataFrame, syms=None, start=None, end=None, columns=None) -> DataFrame:
    """Rows of a stored table for chosen symbols, an inclusive stored-date range and columns.

    The filters are plain predicates on ``sym`` and the ``date`` partition column, so
    Spark prunes date partitions and pushes the symbol filter into the Parquet scan;
    the column list prunes the read schema. Repeats are kept. An unknown column is an
    error.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    unknown = [c for c in cols if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown column(s) {unknown}; table has {df.columns}")
    start, end = _as_date(start), _as_date(end)
    if start is not None and end is not None and end < start:
        raise ValueError(f"end {end} is before start {start}")
    out = df
    if syms is not None:
        out = out.where(F.col("sym").isin(list(syms)))
    if start is not None:
        out = out.where(F.col("date") >= F.lit(start))
    if end is not None:
        out = out.where(F.col("date") <= F.lit(end))
    return out.select(*cols)
