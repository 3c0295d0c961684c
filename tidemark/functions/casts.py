"""Casts that give null instead of failing."""

from pyspark.sql import Column


def try_cast(col: Column, to: str) -> Column:
    """Cast ``col`` to ``to``; null where the value does not convert."""
    return col.try_cast(to)
