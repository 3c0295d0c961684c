"""Parsing instants typed by people: epoch digits or a UTC date with optional time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.casts import try_cast
# Digits at or above this are epoch milliseconds; below it, epoch seconds.
MILLIS_FROM = 10 ** 11
# Latest representable instant accepted, 9999-12-31T23:59:59.999Z in epoch milliseconds;
# larger digit strings are junk, not instants.
MAX_MILLIS = 253_402_300_799_999
# A UTC date YYYY-MM-DD or YYYY.MM.DD (one separator throughout), optionally followed
# by a space or T and HH:MM or HH:MM:SS, and an optional trailing Z.
DATE_PATTERN = r"^(\d{4})([-.])(\d{2})\2(\d{2})(?:[ T](\d{2}):(\d{2})(?::(\d{2}))?)?Z?$"


def parse_instant(text) -> Column:
    """Timestamp of a typed instant after trimming, or null when it is not one."""
    s = F.trim(F.col(text) if isinstance(text, str) else text)
    digits = try_cast(s, "long")
    ms = F.when(digits >= F.lit(MILLIS_FROM), digits).otherwise(F.try_multiply(digits, F.lit(1000)))
    from_digits = F.when(s.rlike(r"^[0-9]+$") & (ms <= F.lit(MAX_MILLIS)), F.timestamp_millis(ms))

    def part(i: int) -> Column:
        return F.regexp_extract(s, DATE_PATTERN, i)

    is_date = s.rlike(DATE_PATTERN)
    hour = F.when(part(5) == "", F.lit("0")).otherwise(part(5)).cast("int")
    minute = F.when(part(6) == "", F.lit("0")).otherwise(part(6)).cast("int")
    second = F.when(part(7) == "", F.lit("0")).otherwise(part(7)).cast("decimal(8,6)")
    from_date = F.when(is_date, F.try_make_timestamp(
        part(1).cast("int"), part(3).cast("int"), part(4).cast("int"), hour, minute, second,
        F.lit("UTC")))
    return F.coalesce(from_digits, from_date)
