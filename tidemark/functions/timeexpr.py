"""Time expressions: UTC days, aligned buckets, epoch decoding and row order keys.

All of them are built from JVM-side Spark functions and do not depend on the session
time zone: days and buckets are computed on epoch microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.casts import try_cast

# Bucket alignment origin: 2000-01-01T00:00:00Z in epoch microseconds. Buckets of any
# width are counted from this instant, so widths that do not divide a day still line up
# with bars built elsewhere.
EPOCH_2000_US = 946_684_800_000_000
US_PER_SECOND = 1_000_000
US_PER_DAY = 86_400 * US_PER_SECOND
# Epoch values above this are microseconds and are floored to milliseconds.
MICROS_THRESHOLD = 10 ** 14
# 9999-12-31T23:59:59.999Z in epoch milliseconds, the last time that Spark can show.
LAST_MS = 253_402_300_799_999


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts) -> Column:
    """Epoch microseconds of a timestamp column."""
    return F.unix_micros(_col(ts))


def floor_div(value: Column, divisor: int) -> Column:
    """Exact floor division of a bigint column by a positive constant (values below 2**53)."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(floor_div(micros(ts), US_PER_DAY).cast("int"))


def bucket_start(ts, width_s: float) -> Column:
    """Start of the ``width_s``-second bucket holding ``ts``, aligned to 2000-01-01 UTC.

    Buckets are left-closed and labelled by their start.
    """
    width_us = int(round(float(width_s) * US_PER_SECOND))
    if width_us <= 0:
        raise ValueError(f"bucket width must be positive, got {width_s!r}")
    us = micros(ts)
    return F.timestamp_micros(us - F.pmod(us - F.lit(EPOCH_2000_US), F.lit(width_us)))


def check_width(width_s) -> float:
    """Validate a bar width in seconds: a positive number, never a bool."""
    if isinstance(width_s, bool) or not isinstance(width_s, (int, float)):
        raise TypeError(f"bar width must be a number of seconds, got {width_s!r}")
    if width_s <= 0:
        raise ValueError(f"bar width must be positive, got {width_s!r}")
    return float(width_s)


def epoch_to_timestamp(value) -> Column:
    """Epoch number to timestamp: above 10**14 it is microseconds floored to
    milliseconds, otherwise milliseconds. Archive and live copies of a tick agree. Values must
    be times up to the year 9999; readers drop others first."""
    return F.timestamp_millis(epoch_ms(value))


def possible_epoch(value: Column) -> Column:
    """``value`` if it is an epoch number (ms or us) of a time up to the year 9999, else null."""
    return F.when(value.between(-LAST_MS, 1000 * LAST_MS), value)


def epoch_ms(value) -> Column:
    """Epoch number to epoch milliseconds with the same microsecond rule."""
    # The value is often a long expression over JSON; inside the function it is computed once.
    return F.transform(F.array(try_cast(_col(value), "long")), lambda v: F.when(
        v > F.lit(MICROS_THRESHOLD), floor_div(v, 1000)).otherwise(v))[0]


# Offset that maps any bigint id into [0, 2**64) so it can sit in the low digits of
# an order key.
_ID_OFFSET = 9_223_372_036_854_775_808
_ID_SPAN = 10 ** 20


def _decimal(value: int) -> Column:
    return F.lit(str(value)).cast("decimal(38,0)")


def order_key(ts, tiebreak=None) -> Column:
    """A single decimal(38,0) that sorts rows by (ts, tiebreak).

    ``min_by``/``max_by`` with this key keep hash aggregation (and its map-side partial
    aggregation); a struct key would force a sort-based aggregate.
    """
    key = F.unix_micros(_col(ts)).cast("decimal(38,0)") * _decimal(_ID_SPAN)
    if tiebreak is not None:
        key = key + (_col(tiebreak).cast("decimal(38,0)") + _decimal(_ID_OFFSET))
    return key.cast("decimal(38,0)")
