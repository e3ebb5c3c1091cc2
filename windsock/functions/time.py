"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """A timestamp rounded down to a multiple of ``seconds`` since the epoch."""
    micros = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / micros) * micros)


def by_time(time: Column, number: Column) -> Column:
    """One number that orders rows by time, then by a number from 0 to 10 ** 19.

    Unlike a struct it fits the buffers of a hash aggregation.
    """
    return (F.unix_micros(time).cast("decimal(18,0)") * F.lit(str(10**19)).cast("decimal(20,0)") + number).cast("decimal(38,0)")
