"""Message payload encoders."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def observation_json(columns: Iterable[str]) -> Column:
    """JSON object of ``columns`` in order, writing nulls out explicitly."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def count_json(window_end: Column, count: Column) -> Column:
    """``{"timestamp":"yyyy-MM-ddTHH:mm:ss.SSSZ","count":N}`` with the time in UTC."""
    return F.to_json(
        F.struct(window_end.alias("timestamp"), count.alias("count")),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"})
