"""Byte and text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utf8_text(col: Column | str) -> Column:
    """Binary as UTF-8 text, byte for byte; null when it is not valid UTF-8."""
    return F.try_validate_utf8(_col(col).cast("string"))


def byte_length(col: Column | str) -> Column:
    """Length in bytes of a binary or string column, as INT; null stays null."""
    return F.octet_length(_col(col)).cast("int")
