"""Message header expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from windsock.functions.text import utf8_text


def named_headers(headers: Column, name: str) -> Column:
    """The headers whose key is exactly ``name``, in message order."""
    return F.filter(headers, lambda h: h["key"] == F.lit(name))


def last_header_bytes(headers: Column, name: str) -> Column:
    """Value bytes of the last header called ``name``; null when there is none."""
    return F.try_element_at(named_headers(headers, name), F.lit(-1))["value"]


def last_header_text(headers: Column, name: str) -> Column:
    """The last header called ``name`` as UTF-8 text; null if absent, null or not UTF-8."""
    return utf8_text(last_header_bytes(headers, name))


def single_header(name: str, text: Column) -> Column:
    """A header list holding one header ``name`` whose value is ``text`` in UTF-8."""
    return F.array(F.struct(F.lit(name).alias("key"), text.cast("binary").alias("value")))
