"""Repeatable hash buckets for stable sampling."""

from pyspark.sql import Column, functions as F


def md5_bucket(col, buckets: int = 100) -> Column:
    """First eight hex digits of MD5 of the UTF-8 text, as an unsigned integer, modulo ``buckets``."""
    raw = F.col(col) if isinstance(col, str) else col
    head = F.substring(F.md5(raw.cast("binary")), 1, 8)
    return (F.conv(head, 16, 10).cast("long") % F.lit(buckets)).cast("int")
