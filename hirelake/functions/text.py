"""Text normalisation used to match postings to companies by name."""

from pyspark.sql import Column, functions as F


def strip_spaces(col) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(" "))


def norm_name(col) -> Column:
    """Lower-case after stripping surrounding spaces: ``'  ACME '`` -> ``'acme'``."""
    return F.lower(strip_spaces(col))
