"""Formatting of numbers for report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed2(c: Column | str, null_text: str = "n/a") -> Column:
    """A number rounded half to even and written with exactly two decimals.

    No thousands separator; a leading minus when negative; ``null_text`` for null.
    The value is rounded as a decimal first, so formatting never rounds again.
    """
    c = F.col(c) if isinstance(c, str) else c
    rounded = F.bround(c.cast("decimal(38,12)"), 2).cast("decimal(38,2)")
    return F.coalesce(rounded.cast("string"), F.lit(null_text))


def text_or_empty(c: Column | str) -> Column:
    """Text as stored, or an empty string for null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(""))
