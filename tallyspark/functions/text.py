"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing spaces and tabs (Spark's trim keeps tabs)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^[ \t]+|[ \t]+$", "")


def is_blank(c: Column | str) -> Column:
    """True for NULL text or text made only of spaces and tabs."""
    return F.coalesce(strip_blanks(c) == "", F.lit(True))
