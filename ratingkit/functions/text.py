"""Text clean-up expressions for catalog fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space; inner spaces, case and Unicode stay as they are."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")
