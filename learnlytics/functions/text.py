"""Text <-> integer conversions used at the publishing boundary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_to_integer(c: Column | str) -> Column:
    """Parse an integer published as text, accepting both ``"5"`` and ``"5.0"``."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("decimal(38,6)").cast("long")
