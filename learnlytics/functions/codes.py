"""Decoding of the platform's numeric codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The platform's context levels and the names reports give them.
CONTEXT_LEVELS = {
    10: "system",
    30: "user",
    40: "category",
    50: "course",
    70: "activity",
    80: "block",
}


def decode_context_level(c: Column | str) -> Column:
    """Context level code -> name; any other value or NULL gives NULL."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for code, name in CONTEXT_LEVELS.items():
        expr = (F.when(col == code, F.lit(name)) if expr is None
                else expr.when(col == code, F.lit(name)))
    return expr
