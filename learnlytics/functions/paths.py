"""Expressions over '/'-separated category paths such as ``/12/57/301``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_path(path: Column | str) -> Column:
    """``/1/5/9`` -> ``["", "1", "5", "9"]``."""
    return F.split(_col(path), "/")


def path_length(path: Column | str) -> Column:
    """Number of pieces of the split path, counting the empty first one."""
    return F.size(split_path(path))


def ancestor_level(path: Column | str, level: int) -> Column:
    """Id of the ``level``-th strict ancestor (root first), NULL when absent.

    The last piece of a path is the node itself, so level ``i`` exists only
    when the path has more than ``i + 1`` pieces. A non-numeric piece fails
    the job (ANSI cast) rather than silently losing an ancestor.
    """
    parts = split_path(path)
    return F.when(F.size(parts) > level + 1,
                  F.element_at(parts, level + 1).cast("long"))


def ancestor_ids(path: Column | str) -> Column:
    """All strict ancestor ids, root first, as ``array<bigint>``."""
    parts = split_path(path)
    n = F.greatest(F.size(parts) - F.lit(2), F.lit(0))
    return F.transform(F.slice(parts, 2, n), lambda x: x.cast("long"))
