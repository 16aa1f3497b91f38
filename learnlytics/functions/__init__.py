"""Column expressions shared by the jobs."""

from learnlytics.functions.codes import CONTEXT_LEVELS, decode_context_level
from learnlytics.functions.paths import ancestor_ids, ancestor_level, path_length, split_path
from learnlytics.functions.text import text_to_integer
from learnlytics.functions.time import (
    epoch_of,
    epoch_to_local_time,
    epoch_to_timestamp,
    epoch_to_timestamp_or_null,
    lookback_cutoff,
    month_start,
    utc_day,
    week_start,
)

__all__ = [
    "CONTEXT_LEVELS", "decode_context_level", "ancestor_ids", "ancestor_level",
    "path_length", "split_path", "text_to_integer", "epoch_of", "epoch_to_local_time",
    "epoch_to_timestamp", "epoch_to_timestamp_or_null", "lookback_cutoff",
    "month_start", "utc_day", "week_start",
]
