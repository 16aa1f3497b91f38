"""The quarantine of late log events, on events that the test makes up."""

from __future__ import annotations

import pytest

from learnlytics.sources.streams import LOG_SCHEMA
from learnlytics.streaming.late_events import LATENESS_SECONDS, run_stream_late_events_quarantine
from test_streaming import stage

START = 1_700_000_000
# id and seconds after START; event 5 is exactly at the bound, 6 a second beyond it, and 7 and 12
# are late only by what earlier batches hold.
EVENTS = [(1, 0), (2, LATENESS_SECONDS + 50), (5, 50), (6, 49), (6, 49), (7, 10), (8, LATENESS_SECONDS + 90),
          (8, LATENESS_SECONDS + 90), (9, LATENESS_SECONDS), (12, 89), (13, 90)]


def log_rows(spark, events):
    rows = [tuple({"id": i, "timecreated": START + time, "userid": 3}.get(name) for name in LOG_SCHEMA.names) for i, time in events]
    return spark.createDataFrame(rows, LOG_SCHEMA)


@pytest.mark.parametrize("cuts, runs", [([11], 1), ([2, 5, 7, 10, 11], 1), ([3, 5, 8, 9, 11], 3)])
def test_late_events_do_not_depend_on_batches(spark, tmp_path, cuts, runs):
    folder, paths = str(tmp_path / "source"), []
    for low, high in zip([0, *cuts], cuts):
        # The last event of each file is delivered again in the next one.
        paths.append(str(tmp_path / f"part-{low:02d}"))
        log_rows(spark, EVENTS[max(low - 1, 0):high]).coalesce(1).write.parquet(paths[-1])
    stage(spark, paths[-1:], folder, "mdl_logstore_mobile_log")
    share = -(-len(paths) // runs)
    for run in range(runs):
        stage(spark, paths[run * share:(run + 1) * share], folder, "mdl_logstore_standard_log")
        found = run_stream_late_events_quarantine(spark, folder, str(tmp_path / "out"))
    late = sorted((r.id, r.timecreated - START, r.prior_max - START, r.lateness_seconds) for r in found.where("source = 'standard'").collect())
    newest = {6: LATENESS_SECONDS + 50, 7: LATENESS_SECONDS + 50, 12: LATENESS_SECONDS + 90}
    assert late == [(i, dict(EVENTS)[i], top, top - dict(EVENTS)[i]) for i, top in newest.items()]
    assert found.count() == (6 if len(cuts) == 1 else 3)
