"""The command line's arguments. No database is opened."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from learnlytics.__main__ import parse_arguments
from learnlytics.sinks.publish import JdbcTarget
from learnlytics.sources.tables import JdbcSource


def test_folders_and_todays_date():
    args = parse_arguments(["refresh", "--source", "/in", "--target", "/out"])
    assert (args.source, args.target, args.as_of) == ("/in", "/out", dt.date.today().isoformat())


def test_databases_take_their_options_from_files(tmp_path):
    # Made-up credentials.
    source = {"properties": {"user": "reader", "password": "x"}, "partitioning": {"mdl_user": ["id", 1, 9, 4]}}
    target = {"schema": "reports", "properties": {"user": "writer"}}
    for name, options in (("source", source), ("target", target)):
        (tmp_path / name).write_text(json.dumps(options))
    args = parse_arguments(["refresh", "--source", "jdbc:a://b", "--source-options", str(tmp_path / "source"),
                            "--target", "jdbc:c://d", "--target-options", str(tmp_path / "target")])
    assert args.source == JdbcSource("jdbc:a://b", **source)
    assert args.target == JdbcTarget("jdbc:c://d", **target)


@pytest.mark.parametrize("command", ["refresh", "snapshot", "profile"])
def test_unusable_database_targets_are_refused(command):
    with pytest.raises(SystemExit):
        parse_arguments([command, "--source", "/in", "--target", "jdbc:c://d"])
