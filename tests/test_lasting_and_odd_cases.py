"""Publishers that are opened again, keys of every type, and CSV fields that are easily misread."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import feed
from tidemark.operators.merge import apply_changes
from tidemark.operators.quality import version_gaps
from tidemark.sources.workspace import Workspace
from tidemark.streaming.publish import Publisher

LINES = ['"",5', '"c\\",4', '"a ""b""",3', ",2", "plain,1", '"x,y",7']
EXPECTED = [("", 5), ("c\\", 4), ('a "b"', 3), (None, 2), ("plain", 1), ("x,y", 7)]


def test_reopened_publisher_goes_on(spark, tmp_path):
    drop = tmp_path / "drop"
    drop.mkdir()
    (drop / "a.csv").write_text("origin,amount\n" + "\n".join(LINES) + "\n")
    first = Publisher(Workspace(spark, "lasting", str(tmp_path / "root"), run="weekly"), str(drop))
    assert first.publish_available() == 1
    (drop / "b.csv").write_text("origin,amount\nnew,9\n")
    again = Publisher(Workspace(spark, "lasting", str(tmp_path / "root"), run="weekly"), str(drop))
    assert again.publish_available() == 1
    rows = {(r.origin, r.amount, r._commit_version) for r in again.read_feed().collect()}
    assert rows == {(*r, 1) for r in EXPECTED} | {("new", 9, 2)}
    with pytest.raises(ValueError):  # the folders are not this run's own
        again.reset()


def test_feed_with_version_zero_only_has_no_gaps(spark):
    assert version_gaps(feed(spark, [("A", 1, "insert", 0)])).collect() == []
