"""Versioned result tables and storage locations."""

from __future__ import annotations

import os

import pytest

from regpanel.storage import checkpoint_root, fresh_location, stable_location
from regpanel.streaming.versioned import COMMIT_MARKER, VersionedTable


def test_only_committed_versions_count(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), parts=("a", "b"))
    assert table.latest() is None
    v1 = table.write(1, {"a": spark.range(3), "b": spark.range(1)})
    # A version stopped part-way: one part written, no commit marker.
    spark.range(5).write.parquet(str(tmp_path / "t" / "v=000000000002-abc123" / "a"))
    assert [v.number for v in table.committed()] == [1]
    assert table.latest().path == v1.path
    assert table.read(table.latest(), "a").count() == 3
    v3 = table.write(3, {"a": spark.range(7), "b": spark.range(1)})
    assert table.latest().number == 3 and os.path.exists(os.path.join(v3.path, COMMIT_MARKER))


def test_old_versions_of_the_same_run_expire(spark, tmp_path):
    location = str(tmp_path / "t")
    VersionedTable(spark, location).write(1, {"data": spark.range(1)})
    table = VersionedTable(spark, location, keep=2)
    for number in (2, 3, 4):
        table.write(number, {"data": spark.range(number)})
    assert [version.number for version in table.committed()] == [1, 3, 4]
    assert table.read(table.latest()).count() == 4


def test_write_needs_every_part(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), parts=("a", "b"))
    with pytest.raises(ValueError):
        table.write(1, {"a": spark.range(1)})


def test_locations_live_under_the_checkpoint_directory(spark):
    root = checkpoint_root(spark)
    first, second = fresh_location(spark, "x"), fresh_location(spark, "x")
    assert first.startswith(root) and first != second
    assert stable_location(spark, "y", "key") == stable_location(spark, "y", "key")
    assert stable_location(spark, "y", "key") != stable_location(spark, "y", "other")
