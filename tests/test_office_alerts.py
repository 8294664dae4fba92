"""Alerts for silent offices do not depend on how the lines come in. All lines are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest

from regpanel.streaming.office_alerts import raised_alerts, start_office_alerts

START = datetime(2020, 1, 1, 12, tzinfo=timezone.utc)
at = lambda days: START + timedelta(days=days)
#: Day of export and office; O3 is not registered, and O4 never reports.
LINES = [(0, "O1"), (0, " O2 "), (5, "O3"), (5, None), (10, "O2"), (20, "O1"), (21, "O1"), (25, "O3"), (60, "O2"), (61, "O5")]
REGISTER = [(1, "O1", None, None), (2, "O2", date(2020, 1, 8), None), (4, "O4", None, date(2020, 1, 11)), (5, "O5", date(2020, 2, 1), None), (6, "O1", None, date(2020, 1, 31))]


@pytest.mark.parametrize("per_batch, runs", [(1, 1), (3, 2), (99, 1)])
def test_alerts_are_the_same_for_any_batches(spark, tmp_path, per_batch, runs):
    import os

    schema = "office_code string, exported_at timestamp, jan string"
    register = spark.createDataFrame(REGISTER, "office_id long, office_code string, opened_on date, closed_on date")
    source, out = tmp_path / "source", str(tmp_path / "alerts")
    source.mkdir()
    for run in range(runs):
        for number, (day, office) in enumerate(LINES):
            if number * runs // len(LINES) == run:
                spark.createDataFrame([(office, at(day), "1")], schema).coalesce(1).write.parquet(str(tmp_path / f"file{number}"))
                part = next((tmp_path / f"file{number}").glob("part-*"))
                target = source / f"{number}.parquet"
                target.write_bytes(part.read_bytes())
                os.utime(target, (1_700_000_000 + number, 1_700_000_000 + number))
        query = start_office_alerts(
            spark, str(source), spark.read.schema(schema).parquet(str(source)).schema, register, out, f"{out}-checkpoint",
            silent_days=10, max_files_per_trigger=per_batch,
        )
        query.awaitTermination()
    found = sorted((r.office_id or 0, r.office_code, r.silent_since.astimezone(timezone.utc), (r.due_at - r.silent_since).days) for r in raised_alerts(spark, out).collect())
    opened = lambda day: datetime(2020, *day, tzinfo=timezone.utc)
    assert found == [
        (0, "O3", at(5), 10), (0, "O3", at(25), 10), (1, "O1", at(0), 10), (1, "O1", at(21), 10), (2, "O2", at(10), 10),
        (4, "O4", at(0), 10), (5, "O5", opened((2, 1)), 10), (6, "O1", at(0), 10),
    ]
