"""Streaming and incremental merges: restarts, replays and late files end at the batch result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from regpanel import schema as S
from regpanel.operators.ingest import wide_to_quarterly
from regpanel.streaming.incremental import lines_of_files, merge_new_exports, unmerged_files
from regpanel.streaming.buckets import BucketedPanel
from regpanel.streaming.panel_stream import merge_panel_totals, read_stream_result, start_category_trend_stream, start_panel_stream
from regpanel.streaming.versioned import VersionedTable

WIDE_DDL = "record_id long, source_file string, maker string, vehicle_type string, year string, jan string, feb string, mar string, apr string"

# Made-up export files in arrival order; the third arrives late for 2021 and the fourth
# repeats a line of the first (a redelivered file).
FILES = [
    ("f1", [(1, "A", "2W", "2022", "10", "10", "10", "5"), (2, "B", "4W", "2022", "1", "n/a", "", "2")]),
    ("f2", [(3, "A", "2W", "2023", "20", "1,000", "'3'", "0"), (4, " A ", "2W", "2023", "1", "1", "1", "1")]),
    ("f3", [(5, "A", "2W", "2021", "7", "7", "7", "7"), (6, "B", "4W", "2023.0", "-3", "", "", "")]),
    ("f4", [(1, "A", "2W", "2022", "10", "10", "10", "5"), (7, "C", "3W", "2020", "x", "1", "1", "1")]),
]


def _frame(spark, files):
    rows = [(rid, name, *rest) for name, lines in files for (rid, *rest) in lines]
    return spark.createDataFrame(rows, WIDE_DDL)


def _land(spark, files, landing, stage):
    """Writes each made-up export file as one Parquet file in ``landing``, stamped in arrival order."""
    os.makedirs(landing, exist_ok=True)
    for i, (name, lines) in enumerate(files):
        out = os.path.join(stage, name)
        _frame(spark, [(name, lines)]).coalesce(1).write.parquet(out)
        part = [f for f in os.listdir(out) if f.startswith("part-")][0]
        target = os.path.join(landing, f"{name}.parquet")
        os.rename(os.path.join(out, part), target)
        os.utime(target, (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))


def _rows(df, cols):
    return sorted(tuple(None if v is None else (round(v, 9) if isinstance(v, float) else v) for v in r) for r in df.select(*cols).collect())


def test_panel_stream_resumes_and_skips_replayed_batches(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "panel"), str(tmp_path / "ckpt")
    schema = _frame(spark, FILES[:1]).schema
    _land(spark, FILES[:2], landing, str(tmp_path / "stage"))
    start_panel_stream(spark, landing, schema, out, ckpt, max_files_per_trigger=1).awaitTermination()
    first = _rows(read_stream_result(spark, out), S.PANEL_COLUMNS)
    assert first == _rows(wide_to_quarterly(_frame(spark, FILES[:2])), S.PANEL_COLUMNS)
    # Forget the last committed batch, as if the job died after its sink ran.
    commits = os.path.join(ckpt, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.rename(os.path.join(commits, name), os.path.join(str(tmp_path), f"forgotten-{name}"))
    _land(spark, FILES[2:], landing, str(tmp_path / "stage"))
    start_panel_stream(spark, landing, schema, out, ckpt, max_files_per_trigger=1).awaitTermination()
    final = read_stream_result(spark, out)
    assert _rows(final, S.PANEL_COLUMNS) == _rows(wide_to_quarterly(_frame(spark, FILES)), S.PANEL_COLUMNS)


def test_category_stream_counts_late_and_repeated_lines(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "trend"), str(tmp_path / "ckpt")
    schema = _frame(spark, FILES[:1]).schema
    _land(spark, FILES, landing, str(tmp_path / "stage"))
    start_category_trend_stream(spark, landing, schema, out, ckpt, max_files_per_trigger=2).awaitTermination()
    expected = wide_to_quarterly(_frame(spark, FILES)).groupBy(S.YEAR_QUARTER, S.VEHICLE_TYPE).agg(
        F.sum(S.REGISTRATIONS).alias("volume")
    )
    cols = [S.YEAR_QUARTER, S.VEHICLE_TYPE, "volume"]
    assert _rows(read_stream_result(spark, out), cols) == _rows(expected, cols)


def _forget_last_commit(ckpt, aside):
    """Takes back the last committed batch, as if the job died after its sink ran."""
    commits = os.path.join(ckpt, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.rename(os.path.join(commits, name), os.path.join(aside, f"forgotten-{name}"))


def test_category_stream_keeps_its_totals_in_the_table_alone_and_resumes(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "trend"), str(tmp_path / "ckpt")
    schema = _frame(spark, FILES[:1]).schema
    _land(spark, FILES[:2], landing, str(tmp_path / "stage"))
    start_category_trend_stream(spark, landing, schema, out, ckpt).awaitTermination()
    _forget_last_commit(ckpt, str(tmp_path))
    _land(spark, FILES[2:], landing, str(tmp_path / "stage"))
    start_category_trend_stream(spark, landing, schema, out, ckpt).awaitTermination()
    expected = wide_to_quarterly(_frame(spark, FILES)).groupBy(S.YEAR_QUARTER, S.VEHICLE_TYPE).agg(F.sum(S.REGISTRATIONS).alias("volume"))
    cols = [S.YEAR_QUARTER, S.VEHICLE_TYPE, "volume"]
    assert _rows(read_stream_result(spark, out), cols) == _rows(expected, cols)
    assert not os.path.exists(os.path.join(ckpt, "state"))  # else every batch writes a file for each shuffle partition


def test_panel_stream_keeps_its_totals_in_the_table_alone(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "panel"), str(tmp_path / "ckpt")
    _land(spark, FILES, landing, str(tmp_path / "stage"))
    start_panel_stream(spark, landing, _frame(spark, FILES[:1]).schema, out, ckpt, max_files_per_trigger=2).awaitTermination()
    assert _rows(read_stream_result(spark, out), S.PANEL_COLUMNS) == _rows(wide_to_quarterly(_frame(spark, FILES)), S.PANEL_COLUMNS)
    assert not os.path.exists(os.path.join(ckpt, "state"))


def test_incremental_merge_over_runs(spark, tmp_path):
    store = str(tmp_path / "store")
    everything = _frame(spark, FILES)
    merge_new_exports(_frame(spark, FILES[:1]), store)
    merge_new_exports(_frame(spark, FILES[:3]), store)
    # A run that stopped part-way leaves an uncommitted version folder behind.
    os.makedirs(os.path.join(store, "v=000000000099-deadbeef", "panel"))
    result = merge_new_exports(everything, store)
    assert _rows(result, S.PANEL_COLUMNS) == _rows(wide_to_quarterly(everything), S.PANEL_COLUMNS)
    again = merge_new_exports(everything, store)
    assert _rows(again, S.PANEL_COLUMNS) == _rows(wide_to_quarterly(everything), S.PANEL_COLUMNS)
    assert len(VersionedTable(spark, store, ("panel", "places", "files")).committed()) == 3


def test_stream_without_month_columns_is_an_error(spark, tmp_path):
    import pytest

    schema = spark.createDataFrame([], "maker string, vehicle_type string, year string").schema
    with pytest.raises(ValueError, match="month"):
        start_panel_stream(spark, str(tmp_path / "in"), schema, str(tmp_path / "out"), str(tmp_path / "ckpt"))


def test_merging_a_late_file_reads_only_its_export_period(spark, tmp_path):
    # made-up export times: f2 arrives last but was exported before the merged f3
    days = {"f1": "2022-05-01", "f2": "2023-05-01", "f3": "2024-05-01"}
    stamp = F.create_map(*[F.lit(x) for pair in days.items() for x in pair])[F.col("source_file")].cast("timestamp")
    path = str(tmp_path / "wide")
    _frame(spark, FILES[:3]).withColumn("exported_at", stamp).write.parquet(path)
    wide = spark.read.parquet(path)
    store = str(tmp_path / "store")
    merge_new_exports(wide.where("source_file <> 'f2'"), store)
    files = unmerged_files(wide, spark.createDataFrame([("f1",), ("f3",)], "source_file string"))
    lines = lines_of_files(wide, files)
    assert {r.source_file for r in lines.collect()} == {"f2"}
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    pushed = lines._jdf.queryExecution().executedPlan().toString().partition("PushedFilters: ")[2].partition("]")[0]
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(exported_at," in pushed and "LessThanOrEqual(exported_at," in pushed
    assert _rows(merge_new_exports(wide, store), S.PANEL_COLUMNS) == _rows(wide_to_quarterly(wide), S.PANEL_COLUMNS)


def test_a_merge_rewrites_only_the_buckets_it_changes(spark, tmp_path):
    panel = BucketedPanel(spark, str(tmp_path / "panel"), buckets=16, keep=2)
    rows = {f"M{n}": (f"M{n}", "2W", 2020, 1, float(n)) for n in range(40)}
    frame = lambda chosen: spark.createDataFrame(chosen, "maker string, vehicle_type string, year int, quarter int, registrations double")
    merge_panel_totals(panel, frame(list(rows.values())), 0)
    for batch, maker in enumerate(["M3", "M5", "M3", "M7", "M3"], 1):
        rows[maker] = (*rows[maker][:4], 100.0 * batch)
        merge_panel_totals(panel, frame([rows[maker]]), batch)
        written = panel.table.read(panel.latest(), "panel")
        assert written.select("bucket").distinct().count() == 1 and written.count() < 40
        merge_panel_totals(panel, frame([(*rows[maker][:4], -1.0)]), batch)  # a repeated batch changes nothing
        assert {tuple(r) for r in panel.read().select("maker", "vehicle_type", "year", "quarter", "registrations").collect()} == set(rows.values())
    numbers = [version.number for version in panel.table.committed()]
    assert numbers[0] == 0 and numbers[-2:] == [4, 5] and 1 not in numbers
