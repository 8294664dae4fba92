"""CSV sources: text columns, missing-value tokens, and the same panel as from Parquet."""

from __future__ import annotations

import pytest

from regpanel.operators.ingest import clean_quarterly, wide_to_quarterly
from regpanel.sources.monthly import load_monthly_metrics
from regpanel.sources.panel import PanelUnavailableError, load_panel
from regpanel.sources.tables import read_export
from tests.fixtures import QUARTERLY_DIRTY_HEADER, QUARTERLY_DIRTY_ROWS, WIDE_DIRTY_HEADER, WIDE_DIRTY_ROWS


def _write_csv(path, header, rows):
    import csv

    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        for r in rows:
            w.writerow(["" if v is None else v for v in r])


def test_wide_csv_gives_the_fixture_panel(spark, tmp_path):
    path = str(tmp_path / "wide.csv")
    # Made-up line whose maker is a missing-value token: dropped like a blank maker.
    _write_csv(path, WIDE_DIRTY_HEADER, WIDE_DIRTY_ROWS + [["NA", "2W", "2023", "1", "1", "1", "1", "1", "1", "6"]])
    panel = wide_to_quarterly(read_export(spark, path, "csv"))
    assert panel.count() == 20
    assert panel.where("maker = 'NA'").count() == 0


def test_quarterly_csv_and_fallback(spark, tmp_path):
    q = str(tmp_path / "quarterly.csv")
    w = str(tmp_path / "wide.csv")
    _write_csv(q, QUARTERLY_DIRTY_HEADER, QUARTERLY_DIRTY_ROWS)
    _write_csv(w, WIDE_DIRTY_HEADER, WIDE_DIRTY_ROWS)
    assert clean_quarterly(read_export(spark, q, "csv")).count() == 3
    assert load_panel(spark, q, w, fmt="csv").count() == 3
    assert load_panel(spark, str(tmp_path / "none.csv"), w, fmt="csv").count() == 20


def test_monthly_csv(spark, tmp_path):
    path = str(tmp_path / "monthly.csv")
    _write_csv(path, ["date", "maker", "registrations"], [["2023-01-01", "A", "5"], ["junk", "B", "NA"], ["", "C", "1"]])
    rows = load_monthly_metrics(read_export(spark, path, "csv")).collect()
    assert len(rows) == 3 and sum(r.date is not None for r in rows) == 1


def test_stored_loaded_panel_follows_its_inputs(spark, small_dir, tmp_path):
    import os
    import shutil

    from regpanel.sources.panel_store import stored_loaded_panel

    wide = f"{small_dir}/registrations_wide.parquet"
    quarterly = str(tmp_path / "quarterly.parquet")
    fallback = stored_loaded_panel(spark, quarterly, wide)
    assert fallback.where("line_no IS NOT NULL").count() == 0
    source = f"{small_dir}/growth_quarterly.parquet"
    if os.path.isdir(source):
        shutil.copytree(source, quarterly)
    else:
        shutil.copy(source, quarterly)
    preferred = stored_loaded_panel(spark, quarterly, wide)
    assert preferred.where("line_no IS NULL").count() == 0
    assert preferred.count() == clean_quarterly(spark.read.parquet(quarterly)).count()


def test_csv_cells_may_hold_line_breaks(spark, tmp_path):
    path = str(tmp_path / "lines.csv")
    _write_csv(path, ["maker", "year"], [["ACME\nWORKS", "2023"], ["B", "2022"]])
    assert {tuple(r) for r in read_export(spark, path, "csv").collect()} == {("ACME\nWORKS", "2023"), ("B", "2022")}


def test_corrupt_inputs_fall_back_or_are_named(spark, small_dir, tmp_path):
    broken, other = tmp_path / "broken.parquet", tmp_path / "other.parquet"
    # deliberately corrupt files
    broken.write_bytes(b"PAR1 not a table PAR1")
    other.write_bytes(b"no footer")
    panel = load_panel(spark, str(broken), f"{small_dir}/registrations_wide.parquet")
    assert panel.count() > 0 and panel.where("line_no IS NOT NULL").count() == 0
    with pytest.raises(PanelUnavailableError) as failure:
        load_panel(spark, str(broken), str(other))
    assert "broken.parquet" in str(failure.value) and "other.parquet" in str(failure.value)


def test_one_corrupt_file_among_several_falls_back(spark, small_dir, tmp_path):
    from regpanel.sources.panel_store import stored_loaded_panel

    folder, wide = tmp_path / "quarterly.parquet", f"{small_dir}/registrations_wide.parquet"
    spark.read.parquet(f"{small_dir}/growth_quarterly.parquet").repartition(4).write.parquet(str(folder))
    assert load_panel(spark, str(folder), wide).where("line_no IS NULL").count() == 0
    part = sorted(folder.glob("part-*"))[2]
    content = bytearray(part.read_bytes())
    content[4 : len(content) // 2] = bytes(len(content) // 2 - 4)  # deliberately corrupt pages; the footer stays
    part.write_bytes(content)
    (folder / f".{part.name}.crc").unlink()
    expected = sorted(map(str, wide_to_quarterly(spark.read.parquet(wide)).select("maker", "year_quarter").collect()))
    for panel in (load_panel(spark, str(folder), wide), stored_loaded_panel(spark, str(folder), wide)):
        assert panel.where("line_no IS NOT NULL").count() == 0
        assert sorted(map(str, panel.select("maker", "year_quarter").collect())) == expected
