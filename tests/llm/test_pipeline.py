"""Pipeline stages keep and drop rows by their own text, whatever their ids."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline

from .corpus import prose

PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


def test_filters_judge_rows_without_or_with_repeated_ids(spark, tmp_path):
    # "grobian" is a made-up insult that marks toxic texts
    toxic = lambda i: f"{prose(i, 30)} grobian {prose(i + 1, 10)}"
    rows = [(i, toxic(i) if i % 3 == 0 else prose(i, 40)) for i in range(1, 121)]
    labels = [(i, 1, int(i % 3 == 0)) for i in range(1, 121)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    odd = [(None, toxic(500)), (None, "clean " + prose(501, 40)), (900, toxic(502)), (900, "clean " + prose(503, 40))]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string")
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()
    assert not [r for r in kept if "grobian" in r.text]
    assert sorted(r.doc_id or 0 for r in kept if r.text.startswith("clean")) == [0, 900]

    items = [(1, PASSAGE), (2, "clean"), (3, "Clean, x!")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    odd = [(None, f"x {PASSAGE}"), (None, "clean x"), (7, f"{PASSAGE} y"), (7, "clean")]
    docs = spark.createDataFrame(odd, "doc_id long, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "clean x"), (7, "clean")]


def test_one_row_of_every_group_stays_whatever_its_id(spark):
    copy, near = prose(1, 300), prose(2, 4_000)
    rows = [(1, copy), (1, copy), (None, copy), (None, copy), (7, near), (None, near + " end"), (7, prose(3, 50)), (8, ""), (9, None)]
    docs = spark.createDataFrame([(*row, 5) for row in rows], "doc_id long, text string, row_key int")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    texts = [row.text or "" for row in kept.collect()]
    assert len(texts) == 4 and {copy, prose(3, 50), ""} < set(texts) and len(set(texts)) == 4


def test_lines_go_and_texts_left_empty_with_them(spark):
    line = "a line that two documents hold"
    rows = [(1, line, 30), (2, f"{line}\nand more", 0), (3, line, 30), (4, "", 0), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    kept = {row.doc_id: (row.text, row.n_chars) for row in corpus_pipeline.drop_lines(spark, docs, "").collect()}
    assert kept == {1: (line, 30), 2: ("and more", 8), 4: ("", 0), 5: ("", 0)}


def test_all_stages_in_turn(spark, tmp_path):
    texts = {i: f"{prose(i, 80)} grobian {prose(i + 500, 20)}" if i % 4 == 0 else prose(i, 100) for i in range(1, 121)}
    texts = {i: text.replace("\n", " ") for i, text in texts.items()}
    labels = [(i, 1, int(i % 4 == 0)) for i in texts]
    texts |= {201: texts[1], 202: f"{prose(600, 50)} {PASSAGE} {prose(601, 50)}", 203: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn(
        "n_chars", F.length("text").cast("long")).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in pieces} == {i for i in texts if i % 4 and i not in (201, 202)}
    for doc_id in {row.doc_id for row in pieces}:
        own = [row for row in pieces if row.doc_id == doc_id]
        assert sum(row.length for row in own) == own[0].doc_tokens
