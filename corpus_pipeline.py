"""Turns the documents table into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before kept.
``run`` stores every stage's result as Parquet under spark.checkpoint.dir.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regpanel.llm.arrow import unused_name
from regpanel.llm.decontamination import find_contamination
from regpanel.llm.jobs import tokenizer_file, toxicity_scores
from regpanel.llm.line_dedup import drop_repeated_lines
from regpanel.llm.packing import pack_documents
from regpanel.llm.simhash import near_duplicates
from regpanel.storage import materialize

#: A passage of so many words counts as copied; benchmark items with fewer may be everyday phrases.
PASSAGE_WORDS = 10
WORD = r"[A-Za-z0-9\x{80}-\x{10FFFF}]+"


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a unique key, stored so that every read sees the same keys, and the key's column."""
    key = unused_name(docs.columns, "row_key")
    return materialize(docs.withColumn(key, F.monotonically_increasing_id()), "corpus-numbered"), key


def by_key(rows: DataFrame, key: str) -> DataFrame:
    """The texts named by their row's key, for operators that name documents by ``doc_id``."""
    return rows.select(F.col(key).alias("doc_id"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier chain does not call toxic, each row judged by its own text."""
    rows, key = numbered(docs)
    scores = toxicity_scores(rows, spark.read.parquet(f"{tables_dir}/labels.parquet"), key=key)
    return rows.join(scores.filter("toxic").select(key), key, "left_anti").select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that an earlier document holds; those left without text go."""
    kept = drop_repeated_lines(docs).filter(r"n_dropped = 0 OR text RLIKE r'\S'")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of every near-duplicate group, whatever the ids of its rows."""
    rows, key = numbered(docs)
    first = near_duplicates(by_key(rows, key)).filter("doc_id = component_id").select(F.col("doc_id").alias(key))
    return rows.join(first, key, "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item, each row judged by its own text.

    Items shorter than a passage reject no document, as clean texts hold short phrases too.
    """
    rows, key = numbered(docs)
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    passages = benchmark.filter(F.size(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))) >= PASSAGE_WORDS)
    found = find_contamination(by_key(rows, key), passages, PASSAGE_WORDS)
    hits = found.filter("size(spans) > 0").select(F.col("doc_id").alias(key))
    return rows.join(hits, key, "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The remaining documents as sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json").decode())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the packed sequences."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
