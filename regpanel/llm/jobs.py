"""Applies the corpus operators to the tables of a folder.

Every job takes ``(spark, tables_dir)`` and reads whole tables stored there as Parquet.
Digest columns (counts and SHA-256 sums) let two runs be compared without keeping texts.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regpanel.llm.byte_pairs import decode_ids, encode_texts
from regpanel.llm.decontamination import find_contamination
from regpanel.llm.license_scan import find_licenses
from regpanel.llm.line_dedup import drop_repeated_lines
from regpanel.llm.packing import pack_documents
from regpanel.llm.secret_scan import find_secrets
from regpanel.llm.simhash import near_duplicates
from regpanel.llm.token_histogram import context_limits, length_histogram
from regpanel.llm.toxicity import classify_toxicity
from regpanel.llm.vector_search import nearest_vectors

#: Context lengths that models are commonly trained with.
USUAL_LIMITS = tuple(1 << power for power in range(9, 21))


def tokenizer_file(name: str) -> bytes:
    """A tokenizer file of the folder that TOKENIZER_DIR names, read once by the driver."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _span_list(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts of the known forms, their digest, and all spans."""
    found = find_secrets(_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        _sha256(_span_list("known")).alias("base_sha256"),
        _span_list("spans").alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings closest to every fiftieth one, searched among all rows."""
    embeddings = _table(spark, tables_dir, "embeddings")
    return nearest_vectors(embeddings, embeddings.filter("vec_id % 50 = 0"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    pieces = pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json").decode())
    digest = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset")


def toxicity_scores(documents: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """Scores documents, named by ``key``, for junk and then for toxicity, the categories in the labels table."""
    junk = (1 - F.col("quality")).alias("junk")
    return classify_toxicity(documents, labels.select("doc_id", junk, "toxic"), ["junk", "toxic"], key=key)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability and decision per category for every document."""
    return toxicity_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices in every document."""
    return find_licenses(_table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which items."""
    found = find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    items = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(items).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without lines that earlier documents hold."""
    kept = drop_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens that each context limit keeps, over all documents, usual limits included."""
    histogram = length_histogram(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return context_limits(histogram, USUAL_LIMITS)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document by a byte-level vocabulary, and the text that they decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = encode_texts(_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    encoded = encoded.withColumns({"n_tokens": (F.length("ids") / 4).cast("long"), "ids_sha256": F.sha2("ids", 256)})
    decoded = decode_ids(encoded, ranks)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
