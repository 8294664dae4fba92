"""Exact token counts of a corpus for every context limit, from one histogram of lengths."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regpanel.llm.arrow import map_rows
from regpanel.llm.tokens import byte_level_encoder
from regpanel.storage import materialize

#: Lengths per band of the two-level running sums.
BAND = 256


def length_histogram(documents: DataFrame, rank_file: bytes) -> DataFrame:
    """Documents per encoded length: ``tokens`` and ``documents``.

    A null or empty text has 0 tokens. Repeated rows count as often as they occur; other
    columns are ignored. Only counts per distinct length are shuffled; they are stored under
    spark.checkpoint.dir, so reading them again does not encode the texts again.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(rank_file)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = byte_level_encoder(ranks.value)
        for batch in batches:
            for text in batch.column(0):
                yield (len(encoder.encode(text.as_py() or "")),)

    lengths = map_rows(documents.select(F.col("text").cast("string")), counts, "tokens long")
    return materialize(lengths.groupBy("tokens").agg(F.count("*").alias("documents")), "length-histogram")


def context_limits(histogram: DataFrame, limits: Sequence[int] = ()) -> DataFrame:
    """What each context limit keeps and cuts, for every length that occurs and all given ``limits``.

    Columns: ``context_limit``; ``documents`` of exactly that length; ``documents_longer``;
    ``quantile``, the share of documents that fit whole; ``tokens_kept`` when each document
    is cut at the limit; ``tokens_cut``. Between two rows ``documents_longer`` and ``quantile``
    stay as they are at the lower one, and the token sums change evenly with the limit. An empty
    histogram gives no rows.

    Sums over greater lengths run inside bands of lengths, and a band's own sum over the
    bands above it is added, so no task has to sort all lengths.
    """
    if limits:
        spark = histogram.sparkSession
        asked = spark.createDataFrame([(int(limit), 0) for limit in set(limits)], "tokens long, documents long")
        asked = asked.join(histogram.limit(1).select(F.lit(1).alias("any")), F.col("any").isNotNull()).drop("any")
        histogram = histogram.select("tokens", "documents").union(asked).groupBy("tokens").agg(F.sum("documents").alias("documents"))
    banded = histogram.select(
        "tokens",
        "documents",
        (F.col("tokens") * F.col("documents")).alias("volume"),
        F.floor(F.col("tokens") / BAND).alias("band"),
    )
    above = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = banded.groupBy("band").agg(F.sum("documents").alias("d"), F.sum("volume").alias("v"))
    bands = bands.select(
        "band",
        F.coalesce(F.sum("d").over(above), F.lit(0)).alias("documents_above"),
        F.coalesce(F.sum("v").over(above), F.lit(0)).alias("volume_above"),
    )
    longer = Window.partitionBy("band").orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    suffix = banded.join(bands, "band").select(
        F.col("tokens").alias("context_limit"),
        "documents",
        (F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("documents_above")).alias("documents_longer"),
        (F.coalesce(F.sum("volume").over(longer), F.lit(0)) + F.col("volume_above")).alias("volume_longer"),
    )
    totals = banded.agg(F.sum("documents").alias("documents"), F.sum("volume").alias("volume"))
    documents, volume = totals.select("documents").scalar(), totals.select("volume").scalar()
    cut = F.col("volume_longer") - F.col("context_limit") * F.col("documents_longer")
    return suffix.select(
        "context_limit",
        "documents",
        "documents_longer",
        (1 - F.col("documents_longer") / documents).alias("quantile"),
        (volume - cut).alias("tokens_kept"),
        cut.alias("tokens_cut"),
    )
