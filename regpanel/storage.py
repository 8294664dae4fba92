"""Locations for tables the jobs write: under the session's checkpoint directory.

On a cluster ``spark.checkpoint.dir`` names a shared folder every executor can reach;
jobs read it from the session and never fall back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; jobs write their tables and stream state under it"
        )
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a job writing ``name``."""
    return f"{checkpoint_root(spark)}/regpanel/{name}-{uuid.uuid4().hex}"


def stable_location(spark: SparkSession, name: str, key: str) -> str:
    """The same folder path for every run of job ``name`` on input ``key``.

    Jobs that continue from their previous run (such as incremental merges) keep their
    state here.
    """
    import hashlib

    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/regpanel/{name}/{digest}"


def materialize(df, name: str):
    """Writes ``df`` to a new folder under the checkpoint directory and returns it read back.

    Used where later steps must see exactly the same rows twice (for example values
    tagged with the partition they landed in): the stored copy is fixed, and the lineage
    ends there.
    """
    spark = df.sparkSession
    location = fresh_location(spark, name)
    df.write.mode("errorifexists").parquet(location)
    return spark.read.parquet(location)
