"""The quarterly panel stored once per version of the wide export.

Every analysis starts from the panel, and building it means parsing every exported
line. The store builds it once per version of the input — identified by the paths,
sizes and modification times of the input files — writes it under the checkpoint
directory, and lets every later job read the stored rows. A changed or added export
file changes the fingerprint, so a stale panel is never served. The stored panel is
also where a job's lineage stops: losing an executor later never re-parses the raw
lines.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regpanel import schema as S
from regpanel.operators.ingest import wide_to_quarterly
from regpanel.sinks.tables import cast_panel
from regpanel.sources.tables import read_export
from regpanel.storage import checkpoint_root
from regpanel.streaming.versioned import VersionedTable

# Part of the fingerprint: a new value invalidates panels built by earlier definitions.
PANEL_DEFINITION = "quarterly-panel-2"
# Session setting naming the folder of stored panels (default: under the checkpoint directory).
STORE_SETTING = "regpanel.panel.store"


def input_fingerprint(spark: SparkSession, path: str, definition: str = PANEL_DEFINITION) -> str:
    """A digest of the data files under ``path`` (names, sizes and modification times)
    and of ``definition``; a missing path digests as missing. File contents are not read."""
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
        state = F.xxhash64("path", "length", "modificationTime")
        found = files.agg(F.count("*"), F.sum(state.cast("decimal(20,0)")), F.bit_xor(state)).first()
    except AnalysisException:
        found = ("missing",)
    return hashlib.sha256(repr((definition, path, *found)).encode("utf-8")).hexdigest()[:32]


def stored_result(spark: SparkSession, name: str, inputs: list[str], build, definition: str) -> DataFrame:
    """The result of ``build()`` over ``inputs``, built on first use and stored under the
    panel store, keyed by the inputs' fingerprints and ``definition``."""
    root = spark.conf.get(STORE_SETTING, None) or f"{checkpoint_root(spark)}/regpanel/panel-store"
    key = hashlib.sha256("|".join(input_fingerprint(spark, p, definition) for p in inputs).encode("utf-8")).hexdigest()[:32]
    table = VersionedTable(spark, f"{root}/{name}-{key}")
    version = table.latest()
    if version is None:
        version = table.write(1, {"data": build()})
    return table.read(version)


def stored_panel(spark: SparkSession, wide_path: str, fmt: str = "parquet", store_root: str | None = None) -> DataFrame:
    """The panel of the wide export at ``wide_path``, built and stored on first use."""
    root = store_root or spark.conf.get(STORE_SETTING, None) or f"{checkpoint_root(spark)}/regpanel/panel-store"
    table = VersionedTable(spark, f"{root}/{input_fingerprint(spark, wide_path)}")
    version = table.latest()
    if version is None:
        panel = wide_to_quarterly(read_export(spark, wide_path, fmt))
        version = table.write(1, {"data": panel})
    return cast_panel(table.read(version)).select(*S.PANEL_COLUMNS)


# Part of the fingerprint of stored loaded panels.
LOADED_DEFINITION = "loaded-panel-2"


def stored_loaded_panel(spark: SparkSession, quarterly_path: str, wide_path: str, fmt: str = "parquet") -> DataFrame:
    """The loaded panel (precomputed when readable, else built from the wide export),
    stored once per version of both inputs."""
    from regpanel.sources.panel import LOADED_PANEL_TYPES, load_panel

    stored = stored_result(
        spark,
        "loaded",
        [quarterly_path, wide_path],
        lambda: load_panel(spark, quarterly_path, wide_path, fmt),
        LOADED_DEFINITION,
    )
    return stored.select(*[stored[name].cast(kind).alias(name) for name, kind in LOADED_PANEL_TYPES])
