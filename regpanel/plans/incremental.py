"""The incremental panel merge as a job over the exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regpanel.plans.inputs import PANEL_CTE, WIDE
from regpanel.sources.tables import read_table
from regpanel.storage import stable_location
from regpanel.streaming.incremental import merge_new_exports


def incremental_panel_merge(spark: SparkSession, tables_dir: str, store_location: str | None = None) -> DataFrame:
    """Merges export files not merged by an earlier run into the stored panel and returns it.

    The store defaults to one folder per input under the checkpoint directory, so
    repeated runs continue where the previous one stopped.
    """
    store = store_location or stable_location(spark, "incremental-panel-buckets", tables_dir)
    return merge_new_exports(read_table(spark, tables_dir, WIDE), store)


INCREMENTAL_PANEL_MERGE_SQL = "WITH " + PANEL_CTE + " SELECT * FROM p"
