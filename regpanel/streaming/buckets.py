"""A stored panel in buckets of whole series, of which a merge rewrites only those it changes.

Every committed version holds the rows of the buckets it changed (``panel``) and, for every
bucket, the number of the version that has its current rows (``places``). Reading joins the
buckets together from their versions; a merge reads and writes the changed ones alone.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regpanel import schema as S
from regpanel.operators.ingest import rebuild_series
from regpanel.streaming.versioned import Version, VersionedTable

BUCKET = "bucket"
PANEL, PLACES = "panel", "places"


class BucketedPanel:
    """The panel at ``location``; ``also`` names further parts that every version holds whole.

    ``buckets`` is the number of buckets of a new table and must stay the same. With ``keep``, the
    versions written through this object are removed once none of the last ``keep`` needs them.
    """

    def __init__(self, spark: SparkSession, location: str, also: tuple[str, ...] = (), buckets: int = 256, keep: int | None = None):
        self.spark, self.buckets, self.keep = spark, buckets, keep
        self.table = VersionedTable(spark, location, parts=(PANEL, PLACES, *also))
        self._needed: list[tuple[Version, set[int]]] = []

    def latest(self) -> Version | None:
        return self.table.latest()

    def _places(self, latest: Version | None) -> dict[int, int]:
        """The version number that holds each bucket; at most ``buckets`` entries."""
        return dict(map(tuple, self.table.read(latest, PLACES).select(BUCKET, "version").collect())) if latest else {}

    def _rows(self, places: dict[int, int]) -> DataFrame:
        paths, by_version = {version.number: version for version in self.table.committed()}, defaultdict(list)
        for bucket, number in places.items():
            by_version[number].append(bucket)
        frames = [
            self.table.read(paths[number], PANEL).where(F.col(BUCKET).isin(buckets)).select(*S.PANEL_COLUMNS)
            for number, buckets in sorted(by_version.items())
        ]
        return reduce(DataFrame.unionByName, frames) if frames else self.spark.createDataFrame([], S.PANEL_DDL)

    def read(self) -> DataFrame:
        """The current panel."""
        return self._rows(self._places(self.latest()))

    def merge(self, number: int, changed: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], **also: DataFrame) -> Version:
        """Commits version ``number`` with the quarter totals in ``changed`` merged in.

        ``combine`` gets the stored and the changed totals, both of whole buckets, and returns one
        total per panel key, partitioned by series. Growth is then computed on that partitioning.
        """
        bucket = F.pmod(F.xxhash64(*S.SERIES_KEYS), F.lit(self.buckets)).cast("int")
        places = self._places(self.latest())
        touched = [row[0] for row in changed.select(bucket.alias(BUCKET)).distinct().collect()]
        stored = self._rows({b: version for b, version in places.items() if b in set(touched)})
        totals = combine(stored.select(*S.PANEL_KEYS, S.REGISTRATIONS), changed)
        panel = rebuild_series(totals).withColumn(BUCKET, bucket).sortWithinPartitions(BUCKET)
        places |= dict.fromkeys(touched, number)
        listed = self.spark.createDataFrame(sorted(places.items()), f"{BUCKET} int, version long").coalesce(1)
        version = self.table.write(number, {PANEL: panel, PLACES: listed, **also})
        self._forget(version, set(places.values()))
        return version

    def _forget(self, version: Version, needed: set[int]) -> None:
        self._needed.append((version, needed))
        if self.keep:
            still = set().union(*(numbers | {v.number} for v, numbers in self._needed[-self.keep :]))
            for old, _ in [entry for entry in self._needed if entry[0].number not in still]:
                self.table.remove(old)
            self._needed = [entry for entry in self._needed if entry[0].number in still]
