"""Alerts for registration offices that stop reporting, raised while export files stream in.

Time is what the exports say: the clock is the latest ``exported_at`` so far. Every batch of
files commits one version of a table: when each office was last heard from, the clock, and the
alerts that this batch raised. A batch repeated after a stop finds its version and does nothing,
so no alert is lost or repeated, whatever the batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from regpanel.functions import is_present, trim_unicode
from regpanel.streaming.versioned import VersionedTable

OFFICE = ["office_id", "office_code"]
STATE_SCHEMA = "office_id bigint, office_code string, heard timestamp, alerted boolean, first timestamp, clock timestamp"
PARTS = ("alerts", "offices")


def _start_of(day: Column) -> Column:
    """The first moment of a date in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400)


def office_alerts(lines: DataFrame, register: DataFrame, before: DataFrame, silent_days: int) -> tuple[DataFrame, DataFrame]:
    """The alerts that new export lines raise, and the offices' state after them.

    ``before`` is the state so far (``STATE_SCHEMA``). An office that hears nothing for
    ``silent_days`` gets an alert once the clock has passed that time, and the next one only after
    it was heard from again. A registered office counts as heard from when exports began or it
    opened, if that was later. None is due after it closed.
    """
    times = lines.select(trim_unicode("office_code").alias("office_code"), F.col("exported_at").alias("time")).distinct()
    now = before.select("first", "clock").union(times.select("time", "time"))
    now = now.agg(F.min("first").alias("first"), F.max("clock").alias("clock"))
    first, clock = now.select("first").scalar(), now.select("clock").scalar()

    listed = register.select("office_id", trim_unicode("office_code").alias("office_code"), "opened_on", "closed_on")
    codes = times.select("office_code").union(before.where("office_id IS NULL").select("office_code")).where(is_present("office_code"))
    unlisted = codes.distinct().join(listed, "office_code", "left_anti")
    offices = listed.withColumn("start", F.greatest(first, _start_of(F.col("opened_on")))).drop("opened_on")
    nothing = lambda kind: F.lit(None).cast(kind)
    offices = offices.unionByName(
        unlisted.select(nothing("bigint").alias("office_id"), "office_code", nothing("date").alias("closed_on"), nothing("timestamp").alias("start"))
    )
    known = before.select(F.col("office_id").alias("id"), F.col("office_code").alias("code"), "heard", "alerted")
    same = F.col("office_id").eqNullSafe(F.col("id")) & (F.col("office_code") == F.col("code"))
    offices = offices.join(known, same, "left").select(
        *OFFICE, "closed_on", F.coalesce("heard", "start").alias("heard"), F.coalesce("alerted", F.lit(False)).alias("alerted")
    )

    heard = offices.join(times, "office_code").where(F.col("heard").isNull() | (F.col("time") > F.col("heard")))
    heard = heard.select(*OFFICE, "closed_on", "time", F.lit(False).alias("alerted"))
    heard = heard.union(offices.where("heard IS NOT NULL").select(*OFFICE, "closed_on", F.col("heard"), "alerted"))
    in_time = Window.partitionBy(*OFFICE).orderBy("time")
    due = F.timestamp_micros(F.unix_micros("time") + silent_days * 86_400_000_000)
    silences = heard.withColumns({"next": F.lead("time").over(in_time), "due_at": due})
    due_day = F.date_from_unix_date(F.floor(F.unix_seconds("due_at") / 86_400).cast("int"))
    passed = (F.coalesce("next", clock) > F.col("due_at")) & (F.col("closed_on").isNull() | (due_day <= F.col("closed_on")))
    silences = silences.withColumn("raised", passed)
    alerts = silences.where("raised AND NOT alerted").select(*OFFICE, F.col("time").alias("silent_since"), "due_at")
    after = silences.where("next IS NULL").select(
        *OFFICE, F.col("time").alias("heard"), F.expr("alerted OR raised").alias("alerted"), first.alias("first"), clock.alias("clock")
    )
    return alerts, after


def start_office_alerts(
    spark: SparkSession,
    source: str,
    schema: StructType,
    register: DataFrame,
    location: str,
    checkpoint: str,
    silent_days: int = 400,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Raises alerts into the table at ``location`` as wide export files land in ``source``, oldest first.

    ``available_now`` processes every file present and stops; otherwise the query keeps running.
    """
    table = VersionedTable(spark, location, parts=PARTS)
    files = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        latest = table.latest()
        if latest is not None and latest.number >= batch_id:
            return
        before = table.read(latest, "offices") if latest else spark.createDataFrame([], STATE_SCHEMA)
        times = batch.distinct().persist()  # read many times below, and far fewer rows than lines
        try:
            alerts, after = office_alerts(times, register, before, silent_days)
            table.write(batch_id, {"alerts": alerts, "offices": after})
        finally:
            times.unpersist()

    writer = files.select("office_code", "exported_at").writeStream.foreachBatch(raise_alerts).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def raised_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Every alert raised so far: ``office_id``, ``office_code``, ``silent_since`` and ``due_at``."""
    versions = VersionedTable(spark, location, parts=PARTS).committed()
    schema = "office_id bigint, office_code string, silent_since timestamp, due_at timestamp"
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{version.path}/alerts" for version in versions])
