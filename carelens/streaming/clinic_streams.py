"""Streams over arriving clinic files: the current facility table and overload alerts.

Clinic rows arrive as files in a folder (any split, any order); both streams
read them with the declared clinic schema.  Each batch appends its own per-key
aggregates (max and min of whole rows at the winning time) to a log, and
readers merge them.  That merge is commutative and idempotent, so a late
file, a repeated delivery or a replayed batch cannot change the result, and no
facility has to stay in an executor's memory between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.operators.changes import overload_transitions
from carelens.operators.current import (
    current_from_extremes,
    extremes_by_facility,
    merged_extremes,
    normalize_clinic_rows,
    version_extremes,
    versions_from_extremes,
)
from carelens.schemas import CLINIC_ROWS
from carelens.streaming.logs import append_batch, latest_group_rows, read_log


def _clinic_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int):
    src = spark.readStream.schema(CLINIC_ROWS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    return normalize_clinic_rows(src).filter(F.col("facility_id").isNotNull())


def _run(query_writer, checkpoint: str):
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def run_current_stream(spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int = 1) -> None:
    """Merge every arrived clinic file into the current table kept under ``out_dir``.

    Processes what is available and stops; run again to pick up new files
    (progress is in ``out_dir/_checkpoint``).
    """
    rows = _clinic_stream(spark, source_dir, max_files_per_trigger)
    log = f"{out_dir}/extremes_log"
    writer = rows.writeStream.foreachBatch(lambda df, bid: append_batch(extremes_by_facility(df), log, bid))
    _run(writer, f"{out_dir}/_checkpoint")


def current_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current facility table as kept by :func:`run_current_stream`."""
    log = spark.read.parquet(f"{out_dir}/extremes_log")
    return current_from_extremes(merged_extremes(log, "facility_id"))


ALERT_COLUMNS = ["facility_id", "snapshot_at", "size_class", "consultations", "staff"]


def run_overload_alerts(spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int = 1) -> None:
    """Keep monthly versions per facility and the alerts of each touched facility.

    Every batch re-derives the alerts of the facilities it touched from their
    merged versions, so a late month that changes the order adds or retracts
    alerts.
    """
    rows = _clinic_stream(spark, source_dir, max_files_per_trigger)
    vlog = f"{out_dir}/versions_log"
    alog = f"{out_dir}/alerts_log"

    def on_batch(df: DataFrame, batch_id: int) -> None:
        append_batch(version_extremes(df, normalized=True), vlog, batch_id)
        s = df.sparkSession
        written = s.read.parquet(vlog)
        touched = written.filter(F.col("batch_id") == batch_id).select("facility_id").distinct()
        mine = written.join(touched, "facility_id", "left_semi")
        versions = versions_from_extremes(merged_extremes(mine, "facility_id", "snapshot_at"))
        alerts = overload_transitions(versions).withColumn("is_alert", F.lit(True))
        markers = touched.select(
            "facility_id",
            F.lit(None).cast("timestamp").alias("snapshot_at"),
            F.lit(None).cast("string").alias("size_class"),
            F.lit(None).cast("double").alias("consultations"),
            F.lit(None).cast("double").alias("staff"),
            F.lit(False).alias("is_alert"),
        )
        append_batch(alerts.unionByName(markers), alog, batch_id)

    writer = rows.writeStream.foreachBatch(on_batch)
    _run(writer, f"{out_dir}/_checkpoint")


def alerts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current alerts: per facility, the alert rows of the latest batch that touched it."""
    schema = T.StructType(
        [f for f in CLINIC_ROWS.fields if f.name in ALERT_COLUMNS]
        + [T.StructField("is_alert", T.BooleanType()), T.StructField("batch_id", T.LongType())]
    )
    log = read_log(spark, f"{out_dir}/alerts_log", schema)
    return latest_group_rows(log, "facility_id").filter("is_alert").select(*ALERT_COLUMNS)
