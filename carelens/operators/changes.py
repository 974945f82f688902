"""Facility changes over monthly versions.

Versions come from :func:`carelens.operators.current.clinic_versions`: one
row per facility and monthly period.  A facility has at most one version per
period, so per-facility windows here are bounded by the number of periods,
not by the number of raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.labels import overloaded


def _by_facility():
    return Window.partitionBy("facility_id").orderBy("snapshot_at")


def size_class_changes(versions: DataFrame) -> DataFrame:
    """Consecutive versions whose size_class differs (NULL differs from a value)."""
    w = _by_facility()
    v = versions.select(
        "facility_id",
        "snapshot_at",
        "size_class",
        F.lag("size_class").over(w).alias("old_size_class"),
        F.lag("snapshot_at").over(w).alias("_prev_at"),
    )
    return v.filter(F.col("_prev_at").isNotNull() & ~F.col("old_size_class").eqNullSafe(F.col("size_class"))).select(
        "facility_id",
        F.col("snapshot_at").alias("changed_at"),
        "old_size_class",
        F.col("size_class").alias("new_size_class"),
    )


def overload_transitions(versions: DataFrame) -> DataFrame:
    """Versions that are overloaded while the facility's previous version is not."""
    w = _by_facility()
    flag = overloaded(F.col("size_class"), F.col("consultations"), F.col("staff"))
    v = versions.select("facility_id", "snapshot_at", "size_class", "consultations", "staff", flag.alias("_over"))
    v = v.withColumn("_prev", F.lag("_over").over(w))
    return v.filter(F.col("_over") & F.col("_prev").isNotNull() & ~F.col("_prev")).select(
        "facility_id", "snapshot_at", "size_class", "consultations", "staff"
    )


def monthly_trend(versions: DataFrame) -> DataFrame:
    """Versions and total consultations per monthly period and state."""
    return (
        versions.filter(F.col("state").isNotNull())
        .groupBy("snapshot_at", "state")
        .agg(
            F.count(F.lit(1)).alias("n_facilities"),
            F.coalesce(F.sum("consultations"), F.lit(0.0)).alias("total_consultations"),
        )
    )


def late_row_report(rows: DataFrame, lateness_days: int = 7) -> DataFrame:
    """Per source file: rows, first and last load, and rows loaded after month + lateness."""
    # Whole days of 86,400 s on the instants, independent of the session time zone.
    late = F.unix_micros("loaded_at") > F.unix_micros("snapshot_at") + F.lit(int(lateness_days * 86_400_000_000))
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
    )


def facility_churn(versions: DataFrame) -> DataFrame:
    """Per file period and state: facilities present, newly present and gone.

    Periods are the distinct snapshot_at values of the versions (one per
    monthly file), so no calendar arithmetic is involved.  A facility is new
    in a period when it has no version in the previous period (every facility
    is new in the first); it is gone in a period when it had a version in
    the previous period and has none now, counted under its last state.
    """
    periods = versions.select("snapshot_at").distinct()
    order = Window.orderBy("snapshot_at")
    periods = periods.select(
        "snapshot_at", F.lag("snapshot_at").over(order).alias("_prev_p"), F.lead("snapshot_at").over(order).alias("_next_p")
    )
    w = _by_facility()
    v = versions.select(
        "facility_id",
        "snapshot_at",
        "state",
        F.lag("snapshot_at").over(w).alias("_prev"),
        F.lead("snapshot_at").over(w).alias("_next"),
    ).join(periods, "snapshot_at")
    present = v.select(
        "snapshot_at",
        "state",
        F.lit(1).alias("present"),
        F.when(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.col("_prev_p")), F.lit(1))
        .otherwise(F.lit(0))
        .alias("new"),
        F.lit(0).alias("gone"),
    )
    gone = v.filter(
        F.col("_next_p").isNotNull() & (F.col("_next").isNull() | (F.col("_next") != F.col("_next_p")))
    ).select(F.col("_next_p").alias("snapshot_at"), "state", F.lit(0).alias("present"), F.lit(0).alias("new"), F.lit(1).alias("gone"))
    both = present.unionByName(gone).filter(F.col("state").isNotNull())
    return both.groupBy("snapshot_at", "state").agg(
        F.sum("present").cast("bigint").alias("n_facilities"),
        F.sum("new").cast("bigint").alias("n_new"),
        F.sum("gone").cast("bigint").alias("n_gone"),
    )
