"""Current facility table, its versions over time, and load conflicts.

Monthly clinic files repeat each facility; correction files re-send rows with
a later load time.  The current record of a facility is its row with the
greatest ``snapshot_at`` and, among those, the greatest ``loaded_at``.  When
several rows share that winning key but differ, the facility is a conflict
and gets no current row.

All three tables are built with one partial-then-final aggregate per key
instead of a window over all rows: for each key we keep the largest and the
smallest whole row at the winning time.  The winners agree exactly when those
two are equal.  Max and min combine map-side, so a facility id holding a
large share of all rows never has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.cleaning import normalize_missing
from carelens.schemas import CLINIC_COLUMNS, CLINIC_VALUE_COLUMNS


def normalize_clinic_rows(rows: DataFrame) -> DataFrame:
    """NaN doubles and missing-token strings become NULL; nothing is trimmed."""
    return normalize_missing(rows.select(*CLINIC_COLUMNS))


def _packed(df: DataFrame) -> DataFrame:
    """Clinic rows with their values in one struct ``row``, built once for both extremes."""
    return df.select("facility_id", "snapshot_at", "loaded_at", F.struct(*CLINIC_VALUE_COLUMNS).alias("row"))


def _neg_micros(c: str) -> F.Column:
    return -F.unix_micros(F.col(c))


def clinic_current(rows: DataFrame, normalized: bool = False) -> DataFrame:
    """One row per exact facility_id: the latest month, then the latest load.

    Facilities whose winning rows differ get no row.  Order of input rows and
    the way they are split into loads do not matter (max and min are
    commutative and idempotent), so re-running a load changes nothing.
    """
    df = rows if normalized else normalize_clinic_rows(rows)
    return current_from_extremes(extremes_by_facility(df.filter(F.col("facility_id").isNotNull())))


def extremes_by_facility(df: DataFrame) -> DataFrame:
    """Per facility_id: the largest and smallest whole row at the latest (month, load)."""
    return _packed(df).groupBy("facility_id").agg(
        F.max(F.struct("snapshot_at", "loaded_at", "row")).alias("hi"),
        F.min(
            F.struct(
                _neg_micros("snapshot_at").alias("s"),
                _neg_micros("loaded_at").alias("l"),
                "row",
            )
        ).alias("lo"),
    )


def merged_extremes(parts: DataFrame, *keys: str) -> DataFrame:
    """One (hi, lo) per key from the extremes of several loads; merging a load twice changes nothing."""
    return parts.groupBy(*keys).agg(F.max("hi").alias("hi"), F.min("lo").alias("lo"))


def current_from_extremes(agg: DataFrame) -> DataFrame:
    """Turn per-facility (hi, lo) extremes into current rows, dropping conflicts."""
    out = agg.filter(F.col("hi.row").eqNullSafe(F.col("lo.row")))
    cols = []
    for c in CLINIC_COLUMNS:
        if c == "facility_id":
            cols.append(F.col("facility_id"))
        elif c in ("snapshot_at", "loaded_at"):
            cols.append(F.col(f"hi.{c}").alias(c))
        else:
            cols.append(F.col(f"hi.row.{c}").alias(c))
    return out.select(*cols)


def utc_instant(value) -> F.Column:
    """A timestamp literal; strings without an offset are read as UTC, whatever the session zone."""
    import datetime as _dt
    import re

    if isinstance(value, str) and not re.search(r"(Z|[+-]\d\d:?\d\d)$", value.strip()):
        value = value.strip() + "+00:00"
    if isinstance(value, _dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def clinic_as_of(rows: DataFrame, as_of) -> DataFrame:
    """The current table as it stood at ``as_of``: only rows loaded by then.

    The time filter reaches the Parquet scan as a pushed filter.
    """
    return clinic_current(rows.filter(F.col("loaded_at") <= utc_instant(as_of)))


def version_extremes(rows: DataFrame, normalized: bool = False) -> DataFrame:
    """Per (facility_id, snapshot_at): largest and smallest row at the latest load."""
    df = rows if normalized else normalize_clinic_rows(rows)
    df = df.filter(F.col("facility_id").isNotNull())
    return _packed(df).groupBy("facility_id", "snapshot_at").agg(
        F.max(F.struct("loaded_at", "row")).alias("hi"),
        F.min(F.struct(_neg_micros("loaded_at").alias("l"), "row")).alias("lo"),
    )


def clinic_versions(rows: DataFrame, normalized: bool = False) -> DataFrame:
    """One version per (facility_id, snapshot_at), latest load, conflicts dropped.

    Columns are the normalised clinic columns.  A facility has at most one
    version per monthly period, so later per-facility windows stay small.
    """
    return versions_from_extremes(version_extremes(rows, normalized))


def versions_from_extremes(ext: DataFrame) -> DataFrame:
    """Versions whose latest-load rows agree, as normalised clinic columns."""
    ok = ext.filter(F.col("hi.row").eqNullSafe(F.col("lo.row")))
    cols = []
    for c in CLINIC_COLUMNS:
        if c in ("facility_id", "snapshot_at"):
            cols.append(F.col(c))
        elif c == "loaded_at":
            cols.append(F.col("hi.loaded_at").alias(c))
        else:
            cols.append(F.col(f"hi.row.{c}").alias(c))
    return ok.select(*cols)


def clinic_history(rows: DataFrame) -> DataFrame:
    """Validity intervals: each version is valid until the facility's next version."""
    from pyspark.sql import Window

    v = clinic_versions(rows)
    w = Window.partitionBy("facility_id").orderBy("snapshot_at")
    nxt = F.lead("snapshot_at").over(w)
    return v.select(
        "facility_id",
        F.col("snapshot_at").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
        "state",
        "municipality",
        "size_class",
        "specialty",
        "consultations",
        "staff",
    )


def facility_id_conflicts(rows: DataFrame) -> DataFrame:
    """Facility months whose latest load holds more than one distinct row.

    The cheap extremes aggregate finds the conflicting months; only rows of
    those months are then de-duplicated and counted.
    """
    norm = normalize_clinic_rows(rows).filter(F.col("facility_id").isNotNull())
    ext = version_extremes(norm, normalized=True)
    bad = ext.filter(~F.col("hi.row").eqNullSafe(F.col("lo.row"))).select(
        "facility_id", "snapshot_at", F.col("hi.loaded_at").alias("loaded_at")
    )
    winners = norm.join(bad, ["facility_id", "snapshot_at", "loaded_at"], "left_semi")
    return (
        winners.distinct()
        .groupBy("facility_id", "snapshot_at")
        .agg(F.count(F.lit(1)).alias("n_distinct"))
    )
