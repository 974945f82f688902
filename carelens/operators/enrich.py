"""Join current facilities to municipal statistics by state and municipality name.

Municipal statistics are a fixed-size table (one row per municipality and
vintage, a few thousand at most), so it is broadcast; the facility side never
shuffles.  Names are compared exactly and a NULL name matches a NULL name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.cleaning import normalize_missing
from carelens.functions.labels import nse_group
from carelens.schemas import CLINIC_COLUMNS, MUNICIPAL_COLUMNS

MUNICIPAL_FIGURES = [c for c in MUNICIPAL_COLUMNS if c not in ("state_name", "municipality_name")]


def municipal_clean(stats: DataFrame) -> DataFrame:
    """Municipal statistics with NaN figures read as NULL; names untouched."""
    return normalize_missing(stats.select(*MUNICIPAL_COLUMNS), strings=False)


def with_nse_group(df: DataFrame) -> DataFrame:
    return df.withColumn("nse_group", nse_group(F.col("nse")))


def _name_match(left: DataFrame, right: DataFrame):
    return left["state"].eqNullSafe(right["state_name"]) & left["municipality"].eqNullSafe(
        right["municipality_name"]
    )


def enrich_facilities(current: DataFrame, stats: DataFrame) -> DataFrame:
    """Inner join on exact names; each matching municipal row yields one output row."""
    left = with_nse_group(current)
    right = F.broadcast(municipal_clean(stats))
    joined = left.join(right, _name_match(left, right), "inner")
    return joined.select(*[left[c] for c in CLINIC_COLUMNS], left["nse_group"], *[right[c] for c in MUNICIPAL_FIGURES])


def enrich_unmatched(current: DataFrame, stats: DataFrame) -> DataFrame:
    """Current facilities that no municipal row matches, so they drop out of the join."""
    right = F.broadcast(stats.select("state_name", "municipality_name"))
    return current.join(right, _name_match(current, right), "left_anti").select(
        "facility_id", "state", "municipality"
    )


def municipal_key_duplicates(stats: DataFrame) -> DataFrame:
    """Name pairs listed more than once, with row and distinct-row counts."""
    per_row = stats.groupBy(*MUNICIPAL_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy("state_name", "municipality_name")
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("rows") > 1)
    )
