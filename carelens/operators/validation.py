"""Row checks with quarantine: clinic rows and census-zone geometry.

Repeated rows are found by grouping on every column (partial aggregation
first, so many copies of one row never meet in one task) and then expanding
each group back to its copies; every copy but one is marked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions.geometry import all_vertices, ring_signed_area
from carelens.operators.current import normalize_clinic_rows
from carelens.schemas import CLINIC_COLUMNS, ZONE_COLUMNS

CLINIC_REASONS = ("missing_id", "padded_id", "missing_coordinates", "bad_value", "repeat")
ZONE_ISSUES = ("null_geometry", "empty", "open_ring", "clockwise", "repeat")


def _expand_copies(df: DataFrame, columns) -> DataFrame:
    """One row per input row with ``_copy``: 0 for the first copy of a row, 1.. for repeats."""
    grouped = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    return grouped.select(*columns, F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("_copy"))


def clinic_reject_reason() -> Column:
    fid = F.col("facility_id")
    return (
        F.when(fid.isNull(), F.lit("missing_id"))
        .when(fid != F.regexp_replace(fid, r"^\s+|\s+$", ""), F.lit("padded_id"))
        .when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("missing_coordinates"))
        .when(
            (F.col("consultations") < 0)
            | (F.col("staff") < 0)
            | (F.col("low_income_pct") < 0)
            | (F.col("low_income_pct") > 100),
            F.lit("bad_value"),
        )
        .when(F.col("_copy") > 0, F.lit("repeat"))
    )


def clinic_rows_validate(rows: DataFrame) -> DataFrame:
    """Every raw row with ``reject_reason`` (NULL when valid); first failed rule wins."""
    norm = normalize_clinic_rows(rows)
    expanded = _expand_copies(norm, CLINIC_COLUMNS)
    return expanded.select(*CLINIC_COLUMNS, clinic_reject_reason().alias("reject_reason"))


def _ring_open(ring: Column) -> Column:
    n = F.size(ring)
    first = F.get(ring, 0)
    last = F.element_at(ring, -1)
    return (n < 4) | ~first.eqNullSafe(last)


def zone_geometry_validate(zones: DataFrame) -> DataFrame:
    """Per zone row: polygon and vertex counts and the first geometry issue."""
    expanded = _expand_copies(zones.select(*ZONE_COLUMNS), ZONE_COLUMNS)
    coords = F.col("coords")
    n_vertices = F.coalesce(F.size(all_vertices(coords)), F.lit(0))
    n_polygons = F.when(coords.isNull(), F.lit(0)).otherwise(F.size(coords))
    any_open = F.exists(coords, lambda poly: F.exists(poly, _ring_open))
    any_cw = F.exists(coords, lambda poly: (F.size(poly) > 0) & (ring_signed_area(poly[0]) < 0))
    issue = (
        F.when(coords.isNull(), F.lit("null_geometry"))
        .when(n_vertices == 0, F.lit("empty"))
        .when(any_open, F.lit("open_ring"))
        .when(any_cw, F.lit("clockwise"))
        .when(F.col("_copy") > 0, F.lit("repeat"))
    )
    return expanded.select(
        "zone_code",
        "geom_type",
        n_polygons.cast("int").alias("n_polygons"),
        n_vertices.cast("int").alias("n_vertices"),
        issue.alias("issue"),
    )
