"""Declared schemas of the four raw inputs and of shared derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(POINT)
MULTIPOLYGON = T.ArrayType(T.ArrayType(RING))

CLINIC_ROWS = T.StructType(
    [
        T.StructField("facility_id", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("municipality", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("size_class", T.StringType()),
        T.StructField("specialty", T.StringType()),
        T.StructField("nse", T.StringType()),
        T.StructField("consultations", T.DoubleType()),
        T.StructField("staff", T.DoubleType()),
        T.StructField("low_income_pct", T.DoubleType()),
        T.StructField("age_years", T.DoubleType()),
        T.StructField("accepts_insurance", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("snapshot_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
CLINIC_COLUMNS = [f.name for f in CLINIC_ROWS.fields]
# Columns that describe a clinic record, beside its id and its two times.
CLINIC_VALUE_COLUMNS = [c for c in CLINIC_COLUMNS if c not in ("facility_id", "snapshot_at", "loaded_at")]

MUNICIPAL_STATS = T.StructType(
    [
        T.StructField("state_name", T.StringType()),
        T.StructField("municipality_name", T.StringType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("municipality_code", T.StringType()),
        T.StructField("population", T.DoubleType()),
        T.StructField("uninsured", T.DoubleType()),
        T.StructField("diabetes_cases", T.DoubleType()),
        T.StructField("hypertension_cases", T.DoubleType()),
    ]
)
MUNICIPAL_COLUMNS = [f.name for f in MUNICIPAL_STATS.fields]

ZONE_SHAPES = T.StructType(
    [
        T.StructField("zone_code", T.StringType()),
        T.StructField("population", T.DoubleType()),
        T.StructField("nse_score", T.DoubleType()),
        T.StructField("nse_label", T.StringType()),
        T.StructField("geom_type", T.StringType()),
        T.StructField("coords", MULTIPOLYGON),
    ]
)
ZONE_COLUMNS = [f.name for f in ZONE_SHAPES.fields]

DASHBOARD_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("tab", T.StringType()),
        T.StructField("state_filter", T.StringType()),
        T.StructField("nse_filter", T.StringType()),
        T.StructField("specialty_filter", T.StringType()),
        T.StructField("radius_km", T.DoubleType()),
        T.StructField("layers", T.ArrayType(T.StringType())),
    ]
)

SCHEMAS = {
    "clinic_rows": CLINIC_ROWS,
    "municipal_stats": MUNICIPAL_STATS,
    "zone_shapes": ZONE_SHAPES,
    "dashboard_requests": DASHBOARD_REQUESTS,
}
