"""GeoJSON features: census zones in, catchment polygons out and back.

Polygon and MultiPolygon coordinates nest to different depths, so the
coordinates are read as raw JSON text and parsed by geometry type; a Polygon
is wrapped as a single polygon.  The line-per-feature form splits across
tasks; a whole FeatureCollection is one JSON document and is read by one
task per file, so large collections are best converted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ZONE_PROPERTIES = T.StructType(
    [
        T.StructField("CODE", T.StringType()),
        T.StructField("POBTOT", T.DoubleType()),
        T.StructField("NSE_score", T.DoubleType()),
        T.StructField("NSE", T.StringType()),
    ]
)

GEOMETRY_TEXT = T.StructType(
    [T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())]
)

FEATURE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("properties", ZONE_PROPERTIES),
        T.StructField("geometry", GEOMETRY_TEXT),
    ]
)

COLLECTION = T.StructType([T.StructField("type", T.StringType()), T.StructField("features", T.ArrayType(FEATURE))])


def _as_points(ring: Column) -> Column:
    return F.transform(ring, lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))


def parse_coordinates(geom_type: Column, text: Column) -> Column:
    """Polygons → rings → points from GeoJSON coordinate text of either type."""
    poly = F.from_json(text, "array<array<array<double>>>")
    multi = F.from_json(text, "array<array<array<array<double>>>>")
    as_poly = F.transform(poly, _as_points)
    as_multi = F.transform(multi, lambda pg: F.transform(pg, _as_points))
    return (
        F.when(geom_type == "MultiPolygon", as_multi)
        .when((geom_type == "Polygon") & (F.size(poly) == 0), F.array().cast("array<array<array<struct<x:double,y:double>>>>"))
        .when(geom_type == "Polygon", F.array(as_poly))
    )


def _zone_rows(features: DataFrame) -> DataFrame:
    g = F.col("f.geometry")
    return features.select(
        F.col("f.properties.CODE").alias("zone_code"),
        F.col("f.properties.POBTOT").alias("population"),
        F.col("f.properties.NSE_score").alias("nse_score"),
        F.col("f.properties.NSE").alias("nse_label"),
        F.when(g.isNotNull(), g["type"]).alias("geom_type"),
        parse_coordinates(g["type"], g["coordinates"]).alias("coords"),
    )


def read_zone_collection(spark: SparkSession, path: str) -> DataFrame:
    """Zones from FeatureCollection documents, one row per feature."""
    docs = spark.read.schema(COLLECTION).option("multiLine", "true").json(path)
    return _zone_rows(docs.select(F.explode("features").alias("f")))


def read_zone_lines(spark: SparkSession, path: str) -> DataFrame:
    """Zones from line-delimited features (one Feature object per line)."""
    feats = spark.read.schema(FEATURE).json(path)
    return _zone_rows(feats.select(F.struct(*[F.col(c) for c in feats.columns]).alias("f")))


def read_zone_features(spark: SparkSession, path: str, form: str = "lines") -> DataFrame:
    """Read zone features in ``form`` 'lines' or 'collection'."""
    if form == "collection":
        return read_zone_collection(spark, path)
    if form == "lines":
        return read_zone_lines(spark, path)
    raise ValueError(f"unknown GeoJSON form {form!r}")


CATCHMENT_PROPERTIES = ["facility_id", "lat", "lon", "radius_km", "area_km2", "weighted_score"]


def catchment_features(catchments: DataFrame) -> DataFrame:
    """One GeoJSON Feature (JSON text) per catchment: a Polygon with the single ring."""
    ring = F.transform("ring", lambda p: F.array(p["x"], p["y"]))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Polygon").alias("type"), F.array(ring).alias("coordinates")).alias("geometry"),
        F.struct(*CATCHMENT_PROPERTIES).alias("properties"),
    )
    return catchments.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("value"))


def write_catchment_features(catchments: DataFrame, path: str) -> None:
    """Write line-delimited GeoJSON features to a new folder."""
    catchment_features(catchments).write.mode("errorifexists").text(path)


CATCHMENT_FEATURE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField(
            "geometry",
            T.StructType(
                [
                    T.StructField("type", T.StringType()),
                    T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
                ]
            ),
        ),
        T.StructField(
            "properties",
            T.StructType(
                [T.StructField("facility_id", T.StringType())]
                + [T.StructField(c, T.DoubleType()) for c in CATCHMENT_PROPERTIES[1:]]
            ),
        ),
    ]
)


def read_catchment_features(spark: SparkSession, path: str) -> DataFrame:
    """Catchment rows rebuilt from line-delimited features."""
    f = spark.read.schema(CATCHMENT_FEATURE).json(path)
    return f.select(
        *[F.col(f"properties.{c}").alias(c) for c in CATCHMENT_PROPERTIES],
        _as_points(F.col("geometry.coordinates")[0]).alias("ring"),
    )
