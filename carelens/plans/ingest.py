"""Ingest jobs: read source files with declared schemas and write typed tables.

Each job writes the typed table into a new run folder under ``out_dir``
(default: under the session's ``spark.checkpoint.dir``), commits it, and
returns it read back.  Multi-line CSV and whole GeoJSON collections are read
by one task per file, so converting them to Parquet once is the intended use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.schemas import CLINIC_ROWS, MUNICIPAL_STATS, ZONE_SHAPES
from carelens.sources.clinic_csv import read_clinic_csv
from carelens.sources.geojson import read_zone_features
from carelens.sources.municipal_csv import read_municipal_csv
from carelens.workspace import commit_run, new_run, run_dir


def _typed(spark: SparkSession, df: DataFrame, name: str, schema, out_dir: str = None) -> DataFrame:
    base = out_dir or run_dir(spark, f"ingest_{name}")
    run = new_run(base)
    path = f"{run}/{name}"
    df.write.mode("errorifexists").parquet(path)
    commit_run(spark, base, run, {name: path})
    return spark.read.schema(schema).parquet(path)


def ingest_clinic_csv(spark: SparkSession, csv_path: str, out_dir: str = None) -> DataFrame:
    """Clinic CSV files (source headers) to a typed clinic_rows table."""
    return _typed(spark, read_clinic_csv(spark, csv_path), "clinic_rows", CLINIC_ROWS, out_dir)


def ingest_municipal_csv(spark: SparkSession, csv_path: str, out_dir: str = None) -> DataFrame:
    """Municipal statistics CSV files (census headers) to a typed municipal_stats table."""
    return _typed(spark, read_municipal_csv(spark, csv_path), "municipal_stats", MUNICIPAL_STATS, out_dir)


def ingest_zone_features(spark: SparkSession, path: str, form: str = "lines", out_dir: str = None) -> DataFrame:
    """Zone GeoJSON features ('lines' or 'collection') to a typed zone_shapes table."""
    return _typed(spark, read_zone_features(spark, path, form), "zone_shapes", ZONE_SHAPES, out_dir)
