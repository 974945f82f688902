"""JSON Lines records with every column present (NULL written as null)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# ISO 8601 with microseconds and offset; Spark's default JSON format keeps milliseconds only.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_records(df: DataFrame, path: str) -> None:
    """One JSON object per row into a new folder; never appends to or replaces existing data."""
    (
        df.write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(path)
    )


def read_records(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT).json(path)
