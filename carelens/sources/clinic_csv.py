"""Read monthly clinic CSV files that use the source headers.

Two source headers contain a line break, so files are read in multi-line
mode (such files cannot be split inside; convert them to Parquet once, then
run jobs on Parquet).  Headers are matched after collapsing white space, the
headers of every file are checked against the first one, and values are cast and normalised
(missing tokens and NaN become NULL).  No value is trimmed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.functions.cleaning import normalize_missing
from carelens.schemas import CLINIC_ROWS

# Source header (white space collapsed) of each clinic column, in file order.
CLINIC_HEADERS = [
    ("Clinic Aid Code", "facility_id"),
    ("State", "state"),
    ("Municipality", "municipality"),
    ("City", "city"),
    ("Clinic Size", "size_class"),
    ("Specialty of the Medical Equipment", "specialty"),
    ("NSE", "nse"),
    ("Number of Consultations per Month", "consultations"),
    ("Total Staff", "staff"),
    ("% of Patients with Middle-Low to Low Income", "low_income_pct"),
    ("Average Age of the SME (years)", "age_years"),
    ("Attends Patients with Health Insurance", "accepts_insurance"),
    ("latitud", "lat"),
    ("longitud", "lon"),
    ("source_file", "source_file"),
    ("snapshot_at", "snapshot_at"),
    ("loaded_at", "loaded_at"),
]

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def collapse_whitespace(name: str) -> str:
    return re.sub(r"\s+", " ", name).strip()


def read_with_headers(spark: SparkSession, path: str, headers, schema: T.StructType) -> DataFrame:
    """Read CSV text as strings after checking the headers.

    A folder's files must all have the same columns in the same order; reading
    one that differs is an error.

    ``headers`` lists (source header, output name); ``schema`` gives the
    output types.  Casting turns malformed numbers into NULL.
    """
    names = spark.read.options(**CSV_OPTIONS).csv(path).columns
    found = [collapse_whitespace(c) for c in names]
    expected = [h for h, _ in headers]
    if found[: len(expected)] != expected:
        raise ValueError(f"unexpected CSV headers at {path}: {found}")
    raw_schema = T.StructType([T.StructField(c, T.StringType()) for c in names])
    raw = spark.read.options(**CSV_OPTIONS, enforceSchema="false").schema(raw_schema).csv(path)
    raw = raw.toDF(*[f"_c{i}" for i in range(len(names))])
    types = {f.name: f.dataType for f in schema.fields}
    cols = []
    for i, (_, name) in enumerate(headers):
        c = F.col(f"_c{i}")
        t = types[name]
        if isinstance(t, T.StringType):
            cols.append(c.alias(name))
        elif isinstance(t, T.TimestampType):
            cols.append(F.try_to_timestamp(c).alias(name))
        else:
            cols.append(F.expr(f"try_cast(_c{i} AS {t.simpleString()})").alias(name))
    return raw.select(*cols)


def read_clinic_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed clinic rows from CSV files with the source headers, missing values as NULL."""
    return normalize_missing(read_with_headers(spark, path, CLINIC_HEADERS, CLINIC_ROWS))
