"""Read municipal statistics CSV files (census headers) into the typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.schemas import MUNICIPAL_STATS
from carelens.sources.clinic_csv import read_with_headers

# Census header of each municipal column, in file order.
MUNICIPAL_HEADERS = [
    ("NOM_ENT", "state_name"),
    ("NOM_MUN", "municipality_name"),
    ("CVE_ENT", "state_code"),
    ("CVE_MUN", "municipality_code"),
    ("POBTOT", "population"),
    ("PSINDER", "uninsured"),
    ("DIABETES", "diabetes_cases"),
    ("HIPERTENSION", "hypertension_cases"),
]


def read_municipal_csv(spark: SparkSession, path: str) -> DataFrame:
    """Codes stay strings (leading zeros kept); figures are doubles; names untouched."""
    return read_with_headers(spark, path, MUNICIPAL_HEADERS, MUNICIPAL_STATS)
