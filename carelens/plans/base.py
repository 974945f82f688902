"""Base tables shared by the report jobs: current facilities and the enriched table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.operators.current import clinic_current
from carelens.operators.enrich import enrich_facilities, with_nse_group
from carelens.sources import tables


def current_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current facility table built from all monthly clinic rows."""
    return clinic_current(tables.clinic_rows(spark, tables_dir))


def current_with_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current facilities plus the four-level socioeconomic group."""
    return with_nse_group(current_facilities(spark, tables_dir))


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current facilities joined to municipal statistics."""
    return enrich_facilities(current_facilities(spark, tables_dir), tables.municipal_stats(spark, tables_dir))
