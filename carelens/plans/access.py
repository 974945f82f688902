"""Access jobs: how far residents travel, what care they share, and where a new service helps most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.operators import access
from carelens.operators import catchment as C
from carelens.plans.base import current_facilities
from carelens.sources import tables


def _located(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.catchment_facilities(current_facilities(spark, tables_dir), None)


def nearest_by_specialty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each census zone and specialty, the nearest facility and its distance."""
    return access.nearest_by_specialty(_located(spark, tables_dir), tables.zone_shapes(spark, tables_dir))


def zone_access_index(spark: SparkSession, tables_dir: str, radius_km: float = C.DEFAULT_RADIUS_KM) -> DataFrame:
    """Monthly consultations within reach per resident of each zone; an invalid radius gives no rows."""
    zones = tables.zone_shapes(spark, tables_dir)
    if not C.valid_radius(radius_km):
        zones = zones.limit(0)
    return access.zone_access(C.with_radius(_located(spark, tables_dir), radius_km), zones, C.param_levels([radius_km]))


def service_rollout_plan(spark: SparkSession, tables_dir: str, k: int = 20, radius_km: float = C.DEFAULT_RADIUS_KM) -> DataFrame:
    """The ``k`` facilities that should get a new service first, in order."""
    facilities = C.with_radius(_located(spark, tables_dir), radius_km)
    return access.rollout_plan(facilities, tables.zone_shapes(spark, tables_dir), k, C.param_levels([radius_km]))
