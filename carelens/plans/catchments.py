"""Catchment jobs: rings, contained zones, scores and the map layers.

Defaults follow the map tab: facilities of Nuevo León, radius 5 km.  A NULL,
zero or negative radius gives empty results with the usual columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.geometry import polygons_area, project_points
from carelens.functions.labels import overloaded
from carelens.functions.projection import forward
from carelens.operators import catchment as C
from carelens.plans.base import current_facilities
from carelens.sources import tables

DEFAULT_SWEEP_KM = (1.0, 5.0, 20.0)


def _facilities(spark, tables_dir, state, radius_km) -> DataFrame:
    fac = C.catchment_facilities(current_facilities(spark, tables_dir), state)
    return C.with_radius(fac, radius_km)


def _pairs(spark, tables_dir, state, radius_km) -> DataFrame:
    fac = _facilities(spark, tables_dir, state, radius_km)
    return C.zone_pairs(fac, tables.zone_shapes(spark, tables_dir), C.param_levels([radius_km]))


def catchment_polygons(spark: SparkSession, tables_dir: str, state=C.DEFAULT_STATE, radius_km=C.DEFAULT_RADIUS_KM):
    """64-sided catchment ring around each facility of ``state``."""
    return C.catchment_polygons(_facilities(spark, tables_dir, state, radius_km))


def catchment_zone_pairs(spark, tables_dir, state=C.DEFAULT_STATE, radius_km=C.DEFAULT_RADIUS_KM):
    """Every (catchment, zone wholly inside) pair."""
    return _pairs(spark, tables_dir, state, radius_km).select("facility_id", "zone_code", "population", "nse_score")


def catchment_scores(spark, tables_dir, state=C.DEFAULT_STATE, radius_km=C.DEFAULT_RADIUS_KM):
    """Population-weighted zone score per catchment, with zone count and population."""
    fac = _facilities(spark, tables_dir, state, radius_km)
    scores = C.catchment_scores(fac, tables.zone_shapes(spark, tables_dir), C.param_levels([radius_km]))
    return scores.select("facility_id", "lat", "lon", "zone_count", "population", "weighted_score")


def covered_zones(spark, tables_dir, state=C.DEFAULT_STATE, radius_km=C.DEFAULT_RADIUS_KM):
    """Zones inside at least one catchment, for the choropleth layer."""
    zones = tables.zone_shapes(spark, tables_dir)
    codes = C.covered_codes(_facilities(spark, tables_dir, state, radius_km), zones, [radius_km], C.param_levels([radius_km]))
    return C.covered_zones(codes, zones)


def catchment_ring_vertices(spark, tables_dir, state=C.DEFAULT_STATE, radius_km=C.DEFAULT_RADIUS_KM):
    """Ring points of every catchment in drawing order."""
    return C.ring_vertices(C.catchment_polygons(_facilities(spark, tables_dir, state, radius_km)))


def catchment_map_center(spark, tables_dir, state=C.DEFAULT_STATE, radius_km=C.DEFAULT_RADIUS_KM):
    """Centre of the first catchment by facility id."""
    return C.map_center(_facilities(spark, tables_dir, state, radius_km))


def zone_contributions(spark, tables_dir, state=C.DEFAULT_STATE, radius_km=C.DEFAULT_RADIUS_KM):
    """Each contained zone's population share and score contribution."""
    return C.zone_contributions(_pairs(spark, tables_dir, state, radius_km)).drop("radius_km")


def catchment_radius_sweep(spark, tables_dir, state=C.DEFAULT_STATE, radii_km=DEFAULT_SWEEP_KM):
    """Scores of every facility at several radii in one plan (one join for all radii)."""
    fac = C.with_radii(C.catchment_facilities(current_facilities(spark, tables_dir), state), radii_km)
    scores = C.catchment_scores(fac, tables.zone_shapes(spark, tables_dir), C.param_levels(radii_km), keep=())
    return scores.select("facility_id", "radius_km", "zone_count", "population", "weighted_score")


def nationwide_catchment_scores(spark, tables_dir, radius_km=C.DEFAULT_RADIUS_KM):
    """Scores for every facility with coordinates, all states."""
    fac = _facilities(spark, tables_dir, None, radius_km)
    scores = C.catchment_scores(fac, tables.zone_shapes(spark, tables_dir), C.param_levels([radius_km]), keep=("state",))
    return scores.select("facility_id", "state", "zone_count", "population", "weighted_score")


def overloaded_catchments(spark, tables_dir, state=C.DEFAULT_STATE, radius_km=C.DEFAULT_RADIUS_KM):
    """Overloaded facilities of the catchment state with the score around them."""
    fac = _facilities(spark, tables_dir, state, radius_km)
    fac = fac.filter(overloaded(F.col("size_class"), F.col("consultations"), F.col("staff")))
    keep = ("size_class", "consultations", "staff")
    scores = C.catchment_scores(fac, tables.zone_shapes(spark, tables_dir), C.param_levels([radius_km]), keep=keep)
    return scores.select("facility_id", *keep, "zone_count", "weighted_score")


def project_facility_points(spark, tables_dir):
    """Facility coordinates in national conic metres."""
    fac = C.catchment_facilities(current_facilities(spark, tables_dir), None)
    x, y = forward(F.col("lon"), F.col("lat"))
    return fac.select("facility_id", x.alias("x"), y.alias("y"))


def zone_areas(spark, tables_dir):
    """Planar area (km²) of each distinct zone in the national conic projection."""
    zones = tables.zone_shapes(spark, tables_dir).dropDuplicates(["zone_code"])
    projected = F.transform("coords", lambda poly: F.transform(poly, lambda ring: project_points(ring)))
    return zones.select("zone_code", (polygons_area(projected) / F.lit(1e6)).alias("area_km2"))


def uncovered_population(spark, tables_dir, radius_km=C.DEFAULT_RADIUS_KM):
    """Census population outside every facility's catchment, per municipality.

    Zones with geometry are placed by their 13-character code (state, then
    municipality).  A zone is covered when it lies wholly inside at least one
    catchment of any facility with coordinates, at ``radius_km``.
    """
    zones = tables.zone_shapes(spark, tables_dir)
    codes = C.covered_codes(_facilities(spark, tables_dir, None, radius_km), zones, [radius_km], C.param_levels([radius_km]))
    covered = codes.select("zone_code").withColumn("_covered", F.lit(True))
    placed = C.prepared_zones(zones).select("zone_code", "population")
    z = placed.join(covered, "zone_code", "left").withColumn("_covered", F.coalesce("_covered", F.lit(False)))
    pop = F.coalesce(F.col("population"), F.lit(0.0))
    agg = z.groupBy(
        F.substring("zone_code", 1, 2).alias("state_code"), F.substring("zone_code", 3, 3).alias("municipality_code")
    ).agg(
        F.count(F.lit(1)).alias("zones"),
        F.sum(pop).alias("population"),
        F.count(F.when(~F.col("_covered"), F.lit(1))).alias("uncovered_zones"),
        F.sum(F.when(~F.col("_covered"), pop).otherwise(F.lit(0.0))).alias("uncovered_population"),
    )
    return agg.withColumn(
        "uncovered_pct",
        F.when(F.col("population") > 0, F.lit(100.0) * F.col("uncovered_population") / F.col("population")),
    )


def coverage_by_radius(spark, tables_dir, radii_km=DEFAULT_SWEEP_KM):
    """Share of each state's census population inside some catchment, per radius.

    Facilities of every state count, and a zone belongs to the state that its
    code names.  Zones without geometry add to the population but are never
    covered; the share is null where a state has no population.
    """
    zones = tables.zone_shapes(spark, tables_dir)
    facilities = C.with_radii(C.catchment_facilities(current_facilities(spark, tables_dir), None), radii_km)
    covered = C.covered_codes(facilities, zones, radii_km, C.param_levels(radii_km)).withColumn("_covered", F.lit(True))
    radii = F.explode(F.array(*(F.lit(float(r)) for r in radii_km)))
    people = zones.dropDuplicates(["zone_code"]).select("zone_code", F.coalesce("population", F.lit(0)).cast("double").alias("population"), radii.alias("radius_km"))
    inside = F.when(F.col("_covered"), F.col("population")).otherwise(0.0)
    totals = people.join(covered, ["zone_code", "radius_km"], "left").groupBy(F.substring("zone_code", 1, 2).alias("state_code"), "radius_km").agg(
        F.sum("population").alias("population"), F.sum(inside).alias("covered_population")
    )
    return totals.withColumn("covered_share", F.when(F.col("population") > 0, F.col("covered_population") / F.col("population")))
