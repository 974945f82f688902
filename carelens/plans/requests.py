"""Jobs over the report-request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import catchment as C
from carelens.operators import requests as R
from carelens.plans.base import current_facilities, current_with_group
from carelens.plans.reports import filter_cube_of
from carelens.sources import tables


def request_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served tab, active filters and radius validity of each request."""
    return R.request_routing(tables.dashboard_requests(spark, tables_dir))


def request_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, time span, tabs and map requests per browser session."""
    return R.request_sessions(tables.dashboard_requests(spark, tables_dir))


def request_filter_popularity(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The most requested filter combinations on the report tabs."""
    return R.filter_popularity(tables.dashboard_requests(spark, tables_dir), k)


def request_cache_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay of the 600-second report cache: hit or miss per report request."""
    return R.cache_replay(tables.dashboard_requests(spark, tables_dir))


def request_cache_misses_by_key(spark: SparkSession, tables_dir: str, lifetime_s: int = R.CACHE_TTL_SECONDS) -> DataFrame:
    """Hit rate of the report cache per filter combination, to size the cache and its lifetime."""
    return R.cache_hits_by_key(tables.dashboard_requests(spark, tables_dir), lifetime_s)


def request_facility_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facilities selected by each report request's filters."""
    cube = filter_cube_of(current_with_group(spark, tables_dir))
    return R.facility_counts(tables.dashboard_requests(spark, tables_dir), cube)


def requested_radius_scores(spark: SparkSession, tables_dir: str, state=C.DEFAULT_STATE) -> DataFrame:
    """Catchment scores at every distinct valid radius that map users asked for.

    The distinct radii form a small array (a scalar subquery over the radii
    table); facilities are expanded by it and one containment join serves
    every radius.
    """
    maps = R.routed(tables.dashboard_requests(spark, tables_dir)).filter(
        (F.col("served_tab") == R.MAP_TAB) & (F.col("radius_km") > 0)
    )
    radii = maps.groupBy("radius_km").agg(F.countDistinct("request_id").alias("n_requests"))
    fac = C.with_radius_column(C.catchment_facilities(current_facilities(spark, tables_dir), state), radii)
    scores = C.catchment_scores(fac, tables.zone_shapes(spark, tables_dir), C.levels_of(fac, radii), keep=())
    return scores.join(radii, "radius_km").select("radius_km", "n_requests", "facility_id", "zone_count", "weighted_score")


# ---------------------------------------------------------------- the same results stated in SQL (tests)

_ROUTED = """r0 AS (SELECT DISTINCT * FROM dashboard_requests),
r1 AS (SELECT *, CASE WHEN tab IN ('dashboard1', 'dashboard2', 'dashboard3', 'dashboard4', 'dashboard5',
                                   'dashboard6') THEN tab ELSE 'dashboard1' END AS served_tab FROM r0),
rt AS (SELECT *,
  CASE WHEN served_tab <> 'dashboard6' AND state_filter NOT IN ('', 'Todos') THEN state_filter END AS state,
  CASE WHEN served_tab <> 'dashboard6' AND nse_filter NOT IN ('', 'Todos') THEN nse_filter END AS nse_group,
  CASE WHEN served_tab <> 'dashboard6' AND specialty_filter NOT IN ('', 'Todos') THEN specialty_filter END
    AS specialty,
  CASE WHEN served_tab = 'dashboard6' THEN coalesce(radius_km > 0, false) END AS radius_valid FROM r1)"""

REQUEST_ROUTING_SQL = f"WITH {_ROUTED} SELECT request_id, served_tab, state, nse_group, specialty, radius_valid FROM rt"

REQUEST_SESSIONS_SQL = f"""WITH {_ROUTED}
SELECT session_id, count(*) AS n_requests, min(requested_at) AS first_at, max(requested_at) AS last_at,
       count(DISTINCT tab) AS n_tabs, count(*) FILTER (WHERE served_tab = 'dashboard6') AS map_requests
FROM rt GROUP BY session_id"""

REQUEST_FILTER_POPULARITY_SQL = f"""WITH {_ROUTED}
SELECT state, nse_group, specialty, count(*) AS n FROM rt WHERE served_tab <> 'dashboard6'
GROUP BY state, nse_group, specialty
ORDER BY n DESC, state NULLS FIRST, nse_group NULLS FIRST, specialty NULLS FIRST LIMIT 20"""
