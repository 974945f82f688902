"""Jobs over the facility tables: current state, history, enrichment and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.operators import changes, current, enrich, validation
from carelens.plans.base import current_facilities
from carelens.plans.sql_common import (
    BASES_CTE,
    CLINIC_COLS,
    CURRENT_CTE,
    NORMALIZED_CLINIC_ROWS,
    OVERLOADED_CASE,
    VERSIONS_CTE,
)
from carelens.sources import tables

# Moment for the point-in-time view when none is given.
DEFAULT_AS_OF = "2025-06-30 23:59:59.999999"


def clinic_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per facility: latest month, then latest load."""
    return current_facilities(spark, tables_dir)


def clinic_as_of(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The current table as it stood at ``as_of`` (only rows loaded by then)."""
    df = current.clinic_as_of(tables.clinic_rows(spark, tables_dir), as_of)
    return df.select("facility_id", "state", "size_class", "consultations", "staff", "snapshot_at", "loaded_at")


def clinic_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals, one version per facility and monthly record."""
    return current.clinic_history(tables.clinic_rows(spark, tables_dir))


def facility_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facility months whose latest load holds differing records."""
    return current.facility_id_conflicts(tables.clinic_rows(spark, tables_dir))


def enrich_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current facilities joined to municipal statistics, with the socioeconomic group."""
    return enrich.enrich_facilities(current_facilities(spark, tables_dir), tables.municipal_stats(spark, tables_dir))


def enrich_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current facilities with no municipal statistics row."""
    return enrich.enrich_unmatched(current_facilities(spark, tables_dir), tables.municipal_stats(spark, tables_dir))


def municipal_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipal name pairs listed more than once."""
    return enrich.municipal_key_duplicates(tables.municipal_stats(spark, tables_dir))


def late_row_report(spark: SparkSession, tables_dir: str, lateness_days: int = 7) -> DataFrame:
    """Load audit per source file."""
    return changes.late_row_report(tables.clinic_rows(spark, tables_dir), lateness_days)


def _versions(spark, tables_dir):
    return current.clinic_versions(tables.clinic_rows(spark, tables_dir))


def size_class_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of size class between consecutive monthly versions."""
    return changes.size_class_changes(_versions(spark, tables_dir))


def overload_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions where a facility turns overloaded."""
    return changes.overload_transitions(_versions(spark, tables_dir))


def monthly_consultations_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facilities and consultations per monthly period and state."""
    return changes.monthly_trend(_versions(spark, tables_dir))


def clinic_rows_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw clinic row labelled valid or with its first failed rule."""
    return validation.clinic_rows_validate(tables.clinic_rows(spark, tables_dir))


def zone_geometry_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geometry checks of every census-zone row."""
    return validation.zone_geometry_validate(tables.zone_shapes(spark, tables_dir))


# ---------------------------------------------------------------- the same results stated in SQL (tests)

CLINIC_CURRENT_SQL = f"WITH {CURRENT_CTE} SELECT * FROM cur"

CLINIC_AS_OF_SQL = (
    f"WITH {CURRENT_CTE} SELECT facility_id, state, size_class, consultations, staff, snapshot_at, loaded_at FROM cur"
).replace("FROM clinic_rows", "FROM clinic_rows WHERE loaded_at <= TIMESTAMPTZ '2025-06-30 23:59:59.999999+00'")

ENRICH_FACILITIES_SQL = f"WITH {BASES_CTE} SELECT * FROM eb"

ENRICH_UNMATCHED_SQL = f"""WITH {CURRENT_CTE}
SELECT facility_id, state, municipality FROM cur
WHERE NOT EXISTS (SELECT 1 FROM municipal_stats m WHERE m.state_name IS NOT DISTINCT FROM cur.state
                  AND m.municipality_name IS NOT DISTINCT FROM cur.municipality)"""

MUNICIPAL_KEY_DUPLICATES_SQL = """
SELECT state_name, municipality_name, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM municipal_stats d
         WHERE d.state_name = m.state_name AND d.municipality_name = m.municipality_name)) AS distinct_rows
FROM municipal_stats m GROUP BY state_name, municipality_name HAVING count(*) > 1"""

LATE_ROW_REPORT_SQL = """
SELECT source_file, count(*) AS rows, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(*) FILTER (WHERE loaded_at > snapshot_at + INTERVAL 7 DAY) AS late_rows
FROM clinic_rows GROUP BY source_file"""

CLINIC_HISTORY_SQL = f"""WITH {VERSIONS_CTE}
SELECT facility_id, snapshot_at AS valid_from,
       lead(snapshot_at) OVER (PARTITION BY facility_id ORDER BY snapshot_at) AS valid_to,
       lead(snapshot_at) OVER (PARTITION BY facility_id ORDER BY snapshot_at) IS NULL AS is_current,
       state, municipality, size_class, specialty, consultations, staff
FROM ver"""

FACILITY_ID_CONFLICTS_SQL = f"""WITH norm AS ({NORMALIZED_CLINIC_ROWS}),
v1 AS (SELECT *, max(loaded_at) OVER (PARTITION BY facility_id, snapshot_at) AS _ml
       FROM norm WHERE facility_id IS NOT NULL),
v2 AS (SELECT DISTINCT {CLINIC_COLS} FROM v1 WHERE loaded_at = _ml)
SELECT facility_id, snapshot_at, count(*) AS n_distinct FROM v2 GROUP BY facility_id, snapshot_at HAVING count(*) > 1"""

SIZE_CLASS_CHANGES_SQL = f"""WITH {VERSIONS_CTE},
l AS (SELECT facility_id, snapshot_at, size_class,
             lag(size_class) OVER (PARTITION BY facility_id ORDER BY snapshot_at) AS old_size_class,
             lag(snapshot_at) OVER (PARTITION BY facility_id ORDER BY snapshot_at) AS prev_at FROM ver)
SELECT facility_id, snapshot_at AS changed_at, old_size_class, size_class AS new_size_class
FROM l WHERE prev_at IS NOT NULL AND old_size_class IS DISTINCT FROM size_class"""

OVERLOAD_TRANSITIONS_SQL = f"""WITH {VERSIONS_CTE},
o AS (SELECT *, {OVERLOADED_CASE} AS ov FROM ver),
l AS (SELECT *, lag(ov) OVER (PARTITION BY facility_id ORDER BY snapshot_at) AS prev_ov FROM o)
SELECT facility_id, snapshot_at, size_class, consultations, staff FROM l WHERE ov AND prev_ov = false"""

MONTHLY_CONSULTATIONS_TREND_SQL = f"""WITH {VERSIONS_CTE}
SELECT snapshot_at, state, count(*) AS n_facilities, coalesce(sum(consultations), 0) AS total_consultations
FROM ver WHERE state IS NOT NULL GROUP BY snapshot_at, state"""

CLINIC_ROWS_VALIDATE_SQL = f"""WITH norm AS ({NORMALIZED_CLINIC_ROWS}),
r AS (SELECT *, row_number() OVER (PARTITION BY {CLINIC_COLS} ORDER BY facility_id) AS _k FROM norm)
SELECT {CLINIC_COLS},
  CASE WHEN facility_id IS NULL THEN 'missing_id'
       WHEN facility_id <> regexp_replace(facility_id, '^\\s+|\\s+$', '', 'g') THEN 'padded_id'
       WHEN lat IS NULL OR lon IS NULL THEN 'missing_coordinates'
       WHEN consultations < 0 OR staff < 0 OR low_income_pct < 0 OR low_income_pct > 100 THEN 'bad_value'
       WHEN _k > 1 THEN 'repeat' END AS reject_reason
FROM r"""


def facility_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facilities present, new and gone per monthly period and state."""
    return changes.facility_churn(_versions(spark, tables_dir))


FACILITY_CHURN_SQL = f"""WITH {VERSIONS_CTE},
p AS (SELECT snapshot_at, lag(snapshot_at) OVER (ORDER BY snapshot_at) AS prev_p,
             lead(snapshot_at) OVER (ORDER BY snapshot_at) AS next_p FROM (SELECT DISTINCT snapshot_at FROM ver)),
v AS (SELECT ver.facility_id, ver.snapshot_at, ver.state, p.prev_p, p.next_p,
             lag(ver.snapshot_at) OVER (PARTITION BY ver.facility_id ORDER BY ver.snapshot_at) AS prev,
             lead(ver.snapshot_at) OVER (PARTITION BY ver.facility_id ORDER BY ver.snapshot_at) AS nxt
      FROM ver JOIN p USING (snapshot_at)),
e AS (SELECT snapshot_at, state, 1 AS present,
             CASE WHEN prev IS NULL OR prev IS DISTINCT FROM prev_p THEN 1 ELSE 0 END AS new, 0 AS gone FROM v
      UNION ALL
      SELECT next_p, state, 0, 0, 1 FROM v WHERE next_p IS NOT NULL AND (nxt IS NULL OR nxt <> next_p))
SELECT snapshot_at, state, sum(present) AS n_facilities, sum(new) AS n_new, sum(gone) AS n_gone
FROM e WHERE state IS NOT NULL GROUP BY snapshot_at, state"""
