"""SQL fragments (DuckDB dialect) that state what the jobs compute, for tests.

Tables are views named after the raw inputs (clinic_rows, municipal_stats,
zone_shapes, dashboard_requests).  The fragments are written as plainly as
possible -- windows over whole groups, DISTINCT, and so on -- because they
serve as an independent statement of each result, not as a plan to run at
scale.
"""

_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')"


def _s(c: str) -> str:
    return f"CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END AS {c}"


def _d(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


# Clinic rows with missing tokens and NaN read as NULL.
NORMALIZED_CLINIC_ROWS = (
    "SELECT "
    + ", ".join(
        [_s(c) for c in ("facility_id", "state", "municipality", "city", "size_class", "specialty", "nse")]
        + [_d(c) for c in ("consultations", "staff", "low_income_pct", "age_years")]
        + [_s("accepts_insurance"), _d("lat"), _d("lon"), _s("source_file"), "snapshot_at", "loaded_at"]
    )
    + " FROM clinic_rows"
)

CLINIC_COLS = (
    "facility_id, state, municipality, city, size_class, specialty, nse, consultations, staff, "
    "low_income_pct, age_years, accepts_insurance, lat, lon, source_file, snapshot_at, loaded_at"
)

# Current facility table: latest month, then latest load; differing winners dropped.
CURRENT_CTE = f"""
norm AS ({NORMALIZED_CLINIC_ROWS}),
n1 AS (SELECT * FROM norm WHERE facility_id IS NOT NULL),
n2 AS (SELECT *, max(snapshot_at) OVER (PARTITION BY facility_id) AS _ms FROM n1),
n3 AS (SELECT *, max(loaded_at) OVER (PARTITION BY facility_id) AS _ml FROM n2 WHERE snapshot_at = _ms),
win AS (SELECT DISTINCT {CLINIC_COLS} FROM n3 WHERE loaded_at = _ml),
wc AS (SELECT *, count(*) OVER (PARTITION BY facility_id) AS _c FROM win),
cur AS (SELECT {CLINIC_COLS} FROM wc WHERE _c = 1)
"""

NSE_GROUP_CASE = """CASE nse WHEN 'Alto' THEN 'Alto' WHEN 'Medio-Alto' THEN 'Medio-Alto' WHEN 'Medio' THEN 'Medio-Alto'
 WHEN 'Medio-Bajo' THEN 'Medio-Bajo' WHEN 'Bajo-Alto' THEN 'Medio-Bajo' WHEN 'Bajo-Medio' THEN 'Bajo'
 WHEN 'Bajo' THEN 'Bajo' END"""

OVERLOADED_CASE = """COALESCE(CASE WHEN size_class IN ('Micro', 'Small', 'Medium') AND consultations IS NOT NULL THEN
 CASE WHEN staff > 0 THEN consultations / staff > (CASE size_class WHEN 'Micro' THEN 100 WHEN 'Small' THEN 150 ELSE 200 END)
      WHEN staff = 0 THEN consultations > 0 ELSE false END END, false)"""

# Current facilities with their four-level group, and the enriched table.
BASES_CTE = (
    CURRENT_CTE
    + f""",
fb AS (SELECT *, {NSE_GROUP_CASE} AS nse_group FROM cur),
ms AS (SELECT state_name, municipality_name, state_code, municipality_code,
        CASE WHEN isnan(population) THEN NULL ELSE population END AS population,
        CASE WHEN isnan(uninsured) THEN NULL ELSE uninsured END AS uninsured,
        CASE WHEN isnan(diabetes_cases) THEN NULL ELSE diabetes_cases END AS diabetes_cases,
        CASE WHEN isnan(hypertension_cases) THEN NULL ELSE hypertension_cases END AS hypertension_cases
       FROM municipal_stats),
eb AS (SELECT fb.*, ms.state_code, ms.municipality_code, ms.population, ms.uninsured, ms.diabetes_cases,
              ms.hypertension_cases
       FROM fb JOIN ms ON fb.state IS NOT DISTINCT FROM ms.state_name
                      AND fb.municipality IS NOT DISTINCT FROM ms.municipality_name)
"""
)

# Monthly versions: latest load per facility and month, differing rows dropped.
VERSIONS_CTE = f"""
norm AS ({NORMALIZED_CLINIC_ROWS}),
v1 AS (SELECT *, max(loaded_at) OVER (PARTITION BY facility_id, snapshot_at) AS _ml
       FROM norm WHERE facility_id IS NOT NULL),
v2 AS (SELECT DISTINCT {CLINIC_COLS} FROM v1 WHERE loaded_at = _ml),
v3 AS (SELECT *, count(*) OVER (PARTITION BY facility_id, snapshot_at) AS _c FROM v2),
ver AS (SELECT {CLINIC_COLS} FROM v3 WHERE _c = 1)
"""
