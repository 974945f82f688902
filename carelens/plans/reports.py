"""The twenty filterable dashboard reports and the facility-level summaries.

Every report takes the three optional filters (state, four-level
socioeconomic group, specialty); a filter is off when it is None, '' or
'Todos'.  ``*_of`` functions work on a given base DataFrame so that a job
building many reports can share one materialised base; the plain-named
functions read the raw tables from ``tables_dir``.  With ``by``, a report is
made for every group of those columns at once, which lead its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.filters import apply_filters
from carelens.functions.labels import load_limit, overloaded, place_label, staff_load
from carelens.operators import distributions as dist
from carelens.operators import summaries as S
from carelens.plans import catchments
from carelens.plans.base import current_with_group, enriched
from carelens.plans.sql_common import BASES_CTE, OVERLOADED_CASE

# Reports whose base is the enriched table (facilities joined to municipalities);
# all others use the current facility table.
ENRICHED_REPORTS = (
    "size_distribution",
    "coverage_points",
    "age_vs_consultations",
    "specialty_distribution",
    "consultations_by_nse",
)


def with_overload(df: DataFrame) -> DataFrame:
    return df.withColumn("overloaded", overloaded(F.col("size_class"), F.col("consultations"), F.col("staff")))


def with_staff_load(df: DataFrame) -> DataFrame:
    return df.withColumn("staff_load", staff_load(F.col("consultations"), F.col("staff")))


# ---------------------------------------------------------------- DataFrame-level builders


def size_distribution_of(base: DataFrame, state=None, nse_group=None, specialty=None, by=()) -> DataFrame:
    return S.value_shares(apply_filters(base, state, nse_group, specialty), "size_class", by)


def top_municipalities_of(base: DataFrame, state=None, nse_group=None, specialty=None, k: int = 20, by=()) -> DataFrame:
    df = apply_filters(base, state, nse_group, specialty)
    keys = ["state", "municipality", "size_class"]
    groups = (
        df.filter(F.col("state").isNotNull() & F.col("municipality").isNotNull() & F.col("size_class").isNotNull())
        .groupBy(*by, *keys)
        .agg(F.avg("consultations").alias("avg_consultations"))
    )
    top = S.top_k(groups, k, F.desc_nulls_last("avg_consultations"), *[F.asc(c) for c in keys], by=by)
    return top.select(*by, *keys, "avg_consultations", place_label(F.col("state"), F.col("municipality")).alias("label"))


def consultation_points_of(base, state=None, nse_group=None, specialty=None, by=()) -> DataFrame:
    return apply_filters(base, state, nse_group, specialty).select(*by, "facility_id", "lat", "lon", "size_class", "consultations")


def coverage_points_of(base, state=None, nse_group=None, specialty=None, by=()) -> DataFrame:
    df = apply_filters(base, state, nse_group, specialty)
    ratio = F.try_divide(F.col("consultations"), F.col("uninsured") + F.lit(1.0))
    return df.select(*by, "facility_id", "lat", "lon", "consultations", ratio.alias("coverage_ratio"))


def low_income_by_size_of(base, state=None, nse_group=None, specialty=None, by=()) -> DataFrame:
    df = apply_filters(base, state, nse_group, specialty)
    return (
        df.filter(F.col("size_class").isNotNull())
        .groupBy(*by, "size_class")
        .agg(F.avg("low_income_pct").alias("avg_low_income_pct"))
    )


def low_income_points_of(base, state=None, nse_group=None, specialty=None, by=()) -> DataFrame:
    return apply_filters(base, state, nse_group, specialty).select(*by, "facility_id", "lat", "lon", "size_class", "low_income_pct")


def insurance_distribution_of(base, state=None, nse_group=None, specialty=None, by=()) -> DataFrame:
    return S.value_shares(apply_filters(base, state, nse_group, specialty), "accepts_insurance", by)


def age_histogram_of(base, state=None, nse_group=None, specialty=None, by=()) -> DataFrame:
    return dist.histogram(apply_filters(base, state, nse_group, specialty), "age_years", by=by)


def age_box_of(base, state=None, nse_group=None, specialty=None, by=()) -> DataFrame:
    return dist.box_summary(apply_filters(base, state, nse_group, specialty), "specialty", "age_years", by=by)


def age_box_outliers_of(base, state=None, nse_group=None, specialty=None) -> DataFrame:
    df = apply_filters(base, state, nse_group, specialty)
    return dist.box_outliers(df, "specialty", "age_years", ["facility_id", "specialty", "age_years"])


def age_vs_consultations_of(base, state=None, nse_group=None, specialty=None, by=()) -> DataFrame:
    df = apply_filters(base, state, nse_group, specialty)
    return df.select(*by, "facility_id", "age_years", "consultations", "specialty", "low_income_pct")


def staff_vs_consultations_of(base, state=None, nse_group=None, specialty=None, by=()) -> DataFrame:
    return apply_filters(base, state, nse_group, specialty).select(*by, "facility_id", "staff", "consultations", "size_class")


def staff_load_box_of(base, state=None, nse_group=None, specialty=None, by=()) -> DataFrame:
    df = with_staff_load(apply_filters(base, state, nse_group, specialty))
    return dist.box_summary(df, "specialty", "staff_load", by)


def staff_load_box_outliers_of(base, state=None, nse_group=None, specialty=None) -> DataFrame:
    df = with_staff_load(apply_filters(base, state, nse_group, specialty))
    return dist.box_outliers(df, "specialty", "staff_load", ["facility_id", "specialty", "staff_load"])


def nse_points_of(base, state=None, nse_group=None, specialty=None, by=()) -> DataFrame:
    return apply_filters(base, state, nse_group, specialty).select(*by, "facility_id", "lat", "lon", "nse_group", "low_income_pct")


def overloaded_by_city_of(base, state=None, nse_group=None, specialty=None, k: int = 10, by=()) -> DataFrame:
    df = with_overload(apply_filters(base, state, nse_group, specialty)).filter("overloaded")
    return S.top_counts(df, "city", k, by).select(*by, "city", "n")


def overloaded_by_specialty_of(base, state=None, nse_group=None, specialty=None, k: int = 10, by=()) -> DataFrame:
    df = with_overload(apply_filters(base, state, nse_group, specialty)).filter("overloaded")
    return S.top_counts(df, "specialty", k, by).select(*by, "specialty", "n")


def nse_distribution_of(base, state=None, nse_group=None, specialty=None, by=()) -> DataFrame:
    return S.value_shares(apply_filters(base, state, nse_group, specialty), "nse_group", by)


def specialty_distribution_of(base, state=None, nse_group=None, specialty=None, by=()) -> DataFrame:
    counts = S.value_counts(apply_filters(base, state, nse_group, specialty), "specialty", by)
    return S.fold_small_shares(counts, "specialty", by=by)


def specialty_points_of(base, state=None, nse_group=None, specialty=None, by=()) -> DataFrame:
    df = apply_filters(base, state, nse_group, specialty)
    return df.select(*by, "facility_id", "lat", "lon", "specialty", "size_class", "consultations")


def consultations_by_specialty_of(base, state=None, nse_group=None, specialty=None, by=()) -> DataFrame:
    df = apply_filters(base, state, nse_group, specialty)
    agg = df.filter(F.col("specialty").isNotNull()).groupBy(*by, "specialty").agg(F.avg("consultations").alias("avg_consultations"))
    return agg.orderBy(F.desc_nulls_last("avg_consultations"), F.asc("specialty"))


def consultations_by_nse_of(base, state=None, nse_group=None, specialty=None, by=()) -> DataFrame:
    df = apply_filters(base, state, nse_group, specialty)
    agg = df.filter(F.col("nse_group").isNotNull()).groupBy(*by, "nse_group").agg(
        F.coalesce(F.sum("consultations"), F.lit(0.0)).alias("total_consultations")
    )
    return agg.orderBy(F.desc("total_consultations"), F.asc("nse_group"))


def overloaded_facilities_of(base, state=None, nse_group=None, specialty=None) -> DataFrame:
    df = with_overload(apply_filters(base, state, nse_group, specialty)).filter("overloaded")
    return df.select("facility_id", "state", "city", "specialty", "size_class", "consultations", "staff")


def facility_metrics_of(base: DataFrame) -> DataFrame:
    return base.select(
        "facility_id",
        "nse_group",
        place_label(F.col("state"), F.col("municipality")).alias("place_label"),
        staff_load(F.col("consultations"), F.col("staff")).alias("staff_load"),
        load_limit(F.col("size_class")).alias("load_limit"),
        overloaded(F.col("size_class"), F.col("consultations"), F.col("staff")).alias("overloaded"),
    )


def state_summary_of(base: DataFrame) -> DataFrame:
    df = with_overload(base).filter(F.col("state").isNotNull())
    agg = df.groupBy("state").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("consultations"), F.lit(0.0)).alias("total_consultations"),
        F.avg("consultations").alias("avg_consultations"),
        F.count(F.when(F.col("overloaded"), F.lit(1))).alias("n_overloaded"),
    )
    return agg.withColumn("pct_overloaded", F.lit(100.0) * F.col("n_overloaded") / F.col("n"))


FILTER_COLUMNS = ("state", "nse_group", "specialty")


def filter_options_of(base: DataFrame) -> DataFrame:
    """'Todos' at position 0, then each distinct value in code-point order."""
    from pyspark.sql import Window

    stacked = base.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("filter"), F.col(c).alias("value")) for c in FILTER_COLUMNS])
        ).alias("kv")
    ).select("kv.filter", "kv.value")
    values = stacked.filter(F.col("value").isNotNull()).distinct()
    ranked = values.withColumn(
        "position", F.row_number().over(Window.partitionBy("filter").orderBy("value")).cast("int")
    )
    alls = base.sparkSession.createDataFrame([(c, "Todos", 0) for c in FILTER_COLUMNS], "filter string, value string, position int")
    return alls.unionByName(ranked)


def filter_cube_of(base: DataFrame) -> DataFrame:
    """Headline figures for every filter combination, 'all' included.

    One cube aggregate (partial aggregation before the shuffle).  Cells where
    a dimension is not rolled up but its value is NULL are dropped: a row with
    a NULL value counts only where that dimension is rolled up.
    """
    df = with_overload(base)
    cube = df.cube(*FILTER_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("consultations"), F.lit(0.0)).alias("total_consultations"),
        F.avg("consultations").alias("avg_consultations"),
        F.count(F.when(F.col("overloaded"), F.lit(1))).alias("n_overloaded"),
        *[(F.grouping(c) == 1).alias(f"all_{c}") for c in FILTER_COLUMNS],
    )
    for c in FILTER_COLUMNS:
        cube = cube.filter(F.col(f"all_{c}") | F.col(c).isNotNull())
    return cube.select(
        *FILTER_COLUMNS,
        *[f"all_{c}" for c in FILTER_COLUMNS],
        "n",
        "total_consultations",
        "avg_consultations",
        "n_overloaded",
    )


def municipality_coverage_of(enriched_df: DataFrame) -> DataFrame:
    """Per municipal row (state, municipality, uninsured): facilities and consultations.

    Identical municipal rows form one group and count each facility once.
    """
    keys = ["state", "municipality", "uninsured"]
    per_fac = enriched_df.select(*keys, "facility_id", "consultations").dropDuplicates(keys + ["facility_id"])
    agg = per_fac.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_facilities"),
        F.coalesce(F.sum("consultations"), F.lit(0.0)).alias("total_consultations"),
    )
    return agg.withColumn("coverage_ratio", F.try_divide(F.col("total_consultations"), F.col("uninsured") + F.lit(1.0)))


# ---------------------------------------------------------------- jobs over the raw tables


def _current(spark, tables_dir):
    return current_with_group(spark, tables_dir)


def size_distribution(spark: SparkSession, tables_dir: str, state=None, nse_group=None, specialty=None):
    """Share of enriched facilities per clinic size class."""
    return size_distribution_of(enriched(spark, tables_dir), state, nse_group, specialty)


def top_municipalities(spark, tables_dir, state=None, nse_group=None, specialty=None):
    """20 (state, municipality, size class) groups with the highest mean consultations."""
    return top_municipalities_of(_current(spark, tables_dir), state, nse_group, specialty)


def consultation_points(spark, tables_dir, state=None, nse_group=None, specialty=None):
    """Map points sized by consultations, coloured by size class."""
    return consultation_points_of(_current(spark, tables_dir), state, nse_group, specialty)


def coverage_points(spark, tables_dir, state=None, nse_group=None, specialty=None):
    """Map points with consultations / (uninsured + 1) of the municipality."""
    return coverage_points_of(enriched(spark, tables_dir), state, nse_group, specialty)


def low_income_by_size(spark, tables_dir, state=None, nse_group=None, specialty=None):
    """Unweighted mean low-income share per size class."""
    return low_income_by_size_of(_current(spark, tables_dir), state, nse_group, specialty)


def low_income_points(spark, tables_dir, state=None, nse_group=None, specialty=None):
    """Map points coloured by low-income share."""
    return low_income_points_of(_current(spark, tables_dir), state, nse_group, specialty)


def insurance_distribution(spark, tables_dir, state=None, nse_group=None, specialty=None):
    """Share of facilities by whether they attend insured patients."""
    return insurance_distribution_of(_current(spark, tables_dir), state, nse_group, specialty)


def age_histogram(spark, tables_dir, state=None, nse_group=None, specialty=None):
    """Histogram of facility age with about twenty round-width bins."""
    return age_histogram_of(_current(spark, tables_dir), state, nse_group, specialty)


def age_box(spark, tables_dir, state=None, nse_group=None, specialty=None):
    """Box summary of facility age per specialty."""
    return age_box_of(_current(spark, tables_dir), state, nse_group, specialty)


def age_box_outliers(spark, tables_dir, state=None, nse_group=None, specialty=None):
    """Facilities whose age lies beyond their specialty's whiskers."""
    return age_box_outliers_of(_current(spark, tables_dir), state, nse_group, specialty)


def age_vs_consultations(spark, tables_dir, state=None, nse_group=None, specialty=None):
    """Scatter data of age against consultations over enriched facilities."""
    return age_vs_consultations_of(enriched(spark, tables_dir), state, nse_group, specialty)


def staff_vs_consultations(spark, tables_dir, state=None, nse_group=None, specialty=None):
    """Scatter data of staff against consultations."""
    return staff_vs_consultations_of(_current(spark, tables_dir), state, nse_group, specialty)


def staff_load_box(spark, tables_dir, state=None, nse_group=None, specialty=None):
    """Box summary of consultations per staff member per specialty."""
    return staff_load_box_of(_current(spark, tables_dir), state, nse_group, specialty)


def staff_load_box_outliers(spark, tables_dir, state=None, nse_group=None, specialty=None):
    """Facilities whose staff load lies beyond their specialty's whiskers."""
    return staff_load_box_outliers_of(_current(spark, tables_dir), state, nse_group, specialty)


def nse_points(spark, tables_dir, state=None, nse_group=None, specialty=None):
    """Map points coloured by socioeconomic group."""
    return nse_points_of(_current(spark, tables_dir), state, nse_group, specialty)


def overloaded_by_city(spark, tables_dir, state=None, nse_group=None, specialty=None):
    """Ten cities with the most overloaded facilities."""
    return overloaded_by_city_of(_current(spark, tables_dir), state, nse_group, specialty)


def overloaded_by_specialty(spark, tables_dir, state=None, nse_group=None, specialty=None):
    """Ten specialties with the most overloaded facilities."""
    return overloaded_by_specialty_of(_current(spark, tables_dir), state, nse_group, specialty)


def nse_distribution(spark, tables_dir, state=None, nse_group=None, specialty=None):
    """Share of facilities per socioeconomic group."""
    return nse_distribution_of(_current(spark, tables_dir), state, nse_group, specialty)


def specialty_distribution(spark, tables_dir, state=None, nse_group=None, specialty=None):
    """Share of enriched facilities per specialty, small ones folded into Others."""
    return specialty_distribution_of(enriched(spark, tables_dir), state, nse_group, specialty)


def specialty_points(spark, tables_dir, state=None, nse_group=None, specialty=None):
    """Map points coloured by specialty."""
    return specialty_points_of(_current(spark, tables_dir), state, nse_group, specialty)


def consultations_by_specialty(spark, tables_dir, state=None, nse_group=None, specialty=None):
    """Mean consultations per specialty, highest first."""
    return consultations_by_specialty_of(_current(spark, tables_dir), state, nse_group, specialty)


def consultations_by_nse(spark, tables_dir, state=None, nse_group=None, specialty=None):
    """Total consultations per socioeconomic group over enriched facilities, largest first."""
    return consultations_by_nse_of(enriched(spark, tables_dir), state, nse_group, specialty)


def overloaded_facilities(spark, tables_dir, state=None, nse_group=None, specialty=None):
    """Current facilities whose staff load exceeds their size-class limit."""
    return overloaded_facilities_of(_current(spark, tables_dir), state, nse_group, specialty)


def facility_metrics(spark, tables_dir):
    """Group, place label, staff load, load limit and overload flag per facility."""
    return facility_metrics_of(_current(spark, tables_dir))


def state_summary(spark, tables_dir):
    """Facilities, consultations and overload share per state."""
    return state_summary_of(_current(spark, tables_dir))


def filter_options(spark, tables_dir):
    """Choices of the three report filters."""
    return filter_options_of(_current(spark, tables_dir))


def filter_cube(spark, tables_dir):
    """Headline figures for every filter combination."""
    return filter_cube_of(_current(spark, tables_dir))


def municipality_coverage(spark, tables_dir):
    """Per municipal row: facilities' consultations against uninsured population."""
    return municipality_coverage_of(enriched(spark, tables_dir))


# Report name -> builder over its base, for jobs that produce many reports at once.
REPORT_BUILDERS = {
    "size_distribution": size_distribution_of,
    "top_municipalities": top_municipalities_of,
    "consultation_points": consultation_points_of,
    "coverage_points": coverage_points_of,
    "low_income_by_size": low_income_by_size_of,
    "low_income_points": low_income_points_of,
    "insurance_distribution": insurance_distribution_of,
    "age_histogram": age_histogram_of,
    "age_box": age_box_of,
    "age_vs_consultations": age_vs_consultations_of,
    "staff_vs_consultations": staff_vs_consultations_of,
    "staff_load_box": staff_load_box_of,
    "nse_points": nse_points_of,
    "overloaded_by_city": overloaded_by_city_of,
    "overloaded_by_specialty": overloaded_by_specialty_of,
    "nse_distribution": nse_distribution_of,
    "specialty_distribution": specialty_distribution_of,
    "specialty_points": specialty_points_of,
    "consultations_by_specialty": consultations_by_specialty_of,
    "consultations_by_nse": consultations_by_nse_of,
}

# Dashboard tabs and the reports each shows; unknown tabs fall back to the first.
BUNDLES = {
    "dashboard1": ("nse_points", "nse_distribution", "specialty_distribution"),
    "dashboard2": ("consultation_points", "specialty_points", "consultations_by_specialty", "consultations_by_nse"),
    "dashboard3": ("size_distribution", "coverage_points", "age_histogram", "age_box"),
    "dashboard4": ("staff_vs_consultations", "staff_load_box", "overloaded_by_city", "overloaded_by_specialty"),
    "dashboard5": ("low_income_by_size", "low_income_points", "insurance_distribution"),
}


def report_bundle_of(current: DataFrame, enriched_df: DataFrame, tab: str, state=None, nse_group=None, specialty=None) -> dict:
    """The reports of one tab for one filter choice; unknown tabs give the first tab."""
    names = BUNDLES.get(tab, BUNDLES["dashboard1"])
    out = {}
    for name in names:
        base = enriched_df if name in ENRICHED_REPORTS else current
        out[name] = REPORT_BUILDERS[name](base, state, nse_group, specialty)
    return out


MAP_TAB = "dashboard6"


def map_bundle(spark, tables_dir, radius_km=5.0) -> dict:
    """The map tab's layers: catchment scores, covered zones and ring outlines (filters ignored)."""
    return {
        "catchment_scores": catchments.catchment_scores(spark, tables_dir, radius_km=radius_km),
        "covered_zones": catchments.covered_zones(spark, tables_dir, radius_km=radius_km),
        "catchment_ring_vertices": catchments.catchment_ring_vertices(spark, tables_dir, radius_km=radius_km),
    }


def report_bundle(
    spark, tables_dir, tab: str = "dashboard1", state=None, nse_group=None, specialty=None, radius_km=5.0
) -> DataFrame:
    """One tab's reports as a single long table: (report, row_json), one row per report row.

    The map tab returns its catchment layers; unknown tabs give the first tab.
    """
    if tab == MAP_TAB:
        bundle = map_bundle(spark, tables_dir, radius_km)
    else:
        bundle = report_bundle_of(_current(spark, tables_dir), enriched(spark, tables_dir), tab, state, nse_group, specialty)
    parts = [
        df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row_json"))
        for name, df in bundle.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- the same results stated in SQL (tests)
# Unfiltered forms; ``fb`` is the current table with nse_group, ``eb`` the enriched table.


def _shares_sql(base: str, col: str) -> str:
    return f"""WITH {BASES_CTE}, c AS (SELECT {col}, count(*) AS n FROM {base} WHERE {col} IS NOT NULL GROUP BY {col})
SELECT {col}, n, 100.0 * n / (SELECT sum(n) FROM c) AS pct FROM c"""


SIZE_DISTRIBUTION_SQL = _shares_sql("eb", "size_class")
INSURANCE_DISTRIBUTION_SQL = _shares_sql("fb", "accepts_insurance")
NSE_DISTRIBUTION_SQL = _shares_sql("fb", "nse_group")

TOP_MUNICIPALITIES_SQL = f"""WITH {BASES_CTE}
SELECT state, municipality, size_class, avg(consultations) AS avg_consultations, state || ', ' || municipality AS label
FROM fb WHERE state IS NOT NULL AND municipality IS NOT NULL AND size_class IS NOT NULL
GROUP BY state, municipality, size_class
ORDER BY avg_consultations DESC NULLS LAST, state, municipality, size_class LIMIT 20"""

CONSULTATION_POINTS_SQL = f"WITH {BASES_CTE} SELECT facility_id, lat, lon, size_class, consultations FROM fb"

COVERAGE_POINTS_SQL = f"""WITH {BASES_CTE}
SELECT facility_id, lat, lon, consultations, consultations / NULLIF(uninsured + 1, 0) AS coverage_ratio FROM eb"""

LOW_INCOME_BY_SIZE_SQL = f"""WITH {BASES_CTE}
SELECT size_class, avg(low_income_pct) AS avg_low_income_pct FROM fb WHERE size_class IS NOT NULL GROUP BY size_class"""

LOW_INCOME_POINTS_SQL = f"WITH {BASES_CTE} SELECT facility_id, lat, lon, size_class, low_income_pct FROM fb"

AGE_VS_CONSULTATIONS_SQL = f"""WITH {BASES_CTE}
SELECT facility_id, age_years, consultations, specialty, low_income_pct FROM eb"""

STAFF_VS_CONSULTATIONS_SQL = f"WITH {BASES_CTE} SELECT facility_id, staff, consultations, size_class FROM fb"

NSE_POINTS_SQL = f"WITH {BASES_CTE} SELECT facility_id, lat, lon, nse_group, low_income_pct FROM fb"

SPECIALTY_POINTS_SQL = f"WITH {BASES_CTE} SELECT facility_id, lat, lon, specialty, size_class, consultations FROM fb"


def _box_sql(value_expr: str) -> str:
    return f"""WITH {BASES_CTE},
v AS (SELECT specialty AS g, {value_expr} AS v FROM fb),
r AS (SELECT g, v, row_number() OVER (PARTITION BY g ORDER BY v) AS k, count(*) OVER (PARTITION BY g) AS n
      FROM v WHERE g IS NOT NULL AND v IS NOT NULL),
p AS (SELECT DISTINCT g, n FROM r),
h AS (SELECT g, n, q, least(greatest(n * q + 0.5, 1), n) AS hp FROM p, (VALUES (0.25), (0.5), (0.75)) t(q)),
qv AS (SELECT h.g, h.n, h.q,
              lo.v + (h.hp - floor(h.hp)) * (hi.v - lo.v) AS val
       FROM h JOIN r lo ON lo.g = h.g AND lo.k = floor(h.hp)
              JOIN r hi ON hi.g = h.g AND hi.k = least(floor(h.hp) + 1, h.n)),
b AS (SELECT g, n, max(val) FILTER (WHERE q = 0.25) AS q1, max(val) FILTER (WHERE q = 0.5) AS median,
             max(val) FILTER (WHERE q = 0.75) AS q3 FROM qv GROUP BY g, n)
SELECT b.g AS specialty, b.n, q1, median, q3,
       (SELECT min(v) FROM r WHERE r.g = b.g AND r.v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       (SELECT max(v) FROM r WHERE r.g = b.g AND r.v <= q3 + 1.5 * (q3 - q1)) AS whisker_high
FROM b"""


AGE_BOX_SQL = _box_sql("age_years")
STAFF_LOAD_BOX_SQL = _box_sql("CASE WHEN staff <> 0 THEN consultations / staff END")

OVERLOADED_BY_CITY_SQL = f"""WITH {BASES_CTE}
SELECT city, count(*) AS n FROM fb WHERE {OVERLOADED_CASE} AND city IS NOT NULL
GROUP BY city ORDER BY n DESC, city LIMIT 10"""

OVERLOADED_BY_SPECIALTY_SQL = f"""WITH {BASES_CTE}
SELECT specialty, count(*) AS n FROM fb WHERE {OVERLOADED_CASE} AND specialty IS NOT NULL
GROUP BY specialty ORDER BY n DESC, specialty LIMIT 10"""

SPECIALTY_DISTRIBUTION_SQL = f"""WITH {BASES_CTE},
c AS (SELECT specialty, count(*) AS n FROM eb WHERE specialty IS NOT NULL GROUP BY specialty),
t AS (SELECT sum(n) AS total FROM c),
k AS (SELECT specialty, false AS is_other, n FROM c, t WHERE 100 * n >= 5 * total
      UNION ALL
      SELECT 'Others', true, sum(n) FROM c, t WHERE 100 * n < 5 * total HAVING count(*) > 0)
SELECT specialty, is_other, n, 100.0 * n / (SELECT total FROM t) AS pct FROM k"""

CONSULTATIONS_BY_SPECIALTY_SQL = f"""WITH {BASES_CTE}
SELECT specialty, avg(consultations) AS avg_consultations FROM fb WHERE specialty IS NOT NULL
GROUP BY specialty ORDER BY avg_consultations DESC NULLS LAST, specialty"""

CONSULTATIONS_BY_NSE_SQL = f"""WITH {BASES_CTE}
SELECT nse_group, coalesce(sum(consultations), 0) AS total_consultations FROM eb WHERE nse_group IS NOT NULL
GROUP BY nse_group ORDER BY total_consultations DESC, nse_group"""

OVERLOADED_FACILITIES_SQL = f"""WITH {BASES_CTE}
SELECT facility_id, state, city, specialty, size_class, consultations, staff FROM fb WHERE {OVERLOADED_CASE}"""

FACILITY_METRICS_SQL = f"""WITH {BASES_CTE}
SELECT facility_id, nse_group, state || ', ' || municipality AS place_label,
       CASE WHEN staff <> 0 THEN consultations / staff END AS staff_load,
       CASE size_class WHEN 'Micro' THEN 100.0 WHEN 'Small' THEN 150.0 WHEN 'Medium' THEN 200.0 END AS load_limit,
       {OVERLOADED_CASE} AS overloaded
FROM fb"""

STATE_SUMMARY_SQL = f"""WITH {BASES_CTE}
SELECT state, count(*) AS n, coalesce(sum(consultations), 0) AS total_consultations,
       avg(consultations) AS avg_consultations, count(*) FILTER (WHERE {OVERLOADED_CASE}) AS n_overloaded,
       100.0 * count(*) FILTER (WHERE {OVERLOADED_CASE}) / count(*) AS pct_overloaded
FROM fb WHERE state IS NOT NULL GROUP BY state"""

FILTER_OPTIONS_SQL = f"""WITH {BASES_CTE},
kv AS (SELECT 'state' AS filter, state AS value FROM fb UNION SELECT 'nse_group', nse_group FROM fb
       UNION SELECT 'specialty', specialty FROM fb)
SELECT filter, value, CAST(row_number() OVER (PARTITION BY filter ORDER BY value) AS INTEGER) AS position
FROM kv WHERE value IS NOT NULL
UNION ALL SELECT f, 'Todos', 0 FROM (VALUES ('state'), ('nse_group'), ('specialty')) t(f)"""

FILTER_CUBE_SQL = f"""WITH {BASES_CTE},
o AS (SELECT state, nse_group, specialty, consultations, {OVERLOADED_CASE} AS ov FROM fb),
c AS (SELECT state, nse_group, specialty,
             grouping(state) = 1 AS all_state, grouping(nse_group) = 1 AS all_nse_group,
             grouping(specialty) = 1 AS all_specialty, count(*) AS n,
             coalesce(sum(consultations), 0) AS total_consultations, avg(consultations) AS avg_consultations,
             count(*) FILTER (WHERE ov) AS n_overloaded
      FROM o GROUP BY CUBE (state, nse_group, specialty))
SELECT * FROM c WHERE (all_state OR state IS NOT NULL) AND (all_nse_group OR nse_group IS NOT NULL)
  AND (all_specialty OR specialty IS NOT NULL)"""

MUNICIPALITY_COVERAGE_SQL = f"""WITH {BASES_CTE},
d AS (SELECT DISTINCT state, municipality, uninsured, facility_id, consultations FROM eb)
SELECT state, municipality, uninsured, count(*) AS n_facilities,
       coalesce(sum(consultations), 0) AS total_consultations,
       coalesce(sum(consultations), 0) / NULLIF(uninsured + 1, 0) AS coverage_ratio
FROM d GROUP BY state, municipality, uninsured"""
