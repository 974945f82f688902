"""End-to-end jobs that write tables: report refresh, catchment refresh, exports.

Each job writes into a new run folder under ``out_dir`` (by default a folder
under the session's shared ``spark.checkpoint.dir``) and then appends to the
folder's commit log.  Readers use the latest committed run, so a rerun
replaces the previous outputs without deleting anything, and a run that
stopped half-way is never read.  Intermediate tables are written once and
read back, which cuts lineage and lets every report reuse them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import catchment as C
from carelens.operators.current import clinic_current
from carelens.operators.enrich import enrich_facilities, with_nse_group
from carelens.operators.validation import clinic_rows_validate
from carelens.plans.reports import ENRICHED_REPORTS, REPORT_BUILDERS
from carelens.plans.tables import upsert_current
from carelens.schemas import CLINIC_ROWS, MUNICIPAL_STATS
from carelens.sources import tables
from carelens.sources.geojson import read_catchment_features, write_catchment_features
from carelens.sources.records import read_records, write_records
from carelens.workspace import commit_run, new_run, run_dir


def _write(df: DataFrame, path: str, partition_by=None) -> str:
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def _manifest(spark: SparkSession, outputs: dict, key: str) -> DataFrame:
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias(key), "rows")
        for name, path in outputs.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_refresh(
    spark: SparkSession,
    tables_dir: str,
    state=None,
    nse_group=None,
    specialty=None,
    out_dir: str = None,
    kept_dir: str = None,
    report_threads: int = 4,
) -> DataFrame:
    """Validate, merge and enrich the clinic files, then write all twenty reports.

    The rows are merged into the current table kept in ``kept_dir``; without
    it, the reports cover just these rows, whatever ``out_dir`` holds already.

    Returns a manifest: one row per report with its row count.
    """
    base = out_dir or run_dir(spark, "dashboard_refresh")
    run = new_run(base)
    rows = tables.clinic_rows(spark, tables_dir)

    # Check every row once, then split the written result.
    checked = spark.read.parquet(_write(clinic_rows_validate(rows), f"{run}/_checked"))
    outputs = {
        "valid_rows": _write(checked.filter(F.col("reject_reason").isNull()).drop("reject_reason"), f"{run}/valid_rows"),
        "quarantine": _write(checked.filter(F.col("reject_reason").isNotNull()), f"{run}/quarantine"),
    }
    outputs["reject_counts"] = _write(
        spark.read.parquet(outputs["quarantine"]).groupBy("reject_reason").agg(F.count(F.lit(1)).alias("rows")),
        f"{run}/reject_counts",
    )
    outputs["current"] = upsert_current(spark, rows, kept_dir or f"{run}/current_state")["current"]
    current_plain = spark.read.schema(CLINIC_ROWS).parquet(outputs["current"])
    current = with_nse_group(current_plain)
    outputs["enriched"] = _write(
        enrich_facilities(current_plain, tables.municipal_stats(spark, tables_dir)), f"{run}/enriched"
    )
    enriched = spark.read.parquet(outputs["enriched"])

    def write_report(name):
        src = enriched if name in ENRICHED_REPORTS else current
        return name, _write(REPORT_BUILDERS[name](src, state, nse_group, specialty), f"{run}/reports/{name}")

    # The reports are independent jobs over two materialised tables;
    # submitting them from a few threads lets Spark run them side by side.
    with ThreadPoolExecutor(max_workers=report_threads) as pool:
        reports = dict(pool.map(write_report, REPORT_BUILDERS))
    commit_run(spark, base, run, {**outputs, **{f"reports/{k}": v for k, v in reports.items()}})
    return _manifest(spark, reports, "report")


def catchment_refresh(
    spark: SparkSession, tables_dir: str, state=C.DEFAULT_STATE, radius_km=C.DEFAULT_RADIUS_KM, out_dir: str = None
) -> DataFrame:
    """Buffers, contained zones, scores and the three map layers for one radius, written as tables.

    Returns a manifest: one row per written table with its row count.  An
    invalid radius writes empty tables with the usual columns.
    """
    base = out_dir or run_dir(spark, "catchment_refresh")
    run = new_run(base)
    cur = clinic_current(tables.clinic_rows(spark, tables_dir))
    fac = C.with_radius(C.catchment_facilities(cur, state), radius_km).select(
        "facility_id", "lat", "lon", "radius_km", "level"
    )
    fac_path = _write(fac, f"{run}/_facilities")
    fac = spark.read.parquet(fac_path)
    zones = tables.zone_shapes(spark, tables_dir)
    out = {}
    out["catchment_polygons"] = _write(C.catchment_polygons(fac), f"{run}/catchment_polygons")
    pairs_path = _write(C.zone_pairs(fac, zones, C.param_levels([radius_km])), f"{run}/_pairs")
    pairs = spark.read.parquet(pairs_path)
    out["catchment_zone_pairs"] = _write(
        pairs.select("facility_id", "zone_code", "population", "nse_score"), f"{run}/catchment_zone_pairs"
    )
    out["catchment_scores"] = _write(
        C.scores_from_pairs(fac, pairs).select("facility_id", "lat", "lon", "zone_count", "population", "weighted_score"),
        f"{run}/catchment_scores",
    )
    out["covered_zones"] = _write(C.covered_zones(pairs, zones), f"{run}/covered_zones")
    out["catchment_ring_vertices"] = _write(
        C.ring_vertices(spark.read.parquet(out["catchment_polygons"])), f"{run}/catchment_ring_vertices"
    )
    commit_run(spark, base, run, out)
    return _manifest(spark, out, "table")


def export_records(spark: SparkSession, tables_dir: str, out_dir: str = None) -> DataFrame:
    """Write current facilities, municipal statistics and the enriched table as JSON Lines.

    Null fields are written as null.  The current table is merged once and
    kept beside the exports, which both read it.  Returns (dataset, records)
    counted by reading each folder back.
    """
    base = out_dir or run_dir(spark, "export_records")
    run = new_run(base)
    current = _write(clinic_current(tables.clinic_rows(spark, tables_dir)), f"{run}/_current")
    cur = spark.read.schema(CLINIC_ROWS).parquet(current)
    stats = tables.municipal_stats(spark, tables_dir)
    enriched = enrich_facilities(cur, stats)
    paths = {"facilities": f"{run}/facilities", "municipalities": f"{run}/municipalities", "enriched": f"{run}/enriched"}
    write_records(cur, paths["facilities"])
    write_records(stats, paths["municipalities"])
    write_records(enriched, paths["enriched"])
    commit_run(spark, base, run, paths)
    schemas = {"facilities": CLINIC_ROWS, "municipalities": MUNICIPAL_STATS, "enriched": enriched.schema}
    parts = [
        read_records(spark, p, schemas[n]).agg(F.count(F.lit(1)).cast("bigint").alias("records")).select(
            F.lit(n).alias("dataset"), "records"
        )
        for n, p in paths.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def catchment_features_export(
    spark: SparkSession, tables_dir: str, state=C.DEFAULT_STATE, radius_km=C.DEFAULT_RADIUS_KM, out_dir: str = None
) -> DataFrame:
    """Write catchments with scores as line-delimited GeoJSON and read them back."""
    base = out_dir or run_dir(spark, "catchment_features")
    run = new_run(base)
    cur = clinic_current(tables.clinic_rows(spark, tables_dir))
    fac = C.with_radius(C.catchment_facilities(cur, state), radius_km)
    zones = tables.zone_shapes(spark, tables_dir)
    scores = C.catchment_scores(fac, zones, C.param_levels([radius_km]))
    path = f"{run}/features"
    write_catchment_features(C.catchment_polygons(scores, keep=("weighted_score",)), path)
    commit_run(spark, base, run, {"features": path})
    return read_catchment_features(spark, path)
