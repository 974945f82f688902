"""End-to-end jobs: manifests agree with the single queries; exports read back intact; reruns agree."""

import json

from carelens.operators.current import clinic_current
from carelens.operators.enrich import enrich_facilities
from carelens.plans import catchments, jobs, reports
from carelens.schemas import CLINIC_ROWS, MUNICIPAL_STATS
from carelens.sources import tables
from carelens.sources.records import read_records
from carelens.workspace import latest_outputs, run_dir


def _same_multiset(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dashboard_refresh_manifest_and_rerun(spark, sf0001):
    out = run_dir(spark, "test_dashboard")
    first = {r.report: r.rows for r in jobs.dashboard_refresh(spark, sf0001, state="Nuevo León", out_dir=out).collect()}
    assert set(first) == set(reports.REPORT_BUILDERS)
    for name, n in first.items():
        assert getattr(reports, name)(spark, sf0001, state="Nuevo León").count() == n, name
    again = {r.report: r.rows for r in jobs.dashboard_refresh(spark, sf0001, state="Nuevo León", out_dir=out).collect()}
    assert again == first
    latest = latest_outputs(spark, out)
    assert "reports/nse_points" in latest and "quarantine" in latest
    q = spark.read.parquet(latest["quarantine"])
    valid = spark.read.parquet(latest["valid_rows"])
    assert q.count() + valid.count() == tables.clinic_rows(spark, sf0001).count()


def test_catchment_refresh_manifest(spark, sf0001):
    got = {r.table: r.rows for r in jobs.catchment_refresh(spark, sf0001).collect()}
    assert got["catchment_polygons"] == catchments.catchment_polygons(spark, sf0001).count()
    assert got["catchment_zone_pairs"] == catchments.catchment_zone_pairs(spark, sf0001).count()
    assert got["catchment_scores"] == catchments.catchment_scores(spark, sf0001).count()
    assert got["covered_zones"] == catchments.covered_zones(spark, sf0001).count()
    assert got["catchment_ring_vertices"] == 65 * got["catchment_polygons"]


def test_catchment_refresh_invalid_radius_writes_empty_tables(spark, sf0001):
    got = {r.table: r.rows for r in jobs.catchment_refresh(spark, sf0001, radius_km=0).collect()}
    assert len(got) == 5 and set(got.values()) == {0}


def test_export_records_read_back(spark, sf0001):
    out = run_dir(spark, "test_export")
    counts = {r.dataset: r.records for r in jobs.export_records(spark, sf0001, out_dir=out).collect()}
    paths = latest_outputs(spark, out)
    cur = clinic_current(tables.clinic_rows(spark, sf0001))
    stats = tables.municipal_stats(spark, sf0001)
    enr = enrich_facilities(cur, stats)
    _same_multiset(read_records(spark, paths["facilities"], CLINIC_ROWS), cur)
    _same_multiset(read_records(spark, paths["municipalities"], MUNICIPAL_STATS), stats)
    _same_multiset(read_records(spark, paths["enriched"], enr.schema), enr)
    assert counts == {"facilities": cur.count(), "municipalities": stats.count(), "enriched": enr.count()}
    records = [json.loads(r.value) for r in spark.read.text(paths["facilities"]).collect()]
    assert all(set(r) == set(cur.columns) for r in records)
    assert any(value is None for r in records for value in r.values())


def test_catchment_features_round_trip(spark, sf0001):
    got = jobs.catchment_features_export(spark, sf0001)
    polys = catchments.catchment_polygons(spark, sf0001)
    scores = catchments.catchment_scores(spark, sf0001).select("facility_id", "weighted_score")
    want = polys.join(scores, "facility_id").select(*got.columns)
    _same_multiset(got, want)


def test_report_bundle_tabs_and_fallback(spark, sf0001):
    def reports_in(tab):
        rows = reports.report_bundle(spark, sf0001, tab=tab, state="Nuevo León").select("report").distinct().collect()
        return {r.report for r in rows}

    assert reports_in("dashboard3") == set(reports.BUNDLES["dashboard3"])
    assert reports_in("dashboard7") == set(reports.BUNDLES["dashboard1"])
    assert reports_in(None) == set(reports.BUNDLES["dashboard1"])
    assert reports_in("dashboard6") == {"catchment_scores", "covered_zones", "catchment_ring_vertices"}
    full = reports.report_bundle(spark, sf0001, tab="dashboard5", state="Nuevo León")
    for name in reports.BUNDLES["dashboard5"]:
        want = getattr(reports, name)(spark, sf0001, state="Nuevo León").count()
        assert full.filter(full.report == name).count() == want
