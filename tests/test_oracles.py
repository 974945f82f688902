"""Each query against an independent SQL statement of its result, on the sf0.01 tables."""

import pytest

from carelens.plans import facilities, reports, requests
from tests.compare import assert_same, duck

CASES = [
    (facilities.clinic_current, facilities.CLINIC_CURRENT_SQL),
    (facilities.clinic_as_of, facilities.CLINIC_AS_OF_SQL),
    (facilities.enrich_facilities, facilities.ENRICH_FACILITIES_SQL),
    (facilities.enrich_unmatched, facilities.ENRICH_UNMATCHED_SQL),
    (facilities.municipal_key_duplicates, facilities.MUNICIPAL_KEY_DUPLICATES_SQL),
    (facilities.late_row_report, facilities.LATE_ROW_REPORT_SQL),
    (facilities.clinic_history, facilities.CLINIC_HISTORY_SQL),
    (facilities.facility_id_conflicts, facilities.FACILITY_ID_CONFLICTS_SQL),
    (facilities.size_class_changes, facilities.SIZE_CLASS_CHANGES_SQL),
    (facilities.overload_transitions, facilities.OVERLOAD_TRANSITIONS_SQL),
    (facilities.monthly_consultations_trend, facilities.MONTHLY_CONSULTATIONS_TREND_SQL),
    (facilities.clinic_rows_validate, facilities.CLINIC_ROWS_VALIDATE_SQL),
    (facilities.facility_churn, facilities.FACILITY_CHURN_SQL),
    (reports.size_distribution, reports.SIZE_DISTRIBUTION_SQL),
    (reports.insurance_distribution, reports.INSURANCE_DISTRIBUTION_SQL),
    (reports.nse_distribution, reports.NSE_DISTRIBUTION_SQL),
    (reports.top_municipalities, reports.TOP_MUNICIPALITIES_SQL),
    (reports.consultation_points, reports.CONSULTATION_POINTS_SQL),
    (reports.coverage_points, reports.COVERAGE_POINTS_SQL),
    (reports.low_income_by_size, reports.LOW_INCOME_BY_SIZE_SQL),
    (reports.low_income_points, reports.LOW_INCOME_POINTS_SQL),
    (reports.age_vs_consultations, reports.AGE_VS_CONSULTATIONS_SQL),
    (reports.staff_vs_consultations, reports.STAFF_VS_CONSULTATIONS_SQL),
    (reports.nse_points, reports.NSE_POINTS_SQL),
    (reports.specialty_points, reports.SPECIALTY_POINTS_SQL),
    (reports.age_box, reports.AGE_BOX_SQL),
    (reports.staff_load_box, reports.STAFF_LOAD_BOX_SQL),
    (reports.overloaded_by_city, reports.OVERLOADED_BY_CITY_SQL),
    (reports.overloaded_by_specialty, reports.OVERLOADED_BY_SPECIALTY_SQL),
    (reports.specialty_distribution, reports.SPECIALTY_DISTRIBUTION_SQL),
    (reports.consultations_by_specialty, reports.CONSULTATIONS_BY_SPECIALTY_SQL),
    (reports.consultations_by_nse, reports.CONSULTATIONS_BY_NSE_SQL),
    (reports.overloaded_facilities, reports.OVERLOADED_FACILITIES_SQL),
    (reports.facility_metrics, reports.FACILITY_METRICS_SQL),
    (reports.state_summary, reports.STATE_SUMMARY_SQL),
    (reports.filter_options, reports.FILTER_OPTIONS_SQL),
    (reports.filter_cube, reports.FILTER_CUBE_SQL),
    (reports.municipality_coverage, reports.MUNICIPALITY_COVERAGE_SQL),
    (requests.request_routing, requests.REQUEST_ROUTING_SQL),
    (requests.request_sessions, requests.REQUEST_SESSIONS_SQL),
    (requests.request_filter_popularity, requests.REQUEST_FILTER_POPULARITY_SQL),
]


@pytest.fixture(scope="module")
def con_sf001(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def con_odd(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_sf001(spark, sf001, con_sf001, job, sql):
    assert_same(job(spark, sf001), con_sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, con_odd, job, sql):
    assert_same(job(spark, odd_dir), con_odd, sql)
