"""Plan checks: no nested-loop or cartesian joins in the containment join, no Python in
report and catchment plans, and filters and column pruning reaching the Parquet scan."""

import pytest

from carelens.plans import catchments, facilities, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("radius", [1.0, 5.0, 20.0])
def test_containment_join_is_an_equi_join(spark, sf0001, radius):
    plan = _plan(catchments.catchment_zone_pairs(spark, sf0001, radius_km=radius))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


@pytest.mark.parametrize(
    "job",
    [reports.consultations_by_nse, reports.age_vs_consultations, reports.overloaded_by_city, reports.filter_cube,
     catchments.catchment_scores, facilities.clinic_history, facilities.overload_transitions],
)
def test_no_python_in_plans(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in plan


def test_filters_and_pruning_reach_the_scan(spark, sf0001):
    plan = _plan(facilities.clinic_as_of(spark, sf0001, "2024-06-30 00:00:00"))
    assert "PushedFilters: [IsNotNull(loaded_at), LessThanOrEqual(loaded_at" in plan
    plan = _plan(reports.coverage_points(spark, sf0001))
    assert "ReadSchema: struct<state_name:string,municipality_name:string,uninsured:double>" in plan
