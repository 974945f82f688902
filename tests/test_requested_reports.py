"""Reports made for many filter choices at once equal those made for one choice."""

import os

import pytest
from pyspark.sql import functions as F

from carelens.operators.enrich import enrich_facilities, with_nse_group
from carelens.plans.base import current_facilities
from carelens.plans.reports import ENRICHED_REPORTS, REPORT_BUILDERS
from carelens.plans.requested_reports import per_choice, requested_choices, requested_reports
from carelens.sources import tables
from carelens.workspace import cut_lineage


def sorted_rows(frame):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in frame.collect()), key=repr)


@pytest.fixture(scope="module")
def odd(odd_dir):
    return odd_dir


def test_each_choice_selects_its_own_facilities(spark, odd):
    current = cut_lineage(with_nse_group(current_facilities(spark, odd)))
    choices = requested_choices(tables.dashboard_requests(spark, odd))
    found = {r.choice: r["count"] for r in per_choice(current, choices).groupBy("choice").count().collect()}
    facilities = current.select("state", "nse_group", "specialty").collect()
    for c in choices.collect():
        wanted = [(c.state, 0), (c.nse_group, 1), (c.specialty, 2)]
        assert found.get(c.choice, 0) == sum(all(v is None or f[i] == v for v, i in wanted) for f in facilities)


def test_reports_equal_single_filtered_ones(spark, odd, tmp_path):
    counts = requested_reports(spark, odd, out_dir=str(tmp_path)).collect()
    asked = {(r.state, r.nse_group, r.specialty) for r in counts}
    assert len(counts) == 20 * len(asked) == len({tuple(r)[:4] for r in counts})
    run = next(os.scandir(tmp_path / "runs")).path
    current = cut_lineage(current_facilities(spark, odd))
    sources = {True: cut_lineage(enrich_facilities(current, tables.municipal_stats(spark, odd))), False: cut_lineage(with_nse_group(current))}
    busiest = max((sum(r.rows for r in counts if tuple(r)[:3] == c), str(c), c) for c in asked if None not in c or c.count(None) == 1)[2]
    for choice in [(None, None, None), busiest]:
        rows = {r.report: r.rows for r in counts if tuple(r)[:3] == choice}
        for name, build in REPORT_BUILDERS.items():
            expected = build(sources[name in ENRICHED_REPORTS], *choice)
            named = zip(("for_state", "for_nse_group", "for_specialty"), choice)
            written = spark.read.parquet(f"{run}/reports/{name}")
            for column, value in named:
                written = written.filter(F.col(column).eqNullSafe(F.lit(value)))
            want = sorted_rows(expected)
            assert sorted_rows(written.select(expected.columns)) == want, name
            assert rows[name] == len(want)
