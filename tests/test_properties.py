"""Property tests: the current-table merge against a plain-Python statement of the rule."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carelens.operators.current import clinic_current, clinic_versions
from carelens.schemas import CLINIC_COLUMNS, CLINIC_ROWS

MONTHS = [dt.datetime(2024, m, 1) for m in (1, 2, 3)]
LOADS = [dt.datetime(2024, 4, d) for d in (1, 2, 3)]


def _row(fid, month, load, size, cons):
    r = dict.fromkeys(CLINIC_COLUMNS)
    r.update(facility_id=fid, snapshot_at=month, loaded_at=load, size_class=size, consultations=cons, source_file="f.csv")
    return tuple(r[c] for c in CLINIC_COLUMNS)


rows_strategy = st.lists(
    st.builds(
        _row,
        st.sampled_from(["A", "B", "C", None, "NA"]),
        st.sampled_from(MONTHS),
        st.sampled_from(LOADS),
        st.sampled_from(["Micro", "Small", None]),
        st.sampled_from([1.0, 2.0, None, float("nan")]),
    ),
    max_size=14,
)


def _norm(r):
    d = dict(zip(CLINIC_COLUMNS, r))
    if d["facility_id"] == "NA":
        d["facility_id"] = None
    c = d["consultations"]
    if c is not None and c != c:
        d["consultations"] = None
    return d


def _expected_current(rows):
    by = {}
    for r in map(_norm, rows):
        if r["facility_id"] is not None:
            by.setdefault(r["facility_id"], []).append(r)
    out = set()
    for fid, rs in by.items():
        top = max((r["snapshot_at"], r["loaded_at"]) for r in rs)
        winners = {tuple(r[c] for c in CLINIC_COLUMNS) for r in rs if (r["snapshot_at"], r["loaded_at"]) == top}
        if len(winners) == 1:
            out |= winners
    return out


def _expected_versions(rows):
    by = {}
    for r in map(_norm, rows):
        if r["facility_id"] is not None:
            by.setdefault((r["facility_id"], r["snapshot_at"]), []).append(r)
    out = set()
    for rs in by.values():
        top = max(r["loaded_at"] for r in rs)
        winners = {tuple(r[c] for c in CLINIC_COLUMNS) for r in rs if r["loaded_at"] == top}
        if len(winners) == 1:
            out |= winners
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_current_and_versions_match_the_rule(spark, rows):
    df = spark.createDataFrame(rows, CLINIC_ROWS)
    got = {tuple(r) for r in clinic_current(df).collect()}
    assert got == _expected_current(rows)
    got_v = {tuple(r) for r in clinic_versions(df).collect()}
    assert got_v == _expected_versions(rows)
