"""Age histogram, staff-load outliers and overloaded catchments against plain Python over the current table."""

import math

import pytest

from carelens.plans import catchments, facilities, reports

LIMITS = {"Micro": 100, "Small": 150, "Medium": 200}


@pytest.fixture(scope="module")
def current(spark, odd_dir):
    return facilities.clinic_current(spark, odd_dir).collect()


def test_age_histogram(spark, odd_dir, current):
    ages = [r.age_years for r in current if r.age_years is not None]
    wanted = (max(ages) - min(ages)) / 20
    width = min(m * 10.0**e for e in range(-6, 7) for m in (1, 2, 5) if m * 10.0**e > wanted)
    first = math.floor(min(ages) / width)
    counts = [0] * (math.floor(max(ages) / width) - first + 1)
    for age in ages:
        counts[math.floor(age / width) - first] += 1
    bins = sorted(reports.age_histogram(spark, odd_dir).collect(), key=lambda r: r.bin_start)
    assert [r.n for r in bins] == counts
    assert [r.bin_start for r in bins] == pytest.approx([(first + i) * width for i in range(len(counts))])


def test_staff_load_outliers(spark, odd_dir, current):
    loads = {}
    for r in current:
        if r.specialty is not None and r.staff and r.consultations is not None:
            loads.setdefault(r.specialty, []).append((r.consultations / r.staff, r.facility_id))
    want = set()
    for specialty, values in loads.items():
        xs = sorted(v for v, _ in values)

        def at(p):
            h = min(max(len(xs) * p + 0.5, 1), len(xs))
            return xs[int(h) - 1] + (h - int(h)) * (xs[min(int(h), len(xs) - 1)] - xs[int(h) - 1])

        q1, q3 = at(0.25), at(0.75)
        want |= {(f, specialty) for v, f in values if not q1 - 1.5 * (q3 - q1) <= v <= q3 + 1.5 * (q3 - q1)}
    got = [(r.facility_id, r.specialty) for r in reports.staff_load_box_outliers(spark, odd_dir).collect()]
    assert want and sorted(got) == sorted(want)


def test_overloaded_catchments(spark, odd_dir, current):
    def over(r):
        if r.size_class not in LIMITS or r.consultations is None or r.staff is None:
            return False
        return r.consultations > 0 if r.staff == 0 else r.staff > 0 and r.consultations / r.staff > LIMITS[r.size_class]

    busy = {r.facility_id: (r.size_class, r.consultations, r.staff) for r in current if over(r)}
    scores = catchments.catchment_scores(spark, odd_dir).collect()
    want = {r.facility_id: (*busy[r.facility_id], r.zone_count) for r in scores if r.facility_id in busy}
    got = {r.facility_id: tuple(r)[1:5] for r in catchments.overloaded_catchments(spark, odd_dir).collect()}
    assert want and got == want
