"""Reports with their filters on, against the SQL statements restricted to the filtered base."""

import re

import pytest

from carelens.plans import reports
from carelens.plans.sql_common import BASES_CTE
from tests.compare import assert_same, duck

FILTERED = [
    "SIZE_DISTRIBUTION", "INSURANCE_DISTRIBUTION", "NSE_DISTRIBUTION", "TOP_MUNICIPALITIES",
    "CONSULTATION_POINTS", "COVERAGE_POINTS", "LOW_INCOME_BY_SIZE", "AGE_VS_CONSULTATIONS",
    "NSE_POINTS", "AGE_BOX", "STAFF_LOAD_BOX", "OVERLOADED_BY_CITY", "OVERLOADED_BY_SPECIALTY",
    "SPECIALTY_DISTRIBUTION", "CONSULTATIONS_BY_SPECIALTY", "CONSULTATIONS_BY_NSE", "OVERLOADED_FACILITIES",
]

CHOICES = [
    {"state": "Nuevo León"},
    {"nse_group": "Bajo", "specialty": "Dental"},
    {"state": "Jalisco", "nse_group": "Medio-Alto", "specialty": "General"},
    {"state": "Todos", "nse_group": "", "specialty": None},
    {"state": "Nuevo Leon"},
]


def _filtered_sql(sql: str, flt: dict) -> str:
    conds = [f"{c} = '{v}'" for c, v in flt.items() if v not in (None, "", "Todos")]
    where = " AND ".join(conds) if conds else "true"
    body = sql.replace(BASES_CTE, "")
    body = re.sub(r"\bfb\b", "fbf", body)
    body = re.sub(r"\beb\b", "ebf", body)
    extra = f", fbf AS (SELECT * FROM fb WHERE {where}), ebf AS (SELECT * FROM eb WHERE {where})"
    return body.replace("WITH ", "WITH " + BASES_CTE + extra, 1)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("flt", CHOICES, ids=[str(c) for c in CHOICES])
@pytest.mark.parametrize("name", FILTERED)
def test_filtered_report(spark, sf001, con, name, flt):
    job = getattr(reports, name.lower())
    sql = _filtered_sql(getattr(reports, f"{name}_SQL"), flt)
    assert_same(job(spark, sf001, **flt), con, sql)
