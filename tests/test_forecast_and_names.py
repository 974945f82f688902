"""Repaired place names and consultation forecasts."""

import math
import unicodedata

import pytest

from carelens.operators import forecast
from carelens.operators.place_names import plain_name, repair_place_names


def test_plain_name():
    composed, decomposed = "Peñón  de\tlos Baños ", unicodedata.normalize("NFD", "PEÑÓN DE LOS BAÑOS")
    assert plain_name(composed) == plain_name(decomposed) == "penon de los banos"
    assert plain_name("  ") == ""


def test_repairs(spark):
    current = spark.createDataFrame(
        [("exact", "Nuevo León", "Apodaca"), ("accent", "nuevo leon ", "APODACA"), ("tilde", "Nuevo León", "Pena"),
         ("two", "Nuevo León", "garcia"), ("none", "Nuevo León", "Elsewhere"), ("null", None, "Apodaca")],
        "facility_id string, state string, municipality string",
    )
    stats = spark.createDataFrame(
        [("Nuevo León", "Apodaca"), ("Nuevo León", "Apodaca"), ("Nuevo León", "Peña"), ("Nuevo León", "García"),
         ("Nuevo León", "Garcia"), (None, "apodaca")],
        "state_name string, municipality_name string",
    )
    got = {r.facility_id: tuple(r)[3:] for r in repair_place_names(current, stats).collect()}
    assert got == {
        "accent": ("repaired", "Nuevo León", "Apodaca"),
        "tilde": ("repaired", "Nuevo León", "Peña"),
        "two": ("ambiguous", None, None),
        "none": ("unknown", None, None),
        "null": ("unknown", None, None),
    }


def test_smoothing_equals_a_plain_loop(spark):
    series = {"a": [10.0, 20.0, 12.0, 18.0, 11.0], "b": [5.0], "c": [100.0, 90.0, 110.0]}
    rows = [(name, f"2024-0{i + 1}-01", v) for name, values in series.items() for i, v in enumerate(values)]
    history = spark.createDataFrame([*rows, ("a", "2024-06-01", None), ("d", "2024-01-01", None)], "facility_id string, valid_from string, consultations double")

    def smooth(values, fraction):
        level, error = math.log1p(values[0]), 0.0
        for v in values[1:]:
            error += abs(v - math.expm1(level))
            level += fraction * (math.log1p(v) - level)
        return math.expm1(level), error

    best = min(forecast.FRACTIONS, key=lambda f: sum(smooth(values, f)[1] for values in series.values()))
    assert forecast.fit_fraction(forecast.known_series(history)) == best
    got = {r.facility_id: (r.last_value, r.forecast) for r in forecast.forecast_next(history).collect()}
    assert got == {name: (values[-1], pytest.approx(smooth(values, best)[0])) for name, values in series.items()}
    assert forecast.forecast_next(history.filter("false")).count() == 0
