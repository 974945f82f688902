"""Forecast of each facility's monthly consultations by exponential smoothing.

A facility's level moves, with each month, by a fraction of the gap between
the month's figure and the level; the level is the forecast of the month that
follows.  The fraction is fitted: every candidate forecasts every known month
of every facility from the months before it, and the one with the smallest
total absolute error is taken.  Levels are kept as logarithms, so that a
single wild figure, such as a total typed with two digits too many, does not
carry the forecasts of the following months away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Candidate fractions.  1 would repeat the last value.
FRACTIONS = [i / 20 for i in range(1, 20)]


def _smoothed(values: Column, fraction: float) -> Column:
    """Struct of the forecast after all ``values`` and the summed error of the forecasts on the way."""
    size = lambda value: F.log1p(F.greatest(value, F.lit(0.0)))
    start = F.struct(size(F.element_at(values, 1)).alias("level"), F.lit(0.0).alias("error"))

    def step(state: Column, value: Column) -> Column:
        level = state["level"] + F.lit(fraction) * (size(value) - state["level"])
        return F.struct(level.alias("level"), (state["error"] + F.abs(F.expm1(state["level"]) - value)).alias("error"))

    finish = lambda state: F.struct(F.greatest(F.expm1(state["level"]), F.lit(0.0)).alias("forecast"), state["error"].alias("error"))
    return F.aggregate(F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(0))), start, step, finish)


def known_series(history: DataFrame) -> DataFrame:
    """(facility_id, values): known consultations in order of month; one entry a month at most."""
    known = history.filter(F.col("consultations").isNotNull())
    said = F.array_sort(F.collect_list(F.struct("valid_from", "consultations")))
    return known.groupBy("facility_id").agg(said.alias("_said")).select("facility_id", F.col("_said.consultations").alias("values"))


def fit_fraction(series: DataFrame) -> float:
    """The candidate with the smallest total error; the driver gets one sum per candidate."""
    errors = series.agg(*(F.sum(_smoothed(F.col("values"), f)["error"]).alias(str(i)) for i, f in enumerate(FRACTIONS))).first()
    return min(zip((e or 0.0 for e in errors), FRACTIONS))[1]


def forecast_next(history: DataFrame) -> DataFrame:
    """(facility_id, last_value, forecast) for the month after ``history``.

    Facilities without a known figure have no row; a forecast is never negative.
    """
    series = known_series(history)
    smoothed = _smoothed(F.col("values"), fit_fraction(series))
    return series.select("facility_id", F.element_at("values", -1).alias("last_value"), smoothed["forecast"].alias("forecast"))
