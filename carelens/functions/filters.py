"""The three optional report filters: state, socioeconomic group and specialty."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions.labels import ALL_VALUE


def is_active(value) -> bool:
    """A filter value switches its filter on unless it is None, '' or 'Todos'."""
    return value is not None and value != "" and value != ALL_VALUE


def active_value(c: Column) -> Column:
    """Column form of :func:`is_active`: the value when on, else NULL."""
    return F.when(c.isNotNull() & (c != "") & (c != ALL_VALUE), c)


def apply_filters(df: DataFrame, state=None, nse_group=None, specialty=None) -> DataFrame:
    """Keep rows equal to each active filter value, compared exactly."""
    for column, value in (("state", state), ("nse_group", nse_group), ("specialty", specialty)):
        if is_active(value):
            df = df.filter(F.col(column) == F.lit(value))
    return df
