"""Normalise missing values the way the source CSV files mean them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell texts that the clinic and municipal CSV files use for "no value".
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan"]


def null_if_missing(c: Column) -> Column:
    """A string column with the missing tokens turned into NULL (no trimming).

    The tokens are short, so most values are told from them by their length alone.
    """
    short = F.octet_length(c) <= max(map(len, MISSING_TOKENS))
    missing = short & F.array_contains(F.array(*map(F.lit, MISSING_TOKENS)), c)
    return F.when(missing, F.lit(None).cast("string")).otherwise(c)


def null_if_nan(c: Column) -> Column:
    """A double column with NaN turned into NULL (Spark sorts NaN above every number)."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def normalize_missing(df: DataFrame, strings: bool = True) -> DataFrame:
    """Null out NaN in every double column and, optionally, missing tokens in strings."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = null_if_nan(c)
        elif strings and isinstance(field.dataType, T.StringType):
            c = null_if_missing(c)
        else:
            cols.append(c)
            continue
        cols.append(c.alias(field.name))
    return df.select(*cols)
