"""Match facilities to municipal statistics where names differ only in case, accents or white space."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from carelens.operators.enrich import enrich_facilities, enrich_unmatched


def plain_name(name: str) -> str:
    """Lower-case letters without accents (n for ñ), words parted by one space."""
    letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return " ".join("".join(letters).lower().split())


@F.pandas_udf(StringType())
def plain_names(names: pd.Series) -> pd.Series:
    """:func:`plain_name` of each name; NULL stays NULL."""
    return names.map(plain_name, na_action="ignore")


def _with_plain(pairs: DataFrame, state: str, municipality: str) -> DataFrame:
    return pairs.withColumns({"_state": plain_names(state), "_municipality": plain_names(municipality)})


def repair_place_names(current: DataFrame, stats: DataFrame) -> DataFrame:
    """One row per facility that the exact name join drops, with the municipality it means.

    ``status`` is 'repaired' where exactly one listed (state, municipality)
    pair has alike names, 'ambiguous' where several have, and 'unknown' where
    none has or a name is NULL.  Names are made plain once per distinct pair,
    and the matches, no more than there are spellings, go back to the facilities.
    """
    lost = enrich_unmatched(current, stats)
    listed = _with_plain(stats.select("state_name", "municipality_name").distinct(), "state_name", "municipality_name")
    per_name = listed.groupBy("_state", "_municipality").agg(
        F.count(F.lit(1)).alias("_found"), F.first(F.struct("state_name", "municipality_name")).alias("_match")
    )
    spelt = _with_plain(lost.select("state", "municipality").distinct(), "state", "municipality")
    # An inner join: NULL is alike to nothing, and unknown names need no row here.
    matches = spelt.join(F.broadcast(per_name), ["_state", "_municipality"]).select("state", "municipality", "_found", "_match")
    one = F.col("_found") == 1

    def matched(part: str) -> Column:
        return F.when(one, F.col(f"_match.{part}"))

    return lost.join(matches, ["state", "municipality"], "left").select(
        "facility_id",
        "state",
        "municipality",
        F.when(one, "repaired").when(F.col("_found") > 1, "ambiguous").otherwise("unknown").alias("status"),
        matched("state_name").alias("matched_state"),
        matched("municipality_name").alias("matched_municipality"),
    )


def enrich_repaired(current: DataFrame, stats: DataFrame, repairs: DataFrame) -> DataFrame:
    """The enriched table with repaired facilities added under their own names.

    A municipality listed twice gives two rows, as in the exact join.
    """
    repaired = repairs.filter("status = 'repaired'").select("facility_id", "matched_state", "matched_municipality")
    renamed = current.join(repaired, "facility_id").withColumns({"state": F.col("matched_state"), "municipality": F.col("matched_municipality")})
    own = repairs.select("facility_id", F.col("state").alias("_state"), F.col("municipality").alias("_municipality"))
    exact = enrich_facilities(current, stats)
    added = enrich_facilities(renamed, stats).join(own, "facility_id").withColumns({"state": F.col("_state"), "municipality": F.col("_municipality")})
    return exact.unionByName(added.select(exact.columns))
