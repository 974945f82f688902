"""Derived clinic measures: socioeconomic group, staff load and the overload rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seven socioeconomic labels of the clinic files and the four report groups they fold into.
NSE_GROUPS = {
    "Alto": "Alto",
    "Medio-Alto": "Medio-Alto",
    "Medio": "Medio-Alto",
    "Medio-Bajo": "Medio-Bajo",
    "Bajo-Alto": "Medio-Bajo",
    "Bajo-Medio": "Bajo",
    "Bajo": "Bajo",
}

# Consultations per staff member above which a clinic of each size class is overloaded.
LOAD_LIMITS = {"Micro": 100.0, "Small": 150.0, "Medium": 200.0}

# The value that switches a report filter off, besides NULL and the empty string.
ALL_VALUE = "Todos"


def _lookup(mapping: dict, key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def nse_group(nse: Column) -> Column:
    """Four-level group of a seven-level label; any other label gives NULL."""
    return F.when(nse.isNotNull(), _lookup(NSE_GROUPS, nse))


def load_limit(size_class: Column) -> Column:
    """Consultations-per-staff limit of a size class; NULL for unknown or NULL classes."""
    return F.when(size_class.isNotNull(), _lookup(LOAD_LIMITS, size_class)).cast("double")


def staff_load(consultations: Column, staff: Column) -> Column:
    """consultations / staff; NULL when staff is 0 or either is NULL."""
    return F.when(staff != 0, consultations / staff)


def overloaded(size_class: Column, consultations: Column, staff: Column) -> Column:
    """True when the load exceeds the class limit; zero staff with work counts as over.

    Never NULL: missing inputs or classes without a limit give false.
    """
    limit = load_limit(size_class)
    over = F.when(staff > 0, (consultations / staff) > limit).when(staff == 0, consultations > 0)
    return F.coalesce(limit.isNotNull() & consultations.isNotNull() & over, F.lit(False))


def place_label(state: Column, municipality: Column) -> Column:
    """'state, municipality'; NULL when either part is NULL."""
    return F.concat(state, F.lit(", "), municipality)
