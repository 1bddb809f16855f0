"""Zone lookup joins.

The zone lookup is a small dimension (one row per taxi zone). Both trip
pipelines join it twice, once per role, as left joins: an unknown id gives
null names and a repeated lookup id multiplies its trips, exactly as a plain
left equi-join does.

Spark broadcasts the lookup if its size allows, and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.columns import DO_ID, PU_ID

_ROLES = {
    "pickup": (PU_ID, "pickup_zone", "pickup_borough"),
    "dropoff": (DO_ID, "dropoff_zone", "dropoff_borough"),
}


def lookup_role_projection(zones: DataFrame, role: str, with_borough: bool = True) -> DataFrame:
    """The lookup renamed for one role: ``PULocationID, pickup_zone[, pickup_borough]``.

    Repeated ids and null names are kept; ``service_zone`` is dropped.
    """
    if role not in _ROLES:
        raise ValueError(f"role must be 'pickup' or 'dropoff', not {role!r}")
    id_col, zone_col, borough_col = _ROLES[role]
    cols = [F.col("LocationID").alias(id_col), F.col("Zone").alias(zone_col)]
    if with_borough:
        cols.append(F.col("Borough").alias(borough_col))
    return zones.select(*cols)


def first_match_flag(role: str) -> str:
    """Name of the flag ``join_zones(mark_first_match=True)`` adds for a role."""
    return f"__{role}_first_match"


def join_zones(
    trips: DataFrame,
    zones: DataFrame,
    with_borough: bool = False,
    mark_first_match: bool = False,
) -> DataFrame:
    """Add ``pickup_zone`` and ``dropoff_zone`` (and boroughs) by two left joins.

    Trip columns keep their names and types; the lookup's key columns are
    dropped after each join. Spark broadcasts the lookup if its size allows.

    With ``mark_first_match`` each role also adds a boolean flag (see
    ``first_match_flag``) that is true on exactly one of the rows a trip
    fans out to for that role (and on unmatched trips), so counting rows
    with both flags true counts the trips before the joins multiplied them.
    """
    out = trips
    for role in ("pickup", "dropoff"):
        id_col, zone_col, _ = _ROLES[role]
        table = lookup_role_projection(zones, role, with_borough)
        if mark_first_match:
            per_id = Window.partitionBy(id_col).orderBy(*[F.col(c).asc_nulls_last() for c in table.columns])
            table = table.withColumn(first_match_flag(role), F.row_number().over(per_id) == 1)
        key = f"__{id_col}_lookup"
        out = out.join(table.withColumnRenamed(id_col, key), F.col(id_col) == F.col(key), "left").drop(key)
        if mark_first_match:
            out = out.withColumn(first_match_flag(role), F.coalesce(first_match_flag(role), F.lit(True)))
    return out


def join_zones_boroughs(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """``join_zones`` that also adds ``pickup_borough`` and ``dropoff_borough``."""
    return join_zones(trips, zones, with_borough=True)
