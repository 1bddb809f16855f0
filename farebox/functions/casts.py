"""Casts that never fail, wrap around or invent zeros.

Spark's plain ``cast`` throws under ANSI arithmetic and wraps or zeroes values
without it; ``try_cast`` gives null in both modes, so the result does not
depend on the session's ``spark.sql.ansi.enabled``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    StringType,
)

from farebox.columns import DISTANCE, DO_ID, PASSENGERS, PU_ID


_TARGETS = {"int": IntegerType(), "double": DoubleType()}


def safe_cast(column: str | Column, stored_type: DataType, target: str) -> Column:
    """Cast to ``target`` (``"int"`` or ``"double"``) giving null for values that cannot convert.

    Fractions truncate toward zero when the target is integral; text is read
    as a number first, so ``'1.9'`` becomes 1 and ``'abc'`` null. A column
    already of the target type is returned untouched, which keeps comparisons
    on it eligible for Parquet filter pushdown.
    """
    c = F.col(column) if isinstance(column, str) else column
    target_type = _TARGETS[target]
    if stored_type == target_type:
        return c
    if isinstance(stored_type, StringType) and not isinstance(target_type, StringType):
        c = F.trim(c).try_cast("double")
        if isinstance(target_type, DoubleType):
            return c
    if isinstance(target_type, IntegerType) and isinstance(stored_type, (DoubleType, FloatType)):
        return F.when(~F.isnan(c), c.try_cast("int"))
    if isinstance(target_type, IntegerType) and isinstance(stored_type, DecimalType):
        return c.try_cast("int")
    return c.try_cast(target)


def cast_trip_measures(df: DataFrame) -> DataFrame:
    """Passenger count and both zone ids to int, distance to double."""
    types = {f.name: f.dataType for f in df.schema.fields}
    targets = {PASSENGERS: "int", DISTANCE: "double", PU_ID: "int", DO_ID: "int"}
    return df.withColumns(
        {name: safe_cast(name, types[name], t) for name, t in targets.items() if name in types}
    )
