"""The schema contract an inbox file must meet before it is loaded.

A file is judged from its Parquet footer alone, given as the ``footer``
column of an inbox listing: an array of ``(column_name, data_type)`` structs
under Spark type names. The checks are evaluated per listing row with
higher-order array functions, so auditing any number of files is one
narrow, JVM-side projection with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.plans.ledger import list_inbox

# Type families the contract accepts, matched against whole type names.
TIMESTAMP_TYPES = r"^(timestamp|timestamp_ntz)$"
FLOATING_TYPES = r"^(double|float|decimal\(\d+,\s*\d+\))$"
INTEGER_TYPES = r"^(tinyint|smallint|int|bigint)$"

# Columns whose presence and type are checked, in check order.
TYPED_COLUMNS = [
    ("tpep_pickup_datetime", TIMESTAMP_TYPES),
    ("fare_amount", FLOATING_TYPES),
    ("trip_distance", FLOATING_TYPES),
    ("PULocationID", INTEGER_TYPES),
    ("DOLocationID", INTEGER_TYPES),
]
# Columns the load uses without a type check; their presence is checked
# after the typed columns, so the reasons above keep priority.
PRESENCE_ONLY_COLUMNS = ["tpep_dropoff_datetime", "passenger_count", "VendorID", "total_amount"]
REQUIRED_COLUMNS = [name for name, _ in TYPED_COLUMNS] + PRESENCE_ONLY_COLUMNS

MISSING_REASON = "Missing required column: "
UNREADABLE_REASON = "Unreadable Parquet file"


def _present(name: str) -> str:
    return f"exists(footer, f -> f.column_name = '{name}')"


def _stored_type(name: str) -> str:
    return f"get(filter(footer, f -> f.column_name = '{name}'), 0).data_type"


def _sql_text(text: str) -> str:
    """``text`` as the body of a SQL string literal (backslashes escaped)."""
    return text.replace("\\", "\\\\").replace("'", "\\'")


def _reason_sql() -> str:
    """The contract as one SQL ``CASE``: the first failing check wins."""
    checks = ["WHEN footer IS NULL THEN '" + UNREADABLE_REASON + "'"]
    for name, family in TYPED_COLUMNS:
        checks.append(f"WHEN NOT {_present(name)} THEN '{MISSING_REASON}{name}'")
        checks.append(
            f"WHEN NOT ({_stored_type(name)} RLIKE '{_sql_text(family)}') "
            f"THEN concat('Column {name} has invalid type: ', {_stored_type(name)})"
        )
    for name in PRESENCE_ONLY_COLUMNS:
        checks.append(f"WHEN NOT {_present(name)} THEN '{MISSING_REASON}{name}'")
    return "CASE " + " ".join(checks) + " END"


def contract_reason() -> Column:
    """The first failing check of a listing row's footer, or null.

    Presence then type for each typed column in order, then presence of the
    remaining used columns; a null footer means the file is not readable.
    Written as one SQL expression so the whole contract is a single
    JVM-side expression, however many columns it names.
    """
    return F.expr(_reason_sql())


def inbox_schema_audit(listing: DataFrame) -> DataFrame:
    """One row per inbox Parquet file: ``filename, accepted, reason``."""
    judged = list_inbox(listing, keep_footer=True).withColumn("reason", contract_reason())
    return judged.select("filename", F.col("reason").isNull().alias("accepted"), "reason")


def validate_required_columns(listing: DataFrame) -> DataFrame:
    """For each readable inbox file, the first required column it lacks (or null)."""
    files = list_inbox(listing, keep_footer=True).where(F.col("footer").isNotNull())
    missing = F.expr(
        "CASE " + " ".join(f"WHEN NOT {_present(c)} THEN '{c}'" for c in REQUIRED_COLUMNS) + " END"
    )
    return files.select(
        "filename",
        missing.alias("missing_column"),
        F.concat(F.lit(MISSING_REASON), missing).alias("reason"),
    )


def validate_column_types(listing: DataFrame) -> DataFrame:
    """For each readable inbox file with a type failure, the first failing column.

    Absent columns are skipped here; they are the concern of
    ``validate_required_columns``.
    """
    files = list_inbox(listing, keep_footer=True).where(F.col("footer").isNotNull())
    failing = F.expr(
        "CASE "
        + " ".join(
            f"WHEN {_present(c)} AND NOT ({_stored_type(c)} RLIKE '{_sql_text(fam)}') THEN '{c}'"
            for c, fam in TYPED_COLUMNS
        )
        + " END"
    )
    typed = files.select("filename", "footer", failing.alias("column_name")).where(
        F.col("column_name").isNotNull()
    )
    stored = F.expr("get(filter(footer, f -> f.column_name = column_name), 0).data_type")
    return typed.select(
        "filename",
        "column_name",
        stored.alias("data_type"),
        F.concat(F.lit("Column "), F.col("column_name"), F.lit(" has invalid type: "), stored).alias(
            "reason"
        ),
    )


def accepted_files(listing: DataFrame) -> DataFrame:
    """Filenames of the inbox files the contract accepts."""
    return inbox_schema_audit(listing).where("accepted").select("filename")
