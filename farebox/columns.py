"""Column names, schemas and fixed values shared by the pipelines."""

from __future__ import annotations

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
VENDOR = "VendorID"
PASSENGERS = "passenger_count"
DISTANCE = "trip_distance"
PU_ID = "PULocationID"
DO_ID = "DOLocationID"
FARE = "fare_amount"
TOTAL = "total_amount"
SOURCE_FILE = "source_file"
INGESTED_AT = "ingested_at"
PICKUP_DATE = "pickup_date"
DURATION_MINUTES = "trip_duration_minutes"

# The raw trip columns in file order, with the types they are read under.
TRIP_SCHEMA_DDL = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
    "PULocationID int, DOLocationID int, payment_type bigint, fare_amount double, "
    "tip_amount double, total_amount double"
)
TRIP_COLUMNS = [part.strip().split(" ")[0] for part in TRIP_SCHEMA_DDL.split(",")]

# The twelve columns the incremental load writes, in output order.
LOAD_OUTPUT_COLUMNS = [
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "pickup_zone",
    "dropoff_zone",
    "passenger_count",
    "trip_distance",
    "trip_duration_minutes",
    "pickup_date",
    "source_file",
    "ingested_at",
]
LOAD_OUTPUT_SCHEMA_DDL = (
    "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "PULocationID int, DOLocationID int, pickup_zone string, dropoff_zone string, "
    "passenger_count int, trip_distance double, trip_duration_minutes double, "
    "pickup_date date, source_file string, ingested_at timestamp"
)

# Columns the measured refresh adds after the input columns, in order.
REFRESH_DERIVED_COLUMNS = [
    "pickup_zone",
    "pickup_borough",
    "dropoff_zone",
    "dropoff_borough",
    "trip_duration_minutes",
    "pickup_date",
    "source_file",
    "ingested_at",
]

# Stage names of a measured refresh run, in the order they are recorded.
REFRESH_STAGES = ["read_parquet", "clean_and_dedup", "enrich_join", "derive_fields", "write_parquet"]

LEDGER_SCHEMA_DDL = "filename string, row_count bigint, processed_at timestamp"
REJECTIONS_SCHEMA_DDL = "filename string, reason string, timestamp timestamp"
LISTING_SCHEMA_DDL = (
    "path string, filename string, size_bytes bigint, modified_at timestamp, "
    "footer array<struct<column_name:string,data_type:string>>"
)
STAGE_STRUCT_DDL = "struct<stage:string,elapsed_seconds:double,row_count:bigint,notes:string>"
RUNS_SCHEMA_DDL = (
    "run_seq bigint, run_id string, run_type string, total_elapsed_seconds double, "
    f"stages array<{STAGE_STRUCT_DDL}>"
)

# Zone ids the strict load accepts: a fixed range, not a lookup test.
MIN_ZONE_ID = 1
MAX_ZONE_ID = 263

# Highest plausible average speed, miles per hour; exactly this speed passes.
MAX_MPH = 100.0
