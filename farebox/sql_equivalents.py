"""Each job's result stated in plain SQL over the same tables.

The statements run unchanged on DuckDB with the five tables registered as
views under their names (``trip_records``, ``inbox_files``, ``taxi_zones``,
``load_ledger``, ``run_log``). They are an independent statement of what the
jobs in ``farebox.jobs`` compute, used to test them with a second engine.
DuckDB differs from Spark in a few places the SQL spells out: double to int
rounds there, so casts truncate first; whole epoch seconds come from
``epoch_us``; ordering of nulls is always explicit.
"""

_SECONDS = "(floor(epoch_us(tpep_dropoff_datetime) / 1000000.0) - floor(epoch_us(tpep_pickup_datetime) / 1000000.0))"

_SPEED_OK = f"(CASE WHEN {_SECONDS} <= 0 THEN TRUE WHEN {_SECONDS} > 0 THEN trip_distance / ({_SECONDS} / 3600.0) <= 100 END)"

_STRICT_CLEAN = f"""
strict_cast AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
         TRY_CAST(passenger_count AS INTEGER) AS passenger_count, trip_distance, RatecodeID,
         store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, tip_amount,
         total_amount, source_file
  FROM strict_input),
strict_clean AS (
  SELECT * FROM strict_cast
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND passenger_count > 0 AND trip_distance > 0
    AND PULocationID BETWEEN 1 AND 263 AND DOLocationID BETWEEN 1 AND 263
  QUALIFY row_number() OVER (
    PARTITION BY source_file, VendorID, tpep_pickup_datetime, PULocationID, DOLocationID
    ORDER BY total_amount DESC NULLS LAST, tpep_dropoff_datetime ASC NULLS LAST,
             passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST, RatecodeID ASC NULLS LAST,
             store_and_fwd_flag ASC NULLS LAST, payment_type ASC NULLS LAST,
             fare_amount ASC NULLS LAST, tip_amount ASC NULLS LAST) = 1),
strict_kept AS (
  SELECT * FROM strict_clean WHERE total_amount >= 0 AND {_SPEED_OK})"""

_INBOX = """
inbox AS (
  SELECT filename, size_bytes, modified_at, footer FROM inbox_files
  WHERE NOT contains(path, '/') AND ends_with(filename, '.parquet')
    AND NOT starts_with(filename, '_') AND NOT starts_with(filename, '.') AND size_bytes > 0)"""


def _ftype(c):
    return f"list_extract(list_filter(footer, lambda x: x.column_name = '{c}'), 1).data_type"


def _has(c):
    return f"list_count(list_filter(footer, lambda x: x.column_name = '{c}')) > 0"


_TS = "^(timestamp|timestamp_ntz)$"
_FL = r"^(double|float|decimal\(\d+,\s*\d+\))$"
_IN = "^(tinyint|smallint|int|bigint)$"
_TYPED = [("tpep_pickup_datetime", _TS), ("fare_amount", _FL), ("trip_distance", _FL), ("PULocationID", _IN), ("DOLocationID", _IN)]
_PRESENCE = ["tpep_dropoff_datetime", "passenger_count", "VendorID", "total_amount"]


def _reason():
    parts = ["WHEN footer IS NULL THEN 'Unreadable Parquet file'"]
    for c, fam in _TYPED:
        parts.append(f"WHEN NOT ({_has(c)}) THEN 'Missing required column: {c}'")
        parts.append(f"WHEN NOT regexp_matches({_ftype(c)}, '{fam}') THEN 'Column {c} has invalid type: ' || {_ftype(c)}")
    for c in _PRESENCE:
        parts.append(f"WHEN NOT ({_has(c)}) THEN 'Missing required column: {c}'")
    return "CASE " + " ".join(parts) + " END"


_AUDIT = _INBOX + f""",
audit AS (SELECT filename, ({_reason()}) AS reason FROM inbox),
accepted AS (SELECT filename FROM audit WHERE reason IS NULL)"""

_NEW = """,
new_files AS (SELECT filename FROM inbox WHERE filename NOT IN (SELECT filename FROM load_ledger))"""

_ACCEPTED_ROWS = """,
strict_input AS (SELECT * FROM trip_records WHERE source_file IN (SELECT filename FROM accepted)),"""

_LOADED = f"""WITH {_AUDIT}{_ACCEPTED_ROWS}{_STRICT_CLEAN},
loaded AS (
  SELECT t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.PULocationID, t.DOLocationID,
         pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone, t.passenger_count, t.trip_distance,
         round({_SECONDS} / 60, 2) AS trip_duration_minutes,
         CAST(t.tpep_pickup_datetime AS DATE) AS pickup_date, t.source_file
  FROM strict_kept t
  LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
  LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID)"""

_LENIENT = f"""
lenient AS (
  SELECT * FROM lenient_input
  WHERE passenger_count IS NOT NULL AND passenger_count > 0
    AND trip_distance IS NOT NULL AND trip_distance >= 0
    AND tpep_pickup_datetime <= tpep_dropoff_datetime AND total_amount >= 0
  QUALIFY row_number() OVER (
    PARTITION BY tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount
    ORDER BY VendorID ASC NULLS LAST, passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST,
             RatecodeID ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST,
             payment_type ASC NULLS LAST, fare_amount ASC NULLS LAST, tip_amount ASC NULLS LAST,
             source_file ASC NULLS LAST) = 1)"""

_STAGES = """
elements AS (
  SELECT run_seq, run_type, total_elapsed_seconds, unnest(stages) AS s,
         generate_subscripts(stages, 1) AS position
  FROM run_log)"""

# duration_seconds
TRIP_DURATION_SECONDS = f"SELECT *, CAST({_SECONDS} AS BIGINT) AS duration_seconds FROM trip_records"

# average_speed
TRIP_AVERAGE_SPEED = f"SELECT *, {_SECONDS} / 3600.0 AS duration_hours, CASE WHEN {_SECONDS} / 3600.0 > 0 THEN trip_distance / ({_SECONDS} / 3600.0) END AS avg_mph FROM trip_records"

# duration_minutes_exact
TRIP_MINUTES_UNROUNDED = f"SELECT *, {_SECONDS} / 60.0 AS trip_duration_minutes FROM trip_records"

# duration_minutes_rounded
TRIP_MINUTES_ROUNDED = f"SELECT *, round({_SECONDS} / 60, 2) AS trip_duration_minutes FROM trip_records"

# pickup_date
TRIP_PICKUP_DATES = "SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM trip_records"

# cast_columns
TRIPS_WITH_SAFE_CASTS = "SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, TRY_CAST(passenger_count AS INTEGER) AS passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, tip_amount, total_amount, source_file FROM trip_records"

# parse_timestamps
TRIPS_WITH_WALL_TIMES = "SELECT * FROM trip_records"

# filter_not_null
TRIPS_WITH_BOTH_TIMES = "SELECT * FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL"

# filter_positive
TRIPS_WITH_POSITIVE_MEASURES = "SELECT * FROM trip_records WHERE passenger_count > 0 AND trip_distance > 0"

# filter_id_range
TRIPS_WITH_ZONES_IN_RANGE = "SELECT * FROM trip_records WHERE PULocationID BETWEEN 1 AND 263 AND DOLocationID BETWEEN 1 AND 263"

# filter_nonnegative_total
TRIPS_WITH_NONNEGATIVE_TOTAL = "SELECT * FROM trip_records WHERE total_amount >= 0"

# filter_speed
TRIPS_AT_PLAUSIBLE_SPEED = f"SELECT * FROM trip_records WHERE {_SPEED_OK}"

# filter_lenient_measures
TRIPS_WITH_LENIENT_MEASURES = "SELECT * FROM trip_records WHERE passenger_count IS NOT NULL AND passenger_count > 0 AND trip_distance IS NOT NULL AND trip_distance >= 0"

# filter_time_order
TRIPS_IN_TIME_ORDER = "SELECT * FROM trip_records WHERE tpep_pickup_datetime <= tpep_dropoff_datetime"

# filter_impossible_trips
POSSIBLE_TRIPS = f"SELECT * FROM trip_records WHERE total_amount >= 0 AND {_SPEED_OK}"

# dedup_vendor_key
ONE_TRIP_PER_VENDOR_KEY = """SELECT * FROM trip_records QUALIFY row_number() OVER (
    PARTITION BY source_file, VendorID, tpep_pickup_datetime, PULocationID, DOLocationID
    ORDER BY total_amount DESC NULLS LAST, tpep_dropoff_datetime ASC NULLS LAST,
             passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST, RatecodeID ASC NULLS LAST,
             store_and_fwd_flag ASC NULLS LAST, payment_type ASC NULLS LAST,
             fare_amount ASC NULLS LAST, tip_amount ASC NULLS LAST) = 1"""

# dedup_amount_key
ONE_TRIP_PER_AMOUNT_KEY = """SELECT * FROM trip_records QUALIFY row_number() OVER (
    PARTITION BY tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount
    ORDER BY VendorID ASC NULLS LAST, passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST,
             RatecodeID ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST,
             payment_type ASC NULLS LAST, fare_amount ASC NULLS LAST, tip_amount ASC NULLS LAST,
             source_file ASC NULLS LAST) = 1"""

# clean_and_deduplicate
STRICTLY_CLEANED_TRIPS = f"WITH strict_input AS (SELECT * FROM trip_records), {_STRICT_CLEAN} SELECT * FROM strict_clean"

# clean_lenient
LENIENTLY_CLEANED_TRIPS = f"WITH lenient_input AS (SELECT * FROM trip_records), {_LENIENT} SELECT * FROM lenient"

# join_zones
TRIPS_WITH_ZONES = """SELECT t.*, pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone FROM trip_records t
    LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID"""

# join_zones_boroughs
TRIPS_WITH_ZONES_AND_BOROUGHS = """SELECT t.*, pz.Zone AS pickup_zone, pz.Borough AS pickup_borough, dz.Zone AS dropoff_zone, dz.Borough AS dropoff_borough FROM trip_records t
    LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID"""

# select_available
AVAILABLE_OUTPUT_COLUMNS = "SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, passenger_count, trip_distance, source_file FROM trip_records"

# scan_lookup
ZONE_LOOKUP = "SELECT * FROM taxi_zones"

# lookup_role_projection
PICKUP_ROLE_LOOKUP = "SELECT LocationID AS PULocationID, Zone AS pickup_zone, Borough AS pickup_borough FROM taxi_zones"

# list_inbox
INBOX_PARQUET_FILES = f"WITH {_INBOX} SELECT filename, size_bytes, modified_at FROM inbox"

# validate_required_columns
FIRST_MISSING_COLUMNS = f"""WITH {_INBOX}, m AS (SELECT filename, CASE {' '.join(f"WHEN NOT ({_has(c)}) THEN '{c}'" for c in [c for c,_ in _TYPED] + _PRESENCE)} END AS missing_column FROM inbox WHERE footer IS NOT NULL)
    SELECT filename, missing_column, 'Missing required column: ' || missing_column AS reason FROM m"""

# validate_column_types
FIRST_INVALID_TYPES = f"""WITH {_INBOX}, m AS (SELECT filename, footer, CASE {' '.join(f"WHEN ({_has(c)}) AND NOT regexp_matches({_ftype(c)}, '{fam}') THEN '{c}'" for c, fam in _TYPED)} END AS column_name FROM inbox WHERE footer IS NOT NULL)
    SELECT filename, column_name, list_extract(list_filter(footer, lambda x: x.column_name = m.column_name), 1).data_type AS data_type,
           'Column ' || column_name || ' has invalid type: ' || list_extract(list_filter(footer, lambda x: x.column_name = m.column_name), 1).data_type AS reason
    FROM m WHERE column_name IS NOT NULL"""

# inbox_schema_audit
INBOX_VERDICTS = f"WITH {_AUDIT} SELECT filename, reason IS NULL AS accepted, reason FROM audit"

# discover_new_files
NEW_INBOX_FILES = f"WITH {_INBOX}{_NEW} SELECT filename, CAST(row_number() OVER (ORDER BY filename) AS INTEGER) AS ordinal FROM new_files"

# ledger_state
LEDGER_SUMMARY = """SELECT count(DISTINCT filename) AS processed_files,
       (SELECT filename FROM load_ledger ORDER BY processed_at DESC, filename DESC LIMIT 1) AS last_processed,
       max(processed_at) AS last_update FROM load_ledger"""

# file_row_counts
ACCEPTED_FILE_ROW_COUNTS = f"""WITH {_AUDIT} SELECT a.filename, count(t.source_file) AS row_count FROM accepted a
       LEFT JOIN trip_records t ON t.source_file = a.filename GROUP BY a.filename"""

# order_new_files
LAST_PROCESSED_AFTER_LOAD = f"""WITH {_AUDIT}{_NEW}, an AS (SELECT filename FROM accepted WHERE filename IN (SELECT filename FROM new_files))
       SELECT coalesce((SELECT max(filename) FROM an), (SELECT filename FROM load_ledger ORDER BY processed_at DESC, filename DESC LIMIT 1)) AS last_processed,
              (SELECT count(*) FROM an) AS files_loaded"""

# scan_files
ACCEPTED_FILE_ROWS = f"WITH {_AUDIT} SELECT * FROM trip_records WHERE source_file IN (SELECT filename FROM accepted)"

# scan_directory
INBOX_ROWS = f"WITH {_INBOX} SELECT * FROM trip_records WHERE source_file IN (SELECT filename FROM inbox)"

# union_batches
TWO_BATCHES_UNIONED = f"""WITH {_AUDIT}, r AS (SELECT filename, row_number() OVER (ORDER BY filename) AS rn, count(*) OVER () AS n FROM accepted)
       SELECT * FROM trip_records WHERE source_file IN (SELECT filename FROM r WHERE rn * 2 <= n)
       UNION ALL
       SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, NULL AS RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, NULL AS tip_amount, total_amount, source_file
       FROM trip_records WHERE source_file IN (SELECT filename FROM r WHERE rn * 2 > n)"""

# quality_drop_report
STRICT_RULE_DROPS_PER_FILE = f"""WITH {_AUDIT}{_ACCEPTED_ROWS}{_STRICT_CLEAN},
     passing AS (SELECT * FROM strict_cast WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
        AND passenger_count > 0 AND trip_distance > 0 AND PULocationID BETWEEN 1 AND 263 AND DOLocationID BETWEEN 1 AND 263),
     c AS (SELECT a.filename AS source_file,
        (SELECT count(*) FROM strict_cast s WHERE s.source_file = a.filename) AS raw_rows,
        (SELECT count(*) FROM strict_cast s WHERE s.source_file = a.filename AND (tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL)) AS null_time,
        (SELECT count(*) FROM strict_cast s WHERE s.source_file = a.filename AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND NOT coalesce(passenger_count > 0 AND trip_distance > 0, FALSE)) AS not_positive,
        (SELECT count(*) FROM strict_cast s WHERE s.source_file = a.filename AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND coalesce(passenger_count > 0 AND trip_distance > 0, FALSE) AND NOT coalesce(PULocationID BETWEEN 1 AND 263 AND DOLocationID BETWEEN 1 AND 263, FALSE)) AS out_of_range,
        (SELECT count(*) FROM passing p WHERE p.source_file = a.filename) - (SELECT count(*) FROM strict_clean k WHERE k.source_file = a.filename) AS duplicate,
        (SELECT count(*) FROM strict_clean k WHERE k.source_file = a.filename AND NOT coalesce(total_amount >= 0, FALSE)) AS negative_total,
        (SELECT count(*) FROM strict_clean k WHERE k.source_file = a.filename AND coalesce(total_amount >= 0, FALSE) AND NOT coalesce({_SPEED_OK}, FALSE)) AS too_fast,
        (SELECT count(*) FROM strict_kept k WHERE k.source_file = a.filename) AS kept
      FROM accepted a)
     SELECT * FROM c"""

# strict_lenient_diff
STRICT_VS_LENIENT_PER_FILE = f"""WITH {_AUDIT}{_ACCEPTED_ROWS}{_STRICT_CLEAN}, lenient_input AS (SELECT * FROM trip_records), {_LENIENT},
     f AS (SELECT DISTINCT source_file FROM trip_records)
     SELECT f.source_file, (SELECT count(*) FROM strict_kept k WHERE k.source_file = f.source_file) AS strict_rows,
            (SELECT count(*) FROM lenient l WHERE l.source_file = f.source_file) AS lenient_rows,
            (SELECT count(*) FROM strict_kept k WHERE k.source_file = f.source_file) - (SELECT count(*) FROM lenient l WHERE l.source_file = f.source_file) AS difference
     FROM f"""

# duplicate_trip_groups
REPEATED_TRIP_GROUPS = """SELECT source_file, VendorID, tpep_pickup_datetime, PULocationID, DOLocationID,
       count(*) AS copies, count(DISTINCT total_amount) AS distinct_totals, coalesce(bool_or(total_amount < 0), FALSE) AS has_refund,
       count(*) - count(DISTINCT (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, tip_amount, total_amount, source_file)) AS exact_copies
     FROM trip_records GROUP BY ALL HAVING count(*) > 1"""

# partitions_touched_by_batch
DATES_TOUCHED_BY_NEW_FILES = f"""WITH {_AUDIT}{_NEW}
     SELECT source_file, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS raw_rows FROM trip_records
     WHERE source_file IN (SELECT filename FROM accepted WHERE filename IN (SELECT filename FROM new_files)) AND tpep_pickup_datetime IS NOT NULL
     GROUP BY ALL"""

# lookup_key_audit
LOOKUP_ID_ISSUES = """WITH ids AS (SELECT CAST(LocationID AS BIGINT) AS id FROM taxi_zones UNION SELECT PULocationID FROM trip_records WHERE PULocationID IS NOT NULL UNION SELECT DOLocationID FROM trip_records WHERE DOLocationID IS NOT NULL),
     c AS (SELECT id, (SELECT count(*) FROM taxi_zones z WHERE z.LocationID = id) AS lookup_rows,
                  (SELECT count(*) FROM trip_records t WHERE t.PULocationID = id) AS pickup_trips,
                  (SELECT count(*) FROM trip_records t WHERE t.DOLocationID = id) AS dropoff_trips FROM ids)
     SELECT id AS location_id, CASE WHEN lookup_rows = 0 THEN 'missing' WHEN lookup_rows > 1 THEN 'repeated' WHEN id NOT BETWEEN 1 AND 263 THEN 'out_of_range' END AS issue,
            lookup_rows, pickup_trips, dropoff_trips FROM c WHERE issue IS NOT NULL"""

# peak_hour_demand
BUSIEST_HOUR_PER_ZONE = f"""WITH {_AUDIT}{_ACCEPTED_ROWS}{_STRICT_CLEAN},
     h AS (SELECT PULocationID, hour(tpep_pickup_datetime) AS hr, count(*) AS n FROM strict_kept WHERE PULocationID IS NOT NULL GROUP BY ALL)
     SELECT PULocationID, CAST(arg_max(hr, (n, -hr)) AS INTEGER) AS peak_hour, max(n) AS peak_trips, sum(n) AS zone_trips FROM h GROUP BY ALL"""

# high_value_trips
STRICT_TRIPS_OF_AT_LEAST_100 = f"WITH {_AUDIT}{_ACCEPTED_ROWS}{_STRICT_CLEAN} SELECT * FROM strict_kept WHERE total_amount >= 100.0 AND NOT isnan(total_amount)"

# daily_borough_summary
DAILY_BOROUGH_TOTALS = f"""WITH {_AUDIT}{_ACCEPTED_ROWS}{_STRICT_CLEAN}
     SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, p.Borough AS pickup_borough, count(*) AS trips,
            avg(CASE WHEN NOT isnan(trip_distance) THEN trip_distance END) AS mean_distance, avg(round({_SECONDS} / 60, 2)) AS mean_minutes
     FROM strict_kept LEFT JOIN taxi_zones p ON PULocationID = p.LocationID LEFT JOIN taxi_zones d ON DOLocationID = d.LocationID GROUP BY ALL"""

# zone_pair_daily_counts
DAILY_ZONE_PAIR_COUNTS = f"""{_LOADED} SELECT pickup_date, PULocationID, DOLocationID, count(*) AS trips, count(DISTINCT source_file) AS distinct_files FROM loaded GROUP BY ALL"""

# ledger_commit_intervals
COMMIT_GAPS = """WITH o AS (SELECT *, row_number() OVER (ORDER BY processed_at, filename, row_count) AS ordinal,
        (epoch_us(processed_at) - lag(epoch_us(processed_at)) OVER (ORDER BY processed_at, filename, row_count)) / 1e6 AS seconds_since_previous FROM load_ledger)
     SELECT CAST(ordinal AS INTEGER) AS ordinal, filename, row_count, processed_at, seconds_since_previous,
            CASE WHEN seconds_since_previous <> 0 THEN row_count / seconds_since_previous END AS rows_per_second FROM o"""

# ledger_drift_check
LEDGER_DRIFT = f"""WITH {_AUDIT},
     cur AS (SELECT a.filename, count(t.source_file) AS current_rows FROM accepted a LEFT JOIN trip_records t ON t.source_file = a.filename GROUP BY a.filename),
     l AS (SELECT filename, count(*) AS commits, arg_max(row_count, (processed_at, row_count)) AS ledger_rows FROM load_ledger GROUP BY filename)
     SELECT l.filename, commits, ledger_rows, current_rows,
            CASE WHEN current_rows IS NULL THEN 'missing' WHEN current_rows <> ledger_rows THEN 'changed' WHEN commits > 1 THEN 'repeated' ELSE 'ok' END AS status
     FROM l LEFT JOIN cur ON l.filename = cur.filename"""

# run_summary
LATEST_RUN_STAGES = f"""WITH {_STAGES}, latest AS (SELECT * FROM run_log WHERE run_seq = (SELECT max(run_seq) FROM run_log))
     SELECT CAST(position AS INTEGER) AS position, s.stage AS stage, s.elapsed_seconds AS elapsed_seconds, s.row_count AS row_count FROM elements WHERE run_seq = (SELECT max(run_seq) FROM run_log)
     UNION ALL SELECT CAST(len(stages) + 1 AS INTEGER), 'TOTAL', total_elapsed_seconds, NULL FROM latest"""

# latest_run_per_type
LATEST_RUN_OF_EACH_TYPE = "SELECT run_type, run_seq, run_id, total_elapsed_seconds, stages FROM run_log QUALIFY row_number() OVER (PARTITION BY run_type ORDER BY run_seq DESC) = 1"

# compare_runs
INITIAL_VS_INCREMENTAL = f"""WITH {_STAGES},
     latest AS (SELECT run_type, max(run_seq) AS run_seq FROM run_log WHERE run_type IN ('initial', 'incremental') GROUP BY run_type),
     e AS (SELECT e.run_type, e.s.stage AS stage, min(position) AS first_pos, arg_max(e.s.elapsed_seconds, position) AS secs
           FROM elements e JOIN latest USING (run_type, run_seq) GROUP BY ALL),
     a AS (SELECT * FROM e WHERE run_type = 'initial'), b AS (SELECT * FROM e WHERE run_type = 'incremental'),
     st AS (SELECT CASE WHEN a.stage IS NOT NULL THEN 0 ELSE 1 END AS grp, coalesce(a.first_pos, b.first_pos) AS pos, coalesce(a.stage, b.stage) AS stage,
                   a.secs AS initial_seconds, b.secs AS incremental_seconds FROM a FULL JOIN b ON a.stage = b.stage),
     tot AS (SELECT 2 AS grp, 0 AS pos, 'TOTAL' AS stage,
                    (SELECT total_elapsed_seconds FROM run_log r JOIN latest USING (run_type, run_seq) WHERE run_type = 'initial') AS initial_seconds,
                    (SELECT total_elapsed_seconds FROM run_log r JOIN latest USING (run_type, run_seq) WHERE run_type = 'incremental') AS incremental_seconds
             WHERE EXISTS (SELECT 1 FROM run_log))
     SELECT CAST(row_number() OVER (ORDER BY grp, pos) AS INTEGER) AS ordinal, stage, initial_seconds, incremental_seconds FROM (SELECT * FROM st UNION ALL SELECT * FROM tot)"""

# stage_time_trend
STAGE_TIMING_BY_TYPE = f"""WITH {_STAGES} SELECT run_type, s.stage AS stage, count(*) AS records, count(DISTINCT run_seq) AS runs,
       avg(s.elapsed_seconds) AS mean_seconds, max(s.elapsed_seconds) AS max_seconds, avg(s.row_count) AS mean_rows FROM elements GROUP BY ALL"""

# run_throughput
READ_RATE_PER_RUN = """WITH r AS (SELECT run_seq, run_type, total_elapsed_seconds,
        list_extract(list_filter(stages, lambda x: x.stage = 'read_parquet'), -1).row_count AS rows_read,
        list_sum(list_transform(stages, lambda x: x.elapsed_seconds)) AS stage_seconds FROM run_log)
     SELECT run_seq, run_type, rows_read, CASE WHEN total_elapsed_seconds > 0 THEN rows_read / total_elapsed_seconds END AS rows_per_second, stage_seconds FROM r"""

# vendor_quality_report
STRICT_RULE_DROPS_PER_VENDOR = f"""WITH {_AUDIT}{_ACCEPTED_ROWS}{_STRICT_CLEAN},
     early AS (SELECT VendorID,
        CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'null_time'
             WHEN NOT coalesce(passenger_count > 0 AND trip_distance > 0, FALSE) THEN 'not_positive'
             WHEN NOT coalesce(PULocationID BETWEEN 1 AND 263 AND DOLocationID BETWEEN 1 AND 263, FALSE) THEN 'out_of_range'
        END AS step FROM strict_cast),
     late AS (SELECT VendorID,
        CASE WHEN NOT coalesce(total_amount >= 0, FALSE) THEN 'negative_total'
             WHEN NOT coalesce({_SPEED_OK}, FALSE) THEN 'too_fast' ELSE 'kept' END AS step FROM strict_clean)
     SELECT e.VendorID, count(*) AS raw_rows,
            count(*) FILTER (WHERE e.step = 'null_time') AS null_time,
            count(*) FILTER (WHERE e.step = 'not_positive') AS not_positive,
            count(*) FILTER (WHERE e.step = 'out_of_range') AS out_of_range,
            count(*) FILTER (WHERE e.step IS NULL)
              - (SELECT count(*) FROM late l WHERE l.VendorID IS NOT DISTINCT FROM e.VendorID) AS duplicate,
            (SELECT count(*) FROM late l WHERE l.VendorID IS NOT DISTINCT FROM e.VendorID AND l.step = 'negative_total') AS negative_total,
            (SELECT count(*) FROM late l WHERE l.VendorID IS NOT DISTINCT FROM e.VendorID AND l.step = 'too_fast') AS too_fast,
            (SELECT count(*) FROM late l WHERE l.VendorID IS NOT DISTINCT FROM e.VendorID AND l.step = 'kept') AS kept
     FROM early e GROUP BY e.VendorID"""

# late_row_share
ROWS_OUTSIDE_MAIN_MONTH = f"""WITH {_AUDIT},
     m AS (SELECT source_file, date_trunc('month', tpep_pickup_datetime)::DATE AS month, count(*) AS n
           FROM trip_records WHERE source_file IN (SELECT filename FROM accepted) AND tpep_pickup_datetime IS NOT NULL
           GROUP BY ALL),
     main AS (SELECT source_file, arg_max(month, (n, -epoch(month))) AS main_month FROM m GROUP BY ALL)
     SELECT a.filename AS source_file, main_month, coalesce(sum(n), 0) AS rows,
            coalesce(sum(n) FILTER (month < main_month), 0) AS late_rows,
            coalesce(sum(n) FILTER (month > main_month), 0) AS future_rows,
            coalesce(sum(n) FILTER (month < main_month), 0) / sum(n) AS late_share
     FROM accepted a LEFT JOIN m ON m.source_file = a.filename LEFT JOIN main ON main.source_file = a.filename
     GROUP BY a.filename, main_month"""


REJECTION_RUNS_PER_FILE = """SELECT filename, count(DISTINCT timestamp) AS runs, min(timestamp) AS first_rejected_at,
       max(timestamp) AS last_rejected_at,
       (SELECT min(reason) FROM load_rejections l WHERE l.filename = r.filename AND l.timestamp = max(r.timestamp)) AS latest_reason
     FROM load_rejections r GROUP BY filename"""

PARQUET_FILES_PER_PARTITION = r"""WITH parts AS (
       SELECT regexp_extract(path, '^([^_./][^/]*)/([^_./=][^=/]*)=([^/]*)/([^_./][^/]*[.]parquet)$', ['d', 'c', 'v', 'f']) AS p, size_bytes
       FROM output_files)
     SELECT p.d AS dataset, p.c AS partition_column,
            CASE WHEN p.v <> '__HIVE_DEFAULT_PARTITION__' THEN url_decode(replace(p.v, '+', '%2B')) END AS partition_value,
            count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes
     FROM parts WHERE p.f <> '' GROUP BY ALL"""

OUTPUT_WITHOUT_LEDGER_ENTRY = r"""WITH f AS (
       SELECT path, size_bytes, regexp_matches(path, '/[_.][^/]*/') AS unfinished,
              url_decode(replace(regexp_extract(path, '/source_file=([^/]*)/', 1), '+', '%2B')) AS file
       FROM output_files WHERE regexp_matches(path, '^trips_loaded/(.*/)?[^_./][^/]*[.]parquet$'))
     SELECT path, size_bytes, CASE WHEN unfinished THEN 'unfinished write' ELSE 'not committed' END AS cause
     FROM f WHERE unfinished OR (file <> '' AND file NOT IN (SELECT filename FROM load_ledger))"""

TRIPS_SHARED_BY_TWO_FILES = f"""WITH {_AUDIT}{_ACCEPTED_ROWS}{_STRICT_CLEAN},
     n AS (SELECT source_file, count(*) AS trips FROM strict_kept GROUP BY ALL)
     SELECT a.source_file AS first_file, b.source_file AS second_file, count(*) AS shared_trips,
            count(*) / any_value(na.trips) AS first_share, count(*) / any_value(nb.trips) AS second_share
     FROM strict_kept a JOIN strict_kept b ON a.tpep_pickup_datetime = b.tpep_pickup_datetime
       AND a.PULocationID = b.PULocationID AND a.DOLocationID = b.DOLocationID
       AND a.VendorID IS NOT DISTINCT FROM b.VendorID AND a.source_file < b.source_file
     JOIN n na ON na.source_file = a.source_file JOIN n nb ON nb.source_file = b.source_file
     GROUP BY ALL"""


# the rows the load would write for every accepted file, without the load time
LOADED_TRIPS = f"""{_LOADED} SELECT * FROM loaded"""

# Statements with a run time take it as UTC text 'YYYY-MM-DD HH:MM:SS'.


def new_files_loaded_at(run_time_utc: str) -> str:
    """The rows one incremental load at ``run_time_utc`` writes for the new accepted files."""
    return f"""{_LOADED},
     new_files AS (SELECT filename FROM inbox WHERE filename NOT IN (SELECT filename FROM load_ledger))
     SELECT *, CAST(TIMESTAMPTZ '{run_time_utc}+00' AS TIMESTAMPTZ) AS ingested_at FROM loaded
     WHERE source_file IN (SELECT filename FROM new_files)"""


def ledger_rows_at(run_time_utc: str) -> str:
    """The ledger rows one incremental load at ``run_time_utc`` commits."""
    return f"""WITH {_AUDIT}{_NEW}
     SELECT a.filename, count(t.source_file) AS row_count, TIMESTAMPTZ '{run_time_utc}+00' AS processed_at
     FROM accepted a LEFT JOIN trip_records t ON t.source_file = a.filename
     WHERE a.filename IN (SELECT filename FROM new_files) GROUP BY a.filename"""


def refreshed_trips_at(inbox: str, run_time_utc: str) -> str:
    """The rows one measured refresh at ``run_time_utc`` writes, recording ``inbox`` as source."""
    iso = run_time_utc.replace(" ", "T") + ".000000"
    return f"""WITH kept AS (
       SELECT * EXCLUDE (source_file) FROM trip_records
       WHERE passenger_count IS NOT NULL AND passenger_count > 0
         AND trip_distance IS NOT NULL AND trip_distance >= 0
         AND tpep_pickup_datetime <= tpep_dropoff_datetime AND total_amount >= 0
       QUALIFY row_number() OVER (
         PARTITION BY tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount
         ORDER BY VendorID ASC NULLS LAST, passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST,
                  RatecodeID ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST,
                  payment_type ASC NULLS LAST, fare_amount ASC NULLS LAST, tip_amount ASC NULLS LAST) = 1)
     SELECT t.*, pz.Zone AS pickup_zone, pz.Borough AS pickup_borough,
            dz.Zone AS dropoff_zone, dz.Borough AS dropoff_borough,
            {_SECONDS} / 60.0 AS trip_duration_minutes,
            CAST(t.tpep_pickup_datetime AS DATE) AS pickup_date,
            '{inbox}' AS source_file, '{iso}' AS ingested_at
     FROM kept t
     LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
     LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID"""


def strict_trips_enriched_at(run_time_utc: str) -> str:
    """Every trip row through the strict rules, as the load's twelve output columns."""
    return f"""WITH strict_input AS (SELECT * FROM trip_records), {_STRICT_CLEAN}
     SELECT t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.PULocationID, t.DOLocationID,
            pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone, t.passenger_count, t.trip_distance,
            round({_SECONDS} / 60, 2) AS trip_duration_minutes,
            CAST(t.tpep_pickup_datetime AS DATE) AS pickup_date, t.source_file,
            TIMESTAMPTZ '{run_time_utc}+00' AS ingested_at
     FROM strict_kept t
     LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
     LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID"""


def lenient_trips_derived_at(inbox: str, run_time_utc: str) -> str:
    """Every trip row through the lenient rules and zone joins, with the refresh's derived columns."""
    iso = run_time_utc.replace(" ", "T") + ".000000"
    return f"""WITH lenient_input AS (SELECT * FROM trip_records), {_LENIENT}
     SELECT t.* EXCLUDE (source_file), pz.Zone AS pickup_zone, pz.Borough AS pickup_borough,
            dz.Zone AS dropoff_zone, dz.Borough AS dropoff_borough,
            {_SECONDS} / 60.0 AS trip_duration_minutes,
            CAST(t.tpep_pickup_datetime AS DATE) AS pickup_date,
            '{inbox}' AS source_file, '{iso}' AS ingested_at
     FROM lenient t
     LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
     LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID"""


def trips_stamped_at(run_time_utc: str) -> str:
    """Every trip row with a load time added."""
    return f"SELECT *, TIMESTAMPTZ '{run_time_utc}+00' AS ingested_at FROM trip_records"


def accepted_rows_stamped_at(run_time_utc: str) -> str:
    """Rows of the accepted inbox files, tagged with their file and the load time."""
    return f"""WITH {_AUDIT}
     SELECT *, TIMESTAMPTZ '{run_time_utc}+00' AS ingested_at FROM trip_records
     WHERE source_file IN (SELECT filename FROM accepted)"""


def rejections_at(run_time_utc: str) -> str:
    """The rejection rows one load at ``run_time_utc`` logs for new files failing the contract."""
    return f"""WITH {_AUDIT}{_NEW}
     SELECT filename, reason, TIMESTAMPTZ '{run_time_utc}+00' AS timestamp FROM audit
     WHERE reason IS NOT NULL AND filename IN (SELECT filename FROM new_files)"""


# quarantine_dropped_trips, as counts per file and reason
DROPPED_TRIPS_PER_FILE = f"""WITH r AS ({STRICT_RULE_DROPS_PER_FILE})
     SELECT source_file, reason, n FROM (UNPIVOT r ON null_time, not_positive, out_of_range, duplicate, negative_total, too_fast INTO NAME reason VALUE n) WHERE n > 0"""

# match_refunds
REFUNDS_AND_CHARGES = f"""WITH {_AUDIT}{_ACCEPTED_ROWS}
     d AS (SELECT DISTINCT * EXCLUDE (source_file) FROM strict_input),
     g AS (SELECT VendorID, tpep_pickup_datetime, PULocationID, DOLocationID, abs(total_amount) AS amount,
                  count(*) FILTER (total_amount < 0) AS refunds, count(*) FILTER (total_amount > 0) AS charges
           FROM d WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
             AND NOT isnan(total_amount) AND total_amount <> 0 GROUP BY ALL)
     SELECT *, greatest(refunds - charges, 0) AS unmatched FROM g WHERE refunds > 0"""

# vendor_delivery_gaps
HOURS_WITHOUT_TRIPS = f"""WITH {_AUDIT}{_ACCEPTED_ROWS}
     p AS (SELECT VendorID, tpep_pickup_datetime AS t, lag(tpep_pickup_datetime) OVER (PARTITION BY VendorID ORDER BY tpep_pickup_datetime) AS before
           FROM strict_input WHERE tpep_pickup_datetime IS NOT NULL),
     s AS (SELECT *, count(*) FILTER (t - before > INTERVAL 1 HOUR) OVER (PARTITION BY VendorID ORDER BY t RANGE UNBOUNDED PRECEDING) AS gaps FROM p),
     n AS (SELECT VendorID, gaps, count(*) AS trips FROM s GROUP BY ALL)
     SELECT s.VendorID, before AS gap_start, t AS gap_end, epoch_us(t - before) / 3.6e9 AS gap_hours, n.trips AS trips_before
     FROM s JOIN n ON n.VendorID IS NOT DISTINCT FROM s.VendorID AND n.gaps = s.gaps - 1 WHERE t - before > INTERVAL 1 HOUR"""

# trips_under_way
TRIPS_UNDER_WAY_PER_HOUR = f"""WITH {_AUDIT}{_ACCEPTED_ROWS}{_STRICT_CLEAN},
     h AS (SELECT row_number() OVER () AS trip, PULocationID, tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b,
                  unnest(generate_series(date_trunc('hour', tpep_pickup_datetime), tpep_dropoff_datetime, INTERVAL 1 HOUR)) AS hour_start
           FROM strict_kept WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
     c AS (SELECT trip, PULocationID, hour_start, greatest(a, hour_start) AS a, least(b, hour_start + INTERVAL 1 HOUR) AS b FROM h WHERE b > hour_start),
     o AS (SELECT x.PULocationID, x.hour_start, x.trip, count(*) AS n FROM c x JOIN c y USING (PULocationID, hour_start) WHERE y.a <= x.a AND y.b > x.a GROUP BY ALL)
     SELECT PULocationID, hour_start, count(*) AS trips, max(n) AS peak, sum(epoch_us(b - a)) / 6e7 AS busy_minutes
     FROM c JOIN o USING (PULocationID, hour_start, trip) GROUP BY ALL"""
