"""Expected-result SQL (DuckDB dialect) for the loading, layout, API and check jobs, with their default parameters."""

from ridelake.plans.star_sql import TRIP_FACT_SQL

YELLOW_COLUMNS = ("VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
                  "RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, "
                  "mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge")

# The yellow file loaded with its declared types: every row, unchanged.
LOAD_YELLOW_TRIPS_SQL = f"SELECT {YELLOW_COLUMNS}, source_file FROM yellow_trips"

# Yellow rows tagged with the load hash and file name; codes as text.
TAGGED_YELLOW_SQL = """
SELECT md5(concat_ws('', coalesce(CAST(VendorID AS VARCHAR), ''),
                         coalesce(CAST(tpep_pickup_datetime AS VARCHAR), ''),
                         coalesce(CAST(tpep_dropoff_datetime AS VARCHAR), ''),
                         coalesce(CAST(PULocationID AS VARCHAR), ''),
                         coalesce(CAST(DOLocationID AS VARCHAR), ''),
                         coalesce(CAST(CAST(fare_amount AS DECIMAL(18,3)) AS VARCHAR), ''),
                         coalesce(CAST(CAST(trip_distance AS DECIMAL(18,3)) AS VARCHAR), ''))) AS unique_row_id,
       source_file AS filename, CAST(VendorID AS VARCHAR) AS VendorID, tpep_pickup_datetime,
       tpep_dropoff_datetime, passenger_count, trip_distance, CAST(RatecodeID AS VARCHAR) AS RatecodeID,
       store_and_fwd_flag, CAST(PULocationID AS VARCHAR) AS PULocationID,
       CAST(DOLocationID AS VARCHAR) AS DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge
FROM yellow_trips
"""

# The March 2024 monthly load into an empty target: the file's rows, copies included.
MONTHLY_LOAD_SQL = f"SELECT * FROM ({TAGGED_YELLOW_SQL}) t WHERE filename = 'yellow_tripdata_2024-03.csv'"

# Backfill of January 2023 to December 2024: rows from the earliest file holding their hash.
BACKFILL_PERIODS_SQL = f"""
WITH t AS (
  SELECT *, regexp_extract(filename, '(\\d{{4}}-\\d{{2}})', 1) AS p FROM ({TAGGED_YELLOW_SQL}) x
  WHERE regexp_extract(filename, '(\\d{{4}}-\\d{{2}})', 1) BETWEEN '2023-01' AND '2024-12'
    AND filename LIKE 'yellow_tripdata_%'
), first_file AS (
  SELECT *, min(p) OVER (PARTITION BY unique_row_id) AS first_p FROM t
)
SELECT * EXCLUDE (p, first_p) FROM first_file WHERE p = first_p
"""

# Every yellow row with the period named by its file.
CONVERT_PERIODS_TO_PARQUET_SQL = f"""
SELECT {YELLOW_COLUMNS}, source_file, regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) AS period
FROM yellow_trips
"""

# Checks on the March 2024 yellow file.
AUDIT_THEN_PUBLISH_SQL = """
WITH s AS (SELECT * FROM yellow_trips WHERE source_file = 'yellow_tripdata_2024-03.csv'),
a AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE VendorID IS NULL OR tpep_pickup_datetime IS NULL) AS k,
         min(tpep_pickup_datetime) AS first_pickup FROM s
)
SELECT 'row_count' AS "check", CAST(n AS BIGINT) AS value, n > 0 AS passed FROM a
UNION ALL SELECT 'null_keys', CAST(k AS BIGINT), k = 0 FROM a
UNION ALL SELECT 'first_pickup_in_month',
  CAST(coalesce(first_pickup >= TIMESTAMP '2024-03-01' AND first_pickup < TIMESTAMP '2024-04-01', false) AS BIGINT),
  coalesce(first_pickup >= TIMESTAMP '2024-03-01' AND first_pickup < TIMESTAMP '2024-04-01', false) FROM a
"""

# One ingest run over January 2023 to December 2024, conformed to eight columns.
INTERVAL_TRIP_INGEST_SQL = """
SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       fare_amount, CAST(payment_type AS INTEGER) AS payment_type, 'yellow' AS taxi_type,
       TIMESTAMP '2025-01-01 06:00:00' AS extracted_at
FROM yellow_trips
WHERE regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) BETWEEN '2023-01' AND '2024-12'
  AND source_file LIKE 'yellow_tripdata_%'
UNION ALL
SELECT lpep_pickup_datetime, lpep_dropoff_datetime, CAST(PULocationID AS INTEGER), CAST(DOLocationID AS INTEGER),
       fare_amount, CAST(payment_type AS INTEGER), 'green', TIMESTAMP '2025-01-01 06:00:00'
FROM green_trips
WHERE regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) BETWEEN '2023-01' AND '2024-12'
  AND source_file LIKE 'green_tripdata_%'
"""

# Staging window [2024-01-01, 2025-01-01) after two ingest runs: valid rows, one per key, payment names.
INTERVAL_TRIP_STAGING_SQL = f"""
WITH runs AS (
  SELECT * REPLACE (TIMESTAMP '2025-01-02 06:00:00' AS extracted_at) FROM ({INTERVAL_TRIP_INGEST_SQL}) a
), w AS (
  SELECT * FROM runs
  WHERE pickup_datetime >= TIMESTAMP '2024-01-01' AND pickup_datetime < TIMESTAMP '2025-01-01'
    AND dropoff_datetime IS NOT NULL AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
    AND fare_amount IS NOT NULL AND fare_amount >= 0
), one AS (
  SELECT * FROM w QUALIFY row_number() OVER (
    PARTITION BY pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount
    ORDER BY extracted_at DESC) = 1
)
SELECT one.*, p.description AS payment_type_name
FROM one LEFT JOIN payment_types p ON one.payment_type = p.payment_type
"""

# Daily report over the staged window.
DAILY_TRIP_REPORT_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, taxi_type, payment_type, count(*) AS trip_count,
       sum(fare_amount) AS fare_total
FROM ({INTERVAL_TRIP_STAGING_SQL}) s GROUP BY 1, 2, 3
"""

# The incremental fact ends equal to the full build.
TRIP_FACT_INCREMENTAL_SQL = TRIP_FACT_SQL

# Rows per pickup day of the yellow trips.
PARTITION_STATS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS row_count FROM yellow_trips GROUP BY 1
"""

# Row counts of the four layouts: all equal the input.
WAREHOUSE_LAYOUT_SQL = """
SELECT t.table_name, (SELECT count(*) FROM yellow_trips) AS row_count
FROM (VALUES ('external'), ('native'), ('partitioned'), ('partitioned_clustered')) t(table_name)
"""

# Validation of the loaded yellow table against its own row count.
VALIDATE_LOAD_SQL = """
SELECT count(*) AS row_count, count(*) AS expected_rows, true AS count_matches,
       count(*) FILTER (WHERE passenger_count IS NULL) AS null_passenger_count,
       count(*) FILTER (WHERE trip_distance IS NULL) AS null_trip_distance,
       min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup
FROM yellow_trips
"""

# Freshness of each source at 2025-01-01 00:00:00.
SOURCE_FRESHNESS_SQL = """
WITH m AS (
  SELECT 'green' AS source, max(lpep_pickup_datetime) AS max_loaded_at FROM green_trips
  UNION ALL SELECT 'yellow', max(tpep_pickup_datetime) FROM yellow_trips
  UNION ALL SELECT 'fhv', max(pickup_datetime) FROM fhv_trips
), a AS (
  SELECT *, (epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(max_loaded_at)) / 3600e6 AS age_hours FROM m
)
SELECT source, max_loaded_at, age_hours,
       CASE WHEN age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM a
"""

# Pages read from 1 up to the first empty or missing page, exploded to ride records.
API_RIDES_INGEST_SQL = r"""
WITH present AS (SELECT page FROM api_ride_pages WHERE page >= 1),
missing AS (
  SELECT min(c) AS e FROM (SELECT page + 1 AS c FROM present UNION ALL SELECT 1) x
  WHERE c NOT IN (SELECT page FROM present)
),
empty AS (SELECT min(page) AS e FROM api_ride_pages WHERE page >= 1 AND regexp_replace(body, '\s', '', 'g') = '[]'),
stop AS (SELECT least(coalesce((SELECT e FROM missing), 9223372036854775807),
                      coalesce((SELECT e FROM empty), 9223372036854775807)) AS e),
recs AS (
  SELECT unnest(from_json(body, '[{"vendor_name":"VARCHAR","Trip_Pickup_DateTime":"VARCHAR",
      "Trip_Dropoff_DateTime":"VARCHAR","Passenger_Count":"BIGINT","Trip_Distance":"DOUBLE","Start_Lon":"DOUBLE",
      "Start_Lat":"DOUBLE","End_Lon":"DOUBLE","End_Lat":"DOUBLE","Payment_Type":"VARCHAR","Fare_Amt":"DOUBLE",
      "surcharge":"DOUBLE","Tip_Amt":"DOUBLE","Tolls_Amt":"DOUBLE","Total_Amt":"DOUBLE"}]')) AS r
  FROM api_ride_pages WHERE page >= 1 AND page < (SELECT e FROM stop)
)
SELECT r.vendor_name, try_strptime(r.Trip_Pickup_DateTime, '%Y-%m-%d %H:%M:%S') AS trip_pickup_date_time,
       try_strptime(r.Trip_Dropoff_DateTime, '%Y-%m-%d %H:%M:%S') AS trip_dropoff_date_time,
       r.Passenger_Count AS passenger_count, r.Trip_Distance AS trip_distance, r.Start_Lon AS start_lon,
       r.Start_Lat AS start_lat, r.End_Lon AS end_lon, r.End_Lat AS end_lat, r.Payment_Type AS payment_type,
       r.Fare_Amt AS fare_amt, r.surcharge, r.Tip_Amt AS tip_amt, r.Tolls_Amt AS tolls_amt, r.Total_Amt AS total_amt
FROM recs
"""

# Summary of the ingested rides.
API_RIDE_SUMMARY_SQL = f"""
SELECT min(trip_pickup_date_time) AS start_date, max(trip_pickup_date_time) AS end_date,
       round(100.0 * count(*) FILTER (WHERE payment_type = 'Credit') / count(*), 2) AS credit_card_pct,
       CAST(round(sum(CAST(tip_amt AS DECIMAL(18,3))), 2) AS DOUBLE) AS total_tips
FROM ({API_RIDES_INGEST_SQL}) r
"""

# The tip model's feature table.
TIP_FEATURES_SQL = """
SELECT passenger_count, trip_distance, CAST(PULocationID AS VARCHAR) AS PULocationID,
       CAST(DOLocationID AS VARCHAR) AS DOLocationID, CAST(payment_type AS VARCHAR) AS payment_type,
       fare_amount, tolls_amount, tip_amount
FROM yellow_trips WHERE fare_amount != 0
"""

# Columns of the yellow table with positions and Spark type names, and its row count.
DESCRIBE_TABLE_SQL = """
SELECT column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
       (SELECT count(*) FROM yellow_trips) AS row_count
FROM information_schema.columns WHERE table_name = 'yellow_trips'
"""
