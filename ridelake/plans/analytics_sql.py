"""Expected-result SQL (DuckDB dialect) for the analytical questions, with their default parameters."""

# Green trips of March 2024 with at most one mile.
SHORT_TRIP_COUNT_SQL = """
SELECT count(*) AS trip_count FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2024-03-01' AND lpep_pickup_datetime < TIMESTAMP '2024-04-01'
  AND trip_distance <= 1
"""

# Pickup day of the longest green trip under 100 miles.
LONGEST_TRIP_DAY_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_day, max(trip_distance) AS max_distance
FROM green_trips WHERE trip_distance < 100
GROUP BY 1 ORDER BY 2 DESC, 1 ASC LIMIT 1
"""

# Pickup zone with the largest green total amount on 18 March 2024.
TOP_PICKUP_ZONE_ON_DAY_SQL = """
SELECT z.Zone AS zone, sum(t.total_amount) AS total_amount_sum
FROM green_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE CAST(t.lpep_pickup_datetime AS DATE) = DATE '2024-03-18'
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 1
"""

# Dropoff zone of the largest tip from the zone named like location 75.
LARGEST_TIP_DROPOFF_ZONE_SQL = """
SELECT dz.Zone AS dropoff_zone, t.tip_amount
FROM green_trips t
JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
WHERE pz.Zone = (SELECT Zone FROM taxi_zones WHERE LocationID = 75) AND t.tip_amount IS NOT NULL
ORDER BY t.tip_amount DESC, dz.Zone ASC NULLS LAST LIMIT 1
"""

# Rows per 2024 yellow file.
ROWS_PER_FILE_SQL = """
SELECT source_file AS filename, count(*) AS row_count FROM yellow_trips
WHERE source_file LIKE 'yellow_tripdata_2024%' GROUP BY 1
"""

# Distinct yellow vendors from 1 March 2024 to midnight starting 15 March.
VENDORS_IN_PERIOD_SQL = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE tpep_pickup_datetime BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-15 00:00:00'
"""

# Vendor 1's yellow trips picked up in June 2024.
VENDOR_TRIP_COUNT_SQL = """
SELECT count(*) AS trip_count FROM yellow_trips
WHERE VendorID = 1 AND CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
"""

# For-hire trips of the three most common bases, by dropoff date in the first quarter of 2024.
BASE_TRIP_COUNT_SQL = """
WITH top_bases AS (
  SELECT dispatching_base_num FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 ASC LIMIT 3
)
SELECT count(*) AS trip_count FROM fhv_trips
WHERE dispatching_base_num IN (SELECT dispatching_base_num FROM top_bases)
  AND CAST(dropoff_datetime AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
"""

# Yellow trips with a zero fare.
ZERO_FARE_COUNT_SQL = """
SELECT count(*) AS trip_count FROM yellow_trips WHERE fare_amount = 0
"""

# Distinct non-NULL yellow pickup locations.
DISTINCT_PICKUP_LOCATIONS_SQL = """
SELECT count(DISTINCT PULocationID) AS location_count FROM yellow_trips
"""

# Staged for-hire trips picked up in 2024.
FHV_TRIP_COUNT_YEAR_SQL = """
SELECT count(*) AS trip_count FROM fhv_trips
WHERE dispatching_base_num IS NOT NULL
  AND pickup_datetime >= TIMESTAMP '2024-01-01' AND pickup_datetime < TIMESTAMP '2025-01-01'
"""

# Yellow trips that started on 15 November 2024.
TRIPS_ON_DAY_SQL = """
SELECT count(*) AS trip_count FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) = DATE '2024-11-15'
"""

# Longest trip in hours in the November 2024 yellow file.
LONGEST_TRIP_HOURS_SQL = """
SELECT round(max(CAST(epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime) AS DOUBLE)) / 3600.0, 1) AS longest_hours
FROM yellow_trips WHERE source_file = 'yellow_tripdata_2024-11.csv'
"""

# Pickup zone name with the fewest yellow pickups.
LEAST_USED_PICKUP_ZONE_SQL = """
SELECT z.Zone AS zone, count(*) AS trip_count
FROM yellow_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY 1 ORDER BY 2 ASC, 1 ASC NULLS LAST LIMIT 1
"""

# For-hire trips per normalised base and pickup month.
FHV_BASE_MONTHLY_COUNTS_SQL = """
SELECT upper(trim(dispatching_base_num)) AS base,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
       count(*) AS trips, count(*) FILTER (WHERE sr_flag = 1) AS shared_rides
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
GROUP BY 1, 2
"""

# For-hire trips affiliated with another base than the dispatching one.
BASE_AFFILIATION_MISMATCH_SQL = """
SELECT upper(trim(dispatching_base_num, ' ')) AS base, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
       count(*) AS mismatched_trips
FROM fhv_trips
WHERE upper(trim(dispatching_base_num, ' ')) <> upper(trim(affiliated_base_number, ' '))
GROUP BY 1, 2
"""

# Exact travel times between zones, all services together.
ZONE_TRAVEL_TIMES_SQL = """
WITH t AS (
  SELECT PULocationID AS a, DOLocationID AS b, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM yellow_trips
  UNION ALL SELECT PULocationID, DOLocationID, lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trips
  UNION ALL SELECT PUlocationID, DOlocationID, pickup_datetime, dropoff_datetime FROM fhv_trips
), m AS (
  SELECT a, b, (epoch_us(d) - epoch_us(p)) / 60e6 AS minutes FROM t WHERE a IS NOT NULL AND b IS NOT NULL AND d >= p
)
SELECT CAST(a AS INTEGER) AS pickup_location_id, CAST(b AS INTEGER) AS dropoff_location_id, count(*) AS trips,
       quantile_cont(minutes, 0.5) AS median_minutes, quantile_cont(minutes, 0.9) AS p90_minutes
FROM m GROUP BY 1, 2
"""
