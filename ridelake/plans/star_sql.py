"""Expected-result SQL (DuckDB dialect) for the star-schema jobs.

Each constant states, over the raw tables registered as views under their own
names, what the matching job returns. The tests run both and compare.
"""

# Staged green trips: renamed, typed, rows without a vendor dropped.
STAGE_GREEN_SQL = """
SELECT CAST(VendorID AS INTEGER) AS vendor_id,
       TRY_CAST(RatecodeID AS INTEGER) AS rate_code_id,
       CAST(PULocationID AS INTEGER) AS pickup_location_id,
       CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       lpep_pickup_datetime AS pickup_datetime,
       lpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag,
       CAST(passenger_count AS INTEGER) AS passenger_count,
       CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance,
       TRY_CAST(trip_type AS INTEGER) AS trip_type,
       CAST(fare_amount AS DECIMAL(18,3)) AS fare_amount,
       CAST(extra AS DECIMAL(18,3)) AS extra,
       CAST(mta_tax AS DECIMAL(18,3)) AS mta_tax,
       CAST(tip_amount AS DECIMAL(18,3)) AS tip_amount,
       CAST(tolls_amount AS DECIMAL(18,3)) AS tolls_amount,
       CAST(ehail_fee AS DECIMAL(18,3)) AS ehail_fee,
       CAST(improvement_surcharge AS DECIMAL(18,3)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(18,3)) AS total_amount,
       TRY_CAST(payment_type AS INTEGER) AS payment_type
FROM green_trips WHERE VendorID IS NOT NULL
"""

# Staged yellow trips.
STAGE_YELLOW_SQL = """
SELECT CAST(VendorID AS INTEGER) AS vendor_id,
       CAST(RatecodeID AS INTEGER) AS rate_code_id,
       CAST(PULocationID AS INTEGER) AS pickup_location_id,
       CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag,
       CAST(passenger_count AS INTEGER) AS passenger_count,
       CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance,
       CAST(fare_amount AS DECIMAL(18,3)) AS fare_amount,
       CAST(extra AS DECIMAL(18,3)) AS extra,
       CAST(mta_tax AS DECIMAL(18,3)) AS mta_tax,
       CAST(tip_amount AS DECIMAL(18,3)) AS tip_amount,
       CAST(tolls_amount AS DECIMAL(18,3)) AS tolls_amount,
       CAST(improvement_surcharge AS DECIMAL(18,3)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(18,3)) AS total_amount,
       CAST(payment_type AS INTEGER) AS payment_type
FROM yellow_trips WHERE VendorID IS NOT NULL
"""

# Staged for-hire trips.
STAGE_FHV_SQL = """
SELECT dispatching_base_num, pickup_datetime, dropoff_datetime,
       CAST(PUlocationID AS INTEGER) AS pickup_location_id,
       CAST(DOlocationID AS INTEGER) AS dropoff_location_id,
       TRY_CAST(sr_flag AS INTEGER) AS sr_flag, affiliated_base_number
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
"""

# Both services in one table of 20 columns.
UNION_TRIPS_SQL = f"""
SELECT vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
       dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
       total_amount, payment_type, 'Green' AS service_type
FROM ({STAGE_GREEN_SQL}) g
UNION ALL
SELECT vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
       dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, 1 AS trip_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, CAST(0 AS DECIMAL(18,3)) AS ehail_fee,
       improvement_surcharge, total_amount, payment_type, 'Yellow' AS service_type
FROM ({STAGE_YELLOW_SQL}) y
"""

# One row per trip key, earliest dropoff first, with trip id and payment name.
CLEAN_TRIPS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type
    ORDER BY dropoff_datetime NULLS LAST) AS rn
  FROM ({UNION_TRIPS_SQL}) u
)
SELECT md5(concat_ws('-', CAST(vendor_id AS VARCHAR), CAST(pickup_datetime AS VARCHAR),
                     CAST(pickup_location_id AS VARCHAR), service_type)) AS trip_id,
       vendor_id, service_type, rate_code_id, pickup_location_id, dropoff_location_id,
       pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance,
       trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
       improvement_surcharge, total_amount, coalesce(r.payment_type, 0) AS payment_type,
       coalesce(p.description, 'Unknown') AS payment_type_description
FROM ranked r LEFT JOIN payment_types p ON coalesce(r.payment_type, 0) = p.payment_type
WHERE rn = 1
"""

# The 27-column trip fact.
TRIP_FACT_SQL = f"""
SELECT c.trip_id, c.vendor_id, c.service_type, c.rate_code_id, c.pickup_location_id,
       pz.Borough AS pickup_borough, pz.Zone AS pickup_zone, c.dropoff_location_id,
       dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone, c.pickup_datetime,
       c.dropoff_datetime, c.store_and_fwd_flag, c.passenger_count, c.trip_distance, c.trip_type,
       CAST(date_diff('minute', date_trunc('minute', c.pickup_datetime),
                      date_trunc('minute', c.dropoff_datetime)) AS BIGINT) AS trip_duration_minutes,
       c.fare_amount, c.extra, c.mta_tax, c.tip_amount, c.tolls_amount, c.ehail_fee,
       c.improvement_surcharge, c.total_amount, c.payment_type, c.payment_type_description
FROM ({CLEAN_TRIPS_SQL}) c
LEFT JOIN taxi_zones pz ON c.pickup_location_id = pz.LocationID
LEFT JOIN taxi_zones dz ON c.dropoff_location_id = dz.LocationID
"""

# The zone dimension.
DIM_ZONES_SQL = """
SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone, service_zone
FROM taxi_zones
"""

# Vendors present in the fact, named where known.
DIM_VENDORS_SQL = f"""
SELECT DISTINCT vendor_id,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                      WHEN 4 THEN 'Unknown/Other' END AS vendor_name
FROM ({TRIP_FACT_SQL}) f
"""

# Monthly revenue per pickup zone name, month and service.
MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
       service_type,
       CAST(sum(fare_amount) AS DECIMAL(28,3)) AS revenue_monthly_fare,
       CAST(sum(extra) AS DECIMAL(28,3)) AS revenue_monthly_extra,
       CAST(sum(mta_tax) AS DECIMAL(28,3)) AS revenue_monthly_mta_tax,
       CAST(sum(tip_amount) AS DECIMAL(28,3)) AS revenue_monthly_tip_amount,
       CAST(sum(tolls_amount) AS DECIMAL(28,3)) AS revenue_monthly_tolls_amount,
       CAST(sum(ehail_fee) AS DECIMAL(28,3)) AS revenue_monthly_ehail_fee,
       CAST(sum(improvement_surcharge) AS DECIMAL(28,3)) AS revenue_monthly_improvement_surcharge,
       CAST(sum(total_amount) AS DECIMAL(28,3)) AS revenue_monthly_total_amount,
       count(*) AS total_monthly_trips,
       CAST(sum(passenger_count) AS DOUBLE) / nullif(count(passenger_count), 0) AS avg_monthly_passenger_count,
       CAST(sum(trip_distance) AS DOUBLE) / nullif(count(trip_distance), 0) AS avg_monthly_trip_distance
FROM ({TRIP_FACT_SQL}) f
GROUP BY 1, 2, 3
"""

# Trips, revenue and mean duration per service and borough pair.
ZONE_PAIR_TRIP_STATS_SQL = f"""
SELECT service_type, pickup_borough, dropoff_borough, count(*) AS trips,
       CAST(sum(total_amount) AS DECIMAL(28,3)) AS revenue,
       avg(CAST(trip_duration_minutes AS DOUBLE)) AS avg_duration_minutes
FROM ({TRIP_FACT_SQL}) f
GROUP BY 1, 2, 3
"""

# Share of trips per payment description within each service and pickup month.
PAYMENT_MIX_BY_MONTH_SQL = f"""
WITH c AS (
  SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
         payment_type_description, count(*) AS trips
  FROM ({TRIP_FACT_SQL}) f GROUP BY 1, 2, 3
)
SELECT service_type, pickup_month, payment_type_description, trips,
       CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY service_type, pickup_month) AS share
FROM c
"""

# Fact against mart, per service and month.
FACT_MART_RECONCILIATION_SQL = f"""
WITH f AS (
  SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
         count(*) AS fact_trips, CAST(sum(total_amount) AS DECIMAL(28,3)) AS fact_total
  FROM ({TRIP_FACT_SQL}) x GROUP BY 1, 2
), m AS (
  SELECT service_type, revenue_month, CAST(sum(total_monthly_trips) AS BIGINT) AS mart_trips,
         CAST(sum(revenue_monthly_total_amount) AS DECIMAL(28,3)) AS mart_total
  FROM ({MONTHLY_ZONE_REVENUE_SQL}) y GROUP BY 1, 2
)
SELECT f.service_type, f.revenue_month, fact_trips, mart_trips, fact_total, mart_total,
       coalesce(fact_trips = mart_trips, false) AND fact_total IS NOT DISTINCT FROM mart_total AS matches
FROM f LEFT JOIN m USING (service_type, revenue_month)
"""

# Top three green zones by 2024 revenue.
TOP_REVENUE_ZONES_SQL = f"""
SELECT pickup_zone, CAST(sum(revenue_monthly_total_amount) AS DECIMAL(38,3)) AS revenue_total
FROM ({MONTHLY_ZONE_REVENUE_SQL}) m
WHERE service_type = 'Green' AND year(revenue_month) = 2024
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 LIMIT 3
"""

# Green trips of October 2023 from the mart.
MONTHLY_TRIP_TOTAL_SQL = f"""
SELECT CAST(coalesce(sum(total_monthly_trips), 0) AS BIGINT) AS trip_total
FROM ({MONTHLY_ZONE_REVENUE_SQL}) m
WHERE service_type = 'Green' AND year(revenue_month) = 2023 AND month(revenue_month) = 10
"""

# The fact's nine declared tests.
FACT_DATA_TESTS_SQL = f"""
WITH f AS ({TRIP_FACT_SQL})
SELECT 'unique:trip_id' AS test, (SELECT count(*) FROM (SELECT trip_id FROM f WHERE trip_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'not_null:trip_id', count(*) FILTER (WHERE trip_id IS NULL) FROM f
UNION ALL SELECT 'not_null:vendor_id', count(*) FILTER (WHERE vendor_id IS NULL) FROM f
UNION ALL SELECT 'not_null:service_type', count(*) FILTER (WHERE service_type IS NULL) FROM f
UNION ALL SELECT 'not_null:pickup_datetime', count(*) FILTER (WHERE pickup_datetime IS NULL) FROM f
UNION ALL SELECT 'not_null:total_amount', count(*) FILTER (WHERE total_amount IS NULL) FROM f
UNION ALL SELECT 'accepted_values:service_type', count(*) FILTER (WHERE service_type NOT IN ('Green', 'Yellow')) FROM f
UNION ALL SELECT 'relationships:pickup_location_id', count(*) FROM f WHERE pickup_location_id IS NOT NULL AND pickup_location_id NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
UNION ALL SELECT 'relationships:dropoff_location_id', count(*) FROM f WHERE dropoff_location_id IS NOT NULL AND dropoff_location_id NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
"""

FACT_DATA_TESTS_WITH_STATUS_SQL = f"""
SELECT test, CAST(failures AS BIGINT) AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM ({FACT_DATA_TESTS_SQL}) t
"""

# The fact's schema matches its contract: no differences.
FACT_CONTRACT_CHECK_SQL = """
SELECT CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS expected_type,
       CAST(NULL AS VARCHAR) AS actual_type WHERE false
"""

# Vendor KPIs per pickup month.
VENDOR_MONTHLY_KPIS_SQL = f"""
SELECT vendor_id, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, count(*) AS trips,
       CAST(sum(total_amount) AS DECIMAL(28,3)) AS revenue,
       CAST(sum(fare_amount) FILTER (WHERE trip_distance > 0) AS DOUBLE)
         / nullif(CAST(sum(trip_distance) FILTER (WHERE trip_distance > 0) AS DOUBLE), 0) AS fare_per_mile,
       CAST(count(*) FILTER (WHERE payment_type = 1) AS DOUBLE) / count(*) AS card_share
FROM ({TRIP_FACT_SQL}) f GROUP BY 1, 2
"""

# Trips and revenue per pickup zone and hour of day.
HOT_ZONE_HOURLY_PROFILE_SQL = f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone, CAST(hour(pickup_datetime) AS INTEGER) AS hour,
       count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(28,3)) AS revenue
FROM ({TRIP_FACT_SQL}) f GROUP BY 1, 2
"""


def _not_null(model: str, rel: str, col: str) -> str:
    return f"SELECT '{model}.not_null:{col}' AS test, count(*) FILTER (WHERE {col} IS NULL) AS failures FROM {rel}"


def _unique(model: str, rel: str, col: str) -> str:
    return (f"SELECT '{model}.unique:{col}', (SELECT count(*) FROM (SELECT {col} FROM {rel} "
            f"WHERE {col} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))")


def _accepted(model: str, rel: str, col: str) -> str:
    return (f"SELECT '{model}.accepted_values:{col}', count(*) FILTER "
            f"(WHERE {col} IS NOT NULL AND {col} NOT IN ('Green', 'Yellow')) FROM {rel}")


def _related(model: str, rel: str, col: str) -> str:
    return (f"SELECT '{model}.relationships:{col}', count(*) FILTER (WHERE {col} IS NOT NULL AND {col} "
            f"NOT IN (SELECT location_id FROM dz WHERE location_id IS NOT NULL)) FROM {rel}")


# All 34 declared tests of the models and seeds.
ALL_MODEL_DATA_TESTS_SQL = f"""
WITH sg AS ({STAGE_GREEN_SQL}), sy AS ({STAGE_YELLOW_SQL}), sf AS ({STAGE_FHV_SQL}),
it AS ({CLEAN_TRIPS_SQL}), ft AS ({TRIP_FACT_SQL}), dz AS ({DIM_ZONES_SQL}), dv AS ({DIM_VENDORS_SQL}),
mr AS ({MONTHLY_ZONE_REVENUE_SQL}), t AS (
  {_not_null('stg_fhv', 'sf', 'pickup_datetime')}
  UNION ALL {_not_null('stg_green', 'sg', 'vendor_id')}
  UNION ALL {_not_null('stg_green', 'sg', 'pickup_datetime')}
  UNION ALL {_not_null('stg_yellow', 'sy', 'vendor_id')}
  UNION ALL {_not_null('stg_yellow', 'sy', 'pickup_datetime')}
  UNION ALL {_unique('int_trips', 'it', 'trip_id')}
  UNION ALL {_not_null('int_trips', 'it', 'trip_id')}
  UNION ALL {_not_null('int_trips', 'it', 'vendor_id')}
  UNION ALL {_not_null('int_trips', 'it', 'service_type')}
  UNION ALL {_accepted('int_trips', 'it', 'service_type')}
  UNION ALL {_not_null('int_trips', 'it', 'pickup_datetime')}
  UNION ALL {_not_null('int_trips', 'it', 'total_amount')}
  UNION ALL {_unique('dim_zones', 'dz', 'location_id')}
  UNION ALL {_not_null('dim_zones', 'dz', 'location_id')}
  UNION ALL {_unique('dim_vendors', 'dv', 'vendor_id')}
  UNION ALL {_not_null('dim_vendors', 'dv', 'vendor_id')}
  UNION ALL {_unique('fct_trips', 'ft', 'trip_id')}
  UNION ALL {_not_null('fct_trips', 'ft', 'trip_id')}
  UNION ALL {_not_null('fct_trips', 'ft', 'vendor_id')}
  UNION ALL {_not_null('fct_trips', 'ft', 'service_type')}
  UNION ALL {_not_null('fct_trips', 'ft', 'pickup_datetime')}
  UNION ALL {_not_null('fct_trips', 'ft', 'total_amount')}
  UNION ALL {_accepted('fct_trips', 'ft', 'service_type')}
  UNION ALL {_related('fct_trips', 'ft', 'pickup_location_id')}
  UNION ALL {_related('fct_trips', 'ft', 'dropoff_location_id')}
  UNION ALL SELECT 'fct_monthly_zone_revenue.unique_combination:pickup_zone+revenue_month+service_type',
    (SELECT count(*) FROM (SELECT 1 FROM mr GROUP BY pickup_zone, revenue_month, service_type HAVING count(*) > 1))
  UNION ALL {_not_null('fct_monthly_zone_revenue', 'mr', 'pickup_zone')}
  UNION ALL {_not_null('fct_monthly_zone_revenue', 'mr', 'revenue_month')}
  UNION ALL {_not_null('fct_monthly_zone_revenue', 'mr', 'service_type')}
  UNION ALL {_accepted('fct_monthly_zone_revenue', 'mr', 'service_type')}
  UNION ALL {_not_null('fct_monthly_zone_revenue', 'mr', 'revenue_monthly_total_amount')}
  UNION ALL {_not_null('fct_monthly_zone_revenue', 'mr', 'total_monthly_trips')}
  UNION ALL {_unique('payment_lookup', 'payment_types', 'payment_type')}
  UNION ALL {_not_null('payment_lookup', 'payment_types', 'payment_type')}
)
SELECT test, CAST(failures AS BIGINT) AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM t
"""
