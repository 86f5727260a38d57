"""Expected-result SQL (DuckDB dialect) for the stream jobs' final tables.

Once the whole topic is consumed, every decodable message counts exactly once,
so each stream result equals one query over the message table. DuckDB's JSON
reader rejects a bare NaN, which the stream decoder accepts as a number: the
SQL first rewrites it as null (it only ever matters as a missing count).
"""

# Green ride messages, parsed, with their pickup time when decodable.
GREEN_DECODED_CTE = r"""
green_text AS (
  SELECT "partition", "offset", decode(value) AS txt FROM ride_messages WHERE topic = 'green-rides'
), green_fixed AS (
  SELECT *, regexp_replace(txt, ':\s*NaN', ': null', 'g') AS js FROM green_text
), green_parsed AS (
  SELECT *, coalesce(json_valid(js), false) AND json_type(CASE WHEN json_valid(js) THEN js END) = 'OBJECT' AS ok
  FROM green_fixed
), green AS (
  SELECT *,
         CASE WHEN ok AND regexp_full_match(json_extract_string(js, '$.lpep_pickup_datetime'),
                                             '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(json_extract_string(js, '$.lpep_pickup_datetime'), '%Y-%m-%d %H:%M:%S') END AS pickup
  FROM green_parsed
), rides AS (
  SELECT pickup AS lpep_pickup_datetime,
         try_strptime(json_extract_string(js, '$.lpep_dropoff_datetime'), '%Y-%m-%d %H:%M:%S') AS lpep_dropoff_datetime,
         CAST(json_extract(js, '$.PULocationID') AS INTEGER) AS PULocationID,
         CAST(json_extract(js, '$.DOLocationID') AS INTEGER) AS DOLocationID,
         CAST(trunc(coalesce(CAST(json_extract(js, '$.passenger_count') AS DOUBLE), 0)) AS INTEGER) AS passenger_count,
         CAST(json_extract(js, '$.trip_distance') AS DOUBLE) AS trip_distance,
         CAST(json_extract(js, '$.tip_amount') AS DOUBLE) AS tip_amount,
         CAST(json_extract(js, '$.total_amount') AS DOUBLE) AS total_amount
  FROM green WHERE pickup IS NOT NULL
)
"""

# The consumed-ride table.
STREAM_RIDES_TO_TABLE_SQL = f"WITH {GREEN_DECODED_CTE} SELECT * FROM rides"

# Undecodable messages and why.
QUARANTINE_BAD_MESSAGES_SQL = f"""
WITH {GREEN_DECODED_CTE}
SELECT "partition", "offset", txt AS value,
       CASE WHEN NOT ok THEN 'malformed_json' ELSE 'bad_timestamp' END AS reason
FROM green WHERE pickup IS NULL
"""

# Trips per pickup zone and five-minute window.
TUMBLING_ZONE_COUNTS_SQL = f"""
WITH {GREEN_DECODED_CTE}
SELECT time_bucket(INTERVAL '5 minutes', lpep_pickup_datetime) AS window_start, PULocationID AS pulocationid,
       count(*) AS num_trips
FROM rides GROUP BY 1, 2
"""

# Tips per hour across all zones.
HOURLY_TIP_TOTALS_SQL = f"""
WITH {GREEN_DECODED_CTE}
SELECT time_bucket(INTERVAL '1 hour', lpep_pickup_datetime) AS window_start,
       time_bucket(INTERVAL '1 hour', lpep_pickup_datetime) + INTERVAL '1 hour' AS window_end,
       coalesce(sum(tip_amount), 0.0) AS total_tips
FROM rides GROUP BY 1, 2
"""

# One-hour windows every fifteen minutes: each event falls in four windows.
SLIDING_ZONE_COUNTS_SQL = f"""
WITH {GREEN_DECODED_CTE}, slots AS (
  SELECT time_bucket(INTERVAL '15 minutes', lpep_pickup_datetime) - k * INTERVAL '15 minutes' AS window_start,
         PULocationID
  FROM rides, range(0, 4) AS r(k)
)
SELECT window_start, window_start + INTERVAL '1 hour' AS window_end, PULocationID AS pulocationid,
       count(*) AS num_trips
FROM slots GROUP BY 1, 2, 3
"""

# Sessions per zone that close after more than five minutes without a trip.
ZONE_SESSIONS_SQL = f"""
WITH {GREEN_DECODED_CTE}, ordered AS (
  SELECT PULocationID AS z, lpep_pickup_datetime AS t,
         lag(lpep_pickup_datetime) OVER (PARTITION BY PULocationID ORDER BY lpep_pickup_datetime) AS prev
  FROM rides
), flagged AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR t - prev > INTERVAL '5 minutes' THEN 1 ELSE 0 END)
              OVER (PARTITION BY z ORDER BY t ROWS UNBOUNDED PRECEDING) AS s
  FROM ordered
)
SELECT min(t) AS window_start, max(t) + INTERVAL '5 minutes' AS window_end, z AS pulocationid,
       count(*) AS num_trips
FROM flagged GROUP BY z, s
"""

# Hourly trips and revenue from epoch-stamped messages.
HOURLY_ZONE_REVENUE_EPOCH_SQL = r"""
WITH e AS (
  SELECT regexp_replace(decode(value), ':\s*NaN', ': null', 'g') AS js FROM ride_messages WHERE topic = 'rides-epoch'
), ok AS (
  SELECT js, json_extract_string(js, '$.tpep_pickup_datetime') AS p FROM e
  WHERE coalesce(json_valid(js), false) AND json_type(CASE WHEN json_valid(js) THEN js END) = 'OBJECT'
), t AS (
  SELECT CASE WHEN TRY_CAST(p AS BIGINT) IS NOT NULL THEN make_timestamp(TRY_CAST(p AS BIGINT) * 1000)
              WHEN regexp_full_match(p, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(p, '%Y-%m-%d %H:%M:%S')
         END AS ts,
         CAST(json_extract(js, '$.PULocationID') AS INTEGER) AS z,
         CAST(json_extract(js, '$.total_amount') AS DOUBLE) AS amount
  FROM ok
)
SELECT time_bucket(INTERVAL '1 hour', ts) AS window_start, time_bucket(INTERVAL '1 hour', ts) + INTERVAL '1 hour' AS window_end,
       z AS pulocationid, count(*) AS num_trips, sum(amount) AS total_revenue
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""

# Reports over the stream tables.
LONG_TRIP_COUNT_SQL = f"WITH {GREEN_DECODED_CTE} SELECT count(*) AS trip_count FROM rides WHERE trip_distance > 5.0"

WINDOWS_BY_HOUR_SQL = f"""
SELECT * FROM ({TUMBLING_ZONE_COUNTS_SQL}) c
ORDER BY hour(window_start), window_start, pulocationid NULLS LAST LIMIT 5
"""

PEAK_HOURS_SQL = f"""
SELECT CAST(hour(window_start) AS INTEGER) AS hour, CAST(sum(num_trips) AS BIGINT) AS total_trips
FROM ({TUMBLING_ZONE_COUNTS_SQL}) c GROUP BY 1
"""

BUSIEST_SLOTS_SQL = f"""
SELECT * FROM ({TUMBLING_ZONE_COUNTS_SQL}) c
ORDER BY num_trips DESC, window_start, pulocationid NULLS LAST LIMIT 10
"""

LONGEST_SESSION_SQL = f"""
SELECT pulocationid, num_trips, window_start, window_end FROM ({ZONE_SESSIONS_SQL}) s
ORDER BY num_trips DESC, window_start, pulocationid NULLS LAST LIMIT 1
"""

BEST_TIP_HOUR_SQL = f"""
SELECT * FROM ({HOURLY_TIP_TOTALS_SQL}) t ORDER BY total_tips DESC, window_start LIMIT 1
"""

# Published messages from the October 2024 green file, read back.
PUBLISH_RIDES_SQL = """
SELECT strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_pickup_datetime,
       strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_dropoff_datetime,
       CAST(coalesce(PULocationID, 0) AS INTEGER) AS PULocationID,
       CAST(coalesce(DOLocationID, 0) AS INTEGER) AS DOLocationID,
       CAST(coalesce(passenger_count, 0) AS INTEGER) AS passenger_count,
       CASE WHEN isnan(trip_distance) THEN 0.0 ELSE coalesce(trip_distance, 0.0) END AS trip_distance,
       CASE WHEN isnan(tip_amount) THEN 0.0 ELSE coalesce(tip_amount, 0.0) END AS tip_amount,
       CASE WHEN isnan(total_amount) THEN 0.0 ELSE coalesce(total_amount, 0.0) END AS total_amount
FROM green_trips WHERE source_file = 'green_tripdata_2024-10.csv'
"""

# Each ride of both topics once: messages with equal bytes are one ride.
UNIFIED_RIDE_TABLE_SQL = r"""
WITH m AS (
  SELECT DISTINCT topic, value FROM ride_messages WHERE topic IN ('green-rides', 'rides-epoch')
), j AS (
  SELECT topic, regexp_replace(decode(value), ':\s*NaN', ': null', 'g') AS js FROM m
), f AS (
  SELECT topic, js, CASE topic WHEN 'green-rides' THEN json_extract(js, '$.lpep_pickup_datetime') ELSE json_extract(js, '$.tpep_pickup_datetime') END AS p
  FROM j WHERE coalesce(json_valid(js), false)
), t AS (
  SELECT topic, js,
         CASE WHEN topic = 'rides-epoch' AND json_type(p) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN make_timestamp(CAST(CAST(p AS DOUBLE) AS BIGINT) * 1000)
              WHEN regexp_full_match(p ->> '$', '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(p ->> '$', '%Y-%m-%d %H:%M:%S') END AS pickup
  FROM f
)
SELECT topic, pickup AS pickup_datetime, CAST(json_extract(js, '$.PULocationID') AS INTEGER) AS PULocationID,
       CAST(json_extract(js, '$.DOLocationID') AS INTEGER) AS DOLocationID, CAST(json_extract(js, '$.trip_distance') AS DOUBLE) AS trip_distance,
       CAST(json_extract(js, '$.total_amount') AS DOUBLE) AS total_amount
FROM t WHERE pickup IS NOT NULL
"""

# Pickup zones with far more trips in an hour than on the seven days before, at the same time of day.
ZONE_SURGE_ALERTS_SQL = f"""
WITH {GREEN_DECODED_CTE}, counts AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, lpep_pickup_datetime) - k * INTERVAL 15 MINUTE AS s, PULocationID AS z, count(*) AS n
  FROM rides, range(4) r(k) GROUP BY 1, 2
), usual AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY z, CAST(s AS TIME) ORDER BY s RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) / 7.0 AS u
  FROM counts
)
SELECT CAST(s AS TIMESTAMPTZ) AS window_start, CAST(s + INTERVAL 1 HOUR AS TIMESTAMPTZ) AS window_end, z AS pulocationid, n AS num_trips, CAST(u AS DOUBLE) AS usual_trips
FROM usual WHERE n >= 3 AND n > 2 * u AND s >= (SELECT min(lpep_pickup_datetime) FROM rides) + INTERVAL 7 DAY
"""
