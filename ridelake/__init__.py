"""ridelake: trip-record analytics on Apache Spark.

The package is a set of plain functions over DataFrames and Columns:

- ``functions``  -- Column expressions (casts, hashes, time arithmetic, JSON codecs)
- ``operators``  -- reusable relational steps (filters, lookups, dedup, merges)
- ``sources``    -- readers for CSV, Parquet, drifting files, month ranges, paged JSON
- ``sinks``      -- table writers (replace, append, partitioned, clustered, JDBC)
- ``plans``      -- the trip jobs: staging, star schema, marts, loads, reports
- ``quality``    -- data tests, contracts, freshness and load checks
- ``streaming``  -- ride-message decoding and event-time window jobs
- ``ml``         -- the tip regression model: features, training, scoring, explanations
"""

__version__ = "0.1.0"
