"""File readers: typed and inferred CSV, Parquet, external tables, drifting schemas, month ranges."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, StringType, StructType, TimestampNTZType, TimestampType

from ridelake.operators.sizing import distribute_for_partitioned_write
from ridelake.session import ensure_utc
from ridelake.sinks.paths import partition_values

# Parquet footers read at the same time where files may differ in their columns.
FOOTERS_AT_ONCE = 16

# The declared columns of a yellow monthly file, in file order.
YELLOW_SCHEMA_DDL = (
    "VendorID BIGINT, tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, "
    "passenger_count BIGINT, trip_distance DOUBLE, RatecodeID BIGINT, store_and_fwd_flag STRING, "
    "PULocationID BIGINT, DOLocationID BIGINT, payment_type BIGINT, fare_amount DOUBLE, "
    "extra DOUBLE, mta_tax DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE, "
    "improvement_surcharge DOUBLE, total_amount DOUBLE, congestion_surcharge DOUBLE"
)

# The declared columns of a green monthly file, in file order.
GREEN_SCHEMA_DDL = (
    "VendorID BIGINT, lpep_pickup_datetime TIMESTAMP_NTZ, lpep_dropoff_datetime TIMESTAMP_NTZ, "
    "store_and_fwd_flag STRING, RatecodeID BIGINT, PULocationID BIGINT, DOLocationID BIGINT, "
    "passenger_count BIGINT, trip_distance DOUBLE, fare_amount DOUBLE, extra DOUBLE, "
    "mta_tax DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE, ehail_fee DOUBLE, "
    "improvement_surcharge DOUBLE, total_amount DOUBLE, payment_type BIGINT, trip_type BIGINT, "
    "congestion_surcharge DOUBLE"
)


def scan_csv_typed(spark: SparkSession, path, schema, limit: int | None = None) -> DataFrame:
    """CSV (plain or gzip) with a header, read with a declared schema; bad rows fail the read."""
    ensure_utc(spark)
    df = (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
          .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path))
    return df.limit(limit) if limit else df


def scan_csv_inferred(spark: SparkSession, path) -> DataFrame:
    """CSV with a header and inferred types (one extra pass over the data)."""
    ensure_utc(spark)
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def scan_parquet(spark: SparkSession, path, columns: Sequence[str] | None = None) -> DataFrame:
    """Parquet, optionally only some columns (pruned at the scan)."""
    ensure_utc(spark)
    df = spark.read.parquet(path) if isinstance(path, str) else spark.read.parquet(*path)
    return df.select(*columns) if columns else df


def scan_by_extension(spark: SparkSession, path: str) -> DataFrame:
    """Pick the reader from the suffix: .csv / .csv.gz or .parquet; anything else is an error."""
    lower = path.lower()
    if lower.endswith(".parquet"):
        return scan_parquet(spark, path)
    if lower.endswith(".csv") or lower.endswith(".csv.gz"):
        return scan_csv_inferred(spark, path)
    raise ValueError(f"unsupported file type: {path}")


def external_table(spark: SparkSession, name: str, fmt: str, globs: Sequence[str] | str) -> DataFrame:
    """Name files matched by one or more globs, queried in place, nothing copied."""
    paths = [globs] if isinstance(globs, str) else list(globs)
    df = spark.read.format(fmt).load(paths)
    df.createOrReplaceTempView(name)
    return spark.table(name)


def list_files(spark: SparkSession, pattern: str, folders: bool = False) -> list[str]:
    """Paths matching a glob on any Hadoop file system (listing happens on the driver).

    Only files by default; with ``folders`` also folders (datasets written by Spark).
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(conf)
    statuses = fs.globStatus(path)
    if statuses is None:
        return []
    return sorted(str(s.getPath().toString()) for s in statuses if folders or s.isFile())


def scan_drifting_parquet(spark: SparkSession, patterns: Sequence[str] | str) -> DataFrame | None:
    """Read Parquet files whose columns differ, aligned by name, types widened.

    Files are grouped by their footer schema; each group is one ordinary read,
    and the groups are unioned by name. Missing columns become NULL. Numbers widen to
    a type that holds both (bigint and double to double), decimals to enough digits for both, and
    dates among timestamps to timestamps; other mixed types are read as text. A pattern matching no file
    adds nothing. Returns None when nothing matched at all.
    """
    ensure_utc(spark)
    pats = [patterns] if isinstance(patterns, str) else list(patterns)
    files = [f for p in pats for f in list_files(spark, p)]
    if not files:
        return None
    groups: dict[str, list[str]] = {}
    schemas: dict[str, StructType] = {}
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:  # footers are small, but each costs a trip to the store
        found = list(pool.map(lambda f: spark.read.parquet(f).schema, files))
    for f, schema in zip(files, found):
        key = schema.json()
        groups.setdefault(key, []).append(f)
        schemas[key] = schema
    frames = [spark.read.schema(schemas[k]).parquet(*paths) for k, paths in groups.items()]
    return _union_widening(frames)


def _union_widening(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by name; each column takes the widest type found among the inputs."""
    order: list[str] = []
    types: dict[str, object] = {}
    for df in frames:
        for field in df.schema.fields:
            if field.name not in types:
                order.append(field.name)
                types[field.name] = field.dataType
            elif types[field.name] != field.dataType:
                types[field.name] = _wider(types[field.name], field.dataType)
    aligned = [df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(types[c]).alias(c)
                           for c in order]) for df in frames]
    return reduce(lambda a, b: a.unionByName(b), aligned)


_RANK = {"tinyint": 1, "smallint": 2, "int": 3, "bigint": 4, "float": 5, "double": 6}


# Digits of the whole-number types.
_DIGITS = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}
MAX_DIGITS = 38


def _wider(a: DataType, b: DataType) -> DataType:
    """The narrowest type that holds the values of both, else text."""
    names = {a.simpleString(), b.simpleString()}
    if names <= _RANK.keys():
        low, high = sorted((a, b), key=lambda t: _RANK[t.simpleString()])
        if high.simpleString() == "float" and low.simpleString() in ("int", "bigint"):
            return DoubleType()  # a float holds whole numbers only up to 2^24
        return high
    if DecimalType in (type(a), type(b)) and names & {"float", "double"}:
        return DoubleType()
    sizes = [(t.precision - t.scale, t.scale) if isinstance(t, DecimalType) else (_DIGITS.get(t.simpleString()), 0) for t in (a, b)]
    if all(whole is not None for whole, _ in sizes):
        whole, scale = (max(x) for x in zip(*sizes))
        return DecimalType(whole + scale, scale) if whole + scale <= MAX_DIGITS else StringType()
    if names <= {"date", "timestamp", "timestamp_ntz"}:
        return TimestampType() if names == {"date", "timestamp"} else TimestampNTZType()
    return StringType()


def months_between_inclusive(start: dt.date, end: dt.date) -> list[tuple[int, int]]:
    """(year, month) from the start date's month through the end date's month."""
    out, y, m = [], start.year, start.month
    while (y, m) <= (end.year, end.month):
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def period_file_name(service: str, year: int, month: int, suffix: str = ".csv") -> str:
    return f"{service}_tripdata_{year:04d}-{month:02d}{suffix}"


def select_periods(df: DataFrame, service: str, start: dt.date, end: dt.date,
                   file_col: str = "source_file") -> DataFrame:
    """Rows of every month file from start's month through end's month, read whole.

    Months with no rows simply contribute nothing.
    """
    names = [period_file_name(service, y, m) for y, m in months_between_inclusive(start, end)]
    return df.where(F.col(file_col).isin(names))


def scan_periods(spark: SparkSession, root: str, services: Sequence[str], start: dt.date,
                 end: dt.date, suffix: str = ".parquet") -> dict[str, DataFrame]:
    """Per service, one multi-path read of the month files that exist in the range."""
    out = {}
    for service in services:
        paths = []
        for y, m in months_between_inclusive(start, end):
            name = period_file_name(service, y, m, suffix)
            paths.extend(list_files(spark, f"{root.rstrip('/')}/{name}", folders=True))
        if paths:
            out[service] = spark.read.parquet(*paths)
    return out


def load_seed(spark: SparkSession, path: str, schema) -> DataFrame:
    """A lookup CSV read with its declared schema."""
    return scan_csv_typed(spark, path, schema)


def scan_jdbc(spark: SparkSession, url: str, query: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A database query as a DataFrame; large tables read in parallel ranges of a column."""
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("dbtable", f"({query}) q").option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", num_partitions or 8))
    else:
        reader = reader.option("query", query)
    return reader.load()


def csv_to_parquet(spark: SparkSession, src_glob: str, dst: str, schema,
                   period_pattern: str = r"(\d{4}-\d{2})") -> DataFrame:
    """Convert monthly CSV files (plain or gzip) to Parquet partitioned by ``period``.

    The period comes from each file's name; periods already present under
    ``dst`` are not read again. Gzip files cannot be split, so converting early
    lets later jobs read in parallel. Returns the whole converted dataset.
    """
    done = set(partition_values(spark, dst, "period"))
    rows = scan_csv_typed(spark, src_glob, schema).withColumn(
        "period", F.regexp_extract(F.col("_metadata.file_name"), period_pattern, 1))
    todo = rows.where(~F.col("period").isin(list(done))) if done else rows
    distribute_for_partitioned_write(todo, ["period"]).write.mode("append").partitionBy("period").parquet(dst)
    return spark.read.parquet(dst)
