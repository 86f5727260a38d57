import datetime as dt
import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ridelake.operators.filters import add_lineage
from ridelake.sources.files import (YELLOW_SCHEMA_DDL, csv_to_parquet, external_table, load_seed, scan_by_extension,
                                    scan_csv_inferred, scan_csv_typed, scan_drifting_parquet, scan_parquet, scan_periods)
from ridelake.sources import tables as T

HEADER = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,"
          "store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,"
          "tolls_amount,improvement_surcharge,total_amount,congestion_surcharge")
# Two trip lines made up for the tests; the second lacks optional codes.
LINES = ["1,2024-01-05 10:00:00,2024-01-05 10:12:00,1,1.5,1,N,142,236,1,9.3,1,0.5,2.0,0,0.3,13.1,2.5",
         "2,2024-01-06 11:00:00,2024-01-06 11:05:00,,0.8,,,75,74,0,5.1,0,0.5,0,0,0.3,5.9,"]


def write_csv(folder, name, lines, gz=False):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    text = "\n".join([HEADER] + lines) + "\n"
    if gz:
        with gzip.open(path, "wt") as f:
            f.write(text)
    else:
        with open(path, "w") as f:
            f.write(text)
    return path


def test_typed_csv_keeps_nulls_and_fails_on_bad_rows(spark):
    d = tempfile.mkdtemp()
    path = write_csv(d, "yellow_tripdata_2024-01.csv.gz", LINES, gz=True)
    df = scan_csv_typed(spark, path, YELLOW_SCHEMA_DDL)
    rows = df.orderBy("VendorID").collect()
    assert len(rows) == 2 and rows[1]["passenger_count"] is None and rows[1]["RatecodeID"] is None
    assert rows[0]["tpep_pickup_datetime"] == dt.datetime(2024, 1, 5, 10, 0)
    bad = write_csv(tempfile.mkdtemp(), "bad.csv", [LINES[0].replace("142", "x142")])
    with pytest.raises(Exception):
        scan_csv_typed(spark, bad, YELLOW_SCHEMA_DDL).collect()
    assert scan_csv_typed(spark, path, YELLOW_SCHEMA_DDL, limit=1).count() == 1


def test_inferred_and_by_extension(spark):
    d = tempfile.mkdtemp()
    path = write_csv(d, "t.csv", LINES)
    assert dict(scan_csv_inferred(spark, path).dtypes)["VendorID"] == "int"
    assert scan_by_extension(spark, path).count() == 2
    with pytest.raises(ValueError):
        scan_by_extension(spark, os.path.join(d, "t.json"))


def test_lineage_names_the_file_without_gz(spark):
    d = tempfile.mkdtemp()
    write_csv(d, "yellow_tripdata_2024-01.csv.gz", LINES, gz=True)
    df = add_lineage(scan_csv_typed(spark, os.path.join(d, "*.csv.gz"), YELLOW_SCHEMA_DDL), "yellow",
                     "2025-01-01 00:00:00")
    r = df.select("filename", "taxi_type", "extracted_at").first()
    assert r["filename"] == "yellow_tripdata_2024-01.csv" and r["taxi_type"] == "yellow"


def test_csv_to_parquet_skips_converted_months(spark):
    src, dst = tempfile.mkdtemp(), os.path.join(tempfile.mkdtemp(), "ds")
    write_csv(src, "yellow_tripdata_2024-01.csv", LINES)
    first = csv_to_parquet(spark, os.path.join(src, "*.csv"), dst, YELLOW_SCHEMA_DDL)
    assert first.count() == 2
    write_csv(src, "yellow_tripdata_2024-02.csv", LINES[:1])
    second = csv_to_parquet(spark, os.path.join(src, "*.csv"), dst, YELLOW_SCHEMA_DDL)
    assert sorted(r["period"] for r in second.select("period").collect()) == ["2024-01", "2024-01", "2024-02"]


def test_scan_periods_reads_existing_months_only(spark, sf0001):
    d = tempfile.mkdtemp()
    yellow = T.yellow(spark, sf0001)
    for m in ("2024-01", "2024-03"):
        yellow.where(F.col("source_file") == f"yellow_tripdata_{m}.csv").write.parquet(
            os.path.join(d, f"yellow_tripdata_{m}.parquet"))
    got = scan_periods(spark, d, ["yellow", "green"], dt.date(2024, 1, 15), dt.date(2024, 3, 2))
    assert set(got) == {"yellow"}
    assert got["yellow"].count() == yellow.where(F.col("source_file").isin(
        "yellow_tripdata_2024-01.csv", "yellow_tripdata_2024-03.csv")).count()


def test_parquet_columns_and_external_table(spark, sf0001):
    path = T.table_path(sf0001, T.ZONES)
    assert scan_parquet(spark, path, ["LocationID"]).columns == ["LocationID"]
    assert external_table(spark, "zones_ext", "parquet", [path]).count() == 265
    seed_dir = tempfile.mkdtemp()
    with open(os.path.join(seed_dir, "payment_types.csv"), "w") as f:
        f.write("payment_type,description\n1,Credit card\n2,Cash\n")
    seed = load_seed(spark, os.path.join(seed_dir, "payment_types.csv"), "payment_type int, description string")
    assert [tuple(r) for r in seed.orderBy("payment_type").collect()] == [(1, "Credit card"), (2, "Cash")]


def test_mixed_types_keep_a_fitting_type(spark, tmp_path):
    """Each pair of types is read as the narrowest one that holds both."""
    pairs = {("date", "timestamp_ntz"): "timestamp_ntz", ("date", "timestamp"): "timestamp", ("decimal(8,2)", "decimal(10,3)"): "decimal(10,3)",
             ("decimal(8,2)", "int"): "decimal(12,2)", ("decimal(8,2)", "double"): "double", ("int", "bigint"): "bigint", ("int", "float"): "double",
             ("decimal(38,10)", "bigint"): "decimal(38,10)", ("decimal(38,0)", "decimal(38,9)"): "string", ("date", "int"): "string"}
    for i in (0, 1):
        value = {"date": "'2024-02-29'", "timestamp": "'2024-02-29 10:00:00'", "timestamp_ntz": "'2024-02-29 10:00:00'"}
        columns = [f"CAST({value.get(pair[i], '7')} AS {pair[i]}) AS c{n}" for n, pair in enumerate(pairs)]
        spark.range(1).selectExpr(*columns).write.parquet(f"{tmp_path}/{i}")
    df = scan_drifting_parquet(spark, f"{tmp_path}/*/*.parquet")
    assert [t for _, t in df.dtypes] == list(pairs.values())
    assert sorted(str(r["c0"]) for r in df.collect()) == ["2024-02-29 00:00:00", "2024-02-29 10:00:00"]
    assert df.where(" OR ".join(f"c{n} IS NULL" for n in range(len(pairs)))).count() == 0
