"""CSV and text readers: round trips, positional names and file order."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablekit.plans import passengers
from tablekit.sources import (
    PASSENGERS_SCHEMA,
    load_table,
    read_csv,
    read_csv_headerless,
    read_csv_range,
    read_lines,
    write_csv,
    write_lines,
)
from tablekit.sources.schemas import positional
from tests.conftest import rows_of


def _tricky(spark):
    # Made-up rows with quotes, commas, spaces, accents, NULL, empty text and NaN.
    rows = [
        (1, 'x "y", z', " lead", float("nan"), "Zoë (Ann) \"Jo\""),
        (2, None, "", None, "plain"),
        (3, "trail ", "tab\there", 1.5, "a,b,c"),
    ]
    return spark.createDataFrame(rows, "id long, a string, b string, v double, name string")


def test_csv_round_trip_keeps_values(spark, scratch_dir):
    df = _tricky(spark)
    path = os.path.join(scratch_dir, "tricky")
    write_csv(df.coalesce(1), path)
    back = read_csv(spark, path, schema=df.schema).orderBy("id").collect()
    assert rows_of(back) == rows_of(df.orderBy("id").collect())
    with open(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv"))) as fh:
        text = fh.read()
    assert '"x ""y"", z"' in text and "NaN" in text


def test_csv_inference_and_na_values(spark, scratch_dir):
    path = os.path.join(scratch_dir, "inferred.csv")
    with open(path, "w") as fh:
        fh.write("id,age,fare\n1,22.5,NA\n2,NaN,7.25\n3,,8\n")
    inferred = read_csv(spark, path)
    assert dict(inferred.dtypes)["age"] == "double"
    typed = read_csv(spark, path, schema=StructType.fromDDL("id int, age double, fare double"), na_values=["NA"])
    rows = typed.orderBy("id").collect()
    assert rows[0]["fare"] is None and math.isnan(rows[1]["age"]) and rows[2]["age"] is None


def test_headerless_read_names_by_position(spark, scratch_dir):
    df = _tricky(spark)
    path = os.path.join(scratch_dir, "noheader")
    write_csv(df.repartition(2), path)
    back = read_csv_headerless(spark, path, schema=df.schema, skip_header=True)
    assert back.columns == [f"_c{i}" for i in range(5)]
    assert back.count() == 3
    raw = read_csv_headerless(spark, path)
    assert raw.count() == 5 and raw.columns[0] == "_c0"


def test_row_range_follows_file_order_across_splits(spark, scratch_dir):
    data = spark.range(0, 3000).select(F.col("id"), (F.col("id") * 3).alias("v"))
    path = os.path.join(scratch_dir, "ordered")
    write_csv(data.repartitionByRange(3, "id").sortWithinPartitions("id"), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        scan = read_csv(spark, path, schema=data.schema)
        assert scan.rdd.getNumPartitions() > 3
        got = read_csv_range(spark, path, 1234, 700, schema=data.schema).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert [r["id"] for r in got] == list(range(1234, 1934))
    tail = read_csv_range(spark, path, 2990, None, schema=data.schema).collect()
    assert [r["id"] for r in tail] == list(range(2990, 3000))


def test_passenger_csv_readers_round_trip(spark, data_dir, scratch_dir):
    table = load_table(spark, os.path.join(data_dir, "odd"), "passengers")
    path = os.path.join(scratch_dir, "passengers")
    write_csv(table.repartitionByRange(3, "PassengerId").sortWithinPartitions("PassengerId"), path)
    expected = sorted(rows_of(table.collect()), key=repr)
    assert sorted(rows_of(passengers.passengers_csv_read(spark, path).collect()), key=repr) == expected
    by_position = passengers.passengers_headerless_read(spark, path)
    assert by_position.schema == positional(PASSENGERS_SCHEMA)
    assert sorted(rows_of(by_position.collect()), key=repr) == expected
    first = sorted(table.collect(), key=lambda r: r["PassengerId"])[100:150]
    got = passengers.passengers_row_range(spark, path, skip=100, n=50).collect()
    assert rows_of(got) == rows_of(first)


def test_text_lines_with_record_separator(spark, scratch_dir):
    # Made-up log lines; one holds embedded newlines.
    df = spark.createDataFrame([("a notice",), ("multi\nline\nnotice",), ("",)], "line string")
    path = os.path.join(scratch_dir, "logs")
    write_lines(df.coalesce(1), "line", path, line_sep="\x1e")
    back = read_lines(spark, path, line_sep="\x1e")
    assert sorted(r["value"] for r in back.collect()) == sorted(["a notice", "multi\nline\nnotice", ""])
    with_path = read_lines(spark, path, line_sep="\x1e", with_path=True)
    assert with_path.columns == ["value", "path"]


def test_flight_csv_round_trip_is_exact(spark, data_dir, scratch_dir):
    from tablekit.plans.flights import read_flights_csv

    table = load_table(spark, os.path.join(data_dir, "odd"), "flights")
    path = os.path.join(scratch_dir, "flights")
    write_csv(table, path)
    back = read_flights_csv(spark, path)
    assert back.columns == table.columns
    assert [f.dataType for f in back.schema.fields] == [f.dataType for f in table.schema.fields]
    assert back.exceptAll(table).count() == 0
    assert table.exceptAll(back).count() == 0


def test_zstd_files_are_small_and_read_back_exactly(spark, data_dir, scratch_dir):
    table = load_table(spark, os.path.join(data_dir, "sf0.01"), "flights")
    sizes = {}
    for compression in ("gzip", "zstd"):
        path = os.path.join(scratch_dir, compression)
        write_csv(table, path, compression=compression, file_rows=5_000)
        for multi_line in (False, True):
            back = read_csv(spark, path, schema=table.schema, multi_line=multi_line)
            assert back.exceptAll(table).count() == table.exceptAll(back).count() == 0
        sizes[compression] = sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path) if f.startswith("part-"))
    assert sizes["zstd"] < 0.9 * sizes["gzip"]


def test_short_ranges_read_only_their_files(spark, scratch_dir):
    spark.range(1_000).repartitionByRange(10, "id").write.option("header", "true").csv(f"{scratch_dir}/ids")
    rows = read_csv_range(spark, f"{scratch_dir}/ids", 150, 200, schema="id long")
    assert [r["id"] for r in rows.collect()] == list(range(150, 350))
    scans = [line for line in rows._jdf.queryExecution().toString().splitlines() if "FileScan csv" in line]
    assert scans and all("file_path" in line and "part-00009" not in line for line in scans)
    assert read_csv_range(spark, f"{scratch_dir}/ids", 5_000, 3, schema="id long").count() == 0
