"""Readers, writers, interval replace and conversions, each with a real round
trip through a fresh folder."""

from __future__ import annotations

import datetime as dt
import gzip
import os

from pyspark.sql import functions as F

from quarry import schemas as S
from quarry.sources import convert, files, incremental, monthly, sinks


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_raw_csv_keeps_quoted_newlines_and_quotes(spark, scratch):
    path = os.path.join(scratch, "plays.csv")
    with open(path, "w") as f:
        f.write('play_id,desc\n1,"Pass deep ""left""\nto the 20"\n2,plain\n')
    df = files.read_csv_raw(spark, path, ["play_id", "desc"])
    got = dict(_rows(df, "play_id", "desc"))
    assert got == {"1": 'Pass deep "left"\nto the 20', "2": "plain"}


def test_typed_csv_reads_gzip_with_declared_schema(spark, scratch):
    path = os.path.join(scratch, "fhv.csv.gz")
    with gzip.open(path, "wt") as f:
        f.write("hvfhs_license_num,dispatching_base_num,pickup_datetime,dropoff_datetime,"
                "PULocationID,DOLocationID,SR_Flag\nHV0003,B02682,2024-01-01 10:00:00,2024-01-01 10:30:00.250000,1,2,\n")
    df = files.read_csv_typed(spark, path, S.FHV_TRIPS)
    row = df.first()
    assert row.hvfhs_license_num == "HV0003" and row.PULocationID == 1 and row.SR_Flag is None
    assert row.dropoff_datetime == dt.datetime(2024, 1, 1, 10, 30, 0, 250000)


def test_write_single_file_and_partitioned(spark, scratch):
    df = spark.range(100).select((F.col("id") % 3).alias("p"), F.col("id"))
    out = os.path.join(scratch, "single")
    assert sinks.write_single_file(df, out).count() == 100
    assert len([f for f in os.listdir(out) if f.endswith(".parquet")]) == 1
    part = os.path.join(scratch, "part")
    stored = sinks.write_partitioned(df.withColumn("d", F.to_date(F.lit("2024-01-01"))), part, "d", ["p"])
    assert stored.count() == 100 and stored.columns == ["p", "id", "d"]
    assert os.listdir(part).count("d=2024-01-01") == 1


def _trips(spark, rows):
    return spark.createDataFrame(rows, "k timestamp_ntz, v int")


def test_replace_interval_laws(spark, scratch):
    target = os.path.join(scratch, "t")
    stage = os.path.join(scratch, "work")
    day = dt.datetime(2024, 1, 1)
    first = _trips(spark, [(day + dt.timedelta(hours=h), h) for h in range(0, 48, 6)])
    incremental.replace_interval(first, target, "k", day, day + dt.timedelta(days=2), stage)
    # part-day window: only 06:00..12:00 of day one is replaced, the rest of the day is kept
    part = _trips(spark, [(day + dt.timedelta(hours=7), 100)])
    out = incremental.replace_interval(part, target, "k", day + dt.timedelta(hours=6),
                                       day + dt.timedelta(hours=12), stage)
    before = _rows(out, "v")
    assert before == [(0,), (12,), (18,), (24,), (30,), (36,), (42,), (100,)]
    # rerunning the same window changes nothing
    again = incremental.replace_interval(part, target, "k", day + dt.timedelta(hours=6),
                                         day + dt.timedelta(hours=12), stage)
    assert _rows(again, "v") == before
    # an emptied window leaves no old rows, and empty days hold no rows
    empty = _trips(spark, [])
    cleared = incremental.replace_interval(empty, target, "k", day + dt.timedelta(days=1),
                                           day + dt.timedelta(days=2), stage)
    assert _rows(cleared, "v") == [(0,), (12,), (18,), (100,)]
    assert spark.read.parquet(os.path.join(target, "__day=2024-01-02")).count() == 0
    # rows outside the window are not inserted
    outside = _trips(spark, [(day + dt.timedelta(days=5), 7)])
    kept = incremental.replace_interval(outside, target, "k", day, day + dt.timedelta(days=1), stage)
    assert _rows(kept, "v") == []


def test_adjacent_windows_equal_one_run(spark, scratch):
    day = dt.datetime(2024, 1, 1)
    data = _trips(spark, [(day + dt.timedelta(hours=h), h) for h in range(0, 96, 5)])
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    stage = os.path.join(scratch, "work")
    incremental.replace_interval(data, a, "k", day, day + dt.timedelta(days=1), stage).count()
    split = incremental.replace_interval(data, a, "k", day + dt.timedelta(days=1),
                                         day + dt.timedelta(days=4), stage)
    whole = incremental.replace_interval(data, b, "k", day, day + dt.timedelta(days=4), stage)
    assert _rows(split, "k", "v") == _rows(whole, "k", "v")


def test_month_list_and_monthly_reader(spark, scratch):
    assert monthly.month_starts(dt.datetime(2024, 1, 15), dt.datetime(2024, 3, 1)) == [
        dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    assert monthly.month_starts(dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1)) == []
    jan = spark.createDataFrame([(dt.datetime(2024, 1, 3), 1.0)], "tpep_pickup_datetime timestamp_ntz, fare_amount double")
    feb = spark.createDataFrame([(dt.datetime(2024, 2, 3), 2)], "tpep_pickup_datetime timestamp_ntz, fare_amount int")
    jan.write.parquet(monthly.monthly_file(scratch, "yellow", dt.date(2024, 1, 1)))
    feb.write.parquet(monthly.monthly_file(scratch, "yellow", dt.date(2024, 2, 1)))
    df = monthly.read_monthly(spark, scratch, "yellow", dt.datetime(2024, 1, 1), dt.datetime(2024, 4, 1))
    assert dict(df.dtypes)["fare_amount"] == "double"  # drifting types are aligned
    assert _rows(df, "fare_amount") == [(1.0,), (2.0,)]  # March is missing and skipped
    assert monthly.read_monthly(spark, scratch, "green", dt.datetime(2024, 1, 1),
                                dt.datetime(2024, 4, 1)) is None


def test_convert_months_skips_finished_and_missing(spark, scratch):
    raw, out = os.path.join(scratch, "raw"), os.path.join(scratch, "pq")
    os.makedirs(raw)
    header = ",".join(f.name for f in S.GREEN_TRIPS.fields)
    line = "2,2024-01-05 10:00:00,2024-01-05 10:10:00,N,1,74,75,1,1.2,7.0,0,0.5,1,0,,1,9.5,1,1,0"
    with gzip.open(os.path.join(raw, "green_tripdata_2024-01.csv.gz"), "wt") as f:
        f.write(header + "\n" + line + "\n" + line + "\n")
    with gzip.open(os.path.join(raw, "green_tripdata_2024-02.csv.gz"), "wt") as f:
        f.write(header + "\nnot,a,valid,row\n")  # made-up broken file for the test
    first = convert.convert_months(spark, raw, out, ["green"], [2024], [1, 2, 3])
    assert first[("green", 2024, 1)] == "done"
    assert first[("green", 2024, 2)] == "failed"
    assert first[("green", 2024, 3)] == "missing"
    second = convert.convert_months(spark, raw, out, ["green"], [2024], [1])
    assert second[("green", 2024, 1)] == "skipped"
    counts = _rows(convert.converted_counts(spark, out), "taxi_type", "year", "month", "row_count")
    assert counts == [("green", 2024, 1, 2)]


def test_replace_interval_by_month_keeps_the_rest_of_a_touched_month(spark, scratch):
    target, stage = os.path.join(scratch, "m"), os.path.join(scratch, "work")
    day = dt.datetime(2024, 1, 1)
    first = _trips(spark, [(day + dt.timedelta(days=d), d) for d in range(0, 60, 10)])
    incremental.replace_interval(first, target, "k", day, day + dt.timedelta(days=60), stage,
                                 grain="month").count()
    window = (dt.datetime(2024, 1, 15), dt.datetime(2024, 2, 15))
    again = _trips(spark, [(dt.datetime(2024, 1, 20), 100)])
    out = incremental.replace_interval(again, target, "k", *window, stage, grain="month")
    assert _rows(out, "v") == [(0,), (10,), (50,), (100,)]
    folders = sorted(f for f in os.listdir(target) if f.startswith("__day="))
    assert folders == ["__day=2024-01-01", "__day=2024-02-01"]


def test_partitioned_write_splits_a_hot_date_over_several_files(spark, scratch):
    hot = spark.range(20000).select(F.to_date(F.lit("2024-01-01")).alias("d"),
                                    (F.col("id") % 997).alias("k"), F.col("id"))
    cold = spark.range(50).select(F.to_date(F.lit("2024-01-02")).alias("d"),
                                  F.col("id").alias("k"), F.col("id"))
    path = os.path.join(scratch, "hot")
    stored = sinks.write_partitioned(hot.unionByName(cold), path, "d", ["k"], partitions=8)
    assert stored.count() == 20050
    hot_files = [f for f in os.listdir(os.path.join(path, "d=2024-01-01")) if f.endswith(".parquet")]
    cold_files = [f for f in os.listdir(os.path.join(path, "d=2024-01-02")) if f.endswith(".parquet")]
    assert len(hot_files) > 1 and len(cold_files) == 1


def test_ingest_with_no_files_gives_an_empty_load(spark, scratch):
    from quarry.plans import incremental_taxi as inc

    table = os.path.join(scratch, "ingestion")
    load = inc.ingest_trips(spark, os.path.join(scratch, "none"), dt.datetime(2024, 1, 1),
                            dt.datetime(2024, 3, 1), ["yellow", "green"], dt.datetime(2024, 3, 2),
                            table=table)
    assert load.count() == 0
    assert load.columns == [f.name for f in inc.INGEST_SCHEMA.fields]
    assert inc.read_ingested(spark, table).count() == 0
