"""Physical-plan properties: built-in expressions only, partitioned windows,
filters pushed into the scan and pruned columns."""

from __future__ import annotations

import datetime as dt
import inspect
import re

import pytest

from quarry.jobs import football, shop, streams, taxi
from quarry.plans import incremental_taxi as inc
from quarry.sources.incremental import DAY_COLUMN, read_interval

# Jobs that return a lazy plan over the source tables (stored-table jobs return
# a read-back of their output, whose plan is a plain scan).
LAZY_JOBS = [
    (taxi, "borough_monthly_revenue"), (taxi, "borough_flow_matrix"), (taxi, "trip_anomaly_counts"),
    (taxi, "base_daily_trips"), (taxi, "trips_by_service"), (taxi, "hourly_pickup_profile"),
    (taxi, "zone_fare_quantiles"), (taxi, "trips_count_by_zone"), (taxi, "fare_sum_by_vendor"),
    (taxi, "top_trips_by_total"), (taxi, "tip_pivot_by_flag"), (taxi, "tip_rate_by_zone"),
    (taxi, "trips_in_date_range"), (taxi, "trips_negative_fares"), (taxi, "trips_union"),
    (football, "stg_plays"), (football, "rusher_season"), (football, "team_game_summary"),
    (football, "duplicate_plays_check"), (football, "plays_in_types"),
    (football, "plays_unexpected_types"), (football, "receiver_season"),
    (shop, "customer_monthly_cohorts"), (shop, "product_daily_sales"), (shop, "store_daily_revenue"),
    (shop, "store_daily_customers_approx"), (shop, "latest_order_per_customer"),
    (shop, "order_item_keys"), (shop, "recent_orders"), (shop, "order_rule_violations"),
    (shop, "order_items_orphans"), (shop, "location_monthly_revenue"), (streams, "ride_events"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", LAZY_JOBS, ids=[n for _, n in LAZY_JOBS])
def test_no_python_udf_and_partitioned_windows(spark, sf_small, module, name):
    plan = _plan(getattr(module, name)(spark, sf_small))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    for line in plan.splitlines():
        m = re.search(r"Window \[.*\], \[(.*?)\], \[", line)
        if m:
            assert m.group(1).strip(), f"window without partition key: {line}"


def test_customer_sketches_are_kept_per_store_and_day(spark, sf_small):
    plan = _plan(shop.store_daily_customers_approx(spark, sf_small))
    sketches = [line for line in plan.splitlines() if "approx_count_distinct(customer" in line]
    assert sketches
    for line in sketches:
        keys = re.search(r"keys=\[(.*?)\], functions", line).group(1)
        assert not re.search(r"\bid#", keys), f"a sketch per order id: {line}"


def test_shop_order_mart_numbering_is_partitioned(spark):
    from pyspark.sql import functions as F

    from quarry.operators.windows import sequence_number

    df = spark.createDataFrame([("c", "2024-01-01", "o")], "c string, d string, o string")
    plan = _plan(sequence_number(df.withColumn("d", F.to_date("d")), ["c"],
                                 [F.asc_nulls_first("d"), F.asc_nulls_first("o")], "n"))
    for line in plan.splitlines():
        m = re.search(r"Window \[.*\], \[(.*?)\], \[", line)
        if m:
            assert m.group(1).strip()


@pytest.mark.parametrize("module,name,pushed", [
    (taxi, "trips_in_date_range", "GreaterThanOrEqual(pickup_datetime"),
    (taxi, "trips_negative_fares", "LessThan(fare_amount"),
    (shop, "recent_orders", "GreaterThanOrEqual(ordered_at"),
    (football, "plays_in_types", "In(play_type"),
])
def test_filters_reach_the_scan(spark, sf_small, module, name, pushed):
    plan = _plan(getattr(module, name)(spark, sf_small))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert any(pushed in line for line in scans), scans


def test_projection_reads_only_needed_columns(spark, sf_small):
    plan = _plan(taxi.trips_count_by_zone(spark, sf_small))
    read = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert read == "struct<PULocationID:int>"
    plan = _plan(taxi.borough_monthly_revenue(spark, sf_small))
    assert "BroadcastHashJoin" in plan
    for schema in re.findall(r"ReadSchema: (struct<[^>]*>)", plan):
        assert "congestion_surcharge" not in schema and "tip_amount" not in schema


def test_every_job_takes_spark_and_a_folder():
    for module in (taxi, football, shop, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            assert params[0] == "spark", name


def test_a_one_day_window_opens_one_day_of_folders(spark, scratch):
    trips = spark.sql("""SELECT 1 AS VendorID, timestamp_ntz'2024-01-01 10:00:00' + make_dt_interval(id) AS
        tpep_pickup_datetime, timestamp_ntz'2024-01-05' AS tpep_dropoff_datetime, 1 AS PULocationID,
        2 AS DOLocationID, 5.0D AS fare_amount, 1 AS payment_type FROM range(4)""")
    trips.write.parquet(f"{scratch}/landing/yellow_tripdata_2024-01.parquet")
    tables = inc.PipelineTables(f"{scratch}/tables")
    first, last = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)
    run = inc.run_window(spark, f"{scratch}/landing", tables, first, last)
    assert run.staging.count() == run.report.count() == 1
    assert [r["asset"] for r in run.checks if r["status"] != "pass"] == []
    ingested = inc.read_ingested(spark, tables.ingestion, first, last)
    stored = read_interval(spark, tables.staging, run.staging.schema, "pickup_datetime", first, last)
    for frame, column in ((ingested, inc.INGEST_DAY), (stored, DAY_COLUMN)):
        filters = re.search(r"PartitionFilters: \[(.*?)\], PushedFilters", _plan(frame)).group(1)
        assert f"({column}" in filters and "2024-01-02" in filters
    assert len(spark.read.parquet(tables.ingestion).inputFiles()) == 4
