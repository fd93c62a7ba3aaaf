"""Taxi jobs over a folder of trip tables.

Each job takes the session and the folder holding ``yellow_trips``,
``green_trips``, ``fhv_trips`` and ``taxi_zones`` (``<name>.parquet``) and
returns the result as a DataFrame.  Jobs that store tables write them under
the job's folder in the shared working area (see :mod:`quarry.session`) and
return the stored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import aggregations as A
from quarry.operators import quality as Q
from quarry.operators import relational as R
from quarry.plans import builds, taxi
from quarry.schemas import FHV_TRIPS, TAXI_ZONES
from quarry.session import prepare, work_dir
from quarry.sources.convert import convert_csv_once, convert_months, converted_counts
from quarry.sources.files import read_csv_inferred, read_table, sql_query, table_path
from quarry.sources.jdbc import read_jdbc, write_jdbc
from quarry.sources.monthly import read_layouts
from quarry.sources.sinks import materialize_table, materialize_view, write_parquet, write_single_file


def _fleets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "green_trips"), read_table(spark, data_dir, "yellow_trips")


def zones_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup read with its declared schema."""
    return spark.read.schema(TAXI_ZONES).parquet(table_path(data_dir, "taxi_zones"))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per pickup zone and service type, stored as one Parquet file."""
    prepare(spark)
    green, yellow = _fleets(spark, data_dir)
    path = f"{work_dir(spark, 'monthly_revenue', data_dir)}/report"
    return write_single_file(taxi.monthly_revenue(green, yellow), path)


def borough_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, fares and totals per pickup borough, month and service type."""
    prepare(spark)
    green, yellow = _fleets(spark, data_dir)
    return taxi.borough_monthly_revenue(green, yellow, zones_seed(spark, data_dir))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips between pickup and dropoff boroughs over all three fleets."""
    prepare(spark)
    green, yellow = _fleets(spark, data_dir)
    return taxi.borough_flow_matrix(green, yellow, read_table(spark, data_dir, "fhv_trips"),
                                    zones_seed(spark, data_dir))


def trip_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet, raw trips with each kind of defect."""
    prepare(spark)
    green, yellow = _fleets(spark, data_dir)
    return taxi.trip_anomaly_counts(green, yellow)


def base_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips per derived dispatch base id of licensee HV0003."""
    prepare(spark)
    return taxi.base_daily_trips(read_table(spark, data_dir, "fhv_trips"), "HV0003")


def trips_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count per service type over green and yellow trips."""
    prepare(spark)
    green, yellow = _fleets(spark, data_dir)
    return taxi.trips_by_service(green, yellow)


def hourly_pickup_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per fleet, weekday and hour of pickup."""
    prepare(spark)
    green, yellow = _fleets(spark, data_dir)
    return taxi.hourly_pickup_profile(green, yellow, read_table(spark, data_dir, "fhv_trips"))


def zone_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile yellow fare per pickup zone and month."""
    prepare(spark)
    return taxi.zone_fare_quantiles(read_table(spark, data_dir, "yellow_trips"))


def zone_fare_quantiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile yellow fare per pickup zone and month."""
    prepare(spark)
    return taxi.zone_fare_quantiles_exact(read_table(spark, data_dir, "yellow_trips"))


def _pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    green, yellow = _fleets(spark, data_dir)
    return R.union_all(*[taxi.align_trip_columns(t).select("pickup_datetime", "PULocationID")
                         for t in (yellow, green, read_table(spark, data_dir, "fhv_trips"))])


def zone_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pickups of all fleets per zone in the first half of 2024, ready for forecasting."""
    prepare(spark)
    return taxi.zone_hourly_demand(_pickups(spark, data_dir), zones_seed(spark, data_dir),
                                   taxi.SPAN_START, taxi.SPAN_END)


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected hourly pickups per zone in June 2024, learned from the months before."""
    prepare(spark)
    return taxi.zone_demand_forecast(_pickups(spark, data_dir), zones_seed(spark, data_dir),
                                     taxi.SPAN_START, dt.datetime(2024, 6, 1), taxi.SPAN_END)


def fleet_daily_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most trips of each fleet under way at once per date, and when."""
    prepare(spark)
    green, yellow = _fleets(spark, data_dir)
    fleets = {"yellow": yellow, "green": green, "fhv": read_table(spark, data_dir, "fhv_trips")}
    return taxi.fleet_daily_peak(R.union_all(*[
        taxi.align_trip_columns(t).select(F.lit(fleet).alias("fleet"), "pickup_datetime", "dropoff_datetime")
        for fleet, t in fleets.items()]))


def route_travel_report(spark: SparkSession, data_dir: str, report: str = taxi.ROUTE_TRAVEL_REPORT) -> DataFrame:
    """An SQL report over the yellow and green trips (``trips``) and the zone lookup (``zones``).

    The default gives trips and mean duration, distance and fare per route.
    """
    prepare(spark)
    green, yellow = _fleets(spark, data_dir)
    return sql_query(spark, report, trips=taxi.tagged_trips({"green": green, "yellow": yellow}),
                     zones=zones_seed(spark, data_dir))


def trips_count_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips per pickup zone, largest count first."""
    prepare(spark)
    return A.count_by(read_table(spark, data_dir, "yellow_trips"), "PULocationID")


def fare_sum_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total yellow fare per vendor, largest first."""
    prepare(spark)
    return A.sum_by(read_table(spark, data_dir, "yellow_trips"), "VendorID", "fare_amount")


def top_trips_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten yellow trips with the largest total amount."""
    prepare(spark)
    return R.top_n(read_table(spark, data_dir, "yellow_trips"), "total_amount", 10)


def tip_pivot_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow tips per pickup zone, one column per store-and-forward flag."""
    prepare(spark)
    return A.pivot_sum(read_table(spark, data_dir, "yellow_trips"), "PULocationID",
                       "store_and_fwd_flag", "tip_amount", ["Y", "N"])


def tip_rate_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips over fares per yellow pickup zone, 0 when undefined."""
    prepare(spark)
    return taxi.tip_rate_by_zone(read_table(spark, data_dir, "yellow_trips"))


def trips_in_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire trips picked up in March 2024 (half-open window)."""
    prepare(spark)
    return R.date_range(read_table(spark, data_dir, "fhv_trips"), "pickup_datetime",
                        dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1))


def trips_negative_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips whose fare is below zero (a non-negative check)."""
    prepare(spark)
    return Q.check_non_negative(read_table(spark, data_dir, "yellow_trips"), "fare_amount")


def yellow_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten whole yellow trips, as a preview."""
    prepare(spark)
    return R.head_rows(read_table(spark, data_dir, "yellow_trips"), 10)


def stg_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green trips staged into the common layout, published as a view."""
    prepare(spark)
    return materialize_view(taxi.stg_green_trips(read_table(spark, data_dir, "green_trips")),
                            "stg_green_trips")


def stg_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips staged into the common layout, published as a view."""
    prepare(spark)
    return materialize_view(taxi.stg_yellow_trips(read_table(spark, data_dir, "yellow_trips")),
                            "stg_yellow_trips")


def _union(spark: SparkSession, data_dir: str) -> DataFrame:
    green, yellow = _fleets(spark, data_dir)
    return taxi.trips_union(taxi.stg_green_trips(green), taxi.stg_yellow_trips(yellow))


def trips_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged green and yellow trips together, published as a view."""
    prepare(spark)
    return materialize_view(_union(spark, data_dir), "trips_union")


def fct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip fact, one row per hashed trip id, stored and replaced."""
    prepare(spark)
    return materialize_table(taxi.fct_trips(_union(spark, data_dir)),
                             f"{work_dir(spark, 'fct_trips', data_dir)}/fct_trips")


def dim_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vendors with their names, stored and replaced."""
    prepare(spark)
    return materialize_table(taxi.dim_vendors(_union(spark, data_dir)),
                             f"{work_dir(spark, 'dim_vendors', data_dir)}/dim_vendors")


def dim_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup as a location dimension, stored and replaced."""
    prepare(spark)
    return materialize_table(taxi.dim_locations(zones_seed(spark, data_dir)),
                             f"{work_dir(spark, 'dim_locations', data_dir)}/dim_locations")


def taxi_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, union and store the trip star schema; row counts of the stored tables."""
    prepare(spark)
    green, yellow = _fleets(spark, data_dir)
    result = builds.taxi_star_build(green, yellow, zones_seed(spark, data_dir),
                                    work_dir(spark, "taxi_star_build", data_dir))
    return result.row_counts(spark)


# -- file conversions -------------------------------------------------------------

def hired_trips_from_csv(spark: SparkSession, csv_path: str, parquet_dir: str,
                         licence: str = "HV0003") -> DataFrame:
    """Convert the for-hire trip CSV to Parquet (24 files) unless a finished
    conversion exists, then list one licensee's trips from the Parquet."""
    prepare(spark)
    trips = convert_csv_once(spark, csv_path, parquet_dir, FHV_TRIPS, files=24)
    return taxi.hired_trips(trips, licence)


def zones_from_csv(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Read the zone lookup from a headered CSV with inferred types and store it
    as Parquet, overwriting."""
    prepare(spark)
    return write_parquet(read_csv_inferred(spark, csv_path), out_path)


def convert_trip_months(spark: SparkSession, raw_dir: str, out_dir: str,
                        taxi_types=("green", "yellow"), years=(2024,),
                        months=tuple(range(1, 13))) -> DataFrame:
    """Convert monthly trip CSVs to Parquet folders (4 files each), skipping
    finished and missing months; returns the row count of every folder."""
    prepare(spark)
    outcomes = convert_months(spark, raw_dir, out_dir, taxi_types, years, months, files=4)
    if not any(v in ("done", "skipped") for v in outcomes.values()):
        return spark.createDataFrame([], "taxi_type string, year int, month int, row_count bigint")
    return converted_counts(spark, out_dir)


def load_trip_layouts(spark: SparkSession, files: list[str], schema: T.StructType, table: str) -> DataFrame:
    """Load trip files of all layouts into one table with ``schema``, replacing the last load."""
    prepare(spark)
    return materialize_table(read_layouts(spark, files, schema), table)


def trips_table_load(spark: SparkSession, data_dir: str, url: str, table: str = "yellow_taxi_trips",
                     properties: dict | None = None) -> DataFrame:
    """Load the yellow trips into a relational table and read the table back.

    The table is dropped and created from the trips' schema, then filled by
    every task in batches of 100,000 rows; no row-index column is added, and
    loading the same input twice gives the same table.  ``url`` is a JDBC URL
    of a database the executors can reach.
    """
    prepare(spark)
    write_jdbc(read_table(spark, data_dir, "yellow_trips"), url, table, batch=100_000,
               properties=properties)
    return read_jdbc(spark, url, table, properties)
