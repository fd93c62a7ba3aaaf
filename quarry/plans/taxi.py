"""Taxi trip models: staging, star schema, revenue and profile reports.

Every function takes raw trip frames and returns a lazy DataFrame; nothing
is collected.  Joins to the zone lookup (265 rows) broadcast the lookup after
a size check, so the trip side is never shuffled for them.  All aggregates
combine rows map-side first, which keeps hot pickup zones cheap.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import (
    base_id,
    month_start,
    month_start_date,
    ntz_literal,
    payment_description,
    safe_divide,
    surrogate_key,
    vendor_name,
)
from quarry.operators.joins import bounded_broadcast
from quarry.operators.relational import rename_present, union_all, union_common
from quarry.operators.windows import keep_first

# Fleet-specific time columns and their common names.
PICKUP_DROPOFF_RENAMES = {
    "lpep_pickup_datetime": "pickup_datetime",
    "lpep_dropoff_datetime": "dropoff_datetime",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
}

MONEY_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                 "improvement_surcharge", "total_amount", "congestion_surcharge"]

# Report names of the summed money columns where they differ from the column.
REVENUE_NAMES = {"fare_amount": "fare"}

EXACT = "decimal(38,9)"


def align_trip_columns(df: DataFrame) -> DataFrame:
    """Rename the fleet's pickup and dropoff columns to the common names."""
    return rename_present(df, PICKUP_DROPOFF_RENAMES)


def tagged_trips(fleets: Mapping[str, DataFrame], tag_column: str = "service_type") -> DataFrame:
    """Aligned fleets unioned on their common columns, tagged with their fleet."""
    return union_common({k: align_trip_columns(v) for k, v in fleets.items()}, tag_column)


# -- staging and star schema --------------------------------------------------------

def _stage(df: DataFrame, pickup: str, dropoff: str, trip_type: Column, ehail_fee: Column) -> DataFrame:
    def exact(c):
        return c.cast(EXACT) if isinstance(c, Column) else F.col(c).cast(EXACT)

    return df.select(
        F.col("VendorID").cast("long").alias("vendor_id"),
        F.col("RatecodeID").cast("long").alias("rate_code_id"),
        F.col("PULocationID").cast("long").alias("pickup_location_id"),
        F.col("DOLocationID").cast("long").alias("dropoff_location_id"),
        F.col(pickup).cast("timestamp_ntz").alias("pickup_datetime"),
        F.col(dropoff).cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("long").alias("passenger_count"),
        exact("trip_distance").alias("trip_distance"),
        trip_type.cast("long").alias("trip_type"),
        exact("fare_amount").alias("fare_amount"),
        exact("extra").alias("extra"),
        exact("mta_tax").alias("mta_tax"),
        exact("tip_amount").alias("tip_amount"),
        exact("tolls_amount").alias("tolls_amount"),
        exact(ehail_fee).alias("ehail_fee"),
        exact("improvement_surcharge").alias("improvement_surcharge"),
        exact("total_amount").alias("total_amount"),
        F.col("payment_type").cast("long").alias("payment_type"),
    )


def stg_green_trips(green: DataFrame) -> DataFrame:
    """Green trips in the common 19-column layout; exact decimal money."""
    return _stage(green, "lpep_pickup_datetime", "lpep_dropoff_datetime",
                  F.col("trip_type"), F.col("ehail_fee"))


def stg_yellow_trips(yellow: DataFrame) -> DataFrame:
    """Yellow trips in the common layout: street-hail trip type, zero e-hail fee."""
    return _stage(yellow, "tpep_pickup_datetime", "tpep_dropoff_datetime",
                  F.lit(1), F.lit(0))


def trips_union(stg_green: DataFrame, stg_yellow: DataFrame) -> DataFrame:
    """Both fleets, every row, no fleet marker."""
    return union_all(stg_green, stg_yellow)


TRIP_ID_COLUMNS = ["vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id",
                   "dropoff_location_id", "passenger_count", "trip_distance", "fare_amount",
                   "total_amount", "payment_type"]


def fct_trips(union: DataFrame) -> DataFrame:
    """One row per hashed trip id with the payment code and its label.

    Of several rows sharing an id, the one first in the order of the
    unhashed columns (NULLs last) is kept, so reruns give the same table.
    ``row_number() == 1`` runs with a per-task limit before the shuffle, so
    repeats are dropped inside each task first.
    """
    keyed = union.withColumn("trip_id", surrogate_key(TRIP_ID_COLUMNS))
    order = [F.asc_nulls_last(c) for c in union.columns if c not in TRIP_ID_COLUMNS]
    one = keep_first(keyed, ["trip_id"], order)
    rest = [c for c in union.columns if c != "payment_type"]
    return one.select(
        "trip_id", *rest,
        F.col("payment_type").alias("payment_type_id"),
        payment_description("payment_type").alias("payment_type"),
    )


def dim_vendors(union: DataFrame) -> DataFrame:
    """Distinct vendor ids (NULL included) with their names."""
    return union.select("vendor_id").distinct().select(
        "vendor_id", vendor_name("vendor_id").alias("vendor_name"))


def dim_locations(zones: DataFrame) -> DataFrame:
    """The zone lookup with renamed columns."""
    return zones.select(F.col("locationid").alias("location_id"), "borough", "zone", "service_zone")


# -- revenue and volume reports ---------------------------------------------------

def trips_by_service(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Trip count per service type over both fleets."""
    trips = tagged_trips({"green": green, "yellow": yellow})
    return trips.groupBy("service_type").agg(F.count(F.lit(1)).alias("trip_count"))


def monthly_revenue(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Revenue per pickup zone, pickup month and service type."""
    trips = tagged_trips({"green": green, "yellow": yellow})
    sums = [F.sum(c).cast("double").alias(f"revenue_monthly_{REVENUE_NAMES.get(c, c)}")
            for c in MONEY_COLUMNS]
    return trips.groupBy(
        F.col("PULocationID").alias("revenue_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        "service_type",
    ).agg(
        *sums,
        F.avg("passenger_count").alias("avg_monthly_passenger_count"),
        F.avg("trip_distance").alias("avg_monthly_trip_distance"),
    )


def _zone_boroughs(zones: DataFrame, id_alias: str, borough_alias: str) -> DataFrame:
    return bounded_broadcast(zones.select(F.col("locationid").alias(id_alias),
                                          F.col("borough").alias(borough_alias)))


def borough_monthly_revenue(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, fares and totals per pickup borough, month and service type."""
    trips = tagged_trips({"green": green, "yellow": yellow})
    z = _zone_boroughs(zones, "__zone", "borough")
    joined = trips.join(z, trips["PULocationID"] == z["__zone"], "left")
    return joined.groupBy(
        "borough", month_start("pickup_datetime").alias("revenue_month"), "service_type",
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare"),
        F.sum("total_amount").alias("total"),
    )


def borough_flow_matrix(green: DataFrame, yellow: DataFrame, fhv: DataFrame,
                        zones: DataFrame) -> DataFrame:
    """Monthly trips between pickup and dropoff boroughs over all three fleets."""
    cols = ["pickup_datetime", "PULocationID", "DOLocationID"]
    trips = union_all(align_trip_columns(green).select(*cols),
                      align_trip_columns(yellow).select(*cols),
                      fhv.select(*cols))
    src = _zone_boroughs(zones, "__from", "from_borough")
    dst = _zone_boroughs(zones, "__to", "to_borough")
    joined = (trips.join(src, trips["PULocationID"] == src["__from"], "left")
              .join(dst, trips["DOLocationID"] == dst["__to"], "left"))
    return joined.groupBy(
        month_start_date("pickup_datetime").alias("trip_month"), "from_borough", "to_borough",
    ).agg(F.count(F.lit(1)).alias("trips"))


SPAN_START = dt.datetime(2024, 1, 1)
SPAN_END = dt.datetime(2024, 7, 1)
_TOTAL_PARTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                "improvement_surcharge"]


def _anomaly_flags(df: DataFrame, optional_parts: list[str],
                   span_start: dt.datetime, span_end: dt.datetime) -> dict[str, Column]:
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    complete = F.lit(True)
    for c in [*_TOTAL_PARTS, "total_amount"]:
        complete = complete & F.col(c).isNotNull()
    parts = sum((F.col(c) for c in _TOTAL_PARTS), F.lit(0.0))
    for c in optional_parts:
        parts = parts + F.coalesce(F.col(c), F.lit(0.0))
    return {
        "dropoff_before_pickup": dropoff < pickup,
        "outside_span": (pickup < ntz_literal(span_start)) | (pickup >= ntz_literal(span_end)),
        "zero_distance": F.col("trip_distance") == 0,
        "negative_fare": F.col("fare_amount") < 0,
        "total_mismatch": complete & (F.abs(F.col("total_amount") - parts) > 0.005),
        "unknown_payment": F.col("payment_type").isNotNull()
        & ~F.col("payment_type").between(0, 6),
    }


def trip_anomalies(df: DataFrame, fleet: str, optional_parts: list[str],
                   span_start: dt.datetime = SPAN_START, span_end: dt.datetime = SPAN_END) -> DataFrame:
    """Defect counts of one fleet in one shuffle.

    Rows are first grouped by all their columns (which also finds repeats);
    every flag is constant within such a group, so each count is a sum of
    group sizes.
    """
    trips = align_trip_columns(df)
    groups = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("__n"))
    flags = _anomaly_flags(groups, optional_parts, span_start, span_end)
    n = F.col("__n")
    return groups.agg(
        F.lit(fleet).alias("fleet"),
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("long").alias("repeated_rows"),
        *[F.coalesce(F.sum(F.when(f, n).otherwise(0)), F.lit(0)).cast("long").alias(name) for name, f in flags.items()],
    )


def trip_anomaly_counts(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Defect counts of yellow and green trips, one row per fleet."""
    return union_all(trip_anomalies(yellow, "yellow", ["congestion_surcharge"]),
                     trip_anomalies(green, "green", ["congestion_surcharge", "ehail_fee"]))


def hourly_pickup_profile(green: DataFrame, yellow: DataFrame, fhv: DataFrame) -> DataFrame:
    """Trips per fleet, weekday (Monday 1 .. Sunday 7) and hour of pickup."""
    trips = union_all(
        align_trip_columns(yellow).select(F.lit("yellow").alias("fleet"), "pickup_datetime"),
        align_trip_columns(green).select(F.lit("green").alias("fleet"), "pickup_datetime"),
        fhv.select(F.lit("fhv").alias("fleet"), "pickup_datetime"),
    )
    p = F.col("pickup_datetime")
    return trips.groupBy(
        "fleet", (F.weekday(p) + 1).cast("int").alias("weekday"), F.hour(p).cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("trips"))


def zone_fare_quantiles(yellow: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate median and 90th percentile fare per pickup zone and month.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks; its rank error is at most ``fares / accuracy`` (0.1% of the
    group by default), and its memory per group grows with ``accuracy``.
    """
    q = F.percentile_approx("fare_amount", [0.5, 0.9], accuracy)
    return yellow.groupBy(
        "PULocationID", month_start_date("tpep_pickup_datetime").alias("trip_month"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("fare_amount").alias("fares"),
        q.alias("__q"),
    ).select("PULocationID", "trip_month", "trips", "fares",
             F.col("__q")[0].alias("median_fare"), F.col("__q")[1].alias("p90_fare"))


def zone_fare_quantiles_exact(yellow: DataFrame) -> DataFrame:
    """Exact median and 90th percentile fare per pickup zone and month.

    Rows are counted per fare first, then the fares are ranked by their running count, so
    a hot zone costs no more than its number of different fares.  Both values occur in the
    group: those at places ``ceil(n / 2)`` and ``ceil(9 n / 10)``, with NaN last.
    """
    group = ["PULocationID", "trip_month"]
    per_fare = yellow.groupBy("PULocationID", month_start_date("tpep_pickup_datetime").alias("trip_month"),
                              "fare_amount").agg(F.count(F.lit(1)).alias("n"))
    fares = F.when(F.col("fare_amount").isNotNull(), F.col("n")).otherwise(0)
    by_fare = Window.partitionBy(*group).orderBy(F.asc_nulls_last("fare_amount"))
    ranked = per_fare.select(*group, "fare_amount", "n", F.sum(fares).over(by_fare).alias("place"),
                             F.sum(fares).over(Window.partitionBy(*group)).alias("fares"))

    def at(tenths: int) -> Column:
        return F.min(F.when(F.col("place") * 10 >= F.col("fares") * tenths, F.col("fare_amount")))

    return ranked.groupBy(*group).agg(F.sum("n").alias("trips"), F.max("fares").alias("fares"),
                                      at(5).alias("median_fare"), at(9).alias("p90_fare"))


def zone_hourly_demand(trips: DataFrame, zones: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Pickups per zone and hour in ``[start, end)``, empty hours included, with their past.

    ``trips`` has ``pickup_datetime`` and ``PULocationID``.  ``pickups_week_ago`` is the value
    168 hours earlier, ``avg_past_week`` the mean of the 168 hours before; both are NULL in
    the first week.  Trips are counted before they meet the grid, and each zone's window
    holds its hours only, however many trips it has.
    """
    week = 168
    first = ntz_literal(start)
    hours = int((end - start).total_seconds() // 3600)
    hour = F.timestamp_diff("HOUR", first, F.col("pickup_datetime"))
    counts = (trips.where((F.col("pickup_datetime") >= first) & (F.col("pickup_datetime") < ntz_literal(end)))
              .groupBy(F.col("PULocationID").alias("locationid"), hour.alias("hour"))
              .agg(F.count(F.lit(1)).alias("pickups")))
    grid = zones.select("locationid", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(hours - 1).cast("long"))).alias("hour"))
    by_hour = Window.partitionBy("locationid").orderBy("hour")
    return grid.join(counts, ["locationid", "hour"], "left").select(
        "locationid", F.timestamp_add("HOUR", F.col("hour"), first).alias("hour_start"),
        F.coalesce("pickups", F.lit(0)).alias("pickups"), "hour",
    ).select(
        "locationid", "hour_start", "pickups", F.lag("pickups", week).over(by_hour).alias("pickups_week_ago"),
        F.when(F.col("hour") >= week, F.avg("pickups").over(by_hour.rowsBetween(-week, -1))).alias("avg_past_week"))


def zone_demand_forecast(trips: DataFrame, zones: DataFrame, start: dt.datetime, end: dt.datetime,
                         until: dt.datetime, prior_weeks: float = 8.0) -> DataFrame:
    """Expected pickups per zone and hour in ``[end, until)``, learned from ``[start, end)``.

    Each zone expects the mean of its past pickups at the same weekday and hour.  Few weeks
    say little about a quiet zone, so ``prior_weeks`` weeks of what the city's weekly rhythm
    gives for the zone's overall demand are added to the mean.  Trips outside the learned
    span have no influence.
    """
    slot = F.weekday("hour_start") * 24 + F.hour("hour_start")
    past = (zone_hourly_demand(trips, zones, start, end).groupBy("locationid", slot.alias("slot"))
            .agg(F.sum("pickups").alias("pickups"), F.count(F.lit(1)).alias("weeks")))
    rate = F.sum("pickups") / F.sum("weeks")
    by_zone, by_slot = (past.groupBy(c).agg(rate.alias(f"{c}_rate")) for c in ("locationid", "slot"))
    city = past.agg(rate.alias("city_rate"))
    prior = F.when(F.col("city_rate") > 0, F.col("locationid_rate") * F.col("slot_rate") / F.col("city_rate")).otherwise(0.0)
    expected = (past.join(by_zone, "locationid").join(by_slot, "slot").join(F.broadcast(city))
                .select("locationid", "slot", ((F.col("pickups") + prior_weeks * prior) / (F.col("weeks") + prior_weeks))
                        .alias("expected_pickups")))
    first, hours = ntz_literal(end), int((until - end).total_seconds() // 3600)
    ahead = zones.select("locationid", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("hour")).select(
        "locationid", F.timestamp_add("HOUR", F.col("hour"), first).alias("hour_start"))
    return ahead.withColumn("slot", slot).join(expected, ["locationid", "slot"], "left").select(
        "locationid", "hour_start", F.coalesce("expected_pickups", F.lit(0.0)).alias("expected_pickups"))


def fleet_daily_peak(trips: DataFrame) -> DataFrame:
    """Most trips under way at once per fleet and date, and the first instant with that many.

    ``trips`` has ``fleet, pickup_datetime, dropoff_datetime``.  A trip counts from its pickup
    until just before its dropoff, on every date that it touches; one that does not end after
    it began is left out.  Starts and ends are added up per instant before a date's instants
    are put in order, so a busy date holds no more rows than it has different instants.
    """
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    last_date = F.to_date(dropoff - F.expr("INTERVAL '0.000001' SECOND"))
    dated = trips.where(dropoff > pickup).select(
        "fleet", pickup, dropoff, F.explode(F.sequence(F.to_date(pickup), last_date)).alias("trip_date"))
    midnight, next_midnight = (d.cast("timestamp_ntz") for d in (F.col("trip_date"), F.date_add("trip_date", 1)))
    changes = dated.select("fleet", "trip_date", F.inline(F.array(
        F.struct(F.greatest(pickup, midnight).alias("at"), F.lit(1).alias("change")),
        F.struct(F.when(dropoff < next_midnight, dropoff).alias("at"), F.lit(-1).alias("change")))))
    instants = changes.where(F.col("at").isNotNull()).groupBy("fleet", "trip_date", "at").agg(F.sum("change").alias("change"))
    in_date = Window.partitionBy("fleet", "trip_date").orderBy("at")
    peak = F.min(F.struct((-F.col("trips")).alias("trips"), "at"))
    return (instants.withColumn("trips", F.sum("change").over(in_date)).groupBy("fleet", "trip_date")
            .agg(peak.alias("peak"))
            .select("fleet", "trip_date", (-F.col("peak.trips")).alias("peak_trips"), F.col("peak.at").alias("peak_at")))


# Trips between two zones, as an analyst would ask for them over the tables ``trips`` and ``zones``.
ROUTE_TRAVEL_REPORT = """
SELECT t.PULocationID, t.DOLocationID, f.zone AS from_zone, d.zone AS to_zone,
       t.trips, t.avg_minutes, t.avg_distance, t.avg_fare
FROM (
    SELECT PULocationID, DOLocationID, count(*) AS trips,
           avg(timestampdiff(MICROSECOND, pickup_datetime, dropoff_datetime) / 60e6D) AS avg_minutes,
           avg(trip_distance) AS avg_distance, avg(fare_amount) AS avg_fare
    FROM trips
    WHERE dropoff_datetime > pickup_datetime
    GROUP BY PULocationID, DOLocationID
) t
LEFT JOIN zones f ON f.locationid = t.PULocationID
LEFT JOIN zones d ON d.locationid = t.DOLocationID
"""


def tip_rate_by_zone(yellow: DataFrame) -> DataFrame:
    """Total tips over total fares per pickup zone, 0 when undefined."""
    return yellow.groupBy("PULocationID").agg(
        F.sum("tip_amount").alias("tips"), F.sum("fare_amount").alias("fares"),
    ).withColumn("tip_rate", safe_divide("tips", "fares", default=0))


# -- for-hire trips -----------------------------------------------------------------

def hired_trips(fhv: DataFrame, licence: str = "HV0003") -> DataFrame:
    """One licensee's trips with a derived base id and pickup/dropoff dates."""
    return fhv.where(F.col("hvfhs_license_num") == licence).select(
        base_id("dispatching_base_num").alias("base_id"),
        F.to_date("pickup_datetime").alias("pickup_date"),
        F.to_date("dropoff_datetime").alias("dropoff_date"),
        "PULocationID", "DOLocationID",
    )


def base_daily_trips(fhv: DataFrame, licence: str = "HV0003") -> DataFrame:
    """Daily trip counts per derived base id for one licensee."""
    return hired_trips(fhv, licence).groupBy("base_id", "pickup_date").agg(
        F.count(F.lit(1)).alias("trips"))
