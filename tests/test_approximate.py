"""Jobs whose answer is approximate or open, checked against brute force."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq

from quarry.jobs import shop, taxi
from quarry.plans import shop as shop_plans


def test_zone_fare_quantiles_within_rank_error(spark, sf_medium):
    trips = pq.read_table(os.path.join(sf_medium, "yellow_trips.parquet"),
                          columns=["PULocationID", "tpep_pickup_datetime", "fare_amount"]).to_pandas()
    trips["trip_month"] = trips["tpep_pickup_datetime"].dt.to_period("M").dt.to_timestamp().dt.date
    groups = {k: g for k, g in trips.groupby(["PULocationID", "trip_month"], dropna=False)}
    got = taxi.zone_fare_quantiles(spark, sf_medium).collect()
    assert len(got) == len(groups)
    for r in got:
        g = groups[(r.PULocationID, r.trip_month)]
        fares = sorted(g["fare_amount"].dropna())
        assert r.trips == len(g) and r.fares == len(fares)
        for q, value in ((0.5, r.median_fare), (0.9, r.p90_fare)):
            if not fares:
                assert value is None
                continue
            target = math.ceil(q * len(fares))
            ranks = [i + 1 for i, f in enumerate(fares) if f == value]
            assert ranks, "value is not one of the group's fares"
            assert min(abs(rank - target) for rank in ranks) <= 0.01 * len(fares) + 1


def test_store_daily_customers_approx_within_bound(spark, sf_medium):
    orders = pq.read_table(os.path.join(sf_medium, "shop_orders.parquet")).to_pandas()
    orders["order_date"] = orders["ordered_at"].dt.date
    exact = orders.groupby(["store_id", "order_date"]).agg(
        orders=("id", "nunique"), customers=("customer", "nunique"))
    got = shop.store_daily_customers_approx(spark, sf_medium).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact.loc[(r.store_id, r.order_date)]
        assert r.orders == e["orders"]
        assert abs(r.customers_approx - e["customers"]) <= 0.05 * e["customers"] + 1


def test_customers_per_store_and_day_with_missing_values(spark):
    day = dt.datetime(2024, 1, 1, 9)
    rows = [("a", "s", "x", day), ("a", "s", "y", day), ("a", "s", "y", day), (None, "s", "z", day),
            ("b", None, "x", day), ("c", None, None, None), ("d", "t", None, day)]
    orders = spark.createDataFrame(rows, "id string, store_id string, customer string, ordered_at timestamp")
    got = shop_plans.store_daily_customers_approx(orders).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("s", day.date(), 1, 3), (None, day.date(), 1, 1), (None, None, 1, 0), ("t", day.date(), 1, 0)], key=str)


def test_sample_rows_come_from_the_input(spark, sf_medium):
    rows = taxi.yellow_trip_sample(spark, sf_medium).collect()
    table = pq.read_table(os.path.join(sf_medium, "yellow_trips.parquet")).to_pandas()
    assert len(rows) == min(10, len(table))
    source = Counter(tuple(None if pd.isna(v) else v for v in rec)
                     for rec in table.itertuples(index=False, name=None))
    sample = Counter(tuple(None if v is None else v for v in r) for r in rows)
    for row, n in sample.items():
        assert source[row] >= n
