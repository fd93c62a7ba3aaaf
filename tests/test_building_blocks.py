"""Generic building blocks that the jobs do not all use, on hand-built rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quarry import functions as QF
from quarry.operators import aggregations as A
from quarry.operators import joins as J
from quarry.operators import quality as Q
from quarry.operators import relational as R
from quarry.operators import windows as W
from quarry.sources import files
from quarry.streaming import rides


def test_projection_helpers(spark):
    df = spark.createDataFrame([(1, "a", None)], "id int, s string, x double")
    assert R.select_rename(df, {"key": "id", "text": "s"}).columns == ["key", "text"]
    assert R.select_rename(df, [], drop=["x"]).columns == ["id", "s"]
    assert R.rename_present(df, {"s": "label", "missing": "y"}).columns == ["id", "label", "x"]
    tagged = R.add_constants(df, source="green", loaded=F.lit(dt.date(2024, 1, 1)))
    assert tagged.select("source", "loaded").first() == ("green", dt.date(2024, 1, 1))
    flags = R.boolean_flags(df, big=F.col("x") > 1).first()
    kept = R.boolean_flags(df, null_as_false=False, big=F.col("x") > 1).first()
    assert flags.big is False and kept.big is None


def test_strict_and_safe_casts(spark):
    df = spark.createDataFrame([("12", "1.5"), ("NA", "x"), ("1.0", None)], "a string, b string")
    safe = R.safe_cast_columns(df, {"a": "bigint", "b": "double"}).collect()
    assert [(r.a, r.b) for r in safe] == [(12, 1.5), (None, None), (None, None)]
    with pytest.raises(Exception):
        R.cast_columns(df, {"a": "bigint"}).collect()
    dates = spark.createDataFrame([("2021-09-12",), ("2021-02-30",), (None,)], "d string")
    assert R.drop_unparseable(dates, "d").count() == 1


def test_grouping_helpers(spark):
    df = spark.createDataFrame([("a", 1, 2.0), ("a", 1, None), ("b", 2, 4.0), ("b", 3, 6.0), ("c", 4, 1.0)],
                               "k string, n int, v double")
    measures = A.group_measures(df, ["k"], [F.count(F.lit(1)).alias("rows"), F.count("v").alias("vals"),
                                           F.avg("v").alias("avg")])
    got = {r.k: (r.rows, r.vals, r.avg) for r in measures.collect()}
    assert got["a"] == (2, 1, 2.0)
    assert {r.k for r in A.having_count(df, ["k"], 2).collect()} == {"a", "b"}
    assert A.distinct_rows(df, ["k"]).count() == 3
    assert A.row_count(df).first()["row_count"] == 5
    assert [r.k for r in R.sort_desc(df, "v").collect()][:2] == ["b", "b"]
    rate = df.groupBy("k").agg(QF.indicator_rate(F.when(F.col("v") > 1, 1)).alias("r"),
                               QF.any_value("n").alias("n"),
                               QF.count_distinct("n").alias("d"),
                               QF.sum_or_zero("v").alias("s")).collect()
    assert {r.k: (r.r, r.n, r.d, r.s) for r in rate}["a"] == (0.5, 1, 1, 2.0)


def test_dedup_helpers_break_ties_deterministically(spark):
    rows = [("k1", 5, "x"), ("k1", 5, "a"), ("k1", 3, "z"), ("k2", None, "q"), ("k2", 1, "r")]
    df = spark.createDataFrame(rows, "k string, o int, rest string")
    assert {(r.k, r.rest) for r in W.deduplicate(df, "k", "o").collect()} == {("k1", "a"), ("k2", "r")}
    first = W.first_per_key(df, "k", [F.asc_nulls_last("o"), F.asc("rest")])
    assert {(r.k, r.rest) for r in first.collect()} == {("k1", "z"), ("k2", "r")}
    loads = spark.createDataFrame([("t", dt.datetime(2024, 1, 1), "old"), ("t", dt.datetime(2024, 2, 1), "new")],
                                  "k string, at timestamp_ntz, v string")
    assert W.latest_load(loads, ["k"], "at").first().v == "new"


def test_star_join_and_fallbacks(spark):
    fact = spark.createDataFrame([(1, "p1", None), (2, "p9", "n")], "id int, sku string, name string")
    products = spark.createDataFrame([("p1", "Club")], "sku string, product string")
    orders = spark.createDataFrame([(1, dt.date(2024, 1, 1))], "id int, day date")
    out = J.star_join(fact, [(products, "sku"), (orders, "id")], max_rows=10)
    got = {r.id: (r.product, r.day) for r in out.collect()}
    assert got == {1: ("Club", dt.date(2024, 1, 1)), 2: (None, None)}
    named = out.select("id", QF.null_fallback("product", "name").alias("label")).collect()
    assert {r.id: r.label for r in named} == {1: "Club", 2: "n"}


def test_scalar_checks_and_enforce(spark):
    df = spark.createDataFrame([(1,), (2,)], "n int")
    assert Q.check_scalar(df, F.count(F.lit(1)) > 0, True).count() == 0
    assert Q.check_scalar(df, F.sum("n"), 4).count() == 1
    rows = [r.asDict() for r in Q.check_report(df, [Q.positive("n"), Q.not_null("n")]).collect()]
    Q.enforce(rows)
    bad = [r.asDict() for r in Q.check_report(df, [Q.accepted_values("n", [1])]).collect()]
    with pytest.raises(Q.CheckFailed):
        Q.enforce(bad)


def test_sql_over_named_frames_and_text_dates(spark):
    trips = spark.createDataFrame([(1, 2.5), (1, 3.5), (2, 1.0)], "zone int, fare double")
    out = files.sql_query(spark, "SELECT zone, sum(fare) AS total FROM trips GROUP BY zone", trips=trips)
    assert {r.zone: r.total for r in out.collect()} == {1: 6.0, 2: 1.0}
    days = spark.createDataFrame([("2024-01-02T23:59:59",), (None,)], "t string")
    assert [r[0] for r in days.select(QF.to_day("t")).collect()] == [dt.date(2024, 1, 2), None]


def test_batch_publish_and_event_log(spark, scratch):
    trips = spark.createDataFrame(
        [(5, None, 1.2, 9.5, dt.datetime(2024, 1, 1, 0, 0, 1))],
        "PULocationID int, DOLocationID int, trip_distance double, total_amount double, "
        "tpep_pickup_datetime timestamp_ntz")
    topic = rides.FileTopic(os.path.join(scratch, "topic"))
    rides.publish_batch(rides.ride_events(trips), topic)
    log = rides.event_log(rides.read_topic(spark, topic, stream=False)).collect()
    assert [tuple(r) for r in log] == [(0, 0, 5, None, 1.2, 9.5)]


def test_catalog_reads_and_copies(spark, scratch):
    src = os.path.join(scratch, "src")
    spark.createDataFrame([("Ann",), ("Bo",)], "name string").write.parquet(src)
    copy = files.copy_table(spark, "parquet", os.path.join(scratch, "copy"), path=src)
    assert copy.count() == 2
    copy.createOrReplaceTempView("players_copy")
    assert files.read_catalog_table(spark, "players_copy").count() == 2
    assert files.read_parquet(spark, [src], ["name"]).columns == ["name"]


def test_any_value_by_is_deterministic(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (2, None), (None, "z")], "k int, v string")
    got = {r.k: r.v for r in A.any_value_by(df, ["k"], ["v"]).collect()}
    assert got == {1: "a", 2: None, None: "z"}
