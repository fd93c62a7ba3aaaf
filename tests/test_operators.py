"""Generic operators and checks on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators import aggregations as A
from quarry.operators import joins as J
from quarry.operators import quality as Q
from quarry.operators import relational as R
from quarry.operators import windows as W


def test_pivot_sum_null_rules(spark):
    rows = [(1, "Y", 2.0), (1, None, 5.0), (2, "N", None), (3, "N", None), (3, "Y", 1.0)]
    df = spark.createDataFrame(rows, "z int, f string, tip double")
    got = {r["z"]: (r["Y"], r["N"]) for r in A.pivot_sum(df, "z", "f", "tip", ["Y", "N"]).collect()}
    # zone 1: no N row -> 0; zone 2: only row matches N with NULL -> NULL, Y -> 0
    assert got[1] == (2.0, 0.0)
    assert got[2] == (0.0, None)
    assert got[3] == (1.0, 0.0)
    assert A.pivot_column_name("cash-only card") == "cash_only_card"


def test_filters(spark):
    rows = [(dt.datetime(2024, 3, 1), float("nan")), (dt.datetime(2024, 4, 1), 1.0),
            (dt.datetime(2024, 3, 31, 23, 59), None)]
    df = spark.createDataFrame(rows, "t timestamp_ntz, x double")
    kept = R.date_range(df, "t", dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)).count()
    assert kept == 2
    assert R.filter_null(df, ["x"]).count() == 2  # NaN is kept, NULL dropped
    assert R.recent_records(df, "t", 7, as_of=dt.date(2024, 4, 7)).count() == 2
    assert R.recent_records(df, "t", 7, as_of=dt.date(2024, 4, 8)).count() == 1
    names = spark.createDataFrame([("pass",), ("Pass",), (None,), ("run",)], "t string")
    assert R.in_list(names, "t", ["pass", "run"]).count() == 2


def test_top_n_and_counts(spark):
    rows = [(1, 5.0), (2, None), (1, 7.0), (3, 1.0)]
    df = spark.createDataFrame(rows, "k int, v double")
    assert [r["v"] for r in R.top_n(df, "v", 2).collect()] == [7.0, 5.0]
    counts = A.count_by(df, "k").collect()
    assert counts[0]["k"] == 1 and counts[0]["count"] == 2
    sums = A.sum_by(df, "k", "v").collect()
    assert [r["total"] for r in sums] == [12.0, 1.0, None]


def test_unions(spark):
    a = spark.createDataFrame([(1, "x", 1.0)], "id int, s string, only_a double")
    b = spark.createDataFrame([(2, "y", 2)], "id int, s string, only_b int")
    common = R.union_common({"a": a, "b": b}, "src")
    assert common.columns == ["id", "s", "src"]
    wide = R.union_by_name(a, b)
    assert set(wide.columns) == {"id", "s", "only_a", "only_b"} and wide.count() == 2


def test_keep_first_and_sequence(spark):
    rows = [("c1", dt.date(2024, 1, 2), "o2"), ("c1", dt.date(2024, 1, 1), "o3"),
            ("c1", dt.date(2024, 1, 2), "o1"), (None, dt.date(2024, 1, 5), "o4"),
            (None, dt.date(2024, 1, 4), "o5")]
    df = spark.createDataFrame(rows, "c string, d date, o string")
    seq = W.sequence_number(df, ["c"], [F.asc("d"), F.asc("o")], "n")
    got = {r["o"]: r["n"] for r in seq.collect()}
    assert got == {"o3": 1, "o1": 2, "o2": 3, "o5": 1, "o4": 2}
    latest = W.keep_first(df, ["c"], [F.desc("d"), F.asc("o")])
    assert {r["o"] for r in latest.collect()} == {"o1", "o4"}


def test_summary_join_keeps_childless_parents(spark):
    parent = spark.createDataFrame([("a",), ("b",)], "k string")
    child = spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int")
    out = {r["k"]: (r["n"], r["s"]) for r in J.summary_join(
        parent, child, "k", [F.count(F.lit(1)).alias("n"), F.sum("v").alias("s")]).collect()}
    assert out == {"a": (2, 3), "b": (None, None)}


def test_bounded_broadcast_checks_size(spark):
    small = spark.range(10)
    big = spark.range(1000)
    fact = spark.range(100).withColumnRenamed("id", "k")
    plan_small = fact.join(J.bounded_broadcast(small.withColumnRenamed("id", "k"), 100), "k")
    plan_big = fact.join(J.bounded_broadcast(big.withColumnRenamed("id", "k"), 100), "k")
    assert "BroadcastHashJoin" in plan_small._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan_big._jdf.queryExecution().executedPlan().toString()
    assert plan_big.count() == 100


def test_compressed_table_over_the_bound_is_not_broadcast(spark, scratch):
    spark.range(200_000).selectExpr("id div 200000 as k").write.parquet(f"{scratch}/same")
    big = spark.read.parquet(f"{scratch}/same")
    plan = spark.range(10).withColumnRenamed("id", "k").join(J.bounded_broadcast(big), "k")
    assert "BroadcastHashJoin" not in plan._jdf.queryExecution().executedPlan().toString()


def test_checks_null_passes(spark):
    rows = [(None, None), (1, -1), (2, 0), (2, 3)]
    df = spark.createDataFrame(rows, "k int, v int")
    assert Q.check_not_null(df, "k").count() == 1
    assert Q.check_unique(df, "k").count() == 1
    assert Q.check_accepted_values(df, "k", [1]).count() == 2
    assert Q.check_non_negative(df, "v").count() == 1
    assert Q.check_positive(df, "v").count() == 2
    assert Q.check_expression(df, "v >= 0").count() == 1
    parent = spark.createDataFrame([(1,)], "id int")
    assert Q.check_relationship(df, "k", parent, "id").count() == 2
    assert Q.check_scalar(df, F.count(F.lit(1)) > 0, True).count() == 0
    assert Q.check_unique_key(df, ["k"]).count() == 1


def test_check_report_statuses(spark):
    df = spark.createDataFrame([(None, "x"), (1, "y")], "k int, t string")
    checks = [Q.not_null("k"), Q.accepted_values("t", ["x"], level=Q.WARN), Q.unique("k"),
              Q.not_empty()]
    got = {r["check_name"]: (r["violations"], r["status"]) for r in
           Q.check_report(df, checks, asset="t").collect()}
    assert got == {"not_null:k": (1, "fail"), "accepted_values:t": (1, "warn"),
                   "unique:k": (0, "pass"), "row_count_greater_than_zero": (0, "pass")}
    empty = spark.createDataFrame([], "k int")
    assert Q.check_report(empty, [Q.not_empty()]).first()["violations"] == 1


def test_sequence_number_equals_one_window_per_key(spark):
    rng = random.Random(7)
    day = dt.date(2024, 1, 1)
    rows = [("hot", day, f"o{i:05d}") for i in range(3000)]  # one busy date
    rows += [(None, day + dt.timedelta(days=rng.randrange(30)), f"n{i:05d}") for i in range(400)]
    rows += [(f"c{i % 50}", day + dt.timedelta(days=i % 9), f"x{i:05d}") for i in range(500)]
    rows += [("hot", None, "z00001"), ("hot", day, "o00003")]  # NULL date, tie
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "c string, d date, o string")
    order = [F.asc_nulls_first("d"), F.asc_nulls_first("o")]
    plain = df.withColumn("n", F.row_number().over(Window.partitionBy("c").orderBy(*order)))
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "13"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        numbered = W.sequence_number(df, ["c"], order, "n")
        assert sorted(numbered.collect(), key=repr) == sorted(plain.collect(), key=repr)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    hot = [len(pq.read_table(f)) for f in {f.removeprefix("file:") for f in numbered.inputFiles()}]
    assert max(hot) < 1000  # the hot key's rows lie in several ranges
    assert W.sequence_number(df.limit(0), ["c"], order, "n").count() == 0
