"""Scores, ratings, drives, peaks, forecasts, merges and file layouts on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.profile import profile_tables
from quarry.operators.windows import share_scores
from quarry.plans import football, taxi
from quarry.sources.merge import merge_rows
from quarry.sources.monthly import read_layouts

JAN = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("n", [0, 1, 4, 5, 300])
def test_scores_follow_the_share_of_smaller_values(spark, n):
    rng = random.Random(n)
    values = [rng.choice([None, 0, 0, 0, *range(20)]) for _ in range(n)]
    found = share_scores(spark.createDataFrame([(v,) for v in values], "v int"), {"v": "score"}).collect()
    want = [(v, 1 + 5 * sum(o is not None and o < v for o in values) // n if v is not None else 1) for v in values]
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)


def _scores(spark, games):
    rows = [(2020, "REG", i, *g) for i, g in enumerate(games)]
    return spark.createDataFrame(rows, "season long, season_type string, game_id long, home_team string, away_team string, "
                                       "total_home_score long, total_away_score long")


def test_ratings_are_margins_corrected_for_opponents(spark):
    games = [("A", "B", 10, 0), ("C", "D", 7, 3), ("E", "D", 3, 0), ("C", "E", 1, 1), ("E", "C", 9, 2)]
    found = {r["team"]: r for r in football.team_ratings(_scores(spark, games)).collect()}
    assert (found["A"]["rating"], found["B"]["rating"]) == (pytest.approx(5), pytest.approx(-5))
    assert sum(found[t]["rating"] for t in "CDE") == pytest.approx(0)
    for team, row in found.items():
        met = [(a, x - y) if h == team else (h, y - x) for h, a, x, y in games if team in (h, a)]
        assert row["games"] == len(met)
        assert row["schedule_strength"] == pytest.approx(sum(found[o]["rating"] for o, _ in met) / len(met))
        assert row["rating"] == pytest.approx(sum(m for _, m in met) / len(met) + row["schedule_strength"])
    turned = football.team_ratings(_scores(spark, [(a, h, y + 3, x + 3) for h, a, x, y in games])).collect()
    assert {r["team"]: r["rating"] for r in turned} == {t: pytest.approx(r["rating"]) for t, r in found.items()}


def test_a_drive_ends_with_possession_or_half(spark):
    plays = [(1, 1, "A", 1), (1, 2, "A", 2), (1, 3, None, 2), (1, 4, "A", 3), (1, 5, "", 3), (1, 6, "B", 4),
             (1, 7, "B", 5), (1, 8, "B", 6), (1, 9, "B", None), (1, 10, "B", None), (2, 1, "B", None)]
    rows = [(*p, 5, None, 1 if p[1] == 2 else None, 1 if p[1] == 2 else 0) for p in plays] * 2
    df = spark.createDataFrame(rows, "game_id long, play_id long, possession_team string, quarter long, yards_gained long, "
                                     "touchdown long, interception long, fumble_lost long")
    found = sorted(map(tuple, football.game_drives(df).collect()))
    assert found == [(1, 1, "A", 1, 2, 2, 10, 0, 2), (1, 2, "A", 4, 4, 1, 5, 0, 0), (1, 3, "B", 6, 6, 1, 5, 0, 0),
                     (1, 4, "B", 7, 7, 1, 5, 0, 0), (1, 5, "B", 8, 8, 1, 5, 0, 0), (1, 6, "B", 9, 10, 2, 10, 0, 0),
                     (2, 1, "B", 1, 1, 1, 5, 0, 0)]


def test_peaks_count_trips_begun_the_day_before(spark):
    def at(day, hour, minute=0):
        return dt.datetime(2024, 1, day, hour, minute)

    trips = [("x", at(1, 23, 50), at(2, 0, 10)), ("x", at(2, 0, 10), at(2, 1)), ("x", at(2, 0, 30), at(3, 0)),
             ("y", at(1, 5), at(1, 5)), ("y", at(1, 5), at(1, 4)), ("y", at(1, 6), at(4, 6)), ("y", at(3, 1), at(3, 2))]
    df = spark.createDataFrame(trips, "fleet string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    found = sorted(map(tuple, taxi.fleet_daily_peak(df).collect()))
    assert found == [("x", dt.date(2024, 1, 1), 1, at(1, 23, 50)), ("x", dt.date(2024, 1, 2), 2, at(2, 0, 30)),
                     ("y", dt.date(2024, 1, 1), 1, at(1, 6)), ("y", dt.date(2024, 1, 2), 1, at(2, 0)),
                     ("y", dt.date(2024, 1, 3), 2, at(3, 1)), ("y", dt.date(2024, 1, 4), 1, at(4, 0))]


def test_a_forecast_learns_from_the_past_alone(spark):
    zones = spark.createDataFrame([(1,), (2,)], "locationid int")
    end, until = JAN + dt.timedelta(weeks=4), JAN + dt.timedelta(weeks=5)
    past = [(JAN + dt.timedelta(weeks=w, hours=9), 1) for w in range(4)] * 6
    future = [(end + dt.timedelta(hours=h), 2) for h in range(100)]

    def forecast(rows):
        trips = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, PULocationID int")
        return {tuple(r)[:2]: r[2] for r in taxi.zone_demand_forecast(trips, zones, JAN, end, until).collect()}

    found = forecast(past)
    assert len(found) == 2 * 168 and found == forecast(past + future)
    assert found.pop((1, end + dt.timedelta(hours=9))) == pytest.approx(6)
    assert set(found.values()) == {0.0}
    assert set(forecast(future).values()) == {0.0}


def test_merges_insert_replace_and_delete(spark, scratch):
    target, schema = f"{scratch}/table", "id int, month string, v int, gone boolean"

    def merge(*rows):
        table = merge_rows(spark.createDataFrame(rows, schema), target, "id", F.col("month"), "gone")
        return sorted(map(tuple, table.collect()), key=repr)

    assert merge((1, "a", 1, False), (2, "a", 2, False), (3, "b", 3, False), (4, None, 4, False), (9, None, None, True)) == [
        (1, "a", 1), (2, "a", 2), (3, "b", 3), (4, None, 4)]
    changes = [(1, "b", 10, False), (3, None, None, True), (4, None, None, True), (5, "a", 5, False), (8, None, None, True)]
    for _ in range(2):
        assert merge(*changes) == [(1, "b", 10), (2, "a", 2), (5, "a", 5)]
    assert merge((1, None, None, True)) == [(2, "a", 2), (5, "a", 5)]


def test_files_of_all_layouts_get_one_schema(spark, scratch):
    for i, columns in enumerate((["CAST(0 AS double) ID", "'x' gone"], ["1 id", "0.5D Fee"], ["2L iD"])):
        spark.range(1).selectExpr(*columns).write.parquet(f"{scratch}/{i}.parquet")
    schema = spark.createDataFrame([], "Id int, fee double").schema
    for order in ((0, 1, 2), (2, 1, 0)):
        df = read_layouts(spark, [f"{scratch}/{i}.parquet" for i in order], schema)
        assert df.columns == ["Id", "fee"] and [f.dataType for f in df.schema] == [f.dataType for f in schema]
        assert sorted(map(tuple, df.collect())) == [(0, None), (1, 0.5), (2, None)]


def test_profiles_treat_odd_values_alike(spark):
    rows = [(0.0, " \t"), (-0.0, ""), (float("nan"), "NaN"), (float("nan"), "NaN "), (None, None)]
    found = profile_tables({"t": spark.createDataFrame(rows, "x double, s string"),
                            "none": spark.createDataFrame([], "d date, b boolean")}).collect()
    assert sorted((tuple(r) for r in found), key=repr) == [
        ("none", "b", 0, 0, 0, 0, None, None, None, None), ("none", "d", 0, 0, 0, 0, None, None, None, None),
        ("t", "s", 5, 1, 2, 4, None, None, None, None), ("t", "x", 5, 1, 0, 2, 0.0, 0.0, None, None)]
