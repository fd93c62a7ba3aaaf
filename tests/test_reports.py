"""Reports, landings and reconciliations on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest

from quarry.jobs import football as football_jobs
from quarry.jobs import taxi as taxi_jobs
from quarry.operators import relational as R
from quarry.plans import football, shop, taxi
from quarry.plans import incremental_taxi as inc
from quarry.sources import files

JAN = dt.datetime(2024, 1, 1)


def test_a_csv_export_lands_exactly_as_exported(spark, scratch):
    rows = [("1", 'said "go", left', ""), ("2", "two\nlines\r\nand\\more", None), ("", " padded ", "NA"), (None, '"', "é,")]
    for i, part in enumerate((rows[:2], rows[2:])):
        lines = [",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in r) for r in part]
        with open(f"{scratch}/part-{i}.csv", "w", newline="") as f:
            f.write("\n".join(["play_id,desc,week", *lines]) + "\n")
    landed = files.read_csv_raw(spark, scratch, ["play_id", "desc", "week"]).collect()
    assert sorted(map(tuple, landed), key=repr) == sorted(rows, key=repr)
    for columns in (["desc", "play_id", "week"], ["play_id", "desc"]):
        with pytest.raises(Exception):
            files.read_csv_raw(spark, scratch, columns).collect()


def test_a_second_landing_replaces_the_first(spark, scratch, monkeypatch):
    monkeypatch.setattr(football_jobs, "PLAYS_RAW_COLUMNS", ["play_id", "desc"])
    for text in ("first", "second"):
        with open(f"{scratch}/export.csv", "w") as f:
            f.write(f'play_id,desc\n"1","{text}"\n')
        landed = football_jobs.plays_from_csv(spark, f"{scratch}/export.csv", f"{scratch}/landed")
    assert [tuple(r) for r in landed.collect()] == [("1", "second")]


def test_safe_casts_take_plain_numbers_only(spark):
    texts = ["1", " -2 ", "1.5", "1e3", "1.5d", "NaN", "Infinity", "0x1", "", None, "99999999999999999999"]
    df = spark.createDataFrame([(t, t) for t in texts], "n string, x string")
    found = R.safe_cast_columns(df, {"n": "bigint", "x": "double"}).collect()
    assert [r["n"] for r in found] == [1, -2] + [None] * 9
    assert [r["x"] for r in found] == [1.0, -2.0, 1.5, 1000.0] + [None] * 6 + [1e20]


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4, 9, 10, 11, 2000])
def test_exact_quantiles_are_places_in_the_sorted_list(spark, n):
    rng = random.Random(n)
    fares = [rng.choice([-3.0, 0.0, 2.5, 7.25, 1e6, float("nan")]) for _ in range(n)]
    trips = spark.createDataFrame([(161, JAN, f) for f in [*fares, None, None]],
                                  "PULocationID int, tpep_pickup_datetime timestamp_ntz, fare_amount double")
    row = taxi.zone_fare_quantiles_exact(trips).collect()[0]
    ordered = sorted(fares, key=lambda f: (math.isnan(f), f))
    want = (ordered[-(-n // 2) - 1], ordered[-(-9 * n // 10) - 1]) if n else (None, None)
    assert (row["trips"], row["fares"]) == (n + 2, n)
    assert repr((row["median_fare"], row["p90_fare"])) == repr(want)


def test_hourly_demand_fills_hours_and_looks_back_a_week(spark):
    hours = [0, 0, 5, 168, 168, 168, 173, -1, 9 * 24]
    rows = [(JAN + dt.timedelta(hours=h, minutes=59), z) for h in hours for z in (1, 1, None, 999)]
    trips = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, PULocationID int")
    zones = spark.createDataFrame([(1,), (2,)], "locationid int")
    grid = taxi.zone_hourly_demand(trips, zones, JAN, JAN + dt.timedelta(days=9)).collect()
    assert len(grid) == 2 * 9 * 24 and sum(r["pickups"] for r in grid) == 2 * 7
    found = {(r["locationid"], (r["hour_start"] - JAN) // dt.timedelta(hours=1)): tuple(r)[2:] for r in grid}
    assert found[1, 167] == (0, None, None)
    assert found[1, 168] == (6, 4, 6 / 168)
    assert found[1, 169] == (0, 0, 8 / 168)
    assert found[1, 173] == (2, 2, 8 / 168)
    assert found[2, 200] == (0, 0, 0.0)


def test_an_analysts_sql_runs_over_named_tables(spark, scratch):
    columns = "PULocationID int, DOLocationID int, trip_distance double, fare_amount double"
    at = [JAN + dt.timedelta(seconds=s) for s in (0, 90, 150)]
    yellow = [(1, 2, 2.0, -5.0, at[0], at[1]), (1, 2, None, 8.0, at[0], at[2]), (1, 2, 9.0, 9.0, at[1], at[0])]
    green = [(2, 9, None, 1.0, at[0], at[2])]
    for name, letter, rows in (("yellow_trips", "t", yellow), ("green_trips", "l", green)):
        (spark.createDataFrame(rows, f"{columns}, {letter}pep_pickup_datetime timestamp_ntz, "
                                     f"{letter}pep_dropoff_datetime timestamp_ntz").write.parquet(f"{scratch}/{name}.parquet"))
    (spark.createDataFrame([(1, "B", "Here ", "s"), (2, "B", None, "s")],
                           "locationid int, borough string, zone string, service_zone string")
     .write.parquet(f"{scratch}/taxi_zones.parquet"))
    found = {tuple(r) for r in taxi_jobs.route_travel_report(spark, scratch).collect()}
    assert found == {(1, 2, "Here ", None, 2, 2.0, 2.0, 1.5), (2, 9, None, None, 1, 2.5, None, 1.0)}
    own = "SELECT service_type, count(*) FROM trips JOIN zones ON PULocationID = locationid GROUP BY 1"
    assert {tuple(r) for r in taxi_jobs.route_travel_report(spark, scratch, own).collect()} == {("yellow", 3), ("green", 1)}


def test_affinity_is_symmetric_and_repeats_change_nothing(spark):
    rng = random.Random(3)
    items = [(str(i), f"o{rng.randint(0, 40)}", rng.choice(["a", "b", "c", "d", None])) for i in range(150)]
    frame = spark.createDataFrame(items, "id string, order_id string, sku string")
    found = {(r["sku_a"], r["sku_b"]): tuple(r)[2:] for r in shop.product_affinity(frame).collect()}
    baskets = [{s for _, o, s in items if o == order and s} for order in {o for _, o, _ in items}]
    baskets = [b for b in baskets if b]
    for a, b in itertools.permutations("abcd", 2):
        both, with_a, with_b = (sum(want <= x for x in baskets) for want in ({a, b}, {a}, {b}))
        assert found[a, b] == pytest.approx((both, both / len(baskets), both / with_a,
                                             both * len(baskets) / with_a / with_b))
        assert found[a, b][1::2] == found[b, a][1::2]
    again = shop.product_affinity(frame.unionAll(frame).unionAll(frame)).collect()
    assert {(r["sku_a"], r["sku_b"]): tuple(r)[2:] for r in again} == found


def test_equal_teams_share_a_place(spark):
    games = [("A", "B", 10, 3), ("C", "A", 7, 7), ("B", "D", 1, 0), ("C", "D", 2, 2), ("E", "A", None, 3)]
    plays = [("REG", 2020, i, home, away, h, a) for i, (home, away, h, a) in enumerate(games) for h, a in ((0, 0), (h, a))
             if home != "E"] + [("REG", 2020, 4, "E", "A", None, 3), ("POST", 2020, 5, "A", "B", 9, 0)]
    frame = spark.createDataFrame(plays * 2, "season_type string, season long, game_id long, home_team string, "
                                             "away_team string, total_home_score long, total_away_score long")
    teams = spark.createDataFrame([(2020, 2, "A", "Late", "X"), (2020, 1, "A", "Ants", "N"), (2020, 3, "B", "Bees", "N"),
                                   (2020, 4, "C", "Cats", "N"), (2020, 5, "D", "Dogs", None)],
                                  "season long, team_id long, team_abbr string, team_name string, division string")
    rows = {r["team"]: r for r in football.season_standings(frame, teams).collect()}
    assert {t: (r["wins"], r["losses"], r["ties"], r["win_rate"], r["division_rank"]) for t, r in rows.items()} == {
        "A": (1, 0, 1, 0.75, 1), "B": (1, 1, 0, 0.5, 2), "C": (0, 0, 2, 0.5, 2), "D": (0, 1, 1, 0.25, None)}
    assert (rows["A"]["team_name"], rows["A"]["points_for"], rows["A"]["points_against"]) == ("Ants", 17, 10)


def test_a_rerun_replaces_a_windows_quarantined_trips(spark, scratch):
    fields = ("tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID int, "
              "DOLocationID int, fare_amount double, payment_type int, passenger_count int")
    later = JAN + dt.timedelta(hours=1)
    trips = [(JAN, later, 1, 2, 5.0, 1, 1), (JAN, later, 1, 2, 5.0, 2, 2), (JAN, later, 1, 2, -5.0, 1, 3),
             (JAN, None, 1, 2, -5.0, 1, 4), (later, later, 1, 2, None, 1, 5), (JAN + dt.timedelta(days=1), later, 1, 2, 1.0, 9, 6)]
    spark.createDataFrame(trips, fields).write.parquet(f"{scratch}/yellow_tripdata_2024-01.parquet")
    tables = inc.PipelineTables(f"{scratch}/tables")
    window = (JAN, JAN + dt.timedelta(days=2))

    def run(loads):
        inc.run_window(spark, scratch, tables, *window, extracted_at=JAN + dt.timedelta(days=40 + loads))
        found = sorted(tuple(r)[1:] for r in inc.reconcile_load(spark, tables, *window).collect())
        assert all(r[1] == sum(r[2:]) for r in found)
        return found, spark.read.parquet(tables.quarantine)

    counts, aside = run(1)
    assert counts == [(JAN.date(), 5, 2, 1, 1, 1), (JAN.date() + dt.timedelta(days=1), 1, 0, 0, 0, 1)]
    assert {(r["reason"], r["passenger_count"]) for r in aside.collect()} == {
        ("superseded", 1), ("negative_fare", 3), ("missing_field", 4), ("missing_field", 5)}
    counts, aside = run(2)  # the ingestion table now holds every trip twice
    assert counts == [(JAN.date(), 10, 4, 2, 3, 1), (JAN.date() + dt.timedelta(days=1), 2, 0, 0, 1, 1)]
    assert aside.count() == 10


def test_the_football_build_stores_all_tables_and_logs_failing_checks(spark, odd_dir, caplog):
    stored = {r["table_name"]: r["row_count"] for r in football_jobs.football_marts_build(spark, odd_dir).collect()}
    jobs = {"plays_typed": "plays_typed_load"}
    names = ["plays_typed", "dim_players", "dim_teams", "fct_plays", "team_season_performance", "quarterback_season",
             "weekly_play_trends"]
    assert stored == {n: getattr(football_jobs, jobs.get(n, n))(spark, odd_dir).count() for n in names}
    levels = {r.args[1]: r.levelname for r in caplog.records if r.name == "quarry.plans.builds"}
    assert levels["assert_no_duplicate_plays"] == "ERROR" and levels["accepted_values:play_type"] == "WARNING"
