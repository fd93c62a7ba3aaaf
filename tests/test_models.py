"""Domain models on small hand-built rows, including the cases the original
models pin in their own unit tests."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib

from quarry import schemas as S
from quarry.plans import football, shop, taxi

D = decimal.Decimal


def _products(spark):
    rows = [("p1", "Club", "jaffle", 450, None), ("p2", "Cola", "beverage", 300, "fizzy, cold"),
            ("p3", "Cap", "Jaffle", 1000, " padded "), ("p4", "Mystery", None, 100, None)]
    return shop.shop_products(spark.createDataFrame(rows, S.SHOP_PRODUCTS))


def test_shop_locations_truncate_opening_time(spark):
    rows = [("s1", "Philadelphia", dt.datetime(2016, 9, 1), 0.06),
            ("s2", "Brooklyn", dt.datetime(2079, 10, 27, 23, 59, 59, 999900), 0.04)]
    got = shop.shop_locations(spark.createDataFrame(rows, S.SHOP_STORES)).collect()
    assert [(r.location_id, r.location_name, r.tax_rate, r.opened_date) for r in got] == [
        ("s1", "Philadelphia", 0.06, dt.date(2016, 9, 1)), ("s2", "Brooklyn", 0.04, dt.date(2079, 10, 27))]


def test_products_flags_are_exact_and_never_null(spark):
    got = {r.product_id: (r.is_food_item, r.is_drink_item, r.product_price)
           for r in _products(spark).collect()}
    assert got == {"p1": (True, False, D("4.50")), "p2": (False, True, D("3.00")),
                   "p3": (False, False, D("10.00")), "p4": (False, False, D("1.00"))}


def test_order_items_sum_supplies_before_the_join(spark):
    supplies = shop.shop_supplies(spark.createDataFrame(
        [("s1", "bread", 450, True, "p1"), ("s2", "cup", 350, False, "p2"),
         ("s3", "ice", 500, None, "p2")], S.SHOP_SUPPLIES))
    orders = shop.stg_orders(spark.createDataFrame(
        [("o1", "st", "c1", 450, 30, 480, dt.datetime(2024, 1, 1, 9)),
         ("o2", "st", "c1", 600, 40, 640, dt.datetime(2024, 1, 2, 9))], S.SHOP_ORDERS))
    items = shop.stg_order_items(spark.createDataFrame(
        [("i1", "o1", "p1"), ("i2", "o2", "p2"), ("i3", "o2", "p2")], S.SHOP_ORDER_ITEMS))
    got = sorted((r.order_id, r.product_id, r.supply_cost) for r in
                 shop.shop_order_items(items, orders, _products(spark), supplies).collect())
    assert got == [("o1", "p1", D("4.50")), ("o2", "p2", D("8.50")), ("o2", "p2", D("8.50"))]


def test_orders_count_food_and_drink(spark):
    orders = shop.stg_orders(spark.createDataFrame(
        [("o1", "st", "c1", 750, 50, 800, dt.datetime(2024, 1, 1, 9)),
         ("o2", "st", "c1", 450, 30, 480, dt.datetime(2024, 1, 1, 10)),
         ("o3", "st", "c2", 100, 0, 100, dt.datetime(2024, 1, 3, 9))], S.SHOP_ORDERS))
    items = shop.stg_order_items(spark.createDataFrame(
        [("i1", "o1", "p1"), ("i2", "o1", "p2"), ("i3", "o2", "p1")], S.SHOP_ORDER_ITEMS))
    supplies = shop.shop_supplies(spark.createDataFrame([], S.SHOP_SUPPLIES))
    mart = shop.shop_order_items(items, orders, _products(spark), supplies)
    got = {r.order_id: (r.count_food_items, r.count_drink_items, r.is_food_order, r.is_drink_order,
                        r.count_order_items, r.customer_order_number)
           for r in shop.shop_orders(orders, mart).collect()}
    assert got["o1"] == (1, 1, True, True, 2, 1)
    assert got["o2"] == (1, 0, True, False, 1, 2)
    assert got["o3"] == (None, None, None, None, None, 1)  # no items: NULL measures


def test_orders_are_joined_once_to_be_numbered(spark, monkeypatch):
    first, last = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [("o1", "st", "c1", 100, 0, 100, last), ("o1", "st", "c1", 100, 0, 100, last),  # a repeated order
            ("o2", "st", "c1", 50, 0, 50, first), ("o3", "st", None, 50, 0, 50, last), ("o4", "st", None, 50, 0, 50, first)]
    items = spark.createDataFrame(
        [("o1", "p1", True, False), ("o1", "p2", None, True), (None, "p1", True, False)],
        "order_id string, product_id string, is_food_item boolean, is_drink_item boolean").selectExpr(
        "*", "1.50BD as product_price", "0.50BD as supply_cost")
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    def counted_summary(*tables, summary=shop.order_summary):
        joined = summary(*tables)
        return joined.mapInArrow(counted, joined.schema)

    monkeypatch.setattr(shop, "order_summary", counted_summary)
    orders = shop.stg_orders(spark.createDataFrame(rows, S.SHOP_ORDERS))
    mart = shop.shop_orders(orders, items)
    assert computed.value == len(rows)
    got = sorted(mart.select("order_id", "customer_order_number", "count_order_items", "order_items_subtotal").collect())
    assert [tuple(r) for r in got] == [("o1", 2, 2, D("3.00")), ("o1", 3, 2, D("3.00")), ("o2", 1, None, None),
                                       ("o3", 2, None, None), ("o4", 1, None, None)]
    assert mart.columns[:len(orders.columns)] == orders.columns and mart.columns[-1] == "customer_order_number"


def test_customers_without_orders_are_new(spark):
    customers = spark.createDataFrame([("c1", "Ann"), ("c2", "Bo")], S.SHOP_CUSTOMERS)
    orders = shop.stg_orders(spark.createDataFrame(
        [("o1", "st", "c1", 100, 10, 110, dt.datetime(2024, 1, 1)),
         ("o2", "st", "c1", 200, 20, 220, dt.datetime(2024, 2, 1))], S.SHOP_ORDERS))
    mart = shop.shop_orders(orders, shop.shop_order_items(
        shop.stg_order_items(spark.createDataFrame([], S.SHOP_ORDER_ITEMS)), orders,
        _products(spark), shop.shop_supplies(spark.createDataFrame([], S.SHOP_SUPPLIES))))
    got = {r.customer_id: r for r in shop.shop_customers(customers, mart).collect()}
    assert got["c1"].customer_type == "returning" and got["c1"].lifetime_spend == D("3.30")
    assert got["c2"].customer_type == "new" and got["c2"].count_lifetime_orders is None
    assert got["c2"].lifetime_spend is None and got["c2"].first_order_date is None


def _raw_play(**values):
    row = {c: None for c in S.PLAYS_RAW_COLUMNS}
    row.update({"game_id": "2023091000", "play_id": "1", "game_date": "2023-09-10", "season": "2023",
                "week": "1", "posteam": "kc", "defteam": "DET", "play_type": "pass",
                "pass_attempt": "1", "rush_attempt": "0", "epa": "0.5", "yards_gained": "7"})
    row.update(values)
    return tuple(row[c] for c in S.PLAYS_RAW_COLUMNS)


def test_plays_typing_and_staging(spark):
    raw = spark.createDataFrame([
        _raw_play(yards_gained="NA", epa="NA"),
        _raw_play(play_id="2", game_date="2020-02-30"),
        _raw_play(play_id="3", yards_gained="1.0", passer_player_id=""),
        _raw_play(play_id="4", passer_player_id=" "),
        _raw_play(play_id=None),
    ], S.PLAYS_RAW)
    typed = football.plays_typed(raw)
    assert typed.count() == 4  # the impossible date is dropped
    staged = {r.play_id: r for r in football.stg_plays(typed).collect()}
    assert set(staged) == {1, 3, 4}  # NULL play id dropped
    assert staged[1].yards_gained is None and staged[1].epa is None
    assert staged[3].yards_gained is None  # fractions are not whole numbers
    assert staged[3].passer_gsis_id is None and staged[4].passer_gsis_id == " "
    assert staged[1].possession_team == "KC"


def _teams(spark):
    rows = [(2023, 1, " kc ", "Kansas City, MO ", "Kansas City Chiefs", "Chiefs", "AFC", "West"),
            (2023, 2, "DET", "Detroit", "Detroit Lions", "Lions", "NFC", None)]
    return football.stg_teams(spark.createDataFrame(rows, S.TEAM_SEASONS))


def test_fact_keeps_unknown_teams_and_null_indicators(spark):
    raw = spark.createDataFrame([
        _raw_play(),
        _raw_play(play_id="2", posteam="ZZZ", pass_attempt=None, rush_attempt=None),
    ], S.PLAYS_RAW)
    fact = {r.play_id: r for r in football.fct_plays(
        football.stg_plays(football.plays_typed(raw)), _teams(spark)).collect()}
    assert fact[1].offense_team_name == "Kansas City Chiefs" and fact[1].defense_team_id == 2
    assert fact[1].is_scrimmage_play is True
    assert fact[2].offense_team_id is None and fact[2].defense_team_name == "Detroit Lions"
    assert fact[2].is_scrimmage_play is False and fact[2].turnovers == 0
    assert fact[1].play_key == hashlib.md5(b"2023091000-1").hexdigest()


def test_quarterback_threshold_and_roster_names(spark):
    plays = ([_raw_play(play_id=str(i), passer_player_id="00-001", passer_player_name="P.One")
              for i in range(50)]
             + [_raw_play(play_id=str(100 + i), passer_player_id="00-002", passer_player_name="P.Two")
                for i in range(49)]
             + [_raw_play(play_id=str(200 + i), passer_player_id="00-003", passer_player_name="P.Three")
                for i in range(50)])
    raw = spark.createDataFrame(plays, S.PLAYS_RAW)
    fact = football.fct_plays(football.stg_plays(football.plays_typed(raw)), _teams(spark))
    roster = spark.createDataFrame([
        (1, 2023, 1, "00-001", "Pat One", None, None, None, None, "QB", None, None, None, None),
        (1, 2023, 2, "00-001", "Pat One", None, None, None, None, "QB", None, None, None, None),
    ], S.ROSTER)
    players = football.dim_players(football.stg_players(roster))
    got = {r.passer_gsis_id: (r.quarterback_name, r.pass_attempts)
           for r in football.quarterback_season(fact, players).collect()}
    assert got == {"00-001": ("Pat One", 50), "00-003": ("P.Three", 50)}


def test_fct_trips_collapses_rows_differing_in_unhashed_columns(spark):
    base = (2, dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 1, 8, 20), 1, 1.5, 1, "N", 161, 236,
            1, 12.0, 0.5, 0.5, 2.0, 0.0, 1.0, 16.0, 2.5)
    other = base[:5] + (99,) + base[6:]
    yellow = spark.createDataFrame([base, other], S.YELLOW_TRIPS)
    green = spark.createDataFrame([], S.GREEN_TRIPS)
    union = taxi.trips_union(taxi.stg_green_trips(green), taxi.stg_yellow_trips(yellow))
    facts = taxi.fct_trips(union).collect()
    assert len(facts) == 1 and facts[0].payment_type == "Credit card"
    assert facts[0].trip_type == 1 and facts[0].ehail_fee == D(0)


def test_contacts_seed_checks(spark, scratch):
    import os

    from quarry.plans import builds
    from quarry.sources.files import load_seed

    path = os.path.join(scratch, "seed.csv")
    with open(path, "w") as f:  # made-up contacts for the test
        f.write("name,networking_through,position,contact_date\nY,LinkedIn,SDE,2024-01-01\n"
                "B,Fax,,2024-01-02\n")
    seed = load_seed(spark, path, S.CONTACTS)
    got = {r.check_name: (r.violations, r.status) for r in builds.contacts_seed_report(seed).collect()}
    assert got == {"not_null:name": (0, "pass"), "not_null:networking_through": (0, "pass"),
                   "accepted_values:networking_through": (1, "fail"), "not_null:position": (1, "fail")}


def _clean_flow_inputs(spark, duplicate_play=False):
    plays = [_raw_play(play_id=str(i), passer_player_id="00-001", passer_player_name="P.One")
             for i in range(60)]
    if duplicate_play:
        plays.append(_raw_play(play_id="0", passer_player_id="00-001", passer_player_name="P.One"))
    raw = spark.createDataFrame(plays, S.PLAYS_RAW)
    roster = spark.createDataFrame(
        [(1, 2023, 1, "00-001", "Pat One", None, None, None, None, "QB", None, None, None, None)],
        S.ROSTER)
    teams = spark.createDataFrame(
        [(2023, 1, "KC", "Kansas City", "Kansas City Chiefs", "Chiefs", "AFC", "West"),
         (2023, 2, "DET", "Detroit", "Detroit Lions", "Lions", "NFC", "North")], S.TEAM_SEASONS)
    return raw, roster, teams


def test_football_build_stores_every_table_on_clean_input(spark, scratch):
    from quarry.plans import builds

    result = builds.football_marts_build(*_clean_flow_inputs(spark), scratch)
    counts = {r.table_name: r.row_count for r in result.row_counts(spark).collect()}
    assert counts == {"plays_typed": 60, "dim_players": 1, "dim_teams": 2, "fct_plays": 60,
                      "team_season_performance": 1, "quarterback_season": 1, "weekly_play_trends": 1}
    assert result.skipped == []
    assert all(r["status"] == "pass" for r in result.checks)


def test_football_build_stops_dependants_of_a_failing_check(spark, scratch):
    from quarry.plans import builds

    result = builds.football_marts_build(*_clean_flow_inputs(spark, duplicate_play=True), scratch)
    assert set(result.tables) == {"plays_typed", "dim_players", "dim_teams"}
    assert result.skipped == ["fct_plays", "team_season_performance", "quarterback_season",
                              "weekly_play_trends"]
    failed = [r["check_name"] for r in result.checks if r["status"] == "fail"]
    assert failed == ["assert_no_duplicate_plays"]
