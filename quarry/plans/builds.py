"""Whole-flow builds: land, stage, store marts, check, report row counts.

A build is a plain function that calls the models in dependency order.
Staging models are published as views (no rows stored); dimensions, facts
and marts are stored as Parquet tables under the build's folder and every
later step reads the stored table, which also cuts the lineage.  Declared
checks run after each stored model; an error-level failure stops the models
that depend on the checked one, while warn-level checks only report.
Failures, warnings and skipped models are logged at the end of a build.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import quality as Q
from quarry.operators.relational import union_all
from quarry.plans import football, shop, taxi
from quarry.sources.sinks import materialize_table, materialize_view, write_partitioned

log = logging.getLogger(__name__)


@dataclass
class BuildResult:
    """Stored tables by name, the collected check report and skipped models."""

    tables: dict[str, DataFrame]
    checks: list[dict]
    skipped: list[str]

    def row_counts(self, spark: SparkSession) -> DataFrame:
        """``table_name, row_count`` for every stored table, as one small frame."""
        parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
                 for name, df in self.tables.items()]
        if not parts:
            return spark.createDataFrame([], "table_name string, row_count bigint")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def check_frame(self, spark: SparkSession) -> DataFrame:
        """The collected check results as ``asset, check_name, violations, status``."""
        rows = [(r["asset"], r["check_name"], r["violations"], r["status"]) for r in self.checks]
        return spark.createDataFrame(rows, "asset string, check_name string, violations bigint, "
                                           "status string")


class _Runner:
    """Runs models in order, evaluates their checks and tracks failures.

    When failures do not stop dependants, the checks of all models are
    gathered and evaluated together in one Spark job at the end.
    """

    def __init__(self, stop_on_failure: bool = True):
        self.stop_on_failure = stop_on_failure
        self.failed: set[str] = set()
        self.skipped: list[str] = []
        self.tables: dict[str, DataFrame] = {}
        self.checks: list[dict] = []
        self._pending: list[DataFrame] = []

    def blocked(self, name: str, depends_on: Sequence[str]) -> bool:
        if self.stop_on_failure and any(d in self.failed for d in depends_on):
            self.failed.add(name)
            self.skipped.append(name)
            return True
        return False

    def check(self, asset: str, df: DataFrame, checks: Sequence[Q.Check]) -> None:
        if not checks:
            return
        report = Q.check_report(df, checks, asset=asset)
        if not self.stop_on_failure:
            self._pending.append(report)
            return
        rows = [r.asDict() for r in report.collect()]
        self.checks.extend(rows)
        if any(r["status"] == "fail" for r in rows):
            self.failed.add(asset)

    def finish(self) -> BuildResult:
        if self._pending:
            combined = self._pending[0]
            for report in self._pending[1:]:
                combined = combined.unionByName(report)
            self.checks.extend(r.asDict() for r in combined.collect())
            self._pending = []
        for r in self.checks:
            if r["status"] in ("fail", "warn"):
                log.log(logging.ERROR if r["status"] == "fail" else logging.WARNING,
                        "%s: check %s found %s violations", r["asset"], r["check_name"], r["violations"])
        for name in self.skipped:
            log.warning("%s: not built, because a check of a table that it reads failed", name)
        return BuildResult(self.tables, self.checks, self.skipped)

    def step(self, name: str, depends_on: Sequence[str], build: Callable[[], DataFrame],
             checks: Sequence[Q.Check] = (), stored: bool = True) -> DataFrame | None:
        if self.blocked(name, depends_on):
            return None
        df = build()
        if stored:
            self.tables[name] = df
        self.check(name, df, checks)
        return df


# -- taxi star schema ----------------------------------------------------------------

def taxi_star_build(green: DataFrame, yellow: DataFrame, zones: DataFrame, root: str) -> BuildResult:
    """Staging and union as views; fact and dimensions stored and replaced."""
    stg_green = materialize_view(taxi.stg_green_trips(green), "stg_green_trips")
    stg_yellow = materialize_view(taxi.stg_yellow_trips(yellow), "stg_yellow_trips")
    union = materialize_view(taxi.trips_union(stg_green, stg_yellow), "trips_union")
    run = _Runner()
    run.step("fct_trips", [], lambda: materialize_table(taxi.fct_trips(union), f"{root}/fct_trips"),
             [Q.not_null("trip_id"), Q.unique("trip_id")])
    run.step("dim_vendors", [], lambda: materialize_table(taxi.dim_vendors(union), f"{root}/dim_vendors"))
    run.step("dim_locations", [],
             lambda: materialize_table(taxi.dim_locations(zones), f"{root}/dim_locations"))
    return run.finish()


# -- football ----------------------------------------------------------------------------

def football_source_checks(name: str) -> list[Q.Check]:
    """Declared checks of a football source: plays, players or teams."""
    return {
        "plays": [Q.not_null("game_id"), Q.not_null("play_id"), Q.not_null("game_date")],
        "players": [Q.not_null("nflId"), Q.not_null("season"), Q.not_null("teamId")],
        "teams": [Q.not_null("season"), Q.not_null("teamId"), Q.not_null("abbr")],
    }[name]


FOOTBALL_CHECKS = {
    "stg_plays": [Q.not_null("game_id"), Q.not_null("play_id"), Q.not_null("game_date"),
                  Q.not_null("season"),
                  Q.accepted_values("play_type", football.ACCEPTED_PLAY_TYPES,
                                    name="accepted_values:play_type", level=Q.WARN),
                  Q.unique_key(["game_id", "play_id"], name="assert_no_duplicate_plays")],
    "stg_players": [Q.not_null("nfl_id"), Q.not_null("season"), Q.not_null("team_id")],
    "stg_teams": [Q.not_null("season"), Q.not_null("team_id"), Q.not_null("team_abbr")],
    "dim_teams": [Q.not_null("team_season_key"), Q.unique("team_season_key")],
    "dim_players": [Q.not_null("player_season_team_key"), Q.unique("player_season_team_key")],
    "fct_plays": [Q.not_null("play_key"), Q.unique("play_key"), Q.not_null("game_date")],
    "team_season_performance": [Q.not_null("season"), Q.not_null("team_abbr")],
    "quarterback_season": [Q.not_null("passer_gsis_id")],
    "weekly_play_trends": [Q.not_null("week_start_date")],
}


def football_marts_build(plays_raw: DataFrame, roster: DataFrame, teams_raw: DataFrame,
                         root: str, stop_on_failure: bool = True,
                         partitioned: bool = True) -> BuildResult:
    """Raw plays, roster and teams to dimensions, play fact and three marts.

    With ``partitioned`` the typed plays, the fact and the weekly mart are
    stored by date and clustered; without it every table is stored plain
    (enough when the tables only serve checks).
    """
    run = _Runner(stop_on_failure)

    def store(df: DataFrame, name: str, partition_by: str, cluster_by) -> DataFrame:
        if partitioned:
            return write_partitioned(df, f"{root}/{name}", partition_by, cluster_by)
        return materialize_table(df, f"{root}/{name}")

    typed = run.step("plays_typed", [], lambda: store(
        football.plays_typed(plays_raw), "plays_typed", football.PLAYS_PARTITION,
        football.PLAYS_CLUSTER), football_source_checks("plays"))
    run.check("roster", roster, football_source_checks("players"))
    run.check("team_seasons", teams_raw, football_source_checks("teams"))

    stg_plays = run.step("stg_plays", ["plays_typed"],
                         lambda: materialize_view(football.stg_plays(typed), "stg_nfl__plays"),
                         FOOTBALL_CHECKS["stg_plays"], stored=False)
    stg_players = run.step("stg_players", ["roster"],
                           lambda: materialize_view(football.stg_players(roster), "stg_nfl__players"),
                           FOOTBALL_CHECKS["stg_players"], stored=False)
    stg_teams = run.step("stg_teams", ["team_seasons"],
                         lambda: materialize_view(football.stg_teams(teams_raw), "stg_nfl__teams"),
                         FOOTBALL_CHECKS["stg_teams"], stored=False)
    dim_players = run.step("dim_players", ["stg_players"], lambda: materialize_table(
        football.dim_players(stg_players), f"{root}/dim_players"), FOOTBALL_CHECKS["dim_players"])
    run.step("dim_teams", ["stg_teams"], lambda: materialize_table(
        football.dim_teams(stg_teams), f"{root}/dim_teams"), FOOTBALL_CHECKS["dim_teams"])
    fact = run.step("fct_plays", ["stg_plays", "stg_teams"], lambda: store(
        football.fct_plays(stg_plays, stg_teams), "fct_plays", "game_date",
        football.FACT_CLUSTER), FOOTBALL_CHECKS["fct_plays"])
    run.step("team_season_performance", ["fct_plays"], lambda: materialize_table(
        football.team_season_performance(fact), f"{root}/team_season_performance"),
        FOOTBALL_CHECKS["team_season_performance"])
    run.step("quarterback_season", ["fct_plays", "dim_players"], lambda: materialize_table(
        football.quarterback_season(fact, dim_players), f"{root}/quarterback_season"),
        FOOTBALL_CHECKS["quarterback_season"])
    run.step("weekly_play_trends", ["fct_plays"], lambda: store(
        football.weekly_play_trends(fact), "weekly_play_trends", football.WEEKLY_PARTITION,
        football.WEEKLY_CLUSTER), FOOTBALL_CHECKS["weekly_play_trends"])
    return run.finish()


# -- shop ------------------------------------------------------------------------------------

def shop_checks(stg_orders: DataFrame, stg_items: DataFrame, orders_mart: DataFrame,
                customers_mart: DataFrame) -> list[tuple[DataFrame, list[Q.Check]]]:
    """The shop's declared data tests, grouped by the table they read."""
    return [(stg_orders, SHOP_CHECKS["stg_orders"]),
            (stg_items, SHOP_CHECKS["stg_order_items"](stg_orders)),
            (orders_mart, SHOP_CHECKS["shop_orders"]),
            (customers_mart, SHOP_CHECKS["shop_customers"])]


SHOP_CHECKS = {
    "stg_orders": [
        Q.not_null("order_id", "stg_orders:order_id:not_null"),
        Q.unique("order_id", "stg_orders:order_id:unique"),
        Q.expression("order_total - tax_paid = subtotal",
                     "stg_orders:order_total - tax_paid = subtotal"),
    ],
    "stg_order_items": lambda stg_orders: [
        Q.not_null("order_item_id", "stg_order_items:order_item_id:not_null"),
        Q.unique("order_item_id", "stg_order_items:order_item_id:unique"),
        Q.not_null("order_id", "stg_order_items:order_id:not_null"),
        Q.relationship("order_id", stg_orders, "order_id", "stg_order_items:order_id:relationship"),
    ],
    "shop_orders": [
        Q.not_null("order_id", "orders:order_id:not_null"),
        Q.unique("order_id", "orders:order_id:unique"),
        Q.expression("order_items_subtotal = subtotal", "orders:order_items_subtotal = subtotal"),
        Q.expression("order_total = subtotal + tax_paid", "orders:order_total = subtotal + tax_paid"),
    ],
    "shop_customers": [
        Q.not_null("customer_id", "customers:customer_id:not_null"),
        Q.unique("customer_id", "customers:customer_id:unique"),
        Q.expression("lifetime_spend_pretax + lifetime_tax_paid = lifetime_spend",
                     "customers:lifetime_spend_pretax + lifetime_tax_paid = lifetime_spend"),
        Q.accepted_values("customer_type", ["new", "returning"],
                          "customers:customer_type:accepted_values"),
    ],
}


def shop_key_checks(customers: DataFrame, products_mart: DataFrame, supplies_mart: DataFrame,
                    items_mart: DataFrame, orders_mart: DataFrame) -> list[tuple[DataFrame, list[Q.Check]]]:
    """Data tests of the shop's keys that its report does not list."""
    stg_customers = customers.select(F.col("ID").alias("customer_id"))

    def key(table: str, column: str) -> list[Q.Check]:
        return [Q.not_null(column, f"{table}:{column}:not_null"), Q.unique(column, f"{table}:{column}:unique")]

    return [(stg_customers, key("stg_customers", "customer_id")),
            (products_mart, key("stg_products", "product_id")),
            (supplies_mart, key("stg_supplies", "supply_uuid")),
            (items_mart, [*key("order_items", "order_item_id"), Q.relationship(
                "order_id", orders_mart, "order_id", "order_items:order_id:relationship")]),
            (orders_mart, [Q.relationship(
                "customer_id", stg_customers, "customer_id", "orders:customer_id:relationship")])]


def shop_key_report(customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame,
                    supplies: DataFrame, stores: DataFrame) -> DataFrame:
    """Key and relationship tests of the shop's models: ``check_name, violations, status``."""
    customer_ids = customers.select(F.col("ID").alias("customer_id"))
    keyed = {("order_items", "order_item_id"): items, ("products", "product_id"): products,
             ("supplies", "supply_uuid"): supplies, ("customers", "customer_id"): customer_ids,
             ("locations", "location_id"): shop.shop_locations(stores)}
    reports = [Q.check_report(df, [Q.not_null(c, f"{table}:{c}:not_null"), Q.unique(c, f"{table}:{c}:unique")])
               for (table, c), df in keyed.items()]
    for table, c, df, parent in (("order_items", "order_id", items, orders),
                                 ("orders", "customer_id", orders, customer_ids)):
        reports.append(Q.check_report(df, [Q.relationship(c, parent, c, f"{table}:{c}:relationship")]))
    return union_all(*reports)


def shop_models(customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame,
                supplies: DataFrame) -> dict[str, DataFrame]:
    """All shop models as lazy frames, in dependency order."""
    stg_orders = shop.stg_orders(orders)
    stg_items = shop.stg_order_items(items)
    products_mart = shop.shop_products(products)
    supplies_mart = shop.shop_supplies(supplies)
    items_mart = shop.shop_order_items(stg_items, stg_orders, products_mart, supplies_mart)
    orders_mart = shop.shop_orders(stg_orders, items_mart)
    customers_mart = shop.shop_customers(customers, shop.order_summary(stg_orders, items_mart))
    return {"stg_orders": stg_orders, "stg_order_items": stg_items, "shop_products": products_mart,
            "shop_supplies": supplies_mart, "shop_order_items": items_mart,
            "shop_orders": orders_mart, "shop_customers": customers_mart}


def shop_marts_build(customers: DataFrame, orders: DataFrame, items: DataFrame,
                     products: DataFrame, supplies: DataFrame, root: str,
                     key_checks: bool = True) -> BuildResult:
    """Seeds to staging views and five stored marts; checks are reported.

    Without ``key_checks`` only the checks of the shop's report run.
    """
    stg_orders = materialize_view(shop.stg_orders(orders), "stg_orders")
    stg_items = materialize_view(shop.stg_order_items(items), "stg_order_items")
    run = _Runner(stop_on_failure=False)
    products_mart = run.step("shop_products", [], lambda: materialize_table(
        shop.shop_products(products), f"{root}/shop_products"))
    supplies_mart = run.step("shop_supplies", [], lambda: materialize_table(
        shop.shop_supplies(supplies), f"{root}/shop_supplies"))
    items_mart = run.step("shop_order_items", [], lambda: materialize_table(
        shop.shop_order_items(stg_items, stg_orders, products_mart, supplies_mart),
        f"{root}/shop_order_items"))
    orders_mart = run.step("shop_orders", [], lambda: materialize_table(
        shop.shop_orders(stg_orders, items_mart), f"{root}/shop_orders"))
    customers_mart = run.step("shop_customers", [], lambda: materialize_table(
        shop.shop_customers(customers, orders_mart), f"{root}/shop_customers"))
    declared = shop_checks(stg_orders, stg_items, orders_mart, customers_mart)
    if key_checks:
        declared += shop_key_checks(customers, products_mart, supplies_mart, items_mart, orders_mart)
    for df, checks in declared:
        run.check("shop", df, checks)
    return run.finish()


# -- contacts seed ------------------------------------------------------------------

# Networking channels the contacts seed accepts.
CONTACT_CHANNELS = ["LinkedIn", "Twitter", "Facebook", "Instagram"]

CONTACT_CHECKS = [Q.not_null("name"), Q.not_null("networking_through"),
                  Q.accepted_values("networking_through", CONTACT_CHANNELS), Q.not_null("position")]


def contacts_seed_report(contacts: DataFrame) -> DataFrame:
    """Checks of the contacts seed: required fields and allowed channels."""
    return Q.check_report(contacts, CONTACT_CHECKS, asset="raw.seed")
