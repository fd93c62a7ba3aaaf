"""Shop jobs over a folder holding ``shop_customers``, ``shop_orders``,
``shop_order_items``, ``shop_products``, ``shop_supplies`` and ``shop_stores``
(``<name>.parquet``).  Seeds are read with their declared schemas."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import quality as Q
from quarry.plans import builds, shop
from quarry.schemas import SHOP_CUSTOMERS, SHOP_ORDER_ITEMS, SHOP_ORDERS, SHOP_PRODUCTS, SHOP_STORES, SHOP_SUPPLIES
from quarry.session import prepare, work_dir
from quarry.sources.files import table_path
from quarry.sources.sinks import materialize_table, materialize_view

log = logging.getLogger("quarry")

_SCHEMAS = {"shop_customers": SHOP_CUSTOMERS, "shop_orders": SHOP_ORDERS,
            "shop_order_items": SHOP_ORDER_ITEMS, "shop_products": SHOP_PRODUCTS,
            "shop_supplies": SHOP_SUPPLIES, "shop_stores": SHOP_STORES}


def read_shop(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A shop table of the data folder, read with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


def _models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return builds.shop_models(*(read_shop(spark, data_dir, n) for n in (
        "shop_customers", "shop_orders", "shop_order_items", "shop_products", "shop_supplies")))


def _run_checks(df: DataFrame, checks, asset: str) -> None:
    """Evaluate a model's declared checks in one job; failures are logged."""
    for row in Q.check_report(df, checks, asset=asset).collect():
        if row["status"] != "pass":
            log.warning("%s: check %s found %d violations", asset, row["check_name"],
                        row["violations"])


def _store(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return materialize_table(_models(spark, data_dir)[name], f"{work_dir(spark, name, data_dir)}/{name}")


def _store_checked(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    stored = _store(spark, data_dir, name)
    _run_checks(stored, builds.SHOP_CHECKS[name], name)
    return stored


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders published as a view; its declared checks are run."""
    prepare(spark)
    view = materialize_view(_models(spark, data_dir)["stg_orders"], "stg_orders")
    _run_checks(view, builds.SHOP_CHECKS["stg_orders"], "stg_orders")
    return view


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged order items published as a view; its declared checks are run."""
    prepare(spark)
    models = _models(spark, data_dir)
    view = materialize_view(models["stg_order_items"], "stg_order_items")
    _run_checks(view, builds.SHOP_CHECKS["stg_order_items"](models["stg_orders"]), "stg_order_items")
    return view


def shop_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product mart: dollar prices and food / drink flags, stored and replaced."""
    return _store(spark, data_dir, "shop_products")


def shop_supplies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply mart: hashed key, dollar cost and perishable flag, stored and replaced."""
    return _store(spark, data_dir, "shop_supplies")


def shop_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location mart: stores with name, tax rate and opening date, stored and replaced."""
    prepare(spark)
    return materialize_table(shop.shop_locations(read_shop(spark, data_dir, "shop_stores")),
                             f"{work_dir(spark, 'shop_locations', data_dir)}/shop_locations")


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support, confidence and lift for products found in one order."""
    prepare(spark)
    return shop.product_affinity(read_shop(spark, data_dir, "shop_order_items"))


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordering customer's recency, frequency and spend, each scored from 1 to 5."""
    prepare(spark)
    return shop.customer_value_scores(read_shop(spark, data_dir, "shop_orders"))


def store_monthly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue, supply cost and gross profit per store and month."""
    prepare(spark)
    return shop.store_monthly_profit(*(read_shop(spark, data_dir, n) for n in (
        "shop_orders", "shop_order_items", "shop_products", "shop_supplies", "shop_stores")))


def shop_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and relationship tests that the shop's check report leaves out."""
    prepare(spark)
    models = _models(spark, data_dir)
    return builds.shop_key_report(
        read_shop(spark, data_dir, "shop_customers"), models["stg_orders"], models["stg_order_items"],
        models["shop_products"], models["shop_supplies"], read_shop(spark, data_dir, "shop_stores"))


def shop_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-item mart with order date, product and supply cost, stored and replaced."""
    return _store(spark, data_dir, "shop_order_items")


def shop_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order mart with item measures and the customer's order number; checks run."""
    return _store_checked(spark, data_dir, "shop_orders")


def shop_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer mart with lifetime measures and new / returning type; checks run."""
    return _store_checked(spark, data_dir, "shop_customers")


def shop_marts_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five shop marts with their checks; row counts of the stored marts."""
    prepare(spark)
    result = builds.shop_marts_build(*(read_shop(spark, data_dir, n) for n in (
        "shop_customers", "shop_orders", "shop_order_items", "shop_products", "shop_supplies")),
        root=work_dir(spark, "shop_marts_build", data_dir))
    return result.row_counts(spark)


def shop_checks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop's declared data tests over staging and the stored marts."""
    prepare(spark)
    result = builds.shop_marts_build(*(read_shop(spark, data_dir, n) for n in (
        "shop_customers", "shop_orders", "shop_order_items", "shop_products", "shop_supplies")),
        root=work_dir(spark, "shop_checks_report", data_dir), key_checks=False)
    return result.check_frame(spark).select("check_name", "violations", "status")


def customer_monthly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention by first-order month."""
    prepare(spark)
    return shop.customer_monthly_cohorts(read_shop(spark, data_dir, "shop_orders"))


def product_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per product per day."""
    prepare(spark)
    return shop.product_daily_sales(read_shop(spark, data_dir, "shop_order_items"),
                                    read_shop(spark, data_dir, "shop_orders"),
                                    read_shop(spark, data_dir, "shop_products"))


def store_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and exact-dollar money per store per day, each order once."""
    prepare(spark)
    return shop.store_daily_revenue(read_shop(spark, data_dir, "shop_orders"))


def store_daily_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers and exact orders per store per day."""
    prepare(spark)
    return shop.store_daily_customers_approx(read_shop(spark, data_dir, "shop_orders"))


def latest_order_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most recent order row."""
    prepare(spark)
    return shop.latest_order_per_customer(read_shop(spark, data_dir, "shop_orders"))


def order_item_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict hashed key per order item."""
    prepare(spark)
    return shop.order_item_keys(read_shop(spark, data_dir, "shop_order_items"))


def recent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders from seven days before 2024-08-31 on, with no upper bound."""
    prepare(spark)
    return shop.recent_orders(read_shop(spark, data_dir, "shop_orders"), dt.date(2024, 8, 31), 7)


def order_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders breaking the total rule or the item-price rule."""
    prepare(spark)
    return shop.order_rule_violations(read_shop(spark, data_dir, "shop_orders"),
                                      read_shop(spark, data_dir, "shop_order_items"),
                                      read_shop(spark, data_dir, "shop_products"))


def order_items_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose order id matches no order."""
    prepare(spark)
    return shop.order_items_orphans(read_shop(spark, data_dir, "shop_order_items"),
                                    read_shop(spark, data_dir, "shop_orders"))


def location_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, customers and revenue per store and month."""
    prepare(spark)
    return shop.location_monthly_revenue(read_shop(spark, data_dir, "shop_orders"))
