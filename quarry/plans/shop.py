"""Sandwich-shop models: staging, product / supply / order-item / order /
customer marts, and order analytics.

Products (tens of rows) and supply costs per product are broadcast after a
size check.  Orders and items grow with the business, so they meet in
shuffle joins on ``order_id`` that adaptive execution can re-plan and split
when an order id is hot.  Child tables are aggregated per key before they are
joined to their parents, so joins never fan out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import cents_to_dollars, count_where, month_start_date, strict_surrogate_key, surrogate_key
from quarry.operators.joins import bounded_broadcast, summary_join
from quarry.operators.relational import recent_records
from quarry.operators.windows import keep_first, sequence_number, share_scores
from quarry.sources.merge import merge_rows
from quarry.sources.sinks import store_once

MONEY = "decimal(16,2)"


def stg_orders(orders: DataFrame) -> DataFrame:
    """Orders with renamed ids, cents and dollars, and the order date."""
    return orders.select(
        F.col("id").alias("order_id"),
        F.col("store_id").alias("location_id"),
        F.col("customer").alias("customer_id"),
        F.col("subtotal").cast("long").alias("subtotal_cents"),
        F.col("tax_paid").cast("long").alias("tax_paid_cents"),
        F.col("order_total").cast("long").alias("order_total_cents"),
        cents_to_dollars("subtotal").alias("subtotal"),
        cents_to_dollars("tax_paid").alias("tax_paid"),
        cents_to_dollars("order_total").alias("order_total"),
        F.to_date("ordered_at").alias("order_date"),
    )


def stg_order_items(items: DataFrame) -> DataFrame:
    """One row per unit sold: item, order and product ids."""
    return items.select(F.col("id").alias("order_item_id"), "order_id",
                        F.col("sku").alias("product_id"))


def shop_products(products: DataFrame) -> DataFrame:
    """Products with dollar prices and exact-match food and drink flags."""
    t = F.col("type")
    return products.select(
        F.col("sku").alias("product_id"),
        F.col("name").alias("product_name"),
        F.col("type").alias("product_type"),
        F.col("description").alias("product_description"),
        cents_to_dollars("price").alias("product_price"),
        F.coalesce(t == "jaffle", F.lit(False)).alias("is_food_item"),
        F.coalesce(t == "beverage", F.lit(False)).alias("is_drink_item"),
    )


def shop_supplies(supplies: DataFrame) -> DataFrame:
    """Supplies per product with a hashed key and dollar cost."""
    return supplies.select(
        surrogate_key(["id", "sku"]).alias("supply_uuid"),
        F.col("id").alias("supply_id"),
        F.col("sku").alias("product_id"),
        F.col("name").alias("supply_name"),
        cents_to_dollars("cost").alias("supply_cost"),
        F.col("perishable").alias("is_perishable_supply"),
    )


def shop_locations(stores: DataFrame) -> DataFrame:
    """Stores with name, tax rate and the opening date."""
    return stores.select(
        F.col("id").alias("location_id"),
        F.col("name").alias("location_name"),
        F.col("tax_rate").cast("double").alias("tax_rate"),
        F.to_date("opened_at").alias("opened_date"),
    )


def shop_order_items(items: DataFrame, orders: DataFrame, products: DataFrame,
                     supplies: DataFrame) -> DataFrame:
    """Each staged item with its order date, product attributes and the total
    supply cost of its product (summed per product before the join)."""
    supply_cost = supplies.groupBy("product_id").agg(
        F.sum("supply_cost").cast(MONEY).alias("supply_cost"))
    product_side = bounded_broadcast(
        products.select("product_id", "product_name", "product_price", "is_food_item",
                        "is_drink_item")
        .join(supply_cost, "product_id", "left"))
    dated = items.join(orders.select("order_id", "order_date"), "order_id", "left")
    out = dated.join(product_side, "product_id", "left")
    return out.select("order_item_id", "order_id", "product_id", "order_date", "product_name",
                      "product_price", "is_food_item", "is_drink_item", "supply_cost")


def order_summary(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Each staged order with item counts, cost and subtotal from its items and
    food and drink flags (the order mart without its sequence number)."""
    with_items = summary_join(orders, order_items, "order_id", [
        F.sum("supply_cost").cast(MONEY).alias("order_cost"),
        F.sum("product_price").cast(MONEY).alias("order_items_subtotal"),
        count_where(F.col("is_food_item")).alias("count_food_items"),
        count_where(F.col("is_drink_item")).alias("count_drink_items"),
        F.count(F.lit(1)).alias("count_order_items"),
    ])
    return with_items.withColumns({
        "is_food_order": F.col("count_food_items") > 0,
        "is_drink_order": F.col("count_drink_items") > 0,
    })


def shop_orders(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Each staged order with item counts, cost and subtotal from its items,
    food and drink flags and its sequence number for the customer.

    Numbering works on sorted ranges of orders, so neither one customer nor one
    busy date of a customer lands whole in one task.  Spark finds the ranges in a
    sample of its input, so the joined orders are stored first; else they would be
    joined once for the sample and again for the ranges.
    """
    summary = store_once(order_summary(orders, order_items), "order-summary")
    return sequence_number(summary, ["customer_id"],
                           [F.asc_nulls_first("order_date"), F.asc_nulls_first("order_id")],
                           "customer_order_number")


def shop_customers(customers: DataFrame, orders_mart: DataFrame) -> DataFrame:
    """Each customer with lifetime order measures and new/returning type."""
    out = summary_join(
        customers.select(F.col("ID").alias("customer_id"), F.col("NAME").alias("customer_name")),
        orders_mart, "customer_id", [
            F.count_distinct("order_id").alias("count_lifetime_orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.sum("subtotal").alias("lifetime_spend_pretax"),
            F.sum("tax_paid").alias("lifetime_tax_paid"),
            F.sum("order_total").alias("lifetime_spend"),
        ])
    return out.withColumn(
        "customer_type",
        F.when(F.col("count_lifetime_orders") > 1, F.lit("returning")).otherwise(F.lit("new")))


# -- order analytics ------------------------------------------------------------------

def customer_monthly_cohorts(orders: DataFrame) -> DataFrame:
    """Retention by first-order month.

    Orders are first reduced to (customer, month, distinct orders); a
    customer's cohort is the minimum month over that small per-customer set,
    so even a customer with a huge share of orders adds only one row per month.
    """
    monthly = (orders.where(F.col("customer").isNotNull())
               .groupBy("customer", month_start_date("ordered_at").alias("month"))
               .agg(F.count_distinct("id").alias("orders")))
    per_customer = Window.partitionBy("customer")
    with_cohort = monthly.withColumn("cohort_month", F.min("month").over(per_customer))
    with_cohort = with_cohort.withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int"))
    grid = with_cohort.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("orders").cast("long").alias("orders"))
    # Every customer is active in month 0 of its cohort, so the cohort size is
    # that cell; the grid holds one row per cohort and month, so this window
    # is small.
    per_cohort = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(per_cohort)
    return grid.select("cohort_month", "months_since", size.alias("cohort_size"),
                       "active_customers", "orders")


def product_daily_sales(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue per product per day over items with a known order."""
    order_days = orders.select(F.col("id").alias("order_id"),
                               F.to_date("ordered_at").alias("order_date")).distinct()
    prices = bounded_broadcast(products.select("sku", "price"))
    dated = items.join(order_days, "order_id", "inner")
    priced = dated.join(prices, "sku", "left")
    return priced.groupBy("order_date", "sku").agg(
        F.count(F.lit(1)).alias("units"), F.sum("price").alias("revenue_cents"))


def _dollar_sum(c: str):
    return (F.sum(c).cast("decimal(28,0)") / F.lit(100)).cast("decimal(26,2)")


def store_daily_revenue(orders: DataFrame) -> DataFrame:
    """Orders and money per store per day; a repeated order counts once."""
    once = orders.dropDuplicates(["id"])
    return once.groupBy("store_id", F.to_date("ordered_at").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        _dollar_sum("subtotal").alias("subtotal"),
        _dollar_sum("tax_paid").alias("tax_paid"),
        _dollar_sum("order_total").alias("order_total"),
    )


def store_daily_customers_approx(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact order count and approximate distinct customers per store per day.

    ``approx_count_distinct`` keeps a HyperLogLog++ sketch per group and
    merges sketches across tasks; ``rsd`` is its relative standard deviation.
    Orders are counted apart from customers: next to a distinct count, Spark
    would keep one such sketch per order id instead of one per store and day.
    """
    keys = ["store_id", "order_date"]
    placed = orders.withColumn("order_date", F.to_date("ordered_at"))
    customers = placed.groupBy(keys).agg(F.approx_count_distinct("customer", rsd).alias("customers_approx"))
    counted = placed.groupBy(keys).agg(F.count_distinct("id").alias("orders"))
    return counted.unionByName(customers, allowMissingColumns=True).groupBy(keys).agg(
        F.sum("orders").alias("orders"), F.sum("customers_approx").alias("customers_approx"))


def latest_order_per_customer(orders: DataFrame) -> DataFrame:
    """Each customer's most recent order row; ties go to the smallest id."""
    return keep_first(orders, ["customer"],
                      [F.desc_nulls_last("ordered_at"), F.asc_nulls_last("id")])


def order_item_keys(items: DataFrame) -> DataFrame:
    """Strict hashed key over item id, order id and sku."""
    return items.select("id", strict_surrogate_key(["id", "order_id", "sku"]).alias("surrogate_key"))


def recent_orders(orders: DataFrame, as_of: dt.date | None = None, days: int = 7) -> DataFrame:
    """Orders at or after midnight of ``as_of - days``; no upper bound."""
    return recent_records(orders, "ordered_at", days, as_of)


def order_rule_violations(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Orders breaking ``subtotal + tax = total`` or ``subtotal = item prices``.

    Item prices are summed per order before the join; an order with an item
    of unknown or NULL sku is not judged by the item rule.
    """
    base = orders.select("id", "subtotal", "tax_paid", "order_total")
    total_rule = base.where(F.col("subtotal") + F.col("tax_paid") != F.col("order_total")).select(
        F.lit("total").alias("rule"), "*", F.lit(None).cast("long").alias("items_total"))
    prices = bounded_broadcast(products.select("sku", "price"))
    per_order = (items.join(prices, "sku", "left").groupBy("order_id")
                 .agg(F.sum("price").alias("items_total"),
                      F.count_if(F.col("price").isNull()).alias("__unpriced"))
                 .where(F.col("__unpriced") == 0).drop("__unpriced"))
    item_rule = (base.join(per_order, base["id"] == per_order["order_id"], "inner")
                 .where(F.col("subtotal") != F.col("items_total"))
                 .select(F.lit("items").alias("rule"), "id", "subtotal", "tax_paid", "order_total",
                         F.col("items_total").cast("long")))
    return total_rule.unionByName(item_rule)


def order_items_orphans(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Items whose non-NULL order id matches no order."""
    ids = orders.select(F.col("id").alias("__order")).distinct()
    return (items.where(F.col("order_id").isNotNull())
            .join(ids, F.col("order_id") == F.col("__order"), "left_anti")
            .select("id", "order_id", "sku"))


def product_affinity(items: DataFrame) -> DataFrame:
    """Support, confidence and lift for every ordered pair of products found in one order.

    An order's basket is its set of known products.  Equal baskets are counted before any
    pair is formed, so the number of pairs depends on the different baskets, not on the
    orders, and items are never joined to items.
    """
    baskets = (items.where(F.col("sku").isNotNull()).groupBy("order_id")
               .agg(F.array_sort(F.collect_set("sku")).alias("basket"))
               .groupBy("basket").agg(F.count(F.lit(1)).alias("n")))
    held = baskets.select(F.explode("basket").alias("sku"), "n").groupBy("sku").agg(F.sum("n").alias("baskets"))
    pairs = (baskets.select("basket", "n", F.posexplode("basket").alias("place", "first"))
             .select("first", "n", F.explode(F.slice("basket", F.col("place") + 2, F.size("basket"))).alias("second"))
             .groupBy("first", "second").agg(F.sum("n").alias("baskets_together")))
    both = pairs.select("baskets_together", F.inline(F.array(
        F.struct(F.col("first").alias("sku_a"), F.col("second").alias("sku_b")),
        F.struct(F.col("second").alias("sku_a"), F.col("first").alias("sku_b")))))
    a, b = (held.select(F.col("sku").alias(f"sku_{s}"), F.col("baskets").alias(f"with_{s}")) for s in "ab")
    total = baskets.agg(F.sum("n").alias("total"))
    together = F.col("baskets_together")
    return both.join(a, "sku_a").join(b, "sku_b").join(F.broadcast(total)).select(
        "sku_a", "sku_b", "baskets_together", (together / F.col("total")).alias("support"),
        (together / F.col("with_a")).alias("confidence"),
        (together * F.col("total") / (F.col("with_a") * F.col("with_b"))).alias("lift"))


def store_monthly_profit(orders: DataFrame, items: DataFrame, products: DataFrame, supplies: DataFrame,
                         stores: DataFrame) -> DataFrame:
    """Units, product revenue, supply cost and gross profit per store and month of order.

    An order counts once; items of unknown orders are left out.  Only known products have
    a price and a supply cost.  Items are summed per order before they meet the orders.
    """
    costs = supplies.groupBy("sku").agg(F.sum("cost").alias("cost"))
    known = bounded_broadcast(products.select("sku", "price").join(costs, "sku", "left"))
    sold = items.join(known, "sku", "left").groupBy(F.col("order_id").alias("id")).agg(
        F.count(F.lit(1)).alias("units"), F.sum("price").alias("price"), F.sum("cost").alias("cost"))
    once = orders.select("id", "store_id", month_start_date("ordered_at").alias("order_month")).distinct()
    sums = once.join(sold, "id", "left").groupBy("store_id", "order_month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("units", "price", "cost")])
    names = bounded_broadcast(stores.select(F.col("id").alias("store_id"), F.col("name").alias("store_name")))

    def dollars(cents: Column) -> Column:
        return (cents.cast("decimal(28,0)") / F.lit(100)).cast("decimal(26,2)")

    profit = F.col("price") - F.col("cost")
    return sums.join(names, "store_id", "left").select(
        "store_id", "order_month", "store_name", "units", dollars(F.col("price")).alias("revenue"),
        dollars(F.col("cost")).alias("supply_cost"), dollars(profit).alias("gross_profit"),
        F.when(F.col("price") != 0, profit / F.col("price")).alias("margin"))


def location_monthly_revenue(orders: DataFrame) -> DataFrame:
    """Orders, distinct customers and money per store and calendar month,
    each order id counted once; money in exact dollars."""
    once = orders.dropDuplicates(["id"])
    out = once.groupBy(F.col("store_id").alias("location_id"),
                       month_start_date("ordered_at").alias("revenue_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer").alias("customers"),
        _dollar_sum("subtotal").alias("subtotal"),
        _dollar_sum("tax_paid").alias("tax_paid"),
        _dollar_sum("order_total").alias("order_total"),
    )
    return out.withColumn("avg_order_total",
                          (F.col("order_total") / F.col("orders")).cast("double"))


def customer_value_scores(orders: DataFrame) -> DataFrame:
    """Customers rated from 1 to 5 by how recently, how often and for how much they ordered."""
    once = orders.where(F.col("customer").isNotNull()).dropDuplicates(["id"])
    customers = once.groupBy(F.col("customer").alias("customer_id")).agg(
        F.max("ordered_at").alias("last_ordered_at"), F.count(F.lit(1)).alias("orders"),
        _dollar_sum("order_total").alias("spend"))
    return share_scores(customers, {"last_ordered_at": "recency_score", "orders": "frequency_score",
                                    "spend": "spend_score"})


def apply_order_changes(changes: DataFrame, table: str) -> DataFrame:
    """Bring the stored order table up to date with one delivery and return it.

    A delivery has the columns of the orders and ``withdrawn``; a withdrawn order may lack
    all values but its id.
    """
    return merge_rows(changes, table, "id", F.date_format("ordered_at", "yyyy-MM"), "withdrawn")
