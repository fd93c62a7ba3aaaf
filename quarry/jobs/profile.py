"""Profile of the raw tables before they are modelled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.profile import profile_tables
from quarry.session import prepare
from quarry.sources.files import read_table

SOURCES = ("yellow_trips", "green_trips", "fhv_trips", "taxi_zones", "plays_raw", "roster", "team_seasons",
           "shop_customers", "shop_orders", "shop_order_items", "shop_products", "shop_supplies", "shop_stores",
           "contacts")


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs, blanks, distinct values and range of every column of every raw table."""
    prepare(spark)
    return profile_tables({name: read_table(spark, data_dir, name) for name in SOURCES})
