"""Jobs over a seed of networking contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import builds
from quarry.schemas import CONTACTS
from quarry.session import prepare
from quarry.sources.files import load_seed


def contacts_seed_check(spark: SparkSession, csv_path: str) -> DataFrame:
    """Load a contacts seed from CSV and check its required fields and its channels."""
    prepare(spark)
    return builds.contacts_seed_report(load_seed(spark, csv_path, CONTACTS))
