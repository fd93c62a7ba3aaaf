"""Every job with an expected-result SQL statement beside it must equal that
statement's result, computed by DuckDB over the same tables."""

from __future__ import annotations

import importlib
import os

import pytest

from compare import assert_same, duckdb_over

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
                       "quarry", "jobs", "sql")
ORDERED = {"trips_count_by_zone": "count", "fare_sum_by_vendor": "total",
           "top_trips_by_total": "total_amount"}


def _job(name):
    for module in ("taxi", "football", "shop", "streams", "profile"):
        mod = importlib.import_module(f"quarry.jobs.{module}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


# Jobs whose result leaves a choice open (which of several rows sharing a key
# is kept) and whose SQL states one particular choice.
OPEN_CHOICE: set[str] = set()

NAMES = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_expected_sql(spark, sf_medium, name):
    _check(spark, sf_medium, name)


@pytest.mark.parametrize("name", sorted(set(NAMES) - OPEN_CHOICE))
def test_job_matches_expected_sql_on_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)


def _check(spark, data_dir, name):
    sql = open(os.path.join(SQL_DIR, f"{name}.sql")).read()
    df = _job(name)(spark, data_dir)
    assert_same(df, duckdb_over(data_dir), sql, ORDERED.get(name))
