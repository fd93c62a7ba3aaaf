"""What a build reports, and where jobs may store their tables."""

import logging
from types import SimpleNamespace

import pytest

from quarry.jobs import shop
from quarry.operators import quality as Q
from quarry.plans import builds
from quarry.session import shared_root


def test_a_build_logs_failures_warnings_and_skipped_models(spark, caplog):
    rows = spark.createDataFrame([(1, None), (1, "a")], "id int, name string")
    run = builds._Runner()
    run.step("people", [], lambda: rows, [Q.not_null("name"), Q.accepted_values("id", [2], level=Q.WARN)])
    run.step("report", ["people"], lambda: rows)
    with caplog.at_level(logging.WARNING, logger="quarry.plans.builds"):
        result = run.finish()
    assert result.skipped == ["report"]
    assert [(r.levelname, r.args[0]) for r in caplog.records] == [
        ("ERROR", "people"), ("WARNING", "people"), ("WARNING", "report")]


def test_the_shop_build_reports_orders_of_unknown_customers(spark, sf_small, scratch):
    tables = {n: shop.read_shop(spark, sf_small, f"shop_{n}")
              for n in ("customers", "orders", "order_items", "products", "supplies")}
    known = spark.createDataFrame(tables["customers"].limit(1).collect(), tables["customers"].schema)
    unknown = tables["orders"].join(known, tables["orders"]["customer"] == known["ID"], "left_anti")
    want = unknown.where("customer IS NOT NULL").count()
    result = builds.shop_marts_build(*(tables | {"customers": known}).values(), root=f"file://{scratch}")
    found = {r["check_name"]: r["violations"] for r in result.checks}
    assert len(found) == 25
    assert found["orders:customer_id:relationship"] == want > 0


@pytest.mark.parametrize("master, warehouse, fine", [
    ("local[2]", "file:/data/warehouse", True),
    ("spark://host:7077", "hdfs://store/warehouse", True),
    ("spark://host:7077", "file:/data/warehouse", False),
])
def test_a_cluster_needs_a_shared_folder(master, warehouse, fine):
    unset = SimpleNamespace(getCheckpointDir=lambda: SimpleNamespace(isDefined=lambda: False))
    session = SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, *default: {"spark.sql.warehouse.dir": warehouse}.get(key, *default)),
        sparkContext=SimpleNamespace(master=master, _jsc=SimpleNamespace(sc=lambda: unset)))
    if fine:
        assert shared_root(session) == warehouse
    else:
        with pytest.raises(ValueError, match="shared folder"):
            shared_root(session)
