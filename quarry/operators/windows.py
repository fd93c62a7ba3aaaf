"""Row-number based deduplication and sequencing.

Keeping the first row per key is written as ``row_number() == 1``; Spark
plans it with ``WindowGroupLimit`` on both sides of the shuffle, so each task
forwards at most one row per key and a hot key never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.scalar import ColumnLike, col
from quarry.sources.sinks import store_once

_RN = "__row_number"


def keep_first(df: DataFrame, keys: Sequence[ColumnLike], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` and drop the helper column.

    ``order`` should end with enough tie-break columns to make the choice
    deterministic.
    """
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def deduplicate(df: DataFrame, partition_column: str | Sequence[str], order_column: str) -> DataFrame:
    """Keep the row with the greatest order value per key.

    Ties on the order value are broken by the remaining columns, so the result
    is one of the rows the SQL form could give, chosen deterministically.
    """
    keys = [partition_column] if isinstance(partition_column, str) else list(partition_column)
    rest = [F.asc_nulls_last(c) for c in df.columns if c not in keys and c != order_column]
    return keep_first(df, keys, [F.desc_nulls_last(order_column), *rest])


def latest_load(df: DataFrame, keys: Sequence[str], loaded_at: str,
                tie_break: Sequence[Column] = ()) -> DataFrame:
    """Keep the newest load of each composite key."""
    return keep_first(df, keys, [F.desc_nulls_last(loaded_at), *tie_break])


def first_per_key(df: DataFrame, key: ColumnLike, order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key in ascending order."""
    return keep_first(df, [key], order)


def sequence_number(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Number each key's rows 1..n in the given order and keep them all.

    Rows are sorted into ranges of about equal size over all of ``keys`` and ``order``, so
    neither a key that holds most rows nor one busy date of it comes to one task.  Each
    range is numbered on its own; a key that began in earlier ranges continues from its
    rows there.  That can only be the first key of a range, so these offsets are at most
    one row per range and are sent to every task.

    The ranges are stored in the shared folder, so that the counts and the numbers rest on
    the same ones even if an executor is lost.  ``order`` should end with columns that tell
    rows apart; rows equal in all of them are numbered in either order.
    """
    ranges = store_once(df.repartitionByRange(*[F.asc_nulls_first(k) for k in keys], *order)
                        .withColumn("__range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranges.groupBy(*keys, "__range").agg(F.count(F.lit(1)).alias("__rows"))
               .withColumn("__offset", F.sum("__rows").over(earlier)).where("__offset is not null")
               .select(F.col("__range").alias("__r"), "__offset", *[F.col(k).alias(f"__o_{k}") for k in keys]))
    local = ranges.withColumn(name, F.row_number().over(Window.partitionBy("__range", *keys).orderBy(*order)))
    same = local["__range"] == offsets["__r"]
    for k in keys:
        same &= local[k].eqNullSafe(offsets[f"__o_{k}"])
    number = (F.col(name) + F.coalesce("__offset", F.lit(0))).cast("long")
    return local.join(F.broadcast(offsets), same, "left").select(*df.columns, number.alias(name))


def share_scores(df: DataFrame, scores: dict[str, str], parts: int = 5) -> DataFrame:
    """Rate rows from 1 to ``parts`` by the share of rows with a smaller value.

    ``scores`` maps a value column to the name of its score, which is 1 plus the whole part
    of ``parts * smaller / rows``.  Equal values score alike and the smallest scores 1, as
    does NULL, which counts as a row but is smaller than none.

    Only the ``parts - 1`` values at which the score rises are looked for.  Rows are counted
    per value first, and the counts are added up range by range of the sorted values, so no
    task sorts all of them.
    """
    rows = store_once(df, "scored")
    for column, score in scores.items():
        ranges = store_once(rows.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
                            .repartitionByRange("value").withColumn("range", F.spark_partition_id()), "value-counts")
        known = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
        # One row per range.
        totals = ranges.groupBy("range").agg(F.sum("n").alias("all"), F.sum(known).alias("known"))
        before = totals.select(
            "range", F.sum("all").over(Window.partitionBy()).alias("rows"),
            (F.sum("known").over(Window.orderBy("range")) - F.col("known")).alias("before"))
        up_to = F.sum(known).over(Window.partitionBy("range").orderBy("value"))
        smaller = ranges.join(F.broadcast(before), "range").select(
            "value", "rows", (F.col("before") + up_to - known).alias("smaller"))
        steps = smaller.agg(*[F.min(F.when(F.col("smaller") * parts >= F.col("rows") * k, F.col("value"))).alias(f"__{k}")
                              for k in range(1, parts)])
        reached = sum((F.coalesce(F.col(column) >= F.col(f"__{k}"), F.lit(False)).cast("int") for k in range(1, parts)),
                      F.lit(1))
        rows = rows.join(F.broadcast(steps)).withColumn(score, reached).drop(*steps.columns)
    return rows
