"""Left outer equi-joins used by the models.

Small lookups (zones, payment codes, products, supplies, team seasons) are
broadcast only after their size has been checked: :func:`bounded_broadcast`
uses a row bound the optimizer proves, else fetches at most ``max_rows + 1`` rows
of the lookup.  A lookup over the bound is joined by a shuffle, where adaptive
execution splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookups up to this many rows are broadcast to every task.
DEFAULT_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for a broadcast if it has at most ``max_rows`` rows, else for a
    shuffle join.

    A row bound stated by the optimized plan (rows given inline, a limit, a global
    aggregate) needs no job.  Otherwise at most ``max_rows + 1`` rows are fetched, and if
    that is all there are, these very rows are broadcast, so a lookup is computed once
    however often it is joined.  The planned size in bytes proves nothing, as it is that of
    compressed files; an oversized side is therefore kept from Spark's own broadcast
    threshold too.
    """
    known = df._jdf.queryExecution().optimizedPlan().maxRows()
    if known.isDefined() and known.get() <= max_rows:
        return F.broadcast(df)
    rows = df.limit(max_rows + 1).toArrow()
    if rows.num_rows > max_rows:
        return df.hint("merge")
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def lookup_join(fact: DataFrame, lookup: DataFrame, on: Sequence[str] | Column,
                max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Decode codes through a lookup; unknown or NULL codes keep their row."""
    return fact.join(bounded_broadcast(lookup, max_rows), on, "left")


def role_join(fact: DataFrame, dim: DataFrame, roles: Mapping[str, Mapping[str, str]],
              fact_keys: Mapping[str, Sequence[str]], dim_keys: Sequence[str],
              max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join one dimension once per role.

    ``roles`` maps a role prefix to ``{dim column: output name}``;
    ``fact_keys[role]`` lists the fact columns matched, in order, to
    ``dim_keys``.  Every role is a left join, so a miss keeps the fact row with
    NULL attributes and several matches repeat it.
    """
    small = bounded_broadcast(dim, max_rows)
    out = fact
    for role, attrs in roles.items():
        key_alias = [f"__{role}_k{i}" for i in range(len(dim_keys))]
        side = small.select(*[F.col(k).alias(a) for k, a in zip(dim_keys, key_alias)],
                            *[F.col(c).alias(o) for c, o in attrs.items()])
        cond = None
        for fk, ka in zip(fact_keys[role], key_alias):
            term = out[fk] == side[ka]
            cond = term if cond is None else cond & term
        out = out.join(side, cond, "left").drop(*key_alias)
    return out


def summary_join(parent: DataFrame, child: DataFrame, key: str | Sequence[str],
                 aggs: Sequence[Column]) -> DataFrame:
    """Aggregate the child per key, then attach it; a parent without children
    gets NULL measures.

    The child is reduced to one row per key before the join, so the join
    cannot fan out and the child's partial aggregate runs map-side.
    """
    keys = [key] if isinstance(key, str) else list(key)
    summary = child.groupBy(*keys).agg(*aggs)
    return parent.join(summary, keys, "left")


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, Sequence[str] | Column]],
              max_rows: int | None = None) -> DataFrame:
    """Chain left joins on different keys.

    With ``max_rows`` each dimension is broadcast when its size allows; without
    it the planner and adaptive execution choose each join strategy.
    """
    out = fact
    for dim, on in dims:
        side = bounded_broadcast(dim, max_rows) if max_rows else dim
        out = out.join(side, on, "left")
    return out


def unique_lookup_join(fact: DataFrame, dim: DataFrame, fact_keys: Sequence[str],
                       dim_keys: Sequence[str], value: str, output: str, fallback: str,
                       max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Attach one dimension value per key without fan-out.

    The dimension is collapsed to one row per non-NULL key (the smallest value
    wins), then left-joined; a miss falls back to the fact column ``fallback``.
    """
    alias = [f"__u{i}" for i in range(len(dim_keys))]
    cond_nonnull = F.lit(True)
    for k in dim_keys:
        cond_nonnull = cond_nonnull & F.col(k).isNotNull()
    collapsed = (dim.where(cond_nonnull)
                 .groupBy(*[F.col(k).alias(a) for k, a in zip(dim_keys, alias)])
                 .agg(F.min(value).alias("__uvalue")))
    collapsed = bounded_broadcast(collapsed, max_rows)
    cond = None
    for fk, a in zip(fact_keys, alias):
        term = fact[fk] == collapsed[a]
        cond = term if cond is None else cond & term
    joined = fact.join(collapsed, cond, "left")
    return (joined.withColumn(output, F.coalesce(F.col("__uvalue"), F.col(fallback)))
            .drop("__uvalue", *alias))
