"""Projections, filters, casts, sorts and set operations.

Each function maps DataFrames to a DataFrame and triggers no Spark action, so
Catalyst sees one plan: filters are pushed into the Parquet scan and unused
columns are pruned no matter in which order the calls are chained.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.scalar import ColumnLike, col, ntz_literal, safe_parse_date

WHOLE_NUMBER = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


# -- projections --------------------------------------------------------------

def select_rename(df: DataFrame, mapping: Mapping[str, ColumnLike] | Sequence[str],
                  drop: Iterable[str] = ()) -> DataFrame:
    """Select and alias columns.

    ``mapping`` maps each output name to a source column or expression; a
    plain list keeps names.  ``drop`` removes columns from the remaining set,
    like ``SELECT * EXCEPT``; use it with an empty mapping to keep all others.
    """
    if not mapping:
        return df.drop(*drop)
    if isinstance(mapping, Mapping):
        cols = [col(src).alias(out) for out, src in mapping.items()]
    else:
        cols = [F.col(c) for c in mapping]
    out = df.select(*cols)
    return out.drop(*drop) if drop else out


def rename_present(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns that exist; keep all others unchanged."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Strict casts (a malformed value fails the query), in one projection."""
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c)
                       for c in df.columns])


def safe_cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Casts where a malformed value becomes NULL, in one projection.

    Whole-number targets accept only whole numbers written as text (``'1.0'`` is
    NULL); other numeric targets accept decimal numbers, but not what a cast would
    also take for one, such as ``'NaN'``, ``'Infinity'`` and ``'1.5d'``.
    """
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}

    def safe(c: str) -> Column:
        target = T._parse_datatype_string(types[c])
        value = F.col(c).try_cast(target)
        if c not in texts or not isinstance(target, T.NumericType):
            return value
        pattern = WHOLE_NUMBER if isinstance(target, T.IntegralType) else DECIMAL_NUMBER
        return F.when(F.col(c).rlike(pattern), value)

    return df.select(*[safe(c).alias(c) if c in types else F.col(c) for c in df.columns])


def add_constants(df: DataFrame, **values) -> DataFrame:
    """Add literal columns (tags, defaults, load time); Columns are used as given."""
    return df.withColumns({k: v if isinstance(v, Column) else F.lit(v) for k, v in values.items()})


def boolean_flags(df: DataFrame, null_as_false: bool = True, **predicates: Column) -> DataFrame:
    """Store predicates as boolean columns; NULL becomes false unless asked not to."""
    return df.withColumns({
        name: F.coalesce(p, F.lit(False)) if null_as_false else p
        for name, p in predicates.items()
    })


# -- filters ------------------------------------------------------------------

def filter_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows where every listed column is non-NULL (NaN is kept)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def date_range(df: DataFrame, column: str, start, end) -> DataFrame:
    """Half-open window ``start <= column < end``."""
    c = F.col(column)
    return df.where((c >= ntz_literal(start)) & (c < ntz_literal(end)))


def recent_records(df: DataFrame, column: str, days: int = 7,
                   as_of: dt.date | None = None) -> DataFrame:
    """Rows with ``column >= as_of - days`` (midnight).  No upper bound.

    ``as_of`` defaults to the current date.
    """
    today = F.current_date() if as_of is None else F.lit(as_of)
    bound = F.date_sub(today, days).cast("timestamp_ntz")
    return df.where(F.col(column) >= bound)


def in_list(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose column equals one of the values exactly; NULL never matches."""
    return df.where(F.col(column).isin(list(values)))


def drop_unparseable(df: DataFrame, column: str, fmt: str = "yyyy-M-d") -> DataFrame:
    """Drop rows whose date text is NULL or does not parse."""
    return df.where(safe_parse_date(column, fmt).isNotNull())


# -- sorts and limits -----------------------------------------------------------

def top_n(df: DataFrame, column: str, n: int = 10) -> DataFrame:
    """The n whole rows with the greatest value, NULLs last.

    Spark plans this as a per-task top-n followed by one small merge
    (``TakeOrderedAndProject``), never a full sort.
    """
    return df.orderBy(F.desc_nulls_last(column)).limit(n)


def sort_desc(df: DataFrame, column: str) -> DataFrame:
    """Global descending sort, NULLs last."""
    return df.orderBy(F.desc_nulls_last(column))


def head_rows(df: DataFrame, n: int) -> DataFrame:
    """Any n rows; only the count is deterministic."""
    return df.limit(n)


# -- set operations -------------------------------------------------------------

def union_all(*frames: DataFrame) -> DataFrame:
    """Positional union that keeps duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out


def union_common(frames: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union on the columns every input has, in the first input's order, with
    each input tagged by its key in ``tag_column``."""
    items = list(frames.items())
    common = [c for c in items[0][1].columns if all(c in f.columns for _, f in items[1:])]
    parts = [f.select(*common, F.lit(tag).alias(tag_column)) for tag, f in items]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Union by column name keeping every column; gaps are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
