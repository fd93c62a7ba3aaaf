"""Column expressions used by the models.

All are built-in Spark expressions, so they run inside whole-stage codegen and
never leave the JVM.  Each takes and returns a :class:`~pyspark.sql.Column`
(or column names) and can be used in ``select``, ``where`` and ``agg``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Text that stands for NULL inside a hashed key, so the key itself is never
# NULL.  It must equal the value used by the warehouse models whose keys we
# reproduce.
SURROGATE_KEY_NULL = "_dbt_utils_surrogate_key_null_"

# Labels of the trip-record payment codes (star-schema vocabulary).
PAYMENT_DESCRIPTIONS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    6: "Voided trip",
}
PAYMENT_UNKNOWN = "Unknown"

# Names of the trip-record vendors.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies, LLC",
    2: "VeriFone Inc.",
}
VENDOR_UNKNOWN = "Unknown"

# Payment lookup seed of the incremental pipeline: code and label.
PAYMENT_LOOKUP_ROWS = [
    (0, "flex_fare"),
    (1, "credit_card"),
    (2, "cash"),
    (3, "no_charge"),
    (4, "dispute"),
    (5, "unknown"),
    (6, "voided_trip"),
]

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col(c: ColumnLike) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value) -> Column:
    """A literal for comparing with zoneless timestamps and dates.

    A ``datetime`` becomes a ``timestamp_ntz`` built from its text, so the
    value never passes through the Python process's or the session's time
    zone; a ``date`` stays a date; text is cast to ``timestamp_ntz``.
    """
    if isinstance(value, dt.datetime):
        return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    if isinstance(value, dt.date):
        return F.lit(value)
    if isinstance(value, str):
        return F.lit(value).cast("timestamp_ntz")
    return F.lit(value)


def surrogate_key(columns: Iterable[ColumnLike]) -> Column:
    """Never-NULL MD5 key over the text forms of the columns joined by ``-``.

    A NULL part is written as :data:`SURROGATE_KEY_NULL`.  Text forms are
    Spark's casts: integers in plain decimal, decimals with all their scale
    digits, timestamps as ``yyyy-MM-dd HH:mm:ss[.fraction]``.
    """
    parts = [F.coalesce(col(c).cast("string"), F.lit(SURROGATE_KEY_NULL)) for c in columns]
    return F.md5(F.concat_ws("-", *parts))


def strict_surrogate_key(columns: Iterable[ColumnLike]) -> Column:
    """MD5 key over the columns joined by ``||``; NULL when any part is NULL."""
    parts: list[Column] = []
    for i, c in enumerate(columns):
        if i:
            parts.append(F.lit("||"))
        parts.append(col(c).cast("string"))
    return F.md5(F.concat(*parts))


def cents_to_dollars(c: ColumnLike, scale: int = 2) -> Column:
    """Integer cents as exact ``decimal(16, 2)`` dollars."""
    return (col(c).cast("decimal(20,0)") / F.lit(100)).cast(f"decimal(16,{scale})")


def safe_divide(numerator: ColumnLike, denominator: ColumnLike, default=0) -> Column:
    """Quotient, or ``default`` when the divisor is 0 or either side is NULL.

    ``default=None`` gives the bare form, NULL in those cases.
    """
    quotient = F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))
    if default is None:
        return quotient
    return F.coalesce(quotient, F.lit(default).cast("double"))


def _code_label(c: ColumnLike, labels: dict[int, str], otherwise: str) -> Column:
    code = col(c)
    expr = None
    for value, label in labels.items():
        expr = F.when(code == value, label) if expr is None else expr.when(code == value, label)
    return expr.otherwise(otherwise)


def payment_description(c: ColumnLike) -> Column:
    """Payment code to its label; every other code and NULL is ``Unknown``."""
    return _code_label(c, PAYMENT_DESCRIPTIONS, PAYMENT_UNKNOWN)


def vendor_name(c: ColumnLike) -> Column:
    """Vendor id to its name; every other id and NULL is ``Unknown``."""
    return _code_label(c, VENDOR_NAMES, VENDOR_UNKNOWN)


def base_id(c: ColumnLike) -> Column:
    """Short id derived from a dispatching base number such as ``B02682``.

    ``n`` is the integer in characters 2 to 11.  The prefix is ``s/`` when
    ``n`` is divisible by 7, else ``a/`` when divisible by 3, else ``e/``; then
    comes ``n`` in lower-case hex, padded with ``0`` to 3 characters and cut to
    3 when longer.  A NULL or non-numeric number gives NULL.
    """
    n = F.trim(F.substring(col(c), 2, 10)).try_cast("long")
    prefix = F.when(n % 7 == 0, "s/").when(n % 3 == 0, "a/").otherwise("e/")
    return F.concat(prefix, F.lpad(F.lower(F.hex(n)), 3, "0"))


def clean_text(c: ColumnLike, trim: bool = True, upper: bool = False,
               blank_to_null: bool = False) -> Column:
    """Trim surrounding white space, upper-case and turn empty text into NULL."""
    out = col(c)
    if trim:
        out = F.btrim(out, F.lit(" \t\n\x0b\x0c\r"))
    if upper:
        out = F.upper(out)
    if blank_to_null:
        out = F.nullif(out, F.lit(""))
    return out


def null_fallback(*cols: ColumnLike) -> Column:
    """First non-NULL value."""
    return F.coalesce(*[col(c) for c in cols])


def to_day(c: ColumnLike) -> Column:
    """Timestamp or ISO text to its calendar date."""
    return F.to_date(col(c))


def safe_parse_date(c: ColumnLike, fmt: str = "yyyy-M-d") -> Column:
    """Year-month-day text to a date; impossible dates and other layouts are NULL."""
    return F.try_to_date(col(c), fmt)


def month_start(c: ColumnLike) -> Column:
    """Midnight of the first day of the month, as a zoneless timestamp."""
    return F.trunc(col(c).cast("date"), "month").cast("timestamp_ntz")


def month_start_date(c: ColumnLike) -> Column:
    """First day of the month, as a date."""
    return F.trunc(col(c).cast("date"), "month")


def week_start(c: ColumnLike) -> Column:
    """The Monday on or before the date."""
    return F.trunc(col(c).cast("date"), "week")


def epoch_millis(c: ColumnLike) -> Column:
    """Whole milliseconds since 1970-01-01 of a wall-clock timestamp read as UTC.

    Computed on the zoneless value, so it does not depend on the session time
    zone; the sub-millisecond part is dropped toward the earlier instant.
    """
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), col(c).cast("timestamp_ntz"))
    return ((micros - F.pmod(micros, F.lit(1000))) / F.lit(1000)).cast("long")


def encode_json(df_columns: Iterable[ColumnLike]) -> Column:
    """One JSON object per row over the given columns; NULL fields are written as null."""
    return F.to_json(F.struct(*[col(c) for c in df_columns]), {"ignoreNullFields": "false"})


def decode_json(c: ColumnLike, schema, mode: str = "FAILFAST") -> Column:
    """UTF-8 JSON bytes or text to a struct; a malformed record fails by default."""
    return F.from_json(col(c).cast("string"), schema, {"mode": mode})
