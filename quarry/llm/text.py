"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space and the control characters from tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITE_SPACE_RUN = "[ \\t-\\r]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words between white space, in order; none for a blank or NULL text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return bind(F.split(trimmed, WHITE_SPACE_RUN),
                lambda w: F.when(w[0] == "", F.slice(w, 1, 0)).otherwise(w))


def lines(text: Column) -> Column:
    """The lines between line feeds; a NULL or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def without(text: Column, characters: str) -> Column:
    """``text`` less every occurrence of the given characters."""
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text
