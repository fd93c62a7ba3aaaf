"""Quality rules for documents, run as a short-circuit cascade.

A document is kept when no rule rejects it.  Rules differ in cost and in how much
they reject, so :func:`order_rules` measures both on a sample and puts first the
rules that reject most per second; :func:`keeps` then tests a text rule by rule
and stops at the first rejection.  The order changes the cost only, never the
verdict.  All measures are built-in column expressions.

A NULL or blank text has no words and is rejected for that.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import WHITE_SPACE, bind, lines, without, words

SYMBOLS = "#*$%&|<>"
WINDOW = 8


def _repeated_words(word: Column) -> Column:
    """Words inside windows of eight words that occur at least twice in the text."""
    starts = F.sequence(F.lit(1), F.size(word) - (WINDOW - 1))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(word, i, WINDOW)))
    return F.when(F.size(word) < WINDOW, 0).otherwise(
        bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0)
             .otherwise(_covered(h)))).cast("long")


def _covered(windows: Column) -> Column:
    """Length of the union of all windows whose hash occurs more than once."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = bind(placed, lambda p: F.filter(
        p, lambda x, j: (x["h"] == F.get(p, j - 1)["h"]) | (x["h"] == F.get(p, j + 1)["h"])))
    starts = F.array_sort(F.transform(repeated, lambda x: x["i"]))
    # Each window adds what lies before the next one starts; the last adds all of its words.
    return bind(starts, lambda s: F.aggregate(
        F.transform(s, lambda x, j: F.least(F.lit(WINDOW), F.get(s, j + 1) - x)),
        F.lit(0), lambda total, n: total + n))


def _stutters(word: Column) -> Column:
    """Words equal to the one before them."""
    return F.size(F.filter(word, lambda w, i: w == F.get(word, i - 1))).cast("long")


def word_counts(text: Column) -> Column:
    """A struct of ``n_words, n_repeat_words, n_stutters``, from one split of the text."""
    return bind(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words"),
        _stutters(w).alias("n_stutters")))


def _repeated_lines(text: Column) -> Column:
    with_words = F.filter(lines(text), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    return bind(with_words, lambda x: F.size(x) - F.size(F.array_distinct(x)))


#: What rules may look at, as expressions over the text.
MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda t: F.size(words(t)).cast("long"),
    "n_repeat_words": lambda t: bind(words(t), _repeated_words),
    "n_stutters": lambda t: bind(words(t), _stutters),
    "word_chars": lambda t: F.char_length(without(F.coalesce(t, F.lit("")), WHITE_SPACE)).cast("long"),
    "n_symbols": lambda t: (F.char_length(F.coalesce(t, F.lit("")))
                            - F.char_length(without(F.coalesce(t, F.lit("")), SYMBOLS))).cast("long"),
    "n_dup_lines": lambda t: _repeated_lines(t).cast("long"),
    "n_lines": lambda t: F.size(lines(t)).cast("long"),
    "n_capitals": lambda t: F.regexp_count(F.coalesce(t, F.lit("")), F.lit("\\p{Lu}")).cast("long"),
}


@dataclass(frozen=True)
class Rule:
    """A named test over measures that is true for documents to reject."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


#: Too few words, or too many of them in repeated passages.
BASE_RULES = (
    Rule("few_words", lambda m: m["n_words"] < 20),
    Rule("repeated_passages", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
)
#: Marks between words, shouting, stuttering, repeated lines, words of unusual mean length.
FORM_RULES = (
    Rule("symbols", lambda m: 5 * m["n_symbols"] > m["n_words"]),
    Rule("capitals", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
    Rule("stutters", lambda m: 5 * m["n_stutters"] > m["n_words"]),
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule("word_length", lambda m: (m["word_chars"] < 2 * m["n_words"])
         | (m["word_chars"] > 20 * m["n_words"])),
)
RULES = BASE_RULES + FORM_RULES


class _Measured(Mapping):
    """Measures of a text column, each built when a rule asks for it."""

    def __init__(self, text: Column):
        self._text = text

    def __getitem__(self, name: str) -> Column:
        return MEASURES[name](self._text)

    def __iter__(self):
        return iter(MEASURES)

    def __len__(self) -> int:
        return len(MEASURES)


def order_rules(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES,
                sample_rows: int = 500, sample_chars: int = 20_000) -> list[Rule]:
    """The rules, those that reject most documents per second of work first.

    Cost and selectivity are measured on the first ``sample_rows`` documents that have at
    most ``sample_chars`` characters, so no more of the table is read than holds them.  An
    empty sample leaves the given order.
    """
    few = (docs.select(F.col(text).alias("text")).where(F.char_length("text") <= sample_chars)
           .limit(sample_rows).collect())
    if not few:
        return list(rules)
    sample = docs.sparkSession.createDataFrame(few, "text string")
    gain = {}
    for rule in rules:
        start = time.perf_counter()
        hits = sample.agg(F.count_if(rule.rejects(_Measured(F.col("text"))))).first()[0]
        gain[rule.name] = hits / (time.perf_counter() - start)
    return sorted(rules, key=lambda r: -gain[r.name])


def keeps(rules: Sequence[Rule], measures: Mapping[str, Column]) -> Column:
    """True when no rule rejects; a rule is evaluated only if all before it passed."""
    verdict = F.when(F.lit(False), False)
    for rule in rules:
        verdict = verdict.when(rule.rejects(measures), False)
    return verdict.otherwise(True)


def keep_good(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` that every rule accepts, with all their columns."""
    ordered = order_rules(docs, text, rules)
    return docs.where(keeps(ordered, _Measured(F.col(text))))


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures and verdict of every document, rejected ones included.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept``.  Repeated rows are judged each for itself.
    """
    ordered = order_rules(docs, text, FORM_RULES)
    t = F.col(text)
    names = ("word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_capitals")
    measured = docs.select(F.col(doc_id).alias("doc_id"), word_counts(t).alias("counts"),
                           *(MEASURES[m](t).alias(m) for m in names))
    m = {name: F.col(name) for name in names}
    m |= {name: F.col("counts")[name] for name in ("n_words", "n_repeat_words", "n_stutters")}
    failed = ~keeps(BASE_RULES, m)
    return measured.select(
        "doc_id", m["n_words"].alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
        m["n_repeat_words"].alias("n_repeat_words"), failed.alias("base_failed"),
        (~failed & keeps(ordered, m)).alias("kept"))
