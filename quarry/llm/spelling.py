"""Spelling variants: rare words that differ from a frequent one by a single letter.

Two words are near if one inserted, deleted or replaced code point turns one into the
other.  Exactly then their common prefix and common suffix together reach the longer
word's length less one, which is checked for whole blocks of words at once on padded
matrices of code points.

Blocks hold only words that can be near.  A single edit leaves either the first half of
the shorter word or the rest of it as it was, so each word is dealt to the groups of its
first halves and of its last halves.  A group of more than ``block_rows`` words is cut
into blocks, and every pair of its blocks becomes a task of its own.  A pair of words is
reported by one group only: that of the shared first half, else that of the shared rest.

A word without a near word that is ``min_ratio`` times as frequent has no form and is its
own root.  Counts rise along a chain of forms, so chains end.  NULL and empty texts hold
no word; repeated rows count each time; an empty table gives no words.  Columns other
than the named ones are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored

#: Latin letters, with the accented ones of the first 256 code points.
LETTERS = "A-Za-zÀ-ÿ"
#: Words compared with each other at a time.
TILE = 256
#: Distinct words held while counting before they are passed on.
HELD_WORDS = 200_000


def word_counts(docs: DataFrame, text: str = "text", min_chars: int = 7) -> DataFrame:
    """``word, n`` of all runs of at least ``min_chars`` letters, with A-Z in lower case."""
    run_of_letters = re.compile(f"[{LETTERS}]{{{min_chars},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                   names=["word", "n"])

        found: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                found.update(run_of_letters.findall((value.as_py() or "").encode().lower().decode()))
                if len(found) > HELD_WORDS:
                    yield counted()
                    found.clear()
        yield counted()

    return (docs.select(F.col(text).alias("text")).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _matrix(words: list[str]) -> np.ndarray:
    """Code points of the words, one row each, padded with zeros."""
    width = max(map(len, words))
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)


def _common(a: np.ndarray, b: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each row of ``a`` and each of ``b``; 0 where not ``wanted``."""
    same, length = wanted.copy(), np.zeros(wanted.shape, np.int32)
    for column in range(a.shape[1]):
        same &= a[:, None, column] == b[None, :, column]
        if not same.any():
            break
        length += same
    return length


def near_pairs(words: list[str], group: np.ndarray, block: np.ndarray, across: np.ndarray,
               shorter: int, by_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of near words among distinct ``words`` of ``shorter`` or ``shorter + 1`` letters.

    Rows of one ``group`` lie together.  Where ``across``, only words of different
    ``block`` are compared.  ``by_start`` tells groups of equal first halves from the others.
    """
    ahead, back = _matrix(words), _matrix([w[::-1] for w in words])
    length = np.array([len(w) for w in words])
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in range(0, len(words), TILE):
        a = slice(i, i + TILE)
        for j in range(i, len(words), TILE):
            b = slice(j, j + TILE)
            if group[j] != group[a][-1] and j > i:
                break
            wanted = ((group[a, None] == group[None, b]) & (np.minimum(length[a, None], length[None, b]) == shorter)
                      & (~across[a, None] | (block[a, None] != block[None, b])))
            if i == j:
                wanted = np.triu(wanted, 1)
            if not wanted.any():
                continue
            prefix = _common(ahead[a], ahead[b], wanted)
            wanted &= by_start[a, None] | (prefix < shorter // 2)
            suffix = _common(back[a], back[b], wanted)
            x, y = np.nonzero(wanted & (prefix + suffix >= np.maximum(length[a, None], length[None, b]) - 1))
            left.append(x + i)
            right.append(y + j)
    return np.concatenate(left), np.concatenate(right)


def _near_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within each group of rows; groups lie together, those of equal ``shorter`` too."""

    def near(table: pa.Table) -> Iterator[pa.RecordBatch]:
        shorter = table.column("shorter").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(shorter)) + 1), len(shorter)]
        for first, end in zip(edges, edges[1:]):
            part = table.slice(first, end - first)
            words, n = part.column("word").to_pylist(), part.column("n").to_numpy()
            a, b = near_pairs(words, part.column("group_no").to_numpy(), part.column("block").to_numpy(),
                              part.column("across").to_numpy(), int(shorter[first]),
                              part.column("by_start").to_numpy())
            a, b = np.concatenate([a, b]), np.concatenate([b, a])
            word = pa.array(words, pa.string())
            yield pa.record_batch([word.take(pa.array(a)), word.take(pa.array(b)), pa.array(n[b])],
                                  names=["word", "near", "near_n"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        table = pa.Table.from_batches(held)
        keys = [table.column(c).to_numpy() for c in ("shorter", "group_no")]
        before = np.flatnonzero((keys[0] != keys[0][-1]) | (keys[1] != keys[1][-1]))
        if len(before):
            cut = int(before[-1]) + 1  # the last group may go on
            yield from near(table.slice(0, cut))
            held = table.slice(cut).combine_chunks().to_batches()
    if held:
        yield from near(pa.Table.from_batches(held))


def near_words(words: DataFrame, block_rows: int = 4096) -> DataFrame:
    """``word, near, near_n`` for every ordered pair of near words of ``words`` (``word, n``)."""
    size = F.char_length("word")
    groups = []
    for shorter in (size - 1, size):
        half = F.floor(shorter / 2).cast("int")
        for by_start, part in ((True, F.left("word", half)), (False, F.right("word", shorter - half))):
            groups.append(F.struct(shorter.alias("shorter"), F.lit(by_start).alias("by_start"),
                                   F.xxhash64(shorter, F.lit(by_start), part).alias("bucket")))
    dealt = words.select("word", "n", F.explode(F.array(*groups)).alias("g")).select("word", "n", "g.*")

    large = (dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > block_rows)
             .select("bucket", F.ceil(F.col("rows") / block_rows).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("word"), F.coalesce("blocks", F.lit(1))).cast("int")
    others = F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)
    tiles = (dealt.join(large, "bucket", "left").withColumn("block", block)
             .withColumn("other", F.explode(others))
             .withColumn("across", F.col("block") != F.col("other"))
             .withColumn("group_no", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other"))))
    return (tiles.select("shorter", "group_no", "by_start", "block", "across", "word", "n")
            .repartition("group_no").sortWithinPartitions("shorter", "group_no")
            .mapInArrow(_near_in_batches, "word string, near string, near_n long"))


def variants(words: DataFrame, min_ratio: int = 10, block_rows: int = 4096) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each of the distinct ``words`` (``word, n``).

    ``form`` is the near word with the largest count, if that is at least ``min_ratio``
    times the word's own; of equals, the first in code-point order.  ``root`` is where
    following forms ends.
    """
    if min_ratio < 2:
        raise ValueError("forms must be more frequent than their variants")
    words = stored(words.select("word", "n"), "words")
    best = near_words(words, block_rows).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    follows = -F.col("best.n") >= min_ratio * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(follows, F.col("best.near")).alias("form"),
        F.when(follows, -F.col("best.n")).alias("form_n")), "word-forms")

    # Each pass doubles the steps followed, and a chain has as many steps as its counts have digits.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(roots.join(onward, "root", "left").select("word", "root", "next"), "word-roots")
        roots = step.select("word", F.coalesce("next", "root").alias("root"))
        if not step.where("next is not null").head(1):
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
