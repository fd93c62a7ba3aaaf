"""Scores of documents under a bigram language model with stupid backoff.

The model is two count tables of the corpus itself.  A word that follows another
scores ``count(both) / count(first)`` if the pair occurs at least ``min_count`` times,
else ``backoff * count(word) / words``.  A document's score is the mean logarithm over
its words.

Every word scores by its own count.  The counts of the ``known_words`` most frequent words
are broadcast.  Rarer words are told apart by a 64-bit hash and counted where their pairs
meet; ``known_words`` changes the way a count is found, not the count.

The documents' pairs are shuffled once and counted where they meet to be scored.  They are
dealt over parts by their words, and the pairs that some documents send to one part travel
as one row of packed numbers.  A pair that holds a rare word goes to the part of that word,
which therefore sees the word's every occurrence; a pair of two rare words goes to both
parts, each of which scores what depends on its own word.  Only a pair with ``pair_rows``
occurrences or more, of which there are few, is counted beforehand and scored without a
shuffle, so that no part is much larger than the others.

A document without words has no score.  Rows that share an id, or have none, are scored
as one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.text import WHITE_SPACE

#: Ids of rare words start here.
RARE_WORD = 1 << 61
#: Spreads the ids of words over all 64 bits.
MIX = -7046029254386353131
#: Words of documents per part, about.
PART_ROWS = 1_000_000
#: Columns of packed numbers.
PACKED = ("doc", "times", "score", "pair", "rare", "beside")


def _normal(text: str) -> Column:
    """The text in lower case without white space around it; NULL if nothing is left."""
    return F.nullif(F.btrim(F.lower(text), F.lit(WHITE_SPACE)), F.lit(""))


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n`` of all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pc.value_counts(pc.ascii_split_whitespace(batch.column(0)).flatten())
            yield pa.record_batch(found.flatten(), names=["word", "n"])

    return stored(docs.select(_normal(text).alias("text")).mapInArrow(run, "word string, n long")
                  .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def _rare_id(word: str) -> int:
    return RARE_WORD | xxhash.xxh64_intdigest(word) >> 3


def _words(texts: pa.Array, place: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of the distinct words; for every word, its place among them and the text it is from."""
    split = pc.ascii_split_whitespace(texts)
    coded = split.flatten().dictionary_encode()
    ids = [place[w] if w in place else _rare_id(w) for w in coded.dictionary.to_pylist()]
    length = np.diff(split.offsets.to_numpy())
    return np.array(ids, np.int64), coded.indices.to_numpy().astype(np.int64), np.repeat(np.arange(len(texts)), length)


def _blocks(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The bytes of the values from each edge to the next."""
    offsets = (edges * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _joined(blocks: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(b.as_buffer(), kind) for b in blocks)])


def _sums(key: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, the place of every key among them, and the sum of each one's times."""
    distinct, place = np.unique(key, return_inverse=True)
    return distinct, place, np.bincount(place, times, len(distinct))


def _frequent_pairs(texts: DataFrame, words: pa.Array, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of these words that occur ``least`` times or more, as numbers in order, and their counts."""
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = pc.ascii_split_whitespace(batch.column(0))
            word = pc.index_in(split.flatten(), shared.value).fill_null(-1).to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(batch)), np.diff(split.offsets.to_numpy()))
            both = (word[:-1] >= 0) & (word[1:] >= 0) & (row[1:] == row[:-1])
            pair, n = np.unique(word[:-1][both] * len(shared.value) + word[1:][both], return_counts=True)
            yield pa.record_batch([pair, n], names=["pair", "n"])

    found = (texts.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= least).orderBy("pair").toArrow())
    return found["pair"].to_numpy(), found["n"].to_numpy()


def score_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", known_words: int = 200_000,
                    min_count: int = 2, backoff: float = 0.4, pair_rows: int = 1_000_000) -> DataFrame:
    """``doc_id, n_words, log_score`` per document.

    Fewer than ``pair_rows`` rows of one pair meet in a task.
    """
    counts = word_counts(docs, text)
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # Words are told apart by the magnitude of their counts, of which there are few.
    magnitude = F.floor(F.log2("n") * 16)
    sizes = dict(counts.where("n > 1").groupBy(magnitude).count().collect())
    least = min((m for m in sizes if sum(k for i, k in sizes.items() if i >= m) <= known_words), default=math.inf)
    known = counts.where((F.col("n") > 1) & (magnitude >= F.lit(least))).toArrow()  # at most known_words rows
    known_word, count = pa.array(known["word"].to_pylist(), pa.string()), known["n"].to_numpy()
    log_total, log_backoff = math.log(max(1, total)), math.log(backoff)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), _normal(text).alias("text"))

    # A pair of known words is the number first * base + second. Its remainder by the number of
    # parts is its part, which depends on both words, and its quotient fits 32 bits.
    parts = 1 + max(total // PART_ROWS, len(count) ** 2 >> 31)
    base = max(1, len(count) + (1 - len(count)) % parts)
    # A pair is no more frequent than its rarer word.
    often = np.flatnonzero(count >= pair_rows)
    frequent, frequent_n = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(often):
        pair, frequent_n = _frequent_pairs(rows.select("text"), known_word.take(pa.array(often)),
                                           max(pair_rows, min_count))
        frequent = often[pair // len(often)] * base + often[pair % len(often)]
    shared = docs.sparkSession.sparkContext.broadcast((known_word, np.log(count), frequent, np.log(frequent_n)))

    def pairs_of_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_word, log_count, frequent, log_frequent = shared.value
        place = {w: i for i, w in enumerate(known_word.to_pylist())}
        for batch in batches:
            doc, no_id = batch.column(0).fill_null(0).to_numpy(), batch.column(0).is_null().to_numpy(False)

            def packed(part: np.ndarray, at: np.ndarray, times: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
                """One row per part; ``at`` is the document of each value."""
                order = np.argsort(part.astype(np.min_scalar_type(parts)), kind="stable")
                part = part[order]
                edges = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
                # The complement, which is negative, marks rows without an id.
                values |= {"doc": doc[at], "times": np.where(no_id[at], ~times, times).astype(np.int32)}
                blocks = {c: _blocks(v[order], edges) for c, v in values.items()}
                none = pa.nulls(len(edges) - 1, pa.binary())
                return pa.record_batch({"part": pa.array(part[edges[:-1]])} | {c: blocks.get(c, none) for c in PACKED})

            ids, word, row = _words(batch.column(1), place)
            size = max(1, len(ids))
            pair = row[1:] * size**2 + word[:-1] * size + word[1:]
            pair, times = np.unique(pair[row[1:] == row[:-1]], return_counts=True)
            at, pair = np.divmod(pair, size**2)
            first, second = (ids[i] for i in np.divmod(pair, size))
            start = np.flatnonzero(np.diff(row, prepend=-1))
            start_at, start = row[start], ids[word[start]]

            # What a document scores without the pairs that are still to be counted.
            score = np.zeros(len(batch))
            is_known = start < RARE_WORD
            score[start_at[is_known]] = log_count[start[is_known]] - log_total
            is_known = np.maximum(first, second) < RARE_WORD
            key, key_at, key_times = first[is_known] * base + second[is_known], at[is_known], times[is_known]
            if len(frequent):
                found = np.minimum(np.searchsorted(frequent, key), len(frequent) - 1)
                done = frequent[found] == key
                gain = log_frequent[found[done]] - log_count[key[done] // base]
                score += np.bincount(key_at[done], key_times[done] * gain, len(batch))
                key, key_at, key_times = key[~done], key_at[~done], key_times[~done]
            length = np.bincount(row, minlength=len(batch))
            yield packed(np.full(len(batch), len(word) % parts), np.arange(len(batch)), length, score=score)
            yield packed(key % parts, key_at, key_times, pair=(key // parts).astype(np.uint32))

            # Rare words, each with twice the word beside it, plus one if that one follows; -2 if
            # the rare word begins its document.
            a, b, c = (np.flatnonzero(w >= RARE_WORD) for w in (first, second, start))
            rare = np.concatenate([first[a], second[b], start[c]])
            beside = np.concatenate([second[a] * 2 + 1, first[b] * 2, np.full(len(c), -2)])
            yield packed(rare % parts, np.concatenate([at[a], at[b], start_at[c]]),
                         np.concatenate([times[a], times[b], np.ones(len(c), np.int64)]), rare=rare, beside=beside)

    def scores_of_part(part: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        log_count = shared.value[1]

        def scored(n: np.ndarray, log_first: np.ndarray, log_second: np.ndarray) -> np.ndarray:
            return np.where(n >= min_count, np.log(n) - log_first, log_backoff + log_second - log_total)

        kinds = alone, pairs, rare = [rows.filter(rows[c].is_valid()) for c in ("score", "pair", "rare")]
        times = [_joined(k["times"], np.int32) for k in kinds]
        no_id = np.concatenate(times) < 0
        length, pair_times, rare_times = (np.maximum(t, ~t) for t in times)

        pair, place, n = _sums(_joined(pairs["pair"], np.uint32), pair_times)
        first, second = np.divmod(pair.astype(np.int64) * parts + part[0].as_py(), base)
        pair_score = scored(n, log_count[first], log_count[second])[place] * pair_times

        word, beside = _joined(rare["rare"], np.int64), _joined(rare["beside"], np.int64)
        other, is_first = beside >> 1, beside % 2 == 1
        # Every occurrence of a word either follows another word or begins a document.
        _, place, n = _sums(word, rare_times * ~is_first)
        log_word, log_other = np.log(n)[place], np.zeros(len(word))
        is_known = (other >= 0) & (other < RARE_WORD)
        log_other[is_known] = log_count[other[is_known]]
        _, place, n = _sums(word * MIX + beside, rare_times)
        n = n[place]
        rare_score = scored(n, np.where(is_first, log_word, log_other), np.where(is_first, log_other, log_word))
        # Two rare words are scored in the part of the one whose count the score takes.
        rare_score[~is_known & ((n >= min_count) != is_first)] = 0
        rare_score[other < 0] = log_word[other < 0] - log_total

        # Spark adds up a document's rows. Sums made here would be one per part, and parts grow in number.
        doc = np.concatenate([_joined(k["doc"], np.int64) for k in kinds])
        score = np.concatenate([_joined(alone["score"], np.float64), pair_score, rare_score * rare_times])
        words = np.concatenate([length, np.zeros(len(doc) - len(length), np.int64)])
        return pa.table({"doc_id": pa.array(doc, mask=no_id), "words": words, "score": score})

    packed = ", ".join(f"{c} binary" for c in PACKED)
    return (rows.mapInArrow(pairs_of_documents, f"part long, {packed}")
            .groupBy("part").applyInArrow(scores_of_part, "doc_id long, words long, score double")
            .groupBy("doc_id").agg(F.sum("words").alias("n_words"), F.sum("score").alias("total"))
            .select("doc_id", "n_words", F.when(F.col("n_words") > 0, F.col("total") / F.col("n_words"))
                    .alias("log_score")))
