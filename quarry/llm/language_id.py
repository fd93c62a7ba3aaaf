"""Language identification from character n-grams.

Texts become TF-IDF vectors over hashed n-grams of one to three characters, in lower
case, with everything but letters read as space.  A multinomial logistic regression is
trained on them with follow-the-regularised-leader, whose L1 penalty leaves most weights
at zero and whose L2 penalty shrinks the others.  A temperature fitted on rows kept
aside makes its scores probabilities.

Document frequencies cover all labelled rows.  The regression is fitted on a sample with
the same number of rows for each language, about ``sample_rows`` in all.

A text that is NULL or has no letter, or any text if nothing was learned, is ``und``
with score 0.  Rows with a NULL label or text teach nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 15
UNKNOWN = "und"
#: Odd multipliers that mix the characters of an n-gram.
MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point if it is a letter, else the space."""
    points = np.arange(0x110000, dtype=np.uint32)
    return np.where([chr(i).isalpha() for i in range(0x110000)], points, np.uint32(32))


def ngram_counts(text: str | None, block: int = 1 << 20) -> np.ndarray | None:
    """Occurrences of each hashed n-gram; None if the text has no letter."""
    text = (text or "").lower()
    counts, any_letter = np.zeros(FEATURES), False
    for start in range(0, len(text), block):
        part = text[max(0, start - 2):start + block].encode("utf-32-le", "surrogatepass")
        c = _letters()[np.frombuffer(part, "<u4")]
        any_letter = any_letter or bool((c != 32).any())
        mixed = np.zeros(len(c), np.uint32)
        for n in range(min(3, len(c))):
            mixed = mixed[:len(c) - n] + c[n:] * MIX[n]
            # N-grams that lie in the two characters shared with the last block were counted there.
            new = mixed[max(0, 2 - n):] if start else mixed
            hashed = (new ^ (new >> np.uint32(15))) * MIX[0] >> np.uint32(17)
            counts += np.bincount(hashed, minlength=FEATURES)
    return counts if any_letter else None


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # features x languages
    bias: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most probable language and its probability."""
        counts = ngram_counts(text) if self.languages else None
        if counts is None:
            return UNKNOWN, 0.0
        p = _softmax((_unit(counts * self.idf) @ self.weights + self.bias) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def _unit(x: np.ndarray) -> np.ndarray:
    return x / max(1e-12, float(np.sqrt(x @ x)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class SparseRows:
    """Feature vectors of training texts: the places and values that are not zero."""

    places: list[np.ndarray]
    values: list[np.ndarray]

    def __len__(self) -> int:
        return len(self.places)

    def dense(self, rows: np.ndarray) -> np.ndarray:
        """Some rows in full, with a last column of ones."""
        out = np.zeros((len(rows), FEATURES + 1))
        out[:, -1] = 1
        for i, row in enumerate(rows):
            out[i, self.places[row]] = self.values[row]
        return out


def fit_ftrl(x: SparseRows, rows: np.ndarray, y: np.ndarray, classes: int, epochs: int = 4, batch: int = 16, alpha: float = 1.0,
             beta: float = 1.0, l1: float = 1e-3, l2: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias of a multinomial logistic regression over some rows of ``x``.

    Follow-the-regularised-leader with per-coordinate rates; the penalties are per row.
    """
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))
    w, seen = np.zeros_like(z), 0
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for some in np.array_split(order.permutation(rows), max(1, len(rows) // batch)):
            dense = x.dense(some)
            p = _softmax(dense @ w)
            p[np.arange(len(some)), y[some]] -= 1
            g = dense.T @ p
            z += g - (np.sqrt(n + g * g) - np.sqrt(n)) / alpha * w
            n += g * g
            seen += len(some)
            penalty = np.full((len(z), 1), l1 * seen / epochs)
            penalty[-1] = 0  # none on the bias
            w = -np.sign(z) * np.maximum(0, np.abs(z) - penalty) / ((beta + np.sqrt(n)) / alpha + l2 * seen / epochs)
    return w[:-1], w[-1]


def fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The temperature under which the labels ``y`` are most probable."""
    grid = np.geomspace(0.02, 20, 200)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(y)), y] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_rows: int = 3000) -> LanguageModel:
    """A model learned from rows with a text and a language."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    languages = sorted(sizes)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for t in batch.column(0):
                counts = ngram_counts(t.as_py())
                if counts is not None:
                    found += counts > 0
        used = np.flatnonzero(found)
        yield pa.record_batch([pa.array(used), pa.array(found[used])], names=["feature", "n"])

    df = np.zeros(FEATURES)
    for r in (rows.select("text").mapInArrow(frequencies, "feature long, n long")
              .groupBy("feature").agg(F.sum("n").alias("n")).collect()):
        df[r["feature"]] = r["n"]
    idf = np.log((1 + sum(sizes.values())) / (1 + df)) + 1

    share = F.create_map(*(F.lit(v) for k in languages
                           for v in (k, min(1.0, sample_rows / len(languages) / sizes[k]))))
    drawn = F.rand(seed=1) < share[F.col("lang")]

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [ngram_counts(t.as_py()) for t in batch.column(0)]
            places = [None if c is None else np.flatnonzero(c).astype("<i4") for c in out]
            values = [None if c is None else _unit(c * idf)[p].astype("<f4") for c, p in zip(out, places)]
            packed = [pa.array([None if v is None else v.tobytes() for v in column], pa.binary())
                      for column in (places, values)]
            yield pa.record_batch([*packed, batch.column(1)], names=["places", "values", "lang"])

    sample = rows.where(drawn).mapInArrow(vectors, "places binary, values binary, lang string").dropna().collect()
    if not sample:
        return LanguageModel([], np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    sample.sort(key=lambda r: (r["lang"], bytes(r["values"])))
    x = SparseRows([np.frombuffer(r["places"], "<i4") for r in sample],
                   [np.frombuffer(r["values"], "<f4") for r in sample])
    y = np.array([languages.index(r["lang"]) for r in sample])
    aside = np.arange(len(x)) % 5 == 4
    weights, bias = fit_ftrl(x, np.flatnonzero(~aside), y, len(languages))
    logits = [x.values[i] @ weights[x.places[i]] + bias for i in np.flatnonzero(aside)]
    temperature = fit_temperature(np.array(logits), y[aside]) if logits else 1.0
    return LanguageModel(languages, idf, weights, bias, temperature)


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``row`` (a struct of the columns as given), ``lang_pred`` and ``score`` per row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    label = F.pandas_udf(lambda texts: _predictions(shared.value, texts), "lang_pred string, score double")
    return (docs.select(F.struct(*docs.columns).alias("row"), label(F.col(text)).alias("p"))
            .select("row", "p.lang_pred", "p.score"))


def _predictions(model: LanguageModel, texts):
    import pandas as pd

    return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])
