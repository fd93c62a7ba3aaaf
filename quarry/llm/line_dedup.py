"""Removal of lines that many documents share.

Lines are compared by a key: the line without surrounding white space and with A-Z
lower-cased.  A long enough key found in enough documents is kept only in the
document with the largest id.

Keys are counted batch by batch.  :class:`LineRuns` keeps what it has seen as
levelled runs, each sorted by key hash with the number of documents and the largest
id; a full level is merged into one run of the next, so every key is rewritten only
a logarithmic number of times.  Once all batches are in, their lines are matched
against the merged runs and the condemned ones are taken out of the texts.  Only
built-in column functions are used.

NULL and empty texts are one empty line.  Rows without an id keep all their lines and
count for nothing.  Rows with the same id and text are one document.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.text import WHITE_SPACE, bind, lines


def long_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
               min_chars: int = 40) -> DataFrame:
    """``doc_id, text_hash, line_no, key`` of every line whose key is long enough.

    ``line_no`` counts from 0; ``key`` is the MD5 digest of the line's key.
    """
    line = F.btrim("line", F.lit(WHITE_SPACE))
    return (docs.where(F.col(doc_id).isNotNull())
            .select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                    F.posexplode(lines(F.col(text))).alias("line_no", "line"))
            .where(F.char_length(line) >= min_chars)
            .select("doc_id", "text_hash", "line_no", F.unhex(F.md5(
                F.translate(line, string.ascii_uppercase, string.ascii_lowercase))).alias("key")))


class LineRuns:
    """Levelled runs of ``key, n_docs, keeper``, sorted by key.

    ``fanout`` runs of one level are merged into a single run of the next.
    """

    def __init__(self, fanout: int = 4):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def add(self, batch: DataFrame) -> None:
        """Add the lines of documents that no earlier batch held."""
        pairs = batch.select("key", "doc_id").distinct()
        run = pairs.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        self._put(run, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions("key"), "line-run"))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._put(_merge(full), level + 1)

    def merged(self) -> DataFrame:
        """One row per key over all runs."""
        return _merge([run for level in self.levels for run in level])


def _merge(runs: list[DataFrame]) -> DataFrame:
    if len(runs) == 1:
        return runs[0]
    union = runs[0]
    for run in runs[1:]:
        union = union.unionByName(run)
    return union.groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))


def _kept_lines(text: Column, dropped: Column) -> Column:
    """Lines outside the ascending positions ``dropped``: the stretches between them."""
    return bind(F.struct(lines(text).alias("all"), dropped.alias("out")), lambda x: F.flatten(F.transform(
        F.sequence(F.lit(0), F.size(x["out"])), lambda i: bind(
            F.coalesce(F.get(x["out"], i - 1) + 1, F.lit(0)), lambda start: F.slice(
                x["all"], start + 1, F.coalesce(F.get(x["out"], i), F.size(x["all"])) - start)))))


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 40,
                      min_docs: int = 5, batches: int = 4) -> DataFrame:
    """Every row of ``docs`` with its shared lines taken out of the text.

    Returns ``row`` (a struct of the columns as given), ``text`` (the remaining
    lines; NULL stays NULL), ``n_lines`` and ``n_dropped``.  The lines are counted in
    ``batches`` parts of the documents.
    """
    found = stored(long_lines(docs, doc_id, text, min_chars), "lines")
    runs = LineRuns()
    for i in range(batches):
        runs.add(found.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == i))
    shared = stored(runs.merged().where(F.col("n_docs") >= min_docs).select("key", "keeper"), "shared-lines")
    dropped = (found.alias("f").join(shared.alias("s"), (F.col("f.key") == F.col("s.key"))
                                     & (F.col("f.doc_id") < F.col("s.keeper")), "left_semi")
               .groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set("line_no")).alias("dropped")))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(doc_id).alias("doc_id"),
                       F.xxhash64(text).alias("text_hash"))
    old = F.col("row")[text]
    return rows.join(dropped, ["doc_id", "text_hash"], "left").select(
        "row",
        F.when(F.col("dropped").isNull(), old)
        .otherwise(F.array_join(_kept_lines(old, F.col("dropped")), "\n")).alias("text"),
        F.size(lines(old)).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
