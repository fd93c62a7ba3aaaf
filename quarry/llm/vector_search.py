"""Exact top-k search by inner product, with blocks of rows pruned by bounds.

Rows are sorted by id and cut into blocks.  Each block is a small forward index: its ids,
its weights and the largest and smallest weight of every term.  For a query, those bound
the score of any row in the block.  A query visits the blocks in the order of their
bounds, scores all rows of a block at once, and stops when the next bound lies below its
k-th best score.

Blocks and queries are dealt in groups over the cluster; every query meets every group
once, and the best rows of all groups are merged.

Vectors are arrays of whole numbers, and missing trailing terms count as zero.  Rows whose
vector is NULL or holds a NULL take no part.  A query never finds rows with its own id.
Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored

BLOCK = "block long, ids binary, weights binary, high binary, low binary"


def _blocks(rows: DataFrame, block_rows: int, name: str) -> DataFrame:
    """Blocks of at most ``block_rows`` rows of ``id, vector``, in the order of their ids."""

    def block(number: int, table: pa.Table) -> list:
        vectors = table.column(1).combine_chunks()
        size = np.diff(vectors.offsets.to_numpy())
        weights = np.zeros((len(size), int(size.max())), "<i8")
        weights[np.arange(weights.shape[1]) < size[:, None]] = vectors.flatten().to_numpy()
        ids = table.column(0).to_numpy().astype("<i8")
        return [number, ids.tobytes(), weights.tobytes(), weights.max(axis=0).tobytes(),
                weights.min(axis=0).tobytes()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = TaskContext.get().partitionId() << 32, []
        types = [pa.int64()] + [pa.binary()] * 4
        names = ["block", "ids", "weights", "high", "low"]

        def made(table: pa.Table) -> pa.RecordBatch:
            return pa.record_batch([pa.array([v], t) for v, t in zip(block(number, table), types)], names=names)

        for batch in batches:
            held.append(batch)
            while sum(map(len, held)) >= block_rows:
                table = pa.Table.from_batches(held)
                yield made(table.slice(0, block_rows))
                number += 1
                held = table.slice(block_rows).combine_chunks().to_batches()
        if sum(map(len, held)):
            yield made(pa.Table.from_batches(held))

    usable = rows.where(F.col("id").isNotNull() & ~F.exists("vector", F.isnull))
    return stored(usable.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, BLOCK), name)


def _matrix(data: bytes, rows: int, terms: int) -> np.ndarray:
    """``rows`` vectors with ``terms`` terms each, cut or filled with zeros."""
    found = np.frombuffer(data, "<i8").reshape(rows, -1)[:, :terms]
    return np.pad(found, ((0, 0), (0, terms - found.shape[1])))


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer product; in floating point, which is faster, if nothing can be rounded."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.astype(float)).astype(np.int64) if largest < 2**53 else a @ b


def search_group(query_ids: np.ndarray, queries: np.ndarray, blocks: list[dict], k: int) -> list[tuple]:
    """``query, id, score`` of the best ``k`` rows for each query over some blocks."""
    terms = queries.shape[1]
    high = np.vstack([_matrix(b["high"], 1, terms) for b in blocks])
    low = np.vstack([_matrix(b["low"], 1, terms) for b in blocks])
    bounds = _product(np.maximum(queries, 0), high.T) + _product(np.minimum(queries, 0), low.T)
    order = np.argsort(-bounds, axis=1, kind="stable")
    best: list[list[tuple[int, int]]] = [[] for _ in query_ids]  # (-score, id), ascending
    going = np.arange(len(query_ids))
    for turn in range(len(blocks)):
        going = np.array([q for q in going if len(best[q]) < k
                          or bounds[q, order[q, turn]] >= -best[q][-1][0]], np.int64)
        for b in np.unique(order[going, turn]):
            asking = going[order[going, turn] == b]
            ids = np.frombuffer(blocks[b]["ids"], "<i8")
            scores = _product(queries[asking], _matrix(blocks[b]["weights"], len(ids), terms).T)
            for q, row in zip(asking, scores):
                near = np.flatnonzero(ids != query_ids[q])
                if len(near) > k:
                    near = near[row[near] >= np.partition(row[near], -k)[-k]]
                found = zip((-row[near]).tolist(), ids[near].tolist())
                best[q] = sorted([*best[q], *found])[:k]
    return [(int(query_ids[q]), i, -s) for q, rows in enumerate(best) for s, i in rows]


def top_k(queries: DataFrame, rows: DataFrame, k: int = 10, block_rows: int = 2048,
          group_blocks: int = 8) -> DataFrame:
    """``query_id, rank, id, score`` of the ``k`` best rows for each query.

    Both frames have ``id long, vector array<long>``.  A task holds about
    ``group_blocks`` blocks and one block of queries.
    """
    blocks = _blocks(rows, block_rows, "vector-blocks")
    asked = _blocks(queries, block_rows, "query-blocks")
    groups = max(1, -(-blocks.count() // group_blocks))
    asked_groups = max(1, asked.count())
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("block")) - 1
    numbers = stored(asked.select("block", place.alias("ask")), "query-block-numbers")
    left = (asked.join(numbers, "block")
            .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    right = (blocks.withColumn("group", F.pmod(F.xxhash64("block"), F.lit(groups)).cast("int"))
             .withColumn("ask", F.explode(F.sequence(F.lit(0), F.lit(asked_groups - 1)))))

    def run(asked: pa.Table, found: pa.Table) -> pa.Table:
        out = []
        if found.num_rows:
            for query in asked.to_pylist():
                ids = np.frombuffer(query["ids"], "<i8")
                out += search_group(ids, _matrix(query["weights"], len(ids), len(query["high"]) // 8),
                                    found.to_pylist(), k)
        columns = list(zip(*out)) or [(), (), ()]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "id", "score"])

    found = (left.groupBy("group", "ask").cogroup(right.groupBy("group", "ask"))
             .applyInArrow(run, "query_id long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
