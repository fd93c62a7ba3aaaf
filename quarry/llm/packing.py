"""Packing of tokenized documents into training sequences of fixed capacity.

Harmonic packing puts a piece that fits ``k`` times into a sequence into class ``k``
and fills the sequences of that class with exactly ``k`` pieces.  No piece has to be
compared with another, so every task packs its own documents while reading them, and
holds less than one sequence per class.

Documents are cut to suit the classes: first whole sequences, then halves, quarters
and so on down to ``min_piece``, which fill theirs without a gap, then the rest.
Sequences are padded to the capacity unless their length is a power of two, so what
remains of the exact classes at a task's end is split into unpadded sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
NAMES = [field.split()[0] for field in SCHEMA.split(", ")]
#: Sequence ids leave this many bits for the sequences of one task.
TASK_BITS = 38


def cuts(n: int, capacity: int, min_piece: int) -> Iterator[int]:
    """Lengths of the pieces of a document of ``n`` tokens."""
    while n >= capacity:
        yield capacity
        n -= capacity
    size = capacity // 2
    while size >= min_piece:
        if n >= size:
            yield size
            n -= size
        size //= 2
    if n:
        yield n


class HarmonicPacker:
    """Packs the documents of one task; ``rows`` holds finished pieces."""

    def __init__(self, capacity: int = 2048, min_piece: int = 128, first_sequence: int = 0):
        if capacity & (capacity - 1) or min_piece & (min_piece - 1):
            raise ValueError("capacity and min_piece must be powers of two")
        self.capacity, self.min_piece = capacity, min_piece
        self.sequence = first_sequence
        self.rows: list[tuple] = []
        self._exact: dict[int, list[tuple]] = {}  # by length, a power of two
        self._rest: dict[int, list[tuple]] = {}  # by pieces a sequence holds

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Cut one document (32-bit ids) and place its pieces."""
        n, start = len(ids) // 4, 0
        for length in cuts(n, self.capacity, self.min_piece):
            piece = (doc_id, start, length, ids[4 * start:4 * (start + length)], n)
            start += length
            count = self.capacity // length
            group = (self._exact.setdefault(length, []) if length >= self.min_piece
                     else self._rest.setdefault(count, []))
            group.append(piece)
            if len(group) == count:
                self._close(group)
                group.clear()

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.rows.append((*piece, self.sequence, offset))
            offset += piece[2]
        self.sequence += 1

    def finish(self) -> None:
        """Place the pieces of unfinished sequences."""
        for group in self._exact.values():
            while group:  # as many as the largest power of two: the sequence needs no padding
                n = 1 << (len(group).bit_length() - 1)
                self._close(group[:n])
                del group[:n]
        pieces, room = [], self.capacity
        for piece in (p for count in sorted(self._rest) for p in self._rest[count]):
            if piece[2] > room:
                self._close(pieces)
                pieces, room = [], self.capacity
            pieces.append(piece)
            room -= piece[2]
        if pieces:
            self._close(pieces)


def pack(encoded: DataFrame, end_id: int, capacity: int = 2048, min_piece: int = 128) -> DataFrame:
    """Pieces of all documents, each followed by ``end_id``, and their places.

    ``encoded`` has ``doc_id, ids`` (32-bit little-endian).  Returns ``doc_id, start,
    length, ids, doc_tokens, sequence_id, offset`` per piece: ``start`` counts the
    document's ids before it, ``offset`` those before it in its sequence.  NULL ids are
    an empty document, which is one end id.  Repeated rows are packed each for itself.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = HarmonicPacker(capacity, min_piece, TaskContext.get().partitionId() << TASK_BITS)
        types = [pa.binary() if name == "ids" else pa.int64() for name in NAMES]

        def finished() -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [()] * len(NAMES)
            packer.rows = []
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=NAMES)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, (ids.as_py() or b"") + end)
            yield finished()
        packer.finish()
        yield finished()

    return encoded.select("doc_id", "ids").mapInArrow(run, SCHEMA)
