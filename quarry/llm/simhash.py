"""Near-duplicate documents by SimHash fingerprints.

A text's fingerprint has 64 bits; each is set if it is set in more than half of the
XXH64 hashes of the text's word shingles.  Two fingerprints are linked if they differ
in at most ``max_bits`` bits, and groups are the connected components of those links.

Candidates come from pigeonring filtering.  The 64 bits are cut into ``max_bits + 1``
segments that form a ring.  If two fingerprints differ in at most ``max_bits`` bits,
then from some segment on every chain of ``n`` segments holds at most ``n - 1``
differing bits, its proportional share rounded down.  So the first segment is equal,
and one half of the second is equal too: fingerprints meet in a bucket for each such
pair.  Within a bucket, longer and longer chains are checked before the full distance.

Equal fingerprints are collapsed first, so a group of copies counts once, and a
bucket reports a spanning forest of its links in place of all pairs.

NULL texts are empty.  A text without words has fingerprint zero.  Rows that repeat an
id each keep their own fingerprint.  Rows without an id get a NULL group and link none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.storage import stored

BITS = 64
SEED = 42


def fingerprint(text: str | None, shingle_words: int = 4, block: int = 1 << 16) -> int:
    """The fingerprint of one text; hashes are counted ``block`` at a time."""
    # bytes.lower() and bytes.split() know ASCII letters and white space only.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, block):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), SEED)
                           for i in range(start, min(n, start + block))], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` per row; the 64 bits are held in a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))],
                                  names=["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each segment."""
    edges = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``n - 1`` links that connect what the links ``a, b`` connect."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    linked = np.flatnonzero(root != np.arange(n))
    return linked, root[linked]


def _bucket_links(first: np.ndarray, bucket: np.ndarray, prints: np.ndarray, max_bits: int,
                  held: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows of equal ``bucket``, which must be sorted; ``first`` is the
    segment that each row's bucket starts from."""
    segments = _segments(max_bits)
    masks = np.array([((1 << width) - 1) << low for low, width in segments], np.uint64)
    n = len(prints)
    last = np.searchsorted(bucket, bucket, side="right")
    rows = np.arange(n)
    a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
    step = 0
    while True:
        step += 1
        rows = rows[rows + step < last[rows]]
        if not len(rows):
            break
        left, right = rows, rows + step
        differ = prints[left] ^ prints[right]
        chain = np.zeros(len(left), np.int64)
        for length in range(1, max_bits + 2):
            mask = masks[(first[left] + length - 1) % len(segments)]
            chain += np.bitwise_count(differ & mask)
            near = chain <= min(max_bits, length - 1) if length <= max_bits else chain <= max_bits
            left, right, differ, chain = left[near], right[near], differ[near], chain[near]
        near = np.bitwise_count(differ) <= max_bits
        a, b = np.concatenate([a, left[near]]), np.concatenate([b, right[near]])
        if len(a) > held:
            a, b = _forest(a, b, n)
    return _forest(a, b, n) if len(a) else (a, b)


def near_links(prints: DataFrame, max_bits: int = 4, rows_at_once: int = 1 << 18,
               block_rows: int = 1 << 14) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``max_bits`` bits.

    ``prints`` has one row per distinct fingerprint.  A bucket of more than ``block_rows``
    rows is cut into blocks, and every pair of its blocks becomes a bucket of its own.
    Buckets are dealt over the cluster and read in order, at least ``rows_at_once`` rows or
    one bucket at a time.
    """
    if max_bits == 0:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    segments = _segments(max_bits)
    keys = []
    for i, (low, width) in enumerate(segments):
        next_low, next_width = segments[(i + 1) % len(segments)]
        half = next_width // 2
        for part_low, part_width in ((next_low, half), (next_low + half, next_width - half)):
            keys.append(F.struct(F.lit(i).alias("first"), F.xxhash64(
                F.lit(len(keys)), _bits("fingerprint", low, width),
                _bits("fingerprint", part_low, part_width)).alias("bucket")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def links(table: pa.Table) -> pa.RecordBatch:
            first, bucket, fp = (table.column(c).to_numpy() for c in ("first", "bucket", "fingerprint"))
            a, b = _bucket_links(first, bucket, fp.view(np.uint64), max_bits)
            return pa.record_batch([pa.array(fp[a]), pa.array(fp[b])], names=["a", "b"])

        for batch in batches:
            held.append(batch)
            if sum(len(x) for x in held) >= rows_at_once:
                table = pa.Table.from_batches(held)
                bucket = table.column("bucket").to_numpy()
                cut = int(np.searchsorted(bucket, bucket[-1]))  # the last bucket may go on
                if cut:
                    yield links(table.slice(0, cut))
                    held = table.slice(cut).combine_chunks().to_batches()
        if held:
            yield links(pa.Table.from_batches(held))

    dealt = (prints.select("fingerprint", F.explode(F.array(*keys)).alias("k"))
             .select("k.first", "k.bucket", "fingerprint"))
    # At most one row for every block_rows rows, so this stays small.
    large = (dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > block_rows)
             .select("bucket", F.ceil(F.col("rows") / block_rows).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.xxhash64("bucket", F.least(block, other), F.greatest(block, other)))
    buckets = F.when(F.col("blocks").isNull(), F.array("bucket")).otherwise(pairs)
    tiles = (dealt.join(F.broadcast(large), "bucket", "left").select("first", F.explode(buckets).alias("bucket"), "fingerprint")
             .repartition("bucket").sortWithinPartitions("bucket"))
    return tiles.mapInArrow(run, "a long, b long")


def _bits(column: str, low: int, width: int):
    return F.shiftrightunsigned(F.col(column), low).bitwiseAND(F.lit((1 << width) - 1))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` per row of ``docs``.

    ``component_id`` is the smallest id among all documents that links reach.
    """
    prints = stored(fingerprints(docs, doc_id, text, shingle_words), "fingerprints")
    groups = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    groups = stored(groups, "distinct-fingerprints")
    found = connected_components(near_links(groups, max_bits))
    joined = stored(groups.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                    .select("fingerprint", "first_doc",
                            F.coalesce("component", "fingerprint").alias("component")), "fingerprint-groups")
    smallest = joined.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = stored(joined.join(smallest, "component").select("fingerprint", "component_id"), "named-groups")
    return (prints.join(named, "fingerprint", "left")
            .select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
                    .alias("component_id")))
