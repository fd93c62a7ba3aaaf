"""Web archives of pages, compressed with a dictionary of their own.

Every archive is a WARC file in Zstandard frames.  A skippable frame at its start holds
a dictionary trained on the archive's first records; each record is a frame of its own,
so it can be read alone.  A payload that occurs on several pages is stored once, as the
response with the largest page id; the other pages get revisit records that refer to it.

Tasks write archives into a folder that all machines share and report each once it is
complete, so files of failed tasks are never read.

A NULL page is an empty payload, and a NULL URL gives a record without a target.  A page
without an id is always stored as a response, under an empty id.  Rows that repeat both id
and payload are stored each for itself, and alike.  An empty table gives no archive.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored

#: Magic number of the skippable frame that holds an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
END = b"\r\n"
MOST_TASKS = 50_000
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload binary, "
           "payload_bytes long, payload_digest string")


def with_references(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
                    min_bytes: int = 1000) -> DataFrame:
    """``page_id, url, payload, digest, refers_to`` per page.

    ``refers_to`` is the largest page id with the same payload, NULL for that page itself
    and for payloads below ``min_bytes``.
    """
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                        F.coalesce(F.col(html).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    long = stored(rows.where(F.octet_length("payload") >= min_bytes).select("page_id", "digest").distinct(),
                  "payload-digests")
    kept = stored(long.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
                  .where("n > 1").drop("n"), "repeated-payloads")
    revisits = long.join(kept, "digest").where("page_id < refers_to")
    return rows.join(revisits, ["page_id", "digest"], "left")


def _record_id(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def _page_of(record_id: str | None) -> int | None:
    page_id = (record_id or "").rstrip(">").rpartition(":")[2]
    return int(page_id) if page_id else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP head only, with the full payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    if url is not None:
        head["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        head["WARC-Refers-To"] = _record_id(refers_to)
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = [b"WARC/1.1", *(f"{k}: {v}".encode("utf-8", "surrogatepass") for k, v in head.items()), b""]
    return END.join(lines) + END + block + END + END


def _dictionary(samples: list[bytes], size: int) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like these; None if there are too few to learn from."""
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, samples)) // 8), samples)
    except (zstandard.ZstdError, ValueError):
        return None


def write_archives(pages: DataFrame, folder: str, date: str, archive_bytes: int = 1 << 26,
                   sample_bytes: int = 1 << 20, dictionary_bytes: int = 1 << 15) -> DataFrame:
    """Write the pages of :func:`with_references`; returns ``path, records`` per archive.

    An archive is closed once it has ``archive_bytes``.  Its dictionary is trained on its
    first ``sample_bytes`` of records.
    """

    def archive(records: Iterator[bytes]) -> tuple[str, int]:
        first, held = [], 0
        for r in records:
            first.append(r)
            held += len(r)
            if held >= sample_bytes:
                break
        target, root = fs.FileSystem.from_uri(folder)
        target.create_dir(root, recursive=True)
        path = f"{root}/{uuid.uuid4().hex}.warc.zst"
        learned = _dictionary(first, dictionary_bytes)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=learned)
        n = written = 0
        with target.open_output_stream(path, compression=None) as out:
            if learned is not None:
                data = learned.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
            for source in (first, records):
                for r in source:
                    frame = compressor.compress(r)
                    out.write(frame)
                    n, written = n + 1, written + len(frame)
                    if source is records and written >= archive_bytes:
                        return path, n
        return path, n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(r["page_id"], r["url"], r["payload"], r["digest"], r["refers_to"], date)
                   for batch in batches for part in range(0, len(batch), 64)
                   for r in batch.slice(part, 64).to_pylist())
        for r in records:
            path, n = archive(chain([r], records))
            yield pa.record_batch([pa.array([path]), pa.array([n])], names=["path", "records"])

    rows = pages.select("page_id", "url", "payload", "digest", "refers_to")
    return stored(rows.mapInArrow(run, "path string, records long"), "archives")


def read_records(source: io.RawIOBase) -> Iterator[dict]:
    """The records of one archive, with length and digest of the payload.

    Both are computed from the payload; for revisits they are taken from the record.
    """
    head = source.read(8)
    learned = None
    if len(head) == 8 and struct.unpack("<II", head)[0] == DICTIONARY_FRAME:
        learned = zstandard.ZstdCompressionDict(source.read(struct.unpack("<II", head)[1]))
    else:
        source.seek(0)
    reader = zstandard.ZstdDecompressor(dict_data=learned).stream_reader(source, read_across_frames=True)
    with io.BufferedReader(reader, 1 << 16) as data:
        while data.readline():  # the version line
            fields = dict(line.decode("utf-8", "surrogatepass").rstrip("\r\n").split(": ", 1)
                          for line in iter(data.readline, END))
            http, _, payload = data.read(int(fields["Content-Length"])).partition(END + END)
            data.read(4)
            revisit = fields["WARC-Type"] == "revisit"
            length = int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload)
            yield {
                "page_id": _page_of(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
                "record_type": fields["WARC-Type"], "refers_to": _page_of(fields.get("WARC-Refers-To")),
                "payload": None if revisit else payload, "payload_bytes": length,
                "payload_digest": (fields["WARC-Payload-Digest"].partition(":")[2] if revisit
                                   else hashlib.sha1(payload).hexdigest())}


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records of the archives listed in ``path``, which lie in ``folder``; one task per archive,
    or for several if there are over ``MOST_TASKS``."""
    names = [field.split()[0] for field in RECORDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made(rows: list[dict]) -> pa.RecordBatch:
            return pa.record_batch([pa.array([r[n] for r in rows], t) for n, t in zip(names, types)], names=names)

        for path in (p.as_py() for batch in batches for p in batch.column(0)):
            with fs.FileSystem.from_uri(folder)[0].open_input_file(path) as source:
                rows, held = [], 0
                for r in read_records(source):
                    rows.append(r)
                    held += len(r["payload"] or b"")
                    if held >= 1 << 24 or len(rows) >= 10_000:
                        yield made(rows)
                        rows, held = [], 0
                if rows:
                    yield made(rows)

    tasks = min(max(1, archives.count()), MOST_TASKS)
    return archives.select("path").repartition(tasks).mapInArrow(run, RECORDS)
