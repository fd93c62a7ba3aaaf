"""BPE encoding and decoding of whole corpora.

Spark splits the texts into words.  In each task the distinct words form a table in
which every word is encoded once; its ids are joined back to the words by position.
A tokenizer that never joins letters to the marks around them sees ``(Word,`` as three
words, so the table holds ``(``, ``word`` and ``,`` and is much smaller.  It lives as long
as the Python worker, up to ``MOST_WORDS`` words, so later tasks find most words in it.
Decoding joins each id to its piece.

This needs a tokenizer that treats white space as a mere gap between words, which
:class:`WordTable` checks.  A NULL or blank text has no ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.text import words

MOST_WORDS = 600_000
#: Words handed to the tokenizer at a time; its answers take far more room than their ids.
WORDS_AT_ONCE = 4096
#: A control character that hardly any text holds.
SEPARATOR = "\x01"
#: Where a letter meets an ASCII mark or digit, and where one other than an apostrophe,
#: which may begin a contraction, meets a letter.
AFTER_LETTERS = r"([A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{FF}])([!-@\[-`{-~])"
BEFORE_LETTERS = r"([!-&(-@\[-`{-~])([A-Za-z])"
#: Ids held by a task at a time, unless one document has more.
IDS_AT_ONCE = 1 << 22


def read_definition(path: str) -> str:
    """The JSON definition of a tokenizer, to hand to the functions below."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def load(definition: str) -> Tokenizer:
    """The tokenizer, without truncation and padding.

    It works in the caller's thread: Spark fills the cores with tasks.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordTable:
    """The ids of words, each encoded when first met.

    Words of a-z that the tokenizer neither changes nor cuts go straight to its model.
    Others are encoded many at a time, with the word ``SEPARATOR`` between them to tell
    their ids apart.  Where it occurs in one of them, or has no id of its own, they are
    encoded one by one.
    """

    def __init__(self, definition: str, most_words: int = MOST_WORDS):
        self._tokenizer = load(definition)
        self._model = self._tokenizer.model
        self._most_words = most_words
        self._separator_ids = self._tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        self._forget()
        if not self._same("ab \n\t Cd. e", ["ab", "Cd.", "e"]):
            raise ValueError("this tokenizer encodes white space; words cannot be encoded one by one")
        self._cuts_at_marks = self._same("(The-End's,2U!", ["(", "the", "-", "end", "'s", ",2", "u", "!"])
        self._knows_plain_words = self._cuts_at_marks and all(
            self._plain_ids(w) == self._tokenizer.encode(w, add_special_tokens=False).ids for w in ("the", "qzxwords"))
        special = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = "(?i)" + "|".join(special) if special else None

    def _same(self, text: str, parts: list[str]) -> bool:
        """Whether the text has the ids of its parts."""
        apart = [i for w in parts for i in self._tokenizer.encode(w, add_special_tokens=False).ids]
        return self._tokenizer.encode(text, add_special_tokens=False).ids == apart

    def _forget(self) -> None:
        self._place: dict[str, int] = {}
        self._ids, self._count = np.zeros(0, "<u4"), np.zeros(0, np.int64)

    def _plain_ids(self, word: str) -> list[int]:
        return [token.id for token in self._model.tokenize(word)]

    def _encode_words(self, some: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        if len(self._separator_ids) == 1 and not any(SEPARATOR in w for w in some):
            joined = f" {SEPARATOR} ".join(some)
            ids = np.array(self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
            between = ids == self._separator_ids[0]
            edges = np.concatenate([[-1], np.flatnonzero(between), [len(ids)]])
            if len(edges) == len(some) + 1:
                return ids[~between], np.diff(edges) - 1
        return _flat([e.ids for e in self._tokenizer.encode_batch_fast(some, add_special_tokens=False)])

    def _places(self, distinct: list[str]) -> np.ndarray:
        """Where the table holds the words, after adding those that it lacks."""
        missing = [w for w in distinct if w not in self._place]
        if len(self._place) + len(missing) > self._most_words:
            self._forget()
            missing = distinct
        plain = [w for w in missing if self._knows_plain_words and w.isascii() and w.isalpha() and w.islower()]
        known = set(plain)
        others = [w for w in missing if w not in known]
        new = [_flat(list(map(self._plain_ids, plain))),
               *(self._encode_words(others[i:i + WORDS_AT_ONCE]) for i in range(0, len(others), WORDS_AT_ONCE))]
        missing = plain + others
        self._place.update(zip(missing, range(len(self._place), len(self._place) + len(missing))))
        self._ids = np.concatenate([self._ids, *(ids for ids, _ in new)])
        self._count = np.concatenate([self._count, *(count for _, count in new)])
        return np.fromiter(map(self._place.__getitem__, distinct), np.int64, len(distinct))

    def _cut(self, distinct: pa.StringArray) -> pa.ListArray:
        """Each word cut where the tokenizer cuts it anyway, with its ASCII parts in lower case.

        A word that holds a special token, in whatever case, stays as it is.
        """
        if not self._cuts_at_marks:
            return pa.ListArray.from_arrays(np.arange(len(distinct) + 1, dtype=np.int32), distinct)
        cut = pc.replace_substring_regex(distinct, AFTER_LETTERS, r"\1 \2")
        cut = pc.replace_substring_regex(cut, BEFORE_LETTERS, r"\1 \2")
        cut = pc.if_else(pc.string_is_ascii(cut), pc.ascii_lower(cut), cut)
        if self._special:
            cut = pc.if_else(pc.match_substring_regex(distinct, self._special), distinct, cut)
        return pc.split_pattern(cut, " ")

    def encode(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of texts given as lists of words, and where each text's ids start and end."""
        words_of_texts = texts.flatten().dictionary_encode()
        parts = self._cut(words_of_texts.dictionary)
        parts_of_words = parts.flatten().dictionary_encode()
        place = self._places(parts_of_words.dictionary.to_pylist())
        ends = np.concatenate([[0], np.cumsum(self._count)])
        ids, ends = _joined(self._ids, ends, place[parts_of_words.indices.to_numpy()])
        ids, ends = _joined(ids, ends[_offsets(parts)], words_of_texts.indices.to_numpy())
        return ids, ends[_offsets(texts)]


def _flat(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and how many each list has."""
    return (np.fromiter(chain.from_iterable(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)))


def _offsets(lists: pa.ListArray) -> np.ndarray:
    edges = lists.offsets.to_numpy().astype(np.int64)
    return edges - edges[0]


def _joined(ids: np.ndarray, ends: np.ndarray, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the words at ``position`` in a row, and where each one's start and end.

    The ids of word ``i`` of the table lie between ``ends[i]`` and ``ends[i + 1]``.
    """
    count = np.diff(ends)[position]
    out = np.concatenate([[0], np.cumsum(count)])
    return ids[np.repeat(ends[position] - out[:-1], count) + np.arange(out[-1])], out


@lru_cache(maxsize=2)
def _word_table(definition: str) -> WordTable:
    return WordTable(definition)


def _parts(batch: pa.RecordBatch, size: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose sizes add up to ``most``, or of one row."""
    start = total = 0
    for i, n in enumerate(size.tolist()):
        if i > start and total + n > most:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += n
    yield batch.slice(start)


def encode_documents(docs: DataFrame, definition: str, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``doc_id, ids`` per row; ``ids`` are little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _word_table(definition)
        for batch in batches:
            length = np.diff(batch.column(1).offsets.to_numpy())
            for part in _parts(batch, length, IDS_AT_ONCE // 2):
                ids, edge = table.encode(part.column(1))
                out = [ids[a:b].tobytes() for a, b in zip(edge[:-1].tolist(), edge[1:].tolist())]
                yield pa.record_batch([part.column(0), pa.array(out, pa.binary())], names=["doc_id", "ids"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), words(F.col(text)).alias("words"))
    return rows.mapInArrow(run, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """``doc_id, ids, text`` per row of ``doc_id, ids``; special tokens are kept."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(definition)
        pieces = np.array([(tokenizer.id_to_token(i) or "").encode()
                           for i in range(tokenizer.get_vocab_size())], object)

        def text(ids: np.ndarray) -> bytes:
            if tokenizer.decoder is not None:
                return tokenizer.decode(ids.tolist(), skip_special_tokens=False).encode()
            return b" ".join(pieces[ids].tolist())

        for batch in batches:
            size = np.array([len(x.as_buffer() or b"") // 4 for x in batch.column(1)])
            for part in _parts(batch, size, IDS_AT_ONCE):
                texts = [text(np.frombuffer(x.as_buffer(), "<u4")) for x in part.column(1)]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.binary()).cast(pa.string())],
                                      names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")
