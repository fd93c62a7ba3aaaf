"""Whole-table jobs over documents, pages and embeddings.

Each takes a session and a folder of ``<table>.parquet`` files, runs one operator of
this package with production settings over the whole table, and returns one row per
document, page or piece, with digests in place of long texts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    html_text,
    language_id,
    line_dedup,
    ngram_scores,
    packing,
    quality_rules,
    simhash,
    tokenization,
    url_filter,
    vector_search,
    warc,
)
from quarry.llm.session import prepare
from quarry.session import shared_root
from quarry.sources.files import read_table


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_rules.judge(read_table(prepare(spark), data_dir, "documents"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines found and dropped per document, with a digest of the remaining text."""
    docs = read_table(prepare(spark), data_dir, "documents", ["doc_id", "text"])
    return line_dedup.drop_shared_lines(docs).select(
        F.col("row.doc_id").alias("doc_id"), "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    docs = read_table(prepare(spark), data_dir, "documents", ["doc_id", "text"])
    return simhash.near_duplicate_groups(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def word_tokenizer() -> str:
    """Definition of the lower-casing word tokenizer in the folder ``TOKENIZER_DIR``."""
    return tokenization.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log score per word of every document under the corpus's own bigram model."""
    return ngram_scores.score_documents(read_table(prepare(spark), data_dir, "documents", ["doc_id", "text"]))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and checksum of every piece after packing into sequences of 2048 tokens."""
    docs = read_table(prepare(spark), data_dir, "documents", ["doc_id", "text"])
    pieces = packing.pack(tokenization.encode_documents(docs, word_tokenizer()), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and digest of the text they decode to."""
    docs = read_table(prepare(spark), data_dir, "documents", ["doc_id", "text"])
    definition = word_tokenizer()
    encoded = tokenization.encode_documents(docs, definition)
    return tokenization.decode_documents(encoded, definition).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = read_table(prepare(spark), data_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language_id.train(docs.where(~held_out).select("text", "lang"))
    judged = language_id.predict(docs.select("doc_id", "text"), model)
    return judged.select("row.doc_id", "lang_pred", "score").select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


#: Hosts to keep out and exceptions from them.
URL_RULES = (url_filter.Rule("net/", "block"), url_filter.Rule("example.net/en/", "allow"),
             url_filter.Rule("example.com/de/", "block"), url_filter.Rule("org/fr/", "allow"))
#: Words in host names that mark a URL as one to block when no other labels are at hand.
BLOCKED_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule and verdict for the URL of every page.

    The trees learn from the pages' own URLs, labelled by the words in their host names.
    """
    pages = read_table(prepare(spark), data_dir, "pages", ["page_id", "url"])
    host = url_filter.host_and_path(F.col("url"))[0]
    marked = host.rlike(r"(^|[.-])(" + "|".join(BLOCKED_HOST_WORDS) + r")([.-]|$)")
    model = url_filter.train(pages.select("url", marked.cast("int").alias("blocked")))
    return url_filter.judge(pages, model, URL_RULES).select("row.page_id", "host", "path", "rule", "verdict")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    scaled = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")))
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (read_table(prepare(spark), data_dir, "embeddings", ["vec_id", "embedding"])
            .where(F.col("embedding").isNotNull() & ~unusable)
            .select(F.col("vec_id").alias("id"), scaled.alias("vector")))
    return vector_search.top_k(rows.where(F.col("id") % 100 == 0), rows).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    pages = read_table(prepare(spark), data_dir, "pages", ["page_id", "url", "html"])
    return html_text.extract(pages).select("row.page_id", "row.url", "text",
                                           F.char_length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the web archives of all pages hold, read back after writing them."""
    pages = read_table(prepare(spark), data_dir, "pages", ["page_id", "url", "html"])
    folder = f"{shared_root(spark)}/quarry/llm/warc-{uuid.uuid4().hex}"
    archives = warc.write_archives(warc.with_references(pages), folder, date="2024-01-01T00:00:00Z")
    return warc.read_archives(archives, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
