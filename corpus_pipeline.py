"""From raw documents to packed training sequences, in five stages.

Documents of poor form and without a letter go, lines that many documents share
are taken out, one document of each near-duplicate group stays, and what remains is
tokenized and packed.

Each stage takes ``(spark, docs, data_dir)`` and returns a frame with the columns of
``docs``, but for the last, which returns the pieces of the training sequences.  The
caller writes a stage's result and hands what it reads back to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import language_id, line_dedup, packing, quality_rules, simhash, tokenization
from quarry.llm.queries import word_tokenizer
from quarry.llm.session import prepare
from quarry.llm.storage import stored
from quarry.sources.files import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    prepare(spark)
    return quality_rules.keep_good(docs)


def documents_in_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in any of the languages learned from ``docs``, however close the next one is.

    Only those without a letter go.  If no language could be learned, all stay.
    """
    prepare(spark)
    model = language_id.train(docs)
    if not model.languages:
        return docs
    return language_id.predict(docs, model).where("score > 0").select("row.*")


def without_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, less the lines that they share with many others."""
    prepare(spark)
    cleaned = line_dedup.drop_shared_lines(docs)
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return cleaned.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; any without an id.

    Rows that share an id stay or go together.  They go only if each of them has a near
    duplicate with a smaller id, so no text is lost.
    """
    prepare(spark)
    groups = simhash.near_duplicate_groups(docs, shingle_words=4, max_bits=4)
    repeated = groups.groupBy("doc_id").agg(F.every(F.col("doc_id") != F.col("component_id")).alias("repeated"))
    return docs.join(repeated.where("repeated").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents with their ids and places in sequences of 2048 tokens."""
    prepare(spark)
    return packing.pack(tokenization.encode_documents(docs, word_tokenizer()), end_id=1)


STAGES = [
    ("quality rules", good_documents),
    ("language", documents_in_known_languages),
    ("shared lines", without_shared_lines),
    ("near duplicates", one_of_each_group),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequences of the table ``documents``; every stage's result is stored."""
    docs = read_table(prepare(spark), data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
