"""Stages of the corpus pipeline, on texts made up for the tests."""

from __future__ import annotations

import corpus_pipeline


def kept(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = corpus_pipeline.documents_in_known_languages(spark, docs, "")
    assert found.columns == docs.columns
    return sorted(r["doc_id"] for r in found.collect())


def test_documents_stay_when_no_language_is_labelled(spark):
    assert kept(spark, [(0, "some text", None), (1, "more text", None)]) == [0, 1]


def test_documents_between_languages_stay(spark):
    # The same words under four labels: no language gets even odds.
    rows = [(i, "the same few words", f"l{i % 4}") for i in range(80)]
    assert kept(spark, [*rows, (80, "12 !?", "l1"), (81, None, "l1")]) == list(range(80))


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(200))
    other = " ".join(f"thing{i}" for i in range(200))
    rows = [(1, text, "en"), (2, text, "en"), (3, text + " more", "en"), (3, other, "en"), (None, text, "en"), (5, other, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in found.collect()) == [0, 1, 3, 3]
    assert corpus_pipeline.one_of_each_group(spark, docs.limit(0), "").count() == 0


def test_shared_lines_go_and_short_texts_are_rejected(spark):
    line = "This sentence stands in the footer of every document here."
    docs = spark.createDataFrame([(i, f"own text {i}\n{line}", 0, "x") for i in range(6)] + [(6, None, 0, None)],
                                 "doc_id long, text string, n_chars long, kept string")
    found = corpus_pipeline.without_shared_lines(spark, docs, "")
    assert found.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in found.collect()}
    assert [texts[i] for i in range(5)] == [f"own text {i}" for i in range(5)] and texts[5].endswith(line)
    good = " ".join(f"term{i}" for i in range(30))
    docs = spark.createDataFrame([(1, good), (2, "too short"), (3, None), (4, ""), (1, good)], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.good_documents(spark, docs, "").collect()] == [1, 1]
