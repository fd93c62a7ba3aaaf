"""Spelling variants against a comparison of all pairs, on made-up words."""

from __future__ import annotations

import random

import pytest

from quarry.llm import spelling


def plain_near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int], ratio: int) -> dict[str, tuple]:
    near = {w: [v for v in counts if plain_near(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= ratio * counts[w]:
            form[w] = best
    out = {}
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        out[w] = form.get(w), root, counts[w], len(near[w]), counts[form[w]] if w in form else None
    return out


def made_up_counts(n: int, seed: int) -> dict[str, int]:
    """Words over few letters, so that many are near each other and share halves."""
    rng = random.Random(seed)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(n)}
    return {w: 10 ** rng.randint(0, 4) for w in words} | {"x" * 3000: 5, "x" * 3001: 50, "x" * 3002: 500}


@pytest.mark.parametrize("block_rows", [4096, 16])
def test_variants_match_all_pairs(spark, block_rows):
    counts = made_up_counts(700, seed=block_rows)
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    rows = spelling.variants(words, 10, block_rows).collect()
    assert len(rows) == len(counts)
    assert {r["word"]: tuple(r)[1:] for r in rows} == plain_variants(counts, 10)
    assert {r["root"] for r in rows if r["word"][0] == "x"} == {"x" * 3002}


def test_words_are_runs_of_letters_in_lower_case(documents):
    long_text = "Ünlike the others, " * 100_000
    docs = documents([None, "", "short words", "Letters, LETTERS!letters1letters", "ÉTUDIER étudier ÉtudieR", long_text])
    assert {tuple(r) for r in spelling.word_counts(docs).collect()} == {
        ("letters", 4), ("Étudier", 2), ("étudier", 1)}
    assert {tuple(r) for r in spelling.word_counts(docs, min_chars=6).where("n > 9").collect()} == {
        ("Ünlike", 100_000), ("others", 100_000)}


def test_no_words(documents):
    found = spelling.variants(spelling.word_counts(documents(["a"]).limit(0)))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"] and found.count() == 0
