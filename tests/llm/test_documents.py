"""Text operators against plain versions, on texts made up for the tests."""

from __future__ import annotations

import collections
import math
import os
import random
import re

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from quarry.llm import components, language_id, line_dedup, ngram_scores, packing, quality_rules, simhash, tokenization

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(n, words=60, seed=1, letters="abcdefgh"):
    rng = random.Random(seed)
    pool = ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(80)]
    return [" ".join(rng.choices(pool, k=rng.randint(1, words))) for _ in range(n)]


ODD = [None, "", " \t\n ", "One", "É é x", "a b " * 500, "x" * 5000, "line one\n\n" * 3]


@pytest.fixture(scope="module")
def definition():
    return tokenization.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_quality_measures_match_a_plain_count(documents):
    texts = [*ODD, *made_up(20), "p q r s t u v w z " * 2 + "end"]
    for r in quality_rules.judge(documents(texts)).collect():
        text = texts[r["doc_id"]] or ""
        w = WORD.findall(text)
        windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        seen = collections.Counter(windows)
        covered = {j for i, x in enumerate(windows) if seen[x] > 1 for j in range(i, i + 8)}
        filled = [x for x in text.split("\n") if WORD.search(x)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (
            len(w), sum(map(len, w)), len(covered), len(filled) - len(set(filled)))
        assert r["base_failed"] == (len(w) < 20 or 100 * len(covered) > 30 * len(w))


def test_rule_order_does_not_change_what_is_kept(documents):
    docs = documents([*ODD, *made_up(20), "SHOUTING WORDS " * 15, "a# b$ c% d& " * 8])
    kept = {r["doc_id"] for r in quality_rules.keep_good(docs).collect()}
    backwards = docs.where(quality_rules.keeps(quality_rules.RULES[::-1], quality_rules._Measured(docs.text)))
    assert kept == {r["doc_id"] for r in backwards.collect()}
    assert kept and kept.isdisjoint({0, 1, 2, 28, 29})


def test_quality_rules_on_an_empty_table(documents, spark):
    assert quality_rules.keep_good(documents(["a"]).limit(0)).columns == ["doc_id", "text", "row"]


def test_shared_lines_stay_in_the_last_document_only(documents):
    shared = "This line was made up and is shared by many documents."
    texts = [f"own {i}\n  {shared.upper() if i % 2 else shared}\t\nend" for i in range(6)] + [None, "", shared[:20]]
    rows = {r["row"]["doc_id"]: r for r in line_dedup.drop_shared_lines(documents(texts)).collect()}
    assert [rows[i]["text"] for i in range(5)] == [f"own {i}\nend" for i in range(5)]
    assert rows[5]["text"] == texts[5]
    assert [rows[i]["text"] for i in (6, 7, 8)] == texts[6:]
    assert [rows[i]["n_dropped"] for i in range(9)] == [1] * 5 + [0] * 4
    assert rows[6]["n_lines"] == 1


def test_line_runs_are_merged_by_level(documents):
    lines = line_dedup.long_lines(documents(["a" * 50] * 9))
    runs = line_dedup.LineRuns(fanout=2)
    for i in range(3):
        runs.add(lines.where(lines.doc_id % 3 == i))
    assert [len(level) for level in runs.levels] == [1, 1]
    assert [(r["n_docs"], r["keeper"]) for r in runs.merged().collect()] == [(9, 8)]


def plain_fingerprint(text):
    w = (text or "").encode().lower().split()
    shingles = [b" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_all_pairs(documents):
    texts = [*ODD, *made_up(30, 200)]
    texts += [t + " more" for t in texts[-20:]] + texts[-10:]
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    found = sorted(simhash.near_duplicate_groups(documents(texts)).collect())
    assert [(r["fingerprint"] % 2**64, r["component_id"]) for r in found] == list(zip(prints, group))


@pytest.mark.parametrize("max_bits", [1, 3, 4, 7])
def test_every_near_pair_meets_in_a_bucket(spark, max_bits):
    rng = random.Random(max_bits)
    pairs = []
    for _ in range(60):
        a = rng.getrandbits(64)
        pairs.append((a, a ^ sum(1 << b for b in rng.sample(range(64), max_bits))))
    signed = [(x - 2**64 if x >= 2**63 else x,) for pair in pairs for x in pair]
    links = simhash.near_links(spark.createDataFrame(signed, "fingerprint long"), max_bits).collect()
    assert {frozenset(x % 2**64 for x in link) for link in links} == {frozenset(p) for p in pairs}


def test_cut_buckets_lose_no_link(spark):
    rng = random.Random(9)
    prints = {0}
    while len(prints) < 400:  # one crowded region, so that buckets are large
        prints.add(sum(1 << b for b in rng.sample(range(30), rng.randint(0, 4))))
    near = {frozenset((a, b)) for a in prints for b in prints if a != b and (a ^ b).bit_count() <= 2}
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    assert _groups(prints, simhash.near_links(df, 2, block_rows=16).collect()) == _groups(prints, near)


def _groups(nodes, links):
    group = {n: n for n in nodes}
    for link in links:
        a, b = sorted(group[n] for n in link)
        group = {n: a if g == b else g for n, g in group.items()}
    return group


@pytest.mark.parametrize("name", ["chain", "star", "forest", "none"])
def test_components_take_few_passes(spark, monkeypatch, name):
    rng = random.Random(3)
    links = {"chain": [(i, i + 1) for i in range(1000)], "star": [(500, i) for i in range(1000)],
             "forest": [(i, rng.randrange(i)) for i in range(1, 1000) if i % 50], "none": [(7, 7)]}[name]
    passes, stored = [], components.stored

    def counted(df, name):
        passes.append(name)
        return stored(df, name)

    monkeypatch.setattr(components, "stored", counted)
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    linked = [link for link in links if link[0] != link[1]]
    want = _groups({n for link in linked for n in link}, linked)
    assert found.keys() == want.keys()
    pairs = {(found[n], want[n]) for n in want}
    assert len(pairs) == len(set(found.values())) == len(set(want.values()))
    assert passes.count("pointers") <= {"star": 2}.get(name, 12)


def test_encoding_and_decoding_match_the_tokenizer(documents, definition):
    tokenizer = Tokenizer.from_str(definition)
    texts = [*ODD, *made_up(5), "a\x01b \x01 c", "It's 2 o'clock<|endoftext|> now, isn't it?! ́x ÀB c"]
    encoded = tokenization.encode_documents(documents(texts), definition)
    for r in tokenization.decode_documents(encoded, definition).collect():
        ids = tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert r["text"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_words_cut_at_marks_keep_the_ids_of_the_tokenizer(definition):
    import pyarrow as pa

    tokenizer, table = Tokenizer.from_str(definition), tokenization.WordTable(definition)
    # Parts that meet in made-up words: contractions, special tokens, marks that join letters, odd cases.
    parts = [*"aASsTtJj'’!?.,-|<>=_09éÉßΣςİK½١一\u0338\u030c\u0301\xa0\x01", "'ll", "'RE", "word",
             "<|endoftext|>", "<|EndOfText|>"]
    rng = random.Random(4)
    made = ["".join(rng.choices(parts, k=rng.randint(1, 5))) for _ in range(5000)]
    ids, edges = table.encode(pa.array([[w] for w in made], pa.list_(pa.string())))
    for w, a, b in zip(made, edges, edges[1:]):
        assert ids[a:b].tolist() == tokenizer.encode(w, add_special_tokens=False).ids, w


def test_word_table_forgets_rather_than_grows(definition):
    import pyarrow as pa

    table = tokenization.WordTable(definition, most_words=3)
    for words in (["a", "b"], ["c", "d"], ["a", "d", "a"]):
        ids, edges = table.encode(pa.array([words, []], pa.list_(pa.string())))
        assert ids.tolist() == Tokenizer.from_str(definition).encode(" ".join(words), add_special_tokens=False).ids
        assert edges.tolist() == [0, len(ids), len(ids)]
        assert len(table._place) <= 4


def test_packing_covers_every_id_once_with_little_padding(spark):
    rng = random.Random(3)
    sizes = [0, 1, 127, 128, 2046, 2047, 2048, 9000] + [rng.randint(0, 3000) for _ in range(300)]
    rows = [(i, np.arange(n, dtype="<u4").tobytes()) for i, n in enumerate(sizes)]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, ids binary").coalesce(1), end_id=7).collect()
    docs, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        docs[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for i, n in enumerate(sizes):
        parts = sorted(docs[i], key=lambda p: p["start"])
        assert [p["start"] for p in parts] == [sum(q["length"] for q in parts[:k]) for k in range(len(parts))]
        assert b"".join(p["ids"] for p in parts) == rows[i][1] + b"\x07\0\0\0"
    padded = 0
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
        padded += end if end & (end - 1) == 0 else 2048
    assert padded <= 1.01 * sum(n + 1 for n in sizes)


@pytest.mark.parametrize("known_words", [200_000, 30, 0])
@pytest.mark.parametrize("pair_rows", [1, 5, 1_000_000])
def test_scores_match_a_plain_backoff_model(documents, known_words, pair_rows):
    # However few words count as frequent, each scores by its own count.
    texts = [*ODD, *made_up(30), "rare1 rare1 rare2 a rare2 a", "rare1 rare2 x once"]
    words = [WORD.findall((t or "").lower()) for t in texts]
    single = collections.Counter(w for x in words for w in x)
    total = sum(single.values())
    pairs = collections.Counter(p for x in words for p in zip(x, x[1:]))
    # One row of a pair per task makes every pair a frequent one, a million makes none.
    found = ngram_scores.score_documents(documents(texts), known_words=known_words, pair_rows=pair_rows).collect()
    assert len(found) == len(texts)
    for r in found:
        x = words[r["doc_id"]]
        score = 0.0
        for i, w in enumerate(x):
            if i and pairs[x[i - 1], w] >= 2:
                score += math.log(pairs[x[i - 1], w] / single[x[i - 1]])
            else:
                score += math.log(single[w] / total) + (math.log(0.4) if i else 0)
        assert r["n_words"] == len(x)
        assert r["log_score"] is None if not x else math.isclose(r["log_score"], score / len(x))


def test_scoring_plan_holds_no_rows(documents, spark, tmp_path):
    # Rows given to a plan are copied in the session's own memory by every join that uses them.
    documents(made_up(20)).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    plan = ngram_scores.score_documents(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "LocalRelation" not in plan and "LogicalRDD" not in plan


@pytest.mark.parametrize("known_words", [200_000, 30])
def test_scores_do_not_depend_on_the_number_of_parts(spark, monkeypatch, known_words):
    # Texts made up for the test; some rows share an id or have none.
    texts = [*made_up(40), "rare1 rare1 rare2 a rare2 a", "rare1 rare2 x once", "", None]
    ids = [None if i % 7 == 0 else i // 2 for i in range(len(texts))]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")

    def scores():
        found = ngram_scores.score_documents(docs, known_words=known_words).collect()
        assert len(found) == len(set(ids))
        return {r["doc_id"]: (r["n_words"], r["log_score"]) for r in found}

    together = scores()
    monkeypatch.setattr(ngram_scores, "PART_ROWS", 50)
    apart = scores()
    assert together.keys() == apart.keys() == set(ids)
    for i, (n, score) in together.items():
        assert apart[i][0] == n and apart[i][1] == (score and pytest.approx(score))


def test_scoring_sorts_and_joins_no_row_per_pair(documents):
    # A row for every pair of every document makes most of the work, as pairs outnumber documents by far.
    plan = ngram_scores.score_documents(documents(made_up(20)))._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "Join" not in plan


def test_languages_are_told_apart_on_held_out_texts(spark):
    rows = [(t, lang) for lang, letters in (("l1", "abcde"), ("l2", "defgh"), ("l3", "каво"))
            for t in made_up(60, 40, letters=letters)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = language_id.train(docs.unionByName(spark.createDataFrame([(None, "l1"), ("ab", None)], docs.schema)))
    assert (model.weights == 0).mean() > 0.5
    fresh = [(t, lang) for lang, letters in (("l1", "abcde"), ("l2", "defgh"), ("l3", "каво"))
             for t in made_up(40, 40, seed=2, letters=letters) if len(t) > 30]
    found = language_id.predict(spark.createDataFrame([*fresh, (None, "l1"), ("12 !?", "l1")], docs.schema), model).collect()
    assert [(r["lang_pred"], r["score"]) for r in found[-2:]] == [("und", 0.0)] * 2
    assert np.mean([r["lang_pred"] == r["row"]["lang"] for r in found[:-2]]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in found)


def test_without_labels_every_language_is_unknown(documents):
    docs = documents(["some text"])
    model = language_id.train(docs.limit(0), lang="row")
    assert language_id.predict(docs, model).first()["lang_pred"] == "und"


def test_ngram_counts_do_not_depend_on_the_block_size():
    text = "Some words, made up for this test. " * 9
    assert (language_id.ngram_counts(text, block=7) == language_id.ngram_counts(text)).all()
