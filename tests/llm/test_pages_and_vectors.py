"""URL filter, web archives and vector search against plain versions, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random

from quarry.llm import url_filter, vector_search, warc

RULES = [url_filter.Rule("net/", "block"), url_filter.Rule("a.net/en/", "allow")]


def test_longest_rule_decides_and_trees_judge_the_rest(spark):
    rng = random.Random(5)
    labelled = [(f"http://{'x-' * bad}{rng.randint(0, 99)}.org/{rng.randint(0, 999)}", bad)
                for bad in (0, 1) for _ in range(100)]
    model = url_filter.train(spark.createDataFrame([*labelled, (None, 1)], "url string, blocked int"))
    urls = [("http://B.A.Net/en/1?q", "b.a.net", "/en/1", "a.net/en/", "allow"),
            ("https://a.net/de#x", "a.net", "/de", "net/", "block"), ("ftp://anet/", "anet", "/", None, None),
            ("http://x-7.org/3", "x-7.org", "/3", None, "block"), ("http://7.org/3", "7.org", "/3", None, "allow"),
            ("no address", "", "", None, None), (None, "", "", None, None)]
    pages = spark.createDataFrame([(u[0], "kept") for u in urls], "url string, host string")
    for row, want in zip(url_filter.judge(pages, model, RULES).collect(), urls):
        assert (row["row"]["url"], row["host"], row["path"], row["rule"]) == want[:4]
        assert row["verdict"] == want[4] if want[4] else row["verdict"] in ("allow", "block")


def test_suffixes_are_counted_over_all_labelled_urls(spark):
    labelled = [(f"http://www.s{i % 300}.org/{i}", int(i % 300 < 100)) for i in range(3000)]
    model = url_filter.train(spark.createDataFrame(labelled, "url string, blocked int"), max_rows=200)
    shares = {r["suffix"]: r["suffix_share"] for r in model.suffixes.collect()}
    assert len(shares) == 300
    for i in range(300):
        assert math.isclose(shares[f"s{i}.org"], (10 * (i < 100) + 20 / 3) / 30)


def test_one_kind_of_label_gives_one_verdict(spark):
    urls = spark.createDataFrame([("http://a.org/", 1)], "url string, blocked int")
    assert url_filter.judge(urls, url_filter.train(urls), []).first()["verdict"] == "block"
    assert url_filter.judge(urls, url_filter.train(urls.limit(0)), []).first()["verdict"] == "allow"


def test_archives_give_back_every_page(spark, scratch):
    long = "<p>made up</p>" * 200
    pages = [(i, f"http://h/{i}", f"<h1>{i}</h1>" + "text " * (i * 9)) for i in range(60)]
    pages += [(100, None, long), (101, "http://h/\r\nX: y", long), (102, "u", long), (103, "u", None), (104, "u", "é")]
    table = warc.with_references(spark.createDataFrame(pages, "page_id long, url string, html string"))
    folder = f"file://{scratch}/archives"
    archives = warc.write_archives(table, folder, "2024-01-01T00:00:00Z", archive_bytes=2000, sample_bytes=5000)
    assert archives.count() > 1
    found = {r["page_id"]: r for r in warc.read_archives(archives, folder).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        r, payload = found[page_id], (html or "").encode()
        refers_to = 102 if page_id in (100, 101) else None
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == ("revisit" if refers_to else "response", refers_to)
        assert r["payload"] == (None if refers_to else payload)


def test_pages_without_ids_and_empty_tables_are_archived(spark, scratch):
    long = "<p>made up</p>" * 200
    pages = spark.createDataFrame([(None, "u", long), (None, "v", long), (1, "w", long), (2, "w", long)],
                                  "page_id long, url string, html string")
    for n, table in enumerate((pages, pages.limit(0))):
        folder = f"file://{scratch}/archives-{n}"
        archives = warc.write_archives(warc.with_references(table), folder, "2024-01-01T00:00:00Z")
        found = [(r["page_id"], r["record_type"], r["refers_to"]) for r in warc.read_archives(archives, folder).collect()]
        assert sorted(found, key=repr) == ([] if n else [
            (1, "revisit", 2), (2, "response", None), (None, "response", None), (None, "response", None)])


def test_top_k_matches_scoring_all_rows(spark):
    rng = random.Random(7)
    rows = [(i, [rng.randint(-9, 9) + i // 50 for _ in range(6)]) for i in range(300)]
    rows += [(300, [1, 2]), (301, []), (302, None), (303, [None, 1]), (304, rows[0][1])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    usable = [(i, v) for i, v in rows if v is not None and None not in v]
    want = []
    for q, v in usable:
        if q % 10 == 0:
            best = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in usable if i != q)[:4]
            want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    found = vector_search.top_k(table.where("id % 10 = 0"), table, k=4, block_rows=32, group_blocks=3)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert vector_search.top_k(table.limit(0), table, k=4).count() == 0
    assert vector_search.top_k(table.limit(2), table.limit(0), k=4).count() == 0
