"""Main text of pages made up for the tests."""

from __future__ import annotations

import pytest

from quarry.llm.html_text import extract, main_text

ARTICLE = ["A title", "The first paragraph, which has commas, runs on.", "Short.", "Tom & Jerry < 3"]
MARKED_UP = ("<h1>A  title</h1><p>The <b>first</b>\n paragraph, which <i>has</i> commas,<br>runs on.<p>Short."
             "<!-- <p>unseen --><script>if (a<b) document.write('<p>unseen, too')</script><p>Tom &amp; Jerry &lt; 3</p>")
AROUND = {
    "menu": "<nav><ul><li><a href='/'>Home</a><li><a href='/a'>All, of, it</a></ul></nav>",
    "header": "<header><h2>The, site, name</h2></header>",
    "advert": "<div class='box ad-slot'><p>Buy, buy, buy, buy, and then buy some more of this.</p></div>",
    "notice": "<div id=cookieNotice><p>We, and, others, keep, cookies.</p><button>Accept</button></div>",
    "sidebar": "<aside><p>Other, things, to, read, today</p></aside>",
    "form": "<form><p>Your, name, please</p><input name=x></form>",
    "comments": "<section id='comments'><article class=comment><p>First, and, best, comment, ever!</p></article></section>",
    "links": "<div><a href='/1'>One, more, story</a> <a href='/2'>Two, more, stories</a></div>",
    "footer": "<footer>&copy; somebody, somewhere",
}


@pytest.mark.parametrize("frame", ["<article>{}</article>", "<main><header>{}</header></main>", "<div class='wide'>{}</div>",
                                   "<div><div class='post-header'>{}</div></div>"])
def test_only_the_article_is_kept(frame):
    names = [n for n in AROUND if n != "footer"]
    page = "".join(AROUND[n] for n in names[:5]) + frame.format(MARKED_UP) + "".join(AROUND[n] for n in names[5:])
    page = f"<!DOCTYPE html><title>Unseen</title><style>p {{}}</style><body class='has-sidebar'>{page}{AROUND['footer']}"
    assert main_text(page).split("\n") == ARTICLE


def test_siblings_with_running_text_stay():
    page = ("<div><h1>Title</h1><div><p>One, two, three, four.</p><p>Five, six.</p></div><div><p>Seven.</p></div>"
            "<div><a href=x>Eight</a></div></div>")
    assert main_text(page) == "Title\nOne, two, three, four.\nFive, six.\nSeven."


def test_odd_pages():
    assert main_text("no markup, x < y") == "no markup, x < y"
    assert main_text("<table><tr><td>a<td>b<tr><td>c</table>") == "a\nb\nc"
    assert main_text("<p>cut off &am") == "cut off &am"
    assert main_text("<div>" * 50_000 + "deep") == "deep"
    assert main_text("<h2>" * 20_000 + "t" + "<p>x, y</p>" * 20_000).count("\n") == 20_000
    for page in (None, "", "<p>", "<a href='x", "<nav>only a menu</nav>", '<a "' * 9_999, "<!--" * 9_999, "<script>" * 9_999):
        assert main_text(page) == ""


def test_every_row_gives_one_row(spark):
    rows = [(1, "<p>a</p>", "x"), (1, "<p>a</p>", "x"), (None, None, None), (2, "", "y")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = [(r["row"]["page_id"], r["row"]["text"], r["text"]) for r in extract(pages).collect()]
    assert sorted(found, key=repr) == sorted([(1, "x", "a"), (1, "x", "a"), (None, None, ""), (2, "y", "")], key=repr)
    assert extract(pages.limit(0)).count() == 0
