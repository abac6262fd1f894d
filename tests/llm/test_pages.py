"""Main text of made-up pages."""

from __future__ import annotations

import itertools
import random

from salesmart.llm import pages


def texts(spark, rows):
    found = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return sorted((r.page.page_id is None, r.page.page_id or 0, r.text, r.n_chars, r.n_shared) for r in found.collect())


def text_of(html):
    return "\n".join(text for text, place in pages.blocks(html) if place != pages.BOX)


def test_markup_decides_what_it_names():
    html = """<!DOCTYPE html><html class="ad"><head><title>T</title><style>p{}</style><script>var t="</p><p>no";</script></head>
    <body><header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav><!-- <p>no</p> --><div class='top ad'>Buy</div>
    <div class="content with-sidebar"><article><header><h1>A &amp;&nbsp;B &lt;i&gt;</h1></header><p><b>One
    two.<br><p>Th<i>re</i>e</p></p></b> loose <div id="comments"><p>Nice!</p></div><footer>By me</footer></article></div>
    <aside>More</aside><form>Name <input name=x></form><footer>&copy; us"""
    assert text_of(html) == "A & B <i>\nOne two.\nThree\nloose"
    assert [text_of(h) for h in (None, "", "plain &eacute;", "<p>a<p>b</x></p>c")] == ["", "", "plain é", "a\nb\nc"]


def test_lines_of_the_nearest_page_go(spark):
    site = "<div>Home</div><div>All offers</div>{}<div>Imprint</div>"
    rows = [(i, f"http://h/a/{i}?x#y", site.format(f"<p>Own text of page {i}, which is longer than its frame.</p>")) for i in range(6)]
    rows += [(10, "http://other/a/1", site.format("<p>alone</p>")), (11, None, "<p>Home</p>"), (12, "http://h/b", None), (None, "no url", "<p>x</p>")]
    rows.append(rows[0])
    found = texts(spark, rows)
    own = [f"Own text of page {i}, which is longer than its frame." for i in (0, *range(6))]
    assert [r[2] for r in found[:7]] == own
    assert all(r[3:] == (len(r[2]), 3) for r in found[:7])
    assert [r[2] for r in found[7:]] == ["Home\nAll offers\nalone\nImprint", "Home", "", "x"]


def test_articles_and_copies_stay_whole(spark):
    same = "<article><p>Licence terms.</p><p>{}</p></article><p>Frame of both pages</p>"
    copy = "<p>The only text of this page.</p><p>It has two addresses.</p>"
    rows = [(1, "http://h/1", same.format("a" * 60)), (2, "http://h/2", same.format("b" * 60)), (3, "http://c/1", copy), (4, "http://c/1?print", copy)]
    whole = "The only text of this page.\nIt has two addresses."
    assert [r[2] for r in texts(spark, rows)] == ["Licence terms.\n" + "a" * 60, "Licence terms.\n" + "b" * 60, whole, whole]


def test_shared_lines_are_a_longest_common_subsequence():
    random.seed(3)
    for _ in range(300):
        own, other = ([random.randrange(4) for _ in range(random.randrange(9))] for _ in range(2))
        found = pages.shared_lines(own, other)
        assert found == sorted(set(found))

        def fits(part, other=other):
            rest = iter(other)
            return all(line in rest for line in part)

        assert fits([own[i] for i in found])
        longest = max(n for n in range(len(own) + 1) if any(map(fits, itertools.combinations(own, n))))
        assert len(found) == longest


def test_no_pages_and_other_columns(spark):
    assert texts(spark, []) == []
    rows = spark.createDataFrame([(1, "http://h/1", "<p>a</p>", "k", "t")], "page_id long, url string, html string, key string, text string")
    assert [(r.page.text, r.text) for r in pages.main_text(rows).collect()] == [("t", "a")]


def test_very_long_page(spark):
    html = "<article>" + "<p>word &amp; word</p>" * 30000 + "</article>"
    assert texts(spark, [(1, "http://h/1", html)])[0][3] == 12 * 30000 - 1
