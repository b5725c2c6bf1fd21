"""Page operators on small made-up pages."""

from __future__ import annotations

import base64
import hashlib

import pytest

from staylens.llm import html_text, url_filter, warc

SCHEMA = "page_id long, url string, html string, text string"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("plain &lt;b&gt;", "plain <b>"),
        ("<nav>a</nav><article><h1>T &amp; U</h1><p>So<b>me</b> \n text<p class='ad'>buy<p>more</article><footer>f", "T & U Some text more"),
        ("<header>Site</header><main><p>One.</p><section id='comments'><p>hi</section></main><aside>x</aside>", "One."),
        ("<form><article>In a form<input></article></form>", "In a form"),
        ("<![odd x]><p>kept", "kept"),
        ("<div class='content-sidebar-wrap'><main><p>One.</main><aside class='sidebar'><article>x</article></aside></div>", "One."),
        ("<div class='page-with-sidebar'><article><p>One.</article><div id='comments'><article>hi</article></div></div>", "One."),
        ("<main><h1>T</h1><div class='elementor-widget'><p>One.</p></div></main>", "T One."),
        ("<div class='sidebar-layout'><p>All there is.</p></div>", "All there is."),
        ("<nav><a href='/'>Home</a><article><p>One.</p></article>", "One."),
        ("<article><p>" + "Long text. " * 40 + "</article><article><p>Short.</p></article>", "Long text. " * 40 + "Short."),
        ("<body><p>" + "Long text. " * 40 + "<p><a href='/x'>See the report</a><ul><li><a>Home</a></ul>", "Long text. " * 40 + "See the report"),
        ("<main><h2 class='section-header'>T</h2><p>One.</main>", "T One."),
    ],
)
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_other_columns_are_kept(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a", "old"), (None, None, None, None)], SCHEMA)
    assert {tuple(r) for r in html_text.with_main_text(pages).collect()} == {(1, "u", "a"), (None, None, "")}


def test_longest_rule_wins(spark):
    urls = {
        "http://a.Example.net/en/1?x#y": ("example.net/en/", "allow"),
        "http://example.net/de": ("net/", "block"),
        "https://b.org/fr/": ("org/fr/", "allow"),
        "https://b.org?/fr/": (None, "allow"),
        "https://cheap-pills.org/": (None, "block"),
        "no scheme": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, None, None) for i, u in enumerate(urls)], SCHEMA)
    found = url_filter.filter_urls(pages, ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]).orderBy("page_id")
    assert [(r.rule, r.verdict) for r in found.collect()] == [*urls.values()]


def test_archives_round_trip(spark, scratch):
    rows = [(i, f"http://h/{i} \n", f"<p>{i % 7} é" * (i % 7), None) for i in range(60)] + [(99, None, None, None), (3, "http://h/3", "<p>3 é" * 3, None)]
    pages = spark.createDataFrame(rows, SCHEMA).repartition(4)
    files = warc.write_archives(pages, f"{scratch}/a", shard_bytes=300, roll_bytes=500)
    assert len(files) > 3
    found = warc.read_archives(spark, f"{scratch}/a", files).collect()
    first = {}
    for key, _, html, _ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html or "", key)
    assert len(found) == len(rows)
    by_digest = {base64.b32encode(hashlib.sha1(h.encode()).digest()).decode(): (len(h.encode()), k) for h, k in first.items()}
    assert sum(r.record_type == "response" for r in found) == len(first)
    for r in found:
        size, key = by_digest[r.payload_digest]
        assert r.payload_bytes == size
        assert (r.refers_to or r.page_id) == key or r.refers_to == key
    assert warc.read_archives(spark, f"{scratch}/b", warc.write_archives(pages.limit(0), f"{scratch}/b")).count() == 0
