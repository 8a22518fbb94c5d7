"""WARC archives by exact round trip; page text on small pages made up for the test."""

import gzip
import hashlib
import time
from datetime import UTC, datetime

import pytest

from rebound.llm import html_text, warc

PAGES = "page_id bigint, url string, html string"


def test_archives_round_trip(spark, tmp_path):
    long = "<p>made-up page, é\r\n\r\nWARC/1.1\r\n</p>" * 40
    rows = [(k, f"http://example.com/{k}", long) for k in range(1, 40)]  # copies
    rows += [(50, None, None), (51, "http://example.com/\nx", ""), (52, "u", "short"), (53, "u", "short"), (54, "v", long + "x")]
    warc.write_archives(warc.resolve_revisits(spark.createDataFrame(rows, PAGES).repartition(4)), str(tmp_path / "warc"))
    read = warc.read_archives(spark, str(tmp_path / "warc"))
    full = {r.page_id: r.payload for r in warc.restore_payloads(read).collect()}
    assert full == {page: html or "" for page, _, html in rows}
    for r in read.collect():
        data = full[r.page_id].encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 39) if r.page_id < 39 else ("response", None))


def test_every_record_is_valid_and_equal_rows_are_kept_once(spark, tmp_path):
    """Repeated rows, pages without an id, pages with two payloads, and columns named like the operator's own."""
    big, other = "<p>made-up page</p>" * 99, "<p>another one</p>" * 99
    rows = [(1, "u", big), (1, "u", big), (1, "v", big), (2, "u", other), (2, "u", big), (3, "s", "small"), (3, "s", "small"),
            (None, None, big), (None, None, big), (9, "w", "\r\n\r\n" * 2000)]
    pages = spark.createDataFrame(rows, PAGES).selectExpr("*", "'x' as copy", "'x' as refers_to", "'x' as original", "'x' as block")
    path = str(tmp_path / "warc")
    written = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    warc.write_archives(warc.resolve_revisits(pages), path, written)
    read = warc.read_archives(spark, path)
    kept = sorted(((r.page_id or 0, len(r.payload or ""), r.record_type, r.refers_to) for r in read.collect()), key=str)
    assert kept == sorted([(1, 0, "revisit", 2)] * 3 + [(2, len(other), "response", None), (2, len(big), "response", None)]
                          + [(3, 5, "response", None)] * 2 + [(0, len(big), "response", None)] * 2 + [(9, 8000, "response", None)], key=str)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).collect()
    heads = [fields for f in files for fields, _ in warc.records(gzip.decompress(f.content))]
    assert len({h["warc-record-id"] for h in heads}) == len(rows)
    assert {h["warc-date"] for h in heads} == {"2024-05-06T07:08:09Z"}
    assert {h["warc-refers-to"] for h in heads if "warc-refers-to" in h} < {h["warc-record-id"] for h in heads}


def test_only_the_first_of_equal_rows_keeps_the_payload(spark):
    big = "<p>made-up page</p>" * 99
    resolved = warc.resolve_revisits(spark.createDataFrame([(4, "u", big)] * 3, PAGES)).collect()
    assert sorted(str(r.refers_to) for r in resolved) == ["4", "4", "None"]


def test_no_pages(spark, tmp_path):
    warc.write_archives(warc.resolve_revisits(spark.createDataFrame([], PAGES)), str(tmp_path / "warc"))
    assert warc.read_archives(spark, str(tmp_path / "warc")).count() == 0


ARTICLE = "<h1>Title</h1><p>First, with  some\nwords &amp; more.<p>Second, <b>bold</b>, <a href=x>link</a>.</p>"
TEXT = "Title\n\nFirst, with some words & more.\n\nSecond, bold, link."
PART = "A paragraph, one of several, of a text in parts."
LONG = f"<p>{PART}</p>"


@pytest.mark.parametrize("html, text", [
    (None, ""),
    ("", ""),
    ("just text", "just text"),
    (f"<nav><a>Home</a></nav><article>{ARTICLE}</article><footer>&copy; me</footer>", TEXT),
    (f"<header><p>Site, name</p></header><div id=main>{ARTICLE}</div><div class='side sidebar'><p>Other, things, here</p></div>", TEXT),
    (f"<article>{ARTICLE}<div class=comments><p>I, for one, agree, fully.</p></div></article>", TEXT),
    (f"<article>{ARTICLE}<form><p>Your mail</p></form><script>var t='</p>';</script><style>p{{}}</style></article>", TEXT),
    (f"<article>{ARTICLE}", TEXT),  # cut off
    ("<ul><li><a href=1>one</a><li><a href=2>two</a></ul><div><p>The only, real, sentence of this page.</p></div>",
     "The only, real, sentence of this page."),
    # Parts of the text beside the article element.
    (f"<main><h1>Title</h1><p>A lead.</p><article>{LONG * 6}</article><ul><li><a href=1>Next page</a></ul></main>",
     "\n\n".join(["Title", "A lead."] + [PART] * 6)),
    (f"<main><header><h1>Title</h1></header><article>{LONG * 6}</article><article>{LONG * 2}</article>"
     f"<article><a href=1>{PART}</a></article></main>", "\n\n".join(["Title"] + [PART] * 8)),
    # Frames named after the furniture beside the article.
    (f"<div class='content-sidebar-wrap'><article>{ARTICLE}</article><div class=sidebar><p>Other, things</p></div></div>", TEXT),
    (f"<main><div class=has-sidebar>{ARTICLE}<div class=related><p>More, here</p></div></div></main>", TEXT),
    (f"<div id=page class=no-sidebar><div class=with-menu>{ARTICLE}</div></div><div class=widget>Hi</div>", TEXT),
    (f"<form id=page><div class=search>Find</div><main>{ARTICLE}</main></form>", TEXT),
    # Comments longer than the article.
    (f"<article><p>{'A short article. ' * 6}</p><div class=post-comments>{'<p>I, for one, agree.</p>' * 40}</div></article>",
     ("A short article. " * 6).strip()),
    # A head without its end.
    (f"<html><head><title>Name</title><meta charset=utf-8><body>{ARTICLE}</body></html>", TEXT),
    (f"<head><title>Name</title><style>p{{}}</style><div>{ARTICLE}</div>", TEXT),
    ("<head><title>Name</title>just text", "just text"),
    # Headings and sections named after their own text.
    *[(f"<article><h1>A</h1>{LONG}<h2 id={name}>Part</h2>{LONG}</article>", f"A\n\n{PART}\n\nPart\n\n{PART}")
      for name in ("social-impact", "search-and-rescue", "notices", "comments", "related")],
    *[(f"<article>{LONG}<section id={name}><h2>Part</h2>{LONG}</section></article>", f"{PART}\n\nPart\n\n{PART}")
      for name in ("related-work", "social-impact", "menu-of-the-day", "cookieRecipes")],
    # Short ends and lists beside the container with most text.
    (f"<div id=text><div>{LONG * 9}</div><p>The end.</p></div>", "\n\n".join([PART] * 9 + ["The end."])),
    (f"<body><div>{LONG * 9}</div><ul><li>Salt<li>Oil</ul><p>The end.</p></body>", "\n\n".join([PART] * 9 + ["Salt", "Oil", "The end."])),
    (f"<div id=text><h2>Start</h2><p>Short.</p><div><h2>More of it</h2>{LONG * 9}</div><h2>Last</h2><div>The end.</div></div>",
     "\n\n".join(["Start", "Short.", "More of it"] + [PART] * 9 + ["Last", "The end."])),
    # What stands beside an article but isn't part of it.
    *[(f"<body>{before}<article>{ARTICLE}</article>{after}</body>", TEXT) for before, after in (
        ("<h1>The Daily Name</h1>", ""), ("<div>The Daily Name</div>", ""), ("<p class=site-title>The Daily Name.</p>", ""),
        ("", "<h2>More stories</h2><ul><li><a href=1>One, two.</a><li><a href=2>Three.</a></ul>"), ("", "<h2>More stories</h2>"),
        ("", "<p>\u00a9 2024 The Daily Name.</p>"), ("", "<div>Copyright The Daily Name. All rights reserved.</div>"),
        ("", "<ol class=commentlist><li><p>I, for one, agree, fully, with all of it.</p></ol>"),
        ("", "<div id=commentsSection><p>I, for one, agree, fully, with all of it.</p></div>"))],
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_time_follows_the_size_of_the_page():
    """Deeply nested elements with names of furniture, and ends without starts."""

    def seconds(depth):
        html = "<div class=menu><p>Some words, here.</p>" * depth + "</section>" * depth
        start = time.process_time()
        html_text.main_text(html)
        return time.process_time() - start

    seconds(100)
    assert seconds(20_000) < 40 * seconds(2_000) + 0.1


def test_extraction_keeps_every_row(spark):
    pages = spark.createDataFrame([(1, "u", f"<article>{ARTICLE}</article>"), (1, "u", None), (None, None, "é")], PAGES)
    got = html_text.extract_main_text(pages).collect()
    assert sorted(r.n_chars for r in got) == [0, 1, len(TEXT)]
