"""WARC archives and HTML extraction."""

import datetime as dt
import hashlib
import re
import zlib

from roadside.llm import html_extraction, warc


def test_archives_round_trip(spark, tmp_path):
    long_text = "Grüße \r\n\r\nWARC/1.1\r\n" * 80
    rows = [
        (1, "http://a/1", long_text), (2, "http://a/2\r\nX: y", long_text), (3, None, long_text), (3, None, long_text),
        (4, "http://a/4", "short"), (5, "http://a/5", "short"), (6, "http://a/6", None), (7, "", ""),
        (None, "http://a/n", long_text), (8, "http://a/8", "\u0000<p>" + "x" * 300_000),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = str(tmp_path / "archives")
    warc.write_archives(pages, path)
    records = warc.read_archives(spark, path)
    got = records.collect()
    assert len(got) == len(rows)
    by_id = {r["page_id"]: r for r in got}
    assert {i for i, r in by_id.items() if r["record_type"] == "revisit"} == {"1", "2", None}
    for page_id, url, html in rows:
        record = by_id[None if page_id is None else str(page_id)]
        data = (html or "").encode()
        assert record["payload_digest"] == hashlib.sha1(data).hexdigest()
        if record["record_type"] == "response":
            assert bytes(record["payload"]) == data
    assert by_id["1"]["refers_to_page"] == "3" and by_id["1"]["refers_to"] == by_id["3"]["record_id"]
    assert by_id["1"]["payload_bytes"] == len(long_text.encode())
    assert by_id["4"]["refers_to_page"] is None


def test_archive_format(spark, tmp_path):
    """Each record is a gzip member of its own, dated in UTC wherever the
    session is; a very long record is followed by an empty member."""
    rows = [(1, "http://a/1", "x" * (17 << 20)), (2, "http://a/2", "y"), (3, "http://a/3", "z" * (17 << 20))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        warc.write_archives(pages, str(tmp_path / "a"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    members = []
    for file in (tmp_path / "a").glob("part-*"):
        rest = file.read_bytes()
        while rest:
            reader = zlib.decompressobj(wbits=31)
            members.append(reader.decompress(rest))
            assert reader.eof
            rest = reader.unused_data
    records = [m for m in members if m]
    assert len(records) == 3 and all(m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in records)
    date = re.search(rb"WARC-Date: (.*)Z\r", records[0])[1].decode()
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert abs(now - dt.datetime.fromisoformat(date)) < dt.timedelta(minutes=10)
    assert {r["page_id"]: r["payload_bytes"] for r in warc.read_archives(spark, str(tmp_path / "a")).collect()} == {
        "1": 17 << 20, "2": 1, "3": 17 << 20
    }


def test_archives_of_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


PAGE = """
<html><head><title>T</title><style>p{}</style></head><body><header>The site of the year and of the day</header>
<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies for the good of you and all of us.</div>
<article><header><h1>A title</h1></header><p>Short.</p>
<p>The cat sat on the mat and it was &lt;happy&gt; &amp; warm in the house.<br>Yes, <a href="x">very</a>.</p>
<div class="share">Share this with all of the people that you know and like</div>
<div id="comments"><p>I like this one, and the other one is also good for you.</p></div></article>
<aside>More of the same from all over the web and the world of news</aside><form>Your name</form>
<script>var t = "</p>";</script><footer>&copy; us</footer></body></html>
"""


def test_article_without_its_surroundings():
    want = "A title\nShort.\nThe cat sat on the mat and it was <happy> & warm in the house. Yes, very."
    assert html_extraction.main_text(PAGE) == want


def test_page_without_an_article():
    text = "<ul><li><a href=1>Home page</a></ul><p>The cat sat on the mat and it was happy in the house.<p>Ok.<p><a href=2>Next</a>"
    assert html_extraction.main_text(text) == "The cat sat on the mat and it was happy in the house.\nOk."


PROSE = "The cat sat on the mat and it was happy in the house."


def test_names_of_a_wrapper_do_not_discard_the_page():
    for page in [
        f'<body class="overflow-hidden"><p>{PROSE}</body>',
        f'<div class="layout has-sidebar"><p>{PROSE}</div>',
        f'<div class="content with-sidebar" aria-hidden="false"><p>{PROSE}</div>',
        f'<article class="post tag-news"><p>{PROSE}</article>',
        f'<div id="header"><article><p>{PROSE}</article><article><p>{PROSE}</article></div>',
        f'<form class="search"><main><p>{PROSE}</main></form>',
    ]:
        assert set(html_extraction.main_text(page).split("\n")) == {PROSE}, page


def test_parts_that_are_not_main_text():
    for part in [
        f"<div hidden><article>{PROSE}</article></div>",
        f'<div style="display: none"><main>{PROSE}</main></div>',
        f'<div class="wide site-header">{PROSE}</div>',
        f'<div class="header-navigation">{PROSE}</div>',
        f'<div id="comments"><article>{PROSE}</article></div>',
        f"<aside><article>{PROSE}</article></aside>",
    ]:
        assert html_extraction.main_text(f"<article>Main.</article>{part}") == "Main.", part


def test_elements_without_an_end_tag():
    for page in [
        f'<article><svg class="icon"/><p>{PROSE}</article>',
        f"<article><svg><path d='M0'/></svg><math/><p>{PROSE}</article>",
        f"<html><head><meta charset=utf-8><title>T</title><script>'<p>'</script><body><p>{PROSE}",
        f"<head><title>T</title><p>{PROSE}",
        f"<article><button-row></button-row><p>{PROSE}</article>",
    ]:
        assert html_extraction.main_text(page) == PROSE, page


def test_pages_in_other_languages():
    for text in [
        "Кошка сидела на коврике у окна, и ей было тепло и хорошо в этом старом доме.",
        "Kot siedział na macie przy oknie i było mu ciepło oraz dobrze w tym starym domu.",
        "Il gatto era seduto sul tappeto vicino alla finestra e stava bene nella vecchia casa.",
        "猫は窓のそばの敷物の上に座っていて、古い家の中はとても暖かくて気持ちがよかった。",
    ]:
        page = f"<ul><li><a href=1>Home</a></ul><div><p>{text}<p>{text}</div>"
        assert html_extraction.main_text(page) == f"{text}\n{text}"
    cyrillic = "Кошка сидела на коврике у окна, и ей было тепло и хорошо в этом старом доме."
    assert html_extraction.main_text(f"<p>{PROSE * 3}<p>{cyrillic}").endswith(cyrillic)
    words = "red green blue black white pink grey brown gold silver orange purple"
    assert html_extraction.main_text(f"<p>{PROSE * 3}<p>{words}") == PROSE * 3


def test_all_parts_of_an_article_stay():
    """Linked headings and paragraphs, captions, formulas, a legal section."""
    for part, text in [
        ('<h2><a href="/a">A heading that is a link</a></h2>', "A heading that is a link"),
        ('<p><a href="/b">A paragraph that is mostly a link</a>, not all.</p>', "A paragraph that is mostly a link, not all."),
        ("<figure><img src=a.png><figcaption>A lake.</figcaption></figure>", "A lake."),
        ("<p>So <math><mi>a</mi><mo>=</mo><mn>2</mn><annotation>a=2</annotation></math> holds.</p>", "So a=2 holds."),
        ('<section class="legal"><p>The law says this.</p></section>', "The law says this."),
    ]:
        page = f"<article><p>{PROSE}</p>{part}</article><div class=legal>All rights reserved.</div>"
        assert html_extraction.main_text(page) == f"{PROSE}\n{text}"


def test_odd_pages_end_quickly():
    for page in [None, "", "<", "<" * 100_000, '<a "' * 50_000, "<!--" * 50_000, "<div>" * 20_000, "<script>x"]:
        assert isinstance(html_extraction.main_text(page), str)
    assert html_extraction.main_text(None) == ""
