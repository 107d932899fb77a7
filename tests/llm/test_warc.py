"""Derived WARC records of ordinary, packed and broken pages. All pages are made up for the tests."""

from __future__ import annotations

import gzip
import random
import time
import zlib
from html.parser import HTMLParser

import pytest

from vitrine.llm.html_text import BLOCKS, HIDDEN, read_page
from vitrine.llm.warc import derivatives, derive, digest, read_record

COLUMNS = "record_id string, target_uri string, warc_date string, response binary, warc_headers map<string,string>"


class _Reader(HTMLParser):
    """Text and links by the parser of the standard library."""

    def __init__(self, page: str):
        super().__init__()
        self.out, self.links, self.hidden = [], [], 0
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.hidden += tag in HIDDEN
        self.out.append("\n" if tag in BLOCKS else "")
        self.links += [v or "" for k, v in attrs if tag == "a" and k == "href"][:1]

    def handle_endtag(self, tag):
        self.hidden -= tag in HIDDEN
        self.out.append("\n" if tag in BLOCKS else " " if tag in HIDDEN else "")

    def handle_data(self, data):
        self.out.append("" if self.hidden else data)

    def handle_comment(self, data):
        self.out.append(" ")

    def text(self) -> str:
        lines = (" ".join(line.split()) for line in "".join(self.out).split("\n"))
        return "\n".join(line for line in lines if line)


def test_pages_read_as_by_another_parser():
    rng = random.Random(3)
    pieces = ["<p>", "</p>", "<b>", "</b>", "<div class='a > b'>", "</div>", "one ", "two", " 3 < 4 ", "&amp;", "&eacute;", "<br/>", "<!-- <p>no</p> -->",
              "<script>if (a < b) {}</script>", "<STYLE>p {}</STYLE>", '<a id=x href="/l?a=1&amp;b=2">', "<a href=/plain>", "</a>", "<td>", "\n", "<title>T &lt;b&gt;</title>"]
    for _ in range(2000):
        page = "".join(rng.choices(pieces, k=rng.randint(0, 25)))
        want, got = _Reader(page), read_page(page)
        assert (got.text, got.links) == (want.text(), want.links), page


@pytest.mark.parametrize("piece", ["<!--", "<a ", "<script>", "<title>", "<a href='", '<a href="x', "<", "</", "<p =  ", "&#9", "<a href=x>", "<template><p>", "="])
def test_ten_megabytes_of_open_tags_take_seconds(piece):
    page = ("<p>begin</p>" + piece * (10_000_000 // len(piece)))
    start = time.monotonic()
    assert read_page(page).text.startswith("begin")
    assert time.monotonic() - start < 30


def _answer(body: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def _chunks(body: bytes) -> bytes:
    return b"".join(b"%x;n=1\r\n%s\r\n" % (len(body[i:i + 7]), body[i:i + 7]) for i in range(0, len(body), 7)) + b"0\r\n\r\n"


def test_packed_bodies_are_unpacked():
    page = "<title>é</title><p>größer</p>"
    body, plain = page.encode(), zlib.compressobj(wbits=-15)
    answers = [_answer(body), _answer(gzip.compress(body[:9]) + gzip.compress(body[9:]), "Content-Encoding: gzip"), _answer(zlib.compress(body), "content-encoding: deflate"),
               _answer(plain.compress(body) + plain.flush(), "Content-Encoding: deflate"), _answer(_chunks(body), "Transfer-Encoding: chunked"),
               _answer(_chunks(gzip.compress(body)), "Transfer-Encoding: chunked", "Content-Encoding: gzip"), _answer(body, "Transfer-Encoding: chunked", "Content-Encoding: gzip"),
               _answer(page.encode("latin-1"), "Content-Type: text/html; charset=ISO-8859-1"), _answer(body, "Content-Type: text/html; charset=punycode"),
               _answer(b"<meta charset='latin-1'>" + page.encode("latin-1"))]
    for answer in answers:
        metadata, conversion = derive("<urn:1>", None, None, answer)
        assert conversion[8] == "é\ngrößer" and "title: é\r\n" in metadata[8]
        assert metadata[7] == digest(answer.partition(b"\r\n\r\n")[2])
    cut = derive("<urn:1>", None, None, _answer(gzip.compress(random.Random(1).randbytes(50_000).hex().encode())[:-9000], "Content-Encoding: gzip"))
    assert len(cut[1][8]) > 50_000
    assert derive("<urn:1>", None, None, _answer(b"\x0b\x02\x80", "Content-Encoding: br"))[1][8] == ""


def test_every_record_has_its_own_id_and_keeps_its_source(spark):
    one = _answer(b"<p>a</p>")
    rows = [("<urn:1>", "u", "d", one, {"WARC-IP-Address": "192.0.2.1", "WARC-Payload-Digest": "sha1:GIVEN"}), ("<urn:2>", "u", "d", one, None), ("<urn:2>", "u", "d", one, {}),
            (None, None, None, None, None), (None, None, None, None, None)]
    made = derivatives(spark.createDataFrame(rows, COLUMNS)).collect()
    assert len(made) == 10 == len({r.record_id for r in made})
    first = {r.warc_type: r for r in made if r.refers_to == "<urn:1>"}
    assert "warc-header: WARC-IP-Address: 192.0.2.1" in first["metadata"].content
    assert read_record(first["conversion"].record)[0]["WARC-Source-Payload-Digest"] == "sha1:GIVEN"
    alone = derivatives(spark.createDataFrame(rows[:1], COLUMNS).drop("warc_headers")).collect()
    assert {r.record_id for r in alone} == {r.record_id for r in first.values()}
    assert derivatives(spark.createDataFrame([], COLUMNS)).count() == 0
