"""Derivative records refer to their response, keep its headers and digests, and read back from WARC files."""

import base64
import gzip
import hashlib
import os

import pytest

from regiolens.llm.warc import RESPONSE, build_derivatives, page_text, write_warc

# A made-up page.
PAGE = (
    "<!DOCTYPE html><html><head><title>Caf&eacute;\n menu</title><style>p{}</style></head><body><!-- <p>hidden</p> -->"
    "<SCRIPT>var x = '<p>no</p>';</SCRIPT><h1>Today</h1><p>Soup &amp; <b>bread</b><br/>3 &lt; 4</p><ul><li>A<li>B</ul></body></html>"
)
HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=ISO-8859-1\r\nX-Note: a: b\r\n"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_text():
    assert page_text(PAGE) == "Today\nSoup & bread\n3 < 4\nA\nB"
    assert page_text("") == "" and page_text("1 < 2 and plain") == "1 < 2 and plain"
    assert page_text("<p>x" + " y" * 100_000).count("y") == 100_000


def test_records_and_files(spark, scratch):
    latin = "<p>Señor</p>".encode("latin-1")
    rows = [
        ("<urn:a>", "http://x.example/a", "2024-01-01T00:00:00Z", None, HEADERS, PAGE.encode(), "x"),
        ("<urn:b>", "http://x.example/b", "2024-01-01T00:00:00Z", "sha1:GIVEN", HEADERS, latin, "x"),
        ("<urn:c>", None, None, None, None, None, "x"), ("<urn:c>", None, None, None, None, None, "x"),
    ]
    records = build_derivatives(spark.createDataFrame(rows, f"{RESPONSE}, content string")).cache()
    got = {(r.refers_to, r.warc_type): r for r in records.collect()}
    assert records.count() == 8 and len(got) == 6
    text, about = got["<urn:a>", "conversion"], got["<urn:a>", "metadata"]
    assert text.content == page_text(PAGE) and text.block_digest == sha1(text.content.encode())
    assert text.target_uri == "http://x.example/a" and text.source_payload_digest == sha1(PAGE.encode())
    for line in ("source-status: HTTP/1.1 200 OK", "source-header-x-note: a: b", "title: Café menu", f"source-payload-length: {len(PAGE)}"):
        assert line in about.content.split("\r\n")
    assert got["<urn:b>", "conversion"].content == "Señor" and got["<urn:b>", "metadata"].source_payload_digest == "sha1:GIVEN"
    assert got["<urn:c>", "conversion"].content == "" and got["<urn:c>", "conversion"].content_length == 0

    folder = os.path.join(scratch, "warc")
    write_warc(records, folder)
    read = []
    for name in sorted(os.listdir(folder)):
        data = gzip.open(os.path.join(folder, name)).read() if name.endswith(".gz") else b""
        while data:
            head, data = data.split(b"\r\n\r\n", 1)
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            size = int(fields["Content-Length"])
            assert head.startswith(b"WARC/1.1\r\n") and sha1(data[:size]) == fields["WARC-Block-Digest"]
            assert data[size : size + 4] == b"\r\n\r\n"
            read.append((fields["WARC-Refers-To"], fields["WARC-Type"]))
            data = data[size + 4 :]
    assert sorted(read) == sorted((r.refers_to, r.warc_type) for r in records.collect())


def test_empty_table(spark):
    assert build_derivatives(spark.createDataFrame([], RESPONSE)).collect() == []


@pytest.mark.parametrize("charset", ["undefined", "no-such-thing", "hex"])
def test_unknown_character_sets_count_as_utf8(spark, charset):
    headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset={charset}\r\n"
    rows = [("<urn:r>", "http://a.example/", None, None, headers, bytearray("<p>é</p>".encode()))]
    got = build_derivatives(spark.createDataFrame(rows, RESPONSE)).filter("warc_type = 'conversion'").collect()
    assert [r.content for r in got] == ["é"]
