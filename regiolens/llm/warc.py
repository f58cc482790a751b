"""WARC derivatives: metadata and plain-text conversion records made from responses.

Each response record gives two records that refer back to it: a ``metadata``
record with the source's headers, digests and title, and a ``conversion`` record
with the page's text.
"""

from __future__ import annotations

import hashlib
import html
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of a response record: WARC header fields, the HTTP header block and the body.
RESPONSE = "record_id string, target_uri string, date string, payload_digest string, http_headers string, payload binary"
DERIVATIVE = (
    "record_id string, warc_type string, refers_to string, target_uri string, date string, content_type string, "
    "source_payload_digest string, block_digest string, content_length bigint, content string"
)

_HIDDEN = re.compile(r"<!--.*?-->|<(script|style|noscript|template|svg|head)\b.*?</\1\s*>", re.I | re.S)
_BREAK = re.compile(
    r"</?(?:p|div|br|hr|li|ul|ol|dl|dt|dd|h[1-6]|tr|table|section|article|nav|header|footer|aside|blockquote|pre)\b[^>]*>",
    re.I,
)
_TAG = re.compile(r"</?[a-z][^>]*>|<![a-z][^>]*>", re.I)
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.I | re.S)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


def page_text(page: str) -> str:
    """Visible text of an HTML page, one line per block element, without blank lines."""
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page))))
    return "\n".join(line for raw in text.split("\n") if (line := " ".join(raw.split())))


def digest(block: bytes) -> str:
    """Digest in the form that WARC headers use."""
    return "sha1:" + b32encode(hashlib.sha1(block).digest()).decode()


def _decoded(headers: str, payload: bytes) -> str:
    named = _CHARSET.search(headers)
    try:
        return payload.decode(named[1] if named else "utf-8", "replace")
    except (LookupError, UnicodeError):
        return payload.decode("utf-8", "replace")


def _derive(source) -> Iterator[tuple]:
    """The two derivatives of one response, in the order of ``DERIVATIVE``."""
    headers, payload = source.http_headers or "", source.payload or b""
    page, own_digest = _decoded(headers, payload), source.payload_digest or digest(payload)
    status, *fields = headers.strip().splitlines() or [""]
    title = _TITLE.search(page)
    described = {
        "source-status": status,
        **{f"source-header-{name.strip().lower()}": value.strip() for name, _, value in (f.partition(":") for f in fields)},
        "source-payload-digest": own_digest,
        "source-payload-length": len(payload),
        "title": " ".join(html.unescape(title[1]).split()) if title else "",
    }
    blocks = {
        "metadata": ("application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in described.items() if v != "")),
        "conversion": ("text/plain; charset=utf-8", page_text(page)),
    }
    for kind, (content_type, content) in blocks.items():
        block = content.encode("utf-8", "replace")
        name = uuid.uuid5(uuid.NAMESPACE_URL, f"{source.record_id} {source.target_uri} {source.date} {kind}")
        yield (f"<urn:uuid:{name}>", kind, source.record_id, source.target_uri, source.date, content_type,
               own_digest, digest(block), len(block), content)


def build_derivatives(responses: DataFrame) -> DataFrame:
    """A ``metadata`` and a ``conversion`` record for each response record.

    ``responses`` has the columns of ``RESPONSE``; others are ignored.  ``refers_to``,
    ``target_uri`` and ``date`` come from the response, ids are derived from them, so a
    rerun gives the same records and repeated responses give repeated ones.  A missing payload
    digest is computed.  A null payload counts as an empty page, null headers as none, and
    an unknown character set as UTF-8.
    """
    names = [field.split()[0] for field in DERIVATIVE.split(", ")]

    def derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # None instead of pandas' markers for missing values.
            rows = batch.astype(object).where(batch.notna(), None).itertuples(index=False)
            yield pd.DataFrame([record for row in rows for record in _derive(row)], columns=names)

    wanted = [field.split()[0] for field in RESPONSE.split(", ")]
    return responses.select(*wanted).mapInPandas(derive, DERIVATIVE)


def write_warc(records: DataFrame, path: str) -> None:
    """Write derivative records as gzip-compressed WARC/1.1 files under ``path``."""
    fields = {
        "WARC-Type": "warc_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to",
        "WARC-Target-URI": "target_uri", "WARC-Date": "date", "WARC-Block-Digest": "block_digest",
        "Content-Type": "content_type", "Content-Length": "content_length",
    }
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        *[F.concat(F.lit(f"{name}: "), F.col(column).cast("string")) for name, column in fields.items()],
    )
    record = F.concat(head, F.lit("\r\n\r\n"), F.col("content"))
    records.select(record.alias("value")).write.text(path, compression="gzip", lineSep="\r\n\r\n")
