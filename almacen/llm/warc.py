"""Metadata and plain-text records derived from archived web responses.

Each WARC response gives two new records.  A metadata record lists the source's
HTTP headers, its title and its digests; a conversion record holds the page as
plain text.  Both refer to the response by its record id, and their own ids
follow from it, so a rerun writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

# The rest of a tag.  A ">" in a quoted value does not end it; a quote that is never closed counts as text of the tag.
_REST = r"""(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""
# A title up to its closing tag.
_WHOLE_TITLE = rf"<title\b{_REST}(?:[^<]++|<(?!/title\b|body\b))*+</title\s*>"
# Comments and what browsers never show, whole; an unclosed one runs to the end.
_HIDDEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)|{_WHOLE_TITLE}", re.S | re.I)
# A head up to its closing tag.  One without, which HTML allows, ends at the first text or element that cannot stand in a head.
_HEAD = re.compile(
    rf"""<head(?=[\s/>])(?:[^<]++|<(?!/head\b|body\b))*+</head\s*>
    |<head(?=[\s/>]){_REST}(?:\s++|</?(?:base|basefont|bgsound|link|meta)\b{_REST}|<title\b{_REST}[^<]*)*+""",
    re.X | re.I,
)
_TITLE = re.compile(rf"<title\b{_REST}(.*?)</title", re.S | re.I)
_BREAK = re.compile(
    r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b" + _REST, re.I
)
_TAG = re.compile(r"<[/!?a-z]" + _REST, re.I)
_BLANKS = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[ \n]*")

SCHEMA = """warc_type string, record_id string, refers_to string, target_uri string, date string, content_type string,
    source_headers string, source_digest string, block_digest string, content_length long, header string, block string"""


def plain_text(page: str) -> str:
    """The visible text of an HTML page, a line for each block of it."""
    text = _TAG.sub("", _BREAK.sub("\n", _HEAD.sub(" ", _HIDDEN.sub(" ", page))))
    return _LINES.sub("\n", _BLANKS.sub(" ", html.unescape(text).replace("\r", "\n"))).strip()


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(kind: str, source: dict, content_type: str, block: str) -> dict:
    data = block.encode("utf-8", "surrogatepass")
    own_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source['record_id']} {source['source_digest']}')}>"
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": own_id,
        "WARC-Refers-To": source["record_id"],
        "WARC-Target-URI": source["target_uri"],
        "WARC-Date": source["date"],
        "WARC-Block-Digest": digest(data),
        "Content-Type": content_type,
        "Content-Length": str(len(data)),
    }
    return {
        "warc_type": kind,
        "record_id": own_id,
        "refers_to": source["record_id"],
        "target_uri": source["target_uri"],
        "date": source["date"],
        "content_type": content_type,
        "source_headers": source["http_headers"],
        "source_digest": source["source_digest"],
        "block_digest": fields["WARC-Block-Digest"],
        "content_length": len(data),
        "header": "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n",
        "block": block,
    }


def derive(source: dict) -> list[dict]:
    """The metadata and the conversion record of one response."""
    page = source["payload"] or ""
    source = source | {"source_digest": source["payload_digest"] or digest(page.encode("utf-8", "surrogatepass"))}
    title = _TITLE.search(page)
    about = [("source-digest", source["source_digest"]), ("source-length", len(page.encode("utf-8", "surrogatepass")))]
    if title:
        about.append(("title", " ".join(html.unescape(_TAG.sub("", title[1])).split())))
    for line in (source["http_headers"] or "").splitlines():
        name, colon, value = line.partition(":")
        about.append((f"http-{name.strip().lower()}", value.strip()) if colon else ("http-status", line.strip()))
    fields = "".join(f"{name}: {value}\r\n" for name, value in about if value != "")
    return [_record("metadata", source, "application/warc-fields", fields), _record("conversion", source, "text/plain; charset=utf-8", plain_text(page))]


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for each response: metadata and plain text.

    `responses` has record_id, target_uri, date, http_headers, payload and
    payload_digest, all strings, any of them null: a null payload counts as
    empty, a missing digest is computed, and a null field is left out of the
    header.  `header` followed by `block` and two line ends is the record as it
    stands in a WARC file.  Repeated responses give repeated records.
    """

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch.astype(object).where(batch.notna(), None).to_dict("records")
            if rows:
                yield pd.DataFrame([record for row in rows for record in derive(row)])

    columns = ["record_id", "target_uri", "date", "http_headers", "payload", "payload_digest"]
    return responses.select(*columns).mapInPandas(convert, SCHEMA)
