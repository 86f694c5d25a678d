"""Derived WARC records: linked metadata and plain-text conversions of responses.

Each response record gives two new ones.  The ``metadata`` record describes the capture
(status, type, title, outgoing links, sizes); the ``conversion`` record holds the page's
text.  Both name the response they come from, keep its target, date and digests, and carry
digests of their own.  The metadata record also lists all WARC and HTTP headers of the
response, as ``source-<name>`` and ``source-http-<name>``.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
# Headers of a response that its derived records repeat as they are.
KEPT = ("WARC-Target-URI", "WARC-Date", "WARC-IP-Address", "WARC-Warcinfo-ID")
ROWS_AT_ONCE = 200
COLUMNS = (
    "record_id string, record_type string, refers_to string, target_uri string, record_date string, "
    "content_type string, source_payload_digest string, block_digest string, headers map<string,string>, block string"
)

# Where the closing tag is missing, scripts and comments go on to the end of the page.
_HIDDEN = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)")
_HEAD = re.compile(r"(?is)<head\b.*?</head\s*>")
_HEAD_ENDS = re.compile(r"(?i)</head\s*>")
_BREAK = re.compile(r"(?i)</?(?:p|div|br|h[1-6]|li|ul|ol|tr|table|article|section|nav|header|footer|blockquote|pre)\b[^>]*>")
_TAG = re.compile(r"<[^>]*>")
_TITLE = re.compile(r"(?is)<title[^>]*>(.*?)</title\s*>")
_TITLE_ENDS = re.compile(r"(?i)</title\s*>")
_LINK = re.compile(r"""(?i)<a\b[^<>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
_CHARSET = re.compile(r"(?i)charset\s*=\s*[\"']?([\w-]+)")


def digest(block: bytes) -> str:
    """The labelled digest form that WARC headers use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _fields(head: bytes) -> tuple[str, list[tuple[str, str]]]:
    """First line and named fields of a header block; continued lines are joined."""
    lines = re.split(r"\r\n?|\n", re.sub(r"\r?\n[ \t]+", " ", head.decode("utf-8", "replace")))
    pairs = (line.partition(":") for line in lines[1:] if ":" in line)
    return lines[0], [(name.strip(), value.strip()) for name, _, value in pairs]


def _split(data: bytes) -> tuple[bytes, bytes]:
    found = re.search(rb"\r?\n\r?\n", data)
    return (data[: found.start()], data[found.end() :]) if found else (data, b"")


def _until_last(ends: re.Pattern, page: str) -> int:
    """Where the last match ends.  No tag that begins later is closed, so searching only up
    to here never runs to the end of a long page in vain."""
    last = 0
    for found in ends.finditer(page):
        last = found.end()
    return last


def page_text(page: str) -> str:
    """Visible text of a page, one line for each block of it."""
    page = _HIDDEN.sub(" ", page)
    cut = _until_last(_HEAD_ENDS, page)
    page = (_HEAD.sub(" ", page[:cut]) + page[cut:]).replace("\n", " ")
    cut = page.rfind(">") + 1
    shown = _TAG.sub("", _BREAK.sub("\n", page[:cut])) + page[cut:]
    lines = (" ".join(line.split()) for line in html.unescape(shown).split("\n"))
    return "\n".join(line for line in lines if line)


def derive(record: bytes | None) -> list[dict]:
    """The metadata and conversion records of one response record.

    Anything else (no record, another type, no record id) gives none.
    """
    head, block = _split(record or b"")
    version, warc = _fields(head)
    named = {name.lower(): value for name, value in warc}
    source = named.get("warc-record-id")
    if not version.startswith("WARC/") or named.get("warc-type") != "response" or not source:
        return []
    http_head, body = _split(block)
    status, http = _fields(http_head)
    kind = next((v for k, v in http if k.lower() == "content-type"), "")
    charset = _CHARSET.search(kind) or _CHARSET.search(body[:1024].decode("ascii", "replace"))
    try:
        page = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = body.decode("utf-8", "replace")
    target = named.get("warc-target-uri", "")
    payload = named.get("warc-payload-digest") or digest(body)
    title = _TITLE.search(page, 0, _until_last(_TITLE_ENDS, page))
    about = [
        ("http-status", " ".join(status.split()[1:2])),
        ("http-content-type", kind),
        ("payload-length", str(len(body))),
        ("title", " ".join(html.unescape(title[1]).split()) if title else ""),
        *((f"source-{name}", value) for name, value in warc),
        *((f"source-http-{name}", value) for name, value in http),
    ]
    for link in dict.fromkeys(html.unescape(next(filter(None, m), "")) for m in _LINK.findall(page)):
        try:
            about.append(("outlink", urljoin(target, link)))
        except ValueError:
            about.append(("outlink", link))
    found = []
    for record_type, content_type, text in (
        ("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in about)),
        ("conversion", "text/plain; charset=utf-8", page_text(page)),
    ):
        data = text.encode("utf-8", "replace")
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {record_type}').urn}>",
            "WARC-Refers-To": source,
            **{name: named[name.lower()] for name in KEPT if name.lower() in named},
            "WARC-Source-Payload-Digest": payload,
            **({"WARC-Source-Block-Digest": named["warc-block-digest"]} if "warc-block-digest" in named else {}),
            "WARC-Block-Digest": digest(data),
            "Content-Type": content_type,
            "Content-Length": str(len(data)),
        }
        found.append({"headers": headers, "block": data.decode()})
    return found


def serialize(headers: dict[str, str], block: str) -> bytes:
    """A record as a WARC file holds it."""
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"{VERSION}\r\n{head}\r\n".encode() + block.encode() + b"\r\n\r\n"


def derived_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of every response in the ``record`` column, which
    holds whole WARC records as bytes.

    Record ids follow from the response's id, so a rerun gives the same ones and repeated
    responses give equal records.  Null, empty or damaged records and other types give no
    rows; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                found = [r for record in batch.column(0).slice(start, ROWS_AT_ONCE) for r in derive(record.as_py())]
                pick = lambda name: pa.array([r["headers"].get(name) for r in found], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [
                        *map(pick, ("WARC-Record-ID", "WARC-Type", "WARC-Refers-To", "WARC-Target-URI", "WARC-Date")),
                        *map(pick, ("Content-Type", "WARC-Source-Payload-Digest", "WARC-Block-Digest")),
                        pa.array([list(r["headers"].items()) for r in found], pa.map_(pa.string(), pa.string())),
                        pa.array([r["block"] for r in found], pa.string()),
                    ],
                    [c.split()[0] for c in COLUMNS.split(", ")],
                )

    return responses.select(F.col("record").cast("binary")).mapInArrow(run, COLUMNS)
