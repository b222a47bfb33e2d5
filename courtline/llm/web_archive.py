"""Derivatives of web archives: metadata and plain-text records made from captured responses.

Each response gives a ``metadata`` record, which keeps its HTTP headers and lists its title and links, and a
``conversion`` record with its plain text.  Both refer to the response by its record id, name each other, and carry
digests of their own blocks; the response's own digest is kept with them.  The ids of new records follow from
the response's id, so a second run makes the same ones.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import uuid
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

HIDDEN = {"script", "style", "template", "noscript"}
BREAKS = {"address", "article", "aside", "blockquote", "br", "dd", "div", "dl", "dt", "footer", "form", "h1", "h2", "h3", "h4",
          "h5", "h6", "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section", "table", "td", "th", "title", "tr", "ul"}
RECORDS = ("warc_type string, record_id string, refers_to string, concurrent_to string, target_uri string, warc_date string, "
           "source_digest string, source_headers string, content_type string, block_digest string, block string")


class Page(HTMLParser):
    """The title, links and text of a page; blocks of text stand on lines of their own."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.hidden, self.in_title, self.title, self.links, self.parts = "", False, "", [], []
        self.feed(html)
        self.close()
        lines = (" ".join(line.split()) for line in "".join(self.parts).split("\n"))
        self.text = "\n".join(line for line in lines if line)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in HIDDEN and not self.hidden:
            self.hidden = tag
        self.in_title |= tag == "title"
        self.links += [value.strip() for name, value in attrs if tag == "a" and name == "href" and value]
        if tag in BREAKS:
            self.parts.append("\n")

    def handle_endtag(self, tag: str) -> None:
        self.hidden = "" if tag == self.hidden else self.hidden
        self.in_title &= tag != "title"
        if tag in BREAKS:
            self.parts.append("\n")

    def handle_data(self, data: str) -> None:
        if self.in_title:
            self.title += data
        elif not self.hidden:
            self.parts.append(data)


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _resolved(base: str, link: str) -> str:
    try:
        return urljoin(base, link)
    except ValueError:  # not an address
        return link


def derived(response: dict) -> list[dict]:
    """The metadata and the conversion record of one response."""
    source, uri = response["record_id"], response["target_uri"] or ""
    page = Page(response["payload"] or "")
    seed = source if source is not None else f"{uri} {response['warc_date']} {response['payload_digest']}"
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {seed}')}>" for kind in ("metadata", "conversion")}
    one_line = " ".join(page.title.split())
    fields = [("title", one_line)] * bool(one_line) + [("outlink", " ".join(_resolved(uri, x).split())) for x in dict.fromkeys(page.links)]
    blocks = {"metadata": ("application/warc-fields", "".join(f"{name}: {value}\r\n" for name, value in fields)),
              "conversion": ("text/plain; charset=utf-8", page.text)}
    return [{"warc_type": kind, "record_id": ids[kind], "refers_to": source, "concurrent_to": ids[other],
             "target_uri": response["target_uri"], "warc_date": response["warc_date"], "source_digest": response["payload_digest"],
             "source_headers": response["http_headers"], "content_type": blocks[kind][0],
             "block_digest": digest(blocks[kind][1].encode("utf-8", "replace")), "block": blocks[kind][1]}
            for kind, other in (("metadata", "conversion"), ("conversion", "metadata"))]


def derive_records(responses: DataFrame, rows_at_once: int = 256) -> DataFrame:
    """Two records for every row of ``responses``.

    ``responses`` has record_id, target_uri, warc_date, payload_digest, http_headers and payload, all text; other columns
    are not read.  A null or empty payload gives empty blocks.  A response without an id still gives two linked records,
    whose refers_to is null.  Repeated responses give equal records.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows_at_once):
                rows = [record for row in batch.slice(at, rows_at_once).to_pylist() for record in derived(row)]
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    return responses.select("record_id", "target_uri", "warc_date", "payload_digest", "http_headers", "payload").mapInArrow(run, RECORDS)


_SCHEMA = pa.schema([(field.split()[0], pa.string()) for field in RECORDS.split(", ")])


def serialised(record: dict) -> bytes:
    """A record as it stands in an archive file; the source's headers go with metadata."""
    block = (record["block"] or "").encode("utf-8", "replace")
    if record["warc_type"] == "metadata" and record["source_headers"]:
        block += b"".join(b"http-header: " + line.encode("utf-8", "replace") + b"\r\n" for line in record["source_headers"].splitlines() if line.strip())
    head = [("WARC-Type", record["warc_type"]), ("WARC-Record-ID", record["record_id"]), ("WARC-Refers-To", record["refers_to"]),
            ("WARC-Concurrent-To", record["concurrent_to"]), ("WARC-Target-URI", record["target_uri"]), ("WARC-Date", record["warc_date"]),
            ("WARC-Source-Payload-Digest", record["source_digest"]), ("WARC-Block-Digest", digest(block)),
            ("Content-Type", record["content_type"]), ("Content-Length", str(len(block)))]
    lines = "".join(f"{name}: {value}\r\n" for name, value in head if value is not None)
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def write_archive(records: DataFrame, folder: str) -> DataFrame:
    """Write records to gzipped archive files in ``folder``, a member for each; returns (name, n_records) of the files.

    A task that is run again writes another file; those listed are of the attempts that Spark accepted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, count = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz", 0
        store, path = fs.FileSystem.from_uri(f"{folder}/{name}")
        store.create_dir(os.path.dirname(path))
        with store.open_output_stream(path, compression=None) as out:
            for record in (row for batch in batches for row in batch.to_pylist()):
                out.write(gzip.compress(serialised(record), mtime=0))
                count += 1
        yield pa.RecordBatch.from_pydict({"name": [name], "n_records": [count]})

    records.mapInArrow(run, "name string, n_records bigint").write.parquet(f"{folder}/written")
    return records.sparkSession.read.parquet(f"{folder}/written")
