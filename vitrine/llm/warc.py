"""Metadata and plain-text conversion records derived from WARC response records.

Each response gives two records that name it in WARC-Refers-To: a metadata record
with the response's status line, headers, title and links, and a conversion
record with the page's text. Every record carries the digest of its block and the
source's payload digest, so a reader can check both the record and its origin.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.html_text import read_page
from vitrine.llm.http_message import read_response
from vitrine.llm.tables import join_small
from vitrine.llm.words import slices

SCHEMA = ("record_id string, refers_to string, warc_type string, target_uri string, warc_date string, content_type string, "
          "block_digest string, payload_digest string, content string, record binary")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def write_record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One WARC/1.1 record; line breaks inside header values become spaces."""
    lines = [f"{name}: {' '.join(str(value).split())}" for name, value in [*headers, ("Content-Length", str(len(block)))] if value]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def read_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])]


def derive(record_id: str, uri: str | None, date: str | None, response: bytes, source_headers: list[tuple[str, str]] | None = None,
           seed: str = "") -> list[tuple]:
    """Metadata and conversion record of one HTTP response.

    ``source_headers`` are the WARC headers of the response record. ``seed`` tells
    apart records that have the same id.
    """
    answer, given = read_response(response), source_headers or []
    page = read_page(answer.text)
    about = [("http-status", answer.status), *[("http-header", h) for h in answer.headers], *[("warc-header", f"{k}: {v}") for k, v in given],
             ("title", page.title), *[("outlink", link) for link in page.links]]
    source = next((v for k, v in given if k.lower() == "warc-payload-digest" and v), None) or digest(answer.payload)
    out = []
    for kind, mime, content in (("metadata", "application/warc-fields", "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in about)),
                                ("conversion", "text/plain; charset=utf-8", page.text)):
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {kind}{seed}')}>"
        block = content.encode("utf-8", "replace")
        record = write_record([("WARC-Type", kind), ("WARC-Record-ID", own), ("WARC-Refers-To", record_id), ("WARC-Target-URI", uri), ("WARC-Date", date),
                               ("Content-Type", mime), ("WARC-Block-Digest", digest(block)), ("WARC-Source-Payload-Digest", source)], block)
        out.append((own, record_id, kind, uri, date, mime, digest(block), source, block.decode(), record))
    return out


def derivatives(responses: DataFrame) -> DataFrame:
    """Two rows for every row of ``responses`` (record_id, target_uri, warc_date, response).

    ``response`` is the whole HTTP message as bytes. A null or empty one gives
    records with empty text. The optional column warc_headers, a map of text, holds
    the other WARC headers of the response: the metadata record lists them, and a
    payload digest among them is passed on as it is. Other columns are ignored.

    Ids of new records follow from record_id alone, so they are the same in every
    run. Only where a record_id is missing or repeated does the row's place in the
    input count too, so that every record still has an id of its own.
    """
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    types = [pa.string()] * (len(names) - 1) + [pa.binary()]
    given = F.col("warc_headers") if "warc_headers" in responses.columns else F.lit(None).cast("map<string,string>")
    rows = responses.select("record_id", "target_uri", "warc_date", "response", F.map_entries(given).alias("headers"), F.monotonically_increasing_id().alias("place"))
    repeated = responses.groupBy("record_id").count().where("count > 1 and record_id is not null").select("record_id", F.lit(True).alias("repeated"))
    rows = join_small(rows, repeated, "record_id", "left")
    rows = rows.withColumn("seed", F.when(F.col("record_id").isNull() | F.col("repeated"), F.concat(F.lit(" "), "place")).otherwise("")).drop("place", "repeated")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "response"):
                columns = (part.column(c).to_pylist() for c in ("record_id", "target_uri", "warc_date", "response", "headers", "seed"))
                made = [r for i, u, d, b, h, s in zip(*columns, strict=True)
                        for r in derive(i or "", u, d, b or b"", [(e["key"], e["value"] or "") for e in h or []], s)]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*made, strict=True), types, strict=True)], names)

    return rows.mapInArrow(run, SCHEMA)
