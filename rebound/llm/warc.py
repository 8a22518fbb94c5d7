"""WARC archives: writing web captures once each, and reading them back."""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Shorter payloads are stored again rather than referred to.
LEAST_SHARED_BYTES = 1000
#: Readers hold one file in memory.
FILE_RECORDS = 20_000
_CRLF = "\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, "
                 "payload_bytes bigint, payload string")


def resolve_revisits(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Decide which capture keeps a payload and which ones refer to it.

    ``pages`` has ``page_id``, ``url`` and ``html`` (null: empty); other columns aren't read.
    Adds ``payload_digest`` (hexadecimal SHA-1 of the UTF-8 payload), ``payload_bytes``,
    ``refers_to`` and ``copy``. Of captures with equal payloads of ``least_bytes`` or more, the
    one with the largest ``page_id`` keeps it; the others refer to that one. Of rows that
    repeat both page and payload, ``copy`` numbers them, only the first can keep the payload.
    Captures without a ``page_id`` can't be referred to and refer to nothing.

    Who refers to whom is settled on ids, digests and lengths alone. Payloads then join by
    page, so those of a page with very many copies are spread over all tasks.
    """
    payload = F.coalesce("html", F.lit(""))
    headed = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("payload_digest"),
                          F.octet_length(payload).cast("bigint").alias("payload_bytes"))
    heads = headed.where((F.col("payload_bytes") >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", "payload_digest")
    originals = (heads.groupBy("payload_digest").agg(F.max("page_id").alias("original"), F.min("page_id").alias("least"))
                 .where("original > least").drop("least"))
    revisits = heads.join(originals, "payload_digest").where("page_id < original").distinct()
    same = Window.partitionBy("page_id", "payload_digest").orderBy("url")
    repeated = (F.col("copy") > 1) & (F.col("payload_bytes") >= least_bytes)
    return headed.join(revisits, ["page_id", "payload_digest"], "left").withColumn("copy", F.row_number().over(same)).select(
        *headed.columns, F.coalesce("original", F.when(repeated, F.col("page_id"))).alias("refers_to"), "copy")


def write_archives(resolved: DataFrame, path: str, written_at: datetime | None = None) -> None:
    """Write one WARC 1.1 record per row of ``resolve_revisits``' result to files under ``path``.

    Every record gets a fresh header with an id of its own and the date ``written_at``, in UTC
    (default: now). Its block is an HTTP response. A revisit's has no payload but the digest
    and length of the one it refers to. Records end with two line ends; these are the line
    separator of Spark's text writer, which commits whole files. Files are compressed with
    gzip and hold ``FILE_RECORDS`` records at most.
    """
    date = (written_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    revisit = F.col("refers_to").isNotNull()
    block = F.concat(F.lit(f"HTTP/1.1 200 OK{_CRLF}"), _header("Content-Type", F.lit("text/html; charset=utf-8")),
                     _header("Content-Length", F.col("payload_bytes").cast("string")), F.lit(_CRLF),
                     F.when(revisit, F.lit("")).otherwise(F.col("html")))
    own_id = F.when(F.col("copy") == 1, _record_id(F.col("page_id")))
    record = F.concat(
        F.lit("WARC/1.1" + _CRLF),
        _header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _header("WARC-Record-ID", F.coalesce(own_id, F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")),
        _header("X-Page-ID", F.col("page_id").cast("string")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        _header("WARC-Refers-To", _record_id(F.col("refers_to"))),
        _header("WARC-Profile", F.when(revisit, F.lit(_REVISIT))),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length("block").cast("string")),
        F.lit(_CRLF), "block")
    resolved.withColumn("block", block).select(record).write.option("maxRecordsPerFile", FILE_RECORDS).text(
        path, compression="gzip", lineSep=_CRLF * 2)


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing where ``value`` is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_CRLF)), F.lit(""))


def _record_id(page_id: Column) -> Column:
    """The id of the record that keeps the payload at hand for a page."""
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(":"), F.col("payload_digest"), F.lit(">"))


def _fields(lines: list[str]) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of an archive file."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8").split(_CRLF)
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = _fields(lines[1:])
        start = end + 4
        size = int(fields["content-length"])
        yield fields, data[start:start + size]
        at = start + size + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``, with the columns of ``RECORD_SCHEMA``.

    A response's digest and length are those of the payload read; a revisit's are those
    its header gives, and its ``payload`` is null. Raises if a response's payload
    doesn't have the digest in its header.
    """

    def number(text: str | None) -> int | None:
        return int(text) if text else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some in (r for data in batch["content"] for r in batched(records(gzip.decompress(data)), 1000)):
                rows = []
                for fields, block in some:
                    head, _, payload = block.partition(b"\r\n\r\n")
                    size = int(_fields(head.decode("utf-8").split(_CRLF)[1:])["content-length"])
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    own = fields["warc-type"] == "response"
                    if own and (hashlib.sha1(payload).hexdigest(), len(payload)) != (digest, size):
                        raise ValueError(f"damaged payload in record {fields.get('warc-record-id')}")
                    original = fields.get("warc-refers-to", "").removeprefix("<urn:page:").partition(":")[0]
                    rows.append((number(fields.get("x-page-id")), fields.get("warc-target-uri"), fields["warc-type"], number(original), digest, size, payload.decode("utf-8") if own else None))
                out = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD_SCHEMA.split(", ")])
                yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
            .mapInPandas(run, RECORD_SCHEMA))


def restore_payloads(captures: DataFrame) -> DataFrame:
    """Give every revisit in ``read_archives``' result the payload of the response it refers to."""
    revisits = captures.where("record_type = 'revisit'").drop("payload")
    originals = captures.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_digest", "payload")
    found = revisits.join(originals.dropDuplicates(["refers_to", "payload_digest"]), ["refers_to", "payload_digest"], "left").select(*captures.columns)
    return captures.where("record_type = 'response'").union(found)
