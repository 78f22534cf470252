"""Web archives: write captures as WARC records, read records back, and join them into transactions."""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Smaller payloads are stored again rather than referred to.
LEAST_REVISIT_BYTES = 1000
RECORD = """record_type string, record_id string, concurrent_to array<string>, refers_to string, target_uri string,
    payload_digest string, payload_bytes long, payload binary"""


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", captures_per_file: int = 5000) -> None:
    """Write each page (``page_id``, ``url``, ``html``) to gzipped WARC files in ``path``.

    A capture is a request, a response and a metadata record, tied by WARC-Concurrent-To.  Of
    captures with equal payloads of at least ``LEAST_REVISIT_BYTES``, that with the largest
    ``page_id`` is the response; the others are revisits, which hold its HTTP header only and
    refer to it.  ``page_id`` has to be unique; a null page has an empty payload.
    """
    payload = pages.select(F.col("page_id").cast("long"), F.expr("coalesce(html, '')").alias("html"), F.expr(
        r"regexp_replace(coalesce(url, 'urn:unknown'), '[\\x00-\\x20]', '%20')").alias("url")).withColumns({
            "n": F.expr("octet_length(html)"), "digest": F.expr("sha1(cast(html as binary))")})
    stored = payload.filter(f"n >= {LEAST_REVISIT_BYTES}").groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("_copies"))
    captures = payload.join(stored.filter("_copies > 1").select("digest", "first"), "digest", "left").withColumn(
        "revisit", F.expr(f"coalesce(first <> page_id and n >= {LEAST_REVISIT_BYTES}, false)"))
    http = captures.withColumns({
        "answer": F.expr(r"concat('HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ', n, '\r\n\r\n')"),
        "asked": F.expr(r"concat('GET ', url, ' HTTP/1.1\r\n\r\n')"), "about": F.expr(r"concat('page: ', page_id, '\r\n')")})

    def record(kind: str, name: str, headers: str, body: str, length: str) -> str:
        return rf"""concat('WARC/1.1\r\nWARC-Type: ', {kind}, '\r\nWARC-Record-ID: <urn:page:', page_id, ':{name}>\r\nWARC-Date: {date}\r\nWARC-Target-URI: ', url,
            {headers}, '\r\nContent-Length: ', {length}, '\r\n\r\n', {body})"""

    joined = r"'\r\nWARC-Concurrent-To: <urn:page:', page_id, ':capture>'"
    main = record("if(revisit, 'revisit', 'response')", "capture", r"""'\r\nContent-Type: application/http;msgtype=response\r\nWARC-Payload-Digest: sha1:', digest,
        if(revisit, concat('\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:', first, ':capture>'), '')""",
                  "answer, if(revisit, '', html)", "octet_length(answer) + if(revisit, 0, n)")
    request = record("'request'", "request", joined + r", '\r\nContent-Type: application/http;msgtype=request'", "asked", "octet_length(asked)")
    metadata = record("'metadata'", "metadata", joined + r", '\r\nContent-Type: application/warc-fields'", "about", "octet_length(about)")
    http.select(F.expr(rf"concat({request}, '\r\n\r\n', {main}, '\r\n\r\n', {metadata})").alias("value")).write.option(
        "lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", captures_per_file).text(path)


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of a WARC file, as ``RECORD`` lists their fields; lengths are taken from the headers."""
    at = 0
    while (end := data.find(b"\r\n\r\n", at)) >= 0:
        head: dict[str, list[str]] = {}
        for line in data[at:end].decode("utf-8", "replace").split("\r\n")[1:]:
            name, _, value = line.partition(":")
            head.setdefault(name.strip().lower(), []).append(value.strip())
        one = lambda name: head.get(name, [None])[0]
        start, size = end + 4, int(one("content-length") or 0)
        body, at = data[start:start + size], start + size + 4
        kind, digest, length = one("warc-type"), one("warc-payload-digest"), len(body)
        if "application/http" in (one("content-type") or ""):
            http, _, body = body.partition(b"\r\n\r\n")
            length = len(body)
            if kind == "revisit":  # the HTTP header still tells how long the payload was
                sizes = [x.split(b":")[1] for x in http.lower().split(b"\r\n") if x.startswith(b"content-length:")]
                length = int(sizes[0]) if sizes else None
        digest = hashlib.sha1(body).hexdigest() if kind != "revisit" else (digest or "").removeprefix("sha1:") or None
        ids = [x.strip("<>") for x in head.get("warc-concurrent-to", [])]
        yield kind, (one("warc-record-id") or "").strip("<>"), ids, (one("warc-refers-to") or "").strip("<>") or None, one("warc-target-uri"), digest, length, body


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files in ``path``, gzipped or not; a file has to fit a task's memory."""

    def of_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                data = content.as_py()
                records, held = [], 0
                for record in parse_records(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    records.append(record)
                    held += len(record[-1])
                    if held > 16_000_000:
                        yield to_batch(records)
                        records, held = [], 0
                if records:
                    yield to_batch(records)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(of_files, RECORD)


def to_batch(records: list[tuple]) -> pa.RecordBatch:
    kinds = {"concurrent_to": pa.list_(pa.string()), "payload_bytes": pa.int64(), "payload": pa.binary()}
    names = "record_type record_id concurrent_to refers_to target_uri payload_digest payload_bytes payload".split()
    return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n, pa.string())) for n, c in zip(names, zip(*records))], names)


def transactions(records: DataFrame) -> DataFrame:
    """One nested row per capture: the response or revisit, its ``requests`` and its ``metadata`` records.

    Records find their capture through the identifiers they are concurrent to, directly or through
    one other record, as metadata that names the request does.  Records of no capture are left out.
    """
    fields = ["record_id", "target_uri", "payload_bytes", "payload"]
    captures = records.filter("record_type in ('response', 'revisit')").drop("concurrent_to")
    others = records.filter("record_type in ('request', 'metadata')").withColumn("to", F.explode("concurrent_to"))
    hops = others.filter("record_type = 'request'").select(F.col("record_id").alias("to"), F.col("to").alias("next"))
    placed = others.join(hops, "to", "left").select(F.coalesce("next", "to").alias("capture"), "record_type", F.struct(*fields).alias("record"))
    tied = placed.groupBy("capture").agg(*[
        F.expr(f"array_sort(collect_set(record) filter (where record_type = '{kind}'))").alias(name)
        for kind, name in (("request", "requests"), ("metadata", "metadata"))])
    return captures.join(tied, captures["record_id"] == tied["capture"], "left").drop("capture")
