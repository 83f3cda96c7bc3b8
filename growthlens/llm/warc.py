"""Web archives without repeated payloads.

Only digests and ids are shuffled to find equal payloads. One page of each group keeps its
payload in a response record; the others are written as revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from growthlens.llm.storage import RunFolder

_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Pages in one archive file, which one task reads back.
PAGES_PER_FILE = 20_000


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32: every five hexadecimal digits are four digits of base 32."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*parts)), _DIGITS, _BASE32)


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``digest, n_bytes, refers_to`` to ``page_id, url, html``.

    Of pages with equal payloads of at least `min_bytes` bytes, the one with the largest id is
    the original and the others refer to it. Null html is an empty payload.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                          html.alias("html"))
             .withColumn("n_bytes", F.octet_length("html").cast("long"))
             .withColumn("digest", payload_digest(F.col("html").cast("binary"))))
    originals = (pages.where(F.col("n_bytes") >= min_bytes).groupBy("digest")
                 .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
                 .where("n > 1").select("digest", "original"))
    refers = F.when((F.col("n_bytes") >= min_bytes) & (F.col("original") != F.col("page_id")),
                    F.col("original"))
    return pages.join(originals, "digest", "left").withColumn("refers_to", refers).drop("original")


def _record(date: str) -> Column:
    """A WARC record with fresh headers; a revisit has the HTTP headers only."""
    first = F.col("refers_to").isNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                          "Content-Length: "), F.col("n_bytes").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(first, F.concat(http, "html")).otherwise(http)
    url = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7f]", "%20")
    revisit = F.concat(
        F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
              "WARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">\r\n"))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(first, "response").otherwise("revisit"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"),
        F.lit(">\r\nWARC-Date: " + date + "\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\n"),
        F.when(first, "").otherwise(revisit),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block)


def write_archives(pages: DataFrame, path: str, date: str, min_bytes: int = 0) -> None:
    """Write ``page_id, url, html`` as gzipped WARC files; `date` is the capture time.

    The files go through Spark's text writer, whose line end is the end of a record, so a
    task that runs again leaves no half-written archive.
    """
    (resolve_revisits(pages, min_bytes).select(_record(date).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", PAGES_PER_FILE).text(path))


def parse_records(stream: io.BufferedIOBase):
    """Headers (names in lower case) and block of each record."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def _read(batches):
    number = lambda text: int(text.rpartition(":")[2].rstrip(">"))
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    for batch in batches:
        for content in batch.column("content"):
            rows = []
            stream = gzip.GzipFile(fileobj=pa.BufferReader(content.as_buffer()))
            for headers, block in parse_records(io.BufferedReader(stream)):
                http, _, payload = block.partition(b"\r\n\r\n")
                if headers["warc-type"] == "response":
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    rows.append((number(headers["warc-record-id"]), len(payload), digest,
                                 "response", None))
                else:
                    size = int(http.lower().rpartition(b"content-length:")[2])
                    rows.append((number(headers["warc-record-id"]), size,
                                 headers["warc-payload-digest"].rpartition(":")[2], "revisit",
                                 number(headers["warc-refers-to"])))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    Size and digest of a response are taken from its payload, those of a revisit from its
    headers.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_read, "page_id long, payload_bytes long, payload_digest string, "
                                   "record_type string, refers_to long")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and list the records read back."""
    path = f"{RunFolder(spark, 'warc').path}/archives"
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path, "2026-03-05T00:00:00Z")
    return read_archives(spark, path)
