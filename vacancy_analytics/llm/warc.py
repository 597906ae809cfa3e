"""Deduplicated web archives (WARC 1.1): one full response for each payload, revisit records for the rest.

Only headers are shuffled to decide which records are revisits: a payload's
digest with the id of the page.  The decisions then meet the pages by page id,
which no group of equal payloads shares, and records are written with fresh headers through
Spark's text writer, whose line end is the four bytes that end a WARC record.
Archives are gzip files, each read as one stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancy_analytics.llm.texts import ROW, join_groups, numbered
from vacancy_analytics.session import new_run_dir, staged

#: Ends a record's headers, and the record itself.
BLANK = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEX_DIGITS, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_RECORDS = (
    "record_id string, page_id long, record_type string, refers_to string, uri string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of ``payload`` in upper-case base 32, as WARC headers give it."""
    hexadecimal = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(hexadecimal, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), _HEX_DIGITS, _BASE32)


def resolve_revisits(headers: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``headers`` (row number, ``page_id``, ``payload`` digest, ``size``) with ``original``: the row and page whose response stands for it.

    Among equal payloads of at least ``least_bytes`` bytes the greatest page id
    is the response (of repeated ids, the last row); smaller payloads all stand
    for themselves.
    """
    own = F.struct("page_id", ROW)
    firsts = headers.groupBy("payload").agg(F.max(own).alias("first"), F.count(F.lit(1)).alias("members"))
    original = F.when(F.col("size") >= least_bytes, F.col("first")).otherwise(own)
    return join_groups(headers, firsts, "payload", "members").withColumn("original", original).drop("payload", "page_id", "first", "members")


def _record_id(page_id: Column, row: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(":"), row.cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, at: str, least_bytes: int = 0) -> None:
    """Write one record for each row of ``pages`` (``page_id``, ``url``, ``html``) as archives in ``folder``.

    ``at`` is the records' date (such as ``2026-01-31T00:00:00Z``).  Null html is
    an empty payload, a null url an empty URI whose line breaks and blanks are
    percent-encoded.  Repeated rows get a record each; other columns are ignored.
    """
    pages = numbered(pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")))
    # Different payloads with one SHA-1 can be made on purpose, so equal ones are told by SHA-256.
    payload, size = F.sha2("html", 256).alias("payload"), F.octet_length("html").alias("size")
    headers = staged(pages.select(ROW, "page_id", payload, base32_sha1(F.encode("html", "UTF-8")).alias("digest"), size), "headers")
    resolved = resolve_revisits(headers, least_bytes)
    same = F.col("original")[ROW] == F.col(ROW)
    http = F.format_string("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d" + BLANK, "size")
    lines = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.when(same, "WARC-Type: response").otherwise("WARC-Type: revisit"),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"), F.col(ROW))),
        F.lit(f"WARC-Date: {at}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "[\r\n]", "%0A"), " ", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(~same, F.lit(f"WARC-Profile: {_PROFILE}")),
        F.when(~same, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("original.page_id"), F.col("original")[ROW]))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.when(same, F.col("size")).otherwise(0)),
    )
    records = pages.join(resolved, ROW).select(F.concat(lines, F.lit(BLANK), http, F.when(same, F.col("html")).otherwise("")).alias("value"))
    records.write.option("lineSep", BLANK).option("compression", "gzip").text(folder)


def _headers(block: bytes) -> dict[str, str]:
    fields = (line.partition(": ") for line in block.decode().split("\r\n")[1:])
    return {name.lower(): value for name, _, value in fields}


def records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record in a stream of bytes, which may be cut anywhere.

    Line breaks between records are skipped: a reader of lines cannot tell
    whether the last line of a file was ended, and so one may be added there.
    """
    blank, held, header, need = BLANK.encode(), bytearray(), None, 0
    for chunk in chunks:
        held += chunk
        while True:
            if header is None:
                del held[: len(held) - len(held.lstrip(b"\r\n"))]
                end = held.find(blank)
                if end < 0:
                    break
                header = _headers(bytes(held[:end]))
                del held[: end + len(blank)]
                need = int(header["content-length"])
            if len(held) < need + len(blank):
                break
            yield header, bytes(held[:need])
            del held[: need + len(blank)]
            header = None
    if held.strip() or header is not None:
        raise ValueError("an archive ends inside a record")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the archives in ``folder``, with the headers' fields and the payload that it holds.

    ``payload_bytes`` is the full payload's length, which revisit records keep in
    their HTTP headers; their own ``payload`` is empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.string()),
                            ("uri", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        chunks = (line.as_py() + BLANK.encode() for batch in batches for line in batch.column(0))
        held, size = [], 0
        for header, block in records(chunks):
            http, _, payload = block.partition(BLANK.encode())
            page = header["warc-record-id"].split(":")[2]
            held.append((
                header["warc-record-id"], None if page == "none" else int(page), header["warc-type"], header.get("warc-refers-to"),
                header["warc-target-uri"], header["warc-payload-digest"].removeprefix("sha1:"), int(_headers(http)["content-length"]), payload,
            ))
            size += len(block)
            if size > 8 << 20:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
                held, size = [], 0
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)

    lines = spark.read.option("lineSep", BLANK).text(folder).select(F.col("value").cast("binary"))
    return lines.mapInArrow(run, _RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored pages written as archives and read back: which are responses, and which revisit another page."""
    folder = f"{new_run_dir(spark, 'archives')}/warc"
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder, at="2026-01-01T00:00:00Z")
    referred = F.split("refers_to", ":")[2]
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.when(referred != "none", referred).cast("long").alias("refers_to")
    )
