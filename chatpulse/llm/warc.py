"""Web archives: WARC files of page captures, and captures put together again.

A capture is several records: the request, the response, and metadata. They
name each other by WARC-Concurrent-To, in any direction, order and file, and a
record may name several others. `captures` follows these links, also through
chains, and joins the records into one nested row. A response whose payload an earlier capture
has already stored is written as a revisit record without it.

Nulls: a null payload is empty, a null address is written as empty. Every row
is a capture of its own, also if its id is null or not unique: of equal
payloads one row is the response and the others revisit it, and a row without
an id comes after those with one. An empty table gives archives without records.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatpulse.llm.components import components
from chatpulse.llm.tables import stored

BREAK = "\r\n"
#: Bytes of payload in one file, on average.
ARCHIVE_BYTES = 32 << 20
#: Bytes of payload handed to Spark at a time.
BATCH_BYTES = 16 << 20

RECORD = "record_id string, record_type string, concurrent_to array<string>, uri string, payload_digest string, refers_to string, payload binary"


def digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary payload. Five hexadecimal digits
    make four of base 32."""
    whole = F.sha1(F.coalesce(payload, F.lit(b"")))
    digits = F.concat(*[F.lpad(F.conv(F.substring(whole, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: Column | str, record_id: Column, block: Column, content_type: str, **headers: Column) -> Column:
    """The text of a record without the two line ends that follow it. Headers
    that are null are left out."""
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind),
             F.concat(F.lit("WARC-Record-ID: "), record_id), F.lit("WARC-Date: 1970-01-01T00:00:00Z"), F.lit(f"Content-Type: {content_type}")]
    lines += [F.concat(F.lit(f"{name.replace('_', '-')}: "), value) for name, value in headers.items()]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(F.concat_ws(BREAK, *lines), F.lit(BREAK * 2), block)


def _name(kind: str, capture: Column) -> Column:
    """A record id that follows from what tells the capture from others."""
    digest = F.md5(F.concat(F.lit(f"{kind} "), capture))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Writes request, response or revisit, and metadata records of each page
    as compressed WARC files. Of equal payloads, that of the smallest id is a
    response and the others revisit it. The metadata record holds the page's
    id, the length of its payload, and the id of the page it revisits.

    Pages are spread by their own content over as many tasks as their bytes
    need, so a file holds about ARCHIVE_BYTES and can be read by one task."""
    body = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    address = F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"\s", "%20")
    told = pages.select(F.col(page_id).alias("id"), address.alias("url"), digest(body.cast("binary")).alias("digest"), body.alias("body"))
    row = F.md5(F.concat_ws(" ", F.coalesce(F.col("id").cast("string"), F.lit("-")), "digest", "url")).alias("row")
    digests = stored(told.select("id", "digest", row, F.octet_length("body").alias("bytes")), "digests")
    first = digests.groupBy("digest").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row")).alias("first"))
    known = digests.select("row", "digest").distinct().join(first, "digest").select("row", "first")
    files = 1 + (digests.agg(F.sum("bytes")).first()[0] or 0) // ARCHIVE_BYTES
    spread = told.select("*", row).repartition(files, "row")
    # Equal rows are numbered, so that each has records of its own.
    found = spread.withColumn("copy", F.row_number().over(Window.partitionBy("row").orderBy("row"))).join(known, "row")
    again = (F.col("first.row") != F.col("row")) | (F.col("copy") > 1)
    original = F.when(again, F.col("first.id").cast("string"))
    own = F.concat_ws(" ", "row", "copy")
    name, uri = _name("response", own), F.col("url")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}{BREAK}"), F.when(again, "").otherwise(F.col("body")))
    fields = F.concat_ws(BREAK, F.concat(F.lit("page-id: "), F.col("id").cast("string")),
                         F.concat(F.lit("payload-length: "), F.octet_length("body").cast("string")),
                         F.concat(F.lit("revisits-page: "), original), F.lit(""))
    request = F.concat(F.lit("GET "), uri, F.lit(f" HTTP/1.1{BREAK}{BREAK}"))
    records = F.concat_ws(
        BREAK * 2,
        _record("request", _name("request", own), request, "application/http;msgtype=request", WARC_Target_URI=uri, WARC_Concurrent_To=name),
        _record(F.when(again, "revisit").otherwise("response"), name, http, "application/http;msgtype=response", WARC_Target_URI=uri,
                WARC_Payload_Digest=F.concat(F.lit("sha1:"), F.col("digest")), WARC_Refers_To=F.when(again, _name("response", F.concat(F.col("first.row"), F.lit(" 1")))),
                WARC_Profile=F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _record("metadata", _name("metadata", own), fields, "application/warc-fields", WARC_Target_URI=uri, WARC_Concurrent_To=name),
    )
    found.select(records.alias("value")).write.options(lineSep=BREAK * 2, compression="gzip").text(path)


def parse(data: bytes) -> Iterator[tuple]:
    """The records of one archive, compressed or not. Of HTTP messages the
    payload is what follows the headers. A record cut off at the end of the
    file is left out."""
    data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
    at = data.find(b"WARC/")
    while at >= 0:
        start = data.find(b"\r\n\r\n", at) + 4
        if start < 4:
            return
        lines = data[at:start].decode("utf-8", "replace").split(BREAK)[1:]
        fields = [(name.strip().lower(), value.strip()) for name, _, value in (x.partition(":") for x in lines)]
        headers = dict(fields)
        end = start + int(headers.get("content-length", 0))
        if end > len(data):
            return
        payload = data[start:end]
        if headers.get("content-type", "").startswith("application/http"):
            payload = payload.partition(b"\r\n\r\n")[2]
        yield (headers.get("warc-record-id"), headers.get("warc-type"), [value for name, value in fields if name == "warc-concurrent-to"], headers.get("warc-target-uri"),
               headers.get("warc-payload-digest"), headers.get("warc-refers-to"), payload)
        at = data.find(b"WARC/", end)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all archives in a folder."""
    names, types = zip(*(x.split() for x in RECORD.split(", ")))
    kinds = [{"binary": pa.binary(), "string": pa.string()}.get(x, pa.list_(pa.string())) for x in types]
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for row in parse(content.as_py()):
                    rows.append(row)
                    size += len(row[-1])
                    if size > BATCH_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """(capture_id, request, response, metadata): one row per capture. Records
    belong together if links lead from one to the other, in either direction.
    Revisits count as responses. What is missing is null; of several requests
    or responses, that with the smallest id counts.

    Most records name one other that names none, so the record named is the
    capture's id. Only where a record both names and is named, or names
    several, are the links followed further."""
    first = F.coalesce(F.get("concurrent_to", F.lit(0)), F.col("record_id"))
    links = stored(records.select("record_id", "concurrent_to").where(F.size("concurrent_to") > 0), "record-links")
    named = links.select("record_id", F.explode("concurrent_to").alias("to"))
    both = named.join(named.select(F.col("to").alias("record_id")), "record_id", "left_semi").select(F.col("record_id").alias("a"), F.col("to").alias("b"))
    several = links.where(F.size("concurrent_to") > 1).select(first.alias("a"), F.explode("concurrent_to").alias("b"))
    further = components(both.unionByName(several).where("a != b")).select(F.col("node").alias("capture_id"), "root")
    rest = [c for c in records.columns if c != "concurrent_to"]
    kind, whole = F.col("record_type"), F.struct(*rest)
    return records.withColumn("capture_id", first).join(further, "capture_id", "left").groupBy(F.coalesce("root", "capture_id").alias("capture_id")).agg(
        F.min(F.when(kind == "request", whole)).alias("request"),
        F.min(F.when(kind.isin("response", "revisit"), whole)).alias("response"),
        F.min(F.when(kind == "metadata", whole)).alias("metadata"),
    )
