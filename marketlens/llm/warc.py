"""Web archives (WARC): write captures as linked records, and assemble them again.

Each capture is a transaction of three records: the request, the response (or a
revisit, if an earlier response has the same payload) and metadata.  Request and
metadata name the response as concurrent to them.  Reading joins the records
through these identifiers and gives one nested row for each capture.

Archives are gzipped text files written by Spark.  Defined results: a NULL
payload counts as empty; payloads of under ``MIN_SHARED_BYTES`` bytes are never
replaced by a revisit; rows that repeat the id of a response are responses too; a
record cut short by the end of its file stops the read with an error.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.checkpoints import new_folder, reliable_checkpoint

MIN_SHARED_BYTES = 100
# Every record starts with this; readers of the archive split it here.
MAGIC = "WARC/1."
RECORD_SCHEMA = (
    "record_type string, record_id string, concurrent_to string, target_uri string, payload_digest string, "
    "fields map<string,string>, payload binary"
)


def _headers(*fields: tuple[str, Column]) -> Column:
    """Header lines; fields that are NULL are left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit("")) for name, value in fields])


def _record(kind: Column, record_id: Column, block: Column, *fields: tuple[str, Column]) -> Column:
    headers = _headers(("WARC-Type", kind), ("WARC-Record-ID", record_id), *fields, ("Content-Length", F.octet_length(block)))
    return F.concat(F.lit(f"{MAGIC}1\r\n"), headers, F.lit("\r\n"), block)


def write_captures(pages: DataFrame, path: str) -> None:
    """Write ``page_id``, ``url`` and ``html`` as WARC files under ``path``."""
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    # The first page of each payload found more than once.
    shared = pages.where(F.octet_length("payload") >= MIN_SHARED_BYTES).groupBy("digest")
    shared = shared.agg(F.min("page_id").alias("first_page"), F.count("digest").alias("n")).where("n > 1").drop("n")
    # Stored, so that the join is free to split the pages of a payload that is found very often.
    shared = reliable_checkpoint(shared)
    pages = pages.join(shared, "digest", "left").withColumn("is_revisit", F.expr("first_page IS NOT NULL AND NOT page_id <=> first_page"))
    pages = pages.withColumn("capture", F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))

    uri = ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"))
    date = ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    part_of = ("WARC-Concurrent-To", F.col("capture"))
    http = ("Content-Type", F.lit("application/http"))

    def other_id(number: int) -> Column:
        return F.replace("capture", F.lit(">"), F.lit(f"-{number}>"))

    host = F.regexp_extract(uri[1], r"//([^/?#]*)", 1)
    request = F.concat(F.lit("GET "), F.coalesce(uri[1], F.lit("/")), F.lit(" HTTP/1.1\r\n"), _headers(("Host", host)), F.lit("\r\n"))
    answer = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"),
        _headers(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.octet_length("payload"))),
        F.lit("\r\n"),
        F.when(F.col("is_revisit"), "").otherwise(F.col("payload")),
    )
    about = _headers(("page-id", F.col("page_id")), ("first-page-id", F.when(F.col("is_revisit"), F.col("first_page"))))
    kind = F.when(F.col("is_revisit"), "revisit").otherwise("response")
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest")))
    records = F.array(
        _record(F.lit("request"), other_id(1), request, part_of, uri, date, http),
        _record(kind, F.col("capture"), answer, uri, date, digest, http),
        _record(F.lit("metadata"), other_id(2), about, part_of, uri, date, ("Content-Type", F.lit("application/warc-fields"))),
    )
    pages.select(F.explode(records)).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _fields(head: bytes) -> dict[str, str]:
    """Names, in lower case, and values of header lines."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, colon, value in lines if colon}


def whole_records(parts: Iterable[tuple[str, bytes]]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record, from the parts between ``MAGIC`` of one file after another.

    A header, for example its address, or a payload may contain ``MAGIC`` itself.
    The parts of a header are put together again up to the blank line that ends
    it, and those of a payload by the length that the record states.
    """
    name, held, fields, start, missing = None, [], None, 0, 0
    for file, part in parts:
        if file != name:
            if held:
                break
            name = file  # what stands before the first record is not one
            continue
        held += [MAGIC.encode(), part] if held else [part]
        if fields is not None:
            missing -= len(MAGIC) + len(part)
        elif b"\r\n\r\n" in part:
            record = b"".join(held)
            head, _, _ = record.partition(b"\r\n\r\n")
            fields, start, held = _fields(head), len(head) + 4, [record]
            missing = start + int(fields.get("content-length", 0)) - len(record)
        if fields is not None and missing <= 0:
            yield fields, b"".join(held)[start : start + int(fields.get("content-length", 0))]
            held, fields = [], None
    if held:
        raise ValueError(f"{name} ends within a record")


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = ((file.as_py(), part.as_py()) for batch in batches for file, part in zip(*batch.columns, strict=True))
    rows, size = [], 0
    schema = pa.schema(
        [(name, pa.string()) for name in ("record_type", "record_id", "concurrent_to", "target_uri", "payload_digest")]
        + [("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())]
    )
    names = ("warc-type", "warc-record-id", "warc-concurrent-to", "warc-target-uri", "warc-payload-digest")
    for fields, block in whole_records(parts):
        head, payload = b"", block
        if fields.get("content-type", "").startswith("application/http"):
            head, _, payload = block.partition(b"\r\n\r\n")
        elif fields.get("content-type") == "application/warc-fields":
            head, payload = block, b""
        rows.append((*map(fields.get, names), list(_fields(head).items()), payload))
        size += len(block)
        if size > 1 << 24 or len(rows) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzipped WARC files under ``path``, one row each."""
    parts = spark.read.option("lineSep", MAGIC).option("pathGlobFilter", "*.gz").text(path)
    return parts.select(F.input_file_name(), F.col("value").cast("binary")).mapInArrow(_parse, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row for each capture: ``record_id``, and structs ``request``, ``response`` and ``metadata``.

    Records belong together if they are concurrent to the same record, or are
    that record.  ``response`` is a response or a revisit; what a capture lacks
    is NULL.
    """
    capture = F.coalesce("concurrent_to", "record_id").alias("record_id")
    parts = {"request": ("request",), "response": ("response", "revisit"), "metadata": ("metadata",)}
    row = F.struct(*[c for c in records.columns if c != "record_id"])
    found = [F.first(F.when(F.col("record_type").isin(*kinds), row), ignorenulls=True).alias(name) for name, kinds in parts.items()]
    return records.groupBy(capture).agg(*found).where("response IS NOT NULL")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and tell how each page was stored."""
    archive = new_folder(spark, "warc")
    write_captures(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"), archive)
    response, about = F.col("response"), F.col("metadata.fields")
    is_revisit = response.record_type == "revisit"
    return assemble_captures(read_records(spark, archive)).select(
        about["page-id"].cast("long").alias("page_id"),
        F.when(is_revisit, response.fields["content-length"]).otherwise(F.octet_length(response.payload)).cast("long").alias("payload_bytes"),
        F.when(is_revisit, F.substring_index(response.payload_digest, ":", -1)).otherwise(F.sha2(response.payload, 256)).alias("payload_digest"),
        response.record_type.alias("record_type"),
        about["first-page-id"].cast("long").alias("refers_to"),
    )
