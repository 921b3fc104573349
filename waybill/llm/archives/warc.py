"""Write DataFrames of web pages to WARC files, and read WARC files into DataFrames."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waybill.llm.archives.records import (
    CorruptArchiveError,
    Record,
    iter_gzip_members,
    format_sha1_digest,
    pack_record,
    parse_digest,
    parse_number,
    parse_record,
)
from waybill.llm.binary_files import create_file, create_output_folder, open_file
from waybill.llm.corpus import checkpoint_step, text_or_empty
from waybill.llm.tasks import prepare_workers

RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, url string, date string, page_id long, "
    "refers_to long, payload binary, payload_bytes long, payload_digest string, error string"
)

# The standard WARC profile for revisit records identified by an identical payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4096


def write_warc(
    pages: DataFrame,
    target: str,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to the new folder ``target``, and return ``file, records, bytes``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is written as a
    response, and the others as revisit records that reference it and omit the payload. Pages tied for that ID, such as
    duplicate rows, are all responses. A null ID sorts lowest and is never referenced. Null HTML is written as an empty
    payload, and a null URL as ``about:blank``. Other columns are not stored. Each task streams one file, and a
    ``_SUCCESS`` marker is written on completion.
    """
    prepare_workers(pages.sparkSession)
    folder = create_output_folder(pages.sparkSession, target)
    uri = folder.uri
    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"part-{TaskContext.get().partitionId():07d}.warc.gz"
        record_count = 0
        bytes_written = 0
        with create_file(uri, name) as file:
            for page in (page for batch in batches for page in batch.to_pylist()):
                bytes_written += file.write(_pack_page_record(timestamp, **page))
                record_count += 1
        yield pa.record_batch(
            {"file": [name], "records": [record_count], "bytes": [bytes_written]}
        )

    marked_pages = _mark_revisits(pages, min_revisit_bytes)
    files = checkpoint_step(
        marked_pages.mapInArrow(
            write_partition, "file string, records long, bytes long"
        )
    )
    folder.create_text("_SUCCESS", "")
    return files


def read_warc(spark: SparkSession, source: str, strict: bool = True) -> DataFrame:
    """Read the ``*.warc.gz`` files in ``source`` into one ``RECORD_SCHEMA`` row per record, verifying digests.

    Files are read in parallel, each sequentially and one record at a time. A revisit has no ``payload``, but carries the
    size and SHA-1 digest of the original payload. ``page_id`` and ``refers_to`` are null for files from other writers.

    Corrupt data fails the job. With ``strict=False``, a corrupt record produces a row with an ``error`` instead. Reading
    cannot resume after a corrupt gzip member, so its error row covers the rest of the file.
    """
    prepare_workers(spark)
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            for rows in _batch_rows(_read_file(uri)):
                if strict and (
                    corrupt_row := next((row for row in rows if "error" in row), None)
                ):
                    raise CorruptArchiveError(
                        "{file} at offset {offset}: {error}".format(**corrupt_row)
                    )
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    # With the content column pruned, the binaryFile source only lists the files and assigns them to tasks by size.
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(source)
    )
    return listing.select(F.input_file_name().alias("uri")).mapInArrow(
        read_files, schema
    )


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Compute each page's payload and digest, and set ``original`` to the referenced page ID for revisits."""
    payload = text_or_empty("html").cast("binary")
    page_id = F.col("page_id").cast("long")
    url = F.col("url").cast("string")
    hashed_pages = pages.select(page_id, url, payload, F.sha1(payload)).toDF(
        "page_id", "url", "payload", "digest"
    )
    # Checkpoint first so that Spark knows this side's size, and shuffles the payloads only if many are duplicated.
    originals = checkpoint_step(
        hashed_pages.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    referenced_id = F.when(
        ~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")
    )
    return hashed_pages.join(originals, "digest", "left").withColumn(
        "original", referenced_id
    )


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record ID, so that a revisit can reference a record without looking it up."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _pack_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": format_sha1_digest(bytes.fromhex(digest)),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_header = _HTTP_HEADER % len(payload)
    if original is None:
        return pack_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest),
        "Refers-To-Page-ID": original,
    }
    return pack_record(fields | revisit_fields, http_header)


def _read_file(uri: str) -> Iterator[dict]:
    offset = 0
    with open_file(uri) as file:
        try:
            for size, member in iter_gzip_members(
                pa.input_stream(file, compression=None, buffer_size=_BATCH_BYTES)
            ):
                yield {"file": uri, "offset": offset, **_member_columns(member)}
                offset += size
        except CorruptArchiveError as error:
            yield {"file": uri, "offset": offset, "error": str(error)}


def _member_columns(member: bytes) -> dict:
    try:
        record = parse_record(member)
        payload_columns = _payload_columns(record)
    except CorruptArchiveError as error:
        return {"error": str(error)}
    return {
        "record_type": record.fields.get("warc-type"),
        "record_id": record.fields.get("warc-record-id"),
        "url": record.fields.get("warc-target-uri"),
        "date": record.fields.get("warc-date"),
        "page_id": parse_number(record.fields.get("page-id")),
        "refers_to": parse_number(record.fields.get("refers-to-page-id")),
        **payload_columns,
    }


def _payload_columns(record: Record) -> dict:
    if record.fields.get("warc-type") != "revisit":
        digest = hashlib.sha1(record.payload).hexdigest()
        return {
            "payload": record.payload,
            "payload_bytes": len(record.payload),
            "payload_digest": digest,
        }
    digest_field = record.fields.get("warc-payload-digest")
    algorithm, digest = parse_digest(digest_field) if digest_field else (None, None)
    return {
        "payload_bytes": parse_number(record.http_fields.get("content-length")),
        "payload_digest": digest.hex() if algorithm == "sha1" else None,
    }


def _batch_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row.get("payload", b""))
        if size >= _BATCH_BYTES or len(batch) >= _BATCH_ROWS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
