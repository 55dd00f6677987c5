"""Write web pages to compressed WARC archives and read them back in parallel by byte range."""

import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    ceil,
    coalesce,
    col,
    conv,
    count,
    explode,
    greatest,
    length,
    lit,
    lpad,
    octet_length,
    regexp_extract_all,
    sequence,
    sha1,
    struct,
    transform,
    translate,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.llm.task_files import create_file, open_file, part_name
from tallymill.llm.texts import BATCH_BYTES, limit_arrow_batch_size, utf8
from tallymill.llm.warc_records import (
    BLANK_LINE,
    DAMAGED,
    Archive,
    Record,
    pack_record,
    parse_fields,
)
from tallymill.operators.skew import lookup_join
from tallymill.sources.folders import to_absolute_uri, output_folder, write_small_file
from tallymill.sources.scratch import checkpoint

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)

# The base32 alphabets used by Spark's `conv` and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
# Python memory overhead in bytes per `RECORD_SCHEMA` row, excluding the payload.
_ROW_OVERHEAD = 1024


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in uppercase base32, as used by web archives."""
    hex_chunks = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0"))
    return translate(array_join(digits, ""), _SPARK_DIGITS, _BASE32_DIGITS)


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write a record for each row (page_id, url, html) to a new folder of .warc.gz files.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id and any
    ties become response records, and the others become revisit records without a payload.
    Null ids sort first, null html becomes an empty payload, and a null url becomes 'about:blank'.
    Payloads are never truncated, other columns are ignored, and empty input produces no archive.
    """
    spark = pages.sparkSession
    limit_arrow_batch_size(spark)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    captures = pages.select(
        struct("page_id", coalesce("url", lit("about:blank")).alias("url")).alias(
            "page"
        ),
        utf8("html").alias("payload"),
        payload_digest(utf8("html")).alias("digest"),
    )
    originals = checkpoint(
        captures.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("original"), count("*").alias("n"))
        .where(col("n") > 1)
        .drop("n")
    )
    n_originals, avg_url_bytes = originals.agg(
        count("*"), zeroifnull(ceil(avg(octet_length("original.url"))))
    ).first()
    with_originals = lookup_join(
        captures, originals, "digest", "left", 128 + avg_url_bytes, n_originals
    )

    with output_folder(spark, path) as target:
        folder = to_absolute_uri(spark, target)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (first_batch := next(batches, None)) is not None:
                with create_file(f"{folder}/{part_name('.warc.gz')}") as out:
                    for batch in chain([first_batch], batches):
                        out.writelines(
                            _pack_capture(date, **row) for row in batch.to_pylist()
                        )
                        yield pa.record_batch({"n_records": [len(batch)]})

        with_originals.mapInArrow(write_partition, "n_records bigint").write.format(
            "noop"
        ).mode("append").save()
        write_small_file(spark, f"{target}/_SUCCESS", "")


def read_warc(
    spark: SparkSession,
    path: str,
    range_bytes: int = 32 * 1024 * 1024,
    report_damage: bool = False,
) -> DataFrame:
    """Read the .warc.gz files under `path` as `RECORD_SCHEMA` rows, splitting them by byte range.

    No index is needed: each task scans its range for the first gzip member verified as a record,
    and reads the records that start inside the range. A corrupt file raises an error. With
    `report_damage`, each corrupt region instead becomes a row of type 'damaged', with its offset
    and its length in `payload_bytes`, and reading resumes after it. Corrupt regions within
    64 KiB of each other are merged.

    `payload` is the body of an HTTP message, or the whole block of any other record. A revisit
    has an empty payload, but reports the digest and length of the original.
    `page_id` and `refers_to` come from fields that `write_warc` adds, and are otherwise null.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.gz", recursiveFileLookup=True
    )
    starts = sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(range_bytes))
    ranges = files.select(
        "_metadata.file_path", "length", explode(starts).alias("start")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            end = min(split["start"] + range_bytes, split["length"])
            yield from _read_range(
                split["file_path"], split["start"], end, report_damage
            )

    total_bytes = files.agg(zeroifnull(F.sum("length"))).first()[0]
    n_tasks = max(total_bytes // range_bytes, spark.sparkContext.defaultParallelism)
    return ranges.repartition(n_tasks).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def _pack_capture(
    date: str, digest: str, page: dict, payload: bytes, original: dict | None
) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    header_prefix = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
    http_header = (
        f"{header_prefix}\r\nContent-Length: {len(payload)}".encode() + BLANK_LINE
    )
    if original is None or original["page_id"] == page["page_id"]:
        return pack_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return pack_record(fields | revisit_fields, http_header)


def _record_id(page: dict, digest: str, date: str) -> str:
    name = f"{page['url']} {page['page_id']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    """Return the page's URL, percent-encoding spaces and control characters that break headers."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"])


def _read_range(
    uri: str, start: int, end: int, report_damage: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    with open_file(uri) as source:
        for record in Archive(source, uri).records(start, end, report_damage):
            rows.append(_record_to_row(uri, record))
            buffered_bytes += len(record.block) + _ROW_OVERHEAD
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _record_to_row(uri: str, record: Record) -> dict:
    fields = record.fields
    payload = record.block
    http_fields = {}
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(BLANK_LINE)
        http_fields = parse_fields(http_header)
    size = len(payload)
    if fields.get("warc-type") == "revisit":
        size = _parse_int(http_fields.get("content-length"))
    elif fields.get("warc-type") == DAMAGED:
        size = record.end - record.offset
    return {
        "file": uri,
        "offset": record.offset,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int(fields.get("page-id")),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:")
        or None,
        "payload_bytes": size,
        "payload": payload,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"-?[0-9]+", text) else None
