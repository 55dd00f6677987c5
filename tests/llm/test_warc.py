"""Tests for WARC reading and writing. All data is synthetic; some is deliberately corrupted."""

import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from tallymill.llm.task_files import create_file
from tallymill.llm.warc import read_warc, write_warc
from tallymill.llm.warc_records import GZIP_MAGIC, Archive, pack_record
from tallymill.sources.tables import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import rows

PAGES = "page_id bigint, url string, html string"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def resource(block):
    return pack_record({"WARC-Type": "resource"}, block)


def read_in_ranges(archive, range_bytes, report_damage=False):
    return [
        record.block
        for start in range(0, len(archive), range_bytes)
        for record in Archive(pa.BufferReader(archive), "archive").records(
            start, min(start + range_bytes, len(archive)), report_damage
        )
    ]


def round_trip(spark, path, page_rows, **options):
    pages_df = with_conflicting_columns(
        create_small_df(spark, page_rows, PAGES).repartition(3), "digest", "payload"
    )
    write_warc(pages_df, str(path), **options)
    return read_warc(spark, str(path), range_bytes=3000)


@pytest.mark.parametrize("range_bytes", [1, 2, 97, 10**6])
def test_each_record_belongs_to_one_range(range_bytes):
    blocks = [b"", b"\r\n\r\n", *(generate_text(i, 9 * i).encode() for i in range(12))]
    assert read_in_ranges(b"".join(map(resource, blocks)), range_bytes) == blocks


@pytest.mark.parametrize("range_bytes", [301, 20_000])
def test_nested_archive_is_not_parsed_as_records(range_bytes):
    rng = random.Random(1)
    nested_archives = [
        b"".join(resource(rng.randbytes(900)) for _ in range(n)) for n in (1, 3, 150)
    ]
    blocks = [
        b"first",
        *nested_archives,
        GZIP_MAGIC * 300,
        gzip.compress(b"no record"),
        nested_archives[1],
    ]
    members = [
        gzip.compress(gzip.decompress(resource(block)), compresslevel=0)
        for block in blocks
    ]
    assert nested_archives[1] in members[-1]
    assert read_in_ranges(b"".join(members), range_bytes) == blocks


@pytest.mark.parametrize("range_bytes", [50, 700, 10**6])
def test_corrupt_archive_raises_for_any_range_size(range_bytes):
    archive = b"".join(resource(generate_text(i, 60).encode()) for i in range(10))
    for corrupted in (
        archive[:-3],
        archive[1:],
        archive[:1500] + b"????" + archive[1504:],
    ):
        with pytest.raises(ValueError, match="damaged"):
            read_in_ranges(corrupted, range_bytes)


@pytest.mark.parametrize("range_bytes", [700, 20_000, 10**6])
def test_report_damage_preserves_valid_records_for_any_range_size(range_bytes):
    blocks = [random.Random(i).randbytes(3000) for i in range(100)]
    members = [resource(block) for block in blocks]
    members[0], members[99] = members[0][1:], members[99][:-3]
    members[30], members[60] = (
        members[30][:1500],
        members[60][:900] + b"????" + members[60][904:],
    )
    expected = [
        b"" if i in (0, 30, 60, 99) else block for i, block in enumerate(blocks)
    ]
    assert (
        read_in_ranges(b"".join(members), range_bytes, report_damage=True) == expected
    )


def test_corrupt_bytes_are_reported_with_offset_and_length(spark, tmp_path):
    first_record = resource(b"first")
    corrupt_bytes = b"not a record"
    (tmp_path / "broken.warc.gz").write_bytes(
        first_record + corrupt_bytes + resource(b"last")
    )
    records_df = read_warc(spark, str(tmp_path), range_bytes=40, report_damage=True)
    assert rows(records_df, "offset", "record_type", "payload_bytes") == [
        (0, "resource", 5),
        (len(first_record), "damaged", len(corrupt_bytes)),
        (len(first_record + corrupt_bytes), "resource", 4),
    ]


def test_round_trip_preserves_page_bytes(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        generate_text(1, 100_000),
    ]
    page_rows = [(i, f"https://example.org/é{i}", text) for i, text in enumerate(texts)]
    records_df = round_trip(spark, tmp_path / "web archives", page_rows)
    actual = rows(records_df, "page_id", "url", "payload", "payload_digest")
    assert actual == [
        (i, url, html.encode(), digest(html)) for i, url, html in page_rows
    ]
    for file in (tmp_path / "web archives").glob("*.warc.gz"):
        assert gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        )


def test_duplicates_become_revisit_records_referring_to_max_page_id(
    spark, tmp_path, either_layout
):
    page_rows = [(i, "u", "a much copied page") for i in range(100)]
    page_rows += [(200, "u", "hi"), (201, "u", "hi")]
    records_df = round_trip(
        spark, tmp_path / "archives", page_rows, min_revisit_bytes=3
    )
    actual = rows(
        records_df, "page_id", "record_type", "refers_to", "payload_bytes", "payload"
    )
    assert actual == [
        *((i, "revisit", 99, 18, b"") for i in range(99)),
        (99, "response", None, 18, b"a much copied page"),
        *((i, "response", None, 2, b"hi") for i in (200, 201)),
    ]


def test_round_trip_handles_nulls_duplicate_ids_and_empty_input(spark, tmp_path):
    page_rows = [
        (None, None, None),
        (1, "a b\r\nWARC-Type: x", ""),
        (2, "", "x"),
        (2, "", "x"),
    ]
    records_df = round_trip(spark, tmp_path / "odd", page_rows)
    assert rows(records_df, "page_id", "url", "record_type", "refers_to") == [
        (None, "about:blank", "revisit", 1),
        (1, "a%20b%0D%0AWARC-Type:%20x", "response", None),
        *[(2, "", "response", None)] * 2,
    ]
    assert round_trip(spark, tmp_path / "none", []).collect() == []


def test_failed_write_attempt_leaves_no_visible_file(spark, tmp_path):
    uri = (tmp_path / "part.warc.gz").as_uri()
    with pytest.raises(RuntimeError), create_file(uri) as out:
        out.write(resource(b"lost"))
        raise RuntimeError
    for _ in range(2):
        with create_file(uri) as out:
            out.write(resource(b"kept"))
    assert rows(read_warc(spark, str(tmp_path)), "payload") == [(b"kept",)]
