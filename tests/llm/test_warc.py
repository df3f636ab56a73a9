"""Tests for WARC round trips, the file format and indexed reads. All pages and file corruption are synthetic."""

import gzip
import re
from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException

from holdfast.llm import queries, warc, warc_records
from tests.llm.corpus import sort_nulls_first, generate_text
from tests.support.compare import (
    assert_same_table,
    broadcast_columns,
    run_sql,
    collect_tuples,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
SHARED_HTML = f"<p>{generate_text(1, 40)}</p>"
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "", ""),
    (
        3,
        "http://example.org/a b\r\nWARC-Type: revisit/é",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
    ),
    (4, "http://example.org/long", generate_text(2, 300_000)),
    *[(page_id, "http://example.org/99", "x" * 99) for page_id in (5, 6)],
    *[(page_id, "http://example.org/100", "é" * 50) for page_id in (8, 7, 7)],
    (None, "http://example.org/no-id", SHARED_HTML),
    *[(None, "http://example.org/no-ids", "y" * 200)] * 2,
    *[
        (page_id, f"http://example.org/{page_id}", SHARED_HTML)
        for page_id in range(300, 100, -1)
    ],
]


@pytest.fixture
def archived(table, in_small_batches, tmp_path):
    pages = table(PAGES_SCHEMA, *EDGE_CASE_PAGES).selectExpr(
        "*", "'mine' AS payload", "0 AS digest"
    )
    output_dir = tmp_path / "crawl 100%"
    crawl_date = datetime(2025, 1, 2, tzinfo=timezone.utc)
    return output_dir, warc.write_archives(
        pages, str(output_dir), crawl_date, max_archive_bytes=20_000
    )


def test_archived_pages_matches_reference_sql(spark, small_dir):
    assert_same_table(
        queries.archived_pages(spark, small_dir),
        run_sql(small_dir, queries.ARCHIVED_PAGES_SQL),
    )


def test_edge_case_pages_round_trip_with_duplicates_stored_as_revisits(archived):
    _, index = archived
    pages = warc.read_pages(index, index).select("page_id", "payload")
    assert collect_tuples(pages) == sort_nulls_first(
        (page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES
    )
    records = warc.read_records(index, max_gap=0, max_read=3000)
    assert_same_table(records.drop("payload"), index)
    revisits = records.filter("record_type = 'revisit'").select(
        "page_id", "refers_to", "payload_bytes", "payload"
    )
    payload_bytes = len(SHARED_HTML.encode())
    expected = [
        (page_id, 101, payload_bytes, None) for page_id in (None, *range(102, 301))
    ]
    assert collect_tuples(revisits) == sort_nulls_first([*expected, (8, 7, 100, None)])


def test_archives_are_valid_gzip_and_can_be_reindexed(spark, archived):
    output_dir, index = archived
    contents = [
        gzip.decompress(path.read_bytes())
        for path in output_dir.glob("archives/*.warc.gz")
    ]
    assert len(contents) > 3 and all(
        content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for content in contents
    )
    all_records = b"".join(contents)
    response_ids = re.findall(
        rb"response\r\nWARC-Record-ID: (\S+)\r\nWARC-Date: 2025-01-02T00:00:00Z",
        all_records,
    )
    referenced_ids = set(re.findall(rb"WARC-Refers-To: (\S+)", all_records))
    assert len(referenced_ids) == 2 and referenced_ids < set(response_ids)
    assert_same_table(warc.index_archives(spark, str(output_dir)), index)


def test_filtered_index_reads_only_selected_byte_ranges(table, tmp_path):
    pages = table(
        PAGES_SCHEMA,
        *[(n, f"http://example.org/{n}", generate_text(n, 30)) for n in range(9)],
    ).coalesce(1)
    index = warc.write_archives(pages, str(tmp_path))
    (archive,), corrupt = (
        tmp_path.glob("archives/*"),
        index.filter("page_id = 4").first(),
    )
    content = archive.read_bytes()
    archive.write_bytes(
        content[: corrupt.offset]
        + bytes(corrupt.length)
        + content[corrupt.offset + corrupt.length :]
    )

    intact_df = warc.read_records(index.filter("page_id != 4")).select(
        "page_id", "payload"
    )
    assert collect_tuples(intact_df) == [
        (n, generate_text(n, 30).encode()) for n in range(9) if n != 4
    ]
    with pytest.raises(PySparkException, match="decompressing"):
        warc.read_records(index).collect()
    with pytest.raises(PySparkException, match="already exists"):
        warc.write_archives(pages, str(tmp_path))


def test_payloads_are_not_broadcast_even_with_small_index(table, tmp_path):
    index = warc.write_archives(
        table(PAGES_SCHEMA, (1, None, SHARED_HTML), (2, None, SHARED_HTML)),
        str(tmp_path),
    )
    assert "payload" not in broadcast_columns(warc.read_pages(index, index))


def test_coalesce_ranges_respects_max_gap_and_max_read():
    byte_ranges = [
        ("a", 0, 10),
        ("a", 12, 8),
        ("a", 26, 10),
        ("a", 36, 30),
        ("a", 66, 99),
        ("b", 165, 1),
    ]
    assert [
        len(group)
        for group in warc.coalesce_ranges(byte_ranges, max_gap=5, max_read=40)
    ] == [2, 2, 1, 1]


def test_digest_mismatch_or_truncated_record_raises():
    page = {
        "page_id": 1,
        "url": None,
        "digest": "0" * 64,
        "payload": b"text",
        "original": None,
    }
    record = warc_records.build_page_record(page, "2025-01-02T00:00:00Z")
    with pytest.raises(ValueError, match="does not match its digest"):
        warc_records.Record.parse(record)
    with pytest.raises(ValueError, match="whole WARC record"):
        warc_records.Record.parse(record[:-5])


def test_empty_input_produces_empty_index(table, tmp_path):
    assert warc.read_records(
        warc.write_archives(table(PAGES_SCHEMA), str(tmp_path))
    ).isEmpty()
