"""Tests for reading CSV files and folders from disk. All files are synthetic, and some are intentionally malformed."""

import csv
import io
import logging
import random
from datetime import date, datetime

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from holdfast.functions.csv import EXPORTED, NULL_TOKENS, RFC_4180
from holdfast.plans.ingest import ingest_folder
from holdfast.queries.loading import export_ingest
from holdfast.sources import csv_records
from holdfast.sources.csv_files import read_csv_table, read_lines
from holdfast.sources.csv_lines import ParsedLines
from holdfast.sources.deliveries import candidate_paths, load_deliveries, load_split
from holdfast.sources.tables import read_table
from tests.support import brute_force
from tests.support.compare import assert_same_table, collect_tuples

LINES_SCHEMA = "drop_id bigint, file_path string, line_no bigint, line_text string"
FIELD_VALUES = st.text('a ,"\\é\U0001f600', max_size=6) | st.sampled_from(NULL_TOKENS)


def _write_files(folder, files):
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def _to_csv_text(rows, **options):
    buffer = io.StringIO()
    csv.writer(buffer, **options).writerows(rows)
    return buffer.getvalue()


@given(
    rows=st.lists(st.tuples(FIELD_VALUES, FIELD_VALUES, FIELD_VALUES), min_size=40),
    quoting=st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_csv_writer_output_round_trips(table, rows, quoting):
    lines = _to_csv_text(
        [("url", "title", "description"), *rows], quoting=quoting
    ).splitlines()
    parsed = ParsedLines.of(
        table(
            LINES_SCHEMA, *[(0, "web_visits.csv", *line) for line in enumerate(lines)]
        ),
        ["web_visits"],
    )
    expected = [
        (n, *(None if text in NULL_TOKENS else text for text in row))
        for n, row in enumerate(rows, 1)
    ]
    assert (
        collect_tuples(
            parsed.rows("web_visits").select("line_no", "url", "title", "description")
        )
        == expected
    )


def test_rejected_lines_report_first_failure_reason(table):
    lines = [
        "member_id,signup_date,churn",
        '1,"2024-01-01,0,0',
        "x,2024-01-01,0,0",
        "x,2024-02-30,y",
        "1,0000-01-01,0",
        "١,2024-01-01,0",
        "-007,0001-01-01",
    ]
    parsed = ParsedLines.of(
        table(
            LINES_SCHEMA,
            *[(0, "churn_labels.csv", n, line) for n, line in enumerate(lines, 1)],
        )
    )
    assert collect_tuples(
        parsed.rejects().select("line_no", "reason", "bad_column")
    ) == [
        (2, "bad_quoting", None),
        (3, "extra_fields", None),
        (4, "bad_value", "churn"),
        (5, "bad_value", "signup_date"),
        (6, "bad_value", "member_id"),
    ]
    assert collect_tuples(parsed.rows("churn_labels")) == [
        (0, "churn_labels.csv", 7, -7, date(1, 1, 1), None, None)
    ]


def test_read_lines_numbers_across_partitions_and_handles_special_characters_in_paths(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {
        "a+b [1]/100%.csv": [str(i) * (i % 4) for i in range(600)],
        "é.csv": ["x", "", "y"],
    }
    folder = _write_files(
        tmp_path / "drop {1}",
        {name: "\r\n".join(lines) for name, lines in files.items()},
    )
    expected = [
        (5, name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert collect_tuples(read_lines(spark, folder, list(files), drop_id=5)) == expected


def test_parses_multiline_quoted_fields(spark, as_if_large, tmp_path):
    rows = [
        (member_id, *page)
        for member_id, page in enumerate([("a\nb", 'c "\n\n" d'), ("plain", "e,f")] * 9)
    ]
    _write_files(
        tmp_path,
        {
            "export.csv": "\ufeff"
            + _to_csv_text([("member_id", "title", "description"), *rows])
        },
    )
    visits = read_csv_table(spark, str(tmp_path / "export.csv"), "web_visits")
    assert collect_tuples(visits.select("member_id", "title", "description")) == rows


def test_unbalanced_quotes_do_not_affect_subsequent_lines(table):
    cases = [
        ['0,"I10,2025-07-01'],
        ['0,"I10,2025-07-01', '0,"E11,2025-07-01'],
        ['0,I1"0,'],
        ['0,I1"0,', '0,E1"1,'],
    ]
    lines, expected = [], []
    for drop_id, (bad_lines, n_valid) in enumerate(
        (bad_lines, n_valid) for bad_lines in cases for n_valid in (3, 9000, 11_000)
    ):
        body = [
            line
            for bad_line in bad_lines
            for line in (bad_line, *["1,I10,2025-07-01"] * n_valid)
        ]
        lines += [
            (drop_id, "claims.csv", *line)
            for line in enumerate(["member_id,icd_code,diagnosis_date", *body])
        ]
        expected.append(
            (drop_id, len(bad_lines) * (n_valid + bad_lines[0].endswith(",")))
        )
    parsed = ParsedLines.of(table(LINES_SCHEMA, *lines), ["claims"], EXPORTED)
    assert collect_tuples(parsed.rows("claims").groupBy("drop_id").count()) == expected


def test_random_quoting_matches_sequential_parser(table, as_if_large, monkeypatch):
    monkeypatch.setattr(csv_records, "LINES_PER_BLOCK", 5)
    rng = random.Random(0)
    tokens = ['"', '"', ",", ",", "a", '""', '",', ',"']
    bodies = [
        ["".join(rng.choices(tokens, k=rng.randint(0, n % 5))) for _ in range(60)]
        for n in range(100)
    ]
    files = [["url,title,description", *body] for body in (*bodies, ['"'] * 41)]
    lines = [
        (drop_id, "web_visits.csv", *line)
        for drop_id, file in enumerate(files)
        for line in enumerate(file)
    ]
    expected = [
        (drop_id, line_no, *(text or None for text in [*fields, "", ""][:3]))
        for drop_id, file in enumerate(files)
        for line_no, fields in brute_force.parse_csv_records(file, width=3)
    ]
    visits = ParsedLines.of(table(LINES_SCHEMA, *lines), ["web_visits"], EXPORTED).rows(
        "web_visits"
    )
    assert (
        collect_tuples(
            visits.select("drop_id", "line_no", "url", "title", "description")
        )
        == expected
    )


def test_export_ingest_matches_sequential_parser(spark, small_dir):
    ingested = export_ingest(spark, small_dir).toArrow()
    expected = list(
        brute_force.parse_exported_rows(
            collect_tuples(read_table(spark, small_dir, "export_lines"))
        )
    )
    assert ingested.column_names[3:] == [
        *("line_no", "member_id", "signup_date", "churn", "outreach", "event_type"),
        *("url", "title", "description", "timestamp", "icd_code", "diagnosis_date"),
    ]
    assert_same_table(ingested, pa.Table.from_pylist(expected, ingested.schema))


def test_ingests_common_export_formats_and_fully_rejected_table_fails_job(
    spark, tmp_path
):
    timestamps = [
        "2025-07-10 10:00:00.123456",
        "2025-07-10 10:00",
        "2025-07-11",
        "2025-07-12T01:02:03.4Z",
        "2025-07-12Z",
    ]
    files = {
        "train/churn_labels.csv": "\ufeffmember_id,signup_date,churn\n1.0,2024-01-05 23:59Z,0.0\n2,,0.5\n",
        "train/app_usage.csv": "\n".join(["timestamp", *timestamps]),
        "train/web_visits.csv": 'title,timestamp\n"too\nwide",,\n',
        "train/claims.csv": "member_id,diagnosis_date\n1,07/01/2025\n",
    }
    folder = _write_files(tmp_path / "data", files)
    ingested = ingest_folder(spark, folder, str(tmp_path / "out"))
    members = ingested.tables["churn_labels"].select(
        "member_id", "signup_date", "churn"
    )
    assert collect_tuples(members) == [(1, date(2024, 1, 5), 0)]
    expected = sorted(
        (datetime.fromisoformat(ts.removesuffix("Z")),) for ts in timestamps[:4]
    )
    assert collect_tuples(ingested.tables["app_usage"].select("timestamp")) == expected
    assert collect_tuples(ingested.quarantine.select("reason").distinct()) == [
        ("bad_value",),
        ("extra_fields",),
    ]
    assert collect_tuples(
        ingested.report.filter("status != 'missing'").select(
            "table_name", "status", "rejected_rows"
        )
    ) == [
        ("app_usage", "loaded", 1),
        ("churn_labels", "loaded", 1),
        ("claims", "failed", 1),
        ("web_visits", "failed", 2),
    ]
    with pytest.raises(
        ValueError, match="Every record of web_visits and claims was rejected"
    ):
        load_split(spark, folder).member_tables()


def test_load_split_uses_fallback_paths_and_skips_unreadable_tables(
    spark, tmp_path, caplog
):
    files = {
        "test_churn_labels.csv": "outreach,member_id\n1,1\n0,oops\n",
        "churn_labels.csv": "member_id\n99\n",
        "app_usage.csv": "timestamp,member_id\n2025-07-01T10:00:00,1\n",
        "test/test_claims.csv": 'member_id,diagnosis_date\n1,"2025',
        "claims.csv": "member_id,diagnosis_date\n1,2025-07-01\n",
    }
    with caplog.at_level(logging.WARNING):
        split = load_split(spark, _write_files(tmp_path, files), "test", RFC_4180)
    assert split.skipped == {"web_visits": "missing", "claims": "unreadable"}
    assert all(word in caplog.text for word in ("claims", "web_visits", "bad_value"))

    tables = split.member_tables()
    assert [row.asDict() for row in tables.churn_labels.collect()] == [
        {"member_id": 1, "outreach": 1}
    ]
    assert collect_tuples(tables.app_usage) == [(1, None, datetime(2025, 7, 1, 10))]
    assert collect_tuples(split.rejects.select("reason")) == [
        ("bad_quoting",),
        ("bad_value",),
    ]


def test_disabling_shared_files_prevents_fallback_to_training_files(spark, tmp_path):
    split = load_split(
        spark,
        _write_files(tmp_path, {"churn_labels.csv": "member_id\n1\n"}),
        "test",
        shared_files=False,
    )
    with pytest.raises(
        FileNotFoundError, match="churn_labels is required but is missing"
    ):
        split.member_tables()


def test_load_deliveries_combines_drops_into_one_table_per_split(
    spark, odd_dir, tmp_path
):
    deliveries = load_deliveries(read_table(spark, odd_dir, "csv_lines"), str(tmp_path))
    assert collect_tuples(
        deliveries.table("test", "churn_labels").select("member_id")
    ) == [(20,), (20,)]
    assert collect_tuples(
        deliveries.table("train", "claims").select("drop_id", "member_id")
    ) == [(2, 7)]
    assert deliveries.table("test", "web_visits").isEmpty()
    with pytest.raises(ValueError, match="Unknown table"):
        deliveries.table("train", "invoices")


def test_unknown_split_or_table_raises(spark, table):
    with pytest.raises(ValueError, match="Unknown split"):
        candidate_paths("pilot", "claims")
    with pytest.raises(ValueError, match="Unknown table"):
        read_csv_table(spark, "invoices.csv", "invoices")
    with pytest.raises(ValueError, match="Unknown table"):
        ParsedLines.of(table(LINES_SCHEMA), ["invoices"])
