"""Tests for incremental tables: upserts, failure recovery, idempotency and backfills."""

import re
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, day

from holdfast.plans.incremental import BehaviorStore, PageVectorStore, backfill_behavior
from holdfast.queries import inputs
from holdfast.queries.behavior import APP_BEHAVIOR_SQL
from holdfast.sources import lookups
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import scratch_folder
from tests.support.compare import (
    assert_same_table,
    physical_plan,
    run_sql,
    collect_tuples,
)
from tests.support.encoders import RecordingEncoder

KEY_VALUE_SCHEMA = "key int, value string"


def test_upsert_updates_inserts_and_preserves_rows_across_snapshots(
    spark, table, tmp_path
):
    keyed_table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], snapshot_every=2
    )
    assert keyed_table.latest_version() is None and keyed_table.read().isEmpty()
    for version, rows in enumerate(
        [[(1, "a"), (2, "a")], [(2, "b")], [(3, "c")], [(3, None)]], 8
    ):
        assert keyed_table.upsert(table(KEY_VALUE_SCHEMA, *rows), version)
    assert not keyed_table.upsert(table(KEY_VALUE_SCHEMA, (1, "repeat")), 10)
    assert collect_tuples(keyed_table.read()) == [(1, "a"), (2, "b"), (3, None)]
    assert not any("000008" in path for path in keyed_table.read().inputFiles())


@pytest.fixture
def large_table(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], snapshot_every=3
    )
    keyed_table.upsert(
        spark.range(100_000).selectExpr("id AS key", "string(id) AS value"), 0
    )
    return keyed_table


def test_small_batch_avoids_shuffle_and_full_scan_of_stored_table(
    large_table, table, as_if_large
):
    joined_df = large_table.beside_stored(table(KEY_VALUE_SCHEMA, (7, "new"))).select(
        "old.value", "new.value"
    )
    assert collect_tuples(joined_df) == [("7", "new")]
    plan = physical_plan(joined_df).partition("== Initial Plan ==")[2]
    assert re.search(
        r"BroadcastHashJoin LeftSemi.*\n(\W*(Project|Filter).*\n)*\W*Scan parquet", plan
    ), plan
    assert re.search(r"PushedFilters: .*EqualTo\(_bucket,", plan)


def test_batch_over_broadcast_limit_finds_new_rows_without_broadcast(
    large_table, table, as_if_large, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", 1)
    new_rows_df = large_table.unseen(table(KEY_VALUE_SCHEMA, (7, "known"), (-1, "new")))
    assert collect_tuples(new_rows_df) == [
        (-1, "new")
    ] and "Broadcast" not in physical_plan(new_rows_df)


def test_small_upserts_are_compacted_without_rewriting_large_table(
    large_table, table, tmp_path
):
    for version in range(1, 7):
        large_table.upsert(
            table(KEY_VALUE_SCHEMA, (0, f"v{version}"), (-version, "added")).coalesce(
                1
            ),
            version,
        )
    assert [
        len(list(tmp_path.glob(f"*-{kind}"))) for kind in ("snapshot", "merged")
    ] == [1, 2]
    inserted_rows = [(key, "added") for key in range(-6, 0)]
    assert collect_tuples(large_table.read().filter("key < 2")) == [
        *inserted_rows,
        (0, "v6"),
        (1, "1"),
    ]


def test_failed_write_leaves_table_unchanged(spark, table, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    keyed_table.upsert(table(KEY_VALUE_SCHEMA, (1, "a")), 1)
    with pytest.raises(PySparkException, match="lost"):
        failing_expr = "if(id < 2, 'x', raise_error('lost')) AS value"
        keyed_table.upsert(
            spark.range(3, numPartitions=1).selectExpr("int(id) AS key", failing_expr),
            2,
        )
    assert keyed_table.latest_version() == 1
    assert keyed_table.upsert(table(KEY_VALUE_SCHEMA, (2, "b")), 2)
    assert collect_tuples(keyed_table.read()) == [(1, "a"), (2, "b")]


def test_behavior_store_resumes_without_old_batches_and_skips_replays(
    spark, odd_dir, tmp_path
):
    sessions = read_table(spark, odd_dir, "app_usage")
    last_load_date = date(2025, 7, 9)
    initial_sessions = sessions.filter(col("load_date") <= last_load_date)
    BehaviorStore(spark, str(tmp_path), "app_").catch_up(
        initial_sessions, history_before=date(2025, 7, 15)
    )

    resumed_store = BehaviorStore(spark, str(tmp_path), "app_")
    assert not resumed_store.merge(
        sessions.filter(col("load_date") == last_load_date), last_load_date
    )
    actual = resumed_store.catch_up(
        sessions.filter(col("load_date") >= last_load_date),
        history_before=date(2025, 7, 15),
    )
    assert_same_table(actual, run_sql(odd_dir, APP_BEHAVIOR_SQL))


def test_each_page_is_encoded_once_even_after_a_crash(
    spark, table, odd_dir, tmp_path, monkeypatch
):
    day1, day2 = date(2025, 7, 2), date(2025, 7, 3)
    rows = [
        ("yoga", None, day1),
        ("film", "", day1),
        ("yoga", None, day2),
        ("yoga", "run", day2),
    ]
    visits = table("title string, description string, load_date date", *rows * 2)
    encoder = RecordingEncoder(inputs.word_encoder(spark, odd_dir))

    failing_store = PageVectorStore(spark, str(tmp_path), encoder)
    monkeypatch.setattr(failing_store.table, "upsert", lambda changes, version: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        failing_store.catch_up(visits)
    store = PageVectorStore(spark, str(tmp_path), encoder)
    expected_pages = [
        ("film", "", day1, day1),
        ("yoga", None, day1, day2),
        ("yoga", "run", day2, day2),
    ]
    assert collect_tuples(store.catch_up(visits).drop("embedding")) == expected_pages

    texts = table("text string", ("yoga run",), ("doctor",))
    uncached_embeddings = encoder.inner.encode(texts, "text").drop("known_words")
    assert_same_table(store.cached_encoder().encode(texts, "text"), uncached_embeddings)
    assert sorted(encoder.texts) == ["doctor", "film ", "yoga ", "yoga run"]


def test_backfill_overwrites_only_snapshots_in_date_range(spark, table, tmp_path):
    def backfill(member, event_day, first_day, last_day):
        events = table(
            "member_id bigint, timestamp timestamp_ntz",
            (member, datetime(2025, 7, event_day, 12)),
        )
        backfill_behavior(
            events, str(tmp_path), date(2025, 7, first_day), date(2025, 7, last_day)
        )

    backfill(member=1, event_day=1, first_day=2, last_day=5)
    backfill(member=2, event_day=3, first_day=3, last_day=4)
    snapshots = spark.read.parquet(str(tmp_path))
    assert collect_tuples(snapshots.select(day("cutoff_date"), "member_id")) == [
        (2, 1),
        (4, 2),
        (5, 1),
    ]


def _mock_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn",
        applicationId="app",
        getCheckpointDir=lambda: None,
        setCheckpointDir=str,
    )
    context.getLocalProperty = {}.get
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    session = _mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_folder(session, "x").startswith("hdfs:///shared/holdfast-app/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(_mock_cluster_session({}), "x")
