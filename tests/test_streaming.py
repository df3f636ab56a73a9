"""Test that streaming jobs produce complete results after a crash between writing a micro-batch and committing it."""

import os
from dataclasses import replace
from datetime import date, datetime
from itertools import count

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from holdfast.operators.forest import ForestSettings
from holdfast.operators.uplift import UpliftModel
from holdfast.plans.scoring import ScoringModel
from holdfast.queries import inputs, streams
from holdfast.sources.csv_lines import ParsedLines, read_parsed
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.tables import read_table
from holdfast.streaming.alerts import risk_alerts_job
from holdfast.streaming.ingest import folder_ingest_job
from holdfast.streaming.job import StreamJob
from holdfast.streaming.members import claims_job
from holdfast.streaming.replay import replay_as_stream, replay_table
from holdfast.streaming.scoring import scoring_job
from tests.support.compare import assert_same_table, run_sql, collect_tuples
from tests.support.encoders import RecordingEncoder

pytestmark = pytest.mark.usefixtures("as_if_large")

CRASH_CASES = [
    (
        streams.stream_web_behavior,
        streams.CURRENT_WEB_BEHAVIOR_SQL,
        KeyedTable,
        "upsert",
        2,
    ),
    (
        streams.stream_claim_features,
        streams.CURRENT_CLAIM_FEATURES_SQL,
        KeyedTable,
        "upsert",
        2,
    ),
    (
        streams.stream_daily_activity,
        streams.DAILY_ACTIVITY_SQL,
        KeyedTable,
        "upsert",
        3,
    ),
    (
        streams.stream_daily_activity,
        streams.DAILY_ACTIVITY_SQL,
        KeyedTable,
        "upsert",
        4,
    ),
    (
        streams.stream_campaign_monitor,
        streams.CAMPAIGN_OUTCOMES_SQL,
        KeyedTable,
        "upsert",
        2,
    ),
    (streams.stream_risk_alerts, streams.RISK_ALERTS_SQL, KeyedTable, "upsert", 4),
    (streams.stream_csv_claims, streams.DELIVERED_CLAIMS_SQL, ParsedLines, "write", 2),
]


@pytest.mark.parametrize("case", CRASH_CASES, ids=lambda case: case[0].__name__)
def test_restart_recovers_from_crash_in_second_batch(spark, odd_dir, monkeypatch, case):
    query, sql, sink, method_name, crash_on_write = case
    original_write = getattr(sink, method_name)
    original_catch_up = StreamJob.catch_up
    write_counter, errors = count(1), []

    def write_and_crash(*args):
        result = original_write(*args)
        if next(write_counter) == crash_on_write:
            raise RuntimeError("staged crash")
        return result

    def catch_up_with_restart(job):
        try:
            return original_catch_up(job)
        except StreamingQueryException as exc:
            errors.append(str(exc))
            return original_catch_up(job)

    monkeypatch.setattr(sink, method_name, write_and_crash)
    monkeypatch.setattr(StreamJob, "catch_up", catch_up_with_restart)
    assert_same_table(query(spark, odd_dir), run_sql(odd_dir, sql))
    assert len(errors) == 1 and "staged crash" in errors[0]


@pytest.mark.parametrize("is_partitioned", [False, True])
def test_replay_emits_each_row_exactly_once_across_batches(
    spark, odd_dir, tmp_path, is_partitioned
):
    claims_df = read_table(spark, odd_dir, "claims")
    data_dir = odd_dir
    if is_partitioned:
        data_dir = str(tmp_path)
        claims_df.write.partitionBy("load_date").parquet(f"{data_dir}/claims.parquet")

    batches = []
    writer = replay_table(spark, data_dir, "claims", claims_df.columns).writeStream
    StreamJob(
        writer.foreachBatch(lambda batch_df, _: batches.append(batch_df.toArrow())),
        str(tmp_path),
        list,
    ).catch_up()
    assert len(batches) >= 3
    assert_same_table(pa.concat_tables(batches), claims_df)


def test_long_stream_is_correct_across_table_snapshots(
    spark, odd_dir, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "1"})
    result_df = claims_job(
        replay_as_stream(read_table(spark, odd_dir, "claims"), batches=18),
        str(tmp_path),
    ).catch_up()
    assert len(list(tmp_path.glob("table/*-snapshot"))) == 2
    assert_same_table(result_df, run_sql(odd_dir, streams.CURRENT_CLAIM_FEATURES_SQL))


def test_alerts_encode_each_page_once_across_batches(spark, table, odd_dir, tmp_path):
    titles_by_hour = {9: "cancel", 8: "cancel", 7: "Cancel"}
    rows = [
        (1, title, "refund", datetime(2025, 7, 3, hour))
        for hour, title in titles_by_hour.items()
    ]
    visits_df = table(
        "member_id bigint, title string, description string, timestamp timestamp_ntz",
        *rows,
    )
    scorer = inputs.anchor_scorer(spark, odd_dir)
    encoder = RecordingEncoder(scorer.encoder)
    alerts_df = risk_alerts_job(
        replay_as_stream(visits_df), replace(scorer, encoder=encoder), str(tmp_path)
    ).catch_up()
    assert collect_tuples(alerts_df) == [
        (1, date(2025, 7, 3), 3, pytest.approx(1), datetime(2025, 7, 3, 7))
    ]
    assert sorted(encoder.texts) == ["Cancel refund", "cancel refund"]


def test_landing_directory_files_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "in box"
    output_dir = str(tmp_path / "output")
    (landing_dir / "train").mkdir(parents=True)

    def ingest():
        return collect_tuples(
            folder_ingest_job(spark, str(landing_dir), "claims", output_dir)
            .catch_up()
            .drop("drop_id")
        )

    (landing_dir / "train" / "claims.csv").write_text(
        "member_id,icd_code\n1,I10\nnot a number,I10\n"
    )
    (landing_dir / "app_usage.csv").write_text("member_id\n5\n")
    assert ingest() == [("train/claims.csv", 2, 1, "I10", None)]

    (landing_dir / "test_claims.csv").write_text(
        "diagnosis_date,member_id\n\n2025-07-02,2\n"
    )
    os.utime(landing_dir / "test_claims.csv", (1e9, 1e9))
    assert ingest() == [
        ("test_claims.csv", 3, 2, None, date(2025, 7, 2)),
        ("train/claims.csv", 2, 1, "I10", None),
    ]
    rejects_df = read_parsed(spark, f"{output_dir}/lines", ["claims"]).rejects()
    assert collect_tuples(rejects_df.select("line_text")) == [("not a number,I10",)]


def test_streaming_scores_match_batch_and_restart_does_not_retrain(
    spark, odd_dir, tmp_path, monkeypatch
):
    train, test = inputs.read_train_test_tables(spark, odd_dir)
    builder = inputs.feature_builder(spark, odd_dir)
    landing_dir = str(tmp_path / "inbox")
    activity = builder.summarize(train).stored()

    def append_and_score(condition):
        test.churn_labels.filter(condition).write.mode("append").parquet(landing_dir)
        model = ScoringModel.load_or_train(
            str(tmp_path / "model"), train, builder, activity, ForestSettings(8, 3)
        )
        members_stream = spark.readStream.schema(test.churn_labels.schema).parquet(
            landing_dir
        )
        return (
            model,
            scoring_job(members_stream, activity, model, str(tmp_path)).catch_up(),
        )

    append_and_score("member_id % 2 = 0")
    monkeypatch.delattr(UpliftModel, "fit")
    model, streamed_df = append_and_score("member_id % 2 != 0")
    assert_same_table(
        streamed_df,
        model.score(test).selectExpr("*", "100 * uplift_score > 5 AS worth_calling"),
    )
