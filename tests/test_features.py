"""Tests for the member feature table."""

import re
from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import pandas as pd
import pytest

from holdfast.defaults import CUTOFF
from holdfast.operators.alignment import aligned_features, numeric_columns
from holdfast.operators.behavior import behavior_features
from holdfast.operators.claims import claim_features
from holdfast.operators.encoders import SentenceModelEncoder, WordVectorEncoder
from holdfast.operators.features import (
    FeatureBuilder,
    FeatureModel,
    engagement_features,
    with_tenure,
)
from holdfast.operators.quality import quality_report
from holdfast.plans.features import prepare_training, run_features
from holdfast.queries import features, inputs
from holdfast.queries.claims import claim_category_flags, flags_from_saved_categories
from holdfast.sources.lookups import prefilter_by_bitmap
from holdfast.sources.tables import MemberTables, read_member_tables, read_table
from tests.support import brute_force
from tests.support.compare import (
    assert_same_table,
    to_pandas_by_member,
    physical_plan,
    collect_tuples,
)
from tests.support.warehouse import edge_case_tables, write_warehouse

EVENTS_SCHEMA = "member_id bigint, timestamp timestamp_ntz"
CLAIMS_SCHEMA = "member_id bigint, icd_code string"


def _assert_features_equal(actual, expected):
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=0, atol=1e-8
    )


def _with_flag_list(pdf):
    flags = pdf.filter(like="claim_cat_")
    categories = flags.columns.str.removeprefix("claim_cat_").str.replace("U+0130", "İ")
    flag_lists = [",".join(categories[row == 1]) for row in flags.to_numpy()]
    return pdf.drop(columns=flags.columns).assign(claim_flags=flag_lists)


@pytest.mark.parametrize("zone", ["UTC", "Australia/Lord_Howe"])
def test_recency_counts_full_days_in_any_session_time_zone(table, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    times = {
        1: [
            "2025-07-14 23:00",
            "2025-07-14 08:00",
            "2025-07-10 12:00",
            "2025-07-15 00:00",
        ],
        2: ["2025-07-11 00:00:01"],
        3: ["2025-07-11 00:00:00"],
        4: ["2025-01-15 00:15", "2024-11-12 00:15"],
    }
    events = table(
        EVENTS_SCHEMA,
        *[
            (member, datetime.fromisoformat(time))
            for member in times
            for time in times[member]
        ],
    )
    assert collect_tuples(behavior_features(events)) == [
        (1, 0, 3, 2, 1.5, 1),
        (2, 3, 1, 1, 1.0, 1),
        (3, 4, 1, 1, 1.0, 0),
        (4, 180, 2, 2, 1.0, 0),
    ]


def test_tenure_is_floored_and_may_be_negative(table):
    members = table("signup_date date", (date(2025, 7, 1),), (date(2025, 7, 16),))
    assert (
        collect_tuples(with_tenure(members))
        == collect_tuples(with_tenure(members, datetime(2025, 7, 15, 18)))
        == [(-1,), (14,)]
    )


def test_event_at_cutoff_is_excluded(table):
    tables = MemberTables(
        table("member_id bigint", (1,)), app_usage=table(EVENTS_SCHEMA, (1, CUTOFF))
    )
    assert collect_tuples(engagement_features(tables)) == [(1, 999, 0, 0, 0.0, 0)]


def test_behavior_features_prune_columns_and_push_down_cutoff_filter(spark, small_dir):
    plan = physical_plan(behavior_features(read_table(spark, small_dir, "web_visits")))
    assert "ReadSchema: struct<member_id:bigint,timestamp:timestamp_ntz>" in plan
    assert "LessThan(timestamp,2025-07-15T00:00)" in plan


def test_events_are_aggregated_before_shuffle_and_joins_add_one_exchange(
    spark, odd_dir, as_if_large
):
    tables = read_member_tables(spark, odd_dir)
    plan = physical_plan(
        inputs.feature_builder(spark, odd_dir)
        .summarize(tables)
        .joined_to(tables.churn_labels)
    )
    shuffle_inputs = re.findall(r"- Exchange \(\d+\)\n\W*(\w+)", plan)
    assert Counter(shuffle_inputs) == {
        "Scan": 1,
        "HashAggregate": 4,
        "ObjectHashAggregate": 1,
    }
    assert plan.count("web_visits.parquet") == 1
    assert not re.search(r"\) Exchange\nInput .*description", plan)


def test_claims_with_null_code_have_a_category_but_are_not_counted(table):
    claims = table(
        CLAIMS_SCHEMA, (1, "E11.9"), (1, "e78.5"), (1, "Z71.3"), (2, None), (3, "Z00")
    )
    assert collect_tuples(claim_features(claims)) == [
        (1, 3, 3, 2, ["E", "Z"]),
        (2, 0, 1, 1, ["N"]),
        (3, 1, 0, 1, ["Z"]),
    ]


def test_member_features_match_reference(spark, small_dir):
    expected = _with_flag_list(brute_force.feature_table(small_dir))
    _assert_features_equal(
        to_pandas_by_member(features.member_features(spark, small_dir)), expected
    )


def test_semantic_features_match_reference(spark, odd_dir):
    expected = brute_force.feature_table(odd_dir).filter(regex="^(score|deep)_")
    _assert_features_equal(
        to_pandas_by_member(features.semantic_features(spark, odd_dir)), expected
    )


def test_saved_model_reproduces_edge_case_features(
    spark, odd_dir, as_if_large, tmp_path
):
    tables = read_member_tables(spark, odd_dir)
    builder = inputs.feature_builder(spark, odd_dir)
    model, features_df = run_features(tables, builder, str(tmp_path))
    expected = brute_force.feature_table(odd_dir)
    _assert_features_equal(to_pandas_by_member(features_df), expected)
    assert list(model.features) == list(expected.columns[3:])

    path = str(tmp_path / "feature_model.json")
    reloaded = FeatureModel.load(spark, path, builder.scorer.encoder)
    _assert_features_equal(
        to_pandas_by_member(reloaded.transform(tables.split("test"))),
        expected[expected.split == "test"],
    )
    reduced_vocab_encoder = WordVectorEncoder(
        read_table(spark, odd_dir, "word_vectors").where("word != 'guide'")
    )
    for mismatched_encoder in (
        None,
        reduced_vocab_encoder,
        SentenceModelEncoder(lambda: lambda texts: [[1] * 8] * len(texts)),
    ):
        with pytest.raises(ValueError, match="encoder"):
            FeatureModel.load(spark, path, mismatched_encoder)


def test_saved_categories_are_applied_to_new_batch(spark, tmp_path):
    def write_batch(split, *codes):
        (tmp_path / split).mkdir()
        claims = [(1, code, None, date(2025, 7, 2)) for code in codes]
        return write_warehouse(
            tmp_path / split, churn_labels=[(1, None, 0, 0, split)], claims=claims
        )

    claim_category_flags(spark, write_batch("train", "I10", "E11"), str(tmp_path))
    flags = flags_from_saved_categories(
        spark, write_batch("test", "i20", "Z00"), str(tmp_path)
    )
    assert collect_tuples(flags) == [(1, "E", 1, 0), (1, "I", 2, 1)]


def test_point_in_time_features_match_prefiltered_tables(spark, odd_dir, tmp_path):
    tables = edge_case_tables()
    for name, cutoff in {
        "app_usage": CUTOFF,
        "web_visits": CUTOFF,
        "claims": CUTOFF.date(),
    }.items():
        tables[name] = [
            row for row in tables[name] if row[-2] is not None and row[-2] < cutoff
        ]
    expected = _with_flag_list(
        brute_force.feature_table(write_warehouse(tmp_path, **tables))
    )
    _assert_features_equal(
        to_pandas_by_member(features.point_in_time_features(spark, odd_dir)), expected
    )


def test_only_members_table_is_required(spark, table, tmp_path):
    data_dir = write_warehouse(tmp_path, churn_labels=[(1, None, None, 1, "train")])
    assert collect_tuples(features.member_features(spark, data_dir)) == [
        (1, "train", 0, 1, 0, "")
    ]

    members = table(
        "member_id bigint, age int, rank int, plan string", (1, None, 3, "basic")
    )
    model, features_df = FeatureBuilder().fit_transform(MemberTables(members))
    assert list(model.features) == numeric_columns(members) == ["age"]
    assert collect_tuples(features_df) == [(1, 0)]


def test_empty_event_tables_keep_every_column(spark, empty_dir, small_dir):
    members = read_table(spark, small_dir, "churn_labels")
    tables = replace(read_member_tables(spark, empty_dir), churn_labels=members)
    model, features_df = inputs.feature_builder(spark, empty_dir).fit_transform(tables)
    assert len(model.features) == 25
    assert collect_tuples(features_df.select(*model.features[1:]).distinct()) == [
        (999, 0, 0, 0, 0) * 2 + (0,) * 14
    ]


def test_transform_uses_claim_categories_from_training(table):
    members = table("member_id bigint", (1,))
    model, _ = FeatureBuilder().fit_transform(
        MemberTables(members, claims=table(CLAIMS_SCHEMA, (1, "E1"), (1, "I1")))
    )
    actual = model.transform(
        MemberTables(members, claims=table(CLAIMS_SCHEMA, (1, "E1"), (1, "Z1")))
    )
    aggregate_fields = "total_claims bigint, max_severity int, unique_conditions bigint"
    schema = f"member_id bigint, {aggregate_fields}, claim_cat_E int, claim_cat_I int"
    assert_same_table(actual, table(schema, (1, 2, 3, 2, 1, 0)))


def test_custom_severities_are_saved_with_model(spark, table, tmp_path):
    tables = MemberTables(
        table("member_id bigint", (1,), (2,)),
        claims=table(CLAIMS_SCHEMA, (1, "F32"), (2, "E11")),
    )
    run_features(tables, FeatureBuilder(severities={"F": 5}), str(tmp_path))
    features_df = FeatureModel.load(
        spark, str(tmp_path / "feature_model.json")
    ).transform(tables)
    assert collect_tuples(features_df.select("member_id", "max_severity")) == [
        (1, 5),
        (2, 1),
    ]


def test_transform_supports_later_cutoff(table):
    members = table("member_id bigint, signup_date date", (1, date(2025, 7, 1)))
    tables = MemberTables(
        members, app_usage=table(EVENTS_SCHEMA, (1, datetime(2025, 7, 20)))
    )
    model, _ = FeatureBuilder().fit_transform(tables)
    assert collect_tuples(model.at(datetime(2025, 7, 22)).transform(tables)) == [
        (1, 21, 2, 1, 1, 1.0, 1)
    ]


def test_alignment_zero_fills_missing_features_and_ignores_extra_columns(table):
    df = table("b double, extra int, a int, c double", (2.0, 9, None, float("nan")))
    assert collect_tuples(
        df.select(aligned_features(df, ["a", "web_days_since", "b", "c"]))
    ) == [([0.0, 0.0, 2.0, 0.0],)]


def test_quality_report_raises_on_schema_mismatch(spark, odd_dir):
    tables = read_member_tables(spark, odd_dir)
    claims = tables.claims.selectExpr(
        "string(member_id) AS member_id", "icd_code", "load_date"
    )
    with pytest.raises(
        ValueError,
        match="member_id should be bigint but is string; diagnosis_date .* missing",
    ):
        quality_report(replace(tables, claims=claims))


@pytest.mark.parametrize("n_words, most_others", [(1, 9900), (64, 400), (2**20, 2)])
def test_bitmap_prefilter_has_no_false_negatives_at_any_size(
    spark, n_words, most_others
):
    df = spark.range(-5000, 5000).selectExpr("int(id) AS id")
    keys_df = spark.range(-50, 50)
    retained_keys = [
        key
        for (key,) in collect_tuples(
            prefilter_by_bitmap(df, "id", keys_df.union(keys_df), n_words)
        )
    ]
    assert [key for key in retained_keys if -50 <= key < 50] == list(range(-50, 50))
    assert len(retained_keys) - 100 <= most_others


def test_split_filters_events_with_broadcast_semi_join(spark, odd_dir, as_if_large):
    train = read_member_tables(spark, odd_dir).split("train")
    sessions = train.narrowed().app_usage
    assert_same_table(
        sessions, train.app_usage.join(train.churn_labels, "member_id", "left_semi")
    )
    plan = physical_plan(sessions.select("member_id"))
    assert re.search(
        r"BroadcastHashJoin LeftSemi.*\n(\W*(Project|Filter).*\n)*\W*Scan parquet", plan
    ), plan


def test_training_features_do_not_depend_on_other_members_events(spark, odd_dir):
    train = read_member_tables(spark, odd_dir).split("train")
    builder = inputs.feature_builder(spark, odd_dir)
    assert_same_table(
        prepare_training(train, builder)[1], builder.fit_transform(train)[1]
    )
