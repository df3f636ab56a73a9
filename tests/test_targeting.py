"""Test call list sizing, export and backtesting."""

import logging
import math

import numpy as np
import pytest

from holdfast.operators import backtest, density, targeting
from holdfast.operators.targeting import Economics
from holdfast.plans.outreach import (
    backtest_call_list,
    export_call_list,
    run_list_sizing,
)
from holdfast.queries import backtests, inputs
from holdfast.queries import targeting as queries
from tests.support.compare import run_sql, collect_tuples

SCORES_SCHEMA = "member_id bigint, uplift_score double"
LABELS_SCHEMA = "member_id bigint, churn int, outreach int"


@pytest.fixture
def scores(table):
    return table(
        SCORES_SCHEMA,
        (4, -0.125),
        (3, 0.0625),
        (2, 0.125),
        (1, 0.25),
        (5, math.nan),
        (6, math.inf),
        (7, None),
    )


@pytest.mark.parametrize(
    "cost, profits, best",
    [
        (5, [20, 27.5, 28.75, 11.25], (3, 28.75)),
        (6.25, [18.75, 25, 25, 6.25], (2, 25)),
        (25, [0, -12.5, -31.25, -68.75], (0, 0)),
    ],
)
def test_best_list_size_is_smallest_that_maximizes_profit(scores, cost, profits, best):
    curve = (
        targeting.profit_curve(scores, Economics(cost)).toPandas().sort_values("rank")
    )
    assert curve.roi_profit.tolist() == profits
    assert curve.is_peak.tolist() == [rank == best[0] for rank in range(1, 5)]
    assert collect_tuples(targeting.best_list_size(scores, Economics(cost))) == [best]


def test_zero_member_value_raises():
    with pytest.raises(ValueError, match="worth"):
        Economics(member_value=0)


def test_best_list_sizes_match_written_profit_curve_peaks(spark, scores, tmp_path):
    best_sizes = collect_tuples(run_list_sizing(scores, str(tmp_path)))
    curves = (
        spark.read.parquet(str(tmp_path / "profit_curves"))
        .toPandas()
        .sort_values(["cost_per_call", "rank"])
    )
    assert len(curves) == 5 * 4
    assert best_sizes == [
        tuple(row)
        for row in curves.loc[
            curves.groupby("cost_per_call").roi_profit.idxmax()
        ].values
    ]


def test_segment_bounds_are_exclusive(table):
    scores_df = table(SCORES_SCHEMA, (1, 0.06), (2, 0.05), (3, -0.05), (4, -0.06))
    assert collect_tuples(targeting.uplift_segments(scores_df)) == [(4, 1, 1)]


def _read_call_list_lines(output_dir):
    return [
        part.read_text().splitlines()
        for part in sorted((output_dir / "call_list").glob("part-*.csv"))
    ]


def test_export_is_sorted_by_rank_and_rerun_overwrites_only_call_list(
    scores, as_if_large, tmp_path
):
    output_dir = tmp_path / "new" / "folder"
    exported = export_call_list(scores, str(output_dir))
    assert (exported.size, exported.projected_profit) == (3, 28.75)
    assert [
        line for part in _read_call_list_lines(output_dir) for line in part[1:]
    ] == ["1,0.25,1", "2,0.125,2", "3,0.0625,3"]

    (output_dir / "notes.txt").write_text("keep")
    export_call_list(
        scores, str(output_dir), Economics(cost_per_call=10), single_file=True
    )
    assert _read_call_list_lines(output_dir) == [
        ["member_id,uplift_score,rank", "1,0.25,1", "2,0.125,2"]
    ]
    assert (output_dir / "notes.txt").exists()


def test_backtest_from_files(spark, scores, tmp_path, caplog):
    list_path = export_call_list(scores, str(tmp_path)).path
    labels_path = tmp_path / "outcomes.csv"
    with caplog.at_level(logging.WARNING):
        assert backtest_call_list(spark, list_path, str(labels_path)) is None
    assert "outcomes.csv" in caplog.text

    labels_path.write_text("outreach,member_id,churn\n0,1,1\n1,2,0\n1,3,1\n")
    assert collect_tuples(
        backtest_call_list(spark, list_path, str(labels_path), n=2)
    ) == [(2, 2, 1, 1, 1.0, 0.0, 1.0, "success")]


def test_top_n_by_rank_handles_rank_gaps(table):
    ranking_df = table("member_id bigint, rank bigint", (7, 30), (8, 2), (9, 11))
    assert collect_tuples(backtest.top_n_by_rank(ranking_df, 2)) == [(8, 2), (9, 11)]


@pytest.mark.parametrize(
    "control, treated, uplift, verdict",
    [
        ([1, 1, 0, 0], [1, 0, 0, 0], 0.25, "success"),
        ([1, 0], [0, 1], 0.0, "warning"),
        ([1], [], None, "not_enough_history"),
    ],
)
def test_backtest_verdicts(table, control, treated, uplift, verdict):
    outcomes = (
        [(churn, 0) for churn in control]
        + [(churn, 1) for churn in treated]
        + [(None, 1), (1, 2)]
    )
    labels_df = table(
        LABELS_SCHEMA,
        *[(member_id, *outcome) for member_id, outcome in enumerate(outcomes)],
    )
    result = backtest.evaluate_outreach_list(
        labels_df.select("member_id"), labels_df
    ).first()
    assert (result.realized_uplift, result.verdict) == (uplift, verdict)


def test_bootstrap_interval_matches_normal_approximation(spark, medium_dir, empty_dir):
    (arm_stats,) = run_sql(medium_dir, backtests.REALIZED_UPLIFT_SQL).to_pylist()
    churn_rates = {
        arm: arm_stats[f"{arm}_churn_rate"] for arm in ("control", "treated")
    }
    std_error = math.sqrt(
        sum(
            rate * (1 - rate) / arm_stats[f"{arm}_members"]
            for arm, rate in churn_rates.items()
        )
    )
    interval = backtests.realized_uplift_interval(spark, medium_dir).first()
    assert interval.realized_uplift == pytest.approx(arm_stats["realized_uplift"])
    assert interval.lower_bound == pytest.approx(
        interval.realized_uplift - 1.96 * std_error, abs=0.3 * std_error
    )
    assert interval.upper_bound == pytest.approx(
        interval.realized_uplift + 1.96 * std_error, abs=0.3 * std_error
    )
    assert collect_tuples(backtests.realized_uplift_interval(spark, empty_dir)) == [
        (0, 0, None, None, None)
    ]


@pytest.mark.parametrize("warehouse", ["medium_dir", "odd_dir", "empty_dir"])
def test_capacity_cutoffs_select_requested_top_percent(spark, request, warehouse):
    data_dir = request.getfixturevalue(warehouse)
    uplifts = run_sql(data_dir, inputs.PILOT_UPLIFT_SQL)["uplift_score"].to_numpy()
    cutoffs = collect_tuples(queries.approx_outreach_cutoffs(spark, data_dir))
    assert [row[0] for row in cutoffs] == ([1, 5, 10, 20, 50] if len(uplifts) else [])
    for percent, member_count, cutoff in cutoffs:
        assert member_count == len(uplifts) and cutoff in uplifts
        assert (
            np.sum(uplifts > cutoff) - 1
            <= percent / 100 * member_count
            <= np.sum(uplifts >= cutoff) + 1
        )


def test_last_histogram_bin_includes_maximum(table):
    df = table("value double", (0.0,), (0.5,), (1.0,))
    assert collect_tuples(density.histogram(df, "value", bins=2)) == [
        (1, 0.0, 0.5, 1),
        (2, 0.5, 1.0, 2),
    ]


def test_constant_column_has_widened_histogram_and_empty_density(table):
    df = table("value double", (2.0,), (2.0,))
    assert collect_tuples(density.histogram(df, "value", bins=2)) == [
        (1, 1.5, 2.0, 0),
        (2, 2.0, 2.5, 2),
    ]
    assert density.histogram_overlay(df, "value").isEmpty()
