"""Test that reruns archive the output they overwrite and that failed reruns leave existing output intact."""

from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from holdfast.plans.incremental import backfill_behavior
from holdfast.plans.scoring import ScoringModel
from holdfast.sources.call_list import read_call_list, write_call_list
from holdfast.sources.files import move, read_json, write_json
from holdfast.sources.tables import write_table
from tests.support.compare import collect_tuples


def _make_ranking_df(spark, score_expr="0.5D"):
    return spark.range(1, 3, numPartitions=1).selectExpr(
        "id AS member_id", f"{score_expr} AS uplift_score", "id AS rank"
    )


def test_overwrite_archives_previous_table_and_extra_files(spark, tmp_path):
    write_table(spark.range(1), str(tmp_path), "scores")
    (tmp_path / "scores" / "_notes.txt").write_text("keep")
    assert collect_tuples(write_table(spark.range(5, 7), str(tmp_path), "scores")) == [
        (5,),
        (6,),
    ]

    (archive_dir,) = tmp_path.glob("_replaced/scores-*")
    assert collect_tuples(spark.read.parquet(str(archive_dir))) == [(0,)]
    assert (archive_dir / "_notes.txt").read_text() == "keep"


def test_table_can_be_overwritten_by_query_that_reads_it(spark, tmp_path):
    stored_df = write_table(spark.range(3), str(tmp_path), "scores")
    assert collect_tuples(
        write_table(stored_df.filter("id > 0"), str(tmp_path), "scores")
    ) == [(1,), (2,)]


def test_archived_partition_is_excluded_from_table_reads(spark, tmp_path):
    for batch_id, value in [(0, 1), (1, 2), (1, 3)]:
        write_table(
            spark.range(value, value + 1), str(tmp_path), f"lines/batch={batch_id}"
        )
    assert collect_tuples(spark.read.parquet(str(tmp_path / "lines"))) == [
        (1, 0),
        (3, 1),
    ]


def test_failed_overwrite_preserves_existing_call_list(spark, tmp_path):
    path = write_call_list(_make_ranking_df(spark), str(tmp_path))
    with pytest.raises(PySparkException, match="lost"):
        write_call_list(
            _make_ranking_df(spark, "if(id < 2, 0.9D, raise_error('lost'))"),
            str(tmp_path),
            in_order=True,
        )
    assert collect_tuples(read_call_list(spark, path)) == [(1, 0.5, 1), (2, 0.5, 2)]


def test_previous_json_versions_are_archived_in_order(spark, tmp_path):
    output_dir = tmp_path / "100% done"
    for version in range(3):
        write_json(spark, f"{output_dir}/summary.json", version)
    assert read_json(spark, f"{output_dir}/summary.json") == 2
    assert [
        path.read_text() for path in sorted(output_dir.glob("_replaced/summary.json-*"))
    ] == ["0", "1"]


def test_move_raises_if_destination_exists(spark, tmp_path):
    for name in ("first", "second"):
        (tmp_path / name).mkdir()
    with pytest.raises(OSError, match="second"):
        move(spark, str(tmp_path / "first"), str(tmp_path / "second"))


def test_backfill_archives_overwritten_snapshots(spark, table, tmp_path):
    def run_backfill(*member_ids):
        events_df = table(
            "member_id bigint, timestamp timestamp_ntz",
            *[(key, datetime(2025, 7, 1)) for key in member_ids],
        )
        return collect_tuples(
            backfill_behavior(
                events_df, str(tmp_path), date(2025, 7, 2), date(2025, 7, 2)
            ).select("member_id")
        )

    assert [run_backfill(1), run_backfill(2), run_backfill()] == [[(1,)], [(2,)], []]
    archived_dfs = [
        spark.read.parquet(str(path)) for path in sorted(tmp_path.glob("_replaced/*"))
    ]
    assert [collect_tuples(df.select("member_id")) for df in archived_dfs] == [
        [(1,)],
        [(2,)],
    ]


def test_partially_overwritten_model_is_not_reported_as_saved(spark, tmp_path):
    write_json(spark, f"{tmp_path}/feature_model.json", {})
    failing_model = ScoringModel(
        features=None, uplift=SimpleNamespace(save=lambda spark, path: 1 / 0)
    )
    with pytest.raises(ZeroDivisionError):
        failing_model.save(spark, str(tmp_path))
    assert not ScoringModel.is_saved(spark, str(tmp_path))
