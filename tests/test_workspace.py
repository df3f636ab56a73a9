"""Test that exiting a `scratch_released` scope deletes only the scratch tables created in that scope."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from holdfast.concurrency import run_concurrently
from holdfast.sources.files import exists
from holdfast.sources.workspace import materialize, scratch_released


def _materialize_and_get_path(spark):
    return materialize(spark.range(1, numPartitions=1), "numbers").inputFiles()[0]


def test_cleanup_deletes_only_tables_from_scope_and_its_concurrent_actions(spark):
    outer_path = _materialize_and_get_path(spark)
    with scratch_released(spark):
        scoped_paths = [
            _materialize_and_get_path(spark),
            *run_concurrently(spark, [lambda: _materialize_and_get_path(spark)]),
        ]
        with scratch_released(spark):
            nested_path = _materialize_and_get_path(spark)
        assert [exists(spark, path) for path in (*scoped_paths, nested_path)] == [
            True,
            True,
            False,
        ]
    assert [
        exists(spark, path)
        for path in (outer_path, *scoped_paths, _materialize_and_get_path(spark))
    ] == [True, False, False, True]


def test_cleanup_preserves_tables_from_unrelated_thread(spark):
    with ThreadPoolExecutor(1) as executor, scratch_released(spark):
        other_thread_path = executor.submit(_materialize_and_get_path, spark).result()
    assert exists(spark, other_thread_path)


def test_cleanup_deletes_tables_on_exception(spark):
    with pytest.raises(RuntimeError, match="stopped"), scratch_released(spark):
        scoped_path = _materialize_and_get_path(spark)
        raise RuntimeError("stopped")
    assert not exists(spark, scoped_path)
