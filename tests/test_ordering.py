"""Tests that distributed ranks and running sums match an in-memory sorted reference."""

from itertools import accumulate

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from holdfast.operators.ordering import (
    SLICE_COL,
    sort_into_slices,
    with_rank,
    with_running_sums,
)
from tests.support.compare import physical_plan, collect_tuples

ENTRIES = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(-3, 3)),
    min_size=10,
    max_size=60,
)


@given(entries=ENTRIES)
@example(entries=[])
def test_ranks_follow_sort_order_without_gaps(table, as_if_large, entries):
    rows = [(key, value) for key, (_, value) in enumerate(entries)]
    ranked_df = with_rank(table("id int, value int", *rows), [desc("value"), "id"])
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    assert collect_tuples(ranked_df) == sorted(
        (*row, rank) for rank, row in enumerate(sorted_rows, 1)
    )


@given(entries=ENTRIES)
def test_running_sums_reset_per_group_including_null_group(
    table, as_if_large, configure, entries
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    rows = [(key, *entry) for key, entry in enumerate(entries)]
    value_col = col("value")
    values = table("id int, kind string, value int", *rows)
    summed_df = with_running_sums(
        values,
        ["id"],
        {"so_far": value_col},
        group_by=["kind"],
        totals={"all": value_col},
    )

    expected = []
    for kind in {row[1] for row in rows}:
        keys, _, values = zip(*[row for row in rows if row[1] == kind])
        expected += [
            (key, running_sum, sum(values))
            for key, running_sum in zip(keys, accumulate(values))
        ]
    assert collect_tuples(summed_df.select("id", "so_far", "all")) == sorted(expected)


def test_skewed_sort_key_is_balanced_across_partitions(spark, as_if_large):
    df = spark.range(9000).selectExpr("id", "if(id % 10 = 0, id, 5) AS score")
    partition_sizes = [
        size
        for _, size in sort_into_slices(df, ["score", "id"])
        .groupBy(SLICE_COL)
        .count()
        .collect()
    ]
    assert len(partition_sizes) == 3 and max(partition_sizes) < 4000


def test_sorted_rows_avoid_single_partition_and_extra_shuffle(spark):
    summed_df = with_running_sums(spark.range(100), ["id"], {"so_far": col("id")})
    assert "SinglePartition" not in physical_plan(summed_df)
    assert " Exchange" not in physical_plan(summed_df)
    assert "Exchange" not in physical_plan(with_rank(spark.range(100), [desc("id")]))
