"""Exact ranks and running sums for tables too large for a single task.

A window with no partition key, or a heavily skewed one, sends all its rows to one task. These functions instead
range-partition on the full sort key, which also spreads a large group or a heavily tied value across partitions.
Each range partition (slice) is processed independently and then offset by the totals of the preceding partitions.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from holdfast.functions.columns import literal_array
from holdfast.sources.workspace import checkpoint, materialize

SLICE_COL = "_slice"
_GROUP_COL = "_group"
_POSITION_COL = "_place"


def sort_into_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows, adding a partition ID that is non-decreasing in the sort order.

    Partition boundaries are resampled on each action, so checkpoint the result before reusing it.
    """
    return (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(SLICE_COL, spark_partition_id())
    )


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "rank"
) -> DataFrame:
    """Add a global 1-based row number using one shuffle. The ordering must have no ties."""
    position_cols = {
        SLICE_COL: spark_partition_id(),
        _POSITION_COL: monotonically_increasing_id(),
    }
    indexed_df = checkpoint(df.orderBy(*order_by).withColumns(position_cols))
    partition_stats = sorted(
        indexed_df.groupBy(SLICE_COL).agg(F.min(_POSITION_COL), count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][SLICE_COL] + 1 if partition_stats else 0)
    next_rank = 1
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = next_rank - first_position
        next_rank += row_count
    rank = col(_POSITION_COL) + literal_array(offsets, "bigint")[col(SLICE_COL)]
    return indexed_df.withColumn(output_col, rank).drop(SLICE_COL, _POSITION_COL)


def running_sums_within_slice(
    df: DataFrame, values: Mapping[str, Column], group_by: Sequence[str] = ()
) -> Column:
    """Return a struct with the running sum of each value per group within each partition.

    `df` must come from `sort_into_slices`, sorted by `group_by` first. A window would add another shuffle, since Spark
    does not know that each slice is already a partition. The Arrow UDF avoids that shuffle, and only the summed values
    and a group hash leave the JVM.
    """

    def accumulate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_group, offsets = None, [0] * len(names)
        for batch in batches:
            group_ids, *columns = (np.array(field) for field in batch.flatten())
            group_starts = np.flatnonzero(np.diff(group_ids)) + 1
            for column, offset in zip(columns, offsets):
                column[0] += offset if group_ids[0] == last_group else 0
                for segment in np.split(column, group_starts):
                    np.cumsum(segment, out=segment)
            last_group = group_ids[-1]
            offsets = [column[-1] for column in columns]
            yield pa.StructArray.from_arrays(columns, names)

    names = list(values)
    schema = df.select(
        *[F.sum(value).alias(name) for name, value in values.items()]
    ).schema
    value_cols = [
        values[field.name].cast(field.dataType).alias(field.name) for field in schema
    ]
    udf_input = struct(
        xxhash64(lit(0), *[isnull(key) for key in group_by], *group_by).alias(
            _GROUP_COL
        ),
        *value_cols,
    )
    return arrow_udf(accumulate, schema).asNondeterministic()(udf_input)


def with_running_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    running: Mapping[str, Column],
    group_by: Sequence[str] = (),
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each entry of `running`.

    Each entry of `totals` adds a column with its sum over the whole group. The ordering must have no ties within a
    group, and the summed values must not be null. The rows are shuffled once.
    """
    totals = totals or {}
    keyed_df = df.withColumn(_GROUP_COL, struct(lit(0), *group_by))
    partitioned_df = checkpoint(sort_into_slices(keyed_df, [*group_by, *order_by]))

    # These windows stay small because each group has at most one row per range partition.
    group_window = Window.partitionBy(_GROUP_COL)
    preceding_window = group_window.orderBy(SLICE_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_sums = [
        F.sum(value).alias(name) for name, value in {**running, **totals}.items()
    ]
    offset_cols = [
        coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
        for name in running
    ]
    offsets_df = (
        partitioned_df.groupBy(_GROUP_COL, SLICE_COL)
        .agg(*partition_sums)
        .select(
            _GROUP_COL,
            SLICE_COL,
            struct(*offset_cols).alias("_carry"),
            *[F.sum(name).over(group_window).alias(name) for name in totals],
        )
    )

    local_sums_df = partitioned_df.withColumn(
        "_so_far", running_sums_within_slice(partitioned_df, running, group_by)
    )
    global_sums = {name: col("_carry")[name] + col("_so_far")[name] for name in running}
    joined_df = local_sums_df.join(
        materialize(offsets_df, "carries"), [_GROUP_COL, SLICE_COL], "left"
    )
    return joined_df.withColumns(global_sums).drop(
        _GROUP_COL, SLICE_COL, "_carry", "_so_far"
    )
