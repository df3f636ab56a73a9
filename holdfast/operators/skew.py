"""Lookup joins that handle data skew by broadcasting the lookup table or salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Only the most frequent keys are salted. Any key beyond this limit holds at most 0.1% of the rows.
MAX_SALTED_KEYS = 1000
ROWS_PER_SALT = 64

_KEY = "_salted_key"
_SALTS = "_salts"
_SALT = "_salt"


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate (the file size, for a stored table) is within the broadcast threshold."""
    size_in_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        size_in_bytes
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    row_count: str | None = None,
) -> DataFrame:
    """Use a broadcast join if `lookup_df` is within the session's broadcast threshold, otherwise a `salted_join`.

    Spark estimates the size from the source files, so `lookup_df` must not be much larger than those files.
    """
    if _is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, salt_cols, how, row_count)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    row_count: str | None = None,
) -> DataFrame:
    """Run a salted inner or left equi-join of `df` to a lookup table with few rows per key. Both sides can be large.

    Rows with a hot key are distributed across tasks by a hash of `salt_cols`, and the matching lookup rows are
    replicated for each salt. Only the hashes of the hot keys are broadcast. Detecting them takes an extra scan of the
    join keys in `df`, unless `row_count` names a column of `lookup_df` that already holds the row count per key.
    """
    key_hash = xxhash64(*join_keys)
    if row_count is None:
        key_counts_df = df.groupBy(key_hash.alias(_KEY)).count()
    else:
        frequent_df = lookup_df.filter(col(row_count) > ROWS_PER_SALT)
        key_counts_df = frequent_df.groupBy(key_hash.alias(_KEY)).agg(
            F.max(row_count).alias("count")
        )
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts_per_key = least(
        ceil(col("count") / ROWS_PER_SALT), lit(4 * shuffle_partitions)
    )
    hot_keys_df = (
        key_counts_df.filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), _KEY)
        .limit(MAX_SALTED_KEYS)
    )
    salt_counts_df = broadcast(hot_keys_df.select(_KEY, salts_per_key.alias(_SALTS)))

    left_df, right_df = (
        side_df.withColumn(_KEY, key_hash).join(salt_counts_df, _KEY, "left")
        for side_df in (df, lookup_df)
    )
    n_salts = coalesce(_SALTS, lit(1))
    left_df = left_df.withColumn(_SALT, pmod(xxhash64(*salt_cols), n_salts)).drop(
        _KEY, _SALTS
    )
    right_df = right_df.withColumn(_SALT, explode(sequence(lit(0), n_salts - 1))).drop(
        _KEY, _SALTS
    )
    # Force a sort-merge join. Spark sizes exploded rows by their source files, so it might otherwise broadcast `df`.
    return left_df.join(right_df.hint("merge"), [*join_keys, _SALT], how).drop(_SALT)
