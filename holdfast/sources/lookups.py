"""Key lookups whose cost scales with the size of the delivery rather than the stored table.

Rows are stored sorted by a hash bucket of their key. A small delivery touches few buckets, so predicate pushdown skips
the Parquet row groups that contain none of them. Its keys are then broadcast to filter the rest without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from holdfast.sources.workspace import materialize

BUCKET_COLUMN = "_bucket"
NUM_BUCKETS = 8192

# Keys are ids, dates and 16-byte hashes, so this limit corresponds to about 50 MB.
MAX_BROADCAST_KEYS = 1_000_000

# Maximum number of 64-bit words (rows) in a bitmap. With ten million keys, the false positive rate is about 1 in 7.
BITMAP_WORDS = 2**20


def _bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(NUM_BUCKETS)).cast("int")


def cluster_by_bucket(
    rows: DataFrame, keys: Sequence[str], across_files: bool = True
) -> DataFrame:
    """Add the bucket column and sort by it for writing. `across_files` shuffles so that each bucket is in one file."""
    bucketed_df = rows.withColumn(BUCKET_COLUMN, _bucket(keys))
    return (
        bucketed_df.repartition(BUCKET_COLUMN) if across_files else bucketed_df
    ).sortWithinPartitions(BUCKET_COLUMN)


def filter_by_keys(
    stored_df: DataFrame, keys: Sequence[str], keys_df: DataFrame
) -> DataFrame:
    """Semi-join a table written with `cluster_by_bucket` to `keys_df`.

    `keys_df` is evaluated twice. Large key sets use a shuffle join instead of a broadcast.
    """
    keys_df = keys_df.select(
        *[col(key).cast(stored_df.schema[key].dataType) for key in keys]
    )
    bucket_counts = dict(keys_df.groupBy(_bucket(keys)).count().collect())
    if 2 * len(bucket_counts) < NUM_BUCKETS:
        stored_df = stored_df.filter(
            f"{BUCKET_COLUMN} IN ({', '.join(map(str, bucket_counts)) or 'NULL'})"
        )
    can_broadcast = sum(bucket_counts.values()) <= MAX_BROADCAST_KEYS
    return stored_df.join(
        broadcast(keys_df) if can_broadcast else keys_df, list(keys), "left_semi"
    )


def prefilter_by_bitmap(
    rows: DataFrame, key: str, keys_df: DataFrame, n_words: int = BITMAP_WORDS
) -> DataFrame:
    """Filter `rows` to the keys in `keys_df` without shuffling it. Follow with an exact join to drop false positives.

    Each key sets one bit in a bitmap of bounded size, so the bitmap can be broadcast for any number of keys.
    """
    bit_index = pmod(
        xxhash64(col(key).try_cast(keys_df.schema[key].dataType)), lit(64 * n_words)
    )
    word = shiftright(bit_index, 6)
    mask = call_function("shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int"))
    bitmap_df = keys_df.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return rows.join(
        broadcast(bitmap_df),
        (word == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0),
        "left_semi",
    )


@dataclass(frozen=True)
class MemberLookup:
    """A lookup table that is materialized once and queried by `member_id` in each micro-batch."""

    stored: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, label: str) -> "MemberLookup":
        """Materialize `rows` as a lookup table clustered by `member_id`."""
        return cls(materialize(cluster_by_bucket(rows, ["member_id"]), label))

    def rows_for(self, members: DataFrame) -> DataFrame:
        """Return the stored rows for the given members."""
        return filter_by_keys(self.stored, ["member_id"], members).drop(BUCKET_COLUMN)
