"""Upserts into plain Parquet, for state that persists across deliveries or micro-batches."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from holdfast.sources.files import (
    list_child_names,
    exists,
    replacing,
    get_size_bytes,
    write_json,
)
from holdfast.sources.lookups import BUCKET_COLUMN, cluster_by_bucket, filter_by_keys
from holdfast.sources.tables import create_small_df

_VERSION = "_version"
_COMMIT_MARKER = "_COMMITTED"
_FOLDER_NAME = re.compile(r"(\d+)-(changes|merged|snapshot)")


class _Commit(NamedTuple):
    version: int
    kind: str
    folder: str


class KeyedTable:
    """A single-writer, merge-on-read table with one current row per key. Keys must not be null.

    Each upsert writes only the changed rows to a new folder, which becomes visible once its commit marker exists. A
    failed write therefore leaves the table unchanged, and replaying an applied version is a no-op.
    Every `snapshot_every` upserts, the accumulated changes are compacted into one folder to bound read cost. The full
    table is rewritten as a new snapshot only when the changes reach a quarter of its size. Superseded folders are no
    longer read and may be expired by a storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        snapshot_every: int = 16,
        insert_only: bool = False,
    ):
        """With `insert_only`, the caller guarantees that no key is written twice, so reads avoid a shuffle."""
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self.insert_only = insert_only

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        return next((commit.version for commit in self._live_commits()), None)

    def has_applied(self, version: int) -> bool:
        """Return whether this version or a later one has been committed."""
        latest = self.latest_version()
        return latest is not None and version <= latest

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current(list(self._live_commits())).drop(_VERSION, BUCKET_COLUMN)

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `keys_df`. Stored rows are filtered before any shuffle.

        Like `unseen` and `beside_stored`, this evaluates its input more than once, so materialize expensive inputs.
        """
        matched_df = filter_by_keys(
            self._rows(list(self._live_commits())), self.keys, keys_df
        )
        return self._newest(matched_df).drop(_VERSION, BUCKET_COLUMN)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is not in the table."""
        return df.join(self.rows_for(df), self.keys, "left_anti")

    def beside_stored(self, df: DataFrame) -> DataFrame:
        """Left join `df` (aliased `new`) to the table's current rows (aliased `old`) on the key columns."""
        return df.alias("new").join(self.rows_for(df).alias("old"), self.keys, "left")

    def upsert(self, changes_df: DataFrame, version: int) -> bool:
        """Insert or replace rows, one per key. Return False without writing if the version was already applied."""
        commits = list(self._live_commits())
        if commits and version <= commits[0].version:
            return False
        cast_columns = [
            col(field.name).cast(field.dataType.simpleString()) for field in self.schema
        ]
        output_df = changes_df.select(
            *cast_columns, lit(version).cast("bigint").alias(_VERSION)
        )
        kind = "changes" if commits else "snapshot"
        if len(commits) >= self.snapshot_every:
            *change_sizes, snapshot_size = (
                get_size_bytes(self.spark, commit.folder) for commit in commits
            )
            kind = "snapshot" if 4 * sum(change_sizes) >= snapshot_size else "merged"
            output_df = self._current(
                commits if kind == "snapshot" else commits[:-1], output_df
            )
        folder = f"{self.path}/{version:012d}-{kind}"
        with replacing(self.spark, folder) as target:
            cluster_by_bucket(
                output_df, self.keys, across_files=kind != "changes"
            ).write.parquet(target)
        write_json(self.spark, f"{folder}/{_COMMIT_MARKER}", {"version": version})
        return True

    def _live_commits(self) -> Iterator[_Commit]:
        """Yield the commits that have not been superseded, from the newest back to the latest snapshot."""
        is_merged = False
        for name in reversed(list_child_names(self.spark, self.path)):
            match = _FOLDER_NAME.fullmatch(name)
            is_live = match and (match[2] == "snapshot" or not is_merged)
            if is_live and exists(self.spark, f"{self.path}/{name}/{_COMMIT_MARKER}"):
                yield _Commit(int(match[1]), match[2], f"{self.path}/{name}")
                if match[2] == "snapshot":
                    return
                is_merged = match[2] == "merged"

    def _rows(self, commits: Sequence[_Commit]) -> DataFrame:
        schema = StructType(
            [
                *self.schema,
                StructField(_VERSION, LongType()),
                StructField(BUCKET_COLUMN, IntegerType()),
            ]
        )
        if not commits:
            return create_small_df(self.spark, [], schema.toDDL())
        return self.spark.read.schema(schema).parquet(
            *[commit.folder for commit in commits]
        )

    def _current(
        self, commits: Sequence[_Commit], pending_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key. The snapshot is already unique by key, so only changes are deduplicated."""
        snapshot_df = self._rows(
            [commit for commit in commits if commit.kind == "snapshot"]
        )
        changes_df = self._rows(
            [commit for commit in commits if commit.kind != "snapshot"]
        )
        if pending_df is not None:
            changes_df = changes_df.unionByName(pending_df, allowMissingColumns=True)
        unchanged_df = (
            snapshot_df
            if self.insert_only
            else snapshot_df.join(changes_df, self.keys, "left_anti")
        )
        return self._newest(changes_df).unionByName(unchanged_df)

    def _newest(self, df: DataFrame) -> DataFrame:
        if self.insert_only:
            return df
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc(_VERSION))
        )
        return df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
