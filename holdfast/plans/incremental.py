"""Incrementally updated tables, and backfills of feature snapshots at historical cutoffs."""

from abc import ABC, abstractmethod
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from holdfast.defaults import CUTOFF
from holdfast.functions.text import PAGE_COLUMNS, PAGE_KEY_TYPE, page_key, page_text
from holdfast.operators.behavior import (
    activity_aggregates,
    activity_schema,
    filter_before_cutoff,
    behavior_history,
    with_behavior,
)
from holdfast.operators.encoders import CachedEncoder, TextEncoder
from holdfast.sources.files import (
    DRAFTS,
    list_child_names,
    move,
    archive_existing,
    make_versioned_path,
)
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.workspace import checkpoint, materialize, scratch_released

_LOAD_DATE_RANGE_SCHEMA = "first_load_date date, last_load_date date"
_MERGED_LOAD_DATE_RANGE_EXPRS = (
    "least(old.first_load_date, new.first_load_date) AS first_load_date",
    "new.last_load_date",
)


def _load_date_range_aggs() -> list[Column]:
    return [
        F.min("load_date").alias("first_load_date"),
        F.max("load_date").alias("last_load_date"),
    ]


class IncrementalStore(ABC):
    """Base class for tables that merge batches, one per `load_date`, in date order.

    The table version is the date of the last merged batch and is committed atomically with the data. Merges are
    therefore idempotent, and an interrupted run resumes from the first unmerged batch.
    """

    table: KeyedTable

    @abstractmethod
    def _upsert(self, batch_df: DataFrame, version: int) -> None:
        """Upsert the new state of every key in the batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the user-facing view of the table."""

    def merge(self, batch_df: DataFrame, load_date: date) -> bool:
        """Merge a batch of all rows loaded since the last merge, up to `load_date`. Return False if already applied."""
        is_new = not self.table.has_applied(load_date.toordinal())
        if is_new:
            with scratch_released(batch_df.sparkSession):
                self._upsert(batch_df, load_date.toordinal())
        return is_new

    def catch_up(self, df: DataFrame, history_before: date | None = None) -> DataFrame:
        """Merge the pending batches in `df` and return the updated table.

        An empty table is first bootstrapped with a single merge of all batches before `history_before`.
        """
        load_date = col("load_date")
        last_version = self.table.latest_version()
        pending_df = (
            df
            if last_version is None
            else df.filter(load_date > date.fromordinal(last_version))
        )
        days = sorted(
            day for (day,) in pending_df.select("load_date").distinct().collect()
        )

        history_days = (
            [day for day in days if day < history_before]
            if history_before and last_version is None
            else []
        )
        if history_days:
            self.merge(df.filter(load_date <= history_days[-1]), history_days[-1])
        for day in days[len(history_days) :]:
            self.merge(df.filter(load_date == day), day)
        return self.read()


class BehaviorStore(IncrementalStore):
    """Per-member behavior features, with the minimal state needed to merge late events without rescanning history.

    Each store is tied to one cutoff: events at or after the cutoff are dropped.
    """

    def __init__(
        self, spark: SparkSession, path: str, prefix: str, cutoff: datetime = CUTOFF
    ):
        self.table = KeyedTable(
            spark,
            path,
            f"{activity_schema(prefix)}, {_LOAD_DATE_RANGE_SCHEMA}",
            ["member_id"],
        )
        self.prefix = prefix
        self.cutoff = cutoff

    def _upsert(self, batch_df: DataFrame, version: int) -> None:
        events = filter_before_cutoff(batch_df, self.cutoff).filter(
            "member_id IS NOT NULL"
        )
        updates_df = checkpoint(
            events.groupBy("member_id").agg(
                *activity_aggregates(), *_load_date_range_aggs()
            )
        )
        merged_df = self.table.beside_stored(updates_df).selectExpr(
            "member_id",
            "greatest(old.last_event, new.last_event) AS last_event",
            "coalesce(old.event_count, 0) + new.event_count AS event_count",
            "array_union(coalesce(old.active_days, array()), new.active_days) AS active_days",
            *_MERGED_LOAD_DATE_RANGE_EXPRS,
        )
        self.table.upsert(with_behavior(merged_df, self.cutoff, self.prefix), version)

    def read(self) -> DataFrame:
        """Return each member's features and the first and last load dates that contributed to them."""
        return self.table.read().drop("last_event", "event_count", "active_days")


class PageVectorStore(IncrementalStore):
    """Embedding store for all ingested pages, so that each page is encoded only once.

    Embeddings are large and immutable, so they are stored separately to avoid rewriting them when load dates change.
    """

    def __init__(self, spark: SparkSession, path: str, encoder: TextEncoder):
        schema = f"page_key {PAGE_KEY_TYPE}, title string, description string, embedding array<double>"
        self.vectors = KeyedTable(
            spark, f"{path}/vectors", schema, ["page_key"], insert_only=True
        )
        self.table = KeyedTable(
            spark,
            f"{path}/dates",
            f"page_key {PAGE_KEY_TYPE}, {_LOAD_DATE_RANGE_SCHEMA}",
            ["page_key"],
        )
        self.encoder = encoder

    def _upsert(self, batch_df: DataFrame, version: int) -> None:
        pages = materialize(
            batch_df.groupBy(*PAGE_COLUMNS)
            .agg(*_load_date_range_aggs())
            .select("*", page_key()),
            "pages",
        )
        new_pages = self.vectors.unseen(pages).select("*", page_text())
        self.vectors.upsert(self.encoder.encode(new_pages, "page_text"), version)
        self.table.upsert(
            self.table.beside_stored(pages).selectExpr(
                "page_key", *_MERGED_LOAD_DATE_RANGE_EXPRS
            ),
            version,
        )

    def read(self) -> DataFrame:
        """Return each page with its first and last load dates and its `embedding`."""
        joined_df = self.vectors.read().join(self.table.read(), "page_key", "left")
        return joined_df.select(
            *PAGE_COLUMNS, "first_load_date", "last_load_date", "embedding"
        )

    def cached_encoder(self) -> CachedEncoder:
        """Return an encoder for the feature job that uses the stored embeddings as a cache."""
        return CachedEncoder(
            self.vectors.read().select(page_text().alias("text"), "embedding"),
            self.encoder,
        )


def backfill_behavior(
    events: DataFrame,
    path: str,
    first_cutoff: date,
    last_cutoff: date,
    prefix: str = "",
) -> DataFrame:
    """Write and return one snapshot of behavior features for each midnight cutoff in the range.

    The table is partitioned by `cutoff_date`. A rerun overwrites only the partitions in its date range. Existing
    partitions are archived after all new ones are staged, including those for dates that no longer have any rows.
    """
    spark = events.sparkSession
    history_df = behavior_history(events, first_cutoff, last_cutoff, prefix=prefix)
    first_partition, last_partition = (
        f"cutoff_date={day}" for day in (first_cutoff, last_cutoff)
    )
    existing_partitions = {
        name
        for name in list_child_names(spark, path)
        if first_partition <= name <= last_partition
    }
    writer = history_df.write.partitionBy("cutoff_date")
    if existing_partitions:
        staging_path = make_versioned_path(spark, f"{path}/snapshots", DRAFTS)
        writer.parquet(staging_path)
        staged = {
            name
            for name in list_child_names(spark, staging_path)
            if first_partition <= name <= last_partition
        }
        for name in sorted(existing_partitions | staged):
            archive_existing(spark, f"{path}/{name}")
            if name in staged:
                move(spark, f"{staging_path}/{name}", f"{path}/{name}")
    else:
        writer.mode("append").parquet(path)
    snapshots_df = spark.read.schema(history_df.schema).parquet(path)
    return snapshots_df.filter(
        col("cutoff_date").between(first_cutoff, last_cutoff)
    ).select(history_df.columns)
