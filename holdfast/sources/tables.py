"""Parquet I/O for warehouse input tables and job outputs."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.sources.files import exists, replacing
from holdfast.sources.lookups import prefilter_by_bitmap
from holdfast.sources.schemas import EVENT_TIME_COLUMNS, WAREHOUSE_SCHEMAS


@dataclass(frozen=True)
class MemberTables:
    """The member table (`churn_labels`) and its optional event tables."""

    churn_labels: DataFrame
    app_usage: DataFrame | None = None
    web_visits: DataFrame | None = None
    claims: DataFrame | None = None

    def events(self) -> dict[str, DataFrame]:
        """Return the available event tables, keyed by name."""
        return {
            name: getattr(self, name)
            for name in EVENT_TIME_COLUMNS
            if getattr(self, name) is not None
        }

    def split(self, name: str) -> "MemberTables":
        """Filter the members to one dataset split, leaving the event tables unchanged."""
        return replace(self, churn_labels=self.churn_labels.where(col("split") == name))

    def narrowed(self) -> "MemberTables":
        """Prefilter the event tables to these members before any shuffle. Some events of other members may remain."""
        filtered_events = {
            name: prefilter_by_bitmap(df, "member_id", self.churn_labels)
            for name, df in self.events().items()
        }
        return replace(self, **filtered_events)

    def shares_events_with(self, other: "MemberTables") -> bool:
        """Return whether both instances reference the same event DataFrames, so that one scan serves both."""
        return all(
            getattr(self, name) is getattr(other, name) for name in EVENT_TIME_COLUMNS
        )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a warehouse table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a warehouse table with its declared schema."""
    return spark.read.schema(WAREHOUSE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def read_member_tables(
    spark: SparkSession,
    data_dir: str,
    event_tables: Iterable[str] = tuple(EVENT_TIME_COLUMNS),
    as_stored: bool = False,
) -> MemberTables:
    """Read the member table with its inferred schema, plus any of the requested event tables that exist.

    Event tables use their declared schemas unless `as_stored` is set, in which case theirs are inferred too.
    """

    def read(name: str) -> DataFrame:
        use_declared_schema = name in EVENT_TIME_COLUMNS and not as_stored
        return (
            read_table(spark, data_dir, name)
            if use_declared_schema
            else spark.read.parquet(table_path(data_dir, name))
        )

    existing_tables = [
        name for name in event_tables if exists(spark, table_path(data_dir, name))
    ]
    return MemberTables(
        **{name: read(name) for name in ("churn_labels", *existing_tables)}
    )


def write_table(
    rows: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write an output table and read it back. Any previous version is moved aside; sibling tables are untouched."""
    path = f"{output_dir}/{name}"
    with replacing(rows.sparkSession, path) as target:
        rows.write.partitionBy(*partition_by).parquet(target)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a small in-memory collection, such as one row per feature or trial."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
