"""Replay a stored table as a stream, to backfill or rerun a streaming job."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from holdfast.sources.schemas import WAREHOUSE_SCHEMAS
from holdfast.sources.tables import read_table, table_path
from holdfast.sources.workspace import scratch_folder
from holdfast.streaming.job import StreamJob


def _count_files(spark: SparkSession, path: str) -> int:
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).count()


def _stream_files(
    spark: SparkSession, folder: str, schema: StructType, batches: int
) -> DataFrame:
    files_per_batch = max(_count_files(spark, folder) // batches, 1)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_as_stream(df: DataFrame, batches: int = 3) -> DataFrame:
    """Replay `df` as a stream of about `batches` micro-batches, with the same rows and schema.

    The file source consumes whole files, so the rows are first written, without a shuffle, to files no larger than one
    batch.
    """
    folder = scratch_folder(df.sparkSession, "replay")
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
        folder
    )
    return _stream_files(df.sparkSession, folder, df.schema, batches)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str],
    batches: int = 3,
) -> DataFrame:
    """Stream columns of a warehouse table with its declared schema. Tables with at least `batches` files are not copied."""
    path = table_path(data_dir, name)
    if _count_files(spark, path) >= batches:
        return _stream_files(spark, path, WAREHOUSE_SCHEMAS[name], batches).select(
            *columns
        )
    return replay_as_stream(read_table(spark, data_dir, name).select(*columns), batches)


def replay_grouped_by_key(
    df: DataFrame,
    keys: Sequence[str],
    job_factory: Callable[[DataFrame], StreamJob],
    batches: int = 3,
) -> DataFrame:
    """Replay `df` unchanged through a job, keeping rows with the same key in one batch, and return the job's result.

    A large group can span many files, so each batch is fully written before the job resumes.
    """
    spark = df.sparkSession
    staging_dir = scratch_folder(spark, "replay")
    for batch_index in range(batches):
        df.filter(pmod(xxhash64(*keys), lit(batches)) == batch_index).write.mode(
            "append"
        ).parquet(staging_dir)
        result_df = job_factory(
            spark.readStream.schema(df.schema).parquet(staging_dir)
        ).catch_up()
    return result_df
