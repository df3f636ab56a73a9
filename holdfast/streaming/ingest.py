"""Streaming CSV ingestion. Micro-batches contain whole files, so every line is in the same batch as its header."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.csv import EXPORTED, LINE_FEED, Dialect
from holdfast.sources.csv_files import read_lines, relative_path
from holdfast.sources.csv_lines import ParsedLines, read_parsed
from holdfast.sources.workspace import scratch_released
from holdfast.streaming.job import StreamJob

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# By default Spark ignores files more than a week older than the newest one, which could drop late-arriving files.
_MAX_FILE_AGE = "36500d"


def ingest_job(
    source_df: DataFrame,
    table_name: str,
    output_dir: str,
    line_reader: Callable[[DataFrame], DataFrame] | None = None,
    dialect: Dialect = LINE_FEED,
) -> StreamJob:
    """Append each incoming file's parsed rows to a table and its malformed lines to the accompanying rejects.

    `source_df` is a stream of lines, or any stream whose batches `line_reader` can convert to lines. Each batch writes
    its own partition, which is overwritten on retry, so every row is stored exactly once.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_released(batch_df.sparkSession):
            lines_df = line_reader(batch_df) if line_reader else batch_df
            ParsedLines.of(lines_df, [table_name], dialect).write(
                output_dir, f"lines/batch={batch_id}"
            )

    def read_result() -> DataFrame:
        return read_parsed(
            source_df.sparkSession, f"{output_dir}/lines", [table_name]
        ).rows(table_name)

    return StreamJob(
        source_df.writeStream.foreachBatch(append_batch), output_dir, read_result
    )


def folder_ingest_job(
    spark: SparkSession,
    folder: str,
    table_name: str,
    output_dir: str,
    files_per_batch: int = 1000,
    dialect: Dialect = EXPORTED,
) -> StreamJob:
    """Ingest every file under `folder` that matches `*<table_name>.csv`. Files must be placed there atomically.

    Only file paths are streamed, so that the lines of a large file can be read and numbered in parallel.
    """
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(
            pathGlobFilter=f"*{table_name}.csv",
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
        )
        .option("maxFileAge", _MAX_FILE_AGE)
        .load(folder)
    )

    def read_batch_lines(batch_df: DataFrame) -> DataFrame:
        return read_lines(spark, folder, [row.file_path for row in batch_df.collect()])

    return ingest_job(
        files_df.select(relative_path(spark, folder)),
        table_name,
        output_dir,
        read_batch_lines,
        dialect,
    )
