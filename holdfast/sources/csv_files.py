"""Read CSV files from a file system into the raw lines table that `csv_lines` parses."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
)

from holdfast.functions.csv import EXPORTED, Dialect
from holdfast.sources.csv_lines import ParsedLines
from holdfast.sources.files import encoded_path
from holdfast.sources.schemas import delivered_schema
from holdfast.sources.workspace import materialize, scratch_folder


def relative_path(spark: SparkSession, folder: str) -> Column:
    """Return each row's source file path relative to `folder`, which must contain the file."""
    prefix = encoded_path(spark, folder).rstrip("/") + "/"
    encoded_path_sql = (
        f"substring(parse_url(_metadata.file_path, 'PATH'), {len(prefix) + 1})"
    )
    return expr(f"url_decode(replace({encoded_path_sql}, '+', '%2B')) AS file_path")


def read_lines(
    spark: SparkSession, folder: str, file_paths: Sequence[str], drop_id: int = 0
) -> DataFrame:
    """Read the given files under `folder` as one row per line, with line numbers.

    Files are read in parallel blocks. A line's number is its position in its block plus the line count of preceding blocks.
    """
    escaped_paths = [
        re.sub(r"([\\*?\[\]{}])", r"\\\1", f"{folder}/{path}") for path in file_paths
    ]
    raw_df = spark.read.text(escaped_paths).select(
        relative_path(spark, folder),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line_text"),
    )
    indexed_df = materialize(raw_df, "csv-text")
    blocks = indexed_df.groupBy("file_path", "block").agg(
        F.max("place").alias("last_place"), count("*").alias("size")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file_path").orderBy("block"))
    offsets = blocks.select(
        "file_path", "block", (last_line_no - col("last_place")).alias("shift")
    )
    return indexed_df.join(
        materialize(offsets, "csv-blocks"), ["file_path", "block"]
    ).selectExpr(
        f"{int(drop_id)}L AS drop_id",
        "file_path",
        "place + shift AS line_no",
        "line_text",
    )


def read_csv_table(
    spark: SparkSession, path: str, table_name: str, dialect: Dialect = EXPORTED
) -> DataFrame:
    """Read the valid rows of a single CSV file using the schema of `table_name`, regardless of the file's name.

    Raises ValueError if every record is rejected.
    """
    columns = delivered_schema(table_name).names
    folder, _, file_name = path.rpartition("/")
    lines = read_lines(spark, folder or ".", [file_name])
    renamed = lines.withColumn(
        "file_path", concat("file_path", lit(f"/{table_name}.csv"))
    )
    parsed = ParsedLines.of(renamed, [table_name], dialect).write(
        scratch_folder(spark, table_name)
    )
    if parsed.warn_of_rejects(path) and parsed.rows(table_name).isEmpty():
        raise ValueError(f"Every record of {path} was rejected.")
    return parsed.rows(table_name).select(*columns)
