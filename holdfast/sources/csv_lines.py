"""Parse delivered CSV files from a table of raw lines.

The table has one row per line: `drop_id` (the data folder), `file_path` (relative to it), `line_no` and `line_text`.
A file's first line is its header. Headers are resolved once per file and joined back, so files with different column
orders can be read together and a large file is parsed in parallel across the partitions that hold its lines.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import DataType, StringType

from holdfast.functions.csv import LINE_FEED, Dialect, parse_field
from holdfast.operators.skew import lookup_join
from holdfast.sources.csv_records import FILE_KEY_COLUMNS, merge_multiline_records
from holdfast.sources.schemas import DELIVERY_SCHEMAS, delivered_schema
from holdfast.sources.tables import write_table
from holdfast.sources.workspace import materialize

log = logging.getLogger(__name__)

LINE_KEY_COLUMNS = (*FILE_KEY_COLUMNS, "line_no")


def table_name_from_path() -> Column:
    """Infer the table name from a `file_path` ending in '<table>.csv'. Null if no known table matches."""
    return coalesce(
        *[
            when(col("file_path").endswith(f"{name}.csv"), name)
            for name in DELIVERY_SCHEMAS
        ]
    )


def _column_types(table_names: Sequence[str]) -> dict[str, DataType]:
    return {
        field.name: field.dataType
        for name in table_names
        for field in delivered_schema(name)
    }


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so the optimizer cannot inline it and re-evaluate it at every reference."""
    return explode(array(expr))


def file_headers(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Materialize one row per file with its `table_name`, `header_line_no`, `n_lines`, `width` and `positions`.

    `positions` holds the 1-based index of each table column found in the header. `width` is null if the header has
    malformed quoting.
    """
    file_stats = lines.groupBy(*FILE_KEY_COLUMNS).agg(
        F.min("line_no").alias("start"), F.count("*").alias("n_lines")
    )
    # Files nearly always start at line 1, so this bound lets the scan skip the text of all other lines.
    max_header_line_no = file_stats.agg(F.max("start")).first()[0]
    header_lines = (
        lines.filter(col("line_no") <= lit(max_header_line_no))
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(
            F.min("line_no").alias("header_line_no"),
            min_by("line_text", "line_no").alias("header"),
        )
        .join(file_stats, list(FILE_KEY_COLUMNS))
        .withColumn("names", _evaluate_once(dialect.column_names(col("header"))))
        .withColumn("table_name", table_name_from_path())
    )
    positions = []
    for column in _column_types(list(DELIVERY_SCHEMAS)):
        tables_with_column = [
            name for name, schema in DELIVERY_SCHEMAS.items() if column in schema.names
        ]
        position = F.expr(f"nullif(int(array_position(names, '{column}')), 0)")
        positions.append(
            when(col("table_name").isin(tables_with_column), position).alias(column)
        )
    headers = header_lines.select(
        *FILE_KEY_COLUMNS,
        "table_name",
        "header_line_no",
        "n_lines",
        array_size("names").alias("width"),
        struct(*positions).alias("positions"),
    )
    return materialize(headers, "csv-headers")


def parse_lines(
    lines: DataFrame, headers: DataFrame, table_names: Sequence[str], dialect: Dialect
) -> DataFrame:
    """Parse non-empty records into typed columns, for the files in `headers` that belong to the given tables.

    Columns are resolved by header name. Missing columns, missing trailing fields and null tokens become null. An invalid
    record gets the `status` 'rejected', keeps its `line_text` and gets the first `reason` that applies: 'bad_quoting' (in
    the record or its header), 'extra_fields', or 'bad_value' with the alphabetically first invalid column as `bad_column`.
    """
    types = _column_types(table_names)
    raw_values = struct(
        *[
            parse_field(F.expr(f"try_element_at(fields, positions.{name})")).alias(name)
            for name in types
        ]
    )
    typed_values = struct(
        *[
            dialect.parse(col(f"texts.{name}"), types[name]).alias(name)
            for name in types
        ]
    )
    cast_failures = [
        f"if(texts.{name} IS NOT NULL AND typed.{name} IS NULL, '{name}', NULL)"
        for name in sorted(types)
        if types[name] != StringType()
    ]
    reason = """CASE WHEN is_too_wide THEN 'extra_fields'
                     WHEN width IS NULL OR fields IS NULL THEN 'bad_quoting'
                     WHEN size(fields) > width THEN 'extra_fields'
                     WHEN first_failure IS NOT NULL THEN 'bad_value' END"""
    table_headers = headers.filter(col("table_name").isin(*table_names))
    data = lookup_join(
        lines, table_headers, FILE_KEY_COLUMNS, ["line_no"], row_count="n_lines"
    ).filter("line_no > header_line_no")
    if dialect.spans_lines:
        records = merge_multiline_records(data, dialect)
    else:
        records = data.withColumn("is_too_wide", lit(False))
    return (
        records.filter("line_text != ''")
        .withColumn("fields", _evaluate_once(dialect.split(col("line_text"))))
        .withColumn("texts", _evaluate_once(raw_values))
        .withColumn("typed", _evaluate_once(typed_values))
        .withColumn("first_failure", F.expr(f"coalesce({', '.join(cast_failures)})"))
        .withColumn("reason", F.expr(reason))
        .selectExpr(
            *LINE_KEY_COLUMNS,
            "typed.*",
            "reason",
            "if(reason = 'bad_value', first_failure, NULL) AS bad_column",
            "if(reason IS NULL, NULL, line_text) AS line_text",
            "table_name",
            "if(reason IS NULL, 'accepted', 'rejected') AS status",
        )
    )


@dataclass(frozen=True)
class ParsedLines:
    """Wrapper around the output of `parse_lines` that exposes the typed tables and rejected lines."""

    lines: DataFrame

    @classmethod
    def of(
        cls,
        lines: DataFrame,
        table_names: Sequence[str] = tuple(DELIVERY_SCHEMAS),
        dialect: Dialect = LINE_FEED,
    ) -> "ParsedLines":
        """Parse all files of the given tables. Raises an error for an unknown table name."""
        table_lines = lines.filter(table_name_from_path().isin(*table_names))
        return cls(
            parse_lines(
                table_lines, file_headers(table_lines, dialect), table_names, dialect
            )
        )

    def write(self, output_dir: str, name: str = "lines") -> "ParsedLines":
        """Write the lines in a single pass, partitioned by table name and status (accepted or rejected)."""
        return ParsedLines(
            write_table(
                self.lines, output_dir, name, partition_by=("table_name", "status")
            )
        )

    def rows(self, table_name: str) -> DataFrame:
        """Return a table's accepted rows with the line key and its schema columns."""
        columns = delivered_schema(table_name).names
        return self.lines.filter(
            f"table_name = '{table_name}' AND status = 'accepted'"
        ).select(*LINE_KEY_COLUMNS, *columns)

    def rejects(self) -> DataFrame:
        """Return the rejected lines with their raw text and rejection reason."""
        return self.lines.filter("status = 'rejected'").select(
            *LINE_KEY_COLUMNS, "reason", "bad_column", "line_text"
        )

    def warn_of_rejects(self, source: str) -> int:
        """Log the rejected line count per reason, so that no row is dropped silently, and return the total."""
        counts = dict(self.rejects().groupBy("reason").count().collect())
        for reason, count in sorted(counts.items()):
            log.warning("Set aside %d lines of %s: %s", count, source, reason)
        return sum(counts.values())


def read_parsed(
    spark: SparkSession, path: str, table_names: Sequence[str]
) -> ParsedLines:
    """Read previously parsed lines of the given tables from `path`, at any partition depth."""
    data_ddl = ", ".join(
        f"{name} {data_type.simpleString()}"
        for name, data_type in _column_types(table_names).items()
    )
    metadata_ddl = ", ".join(
        f"{name} string"
        for name in ("reason", "bad_column", "line_text", "table_name", "status")
    )
    schema = (
        f"drop_id bigint, file_path string, line_no bigint, {data_ddl}, {metadata_ddl}"
    )
    return ParsedLines(spark.read.schema(schema).parquet(path))
