"""Load the train and test tables from delivered data folders in any of the supported layouts."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, inline, when

from holdfast.functions.columns import literal_array
from holdfast.functions.csv import EXPORTED, RFC_4180, Dialect
from holdfast.operators.skew import lookup_join
from holdfast.sources.csv_files import read_csv_table, read_lines
from holdfast.sources.csv_lines import (
    FILE_KEY_COLUMNS,
    ParsedLines,
    file_headers,
    parse_lines,
)
from holdfast.sources.files import exists
from holdfast.sources.schemas import (
    DELIVERY_SCHEMAS,
    EVENT_TIME_COLUMNS,
    delivered_schema,
)
from holdfast.sources.tables import MemberTables, write_table
from holdfast.sources.workspace import materialize, scratch_folder

log = logging.getLogger(__name__)

# Path patterns for each split, in priority order. The last test path is also a training path.
SEARCH_PATHS = {
    "train": ("train/{table}.csv", "{table}.csv"),
    "test": ("test/test_{table}.csv", "test_{table}.csv", "{table}.csv"),
}


def candidate_paths(split: str, table_name: str) -> list[str]:
    """Return a table's candidate paths within a data folder, in priority order. Raises for an unknown split or table."""
    delivered_schema(table_name)
    if split not in SEARCH_PATHS:
        raise ValueError(
            f"Unknown split {split!r}; expected one of {', '.join(SEARCH_PATHS)}."
        )
    return [pattern.format(table=table_name) for pattern in SEARCH_PATHS[split]]


def _select_source_files(headers: DataFrame, splits: Sequence[str]) -> DataFrame:
    """Return one row per folder, split and table, with the first existing candidate path as `file_path`."""
    search_specs = [
        {"split": split, "table_name": name, "candidates": candidate_paths(split, name)}
        for split in splits
        for name in DELIVERY_SCHEMAS
    ]
    is_candidate = F.col("file_path").isin(
        [path for spec in search_specs for path in spec["candidates"]]
    )
    specs_array = literal_array(
        search_specs,
        "struct<split: string, table_name: string, candidates: array<string>>",
    )
    return (
        headers.groupBy("drop_id")
        .agg(collect_set(when(is_candidate, F.col("file_path"))).alias("present"))
        .select("drop_id", "present", inline(specs_array))
        .withColumn(
            "file_path",
            F.expr("get(filter(candidates, path -> array_contains(present, path)), 0)"),
        )
        .drop("present", "candidates")
    )


@dataclass(frozen=True)
class LoadedDeliveries:
    """The result of loading one or more data folders.

    `report` has one row per `drop_id`, `split` and `table_name`, with the selected `file_path`, its `status` ('loaded',
    'missing', 'unreadable' or 'failed') and, for readable files, its `data_rows`, `loaded_rows` and `rejected_rows`.
    """

    report: DataFrame
    headers: DataFrame
    parsed: ParsedLines

    def rows_by_split(self, table_name: str) -> DataFrame:
        """Return a table's typed rows from all folders where it loaded, repeated for each `split` that uses the file."""
        loaded = self.report.filter(
            (F.col("table_name") == table_name) & (F.col("status") == "loaded")
        )
        files = loaded.select(*FILE_KEY_COLUMNS, "split", "loaded_rows")
        return lookup_join(
            self.parsed.rows(table_name),
            files,
            FILE_KEY_COLUMNS,
            ["line_no"],
            row_count="loaded_rows",
        ).select(
            *FILE_KEY_COLUMNS, "split", "line_no", *delivered_schema(table_name).names
        )

    def table(self, split: str, table_name: str) -> DataFrame:
        """Return a table's typed rows for one split, from all folders where it loaded."""
        in_split = (F.col("split") == split) & F.col("file_path").isin(
            candidate_paths(split, table_name)
        )
        return self.rows_by_split(table_name).filter(in_split).drop("split")


def load_deliveries(
    lines: DataFrame,
    output_dir: str,
    splits: Sequence[str] = tuple(SEARCH_PATHS),
    dialect: Dialect = RFC_4180,
) -> LoadedDeliveries:
    """Select and parse the source files of any number of folders, and write the parsed lines and a load report.

    A file is 'unreadable' if its header is malformed or lacks the table's date column. There is no fallback to another
    path, since that could silently load a stale file. In a strict dialect, any malformed quoting or extra field also
    makes it 'unreadable'. Otherwise bad records are rejected individually, and the file is 'failed' if all are rejected.
    """
    headers = file_headers(lines, dialect)
    source_files = _select_source_files(headers, splits)
    source_headers = materialize(
        headers.join(source_files, list(FILE_KEY_COLUMNS), "left_semi"), "csv-headers"
    )
    parsed = ParsedLines(
        parse_lines(lines, source_headers, list(DELIVERY_SCHEMAS), dialect)
    ).write(output_dir)

    file_stats = parsed.lines.groupBy(*FILE_KEY_COLUMNS).agg(
        count("*").alias("records"),
        count("reason").alias("rejects"),
        F.expr("count_if(reason IN ('bad_quoting', 'extra_fields')) AS broken"),
    )
    lacks_date = " OR ".join(
        f"table_name = '{name}' AND positions.{col} IS NULL"
        for name, col in EVENT_TIME_COLUMNS.items()
    )
    failure_clause = (
        "broken > 0 THEN 'unreadable'"
        if dialect.is_strict
        else "rejects = records THEN 'failed'"
    )
    status = f"""CASE WHEN file_path IS NULL THEN 'missing' WHEN width IS NULL OR {lacks_date} THEN 'unreadable'
                      WHEN {failure_clause} ELSE 'loaded' END"""
    counts = {
        "data_rows": "records",
        "loaded_rows": "records - rejects",
        "rejected_rows": "rejects",
    }
    count_exprs = [
        f"if(status IN ('loaded', 'failed'), coalesce({expr}, 0), NULL) AS {name}"
        for name, expr in counts.items()
    ]
    report = (
        source_files.join(headers.drop("table_name"), list(FILE_KEY_COLUMNS), "left")
        .join(file_stats, list(FILE_KEY_COLUMNS), "left")
        .withColumn("status", F.expr(status))
        .selectExpr(
            "drop_id", "split", "table_name", "file_path", "status", *count_exprs
        )
    )
    return LoadedDeliveries(
        write_table(report, output_dir, "load_report"), headers, parsed
    )


@dataclass(frozen=True)
class LoadedSplit:
    """One split of one folder: the loaded tables, the status of each skipped table, and the rejected lines."""

    tables: dict[str, DataFrame]
    skipped: dict[str, str]
    rejects: DataFrame

    def member_tables(self) -> MemberTables:
        """Return the tables as `MemberTables`. Raises if a table was fully rejected or `churn_labels` did not load."""
        if failed := [
            name for name, status in self.skipped.items() if status == "failed"
        ]:
            raise ValueError(f"Every record of {' and '.join(failed)} was rejected.")
        if "churn_labels" not in self.tables:
            raise FileNotFoundError(
                f"The table churn_labels is required but is {self.skipped['churn_labels']}."
            )
        return MemberTables(**self.tables)


def find_file(
    spark: SparkSession,
    folder: str,
    split: str,
    table_name: str,
    shared_files: bool = True,
) -> str | None:
    """Return the table's first candidate path that exists in the folder, or None."""
    paths = candidate_paths(split, table_name)
    if split != "train" and not shared_files:
        paths = [
            path for path in paths if path not in candidate_paths("train", table_name)
        ]
    return next((path for path in paths if exists(spark, f"{folder}/{path}")), None)


def load_split(
    spark: SparkSession,
    folder: str,
    split: str = "train",
    dialect: Dialect = EXPORTED,
    shared_files: bool = True,
) -> LoadedSplit:
    """Load a split from a folder of CSV files. Missing and unreadable tables are logged and skipped.

    Member columns missing from the file, such as `churn` in a scoring-only delivery, are omitted. If `shared_files`
    is false, the test split never falls back to a file that may have been used for training.
    """
    file_paths = [
        find_file(spark, folder, split, name, shared_files) for name in DELIVERY_SCHEMAS
    ]
    lines = read_lines(spark, folder, [path for path in file_paths if path])
    deliveries = load_deliveries(
        lines, scratch_folder(spark, f"{split}-delivery"), [split], dialect
    )
    deliveries.parsed.warn_of_rejects(f"the {split} split in {folder}")

    statuses = dict(deliveries.report.select("table_name", "status").collect())
    positions = dict(deliveries.headers.select("table_name", "positions").collect())
    tables, skipped = {}, {}
    for name, schema in DELIVERY_SCHEMAS.items():
        if statuses.get(name) == "loaded":
            optional_columns = (
                set(schema.names) - {"member_id"} if name == "churn_labels" else ()
            )
            columns = [
                column
                for column in schema.names
                if column not in optional_columns or positions[name][column]
            ]
            tables[name] = deliveries.parsed.rows(name).select(*columns)
        else:
            skipped[name] = statuses.get(name, "missing")
            log.warning(
                "Skipping %s table %s in %s: %s", split, name, folder, skipped[name]
            )
    return LoadedSplit(tables, skipped, deliveries.parsed.rejects())


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read churn labels from a single CSV file or a Parquet table."""
    return (
        read_csv_table(spark, path, "churn_labels")
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
