"""Ingestion job: load directories of CSV exports into the four typed input tables."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.concurrency import run_concurrently
from holdfast.functions.csv import EXPORTED
from holdfast.sources.csv_files import read_lines
from holdfast.sources.deliveries import SEARCH_PATHS, find_file, load_deliveries
from holdfast.sources.schemas import DELIVERY_SCHEMAS
from holdfast.sources.tables import write_table
from holdfast.sources.workspace import scratch_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """Persisted outputs: typed tables by name, quarantined lines with rejection reasons, and a per-file load report."""

    tables: dict[str, DataFrame]
    quarantine: DataFrame
    report: DataFrame


def run_ingest(lines: DataFrame, output_dir: str) -> IngestResult:
    """Load both splits of every folder in `lines`, and write the four tables, `quarantine` and `load_report`.

    Bad records are quarantined individually. A missing, unreadable or fully rejected table does not block the others.
    """
    deliveries = load_deliveries(
        lines, scratch_folder(lines.sparkSession, "exports"), dialect=EXPORTED
    )
    outputs = {name: deliveries.rows_by_split(name) for name in DELIVERY_SCHEMAS}
    outputs |= {
        "quarantine": deliveries.parsed.rejects(),
        "load_report": deliveries.report,
    }
    write_tasks = [
        partial(write_table, df, output_dir, name) for name, df in outputs.items()
    ]
    *tables, quarantine, report = run_concurrently(lines.sparkSession, write_tasks)
    for status, count in sorted(
        report.filter("status != 'loaded'").groupBy("status").count().collect()
    ):
        log.warning("%d tables are %s; see %s/load_report", count, status, output_dir)
    return IngestResult(dict(zip(DELIVERY_SCHEMAS, tables)), quarantine, report)


def ingest_folder(spark: SparkSession, folder: str, output_dir: str) -> IngestResult:
    """Run the ingestion job on one folder of CSV files."""
    paths = {
        find_file(spark, folder, split, name)
        for split in SEARCH_PATHS
        for name in DELIVERY_SCHEMAS
    } - {None}
    if not paths:
        raise FileNotFoundError(
            f"{folder} has no CSV file of {', '.join(DELIVERY_SCHEMAS)}."
        )
    return run_ingest(read_lines(spark, folder, sorted(paths)), output_dir)
