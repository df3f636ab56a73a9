"""Jobs that consume uplift scores: campaign sizing, call list export and backtesting."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from holdfast.concurrency import run_concurrently
from holdfast.defaults import COST_SCENARIOS
from holdfast.operators.backtest import top_n_by_rank, evaluate_outreach_list
from holdfast.operators.targeting import (
    Economics,
    best_list_size,
    call_list,
    cost_sensitivity,
    profit_curve,
    scenario_curves,
)
from holdfast.sources.call_list import read_call_list, write_call_list
from holdfast.sources.deliveries import read_labels
from holdfast.sources.files import exists
from holdfast.sources.tables import write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportedList:
    """An exported call list: its path, the rows read back from that path, its size and its projected profit."""

    path: str
    rows: DataFrame
    size: int
    projected_profit: float


def run_list_sizing(
    scores: DataFrame,
    output_dir: str,
    economics: Economics = Economics(),
    costs: Sequence[float] = COST_SCENARIOS,
) -> DataFrame:
    """Write `profit_curves` (profit by rank for each cost scenario) and `best_sizes`, and return `best_sizes`."""
    _, best_sizes = run_concurrently(
        scores.sparkSession,
        [
            lambda: write_table(
                scenario_curves(profit_curve(scores, economics), costs),
                output_dir,
                "profit_curves",
            ),
            lambda: write_table(
                cost_sensitivity(scores, costs, economics.member_value),
                output_dir,
                "best_sizes",
            ),
        ],
    )
    return best_sizes


def export_call_list(
    scores: DataFrame,
    output_dir: str,
    economics: Economics = Economics(),
    single_file: bool = False,
) -> ExportedList:
    """Rank the members who are profitable to call and write them to the `call_list` CSV, replacing any existing list."""
    spark = scores.sparkSession
    path, (size, profit) = run_concurrently(
        spark,
        [
            lambda: write_call_list(
                call_list(scores, economics), output_dir, single_file, in_order=True
            ),
            lambda: best_list_size(scores, economics).first(),
        ],
    )
    log.info(
        "Listed %d members in %s for a projected profit of %.2f", size, path, profit
    )
    return ExportedList(path, read_call_list(spark, path), size, profit)


def backtest_call_list(
    spark: SparkSession, list_path: str, labels_path: str, n: int | None = None
) -> DataFrame | None:
    """Compute realized uplift for the top `n` members of an exported call list, or for all of them if `n` is None.

    Labels can be a Parquet table or a CSV file. Logs a warning and returns None if either input is missing.
    """
    missing_paths = [
        path for path in (list_path, labels_path) if not exists(spark, path)
    ]
    if missing_paths:
        log.warning(
            "Cannot back-test the list; not found: %s", ", ".join(missing_paths)
        )
        return None
    ranking = read_call_list(spark, list_path)
    return evaluate_outreach_list(
        ranking if n is None else top_n_by_rank(ranking, n),
        read_labels(spark, labels_path),
    )
