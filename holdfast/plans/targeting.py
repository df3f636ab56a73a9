"""End-to-end targeting job: build, export and backtest a ranked call list from the raw tables."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.concurrency import run_concurrently
from holdfast.defaults import COST_SCENARIOS
from holdfast.operators.alignment import LABEL_COLUMNS
from holdfast.operators.backtest import evaluate_outreach_list
from holdfast.operators.features import FeatureBuilder
from holdfast.operators.forest import ForestSettings
from holdfast.operators.targeting import Economics
from holdfast.operators.uplift import SCORE_COLUMNS, UpliftModel
from holdfast.plans.churn import score_churn
from holdfast.plans.features import prepare_features
from holdfast.plans.outreach import ExportedList, export_call_list, run_list_sizing
from holdfast.plans.profiling import profile_features
from holdfast.sources.files import write_json
from holdfast.sources.tables import MemberTables, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CampaignResult:
    """Result of the targeting job. `test_auc` and `backtest` are None if the test set is unlabeled."""

    scores: DataFrame
    best_sizes: DataFrame
    call_list: ExportedList
    backtest: dict | None
    test_auc: float | None


def _export_and_backtest(
    scores: DataFrame, labels: DataFrame, output_dir: str, economics: Economics
) -> tuple[ExportedList, dict | None]:
    exported = export_call_list(scores, output_dir, economics)
    if not set(LABEL_COLUMNS) <= set(labels.columns):
        return exported, None
    backtest = evaluate_outreach_list(exported.rows, labels).first().asDict()
    log.info("Back-test of the list: %s", backtest)
    return exported, backtest


def run_targeting(
    train: MemberTables,
    test: MemberTables,
    output_dir: str,
    builder: FeatureBuilder = FeatureBuilder(),
    economics: Economics = Economics(),
    settings: ForestSettings = ForestSettings(),
    profile: bool = False,
) -> CampaignResult:
    """Train the uplift model on `train`, score `test`, and export the call list that maximizes projected profit.

    `builder` sets the cutoff and text encoder, and `economics` sets the cost per call and the member value.
    Writes `uplift_scores`, `profit_curves`, `best_sizes`, the `call_list` CSV, `summary.json` and, optionally, a
    `profile` of the training features. Also evaluates a single random forest to check that churn is predictable.
    """
    spark = train.churn_labels.sparkSession
    prepared = prepare_features(train, test, builder)
    if profile:
        profile_features(prepared.train, f"{output_dir}/profile")

    def build_campaign() -> tuple:
        model = UpliftModel.fit(prepared.train, prepared.names, settings)
        scores = write_table(
            model.score(prepared.test).select(*SCORE_COLUMNS),
            output_dir,
            "uplift_scores",
        )
        best_sizes, export_results = run_concurrently(
            spark,
            [
                lambda: run_list_sizing(
                    scores,
                    output_dir,
                    economics,
                    sorted({*COST_SCENARIOS, economics.cost_per_call}),
                ),
                lambda: _export_and_backtest(
                    scores, test.churn_labels, output_dir, economics
                ),
            ],
        )
        return scores, best_sizes, *export_results

    def compute_test_auc() -> float | None:
        return (
            score_churn(prepared, settings)[1]
            if "churn" in prepared.test.columns
            else None
        )

    campaign_outputs, test_auc = run_concurrently(
        spark, [build_campaign, compute_test_auc]
    )
    campaign = CampaignResult(*campaign_outputs, test_auc)
    summary = {
        "features": len(prepared.names),
        "test_auc": test_auc,
        "list_size": campaign.call_list.size,
        "projected_profit": campaign.call_list.projected_profit,
        "backtest": campaign.backtest,
    }
    write_json(spark, f"{output_dir}/summary.json", summary)
    return campaign
