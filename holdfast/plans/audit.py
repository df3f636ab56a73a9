"""Audit job: evaluate each of the uplift model's two forests as a classifier on the members of its own arm."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdfast.concurrency import run_concurrently
from holdfast.operators.alignment import LABEL_COLUMNS
from holdfast.operators.density import histogram, histogram_overlay
from holdfast.operators.features import FeatureBuilder
from holdfast.operators.forest import ForestSettings
from holdfast.operators.metrics import classification_report, classifier_summary
from holdfast.operators.targeting import uplift_segments
from holdfast.operators.uplift import (
    ARMS,
    SCORE_COLUMNS,
    UpliftModel,
    observed_arm_predictions,
)
from holdfast.plans.features import prepare_features
from holdfast.sources.tables import MemberTables, write_table
from holdfast.sources.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Audit:
    """Output tables of the audit, each written to the output directory under its field name."""

    arms: DataFrame
    classification_report: DataFrame
    histogram: DataFrame
    density: DataFrame
    segments: DataFrame


def audit_scores(scored_df: DataFrame, output_dir: str) -> Audit:
    """Write the audit tables from both probabilities, uplift scores and labels. An empty arm is logged and skipped."""
    predictions_df = observed_arm_predictions(scored_df)
    table_builders = {
        "arms": lambda: classifier_summary(predictions_df, ["arm"]),
        "classification_report": lambda: classification_report(
            predictions_df, expr("int(churn_prob > 0.5D)"), ["arm"]
        ),
        "histogram": lambda: histogram(scored_df, "uplift_score"),
        "density": lambda: histogram_overlay(scored_df, "uplift_score"),
        "segments": lambda: uplift_segments(scored_df),
    }

    def build_and_write(name: str) -> tuple[str, DataFrame]:
        return name, write_table(table_builders[name](), output_dir, name)

    audit = Audit(
        **dict(
            run_concurrently(
                scored_df.sparkSession,
                [partial(build_and_write, name) for name in table_builders],
            )
        )
    )
    metrics_by_arm = {row.arm: row for row in audit.arms.collect()}
    for arm in ARMS:
        if arm in metrics_by_arm:
            log.info("Audit of the %s forest: %s", arm, metrics_by_arm[arm].asDict())
        else:
            log.warning(
                "The %s arm has no test members, so its forest is not audited", arm
            )
    log.info("Uplift segments: %s", audit.segments.first().asDict())
    return audit


def run_audit(
    train: MemberTables,
    test: MemberTables,
    output_dir: str,
    builder: FeatureBuilder = FeatureBuilder(),
    settings: ForestSettings = ForestSettings(),
) -> Audit:
    """Train the uplift model on `train` and audit it on the labelled members of `test`."""
    if not set(LABEL_COLUMNS) <= set(test.churn_labels.columns):
        raise ValueError(
            f"An audit needs the test members' {' and '.join(LABEL_COLUMNS)}."
        )
    prepared = prepare_features(train, test, builder)
    scored_df = UpliftModel.fit(prepared.train, prepared.names, settings).score(
        prepared.test
    )
    return audit_scores(
        materialize(scored_df.select(*SCORE_COLUMNS, *LABEL_COLUMNS), "scores"),
        output_dir,
    )
