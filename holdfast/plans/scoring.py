"""Train and persist an uplift model, and use it for batch scoring."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.encoders import TextEncoder
from holdfast.operators.features import Activity, FeatureBuilder, FeatureModel
from holdfast.operators.forest import ForestSettings
from holdfast.operators.targeting import Economics
from holdfast.operators.uplift import SCORE_COLUMNS, UpliftModel
from holdfast.plans.outreach import ExportedList, export_call_list
from holdfast.sources.files import exists, archive_existing
from holdfast.sources.tables import MemberTables, write_table
from holdfast.sources.workspace import materialize


@dataclass(frozen=True)
class ScoringModel:
    """The artifacts required for scoring: the fitted feature model and the uplift model's two random forests."""

    features: FeatureModel
    uplift: UpliftModel

    def scored_features(
        self, tables: MemberTables, cutoff: datetime | None = None
    ) -> DataFrame:
        """Return members with their features and scores as of `cutoff`, which defaults to the training cutoff."""
        feature_model = self.features.at(cutoff) if cutoff else self.features
        return self.uplift.score(feature_model.transform(tables))

    def score(self, tables: MemberTables, cutoff: datetime | None = None) -> DataFrame:
        """Return each member's two churn probabilities and uplift score, without the feature columns."""
        return self.scored_features(tables, cutoff).select(*SCORE_COLUMNS)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model. `feature_model.json` is written last and acts as the commit marker for all artifacts."""
        archive_existing(spark, f"{path}/feature_model.json")
        self.uplift.save(spark, path)
        self.features.save(spark, f"{path}/feature_model.json")

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a complete model exists at `path`."""
        return exists(spark, f"{path}/feature_model.json")

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, encoder: TextEncoder | None = None
    ) -> "ScoringModel":
        """Load a saved model."""
        return cls(
            FeatureModel.load(spark, f"{path}/feature_model.json", encoder),
            UpliftModel.load(spark, path),
        )

    @classmethod
    def load_or_train(
        cls,
        path: str,
        train: MemberTables,
        builder: FeatureBuilder,
        activity: Activity | None = None,
        settings: ForestSettings = ForestSettings(),
    ) -> "ScoringModel":
        """Load the model at `path`, training it only if it is missing, so scores stay consistent across restarts."""
        spark = train.churn_labels.sparkSession
        if not cls.is_saved(spark, path):
            run_training(train, path, builder, settings, activity)
        return cls.load(spark, path, builder.scorer and builder.scorer.encoder)


def run_training(
    train: MemberTables,
    model_dir: str,
    builder: FeatureBuilder = FeatureBuilder(),
    settings: ForestSettings = ForestSettings(),
    activity: Activity | None = None,
) -> ScoringModel:
    """Fit the feature model and the uplift model, and save them to `model_dir`."""
    feature_model, df = builder.fit_transform(train.narrowed(), activity=activity)
    model = ScoringModel(
        feature_model,
        UpliftModel.fit(materialize(df, "features"), feature_model.features, settings),
    )
    model.save(df.sparkSession, model_dir)
    return model


@dataclass(frozen=True)
class ScoringResult:
    """Result of the scoring job: the loaded model, persisted member features and scores, and the exported call list."""

    model: ScoringModel
    members: DataFrame
    call_list: ExportedList


def run_scoring(
    tables: MemberTables,
    model_dir: str,
    output_dir: str,
    encoder: TextEncoder | None = None,
    cutoff: datetime | None = None,
    economics: Economics = Economics(),
) -> ScoringResult:
    """Score a batch with a saved model, and write `uplift_scores` and the `call_list` CSV. Labels are not required.

    Nothing is refitted. `encoder` must match the one used in training, and `cutoff` defaults to the training cutoff.
    """
    model = ScoringModel.load(tables.churn_labels.sparkSession, model_dir, encoder)
    scored_df = write_table(
        model.scored_features(tables, cutoff), output_dir, "uplift_scores"
    )
    return ScoringResult(
        model, scored_df, export_call_list(scored_df, output_dir, economics)
    )
