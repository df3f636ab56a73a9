"""Feature engineering job and the feature preparation shared by all modeling jobs."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from holdfast.operators.features import FeatureBuilder, FeatureModel
from holdfast.sources.tables import MemberTables, write_table
from holdfast.sources.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparedFeatures:
    """Materialized training and test feature tables, with the feature model fitted on the training set."""

    model: FeatureModel
    train: DataFrame
    test: DataFrame

    @property
    def names(self) -> list[str]:
        """Feature column names, in the order used for training."""
        return list(self.model.features)


def prepare_training(
    train: MemberTables, builder: FeatureBuilder
) -> tuple[FeatureModel, DataFrame]:
    """Fit the feature model on `train` and return it with the materialized feature table."""
    model, features_df = builder.fit_transform(train.narrowed())
    log.info("Built %d features", len(model.features))
    return model, materialize(features_df, "features")


def prepare_features(
    train: MemberTables, test: MemberTables, builder: FeatureBuilder
) -> PreparedFeatures:
    """Fit the feature model on `train` and transform both splits. Shared event tables are read only once."""
    if not (
        train.shares_events_with(test)
        and train.churn_labels.columns == test.churn_labels.columns
    ):
        model, train_df = prepare_training(train, builder)
        return PreparedFeatures(
            model, train_df, materialize(model.transform(test), "features")
        )

    members = train.churn_labels.withColumn("split", lit("train"))
    members = members.union(test.churn_labels.withColumn("split", lit("test")))
    model, df = builder.fit_transform(
        replace(train, churn_labels=members).narrowed(), col("split") == "train"
    )
    log.info("Built %d features", len(model.features))
    features_df = materialize(df, "features")
    return PreparedFeatures(
        model,
        features_df.filter("split = 'train'"),
        features_df.filter("split = 'test'"),
    )


def run_features(
    tables: MemberTables, builder: FeatureBuilder, output_dir: str
) -> tuple[FeatureModel, DataFrame]:
    """Write `member_features`, with one numeric column per feature, and `feature_model.json` for later deliveries.

    If the members have a `split`, only those in 'train' shape the model.
    """
    is_training = (
        col("split") == "train" if "split" in tables.churn_labels.columns else None
    )
    model, features_df = builder.fit_transform(tables, is_training)
    model.save(features_df.sparkSession, f"{output_dir}/feature_model.json")
    return model, write_table(features_df, output_dir, "member_features")
