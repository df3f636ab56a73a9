"""Random forest churn model.

The model is a Spark ML regression forest on the 0/1 label. The variance of a binary label is half its Gini impurity, so
the splits match those of a classification forest and a leaf's mean is its churn probability. Spark's classifier is
avoided because it merges sibling leaves that predict the same class, losing the probability detail that uplift needs.
"""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, greatest, least, lit, when

from holdfast.concurrency import run_with_capacity_limit
from holdfast.defaults import SEED
from holdfast.functions.columns import seeded_uniform
from holdfast.operators.alignment import aligned_features
from holdfast.operators.claims import reported_name
from holdfast.sources.files import exists, read_json, replacing, write_json
from holdfast.sources.tables import create_small_df
from holdfast.sources.workspace import checkpoint

log = logging.getLogger(__name__)

FEATURES_PER_SPLIT = {"sqrt": math.sqrt, "log2": math.log2}
CLASS_WEIGHTS = ("balanced", "balanced_subsample", None)

# Training stores two integers per row per tree, so a partition of this size uses a few hundred megabytes.
MAX_ROWS_PER_PARTITION = 100_000

# Spark ML keeps trees in the driver JVM during training, at about 500 bytes per node. Serialized copies and histograms
# add twice that amount, and part of the heap is reserved for the session itself.
HEAP_BYTES_PER_NODE = 1500
SESSION_HEAP_BYTES = 600 * 2**20

# Reserve twice the measured node count for each batch of trees, since completed batches also stay on the heap.
MEASURED_NODES_MARGIN = 2

# Spark ML splits about 40,000 nodes per pass over the data, but updates every row's node ID in every tree on each pass.
# Large forests are therefore trained in batches of trees, provided each has enough rows to amortize its fixed overhead.
NODES_PER_BATCH = 2**17
ROW_TREES_PER_BATCH = 2_000_000
MAX_BATCHES = 32

# Spark ML adds the partition index to the seed, so batches with consecutive seeds would share random samples.
BATCH_SEED_STEP = 1_000_003


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    `max_features` is a named strategy or the fraction of features considered per split. `sample_rate` is the fraction
    of the training rows sampled for each tree.

    A `class_weight` of 'balanced' gives both classes the same total weight, a mapping sets the row weight per class,
    and None weights all rows equally, which keeps probabilities calibrated to the true churn rate. Spark cannot weight
    each tree's sample separately, so 'balanced_subsample' falls back to 'balanced'; the two converge as the data grows.

    Training uses at most `max_training_rows` labelled rows, selected by stratified sampling on a seeded hash. This
    bounds training time and memory, and does not limit scoring or evaluation. None trains on all rows.
    """

    n_trees: int = 200
    max_depth: int = 5
    min_leaf: int = 1
    max_features: str | float = "sqrt"
    class_weight: str | Mapping[int, float] | None = "balanced"
    sample_rate: float = 1.0
    max_bins: int = 32
    max_training_rows: int | None = 1_000_000
    seed: int = SEED

    def __post_init__(self):
        if not (
            self.max_features in FEATURES_PER_SPLIT or _is_fraction(self.max_features)
        ):
            raise ValueError(
                f"max_features must be one of {tuple(FEATURES_PER_SPLIT)} or a fraction."
            )
        if isinstance(self.class_weight, Mapping):
            if set(self.class_weight) != {0, 1} or min(self.class_weight.values()) <= 0:
                raise ValueError(
                    "class_weight must give the classes 0 and 1 a positive weight each."
                )
        elif self.class_weight not in CLASS_WEIGHTS:
            raise ValueError(
                f"class_weight must be one of {CLASS_WEIGHTS} or a mapping."
            )
        if not _is_fraction(self.sample_rate):
            raise ValueError("sample_rate must be above 0 and at most 1.")
        if self.max_training_rows is not None and self.max_training_rows < 2:
            raise ValueError("max_training_rows must leave room for both classes.")

    def features_per_split(self, n_features: int) -> int:
        """Return the number of features considered at each split."""
        strategy = FEATURES_PER_SPLIT.get(self.max_features)
        return max(
            1, int(strategy(n_features) if strategy else self.max_features * n_features)
        )

    def estimated_nodes(self, rows: int) -> int:
        """Return a high estimate of the node count for `rows` rows. Leaves average over twice their minimum size."""
        n_training_rows = min(rows, self.max_training_rows or rows)
        return self.n_trees * min(
            2 ** (self.max_depth + 1), n_training_rows // self.min_leaf + 1
        )

    def batches(self, rows: int) -> list["ForestSettings"]:
        """Split the trees into batches that each train on all rows. The split does not depend on the cluster."""
        target_count = min(
            self.estimated_nodes(rows) // NODES_PER_BATCH,
            rows * self.n_trees // ROW_TREES_PER_BATCH,
        )
        n_batches = max(1, min(target_count, MAX_BATCHES, self.n_trees))
        return [
            replace(
                self,
                n_trees=(self.n_trees + i) // n_batches,
                seed=self.seed + i * BATCH_SEED_STEP,
            )
            for i in range(n_batches)
        ]


def _is_fraction(value: object) -> bool:
    return isinstance(value, int | float) and 0 < value <= 1


def run_fits_concurrently(
    spark: SparkSession,
    fits: Sequence[tuple[int, Callable[[], Any]]],
    nodes_of: Callable[[Any], int] | None = None,
) -> list[Any]:
    """Run (estimated node count, fit function) pairs with as much concurrency as the driver heap allows."""
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return run_with_capacity_limit(
        spark, fits, (heap_bytes - SESSION_HEAP_BYTES) // HEAP_BYTES_PER_NODE, nodes_of
    )


def filter_labelled(rows: DataFrame, target_col: str = "churn") -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    return rows.filter(col(target_col).isin(0, 1))


def class_counts(rows: DataFrame, target_col: str = "churn") -> dict[int, int]:
    """Return the row counts of classes 0 and 1, omitting a class with no rows."""
    return dict(
        filter_labelled(rows, target_col)
        .groupBy(col(target_col).cast("int"))
        .count()
        .collect()
    )


def balanced_weight(counts: Mapping[int, int], target_col: str = "churn") -> Column:
    """Return a weight column that gives each class present the same total weight and sums to the row count."""
    weights = {
        label: sum(counts.values()) / (len(counts) * count)
        for label, count in counts.items()
    }
    return when(col(target_col) == 1, weights.get(1, 0.0)).otherwise(
        weights.get(0, 0.0)
    )


def float32_features(rows: DataFrame, features: Sequence[str]) -> Column:
    """Cast the aligned features to single precision so that floating-point summation error cannot change a split."""
    return aligned_features(rows, features).cast("array<float>")


def _num_training_partitions(rows: int, max_depth: int) -> int:
    """Choose a partition count. The square root balances parallelism against shuffling per-partition histograms."""
    return math.ceil(
        max(math.sqrt(rows / 2 ** (max_depth + 3)), rows / MAX_ROWS_PER_PARTITION)
    )


def _stratified_sample(
    rows: DataFrame,
    counts: Mapping[int, int],
    quotas: Mapping[int, int],
    seed: int,
    target_col: str,
) -> DataFrame:
    """Sample each class's quota of members by lowest seeded hash. Only rows near the cutoff go to a single task."""

    def sample_class(label: int) -> DataFrame:
        sample_key = seeded_uniform("member_id", seed)
        margin = 8 * math.sqrt(quotas[label]) + 30
        class_df = rows.filter(col(target_col) == label)
        is_accepted, is_candidate = (
            sample_key < (quotas[label] + delta) / counts[label]
            for delta in (-margin, margin)
        )
        n_accepted, n_candidates = class_df.agg(
            count_if(is_accepted), count_if(is_candidate)
        ).first()
        if not n_accepted <= quotas[label] <= n_candidates:
            # Duplicate IDs hash to the same value, so the cutoff can fall outside the margin.
            return class_df.orderBy(sample_key, "member_id").limit(quotas[label])
        borderline_df = class_df.filter(is_candidate & ~is_accepted).orderBy(
            sample_key, "member_id"
        )
        return class_df.filter(is_accepted).union(
            borderline_df.limit(quotas[label] - n_accepted)
        )

    return sample_class(0).union(sample_class(1))


def _class_weight(
    settings: ForestSettings, counts: Mapping[int, int], target_col: str
) -> Column:
    if isinstance(settings.class_weight, Mapping):
        negative_weight, positive_weight = (
            float(settings.class_weight[label]) for label in (0, 1)
        )
        return when(col(target_col) == 1, positive_weight).otherwise(negative_weight)
    if settings.class_weight == "balanced_subsample":
        log.warning(
            "Spark cannot balance each tree's own sample, so 'balanced_subsample' is fitted as 'balanced'"
        )
    return balanced_weight(counts, target_col) if settings.class_weight else lit(1.0)


def _build_training_set(
    rows: DataFrame,
    features: Sequence[str],
    settings: ForestSettings,
    target_col: str,
    counts: Mapping[int, int] | None = None,
) -> DataFrame:
    """Build feature vectors, labels and weights.

    Rows are partitioned and sorted by member so that a seed produces the same trees regardless of input order.
    """
    if not features:
        raise ValueError("There are no features to train on.")
    counts = counts or class_counts(rows, target_col)
    if len(counts) < 2:
        raise ValueError(
            f"Training needs both classes of {target_col}, but the rows have {counts or 'neither'}."
        )
    limit = settings.max_training_rows
    if limit is not None and sum(counts.values()) > limit:
        n_positives = min(
            max(round(limit * counts[1] / sum(counts.values())), 1), limit - 1
        )
        quotas = {0: limit - n_positives, 1: n_positives}
        rows = _stratified_sample(rows, counts, quotas, settings.seed, target_col)
        counts = quotas
    weight = _class_weight(settings, counts, target_col)
    label = col(target_col).cast("double")
    return (
        filter_labelled(rows, target_col)
        .select(
            "member_id",
            float32_features(rows, features).alias("inputs"),
            label.alias("label"),
            weight.alias("weight"),
        )
        .repartition(
            _num_training_partitions(sum(counts.values()), settings.max_depth),
            "member_id",
        )
        .sortWithinPartitions("member_id")
        .select(array_to_vector(col("inputs")).alias("_features"), "label", "weight")
    )


class _LazyForestModel(RandomForestRegressionModel):
    """Forest model that wraps its trees lazily.

    PySpark wraps every tree of a new forest just to list the forest's parameters, at 50 JVM calls per tree. It skips
    plain properties, so this class redefines `trees` as one.
    """

    trees = property(lambda self: super(_LazyForestModel, self).trees)


class _ForestTrainer(RandomForestRegressor):
    """Regressor that returns a `_LazyForestModel`.

    This is only an optimization: if PySpark stops calling the hook, `fit` returns the same forest in the slower
    default wrapper.
    """

    def _create_model(self, java_model: JavaObject) -> _LazyForestModel:
        return _LazyForestModel(java_model)


def _grow(
    training: DataFrame, n_features: int, settings: ForestSettings, output_col: str
) -> _LazyForestModel:
    estimator = _ForestTrainer(
        featuresCol="_features",
        predictionCol=output_col,
        weightCol="weight",
        numTrees=settings.n_trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf,
        featureSubsetStrategy=str(settings.features_per_split(n_features)),
        subsamplingRate=settings.sample_rate,
        maxBins=settings.max_bins,
        minInfoGain=1e-12,
        cacheNodeIds=True,
        seed=settings.seed,
    )
    return estimator.fit(training)


def _trees_folder(path: str, batch_index: int) -> str:
    return f"{path}/trees-{batch_index}" if batch_index else f"{path}/trees"


@dataclass(frozen=True)
class ChurnForest:
    """A fitted forest, stored as one Spark ML model per batch of trees, and its expected feature columns."""

    models: Sequence[RandomForestRegressionModel]
    features: Sequence[str]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        settings: ForestSettings = ForestSettings(),
        target_col: str = "churn",
    ) -> "ChurnForest":
        """Train on the rows whose label is 0 or 1. Raise ValueError unless both classes are present."""
        counts = class_counts(rows, target_col)
        training_df = _build_training_set(rows, features, settings, target_col, counts)
        n_training_rows = min(
            sum(counts.values()), settings.max_training_rows or math.inf
        )
        batches = settings.batches(n_training_rows)
        if len(batches) > 1:
            training_df = checkpoint(training_df)
        fits = [
            (
                batch.estimated_nodes(n_training_rows),
                partial(_grow, training_df, len(features), batch, f"_mean_{i}"),
            )
            for i, batch in enumerate(batches)
        ]
        # Deep trees are far smaller than estimated, so the first completed batch's size determines the concurrency.
        models = run_fits_concurrently(
            rows.sparkSession,
            fits,
            lambda model: MEASURED_NODES_MARGIN * model.totalNumNodes,
        )
        return cls(models, list(features))

    def _mean_over_trees(
        self, value_fn: Callable[[RandomForestRegressionModel], Any]
    ) -> Any:
        tree_counts = [model.getNumTrees for model in self.models]
        return sum(
            value_fn(model) * (n_trees / sum(tree_counts))
            for model, n_trees in zip(self.models, tree_counts)
        )

    def with_probability(self, rows: DataFrame, name: str = "churn_prob") -> DataFrame:
        """Add a churn probability column. Missing features default to 0."""
        scored_df = rows.withColumn(
            "_features", array_to_vector(float32_features(rows, self.features))
        )
        for model in self.models:
            scored_df = model.transform(scored_df)
        mean_prediction = self._mean_over_trees(
            lambda model: col(model.getPredictionCol())
        )
        scored_df = scored_df.withColumn(
            name, least(greatest(mean_prediction, lit(0.0)), lit(1.0))
        )
        return scored_df.drop(
            "_features", *[model.getPredictionCol() for model in self.models]
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add `churn_prob` and `prediction`, the more probable class. A probability of 0.5 predicts no churn."""
        return self.with_probability(rows).withColumn(
            "prediction", expr("int(churn_prob > 0.5D)")
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each `feature` with its `importance` (share of the impurity decrease) and its rank as `position`."""
        mean_importances = self._mean_over_trees(
            lambda model: model.featureImportances.toArray()
        )
        feature_importances = zip(
            map(reported_name, self.features), mean_importances.tolist()
        )
        ranked = sorted(feature_importances, key=lambda pair: (-pair[1], pair[0]))
        rows = [
            (feature, importance, position)
            for position, (feature, importance) in enumerate(ranked, 1)
        ]
        return create_small_df(
            spark, rows, "feature string, importance double, position int"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees, `batches.json` and `features.json`. Existing or partial output is moved aside."""
        for batch_index, model in enumerate(self.models):
            with replacing(spark, _trees_folder(path, batch_index)) as output_path:
                model.write().session(spark).save(output_path)
        write_json(spark, f"{path}/batches.json", len(self.models))
        write_json(spark, f"{path}/features.json", list(self.features))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnForest":
        """Load a saved forest, assuming a single batch if `batches.json` is missing."""
        n_batches = (
            read_json(spark, f"{path}/batches.json")
            if exists(spark, f"{path}/batches.json")
            else 1
        )
        reader = RandomForestRegressionModel.read().session(spark)
        models = [
            reader.load(_trees_folder(path, batch_index))
            for batch_index in range(n_batches)
        ]
        return cls(models, read_json(spark, f"{path}/features.json"))


def score_with_gbt(
    train: DataFrame,
    test: DataFrame,
    features: Sequence[str],
    max_iter: int = 20,
    max_depth: int = 3,
) -> DataFrame:
    """Add `churn_prob` to the test rows using class-balanced gradient-boosted trees, for comparison with the forest."""
    training_df = _build_training_set(
        train, features, ForestSettings(max_depth=max_depth), "churn"
    )
    estimator = GBTClassifier(
        featuresCol="_features",
        weightCol="weight",
        maxIter=max_iter,
        maxDepth=max_depth,
        stepSize=0.15,
        seed=SEED,
    )
    vectorized_df = test.withColumn(
        "_features", array_to_vector(float32_features(test, features))
    )
    scored_df = estimator.fit(training_df).transform(vectorized_df)
    return scored_df.withColumn("churn_prob", vector_to_array(col("probability"))[1])
