"""Run a churn or outreach job on a warehouse of Parquet tables or on a delivered folder of CSV files."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from holdfast import defaults
from holdfast.operators.anchors import DEFAULT_PHRASES, AnchorScorer
from holdfast.operators.encoders import TextEncoder, WordVectorEncoder
from holdfast.operators.features import FeatureBuilder
from holdfast.operators.forest import FEATURES_PER_SPLIT, ForestSettings
from holdfast.operators.quality import quality_report
from holdfast.operators.sentence_models import stored_sentence_encoder
from holdfast.operators.targeting import Economics
from holdfast.plans.audit import run_audit
from holdfast.plans.churn import run_tuning
from holdfast.plans.comparison import run_comparison, run_experiments
from holdfast.plans.features import prepare_features, run_features
from holdfast.plans.ingest import ingest_folder
from holdfast.plans.outreach import backtest_call_list
from holdfast.plans.profiling import run_profiling
from holdfast.plans.scoring import run_scoring, run_training
from holdfast.plans.sensitivity import run_sensitivity
from holdfast.plans.targeting import run_targeting
from holdfast.session import build_session
from holdfast.sources.deliveries import load_split, read_labels
from holdfast.sources.files import exists
from holdfast.sources.tables import (
    MemberTables,
    read_member_tables,
    create_small_df,
    table_path,
    write_table,
)
from holdfast.sources.workspace import scratch_released

log = logging.getLogger(__name__)

Options = argparse.Namespace


def _is_warehouse(spark: SparkSession, options: Options) -> bool:
    return exists(spark, table_path(options.data, "churn_labels"))


def _load_splits(
    spark: SparkSession, options: Options, names: Sequence[str] = ("train", "test")
) -> list[MemberTables]:
    if _is_warehouse(spark, options):
        tables = read_member_tables(spark, options.data)
        return [tables.split(name) for name in names]
    return [load_split(spark, options.data, name).member_tables() for name in names]


def _load_encoder(spark: SparkSession, options: Options) -> TextEncoder | None:
    if options.sentence_model:
        files = spark.read.load(options.sentence_model, "binaryFile")
        return stored_sentence_encoder(files.select("_metadata.file_name", "content"))
    path = options.word_vectors or table_path(options.data, "word_vectors")
    return (
        WordVectorEncoder(spark.read.parquet(path))
        if options.word_vectors or exists(spark, path)
        else None
    )


def _create_feature_builder(spark: SparkSession, options: Options) -> FeatureBuilder:
    encoder = _load_encoder(spark, options)
    scorer = None
    if encoder is None:
        log.warning("No text encoder was given, so there will be no reading features")
    else:
        path = options.anchors or table_path(options.data, "anchor_phrases")
        if options.anchors or exists(spark, path):
            phrases = spark.read.parquet(path)
        else:
            phrases = create_small_df(
                spark, DEFAULT_PHRASES.items(), "anchor string, phrase string"
            )
        scorer = AnchorScorer.from_phrases(encoder, phrases)
    return FeatureBuilder(
        scorer, options.cutoff or defaults.CUTOFF, options.point_in_time
    )


def _feature_rule(text: str) -> str | float:
    return text if text in FEATURES_PER_SPLIT else float(text)


def _build_forest_settings(options: Options) -> ForestSettings:
    class_weight = (
        {0: 1, 1: options.churn_weight}
        if options.churn_weight is not None
        else "balanced"
    )
    return ForestSettings(
        n_trees=options.trees,
        max_depth=options.depth,
        min_leaf=options.min_leaf,
        max_features=options.max_features,
        class_weight=None if options.unweighted else class_weight,
        sample_rate=options.sample_rate,
        max_training_rows=options.max_training_rows,
        seed=options.seed,
    )


def ingest(spark: SparkSession, options: Options) -> None:
    """Turn a folder of CSV exports into the four typed tables, and set its bad records aside."""
    ingest_folder(spark, options.data, options.output).report.orderBy(
        "split", "table_name"
    ).show(truncate=False)


def target(spark: SparkSession, options: Options) -> None:
    """Train the uplift model, and write and back-test the list of test members worth calling."""
    economics = Economics(options.cost, options.value)
    builder = _create_feature_builder(spark, options)
    settings = _build_forest_settings(options)
    run_targeting(
        *_load_splits(spark, options),
        options.output,
        builder,
        economics,
        settings,
        options.profile
    )


def train(spark: SparkSession, options: Options) -> None:
    """Fit the features and the uplift model on the training members, and keep them in the output folder."""
    run_training(
        *_load_splits(spark, options, ["train"]),
        options.output,
        _create_feature_builder(spark, options),
        _build_forest_settings(options)
    )


def score(spark: SparkSession, options: Options) -> None:
    """List a delivery's members worth calling with a kept model, at the model's own cutoff unless given another."""
    (delivery,), economics = _load_splits(spark, options, [options.split]), Economics(
        options.cost, options.value
    )
    run_scoring(
        delivery,
        options.model,
        options.output,
        _load_encoder(spark, options),
        options.cutoff,
        economics,
    )


def tune(spark: SparkSession, options: Options) -> None:
    """Search the churn forest's settings and decision threshold, and evaluate the winner on the test members."""
    base = ForestSettings(
        max_training_rows=options.max_training_rows, seed=options.seed
    )
    run_tuning(
        *_load_splits(spark, options),
        options.output,
        _create_feature_builder(spark, options),
        options.trials,
        base=base
    )


def sensitivity(spark: SparkSession, options: Options) -> None:
    """Show how far the call list depends on the forests' seed, sampling, class weights and size."""
    run_sensitivity(
        *_load_splits(spark, options),
        options.output,
        _create_feature_builder(spark, options)
    ).summary.show()


def audit(spark: SparkSession, options: Options) -> None:
    """Train the uplift model and test each of its forests on its own arm."""
    run_audit(
        *_load_splits(spark, options),
        options.output,
        _create_feature_builder(spark, options),
        _build_forest_settings(options)
    )


def experiments(spark: SparkSession, options: Options) -> None:
    """Measure what each block of features, and boosting, adds over random scores."""
    prepared = prepare_features(
        *_load_splits(spark, options), _create_feature_builder(spark, options)
    )
    write_table(
        run_experiments(prepared, _build_forest_settings(options)),
        options.output,
        "experiments",
    ).show(truncate=False)


def compare(spark: SparkSession, options: Options) -> None:
    """Compare the predictions of several churn models with each other and with a baseline."""
    predictions = spark.read.parquet(options.predictions)
    labels = read_labels(spark, options.labels)
    run_comparison(predictions, labels, options.output, options.baseline).show(
        truncate=False
    )


def profile(spark: SparkSession, options: Options) -> None:
    """Write the correlations, densities and two-dimensional map of the training features."""
    run_profiling(
        *_load_splits(spark, options, ["train"]),
        options.output,
        _create_feature_builder(spark, options)
    ).show(truncate=False)


def features(spark: SparkSession, options: Options) -> None:
    """Write the member feature table and the fitted feature model."""
    is_warehouse = _is_warehouse(spark, options)
    tables = (
        read_member_tables(spark, options.data)
        if is_warehouse
        else _load_splits(spark, options, ["train"])[0]
    )
    run_features(tables, _create_feature_builder(spark, options), options.output)


def validate(spark: SparkSession, options: Options) -> None:
    """Check a warehouse's input tables against their schemas and the data rules."""
    report = quality_report(
        read_member_tables(spark, options.data, as_stored=True),
        options.cutoff or defaults.CUTOFF,
    )
    write_table(report, options.output, "input_quality").show(100, truncate=False)


def backtest(spark: SparkSession, options: Options) -> None:
    """Show the realized uplift of a written call list."""
    outcome = backtest_call_list(spark, options.list, options.labels, options.first)
    if outcome is not None:
        outcome.show(vertical=True)


def build_parser() -> argparse.ArgumentParser:
    """The commands and their options."""
    folders = argparse.ArgumentParser(add_help=False)
    folders.add_argument(
        "--data",
        required=True,
        help="a warehouse of Parquet tables or a folder of CSV files",
    )
    folders.add_argument("--output", required=True, help="the folder for the results")
    data = argparse.ArgumentParser(add_help=False, parents=[folders])
    data.add_argument(
        "--cutoff", type=datetime.fromisoformat, help="the end of history"
    )

    encoders = argparse.ArgumentParser(add_help=False)
    encoder = encoders.add_mutually_exclusive_group()
    encoder.add_argument("--word-vectors", help="a Parquet table of word and weights")
    encoder.add_argument(
        "--sentence-model", help="a folder with model.onnx and tokenizer.json"
    )
    text = argparse.ArgumentParser(add_help=False, parents=[encoders])
    text.add_argument(
        "--point-in-time",
        action="store_true",
        help="stop reading and claims at the cutoff too",
    )
    text.add_argument("--anchors", help="a Parquet table of anchor and phrase")

    standard = ForestSettings()
    fitting = argparse.ArgumentParser(add_help=False)
    fitting.add_argument("--seed", type=int, default=standard.seed)
    fitting.add_argument(
        "--max-training-rows",
        type=int,
        default=standard.max_training_rows,
        help="rows for each fit",
    )
    forest = argparse.ArgumentParser(add_help=False, parents=[fitting])
    forest.add_argument("--trees", type=int, default=standard.n_trees)
    forest.add_argument("--depth", type=int, default=standard.max_depth)
    forest.add_argument("--min-leaf", type=int, default=standard.min_leaf)
    forest.add_argument(
        "--max-features",
        type=_feature_rule,
        default=standard.max_features,
        help="a rule or a share",
    )
    forest.add_argument(
        "--sample-rate",
        type=float,
        default=standard.sample_rate,
        help="each tree's share of the rows",
    )
    weights = forest.add_mutually_exclusive_group()
    weights.add_argument(
        "--unweighted",
        action="store_true",
        help="keep probabilities on the true churn scale",
    )
    weights.add_argument(
        "--churn-weight",
        type=float,
        help="a churner's weight, instead of balanced classes",
    )

    money = argparse.ArgumentParser(add_help=False)
    money.add_argument(
        "--cost", type=float, default=defaults.COST_PER_CALL, help="the cost of a call"
    )
    money.add_argument(
        "--value",
        type=float,
        default=defaults.MEMBER_VALUE,
        help="the worth of a saved member",
    )

    outcomes = argparse.ArgumentParser(add_help=False)
    outcomes.add_argument(
        "--labels",
        required=True,
        help="member outcomes, as a Parquet table or a CSV file",
    )

    parser = argparse.ArgumentParser(prog="holdfast", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__, parents=parents
        )
        command.set_defaults(run=run)
        return command

    targeting = add(target, data, text, forest, money)
    targeting.add_argument(
        "--profile", action="store_true", help="profile the training features too"
    )
    add(ingest, folders)
    add(train, data, text, forest)
    scoring = add(score, data, encoders, money)
    scoring.add_argument(
        "--model", required=True, help="the output folder of the train command"
    )
    scoring.add_argument("--split", default="test", help="the members to score")
    add(sensitivity, data, text)
    add(tune, data, text, fitting).add_argument("--trials", type=int, default=40)
    add(audit, data, text, forest)
    add(experiments, data, text, forest)
    add(profile, data, text)
    add(features, data, text)
    add(validate, data)
    comparing = add(compare, outcomes)
    comparing.add_argument(
        "--predictions",
        required=True,
        help="a Parquet table of member_id, model and churn_prob",
    )
    comparing.add_argument(
        "--baseline", default="random", help="the model that the others are set beside"
    )
    comparing.add_argument("--output", required=True, help="the folder for the results")
    backtesting = add(backtest, outcomes)
    backtesting.add_argument("--list", required=True, help="the written call list")
    backtesting.add_argument(
        "--first", type=int, help="use only this many members from the top of the list"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and remove its scratch tables afterwards."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    spark = build_session()
    with scratch_released(spark):
        options.run(spark, options)
