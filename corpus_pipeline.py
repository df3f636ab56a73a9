"""Corpus preprocessing pipeline: quality filtering, near and substring deduplication, decontamination and packing.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the last
preserve their input columns, including extra columns with any name. Empty input produces empty output in every stage,
and nulls in columns other than the id and the text are passed through.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from holdfast.llm.compression_bands import drop_low_quality
from holdfast.llm.decontamination import drop_contaminated
from holdfast.llm.packing import pack_into_batches, word_count
from holdfast.llm.queries import read_corpus_table
from holdfast.llm.simhash import drop_near_duplicates
from holdfast.llm.substring_dedup import remove_repeated_passages
from holdfast.session import build_session
from holdfast.sources.files import exists, archive_existing
from holdfast.sources.workspace import (
    scratch_folder,
    scratch_released,
    shuffles_released,
)

log = logging.getLogger(__name__)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive or incompressible. Duplicate rows get the same result."""
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated 35-word passages, drop documents that lose all their words, and recompute `n_chars`.

    Null and empty texts are unchanged. Duplicate rows are treated like any other repeated text.
    """
    deduped_df = remove_repeated_passages(docs, window=35)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an item from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's words into length-bucketed batches. A null or empty text produces a row with no batch."""
    return pack_into_batches(docs, word_count())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def _count_completed_stages(spark: SparkSession, folder: str) -> int:
    """Count the consecutive stages, starting from the first, that have a `_SUCCESS` marker in the folder."""
    return [
        *(exists(spark, f"{folder}/{name}/_SUCCESS") for name, _ in STAGES),
        False,
    ].index(False)


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the `documents` table of a warehouse folder and return the batch plan.

    Each stage's output is written as Parquet under the stage name, in a new `output_dir` or a scratch folder, and read
    back as input to the next stage. Its intermediate tables are then deleted. Token positions in the plan refer to the
    texts in the `decontamination` output.

    With `resume`, an interrupted run on the same input restarts from its first incomplete stage. Existing output from
    that stage and later ones is archived in `_replaced`.
    """
    folder = output_dir or scratch_folder(spark, "corpus-pipeline")
    n_completed = _count_completed_stages(spark, folder) if resume else 0
    if resume:
        for name, _ in STAGES[n_completed:]:
            archive_existing(spark, f"{folder}/{name}")

    docs = (
        spark.read.parquet(f"{folder}/{STAGES[n_completed - 1][0]}")
        if n_completed
        else read_corpus_table(spark, sf_dir)
    )
    for name, stage in STAGES[n_completed:]:
        log.info("Running stage %s", name)
        with scratch_released(spark):
            result_df = stage(spark, docs, sf_dir)
            with shuffles_released(spark):
                result_df.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{folder}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a plan of training batches."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    parser.add_argument(
        "--resume", action="store_true", help="go on from the first unfinished stage"
    )
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)

    spark = build_session()
    run(spark, options.data, options.output, options.resume)
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{options.output}/{name}").count())


if __name__ == "__main__":
    main()
