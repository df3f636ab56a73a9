"""Scratch storage for intermediate results, in the shared checkpoint directory so that they survive executor loss."""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.files import temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BLOCK_FOLDER_PROPERTY = "holdfast.scratch.block"

logger = logging.getLogger(__name__)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="holdfast-")
    elif folder.startswith("file:") and not sc.master.startswith("local"):
        logger.warning(
            "%s is %s, which works only if every machine mounts that folder.",
            CHECKPOINT_SETTING,
            folder,
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def _scratch_root(spark: SparkSession) -> str:
    block_folder = spark.sparkContext.getLocalProperty(_BLOCK_FOLDER_PROPERTY)
    return (
        block_folder
        or f"{_shared_folder(spark)}/holdfast-{spark.sparkContext.applicationId}"
    )


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's scratch directory."""
    return f"{_scratch_root(spark)}/{label}-{uuid4().hex}"


@contextmanager
def scratch_released(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created inside the block. The block must write its results elsewhere.

    Like a job group, this applies to the calling thread and those that inherit from it, so concurrent jobs are unaffected.
    """
    sc = spark.sparkContext
    previous_folder = sc.getLocalProperty(_BLOCK_FOLDER_PROPERTY)
    with temporary_folder(spark, _scratch_root(spark)) as folder:
        sc.setLocalProperty(_BLOCK_FOLDER_PROPERTY, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_BLOCK_FOLDER_PROPERTY, previous_folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage, preserving partitioning and row order."""
    _shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back, giving later plans column pruning and accurate sizes."""
    path = scratch_folder(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up each action's shuffle files as soon as it finishes, instead of waiting for garbage collection.

    A job with several shuffle-heavy steps then only needs enough local disk for its largest step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
