"""Read and write the call list used for outreach: a CSV with a header, sorted by rank."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.files import replacing
from holdfast.sources.schemas import BIGINT, DOUBLE, schema_of

CALL_LIST_SCHEMA = schema_of(member_id=BIGINT, uplift_score=DOUBLE, rank=BIGINT)


def write_call_list(
    ranked_df: DataFrame,
    output_dir: str,
    single_file: bool = False,
    in_order: bool = False,
) -> str:
    """Write the `call_list` folder and return its path. Any existing list is archived once the write completes.

    Reading the part files in name order yields rank order. Use `single_file` only for lists small enough for one task.
    Set `in_order` to skip the global sort when the input is already sorted by rank, as the output of `with_rank` is.
    """
    path = f"{output_dir}/call_list"
    df = ranked_df.select(*CALL_LIST_SCHEMA.names)
    if single_file:
        df = df.repartition(1).sortWithinPartitions("rank")
    elif not in_order:
        df = df.orderBy("rank")
    with replacing(df.sparkSession, path) as write_path:
        df.write.csv(write_path, header=True)
    return path


def read_call_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a call list, failing on malformed records instead of silently dropping them."""
    return spark.read.csv(
        path, schema=CALL_LIST_SCHEMA, header=True, enforceSchema=False, mode="FAILFAST"
    )
