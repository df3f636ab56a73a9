"""Streaming alerts for members who visit cancellation-related pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from holdfast.functions.text import PAGE_KEY_TYPE, page_key
from holdfast.operators.anchors import MIN_READER_SCORE, AnchorScorer
from holdfast.operators.pages import distinct_pages
from holdfast.operators.skew import lookup_join
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.workspace import checkpoint, scratch_released
from holdfast.streaming.job import StreamJob

_PAGE_SCORES_SCHEMA = f"page_key {PAGE_KEY_TYPE}, score double"
_ALERTS_SCHEMA = "member_id bigint, alert_date date, risk_visits bigint, max_score double, first_visit timestamp_ntz"


def risk_alerts_job(
    visits_df: DataFrame,
    scorer: AnchorScorer,
    output_dir: str,
    anchor: str = "risk",
    min_score: float = MIN_READER_SCORE,
) -> StreamJob:
    """Maintain one alert per member and day for visits to pages that score at least `min_score` against the anchor.

    Page scores are also persisted, so only new pages are encoded. Writes to both tables are idempotent by batch ID,
    so a batch can safely be retried after a crash.
    """
    spark = visits_df.sparkSession
    scores_table = KeyedTable(
        spark,
        f"{output_dir}/page_scores",
        _PAGE_SCORES_SCHEMA,
        ["page_key"],
        insert_only=True,
    )
    alerts_table = KeyedTable(
        spark, f"{output_dir}/table", _ALERTS_SCHEMA, ["member_id", "alert_date"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pages_df = checkpoint(distinct_pages(batch_df).select("*", page_key()))
        with scratch_released(spark):
            new_pages_df = scorer.score_pages(scores_table.unseen(pages_df))
            scores_table.upsert(
                new_pages_df.withColumn("score", scorer.score(anchor)), batch_id
            )

        risky_pages_df = scores_table.rows_for(pages_df).filter(
            col("score") >= min_score
        )
        visit_counts_df = batch_df.groupBy(
            "member_id", to_date("timestamp").alias("alert_date"), page_key()
        ).agg(count("*").alias("visits"), F.min("timestamp").alias("first_visit"))
        by_member_day = lookup_join(
            visit_counts_df, risky_pages_df, ["page_key"], alerts_table.keys
        ).groupBy(*alerts_table.keys)
        batch_alerts_df = by_member_day.agg(
            F.sum("visits").alias("risk_visits"),
            F.max("score").alias("max_score"),
            F.min("first_visit").alias("first_visit"),
        )
        merged_df = alerts_table.beside_stored(checkpoint(batch_alerts_df)).selectExpr(
            *alerts_table.keys,
            "coalesce(old.risk_visits, 0) + new.risk_visits AS risk_visits",
            "greatest(old.max_score, new.max_score) AS max_score",
            "least(old.first_visit, new.first_visit) AS first_visit",
        )
        alerts_table.upsert(merged_df, batch_id)

    valid_visits_df = visits_df.filter(
        "member_id IS NOT NULL AND timestamp IS NOT NULL"
    )
    return StreamJob(
        valid_visits_df.writeStream.foreachBatch(process_batch),
        output_dir,
        alerts_table.read,
    )
