"""Streaming inference: score incoming members with a saved uplift model."""

from pyspark.sql import DataFrame

from holdfast.operators.features import Activity
from holdfast.operators.targeting import Economics
from holdfast.operators.uplift import SCORE_COLUMNS
from holdfast.plans.scoring import ScoringModel
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.lookups import MemberLookup
from holdfast.streaming.job import StreamJob

_SCORES_SCHEMA = "member_id bigint, prob_if_ignored double, prob_if_called double, uplift_score double, worth_calling boolean"


def scoring_job(
    members_df: DataFrame,
    activity: Activity,
    model: ScoringModel,
    output_dir: str,
    economics: Economics = Economics(),
) -> StreamJob:
    """Append each incoming member's scores and `worth_calling` flag to a table exactly once.

    `activity` holds the aggregated event tables. It is materialized before the stream starts, so each batch only needs
    a lookup of its own members and model inference. Members who were already scored keep their original scores.
    """
    blocks = activity.stored().blocks
    lookups = [
        MemberLookup.of(model.features.place(block, activity.catalog), "activity")
        for block in blocks
    ]
    table = KeyedTable(
        members_df.sparkSession,
        f"{output_dir}/table",
        _SCORES_SCHEMA,
        ["member_id"],
        insert_only=True,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_members_df = table.unseen(batch_df).dropDuplicates(["member_id"])
        profiles_df = Activity(
            [lookup.rows_for(batch_df) for lookup in lookups]
        ).joined_to(new_members_df)
        scored_df = model.uplift.score(model.features.complete(profiles_df))
        table.upsert(
            scored_df.select(
                *SCORE_COLUMNS, economics.is_worth_calling().alias("worth_calling")
            ),
            batch_id,
        )

    return StreamJob(
        members_df.filter("member_id IS NOT NULL").writeStream.foreachBatch(
            process_batch
        ),
        output_dir,
        table.read,
    )
