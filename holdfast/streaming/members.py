"""Member features that are updated incrementally from event streams.

There is no watermark, because arbitrarily late events must be included. State is one small row per member, and each
batch is partially aggregated before the shuffle, so a very active account does not cause skew.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from holdfast.defaults import CUTOFF
from holdfast.operators.behavior import (
    activity_aggregates,
    filter_before_cutoff,
    behavior_feature_names,
    with_behavior,
)
from holdfast.operators.claims import claim_features, first_severe_claim_date
from holdfast.streaming.job import StreamJob, upsert_job


def behavior_job(
    events_df: DataFrame, output_dir: str, prefix: str = "", cutoff: datetime = CUTOFF
) -> StreamJob:
    """Maintain each member's recency, frequency and intensity from a stream of `member_id` and `timestamp`."""
    valid_events_df = filter_before_cutoff(events_df, cutoff).filter(
        "member_id IS NOT NULL"
    )
    features_df = with_behavior(
        valid_events_df.groupBy("member_id").agg(*activity_aggregates()), cutoff, prefix
    )
    return upsert_job(
        features_df.select("member_id", *behavior_feature_names(prefix)),
        ["member_id"],
        output_dir,
    )


def claims_job(claims_df: DataFrame, output_dir: str) -> StreamJob:
    """Maintain each member's claim count, maximum severity, condition count and first severe diagnosis date."""
    return upsert_job(
        claim_features(claims_df, first_severe_claim_date()).drop("categories"),
        ["member_id"],
        output_dir,
    )
