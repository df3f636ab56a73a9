"""Streaming metrics for the event feeds and for a running campaign."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, map_from_arrays

from holdfast.defaults import COST_SCENARIOS, MEMBER_VALUE
from holdfast.operators.outcomes import (
    ARM_CONDITIONS,
    OUTCOME_COLUMNS,
    cohort_outcomes,
    with_churn_rates,
)
from holdfast.operators.targeting import Economics
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.lookups import MemberLookup
from holdfast.sources.workspace import checkpoint
from holdfast.streaming.job import StreamJob

_MEMBER_DAY_KEYS = ["activity_date", "member_id"]
_DAILY_ACTIVITY_SCHEMA = (
    "activity_date date, app_events bigint, web_events bigint, active_members bigint"
)


def _add_stored_counts(
    table: KeyedTable, counts_df: DataFrame, count_columns: Sequence[str]
) -> DataFrame:
    """Add the table's running totals to a batch's counts for the same keys."""
    sum_exprs = [
        f"coalesce(old.{name}, 0) + new.{name} AS {name}" for name in count_columns
    ]
    return table.beside_stored(checkpoint(counts_df)).selectExpr(
        *table.keys, *sum_exprs
    )


def daily_activity_job(
    app_usage_df: DataFrame, web_visits_df: DataFrame, output_dir: str
) -> StreamJob:
    """Maintain daily app and web event counts and the exact number of distinct active members across both feeds.

    The distinct count is incremented the first time a (day, member) pair is seen, so no per-day member set is needed.
    Each batch is first aggregated to one row per pair, which also prevents skew from very active accounts.
    """
    spark = app_usage_df.sparkSession
    member_day_schema = "activity_date date, member_id bigint"
    member_days_table = KeyedTable(
        spark,
        f"{output_dir}/sightings",
        member_day_schema,
        _MEMBER_DAY_KEYS,
        insert_only=True,
    )
    daily_table = KeyedTable(
        spark, f"{output_dir}/table", _DAILY_ACTIVITY_SCHEMA, ["activity_date"]
    )
    metrics = daily_table.schema.names[1:]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        feed_counts = [
            count_if(col("feed") == feed).alias(f"{feed}_events")
            for feed in ("app", "web")
        ]
        member_days_df = checkpoint(
            batch_df.groupBy(*_MEMBER_DAY_KEYS).agg(*feed_counts)
        )
        first_seen_df = member_days_table.unseen(
            member_days_df.filter("member_id IS NOT NULL").select(*_MEMBER_DAY_KEYS)
        )
        combined_df = member_days_df.unionByName(
            first_seen_df.withColumn("active_members", lit(1)), allowMissingColumns=True
        )
        counts_df = combined_df.groupBy("activity_date").agg(
            *[coalesce(F.sum(name), lit(0)).alias(name) for name in metrics]
        )
        # Commit the daily counts first: once the member-day pairs are stored, a retry would find none of them new.
        daily_table.upsert(
            _add_stored_counts(daily_table, counts_df, metrics), batch_id
        )
        member_days_table.upsert(first_seen_df, batch_id)

    date_expr = "date(timestamp) AS activity_date"
    events_df = app_usage_df.selectExpr(date_expr, "member_id", "'app' AS feed")
    events_df = events_df.union(
        web_visits_df.selectExpr(date_expr, "member_id", "'web'")
    ).filter("activity_date IS NOT NULL")
    return StreamJob(
        events_df.writeStream.foreachBatch(process_batch), output_dir, daily_table.read
    )


def campaign_job(
    outcomes_df: DataFrame,
    scores_df: DataFrame,
    output_dir: str,
    costs: Sequence[float] = COST_SCENARIOS,
    member_value: float = MEMBER_VALUE,
) -> StreamJob:
    """Maintain the realized uplift of each cost scenario's call list, from static scores and a stream of outcomes.

    The targeted members' scores are materialized once, and each batch looks up only its own members.
    """
    call_filters = {
        cost: Economics(cost, member_value).is_worth_calling() for cost in costs
    }
    score_lookup = MemberLookup.of(
        scores_df.filter(call_filters[min(costs)]).select("member_id", "uplift_score"),
        "listed",
    )
    list_sizes = score_lookup.stored.agg(*map(count_if, call_filters.values())).first()
    list_size = map_from_arrays(lit(list(call_filters)), lit(list(list_sizes)))[
        col("cost_per_call")
    ].cast("bigint")

    def count_by_arm(members_df: DataFrame, member_scores_df: DataFrame) -> DataFrame:
        metrics_df = cohort_outcomes(
            members_df.join(member_scores_df, "member_id"),
            call_filters,
            "cost_per_call",
        )
        return metrics_df.select("cost_per_call", *ARM_CONDITIONS)

    def build_report(counts_df: DataFrame) -> DataFrame:
        return with_churn_rates(counts_df).withColumn("list_size", list_size)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            build_report(
                _add_stored_counts(
                    table,
                    count_by_arm(batch_df, score_lookup.rows_for(batch_df)),
                    [*ARM_CONDITIONS],
                )
            ),
            batch_id,
        )

    def read_result() -> DataFrame:
        return table.read().select("cost_per_call", "list_size", *OUTCOME_COLUMNS)

    schema = build_report(count_by_arm(outcomes_df, score_lookup.stored)).schema
    table = KeyedTable(
        outcomes_df.sparkSession, f"{output_dir}/table", schema, ["cost_per_call"]
    )
    return StreamJob(
        outcomes_df.writeStream.foreachBatch(process_batch), output_dir, read_result
    )
