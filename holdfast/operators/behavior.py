"""Compute recency, frequency and intensity features from any event log."""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    explode,
    expr,
    greatest,
    lead,
    lit,
    row_number,
    sequence,
    size,
    to_date,
)

from holdfast.defaults import CUTOFF
from holdfast.functions.times import elapsed_days, timestamp_ntz_literal

# `is_active_late` is set if a member's last event is at most this many whole days before the cutoff.
ACTIVE_LATE_DAYS = 3

BEHAVIOR_MEASURES = (
    "days_since",
    "total_events",
    "unique_days",
    "intensity",
    "is_active_late",
)


def behavior_feature_names(prefix: str) -> list[str]:
    """Return the five behavior feature names for one event source."""
    return [prefix + measure for measure in BEHAVIOR_MEASURES]


def filter_before_cutoff(
    events: DataFrame, cutoff: datetime = CUTOFF, time_col: str = "timestamp"
) -> DataFrame:
    """Keep events strictly before the cutoff. Events with a null timestamp are dropped."""
    return events.filter(col(time_col) < timestamp_ntz_literal(cutoff))


def behavior_columns(cutoff: Column, prefix: str = "") -> list[Column]:
    """Build the five behavior feature columns from `last_event`, `event_count` and `day_count`."""
    days_since = elapsed_days(col("last_event"), cutoff)
    event_count = col("event_count")
    day_count = col("day_count")
    measures = [
        days_since,
        event_count,
        day_count,
        event_count / day_count,
        (days_since <= ACTIVE_LATE_DAYS).cast("int"),
    ]
    return [
        measure.alias(name)
        for name, measure in zip(behavior_feature_names(prefix), measures)
    ]


def _filter_valid_events(
    events: DataFrame, cutoff: datetime, member_col: str, time_col: str
) -> DataFrame:
    normalized = events.select(
        col(member_col).alias("member_id"),
        col(time_col).cast("timestamp_ntz").alias("time"),
    )
    return filter_before_cutoff(normalized, cutoff, "time").filter(
        "member_id IS NOT NULL"
    )


def day_period() -> Column:
    """Return the index of the 64-day bucket that contains `time`."""
    return expr("shiftright(unix_date(date(time)), 6)")


def period_aggregates() -> list[Column]:
    """Return aggregates of a member's events in one `day_period`. All are null if every `time` is null.

    Active days are stored as a 64-bit bitmap. Bitmaps support partial aggregation before the shuffle, so the distinct
    day count is exact and even a heavily skewed member produces only a row or two per task.
    """
    return [
        F.max("time").alias("last_event"),
        expr("nullif(count(time), 0) AS events"),
        expr("bit_or(shiftleft(1L, unix_date(date(time)) & 63)) AS day_bits"),
    ]


def member_aggregates(among: str = "true") -> list[Column]:
    """Roll up `period_aggregates` rows matching the SQL predicate `among` into the inputs of `behavior_columns`."""
    agg_exprs = {
        "last_event": "max(last_event)",
        "event_count": "sum(events)",
        "day_count": "sum(bit_count(day_bits))",
    }
    return [
        expr(f"{agg_expr} FILTER (WHERE {among}) AS {name}")
        for name, agg_expr in agg_exprs.items()
    ]


def behavior_features(
    events: DataFrame,
    cutoff: datetime = CUTOFF,
    member_col: str = "member_id",
    time_col: str = "timestamp",
    prefix: str = "",
) -> DataFrame:
    """Return one row of behavior features per member with an event before the cutoff."""
    periods = _filter_valid_events(events, cutoff, member_col, time_col).groupBy(
        "member_id", day_period()
    )
    members = (
        periods.agg(*period_aggregates()).groupBy("member_id").agg(*member_aggregates())
    )
    return members.select(
        "member_id", *behavior_columns(timestamp_ntz_literal(cutoff), prefix)
    )


def behavior_history(
    events: DataFrame,
    first_cutoff: date,
    last_cutoff: date,
    member_col: str = "member_id",
    time_col: str = "timestamp",
    prefix: str = "",
) -> DataFrame:
    """Compute point-in-time behavior features as of each midnight in a date range, in one pass over the events.

    Events are first aggregated to one row per member and day. Each day's running totals are then forward-filled to
    every midnight until the member's next active day.
    """
    daily_activity = (
        _filter_valid_events(
            events, datetime.combine(last_cutoff, time()), member_col, time_col
        )
        .groupBy("member_id", to_date("time").alias("day"))
        .agg(F.max("time").alias("last_event"), count("*").alias("events"))
    )
    member_window = Window.partitionBy("member_id").orderBy("day")
    validity_ranges = daily_activity.select(
        "member_id",
        "last_event",
        F.sum("events")
        .over(member_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("event_count"),
        row_number().over(member_window).cast("bigint").alias("day_count"),
        greatest(date_add("day", 1), lit(first_cutoff)).alias("holds_from"),
        coalesce(lead("day").over(member_window), lit(last_cutoff)).alias(
            "holds_until"
        ),
    )
    return (
        validity_ranges.filter("holds_from <= holds_until")
        .withColumn("cutoff_date", explode(sequence("holds_from", "holds_until")))
        .select(
            "member_id", "cutoff_date", *behavior_columns(col("cutoff_date"), prefix)
        )
    )


def activity_aggregates(time_col: str = "timestamp") -> list[Column]:
    """Return aggregates for the per-member state needed to merge new events, including late-arriving ones.

    The size of `active_days` is bounded by the number of calendar days, not the number of events.
    """
    return [
        F.max(time_col).alias("last_event"),
        count("*").alias("event_count"),
        collect_set(to_date(time_col)).alias("active_days"),
    ]


def with_behavior(activity: DataFrame, cutoff: datetime, prefix: str) -> DataFrame:
    """Add the behavior features to rows produced by `activity_aggregates`."""
    with_day_count = activity.withColumn(
        "day_count", size("active_days").cast("bigint")
    )
    return with_day_count.select(
        *activity.columns, *behavior_columns(timestamp_ntz_literal(cutoff), prefix)
    )


def activity_schema(prefix: str) -> str:
    """Return the DDL schema of a stored member activity table, including the `with_behavior` features."""
    types = ("bigint", "bigint", "bigint", "double", "int")
    features = ", ".join(
        f"{name} {data_type}"
        for name, data_type in zip(behavior_feature_names(prefix), types)
    )
    return f"member_id bigint, last_event timestamp_ntz, event_count bigint, active_days array<date>, {features}"
