"""Data quality and leakage checks for the model's input tables."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, expr, isnull, lit, when

from holdfast.defaults import CUTOFF, WINDOW_DAYS
from holdfast.functions.columns import fingerprint
from holdfast.functions.numeric import sum_or_zero
from holdfast.functions.times import timestamp_ntz_literal
from holdfast.operators.claims import claim_features
from holdfast.operators.pages import PageCatalog, favorite_page_order, page_visit_counts
from holdfast.sources.schemas import DELIVERY_SCHEMAS, EVENT_TIME_COLUMNS, check_schema
from holdfast.sources.tables import MemberTables


def _build_rule_results(
    df: DataFrame,
    table_name: str,
    failure_counts: Mapping[str, Column],
    total_rows: Column,
) -> DataFrame:
    counts_df = df.agg(
        total_rows.alias("total_rows"),
        *[count.alias(rule) for rule, count in failure_counts.items()],
    )
    results_df = counts_df.unpivot(
        "total_rows", list(failure_counts), "rule", "failed_rows"
    )
    return results_df.select(
        lit(table_name).alias("table_name"), "rule", "failed_rows", "total_rows"
    )


def _check_member_rules(members_df: DataFrame, cutoff: datetime) -> DataFrame:
    failure_counts = {
        "null_signup": count_if(isnull("signup_date")),
        "future_signup": count_if(col("signup_date") > lit(cutoff.date())),
        "bad_churn": expr("count(*) - count_if(churn IN (0, 1))"),
        "bad_outreach": expr("count(*) - count_if(outreach IN (0, 1))"),
    }
    return _build_rule_results(members_df, "churn_labels", failure_counts, F.count("*"))


def _check_event_rules(
    events_df: DataFrame,
    table_name: str,
    members_df: DataFrame,
    cutoff: datetime,
    window_days: int,
) -> DataFrame:
    """Evaluate all rules in one scan, aggregating per distinct event and then per member before joining to members."""
    event_time = col(EVENT_TIME_COLUMNS[table_name])
    row_rules = {
        "null_member": isnull("member_id"),
        "null_time": event_time.isNull(),
        "before_window": event_time
        < timestamp_ntz_literal(cutoff - timedelta(days=window_days)),
        "after_window": event_time >= timestamp_ntz_literal(cutoff),
        "late": datediff("load_date", event_time.cast("date")) > 1,
    }
    if table_name == "app_usage":
        row_rules["bad_event_type"] = ~col("event_type").eqNullSafe("session")

    per_event_df = events_df.groupBy(
        "member_id", fingerprint(*DELIVERY_SCHEMAS[table_name].names)
    ).agg(
        F.count("*").alias("copies"),
        *[
            count_if(is_violation).alias(rule)
            for rule, is_violation in row_rules.items()
        ],
    )
    per_member_df = per_event_df.groupBy("member_id").agg(
        expr("sum(copies - 1) AS repeated"),
        *[expr(f"sum({name}) AS {name}") for name in ("copies", *row_rules)],
    )
    joined_df = per_member_df.join(
        members_df.select("member_id", lit(True).alias("is_known")), "member_id", "left"
    )
    failure_counts = {rule: sum_or_zero(rule) for rule in (*row_rules, "repeated")}
    failure_counts["unknown_member"] = sum_or_zero(
        expr("if(member_id IS NOT NULL AND is_known IS NULL, copies, 0)")
    )
    return _build_rule_results(
        joined_df, table_name, failure_counts, sum_or_zero("copies")
    )


def quality_report(
    tables: MemberTables, cutoff: datetime = CUTOFF, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Count the rows of each table that fail each rule. Raises if a table does not match its declared schema.

    Events are checked for null or unknown member IDs, null or out-of-window timestamps, arrival more than a day late,
    and duplicates. Members are checked for null or future signup dates and for labels other than 0 and 1.
    """
    for name, df in {"churn_labels": tables.churn_labels, **tables.events()}.items():
        check_schema(df, name)
    members_df = tables.churn_labels
    reports = [
        _check_event_rules(events_df, name, members_df, cutoff, window_days)
        for name, events_df in tables.events().items()
    ]
    return reduce(
        DataFrame.unionByName, reports, _check_member_rules(members_df, cutoff)
    )


def leakage_audit(
    members_df: DataFrame,
    visits_df: DataFrame,
    claims_df: DataFrame,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Return members with visits or claims on or after the cutoff, flagging whether those rows change their features.

    The favorite page and maximum severity are computed with and without future rows in the same pass. Rows with a
    null date do not count as future.
    """
    future_visits = count_if(col("timestamp") >= timestamp_ntz_literal(cutoff)).alias(
        "future_visits"
    )
    counts_df = PageCatalog.build(visits_df).attach(
        page_visit_counts(visits_df, future_visits), "page_key", "page_order"
    )
    past_favorite = favorite_page_order(expr("visit_count - future_visits"))
    is_same_favorite = favorite_page_order(col("visit_count")).eqNullSafe(past_favorite)
    visit_leakage_df = counts_df.groupBy("member_id").agg(
        F.sum("future_visits").alias("future_visits"),
        (~is_same_favorite).cast("int").alias("favorite_changes"),
    )

    is_future = (col("diagnosis_date") >= timestamp_ntz_literal(cutoff)).eqNullSafe(
        True
    )
    is_same_severity = F.max("severity").eqNullSafe(
        F.max(when(~is_future, col("severity")))
    )
    claim_leakage_df = claim_features(
        claims_df,
        count_if(is_future).alias("future_claims"),
        (~is_same_severity).cast("int").alias("severity_changes"),
    )
    return (
        members_df.join(
            visit_leakage_df.filter("future_visits > 0"), "member_id", "left"
        )
        .join(claim_leakage_df.filter("future_claims > 0"), "member_id", "left")
        .filter("future_visits > 0 OR future_claims > 0")
        .select(
            "member_id",
            "future_visits",
            "future_claims",
            "favorite_changes",
            "severity_changes",
        )
        .fillna(0)
    )
