"""Build a call list from uplift scores. Members with a null or non-finite score are excluded.

The marginal profit of a call is `value * uplift - cost`, which is non-increasing with rank. Profit therefore first
peaks at the last member with a positive marginal profit, so the optimal list size is a count and needs no sort.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
)

from holdfast.defaults import COST_PER_CALL, COST_SCENARIOS, MEMBER_VALUE
from holdfast.functions.columns import literal_array
from holdfast.functions.numeric import is_finite, sum_or_zero
from holdfast.operators.ordering import with_rank, with_running_sums

# Members above this uplift are "persuadables" (a call helps); those below its negative are "sleeping dogs" (it harms).
UPLIFT_SEGMENT_THRESHOLD = 0.05


@dataclass(frozen=True)
class Economics:
    """The cost of a call and the value of a retained member, in the same currency."""

    cost_per_call: float = COST_PER_CALL
    member_value: float = MEMBER_VALUE

    def __post_init__(self):
        if not self.member_value > 0:
            raise ValueError("A saved member must be worth more than nothing.")

    def revenue(self) -> Column:
        """Return the expected revenue from calling a member."""
        return col("uplift_score") * self.member_value

    def is_worth_calling(self) -> Column:
        """Return whether the expected revenue exceeds the cost of the call. Break-even members are excluded."""
        return self.revenue() > self.cost_per_call

    def list_size(self) -> Column:
        """Return an aggregate expression for the smallest number of calls that maximizes profit."""
        return count_if(self.is_worth_calling())

    def list_profit(self) -> Column:
        """Return an aggregate expression for the maximum profit."""
        return sum_or_zero(
            when(self.is_worth_calling(), self.revenue() - self.cost_per_call)
        )


def _filter_finite_scores(scores_df: DataFrame) -> DataFrame:
    """Keep only finite scores. Spark orders NaN above all numbers, which would rank an unscored member first."""
    return scores_df.filter(is_finite("uplift_score"))


def call_order() -> list[Column]:
    """Return the sort order for calls: descending uplift, with ties broken by ascending member ID."""
    return [desc("uplift_score"), asc("member_id")]


def rank_members(scores_df: DataFrame) -> DataFrame:
    """Return each member's `uplift_score` and 1-based `rank`."""
    return with_rank(
        _filter_finite_scores(scores_df).select("member_id", "uplift_score"),
        call_order(),
    )


def call_list(scores_df: DataFrame, economics: Economics = Economics()) -> DataFrame:
    """Return the ranked members up to the first profit peak. Filters first, so only those members are sorted."""
    return rank_members(scores_df.filter(economics.is_worth_calling()))


def best_list_size(
    scores_df: DataFrame, economics: Economics = Economics()
) -> DataFrame:
    """Return one row with `best_n` and `peak_profit`, both 0 if no call is profitable."""
    return _filter_finite_scores(scores_df).agg(
        economics.list_size().alias("best_n"),
        economics.list_profit().alias("peak_profit"),
    )


def cost_sensitivity(
    scores_df: DataFrame,
    costs: Sequence[float] = COST_SCENARIOS,
    member_value: float = MEMBER_VALUE,
) -> DataFrame:
    """Compute `best_n` and `peak_profit` for each `cost_per_call` in a single pass."""
    scenarios = [
        struct(
            lit(economics.cost_per_call).alias("cost_per_call"),
            economics.list_size().alias("best_n"),
            economics.list_profit().alias("peak_profit"),
        )
        for economics in (Economics(cost, member_value) for cost in costs)
    ]
    return (
        _filter_finite_scores(scores_df)
        .agg(array(*scenarios).alias("scenarios"))
        .select(inline("scenarios"))
    )


def profit_curve(scores_df: DataFrame, economics: Economics = Economics()) -> DataFrame:
    """Compute the cumulative revenue, cost and profit at each rank, and flag the first profit peak."""
    ranked_df = with_running_sums(
        _filter_finite_scores(scores_df).select("member_id", "uplift_score"),
        call_order(),
        running={"rank": lit(1), "cumulative_revenue": economics.revenue()},
        totals={"best_n": economics.is_worth_calling().cast("int")},
    )
    cumulative_cost = col("rank") * float(economics.cost_per_call)
    return ranked_df.select(
        "member_id",
        "uplift_score",
        "rank",
        economics.revenue().alias("expected_revenue"),
        "cumulative_revenue",
        cumulative_cost.alias("cumulative_cost"),
        (col("cumulative_revenue") - cumulative_cost).alias("roi_profit"),
        expr("rank = best_n AS is_peak"),
    )


def scenario_curves(
    curve_df: DataFrame, costs: Sequence[float] = COST_SCENARIOS
) -> DataFrame:
    """Compute the profit at each rank for each cost. Rank and revenue do not depend on cost, so one curve is reused."""
    scenarios_df = curve_df.withColumn("cost_per_call", explode(lit(list(costs))))
    return scenarios_df.selectExpr(
        "cost_per_call",
        "rank",
        "cumulative_revenue - rank * cost_per_call AS roi_profit",
    )


def uplift_segments(
    scores_df: DataFrame, threshold: float = UPLIFT_SEGMENT_THRESHOLD
) -> DataFrame:
    """Return one row with the counts of all `members`, `persuadables` and `sleeping_dogs`."""
    uplift = col("uplift_score")
    return _filter_finite_scores(scores_df).agg(
        count("*").alias("members"),
        count_if(uplift > threshold).alias("persuadables"),
        count_if(uplift < -threshold).alias("sleeping_dogs"),
    )


def capacity_cutoffs(
    scores_df: DataFrame,
    percents: Sequence[int] = (1, 5, 10, 20, 50),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute the score cutoff for calling each top percentage of members, with a relative rank error of 1 / `accuracy`."""
    cutoffs = percentile_approx(
        "uplift_score", [1 - percent / 100 for percent in percents], accuracy
    )
    cutoffs_df = _filter_finite_scores(scores_df).agg(
        count("*").alias("members"), cutoffs.alias("cutoffs")
    )
    by_capacity = explode(map_from_arrays(literal_array(percents, "int"), "cutoffs"))
    return cutoffs_df.select(
        "members", by_capacity.alias("capacity_percent", "cutoff_score")
    ).select("capacity_percent", "members", "cutoff_score")
