"""Queries that rank pilot members by uplift and size the call list."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import density, targeting
from holdfast.plans.outreach import export_call_list, run_list_sizing
from holdfast.queries.inputs import PILOT_UPLIFT_SQL, pilot_uplift
from holdfast.sources.workspace import scratch_folder


def uplift_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all scored members by uplift to determine the call order."""
    return targeting.rank_members(pilot_uplift(spark, data_dir))


UPLIFT_RANK_SQL = f"SELECT member_id, uplift_score, rank FROM ({PILOT_UPLIFT_SQL})"


def outreach_list_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the members who are profitable to call as a ranked CSV and read it back."""
    return export_call_list(
        pilot_uplift(spark, data_dir), scratch_folder(spark, "call-list")
    ).rows


CALL_LIST_SQL = f"{UPLIFT_RANK_SQL} WHERE 100 * uplift_score > 5"


def profit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projected profit for every list size, flagging the first maximum."""
    return targeting.profit_curve(pilot_uplift(spark, data_dir))


PROFIT_CURVE_SQL = f"""
SELECT member_id, uplift_score, rank, 100 * uplift_score AS expected_revenue,
       sum(100 * uplift_score) OVER (ORDER BY rank) AS cumulative_revenue, 5::DOUBLE * rank AS cumulative_cost,
       sum(100 * uplift_score) OVER (ORDER BY rank) - 5 * rank AS roi_profit,
       rank = count(*) FILTER (100 * uplift_score > 5) OVER () AS is_peak
FROM ({PILOT_UPLIFT_SQL})
"""


def optimal_outreach_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optimal list size and its profit at the default cost per call."""
    return targeting.best_list_size(pilot_uplift(spark, data_dir))


BEST_LIST_SIZE_SQL = f"""
SELECT coalesce(max(rank) FILTER (is_peak), 0) AS best_n, greatest(max(roi_profit), 0) AS peak_profit
FROM ({PROFIT_CURVE_SQL})
"""


def cost_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optimal list size and its profit for five cost scenarios. Also writes the five profit curves."""
    return run_list_sizing(
        pilot_uplift(spark, data_dir), scratch_folder(spark, "sizing")
    )


COST_SENSITIVITY_SQL = f"""
WITH scores AS ({PILOT_UPLIFT_SQL})
SELECT cost AS cost_per_call, (SELECT count(*) FROM scores WHERE 100 * uplift_score > cost) AS best_n,
       (SELECT coalesce(sum(greatest(100 * uplift_score - cost, 0)), 0) FROM scores) AS peak_profit
FROM (SELECT unnest([0, 1, 5, 10, 20]) AS cost)
"""


def approx_outreach_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate score thresholds for five call capacities, without ranking the members."""
    return targeting.capacity_cutoffs(pilot_uplift(spark, data_dir))


def uplift_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members with clearly positive uplift (persuadables) and clearly negative uplift (sleeping dogs)."""
    return targeting.uplift_segments(pilot_uplift(spark, data_dir))


UPLIFT_SEGMENTS_SQL = f"""
SELECT count(*) AS members, count(*) FILTER (uplift_score > 0.05) AS persuadables,
       count(*) FILTER (uplift_score < -0.05) AS sleeping_dogs
FROM ({PILOT_UPLIFT_SQL})
"""


def uplift_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of predicted uplift with 50 equal-width bins."""
    return density.histogram(pilot_uplift(spark, data_dir), "uplift_score")


UPLIFT_HISTOGRAM_SQL = f"""
WITH ranged AS (
    SELECT uplift_score, least - if(least = most, 0.5, 0) AS lo, most + if(least = most, 0.5, 0) AS hi
    FROM (SELECT uplift_score, min(uplift_score) OVER () AS least, max(uplift_score) OVER () AS most
          FROM ({PILOT_UPLIFT_SQL}))
)
SELECT bin::INT AS bin, lo + (bin - 1) * (hi - lo) / 50 AS bin_start, lo + bin * (hi - lo) / 50 AS bin_end,
       count(*) FILTER (bin = least(floor(50 * (uplift_score - lo) / (hi - lo)) + 1, 50)) AS members
FROM (SELECT *, unnest(range(1, 51)) AS bin FROM ranged) GROUP BY ALL
"""


def uplift_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a kernel density estimate of predicted uplift, scaled to overlay its histogram."""
    return density.histogram_overlay(pilot_uplift(spark, data_dir), "uplift_score")


UPLIFT_DENSITY_SQL = f"""
WITH spread AS (
    SELECT uplift_score, min(uplift_score) OVER () AS lo, max(uplift_score) OVER () AS hi,
           stddev_samp(uplift_score) OVER () * pow(count(*) OVER (), -0.2) AS h
    FROM ({PILOT_UPLIFT_SQL})
), grid AS (
    SELECT *, lo + point * (hi - lo) / 199 AS x FROM (SELECT *, unnest(range(200)) AS point FROM spread WHERE lo < hi)
)
SELECT point::INT AS point, x, avg(exp(-0.5 * ((x - uplift_score) / h) ** 2) / (h * sqrt(2 * pi()))) AS density,
       density * count(*) * (hi - lo) / 50 AS scaled_count
FROM grid GROUP BY point, x, lo, hi
"""
