"""Histograms and exact Gaussian kernel density estimates (KDE)."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    stddev_samp,
)

from holdfast.functions.columns import literal_array
from holdfast.functions.numeric import is_finite
from holdfast.operators.profiling import feature_name, unpivot

HISTOGRAM_BINS = 50
CURVE_POINTS = 200

# Beyond this many bandwidths the kernel underflows to 0 in double precision, so skipping those points is lossless.
KERNEL_SUPPORT_RADIUS = 39

_GRID_TYPE = "struct<start: double, step: double, bandwidth: double, size: bigint>"


def histogram(df: DataFrame, value_col: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count finite values in equal-width bins between their minimum and maximum, including empty bins.

    The last bin includes the maximum. If all values are equal, the range is extended by 0.5 on each side.
    """
    df = df.filter(is_finite(value_col))
    low, high = df.agg(F.min(value_col), F.max(value_col)).first()
    all_bins_df = df.sparkSession.range(
        1, 1 + (0 if low is None else bins), numPartitions=1
    )
    if low == high:
        low = (low or 0.0) - 0.5
        high = (high or 0.0) + 0.5

    assigned_bin = least(
        floor((col(value_col) - low) * bins / (high - low)) + 1, lit(bins)
    )
    binned_df = (
        df.select(assigned_bin, lit(1))
        .union(all_bins_df.select("id", lit(0)))
        .toDF("bin", "members")
    )
    bin_number = col("bin")
    return (
        binned_df.groupBy("bin")
        .agg(F.sum("members").alias("members"))
        .select(
            bin_number.cast("int"),
            ((bin_number - 1) * (high - low) / bins + low).alias("bin_start"),
            (bin_number * (high - low) / bins + low).alias("bin_end"),
            "members",
        )
    )


def _density_curves(
    df: DataFrame, curves: int, margin: float, points: int
) -> DataFrame:
    """Compute a KDE of `value` for each `curve` (an index below `curves`), using Scott's rule for the bandwidth.

    Each grid extends `margin` bandwidths beyond the data. Duplicate values are evaluated once, and each task
    pre-aggregates by grid point, so the final shuffle is at most `curves * points` rows per task. A curve whose
    values are all equal produces no rows.
    """
    stats_df = df.groupBy("curve").agg(
        F.min("value"), F.max("value"), stddev_samp("value"), count("*")
    )
    grids = [None] * curves
    for curve, low, high, stddev, sample_size in stats_df.collect():
        if low < high:
            bandwidth = stddev * sample_size**-0.2
            step = (high - low + 2 * margin * bandwidth) / (points - 1)
            grids[curve] = {
                "start": low - margin * bandwidth,
                "step": step,
                "bandwidth": bandwidth,
                "size": sample_size,
            }
    grid = literal_array(grids, _GRID_TYPE)[col("curve")]

    # The distinct values are small but expensive to process, so fix the partition count to stop AQE coalescing them.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    value_counts_df = (
        df.groupBy("curve", "value")
        .count()
        .repartition(num_partitions, "curve", "value")
    )
    support_points = sequence(
        expr(
            f"int(greatest(floor((value - {KERNEL_SUPPORT_RADIUS} * bandwidth - start) / step), 0))"
        ),
        expr(
            f"int(least(ceil((value + {KERNEL_SUPPORT_RADIUS} * bandwidth - start) / step), {points - 1}))"
        ),
    )
    kernels_df = (
        value_counts_df.select("*", grid.alias("grid"))
        .select("curve", "value", "count", "grid.*")
        .filter("step > 0")
        .withColumn("point", explode(support_points))
        .withColumn("z", expr("(start + point * step - value) / bandwidth"))
        .selectExpr("curve", "point", "count * exp(-0.5D * z * z) AS mass")
    )
    all_points_df = df.sparkSession.range(curves * points, numPartitions=1).selectExpr(
        f"int(id DIV {points}) AS curve", f"int(id % {points}) AS point", "0D AS mass"
    )
    kernel_sums_df = (
        kernels_df.union(all_points_df)
        .groupBy("curve", "point")
        .agg(F.sum("mass").alias("mass"))
    )
    normalizer = expr("grid.size * grid.bandwidth") * math.sqrt(2 * math.pi)
    return (
        kernel_sums_df.withColumn("grid", grid)
        .filter("grid.step > 0")
        .withColumns(
            {
                "x": expr("grid.start + point * grid.step"),
                "density": col("mass") / normalizer,
            }
        )
    )


def histogram_overlay(
    df: DataFrame,
    value_col: str,
    bins: int = HISTOGRAM_BINS,
    points: int = CURVE_POINTS,
) -> DataFrame:
    """Compute a KDE over the range of the finite values. `scaled_count` is the density scaled to histogram counts."""
    values_df = df.filter(is_finite(value_col)).select(
        lit(0).alias("curve"), col(value_col).alias("value")
    )
    return _density_curves(values_df, curves=1, margin=0, points=points).selectExpr(
        "point",
        "x",
        "density",
        f"density * grid.size * grid.step * {points - 1} / {bins} AS scaled_count",
    )


def class_densities(
    df: DataFrame,
    features: Sequence[str],
    target_col: str = "churn",
    points: int = CURVE_POINTS,
) -> DataFrame:
    """Compute a KDE per feature and class, each normalised separately and extending three bandwidths beyond its data."""
    label = col(target_col)
    unpivoted_df = unpivot(df.filter(label.isin(0, 1)), features, [target_col])
    values_df = unpivoted_df.select(
        (col("index") * 2 + label.cast("int")).alias("curve"), "value"
    )
    densities_df = _density_curves(
        values_df, curves=2 * len(features), margin=3, points=points
    )
    return densities_df.withColumn("index", expr("int(curve DIV 2)")).select(
        feature_name(features),
        (col("curve") % 2).alias(target_col),
        "point",
        "x",
        "density",
    )
