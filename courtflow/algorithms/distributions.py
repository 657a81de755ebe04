"""Histograms and kernel density estimates for one or more samples.

Each sample is first aggregated to value counts. Scores and seconds have low cardinality, so the
cost of everything after that aggregation is independent of the sample size.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtflow.sources.scratch import materialize

# Densities below this are rounding noise in the far tails, and are reported as 0.
DENSITY_FLOOR = 1e-12


def histogram(
    df: DataFrame, value_col: str, bins: int, by: str | None = None
) -> DataFrame:
    """Compute ``count`` and ``density`` for equal-width bins from minimum to maximum, including empty bins.

    Bins are left-closed, and the last bin also includes the maximum. A constant sample has a
    single bin with null density.
    """
    counts, sample_stats = _summarize(df, value_col, by)
    min_value = F.col("low")
    value_range = F.col("high") - F.col("low")
    # Multiply before dividing so that rounding cannot put an integer in the wrong bin.
    bin_index = F.zeroifnull(
        F.floor(F.try_divide((F.col("value") - min_value) * bins, value_range))
    )
    bin_counts = (
        counts.join(sample_stats, "sample")
        .groupBy("sample", F.least(bin_index, F.lit(bins - 1)).cast("int").alias("bin"))
        .agg(F.sum("count").alias("count"))
    )
    return (
        sample_stats.withColumn("bin", _explode_grid(bins))
        .join(bin_counts, ["sample", "bin"], "left")
        .fillna({"count": 0})
        .select(
            *_group_columns(by),
            "bin",
            (min_value + F.col("bin") * value_range / bins).alias("bin_start"),
            (min_value + (F.col("bin") + 1) * value_range / bins).alias("bin_end"),
            "count",
            F.try_divide(F.col("count") * bins, F.col("size") * value_range).alias(
                "density"
            ),
        )
    )


def kernel_density(
    df: DataFrame, value_col: str, num_points: int = 1000, by: str | None = None
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth at evenly spaced points from minimum to maximum.

    A constant sample has a single point with null density.
    """
    counts, sample_stats = _summarize(df, value_col, by)
    size = F.col("size")
    bandwidth = F.col("bandwidth")
    scott_bandwidth = F.when(
        F.col("high") > F.col("low"), F.col("deviation") * F.pow(size, -0.2)
    )
    x = F.col("low") + F.col("point_no") * (F.col("high") - F.col("low")) / (
        num_points - 1
    )
    distance = (F.col("x") - F.col("value")) / bandwidth
    kernel = F.exp(-distance * distance / 2) / (bandwidth * math.sqrt(2 * math.pi))
    density = F.sum(kernel * F.col("count") / size)
    return (
        counts.join(sample_stats.withColumn("bandwidth", scott_bandwidth), "sample")
        .withColumn("point_no", _explode_grid(num_points))
        .withColumn("x", x)
        .groupBy(*_group_columns(by), "point_no", "x")
        .agg(F.when(density < DENSITY_FLOOR, 0.0).otherwise(density).alias("density"))
    )


def _summarize(
    df: DataFrame, value_col: str, by: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return each sample's non-null value counts and summary statistics (size, range, standard deviation)."""
    sample_key = F.struct(by) if by else F.lit(value_col)
    counts = materialize(
        df.groupBy(
            sample_key.alias("sample"), F.col(value_col).cast("double").alias("value")
        )
        .count()
        .dropna()
    )
    size = F.sum("count")
    total, sum_squares = (
        F.sum(F.col("count") * F.pow("value", power)) for power in (1, 2)
    )
    sample_stats = counts.groupBy("sample").agg(
        size.alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sqrt(F.try_divide(sum_squares - total * total / size, size - 1)).alias(
            "deviation"
        ),
    )
    return counts, sample_stats


def _explode_grid(grid_size: int) -> Column:
    last_index = F.when(F.col("high") > F.col("low"), grid_size - 1).otherwise(0)
    return F.explode(F.sequence(F.lit(0), last_index))


def _group_columns(by: str | None) -> list[Column]:
    return [F.col("sample").getField(by).alias(by)] if by else []
