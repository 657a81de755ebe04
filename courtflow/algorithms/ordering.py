"""Order-dependent operations for groups too large for one task: indexes, ranks, lags and streaks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtflow.algorithms.joins import join_summary
from courtflow.functions.numeric import flag
from courtflow.sources.scratch import materialize

# Number of low bits that ``monotonically_increasing_id`` uses for the row number within a partition.
_ROW_BITS = 33


def with_global_index(df: DataFrame, order_col: str, output_col: str) -> DataFrame:
    """Add a zero-based global index ordered by ``order_col``, without shuffling to a single partition.

    Rows are numbered within range partitions, then offset by the sizes of the preceding partitions. The
    numbering is materialized first, because range bounds are sampled and could change on recomputation.
    """
    numbered = materialize(
        df.orderBy(order_col).withColumn("_id", F.monotonically_increasing_id())
    )
    numbered = numbered.withColumn("_range", F.shiftright("_id", _ROW_BITS))
    # One row per shuffle partition, regardless of input size.
    offsets = numbered.groupBy("_range").count()
    offsets = offsets.select(
        "_range",
        (F.sum("count").over(Window.orderBy("_range")) - F.col("count")).alias(
            "_offset"
        ),
    )
    index = F.col("_offset") + F.col("_id").bitwiseAND(2**_ROW_BITS - 1)
    return numbered.join(F.broadcast(offsets), "_range").select(
        *df.columns, index.alias(output_col)
    )


def with_count_rank(
    df: DataFrame, group_col: str, count_col: str, output_col: str
) -> DataFrame:
    """Rank rows within each group by descending count; ties share a rank.

    Each window partition holds only a group's distinct counts, at most sqrt(2N) rows for N events.
    """
    df = materialize(df)
    preceding = (
        Window.partitionBy(group_col)
        .orderBy(F.desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        df.groupBy(group_col, count_col)
        .agg(F.count("*").alias("_ties"))
        .select(
            group_col,
            count_col,
            (F.zeroifnull(F.sum("_ties").over(preceding)) + 1)
            .cast("int")
            .alias(output_col),
        )
    )
    return join_summary(df, ranks, [group_col, count_col]).select(
        *df.columns, output_col
    )


def with_previous_value(
    df: DataFrame, group_col: str, value_col: str, chunk: Column, output_col: str
) -> DataFrame:
    """Return each group's distinct values, except the minimum, with the previous value in ``output_col``.

    ``chunk`` must be non-decreasing in the value. The lag is computed within each chunk, then across
    chunk boundaries using one summary row per chunk.
    """
    values = df.select(group_col, value_col).distinct().withColumn("_chunk", chunk)
    within_chunks = values.select(
        group_col,
        value_col,
        F.lag(value_col)
        .over(Window.partitionBy(group_col, "_chunk").orderBy(value_col))
        .alias(output_col),
    )
    across_chunks = (
        values.groupBy(group_col, "_chunk")
        .agg(F.min(value_col).alias("_first"), F.max(value_col).alias("_last"))
        .select(
            group_col,
            F.col("_first").alias(value_col),
            F.lag("_last")
            .over(Window.partitionBy(group_col).orderBy("_chunk"))
            .alias(output_col),
        )
    )
    return within_chunks.unionByName(across_chunks).filter(
        F.col(output_col).isNotNull()
    )


def longest_streak(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    is_hit: Column,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each group's longest ``streak`` of consecutive rows matching ``is_hit``, and the sums of ``sum_cols``.

    ``order_cols`` lists the sort columns from coarse to fine. Levels are aggregated one at a time, finest
    first, so a window partition holds only rows that share all coarser columns. Each segment is
    summarised by its hit count, the hit counts before its first and last miss, and its longest streak.
    """
    miss_at_start = F.when(flag(is_hit) == 0, 0)
    segments = df.select(
        group_col,
        *order_cols,
        *sum_cols,
        flag(is_hit).alias("_hits"),
        miss_at_start.alias("_first_miss"),
        miss_at_start.alias("_last_miss"),
        F.lit(0).alias("streak"),
    )
    for level in reversed(range(len(order_cols))):
        segments = _merge_segments(
            segments, [group_col, *order_cols[:level]], order_cols[level], sum_cols
        )
    return segments.select(group_col, *sum_cols, "streak")


def _merge_segments(
    segments: DataFrame, keys: list[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.col("_offset")
    first_miss = offset + F.col("_first_miss")
    last_miss = offset + F.col("_last_miss")
    boundary_streak = F.coalesce(first_miss, offset + F.col("_hits")) - F.zeroifnull(
        F.max(last_miss).over(preceding)
    )
    return (
        segments.withColumn("_offset", F.zeroifnull(F.sum("_hits").over(preceding)))
        .withColumn("streak", F.greatest("streak", boundary_streak))
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in (*sum_cols, "_hits")),
            F.min(first_miss).alias("_first_miss"),
            F.max(last_miss).alias("_last_miss"),
            F.max("streak").alias("streak"),
        )
    )
