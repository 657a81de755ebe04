"""Join per-key aggregates back to rows whose join key may be skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    join_keys: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a per-key summary, letting Spark broadcast it if small or split skewed partitions otherwise.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    A summary that was just grouped by the join key needs no shuffle, so a plain join would send
    all rows of a hot key to one task. The rebalance hint forces that shuffle.
    """
    return df.join(summary.hint("rebalance"), join_keys, how)
