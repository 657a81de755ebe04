"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter, and the
edge count never increases. Neighbourhoods are aggregated with ``min`` and never collected.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtflow.algorithms.joins import join_summary
from courtflow.sources.scratch import IterationCheckpoint


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each non-isolated ``node`` and its ``component``, identified by the component's minimum node."""
    checkpoint = IterationCheckpoint()
    pairs = input_edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges, _ = checkpoint.advance(
        pairs.filter("high > low").distinct(), edges=F.count("*")
    )
    steps = cycle((_large_star, _small_star))
    unchanged_steps = 0
    # Converged once neither step changes an edge: every component is then a star around its minimum node.
    while unchanged_steps < 2:
        updated_edges = (
            next(steps)(edges)
            .groupBy("high", "low")
            .agg(F.bool_or("moved").alias("moved"))
        )
        edges, metrics = checkpoint.advance(updated_edges, moved=F.count_if("moved"))
        unchanged_steps = 0 if metrics["moved"] else unchanged_steps + 1
    members = edges.select(
        F.explode(F.array("high", "low")).alias("node"), F.col("low").alias("component")
    )
    return members.distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour, if that is smaller than the node."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_summary(edges, min_neighbours, "low", "left").select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    is_moved = F.col("low") != F.col("least")
    return join_summary(edges, _min_neighbours(edges), "high").select(
        F.when(is_moved, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("least").alias("low"),
        is_moved.alias("moved"),
    )
