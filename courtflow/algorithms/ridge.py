"""Sparse ridge regression with distributed observations and coefficients.

Each team has one or two unknowns and the team count grows with the data, so the solution vector is never
collected. The normal equations are solved by conjugate gradients with a diagonal preconditioner, using
the Chronopoulos and Gear (1989) variant, which needs one join and one aggregation per iteration.

An unknown that co-occurs with most others, such as home advantage, produces a dense matrix column. To
avoid skew, such a column is split into parts and the unknown's state is replicated to each part.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtflow.algorithms.joins import join_summary
from courtflow.sources.scratch import IterationCheckpoint

# Solver state per unknown, excluding the product of the matrix and the preconditioned residual.
_STATE_COLUMNS = (
    "parts",
    "diagonal",
    "value",
    "residual",
    "direction",
    "direction_image",
)
_PARTITION_KEYS = ["unknown", "part"]


def solve_ridge(
    observations: DataFrame,
    target: Column,
    terms: Sequence[tuple[Column, float]],
    penalty: float,
    unpenalised: Sequence[str] = (),
    tolerance: float = 1e-7,
    max_steps: int = 1000,
    part_entries: int = 100_000,
) -> DataFrame:
    """Return the ``value`` of each ``unknown`` that minimises the squared error plus the L2 penalty.

    Each term pairs a string column naming an unknown with its weight. An observation's error is
    its target minus the weighted sum of its unknowns. The solver converges when no residual
    of the normal equations exceeds ``tolerance * penalty``, which leaves errors of about ``tolerance``.
    Matrix columns are split into parts of roughly ``part_entries`` entries.
    """
    equations = _normal_equations(observations, target, terms, penalty, unpenalised)
    # Every iteration joins the matrix on the same keys, so repartition and sort it once up front.
    matrix = (
        _partition_columns(equations, part_entries)
        .repartition(*_PARTITION_KEYS)
        .sortWithinPartitions(*_PARTITION_KEYS)
        .persist()
    )
    try:
        return _conjugate_gradients(matrix, tolerance * penalty, max_steps)
    finally:
        matrix.unpersist()


def _conjugate_gradients(
    matrix: DataFrame, residual_tolerance: float, max_steps: int
) -> DataFrame:
    state = matrix.filter(F.col("row") == F.col("unknown")).select(
        "unknown",
        "parts",
        F.col("entry").alias("diagonal"),
        F.col("right_side").alias("residual"),
        *(F.lit(0.0).alias(name) for name in ("value", "direction", "direction_image")),
    )
    preconditioned_residual = F.col("residual") / F.col("diagonal")
    checkpoint = IterationCheckpoint()
    norm = alpha = None
    for _ in range(max_steps):
        state, metrics = checkpoint.advance(
            _with_matvec_product(state, matrix, preconditioned_residual),
            norm=F.sum(F.col("residual") * preconditioned_residual),
            curvature=F.sum(F.col("image") * preconditioned_residual),
            worst=F.zeroifnull(F.max(F.abs("residual"))),
        )
        if metrics["worst"] <= residual_tolerance:
            return state.select("unknown", "value")
        beta = metrics["norm"] / norm if norm else 0.0
        norm = metrics["norm"]
        alpha = norm / (metrics["curvature"] - (beta * norm / alpha if alpha else 0.0))
        direction = preconditioned_residual + beta * F.col("direction")
        direction_matvec = F.col("image") + beta * F.col("direction_image")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_image": direction_matvec,
                "value": F.col("value") + alpha * direction,
                "residual": F.col("residual") - alpha * direction_matvec,
            }
        )
    raise RuntimeError(f"Ridge regression did not converge in {max_steps} steps.")


def _normal_equations(
    observations: DataFrame,
    target: Column,
    terms: Sequence[tuple[Column, float]],
    penalty: float,
    unpenalised: Sequence[str],
) -> DataFrame:
    """Return the non-zero entries of the penalised Gram matrix, with the right-hand side on the diagonal entries."""
    products = [
        F.struct(
            row.alias("row"),
            column.alias("unknown"),
            F.lit(float(row_weight * column_weight)).alias("entry"),
            (target * row_weight if row_index == column_index else F.lit(0.0)).alias(
                "right_side"
            ),
        )
        for row_index, (row, row_weight) in enumerate(terms)
        for column_index, (column, column_weight) in enumerate(terms)
    ]
    is_penalised = (F.col("row") == F.col("unknown")) & ~F.col("row").isin(*unpenalised)
    return (
        observations.select(F.inline(F.array(*products)))
        .groupBy("row", "unknown")
        .agg(
            (F.sum("entry") + F.when(is_penalised, penalty).otherwise(0.0)).alias(
                "entry"
            ),
            F.sum("right_side").alias("right_side"),
        )
    )


def _partition_columns(matrix: DataFrame, part_entries: int) -> DataFrame:
    """Salt the matrix entries: add the column's bucket count as ``parts`` and the entry's bucket as ``part``."""
    part_counts = matrix.groupBy("unknown").agg(
        F.ceil(F.count("*") / part_entries).alias("parts")
    )
    return join_summary(matrix, part_counts, "unknown").withColumn(
        "part", F.pmod(F.xxhash64("row"), "parts")
    )


def _with_matvec_product(
    state: DataFrame, matrix: DataFrame, vector: Column
) -> DataFrame:
    """Add the matrix-vector product as ``image``. Diagonal entries carry the state through the aggregation."""
    is_diagonal = F.col("row") == F.col("unknown")
    part_ids = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (
        matrix.drop("parts")
        .join(state.withColumn("part", part_ids), _PARTITION_KEYS)
        .groupBy("row")
        .agg(
            F.sum(F.col("entry") * vector).alias("image"),
            *(
                F.max(F.when(is_diagonal, F.col(name))).alias(name)
                for name in _STATE_COLUMNS
            ),
        )
        .withColumnRenamed("row", "unknown")
    )
