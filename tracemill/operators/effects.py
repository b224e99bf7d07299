"""Ridge regression for the additive effects of two crossed factors of arbitrary cardinality."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from tracemill.operators.keyed import union_by_name, sum_per_key
from tracemill.operators.skew import skew_aware_join, repeated_lookup
from tracemill.scratch import IterationScratch, materialize, materialize_and_measure


class ConvergenceError(RuntimeError):
    """Raised when an iterative solver does not converge within its iteration limit."""


def fit_ridge_effects(
    cells: DataFrame,
    factor: str,
    nuisance: str,
    value: str,
    tolerance: float = 1e-10,
    max_iterations: int = 500,
) -> DataFrame:
    """Return the ``effect`` and ``cell_count`` of each level of ``factor``, controlling for ``nuisance``.

    ``cells`` has one row per pair of levels. With y as the mean-centered value, the effects a and b minimize
    sum((y - a - b)^2) + sum(a^2) + sum(b^2). The nuisance effects are eliminated, and the reduced system is
    solved by conjugate gradients with a diagonal preconditioner. The matrix and all vectors are DataFrames.
    Each iteration materializes one table, replacing the previous one, and returns five scalars to the driver.

    The reduced matrix is diagonally dominant by a margin of at least 1, so the error in any effect is
    at most the largest absolute residual, which is bounded by ``tolerance``.
    """
    cells, metrics = materialize_and_measure(
        cells.select(factor, nuisance, value), mean=avg(value)
    )
    y = col(value) - (metrics["mean"] or 0.0)
    weight = col("weight")
    nuisance_stats = cells.groupBy(nuisance).agg(
        (1 / (count("*") + 1)).alias("weight"), F.sum(y).alias("y_sum")
    )
    nuisance_stats = materialize(nuisance_stats)
    weighted = materialize(
        skew_aware_join(cells, nuisance_stats, [nuisance], like=cells)
    )
    edges = weighted.select(factor, nuisance, weight)

    state = weighted.groupBy(factor).agg(
        count("*").alias("cell_count"),
        (F.sum(1 - weight) + 1).alias("diagonal"),
        F.sum(y - weight * col("y_sum")).alias("residual"),
    )
    state = materialize(state)
    direction = col("direction")
    with (
        repeated_lookup(edges, [factor], state, max_iterations) as join_on_factor,
        repeated_lookup(
            edges, [nuisance], nuisance_stats, max_iterations
        ) as join_on_nuisance,
    ):

        def with_matvec(vectors: DataFrame) -> DataFrame:
            """Add ``image``, the reduced matrix times ``direction``, by aggregating per nuisance level and joining back."""
            joined = join_on_factor(vectors.select(factor, direction))
            nuisance_sums = joined.groupBy(nuisance).agg(
                F.sum(-weight * direction).alias("image")
            )
            scaled = vectors.withColumn("image", (col("cell_count") + 1) * direction)
            return sum_per_key(
                union_by_name(
                    scaled, join_on_nuisance(nuisance_sums).select(factor, "image")
                ),
                [factor],
            )

        return _solve_conjugate_gradient(
            state, with_matvec, tolerance, max_iterations
        ).select(factor, "cell_count", "effect")


def _solve_conjugate_gradient(
    state: DataFrame,
    with_matvec: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    """Run preconditioned conjugate gradients, given each level's ``diagonal`` and its ``residual`` at ``effect`` = 0."""
    residual, direction, matvec, diagonal = map(
        col, ["residual", "direction", "image", "diagonal"]
    )
    metric_exprs = {
        "largest_residual": F.max(F.abs(residual)),
        "residual_residual": F.sum(residual * residual / diagonal),
        "residual_image": F.sum(residual * matvec / diagonal),
        "image_image": F.sum(matvec * matvec / diagonal),
        "direction_image": F.sum(direction * matvec),
    }
    state = state.withColumns({"effect": lit(0.0), "direction": residual / diagonal})
    scratch = IterationScratch()
    for _ in range(max_iterations):
        with scratch.next():
            state, metrics = materialize_and_measure(with_matvec(state), **metric_exprs)
        if (metrics["largest_residual"] or 0.0) <= tolerance:
            return state
        alpha = metrics["residual_residual"] / metrics["direction_image"]
        beta = (
            1
            + alpha
            * (alpha * metrics["image_image"] - 2 * metrics["residual_image"])
            / metrics["residual_residual"]
        )
        next_residual = residual - alpha * matvec
        updates = {
            "effect": col("effect") + alpha * direction,
            "residual": next_residual,
            "direction": next_residual / diagonal + beta * direction,
        }
        state = state.withColumns(updates).drop("image")
    raise ConvergenceError(
        f"the effects did not settle within {max_iterations} iterations"
    )
