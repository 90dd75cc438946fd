"""A solver for large sparse linear systems whose unknowns are stored in a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfmate.sources.scratch import LoopCheckpointer, materialize
from shelfmate.sources.sizes import project, aggregate_by_keys

# Multiplies a vector by a matrix minus the given diagonal. Input and output both have the key
# columns and ``value``; in the output, a key may have any number of rows, which are summed.
OffDiagonal = Callable[[DataFrame], DataFrame]

CONVERGENCE_METRICS = {
    "energy": "sum(residual * residual / diagonal)",
    "curvature": "sum(image * residual / diagonal)",
    "worst": "max(abs(residual))",
}


def solve_symmetric(
    unknowns: DataFrame,
    off_diagonal: OffDiagonal,
    tolerance: float,
    max_iterations: int = 1000,
) -> DataFrame:
    """Solve ``A x = b`` for a symmetric, positive definite ``A`` by conjugate gradients.

    ``unknowns`` has the key columns, the ``diagonal`` of ``A``, and ``b`` as ``target``. In the
    result, ``target`` is replaced by an ``x`` whose absolute residuals are at most ``tolerance``.

    The Chronopoulos and Gear (1989) variant needs one matrix-vector product per iteration, and
    its two dot products are collected as observed metrics while the iteration's result is written.
    """
    keys = [name for name in unknowns.columns if name not in ("diagonal", "target")]
    state = project(
        materialize(unknowns),
        *keys,
        "diagonal",
        residual="target",
        x="0D",
        path="0D",
        effect="0D",
    )
    checkpointer = LoopCheckpointer(unknowns.sparkSession)
    prev_energy = float("inf")
    alpha = 1.0
    for _ in range(max_iterations):
        state, metrics = checkpointer.advance(
            _with_matvec(state, off_diagonal, keys), CONVERGENCE_METRICS
        )
        if (metrics["worst"] or 0) <= tolerance:
            return project(state, *keys, "diagonal", "x")
        beta = metrics["energy"] / prev_energy
        prev_energy = metrics["energy"]
        alpha = metrics["energy"] / (
            metrics["curvature"] - beta * metrics["energy"] / alpha
        )
        direction = f"(residual / diagonal + {beta}D * path)"
        direction_matvec = f"(image + {beta}D * effect)"
        updates = {
            "residual": f"residual - {alpha}D * {direction_matvec}",
            "x": f"x + {alpha}D * {direction}",
        }
        state = project(
            state, *keys, "diagonal", **updates, path=direction, effect=direction_matvec
        )
    raise RuntimeError(f"no solution within {tolerance} after {max_iterations} steps")


def _with_matvec(
    state: DataFrame, off_diagonal: OffDiagonal, keys: list[str]
) -> DataFrame:
    """Add ``image``, the product of ``A`` and the Jacobi-preconditioned residual."""
    preconditioned = project(state, *keys, value="residual / diagonal")
    off_diagonal_terms = off_diagonal(preconditioned).withColumnRenamed(
        "value", "image"
    )
    terms = state.selectExpr("*", "residual AS image").unionByName(
        off_diagonal_terms, allowMissingColumns=True
    )
    return aggregate_by_keys(
        terms, *keys, **{c: f"sum({c})" for c in terms.columns if c not in keys}
    )
