"""Fixed-point solver for ``x = constant + weights @ x``, with the sparse matrix as a DataFrame.

Each iteration is one join and one aggregation. Several iterations run as one job, and the next job
starts from the affine combination of their results that minimizes the residual (reduced rank
extrapolation; Sidi, "Vector Extrapolation Methods with Applications", 2017). This roughly halves
the number of iterations and eliminates the slow convergence caused by a pair of hot keys.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.plans.skew import SaltedSide, pinned
from plaudit.plans.workspace import drop_materialized, materialize, materialize_measured

_ITERATIONS_PER_JOB = 6
_NODE_COLUMNS = ("constant", "tolerance", "importance")


def solve_fixed_point(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Solve for the ``value`` of each ``node``. Plain iteration must converge on the system.

    Each row (``node``, ``source``, ``weight``) of ``edges`` adds ``weight`` times the value of
    another node, ``source``, to ``node``. ``nodes`` has each node's ``constant``, its convergence
    ``tolerance``, and its ``importance``, which weights its squared residual in the extrapolation.
    """
    # A zero-weight self-loop carries each node's columns from one iteration to the next.
    self_loops = nodes.selectExpr(
        "node", "node AS source", "0D AS weight", *_NODE_COLUMNS
    )
    matrix = materialize(self_loops.unionByName(edges, allowMissingColumns=True))
    initial = matrix.where("constant IS NOT NULL").selectExpr("node", "constant AS x0")

    n_steps = _ITERATIONS_PER_JOB
    step_pairs = list(combinations_with_replacement(range(n_steps), 2))
    products = (
        f"sum(importance * (x{i + 1} - x{i}) * (x{j + 1} - x{j}))"
        for i, j in step_pairs
    )
    metric_exprs = {
        "products": F.expr(f"array({', '.join(products)})"),
        "n_open": F.expr(f"count_if(abs(x{n_steps} - x{n_steps - 1}) > tolerance)"),
    }

    previous, min_residual = initial, np.inf
    with pinned(matrix, "source") as salted_matrix:
        while True:
            iterates, metrics = materialize_measured(
                _compute_iterates(salted_matrix, initial), **metric_exprs
            )
            drop_materialized(previous)
            if not metrics["n_open"]:
                break
            estimate_sql = f"x{n_steps}"
            # Extrapolate only if the residual fell by over 1%, to keep the convergence guarantee.
            if metrics["products"][-1] < 0.99 * min_residual:
                min_residual = metrics["products"][-1]
                estimate_sql = _extrapolation_sql(
                    dict(zip(step_pairs, metrics["products"], strict=True))
                )
            previous, initial = iterates, iterates.selectExpr(
                "node", f"{estimate_sql} AS x0"
            )
    drop_materialized(matrix)
    return iterates.selectExpr("node", f"x{n_steps} AS value")


def _compute_iterates(salted_matrix: SaltedSide, initial: DataFrame) -> DataFrame:
    """Iterate from ``x0``, returning the iterates as columns ``x1``, ``x2`` and so on."""
    iterates = initial
    for step in range(1, _ITERATIONS_PER_JOB + 1):
        agg_exprs = [f"max(if(node = source, x{i}, NULL)) AS x{i}" for i in range(step)]
        agg_exprs.append(f"max(constant) + sum(weight * x{step - 1}) AS x{step}")
        if step == _ITERATIONS_PER_JOB:
            agg_exprs += [f"max({name}) AS {name}" for name in _NODE_COLUMNS]
        joined = salted_matrix.join(iterates.withColumnRenamed("node", "source"))
        iterates = joined.groupBy("node").agg(*map(F.expr, agg_exprs))
    return iterates


def _extrapolation_sql(inner_products: dict[tuple[int, int], float]) -> str:
    """Build SQL for the affine combination of the iterates that minimizes the residual."""
    gram = np.zeros((_ITERATIONS_PER_JOB, _ITERATIONS_PER_JOB))
    for (i, j), product in inner_products.items():
        gram[i, j] = gram[j, i] = product
    # Successive residuals are nearly collinear; scaling and a small ridge term keep this solvable.
    scale = 1 / np.sqrt(np.diag(gram))
    regularized = gram * np.outer(scale, scale) + 1e-12 * np.eye(_ITERATIONS_PER_JOB)
    weights = scale * np.linalg.solve(regularized, scale)
    return " + ".join(
        f"{weight!r}D * x{step}"
        for step, weight in enumerate((weights / weights.sum()).tolist(), 1)
    )
