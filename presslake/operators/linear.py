"""Iterative solver for large sparse linear systems with a distributed matrix and vectors."""

import logging
from collections.abc import Callable
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, expr, get

from presslake.operators.joins import LookupTable
from presslake.sources.scratch import checkpoint_and_measure

log = logging.getLogger(__name__)


class ConvergenceError(RuntimeError):
    """The solver did not converge within the iteration limit."""


def to_targets(links: DataFrame) -> DataFrame:
    """Propagate ``weight * value`` along each edge as an ``inflow`` to its ``target`` node."""
    return links.selectExpr("target AS node", "weight * value AS inflow")


def solve_linear(
    equations: DataFrame,
    links: DataFrame,
    propagate: Callable[[DataFrame], DataFrame] = to_targets,
    tolerance: float = 1e-10,
    history_size: int = 10,
    max_steps: int = 500,
) -> DataFrame:
    """Solve ``diagonal * value = constant + sum(inflow)`` for the ``value`` of each ``node``.

    ``equations`` has the ``diagonal`` and ``constant`` of each ``node``. ``propagate`` takes
    ``links`` joined to the ``value`` of each ``node``, and returns rows of a destination ``node``
    and an ``inflow``. It must be linear in the values, and the system must be diagonally dominant.

    Each iteration is one join and one aggregation. It starts from the weighted sum of the last
    ``history_size`` results that minimises the residual (Anderson acceleration; Walker and Ni,
    2011), which converges in tens of iterations where plain fixed-point iteration takes hundreds.
    Only dot products are collected to the driver.

    ``links`` is read in every iteration, so checkpoint it first.
    """
    lookup = LookupTable.measure(
        equations.selectExpr("node", "double(diagonal)", "double(constant)")
    )
    state = lookup.table.selectExpr(
        "*",
        "constant / diagonal AS value",
        "array() AS results",
        "array() AS residuals",
    )
    gram = np.zeros((0, 0))
    metric_exprs = _dot_products(history_size)
    for step in range(1, max_steps + 1):
        node_values = replace(lookup, table=state.select("node", "value"))
        inflows = propagate(node_values.join(links, ["node"], "inner"))
        state, metrics = checkpoint_and_measure(
            _advance_state(state, inflows, history_size), **metric_exprs
        )
        products = metrics["residual_products"]
        if not products or products[0] <= tolerance**2 * metrics["result_square"]:
            log.info("converged in %d steps", step)
            return state.selectExpr("node", "results[0] AS value")
        gram = _update_gram_matrix(gram, products)
        state = state.withColumn("value", _weighted_sum(_solve_mixing_weights(gram)))
    raise ConvergenceError(f"no solution within {max_steps} steps")


def _advance_state(
    state: DataFrame, inflows: DataFrame, history_size: int
) -> DataFrame:
    """Prepend each node's next result and residual (result minus ``value``) to its history.

    History is stored in arrays so every iteration has the same plan, which Spark compiles once.
    """
    node_state = state.selectExpr(
        "node", "struct(diagonal, constant, value, results, residuals) AS own"
    )
    result_sql = "(own.constant + zeroifnull(inflow)) / own.diagonal"
    return (
        node_state.unionByName(inflows, allowMissingColumns=True)
        .groupBy("node")
        .agg(expr("any_value(own, true) AS own"), expr("sum(inflow) AS inflow"))
        .selectExpr(
            "node",
            "own.diagonal",
            "own.constant",
            f"slice(array_prepend(own.results, {result_sql}), 1, {history_size}) AS results",
            f"slice(array_prepend(own.residuals, {result_sql} - own.value), 1, {history_size}) AS residuals",
        )
    )


def _dot_products(history_size: int) -> dict[str, Column]:
    """Build dot-product aggregates: latest result with itself, latest residual with each residual."""

    def dot_product(history_col: str, lag: int) -> Column:
        return F.sum(col("diagonal") * get(history_col, 0) * get(history_col, lag))

    residual_products = array_compact(
        array([dot_product("residuals", n) for n in range(history_size)])
    )
    return {
        "result_square": dot_product("results", 0),
        "residual_products": residual_products,
    }


def _weighted_sum(weights: np.ndarray) -> Column:
    weights_sql = ", ".join(f"{weight:.17e}" for weight in weights)
    terms_sql = (
        f"zip_with(results, array({weights_sql}), (result, share) -> result * share)"
    )
    return expr(f"aggregate({terms_sql}, 0D, (total, part) -> total + part)")


def _update_gram_matrix(gram: np.ndarray, products: list[float]) -> np.ndarray:
    """Add the latest residual to the Gram matrix and drop those no longer in the history."""
    extended = np.pad(gram, (1, 0))[: len(products), : len(products)]
    extended[0, :] = extended[:, 0] = products
    return extended


def _solve_mixing_weights(gram: np.ndarray) -> np.ndarray:
    """Solve for weights that sum to one and minimise the norm of the combined residual."""
    scale = 1 / np.sqrt(gram.diagonal())
    conditioned = gram * np.outer(scale, scale) + 1e-13 * np.eye(len(scale))
    weights = scale * np.linalg.solve(conditioned, scale)
    return weights / weights.sum()
