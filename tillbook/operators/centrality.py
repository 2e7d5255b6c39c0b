"""PageRank on the item co-occurrence graph.

An edge's weight is the number of shared baskets, and an item's `degree` is the sum of its edge
weights. With x = score / degree, PageRank is the linear system

    (diag(degree) - damping * weights) x = (1 - damping) / n

which is symmetric and positive definite. The conjugate gradient method solves it in about half as
many iterations as power iteration. Vectors are DataFrames; only dot products are collected.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.cooccurrence import Baskets, symmetrize_pairs
from tillbook.operators.joins import join_aggregate
from tillbook.sources.scratch import (
    keeping_last_table,
    materialize,
    materialize_with_metrics,
)

MAX_ITERATIONS = 200

# Items above this degree have their edges salted into slices, to spread them across tasks.
DEGREE_PER_SLICE = 1_000_000


def basket_page_rank(
    baskets: Baskets, damping: float = 0.85, tolerance: float = 9e-4
) -> DataFrame:
    """Return the PageRank `score` of each `item` that shares a basket with another item.

    The tolerance is relative to an item's true score, and holds for every item.
    """
    items, metrics = materialize_with_metrics(
        _degrees(baskets), "degrees", count=F.count("*"), degrees=F.sum("degree")
    )
    num_items = metrics["count"]
    total_degree = metrics["degrees"]
    if not num_items:
        return items.select("item", F.lit(0.0).alias("score"))

    reset_probability = (1 - damping) / num_items
    initial_guess = items.withColumn(
        "x", reset_probability / F.col("degree") + damping / total_degree
    )
    residual = reset_probability + damping * F.col("inflow") - F.expr("degree * x")
    edges = _partition_edges(baskets, items).persist()
    try:
        with_inflow = partial(_with_inflow, edges, baskets.bulk)
        state = (
            with_inflow(initial_guess, "x")
            .withColumn("residual", residual)
            .drop("inflow")
        )
        solution = _conjugate_gradients(
            with_inflow, materialize(state, "scores"), damping, tolerance
        )
    finally:
        edges.unpersist()
    return solution.selectExpr("item", "degree * x + residual AS score")


def _partition_edges(baskets: Baskets, items: DataFrame) -> DataFrame:
    """Partition and sort the edges by join key, so that each iteration shuffles only scores."""
    num_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Small enough to broadcast: at most one item per `DEGREE_PER_SLICE` edges.
    hot_items = F.broadcast(items.where("slices > 1").select("item", "slices"))
    return (
        symmetrize_pairs(baskets.pairs)
        .join(hot_items, "item", "left")
        .fillna({"slices": 1})
        .selectExpr(
            "item", "pmod(xxhash64(partner), slices) AS slice", "partner", "baskets"
        )
        .repartition(num_partitions, "item", "slice")
        .sortWithinPartitions("item", "slice")
    )


def _degrees(baskets: Baskets) -> DataFrame:
    non_bulk_degree = F.expr("sum(if(in_bulk = 0, degree, 0))")
    return (
        symmetrize_pairs(baskets.pairs)
        .selectExpr("item", "baskets AS degree", "0 AS in_bulk")
        .union(baskets.bulk.selectExpr("item", "size - 1", "1"))
        .groupBy("item")
        .agg(
            F.sum("degree").alias("degree"),
            F.sum("in_bulk").alias("bulk_baskets"),
            F.greatest(F.ceil(non_bulk_degree / DEGREE_PER_SLICE), F.lit(1)).alias(
                "slices"
            ),
        )
        .where("degree > 0")
    )


def _with_inflow(
    links: DataFrame, bulk: DataFrame, items: DataFrame, vector: str
) -> DataFrame:
    """Add `inflow`, the weighted sum of `vector` over each item's neighbors.

    Bulk baskets are not expanded into pairs. Each item gets the basket total minus its own value.
    """
    values = items.selectExpr("item", "slices", f"{vector} AS value")
    per_slice = values.withColumn("slice", F.expr("explode(sequence(0, slices - 1))"))
    edge_values = links.join(per_slice, ["item", "slice"])
    basket_totals = (
        bulk.join(values, "item").groupBy("basket").agg(F.sum("value").alias("inflow"))
    )
    inflow = (
        join_aggregate(bulk, basket_totals, ["basket"])
        .select("item", "inflow")
        .union(edge_values.selectExpr("partner", "baskets * value"))
        .groupBy("item")
        .agg(F.sum("inflow").alias("inflow"))
    )
    inflow_excluding_self = F.expr(f"inflow - bulk_baskets * {vector}")
    return items.join(inflow, "item").withColumn("inflow", inflow_excluding_self)


def _conjugate_gradients(
    with_inflow: Callable, state: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Update `x` until its `residual` is within tolerance, preconditioning with the degrees."""
    state = state.withColumn("direction", F.expr("residual / degree"))
    matvec = F.expr("degree * direction") - damping * F.col("inflow")
    dot_exprs = {
        "residual": F.expr("sum(residual * residual / degree)"),
        "curvature": F.expr("sum(direction * image)"),
        "mixed": F.expr("sum(residual * image / degree)"),
        "image": F.expr("sum(image * image / degree)"),
    }
    with keeping_last_table(state.sparkSession) as release_previous_tables:
        for _ in range(MAX_ITERATIONS):
            if _has_converged(state, damping, tolerance):
                return state
            state = (
                with_inflow(state, "direction")
                .withColumn("image", matvec)
                .drop("inflow")
            )
            state, dot = materialize_with_metrics(state, "scores", **dot_exprs)
            release_previous_tables()
            alpha = dot["residual"] / dot["curvature"]
            beta = (
                1
                + (alpha**2 * dot["image"] - 2 * alpha * dot["mixed"]) / dot["residual"]
            )
            residual = F.col("residual") - alpha * F.col("image")
            state = state.withColumns(
                {
                    "x": F.col("x") + alpha * F.col("direction"),
                    "residual": residual,
                    "direction": residual / F.col("degree") + beta * F.col("direction"),
                }
            )
    raise ArithmeticError(f"The scores did not settle in {MAX_ITERATIONS} passes.")


def _has_converged(state: DataFrame, damping: float, tolerance: float) -> bool:
    """Check whether every score is within the relative tolerance.

    Residuals within `max_residual * degree` bound errors by `damping / (1 - damping)` times that.
    """
    max_residual, min_x = state.selectExpr(
        "max(abs(residual) / degree)", "min(x)"
    ).first()
    return max_residual * damping / (1 - damping) <= tolerance * (
        min_x - max_residual / (1 - damping)
    )
