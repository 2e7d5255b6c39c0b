"""Connected components, by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the length of the longest chain. Edges always point from a `child` to a smaller
`parent`, and a component has converged when it is a star around its smallest node. Converged
components skip later iterations, so a few long chains do not force reprocessing of the whole graph.
"""

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import join_aggregate, union_all
from tillbook.sources.scratch import materialize, materialize_with_metrics

# Maximum number of edges that a task holds in memory at once.
EDGES_PER_CHUNK = 2_000_000


def connected_components(
    edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component.

    `edges` has two bigint columns. Roots and isolated nodes are omitted from the result.
    """
    src, dst = edges.columns
    edges = edges.where(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("child"), F.least(src, dst).alias("parent")
    )
    stars = []
    while True:
        # Reducing edges within each partition is only an optimization to save iterations.
        rebalanced = edges.hint("rebalance", "child")
        reduced = rebalanced.mapInArrow(
            make_edge_reducer(chunk_size), "child bigint, parent bigint"
        )
        edges = materialize(reduced, "links")
        active_parents, metrics = materialize_with_metrics(
            _non_star_parents(edges), "unfinished", parents=F.count("*")
        )
        if not metrics["parents"]:
            return union_all([*stars, edges]).toDF("node", "root")
        stars.append(join_aggregate(edges, active_parents, ["parent"], "left_anti"))
        edges = _small_star(_large_star(edges, active_parents))


def with_component(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Add each row's component `root` and `size`, given the output of `connected_components`."""
    sizes = roots.groupBy("root").agg((F.count("*") + 1).alias("size"))
    with_root = df.join(roots.toDF(node_col, "root"), node_col, "left")
    with_root = with_root.withColumn("root", F.coalesce("root", node_col))
    return join_aggregate(with_root, sizes, ["root"], "left").fillna({"size": 1})


def _smallest_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Keep the edges into `parents` and redirect each to its parent's smallest parent, if any."""
    grandparents = _smallest_parents(edges).withColumnRenamed("child", "parent")
    return join_aggregate(
        edges, parents.join(grandparents, "parent", "left"), ["parent"]
    ).select("child", F.coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node, and its other parents, to its smallest parent."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("child")).otherwise(
        F.col("parent")
    )
    return join_aggregate(edges, _smallest_parents(edges), ["child"]).select(
        child.alias("child"), F.col("smallest").alias("parent")
    )


def _non_star_parents(edges: DataFrame) -> DataFrame:
    """Return the parents in non-star components. In a star, every child has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (child, is_child)"
    )
    multi_edge_children = (
        endpoints.groupBy("child")
        .agg((F.bool_or("is_child") & (F.count("*") > 1)).alias("is_tangled"))
        .where("is_tangled")
        .select("child")
    )
    parents = join_aggregate(edges, multi_edge_children, ["child"], "left_semi").select(
        "parent"
    )
    return parents.union(multi_edge_children).distinct()


def make_edge_reducer(
    chunk_size: int = EDGES_PER_CHUNK,
) -> Callable[[Iterable], Iterator]:
    """Return a `mapInArrow` function that reduces edge batches to stars, preserving connectivity.

    The helpers are nested so that they are serialized with the task, and executors do not need
    this package installed.
    """

    def reduce_to_stars(batches):
        import numpy as np
        import pyarrow as pa

        chunk = pa.Table.from_batches(batches)
        endpoints = np.concatenate(
            [chunk["child"].to_numpy(), chunk["parent"].to_numpy()]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        src, dst = node_indices.reshape(2, -1)
        roots = np.arange(len(nodes))
        while (roots[src] != roots[dst]).any():
            root_pairs = np.sort([roots[src], roots[dst]], axis=0)
            np.minimum.at(roots, root_pairs[1], root_pairs[0])
            while (roots[roots] != roots).any():
                roots = roots[roots]
        is_child = nodes[roots] != nodes
        return pa.record_batch(
            {"child": nodes[is_child], "parent": nodes[roots][is_child]}
        )

    def reduce_partition(batches):
        chunk, num_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            num_edges += batch.num_rows
            if num_edges >= chunk_size:
                yield reduce_to_stars(chunk)
                chunk, num_edges = [], 0
        if chunk:
            yield reduce_to_stars(chunk)

    return reduce_partition
