"""Connected components over integer IDs, each labelled with its smallest node ID.

Each iteration makes every node's smallest neighbour its parent and contracts the edges onto the roots. Near-duplicate
clusters are dense, so the first iteration removes almost all edges and later ones process very little data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from faremart.operators.joins import broadcast_if_small, estimate_size_bytes
from faremart.sources.scratch import materialize, materialize_measured


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``smallest`` ID in its component, omitting nodes that would map to themselves.

    The first two columns of ``edges`` are the endpoints of an undirected edge.
    """
    edges = edges.select(edges.columns[:2]).toDF("a", "b").filter("a != b")
    edges = materialize(
        edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS smallest")
    )
    if edges.isEmpty():
        return edges
    roots, size_bytes = _find_roots(
        edges.groupBy("node").agg(F.min("smallest").alias("smallest"))
    )
    lookup = broadcast_if_small(roots, size_bytes)
    contracted_edges = _replace_with_parents(
        _replace_with_parents(edges, "node", lookup), "smallest", lookup
    ).filter("node != smallest")
    merged = find_connected_components(contracted_edges.distinct())
    return (
        roots
        if merged.isEmpty()
        else materialize(_replace_with_parents(roots, "smallest", merged).union(merged))
    )


def _replace_with_parents(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each ID in ``column`` with its parent ID, if it has one."""
    joined = df.join(parents.toDF(column, "hook"), column, "left")
    return joined.withColumn(column, coalesce("hook", column)).select(df.columns)


def _find_roots(parents: DataFrame) -> tuple[DataFrame, int]:
    """Resolve each node to its root by pointer jumping. Also returns the result's estimated in-memory size in bytes."""
    parents, metrics = materialize_measured(parents, size=estimate_size_bytes(parents))
    size_bytes = metrics["size"]
    while True:
        grandparents = _replace_with_parents(
            parents.withColumn("earlier", col("smallest")),
            "smallest",
            broadcast_if_small(parents, size_bytes),
        )
        grandparents, metrics = materialize_measured(
            grandparents, moved=expr("count_if(smallest != earlier)")
        )
        parents = grandparents.drop("earlier")
        if not metrics["moved"]:
            return parents, size_bytes
