"""Connected components of an edge table by repeated contraction.

Every round hooks each node to its smallest neighbour if that is smaller,
flattens the hooks to their roots by pointer jumping, and maps the remaining
edges onto those roots.  Edges inside a component vanish, so the edge table
shrinks fast whatever the shape of the graph; only emptiness tests and the
few most frequent nodes reach Spark's driver.  Edges of these hubs are joined
where they lie, so a component with most of the nodes does not fill one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxrates.llm.joins import frequent, join_unique
from fxrates.llm.storage import materialize


def _downhill(edges: DataFrame) -> DataFrame:
    """Distinct edges between different nodes, from the larger to the smaller."""
    return (
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )


def _flatten(hooks: DataFrame) -> DataFrame:
    """Point every node (a) straight at the root (b) at the end of its chain."""
    hooks = materialize(hooks, "hooks")
    while True:
        up = hooks.select(F.col("a").alias("b"), F.col("b").alias("above"))
        hooks = materialize(
            join_unique(hooks, up, "b").select(
                "a", F.coalesce("above", "b").alias("b"), F.col("above").isNotNull().alias("moved")
            ),
            "roots",
        )
        moved = not hooks.where("moved").isEmpty()
        hooks = hooks.select("a", "b")
        if not moved:
            return hooks


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``edges`` (a, b) that is not the smallest of its component.

    Nodes are whole numbers and ``component`` is the smallest one reachable.
    Repeated edges, loops and edges given in both directions are fine; an
    empty table gives an empty result.  Nodes left out are their own component.
    """
    edges = materialize(_downhill(edges.select("a", "b")), "edges")
    found: DataFrame | None = None
    while True:
        hooks = _flatten(edges.groupBy("a").agg(F.min("b").alias("b")))
        if found is None:
            found = hooks
        else:
            moved = hooks.select(F.col("a").alias("b"), F.col("b").alias("root"))
            older = join_unique(found, moved, "b").select("a", F.coalesce("root", "b").alias("b"))
            found = materialize(older.unionByName(hooks), "components")
        one = hooks.select("a", F.col("b").alias("root_a"))
        two = hooks.select(F.col("a").alias("b"), F.col("b").alias("root_b"))
        mapped = join_unique(join_unique(edges, two, "b"), one, "a", often=frequent(edges, "a"))
        edges = materialize(
            _downhill(mapped.select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b"))),
            "edges",
        )
        if edges.isEmpty():
            return found.select(F.col("a").alias("id"), F.col("b").alias("component"))
