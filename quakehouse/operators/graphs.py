"""Graph algorithms whose iteration count grows logarithmically with path length."""

from functools import reduce
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakehouse.operators.joins import salted_join
from quakehouse.operators.reuse import MaterializedStep, store
from quakehouse.operators.skew import MAX_BROADCAST_ROWS


def find_roots(forest_df: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` to ``(node, parent)`` rows, where roots have a null parent.

    Uses pointer jumping: each iteration doubles how far up an unresolved node points. Resolved
    nodes are not written again in later iterations.
    """
    is_root = F.col("parent").isNull()
    current_df = forest_df.select(
        "node",
        "parent",
        F.coalesce("parent", "node").alias("root"),
        F.when(is_root, 0).otherwise(1).alias("depth"),
        is_root.alias("done"),
    )
    resolved_dfs = []
    while True:
        step = store(current_df, open=F.count_if(~F.col("done")))
        resolved_dfs.append(step.rows.where("done"))
        unresolved_df = step.rows.where(~F.col("done"))
        if not step.totals["open"]:
            return reduce(DataFrame.unionByName, resolved_dfs).drop("done")
        ancestors_df = reduce(
            DataFrame.unionByName, resolved_dfs, unresolved_df
        ).select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "done").alias("above"),
        )
        current_df = salted_join(
            unresolved_df, ancestors_df, ["root"], spread_by="node"
        ).select(
            "node",
            "parent",
            "above.root",
            (F.col("depth") + F.col("above.depth")).alias("depth"),
            "above.done",
        )


def connected_components(
    edges_df: DataFrame, max_broadcast: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Compute ``(node, component)`` from undirected edges ``(a, b)``, labelled by smallest node.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until neither changes an edge,
    which leaves one star per component. The edge count never grows, and each step's stored output
    is deleted once the next is written.
    """
    endpoints = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    graph = store(edges_df.where(F.col("a") != F.col("b")).select(*endpoints))
    steps = cycle((_large_star, _small_star))
    unchanged_steps = 0
    while graph.count and unchanged_steps < 2:
        rewired_df = next(steps)(graph, max_broadcast)
        deduplicated_df = rewired_df.groupBy("high", "low").agg(
            F.max("moved").alias("moved")
        )
        graph, prev_graph = store(deduplicated_df, moved=F.count_if("moved")), graph
        prev_graph.discard()
        unchanged_steps = 0 if graph.totals["moved"] else unchanged_steps + 1
    roots_df = graph.rows.select(
        F.col("low").alias("node"), F.col("low").alias("component")
    )
    return roots_df.distinct().union(graph.rows.select("high", "low"))


def _large_star(graph: MaterializedStep, max_broadcast: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(graph, "low", "high", max_broadcast).select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(graph: MaterializedStep, max_broadcast: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_moved = F.col("low") != F.col("lowest")
    return _with_min_neighbour(graph, "high", "low", max_broadcast).select(
        F.when(is_moved, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("lowest").alias("low"),
        is_moved.alias("moved"),
    )


def _with_min_neighbour(
    graph: MaterializedStep, endpoint: str, other_endpoint: str, max_broadcast: int
) -> DataFrame:
    """Add ``lowest`` to each edge: the minimum neighbour below ``endpoint``, or null if none."""
    edges_df = graph.rows.select("high", "low")
    min_neighbours_df = (
        edges_df.groupBy("high").agg(F.min("low")).toDF(endpoint, "lowest")
    )
    if graph.count <= max_broadcast:
        return edges_df.join(F.broadcast(min_neighbours_df), endpoint, "left")
    return salted_join(
        edges_df, min_neighbours_df, [endpoint], spread_by=other_endpoint, how="left"
    )
