"""Graph traversals of arbitrary depth in a logarithmic number of iterations.

Each iteration is materialized to shared scratch storage, which truncates the lineage and limits
recomputation after an executor loss to one iteration.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from muster.scaling.joins import MIN_HOT_ROWS, find_hot_keys, skew_join
from muster.storage.scratch import materialize

# Maximum incoming shortcut edges of each length per node. Affects only the number of iterations.
MAX_SHORTCUTS = 32


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` labels for an undirected graph of ``(node, neighbour)`` edges.

    Each component is labelled with one of its nodes. Uses randomised contraction (Bögeholz,
    Brand and Todor, 2020): each node is merged into its leader, the node in its neighbourhood with
    the lowest hash. Each iteration removes a constant fraction of the nodes, and fully contracted
    components drop out, so iterations get progressively cheaper.
    """
    reversed_edges = edges.select(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    graph = _simplify_edges(edges.unionByName(reversed_edges))
    contractions = []
    while n_edges := graph.count():
        hot_keys = find_hot_keys(graph, ["node"]) if n_edges >= MIN_HOT_ROWS else []
        leaders = _choose_leaders(graph, seed=len(contractions))
        contractions.append((leaders, hot_keys))
        # Relabel one endpoint and reverse the edge; doing this twice relabels both endpoints.
        for _ in range(2):
            graph = skew_join(graph, leaders, ["node"], hot=hot_keys).select(
                F.col("neighbour").alias("node"), F.col("leader").alias("neighbour")
            )
        graph = _simplify_edges(graph)

    labels = graph.select("node", F.col("node").alias("component")).limit(0)
    for leaders, hot_keys in reversed(contractions):
        if hot_keys:
            # A skew join reads its right side twice; materialize so the cost does not compound.
            labels = materialize(labels, "labels")
        followers = leaders.select(
            F.col("node").alias("follower"), F.col("leader").alias("node")
        )
        labels = skew_join(followers, labels, ["node"], "left", hot=hot_keys).select(
            F.col("follower").alias("node"),
            F.coalesce("component", "node").alias("component"),
        )
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.where(F.col("node") != F.col("neighbour")).distinct(), "links"
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    node_hash, neighbour_hash = (
        F.xxhash64(F.lit(seed), col) for col in ("node", "neighbour")
    )
    candidate = F.when(node_hash <= neighbour_hash, F.col("node")).otherwise(
        F.col("neighbour")
    )
    leader = F.min_by(candidate, F.least(node_hash, neighbour_hash))
    return edges.groupBy("node").agg(leader.alias("leader"))


def propagate_max_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Find the maximum origin that reaches each node, and the shortest distance from it in hops.

    Each iteration propagates the best known origins along every edge until none improves, so
    cycles are safe. Shortcut edges of doubling length speed up convergence. They are capped per
    node, so their number stays linear in the graph size, and only graphs that are both deep and
    dense need extra iterations.

    Args:
        edges: Directed ``(source, target)`` edges.
        origins: ``(node, origin)`` rows, where ``origin`` has any orderable type.

    Returns:
        ``(node, origin, hops)`` for every reachable node, including origins at 0 hops.
    """
    best = origins.withColumn("hops", F.lit(0))
    edges = materialize(edges.select("source", "target").distinct(), "edges")
    all_edges = shortcuts = edges.withColumn("length", F.lit(1))
    shortcut_length, n_edges = 1, edges.count()
    while True:
        propagated = best.join(all_edges, F.col("node") == F.col("source")).select(
            F.col("target").alias("node"),
            "origin",
            (F.col("hops") + F.col("length")).alias("hops"),
            F.lit(False).alias("was_known"),
        )
        candidates = best.withColumn("was_known", F.lit(True)).unionByName(propagated)
        sort_key = F.struct(
            "origin", (-F.col("hops")).alias("nearness"), "was_known", "hops"
        )
        best = materialize(
            candidates.groupBy("node")
            .agg(F.max(sort_key).alias("best"))
            .select("node", "best.origin", "best.hops", "best.was_known"),
            "origins",
        )
        if best.where(~F.col("was_known")).isEmpty():
            return best.drop("was_known")
        if 2 * shortcut_length <= n_edges:
            shortcuts = _compose_shortcuts(shortcuts)
            shortcut_length = 2 * shortcut_length
            all_edges = all_edges.unionByName(shortcuts)


def _compose_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Self-join shortcuts to double their length, keeping at most ``MAX_SHORTCUTS`` per target."""

    def limit_per_target(df: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("target").orderBy("source"))
        return (
            df.withColumn("place", rank)
            .where(F.col("place") <= MAX_SHORTCUTS)
            .drop("place")
        )

    incoming = limit_per_target(shortcuts).select(
        "source", F.col("target").alias("midpoint")
    )
    joined = incoming.join(
        shortcuts.withColumnRenamed("source", "midpoint"), "midpoint"
    )
    doubled = joined.select("source", "target", (2 * F.col("length")).alias("length"))
    return materialize(limit_per_target(doubled.distinct()), "leaps")
