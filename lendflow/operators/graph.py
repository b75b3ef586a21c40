"""Graph algorithms over edge tables with the columns ``src`` and ``dst``.

All of them shorten paths geometrically, so the number of iterations is logarithmic in the graph
depth. Each runs to convergence with no depth limit, and materializes every iteration to shared
storage so that losing an executor only requires rerunning its current tasks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lendflow.operators.skew import salted_join
from lendflow.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every node except the smallest in each undirected component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). The edge count never
    grows, and a node's neighbours are only aggregated to their minimum, never collected.
    """
    links = materialize(
        edges.filter("src != dst")
        .selectExpr("greatest(src, dst) AS node", "least(src, dst) AS root")
        .distinct()
    )
    while not _is_star_forest(links):
        grandparents = _min_root_per_node(links).withColumnRenamed("node", "root")
        large_star = salted_join(links, grandparents, ["root"]).selectExpr(
            "node", "coalesce(lowest, root) AS root"
        )
        small_star = salted_join(
            large_star, _min_root_per_node(large_star), ["node"], "inner", links
        ).selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")
        links = materialize(small_star.distinct())
    return links


def shortest_distances(
    edges: DataFrame, starts: DataFrame, ends: DataFrame
) -> DataFrame:
    """Return ``origin, goal, distance`` for every origin and each goal reachable from it.

    ``starts`` maps origins to their start nodes as ``origin, node``, and ``ends`` maps end nodes
    to goals as ``node, goal``. The distance is the number of edges on the shortest path.
    """
    out_labels, in_labels = compute_hub_labels(edges, starts, ends)
    return (
        salted_join(
            out_labels,
            in_labels.withColumnRenamed("distance", "descent"),
            ["peak"],
            "inner",
        )
        .groupBy("origin", "goal")
        .agg(F.expr("min(distance + descent) AS distance"))
    )


def compute_hub_labels(
    edges: DataFrame, starts: DataFrame, ends: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute the hub labels that compactly encode :func:`shortest_distances`.

    Each path is split at its highest-ranked node, the hub (``peak``). Returns the out-labels as
    ``origin, peak, distance`` and the in-labels as ``goal, peak, distance``.
    """
    paths = _compute_hub_paths(edges, F.min)
    to_hub = paths.filter("dst_rank >= src_rank").selectExpr(
        "src node", "dst peak", "distance"
    )
    from_hub = paths.filter("src_rank >= dst_rank").selectExpr(
        "dst node", "src peak", "distance"
    )
    out_labels = _distances_to_hubs(starts, to_hub, "origin")
    return out_labels, _distances_to_hubs(ends, from_hub, "goal")


def strong_components(edges: DataFrame) -> DataFrame:
    """Return the strongly connected component of every node on a cycle as ``node, component``.

    Each component is identified by one of its nodes.
    """
    paths = _compute_hub_paths(edges.withColumn("distance", F.lit(0)), F.min)
    reversed_paths = paths.selectExpr("dst AS src", "src AS dst")
    # A component's highest-ranked node is the hub of the paths to and from all its other nodes.
    hub_sql = "max(greatest(struct(src_rank AS rank, src AS id), struct(dst_rank AS rank, dst AS id)))"
    mutual_paths = paths.join(reversed_paths, ["src", "dst"], "left_semi")
    return mutual_paths.groupBy(F.col("src").alias("node")).agg(
        F.expr(f"{hub_sql}.id AS component")
    )


def longest_distances(edges: DataFrame) -> DataFrame:
    """Return ``node, depth``: the longest path length into each node with an incoming edge.

    The graph must be acyclic. Edges are weighted by the ``distance`` column, or 1 if it is absent.
    """
    paths = _compute_hub_paths(edges, F.max)
    longest_prefixes = paths.groupBy(F.col("dst").alias("src")).agg(
        F.max("distance").alias("climb")
    )
    return (
        salted_join(paths, longest_prefixes, ["src"])
        .groupBy(F.col("dst").alias("node"))
        .agg(F.expr("max(coalesce(climb, 0) + distance) AS depth"))
    )


def _min_root_per_node(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    roles = links.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, as_node, as_root)"
    )
    violation_flags = roles.groupBy("id").agg(
        F.expr("sum(as_node) + max(as_root) > 1 AS tangled")
    )
    return violation_flags.filter("tangled").isEmpty()


def _distances_to_hubs(
    terminals: DataFrame, hub_paths: DataFrame, id_col: str
) -> DataFrame:
    self_labels = terminals.selectExpr(id_col, "node AS peak", "0 AS distance")
    hub_labels = salted_join(terminals, hub_paths, ["node"], "inner").select(
        id_col, "peak", "distance"
    )
    return (
        self_labels.union(hub_labels)
        .groupBy(id_col, "peak")
        .agg(F.min("distance").alias("distance"))
    )


def _with_node_ranks(edges: DataFrame) -> DataFrame:
    """Add ``src_rank`` and ``dst_rank``, ranking nodes by log-scaled degree and then by hash."""
    degrees = (
        edges.selectExpr("explode(array(src, dst)) AS node").groupBy("node").count()
    )
    ranks = degrees.selectExpr(
        "node", "shiftleft(floor(log(8, count)), 32) + hash(node) AS rank"
    )
    ranked = edges
    for endpoint in ("src", "dst"):
        ranked = salted_join(
            ranked, ranks.toDF(endpoint, f"{endpoint}_rank"), [endpoint], "inner", edges
        )
    return ranked


def _compute_hub_paths(
    edges: DataFrame, agg_func: Callable[[Column | str], Column]
) -> DataFrame:
    """Aggregate distances with ``agg_func`` over paths whose highest-ranked node is an endpoint.

    Any path splits at its highest-ranked node into two such paths, so they answer the same queries
    as the transitive closure (the 2-hop cover of Cohen et al., 2003). None passes through a hub,
    so a hub with a million nodes on each side produces two million rows instead of a trillion.
    """
    if "distance" not in edges.columns:
        edges = edges.withColumn("distance", F.lit(1))
    edges = edges.filter("src != dst").select("src", "dst", "distance")
    paths = materialize(_with_node_ranks(edges).withColumn("fresh", F.lit(True)))
    while True:
        # Join two paths only if the prefix's source or the suffix's destination ranks at least as
        # high as their shared node. Encoding this in the join key avoids generating other pairs.
        prefixes = paths.selectExpr(
            "src",
            "src_rank",
            "dst AS middle",
            "src_rank >= dst_rank AS starts_high",
            "distance AS head",
            "fresh AS fresh_head",
        )
        suffixes = paths.selectExpr(
            "dst",
            "dst_rank",
            "src AS middle",
            "explode(if(dst_rank >= src_rank, array(true, false), array(true))) AS starts_high",
            "distance AS tail",
            "fresh AS fresh_tail",
        )
        endpoint_cols = ["src", "src_rank", "dst", "dst_rank"]
        extended_paths = (
            salted_join(prefixes, suffixes, ["middle", "starts_high"], "inner")
            .filter("src != dst AND (fresh_head OR fresh_tail)")
            .selectExpr(*endpoint_cols, "head + tail AS distance", "NULL AS known")
        )
        observation = Observation()
        paths = materialize(
            paths.selectExpr(*endpoint_cols, "distance", "distance AS known")
            .union(extended_paths)
            .groupBy(*endpoint_cols)
            .agg(
                agg_func("distance").alias("distance"), agg_func("known").alias("known")
            )
            .selectExpr(*endpoint_cols, "distance", "NOT distance <=> known AS fresh")
            .observe(observation, F.count_if("fresh").alias("fresh"))
        )
        if not observation.get.get("fresh"):
            return paths.drop("fresh")
