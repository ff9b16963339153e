"""Paths and components over a table of directed edges with columns ``src``, ``dst`` and ``cost``.

A search expands its frontier (the paths that just improved) until it is empty. Edges are
partitioned up front rather than shuffled at each step, and path length is unbounded. Lineage is
truncated by checkpointing to shared storage every few steps, so recovery from executor loss is
cheap.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count_if, expr, lit, struct

from lakeload.operators.joins import skew_join
from lakeload.session import session_settings, get_shuffle_partitions
from lakeload.workspace import checkpoint, materialize

# Steps that run as one Spark job between two checkpoints.
STEPS_PER_ITERATION = 4

# After this many iterations, assume the search is traversing a long chain and add shortcut edges.
ITERATIONS_BEFORE_SHORTCUTS = 5

# Number of a node's edges that a single task pairs with that node's neighbours.
EDGES_PER_SALT = 128

# A checkpoint preserves its partitioning only when the query plan is static.
PRESERVE_PARTITIONING_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@dataclass(frozen=True)
class _Exits:
    """Outgoing edges partitioned by ``node`` and salt (``stripe``), with each hub's salt count."""

    edges: DataFrame
    hubs: DataFrame

    @classmethod
    def of(cls, search_edges: DataFrame) -> "_Exits":
        """Partition and checkpoint the edges, salting those that start at a hub.

        A hub has more edges than an average partition, so there are fewer hubs than partitions.
        """
        partition_size = (
            search_edges.count() // get_shuffle_partitions(search_edges.sparkSession)
            + 1
        )
        edges = search_edges.withColumnRenamed("src", "node")
        salt_counts = edges.groupBy("node").agg(
            ceil(F.count("*") / partition_size).alias("stripes")
        )
        hubs = broadcast(salt_counts.where("stripes > 1").checkpoint())
        salt = expr("coalesce(pmod(hash(dst), stripes), 0)")
        salted = (
            edges.join(hubs, "node", "left").withColumn("stripe", salt).drop("stripes")
        )
        with session_settings(search_edges.sparkSession, PRESERVE_PARTITIONING_CONF):
            return cls(salted.repartition("node", "stripe").checkpoint(), hubs)

    def follow(self, frontier: DataFrame) -> DataFrame:
        """Extend the frontier by one edge and return the best ``path`` to each ``node`` reached."""
        cost_type = self.edges.schema["cost"].dataType.simpleString()
        replicated = frontier.join(self.hubs, "node", "left").selectExpr(
            "node", "path", "explode(sequence(0, coalesce(stripes, 1) - 1)) AS stripe"
        )
        new_path = expr(
            f"struct(path.source, (path.cost + cost)::{cost_type} AS cost, "
            "path.steps + steps AS steps)"
        )
        extended = self.edges.join(replicated.hint("shuffle_hash"), ["node", "stripe"])
        return extended.groupBy(col("dst").alias("node")).agg(
            F.min(new_path).alias("path")
        )


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the cheapest path to each node reachable from ``sources``. Costs must be non-negative.

    Returns ``node``, ``source``, ``cost`` and ``steps``, the fewest edges among the cheapest paths.
    A node reachable from several sources is reported for the source with the smallest ID.
    """
    search_edges = materialize(
        edges.where("src != dst").selectExpr("src", "dst", "cost", "1 AS steps")
    )
    out_edges = _Exits.of(search_edges)
    shortcuts = _chain_shortcuts(search_edges)
    zero_cost = f"0::{edges.schema['cost'].dataType.simpleString()}"
    paths = materialize(sources.toDF("node")).selectExpr(
        "node",
        f"struct(node AS source, {zero_cost} AS cost, 0 AS steps) AS path",
        "true AS is_open",
    )
    for iteration in count():
        if (
            iteration >= ITERATIONS_BEFORE_SHORTCUTS
            and (new_edges := next(shortcuts, None)) is not None
        ):
            out_edges = _Exits.of(search_edges := search_edges.union(new_edges))
        progress = Observation()
        paths = _relax_edges(paths, out_edges).observe(
            progress, count_if("is_open").alias("open")
        )
        with session_settings(edges.sparkSession, PRESERVE_PARTITIONING_CONF):
            paths = checkpoint(paths)
        if progress.get["open"] == 0:
            return paths.select("node", "path.*")


def _relax_edges(paths: DataFrame, out_edges: _Exits) -> DataFrame:
    """Run several relaxation steps from the open paths. Only last-step improvements stay open."""
    known_paths = paths.selectExpr("node AS reached", "path AS known")
    not_improved = expr("node = reached AND known <= path")
    frontier = paths.where("is_open")
    candidates = paths.withColumn("is_open", lit(False))
    for steps_left in reversed(range(STEPS_PER_ITERATION)):
        frontier = out_edges.follow(frontier).join(
            known_paths, not_improved, "left_anti"
        )
        candidates = candidates.union(
            frontier.withColumn("is_open", lit(steps_left == 0))
        )
    best_paths = candidates.groupBy("node").agg(
        F.min(struct("path", "is_open")).alias("least")
    )
    return best_paths.select("node", "least.*")


def _chain_shortcuts(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcut edges spanning 2, 4, 8, ... edges along chains, using path doubling.

    An edge into a node of out-degree at most two continues along an edge that doesn't lead back.
    Each segment therefore has at most one successor, so doubling never increases the row count. A
    shortcut costs the sum of its edges, so it speeds up convergence without changing the result.
    """
    edges = edges.groupBy("src", "dst", "steps").agg(F.min("cost").alias("cost"))
    chain_nodes = (
        edges.groupBy("src")
        .agg(
            F.min("dst").alias("one"),
            F.max("dst").alias("other"),
            F.count("*").alias("exits"),
        )
        .where("exits <= 2")
        .withColumnRenamed("src", "dst")
    )
    segments = skew_join(edges, chain_nodes, ["dst"], "left").selectExpr(
        "src",
        "dst AS second",
        "dst",
        "nullif(if(one != src, one, other), src) AS onward",
        "cost",
        "steps",
    )
    cost_type = edges.schema["cost"].dataType.simpleString()
    # The edge count bounds path length; without this limit, segments on a cycle double forever.
    for _ in range(edges.count().bit_length() - 1):
        successors = segments.toDF(
            "dst", "onward", "end", "beyond", "more_cost", "more_steps"
        )
        segments = materialize(
            segments.join(successors, ["dst", "onward"]).selectExpr(
                "src",
                "second",
                "end AS dst",
                "beyond AS onward",
                f"(cost + more_cost)::{cost_type} AS cost",
                "steps + more_steps AS steps",
            )
        )
        yield segments.where("src != dst").select("src", "dst", "cost", "steps")


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each ``node`` with ``component``, the smallest node in its connected component.

    ``nodes`` has one column and ``links`` has two, treated as undirected edges. Large-star and
    small-star steps alternate until every component is a star around its smallest node (Kiveris et
    al., 2014). This takes about log n iterations regardless of the graph's diameter, and never
    increases the edge count.
    """
    links = links.toDF("one", "other").where("one != other")
    edges = links.selectExpr("greatest(one, other) AS high", "least(one, other) AS low")
    edges = materialize(_small_star(_large_star(edges)))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    members = (
        nodes.toDF("node").distinct().join(edges.toDF("node", "centre"), "node", "left")
    )
    return members.selectExpr("node", "coalesce(centre, node) AS component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_join(edges, min_neighbours, ["low"], "left")
    return joined.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join(edges, _min_neighbours(edges), ["high"])
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_flags = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS is_inner")
    )
    return node_flags.where("is_inner").isEmpty()


def two_hop_paths(edges: DataFrame) -> DataFrame:
    """Return each edge's two-hop alternatives as ``src``, ``dst``, ``via`` and total ``cost``.

    ``edges`` must have no self-loops and one row per pair. Joining a hub's incoming and outgoing
    edges would be quadratic. Instead, each edge is expanded at its lower-degree endpoint and the
    closing edge is looked up, which bounds the work by m^1.5 (Chiba and Nishizeki, 1985).
    """
    # List each edge twice: as outgoing from src and as incoming to dst.
    adjacency = edges.selectExpr(
        "stack(2, src, true, dst, dst, false, src) AS (node, departs, neighbour)",
        "cost",
    )
    keys = ["node", "departs"]
    degrees = adjacency.groupBy(keys).agg(F.count("*").alias("degree"))
    endpoint_exprs = [
        "if(departs, node, far_end) AS src",
        "if(departs, far_end, node) AS dst",
    ]
    low_degree_ends = materialize(
        skew_join(adjacency.withColumnRenamed("neighbour", "far_end"), degrees, keys)
        .selectExpr(*endpoint_exprs, "struct(degree, departs, node, far_end) AS view")
        .groupBy("src", "dst")
        .agg(F.min("view").alias("view"))
        .select("view.*")
    )
    near_edges = adjacency.toDF("node", "departs", "via", "near_cost")
    far_edges = adjacency.toDF("via", "departs", "far_end", "far_cost")
    # Salt manually: adaptive execution can't detect that a hub's few input rows fan out into many.
    salt_counts = low_degree_ends.groupBy(keys).agg(
        ceil(F.count("*") / EDGES_PER_SALT).alias("salts")
    )
    left, right = (
        skew_join(df, salt_counts, keys) for df in (low_degree_ends, near_edges)
    )
    return (
        left.selectExpr("*", "pmod(hash(far_end), salts) AS salt")
        .join(
            right.selectExpr("*", "explode(sequence(0, salts - 1)) AS salt"),
            [*keys, "salt"],
        )
        .join(far_edges, ["via", "departs", "far_end"])
        .selectExpr(*endpoint_exprs, "via", "near_cost + far_cost AS cost")
    )
