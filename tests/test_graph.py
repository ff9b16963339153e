import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import spark_partition_id

from lakeload.operators import graph
from lakeload.plans import airports
from lakeload.session import session_settings
from tests.brute_force import dijkstra
from tests.comparison import assert_rows_equal, get_physical_plan, query_duckdb

EDGES_SCHEMA = "src int, dst int, cost long"


def load_legs_and_hub(data_dir):
    legs = query_duckdb(data_dir, "SELECT origin, dest, price FROM flight_legs")
    valid_legs = [leg for leg in legs if None not in leg[:2]]
    out_degree = Counter(origin for origin, _ in {leg[:2] for leg in valid_legs})
    return valid_legs, min(
        out_degree, key=lambda airport: (-out_degree[airport], airport), default=None
    )


def test_hops_from_hub(spark, data_dir):
    legs, hub = load_legs_and_hub(data_dir)
    distances = dijkstra([(origin, dest, 1) for origin, dest, _ in legs], hub)
    all_airports = {airport for leg in legs for airport in leg[:2]}
    expected = [
        (airport, hub, distances.get(airport, [None])[0]) for airport in all_airports
    ]
    assert_rows_equal(airports.airport_hops_from_hub(spark, data_dir), expected)


def test_cheapest_fares_from_hub(spark, data_dir):
    legs, hub = load_legs_and_hub(data_dir)
    edges = [
        (*leg[:2], round(leg[2] * 100))
        for leg in legs
        if 0.01 <= (leg[2] or 0) < math.inf
    ]
    distances = dijkstra(edges, hub) if legs else {}
    expected = [
        (airport, hub, cents / 100, hops)
        for airport, (cents, hops) in distances.items()
    ]
    assert_rows_equal(airports.cheapest_fares_from_hub(spark, data_dir), expected)


def test_route_networks(spark, data_dir):
    legs = query_duckdb(data_dir, "SELECT DISTINCT origin, dest FROM flight_legs")
    edges = [
        (*endpoints, 0)
        for leg in legs
        if None not in leg
        for endpoints in (leg, leg[::-1])
    ]
    expected = {}
    for airport in sorted({endpoint for leg in legs for endpoint in leg} - {None}):
        if airport not in expected:
            component = dijkstra(edges, airport)
            expected |= {node: (node, airport, len(component)) for node in component}
    assert_rows_equal(airports.route_networks(spark, data_dir), expected.values())


@pytest.mark.parametrize("shape", ["two-way chain", "one-way ring with side doors"])
def test_shortest_paths_converge_in_few_iterations_on_long_chains(
    spark, monkeypatch, shape
):
    rng, length = random.Random(2), 2_000
    edges = [(node, node + 1, rng.randrange(3)) for node in range(length)]
    if shape == "two-way chain":
        edges += [(dst, src, cost) for src, dst, cost in edges]
    else:
        edges += [
            (length, 0, 1),
            (5, 700, 650),
            (900, 1500, 9999),
            (1200, 1200, 0),
            (3, 4, 9),
        ]
    calls, checkpoint = [], graph.checkpoint
    monkeypatch.setattr(
        graph, "checkpoint", lambda df: calls.append(1) or checkpoint(df)
    )

    paths = graph.shortest_paths(
        spark.createDataFrame(edges, EDGES_SCHEMA), spark.sql("SELECT 0")
    )

    assert_rows_equal(
        paths, [(node, 0, *best) for node, best in dijkstra(edges, 0).items()]
    )
    assert len(calls) < 25


def test_connected_components_on_long_chains_with_random_node_ids(spark):
    nodes = random.Random(3).sample(range(900), 900)
    chains = [nodes[:600], nodes[600:899], nodes[899:]]
    edges = spark.createDataFrame(
        [edge for chain in chains for edge in pairwise(chain)]
    )
    expected = [(node, min(chain)) for chain in chains for node in chain]
    assert_rows_equal(graph.connected_components(spark.range(900), edges), expected)


@pytest.mark.parametrize("width", [2, 100], ids=["ladder", "grid"])
@pytest.mark.parametrize("label", ["{}", "xxhash64({})"], ids=["in order", "shuffled"])
def test_connected_components_converge_in_logarithmic_iterations(
    spark, monkeypatch, width, label
):
    num_nodes = 10_000
    neighbours_expr = f"explode(array(if((id + 1) % {width} > 0, id + 1, null), id + {width})) AS other"
    edges = (
        spark.range(num_nodes)
        .selectExpr("id", neighbours_expr)
        .where(f"other < {num_nodes}")
    )
    nodes = spark.range(num_nodes).selectExpr(label.format("id"))
    calls, materialize = [], graph.materialize
    monkeypatch.setattr(
        graph, "materialize", lambda df: calls.append(1) or materialize(df)
    )

    actual = graph.connected_components(
        nodes, edges.selectExpr(*map(label.format, edges.columns))
    )

    assert_rows_equal(
        actual.groupBy("component").count(),
        [(nodes.groupBy().min().first()[0], num_nodes)],
    )
    assert len(calls) <= math.log2(num_nodes) + 1


def test_frontier_expansion_does_not_shuffle_edges(spark):
    spokes = spark.range(1, 1001).selectExpr(
        "stack(2, 0L, id, id, -id) AS (src, dst)", "1 AS cost"
    )
    adjacency = graph._Exits.of(graph.materialize(spokes.selectExpr("*", "1 AS steps")))
    partition_counts = (
        adjacency.edges.where("node = 0").groupBy(spark_partition_id()).count()
    )
    assert partition_counts.count() > 1
    frontier = spark.range(7, 8).selectExpr(
        "id AS node", "struct(0L AS source, 1 AS cost, 1 AS steps) AS path"
    )
    with session_settings(spark, graph.PRESERVE_PARTITIONING_CONF):
        expanded = adjacency.follow(frontier)
        assert_rows_equal(expanded, [(-7, (0, 2, 2))])
        assert (
            len(
                re.findall(
                    r"Exchange hashpartitioning\(node\S+ stripe",
                    get_physical_plan(expanded),
                )
            )
            == 1
        )


def test_shortest_paths_break_cost_ties_by_fewest_hops(spark):
    edges = spark.createDataFrame(
        [(0, 1, 1), (1, 2, 1), (0, 2, 2), (2, 3, 1), (0, 3, 9)], EDGES_SCHEMA
    )
    paths = graph.shortest_paths(edges, spark.sql("SELECT 0")).drop("source")
    assert_rows_equal(paths, [(0, 0, 0), (1, 1, 1), (2, 2, 1), (3, 3, 2)])


def test_two_hop_paths_avoid_join_explosion_at_hubs(spark):
    # Joining the hub's incoming and outgoing edges would produce 10 billion rows.
    spokes = spark.range(1, 100_001).selectExpr(
        "stack(2, 0L, id, id, 0L) AS (src, dst)", "id AS cost"
    )
    edges = spokes.union(spark.sql("SELECT 3L, 4L, 100L"))
    assert_rows_equal(
        graph.two_hop_paths(edges), [(3, 4, 0, 7), (0, 4, 3, 103), (3, 0, 4, 104)]
    )
