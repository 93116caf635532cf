"""Test graph operators against brute-force results on long chains, cycles, self-loops and disconnected components."""

import heapq
import random
from collections import defaultdict
from decimal import Decimal
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pytest

from faremart.operators import graphs
from faremart.plans.network import (
    airport_importance,
    cheapest_fare_paths,
    route_network_groups,
)
from faremart.plans.network_sql import ROUTE_NETWORK_GROUPS
from tests.builders import fare, write_tables
from tests.comparing import assert_matches_sql


def tangle():
    rng = random.Random(7)
    hubs = [f"H{n}" for n in range(14)]
    chain = [f"C{n:02d}" for n in range(45, 0, -1)]
    ring = [f"R{n:02d}" for n in range(20)]
    routes = [(rng.choice(hubs), rng.choice(hubs)) for _ in range(45)]
    routes += [
        *pairwise([hubs[0], *chain]),
        *pairwise([*ring, ring[0]]),
        ("C10", "C14"),
        ("loop", "loop"),
    ]
    flights = [
        (*route, Decimal(rng.choice([1, 1, 2, 3, 50])))
        for route in routes
        for _ in range(rng.randrange(1, 3))
    ]
    return flights + [
        ("C44", "C02", Decimal(5000)),
        ("free", "H1", Decimal(0)),
        ("H1", "owed", Decimal(-5)),
    ]


@pytest.fixture(
    scope="module",
    params=[tangle(), [("A", "B", Decimal(1))]],
    ids=["tangle", "one flight"],
)
def network(request, tmp_path_factory):
    rows = [
        fare(n, price, source_code=src, destination_code=dst)
        for n, (src, dst, price) in enumerate(request.param)
    ]
    return request.param, write_tables(
        tmp_path_factory.mktemp("network"), fare_history=rows
    )


def dijkstra(adjacency, source, weight_fn):
    distances, queue = {}, [(0, 0, source)]
    while queue:
        cost, hops, airport = heapq.heappop(queue)
        if airport not in distances:
            distances[airport] = (cost, hops)
            for neighbor, price in adjacency[airport].items():
                heapq.heappush(queue, (cost + weight_fn(price), hops + 1, neighbor))
    del distances[source]
    return distances


def test_cheapest_paths_match_dijkstra(spark, network):
    flights, data_dir = network
    graph = defaultdict(dict)
    for src, dst, price in flights:
        if src != dst and price > 0:
            graph[src][dst] = min(price, graph[src].get(dst, price))
    expected = []
    for src in list(graph):
        min_hops = dijkstra(graph, src, lambda price: 1)
        expected += [
            (src, dst, *best, min_hops[dst][0], graph[src].get(dst))
            for dst, best in dijkstra(graph, src, Decimal).items()
        ]
    assert sorted(cheapest_fare_paths(spark, data_dir).collect()) == sorted(expected)


def test_page_rank_matches_closed_form_solution(spark, network):
    flights, data_dir = network
    airports = sorted({code for flight in flights for code in flight[:2]})
    size = len(airports)
    bookings = np.zeros((size, size))
    for src, dst, _ in flights:
        bookings[airports.index(src), airports.index(dst)] += 1
    transition_matrix = np.array(
        [row / row.sum() if row.any() else np.full(size, 1 / size) for row in bookings]
    )
    expected_scores = np.linalg.solve(
        np.eye(size) - 0.85 * transition_matrix.T, np.full(size, 0.15 / size)
    )

    codes, actual_scores, outgoing, incoming = zip(
        *sorted(airport_importance(spark, data_dir).collect())
    )
    assert list(codes) == airports
    assert actual_scores == pytest.approx(expected_scores, rel=1e-9)
    assert (list(outgoing), list(incoming)) == (
        bookings.sum(axis=1).tolist(),
        bookings.sum(axis=0).tolist(),
    )


def test_network_groups_match_transitive_closure(spark, network):
    _, data_dir = network
    assert_matches_sql(
        route_network_groups(spark, data_dir), data_dir, ROUTE_NETWORK_GROUPS
    )


@pytest.mark.parametrize(
    "find_components", [graphs.connected_components, graphs.strong_components]
)
def test_components_converge_in_few_iterations_on_long_cycle(spark, find_components):
    edges_df = spark.range(1000).selectExpr(
        "string(id) AS src", "string((id + 1) % 1000) AS dst"
    )
    with patch.object(
        graphs, "materialize_measured", wraps=graphs.materialize_measured
    ) as materialize_spy:
        sizes = find_components(edges_df).groupBy("component").count().collect()
    assert [size for _, size in sizes] == [1000]
    assert materialize_spy.call_count <= 20
