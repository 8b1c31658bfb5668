"""Graph operators and the zone reports built on them, checked against brute-force results."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from hailstone.operators.communities import find_communities
from hailstone.operators.components import connected_components
from hailstone.operators.pagerank import pagerank
from hailstone.plain_sql import expand_includes
from hailstone.reports.network import (
    zone_communities,
    zone_fastest_paths,
    zone_flow_rank,
)
from tests.compare import assert_rows_equal, fetch_sql_rows

EDGES_SCHEMA = "src bigint, dst bigint, weight bigint"
TRIPS_PER_ROUTE_SQL = expand_includes("""
    SELECT pickup_location_id AS src, dropoff_location_id AS dst, count(*)
    FROM ${ingest/distinct_trips} WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY ALL
""")
ROUTE_DURATIONS_SQL = expand_includes("""
    SELECT pickup_location_id AS src, dropoff_location_id AS dst,
        list(duration ORDER BY duration)[(count(*) + 1) // 2]
    FROM ${ingest/distinct_trips} WHERE src <> dst AND duration BETWEEN 60 AND 10800
    GROUP BY src, dst HAVING count(*) >= 3
""")


def power_iteration_pagerank(nodes, edges, damping):
    """Compute reference PageRank scores by power iteration."""
    out_weight = Counter()
    for src, _, weight in edges:
        out_weight[src] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(300):
        teleport_mass = sum(
            score * (1 - damping * bool(out_weight[n])) for n, score in scores.items()
        )
        next_scores = dict.fromkeys(nodes, teleport_mass / len(nodes))
        for src, dst, weight in edges:
            next_scores[dst] += scores[src] * damping * weight / out_weight[src]
        scores = next_scores
    return scores


def modularity(edges, membership):
    total = sum(weight for *_, weight in edges)
    internal_weight = sum(
        weight for src, dst, weight in edges if membership[src] == membership[dst]
    )
    degrees = Counter()
    for src, dst, weight in edges:
        degrees[membership[src]] += weight
        degrees[membership[dst]] += weight
    return internal_weight / total - sum(
        (degree / (2 * total)) ** 2 for degree in degrees.values()
    )


def assert_communities_locally_optimal(edges, membership):
    labels = set(membership.values())
    moves = [
        {**membership, node: label}
        for node, label in product(membership, [*labels, "new"])
    ]
    merges = [
        {
            node: target if label == source else label
            for node, label in membership.items()
        }
        for target, source in combinations(labels, 2)
    ]
    best_modularity = max(modularity(edges, candidate) for candidate in moves + merges)
    assert best_modularity <= modularity(edges, membership) + 1e-9
    assert all(
        label == min(n for n in membership if membership[n] == label)
        for label in labels
    )


def test_connected_components_of_chain_star_and_pairs(frame):
    chain = list(range(-10, 15))
    star = [500, *range(400, 440)]
    random.Random(3).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in star),
        (700, 701),
        (701, 700),
        (9, 9),
    ]
    rows = connected_components(frame(edges, "src bigint, dst bigint")).collect()
    components = {
        label: sorted(node for node, node_label in rows if node_label == label)
        for _, label in rows
    }
    assert sorted(components.values()) == [sorted(chain), sorted(star), [700, 701]]
    assert all(label in members for label, members in components.items())


def test_pagerank_with_self_loop_dangling_node_and_isolated_node(frame):
    nodes = [1, 2, 3, 4, 5]
    edges = [(1, 1, 2), (1, 2, 5), (2, 3, 1), (2, 1, 1), (4, 1, 9)]
    scores = pagerank(
        frame(zip(nodes), "node bigint"), frame(edges, EDGES_SCHEMA), 0.3, 1e-6
    )
    assert dict(scores.collect()) == pytest.approx(
        power_iteration_pagerank(nodes, edges, 0.3), abs=1e-6
    )


def test_communities_of_two_triangles_joined_by_bridge(frame):
    edges = [
        (1, 2, 5),
        (2, 3, 4),
        (3, 1, 5),
        (4, 5, 6),
        (5, 6, 5),
        (6, 4, 3),
        (3, 4, 1),
    ]
    communities = find_communities(frame(edges, EDGES_SCHEMA)).select(
        "node", "community"
    )
    assert dict(communities.collect()) == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4}


def test_find_communities_splits_ring_but_not_single_edge(frame):
    ring = [(node, (node + 1) % 9, 1) for node in range(9)]
    membership = dict(
        find_communities(frame(ring, EDGES_SCHEMA)).drop("degree").collect()
    )
    assert modularity(ring, membership) > 0
    assert_communities_locally_optimal(ring, membership)
    assert_rows_equal(
        find_communities(frame([(1, 2, 3)], EDGES_SCHEMA), restarts=1),
        [(1, 3, 1), (2, 3, 1)],
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_zone_flow_rank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    zones = {zone for (zone,) in fetch_sql_rows("SELECT zone_id FROM zones", data_dir)}
    edges = [
        edge
        for edge in fetch_sql_rows(TRIPS_PER_ROUTE_SQL, data_dir)
        if set(edge[:2]) <= zones
    ]
    scores = power_iteration_pagerank(zones, edges, 0.85)

    def count_trips(endpoint, zone):
        return sum(edge[2] for edge in edges if edge[endpoint] == zone)

    expected = [
        (zone, count_trips(0, zone), count_trips(1, zone), scores[zone])
        for zone in zones
    ]
    assert_rows_equal(zone_flow_rank(spark, data_dir), expected)


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_zone_fastest_paths(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    durations = {
        (src, dst): seconds
        for src, dst, seconds in fetch_sql_rows(ROUTE_DURATIONS_SQL, data_dir)
    }
    zones = sorted({zone for route in durations for zone in route})
    # Floyd-Warshall with edge cost seconds * 1000 + 1, so path costs encode duration and hop count.
    cost = np.array(
        [[durations.get((a, b), np.inf) * 1000 + 1 for b in zones] for a in zones]
    )
    for via in range(len(zones)):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via], :])
    expected = [
        (a, b, *divmod(int(cost[i, j]), 1000), durations.get((a, b)))
        for (i, a), (j, b) in product(enumerate(zones), repeat=2)
        if a != b and np.isfinite(cost[i, j])
    ]
    assert_rows_equal(zone_fastest_paths(spark, data_dir), expected)


@pytest.mark.parametrize("folder", ["awkward_dir", "tiny_dir"])
def test_zone_communities(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    edges = [
        edge
        for edge in fetch_sql_rows(TRIPS_PER_ROUTE_SQL, data_dir)
        if edge[0] != edge[1]
    ]
    rows = zone_communities(spark, data_dir).collect()
    membership = {row.zone_id: row.area_id for row in rows}
    assert set(membership) == {zone for edge in edges for zone in edge[:2]}
    assert all(
        row.trip_ends == sum(e[2] for e in edges if row.zone_id in e[:2])
        for row in rows
    )
    assert modularity(edges, membership) > 0
    assert_communities_locally_optimal(edges, membership)


@pytest.mark.parametrize("job", [zone_flow_rank, zone_fastest_paths, zone_communities])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
