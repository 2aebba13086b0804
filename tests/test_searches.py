"""Tests of weighted, temporal and bidirectional searches against brute force, using small- and large-table plans."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta

import pytest

from reachweave.operators import hierarchy, questions, search, short_lists
from reachweave.operators.condensation import Condensation
from reachweave.operators.regions import assign_bow_tie_regions
from reachweave.operators.timeline import answer_as_of
from tests.graphs import (
    MIXED_GRAPH,
    non_null_edges,
    distances,
    nodes_of,
    collect_rows,
    materialize_rows,
    materialize_edges,
    materialize_nodes,
    mapping_to_rows,
)
from tests.networks import START

EDGES = sorted(non_null_edges(MIXED_GRAPH))
REACH = distances(EDGES)
NODES = sorted(nodes_of(EDGES))
ORIGINS = {10, 20, 30, 101, 200, 205, 999}


def bellman_ford(extend_path, edges, initial_value):
    """Return the minimum value from each origin to every other reachable node by relaxing edges until convergence."""
    best = {(origin, origin): initial_value for origin in ORIGINS}
    changed = True
    while changed:
        changed = False
        for (origin, node), value in list(best.items()):
            for dst, candidate in (
                (dst, extend_path(value, weight))
                for src, dst, weight in edges
                if src == node
            ):
                if candidate is not None and (
                    (origin, dst) not in best or candidate < best[origin, dst]
                ):
                    best[origin, dst], changed = candidate, True
    return mapping_to_rows(
        {pair: value for pair, value in best.items() if pair[0] != pair[1]}
    )


@pytest.fixture
def hubs_everywhere(monkeypatch):
    """Lower the thresholds so that searches stop at hubs and fall back to the index on a graph of any size."""
    monkeypatch.setattr(questions, "CHEAP_EDGES", 2)
    monkeypatch.setattr(questions, "HUB_SHARE", 0.2)
    monkeypatch.setattr(questions, "VISITS_BEFORE_INDEX", 0)


def test_lowest_costs_and_earliest_arrivals(at_both_scales):
    rng = random.Random(4)
    weighted_edges = [(*edge, rng.choice([0, 1, 2, 9])) for edge in EDGES]
    temporal_edges = list(
        {(*edge, START + timedelta(hours=rng.randrange(4))) for edge in EDGES * 2}
    )

    def check_lowest_cost(workspace):
        edges = materialize_rows(
            workspace, weighted_edges, "src bigint, dst bigint, cost bigint"
        )
        actual = search.lowest_cost(materialize_nodes(workspace, ORIGINS), edges)
        assert collect_rows(actual) == bellman_ford(
            lambda total, cost: total + cost, weighted_edges, 0
        )

    def check_earliest_arrival(workspace):
        edges = materialize_rows(
            workspace, temporal_edges, "src bigint, dst bigint, seen_at timestamp_ntz"
        )
        actual = search.earliest_arrival(materialize_nodes(workspace, ORIGINS), edges)
        assert collect_rows(actual) == bellman_ford(
            lambda arrival, seen_at: seen_at if seen_at >= arrival else None,
            temporal_edges,
            START,
        )

    at_both_scales(check_lowest_cost, check_earliest_arrival)


@pytest.mark.parametrize("many_parents", [2, hierarchy.MANY_PARENTS])
def test_nearest_common_ancestors_of_all_pairs(
    at_both_scales, monkeypatch, many_parents
):
    monkeypatch.setattr(hierarchy, "MANY_PARENTS", many_parents)
    hops = REACH | {(node, node): 0 for node in NODES}
    query_pairs = [(a, b) for a in [*NODES, 999] for b in NODES]
    expected = Counter()
    for a, b in query_pairs:
        if common_ancestors := [
            (hops[a, n] + hops[b, n], n)
            for n in NODES
            if (a, n) in hops and (b, n) in hops
        ]:
            node = min(common_ancestors)[1]
            expected[a, b, node, hops[a, node], hops[b, node]] = 1

    def check(workspace):
        actual = hierarchy.find_nearest_common_ancestors(
            materialize_edges(workspace, query_pairs),
            materialize_edges(workspace, EDGES),
        )
        assert collect_rows(actual) == expected

    at_both_scales(check)


@pytest.mark.parametrize("max_list", [1, short_lists.MAX_LIST])
def test_shortest_cycles(workspace, monkeypatch, max_list):
    monkeypatch.setattr(short_lists, "MAX_LIST", max_list)
    edges = [*EDGES, (21, 21)]
    expected = Counter(
        (src, hops) for (src, dst), hops in distances(edges).items() if src == dst
    )
    assert (
        collect_rows(
            questions.find_shortest_cycles(materialize_edges(workspace, edges))
        )
        == expected
    )


def test_finds_shortest_walks_when_searches_stop_at_hubs(workspace, hubs_everywhere):
    queries = materialize_rows(
        workspace,
        [(a, b, None) for a in NODES for b in NODES],
        "src bigint, dst bigint, max_hops int",
    )
    assert collect_rows(
        questions.find_shortest_walks(queries, materialize_edges(workspace, EDGES))
    ) == mapping_to_rows(REACH)


def test_reachability_as_of_each_timestamp(workspace, hubs_everywhere):
    rng = random.Random(6)
    timestamps = [START + timedelta(hours=hour) for hour in range(4)]
    intervals = [(None, None)] * 5 + [
        (timestamps[1], None),
        (None, timestamps[2]),
        (timestamps[1], timestamps[3]),
    ]
    lifetimes = [(*edge, *rng.choice(intervals)) for edge in EDGES]
    query_nodes = [node for node in NODES if 200 <= node < 300]
    requests = [
        (a, b, rng.choice([None, 2, 4]), ts)
        for a in query_nodes
        for b in query_nodes
        for ts in timestamps
    ]
    reach = {
        ts: distances(
            (a, b)
            for a, b, since, until in lifetimes
            if (since or ts) <= ts and (not until or ts < until)
        )
        for ts in timestamps
    }
    answers = answer_as_of(
        materialize_rows(
            workspace,
            requests,
            "src bigint, dst bigint, max_hops int, asked_at timestamp_ntz",
        ),
        materialize_rows(
            workspace,
            lifetimes,
            "src bigint, dst bigint, up_from timestamp_ntz, up_until timestamp_ntz",
        ),
    )
    expected = [
        (a, b, limit, ts, reach[ts].get((a, b), 100) <= (limit or 99))
        for a, b, limit, ts in requests
    ]
    assert collect_rows(answers) == Counter(expected)


def test_assigns_all_bow_tie_regions(workspace):
    edges = [
        (1, 2),
        (2, 3),
        (3, 2),
        (3, 4),
        (1, 5),
        (5, 4),
        (1, 6),
        (7, 4),
        (7, 8),
        (10, 11),
        (11, 10),
    ]
    regions = {
        "in": [1],
        "core": [2, 3],
        "out": [4],
        "tube": [5],
        "tendril": [6, 7],
        "other": [8, 10, 11],
    }
    expected = Counter(
        (node, region) for region, nodes in regions.items() for node in nodes
    )
    assert (
        collect_rows(
            assign_bow_tie_regions(Condensation(materialize_edges(workspace, edges)))
        )
        == expected
    )
