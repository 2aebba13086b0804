"""Tests for search and structural graph operators against brute force, with small-table and large-table plans."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import pytest

from reachweave.operators import (
    components,
    condensation,
    hierarchy,
    maintenance,
    search,
    short_lists,
)
from reachweave.operators.condensation import Condensation
from reachweave.operators.dominators import count_dominated_nodes
from reachweave.operators.questions import find_shortest_walks
from reachweave.plans import propagation
from tests.graphs import (
    MIXED_GRAPH,
    chain,
    non_null_edges,
    component_id_by_node,
    distances,
    nodes_of,
    random_graph,
    record_saves,
    collect_rows,
    materialize_rows,
    materialize_edges,
    materialize_nodes,
    mapping_to_rows,
)

REACH = distances(MIXED_GRAPH)
NODES = nodes_of(MIXED_GRAPH)
ORIGINS = {10, 20, 30, 40, 101, 102, 200, 999}


def hops_from(origins, edges):
    min_hops = dict.fromkeys(origins, 0)
    for (src, dst), hops in distances(edges).items():
        if src in origins:
            min_hops[dst] = min(hops, min_hops.get(dst, hops))
    return min_hops


def member_rows(component_by_node):
    sizes = Counter(component_by_node.values())
    return Counter(
        (node, component, sizes[component])
        for node, component in component_by_node.items()
    )


def test_reachability_and_dominator_counts_match_brute_force(at_both_scales):
    def check_reachability(workspace):
        actual = search.reach_from(
            materialize_nodes(workspace, ORIGINS),
            materialize_edges(workspace, MIXED_GRAPH),
        )
        assert collect_rows(actual) == mapping_to_rows(
            {pair: hops for pair, hops in REACH.items() if pair[0] in ORIGINS}
        )

    def check_dominators(workspace):
        reachable = set(hops_from(ORIGINS, MIXED_GRAPH)) - ORIGINS
        dominated = {
            node: reachable
            - {node}
            - set(
                hops_from(
                    ORIGINS - {node}, [edge for edge in MIXED_GRAPH if node not in edge]
                )
            )
            for node in NODES
        }
        counts = count_dominated_nodes(
            materialize_nodes(workspace, ORIGINS),
            materialize_edges(workspace, MIXED_GRAPH),
        )
        assert collect_rows(counts) == Counter(
            (node, len(nodes)) for node, nodes in dominated.items() if nodes
        )

    at_both_scales(check_reachability, check_dominators)


def test_bidirectional_search_returns_shortest_paths_for_all_queries(at_both_scales):
    hop_limits = {
        (src, dst): [None, 1, 2, 3, 0][(src + dst) % 5]
        for src in NODES | {999}
        for dst in NODES | {999}
    }
    expected = {
        pair: hops
        for pair, hops in REACH.items()
        if hop_limits[pair] is None or hops <= hop_limits[pair]
    }

    def check(workspace):
        queries = materialize_rows(
            workspace,
            mapping_to_rows(hop_limits),
            "src bigint, dst bigint, max_hops int",
        )
        walks = find_shortest_walks(
            queries, materialize_edges(workspace, MIXED_GRAPH), routes=True
        )
        assert collect_rows(walks, "src", "dst", "hops") == mapping_to_rows(expected)
        for src, dst, hops, route in walks.df.collect():
            assert (route[0], route[-1], len(route)) == (src, dst, hops + 1)
            assert set(pairwise(route)) <= non_null_edges(MIXED_GRAPH)

    at_both_scales(check)


def test_hub_is_not_expanded_once_per_query(workspace, monkeypatch):
    edges = materialize_edges(
        workspace,
        [(node, 0) for node in range(1, 1001)]
        + [(-node, node) for node in range(1, 1001)],
    )
    queries = materialize_rows(
        workspace,
        [(-node, 0, None) for node in range(1, 1001)],
        "src bigint, dst bigint, max_hops int",
    )
    saved_tables = record_saves(monkeypatch)
    assert collect_rows(find_shortest_walks(queries, edges), "hops") == Counter(
        {(2,): 1000}
    )
    assert max(table.rows for table in saved_tables) <= 4000


@pytest.mark.parametrize("max_list, max_matches", [(2, 100), (100, 30)])
def test_condensation_is_exact_when_reach_lists_overflow(
    at_both_scales, monkeypatch, max_list, max_matches
):
    monkeypatch.setattr(short_lists, "MAX_LIST", max_list)
    monkeypatch.setattr(short_lists, "MAX_EXPECTED_MATCHES", max_matches)
    component = component_id_by_node(MIXED_GRAPH)
    reaches = Counter(src for src, _ in REACH)
    reached_by = Counter(dst for _, dst in REACH)

    def check(workspace):
        graph = Condensation(materialize_edges(workspace, MIXED_GRAPH))
        assert collect_rows(graph.members) == member_rows(component)
        pair_counts = Counter((component[src], component[dst]) for src, dst in REACH)
        assert collect_rows(
            condensation.compute_condensed_closure(graph)
        ) == mapping_to_rows(pair_counts)
        counts = Counter((node, reaches[node], reached_by[node]) for node in NODES)
        assert collect_rows(condensation.reach_counts(graph)) == counts

    at_both_scales(check)


def test_aggregates_are_exact_without_materializing_hub_pairs(
    at_both_scales, monkeypatch
):
    monkeypatch.setattr(short_lists, "MAX_LIST", 19)
    monkeypatch.setattr(condensation, "FEW_OVERFLOWED", 0)
    # Add a cycle through hub 100, an edge and a longer path that bypass it, and upstream and downstream branches.
    edges = [edge for edge in non_null_edges(MIXED_GRAPH) if edge[0] < 200]
    edges += [
        (100, 99),
        (99, 100),
        (101, 130),
        (102, 10),
        (14, 131),
        (103, 101),
        (103, 40),
        (132, 20),
        (132, 133),
    ]
    reach = distances(edges)
    component = component_id_by_node(edges)
    nodes = nodes_of(edges)
    links = Counter(
        (component[src], component[dst])
        for src, dst in edges
        if component[src] != component[dst]
    )
    redundant = {
        (a, c)
        for a, c in links
        for start, b in links
        if start == a and b != c and (b, c) in reach
    }
    pairs_by_zones = {}
    for src, dst in reach:
        if src != dst:
            pairs_by_zones.setdefault((src % 3, dst % 3), []).append((src, dst))

    def check(workspace):
        graph = Condensation(materialize_edges(workspace, edges))
        assert 3 * graph.split_reach.listed.rows < len(reach)
        counts = [
            (node, sum(a == node for a, _ in reach), sum(b == node for _, b in reach))
            for node in nodes
        ]
        assert collect_rows(condensation.reach_counts(graph)) == Counter(counts)
        zones = materialize_rows(
            workspace, [(node, node % 3) for node in nodes], "node bigint, zone int"
        )
        totals = [
            (
                node,
                sum(b % 3 for a, b in reach if a == node),
                int((node, node) in reach),
            )
            for node in nodes
        ]
        assert collect_rows(condensation.sum_over_reachable(graph, zones)) == Counter(
            totals
        )
        matrix = [
            (*key, len(pairs), *(len(set(endpoints)) for endpoints in zip(*pairs)))
            for key, pairs in pairs_by_zones.items()
        ]
        assert collect_rows(
            condensation.count_reach_between_zones(graph, zones)
        ) == Counter(matrix)
        reduced_links = {
            link: count for link, count in links.items() if link not in redundant
        }
        assert collect_rows(
            condensation.transitive_reduction(graph)
        ) == mapping_to_rows(reduced_links)

    at_both_scales(check)


def test_finds_roots_and_weak_components_in_deep_graphs(at_both_scales):
    edges = chain(1, 300) + [
        (100, 250),
        (100, -5),
        (400, 401),
        (401, 402),
        (402, 401),
        (500, 500),
        (500, 501),
    ]
    reach = distances(edges)
    roots = nodes_of(edges) - {src for src, _ in edges}

    def check_nearest_roots(workspace):
        def find_nearest_root(node):
            candidates = [
                (reach[node, root], root) for root in roots if (node, root) in reach
            ]
            return (
                (node, 0)
                if node in roots
                else min(candidates, default=(None, None))[::-1]
            )

        actual = hierarchy.find_roots(materialize_edges(workspace, edges))
        assert collect_rows(actual) == Counter(
            (node, *find_nearest_root(node)) for node in nodes_of(edges)
        )

    def check_weak_components(workspace):
        expected = component_id_by_node(edges + [(dst, src) for src, dst in edges])
        assert collect_rows(
            components.weak_components(materialize_edges(workspace, edges))
        ) == member_rows(expected)

    at_both_scales(check_nearest_roots, check_weak_components)


def test_deep_search_uses_shortcuts_and_preserves_hop_counts(workspace, monkeypatch):
    monkeypatch.setattr(propagation, "HOPS_BEFORE_SHORTCUTS", 3)
    edges = chain(1, 150) + [(20, 60), (150, 100)]
    saved_tables = record_saves(monkeypatch)
    actual = search.min_hops_from_origins(
        materialize_nodes(workspace, [1]), materialize_edges(workspace, edges)
    )
    assert collect_rows(actual) == Counter(hops_from({1}, edges).items())
    assert len(saved_tables) < 20


@pytest.mark.parametrize(
    "damage, findings",
    [
        ({}, []),
        ({(10, 14): None}, [(10, 14, None, 4)]),
        ({(10, 14): 3}, [(10, 14, 3, 4)]),
        ({(10, 20): 1, (10, 21): 2, (10, 22): 3}, [(10, 20, 1, 4)]),
    ],
)
def test_audit_passes_only_for_correct_closure(workspace, damage, findings):
    rows = mapping_to_rows(
        {pair: hops for pair, hops in (REACH | damage).items() if hops}
    )
    stored = materialize_rows(workspace, rows, "src bigint, dst bigint, hops bigint")
    assert collect_rows(
        maintenance.audit_closure(stored, materialize_edges(workspace, MIXED_GRAPH))
    ) == Counter(findings)


@pytest.mark.parametrize("seed", [1, 2])
def test_incremental_distance_update_matches_full_recompute(
    workspace, monkeypatch, seed
):
    monkeypatch.setattr(maintenance, "REPAIR_SHARE", 1.0)
    old_edges = non_null_edges(random_graph(seed, nodes=40, edges=80))
    toggled_edges = set(sorted(old_edges)[::4]) | non_null_edges(
        random_graph(-seed - 5, nodes=44, edges=10)
    )
    old = hops_from({0, 1, 2}, old_edges)
    new = hops_from({0, 1, 2}, old_edges ^ toggled_edges)
    changes = maintenance.compute_hop_changes(
        materialize_rows(workspace, old.items(), "node bigint, hops bigint"),
        materialize_nodes(workspace, {0, 1, 2}),
        materialize_edges(workspace, list(old_edges ^ toggled_edges)),
        materialize_rows(
            workspace,
            [(*edge, edge not in old_edges) for edge in toggled_edges],
            "src bigint, dst bigint, is_up boolean",
        ),
    )
    expected = Counter(
        (node, old.get(node), new.get(node))
        for node in old | new
        if old.get(node) != new.get(node)
    )
    assert expected and collect_rows(changes) == expected


def test_only_one_reach_list_per_component_is_exploded(workspace, monkeypatch):
    left_row_counts = []
    original_lookup = condensation.lookup
    monkeypatch.setattr(
        condensation,
        "lookup",
        lambda left, *args: left_row_counts.append(left.rows)
        or original_lookup(left, *args),
    )
    monkeypatch.setattr(
        short_lists, "unfold", lambda _: pytest.fail("all lists were unfolded")
    )
    graph = Condensation(materialize_edges(workspace, [*chain(0, 6), (6, 0), (3, 9)]))
    assert collect_rows(condensation.compute_condensed_closure(graph)) == Counter(
        [(0, 0, 49), (0, 9, 7)]
    )
    assert max(left_row_counts) == 8
