"""Test that operators limit shuffles and writes on large graphs while still returning complete results."""

from __future__ import annotations

from collections import Counter
from contextlib import redirect_stdout
from io import StringIO

import pytest

from reachweave import Workspace
from reachweave.operators import condensation, impact, islands, maintenance, short_lists
from reachweave.queries.reach import reachable_files, zone_reach_matrix
from tests.graphs import (
    MIXED_GRAPH,
    chain,
    distances,
    nodes_of,
    record_saves,
    collect_rows,
    materialize_rows,
    materialize_edges,
    mapping_to_rows,
)

RINGS = [
    (start + n, start + (n + 1) % 4) for start in range(0, 24, 4) for n in range(4)
]
EDGES = [*RINGS, (0, 4), (1, 5), (4, 8), (2, 8), (9, -1), (12, -1), (30, 16)]
PAIRS = distances(EDGES)


@pytest.fixture
def large(shuffling_spark):
    with Workspace(shuffling_spark) as workspace:
        yield workspace


def get_query_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def test_extend_closure_filters_stored_pairs_by_source_without_shuffle(
    spark, monkeypatch
):
    session = spark.newSession()
    plans = {}
    original_save = Workspace.save
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")

    def record_plan_and_save(self, df, **metrics):
        plans[tuple(df.columns)] = get_query_plan(df)
        return original_save(self, df, **metrics)

    monkeypatch.setattr(Workspace, "save", record_plan_and_save)
    edges = chain(0, 40)
    added_edges = [(3, node) for node in range(100, 150)]
    with Workspace(session) as workspace:
        tables = [
            materialize_rows(
                workspace,
                [(*pair, since) for pair in pairs],
                "src bigint, dst bigint, since int",
            )
            for pairs, since in ((distances(edges), 0), (edges, 0), (added_edges, 1))
        ]
        actual = collect_rows(
            maintenance.extend_closure(*tables).pairs, "src", "dst", "since"
        )
    assert actual == Counter(
        (src, dst, 1) for src in range(4) for _, dst in added_edges
    )
    assert "SortMergeJoin" not in plans["source", "node", "since"]


@pytest.mark.parametrize(
    "module, limit, value",
    [
        (islands, "MAX_MERGES", 2),
        (islands, "MAX_TIES", 1),
        (short_lists, "MAX_LIST", 9),
    ],
)
def test_components_are_complete_within_and_across_islands(
    large, monkeypatch, module, limit, value
):
    monkeypatch.setattr(module, limit, value)
    edges = [
        *MIXED_GRAPH,
        *((src + 9000, dst + 9000) for src, dst in [*EDGES, (40, 40)]),
    ]
    pairs, nodes = distances(edges), nodes_of(edges)
    labels = {
        a: min(b for b in nodes if a == b or ((a, b) in pairs and (b, a) in pairs))
        for a in nodes
    }
    sizes = Counter(labels.values())
    graph = condensation.Condensation(materialize_edges(large, edges))
    assert collect_rows(graph.members) == Counter(
        (node, labels[node], sizes[labels[node]]) for node in nodes
    )
    assert collect_rows(graph.links) == mapping_to_rows(
        Counter((labels[a], labels[b]) for a, b in set(edges) if None not in (a, b))
    )
    expected_reach = Counter(
        {(labels[a], labels[b], sizes[labels[a]], sizes[labels[b]]) for a, b in pairs}
    )
    assert (
        collect_rows(graph.sized_reach, "src", "dst", "src_size", "dst_size")
        == expected_reach
    )
    assert 0 < graph.short_lists.condensed.members.rows < len({src for src, _ in edges})


def test_impact_counts_pairs_only_between_cells_of_proposed_links(
    workspace, monkeypatch
):
    edges = [edge for start in range(0, 200, 10) for edge in chain(start, start + 4)]
    saved_tables = record_saves(monkeypatch)
    pairs = distances(edges)
    graph = condensation.Condensation(materialize_edges(workspace, edges))
    actual = collect_rows(
        impact.compute_link_impact(graph, materialize_edges(workspace, [(13, 11)]))
    )
    assert actual == Counter(
        [(13, 11, len(distances([*edges, (13, 11)])) - len(pairs), True)]
    )
    [cell_pair_count] = [
        table.rows
        for table in saved_tables
        if table.df.columns == ["upper", "lower", "pairs"]
    ]
    assert cell_pair_count < len(pairs) // 10


@pytest.fixture(scope="module")
def condensed(shuffling_spark):
    """Yield the condensation of EDGES and the total number of rows it saved, keyed by column name."""
    with Workspace(shuffling_spark) as workspace:
        with pytest.MonkeyPatch.context() as patch:
            saved_tables = record_saves(patch)
            graph = condensation.Condensation(materialize_edges(workspace, EDGES))
            assert graph.links.rows and graph.reach.rows
        yield graph, sum(
            (
                Counter(dict.fromkeys(table.df.columns, table.rows))
                for table in saved_tables
            ),
            Counter(),
        )


def test_exact_reach_counts_reuse_component_sizes_from_pairs(condensed):
    counts = condensation.reach_counts(condensed[0])
    outbound_counts, inbound_counts = map(Counter, zip(*PAIRS))
    assert get_query_plan(counts.df).count("SortMergeJoin") == 1
    assert collect_rows(counts) == Counter(
        (node, outbound_counts[node], inbound_counts[node]) for node in nodes_of(EDGES)
    )


def test_zone_aggregation_does_not_rematerialize_island_reach_lists(condensed):
    graph, saved_rows = condensed
    matrix = condensation.count_reach_between_zones(
        graph, graph.members.select("node", "pmod(node, 3) AS zone")
    )
    pair_counts = Counter((src % 3, dst % 3) for src, dst in PAIRS if src != dst)
    assert collect_rows(matrix, "src_zone", "dst_zone", "pairs") == mapping_to_rows(
        pair_counts
    )
    assert not saved_rows["reached"]


def test_cycle_labelling_skips_island_edge_lookup(condensed):
    graph, saved_rows = condensed
    expected = Counter((node, (node, node) in PAIRS) for node in nodes_of(EDGES))
    assert collect_rows(graph.cyclic_members, "node", "cyclic") == expected
    assert not saved_rows["src_component"]


def test_transitive_reduction_reuses_island_links_and_reachability(condensed):
    graph, saved_rows = condensed
    expected = [(0, 4, 2), (4, 8, 1), (8, -1, 1), (12, -1, 1), (30, 16, 1)]
    assert collect_rows(condensation.transitive_reduction(graph)) == Counter(expected)
    assert not saved_rows["src_component"] and not saved_rows["dst_size"]


def test_sum_over_reachable_does_not_materialize_island_pairs(condensed):
    graph, saved_rows = condensed
    totals = condensation.sum_over_reachable(
        graph, graph.members.select("node", "node AS files")
    )
    expected = Counter(
        (node, sum(dst for src, dst in PAIRS if src == node))
        for node in nodes_of(EDGES)
    )
    assert collect_rows(totals, "node", "files") == expected
    assert not saved_rows["dst_size"]


@pytest.mark.parametrize("order", [("src", "dst"), ("hops", "dst")])
def test_audit_partitions_by_run_and_reports_all_mismatches(large, monkeypatch, order):
    monkeypatch.setattr(maintenance, "PAIRS_PER_RUN", 32, raising=False)
    monkeypatch.setattr(maintenance, "MAX_LIST", 3, raising=False)
    edges = [*EDGES[1:], (50, 0), *((21, node) for node in range(60, 64))]
    # Inject synthetic errors: missing pairs, duplicate pairs and null fields.
    corrupt_rows = [(8, 9, 7), (None, 4, 1), (12, None, 2), (13, 4, None), (70, 8, 0)]
    stored = [row for row in mapping_to_rows(PAIRS) if sum(row) % 7] + corrupt_rows
    walks = [*stored, *((src, src, 0) for src, _ in edges)]
    implied = [
        (a, c, hops + 1)
        for a, b, hops in walks
        for via, c in edges
        if via == b and hops is not None
    ]

    def get_min_hops(rows, pair):
        return min(
            (row[2] for row in rows if row[:2] == pair and row[2] is not None),
            default=None,
        )

    comparisons = {
        (*row[:2], get_min_hops(stored, row[:2]), get_min_hops(implied, row[:2]))
        for row in stored + implied
    }
    stored_df = (
        materialize_rows(large, stored, "src bigint, dst bigint, hops bigint")
        .df.coalesce(1)
        .sortWithinPartitions(*order)
    )
    mismatches = maintenance.audit_closure(
        large.save(stored_df), materialize_edges(large, edges)
    )
    assert collect_rows(mismatches) == Counter(
        row for row in comparisons if row[2] != row[3]
    )
    assert "hashpartitioning(run" in get_query_plan(mismatches)


@pytest.fixture
def network(large, tmp_path):
    """Write EDGES as a network; return its path and {peer: (zone, files)}. Peers and nodes only partly overlap."""
    peers = {node: ("ab"[node % 2], node) for node in range(2, 33)}
    rows = [(node, *values) for node, values in peers.items()]
    peers_table = materialize_rows(
        large, rows, "peer_id bigint, net_zone string, shared_files bigint"
    )
    peers_table.df.write.parquet(str(tmp_path / "peers.parquet"))
    materialize_edges(large, EDGES).df.write.parquet(
        str(tmp_path / "peer_links.parquet")
    )
    return str(tmp_path), peers


def test_zones_are_joined_to_components_once(large, network, monkeypatch):
    (folder, peers), saved_tables = network, record_saves(monkeypatch)
    pair_counts = Counter(
        tuple(peers.get(node, ["unknown"])[0] for node in pair)
        for pair in PAIRS
        if pair[0] != pair[1]
    )
    assert collect_rows(
        zone_reach_matrix(large.spark, folder), "src_zone", "dst_zone", "pairs"
    ) == mapping_to_rows(pair_counts)
    assert ["node", "zone"] not in [table.df.columns for table in saved_tables]


def test_cycle_labelling_uses_only_component_sizes_and_self_loops(
    workspace, monkeypatch
):
    edges = [*EDGES, (30, 30), (1, 1)]
    saved_tables = record_saves(monkeypatch)
    members = condensation.Condensation(
        materialize_edges(workspace, edges)
    ).cyclic_members
    pairs = distances(edges)
    assert collect_rows(members, "node", "cyclic") == Counter(
        (node, (node, node) in pairs) for node in nodes_of(edges)
    )
    assert not [table for table in saved_tables if "edges" in table.df.columns]


@pytest.mark.parametrize("few_overflowed", [0, 32])
def test_redundant_island_links_are_detected_without_join(
    large, monkeypatch, few_overflowed
):
    monkeypatch.setattr(short_lists, "MAX_LIST", 16)
    monkeypatch.setattr(condensation, "FEW_OVERFLOWED", few_overflowed)
    joined_links = []
    original_compose = condensation.compose
    monkeypatch.setattr(
        condensation,
        "compose",
        lambda links, reach: joined_links.append(links)
        or original_compose(links, reach),
    )
    edges = [*EDGES, (3, -1), (30, 30), *((40, node) for node in range(20))]
    expected = [
        (0, 4, 2),
        (4, 8, 1),
        (8, -1, 1),
        (12, -1, 1),
        (30, 16, 1),
        (40, 0, 4),
        (40, 12, 4),
        (40, 16, 4),
    ]
    graph = condensation.Condensation(materialize_edges(large, edges))
    assert collect_rows(condensation.transitive_reduction(graph)) == Counter(expected)
    assert [set(collect_rows(links, "src")) for links in joined_links] == [{(40,)}]


def test_file_totals_are_mapped_to_peers_without_shuffle_by_node(large, network):
    folder, peers = network
    reachable_by_peer = {
        node: [dst for src, dst in PAIRS if src == node != dst] for node in peers
    }
    expected = [
        (node, len(dsts), sum(peers[dst][1] for dst in dsts if dst in peers))
        for node, dsts in reachable_by_peer.items()
    ]
    totals = reachable_files(large.spark, folder)
    assert collect_rows(totals) == Counter(expected)
    assert "hashpartitioning(node" not in get_query_plan(totals)
