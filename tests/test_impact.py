"""Tests that the impact of proposed links is exact and computed without redundant work."""

from __future__ import annotations

from collections import Counter

import pytest

from reachweave.operators import impact
from reachweave.operators.condensation import Condensation
from reachweave.queries.structure import proposed_link_impact
from tests.graphs import (
    chain,
    non_null_edges,
    distances,
    nodes_of,
    make_edges_df,
    record_saves,
    collect_rows,
    materialize_edges,
)

# Node 0 is the hub. Some pairs are connected both through it and by a bypass, and one of its predecessors is on a cycle.
BYPASSED_HUB = [
    (1, 0),
    (2, 0),
    (3, 0),
    (0, 4),
    (0, 5),
    (0, 6),
    (1, 4),
    (2, 7),
    (7, 5),
    (3, 8),
    (8, 3),
    (9, 9),
]
ALL_LINKS = [
    (src, dst)
    for src in {-1, *nodes_of(BYPASSED_HUB)}
    for dst in {-1, *nodes_of(BYPASSED_HUB)}
]
INCOMPLETE = [(None, 1), (4, None), (None, None)]


def expected_impact(edges, proposals):
    closure = distances(edges)
    return Counter(
        (
            src,
            dst,
            len(distances([*edges, (src, dst)])) - len(closure),
            src == dst or (dst, src) in closure,
        )
        for src, dst in non_null_edges(proposals) - non_null_edges(edges)
    )


@pytest.mark.parametrize(
    "edges, added",
    [
        (2 * BYPASSED_HUB + INCOMPLETE, 2 * ALL_LINKS + INCOMPLETE),
        ([], [(1, 1), (1, 2)]),
        ([(1, 2)], []),
    ],
)
def test_counts_each_pair_once_with_nulls_duplicates_and_empty_tables(
    spark, tmp_path, edges, added
):
    make_edges_df(spark, edges).write.parquet(str(tmp_path / "peer_links.parquet"))
    events = make_edges_df(spark, added).selectExpr("*", "'add' AS change_kind")
    events.write.parquet(str(tmp_path / "link_events.parquet"))
    assert collect_rows(proposed_link_impact(spark, str(tmp_path))) == expected_impact(
        edges, added
    )


def test_closure_is_queried_once_without_materializing_all_pairs(
    workspace, monkeypatch
):
    edges = [edge for first in range(0, 200, 20) for edge in chain(first, first + 12)]
    saved_tables = record_saves(monkeypatch)
    closure_queries = []
    original_joined = impact._joined
    monkeypatch.setattr(
        impact,
        "_joined",
        lambda pairs, split: closure_queries.append(pairs)
        or original_joined(pairs, split),
    )
    graph = Condensation(materialize_edges(workspace, edges))
    actual = impact.compute_link_impact(graph, materialize_edges(workspace, [(25, 22)]))
    assert collect_rows(actual) == expected_impact(edges, [(25, 22)])
    assert max(table.rows for table in saved_tables) < len(distances(edges)) // 2
    assert len(closure_queries) == 1
    assert set(actual.inputFiles()).isdisjoint(graph.members.df.inputFiles())
