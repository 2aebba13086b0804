"""Tests that bow-tie regions and the underlying sweeps are exact and avoid redundant traversal."""

from __future__ import annotations

from collections import Counter

import pytest

from reachweave import Workspace
from reachweave.operators import regions, short_lists
from reachweave.operators.components import strong_components
from reachweave.operators.condensation import Condensation
from reachweave.operators.relations import bidirectional_edges
from reachweave.plans.joins import HOT_KEY_ROWS_SETTING
from tests.graphs import (
    HIGHEST,
    LOWEST,
    MIXED_GRAPH,
    chain,
    component_id_by_node,
    distances,
    record_saves,
    collect_rows,
    materialize_rows,
    materialize_edges,
)
from tests.test_traffic import get_query_plan

BOW_TIE = [
    (1, 2),
    (2, 3),
    (3, 2),
    (3, 4),
    (1, 4),
    (1, 5),
    (5, 4),
    (1, 6),
    (7, 4),
    (7, 8),
]


def expected_regions(edges):
    component_ids = component_id_by_node(edges)
    reach = {*distances(edges), *((node, node) for node in component_ids)}
    sizes = Counter(component_ids.values())
    core = min(
        sizes,
        key=lambda component_id: (-sizes[component_id], component_id),
        default=None,
    )
    upstream = {a for a, b in reach if b == core}
    downstream = {b for a, b in reach if a == core}
    from_in = {b for a, b in reach if a in upstream}
    to_out = {a for a, b in reach if b in downstream}
    region_nodes = {
        "core": upstream & downstream,
        "in": upstream,
        "out": downstream,
        "tube": from_in & to_out,
        "tendril": from_in | to_out,
    }
    return Counter(
        (
            node,
            next(
                (region for region in region_nodes if node in region_nodes[region]),
                "other",
            ),
        )
        for node in component_ids
    )


def make_lists_with_overflow(workspace, edges, overflowed):
    """Build bounded reach lists that are complete for every node except those in `overflowed`."""
    pairs = [pair for pair in distances(edges) if pair[0] not in overflowed]
    reach_lists = [
        (node, [[dst for src, dst in pairs if src == node]])
        for node in {src for src, _ in pairs}
    ]
    return short_lists.BoundedReachLists(
        materialize_rows(
            workspace, reach_lists, "src bigint, levels array<array<bigint>>"
        ),
        materialize_rows(workspace, [(node,) for node in overflowed], "src bigint"),
        total_pairs=len(pairs),
        longest=1,
    )


@pytest.mark.parametrize(
    "edges",
    [
        MIXED_GRAPH,
        [(None, 1)],
        [(1, 1), (1, 1)],
        [(LOWEST, 0), (0, LOWEST), (LOWEST, HIGHEST), (HIGHEST, LOWEST), (0, 5)],
    ],
)
def test_regions_are_exact_with_nulls_duplicates_and_extreme_ids(
    workspace, monkeypatch, edges
):
    monkeypatch.setattr(short_lists, "MAX_LIST", 2)
    assert collect_rows(
        regions.assign_bow_tie_regions(
            Condensation(materialize_edges(workspace, edges))
        )
    ) == expected_regions(edges)


def test_region_searches_skip_core_edges(workspace, monkeypatch):
    sources_per_call = []
    original_spread = regions.spread

    def spy_spread(seeds, arcs, **options):
        sources_per_call.append(set(collect_rows(arcs, "src")))
        return original_spread(seeds, arcs, **options)

    monkeypatch.setattr(regions, "spread", spy_spread)
    assert collect_rows(
        regions.assign_bow_tie_regions(
            Condensation(materialize_edges(workspace, BOW_TIE))
        )
    ) == expected_regions(BOW_TIE)
    assert sources_per_call and all((2,) not in sources for sources in sources_per_call)


def test_bidirectional_edges_can_be_built_in_one_scan(workspace):
    edges = materialize_rows(
        workspace,
        [(*edge, 7) for edge in MIXED_GRAPH],
        "src bigint, dst bigint, cost int",
    )
    arcs = bidirectional_edges(edges, one_scan=True)
    assert collect_rows(arcs) == collect_rows(bidirectional_edges(edges))
    assert get_query_plan(arcs.df.select("*")).count("FileScan") == 1


def test_sweep_propagates_from_hub_once_and_materializes_edges_twice(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    session.conf.set(HOT_KEY_ROWS_SETTING, "50")
    star = [edge for node in range(1, 60) for edge in ((0, node), (node, 0))]
    with Workspace(session) as workspace:
        edges = materialize_edges(workspace, star)
        reach_lists = make_lists_with_overflow(workspace, star, set(range(60)))
        saved_tables = record_saves(monkeypatch)
        assert collect_rows(strong_components(edges, reach_lists)) == Counter(
            (node, 0, 60) for node in range(60)
        )
    assert [
        table.metrics["senders"] for table in saved_tables if "senders" in table.metrics
    ] == [120, 118, 0]
    assert (
        sum(sorted(table.df.columns) == ["dst", "src"] for table in saved_tables) == 2
    )


def test_component_is_complete_when_only_some_nodes_have_reach_lists(at_both_scales):
    edges = [*chain(0, 7), (2, 1), (6, 4), (5, 8), (8, 9)]
    component_ids = component_id_by_node(edges)
    sizes = Counter(component_ids.values())

    def check(workspace):
        actual = strong_components(
            materialize_edges(workspace, edges),
            make_lists_with_overflow(workspace, edges, {5, 8}),
        )
        assert collect_rows(actual) == Counter(
            (node, component_id, sizes[component_id])
            for node, component_id in component_ids.items()
        )

    at_both_scales(check)
