"""Tests that the closure of small islands needs no shuffle of their pairs and is complete for all other nodes."""

from __future__ import annotations

import pytest

from reachweave import Workspace, transitive_closure
from reachweave.operators import islands, short_lists
from tests.graphs import (
    MIXED_GRAPH,
    chain,
    distances,
    record_saves,
    collect_rows,
    materialize_edges,
    mapping_to_rows,
)

RINGS = [
    (first + n, first + (n + 1) % 5) for first in range(0, 100, 5) for n in range(5)
]


def test_islands_sharing_only_sinks_and_hubs_take_one_pass(
    shuffling_spark, monkeypatch
):
    edges = (
        RINGS
        + [(node, -1) for node in range(90)]
        + [(-1, -3), (-3, -1), (-3, -4), (0, -2), (5, -2)]
    )
    saved_tables = record_saves(monkeypatch)
    with Workspace(shuffling_spark) as workspace:
        assert collect_rows(
            transitive_closure(materialize_edges(workspace, edges)).pairs
        ) == mapping_to_rows(distances(edges))
    assert [
        table.metrics["open"] for table in saved_tables if "depth" in table.df.columns
    ] == [0]


@pytest.mark.parametrize(
    "module, limit, value",
    [
        (islands, "MAX_MERGES", 2),
        (islands, "MAX_TIES", 2),
        (short_lists, "MAX_LIST", 9),
    ],
)
def test_closure_is_complete_for_split_or_oversized_islands(
    shuffling_spark, monkeypatch, module, limit, value
):
    monkeypatch.setattr(module, limit, value)
    monkeypatch.setattr(islands, "MAX_ISLAND_EDGES", 35)
    edges = MIXED_GRAPH + chain(300, 312)
    with Workspace(shuffling_spark) as workspace:
        assert collect_rows(
            transitive_closure(materialize_edges(workspace, edges)).pairs
        ) == mapping_to_rows(distances(edges))
