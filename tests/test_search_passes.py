"""Tests that each pass of a large search shuffles only its own rows, not the graph."""

from __future__ import annotations

from collections import Counter

from reachweave import Workspace
from reachweave.operators.questions import find_shortest_walks
from reachweave.plans.joins import RepeatedJoin
from tests.graphs import (
    chain,
    record_saves,
    collect_rows,
    materialize_rows,
    materialize_edges,
)


def test_key_skewed_only_on_fixed_side_is_read_from_cache(shuffling_spark, capsys):
    edges = [(0, node) for node in range(1, 90)] + [(1, 2)]
    with Workspace(shuffling_spark) as workspace, RepeatedJoin(
        materialize_edges(workspace, edges), ["src"]
    ) as repeated_join:
        joined = repeated_join.join(
            materialize_rows(workspace, [(0,), (1,), (1,)], "src bigint")
        )
        joined.explain()
        assert "InMemoryTableScan" in capsys.readouterr().out
        assert collect_rows(joined, "src", "dst") == Counter([*edges, (1, 2)])


def test_visited_nodes_of_pending_queries_are_looked_up_once_per_pass(
    shuffling_spark, monkeypatch
):
    saved_tables = record_saves(monkeypatch)
    with Workspace(shuffling_spark) as workspace:
        queries = materialize_rows(
            workspace, [(1, 3, None)], "src bigint, dst bigint, max_hops int"
        )
        walks = find_shortest_walks(
            queries, materialize_edges(workspace, chain(1, 3)), routes=True
        )
        assert [row.route for row in walks.df.collect()] == [[1, 2, 3]]
    assert [
        table.rows
        for table in saved_tables
        if {"node", "go_out"} <= set(table.df.columns)
    ] == [2]
