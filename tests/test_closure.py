"""Tests for the transitive closure methods and the underlying relational operators."""

from __future__ import annotations

from collections import Counter
from functools import partial

import pytest

from reachweave import (
    Workspace,
    as_pairs,
    compose,
    preview,
    reverse,
    transitive_closure,
    union,
)
from reachweave.operators import short_lists
from reachweave.operators.closure import count_matches
from reachweave.operators.recurrence import METHODS, Recurrence
from reachweave.plans.concurrency import run_concurrently
from reachweave.sources.output import report_table
from tests.graphs import (
    HIGHEST,
    LOWEST,
    MIXED_GRAPH,
    chain,
    non_null_edges,
    distances,
    make_edges_df,
    record_saves,
    collect_rows,
    materialize_rows,
    materialize_edges,
    mapping_to_rows,
)

# Each value is (edges, expected rounds for linear methods, expected rounds for doubling).
SMALL_GRAPHS = {
    "empty": ([], 1, 1),
    "self_loop": ([(1, 1)], 1, 1),
    "chain": (chain(1, 5), 4, 3),
    "cycle": ([(1, 2), (2, 3), (3, 1)], 3, 3),
    "as_many_repeats_as_new_pairs": ([(1, 2), (1, 2), (1, 2), (2, 3), (3, 4)], 3, 3),
    "extreme_ids": ([(LOWEST, 0), (0, HIGHEST)], 2, 2),
}


def reference_closure_trace(edges, method):
    """Return a method's per-round trace and join match count, computed from its definition with Python sets."""
    edges = closure = delta = non_null_edges(edges)
    trace, matches = [], 0
    while not trace or delta:
        left = closure if method in ("single_step", "doubling") else delta
        joined = [
            (a, d)
            for a, b in left
            for c, d in (closure if method == "doubling" else edges)
            if b == c
        ]
        delta, closure, matches = (
            set(joined) - closure,
            closure | set(joined),
            matches + len(joined),
        )
        trace.append((len(trace) + 1, len(delta), len(closure)))
    return trace, matches


@pytest.mark.parametrize("name", SMALL_GRAPHS)
def test_small_graphs_have_expected_pairs_and_rounds(spark, workspace, name):
    edges, linear_rounds, doubling_rounds = SMALL_GRAPHS[name]
    graph = materialize_edges(workspace, edges)

    def check(method):
        closure = transitive_closure(graph, method)
        assert collect_rows(closure.pairs) == mapping_to_rows(distances(edges))
        assert (closure.rounds, closure.converged) == (
            doubling_rounds if method == "doubling" else linear_rounds,
            True,
        )

    run_concurrently(spark, *(partial(check, method) for method in METHODS))


@pytest.mark.parametrize("max_list", [short_lists.MAX_LIST, 3])
def test_all_methods_match_reference_implementation(
    at_both_scales, monkeypatch, max_list
):
    monkeypatch.setattr(short_lists, "MAX_LIST", max_list)

    def check(method, workspace):
        closure = transitive_closure(materialize_edges(workspace, MIXED_GRAPH), method)
        assert collect_rows(closure.pairs) == mapping_to_rows(distances(MIXED_GRAPH))
        assert closure.total_pairs == len(distances(MIXED_GRAPH))
        assert (closure.trace, count_matches(closure)) == reference_closure_trace(
            MIXED_GRAPH, method
        )

    at_both_scales(*(partial(check, method) for method in METHODS))


@pytest.mark.parametrize("max_list", [short_lists.MAX_LIST, 30])
def test_max_rounds_limits_path_length_and_reports_convergence(
    spark, workspace, monkeypatch, max_list
):
    monkeypatch.setattr(short_lists, "MAX_LIST", max_list)

    def check(num_nodes, method, max_rounds, max_hops, converged):
        closure = transitive_closure(
            materialize_edges(workspace, chain(1, num_nodes)), method, max_rounds
        )
        expected = {
            pair: hops
            for pair, hops in distances(chain(1, num_nodes)).items()
            if hops <= max_hops
        }
        assert collect_rows(closure.pairs) == mapping_to_rows(expected)
        assert (closure.rounds, closure.converged) == (max_rounds, converged)

    cases = [
        (100, "delta", 99, 100, True),
        (101, "delta", 99, 100, False),
        (103, "broadcast", 99, 100, False),
        (5, "single_step", 1, 2, False),
        (5, "delta", 0, 1, False),
        (12, "doubling", 3, 8, False),
    ]
    run_concurrently(spark, *(partial(check, *case) for case in cases))


def test_hub_and_ancestors_overflow_reach_lists_without_losing_pairs(workspace):
    edges = [(0, node) for node in range(1, 2 * short_lists.MAX_LIST)] + [
        (-1, 0),
        (-2, -1),
        (1, -7),
        (-7, -8),
    ]
    graph = materialize_edges(workspace, edges)
    assert collect_rows(
        short_lists.build_reach_lists(graph, Recurrence()).overflowed
    ) == Counter([(0,), (-1,), (-2,)])
    assert collect_rows(transitive_closure(graph).pairs) == mapping_to_rows(
        distances(edges)
    )


def test_grouped_closure_keeps_paths_within_each_graph(at_both_scales, monkeypatch):
    monkeypatch.setattr(short_lists, "MAX_LIST", 2)
    graphs = {1: chain(1, 5), 2: [(5, 6), (6, 1), (2, 1)]}

    def check(workspace):
        rows = [(graph, *edge) for graph, edges in graphs.items() for edge in edges]
        closure = transitive_closure(
            materialize_rows(workspace, rows, "graph int, src bigint, dst bigint"),
            by=["graph"],
        )
        expected = {
            (graph, *pair): hops
            for graph, edges in graphs.items()
            for pair, hops in distances(edges).items()
        }
        assert collect_rows(closure.pairs) == mapping_to_rows(expected)

    at_both_scales(check)


@pytest.mark.parametrize(
    "recurrence, strides",
    [
        (Recurrence("single_step"), [1]),
        (Recurrence("delta", fuse_rounds=False), [1]),
        (Recurrence("delta"), [1, 2, 4]),
        (Recurrence("delta", max_rounds=6), [1, 2, 3]),
        (Recurrence("broadcast"), [1, 2]),
        (Recurrence("doubling"), [4]),
    ],
)
def test_strides_depend_on_method_and_max_rounds(recurrence, strides):
    assert recurrence.strides([1, 2, 4], lambda depth: depth <= 2) == strides


@pytest.mark.parametrize("arguments", [{"method": "fastest"}, {"max_rounds": -1}])
def test_recurrence_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Recurrence(**arguments)


def test_as_pairs_accepts_any_two_integer_columns(spark):
    df = report_table(
        spark,
        [(1, 2, 0.5), (1, 2, 0.5), (None, 3, 0.5)],
        "dst int, src smallint, weight double",
    )
    assert as_pairs(df, "dst", "src").dtypes == [("src", "bigint"), ("dst", "bigint")]
    assert collect_rows(as_pairs(df, "dst", "src")) == Counter({(1, 2): 2})
    with pytest.raises(TypeError, match="weight"):
        as_pairs(df, "src", "weight")


def test_reverse_preserves_duplicates_and_union_deduplicates(spark):
    pairs = make_edges_df(spark, [(1, 2), (1, 2), (3, 3)])
    assert collect_rows(reverse(pairs)) == Counter([(2, 1), (2, 1), (3, 3)])
    assert collect_rows(union(pairs, reverse(pairs))) == Counter(
        [(1, 2), (2, 1), (3, 3)]
    )


def test_compose_returns_one_row_per_match(at_both_scales):
    edges = [(1, 2), (1, 3), (2, 4), (2, 4), (3, 4), (4, 4)]

    def check(workspace):
        pairs = workspace.measure(make_edges_df(workspace.spark, edges))
        assert collect_rows(compose(pairs, pairs)) == Counter(
            (a, d) for a, b in edges for c, d in edges if b == c
        )

    at_both_scales(check)


def test_compose_broadcasts_small_relation_without_shuffle(spark, workspace, capsys):
    large = workspace.measure(
        spark.range(10**7).selectExpr("id AS src", "id + 1 AS dst")
    )
    compose(large, materialize_edges(workspace, chain(1, 3))).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_preview_returns_first_pairs_in_numeric_order(spark):
    pairs = report_table(
        spark,
        [(n % 2, n, 0) for n in range(-20, 20)],
        "parity int, src bigint, dst bigint",
    )
    assert collect_rows(preview(pairs, 2)) == Counter([(1, -20, 0), (2, -19, 0)])
    assert collect_rows(preview(pairs, 1, by=["parity"])) == Counter(
        [(0, 1, -20, 0), (1, 1, -19, 0)]
    )


@pytest.mark.parametrize("method", ["single_step", "doubling"])
def test_nodes_with_similar_reach_lists_share_lookups_even_in_split_buckets(
    shuffling_spark, monkeypatch, method
):
    monkeypatch.setattr(short_lists, "ENDS_PER_HOME", 1000)
    sources = range(60)
    intermediates = range(200, 240)
    edges = (
        [(a, 100) for a in sources]
        + [(100, b) for b in intermediates]
        + [(b, HIGHEST) for b in intermediates[::2]]
    )
    saved_tables = record_saves(monkeypatch)
    with Workspace(shuffling_spark) as workspace:
        closure = transitive_closure(materialize_edges(workspace, edges), method)
        assert collect_rows(closure.pairs, "src", "dst", "hops") == mapping_to_rows(
            distances(edges)
        )
    lookup_count = sum(
        table.rows for table in saved_tables if table.df.columns == ["home", "via"]
    )
    assert 0 < lookup_count < len(sources) * len(intermediates) / 3
    assert any(
        table.rows for table in saved_tables if table.df.columns == ["home", "slices"]
    )
