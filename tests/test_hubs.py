"""Tests that results are exact and materialized tables stay small on graphs with a quadratic transitive closure."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from contextlib import contextmanager
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql.functions import spark_partition_id

from reachweave import transitive_closure
from reachweave.operators import (
    closeness,
    condensation,
    pair_rounds,
    questions,
    short_lists,
)
from reachweave.operators.condensation import Condensation
from reachweave.operators.hierarchy import find_nearest_common_ancestors
from reachweave.operators.impact import compute_link_impact
from reachweave.operators.screening import build_filters, screen_requests
from reachweave.operators.timeline import answer_as_of
from reachweave.plans.propagation import Label, Propagation, propagate
from reachweave.streaming.reach import RequestAnswers
from tests.graphs import (
    MIXED_GRAPH,
    chain,
    distances,
    hubs_in_series,
    nodes_of,
    make_edges_df,
    random_graph,
    record_saves,
    collect_rows,
    materialize_rows,
    materialize_edges,
    shift_graph,
    mapping_to_rows,
)
from tests.networks import START

TWO_HUBS, LAYERS = hubs_in_series(2000)


@pytest.fixture
def linear(monkeypatch):
    """Return a context manager asserting that no saved table exceeds 20 times the total input row count."""

    @contextmanager
    def assert_linear_size(*inputs):
        saved_tables = record_saves(monkeypatch)
        yield
        assert max(table.rows for table in saved_tables) <= 20 * sum(map(len, inputs))

    return assert_linear_size


def random_pairs(nodes, count):
    rng, nodes = random.Random(1), sorted(nodes)
    return {(rng.choice(nodes), rng.choice(nodes)) for _ in range(count)}


def hops_between_layers(src, dst):
    """Return the hop count between two non-hub nodes of `TWO_HUBS`, or None if `dst` is unreachable."""
    return 2 * (dst // 2001 - src // 2001) if dst // 2001 > src // 2001 else None


def test_finds_shortest_routes_across_two_hubs(workspace, linear):
    query_pairs = random_pairs({node for layer in LAYERS for node in layer}, 500)
    limits = {pair: [None, None, 3][sum(pair) % 3] for pair in query_pairs}
    expected = {
        pair: hops
        for pair in query_pairs
        if (hops := hops_between_layers(*pair)) and hops <= (limits[pair] or 9)
    }
    with linear(TWO_HUBS, query_pairs):
        queries = materialize_rows(
            workspace, mapping_to_rows(limits), "src bigint, dst bigint, max_hops int"
        )
        walks = questions.find_shortest_walks(
            queries, materialize_edges(workspace, TWO_HUBS), routes=True
        )
    assert collect_rows(walks, "src", "dst", "hops") == mapping_to_rows(expected)
    edges = set(TWO_HUBS)
    for src, dst, hops, route in walks.df.collect():
        assert (route[0], route[-1], len(route)) == (src, dst, hops + 1) and set(
            pairwise(route)
        ) <= edges


def test_answers_as_of_queries_across_two_hubs(workspace, linear):
    noon = START + timedelta(hours=12)
    lifetimes = [
        (src, dst, noon if src % 2 and src in LAYERS[0] else None, None)
        for src, dst in TWO_HUBS
    ]
    query_pairs = random_pairs({node for layer in LAYERS for node in layer}, 500)
    requests = [
        (*pair, None, START + timedelta(minutes=3 * n))
        for n, pair in enumerate(query_pairs)
    ]
    with linear(TWO_HUBS, query_pairs):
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
    assert collect_rows(answers, "src", "dst", "reachable") == Counter(
        (
            src,
            dst,
            bool(hops_between_layers(src, dst))
            and not (src % 2 and src in LAYERS[0] and asked_at < noon),
        )
        for src, dst, _, asked_at in requests
    )


@pytest.mark.parametrize("back_link, length", [([], None), ([(4001, 2000)], 3)])
def test_finds_cycles_between_two_hubs(workspace, linear, back_link, length):
    with linear(TWO_HUBS):
        cycles = collect_rows(
            questions.find_shortest_cycles(
                materialize_edges(workspace, TWO_HUBS + back_link)
            )
        )
    assert cycles == Counter((node, length) for node in range(2000, 4002) if length)


@pytest.mark.parametrize("shape", ["separate", "in series"])
def test_reach_counts_and_reduction_stay_linear_with_multiple_hubs(
    workspace, linear, shape
):
    subgraphs = (
        [hubs_in_series(600, 1, 2000 * n) for n in range(5)]
        if shape == "separate"
        else [hubs_in_series(600, 5)]
    )
    edges = [edge for subgraph_edges, _ in subgraphs for edge in subgraph_edges]
    expected = Counter()
    for _, layers in subgraphs:
        first, last = layers[0].start, layers[-1].stop
        expected.update(
            (node, last - layer.stop, layer.start - first)
            for layer in layers
            for node in layer
        )
        expected.update(
            (layer.stop, last - layer.stop - 1, layer.stop - first)
            for layer in layers[:-1]
        )
    with linear(edges):
        graph = Condensation(materialize_edges(workspace, edges))
        assert collect_rows(condensation.reach_counts(graph)) == expected
        assert collect_rows(condensation.transitive_reduction(graph)) == Counter(
            (*edge, 1) for edge in edges
        )


def test_reach_counts_and_reduction_are_exact_when_hubs_exceed_one_bitmask(
    workspace, monkeypatch
):
    monkeypatch.setattr(short_lists, "MAX_LIST", 5)
    monkeypatch.setattr(condensation, "HUB_WALKS", 2)
    edges = {
        (min(edge), max(edge)) for edge in random_graph(seed=3, nodes=200, edges=500)
    }
    reach = distances(edges)
    graph = Condensation(materialize_edges(workspace, list(edges)))
    reaches = Counter(src for src, _ in reach)
    reached_by = Counter(dst for _, dst in reach)
    assert len(graph.split_reach.sides.words) > 1
    assert collect_rows(condensation.reach_counts(graph)) == Counter(
        (n, reaches[n], reached_by[n]) for n in nodes_of(edges)
    )
    links = {(a, c) for a, c in edges if a != c}
    redundant = {
        (a, c)
        for a, c in links
        for start, b in links
        if start == a and b != c and (b, c) in reach
    }
    assert collect_rows(condensation.transitive_reduction(graph)) == Counter(
        (*link, 1) for link in links - redundant
    )


def test_computes_link_impact_across_hubs(workspace, linear):
    (source, *_), (middle, other, *_), (sink, *_) = LAYERS
    closure_size = 2000 * 4002 + 4001 + 2000 * 2001 + 2000
    expected = [
        (source, sink, 0, False),
        (middle, other, 1, False),
        (sink, source, 4003**2 - closure_size, True),
    ]
    expected += [(sink, -1, 4003, False), (-1, -1, 1, True)]
    with linear(TWO_HUBS):
        graph = Condensation(materialize_edges(workspace, TWO_HUBS))
        assert collect_rows(
            compute_link_impact(
                graph, materialize_edges(workspace, [row[:2] for row in expected])
            )
        ) == Counter(expected)


def layered_graph(width=500, depth=10):
    rng = random.Random(2)
    return [
        (n, (n // width + 1) * width + rng.randrange(width))
        for n in range(width * (depth - 1))
        for _ in range(3)
    ]


@pytest.mark.parametrize(
    "edges, nodes",
    [(TWO_HUBS, LAYERS[1]), (layered_graph(), range(5000))],
    ids=["two hubs", "layers"],
)
def test_filter_false_positive_rate_is_bounded_for_large_reach_sets(
    workspace, linear, edges, nodes
):
    query_pairs = {
        tuple(sorted(pair)) for pair in random_pairs(nodes, 500)
    } | random_pairs(nodes_of(edges), 100)
    reachable = query_pairs & distances(edges, [src for src, _ in query_pairs]).keys()
    with linear(edges):
        filters = build_filters(Condensation(materialize_edges(workspace, edges)))
        screened = screen_requests(
            materialize_edges(workspace, list(query_pairs)), filters
        )
    positives = set(collect_rows(screened.where("maybe_reachable"), "src", "dst"))
    assert reachable and reachable <= positives
    assert len(positives - reachable) <= 0.05 * len(query_pairs - reachable)
    assert sum(table.df.count() for table in filters) <= 5 * len(nodes_of(edges))


def test_request_stream_does_not_store_closure(spark, tmp_path):
    edges = shift_graph(2048)
    job = RequestAnswers(spark, str(tmp_path)).begin(make_edges_df(spark, edges))
    assert sum(job.store.table(name).count() for name in job.TABLES) <= 3 * len(edges)


def test_common_ancestor_search_skips_unrelated_components(workspace, linear):
    with linear(TWO_HUBS):
        edges = materialize_edges(workspace, [*TWO_HUBS, (-1, -3), (-2, -3)])
        assert collect_rows(
            find_nearest_common_ancestors(
                materialize_edges(workspace, [(-1, -2)]), edges
            )
        ) == Counter([(-1, -2, -3, 1, 1)])


def test_common_ancestor_search_expands_hub_once(workspace, linear):
    query_pairs = {(a, b) for a, b in random_pairs(LAYERS[0], 500) if a != b}
    with linear(TWO_HUBS, query_pairs):
        actual = find_nearest_common_ancestors(
            materialize_edges(workspace, list(query_pairs)),
            materialize_edges(workspace, TWO_HUBS),
        )
        assert collect_rows(actual) == Counter(
            (*pair, LAYERS[0].stop, 1, 1) for pair in query_pairs
        )


def test_closeness_is_exact_without_materializing_all_pairs(workspace, monkeypatch):
    monkeypatch.setattr(closeness, "MIN_BATCH_PAIRS", 120_000)
    edges = (
        random_graph(seed=5, nodes=700, edges=2500)
        + hubs_in_series(300, first=1000)[0]
        + [(1601, 1300)]
    )
    lengths_by_src = defaultdict(list)
    for (src, dst), hops in distances(edges).items():
        if src != dst:
            lengths_by_src[src].append(hops)
    saved_tables = record_saves(monkeypatch)
    actual = {
        node: values
        for node, *values in closeness.compute_closeness(
            materialize_edges(workspace, edges)
        ).collect()
    }
    assert actual == {
        node: pytest.approx(
            [
                max(lengths),
                sum(lengths) / len(lengths),
                sum(1 / hops for hops in lengths),
            ]
        )
        for node, lengths in lengths_by_src.items()
    }
    assert (
        max(table.rows for table in saved_tables)
        < sum(map(len, lengths_by_src.values())) / 3
    )


def test_late_hub_expansion_from_small_frontier_is_spread_across_partitions(
    workspace, monkeypatch
):
    edges = (
        [(-origin, 1) for origin in range(1, 301)]
        + chain(1, 5)
        + [(5, leaf) for leaf in range(10, 1010)]
    )
    seeds = materialize_rows(
        workspace,
        [(-origin, 1, 1) for origin in range(1, 301)],
        "origin bigint, node bigint, hops int",
    )
    expanded_dfs = []
    original_send = Propagation._stay_and_send
    monkeypatch.setattr(
        Propagation,
        "_stay_and_send",
        lambda *args: expanded_dfs.append(original_send(*args)) or expanded_dfs[-1],
    )
    propagate(
        seeds,
        materialize_edges(workspace, edges),
        [Label("hops", send="hops + 1")],
        keys=["origin"],
    )
    hub_df = next(df for df in expanded_dfs if df.count() > 300_000)
    partition_sizes = [
        row_count
        for _, row_count in hub_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) <= sum(partition_sizes) / 2


def test_closure_is_exact_when_known_pairs_are_not_reshuffled(
    at_both_scales, monkeypatch
):
    monkeypatch.setattr(short_lists, "MAX_LIST", 1)
    monkeypatch.setattr(pair_rounds, "FEW_KNOWN_PAIRS", 0)

    def check(workspace):
        assert collect_rows(
            transitive_closure(materialize_edges(workspace, MIXED_GRAPH)).pairs
        ) == mapping_to_rows(distances(MIXED_GRAPH))

    at_both_scales(check)
