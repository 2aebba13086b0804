"""Data leakage tests for the models. Model accuracy is covered by the query tests."""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pytest

from reachweave import Workspace
from reachweave.learning.link_prediction import predict_links
from reachweave.learning.surroundings import (
    compute_degree_features,
    build_two_hop_sketches,
)
from reachweave.plans.concurrency import run_concurrently
from reachweave.sources.network import Network
from tests.graphs import chain, collect_rows, materialize_edges, materialize_nodes


def test_link_scores_ignore_last_crawl_and_need_only_one_prior_crawl(
    spark, workspace, data_dir
):
    links = Network(spark, str(data_dir / "sf0.01")).table("peer_links")
    masked_links = links.selectExpr(
        "src", "if(crawl_no = 4, src, dst) AS dst", "crawl_no"
    )
    variants = (links, masked_links, links.where("crawl_no <= 2"))
    runs = [partial(predict_links, workspace, df, "crawl_no") for df in variants]
    baseline, masked, truncated = run_concurrently(spark, *runs)

    def collect_scores(prediction):
        return {(row.src, row.dst): row.score for row in prediction.scores.collect()}

    assert collect_scores(masked) == pytest.approx(collect_scores(baseline), abs=1e-6)
    assert masked.area_under_roc is None
    assert baseline.area_under_roc > 0.7 and truncated.area_under_roc > 0.62


def test_features_ignore_edges_beyond_direct_neighbours(workspace):
    def collect_node_zero_features(edges):
        graph = materialize_edges(workspace, edges)
        sketches = build_two_hop_sketches(
            graph, materialize_nodes(workspace, [0])
        ).select("hex(ahead)", "hex(behind)")
        return collect_rows(
            compute_degree_features(graph).where("node = 0")
        ), collect_rows(sketches)

    local_edges = chain(-2, 2)
    assert collect_node_zero_features(local_edges) == collect_node_zero_features(
        [*local_edges, (2, 3), (2, -2), (-3, -2), (7, 2)]
    )
    assert collect_node_zero_features(local_edges) != collect_node_zero_features(
        [*local_edges, (1, 3)]
    )
