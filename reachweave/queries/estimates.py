"""Approximate queries over fixed-size sketches, for closures too large to materialize."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachweave.jobs.closure import DEFAULT_MAX_ROUNDS
from reachweave.jobs.indexes import load_filters, write_filters
from reachweave.operators import estimates
from reachweave.operators.screening import screen_requests
from reachweave.plans.joins import lookup
from reachweave.sources.edge_list import load_graph
from reachweave.sources.network import Network
from reachweave.sources.output import report_table


def approx_closure_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of pairs in the mesh's transitive closure without materializing it."""
    network = Network(spark, folder)
    return estimates.closure_size(
        load_graph(network.workspace, network.text_files("mesh_lines")).edges
    )


def approx_reach_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many nodes each node reaches and is reached by."""
    return estimates.reach_counts(Network(spark, folder).edges())


def approx_hop_plot(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cumulative number of reachable pairs by hop count, within the default round limit."""
    pair_counts = estimates.hop_plot(
        Network(spark, folder).edges(), DEFAULT_MAX_ROUNDS + 1
    )
    return report_table(
        spark, enumerate(pair_counts, start=1), "hops bigint, estimated_pairs bigint"
    )


def approx_reach_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Flag possibly reachable requests using compact stored filters with no false negatives."""
    network = Network(spark, folder)
    path = network.workspace.new_path()
    write_filters(network.table("peer_links"), path)
    screened = screen_requests(
        network.complete_requests(), load_filters(network.workspace, path)
    )
    return screened.df.select("request_id", "maybe_reachable")


def approx_reach_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the overlap between the reachable sets of each requested pair, to detect redundant coverage."""
    network = Network(spark, folder)
    requests = network.complete_requests()
    overlaps = estimates.reach_overlap(
        requests.select("src", "dst").distinct(), network.edges()
    )
    return lookup(requests, overlaps, ["src", "dst"]).df.select("request_id", "overlap")
