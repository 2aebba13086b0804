"""Reachability queries: searches from watchlist peers and aggregates over the transitive closure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachweave.operators import condensation, search
from reachweave.operators.closeness import compute_closeness
from reachweave.operators.closure import transitive_closure
from reachweave.operators.condensation import Condensation
from reachweave.operators.relations import as_pairs, distinct_edges, nodes
from reachweave.plans.joins import lookup, join_one_to_one
from reachweave.plans.workspace import aggregate
from reachweave.queries.definitions import (
    ORIGINS,
    PEER_CLOSURE,
    listed,
    shortest_paths_cte,
)
from reachweave.sources.network import Network


def reach_within_hops(spark: SparkSession, folder: str, max_hops: int = 4) -> DataFrame:
    """Return all pairs reachable within `max_hops`, with their shortest hop counts."""
    return transitive_closure(
        Network(spark, folder).edges(), max_rounds=max_hops - 1
    ).pairs.df


REACH_WITHIN_HOPS_SQL = (
    f"{PEER_CLOSURE} SELECT src, dst, hops FROM pairs WHERE hops <= 4"
)


def reach_from_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nodes reachable from each origin, with their shortest hop counts."""
    network = Network(spark, folder)
    return search.reach_from(network.listed("origin"), network.edges()).df


REACH_FROM_ORIGINS_SQL = f"""{PEER_CLOSURE}, {ORIGINS}
SELECT src AS origin, dst AS node, hops FROM pairs JOIN origins o ON o.node = src"""


def nearest_target(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nearest target for each node that can reach one."""
    network = Network(spark, folder)
    edges = network.edges()
    return search.nearest(
        lookup(nodes(edges), network.listed("target"), ["node"], "semi"), edges
    ).df


NEAREST_TARGET_SQL = f"""{PEER_CLOSURE}, {listed('targets', 'target')}
SELECT src AS node, dst AS target, hops FROM (SELECT src, dst, hops FROM pairs UNION SELECT node, node, 0 FROM nodes)
WHERE dst IN (SELECT node FROM targets) QUALIFY row_number() OVER (PARTITION BY src ORDER BY hops, dst) = 1"""


def unreached_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the registered peers that no origin reaches, and whether each has any links."""
    network = Network(spark, folder)
    edges = network.edges()
    unreached = lookup(
        network.peers(),
        search.min_hops_from_origins(network.listed("origin"), edges),
        ["node"],
        "anti",
    )
    with_link_flag = lookup(
        unreached, nodes(edges).select("node", "true AS linked"), ["node"], "left"
    )
    return with_link_flag.df.selectExpr(
        "node AS peer_id", "coalesce(linked, false) AS has_links"
    )


UNREACHED_PEERS_SQL = f"""{PEER_CLOSURE}, {ORIGINS}
SELECT peer_id, peer_id IN (SELECT node FROM nodes) AS has_links FROM peers
WHERE peer_id NOT IN (SELECT node FROM origins UNION SELECT dst FROM pairs JOIN origins ON src = node)"""


def time_ordered_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Compute earliest arrival times from each origin over paths with non-decreasing `seen_at`."""
    network = Network(spark, folder)
    timestamped_links = network.table("peer_links").where("seen_at IS NOT NULL")
    temporal_edges = distinct_edges(
        network.workspace, timestamped_links, keep=["seen_at"]
    )
    return search.earliest_arrival(network.listed("origin"), temporal_edges).df


TIME_ORDERED_REACH_SQL = f"""WITH RECURSIVE {ORIGINS},
sightings AS (SELECT DISTINCT src, dst, seen_at FROM peer_links WHERE dst IS NOT NULL AND seen_at IS NOT NULL),
journeys AS (
    SELECT src AS origin, dst AS node, seen_at FROM sightings JOIN origins o ON o.node = src
    UNION SELECT origin, s.dst, s.seen_at FROM journeys j JOIN sightings s ON s.src = j.node AND s.seen_at >= j.seen_at)
SELECT origin, node, min(seen_at) AS reached_at FROM journeys WHERE origin <> node GROUP BY origin, node"""


def lowest_delay_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the minimum total delay from each origin to each node, ignoring links with null or negative delay."""
    network = Network(spark, folder)
    valid_links = as_pairs(
        network.table("peer_links").where("delay_ms >= 0"), keep=["delay_ms"]
    )
    edges = network.workspace.save(
        aggregate(valid_links, ["src", "dst"], "bigint(min(delay_ms)) AS cost")
    )
    return (
        search.lowest_cost(network.listed("origin"), edges)
        .rename(total="total_delay_ms")
        .df
    )


LOWEST_DELAY_REACH_SQL = f"""WITH RECURSIVE {ORIGINS},
edges AS (SELECT src, dst, min(delay_ms) AS cost FROM peer_links WHERE dst IS NOT NULL AND delay_ms >= 0 GROUP BY ALL),
best(origin, node, total_delay_ms) USING KEY (origin, node) AS (
    SELECT node, node, 0::BIGINT FROM origins
    UNION ALL
    SELECT b.origin, e.dst, min(b.total_delay_ms + e.cost)
    FROM best b JOIN edges e ON e.src = b.node LEFT JOIN recurring.best k ON k.origin = b.origin AND k.node = e.dst
    WHERE k.node IS NULL OR b.total_delay_ms + e.cost < k.total_delay_ms GROUP BY b.origin, e.dst)
SELECT * FROM best WHERE origin <> node"""


def reach_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count how many nodes each node reaches and is reached by, to rank impact and exposure."""
    return condensation.reach_counts(Condensation(Network(spark, folder).edges())).df


REACH_COUNTS_SQL = f"""{PEER_CLOSURE}
SELECT node, (SELECT count(*) FROM pairs WHERE src = node) AS reaches,
       (SELECT count(*) FROM pairs WHERE dst = node) AS reached_by
FROM nodes"""


def reach_lost_to_blocking(spark: SparkSession, folder: str) -> DataFrame:
    """Return each affected node's reach count before and after removing the blocked peers."""
    network = Network(spark, folder)
    return condensation.compute_reach_loss(network.listed("blocked"), network.edges())


REACH_LOST_TO_BLOCKING_SQL = f"""{PEER_CLOSURE}, {listed('blocked', 'blocked')},
open_edges AS (SELECT * FROM edges WHERE src NOT IN (FROM blocked) AND dst NOT IN (FROM blocked)),
{shortest_paths_cte('open_pairs', 'open_edges')}
SELECT * FROM (
    SELECT node, (SELECT count(*) FROM pairs WHERE src = nodes.node AND dst NOT IN (FROM blocked)) AS reach_before,
           (SELECT count(*) FROM open_pairs WHERE src = nodes.node) AS reach_after
    FROM nodes ANTI JOIN blocked USING (node))
WHERE reach_after < reach_before"""


def reachable_files(spark: SparkSession, folder: str) -> DataFrame:
    """For each peer, sum the shared files of the distinct peers it reaches, excluding itself."""
    network = Network(spark, folder)
    graph = Condensation(network.edges())
    peers = network.peers().select("node", "coalesce(shared_files, 0) AS own_files")
    nodes_with_files = graph.members.df.join(peers.df, "node", "full").select(
        "node", "component", "own_files"
    )
    node_values = network.workspace.save(nodes_with_files).select(
        "*", "1L AS nodes", "own_files AS files"
    )
    totals = condensation.sum_over_reachable(graph, node_values, keep=["own_files"])
    return totals.df.where("own_files IS NOT NULL").selectExpr(
        "node AS peer_id",
        "coalesce(nodes - on_cycle, 0) AS other_nodes",
        "coalesce(files - on_cycle * own_files, 0) AS files",
    )


REACHABLE_FILES_SQL = f"""{PEER_CLOSURE}
SELECT p.peer_id, count(dst) AS other_nodes, coalesce(sum(holder.shared_files), 0)::BIGINT AS files
FROM peers p LEFT JOIN pairs ON src = p.peer_id AND src <> dst LEFT JOIN peers holder ON holder.peer_id = dst
GROUP BY p.peer_id"""


def zone_reach_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate reachable pairs by source and destination zone to show exposure between network zones."""
    network = Network(spark, folder)
    graph = Condensation(network.edges())
    enriched_members = join_one_to_one(
        graph.members, network.peers().select("node", "net_zone"), ["node"], "left"
    )
    zones = enriched_members.select(
        "node", "component", "coalesce(net_zone, 'unknown') AS zone"
    )
    return condensation.count_reach_between_zones(graph, zones, is_placed=True)


ZONE_REACH_MATRIX_SQL = f"""{PEER_CLOSURE}
SELECT coalesce(a.net_zone, 'unknown') AS src_zone, coalesce(b.net_zone, 'unknown') AS dst_zone,
       count(*) AS pairs, count(DISTINCT src) AS src_nodes, count(DISTINCT dst) AS dst_nodes
FROM pairs LEFT JOIN peers a ON a.peer_id = src LEFT JOIN peers b ON b.peer_id = dst WHERE src <> dst GROUP BY ALL"""


def node_closeness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each node's maximum hop distance, mean hop distance and harmonic centrality."""
    return compute_closeness(Network(spark, folder).edges())


NODE_CLOSENESS_SQL = f"""{PEER_CLOSURE}
SELECT src AS node, max(hops) AS max_hops, avg(hops) AS mean_hops, sum(1 / hops) AS harmonic
FROM pairs WHERE src <> dst GROUP BY src"""
