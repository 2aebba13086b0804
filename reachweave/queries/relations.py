"""Basic relation algebra queries, and statistics for predicting transitive closure growth."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from reachweave.operators import relations
from reachweave.queries.definitions import PEER_EDGES
from reachweave.sources.network import Network

LINK_TABLES = ("peer_links", "relay_links", "backbone_links")


def relation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each link table by counting rows, non-null pairs, distinct pairs, self-loops and nodes."""
    network = Network(spark, folder)
    profiles = [
        relations.profile_edges(network.table(name)).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name in LINK_TABLES
    ]
    return reduce(DataFrame.unionByName, profiles)


RELATION_COUNTS_SQL = " UNION ALL ".join(
    f"""(WITH pairs AS (SELECT src, dst FROM {name} WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS all_rows, count(*) AS pairs,
       count(DISTINCT (src, dst)) AS distinct_pairs, count(DISTINCT src) FILTER (src = dst) AS self_loops,
       (SELECT count(*) FROM (SELECT src FROM pairs UNION SELECT dst FROM pairs)) AS nodes
FROM pairs)"""
    for name in LINK_TABLES
)


def reverse_relation(spark: SparkSession, folder: str) -> DataFrame:
    """Reverse the relay links to map each peer to the peers that forward through it."""
    return relations.reverse(
        relations.as_pairs(Network(spark, folder).table("relay_links"))
    )


REVERSE_RELATION_SQL = "SELECT r.dst AS src, r.src AS dst FROM relay_links r WHERE src IS NOT NULL AND dst IS NOT NULL"


def compose_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Self-join the peer links into two-hop pairs and count the join matches for each pair."""
    network = Network(spark, folder)
    pair_counts = relations.count_pair_occurrences(
        network.workspace, relations.as_pairs(network.table("peer_links"))
    )
    return relations.compose_counted(pair_counts, pair_counts)


COMPOSE_RELATIONS_SQL = """
SELECT a.src, b.dst, count(*) AS matches FROM peer_links a JOIN peer_links b ON a.dst = b.src
WHERE a.src IS NOT NULL AND b.dst IS NOT NULL GROUP BY a.src, b.dst"""


def compose_small_relation(spark: SparkSession, folder: str) -> DataFrame:
    """Compose the peer links with the small backbone table without a shuffle, preserving duplicates."""
    network = Network(spark, folder)
    peer_links, backbone_links = (
        network.workspace.measure(relations.as_pairs(network.table(name)))
        for name in ("peer_links", "backbone_links")
    )
    return relations.compose(peer_links, backbone_links)


COMPOSE_SMALL_RELATION_SQL = """
SELECT a.src, b.dst FROM peer_links a JOIN backbone_links b ON a.dst = b.src
WHERE a.src IS NOT NULL AND b.dst IS NOT NULL"""


def union_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Union all link tables and deduplicate the pairs."""
    return relations.union(*map(Network(spark, folder).table, LINK_TABLES))


UNION_RELATIONS_SQL = " UNION ".join(
    f"SELECT src, dst FROM {name} WHERE src IS NOT NULL AND dst IS NOT NULL"
    for name in LINK_TABLES
)


def transitivity_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List the pairs that one closure round would add to the peer links."""
    return relations.find_transitivity_gaps(Network(spark, folder).edges())


TRANSITIVITY_GAPS_SQL = f"""{PEER_EDGES}
SELECT a.src, b.dst, count(*) AS middle_nodes, min(a.dst) AS least_middle
FROM edges a JOIN edges b ON a.dst = b.src ANTI JOIN edges e ON e.src = a.src AND e.dst = b.dst
GROUP BY a.src, b.dst"""


def node_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each node's in-degree, out-degree and number of two-hop walks through it, to identify hubs."""
    degrees = relations.degrees(Network(spark, folder).edges())
    return degrees.df.selectExpr("*", "out_degree * in_degree AS walks_through")


NODE_DEGREES_SQL = f"""{PEER_EDGES}
SELECT node, (SELECT count(*) FROM edges WHERE src = node) AS out_degree,
       (SELECT count(*) FROM edges WHERE dst = node) AS in_degree,
       (SELECT count(*) FROM edges a JOIN edges b ON a.dst = b.src WHERE a.dst = node) AS walks_through
FROM nodes"""
