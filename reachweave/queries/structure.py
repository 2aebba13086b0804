"""Graph structure queries: cycles, components, dependency levels, hierarchies and single points of failure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachweave.jobs.indexes import write_condensed_closure
from reachweave.operators import components, condensation, hierarchy, regions
from reachweave.operators.condensation import Condensation
from reachweave.operators.dominators import count_dominated_nodes
from reachweave.operators.impact import compute_link_impact
from reachweave.operators.questions import find_shortest_cycles
from reachweave.operators.relations import PAIR_COLUMNS, distinct_edges
from reachweave.operators.timeline import filter_link_changes
from reachweave.plans.joins import lookup
from reachweave.queries.definitions import (
    ORIGINS,
    PEER_CLOSURE,
    PEER_EDGES,
    RELAY_CLOSURE,
    edges_cte,
    shortest_paths_cte,
)
from reachweave.sources.network import Network

_COMPONENTS = f"""{PEER_CLOSURE},
members AS (
    SELECT node, min(partner) AS component, count(*) AS component_size
    FROM (SELECT a.src AS node, a.dst AS partner FROM pairs a JOIN pairs b ON a.src = b.dst AND a.dst = b.src
          UNION SELECT node, node FROM nodes)
    GROUP BY node),
links AS (
    SELECT a.component AS src, b.component AS dst, count(*) AS edges
    FROM edges e JOIN members a ON a.node = e.src JOIN members b ON b.node = e.dst
    WHERE a.component <> b.component GROUP BY ALL)"""


def cycle_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nodes that can reach themselves, with the length of their shortest cycle."""
    return find_shortest_cycles(Network(spark, folder).edges()).df


CYCLE_NODES_SQL = f"{PEER_CLOSURE} SELECT src AS node, hops AS cycle_length FROM pairs WHERE src = dst"


def strong_components(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each node to its strongly connected component."""
    return Condensation(Network(spark, folder).edges()).members.df


STRONG_COMPONENTS_SQL = f"{_COMPONENTS} SELECT * FROM members"


def weak_components(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each node to its weakly connected component."""
    return components.weak_components(Network(spark, folder).edges()).df


WEAK_COMPONENTS_SQL = f"""{PEER_EDGES},
neighbours AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
islands(node, component) USING KEY (node) AS (
    SELECT node, node FROM nodes
    UNION ALL
    SELECT n.dst, min(i.component)
    FROM islands i JOIN neighbours n ON n.src = i.node JOIN recurring.islands k ON k.node = n.dst
    WHERE i.component < k.component GROUP BY n.dst)
SELECT node, component, count(*) OVER (PARTITION BY component) AS component_size FROM islands"""


def closure_condensed(spark: SparkSession, folder: str) -> DataFrame:
    """Store the closure compactly as reachability between strongly connected components."""
    network = Network(spark, folder)
    return write_condensed_closure(
        network.table("peer_links"), network.workspace.new_path()
    )


CLOSURE_CONDENSED_SQL = f"""{_COMPONENTS}
SELECT a.component AS src_component, b.component AS dst_component, count(*) AS node_pairs
FROM pairs JOIN members a ON a.node = src JOIN members b ON b.node = dst GROUP BY ALL"""


def transitive_reduction(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimal set of links between strongly connected components that preserves reachability."""
    return condensation.transitive_reduction(
        Condensation(Network(spark, folder).edges())
    )


TRANSITIVE_REDUCTION_SQL = f"""{_COMPONENTS},
detours AS (
    SELECT a.src, b.dst FROM links a JOIN links b ON a.dst = b.src
    UNION SELECT d.src, l.dst FROM detours d JOIN links l ON d.dst = l.src)
SELECT src AS src_component, dst AS dst_component, edges FROM links ANTI JOIN detours USING (src, dst)"""


def dependency_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Assign topological levels with dependencies first; nodes on the same cycle share a level."""
    return condensation.compute_dependency_levels(
        Condensation(Network(spark, folder).edges())
    )


DEPENDENCY_LEVELS_SQL = f"""{_COMPONENTS},
chains AS (
    SELECT component, 0::BIGINT AS length FROM members
    UNION SELECT l.src, length + 1 FROM chains JOIN links l ON l.dst = component)
SELECT node, max(length) AS level_no FROM members JOIN chains USING (component) GROUP BY node"""


def bow_tie_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Assign nodes to bow-tie regions after adding reciprocal edges from the node with the highest in-degree."""
    return regions.assign_bow_tie_regions(
        Condensation(regions.add_reciprocal_hub_edges(Network(spark, folder).edges()))
    )


BOW_TIE_REGIONS_SQL = f"""WITH RECURSIVE
links AS (SELECT DISTINCT src, dst FROM peer_links WHERE src IS NOT NULL AND dst IS NOT NULL),
hub AS (SELECT dst FROM links GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 1),
{edges_cte('(FROM links UNION SELECT dst, src FROM links SEMI JOIN hub USING (dst))')}, {shortest_paths_cte()},
reach AS (SELECT src, dst FROM pairs UNION SELECT node, node FROM nodes),
pivot_node AS (
    SELECT a.src AS node FROM reach a JOIN reach b ON a.src = b.dst AND a.dst = b.src
    GROUP BY a.src ORDER BY count(*) DESC, a.src LIMIT 1),
feeding AS (SELECT src FROM reach JOIN pivot_node ON dst = node),
fed AS (SELECT dst FROM reach JOIN pivot_node ON src = node),
marks AS (
    SELECT node, node IN (FROM feeding) AS feeds, node IN (FROM fed) AS is_fed,
           node IN (SELECT dst FROM reach SEMI JOIN feeding USING (src)) AS from_in,
           node IN (SELECT src FROM reach SEMI JOIN fed USING (dst)) AS to_out
    FROM nodes)
SELECT node, CASE WHEN feeds AND is_fed THEN 'core' WHEN feeds THEN 'in' WHEN is_fed THEN 'out'
                  WHEN from_in AND to_out THEN 'tube' WHEN from_in OR to_out THEN 'tendril' ELSE 'other' END AS region
FROM marks"""


def proposed_link_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each new link in the event log independently: count newly reachable pairs and flag cycles."""
    network = Network(spark, folder)
    edges = network.edges()
    added_edges = distinct_edges(
        network.workspace,
        filter_link_changes(network.table("link_events")).where("is_up"),
    )
    return compute_link_impact(
        Condensation(edges), lookup(added_edges, edges, PAIR_COLUMNS, "anti").save()
    )


PROPOSED_LINK_IMPACT_SQL = f"""{PEER_CLOSURE},
proposals AS (
    SELECT DISTINCT src, dst FROM link_events ANTI JOIN edges USING (src, dst)
    WHERE change_kind = 'add' AND src IS NOT NULL AND dst IS NOT NULL),
reach AS (SELECT src, dst FROM pairs UNION SELECT src, src FROM proposals UNION SELECT dst, dst FROM proposals)
SELECT p.src, p.dst, count(*) - count(known.src) AS new_pairs, bool_or(before.src = p.dst) AS closes_cycle
FROM proposals p JOIN reach before ON before.dst = p.src JOIN reach beyond ON beyond.src = p.dst
LEFT JOIN pairs known ON known.src = before.src AND known.dst = beyond.dst GROUP BY p.src, p.dst"""


def relay_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Find each relay node's nearest root; the root is null if all of its paths end in a cycle."""
    return hierarchy.find_roots(Network(spark, folder).edges("relay_links"))


_UPSTREAM = f"{RELAY_CLOSURE}, upstream AS (SELECT src, dst, hops FROM pairs UNION SELECT node, node, 0 FROM nodes)"

RELAY_ROOTS_SQL = f"""{_UPSTREAM}
SELECT node, dst AS root, hops AS depth
FROM nodes LEFT JOIN (SELECT * FROM upstream WHERE dst NOT IN (SELECT src FROM edges)) ON src = node
QUALIFY row_number() OVER (PARTITION BY node ORDER BY hops, dst) = 1"""


def relay_meeting_points(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest common ancestor of each requested pair in the relay graph."""
    network = Network(spark, folder)
    requests = network.complete_requests()
    ancestors = hierarchy.find_nearest_common_ancestors(
        requests.select("src", "dst").distinct(), network.edges("relay_links")
    )
    return lookup(requests, ancestors, ["src", "dst"]).df.drop("src", "dst")


RELAY_MEETING_POINTS_SQL = f"""{_UPSTREAM}
SELECT request_id, a.dst AS meeting_node, a.hops AS src_hops, b.hops AS dst_hops
FROM reach_requests r JOIN upstream a ON a.src = r.src JOIN upstream b ON b.src = r.dst AND b.dst = a.dst
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY a.hops + b.hops, a.dst) = 1"""


def single_points_of_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Find dominators and count the nodes that removing each one would make unreachable from all origins."""
    network = Network(spark, folder)
    return count_dominated_nodes(network.listed("origin"), network.edges())


SINGLE_POINTS_OF_FAILURE_SQL = f"""{PEER_CLOSURE}, {ORIGINS},
reached AS (SELECT node FROM origins UNION SELECT dst FROM pairs JOIN origins ON src = node),
suspects AS (
    SELECT src AS lost, dst AS node FROM pairs
    WHERE src <> dst AND src IN (SELECT node FROM reached) AND dst NOT IN (SELECT node FROM origins)),
still_served AS (
    SELECT s.lost, s.node FROM suspects s JOIN edges e ON e.dst = s.node JOIN reached r ON r.node = e.src
    ANTI JOIN suspects t ON t.lost = s.lost AND t.node = e.src WHERE e.src <> s.lost
    UNION
    SELECT s.lost, s.node FROM still_served k JOIN edges e ON e.src = k.node
    JOIN suspects s ON s.lost = k.lost AND s.node = e.dst)
SELECT lost AS node, count(*) AS cut_off FROM suspects ANTI JOIN still_served USING (lost, node) GROUP BY lost"""
