"""Exact answers to batches of point-to-point reachability requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachweave.jobs.indexes import load_index, write_index
from reachweave.operators.hub_index import HubIndex, ask_index
from reachweave.operators.questions import answer_requests, find_shortest_walks
from reachweave.operators.timeline import (
    answer_as_of,
    filter_link_changes,
    build_validity_intervals,
)
from reachweave.plans.joins import lookup
from reachweave.queries.definitions import CHANGED_NETWORK, PEER_CLOSURE
from reachweave.sources.network import Network


def reach_request_answers(spark: SparkSession, folder: str) -> DataFrame:
    """For each request, return whether `src` reaches `dst` within the hop limit, and the shortest hop count."""
    network = Network(spark, folder)
    return answer_requests(network.requests("max_hops"), network.edges()).df.select(
        "request_id", "reachable", "hops"
    )


REACH_REQUEST_ANSWERS_SQL = f"""{PEER_CLOSURE}
SELECT DISTINCT request_id, if(r.src IS NULL OR r.dst IS NULL, NULL, hops IS NOT NULL) AS reachable, hops
FROM reach_requests r LEFT JOIN pairs p ON p.src = r.src AND p.dst = r.dst AND hops <= coalesce(max_hops, 2147483647)"""


def reach_request_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return a shortest path for each reachable request, ignoring its hop limit."""
    network = Network(spark, folder)
    requests = network.complete_requests()
    request_pairs = requests.select("src", "dst", "int(NULL) AS max_hops").distinct()
    routes = find_shortest_walks(request_pairs, network.edges(), routes=True)
    return lookup(requests, routes, ["src", "dst"]).df.select(
        "request_id", "src", "dst", "hops", "route"
    )


def reach_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate point-in-time reachability for each request as of its `asked_at` timestamp."""
    network = Network(spark, folder)
    intervals = build_validity_intervals(
        network.latest_crawl(), filter_link_changes(network.table("link_events"))
    )
    answers = answer_as_of(
        network.complete_requests("max_hops", "asked_at"),
        network.workspace.save(intervals),
    )
    return answers.df.select("request_id", "reachable")


REACH_AS_OF_SQL = f"""WITH RECURSIVE {CHANGED_NETWORK},
requests AS (SELECT DISTINCT * FROM reach_requests WHERE src IS NOT NULL AND dst IS NOT NULL),
history AS (
    SELECT src, dst, event_time, event_id, is_up FROM changes
    UNION ALL SELECT src, dst, TIMESTAMP '-infinity', 0, true FROM start_edges),
visits(request_id, node, moved, hops) USING KEY (request_id, node, moved) AS (
    SELECT request_id, src, false, 0 FROM requests
    UNION ALL
    SELECT DISTINCT v.request_id, h.dst, true, v.hops + 1
    FROM visits v JOIN requests r USING (request_id) JOIN history h ON h.src = v.node AND h.event_time <= r.asked_at
    ANTI JOIN recurring.visits k ON k.request_id = v.request_id AND k.node = h.dst AND k.moved
    GROUP BY v.request_id, h.src, h.dst, v.hops HAVING arg_max(h.is_up, (h.event_time, h.event_id)))
SELECT request_id, EXISTS (
    SELECT 1 FROM visits v
    WHERE v.request_id = r.request_id AND node = r.dst AND moved AND hops <= coalesce(max_hops, 2147483647)
) AS reachable
FROM requests r"""


def reach_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store a hub-label index for exact reachability queries, returning one row per label.

    Each node has one label of kind 'component' or, if it lies on a cycle, 'cyclic_component'.
    Each component's representative node also holds its 'out' and 'in' hub labels. Nodes in the same
    component reach each other if it is cyclic. Across components, `a` reaches `b` if the set of
    `a`'s component and out hubs intersects the set of `b`'s component and in hubs.
    """
    index = _build_stored_index(Network(spark, folder))
    component_labels = index.members.df.selectExpr(
        "node",
        "if(cyclic, 'cyclic_component', 'component') AS kind",
        "component AS label",
    )
    return component_labels.union(
        index.hubs.df.selectExpr("component", "if(outgoing, 'out', 'in')", "hub")
    )


def reach_index_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Answer each request with non-null endpoints using only the stored index, ignoring its hop limit."""
    network = Network(spark, folder)
    return ask_index(
        _build_stored_index(network), network.complete_requests()
    ).df.select("request_id", "reachable")


REACH_INDEX_ANSWERS_SQL = f"""{PEER_CLOSURE}
SELECT DISTINCT request_id, hops IS NOT NULL AS reachable FROM reach_requests r LEFT JOIN pairs USING (src, dst)
WHERE r.src IS NOT NULL AND r.dst IS NOT NULL"""


def _build_stored_index(network: Network) -> HubIndex:
    path = network.workspace.new_path()
    write_index(network.table("peer_links"), path)
    return load_index(network.workspace, path)
