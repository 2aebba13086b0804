"""Queries that replay a full input log through a streaming job and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachweave.queries.definitions import (
    CHANGED_NETWORK,
    CHANGES,
    ORIGINS,
    PEER_CLOSURE,
    data_lines_cte,
    shortest_paths_cte,
)
from reachweave.sources.network import Network
from reachweave.streaming.ingest import EdgeListIngest
from reachweave.streaming.job import StreamJob
from reachweave.streaming.links import HourlyLinkCounts, LinkState, TwoHopRoutes
from reachweave.streaming.reach import ClosureGrowth, OriginReach, RequestAnswers
from reachweave.streaming.sources import replay, replay_text_files


def _run_link_event_job(network: Network, job: StreamJob, table_name: str) -> DataFrame:
    job.run(
        replay(network.workspace, network.table("link_events"), "logged_at", "event_id")
    )
    return job.store.table(table_name)


def stream_edge_list_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the crawler files from a file stream source and count the occurrences of each edge."""
    network = Network(spark, folder)
    job = EdgeListIngest(spark, network.workspace.new_path())
    job.run(replay_text_files(spark, network.deliveries("crawl_lines")))
    return job.store.table("edges").select("src", "dst", "listings")


STREAM_EDGE_LIST_INGEST_SQL = f"""WITH {data_lines_cte('crawl_lines')}
SELECT src, dst, count(*) AS listings FROM data_lines WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst"""


def stream_link_state(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each link's latest state, handling late, duplicate and out-of-order events."""
    network = Network(spark, folder)
    return _run_link_event_job(
        network, LinkState(spark, network.workspace.new_path()), "links"
    )


STREAM_LINK_STATE_SQL = f"""WITH {CHANGES}
SELECT src, dst, is_up, event_id AS last_event_id, event_time AS changed_at FROM deciding"""


def stream_closure_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the closure of the added links, with the event time at which each pair became reachable."""
    network = Network(spark, folder)
    pairs = _run_link_event_job(
        network, ClosureGrowth(spark, network.workspace.new_path()), "pairs"
    )
    return pairs.selectExpr("src", "dst", "since AS reachable_since")


STREAM_CLOSURE_GROWTH_SQL = f"""WITH RECURSIVE {CHANGES},
edges AS (SELECT src, dst, min(event_time) AS since FROM changes WHERE is_up GROUP BY src, dst),
walks AS (
    SELECT * FROM edges
    UNION SELECT w.src, e.dst, greatest(w.since, e.since) FROM walks w JOIN edges e ON w.dst = e.src)
SELECT src, dst, min(since) AS reachable_since FROM walks GROUP BY src, dst"""


def stream_origin_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Track reachability from the origins as links are added and dropped, starting from the latest crawl."""
    network = Network(spark, folder)
    job = OriginReach(spark, network.workspace.new_path()).begin(
        network.latest_crawl(), network.listed("origin").df
    )
    return _run_link_event_job(network, job, "reach")


STREAM_ORIGIN_REACH_SQL = f"""WITH RECURSIVE {CHANGED_NETWORK}, {ORIGINS}, {shortest_paths_cte(edges='final_edges')}
SELECT node, min(hops) AS hops
FROM (SELECT dst AS node, hops FROM pairs JOIN origins o ON o.node = src UNION ALL SELECT node, 0 FROM origins)
GROUP BY node"""


def stream_new_edges_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Count link changes and first-seen edges per event-time hour to track graph growth."""
    network = Network(spark, folder)
    return _run_link_event_job(
        network, HourlyLinkCounts(spark, network.workspace.new_path()), "hours"
    )


STREAM_NEW_EDGES_HOURLY_SQL = f"""WITH {CHANGES}
SELECT date_trunc('hour', event_time) AS hour_start,
       count(*) FILTER (is_up) AS adds, count(*) FILTER (NOT is_up) AS drops,
       count(*) FILTER (is_up AND place = 1) AS new_edges,
       count(*) FILTER (logged_at > event_time + INTERVAL 1 HOUR) AS late_events
FROM (SELECT *, row_number() OVER (PARTITION BY src, dst, is_up ORDER BY event_time) AS place FROM changes)
GROUP BY hour_start"""


def stream_request_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Serve the requests from a stored index, writing each answer and maintaining hourly totals."""
    network = Network(spark, folder)
    job = RequestAnswers(spark, network.workspace.new_path()).begin(
        network.table("peer_links")
    )
    job.run(
        replay(
            network.workspace, network.table("reach_requests"), "asked_at", "request_id"
        )
    )
    return job.store.table("hours")


STREAM_REQUEST_ANSWERS_SQL = f"""{PEER_CLOSURE}
SELECT date_trunc('hour', asked_at) AS hour_start, count(hops) AS reachable,
       count(*) FILTER (hops IS NULL AND r.src IS NOT NULL AND r.dst IS NOT NULL) AS unreachable,
       count(*) FILTER (r.src IS NULL OR r.dst IS NULL) AS invalid
FROM (SELECT DISTINCT * FROM reach_requests) r
LEFT JOIN pairs p ON p.src = r.src AND p.dst = r.dst AND hops <= coalesce(max_hops, 2147483647)
GROUP BY hour_start"""


def stream_compose(spark: SparkSession, folder: str) -> DataFrame:
    """Self-join the add events to find two-hop routes whose second link follows the first within ten minutes."""
    network = Network(spark, folder)
    return _run_link_event_job(
        network, TwoHopRoutes(spark, network.workspace.new_path()), "routes"
    )


STREAM_COMPOSE_SQL = f"""WITH {CHANGES}
SELECT a.event_id AS first_event_id, b.event_id AS second_event_id, a.src, a.dst AS via, b.dst
FROM changes a JOIN changes b ON a.dst = b.src AND a.event_id <> b.event_id
WHERE a.is_up AND b.is_up AND b.event_time BETWEEN a.event_time AND a.event_time + INTERVAL 10 MINUTE"""
