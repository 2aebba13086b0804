"""Queries that store transitive closures, update them incrementally and compare them across crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachweave.jobs.closure import audit_stored_closure, close_table
from reachweave.jobs.snapshots import (
    write_snapshot_closures,
    write_reachability_history,
    summarize_snapshots,
)
from reachweave.jobs.upkeep import DynamicClosure, IncrementalClosure
from reachweave.operators.timeline import filter_link_changes
from reachweave.queries.definitions import (
    CHANGED_NETWORK,
    CHANGES,
    PEER_CLOSURE,
    PEER_EDGES,
    shortest_paths_cte,
)
from reachweave.sources.network import Network

_CRAWL_CLOSURES = f"""WITH RECURSIVE
edges AS (SELECT DISTINCT crawl_no, src, dst FROM peer_links WHERE src IS NOT NULL AND dst IS NOT NULL),
{shortest_paths_cte(graph='crawl_no')}"""


def closure_insert_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Store the closure of all crawls, then insert the pairs made reachable by each day's add events."""
    network = Network(spark, folder)
    closure = IncrementalClosure(spark, network.workspace.new_path()).begin(
        network.table("peer_links")
    )
    add_events = filter_link_changes(network.table("link_events")).where("is_up")
    closure.insert(add_events.selectExpr("src", "dst", "date(logged_at) AS added_on"))
    return closure.pairs()


CLOSURE_INSERT_EDGES_SQL = f"""{PEER_EDGES}, {CHANGES},
dated AS (
    SELECT src, dst, DATE '-infinity' AS day FROM edges
    UNION SELECT src, dst, logged_at::DATE FROM changes WHERE is_up),
walks AS (
    SELECT * FROM dated UNION SELECT w.src, e.dst, greatest(w.day, e.day) FROM walks w JOIN dated e ON w.dst = e.src)
SELECT src, dst, nullif(min(day), DATE '-infinity') AS added_on FROM walks GROUP BY src, dst"""


def closure_apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Store the closure of the latest crawl, apply the link events, and return the changed pairs."""
    network = Network(spark, folder)
    closure = DynamicClosure(spark, network.workspace.new_path()).begin(
        network.latest_crawl()
    )
    return closure.apply(network.table("link_events"), network.workspace)


CLOSURE_APPLY_CHANGES_SQL = f"""WITH RECURSIVE {CHANGED_NETWORK},
{shortest_paths_cte('old_pairs', 'start_edges')}, {shortest_paths_cte('new_pairs', 'final_edges')}
SELECT src, dst, CASE WHEN o.hops IS NULL THEN 'insert' WHEN n.hops IS NULL THEN 'delete' ELSE 'update' END AS change,
       o.hops AS old_hops, n.hops AS new_hops
FROM old_pairs o FULL JOIN new_pairs n USING (src, dst) WHERE o.hops IS DISTINCT FROM n.hops"""


def closure_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Store the closure of all crawls, then audit it against the latest crawl to find stale rows."""
    network = Network(spark, folder)
    path = network.workspace.new_path()
    close_table(network.table("peer_links"), "src", "dst", path)
    return audit_stored_closure(path, network.latest_crawl(), path)


CLOSURE_AUDIT_SQL = f"""{PEER_CLOSURE}, {CHANGED_NETWORK},
implied AS (
    SELECT src, dst, min(hops) AS implied_hops
    FROM (SELECT p.src, e.dst, hops + 1 AS hops FROM pairs p JOIN start_edges e ON e.src = p.dst
          UNION ALL SELECT src, dst, 1 FROM start_edges)
    GROUP BY src, dst)
SELECT src, dst, hops AS stored_hops, implied_hops FROM pairs FULL JOIN implied USING (src, dst)
WHERE hops IS DISTINCT FROM implied_hops"""


def closure_per_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Store a closure for each crawl and return per-crawl reachability statistics."""
    network = Network(spark, folder)
    pairs = write_snapshot_closures(
        network.table("peer_links"), "crawl_no", network.workspace.new_path()
    )
    return summarize_snapshots(pairs, "crawl_no")


CLOSURE_PER_CRAWL_SQL = f"""{_CRAWL_CLOSURES},
nodes AS (SELECT crawl_no, src FROM edges UNION SELECT crawl_no, dst FROM edges)
SELECT graph AS crawl_no, (SELECT count(*) FROM nodes WHERE nodes.crawl_no = graph) AS nodes,
       (SELECT count(*) FROM edges WHERE edges.crawl_no = graph) AS edges,
       count(*) AS total_pairs, max(hops) AS max_hops, avg(hops) AS mean_hops
FROM pairs GROUP BY graph"""


def closure_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the intervals of consecutive crawls in which each pair was reachable."""
    network = Network(spark, folder)
    history = write_reachability_history(
        network.table("peer_links"), "crawl_no", network.workspace.new_path()
    )
    return history.withColumnsRenamed({"first": "first_crawl", "last": "last_crawl"})


CLOSURE_HISTORY_SQL = f"""{_CRAWL_CLOSURES},
crawls AS (SELECT crawl_no, row_number() OVER (ORDER BY crawl_no) AS place FROM peer_links GROUP BY crawl_no)
SELECT src, dst, min(crawl_no) AS first_crawl, max(crawl_no) AS last_crawl
FROM (SELECT src, dst, crawl_no, place - row_number() OVER (PARTITION BY src, dst ORDER BY place) AS run
      FROM pairs JOIN crawls ON crawl_no = graph)
GROUP BY src, dst, run"""
