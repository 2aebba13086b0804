"""Test streaming jobs against failures, restarts, cross-batch duplicates and very late events."""

from __future__ import annotations

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from reachweave.plans import propagation
from reachweave.queries import streams
from reachweave.sources import store
from reachweave.sources.network import SCHEMAS, Network
from reachweave.sources.output import report_table
from reachweave.sources.text_files import read_line_stream
from reachweave.streaming.ingest import EdgeListIngest
from reachweave.streaming.links import HourlyLinkCounts, LinkState, TwoHopRoutes
from reachweave.streaming.reach import ClosureGrowth, OriginReach, RequestAnswers
from reachweave.streaming.sources import replay, read_parquet_stream
from tests.graphs import record_saves, collect_rows, write_edges
from tests.networks import START, connect, make_edge_case_tables, write_network

# Job class -> (input event log, output table, reference SQL for the output table).
JOBS = {
    LinkState: ("link_events", "links", streams.STREAM_LINK_STATE_SQL),
    HourlyLinkCounts: ("link_events", "hours", streams.STREAM_NEW_EDGES_HOURLY_SQL),
    TwoHopRoutes: ("link_events", "routes", streams.STREAM_COMPOSE_SQL),
    ClosureGrowth: ("link_events", "pairs", streams.STREAM_CLOSURE_GROWTH_SQL),
    OriginReach: ("link_events", "reach", streams.STREAM_ORIGIN_REACH_SQL),
    RequestAnswers: ("reach_requests", "hours", streams.STREAM_REQUEST_ANSWERS_SQL),
}


def run_until_killed(job, stream, after_commit):
    """Kill the job in its next batch, just before or just after that batch is committed."""
    original_commit = job.store.commit

    def failing_commit(*args, **kwargs):
        if after_commit:
            original_commit(*args, **kwargs)
        raise RuntimeError("killed by the test")

    job.store.commit = failing_commit
    with pytest.raises(StreamingQueryException, match="killed by the test"):
        job.run(stream)


def deliver_with_stops(spark, kind, folder):
    """Stream two overlapping halves of the log, restarting the job in each; return (actual, expected) pairs."""
    log_name, table_name, reference_sql = JOBS[kind]
    tables = make_edge_case_tables()
    events = random.Random(5).sample(tables[log_name], len(tables[log_name]))
    network = Network(spark, str(write_network(folder, tables)))
    state_dir = str(folder / "state")
    input_dir = str(folder / "inbox")
    if kind is OriginReach:
        kind(spark, state_dir).begin(
            network.latest_crawl(), network.listed("origin").df
        )
    if kind is RequestAnswers:
        kind(spark, state_dir).begin(network.table("peer_links"))

    results, midpoint = [], len(events) // 2
    for start, end, after_commit in (
        (0, midpoint, False),
        (midpoint - 20, len(events), True),
    ):
        report_table(spark, events[start:end], SCHEMAS[log_name]).write.mode(
            "append"
        ).parquet(input_dir)
        stream = read_parquet_stream(spark, input_dir, SCHEMAS[log_name])
        run_until_killed(kind(spark, state_dir), stream, after_commit)
        job = kind(spark, state_dir)
        job.run(stream)
        expected = (
            connect(write_network(folder, {**tables, log_name: events[:end]}))
            .execute(reference_sql)
            .fetchall()
        )
        results.append((collect_rows(job.store.table(table_name)), Counter(expected)))
    if kind is RequestAnswers:
        results.append(
            (
                collect_rows(job.store.table("answers"), "request_id"),
                Counter({row[:1] for row in events}),
            )
        )
    return results


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    with ThreadPoolExecutor(len(JOBS)) as pool:
        yield {
            kind: pool.submit(
                deliver_with_stops, spark, kind, tmp_path_factory.mktemp("stream")
            )
            for kind in JOBS
        }


@pytest.mark.parametrize("kind", JOBS)
def test_output_matches_reference_after_each_restart(deliveries, kind):
    for actual, expected in deliveries[kind].result():
        assert expected and actual == expected


def test_ingest_deduplicates_files_by_name_and_quarantines_invalid_lines(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    state_dir = str(tmp_path / "state")
    for day in ("monday", "tuesday"):
        write_edges(input_dir / day / "a.txt", [(1, 2), (1, "x"), (1, 2)])
    run_until_killed(
        EdgeListIngest(spark, state_dir),
        read_line_stream(spark, str(input_dir)),
        after_commit=True,
    )
    write_edges(input_dir / "friday" / "a.txt", [(1, 2), (1, "x"), (1, 2)])
    write_edges(input_dir / "b.txt", [("+1", "02"), (3, 4)])
    job = EdgeListIngest(spark, state_dir)
    job.run(read_line_stream(spark, str(input_dir)))
    assert collect_rows(job.store.table("edges"), "src", "dst", "listings") == Counter(
        [(1, 2, 3), (3, 4, 1)]
    )
    assert collect_rows(job.store.table("quarantine")) == Counter(
        [("a.txt", 2, "1\tx", "bad_dst")]
    )


def bytes_read(spark):
    fs_stats = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem").getAllStatistics()
    return sum(stats.getBytesRead() for stats in fs_stats)


@pytest.mark.parametrize("kind", [ClosureGrowth, OriginReach])
def test_single_edge_batch_avoids_full_table_scan_and_rewrite(
    spark, tmp_path, monkeypatch, kind
):
    monkeypatch.setattr(store, "_ROW_GROUP_BYTES", 1 << 20)
    monkeypatch.setattr(propagation, "SMALL_STATE_ROWS", 1000)
    session = spark.newSession()
    # Vectored reads would bypass the file system's counters.
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    links = session.range(0, 3_000_000, numPartitions=1).selectExpr(
        "xxhash64(id) AS src", "xxhash64(-1 - id) AS dst"
    )
    (first_src, first_dst), (second_src, second_dst) = links.take(2)
    job = kind(session, str(tmp_path / "state"))
    if kind is ClosureGrowth:
        timestamped_links = links.selectExpr("*", f"TIMESTAMP_NTZ '{START}' AS since")
        job.store.commit({"pairs": timestamped_links, "links": timestamped_links})
    else:
        link_states = links.selectExpr(
            "*", "true AS is_up", "NULL AS last_event_id", "NULL AS changed_at"
        )
        reach = report_table(
            session, [(first_src, 0), (first_dst, 1)], "node bigint, hops bigint"
        )
        job.store.commit(
            {"links": link_states, "reach": reach, "origins": reach.where("hops = 0")}
        )
    events = report_table(
        session,
        [(1, first_dst, second_src, "add", START, START)],
        SCHEMAS["link_events"],
    )
    events.write.parquet(str(tmp_path / "inbox"))
    stored_bytes = sum(
        path.stat().st_size for path in (tmp_path / "state").rglob("*.parquet")
    )

    saved_tables = record_saves(monkeypatch)
    bytes_before = bytes_read(spark)
    job.run(
        read_parquet_stream(session, str(tmp_path / "inbox"), SCHEMAS["link_events"])
    )
    assert bytes_read(spark) - bytes_before < stored_bytes / 2
    assert max(table.rows for table in saved_tables) < 10
    if kind is ClosureGrowth:
        assert (
            job.store.table("pairs")
            .where(f"src = {first_src} AND dst = {second_dst}")
            .count()
            == 1
        )
    else:
        assert (second_dst, 3) in collect_rows(job.store.table("reach"))


def test_replay_produces_multiple_batches(spark, workspace, tmp_path):
    events = report_table(
        spark, make_edge_case_tables()["link_events"], SCHEMAS["link_events"]
    )
    job = LinkState(spark, str(tmp_path))
    job.run(replay(workspace, events, "logged_at", "event_id", batches=3))
    assert job.store.notes["batch_id"] == 2


def test_start_fails_without_initial_state_or_checkpoint(spark, tmp_path):
    stream = read_parquet_stream(spark, str(tmp_path), SCHEMAS["link_events"])
    with pytest.raises(FileNotFoundError, match="starting links"):
        OriginReach(spark, str(tmp_path / "a")).start(stream)
    job = LinkState(spark, str(tmp_path / "b"))
    job.store.commit({}, batch_id=4)
    with pytest.raises(FileNotFoundError, match="progress"):
        job.start(stream)
