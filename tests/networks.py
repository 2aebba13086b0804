"""Helpers for building complete network datasets in tests. All data is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from reachweave.sources.network import SCHEMAS
from tests.graphs import (
    HIGHEST,
    LOWEST,
    MIXED_GRAPH,
    chain,
    non_null_edges,
    nodes_of,
    random_graph,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
}

START = datetime(2025, 5, 9)

EDGE_CASE_LINES = [
    "# a heading",
    "",
    "#1\t2",
    " 3 \t+4",
    '-5\t007\textra\t"quoted" żółć',
    f"{LOWEST}\t{HIGHEST}",
    "1\t2\t",
]

# Intentionally malformed synthetic lines.
MALFORMED_LINES = ["3", "4 5", "a\t6", "7\t", " ", " #x", "8\t\t9"]
MALFORMED_LINES += ["1.0\t2", "1e3\t1", "1_000\t1", "1\t２", f"{HIGHEST + 1}\t1"]


def write_network(output_dir, tables):
    for name, schema in SCHEMAS.items():
        fields = [
            (column.split()[0], _ARROW_TYPES[column.split()[1]])
            for column in schema.split(", ")
        ]
        rows = [
            dict(zip((field for field, _ in fields), row, strict=True))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def connect(data_dir):
    """Return an in-process DuckDB connection with a view for each table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def link_events(rng, links, count):
    """Generate link events with tied timestamps, late arrivals, unknown event types and duplicates."""
    events = []
    for event_id in range(count):
        event_time = START + timedelta(minutes=5 * rng.randrange(48))
        delay = timedelta(seconds=rng.choice([0, 0, 5, 3600, 3601, 100_000, 200_000]))
        event_type = rng.choice(
            ["add", "add", "add", "drop", "drop", "ping", "ADD", None]
        )
        events.append(
            (event_id, *rng.choice(links), event_type, event_time, event_time + delay)
        )
    return events + rng.sample(events, count // 5)


def make_edge_case_tables(seed=1):
    """Build a small network dataset with nulls, duplicates, ties, extreme IDs and unknown peers."""
    rng = random.Random(seed)
    peers = sorted(nodes_of(MIXED_GRAPH))
    relays = chain(1000, 1102) + [
        (1050, 1060),
        (1, 1),
        (1, 2),
        (5, 6),
        (6, 7),
        (7, 6),
        (None, 5),
        (5, 6),
    ]
    relays += random_graph(seed, nodes=24, edges=28, first=200)

    def make_line_rows(file_name, lines):
        return [
            (file_name, line_no, text) for line_no, text in enumerate(lines, start=1)
        ]

    def format_edges(edges):
        return [f"{src}\t{dst}" for src, dst in sorted(non_null_edges(edges))]

    def random_timestamp():
        return START + timedelta(minutes=5 * rng.randrange(-2, 50))

    peer_links = [
        (
            *link,
            crawl_no,
            random_timestamp() if rng.random() < 0.75 else None,
            rng.choice([None, -1, 0, 3, 40, 2**31 - 1]),
        )
        for crawl_no in (-1, 2, 5, 6)
        for link in MIXED_GRAPH
        if rng.random() < 0.7
    ]
    peer_links += [
        (None, 1, 3, None, None),
        (1, None, 7, None, None),
        *rng.sample(peer_links, 20),
    ]
    request_pairs = random_graph(seed, nodes=24, edges=120, first=200)
    request_pairs += [
        (1, 1),
        (20, 20),
        (10, 10),
        (101, 130),
        (LOWEST, HIGHEST),
        (1000, 1055),
        (999, 1),
        (None, 1),
        (1, None),
    ]
    request_pairs += [
        (101, 130),
        (10, 20),
        *random_graph(seed + 2, nodes=24, edges=8, first=200),
    ] * 60
    requests = [
        (n - 7, *pair, rng.choice([None, None, -1, 0, 1, 2, 3, 5]), random_timestamp())
        for n, pair in enumerate(request_pairs)
    ]
    crawl_lines = make_line_rows(
        "a b+c%20=é.txt", EDGE_CASE_LINES + format_edges(chain(1, 6))
    ) + make_line_rows("_hidden~2", ["# nothing else"])
    crawl_lines += make_line_rows(
        "damaged.txt", ["1\t2", *MALFORMED_LINES, "1\t2", "60\t61"]
    )
    crawl_lines += make_line_rows("deep.txt", format_edges(chain(1, 103)))
    watch_list = [
        (rng.choice(peers), name)
        for name in ("origin", "target", "blocked")
        for _ in range(5)
    ]
    watch_list += [
        (200, "origin"),
        (200, "origin"),
        (30, "origin"),
        (999, "origin"),
        (999, "target"),
        (203, "blocked"),
    ]
    return {
        "edge_lines": make_line_rows(
            "first.txt", EDGE_CASE_LINES + format_edges(MIXED_GRAPH)
        )
        + make_line_rows("second.txt", format_edges(chain(8, 12))),
        "mesh_lines": make_line_rows(
            "mesh.txt", format_edges(random_graph(seed, nodes=20, edges=50))
        ),
        "crawl_lines": crawl_lines + rng.sample(crawl_lines, 30),
        "peer_links": peer_links,
        "relay_links": relays,
        "backbone_links": [
            (100, 1),
            (100, 1),
            (1, 1),
            (0, 100),
            (100, None),
            (None, 1),
        ],
        "link_events": link_events(
            rng,
            MIXED_GRAPH[-40:] + random_graph(seed + 1, nodes=26, edges=15, first=200),
            200,
        ),
        "peers": [
            (
                peer,
                rng.choice([None, "unknown", "eu", "EU", "żx"]),
                rng.choice([None, 0, 7, 10**12]),
            )
            for peer in [*peers[3:], 999]
        ],
        "watch_list": [
            *watch_list,
            (None, "origin"),
            (None, "blocked"),
            (10, None),
            (10, "Origin"),
        ],
        "reach_requests": requests + rng.sample(requests, 15),
    }
