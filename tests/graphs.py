"""Small test graphs and brute-force reference implementations to validate the library against."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from reachweave import Workspace, distinct_edges
from reachweave.sources.output import report_table

LOWEST, HIGHEST = -(2**63), 2**63 - 1


def chain(first, last):
    return [(node, node + 1) for node in range(first, last)]


def random_graph(seed, nodes, edges, first=0):
    rng = random.Random(seed)
    return [
        (first + rng.randrange(nodes), first + rng.randrange(nodes))
        for _ in range(edges)
    ]


def hubs_in_series(width, hubs=2, first=0):
    """Build layers of `width` nodes, each connected to the next through one hub. Return the edges and the layers."""
    layers = [
        range(first + layer * (width + 1), first + layer * (width + 1) + width)
        for layer in range(hubs + 1)
    ]
    edges = [(node, layer.stop) for layer in layers[:-1] for node in layer]
    return (
        edges + [(layer.start - 1, node) for layer in layers[1:] for node in layer],
        layers,
    )


def shift_graph(size, degree=4):
    """Build a strongly connected graph with a small diameter and no hubs."""
    return [
        (node, (node * degree + digit) % size)
        for node in range(size)
        for digit in range(degree)
    ]


# All edge-case topologies in one graph, each using a disjoint set of node ids.
MIXED_GRAPH = [
    (1, 1),
    *chain(10, 14),
    *[(20, 21), (21, 22), (22, 20)],
    *[(30, 31), (30, 32), (31, 33), (32, 33), (30, 33)],
    *[(40, 41), (41, 42), (42, 41), (42, 43)],
    *[(50, 51), (50, 51), (50, 51), (51, 52), (52, 53)],
    *[(LOWEST, 0), (0, HIGHEST)],
    *[(node, 100) for node in range(101, 121)],
    *[(100, node) for node in range(121, 141)],
    *random_graph(seed=7, nodes=24, edges=44, first=200),
    *[(None, 10), (14, None), (None, None)],
]


def non_null_edges(edges):
    return {(src, dst) for src, dst in edges if src is not None and dst is not None}


def nodes_of(edges):
    return {node for edge in non_null_edges(edges) for node in edge}


def distances(edges, sources=None):
    """Return the length of the shortest non-empty walk for each reachable pair, using one BFS per source."""
    successors = defaultdict(set)
    for src, dst in non_null_edges(edges):
        successors[src].add(dst)
    hops_by_pair = {}
    for src in list(successors if sources is None else set(sources)):
        frontier, hops = successors[src], 1
        while frontier:
            hops_by_pair.update({(src, dst): hops for dst in frontier})
            frontier = {
                dst
                for node in frontier
                for dst in successors[node]
                if (src, dst) not in hops_by_pair
            }
            hops += 1
    return hops_by_pair


def component_id_by_node(edges):
    """Map each node to the smallest id in its strongly connected component."""
    reachable = distances(edges)
    nodes = nodes_of(edges)
    return {
        a: min(
            b for b in nodes if a == b or ((a, b) in reachable and (b, a) in reachable)
        )
        for a in nodes
    }


def make_edges_df(spark, edges):
    return report_table(spark, edges, "src bigint, dst bigint")


def materialize_edges(workspace, edges):
    return distinct_edges(workspace, make_edges_df(workspace.spark, edges))


def materialize_rows(workspace, rows, schema):
    return workspace.save(report_table(workspace.spark, rows, schema))


def materialize_nodes(workspace, nodes):
    return materialize_rows(workspace, [(node,) for node in nodes], "node bigint")


def collect_rows(table, *columns):
    """Collect the rows as a multiset of tuples. For a sized table, also check its row-count upper bound."""
    df = table.df if hasattr(table, "workspace") else table
    rows = Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
    assert df is table or rows.total() <= table.rows
    return rows


def record_saves(monkeypatch):
    """Patch `Workspace.save` and return a list that records every table saved afterwards."""
    saved_tables, original_save = [], Workspace.save

    def save_and_record(*args, **kwargs):
        table = original_save(*args, **kwargs)
        saved_tables.append(table)
        return table

    monkeypatch.setattr(Workspace, "save", save_and_record)
    return saved_tables


def mapping_to_rows(mapping):
    """Convert a mapping with tuple keys to a multiset of (*key, value) rows."""
    return Counter((*key, value) for key, value in mapping.items())


def write_edges(path, edges, delimiter="\t"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{src}{delimiter}{dst}\n" for src, dst in edges))
    return str(path)


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
