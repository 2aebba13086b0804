"""Reachability in large directed graphs, on Apache Spark."""

from reachweave.jobs.closure import close_edge_list, close_table, compare_methods
from reachweave.operators.closure import Closure, transitive_closure
from reachweave.operators.relations import (
    as_pairs,
    compose,
    distinct_edges,
    preview,
    reverse,
    union,
)
from reachweave.plans.workspace import Sized, Workspace
from reachweave.session import build_session
from reachweave.sources.edge_list import MalformedLineError, load_graph

__all__ = [
    "Closure",
    "MalformedLineError",
    "Sized",
    "Workspace",
    "as_pairs",
    "build_session",
    "close_edge_list",
    "close_table",
    "compare_methods",
    "compose",
    "distinct_edges",
    "load_graph",
    "preview",
    "reverse",
    "transitive_closure",
    "union",
]
