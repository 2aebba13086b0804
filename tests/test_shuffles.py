"""Tests that guard against redundant shuffles."""

from __future__ import annotations

from collections import Counter

from reachweave.learning.surroundings import build_two_hop_sketches
from reachweave.operators.condensation import Condensation
from tests.graphs import chain, collect_rows, materialize_edges, materialize_nodes


def test_sketches_for_both_directions_are_built_in_one_shuffle(workspace, capsys):
    sketches = build_two_hop_sketches(
        materialize_edges(workspace, chain(1, 6)), materialize_nodes(workspace, [2, 9])
    )
    estimates = sketches.select(
        "node", "theta_sketch_estimate(ahead)", "theta_sketch_estimate(behind)"
    )
    assert collect_rows(estimates) == Counter([(2, 3, 2), (9, 1, 1)])
    sketches.df.explain()
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Exchange hashpartitioning" in line
    ]
    assert sum("node#" in line for line in shuffles) == 1
