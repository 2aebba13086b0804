"""Tests that unmatched rows are filtered out before the shuffle, even if the join keys cannot be broadcast."""

from __future__ import annotations

from collections import Counter

import pytest

from reachweave import Workspace
from reachweave.plans.joins import fits_broadcast, join, lookup, prefilter_by_keys
from tests.graphs import collect_rows


@pytest.mark.parametrize("key_type, most_kept", [("bigint", 1000), ("int", 5000)])
def test_bitmap_prefilter_keeps_all_matches_with_bounded_false_positives(
    spark, key_type, most_kept
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    expected = Counter((key,) for key in range(-2500, 2500, 10))
    with Workspace(session) as workspace:
        table = workspace.save(session.range(-2500, 2500))
        join_keys = workspace.save(
            session.range(-2500, 2500, 10).selectExpr(f"{key_type}(id) AS id")
        )
        assert not fits_broadcast(join_keys)
        filtered_rows = collect_rows(prefilter_by_keys(table, join_keys, ["id"]))
        assert expected <= filtered_rows and filtered_rows.total() <= most_kept
        assert (
            collect_rows(lookup(join_keys, table, ["id"]))
            == collect_rows(join(table, join_keys, ["id"]))
            == expected
        )
