"""Tests for the output written by batch jobs."""

from __future__ import annotations

from collections import Counter

from reachweave.jobs.snapshots import write_reachability_history
from reachweave.sources.output import report_table
from tests.graphs import collect_rows


def test_stored_pairs_are_compressed_with_zstd(spark, tmp_path):
    links = report_table(
        spark, [(1, 7, 8), (2, 7, 8)], "crawl int, src bigint, dst bigint"
    )
    history = write_reachability_history(links, "crawl", str(tmp_path))
    assert collect_rows(history) == Counter([(7, 8, 1, 2)])
    assert {name.split(".")[-2] for name in history.inputFiles()} == {"zstd"}
