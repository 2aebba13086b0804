"""Tests for commits to the versioned table store."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from reachweave.sources import store as store_module
from reachweave.sources.output import report_table
from reachweave.sources.store import KEEP_VERSIONS_SETTING, Store, Table
from tests.graphs import get_file_mtimes, collect_rows

SCHEMA = "key int, value bigint"
TABLES = {
    "log": Table(SCHEMA),
    "latest": Table(SCHEMA, keys=["key"], alive="value IS NOT NULL"),
    "totals": Table(SCHEMA, keys=["key"], merge={"value": "sum(value)"}),
}


def test_appends_upserts_deletes_and_sums_survive_compaction_and_reopening(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    rng = random.Random(3)
    log = []
    latest = {}
    totals = Counter()
    for size in (60, 3, 3, 3, 40, 3):
        rows = [
            (key, rng.choice([None, 1, 2, 3])) for key in rng.sample(range(70), size)
        ]
        batch_df = report_table(spark, rows, SCHEMA)
        changes = {"log": batch_df, "latest": batch_df, "totals": batch_df.fillna(0)}
        Store(spark, str(tmp_path), TABLES).commit(changes, size=size)
        log += rows
        latest.update(rows)
        totals.update({key: value or 0 for key, value in rows})

        store = Store(spark, str(tmp_path), TABLES)
        assert store.notes == {"size": size}
        assert collect_rows(store.table("log")) == Counter(log)
        assert collect_rows(store.table("latest")) == Counter(
            row for row in latest.items() if row[1] is not None
        )
        assert collect_rows(store.table("totals")) == Counter(totals.items())
    assert store.version == 6


@pytest.mark.parametrize("keep", [None, 1])
def test_version_cleanup_is_opt_in_and_preserves_files_from_earlier_runs(
    spark, tmp_path, monkeypatch, keep
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 1)
    session = spark.newSession()
    df = report_table(spark, [(1, 1)], SCHEMA)
    if keep:
        session.conf.set(KEEP_VERSIONS_SETTING, keep)
    Store(session, str(tmp_path), TABLES).commit({"totals": df})
    previous_run_mtimes = get_file_mtimes(tmp_path)
    store = Store(session, str(tmp_path), TABLES)
    for _ in range(4):
        store.commit({"totals": df})
    assert collect_rows(store.table("totals")) == Counter([(1, 5)])
    assert len(list((tmp_path / "totals").iterdir())) == (3 if keep else 9)
    assert previous_run_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_commit_is_atomic_when_one_table_write_fails(spark, tmp_path):
    store = Store(spark, str(tmp_path), TABLES)
    df = spark.range(3).selectExpr("id AS key", "id AS value")
    with pytest.raises(Exception, match="broken"):
        store.commit(
            {
                "log": df,
                "latest": df.selectExpr("key", "raise_error('broken') AS value"),
            }
        )
    assert not collect_rows(Store(spark, str(tmp_path), TABLES).table("log"))
    assert not get_file_mtimes(tmp_path)


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first = Store(spark, str(tmp_path), TABLES)
    second = Store(spark, str(tmp_path), TABLES)
    first.commit({}, writer=1)
    with pytest.raises(FileExistsError):
        second.commit({}, writer=2)
    assert Store(spark, str(tmp_path), TABLES).notes == {"writer": 1}
