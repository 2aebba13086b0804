"""Tests for the workspace, join helpers and propagation loop."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from reachweave import Sized, Workspace
from reachweave.plans import propagation
from reachweave.plans.joins import (
    HOT_KEY_ROWS_SETTING,
    VisitedSet,
    RepeatedJoin,
    get_broadcast_threshold,
    fits_broadcast,
    join,
    lookup,
)
from reachweave.plans.propagation import Label, propagate
from reachweave.plans.workspace import get_checkpoint_dir
from tests.graphs import chain, collect_rows, materialize_rows

LEFT = (
    [(1, n) for n in range(120)]
    + [(None, n) for n in range(40)]
    + [(key, 0) for key in range(2, 30)]
    + [(1, 0)]
)
RIGHT = [(1, n) for n in range(90)] + [(None, 0)] + [(key, 0) for key in range(20, 40)]
MATCHES = Counter(
    (key, a, b)
    for key, a in LEFT
    for right_key, b in RIGHT
    if key is not None and key == right_key
)


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def make_session(spark, **settings):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def test_local_session_without_checkpoint_dir_uses_warehouse_dir():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                conf={"spark.sql.warehouse.dir": "stock"}, sparkContext=context
            )
        )
        == "stock"
    )


def test_save_respects_session_config_without_modifying_it(spark):
    session = make_session(spark, **{"spark.sql.adaptive.enabled": "false"})
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    for num_partitions in (3, 5):
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        conf_before = session.conf.getAll
        with Workspace(session) as workspace:
            partition_ids = (
                session.range(999)
                .selectExpr("id % 100")
                .distinct()
                .select(spark_partition_id().alias("task"))
            )
            assert (
                workspace.save(partition_ids, last="max(task)").metrics["last"]
                == num_partitions - 1
            )
        assert session.conf.getAll == conf_before
    assert spark.sparkContext.getCheckpointDir() == checkpoint_dir


def test_workspace_uses_checkpoint_dir_and_removes_only_its_own_files(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "other").write_text("kept")
    session = spark.newSession()
    monkeypatch.setattr(
        session.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get
    )
    with Workspace(session) as workspace:
        numbers = workspace.save(spark.range(5), total="sum(id)")
        assert (numbers.rows, numbers.metrics["total"]) == (5, 10)
        assert Path(numbers.paths[0]).is_relative_to(tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_metrics_are_recomputed_from_written_files_on_timeout(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr("reachweave.plans.counting.METRICS_TIMEOUT_SECONDS", 0)
    assert workspace.save(spark.range(5), total="sum(id)").metrics == {
        "rows": 5,
        "total": 10,
    }


def test_cluster_without_checkpoint_dir_raises():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster)


@pytest.mark.parametrize(
    "setting, limit",
    [
        ("-1", -1),
        ("100", 100),
        ("10485760b", 10 << 20),
        ("64MB", 64 << 20),
        ("1g", 1 << 30),
    ],
)
def test_broadcast_threshold_is_parsed_from_session_config(spark, setting, limit):
    assert (
        get_broadcast_threshold(
            make_session(spark, **{"spark.sql.autoBroadcastJoinThreshold": setting})
        )
        == limit
    )


def test_broadcast_requires_known_size_within_threshold(spark, workspace):
    numeric_df = spark.range(1)
    string_df = spark.range(1).selectExpr("string(id)")
    assert fits_broadcast(Sized(numeric_df, 1000, workspace))
    assert not fits_broadcast(Sized(numeric_df, 10**9, workspace))
    assert not fits_broadcast(Sized(string_df, 1, workspace))
    assert fits_broadcast(Sized(string_df, 1, workspace).with_payload(100))
    assert not fits_broadcast(Sized(string_df, 1, workspace).with_payload(10**9))


def test_large_table_exploded_from_small_file_is_not_broadcast(
    spark, workspace, capsys
):
    small_table = workspace.save(spark.range(1))
    exploded = Sized(
        small_table.df.selectExpr("explode(sequence(id, 999999)) AS key"),
        10**6,
        workspace,
        is_scan=True,
    )
    assert "Broadcast" not in get_query_plan(join(exploded, exploded, ["key"]), capsys)
    one_row = Sized(small_table.df.toDF("key"), 1, workspace)
    assert "Broadcast" not in get_query_plan(
        lookup(one_row, exploded, ["key"], "left").df, capsys
    )


def test_visited_set_shuffles_only_candidates(spark, workspace, capsys):
    with VisitedSet(["id"]) as visited:
        for start, end in ((0, 50), (50, 55), (55, 60)):
            visited.add(workspace.save(spark.range(start, end)))
            unvisited = visited.without(spark.range(70))
            assert collect_rows(workspace.save(unvisited)) == Counter(
                (number,) for number in range(end, 70)
            )
        plan = get_query_plan(visited.without(spark.range(70)), capsys)
    assert (
        plan.count("ENSURE_REQUIREMENTS") == 1 and plan.count("InMemoryTableScan") == 2
    )


def test_joins_return_each_hot_key_match_exactly_once(at_both_scales):
    def materialize_inputs(workspace):
        return materialize_rows(workspace, LEFT, "key int, a int"), materialize_rows(
            workspace, RIGHT, "key int, b int"
        )

    def check_single_join(workspace):
        assert (
            collect_rows(join(*materialize_inputs(workspace), ["key"]), "key", "a", "b")
            == MATCHES
        )

    def check_repeated_join(workspace):
        left, right = materialize_inputs(workspace)
        with RepeatedJoin(right, ["key"]) as repeated_join:
            assert collect_rows(repeated_join.join(left), "key", "a", "b") == MATCHES
            unique_key_matches = repeated_join.join(
                left.select("key").distinct(), unique_keys=True
            )
            assert collect_rows(unique_key_matches, "key", "b") == Counter(
                {(key, b) for key, _, b in MATCHES}
            )

    at_both_scales(check_single_join, check_repeated_join)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_plain_join_with_hot_and_null_keys(at_both_scales, how):
    def check(workspace):
        left = materialize_rows(workspace, LEFT, "key int, a int")
        right = materialize_rows(workspace, RIGHT[89:], "key int, b int")
        assert collect_rows(lookup(left, right, ["key"], how)) == collect_rows(
            left.df.join(right.df, "key", how)
        )

    at_both_scales(check)


def test_key_skewed_on_both_sides_is_spread_across_partitions(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        HOT_KEY_ROWS_SETTING: "10",
    }
    with Workspace(make_session(spark, **settings)) as workspace:
        joined = join(
            materialize_rows(workspace, LEFT, "key int, a int"),
            materialize_rows(workspace, RIGHT, "key int, b int"),
            ["key"],
        )
        partition_sizes = [
            row_count
            for _, row_count in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == MATCHES.total()
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_repeated_join_shuffles_fixed_side_only_once(shuffling_spark, capsys):
    with (
        Workspace(shuffling_spark) as workspace,
        RepeatedJoin(
            materialize_rows(workspace, RIGHT, "key int, b int"), ["key"]
        ) as repeated_join,
    ):
        plan = get_query_plan(
            repeated_join.join(
                materialize_rows(workspace, [(1,), (20,)], "key int"), unique_keys=True
            ),
            capsys,
        )
    assert plan.split("InMemoryTableScan")[0].count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("small_state_rows", [0, propagation.SMALL_STATE_ROWS])
def test_repeatedly_updated_labels_converge_to_minimum(
    workspace, monkeypatch, small_state_rows
):
    monkeypatch.setattr(propagation, "SMALL_STATE_ROWS", small_state_rows)
    monkeypatch.setattr(propagation, "MAX_SAVED_PASSES", 4)
    high_cost_edges = [(0, node, 100) for node in range(2, 100)]
    low_cost_edges = [(src, dst, 1) for src, dst in chain(0, 7)]
    edges = materialize_rows(
        workspace,
        low_cost_edges + high_cost_edges,
        "src bigint, dst bigint, cost bigint",
    )
    seeds = materialize_rows(workspace, [(0, 0)], "node bigint, total bigint")
    totals = propagate(seeds, edges, [Label("total", send="total + cost")])
    assert collect_rows(totals) == Counter(
        (node, node if node <= 7 else 100) for node in range(100)
    )


def test_node_tables_use_zstd_and_other_tables_use_snappy(spark, workspace):
    for column, codec in (("node", "zstd"), ("doc_id", "snappy")):
        files = workspace.save(spark.range(3).toDF(column)).df.inputFiles()
        assert {name.split(".")[-2] for name in files} == {codec}
