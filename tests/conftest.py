from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest

from reachweave import Workspace, build_session
from reachweave.plans.concurrency import run_concurrently
from reachweave.plans.joins import HOT_KEY_ROWS_SETTING


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Use an unusual session time zone to verify that it does not affect TIMESTAMP_NTZ values.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """A session that forces large-table plans by disabling broadcast joins and lowering the hot-key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HOT_KEY_ROWS_SETTING, "10")
    return session


@pytest.fixture
def workspace(spark):
    with Workspace(spark) as ws:
        yield ws


@pytest.fixture
def at_both_scales(spark, shuffling_spark):
    """Run checks concurrently under both small-table and large-table plans, passing each a workspace."""

    def run_check(check, session):
        with Workspace(session) as ws:
            check(ws)

    def run_checks(*checks):
        tasks = [
            partial(run_check, check, session)
            for check in checks
            for session in (spark, shuffling_spark)
        ]
        run_concurrently(spark, *tasks)

    return run_checks


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])
