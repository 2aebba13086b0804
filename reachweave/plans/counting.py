"""Collect row counts and other metrics during writes, without modifying the caller's session.

In Spark 4.1 a session that has used an `Observation` can no longer be serialized, which breaks
MLlib models that carry a training summary. Writes therefore run in a private session that copies
the caller's settings and adds a few defaults to limit disk and memory usage.
"""

from __future__ import annotations

from collections.abc import Mapping
from queue import Empty, SimpleQueue
from threading import Thread
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

# Observed metrics are delivered through Spark's listener bus, which drops events when overloaded.
METRICS_TIMEOUT_SECONDS = 30

# Node ids rarely repeat enough to benefit from dictionary encoding, and nothing here reads _SUCCESS markers.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

# Tables keyed by node hold ids and sketches, which compress poorly with Snappy.
_NODE_COLUMNS = {"src", "node", "component", "hub"}

# Clean up shuffle files after each write and send small Arrow batches to Python. The caller's settings take precedence.
_PRIVATE_SESSION_DEFAULTS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}

_private_sessions: WeakKeyDictionary[
    SparkSession, tuple[dict[str, str], SparkSession]
] = WeakKeyDictionary()


def get_private_session(spark: SparkSession) -> SparkSession:
    """Return a private session with the current settings of `spark`.

    Each session has its own Python workers, so the cached one is reused as long as config changes can be applied to it.
    """
    settings = _PRIVATE_SESSION_DEFAULTS | spark.conf.getAll
    cached_settings, session = _private_sessions.get(spark, ({}, None))
    if settings != cached_settings:
        if not (
            session
            and cached_settings.keys() <= settings.keys()
            and _try_apply_settings(session, settings)
        ):
            session = spark.newSession()
            _try_apply_settings(session, settings)
        _private_sessions[spark] = settings, session
    return session


def write_with_metrics(
    private_session: SparkSession,
    df: DataFrame,
    path: str,
    metrics: Mapping[str, str],
    options: Mapping[str, str],
) -> dict[str, Any]:
    """Write Parquet to a new directory and return the row count (`rows`) and the named aggregate metrics.

    Metrics are collected in the write stage, where Spark counts a retried task only once.
    If they do not arrive before the timeout, they are recomputed from the written files.
    """
    aggregates = [
        expr(f"{sql} AS `{name}`")
        for name, sql in {"rows": "count(1)", **metrics}.items()
    ]
    # Rebind to the private session: a union runs in its first input's session, and the optimizer prunes empty inputs.
    rebound_df = private_session.read.schema(df.schema).parquet().limit(0).union(df)
    if not _NODE_COLUMNS.isdisjoint(df.columns):
        options = {"compression": "zstd", **options}
    observation = Observation()
    metrics_queue = SimpleQueue()
    rebound_df.observe(observation, *aggregates).write.options(
        **_WRITE_OPTIONS, **options
    ).parquet(path)
    Thread(target=lambda: metrics_queue.put(observation.get), daemon=True).start()
    try:
        return metrics_queue.get(timeout=METRICS_TIMEOUT_SECONDS)
    except Empty:
        return (
            private_session.read.schema(df.schema)
            .parquet(path)
            .agg(*aggregates)
            .first()
            .asDict()
        )


def _try_apply_settings(session: SparkSession, settings: Mapping[str, str]) -> bool:
    """Apply the modifiable settings and return whether the session now matches all of `settings`."""
    for key, value in settings.items() - session.conf.getAll.items():
        if (
            session.conf.isModifiable(key)
            or key.startswith("spark.reachweave.")
            or not key.startswith("spark.")
        ):
            session.conf.set(key, value)
    return session.conf.getAll.items() >= settings.items()
