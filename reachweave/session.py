"""SparkSession defaults tuned for iterative graph jobs. The library also works with any other session."""

from __future__ import annotations

import tempfile
from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.app.name": "reachweave",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterative jobs repeat the same few plans; these settings let Spark reuse the compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. `settings` overrides spark-submit options, which override `DEFAULTS`.

    In local mode, `spark.checkpoint.dir` defaults to a temporary directory.
    """
    conf = SparkConf().setAll(list((settings or {}).items()))
    SparkContext._ensure_initialized(conf=conf)
    conf = SparkConf().setAll(conf.getAll())
    for key, value in DEFAULTS.items():
        conf.setIfMissing(key, value)
    if conf.get("spark.master", "local").partition("[")[
        0
    ] == "local" and not conf.contains("spark.checkpoint.dir"):
        conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="reachweave-"))
    return SparkSession.builder.config(conf=conf).getOrCreate()
