"""File stream sources that monitor a directory or replay stored input in several micro-batches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reachweave.plans.workspace import Workspace
from reachweave.sources.files import FileSystem
from reachweave.sources.text_files import read_line_stream

REPLAY_BATCHES = 3
REPLAY_FILE_ROWS = 250_000


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a directory."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def replay(
    workspace: Workspace,
    events: DataFrame,
    *arrival_columns: str,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored event log as a stream of files range-partitioned by `arrival_columns`."""
    files_per_batch = max(1, math.ceil(events.count() / (batches * REPLAY_FILE_ROWS)))
    replay_dir = workspace.new_path()
    events.repartitionByRange(
        batches * files_per_batch, *arrival_columns
    ).write.parquet(replay_dir)
    return read_parquet_stream(
        workspace.spark, replay_dir, events.schema, files_per_batch
    )


def replay_text_files(
    spark: SparkSession, input_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream lines from a directory, spreading its existing files over several micro-batches.

    Spark would list this backlog with one task per file. A separate session lowers the listing
    parallelism without changing the caller's configuration.
    """
    session = spark.newSession()
    session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        spark.sparkContext.defaultParallelism,
    )
    return read_line_stream(
        session,
        input_dir,
        max(
            1, math.ceil(FileSystem(spark, input_dir).count_files(input_dir) / batches)
        ),
    )
