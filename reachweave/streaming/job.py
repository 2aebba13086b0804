"""Base class for streaming jobs.

Late events must never be dropped, so no watermark can bound Spark's state stores. The jobs keep
their state in stored tables instead, where it uses no executor memory.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reachweave.plans.workspace import Workspace
from reachweave.sources.files import FileSystem
from reachweave.sources.store import Store, Table


class StreamJob(ABC):
    """Applies each micro-batch of a stream to a `Store` exactly once.

    A batch's changes are committed atomically with its batch id. On restart, Spark replays the
    in-flight batch, which is skipped if already committed and reprocessed from scratch otherwise.
    """

    TABLES: ClassVar[Mapping[str, Table]]
    NEEDS_BEGINNING: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.store = Store(spark, path, self.TABLES)
        self._progress = f"{path.rstrip('/')}/_progress"

    @abstractmethod
    def changes(
        self, batch: DataFrame, workspace: Workspace
    ) -> Mapping[str, DataFrame]:
        """Return the rows to append to or upsert into each table for a micro-batch."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every `trigger_interval`. If unset, process available input and stop."""
        if self.NEEDS_BEGINNING and not self.store.version:
            raise FileNotFoundError(
                "the job has no starting links yet; begin it before its first stream"
            )
        if "batch_id" in self.store.notes and not FileSystem(
            self.spark, self._progress
        ).exists(self._progress):
            raise FileNotFoundError(
                f"the tables hold batches, but their progress in {self._progress} is gone"
            )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(self._apply).option(
            "checkpointLocation", self._progress
        )
        return writer.trigger(**trigger).start()

    def run(self, stream: DataFrame) -> None:
        """Process all available input, blocking until done."""
        self.start(stream).awaitTermination()

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.store.notes.get("batch_id", -1):
            return
        with Workspace(self.spark, reads_by_key=True) as workspace:
            self.store.commit(self.changes(batch, workspace), batch_id=batch_id)
