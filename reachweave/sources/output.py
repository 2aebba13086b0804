"""The output directory where a batch job writes its results as plain Parquet or text tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reachweave.sources.files import ScratchFolder

# Node ids compress poorly with both Snappy and dictionary encoding.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}


class OutputFolder:
    """Named outputs under one root path. A rerun replaces an output only after a successful write.

    Previous outputs are moved to `_replaced`, as the library never deletes data it did not create.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = path.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    @contextmanager
    def replacing(self, name: str) -> Iterator[str]:
        """Yield a staging path and publish it as the output `name` unless the block raises."""
        staging_dir = ScratchFolder(self._spark, self._root, "_staging")
        try:
            staging_path = staging_dir.new_path()
            yield staging_path
            if staging_dir.exists(self.path(name)):
                staging_dir.move(
                    self.path(name), self.path(f"_replaced/{uuid4().hex}/{name}")
                )
            staging_dir.move(staging_path, self.path(name))
        finally:
            staging_dir.close()

    def write(
        self, name: str, table: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        with self.replacing(name) as staging_path:
            table.write.options(**_PARQUET_OPTIONS).parquet(
                staging_path, partitionBy=list(partition_by) or None
            )
        return self.read(name, table.schema).select(*table.columns)

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(self.path(name))


def report_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame of job metrics, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
