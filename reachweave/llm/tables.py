"""Helpers for joining operator results back to input rows with arbitrary schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from reachweave.plans.joins import get_broadcast_threshold, lookup, max_size_bytes
from reachweave.plans.workspace import Sized

# Shuffling text is expensive, so broadcast lookup tables that are known not to exceed this size.
MAX_BROADCAST_BYTES = 48 << 20


def document_key() -> Column:
    """Return a non-null, sortable key that identifies documents even if `doc_id` is null or duplicated."""
    return struct(col("doc_id"), xxhash64("text").alias("digest"))


def wrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions, and add `columns` alongside it."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unwrap_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the `row` struct and append `results`, replacing input columns with the same name."""
    row = col("row")
    for name, column in results.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def should_broadcast(table: Sized) -> bool:
    """Return whether the session allows broadcasts and the table's size bound is within `MAX_BROADCAST_BYTES`."""
    return (
        get_broadcast_threshold(table.workspace.spark) >= 0
        and max_size_bytes(table) <= MAX_BROADCAST_BYTES
    )


def join_lookup_table(
    df: DataFrame,
    table: Sized,
    on: Sequence[str],
    how: str = "inner",
    *,
    skewed: bool = False,
) -> DataFrame:
    """Join wide rows to a lookup table with one row per key, shuffling them only if it cannot be broadcast.

    Set `skewed` if many rows may share a join key, so that hot keys are detected and split. Unique
    join keys do not need hot-key detection.
    """
    if should_broadcast(table):
        return df.join(broadcast(table.df), list(on), how)
    if skewed:
        return lookup(table.workspace.measure(df), table, on, how).df
    return df.join(table.df.hint("merge"), list(on), how)
