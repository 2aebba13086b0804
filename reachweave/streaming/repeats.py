"""Deduplicate rows across micro-batches, however long ago the original was delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reachweave.plans.joins import lookup, prefilter_by_keys
from reachweave.plans.workspace import MaterializedTable, Sized, Workspace


def save_with_time_range(
    workspace: Workspace, batch: DataFrame, time_col: str
) -> MaterializedTable:
    """Materialize a batch and record the minimum and maximum of `time_col` as metrics."""
    return workspace.save(
        batch, earliest=f"string(min({time_col}))", latest=f"string(max({time_col}))"
    )


def filter_to_batch_time_range(
    stored: Sized, batch: MaterializedTable, time_col: str, margin_seconds: int = 0
) -> Sized:
    """Filter stored rows to the time range of a batch from `save_with_time_range`, widened by a margin.

    The predicate is pushed down to the Parquet scan, which skips row groups outside the range.
    """
    if not batch.rows:
        return stored.where("false", rows=0)
    margin = f"INTERVAL {margin_seconds} SECONDS"
    earliest, latest = (
        f"TIMESTAMP_NTZ '{batch.metrics[bound]}'" for bound in ("earliest", "latest")
    )
    return stored.where(
        f"{time_col} >= {earliest} - {margin} AND {time_col} <= {latest} + {margin}"
    )


def unseen(
    batch: MaterializedTable, stored: Sized, key_col: str, time_col: str
) -> Sized:
    """Return the batch rows whose key is not yet stored. Assumes duplicates have the same timestamp."""
    if not stored.rows:
        return batch
    existing_keys = prefilter_by_keys(
        filter_to_batch_time_range(stored, batch, time_col), batch, [key_col]
    ).select(key_col)
    return lookup(batch, existing_keys, [key_col], "anti").save()


def truncate_to_hour_sql(time_col: str) -> str:
    """Return SQL that truncates a TIMESTAMP_NTZ to the hour, regardless of the session time zone."""
    return f"make_timestamp_ntz(year({time_col}), month({time_col}), day({time_col}), hour({time_col}), 0, 0)"
