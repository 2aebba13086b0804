"""Skew-resistant equi-joins that stay balanced when a single key holds a large share of the rows.

A side is broadcast only when its measured size fits the session's
`spark.sql.autoBroadcastJoinThreshold`. Otherwise both sides are shuffled, and hot keys are salted
across multiple tasks. Adaptive query execution alone is not enough for graphs: it splits large
input partitions, whereas a node with high in- and out-degree has small inputs but a huge join output.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StructType,
    TimestampNTZType,
)

from reachweave.plans.workspace import MaterializedTable, Sized, aggregate

# A key is salted only if it would give one task more rows than this threshold.
HOT_KEY_ROWS_SETTING = "spark.reachweave.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Expected number of sampled rows for a key at the hot key threshold. Sampling only affects
# partitioning, never the join result.
HOT_KEY_SAMPLE_HITS = 1_000

# Only the most skewed keys are salted; all remaining keys are joined unsalted.
MAX_SALTED_KEYS = 10_000

# Spark reads about this many rows of a small table in one task, even if other cores are idle.
ROWS_PER_SMALL_FILE = 50_000

# Above this many broadcast rows, one row can have enough matches to make its task a straggler.
MAX_SAFE_FAN_OUT = 500

# Maximum number of keys pushed down as a filter on a table of more than ROWS_PER_SMALL_FILE rows.
MAX_PUSHDOWN_KEYS = 100

_FIXED_WIDTH_TYPES = (
    IntegralType,
    FloatType,
    DoubleType,
    BooleanType,
    DateType,
    TimestampNTZType,
)
_SALT_COLUMNS = ["_left_slice", "_right_slice"]


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def max_size_bytes(table: Sized) -> float:
    """Return an upper bound on the table size in bytes, or infinity if it has values of unknown length."""

    def count_words(data_type: DataType) -> float:
        if isinstance(data_type, StructType):
            return 2 + sum(count_words(column.dataType) for column in data_type)
        return (
            1
            if isinstance(data_type, _FIXED_WIDTH_TYPES)
            or table.payload_bytes is not None
            else math.inf
        )

    if not table.rows:
        return 0
    return table.rows * 8 * (count_words(table.df.schema) - 1) + (
        table.payload_bytes or 0
    )


def fits_broadcast(table: Sized) -> bool:
    return max_size_bytes(table) <= get_broadcast_threshold(table.workspace.spark)


def join(left: Sized, right: Sized, on: Sequence[str]) -> DataFrame:
    """Inner join on columns of the same name, handling skew on either or both sides."""
    on = list(on)
    left, right = _push_down_key_filter(left, right, on), _push_down_key_filter(
        right, left, on
    )
    if _should_broadcast(left, right):
        return F.broadcast(left.df).join(_repartition_for_fan_out(right, left), on)
    if fits_broadcast(right):
        return _repartition_for_fan_out(left, right).join(F.broadcast(right.df), on)
    if left.rows * right.rows <= _get_hot_key_threshold(left.workspace.spark):
        return left.df.join(right.df.hint("merge"), on)
    if not (left.is_scan and right.is_scan):
        return join(left.as_scan(), right.as_scan(), on)
    return _salted_join(
        prefilter_by_keys(left, right, on),
        prefilter_by_keys(right, left, on),
        on,
        "inner",
        _plan_salt_buckets(on, left, right),
    )


def lookup(left: Sized, right: Sized, on: Sequence[str], how: str = "inner") -> Sized:
    """Join with a lookup table that has one row per key, so the result has no more rows than `left`.

    `how` is inner, left, semi or anti. Semi and anti joins also accept duplicate keys on the right.
    """
    on = list(on)
    left, right = (
        _push_down_key_filter(left, right, on) if how in ("inner", "semi") else left
    ), _push_down_key_filter(right, left, on)
    if how == "inner" and _should_broadcast(left, right):
        joined_df = F.broadcast(left.df).join(right.df, on)
    elif fits_broadcast(right):
        joined_df = left.df.join(F.broadcast(right.df), on, how)
    elif left.rows <= _get_hot_key_threshold(left.workspace.spark):
        filtered_right = prefilter_by_keys(right, left, on) if left.is_scan else right
        joined_df = left.df.join(filtered_right.df.hint("merge"), on, how)
    elif not left.is_scan:
        return lookup(left.save(), right, on, how)
    else:
        joined_df = _salted_join(
            left,
            prefilter_by_keys(right, left, on),
            on,
            how,
            _plan_salt_buckets(on, left),
        )
    return Sized(joined_df, left.rows, left.workspace)


def join_one_to_one(
    left: Sized, right: Sized, on: Sequence[str], how: str = "inner"
) -> Sized:
    """Like `lookup`, but with unique keys on both sides, so materialization and skew detection can be skipped."""
    if fits_broadcast(left) or fits_broadcast(right):
        return lookup(left, right, on, how)
    return Sized(
        left.df.join(right.df.hint("merge"), list(on), how), left.rows, left.workspace
    )


def drop_hot_keys(table: Sized, on: Sequence[str]) -> DataFrame:
    """Drop rows whose key is too frequent for one task. Callers must not rely on which keys are dropped."""
    if table.rows <= _get_hot_key_threshold(table.workspace.spark):
        return table.df
    return table.df.join(
        F.broadcast(_plan_salt_buckets(list(on), table).df), _is_hot_key(on), "anti"
    )


def lookup_endpoints(edges: Sized, nodes: Sized, how: str = "inner") -> Sized:
    """Join both edge endpoints to a table keyed by `node`, adding its columns as src_* and dst_*."""
    value_columns = [name for name in nodes.df.columns if name != "node"]
    for endpoint in ("src", "dst"):
        endpoint_lookup = nodes.select(
            f"node AS {endpoint}",
            *(f"{name} AS {endpoint}_{name}" for name in value_columns),
        )
        edges = lookup(edges, endpoint_lookup, [endpoint], how)
    return edges


def prefilter_by_keys(table: Sized, key_table: Sized, on: Sequence[str]) -> Sized:
    """Filter out rows whose key is not in `key_table`, if that can be done during the scan.

    This is a best-effort optimization to shrink a later shuffle. Callers must not rely on it for correctness.
    """
    keys = key_table.select(*on)
    if keys.rows * 4 > table.rows or not can_prefilter_by(keys):
        return table
    if fits_broadcast(keys):
        filtered_df = _push_down_key_filter(table, keys, on).df.join(
            F.broadcast(keys.df), list(on), "semi"
        )
    else:
        filtered_df = _apply_bitmap_filter(table.df, keys)
    return Sized(
        filtered_df, table.rows, table.workspace, table.is_scan and keys.is_scan
    )


def can_prefilter_by(keys: Sized) -> bool:
    """Return whether the keys can be broadcast, either directly or as a bitmap with at least two bits per key."""
    return fits_broadcast(keys) or 0 < 2 * keys.rows <= 64 * _bitmap_word_count(keys)


def upsert_rows(table: Sized, updates: Sized, on: Sequence[str]) -> Sized:
    """Upsert `updates` into `table` by key. Small updates are applied without rewriting the table."""
    upserted = lookup(table, updates, on, "anti").union(updates)
    return (
        replace(upserted, is_scan=True)
        if updates.rows <= MAX_PUSHDOWN_KEYS and fits_broadcast(updates)
        else upserted.save()
    )


class VisitedSet:
    """The keys an iterative algorithm has visited, used to filter new candidates in each pass.

    Rows are cached partitioned and sorted by key, so a membership check shuffles only the candidates.
    Layers of similar size are compacted, so each row is shuffled O(log n) times in total.
    """

    def __init__(self, on: Sequence[str]):
        self._on = list(on)
        self._layers: list[tuple[Sized, DataFrame]] = []
        self._waiting: list[Sized] = []

    def __enter__(self) -> VisitedSet:
        return self

    def __exit__(self, *_) -> None:
        for _, cached_df in self._layers:
            cached_df.unpersist()

    def add(self, rows: Sized) -> None:
        """Mark the keys of `rows` as visited. Caching is deferred until the next call to `without`."""
        self._waiting.append(rows.select(*self._on))

    def without(self, candidates_df: DataFrame) -> DataFrame:
        """Return the candidates whose key is not in the set, partitioned by that key."""
        if self._waiting:
            new_layer, self._waiting = reduce(Sized.union, self._waiting), []
            while self._layers and self._layers[-1][0].rows <= 2 * new_layer.rows:
                previous_layer, cached_df = self._layers.pop()
                cached_df.unpersist()
                new_layer = previous_layer.union(new_layer)
            self._layers.append(
                (new_layer, _cache_sorted_partitions(new_layer.df, self._on))
            )
        for _, cached_df in self._layers:
            candidates_df = candidates_df.join(
                cached_df.hint("merge"), self._on, "anti"
            )
        return candidates_df


class RepeatedJoin:
    """Repeated inner joins against one fixed table, such as the edge table in a graph traversal.

    If neither side can be broadcast, the fixed table is salted, shuffled and sorted once, then
    cached. Partitions lost with an executor are recomputed from the table's files.
    """

    def __init__(self, fixed: Sized, on: Sequence[str]):
        self.fixed = fixed
        self._on = list(on)
        self._prepared: tuple[DataFrame, Sized] | None = None

    def __enter__(self) -> RepeatedJoin:
        return self

    def __exit__(self, *_) -> None:
        self._release()

    def extend(self, new_rows: Sized) -> None:
        """Append rows to the fixed table."""
        self._release()
        self.fixed = self.fixed.union(new_rows)

    def join(self, rows: Sized, unique_keys: bool = False) -> DataFrame:
        """Join `rows` with the fixed table. Set `unique_keys` only if `rows` has no duplicate join keys."""
        if not (fits_broadcast(rows) or fits_broadcast(self.fixed)):
            rows, self.fixed = rows.as_scan(), self.fixed.as_scan()
        if fits_broadcast(rows) or fits_broadcast(self.fixed):
            return (
                lookup(self.fixed, rows, self._on).df
                if unique_keys
                else join(rows, self.fixed, self._on)
            )
        # Keys that are hot only in the fixed table are already salted in the cache.
        if (
            not unique_keys
            and (salt_plan := _plan_salt_buckets(self._on, rows, self.fixed)).metrics[
                "repeated_on_left"
            ]
        ):
            return _salted_join(rows, self.fixed, self._on, "inner", salt_plan)
        fixed_df, salt_plan = self._prepared or self._prepare()
        salted_df = _salt_and_replicate(rows.df, self._on, salt_plan, "_right", "_left")
        return salted_df.join(fixed_df.hint("merge"), self._on + _SALT_COLUMNS).drop(
            *_SALT_COLUMNS
        )

    def _prepare(self) -> tuple[DataFrame, Sized]:
        join_keys = self._on + _SALT_COLUMNS
        salt_plan = _plan_salt_buckets(self._on, self.fixed)
        salted_df = _salt_and_replicate(
            self.fixed.df, self._on, salt_plan, "_left", "_right"
        )
        self._prepared = _cache_sorted_partitions(salted_df, join_keys), salt_plan
        return self._prepared

    def _release(self) -> None:
        if self._prepared:
            self._prepared[0].unpersist()
            self._prepared = None


def _cache_sorted_partitions(df: DataFrame, keys: list[str]) -> DataFrame:
    """Cache `df` partitioned and sorted by `keys`. Lost partitions are recomputed from the table's files."""
    cached_df = (
        df.repartition(_task_count(df.sparkSession), *keys)
        .sortWithinPartitions(*keys)
        .persist()
    )
    # The planner only sees a cached table's partitioning once the cache is materialized.
    cached_df.count()
    return cached_df


def _push_down_key_filter(table: Sized, key_table: Sized, on: Sequence[str]) -> Sized:
    """Filter a large table by the ids in a small `key_table`, using Parquet predicate pushdown."""
    if (
        not table.workspace.reads_by_key
        or key_table.rows > MAX_PUSHDOWN_KEYS
        or table.rows <= ROWS_PER_SMALL_FILE
    ):
        return table
    id_columns = [
        name for name in on if key_table.df.schema[name].dataType == LongType()
    ]
    if not id_columns:
        return table
    values = {row[0] for row in key_table.df.select(id_columns[0]).collect()}
    filtered_df = table.df.where(
        reduce(or_, (col(id_columns[0]) == value for value in values), lit(False))
    )
    return Sized(
        filtered_df, table.rows, table.workspace, table.is_scan, table.payload_bytes
    )


def _bitmap_word_count(keys: Sized) -> int:
    """Size the bitmap at up to 16 bits per key, within the broadcast threshold. Each (index, word) row is 24 bytes."""
    return min(keys.rows // 4 + 1, get_broadcast_threshold(keys.workspace.spark) // 24)


def _apply_bitmap_filter(df: DataFrame, keys: Sized) -> DataFrame:
    """Filter `df` with a single-hash Bloom filter of `keys`, keeping all matches and some false positives."""
    on = keys.df.columns
    if df.select(*on).dtypes != keys.df.dtypes or max_size_bytes(keys) == math.inf:
        # Values of different types, or collated strings, can compare equal but hash differently.
        return df
    bit_index = f"pmod(xxhash64({', '.join(on)}), {64 * _bitmap_word_count(keys)}L)"
    word_index = f"{bit_index} DIV 64"
    mask = f"shiftleft(1L, int({bit_index} % 64))"
    bitmap_df = aggregate(
        keys.df.selectExpr(f"{word_index} AS _word", f"{mask} AS _mask"),
        ["_word"],
        "bit_or(_mask) AS _bits",
    )
    return df.join(
        F.broadcast(bitmap_df),
        expr(f"_word = {word_index} AND _bits & {mask} <> 0"),
        "semi",
    )


def _should_broadcast(table: Sized, other: Sized) -> bool:
    return fits_broadcast(table) and (
        table.rows < other.rows or not fits_broadcast(other)
    )


def _repartition_for_fan_out(streamed: Sized, broadcast: Sized) -> DataFrame:
    """Repartition a small streamed input across all cores if the join could have a high fan-out."""
    num_cores = streamed.workspace.spark.sparkContext.defaultParallelism
    may_fan_out = broadcast.rows > MAX_SAFE_FAN_OUT and streamed.rows > 1
    if may_fan_out and 2 * streamed.rows < num_cores * ROWS_PER_SMALL_FILE:
        return streamed.df.repartition(
            min(num_cores, streamed.rows), *streamed.df.columns
        )
    return streamed.df


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def _task_count(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _plan_salt_buckets(
    on: list[str], left: Sized, right: Sized | None = None
) -> MaterializedTable:
    """Compute the number of salt buckets on each side of the join for every hot key.

    Without `right`, only the left side is bucketed, as outer, semi and anti joins require.
    """
    spark = left.workspace.spark
    max_bucket_pairs = 4 * _task_count(spark)
    rows_per_task = max(
        _get_hot_key_threshold(spark),
        (left.rows + (right.rows if right else 0)) // max_bucket_pairs,
    )
    sample_fraction = min(1.0, HOT_KEY_SAMPLE_HITS / _get_hot_key_threshold(spark))
    keys_df = left.df.selectExpr(*on, "true AS is_left")
    if right:
        keys_df = keys_df.union(right.df.selectExpr(*on, "false AS is_left"))
    key_counts_df = aggregate(
        keys_df.sample(sample_fraction, seed=0),
        on,
        f"greatest(count_if(is_left) / {sample_fraction}D, 1D) AS left_rows",
        f"greatest(count_if(NOT is_left) / {sample_fraction}D, 1D) AS right_rows",
    )
    hot_keys_df = (
        key_counts_df.selectExpr(
            "*",
            f"ceil(least(left_rows * right_rows / {rows_per_task}, {max_bucket_pairs})) AS cells",
        )
        .where("cells > 1")
        .orderBy(desc("cells"))
        .limit(MAX_SALTED_KEYS)
    )
    # Bucket counts proportional to each side's size minimize replication for a given number of bucket pairs.
    right_buckets = (
        "least(greatest(round(sqrt(cells * right_rows / left_rows)), 1), cells)"
        if right
        else "1"
    )
    salt_plan_df = hot_keys_df.selectExpr(
        *(f"{key} AS _hot_{key}" for key in on),
        f"int(ceil(cells / {right_buckets})) AS _left_slices",
        f"int({right_buckets}) AS _right_slices",
        "left_rows AS _left_rows",
    )
    return left.workspace.save(
        salt_plan_df, repeated_on_left="count_if(_left_rows > 1)"
    )


def _salted_join(
    left: Sized, right: Sized, on: list[str], how: str, salt_plan: Sized
) -> DataFrame:
    """Sort-merge join two tables, salting the hot keys in `salt_plan`.

    The merge hint stops Spark from broadcasting based on file size, which greatly underestimates exploded arrays.
    """
    if not salt_plan.rows:
        return left.df.join(right.df.hint("merge"), on, how)
    salted_left_df = _salt_and_replicate(left.df, on, salt_plan, "_left", "_right")
    salted_right_df = _salt_and_replicate(right.df, on, salt_plan, "_right", "_left")
    return salted_left_df.join(
        salted_right_df.hint("merge"), on + _SALT_COLUMNS, how
    ).drop(*_SALT_COLUMNS)


def _is_hot_key(on: Sequence[str]) -> Column:
    return expr(" AND ".join(f"{key} <=> _hot_{key}" for key in on))


def _salt_and_replicate(
    df: DataFrame, on: list[str], salt_plan: Sized, side: str, other_side: str
) -> DataFrame:
    """Assign each row to one salt bucket of `side` and replicate it for every bucket of `other_side`.

    Matching rows therefore join in exactly one bucket pair. The salt is a hash, so it is deterministic
    across task retries. A null key can be hot too, since an outer join keeps its rows.
    """
    columns = [f"`{name}`" for name in df.columns]
    return df.join(F.broadcast(salt_plan.df), _is_hot_key(on), "left").selectExpr(
        *columns,
        f"if({side}_slices > 1, int(pmod(xxhash64({', '.join(columns)}), {side}_slices)), 0) AS {side}_slice",
        f"explode(sequence(0, coalesce({other_side}_slices, 1) - 1)) AS {other_side}_slice",
    )
