"""Tokenise documents and pack them into training sequences with little padding.

Each document is split into full windows and one shorter tail. Full windows become sequences directly
and are never shuffled. For tails, only a length histogram is collected to the driver. `llm.packing_plan`
converts it into placement runs, and each tail is positioned by its rank among tails of the same length.
If the caller does not select `ids`, token ids are shuffled only for tails that the plan may split again.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, broadcast, col, expr, lit, rpad, when

from reachweave.llm.packing_plan import plan_runs
from reachweave.llm.texts import map_texts
from reachweave.llm.tokens import TextEncoder
from reachweave.plans.workspace import Workspace, aggregate
from reachweave.sources.output import report_table

ID_BYTES = 4

# Bounds on the salt buckets per tail length. Salting keeps a frequent length from becoming a hot key when ranking.
MIN_SALTS, MAX_SALTS = 16, 1_024
TAILS_PER_SALT = 1_000_000

# Ranking uses more partitions than spark.sql.shuffle.partitions if each task would otherwise exceed this many tails.
TAILS_PER_TASK = 20_000

# Each distinct word is encoded once per chunk, so larger chunks avoid more repeated work.
_CHUNK_BYTES = 2_500_000


def pack_documents(
    workspace: Workspace,
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.02,
) -> DataFrame:
    """Pack `docs` (doc_id, text) into sequences of at most `window` tokens and return one row per piece.

    Each document is encoded as its token ids followed by `end_id`, and every token belongs to exactly one
    piece. A piece has doc_id, its `start` in the document, its `length`, its `ids` as little-endian unsigned
    32-bit integers, their `ids_crc32`, `doc_tokens`, a `sequence_id` and its `offset` in that sequence.
    Pieces are contiguous from offset 0. Sequence ids are unique but not consecutive. At most one sequence
    has a padding ratio above `max_padding`; a tail is split once more only when needed to meet that limit.

    Null text is treated as empty and produces only the end id. Duplicate rows are packed separately, null
    ids stay null, other columns are ignored, and empty input produces no pieces. The tokenizer file is
    read on the driver and broadcast to the executors.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    tokenizer_broadcast = workspace.spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    chunker = _DocumentChunker(tokenizer_broadcast, window, end_id)
    chunked_col = map_texts(
        "text", chunker, "doc_tokens bigint, pieces array<binary>", _CHUNK_BYTES
    )
    exploded = docs.select("doc_id", chunked_col.alias("cut")).selectExpr(
        "doc_id", "cut.doc_tokens", "posexplode(cut.pieces) AS (number, ids)"
    )
    pieces = workspace.save(
        exploded.selectExpr(
            "doc_id",
            f"number * {window}L AS start",
            f"octet_length(ids) DIV {ID_BYTES} AS length",
            "ids",
            "crc32(ids) AS ids_crc32",
            "doc_tokens",
            "monotonically_increasing_id() AS piece_id",
        )
    )
    tokenizer_broadcast.destroy()
    num_salts = min(max(math.ceil(pieces.rows / TAILS_PER_SALT), MIN_SALTS), MAX_SALTS)
    packed_tails, num_tail_sequences = _pack_tails(
        pieces.df.where(f"length < {window}"), window, max_padding, num_salts
    )
    full_windows = pieces.df.where(f"length = {window}").selectExpr(
        "*", f"{num_tail_sequences}L + piece_id AS sequence_id", "0L AS offset"
    )
    return packed_tails.unionByName(full_windows.drop("piece_id"))


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, the unpadded count `tokens`, and `ids` padded to `window`.

    Sequences whose length is a power of two are not padded, as they can be batched with others of that length.
    """
    sequences = aggregate(
        pieces,
        ["sequence_id"],
        "sum(length) AS tokens",
        "listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids",
    )
    token_count = col("tokens")
    pad_bytes = lit(pad_id.to_bytes(ID_BYTES, "little"))
    padded_ids = when(bit_count(token_count) == 1, col("ids")).otherwise(
        rpad("ids", window * ID_BYTES, pad_bytes)
    )
    return sequences.withColumn("ids", padded_ids)


class _DocumentChunker:
    """Tokenises texts and splits them into windows. Each task loads the vocabulary once."""

    def __init__(self, tokenizer_broadcast: Broadcast, window: int, end_id: int):
        self._definition = tokenizer_broadcast
        self._step = window * ID_BYTES
        self._end = end_id.to_bytes(ID_BYTES, "little")

    @cached_property
    def _encoder(self) -> TextEncoder:
        return TextEncoder(self._definition.value)

    def __call__(self, texts: list[bytes]) -> list[tuple[int, list[bytes]]]:
        documents = [self._cut(ids) for ids in self._encoder.encode(texts)]
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
        return documents

    def _cut(self, ids: np.ndarray) -> tuple[int, list[bytes]]:
        doc_bytes = ids.astype("<u4", copy=False).tobytes() + self._end
        return len(doc_bytes) // ID_BYTES, [
            doc_bytes[start : start + self._step]
            for start in range(0, len(doc_bytes), self._step)
        ]


def _pack_tails(
    tails: DataFrame, window: int, max_padding: float, num_salts: int
) -> tuple[DataFrame, int]:
    """Return the tails with `sequence_id` and `offset` assigned, and the number of sequences used.

    The window bounds the size of both broadcast tables: one has a row per (length, salt), the other a few per length.
    """
    spark = tails.sparkSession
    salted = tails.withColumn(
        "salt", expr(f"int(pmod(xxhash64(piece_id), {num_salts}))")
    )
    histogram, salt_buckets = Counter(), []
    for length, salt, count in sorted(
        salted.groupBy("length", "salt").count().collect()
    ):
        salt_buckets.append((length, salt, histogram[length], count))
        histogram[length] += count
    runs = plan_runs(histogram, window, max_padding)
    # Only concatenated tails can cross a sequence boundary, and they have the last ranks for their length.
    unsplit_counts = {
        **histogram,
        **{run.length: run.first_rank for run in runs if run.stride != window},
    }
    rank_offsets = report_table(
        spark,
        [
            (length, salt, rank_offset, rank_offset + count > unsplit_counts[length])
            for length, salt, rank_offset, count in salt_buckets
        ],
        "length bigint, salt int, before bigint, may_be_cut boolean",
    )
    runs_df = report_table(
        spark,
        runs,
        "length bigint, first_rank bigint, count bigint, position bigint, stride bigint",
    )

    # Keep unsplit ids in a separate column so Spark prunes them from the shuffle unless the caller selects them.
    with_offsets = salted.join(broadcast(rank_offsets), ["length", "salt"]).selectExpr(
        "*",
        "if(may_be_cut, NULL, ids) AS whole_ids",
        "if(may_be_cut, ids, NULL) AS ids_to_cut",
    )
    # Without an explicit partition count, Spark would coalesce these narrow rows into fewer, larger sorts.
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(histogram.total() / TAILS_PER_TASK),
    )
    ranked = (
        with_offsets.drop("ids", "may_be_cut")
        .repartition(num_partitions, "length", "salt")
        .selectExpr(
            "*",
            "before - 1 + row_number() OVER (PARTITION BY length, salt ORDER BY piece_id) AS rank",
        )
    )
    with_runs = ranked.join(broadcast(runs_df), "length").where(
        "rank >= first_rank AND rank < first_rank + count"
    )
    with_positions = with_runs.selectExpr(
        "*", "position + (rank - first_rank) * stride AS place"
    ).selectExpr("*", f"least(length, {window} - place % {window}) AS fits")
    segments = with_positions.selectExpr(
        "*", "stack(2, 0L, fits, fits, length - fits) AS (skipped, taken)"
    ).where("taken > 0")
    segment_ids_sql = (
        f"substring(ids_to_cut, int(skipped) * {ID_BYTES} + 1, int(taken) * {ID_BYTES})"
    )
    result = segments.selectExpr(
        "doc_id",
        "start + skipped AS start",
        "taken AS length",
        f"coalesce({segment_ids_sql}, whole_ids) AS ids",
        "doc_tokens",
        f"(place + skipped) DIV {window} AS sequence_id",
        f"(place + skipped) % {window} AS offset",
        f"coalesce(crc32({segment_ids_sql}), ids_crc32) AS ids_crc32",
    )
    end_position = max(
        (run.position + (run.count - 1) * run.stride + run.length for run in runs),
        default=0,
    )
    return result, -(-end_position // window)
