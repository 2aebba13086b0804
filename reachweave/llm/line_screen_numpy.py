"""Prefilter candidates for the `llm.line_dedup` join using NumPy on executors. Mirrors `llm.line_screen_sql`."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

from reachweave.llm.line_filters import BITMAPS, ENTRY_COLUMNS, TokenFrequencyOrder
from reachweave.llm.texts import CHUNK_BYTES, slice_by_cost
from reachweave.plans.workspace import MaterializedTable, Workspace

ENTRIES_PER_BUCKET = 50_000

_ENTRY_DTYPE = np.dtype(
    [
        (name, "i4" if name in ("token", "size", "rest") else "i8")
        for name in ENTRY_COLUMNS
    ]
)
_BITMAP_SCHEMA = ", ".join(f"{name} bigint" for name in BITMAPS)

# Sort key bits reserved for the line index within a chunk. The remaining bits distinguish words.
_LINE_BITS = 13

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def count_words(texts_df: DataFrame, bits: int) -> DataFrame:
    """Count words in hashed counters, returning (counter, count) for each nonzero counter."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.int64)
        for hashes, _ in (
            chunk for batch in batches for chunk in _hash_words(batch["text"])
        ):
            counts += np.bincount(
                (hashes >> np.uint64(64 - bits)).view(np.int64), minlength=len(counts)
            )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            [nonzero_indices, counts[nonzero_indices]], names=["counter", "count"]
        )

    partial_counts_df = (
        texts_df.select("text")
        .dropna()
        .mapInArrow(count_partition, "counter bigint, count bigint")
    )
    return (
        partial_counts_df.repartition("counter")
        .groupBy("counter")
        .agg(F.sum("count").alias("count"))
    )


def signatures(
    lines_df: DataFrame, token_order: TokenFrequencyOrder, threshold: Fraction
) -> DataFrame:
    """Add the `size`, `prefix` and bitmap columns. Every `line` must contain at least one word."""
    xor_masks = np.array(token_order.swaps, np.int32).view(np.uint32).astype(
        np.uint64
    ) << np.uint64(32)

    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _build_signatures(*chunk, xor_masks, threshold)
                for chunk in _hash_words(texts)
            ]
        )

    signature_udf = arrow_udf(
        compute_signatures, f"size int, prefix array<int>, {_BITMAP_SCHEMA}"
    ).asNondeterministic()
    return lines_df.withColumn("signature", signature_udf("line")).select(
        *lines_df.columns, "signature.*"
    )


def screened(
    workspace: Workspace,
    lines_df: DataFrame,
    max_entries: int,
    token_order: TokenFrequencyOrder,
    threshold: Fraction,
) -> MaterializedTable:
    """Return the prefix entries that pass the filters against another line, plus all hot-token entries.

    The input has at most `max_entries` entries, which are packed as binary and shuffled into buckets of
    bounded size. Hot-token entries are bucketed by line id to avoid skew.
    """
    first_hot_token = token_order.first_hot_token
    pack_partition = partial(
        _pack_entries, math.ceil(max_entries / ENTRIES_PER_BUCKET), first_hot_token
    )
    packed_df = lines_df.select("line_id", "size", "prefix", *BITMAPS).mapInArrow(
        pack_partition, "bucket bigint, entries binary"
    )

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["bucket"].to_pylist(), batch["entries"].to_pylist())
        )
        for _, bucket_rows in groupby(rows, itemgetter(0)):
            entries = np.frombuffer(
                b"".join(payload for _, payload in bucket_rows), _ENTRY_DTYPE
            )
            is_hot = entries["token"].astype(np.int64) >= first_hot_token
            candidates = np.concatenate(
                [entries[is_hot], _find_candidate_matches(entries[~is_hot], threshold)]
            )
            yield pa.record_batch({name: candidates[name] for name in ENTRY_COLUMNS})

    schema = f"token int, line_id bigint, size int, rest int, {_BITMAP_SCHEMA}"
    return workspace.save(
        packed_df.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(filter_partition, schema)
    )


def _hash_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the 64-bit word hashes and per-text word counts for each chunk of texts.

    Words of up to 16 bytes use a vectorized hash of their first and last eight bytes.
    """
    sizes = pc.binary_length(texts).to_numpy() + 1
    for chunk in slice_by_cost(sizes + (2 * CHUNK_BYTES >> _LINE_BITS), CHUNK_BYTES):
        buffer = b" ".join(
            [
                b"",
                *texts[chunk].cast(pa.large_binary()).to_numpy(zero_copy_only=False),
                b" " * 8,
            ]
        )
        data = np.frombuffer(buffer, np.uint8)
        is_space = (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)
        starts, ends = (
            (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        lengths = ends - starts
        uint64_view = np.ndarray(len(data) - 7, "<u8", buffer, strides=1)
        hashes = lengths.astype(np.uint64) * _HASH_MULTIPLIER
        mask = _LOW_BYTE_MASKS.take(lengths, mode="clip")
        for offsets in (starts, np.maximum(ends - 8, starts)):
            hashes ^= uint64_view[offsets] & mask
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        long_indices = np.flatnonzero(lengths > 16)
        hashes[long_indices] = [
            xxh64_intdigest(buffer[start:end])
            for start, end in zip(
                starts[long_indices].tolist(), ends[long_indices].tolist()
            )
        ]
        yield hashes * _HASH_MULTIPLIER, np.diff(
            np.searchsorted(starts, np.cumsum(sizes[chunk]), side="right"), prepend=0
        )


def _build_signatures(
    hashes: np.ndarray,
    word_counts: np.ndarray,
    xor_masks: np.ndarray,
    threshold: Fraction,
) -> pa.Array:
    """Build line signatures with a single sort over all tokens. The sign bit is flipped to get signed ordering."""
    line_bits = np.uint64(_LINE_BITS)
    sign_bit = np.uint64(1 << 63)
    ranked_hashes = (
        hashes
        ^ xor_masks[
            (hashes >> np.uint64(65 - len(xor_masks).bit_length())).view(np.int64)
        ]
    )
    line_keys = np.arange(len(word_counts), dtype=np.uint64) << np.uint64(
        64 - _LINE_BITS
    )
    keys = np.sort(
        np.repeat(line_keys, word_counts) | (ranked_hashes ^ sign_bit) >> line_bits
    )
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    tokens = (keys << line_bits ^ sign_bit).view(np.int64) >> 32
    line_starts = np.searchsorted(keys, line_keys)
    sizes = np.diff(line_starts, append=len(keys))

    prefix_lengths = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )
    offsets = np.concatenate([[0], np.cumsum(prefix_lengths)])
    prefix = tokens[
        np.repeat(line_starts - offsets[:-1], prefix_lengths) + np.arange(offsets[-1])
    ].astype(np.int32)
    token_bits = 1 << (tokens & 63)
    bitmaps = [
        np.bitwise_xor.reduceat(
            token_bits * (tokens & selector == selector), line_starts
        )
        * (sizes >= min_words)
        for min_words, selector in BITMAPS.values()
    ]
    columns = [
        sizes.astype(np.int32),
        pa.ListArray.from_arrays(offsets, prefix),
        *bitmaps,
    ]
    return pa.StructArray.from_arrays(columns, ["size", "prefix", *BITMAPS])


def _pack_entries(
    buckets: int, first_hot_token: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch["prefix"].flatten().to_numpy()
        prefix_lengths = batch["prefix"].value_lengths().to_numpy()
        row_indices = np.repeat(np.arange(len(batch)), prefix_lengths)
        line_ids = batch["line_id"].to_numpy()[row_indices]
        bucket_ids = (
            np.where(tokens.astype(np.int64) >= first_hot_token, line_ids, tokens)
            % buckets
        )
        order = np.sort(bucket_ids << 32 | np.arange(len(row_indices))) & 0xFFFFFFFF
        bucket_ids, row_indices, entries = (
            bucket_ids[order],
            row_indices[order],
            np.empty(len(row_indices), _ENTRY_DTYPE),
        )
        for name in ("line_id", "size", *BITMAPS):
            entries[name] = batch[name].to_numpy()[row_indices]
        entries["token"], entries["rest"] = (
            tokens[order],
            entries["size"]
            - order
            + (np.cumsum(prefix_lengths) - prefix_lengths)[row_indices],
        )
        bucket_starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
        payloads = [
            bucket_entries.tobytes()
            for bucket_entries in np.split(entries, bucket_starts[1:])
        ]
        yield pa.record_batch(
            [bucket_ids[bucket_starts], pa.array(payloads, pa.binary())],
            names=["bucket", "entries"],
        )


def _find_candidate_matches(entries: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the entries that pass the filters against another entry with the same token.

    After sorting by token and size, each entry is directly followed by those that pass its length filter.
    """
    keys = entries["token"].astype(np.int64) << 32 | entries["size"]
    order = np.argsort(keys)
    size, remaining, full, half, cross, quarter = (
        entries[name][order].astype(np.int64) for name in ENTRY_COLUMNS[2:]
    )
    overlap_factor = threshold.numerator
    scale = threshold.denominator + threshold.numerator
    distance_factor = threshold.denominator - threshold.numerator
    max_size = remaining * scale // overlap_factor - size
    pair_counts = (
        np.searchsorted(keys[order], keys[order] + max_size - size, side="right")
        - np.arange(len(keys))
        - 1
    )
    pair_counts = np.maximum(pair_counts, 0)
    is_candidate = np.zeros(len(keys), bool)
    quarters = [quarter ^ part for part in (0, half, cross, full ^ half ^ cross)]
    wide_bitmaps = {"half": (half, full ^ half), "quarter": quarters}

    def passes_bitmap_filter(
        left: np.ndarray, right: np.ndarray, *parts: np.ndarray
    ) -> np.ndarray:
        hamming_distance = sum(
            np.bitwise_count((part[left] ^ part[right]).view(np.uint64)).astype(
                np.int64
            )
            for part in parts
        )
        return hamming_distance * scale <= distance_factor * (size[left] + size[right])

    for chunk in slice_by_cost(pair_counts, 50_000):
        counts = pair_counts[chunk]
        left = np.repeat(np.arange(chunk.start, chunk.stop), counts)
        right = (
            left
            + 1
            + np.arange(len(left))
            - np.repeat(np.cumsum(counts) - counts, counts)
        )
        within_distance = passes_bitmap_filter(left, right, full)
        left, right = left[within_distance], right[within_distance]
        passes_filters = remaining[right] * scale >= overlap_factor * (
            size[left] + size[right]
        )
        for name, parts in wide_bitmaps.items():
            passes_filters &= (size[left] < BITMAPS[name][0]) | passes_bitmap_filter(
                left, right, *parts
            )
        is_candidate[left[passes_filters]] = is_candidate[right[passes_filters]] = True
    return entries[order[is_candidate]]
