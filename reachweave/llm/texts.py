"""Run Python over whole texts inside tasks, a bounded amount at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 1 << 20

# What a row costs besides its text, so that a chunk of empty texts is bounded too.
_ROW_BYTES = 256


def map_texts(
    text: str,
    compute: Callable[[list[bytes]], Sequence],
    result: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """A column of the type `result`, computed from the column named `text`.

    `compute` gets whole texts as UTF-8, null as empty, and returns one value for each. A call covers
    about `chunk_bytes`, or a single longer text. The column is declared nondeterministic only to stop
    the optimizer from computing it a second time for a filter.
    """
    kind = DataType.fromDDL(result)
    arrow_kind = to_arrow_type(kind)

    def over_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(compute(chunk), arrow_kind)
                for chunk in _iter_chunks(texts, chunk_bytes)
            ]
        )

    as_bytes = coalesce(col(text).cast("binary"), lit(b""))
    return arrow_udf(over_batch, kind).asNondeterministic()(as_bytes)


def map_text(text: str, compute: Callable[[bytes], object], result: str) -> Column:
    """Like `map_texts`, for a function of a single text."""
    return map_texts(text, lambda chunk: [compute(one) for one in chunk], result)


def decode(text: bytes) -> str:
    """Bytes that are not valid UTF-8 become replacement characters."""
    return text.decode(errors="replace")


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def hash_ngrams(codes: np.ndarray, length: int, bits: int) -> np.ndarray:
    """A hash of `bits` bits for every run of `length` consecutive codes."""
    count = max(len(codes) - length + 1, 0)
    hashes = np.full(count, length, np.uint32)
    for shift in range(length):
        hashes ^= codes[shift : shift + count]
        hashes *= np.uint32(0x9E3779B1)
    return hashes >> np.uint32(32 - bits)


def slice_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut a sequence into runs whose costs add up to at most `budget` plus that of their first item."""
    cuts = np.flatnonzero(np.diff(np.cumsum(costs, dtype=np.int64) // budget)) + 1
    return (
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(costs)])
    )


def _iter_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[list[bytes]]:
    for rows in slice_by_cost(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, chunk_bytes
    ):
        yield texts[rows].to_pylist()
