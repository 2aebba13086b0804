"""Fuzzy hash keys for 64-bit fingerprints, based on the perfect binary Golay code (23, 12, 7).

Each fingerprint is split into three segments. If two fingerprints differ in at most five bits, one
of the segments differs in at most one. Every 23-bit word is within Hamming distance 3 of exactly one
of the 4,096 codewords, and flipping one of its bits has only two possible outcomes:

- It decodes to a different codeword. This requires a word at distance 3, and only five codewords are
  reachable. Both words then share the pair of codeword indices as a key.
- It decodes to the same codeword. Both words then share a key made of that codeword's index and the
  smaller of their two error patterns.

A segment therefore has at most eight keys, and segments within distance 1 always share one. Index-pair
keys follow Berkovich and El-Qawasmeh (2000); they are far more selective than single indices.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np

MAX_DISTANCE = 5

# Bit offset and width of each segment. Segments are zero-padded to 23 bits.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101

WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11

# Two unrelated segments collide on a given key with a probability of about 2 ** -SELECTIVE_BITS.
SELECTIVE_BITS = 16

MAX_EXACT_BLOCKS = 4

_NO_KEY = -1
_LARGEST_32_BIT_PRIME = np.uint64(4_294_967_291)


def compute_syndrome(words: np.ndarray) -> np.ndarray:
    """Return each 23-bit word modulo the generator polynomial, which is 0 for codewords."""
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (GENERATOR << (bit - CHECK_BITS))
    return words


class GolayHasher:
    """Generates hash keys by syndrome-table decoding. A codeword's index is its upper twelve bits.

    With `exact_blocks`, the bits outside a segment are split into `max_distance + exact_blocks` blocks,
    and keys are generated for every combination of `exact_blocks` of them. At least one combination is
    always error-free, so no match is lost. This gives much smaller buckets at the cost of more keys.
    """

    def __init__(self, max_distance: int, exact_blocks: int = 0):
        if not 0 <= max_distance <= MAX_DISTANCE:
            raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")
        flips = 1 << np.arange(WORD_BITS)
        patterns = np.array(
            [
                sum(bits)
                for weight in range(4)
                for bits in combinations(flips.tolist(), weight)
            ]
        )
        self._error = patterns[np.argsort(compute_syndrome(patterns))]
        flipped = self._error[:, None] ^ flips
        # The code is linear, so a bit flip's effect on the index depends only on the error pattern.
        self._crossings = _deduplicate_per_row(
            np.where(np.bitwise_count(flipped) > 3, self.decode(flipped), _NO_KEY), 5
        )
        inner = np.where(
            np.bitwise_count(flipped) <= 3,
            compute_syndrome(flipped & self._error[:, None]),
            _NO_KEY,
        )
        self._inner = _deduplicate_per_row(inner, 3)
        self._masks = [
            _build_block_masks(segment, max_distance, exact_blocks)
            for segment in SEGMENTS
        ]

    def decode(self, words: np.ndarray) -> np.ndarray:
        """Return the index of the nearest codeword for each word."""
        return (words ^ self._error[compute_syndrome(words)]) >> CHECK_BITS

    def segment_keys(self, words: np.ndarray) -> np.ndarray:
        """Return eight 25-bit keys per word, with -1 in unused slots."""
        syndrome = compute_syndrome(words)
        index = self.decode(words)[:, None]
        crossings = self._crossings[syndrome]
        inner = self._inner[syndrome]
        neighbour = index ^ crossings
        pair_keys = (
            (1 << 2 * INDEX_BITS)
            | (np.minimum(index, neighbour) << INDEX_BITS)
            | np.maximum(index, neighbour)
        )
        inner_keys = index << CHECK_BITS | inner
        return np.hstack(
            [
                np.where(crossings == _NO_KEY, _NO_KEY, pair_keys),
                np.where(inner == _NO_KEY, _NO_KEY, inner_keys),
            ]
        )

    def keys(self, fingerprints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield arrays of 64-bit keys, each paired with the corresponding signed fingerprints."""
        table_id = 0
        for (offset, width), masks in zip(SEGMENTS, self._masks):
            keys = self.segment_keys((fingerprints >> offset) & ((1 << width) - 1))
            rows, columns = np.nonzero(keys != _NO_KEY)
            for mask in masks:
                table_id += 1
                block_hashes = (
                    fingerprints[rows].view(np.uint64) & np.uint64(mask)
                ) % _LARGEST_32_BIT_PRIME
                yield (block_hashes.view(np.int64) << 32) ^ (table_id << 25) ^ keys[
                    rows, columns
                ], fingerprints[rows]


def choose_exact_block_count(
    n_fingerprints: int, max_distance: int, bucket_size: int
) -> int:
    """Return the fewest exact blocks that keep buckets of unrelated fingerprints within `bucket_size`."""
    outside_bits = 64 - max(width for _, width in SEGMENTS)
    for n_blocks in range(MAX_EXACT_BLOCKS):
        exact_bits = outside_bits * n_blocks // max(max_distance + n_blocks, 1)
        if n_fingerprints <= bucket_size * 2 ** (SELECTIVE_BITS + exact_bits):
            return n_blocks
    return MAX_EXACT_BLOCKS


def _deduplicate_per_row(values: np.ndarray, width: int) -> np.ndarray:
    rows = [sorted(set(row) - {_NO_KEY}) for row in values.tolist()]
    return np.array([row + [_NO_KEY] * (width - len(row)) for row in rows])


def _build_block_masks(
    segment: tuple[int, int], max_distance: int, exact_blocks: int
) -> list[int]:
    offset, width = segment
    outside_bits = [1 << bit for bit in range(64) if not offset <= bit < offset + width]
    n_blocks = max_distance + exact_blocks
    block_masks = [sum(outside_bits[block::n_blocks]) for block in range(n_blocks)]
    return [sum(subset) for subset in combinations(block_masks, exact_blocks)]
