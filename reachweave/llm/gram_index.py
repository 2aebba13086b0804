"""Find approximate matches of passage spans in text of any length.

By the q-gram lemma, a span of m characters that matches with k edits still shares m - q + 1 - k*q
of its q-grams with the text, all on k + 1 adjacent diagonals (Rasmussen, Stoye and Myers, 2006).
Shared q-grams are counted in every such band, and the few bands that reach the threshold are verified
by banded alignment. The filter has no false negatives, and the alignment removes all false positives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from reachweave.llm.texts import slice_by_cost, to_code_points, hash_ngrams

MAX_GRAM_LENGTH = 8

# The q-gram length is reduced until the lemma's hit threshold is at least this fraction of the span length.
MIN_HIT_RATIO = 0.15

# Number of sliding-window steps per window length.
STEPS_PER_WINDOW = 8

_HITS_AT_ONCE = 1_000_000
_ALIGNMENT_BATCH_SIZE = 20_000

# Padding between texts. It is not a valid code point, so it never matches a passage character.
_GAP = np.uint32(0xFFFFFFFF)


class MatchTolerance(NamedTuple):
    """Match criteria: a span of at least `window` characters, within `edit_rate` edits per character."""

    window: int
    edit_rate: float

    def stretches(self, length: int) -> list[tuple[int, int, int]]:
        """Return the start, length and edit budget of each span used to search for a passage.

        Spans come from an even split, where at least one part matches whenever the whole passage does,
        and from a sliding window, which finds excerpts. A passage shorter than the window is a single span.
        """
        ends = [
            *range(self.window, length, max(self.window // STEPS_PER_WINDOW, 1)),
            length,
        ]
        spans = {
            *split_evenly(length, self.window),
            *((max(end - self.window, 0), end) for end in ends),
        }
        return [
            (a, b - a, math.floor(round((b - a) * self.edit_rate, 9)))
            for a, b in sorted(spans)
        ]


def split_evenly(length: int, min_length: int) -> list[tuple[int, int]]:
    """Split `length` evenly into as many spans of at least `min_length` as possible, or one span if shorter."""
    count = max(length // min_length, 1)
    return list(pairwise(length * part // count for part in range(count + 1)))


class GramIndex:
    """An inverted index of q-gram positions in passages. Q-grams are hashed; collisions can only add hits."""

    def __init__(
        self, passages: Mapping[int, str], gram_length: int, tolerance: MatchTolerance
    ):
        self._ids = list(passages)
        self._gram = gram_length
        self._codes = to_code_points("".join(passages.values()))
        lengths = np.array([len(passage) for passage in passages.values()])
        self._starts = np.cumsum(lengths) - lengths

        passage_spans = [tolerance.stretches(length) for length in lengths.tolist()]
        self._stretches = np.concatenate(passage_spans, dtype=np.int32)
        self._stretch_counts = np.array([len(spans) for spans in passage_spans])
        self._first_stretch = np.cumsum(self._stretch_counts) - self._stretch_counts
        _, span_lengths, budgets = self._stretches.T
        self._band = np.maximum.reduceat(budgets, self._first_stretch)
        self._needed = np.minimum.reduceat(
            _min_shared_grams(span_lengths, budgets, gram_length), self._first_stretch
        )
        self.reach = int((span_lengths + budgets).max())

        self._bits = min(len(self._codes).bit_length() + 5, 22)
        hashes = hash_ngrams(self._codes, gram_length, self._bits)
        passage_idx = np.repeat(np.arange(len(passages), dtype=np.int32), lengths)[
            : len(hashes)
        ]
        offset = (np.arange(len(hashes)) - self._starts[passage_idx]).astype(np.int32)
        valid_positions = np.flatnonzero(offset + gram_length <= lengths[passage_idx])
        sorted_positions = valid_positions[np.argsort(hashes[valid_positions])]
        self._owner = passage_idx[sorted_positions]
        self._offset = offset[sorted_positions]
        counts = np.bincount(hashes[valid_positions], minlength=1 << self._bits)
        self._occurs = counts > 0
        self._first = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)

    def matches(self, text: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Yield (passage id, edits, end, midpoint) per match, with positions in code points. May yield duplicates."""
        hashes = hash_ngrams(text, self._gram, self._bits)
        positions = np.flatnonzero(self._occurs.take(hashes))
        first = self._first[hashes[positions]]
        counts = self._first[hashes[positions] + 1] - first
        for hit_batch in slice_by_cost(counts, _HITS_AT_ONCE):
            overlapping = slice(hit_batch.start, hit_batch.stop + self.reach)
            passage_idx, diagonal = self._full_bands(
                positions[overlapping], first[overlapping], counts[overlapping]
            )
            for band_batch in slice_by_cost(
                self._stretch_counts[passage_idx], _ALIGNMENT_BATCH_SIZE
            ):
                yield from self._align(
                    text, passage_idx[band_batch], diagonal[band_batch]
                )

    def _full_bands(
        self, positions: np.ndarray, first: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the passage index and lowest diagonal of each band that reaches the hit threshold.

        A band starts at every diagonal with a hit.
        """
        entries = _expand_ranges(first, counts)
        bias = 1 << 39
        diagonals = np.repeat(positions, counts) - self._offset[entries] + bias
        hits = np.sort((self._owner[entries].astype(np.int64) << 40) | diagonals)
        lookahead = int(self._needed.min()) - 1
        starts = np.flatnonzero(
            hits[lookahead:] - hits[: max(len(hits) - lookahead, 0)] <= self._band.max()
        )
        band_keys = np.unique(hits[starts])
        passage_idx = band_keys >> 40
        n_hits = np.searchsorted(
            hits, band_keys + self._band[passage_idx], side="right"
        ) - np.searchsorted(hits, band_keys)
        is_candidate = n_hits >= self._needed[passage_idx]
        return passage_idx[is_candidate], band_keys[is_candidate] % (2 * bias) - bias

    def _align(
        self, text: np.ndarray, passage_idx: np.ndarray, diagonal: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Run banded alignment of each passage span around a diagonal, with a free start and end in the text."""
        counts = self._stretch_counts[passage_idx]
        offset, length, budget = self._stretches[
            _expand_ranges(self._first_stretch[passage_idx], counts)
        ].T
        half_width = int(budget.max(initial=0))
        passage_idx = np.repeat(passage_idx, counts)
        band = np.arange(2 * half_width + 1, dtype=np.int32)
        text_start = np.repeat(diagonal, counts) + offset - half_width
        candidates = np.stack(
            [
                passage_idx,
                self._starts[passage_idx] + offset,
                text_start,
                length,
                budget,
            ]
        )
        costs = np.zeros((len(passage_idx), len(band)), np.int32)
        row = 0
        while len(costs):
            passage_idx, span_start, text_start, length, budget = candidates
            text_codes = text.take((text_start + row)[:, None] + band, mode="clip")
            next_costs = costs + (text_codes != self._codes[span_start + row, None])
            np.minimum(next_costs[:, :-1], costs[:, 1:] + 1, out=next_costs[:, :-1])
            costs = np.minimum.accumulate(next_costs - band, axis=1) + band
            row = row + 1
            within_budget = costs.min(axis=1) <= budget
            done = length == row
            for match in np.flatnonzero(within_budget & done).tolist():
                end = int(text_start[match] + row + costs[match].argmin())
                yield self._ids[passage_idx[match]], int(
                    costs[match].min()
                ), end, end - 1 - row // 2
            candidates = candidates[:, within_budget & ~done]
            costs = costs[within_budget & ~done]


def build_indexes(
    passages: Mapping[int, str], tolerance: MatchTolerance
) -> list[GramIndex]:
    """Index each passage by the longest q-grams for which the lemma still gives a selective filter."""

    def is_selective(length: int, gram_length: int) -> bool:
        return all(
            _min_shared_grams(m, k, gram_length) >= MIN_HIT_RATIO * m
            for _, m, k in tolerance.stretches(length)
        )

    lengths = {len(passage) for passage in passages.values()}
    q_by_length = {
        length: max(q for q in range(1, MAX_GRAM_LENGTH + 1) if is_selective(length, q))
        for length in lengths
    }
    return [
        GramIndex(
            {
                key: text
                for key, text in passages.items()
                if q_by_length[len(text)] == q
            },
            q,
            tolerance,
        )
        for q in set(q_by_length.values())
    ]


def find_best_matches(
    indexes: Sequence[GramIndex], texts: Sequence[str]
) -> list[list[tuple[int, int, int]]]:
    """For each text, return (passage id, minimum edits, end position) for every passage with a matching span."""
    padding = np.full(max((index.reach for index in indexes), default=0) // 2 + 1, _GAP)
    joined = np.concatenate(
        [padding, *(part for text in texts for part in (to_code_points(text), padding))]
    )
    starts = np.cumsum([len(padding), *(len(text) + len(padding) for text in texts)])
    best_matches: list[dict[int, tuple[int, int]]] = [{} for _ in texts]
    for index in indexes:
        for passage_id, edits, end, midpoint in index.matches(joined):
            row = int(np.searchsorted(starts, midpoint, side="right")) - 1
            match = edits, min(end - int(starts[row]), len(texts[row]))
            best_matches[row][passage_id] = min(
                best_matches[row].get(passage_id, match), match
            )
    return [
        [(passage_id, *match) for passage_id, match in text_matches.items()]
        for text_matches in best_matches
    ]


def _min_shared_grams(length, budget, gram_length: int):
    return length - gram_length + 1 - budget * gram_length


def _expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + count) into one array."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )
