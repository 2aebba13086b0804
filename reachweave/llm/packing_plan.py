"""Build a sequence packing plan from a histogram of piece lengths.

This implements histogram packing by non-negative least squares (Krell et al., 2021). Its cost depends
on the window size, not on the number of documents.

1. Enumerate every combination of up to three bucketed lengths that fills the window.
2. Solve for the repeat count of each combination that best matches the histogram.
3. Round the repeat counts and fill the combinations with the available exact lengths.
4. Pack the remaining pieces using best-fit decreasing.
5. Unpack sequences that still exceed the padding limit and concatenate their pieces.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

MAX_DEPTH = 3

# Lengths are rounded up into at most this many buckets for the least-squares step.
MAX_SIZES = 256

Layouts = Counter[tuple[int, ...]]


class PlacementRun(NamedTuple):
    """A run of `count` pieces of equal `length`, ranked from `first_rank` and spaced `stride` apart from `position`.

    Positions are global token offsets across all sequences, so position // window is the sequence id.
    """

    length: int
    first_rank: int
    count: int
    position: int
    stride: int


def plan_runs(
    histogram: Mapping[int, int], window: int, max_padding: float
) -> list[PlacementRun]:
    """Return placement runs for all pieces in `histogram`, which maps lengths (1 to `window`) to counts."""
    layouts, remaining = _solve_layouts(histogram, window)
    runs = []
    placed_counts = Counter()
    unpacked_counts = Counter()
    position = 0
    for lengths, repeats in sorted(_pack_best_fit(layouts, remaining, window).items()):
        exceeds_max_padding = window - sum(lengths) > max_padding * window
        for slot, length in enumerate(lengths):
            if exceeds_max_padding:
                unpacked_counts[length] += repeats
            else:
                runs.append(
                    PlacementRun(
                        length,
                        placed_counts[length],
                        repeats,
                        position + sum(lengths[:slot]),
                        window,
                    )
                )
                placed_counts[length] += repeats
        position += 0 if exceeds_max_padding else repeats * window
    for length, count in sorted(unpacked_counts.items(), reverse=True):
        runs.append(
            PlacementRun(length, placed_counts[length], count, position, length)
        )
        position += count * length
    return runs


def generate_integer_partitions(
    total: int, max_parts: int = MAX_DEPTH, max_part_size: int | None = None
) -> Iterator[tuple[int, ...]]:
    """Yield every integer partition of `total` into at most `max_parts` parts, largest first."""
    for first in range(
        min(total, max_part_size or total), math.ceil(total / max_parts) - 1, -1
    ):
        suffixes = (
            [()]
            if first == total
            else generate_integer_partitions(total - first, max_parts - 1, first)
        )
        yield from ((first, *suffix) for suffix in suffixes)


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimises ||matrix @ x - target||, using the Lawson-Hanson active-set method.

    The solution has no more nonzero entries than `matrix` has rows, so rounding it introduces little error.
    """
    solution = np.zeros(matrix.shape[1])
    active = np.zeros(matrix.shape[1], bool)
    tolerance = 1e-9 * max(np.abs(target).max(initial=0), 1)
    for _ in range(10 * len(target)):
        neg_gradient = np.where(
            active, 0, (target - matrix[:, active] @ solution[active]) @ matrix
        )
        if neg_gradient.max() <= tolerance:
            break
        active[neg_gradient.argmax()] = True
        while True:
            columns = matrix[:, active]
            current = solution[active]
            unconstrained = np.linalg.solve(
                columns.T @ columns + 1e-12 * np.eye(len(current)), target @ columns
            )
            infeasible = unconstrained < 0
            step_size = (
                current[infeasible] / (current[infeasible] - unconstrained[infeasible])
            ).min(initial=1)
            solution[active] = current + step_size * (unconstrained - current)
            if not infeasible.any():
                break
            active &= solution > 1e-3 * tolerance
            solution[~active] = 0
    return solution


def _solve_layouts(
    histogram: Mapping[int, int], window: int
) -> tuple[Layouts, Counter[int]]:
    """Return the repeat count of each layout (a tuple of exact lengths) and the counts of unassigned pieces."""
    bucket_width = math.ceil(window / MAX_SIZES)
    num_buckets = window // bucket_width
    remaining = +Counter(histogram)
    lengths_by_bucket: dict[int, list[int]] = defaultdict(list)
    for length in sorted(remaining):
        lengths_by_bucket[min(math.ceil(length / bucket_width), num_buckets)].append(
            length
        )
    combinations = list(generate_integer_partitions(num_buckets))
    matrix = np.array(
        [
            np.bincount(combination, minlength=num_buckets + 1)
            for combination in combinations
        ],
        float,
    ).T
    bucket_counts = np.array(
        [
            sum(remaining[length] for length in lengths_by_bucket[bucket])
            for bucket in range(num_buckets + 1)
        ],
        float,
    )

    layouts: Layouts = Counter()
    repeat_counts = (
        non_negative_least_squares(matrix, bucket_counts).round().astype(int).tolist()
    )
    for combination, repeats in zip(combinations, repeat_counts):
        while repeats and (
            lengths := _select_available_lengths(
                combination, lengths_by_bucket, remaining
            )
        ):
            length_counts = Counter(lengths)
            count = min(
                repeats,
                *(
                    remaining[length] // occurrences
                    for length, occurrences in length_counts.items()
                ),
            )
            layouts[lengths] += count
            remaining.subtract(
                {
                    length: occurrences * count
                    for length, occurrences in length_counts.items()
                }
            )
            repeats -= count
    return layouts, +remaining


def _select_available_lengths(
    combination: tuple[int, ...],
    lengths_by_bucket: Mapping[int, list[int]],
    remaining: Counter[int],
) -> tuple[int, ...]:
    """Select the longest available length for each bucket in `combination`, skipping exhausted buckets."""
    selected: list[int] = []
    for bucket in combination:
        selected += [
            length
            for length in lengths_by_bucket[bucket]
            if remaining[length] > selected.count(length)
        ][-1:]
    return tuple(selected)


def _pack_best_fit(layouts: Layouts, remaining: Counter[int], window: int) -> Layouts:
    layouts_by_free_space: list[list[tuple[tuple[int, ...], int]]] = [
        [] for _ in range(window + 1)
    ]
    for lengths, repeats in layouts.items():
        layouts_by_free_space[window - sum(lengths)].append((lengths, repeats))
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            free_space = next(
                (
                    free_space
                    for free_space in range(length, window)
                    if layouts_by_free_space[free_space]
                ),
                window,
            )
            lengths, repeats = (
                layouts_by_free_space[free_space].pop()
                if free_space < window
                else ((), count)
            )
            pieces_per_sequence = min(free_space // length, count)
            num_filled = min(repeats, count // pieces_per_sequence)
            layouts_by_free_space[free_space - pieces_per_sequence * length].append(
                (lengths + (length,) * pieces_per_sequence, num_filled)
            )
            if lengths and repeats > num_filled:
                layouts_by_free_space[free_space].append(
                    (lengths, repeats - num_filled)
                )
            count -= pieces_per_sequence * num_filled
    packed: Layouts = Counter()
    for lengths, repeats in (
        layout for group in layouts_by_free_space for layout in group
    ):
        packed[lengths] += repeats
    return packed
