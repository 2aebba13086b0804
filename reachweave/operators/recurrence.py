"""Transitive closure methods and how each counts its rounds.

The known pairs are initialized to the edges. Each round joins (a, b) with (b, c) to add (a, c), and
iteration stops at the first round that adds nothing. The methods differ in what they join:

single_step  all known pairs with the edges. One hop per round.
delta        only the newest pairs with the edges. It finds the same pairs in the same rounds.
broadcast    same as delta, but the join avoids a shuffle as long as the edges can be broadcast.
doubling     known pairs with known pairs. The covered path length doubles each round.

A shortest walk longer than the current depth starts with a shortest walk of exactly that depth. So,
except in single_step, only the pairs at that depth (the frontier) are extended. Extending them by
all known pairs of up to `s` hops, a stride of `s`, fuses `s` delta rounds into one Spark pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

METHODS = ("single_step", "delta", "broadcast", "doubling")


@dataclass(frozen=True)
class Recurrence:
    """A closure method and its round limit. Without `fuse_rounds`, each round runs as a separate pass."""

    method: str = "delta"
    max_rounds: int | None = None
    fuse_rounds: bool = True

    def __post_init__(self) -> None:
        if self.method not in METHODS:
            raise ValueError(
                f"method must be one of {', '.join(METHODS)}, not {self.method!r}"
            )
        if self.max_rounds is not None and self.max_rounds < 0:
            raise ValueError("max_rounds must not be negative")

    @property
    def max_hops(self) -> float:
        if self.max_rounds is None:
            return math.inf
        return (
            2 ** min(self.max_rounds, 62)
            if self.method == "doubling"
            else self.max_rounds + 1
        )

    @property
    def extends_all_pairs(self) -> bool:
        return self.method == "single_step"

    @property
    def found_round(self) -> str:
        """SQL expression for the round in which a pair is found, given its `hops`. Edges belong to round 0."""
        return (
            "bigint(if(hops = 1, 0, length(bin(hops - 1))))"
            if self.method == "doubling"
            else "hops - 1"
        )

    def round_of(self, hops: int) -> int:
        return (hops - 1).bit_length() if self.method == "doubling" else hops - 1

    def strides(
        self, depths: Sequence[int], fits_broadcast: Callable[[int], bool]
    ) -> list[int]:
        """Return the allowed strides for the next pass in ascending order, given the depths reached so far.

        `fits_broadcast` checks whether the pairs within a given depth can be broadcast.
        """
        if self.method == "doubling":
            allowed_depths = depths[-1:]
        elif self.method == "single_step" or not self.fuse_rounds:
            allowed_depths = depths[:1]
        elif self.method == "broadcast" and fits_broadcast(1):
            allowed_depths = filter(fits_broadcast, depths)
        else:
            allowed_depths = depths
        return sorted(
            {min(depth, self.max_hops - depths[-1]) for depth in allowed_depths}
        )
