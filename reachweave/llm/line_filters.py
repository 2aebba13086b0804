"""Token ordering and candidate filters for the line similarity join.

A line's signature consists of an id, its location (`place`), a `digest`, its distinct word count
(`size`), a `prefix` of its rarest tokens, and a bitmap. Each token flips one bit, so the Hamming
distance between two bitmaps is a lower bound on the size of the word sets' symmetric difference
(Sandes et al., 2017). An entry is one prefix token; `rest` counts the tokens from that position onward.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, posexplode, regexp_replace, split, when

# Words whose counter exceeds the median by this much could become hot keys, so they bypass prefiltering.
HOT_WORD_COUNT = 100_000

# A bitmap spans one, two or four 64-bit columns so that long lines do not saturate it. Each column maps
# to (minimum word count for a line to use it, mask of bits a token must have set to be included).
BITMAPS = {
    "bits": (0, 0),
    "half": (72, 64),
    "cross_half": (160, 128),
    "quarter": (160, 192),
}

ENTRY_COLUMNS = ["token", "line_id", "size", "rest", *BITMAPS]

# ASCII whitespace other than space and line feed.
_OTHER_WHITESPACE = "\t\v\f\r"


class TokenFrequencyOrder(NamedTuple):
    """Mapping from word hashes to tokens that sort by ascending frequency.

    A token is a word's 32-bit hash with the counter index replaced by that counter's frequency rank.
    XOR with `swaps[counter]` performs the replacement.
    """

    bits: int
    swaps: list[int]
    first_hot_token: int

    @classmethod
    def of(cls, counts: Sequence[int]) -> TokenFrequencyOrder:
        num_counters = len(counts)
        bits = len(counts).bit_length() - 1
        xor_masks = [0] * num_counters
        ranking = sorted(range(num_counters), key=counts.__getitem__)
        for rank, counter in enumerate(ranking, start=-num_counters // 2):
            signed_counter = (
                counter - num_counters if 2 * counter >= num_counters else counter
            )
            xor_masks[counter] = (rank ^ signed_counter) << (32 - bits)
        first_hot_index = bisect_left(
            ranking,
            counts[ranking[num_counters // 2]] + HOT_WORD_COUNT,
            key=counts.__getitem__,
        )
        return cls(
            bits, xor_masks, (first_hot_index - num_counters // 2) << (32 - bits)
        )


def split_lines(texts_df: DataFrame) -> DataFrame:
    """Explode texts into (place, line) rows.

    Whitespace within a line is normalized to spaces, as splitting on a space is much faster than on a regex.
    """
    text = col("text")
    has_other_whitespace = greatest(
        *(text.contains(char) for char in _OTHER_WHITESPACE)
    )
    normalized = when(
        has_other_whitespace, regexp_replace(text, f"[{_OTHER_WHITESPACE}]", " ")
    ).otherwise(text)
    lines_df = texts_df.select(
        "key", posexplode(split(normalized, "\n")).alias("line_no", "line")
    )
    return lines_df.selectExpr("struct(key, line_no) AS place", "line")


def meets_threshold_sql(
    overlap: str, threshold: Fraction, other_size: str = "other_size"
) -> str:
    """Build a SQL predicate that checks `overlap` against the Jaccard threshold using exact integer arithmetic."""
    return f"{overlap} * {threshold.denominator + threshold.numerator}L >= {threshold.numerator}L * (size + {other_size})"


def candidate_filter_sql(threshold: Fraction) -> str:
    """Build a SQL predicate that every similar pair satisfies at its first shared token."""

    def bitmap_filter_sql(*parts: str) -> str:
        hamming_distance = " + ".join(f"bit_count({part})" for part in parts)
        upper_bound = (
            f"{threshold.denominator - threshold.numerator}L * (size + other_size)"
        )
        return f"({hamming_distance}) * {threshold.denominator + threshold.numerator}L <= {upper_bound}"

    full, half, cross, quarter = (f"{name} ^ other_{name}" for name in BITMAPS)
    half_filter = bitmap_filter_sql(half, f"{full} ^ {half}")
    quarter_filter = bitmap_filter_sql(
        *(
            f"{quarter} ^ {part}"
            for part in ("0L", half, cross, f"{full} ^ {half} ^ {cross}")
        )
    )
    min_size = "least(size, other_size)"
    filters = (
        bitmap_filter_sql(full),
        meets_threshold_sql(min_size, threshold),
        meets_threshold_sql("least(rest, other_rest)", threshold),
        f"({min_size} < {BITMAPS['half'][0]} OR {half_filter})",
        f"({min_size} < {BITMAPS['quarter'][0]} OR {quarter_filter})",
        "line_id <> other_line_id",
    )
    return " AND ".join(filters)
