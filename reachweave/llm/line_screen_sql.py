"""Prefilter lines for the `llm.line_dedup` join using built-in Spark functions, so tasks run no Python code."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    split,
)

from reachweave.llm.line_filters import (
    BITMAPS,
    ENTRY_COLUMNS,
    TokenFrequencyOrder,
    meets_threshold_sql,
    candidate_filter_sql,
    split_lines,
)
from reachweave.llm.tables import should_broadcast
from reachweave.plans.workspace import MaterializedTable, Workspace

# Tokens are split across up to this many sequential passes to reduce peak shuffle disk usage.
MAX_PASSES = 2
MIN_ENTRIES_PER_PASS = 1_000_000

# Each size band spans one power of two to the next, so this many bits can encode any band index.
_BAND_BITS = 5


def count_words(texts: DataFrame, bits: int) -> DataFrame:
    """Return the word `count` for each non-empty hash bucket (`counter`) across all texts."""
    words = split_lines(texts).selectExpr("explode(split(line, ' ')) AS word")
    return words.groupBy(
        shiftrightunsigned(F.hash("word"), 32 - bits).alias("counter")
    ).count()


def signatures(
    lines: DataFrame, token_order: TokenFrequencyOrder, threshold: Fraction
) -> DataFrame:
    """Add the `size`, `prefix` and bitmap columns, computed from the `line` column."""
    # The optimizer folds this into one constant array.
    swaps = split(lit(",".join(map(str, token_order.swaps))), ",").cast("array<int>")
    token_sql = f"hash(word) ^ get(swaps, shiftrightunsigned(hash(word), {32 - token_order.bits}))"
    tokens_sql = f"sort_array(transform(array_except(split(line, ' '), array('')), word -> coalesce({token_sql}, 0)))"

    def build_bitmap_sql(min_words: int, mask: int) -> str:
        toggle_sql = "bits ^ shiftleft(1L, token)"
        merge_sql = (
            f"if(token & {mask} = {mask}, {toggle_sql}, bits)" if mask else toggle_sql
        )
        return f"if(size(tokens) < {min_words}, 0L, aggregate(tokens, 0L, (bits, token) -> {merge_sql}))"

    max_unmatched_sql = f"size(tokens) * {threshold.denominator - threshold.numerator}L DIV {threshold.denominator}"
    return (
        lines.withColumn("swaps", swaps)
        .selectExpr(*lines.columns, f"{tokens_sql} AS tokens")
        .selectExpr(
            *lines.columns,
            "size(tokens) AS size",
            f"slice(tokens, 1, int({max_unmatched_sql}) + 1) AS prefix",
            *(f"{build_bitmap_sql(*spec)} AS {name}" for name, spec in BITMAPS.items()),
        )
    )


def screened(
    workspace: Workspace,
    lines: DataFrame,
    max_entries: int,
    token_order: TokenFrequencyOrder,
    threshold: Fraction,
) -> MaterializedTable:
    """Return the prefix entries that have a hot token or pass the candidate filters with another line.

    `max_entries` is an upper bound on the number of input prefix entries.

    A pair's first common token lies within the shorter line's index prefix, which is shorter than its probe
    prefix. One semi join finds the longer lines, and a second finds their shorter matches. The first join key
    includes the shorter line's size band, so lines of very different sizes are never compared. The result may
    contain duplicate entries.
    """
    is_hot = col("token") >= token_order.first_hot_token
    is_indexed = expr(meets_threshold_sql("rest", threshold, other_size="size"))
    min_match_size_sql = f"(size * {threshold.numerator}L + {threshold.denominator - 1}) DIV {threshold.denominator}"
    bands = explode(sequence(_band(min_match_size_sql), _band("size")))
    probe_entries = _explode_entries(lines.withColumn("band", bands)).where(
        meets_threshold_sql("rest", threshold, other_size="shiftleft(1L, band)")
    )
    index_entries = _explode_entries(lines.withColumn("band", _band("size"))).where(
        is_indexed
    )
    filter_sql = candidate_filter_sql(threshold)

    hot_token_lines = lines.where(array_max("prefix") >= token_order.first_hot_token)
    candidate_tables = [
        workspace.save(
            _explode_entries(hot_token_lines).where(is_hot).select(*ENTRY_COLUMNS)
        )
    ]
    num_passes = min(max(max_entries // MIN_ENTRIES_PER_PASS, 1), MAX_PASSES)
    for pass_index in range(num_passes):
        in_current_pass = ~is_hot & (pmod("token", num_passes) == pass_index)
        matches = _find_candidate_matches(
            _add_band_keys(probe_entries.where(in_current_pass)),
            _add_band_keys(index_entries.where(in_current_pass)).hint("merge"),
            filter_sql,
        )
        longer_entries = workspace.save(
            matches.withColumn("token", shiftright("token", _BAND_BITS).cast("int"))
        )
        # Indexed rows of `longer_entries` match themselves, so the union needs no extra shuffle.
        hinted_entries = longer_entries.df.hint(
            "broadcast" if should_broadcast(longer_entries) else "merge"
        )
        shorter_entries = _find_candidate_matches(
            index_entries.where(in_current_pass),
            hinted_entries,
            f"{filter_sql} OR line_id = other_line_id",
        )
        candidate_tables.append(
            workspace.save(
                shorter_entries.select(*ENTRY_COLUMNS).union(
                    longer_entries.df.where(~is_indexed)
                )
            )
        )
        workspace.discard(longer_entries)
    return workspace.combine(candidate_tables)


def _explode_entries(lines: DataFrame) -> DataFrame:
    exploded = lines.selectExpr("*", "posexplode(prefix) AS (position, token)")
    return exploded.withColumn("rest", expr("size - position"))


def _band(size: str) -> Column:
    return expr(f"length(bin({size})) - 1")


def _add_band_keys(entries: DataFrame) -> DataFrame:
    """Pack `band` into the low bits of `token`. A single-column join key sorts much faster than a two-column one."""
    return entries.withColumn(
        "token", expr(f"shiftleft(bigint(token), {_BAND_BITS}) | band")
    ).select(*ENTRY_COLUMNS)


def _find_candidate_matches(
    entries: DataFrame, other_entries: DataFrame, condition: str
) -> DataFrame:
    renamed = other_entries.toDF(*(f"other_{name}" for name in ENTRY_COLUMNS))
    return entries.join(renamed, expr(f"token = other_token AND ({condition})"), "semi")
