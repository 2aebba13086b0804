"""Find exact and approximate matches of benchmark passages in documents.

The search uses the q-gram filter and banded alignment from `llm.gram_index`. The benchmark is indexed
in blocks of bounded size. Each block is sent to the executors and matched in a single scan of the
documents, without shuffling them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, inline, lit, xxhash64

from reachweave.llm.gram_index import (
    GramIndex,
    MatchTolerance,
    find_best_matches,
    build_indexes,
    split_evenly,
)
from reachweave.llm.tables import (
    join_lookup_table,
    wrap_rows,
    document_key,
    unwrap_rows,
)
from reachweave.llm.texts import decode, map_text, map_texts
from reachweave.plans.joins import join
from reachweave.plans.workspace import Sized, Workspace

# Average number of benchmark characters per index. An index uses about 25 bytes per character.
BLOCK_CHARS = 2_000_000

# Long items are split into passages of at least this many windows.
WINDOWS_PER_PASSAGE = 8

_MATCHES_SCHEMA = "array<struct<passage_id: bigint, edits: int, position: bigint>>"


def find_contamination(
    workspace: Workspace,
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = 0.1,
    window: int = 64,
    min_item_chars: int = 24,
) -> Sized:
    """Find matches between `docs` (doc_id, text) and `benchmark` (item_id, text).

    Texts are compared after case-folding and collapsing whitespace. A document leaks an item if it
    contains a span of that item within `edit_rate` edits per character. Spans have `window` characters
    or somewhat more, unless the item is shorter. Every item that matches in full is found, as is every
    verbatim excerpt at least an eighth longer than the window.

    Returns one row per document, item and passage: the document's `key` and doc_id, item_id, `passage`,
    the minimum `edits`, and the end `position` of that match in the normalised text. Items that are null
    or shorter than `min_item_chars` are skipped, as they are not evidence of contamination. Null texts
    never match, rows are deduplicated, null ids are treated as regular ids, and other columns are ignored.
    """
    if not 0 <= edit_rate < 0.5 or min(window, min_item_chars) < 1:
        raise ValueError(
            "edit_rate must be at least 0 and below 0.5, and lengths must be positive"
        )
    passages_col = map_text(
        "text", partial(_split_passages, window, min_item_chars), "array<string>"
    )
    exploded = benchmark.select("item_id", passages_col.alias("cuts")).select(
        "item_id", explode("cuts").alias("passage")
    )
    passages = workspace.save(
        exploded.distinct().withColumn("passage_id", xxhash64("passage")),
        size="coalesce(sum(octet_length(passage)), 0)",
    )
    n_blocks = max(math.ceil(passages.metrics["size"] / BLOCK_CHARS), 1)
    block_matches = []
    for block in range(n_blocks):
        block_passages = (
            passages.df.where(f"pmod(passage_id, {n_blocks}) = {block}")
            .select("passage_id", "passage")
            .distinct()
        )
        indexes = build_indexes(
            dict(block_passages.collect()), MatchTolerance(window, edit_rate)
        )
        matches_col = map_texts(
            "text", partial(_search_indexes, indexes), _MATCHES_SCHEMA
        )
        doc_matches = docs.select(
            document_key().alias("key"), matches_col.alias("matches")
        )
        block_matches.append(
            workspace.save(doc_matches.select("key", inline("matches")).distinct())
        )
    leaks = join(
        workspace.combine(block_matches),
        passages.with_payload(passages.metrics["size"]),
        ["passage_id"],
    )
    return workspace.save(
        leaks.select("key", "key.doc_id", "item_id", "passage", "edits", "position")
    )


def flag_contaminated_docs(docs: DataFrame, leaks: Sized) -> DataFrame:
    """Add a `contaminated` flag, the leaked item count `n_items`, and the closest match to each row.

    The closest match is given by `item_id` and `edits`, both null for a clean document. Ties are broken
    by the smallest id. Existing columns with these names are replaced.
    """
    per_item = leaks.aggregate(["key", "item_id"], "min(edits) AS edits")
    summary = per_item.aggregate(
        ["key"], "count(1) AS n_items", "min(struct(edits, item_id)) AS closest"
    )
    return unwrap_rows(
        join_lookup_table(
            wrap_rows(docs, key=document_key()), summary, ["key"], "left"
        ),
        contaminated=col("n_items").isNotNull(),
        n_items=coalesce("n_items", lit(0)),
        item_id=col("closest.item_id"),
        edits=col("closest.edits"),
    )


def drop_contaminated_docs(docs: DataFrame, leaks: Sized) -> DataFrame:
    """Return the uncontaminated rows, preserving all columns."""
    return unwrap_rows(
        join_lookup_table(
            wrap_rows(docs, key=document_key()),
            leaks.select("key").distinct(),
            ["key"],
            "anti",
        )
    )


def normalise_text(text: bytes) -> str:
    return " ".join(decode(text).casefold().split())


def _search_indexes(indexes: Sequence[GramIndex], texts: list[bytes]) -> list:
    return find_best_matches(indexes, [normalise_text(text) for text in texts])


def _split_passages(window: int, min_item_chars: int, text: bytes) -> list[str]:
    """Return an item as one passage, or split a long item and add passages that overlap each split boundary."""
    item = normalise_text(text)
    spans = (
        split_evenly(len(item), WINDOWS_PER_PASSAGE * window)
        if len(item) >= min_item_chars
        else []
    )
    boundary_spans = [(start - window, start + window) for start, _ in spans[1:]]
    return [item[start:end] for start, end in spans + boundary_spans]
