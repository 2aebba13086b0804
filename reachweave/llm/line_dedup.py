"""Remove exact and near-duplicate lines using an exact set-similarity join.

Each line is treated as a set of words. The join uses PPJoin (Xiao et al., 2008):

1. Order words by ascending corpus frequency. Similar lines must share a word in their short prefixes.
2. Deduplicate identical lines so that each enters the join once.
3. Apply the length, positional and bitmap filters from `llm.line_filters` to lines that share a
   prefix word. None of these filters produces false negatives.
4. Verify the remaining candidates by computing Jaccard similarity on the original words.

One earlier match is enough to remove a line. Lines that share a word are therefore compared in
batches of increasing size, and matched lines stop probing in later batches. This makes the cost of a
large near-duplicate cluster roughly linear in its size rather than quadratic.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, xxhash64

from reachweave.llm import line_screen_numpy, line_screen_sql
from reachweave.llm.line_filters import (
    ENTRY_COLUMNS,
    TokenFrequencyOrder,
    meets_threshold_sql,
    candidate_filter_sql,
    split_lines,
)
from reachweave.llm.tables import (
    join_lookup_table,
    wrap_rows,
    document_key,
    unwrap_rows,
)
from reachweave.plans.joins import join, lookup
from reachweave.plans.workspace import MaterializedTable, Sized, Workspace

# Word frequencies use hashed counters: about one per two documents, bounded by these powers of two.
# Hash collisions overestimate a word's frequency, which adds work but never drops a match.
MIN_COUNTER_BITS, MAX_COUNTER_BITS = 17, 20

FIRST_BATCH_SIZE = 4
BATCH_GROWTH_FACTOR = 32


def dedup_lines(
    workspace: Workspace,
    docs_df: DataFrame,
    threshold: float = 0.8,
    native: bool = True,
) -> DataFrame:
    """Remove the lines identified by `find_duplicate_lines` from `docs_df` (doc_id, text).

    Every row is returned with its remaining lines in `text` and a count in `n_lines_removed`. An existing
    column with that name is overwritten; all others are preserved. Null text stays null, text with all
    its lines removed becomes empty, and empty input produces empty output.
    """
    return remove_lines(
        docs_df, find_duplicate_lines(workspace, docs_df, threshold, native)
    )


def find_duplicate_lines(
    workspace: Workspace,
    docs_df: DataFrame,
    threshold: float = 0.8,
    native: bool = True,
) -> Sized:
    """Return the lines (key, line_no) whose word-level Jaccard similarity to an earlier line is at least `threshold`.

    Lines are split on line feeds, numbered from 0 and may be any length. Words are split on ASCII
    whitespace, preserving case and punctuation. Lines are ordered by doc_id (nulls first), then text
    hash, then line number. An earlier line counts as a match even if it is itself removed. Blank lines
    never match. Rows with the same id and text are treated as one document and get the same result.
    Other columns are ignored.

    If `native` is true, tasks use only built-in Spark functions. Otherwise steps 1 and 3 use NumPy, which
    gives the same result with much less CPU time because Spark interprets array functions per element.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    texts_df = docs_df.select(document_key().alias("key"), "text")
    backend = line_screen_sql if native else line_screen_numpy
    counter_bits = min(
        max(texts_df.count().bit_length() - 1, MIN_COUNTER_BITS), MAX_COUNTER_BITS
    )
    counts_df = backend.count_words(texts_df, counter_bits)
    # Materializing runs Python in small batches on the same workers as later steps, avoiding a second, idle worker pool.
    token_order = TokenFrequencyOrder.of(
        _collect_counts(
            counts_df if native else workspace.save(counts_df).df, 1 << counter_bits
        )
    )
    nonblank_df = (
        split_lines(texts_df)
        .where("ltrim(line) <> ''")
        .withColumn("digest", xxhash64("line"))
    )
    signatures_df = backend.signatures(nonblank_df, token_order, threshold_ratio).drop(
        "line"
    )
    lines = workspace.save(
        signatures_df.withColumn("line_id", monotonically_increasing_id()),
        entries="sum(size(prefix))",
    )

    exact_duplicates = _find_exact_duplicates(lines)
    distinct_df = join_lookup_table(
        lines.df, exact_duplicates.select("line_id"), ["line_id"], "anti"
    )
    candidates = backend.screened(
        workspace,
        distinct_df,
        lines.metrics["entries"] or 1,
        token_order,
        threshold_ratio,
    )
    duplicates = exact_duplicates.where("is_later").select("place")
    if candidates.rows:
        duplicates = duplicates.union(
            _find_near_duplicates(texts_df, lines, candidates, threshold_ratio)
        )
    workspace.discard(lines, candidates)
    return duplicates.select("place.key", "place.line_no")


def remove_lines(docs_df: DataFrame, lines: Sized) -> DataFrame:
    """Remove the given lines (key, line_no) from each text and record the count in `n_lines_removed`."""
    removals_by_doc = lines.aggregate(["key"], "collect_set(line_no) AS removed").save()
    sized_removals = removals_by_doc.with_payload(
        24 * removals_by_doc.rows + 5 * lines.rows
    )
    joined_df = join_lookup_table(
        wrap_rows(docs_df, key=document_key()), sized_removals, ["key"], "left"
    )
    split_df = joined_df.selectExpr(
        "row", "removed", r"if(removed IS NULL, NULL, split(row.text, '\n')) AS lines"
    )
    remaining_text_sql = r"array_join(transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n]), '\n')"
    return unwrap_rows(
        split_df,
        text=expr(f"if(removed IS NULL, row.text, {remaining_text_sql})"),
        n_lines_removed=expr("bigint(coalesce(array_size(removed), 0))"),
    )


def _collect_counts(counts_df: DataFrame, size: int) -> list[int]:
    """Collect all counter values to the driver. This is safe because the number of counters is bounded."""
    counts = [0] * size
    packed_df = counts_df.groupBy(expr("counter % 64")).agg(
        expr(f"collect_list(count * {size} + counter)")
    )
    for _, packed_counts in packed_df.collect():
        for entry in packed_counts:
            counts[entry % size] = entry // size
    return counts


def _find_exact_duplicates(lines: MaterializedTable) -> MaterializedTable:
    """Return all but the first occurrence of each line.

    `is_later` is false only when a duplicate input row gives a line the same `place` as its first occurrence.
    """
    workspace = lines.workspace
    dedup_keys = ["digest", "bits"]
    duplicate_digests = (
        lines.aggregate(["digest"], "count(1) AS copies")
        .where("copies > 1")
        .select("digest")
        .save()
    )
    line_keys_df = lines.df.select(*dedup_keys, "place", "line_id")
    occurrences = workspace.save(
        join_lookup_table(
            line_keys_df, duplicate_digests, ["digest"], "semi", skewed=True
        )
    )
    first_occurrences = occurrences.aggregate(
        dedup_keys, "min(struct(place, line_id)) AS first"
    ).save()
    duplicates_df = join_lookup_table(
        occurrences.df, first_occurrences, dedup_keys, skewed=True
    ).where("line_id <> first.line_id")
    return workspace.save(
        duplicates_df.selectExpr("line_id", "place", "place <> first.place AS is_later")
    )


def _batch_index_sql(position_sql: str) -> str:
    """Build SQL that maps a line's position within its token group to a batch index."""
    return f"int(ceil(log({BATCH_GROWTH_FACTOR}, greatest({position_sql} / {FIRST_BATCH_SIZE}, 1))))"


def _find_near_duplicates(
    texts_df: DataFrame,
    lines: MaterializedTable,
    candidates: MaterializedTable,
    threshold: Fraction,
) -> Sized:
    """Return the `place` of each candidate verified as a near duplicate of an earlier line."""
    workspace = lines.workspace
    candidate_ids = candidates.select("line_id").distinct().save()
    locations = workspace.save(
        join_lookup_table(
            lines.df.select("line_id", "place"), candidate_ids, ["line_id"], "semi"
        )
    )
    candidate_docs_df = join_lookup_table(
        texts_df, locations.select("place.key"), ["key"], "semi"
    )
    line_texts = workspace.save(
        join_lookup_table(split_lines(candidate_docs_df), locations, ["place"])
        .select("line_id", "line")
        .distinct()
    )

    # Give each line the same relative position in all its token groups to limit the distinct pairs per batch.
    position_sql = f"pmod(xxhash64(line_id), {2**48}L) / {2**48}D * crowd"
    token_counts = (
        candidates.aggregate(["token"], "count(1) AS crowd").where("crowd > 1").save()
    )
    shared_tokens_df = join_lookup_table(
        join_lookup_table(candidates.df, token_counts, ["token"], skewed=True),
        locations,
        ["line_id"],
    )
    entries = workspace.save(
        shared_tokens_df.selectExpr(
            *ENTRY_COLUMNS,
            "place",
            f"{_batch_index_sql(position_sql)} AS wave",
            f"{_batch_index_sql('crowd')} AS last_wave",
        ),
        waves="coalesce(max(wave), 0) + 1",
    )
    matches: list[MaterializedTable] = []
    unmatched = entries
    for batch_index in range(entries.metrics["waves"]):
        if matches:
            pending_df = unmatched.df.where(f"last_wave >= {batch_index}")
            unmatched = workspace.save(
                join_lookup_table(
                    pending_df, matches[-1].select("line_id"), ["line_id"], "anti"
                )
            )
        matches.append(
            _verify_candidates(
                unmatched, entries.where(f"wave = {batch_index}"), line_texts, threshold
            )
        )
    return workspace.combine(matches).select("place")


def _verify_candidates(
    probe_entries: Sized, batch_entries: Sized, line_texts: Sized, threshold: Fraction
) -> MaterializedTable:
    """Return the probe lines (line_id, place) that are similar to an earlier line in `batch_entries`."""
    other_entries = batch_entries.select(
        "token", *(f"{name} AS other_{name}" for name in (*ENTRY_COLUMNS[1:], "place"))
    )
    joined = join(probe_entries, other_entries, ["token"]).where(
        f"{candidate_filter_sql(threshold)} AND other_place < place"
    )
    pairs = probe_entries.workspace.save(
        joined.select(
            "line_id", "place", "size", "other_line_id", "other_size"
        ).distinct()
    )
    pairs_with_text = lookup(
        pairs,
        line_texts.rename(line_id="other_line_id", line="other_line"),
        ["other_line_id"],
    )
    overlap_sql = "size(array_remove(array_intersect(split(line, ' '), split(other_line, ' ')), ''))"
    verified_pairs = lookup(pairs_with_text, line_texts, ["line_id"]).where(
        meets_threshold_sql(overlap_sql, threshold)
    )
    return verified_pairs.select("line_id", "place").distinct().save()
