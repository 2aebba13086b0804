"""Test tokenization, packing plans and sequence packing, including an exact round trip of every token id."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reachweave.llm.packing import assemble_sequences, pack_documents
from reachweave.llm.packing_plan import (
    generate_integer_partitions,
    non_negative_least_squares,
    plan_runs,
)
from reachweave.llm.queries import tokenize_and_pack
from reachweave.llm.tokens import TextEncoder
from tests.graphs import collect_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, prose, table, with_clashing_columns

FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x85",
    "\x1c",
    "a",
    "the",
    "'s",
    "'",
]
FRAGMENTS += ["é", "я", "漢", "1", ".", "<", "<|endoftext|>", "🙂", "\x00", "=" * 150]


def tokenizer_file(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = Random(3)
    encoder = TextEncoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(5000)]
    texts += [
        f"x {char}a{char}{char} 1{char}. {char}" for char in map(chr, range(0x3100))
    ]
    assert [
        ids.tolist() for ids in encoder.encode([text.encode() for text in texts])
    ] == reference_token_ids(texts, name)
    assert [ids.tolist() for ids in encoder.encode([b""])] == [[]]
    assert [ids.tolist() for ids in encoder.encode([b"a \xff"])] == reference_token_ids(
        ["a \ufffd"], name
    )


def test_generates_all_integer_partitions_with_up_to_three_parts():
    assert set(generate_integer_partitions(6)) == {
        (6,),
        (5, 1),
        (4, 2),
        (3, 3),
        (4, 1, 1),
        (3, 2, 1),
        (2, 2, 2),
    }


@pytest.mark.parametrize("seed", range(5))
def test_nnls_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 3, (12, 30)).astype(float)
    target = rng.integers(0, 1000, 12).astype(float)
    solution = non_negative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-4
        and np.abs(neg_gradient[solution > 0]).max() < 1e-4
    )


def test_nnls_finds_perfect_packing_where_greedy_fails():
    # Greedy longest-first packing would pair 5 with 5 or 4, leaving sequences of three 3s.
    runs = plan_runs({5: 10**9, 4: 10**9, 3: 3 * 10**9, 2: 10**9}, 10, max_padding=1)
    assert max(run.position // 10 + run.count for run in runs) == 2 * 10**9


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(st.integers(1, 24), st.integers(1, 30)),
    st.sampled_from([0, 0.1, 1]),
)
def test_plan_assigns_every_chunk_without_overlap(histogram, max_padding):
    ranks, occupied = Counter(), Counter()
    for run in plan_runs(histogram, 24, max_padding):
        for step in range(run.count):
            ranks[run.length, run.first_rank + step] += 1
            occupied.update(
                range(
                    run.position + step * run.stride,
                    run.position + step * run.stride + run.length,
                )
            )
    assert ranks == Counter(
        (length, rank) for length, count in histogram.items() for rank in range(count)
    )
    assert all(
        count == 1 and (position % 24 == 0 or position - 1 in occupied)
        for position, count in occupied.items()
    )
    sequence_lengths = Counter(position // 24 for position in occupied)
    assert (
        sum(24 - length > max_padding * 24 for length in sequence_lengths.values()) <= 1
    )


@pytest.mark.parametrize("window", [64, 1024])
def test_packs_every_token_exactly_once_without_gaps(spark, workspace, window):
    rng = Random(5)
    rows = [
        (n, prose(rng, rng.randint(1, 300))) for n in range(200)
    ] + EDGE_CASE_DOCUMENTS
    rows += [(n, "a" + " a" * (window * 6 // 10)) for n in range(200, 500)]
    docs = with_clashing_columns(table(spark, rows), "length", "ids", "start")
    chunks = pack_documents(workspace, docs, tokenizer_file(), window)

    actual, sequences = Counter(), defaultdict(bytes)
    for chunk in chunks.orderBy("sequence_id", "offset").collect():
        assert (
            len(sequences[chunk.sequence_id]) == 4 * chunk.offset
            and len(chunk.ids) == 4 * chunk.length > 0
        )
        sequences[chunk.sequence_id] += chunk.ids
        ids = np.frombuffer(chunk.ids, "<u4").tolist()
        actual.update(
            (chunk.doc_id, chunk.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, chunk.start)
        )
    assert actual == Counter(
        (doc_id, len(ids) + 1, *indexed_token)
        for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows))
        for indexed_token in enumerate([*ids, 0])
    )
    sequence_lengths = sorted(len(ids) // 4 for ids in sequences.values())
    assert 0.98 * window <= sequence_lengths[1] and sequence_lengths[-1] <= window
    for row in assemble_sequences(chunks, window).collect():
        size = row.tokens if row.tokens.bit_count() == 1 else window
        assert row.ids == sequences[row.sequence_id].ljust(4 * size, b"\0")


def shuffled_bytes(plan):
    """Return the total shuffle data size of an executed plan, in bytes."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return shuffled_bytes(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return shuffled_bytes(plan.plan())
    node_bytes = (
        plan.metrics().apply("dataSize").value() if plan.nodeName() == "Exchange" else 0
    )
    return node_bytes + sum(
        shuffled_bytes(plan.children().apply(n)) for n in range(plan.children().size())
    )


def test_metadata_query_does_not_shuffle_token_ids_of_unsplit_tails(spark):
    chunk_metadata = tokenize_and_pack(
        spark, table(spark, [(n, " a" * 511) for n in range(200)])
    ).drop("ids")
    id_bytes = 4 * sum(chunk.length for chunk in chunk_metadata.collect())
    assert (
        0
        < shuffled_bytes(chunk_metadata._jdf.queryExecution().executedPlan())
        < id_bytes / 10
    )


def test_checksums_match_token_ids_of_full_unsplit_and_split_chunks(spark):
    docs = [
        (n, " a" * (599 if n % 4 else 423)) for n in range(80)
    ] + EDGE_CASE_DOCUMENTS
    chunks = tokenize_and_pack(spark, table(spark, docs))
    rows = chunks.collect()
    assert any(chunk.start % 1024 for chunk in rows)
    expected = Counter(
        (chunk.doc_id, chunk.start, len(chunk.ids) // 4, crc32(chunk.ids))
        for chunk in rows
    )
    assert collect_rows(chunks, "doc_id", "start", "length", "ids_crc32") == expected


def test_empty_input_returns_no_chunks(spark, workspace):
    assert not collect_rows(
        pack_documents(workspace, table(spark, []), tokenizer_file())
    )
