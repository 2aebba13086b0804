"""Tests for the corpus queries and pipeline, using the sample tables plus synthetic and edge-case rows."""

from __future__ import annotations

import html
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from random import Random
from zlib import crc32

import pandas as pd
import pytest

import corpus_pipeline
from reachweave.llm import queries
from tests.graphs import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    junk,
    prose,
    table,
    with_clashing_columns,
)

QUERIES = (
    queries.line_dedup,
    queries.html_extraction,
    queries.simhash_near_dedup,
    queries.quality_rules,
    queries.url_filter,
    queries.packing,
    queries.decontamination,
    queries.chat_formatting,
    queries.quality_classifier,
    queries.language_id,
)


@pytest.fixture(scope="module")
def result(spark, data_dir):
    """Run all queries concurrently and yield a function that returns a query's result as a pandas DataFrame."""

    def run_query(query):
        return query(spark, str(data_dir / "sf0.01")).toPandas()

    with ThreadPoolExecutor(4) as pool:
        futures = {query: pool.submit(run_query, query) for query in QUERIES}
        yield lambda query: futures[query].result()


@pytest.fixture(scope="module")
def given(data_dir):
    return lambda name: pd.read_parquet(data_dir / "sf0.01" / f"{name}.parquet")


def join_with_documents(result_df, read_input):
    assert sorted(result_df.doc_id) == sorted(read_input("documents").doc_id)
    return result_df.merge(
        read_input("documents"), on="doc_id", suffixes=("", "_given")
    )


def test_quality_rules_keep_high_quality_and_drop_low_quality_documents(result, given):
    labeled = (
        join_with_documents(result(queries.quality_rules), given)
        .merge(given("labels"))
        .query("not base_failed")
    )
    assert labeled.query("quality == 1").groupby("lang").kept.mean().min() >= 0.95
    assert labeled.query("quality == 0 and lang == 'en'").kept.mean() < 0.2


def test_quality_classifier_is_accurate_on_held_out_labels(result, given):
    scored = join_with_documents(result(queries.quality_classifier), given)
    assert list(scored.held_out) == [
        crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    assert (
        scored.merge(given("labels"))
        .query("held_out")
        .eval("predicted == quality")
        .mean()
        >= 0.97
    )


def test_language_id_is_accurate_on_held_out_documents(result, given):
    assert (
        join_with_documents(result(queries.language_id), given)
        .query("held_out")
        .eval("lang_pred == lang")
        .mean()
        >= 0.97
    )


def test_line_dedup_removes_duplicate_lines(result, given):
    deduped = join_with_documents(result(queries.line_dedup), given)
    assert (
        max(
            Counter(
                line
                for text in deduped.text
                for line in text.split("\n")
                if line.strip()
            ).values()
        )
        == 1
    )
    assert deduped.text.str.len().sum() > 0.7 * deduped.text_given.str.len().sum()


def test_exact_duplicates_share_a_component(result, given):
    groups = join_with_documents(result(queries.simhash_near_dedup), given)
    assert groups.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    assert groups.groupby("text").component_id.nunique().max() == 1
    assert (
        groups.groupby("component_id").doc_id.transform("min") == groups.component_id
    ).all()


def test_decontamination_flags_exactly_the_documents_with_benchmark_overlap(
    result, given
):
    docs = join_with_documents(result(queries.decontamination), given)
    items = [" ".join(text.casefold().split()) for text in given("benchmark").text]
    for text, contaminated in zip(docs.text, docs.contaminated):
        normalized = " ".join(text.casefold().split())
        excerpts = (
            item[start : start + 24]
            for item in items
            for start in range(0, len(item) - 24, 8)
        )
        assert contaminated == any(
            substring in normalized
            for substring in (excerpts if contaminated else items)
        )


def test_packing_efficiency_exceeds_99_percent(result, given):
    chunks = result(queries.packing)
    totals = join_with_documents(
        chunks.groupby(["doc_id", "doc_tokens"]).length.sum().reset_index(), given
    )
    assert (totals.length == totals.doc_tokens).all()
    assert chunks.length.sum() > 0.99 * 1024 * chunks.sequence_id.nunique()


def test_every_page_has_url_verdict_and_extracted_text(result, given):
    pages = (
        given("pages")
        .merge(result(queries.url_filter))
        .merge(result(queries.html_extraction))
    )
    assert len(pages) == len(given("pages")) and set(pages.verdict) == {
        "allow",
        "block",
    }
    for page in pages.itertuples():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        assert page.text == "\n\n".join(filter(None, texts))


def test_chat_formatting_preserves_all_turns(result, given):
    chats = result(queries.chat_formatting)
    assert (
        dict(zip(chats.conv_id, chats.n_turns))
        == given("conversations").groupby("conv_id").size().to_dict()
    )
    assert all(
        re.fullmatch("(system)?(userassistant)+", "".join(roles))
        for roles in chats.roles
    )


def write_corpus(spark, output_dir, rows, labels=(), benchmark=()):
    docs = table(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    with_clashing_columns(docs, "n_lines_removed").write.parquet(
        f"{output_dir}/documents.parquet"
    )
    table(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    table(spark, benchmark, "item_id bigint, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return queries.read_table(spark, str(output_dir), "documents")


def test_each_stage_removes_expected_documents(spark, workspace, tmp_path):
    rng = Random(14)
    clean = [(n, prose(rng, 96)) for n in range(60)]
    benchmark_item = prose(rng, 30)
    low_quality = [(n, junk(rng, 80)) for n in range(100, 120)]
    # Rewrapping the first document changes its lines but not its shingles.
    rewrapped = clean[0][1].replace(". ", ".\n")
    injected = [
        (200, clean[1][1]),
        (201, f"{clean[2][1]}\n{prose(rng, 40)}"),
        (202, rewrapped),
    ]
    injected += [(203, f"{prose(rng, 60)} {benchmark_item}")]
    labels = (
        [(n, 1) for n in range(40)]
        + [(n, 0) for n in range(100, 116)]
        + [(-n, 1) for n in range(1, 10)]
    )
    docs = write_corpus(
        spark,
        tmp_path,
        clean + low_quality + injected + EDGE_CASE_DOCUMENTS,
        labels,
        [(0, benchmark_item)],
    )

    removed_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = workspace.save(stage(spark, docs, str(tmp_path))).df
        assert (
            output_df.dtypes == docs.dtypes
            and not output_df.where("NOT n_chars <=> length(text)").count()
        )
        removed_ids = collect_rows(docs.where("doc_id >= 0"), "doc_id") - collect_rows(
            output_df, "doc_id"
        )
        removed_by_stage.append(sorted(doc_id for (doc_id,) in removed_ids))
        docs = output_df
    assert removed_by_stage == [list(range(100, 120)), [200], [202], [203]]
    assert "\n" not in docs.where("doc_id = 201").first().text
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert collect_rows(chunks.where("start = 0"), "doc_id") == collect_rows(
        docs, "doc_id"
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert not collect_rows(corpus_pipeline.run(spark, str(tmp_path)))
