"""Queries that run each operator on a full corpus table with production parameters.

Every query takes `(spark, folder)`. The folder contains these Parquet tables:

documents      doc_id, text, lang, source, n_chars
labels         doc_id, quality and toxic (0 or 1), for a subset of the documents
benchmark      item_id, text
pages          page_id, url, html
conversations  conv_id, turn, role, text
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, lpad

from reachweave.llm.chat import format_chats
from reachweave.llm.decontamination import find_contamination, flag_contaminated_docs
from reachweave.llm.html_extraction import extract_main_text, fit_block_labeller
from reachweave.llm.language_id import fit_language_model, identify_languages
from reachweave.llm.line_dedup import dedup_lines
from reachweave.llm.packing import pack_documents
from reachweave.llm.quality_ranker import (
    Ranking,
    fit_ranker,
    build_preference_pairs,
    rank_documents,
)
from reachweave.llm.quality_rules import apply_quality_rules
from reachweave.llm.simhash import find_near_duplicate_groups
from reachweave.llm.url_filter import UrlRule, filter_urls
from reachweave.plans.joins import lookup
from reachweave.plans.workspace import Workspace

# Fold 0 (one document in five) is held out from all model training.
FOLD_EXPR = "crc32(binary(string(doc_id))) % 5"

URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

QUALITY_CUTOFF = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Compute document quality signals and apply thresholds that reject at most 5% of good text per language."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return apply_quality_rules(Workspace(spark), docs, labels).documents


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document after removing lines with at least 80% word overlap with an earlier line."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return dedup_lines(Workspace(spark), docs)


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's rate of low-quality or toxic pages.

    Outcomes come from joining pages to labels on page_id = doc_id.
    """
    workspace = Workspace(spark)
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    labels = workspace.measure(read_table(spark, folder, "labels")).select(
        "doc_id AS page_id", "quality", "toxic"
    )
    bad_flags = labels.aggregate(
        ["page_id"], "max(greatest(quality = 0, toxic = 1)) AS bad"
    )
    outcomes = lookup(workspace.measure(pages), bad_flags, ["page_id"]).df
    return filter_urls(workspace, pages, outcomes, URL_RULES).drop("url")


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the segments with a checksum of their token ids."""
    return tokenize_and_pack(spark, read_table(spark, folder, "documents")).drop("ids")


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_block_labeller(pages)).drop("html")


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing one edit per ten characters."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return flag_contaminated_docs(
        docs,
        find_contamination(
            Workspace(spark), docs, read_table(spark, folder, "benchmark")
        ),
    ).drop("text")


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and its near-duplicate group (Hamming distance <= 4)."""
    groups = find_near_duplicate_groups(
        Workspace(spark), read_table(spark, folder, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def chat_formatting(spark: SparkSession, folder: str) -> DataFrame:
    """Repair each conversation to a valid role order and render it as training text."""
    return format_chats(Workspace(spark), read_table(spark, folder, "conversations"))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a ranker fitted on the training folds."""
    scores = rank_by_quality(
        spark, read_table(spark, folder, "documents"), folder
    ).scores
    return scores.selectExpr(
        "doc_id", f"{FOLD_EXPR} <=> 0 AS held_out", "score", "predicted", "strength"
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model fitted on the training folds."""
    docs = read_table(spark, folder, "documents")
    predictions = identify_languages(
        docs.select("doc_id", "text"),
        fit_language_model(docs.where(f"{FOLD_EXPR} <> 0")),
    )
    return predictions.selectExpr(
        "doc_id", f"{FOLD_EXPR} <=> 0 AS held_out", "lang_pred", "score", "family"
    )


def rank_by_quality(spark: SparkSession, docs: DataFrame, folder: str) -> Ranking:
    """Fit a quality ranker on the training labels in `folder` and use it to rank `docs`."""
    workspace = Workspace(spark)
    train_labels = workspace.measure(
        read_table(spark, folder, "labels").where(f"{FOLD_EXPR} <> 0")
    ).select("doc_id", "quality")
    labels = (
        lookup(
            train_labels,
            workspace.measure(docs).select("doc_id").distinct(),
            ["doc_id"],
            "semi",
        )
        .save()
        .df
    )
    weights = fit_ranker(workspace, docs, build_preference_pairs(labels))
    return rank_documents(
        workspace, docs, weights, reject=labels, score_at_cutoff=QUALITY_CUTOFF
    )


def tokenize_and_pack(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Tokenize and pack `docs`, loading the tokenizer from `$TOKENIZER_DIR`."""
    segments = pack_documents(
        Workspace(spark),
        docs,
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )
    return segments.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
