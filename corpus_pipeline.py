"""Pipeline that converts raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)`. Its output is checkpointed to Parquet and read
back as the next stage's input, so losing an executor recomputes at most part of one stage. `sf_dir`
is the corpus directory, which also contains the labels and the benchmark. Every stage except the
last preserves its input columns, and all stages accept empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from reachweave import Workspace
from reachweave.llm.decontamination import drop_contaminated_docs, find_contamination
from reachweave.llm.line_dedup import dedup_lines
from reachweave.llm.queries import tokenize_and_pack, rank_by_quality, read_table
from reachweave.llm.simhash import drop_near_duplicates
from reachweave.llm.tables import wrap_rows, unwrap_rows


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier, keeping all if there are no labels. Null text is scored as empty."""
    return rank_by_quality(spark, docs, sf_dir).accepted(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute `n_chars`.

    Documents left blank by deduplication are dropped. Those that were already null or blank are kept.
    """
    deduped = dedup_lines(
        Workspace(spark), wrap_rows(docs, doc_id=col("doc_id"), text=col("text"))
    )
    retained_docs = deduped.where(
        (col("n_lines_removed") == 0) | col("text").rlike(r"\S")
    )
    return unwrap_rows(
        retained_docs, text=col("text"), n_chars=length("text").cast("long")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash cluster, choosing the smallest id. Null and blank texts form one cluster."""
    return drop_near_duplicates(Workspace(spark), docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts never match."""
    return drop_contaminated_docs(
        docs,
        find_contamination(
            Workspace(spark), docs, read_table(spark, sf_dir, "benchmark")
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed document chunks with their token ids and positions. Null text yields only the EOS token."""
    return tokenize_and_pack(spark, docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory and return the materialized chunks."""
    workspace = Workspace(spark)
    docs = read_table(spark, sf_dir, "documents")
    checkpoints = []
    for _, stage in STAGES:
        result = workspace.save(stage(spark, docs, sf_dir))
        workspace.discard(*checkpoints)
        docs, checkpoints = result.df, [result]
    return docs
