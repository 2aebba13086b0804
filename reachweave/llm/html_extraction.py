"""Extract the main text of web pages with a recurrent block labeller (Leonhardt, Anand and Khosla, 2020).

Each page is a sequence of leaf blocks, encoded by tag path and hashed words. A bidirectional LSTM
labels the whole sequence, so each prediction also depends on the block's context: a one-word
paragraph inside the article is kept, while a long reader comment after it is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import compress
from random import Random
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, octet_length, xxhash64

from reachweave.llm.html_blocks import Block, vectorize_blocks, split_blocks
from reachweave.llm.html_layouts import RandomLayout, infer_labels_from_markup
from reachweave.llm.lstm import BiLstm
from reachweave.llm.texts import decode, map_text, map_texts

MAX_PAGES = 400
NUM_LAYOUTS = 2_400
EPOCHS = 6

# These limits apply to training only; larger pages are still extracted.
MAX_TRAINING_BYTES = 200_000
MAX_TRAINING_BLOCKS = 400

_MIN_WORDS = 256


def fit_block_labeller(
    pages_df: DataFrame,
    max_pages: int = MAX_PAGES,
    layouts: int = NUM_LAYOUTS,
    epochs: int = EPOCHS,
) -> BiLstm:
    """Train on up to `max_pages` distinct pages (html), sampled by hash, and about `layouts` synthetic layouts.

    Executors parse the pages and build labelled sequences with `llm.html_layouts`; only the encoded
    examples are collected. If there are no usable pages, the layouts are filled with a placeholder word.
    """
    eligible_df = pages_df.select("html", xxhash64("html").alias("draw")).where(
        octet_length("html") <= MAX_TRAINING_BYTES
    )
    sample_hashes = [
        row.draw
        for row in eligible_df.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(max_pages)
        .collect()
    ]
    build_examples = partial(
        _build_training_examples, -(-layouts // max(len(sample_hashes), 1))
    )
    parallelism = pages_df.sparkSession.sparkContext.defaultParallelism
    sample_df = (
        eligible_df.where(col("draw").isin(sample_hashes))
        .distinct()
        .repartition(min(parallelism, max_pages))
    )
    examples_df = sample_df.select(
        "draw",
        map_text(
            "html", build_examples, "array<struct<vectors: binary, labels: binary>>"
        ),
    )
    examples = [
        example
        for _, page_examples in sorted(examples_df.collect())
        for example in page_examples
    ] or build_examples(b"")
    labels = [np.frombuffer(labels, bool) for _, labels in examples]
    sequences = [
        np.frombuffer(vectors, np.float16).reshape(len(labels), -1)
        for vectors, labels in examples
    ]
    return BiLstm(sequences[0].shape[1]).fit(sequences, labels, epochs)


def extract_main_text(pages_df: DataFrame, labeller: BiLstm) -> DataFrame:
    """Add the main `text` extracted from each row's full `html`, and its length in code points as `n_chars`.

    Blocks are joined in page order, separated by a blank line. Scripts, styles and hidden elements are
    always excluded. Null pages and pages without main text yield an empty string. Duplicate rows get the
    same result. Existing `text` and `n_chars` columns are overwritten; all others are preserved.
    """
    text_col = map_texts(
        "html",
        lambda chunk: list(predict_main_texts(labeller, map(decode, chunk))),
        "string",
    )
    return pages_df.withColumn("text", text_col).withColumn(
        "n_chars", length("text").cast("long")
    )


def predict_main_texts(labeller: BiLstm, pages: Iterator[str]) -> Iterator[str]:
    """Yield the main text of each page, using batched inference."""
    page_blocks = [split_blocks(page) for page in pages]
    probabilities = iter(
        labeller.predict([vectorize_blocks(blocks) for blocks in page_blocks if blocks])
    )
    for blocks in page_blocks:
        yield (
            "\n\n".join(
                block.text for block in compress(blocks, next(probabilities) > 0.5)
            )
            if blocks
            else ""
        )


def _build_training_examples(layouts: int, html: bytes) -> list[tuple[bytes, bytes]]:
    blocks = split_blocks(decode(html))
    rng = Random(crc32(html))
    words = [word[:30] for block in blocks for word in block.text.split()] or ["word"]
    words *= -(-_MIN_WORDS // len(words))
    examples: list[tuple[Sequence[Block], Sequence[bool]]] = [
        RandomLayout(words, rng).labelled_blocks() for _ in range(layouts)
    ]
    if len(blocks) <= MAX_TRAINING_BLOCKS and (
        markup_labels := infer_labels_from_markup(blocks)
    ):
        examples.append((blocks, markup_labels))
    return [
        (vectorize_blocks(sequence).astype(np.float16).tobytes(), bytes(labels))
        for sequence, labels in examples
    ]
