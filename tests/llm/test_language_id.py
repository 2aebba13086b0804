"""Test language identification on held-out texts."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from reachweave.llm.language_id import fit_language_model, identify_languages
from tests.graphs import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    prose,
    table,
    with_clashing_columns,
)

LABELLED_SCHEMA = "text string, lang string"


def make_labelled_examples(seed, counts, words):
    rng = Random(seed)
    return [
        (prose(rng, words, language), language)
        for language, count in counts.items()
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_examples(
        1, {"de": 600, "nl": 30, "es": 60, "pt": 60}, words=60
    )
    rows += [rows[0], (None, "xx"), ("123", "yy"), ("text", None)]
    return fit_language_model(table(spark, rows, LABELLED_SCHEMA), max_examples=400)


def test_distinguishes_languages_within_a_family(spark, model):
    families = {
        name: list(classifier.classes)
        for name, classifier in model.within_family.items()
    }
    assert families == {"Germanic": ["de", "nl"], "Romance": ["es", "pt"]}
    predictions = identify_languages(
        table(
            spark,
            make_labelled_examples(2, dict.fromkeys(SYLLABLES, 100), 12),
            LABELLED_SCHEMA,
        ),
        model,
    ).collect()
    assert all(
        row.lang in families[row.family] and 0 <= row.score <= 1 for row in predictions
    )
    assert sum(row.lang_pred == row.lang for row in predictions) >= 0.98 * len(
        predictions
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "12 + ² Ⅷ 🙂"), (2, "漢")]
    docs = with_clashing_columns(table(spark, rows), "score")
    predictions = identify_languages(docs, model)
    assert predictions.columns == [
        *docs.columns,
        "lang_pred",
        "family",
    ] and predictions.count() == len(rows)
    undetermined = collect_rows(
        predictions.where("lang_pred = 'und'"), "doc_id", "score"
    )
    assert undetermined == Counter((doc_id, 0.0) for doc_id in (-1, -2, -3, 1))


@pytest.mark.parametrize(
    "training, language", [([], "und"), ([("some words", "zz")], "zz")]
)
def test_fits_model_on_empty_or_single_row_training_data(spark, training, language):
    fitted_model = fit_language_model(table(spark, training, LABELLED_SCHEMA))
    assert (
        identify_languages(table(spark, [(1, "other words")]), fitted_model)
        .first()
        .lang_pred
        == language
    )
    assert not collect_rows(identify_languages(table(spark, []), fitted_model))
