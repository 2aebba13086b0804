"""Hierarchical language identification: predict the family first, then the language within it.

Both stages use voting among one-vs-one linear support vector machines (SVMs) on hashed character
n-grams. Each within-family SVM is trained on only two languages, so its weights focus on the small
differences between closely related languages.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, lit, pmod, row_number, xxhash64

from reachweave.llm.tables import wrap_rows, unwrap_rows
from reachweave.llm.texts import to_code_points, decode, hash_ngrams, map_text
from reachweave.llm.training import sigmoid

UNDETERMINED = "und"

MAX_EXAMPLES = 4_000
SAMPLE_BUCKETS = 256

GRAM_BITS = 14
GRAM_LENGTHS = (1, 2, 3, 4)

# Augment each training text with an excerpt of about this many characters so the model also handles short texts.
EXCERPT_CHARS = 40

SVM_COST = 1.0
SVM_EPOCHS = 8

# Groups of closely related languages, by ISO 639-1 code. Each unlisted language forms its own family.
LANGUAGE_FAMILIES = {
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Finnic": "et fi",
    "Germanic": "af da de en fo fy is lb nb nl nn no sv",
    "Indo-Aryan": "as bn gu hi mr ne pa ur",
    "Iranian": "fa ku ps tg",
    "Malayic": "id ms",
    "Romance": "ca es fr gl it oc pt ro",
    "Semitic": "am ar he mt",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Turkic": "az kk ky tk tr tt uz",
}

_SPARSE_ENTRY_DTYPE = np.dtype([("slot", "<u2"), ("value", "<f2")])


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per pair of `classes`; a positive margin is a vote for the first class in the pair."""

    classes: Sequence[str]
    weights: np.ndarray

    def winner(self, vector: np.ndarray) -> tuple[str, float]:
        """Return the class with the most votes and a confidence score based on its smallest margin.

        Ties are broken by the larger sum of margins, then by class name.
        """
        num_classes = len(self.classes)
        if num_classes == 1:
            return self.classes[0], 1.0
        margins = np.zeros((num_classes, num_classes))
        margins[~np.tri(num_classes, dtype=bool)] = (
            vector["value"].astype(np.float32) @ self.weights[vector["slot"]]
        )
        margins = margins - margins.T
        best_index = np.lexsort((-margins.sum(axis=1), -(margins > 0).sum(axis=1)))[0]
        margins[best_index, best_index] = np.inf
        return self.classes[best_index], float(sigmoid(4 * margins[best_index].min()))


@dataclass(frozen=True)
class LanguageModel:
    between_families: OneVsOneClassifier
    within_family: Mapping[str, OneVsOneClassifier]

    def predict(self, text: bytes) -> tuple[str, str | None, float]:
        """Return the predicted language, its family and a confidence score."""
        decoded = decode(text)
        if not self.within_family or not any(map(str.isalpha, decoded)):
            return UNDETERMINED, None, 0.0
        vector = vectorize_ngrams(decoded)
        family, family_confidence = self.between_families.winner(vector)
        language, language_confidence = self.within_family[family].winner(vector)
        return language, family, family_confidence * language_confidence


def fit_language_model(
    docs_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    families: Mapping[str, str] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train on up to `max_examples` rows of `docs_df` (text, lang), sampled by hash and balanced by language.

    Rows with a null language or no letters are skipped, and duplicates count once. If no usable rows
    remain, the model predicts `und` for every input.
    """
    eligible_df = docs_df.select(
        "lang", "text", xxhash64("lang", "text").alias("draw")
    ).where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    # Salt the window partition with a hash bucket so a frequent language does not become a hot key.
    bucket_rank = row_number().over(
        Window.partitionBy("lang", pmod("draw", lit(SAMPLE_BUCKETS))).orderBy("draw")
    )
    ranked_df = (
        eligible_df.select("lang", "draw").distinct().withColumn("turn", bucket_rank)
    )
    sample_keys_df = (
        ranked_df.where(col("turn") <= max_examples // SAMPLE_BUCKETS + 1)
        .orderBy("turn", "draw")
        .limit(max_examples)
    )
    sample_df = eligible_df.join(
        broadcast(sample_keys_df.select("draw")), "draw", "semi"
    ).distinct()
    sample_rows = sample_df.select(
        "draw", "lang", map_text("text", _build_training_vectors, "array<binary>")
    ).collect()

    family_by_language = {
        language: family
        for family, members in families.items()
        for language in members.split()
    }
    examples_by_family: dict[str, list[tuple[str, np.ndarray]]] = {}
    for _, language, vectors in sorted(sample_rows):
        examples = examples_by_family.setdefault(
            family_by_language.get(language, language), []
        )
        examples.extend(
            (language, np.frombuffer(vector, _SPARSE_ENTRY_DTYPE)) for vector in vectors
        )
    return LanguageModel(
        _fit_one_vs_one(
            [
                (family, vector)
                for family, examples in examples_by_family.items()
                for _, vector in examples
            ]
        ),
        {
            family: _fit_one_vs_one(examples)
            for family, examples in examples_by_family.items()
        },
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `family` and a `score` from 0 to 1 to each row, based only on its full `text`.

    Texts that are null or contain no letters get `und`, a null family and a score of 0. Duplicate rows get
    the same result. Existing columns with these three names are overwritten; all others are preserved.
    """
    prediction_col = map_text(
        "text", model.predict, "lang_pred string, family string, score double"
    )
    output_cols = {
        name: col(f"found.{name}") for name in ("lang_pred", "family", "score")
    }
    return unwrap_rows(wrap_rows(docs_df, found=prediction_col), **output_cols)


def vectorize_ngrams(text: str) -> np.ndarray:
    """Return the square roots of the hashed n-gram frequencies as a sparse vector with unit L2 norm."""
    code_points = to_code_points(f" {text.lower()} ")
    hashes = np.concatenate(
        [hash_ngrams(code_points, length, GRAM_BITS) for length in GRAM_LENGTHS]
    )
    counts = np.bincount(hashes)
    nonzero_indices = np.flatnonzero(counts > 0)
    vector = np.empty(len(nonzero_indices), _SPARSE_ENTRY_DTYPE)
    vector["slot"], vector["value"] = nonzero_indices, np.sqrt(
        counts[nonzero_indices] / len(hashes)
    )
    return vector


def fit_svm(
    positives: Sequence[np.ndarray], negatives: Sequence[np.ndarray]
) -> np.ndarray:
    """Fit the weights of a hinge-loss linear SVM by dual coordinate descent (Hsieh et al., 2008).

    Class weights are balanced, so both classes contribute equally regardless of their size.
    """
    mean_class_size = (len(positives) + len(negatives)) / 2
    examples = [
        (vector, 1.0, SVM_COST * mean_class_size / len(positives))
        for vector in positives
    ]
    examples += [
        (vector, -1.0, SVM_COST * mean_class_size / len(negatives))
        for vector in negatives
    ]
    weights = np.zeros(1 << GRAM_BITS, np.float32)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(SVM_EPOCHS):
        for index in rng.permutation(len(examples)).tolist():
            vector, label, cost = examples[index]
            feature_indices = vector["slot"].astype(np.intp)
            values = vector["value"].astype(np.float32)
            dual = min(
                max(
                    duals[index] + 1 - label * float(weights[feature_indices] @ values),
                    0.0,
                ),
                cost,
            )
            if dual != duals[index]:
                weights[feature_indices] += (dual - duals[index]) * label * values
                duals[index] = dual
    return weights


def _build_training_vectors(text: bytes) -> list[bytes]:
    decoded = decode(text)
    midpoint = len(decoded) // 2
    excerpt = " ".join(decoded[midpoint : midpoint + EXCERPT_CHARS].split()[1:-1])
    return [
        vectorize_ngrams(sample).tobytes()
        for sample in (decoded, excerpt)
        if any(map(str.isalpha, sample))
    ]


def _fit_one_vs_one(examples: Sequence[tuple[str, np.ndarray]]) -> OneVsOneClassifier:
    classes = sorted({label for label, _ in examples})
    pairs = list(
        combinations(
            [
                [vector for label, vector in examples if label == class_name]
                for class_name in classes
            ],
            2,
        )
    )
    weights = np.zeros((1 << GRAM_BITS, len(pairs)), np.float32)
    for pair_index, pair in enumerate(pairs):
        weights[:, pair_index] = fit_svm(*pair)
    return OneVsOneClassifier(classes, weights)
