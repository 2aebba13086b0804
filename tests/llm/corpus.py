"""Small test corpora. All text is synthetic."""

from __future__ import annotations

from random import Random

from reachweave.sources.output import report_table

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Syllables of four synthetic languages. Languages in the same family differ by only two syllables.
SYLLABLES = {
    "de": "un ge en sch ei ber lich ach",
    "nl": "un ge en sch ei ber ijk oo",
    "es": "la que os ra do me ción ñe",
    "pt": "la que os ra do me ção nh",
}


def words(random: Random, count: int, language: str = "de") -> list[str]:
    syllables = SYLLABLES[language].split()
    return [
        "".join(random.choices(syllables, k=random.randint(1, 4))) for _ in range(count)
    ]


def prose(random: Random, count: int, language: str = "de") -> str:
    sentences = (
        " ".join(words(random, min(12, count - start), language))
        for start in range(0, count, 12)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def junk(random: Random, count: int, language: str = "de") -> str:
    """Generate low-quality text: symbol-heavy, uppercase, or pipe-delimited like a table."""
    corrupt = random.choice(
        [
            lambda word: f"{word}###",
            lambda word: f"{word.upper()}!!",
            lambda word: f"{word} |",
        ]
    )
    return " ".join(map(corrupt, words(random, count, language)))


# Null, empty, blank and very long texts, a duplicate text, a duplicate row, a duplicate id and a null id.
EDGE_CASE_DOCUMENTS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-4, "\n".join(prose(Random(seed), 300) for seed in range(1000, 1100))),
    (-5, "x" * 50_000),
    (-6, "ÄB É\u00a0c 漢字 🙂 \x00 <|endoftext|> it's"),
    (-7, "the same text twice"),
    (-8, "the same text twice"),
    (-9, "a row that is there twice"),
    (-9, "a row that is there twice"),
    (-9, "another text under that id"),
    (None, "a text without any id"),
]


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    return report_table(spark, rows, schema)


def with_clashing_columns(df, *extra_names):
    """Add columns whose names collide with the operators' internal columns, plus one with a dot in its name."""
    names = [
        "row",
        "key",
        "line",
        "lines",
        "removed",
        "found",
        "digest",
        "draw",
        "site",
        "fit",
        "a.b",
        *extra_names,
    ]
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`."""
    costs = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, start=1):
        prev_costs, costs = costs, [i]
        for j, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (text_char != pattern_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)
