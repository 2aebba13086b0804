"""Text quality signals: counts of symbols, uppercase letters and repetition.

A word is a run of characters other than the space and the ASCII controls from tab to carriage
return. Lines are split on line feeds.
"""

from __future__ import annotations

from collections import Counter
from string import ascii_uppercase, digits, punctuation

import numpy as np

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

# Added to each denominator so that a few unusual words do not give a very short text extreme ratios.
SMOOTHING_WORDS = 10
SMOOTHING_CHARS = 50
SMOOTHING_LINES = 2

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_marks",
    "n_stutters",
)

# Ratio name -> (numerator, denominator, smoothing). Higher ratios indicate lower quality.
RATIO_SPECS = {
    "symbols": ("n_symbols", "word_chars", SMOOTHING_CHARS),
    "capitals": ("n_capitals", "word_chars", SMOOTHING_CHARS),
    "marks": ("n_marks", "word_chars", SMOOTHING_CHARS),
    "duplicate_lines": ("n_dup_lines", "n_lines", SMOOTHING_LINES),
    "repeated_words": ("n_repeat_words", "n_words", SMOOTHING_WORDS),
    "stutters": ("n_stutters", "n_words", SMOOTHING_WORDS),
}

_WHITESPACE_BYTES = list(b" \t\n\v\f\r")
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_UPPERCASE_BYTES = list(ascii_uppercase.encode())
_PUNCTUATION_AND_DIGIT_BYTES = list((punctuation + digits).encode())


def count_signals(text: bytes) -> dict[str, int]:
    """Compute the `COUNTS` signals for a text. All are 0 if it has no words.

    `word_chars` counts code points in words. `n_dup_lines` counts non-blank lines that duplicate an
    earlier line. `n_repeat_words` counts words covered by 8-grams that occur more than once, including
    the first occurrence. `n_marks` counts ASCII punctuation and digits, and `n_stutters` counts words
    identical to the preceding word.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return {
        "n_words": len(words),
        "word_chars": len(text)
        - int(
            byte_counts[_WHITESPACE_BYTES].sum()
            + byte_counts[_CONTINUATION_BYTES].sum()
        ),
        "n_symbols": int(byte_counts[list(SYMBOLS)].sum()),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": len(lines),
        "n_capitals": int(byte_counts[_UPPERCASE_BYTES].sum()),
        "n_marks": int(byte_counts[_PUNCTUATION_AND_DIGIT_BYTES].sum()),
        "n_stutters": sum(map(bytes.__eq__, words, words[1:])),
    }


def compute_ratios(counts):
    """Return the smoothed ratios in `RATIO_SPECS`, keyed by name. Counts may be numbers or Spark columns."""
    return {
        name: counts[numerator] / (counts[denominator] + smoothing)
        for name, (numerator, denominator, smoothing) in RATIO_SPECS.items()
    }


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    repeat_starts = np.flatnonzero([ngram_counts[ngram] > 1 for ngram in ngrams])
    return REPEAT_WINDOW + int(np.minimum(np.diff(repeat_starts), REPEAT_WINDOW).sum())
