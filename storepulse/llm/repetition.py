"""Quality rules on repetition: how much of a text stands in repeated n-grams and lines.

Each text's words become numbers, and rolling hashes over them, in numpy, give
the hashes of all n-grams of a length at once. A word counts as repeated for a
length if any n-gram of that length which holds it occurred before.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.llm.words import WORD

WORDS = re.compile(WORD)
SYMBOLS = "#*$%&|<>"
BASE_WINDOW = 3
# Largest share of a text's characters inside repeats, per n-gram length in words. One repeated
# sentence in a short text is no reason to lose it; removing repeated lines is another step's work.
MAX_REPEATED = {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}
MAX_REPEATED_LINES = 0.30
MIN_WORDS = 50
ROLL = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)

RESULT = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "repeated_share double, repeated_line_share double, base_failed boolean, kept boolean"
)


def rolling(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` codes."""
    runs = codes.size - length + 1
    out = np.zeros(max(runs, 0), np.uint64)
    for k in range(length if runs > 0 else 0):
        out = out * ROLL + codes[k : k + runs]
    return out


def in_repeats(hashes: np.ndarray, length: int, n_words: int, first_too: bool) -> np.ndarray:
    """Which words lie in an n-gram that occurs again; in its first occurrence only if asked for."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    found = order[1:][same]
    if first_too:
        found = np.concatenate([found, order[:-1][same]])
    step = np.zeros(n_words + 1, np.int64)
    np.add.at(step, found, 1)
    np.add.at(step, found + length, -1)
    return np.cumsum(step[:-1]) > 0


def measure(text: str | None) -> tuple:
    """The counts, shares and verdicts of one text, in the order of RESULT."""
    text = text or ""
    words = WORDS.findall(text)
    numbers: dict[str, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers) + 1) for w in words], np.uint64)
    codes = (codes * MIX) ^ (codes * ROLL >> np.uint64(29))
    chars = np.array([len(w) for w in words], np.int64)
    total = int(chars.sum())
    shares = {}
    for length in MAX_REPEATED:
        again = in_repeats(rolling(codes, length), length, len(words), first_too=False)
        shares[length] = int(chars[again].sum()) / max(total, 1)
        if not shares[length]:
            shares |= dict.fromkeys(MAX_REPEATED, 0.0) | shares  # no longer n-gram repeats either
            break
    repeat_words = int(in_repeats(rolling(codes, BASE_WINDOW), BASE_WINDOW, len(words), first_too=True).sum())
    seen: set[str] = set()
    dup_lines = dup_chars = line_chars = 0
    for line in text.split("\n"):
        if WORDS.search(line):
            line_chars += len(line)
            if line in seen:
                dup_lines += 1
                dup_chars += len(line)
            seen.add(line)
    line_share = dup_chars / max(line_chars, 1)
    failed = len(words) < MIN_WORDS or 100 * repeat_words > 50 * len(words)
    kept = not failed and line_share <= MAX_REPEATED_LINES and all(shares[n] <= most for n, most in MAX_REPEATED.items())
    symbols = sum(text.count(c) for c in SYMBOLS)
    return (len(words), total, symbols, dup_lines, repeat_words, shares[min(MAX_REPEATED)], line_share, failed, kept)


def repetition(text: Column) -> Column:
    """Struct of RESULT for each text; a null text has no words and fails."""

    @F.pandas_udf(RESULT)
    def each(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=[c.split()[0] for c in RESULT.split(", ")])

    return each(text)
