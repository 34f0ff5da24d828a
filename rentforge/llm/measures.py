"""Counts and shares of a text that tell prose from junk."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

from rentforge.llm.text import with_text_columns

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["mean_word_chars", "symbol_share", "dup_line_share", "repeat_word_share", "capital_share",
          "exclaim_share", "stop_share", "bar_share", "digit_share", "distinct_share",
          "words_per_line", "log_words"]
MEASURE_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]
                              + [T.StructField(c, T.DoubleType()) for c in SHARES])

WHITE = b" \t\n\r\x0b\x0c"
CONTINUATION = bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))


def repeated_window_words(words: list[bytes]) -> tuple[int, int]:
    """Words inside three-word windows found twice or more, and distinct words."""
    n = len(words)
    ids: dict[bytes, int] = {}
    codes = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, n)
    if n < 4:
        return 0, len(ids)
    pairs = codes[:-2] * len(ids) + codes[1:-1]
    if len(ids) > 2_000_000:  # keeps the three-word key within 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    keys = pairs * len(ids) + codes[2:]
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0
    if not same.any():
        return 0, len(ids)
    repeated = np.zeros(n, bool)
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    for k in range(3):
        repeated[starts + k] = True
    return int(repeated.sum()), len(ids)


def repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and all lines with a word."""
    seen: set[bytes] = set()
    repeats = lines = 0
    for line in text.split(b"\n"):
        if line.strip(WHITE):
            lines += 1
            repeats += line in seen
            seen.add(line)
    return repeats, lines


def measure(text: bytes) -> list[float]:
    """The values of MEASURE_SCHEMA for one text; an empty text has zeros only."""
    words = text.split()
    if not words:
        return [0.0] * len(MEASURE_SCHEMA)
    count = lambda chars: len(text) - len(text.translate(None, chars))
    n = len(words)
    chars = len(text.translate(None, WHITE + CONTINUATION))
    symbols = count(SYMBOLS)
    dup_lines, lines = repeated_lines(text)
    repeats, distinct = repeated_window_words(words)
    return [n, chars, symbols, dup_lines, repeats,
            chars / n, symbols / chars, dup_lines / lines, repeats / n, count(CAPITALS) / chars,
            text.count(b"!") / n, text.count(b".") / n, text.count(b"|") / n, count(DIGITS) / chars,
            distinct / n, n / lines, float(np.log(n))]


def measure_table(texts: list[bytes]) -> np.ndarray:
    """One row of measures per text."""
    return np.array([measure(t) for t in texts], dtype=np.float64).reshape(len(texts), len(MEASURE_SCHEMA))


def with_measures(df: DataFrame, text: Column) -> DataFrame:
    """Add every measure of the whole text as a column; null counts as empty."""

    def compute(texts: list[bytes]) -> list[np.ndarray]:
        table = measure_table(texts)
        return [table[:, i].astype(np.int64) if i < len(COUNTS) else table[:, i]
                for i in range(table.shape[1])]

    return with_text_columns(df, text, MEASURE_SCHEMA, compute)
