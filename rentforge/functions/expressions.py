"""Null-aware column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation. They encode rules where Spark's obvious built-ins differ from
the intended semantics: clipping that keeps nulls, right-closed bins, guarded
division and NaN treated as missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, TimestampType


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True for null and for NaN (NaN only exists in floating columns)."""
    c = col_(c)
    return c.isNull() | F.isnan(c)


def nan_to_null(c: str | Column) -> Column:
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def clip(c: str | Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Clip into ``[lo, hi]``; null and NaN stay as they are.

    ``least``/``greatest`` would turn a null into the bound, so use ``when``.
    """
    c = col_(c)
    out = F.when(c.isNull() | F.isnan(c), c)
    if lo is not None:
        out = out.when(c < F.lit(lo), F.lit(lo))
    if hi is not None:
        out = out.when(c > F.lit(hi), F.lit(hi))
    return out.otherwise(c)


def right_closed_bins(c: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the bin ``(edges[i], edges[i+1]]`` holding the value; null outside."""
    c = col_(c)
    out = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(None).cast("string"))


def district_from_path(path: str | Column) -> Column:
    """District name from a portal location path such as ``Name_Name`` or ``Name_Borough``.

    Tokens are split on ``_``. When the token count is even and both halves are
    equal, the first half is the name; otherwise every token but the last. The
    tokens are joined by single spaces; one token gives ``""``; null stays null.
    """
    tokens = F.split(col_(path), "_", -1)
    n = F.size(tokens)
    half = F.floor(n / 2).cast("int")
    first_half = F.slice(tokens, F.lit(1), half)
    second_half = F.slice(tokens, half + 1, half)
    all_but_last = F.slice(tokens, F.lit(1), n - 1)
    chosen = F.when((n % 2 == 0) & (first_half == second_half), first_half).otherwise(all_but_last)
    return F.when(col_(path).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(chosen, " "))


def capped_ratio(num: str | Column, den: str | Column, cap: float) -> Column:
    """``min(num / den, cap)`` with IEEE semantics for a zero denominator.

    Positive over zero is +inf and so the cap; negative over zero stays -inf;
    0/0 and any null give null. Spark's ANSI division would raise instead.
    """
    num, den = col_(num), col_(den)
    ratio = F.when(den == 0,
                   F.when(num > 0, F.lit(float("inf")))
                   .when(num < 0, F.lit(float("-inf")))
                   .otherwise(F.lit(None).cast("double"))
                   ).otherwise(num.cast("double") / den)
    return F.when(ratio > F.lit(cap), F.lit(cap)).otherwise(ratio)


def safe_log1p(c: str | Column) -> Column:
    c = col_(c)
    return F.when(c > -1, F.log1p(c)).otherwise(F.lit(None).cast("double"))


def count_true(flags: Sequence[str | Column]) -> Column:
    """Number of true flags; a null flag counts as false."""
    total = None
    for f in flags:
        term = F.coalesce(col_(f), F.lit(False)).cast("int")
        total = term if total is None else total + term
    return total


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A 60-bit non-negative integer hash of ``seed`` and the given columns.

    Built from md5 so that it is stable across engines, runs and partitionings.
    Pass times as numbers (:func:`micros`): as text they depend on the session's zone.
    Nulls are spelled as a marker that no text value uses.
    """
    parts = [F.lit(str(seed))]
    for c in cols:
        parts.append(F.coalesce(col_(c).cast("string"), F.lit("\u0000null")))
    text = F.concat_ws(":", *parts)
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def micros(df: DataFrame, name: str) -> Column:
    """The column, as microseconds since 1970 if it holds timestamps."""
    return F.unix_micros(name) if isinstance(df.schema[name].dataType, TimestampType) else F.col(name)


def utc_day(time: str | Column) -> Column:
    """The UTC date of a timestamp, whatever the session's zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(time)) / 86_400_000_000).cast("int"))


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """SHA-256 of the columns' values; rows have equal digests if all values are equal, nulls included."""
    # JSON leaves nulls out, so a null differs from any text; adding 0 makes -0.0 equal to 0.0.
    # Times go in as microseconds, as JSON would cut them to milliseconds.
    values = [(F.col(c) + 0.0).alias(c) if isinstance(df.schema[c].dataType, (DoubleType, FloatType))
              else micros(df, c).alias(c) for c in columns]
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))
