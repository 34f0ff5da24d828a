"""What a model has already seen of its test rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentforge.functions.expressions import row_digest


def seen_in_training(split_df: DataFrame, keys: dict[str, Sequence[str]], split_col: str = "split") -> DataFrame:
    """One row per test row with a flag per entry of ``keys``.

    A flag holds if some train row equals the test row in all columns of its entry,
    nulls matching nulls. Only digests are joined, each of the train side's once.
    """
    digests = split_df.select(split_col, *[row_digest(split_df, columns).alias(f"of_{flag}") for flag, columns in keys.items()])
    train, out = digests.where(F.col(split_col) == "train"), digests.where(F.col(split_col) == "test")
    for flag in keys:
        seen = train.select(f"of_{flag}").distinct().withColumn(flag, F.lit(True))
        out = out.join(seen, f"of_{flag}", "left")
    return out.select(*[F.coalesce(flag, F.lit(False)).alias(flag) for flag in keys])


def leakage_counts(split_df: DataFrame, offer: Sequence[str], content: Sequence[str], location: Sequence[str]) -> DataFrame:
    """One row: test rows, how many of them training knows by offer, content and location,
    and the share known by offer or content (null without test rows)."""
    seen = seen_in_training(split_df, {"same_offer": offer, "same_content": content, "same_location": location})
    known = (F.col("same_offer") | F.col("same_content")).cast("double")
    return seen.agg(F.count(F.lit(1)).alias("n_test"), *[F.count_if(c).alias(c) for c in seen.columns],
                    F.avg(known).alias("leaked_share"))
