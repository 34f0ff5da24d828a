"""Region filter, schema mapping and feature engineering of offers.

All stateless: each function returns a new lazy DataFrame, so Catalyst can
push the region filter into the Parquet scan and collapse the projections.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentforge import presets as P
from rentforge.functions import expressions as X


def region_filter(df: DataFrame, region: str = P.DEFAULT_REGION,
                  region_col: str = P.REGION_COL) -> DataFrame:
    """Keep rows whose region equals ``region`` exactly; pass all rows if the column is absent."""
    if region_col not in df.columns:
        return df
    return df.where(F.col(region_col) == F.lit(region))


def with_district(df: DataFrame, path_col: str = "district_path", out_col: str = "district") -> DataFrame:
    return df.withColumn(out_col, X.district_from_path(path_col))


def district_counts(df: DataFrame, path_col: str = "district_path") -> DataFrame:
    """One row per distinct location path (null included) with its district and row count."""
    return (df.groupBy(path_col).agg(F.count(F.lit(1)).alias("n"))
            .select(path_col, X.district_from_path(path_col).alias("district"), "n"))


def schema_mapping(df: DataFrame, renames: dict[str, str] | None = None,
                   path_col: str = "district_path") -> DataFrame:
    """Rename raw columns to the system's names and derive the district.

    The district is placed right after the location path; other columns keep
    their order. The postal code stays text exactly as given.
    """
    renames = renames if renames is not None else P.RENAMES
    cols = []
    for c in df.columns:
        cols.append(F.col(c).alias(renames.get(c, c)))
        if c == path_col:
            cols.append(X.district_from_path(path_col).alias("district"))
    out = df.select(*cols)
    if "postal_code" in out.columns:
        out = out.withColumn("postal_code", F.col("postal_code").cast("string"))
    return out


def mapped_offers(offers: DataFrame, region: str = P.DEFAULT_REGION) -> DataFrame:
    """Region filter followed by the schema mapping."""
    return schema_mapping(region_filter(offers, region))


def engineer_features(df: DataFrame, create_age: bool = True, create_size: bool = True,
                      create_amenities: bool = True, year_col: str = "year_constructed",
                      size_col: str = "living_space", rooms_col: str = "rooms",
                      amenity_cols: Sequence[str] | None = None,
                      base_year: int = P.AGE_BASE_YEAR) -> DataFrame:
    """Add building age, size bins, log size, room density and an amenity count.

    Each group of features is skipped when its input column is absent.
    Location features are deliberately not derived from the target: encoding a
    district by its rent would leak test labels into training.
    """
    new = {}
    if create_age and year_col in df.columns:
        age = X.clip(F.lit(float(base_year)) - F.col(year_col).cast("double"), *P.AGE_CLIP)
        new["building_age"] = age
        new["age_bin"] = X.right_closed_bins(age, P.AGE_EDGES, P.AGE_LABELS)
    if create_size and size_col in df.columns:
        size = F.col(size_col).cast("double")
        new["size_bin"] = X.right_closed_bins(size, P.SIZE_EDGES, P.SIZE_LABELS)
        new["log_size"] = X.safe_log1p(size)
        if rooms_col in df.columns:
            new["rooms_per_m2"] = X.capped_ratio(F.col(rooms_col), size, P.ROOMS_PER_M2_CAP)
    if create_amenities:
        present = [c for c in (amenity_cols or P.AMENITY_COLS) if c in df.columns]
        if present:
            new["amenity_score"] = X.count_true(present)
    return df.withColumns(new) if new else df


def select_features(df: DataFrame, lists: dict[str, Sequence[str]] | None = None) -> tuple[DataFrame, dict[str, list[str]]]:
    """The listed feature columns that ``df`` has, list by list, and their names per list.

    Values, types and repeated rows stay as they are. A column that ``df`` lacks is
    left out; one that stands on several lists appears at its first place.
    """
    chosen: dict[str, list[str]] = {}
    for kind, names in (lists if lists is not None else P.FEATURE_LISTS).items():
        taken = {c for own in chosen.values() for c in own}
        chosen[kind] = [c for c in dict.fromkeys(names) if c in df.columns and c not in taken]
    return df.select(*[F.col(f"`{c}`") for own in chosen.values() for c in own]), chosen
