"""Train-only preprocessing: median fill, standard scaling and one-hot slots.

``fit_preprocessor`` learns from training rows only: per numeric feature the
exact median, then mean and population standard deviation of the filled
column; per categorical feature its sorted vocabulary (nulls as
``'unknown'``). The first category of each feature gets no slot, so it and
any unseen value encode as all zeros.

The fitted state turns into MLlib stages (``SQLTransformer``,
``StringIndexerModel``, ``OneHotEncoder``, ``VectorAssembler``) so a model and
its preprocessing save and load as one ``PipelineModel``.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentforge import presets as P
from rentforge.functions import expressions as X
from rentforge.functions.quantiles import exact_quantiles

UNKNOWN = "unknown"


def sql_string(value: str) -> str:
    """A Spark SQL string literal for any text (quotes and backslashes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_double(value: float) -> str:
    return repr(float(value)) + "D"


def sql_lookup(literals: dict[str, str], column: str) -> str:
    """SQL for the literal that belongs to the text in ``column``, or null if it has none.

    Spark searches a map literal entry by entry. Texts are therefore dealt to as many
    small maps as there are entries by their checksum, so a row reads about one entry
    however many there are.
    """
    if not literals:
        return "NULL"
    small: list[dict[str, str]] = [{} for _ in literals]
    for text, literal in literals.items():
        small[zlib.crc32(text.encode()) % len(small)][text] = literal
    # A map without entries gets one that is null, so that it has a type.
    maps = ", ".join("map(" + ", ".join(f"{sql_string(t)}, {v}" for t, v in (m or {"": "NULL"}).items()) + ")" for m in small)
    return f"element_at(array({maps}), CAST(crc32(CAST(`{column}` AS BINARY)) % {len(small)} AS INT) + 1)[`{column}`]"


def sql_weights(weights: dict[str, float], column: str) -> str:
    """SQL for the weight of the text in ``column``, or null if it has none.

    Dealt to small maps like :func:`sql_lookup`, but written as one JSON text: parsing an
    expression for each of very many weights would take gigabytes.
    """
    small: list[dict[str, float]] = [{} for _ in weights]
    for text, weight in weights.items():
        small[zlib.crc32(text.encode()) % len(small)][text] = weight
    maps = f"from_json({sql_string(json.dumps(small))}, 'array<map<string,double>>')"
    return f"element_at({maps}, CAST(crc32(CAST(`{column}` AS BINARY)) % {len(small)} AS INT) + 1)[`{column}`]"


def num_col(f: str) -> str:
    return f"num__{f}"


def cat_col(f: str) -> str:
    return f"cat__{f}"


@dataclass
class FittedPreprocessor:
    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)
    categories: dict[str, list[str]] = field(default_factory=dict)

    # ----- description -------------------------------------------------
    def slots(self, feature: str) -> list[str]:
        return self.categories.get(feature, [])[1:]

    def feature_names(self) -> list[str]:
        names = [f"num__{f}" for f in self.numeric]
        for f in self.categorical:
            names += [f"cat__{f}_{v}" for v in self.slots(f)]
        return names

    def positions(self) -> list[tuple[int, str, str | None]]:
        """``(position, feature, category)`` of every slot of the vector."""
        out = [(i, f, None) for i, f in enumerate(self.numeric)]
        pos = len(self.numeric)
        for f in self.categorical:
            for v in self.slots(f):
                out.append((pos, f, v))
                pos += 1
        return out

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> FittedPreprocessor:
        return cls(**json.loads(text))

    # ----- expressions -------------------------------------------------
    def scaled(self, f: str) -> Column:
        x = F.col(f).cast("double")
        filled = F.when(X.is_missing(x), F.lit(self.medians[f])).otherwise(x)
        return (filled - F.lit(self.means[f])) / F.lit(self.scales[f])

    def category(self, f: str) -> Column:
        return F.coalesce(F.col(f).cast("string"), F.lit(UNKNOWN))

    def prepared(self, df: DataFrame) -> DataFrame:
        """Add the scaled numerics ``num__<f>`` and cleaned categories ``cat__<f>``."""
        cols = {num_col(f): self.scaled(f) for f in self.numeric}
        cols.update({cat_col(f): self.category(f) for f in self.categorical})
        return df.withColumns(cols)

    def sql_statement(self) -> str:
        parts = []
        for f in self.numeric:
            parts.append(
                f"(CASE WHEN `{f}` IS NULL OR isnan(CAST(`{f}` AS DOUBLE)) THEN {sql_double(self.medians[f])} "
                f"ELSE CAST(`{f}` AS DOUBLE) END - {sql_double(self.means[f])}) / {sql_double(self.scales[f])} "
                f"AS `{num_col(f)}`")
        for f in self.categorical:
            parts.append(f"coalesce(CAST(`{f}` AS STRING), {sql_string(UNKNOWN)}) AS `{cat_col(f)}`")
        return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"

    def stages(self, sample: DataFrame, features_col: str = "features") -> list:
        """MLlib stages producing the feature vector column.

        ``sample`` is any frame with the input columns; the one-hot encoder
        learns its sizes from the indexer's column metadata, not from the rows.
        """
        sql = SQLTransformer(statement=self.sql_statement())
        stages, inputs, one_hot_in, one_hot_out = [sql], [num_col(f) for f in self.numeric], [], []
        for f in self.categorical:
            labels = self.slots(f)
            if not labels:
                continue
            idx = StringIndexerModel.from_labels(labels, inputCol=cat_col(f), outputCol=f"idx__{f}",
                                                 handleInvalid="keep")
            stages.append(idx)
            one_hot_in.append(f"idx__{f}")
            one_hot_out.append(f"ohe__{f}")
        if one_hot_in:
            current = sample
            for st in stages:
                current = st.transform(current)
            # The indexer already sends unseen values to its last index, which
            # dropLast then encodes as all zeros.
            ohe = OneHotEncoder(inputCols=one_hot_in, outputCols=one_hot_out, dropLast=True,
                                handleInvalid="error").fit(current.limit(0))
            stages.append(ohe)
        stages.append(VectorAssembler(inputCols=inputs + one_hot_out, outputCol=features_col,
                                      handleInvalid="keep"))
        return stages

    def long_form(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """The vector in long form: ``(ids..., position, value)`` for numerics and set slots."""
        prepared = self.prepared(df)
        entries = [F.struct(F.lit(i).alias("position"), F.col(num_col(f)).alias("value"))
                   for i, f in enumerate(self.numeric)]
        pos = len(self.numeric)
        for f in self.categorical:
            slots = self.slots(f)
            if slots:
                index = F.expr(sql_lookup({s: str(pos + i) for i, s in enumerate(slots)}, cat_col(f)))
                entries.append(F.struct(index.alias("position"), F.lit(1.0).alias("value")))
            pos += len(slots)
        out = prepared.select(*id_cols, F.inline(F.array(*entries)))
        return out.where(F.col("position").isNotNull()).withColumn("position", F.col("position").cast("int"))


def fit_preprocessor(df: DataFrame, numeric: Sequence[str] = tuple(P.NUMERIC_FEATURES),
                     categorical: Sequence[str] = tuple(P.CATEGORICAL_FEATURES)) -> FittedPreprocessor:
    """Learn fill values, scaling and vocabularies from ``df`` (training rows only)."""
    numeric = [c for c in numeric if c in df.columns]
    categorical = [c for c in categorical if c in df.columns]
    fitted = FittedPreprocessor(list(numeric), list(categorical))
    if numeric:
        long = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in numeric])))
        med = {r["feature"]: r["m"] for r in
               exact_quantiles(long, "value", [0.5], ["feature"], names=["m"]).collect()}
        fitted.medians = {c: float(med[c]) if med.get(c) is not None else 0.0 for c in numeric}
        filled = {c: F.when(X.is_missing(F.col(c).cast("double")), F.lit(fitted.medians[c]))
                  .otherwise(F.col(c).cast("double")) for c in numeric}
        aggs = []
        for c in numeric:
            aggs += [F.avg(filled[c]).alias(f"{c}__m"), F.stddev_pop(filled[c]).alias(f"{c}__s")]
        row = df.agg(*aggs).first()
        for c in numeric:
            mean, sd = row[f"{c}__m"], row[f"{c}__s"]
            fitted.means[c] = float(mean) if mean is not None else 0.0
            fitted.scales[c] = float(sd) if sd not in (None, 0.0) and sd == sd else 1.0
    if categorical:
        long = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN)).alias("value"))
            for c in categorical]))).distinct()
        cats: dict[str, list[str]] = {c: [] for c in categorical}
        for r in long.collect():
            cats[r["feature"]].append(r["value"])
        fitted.categories = {c: sorted(v) for c, v in cats.items()}
    return fitted


def unseen_categories(fitted: FittedPreprocessor, df: DataFrame) -> DataFrame:
    """``(feature, category, n)``: values of ``df`` that the fitted rows never had; null is 'unknown'."""
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN)).alias("category"))
        for c in fitted.categorical])))
    seen = F.create_map(*[v for c in fitted.categorical
                          for v in (F.lit(c), F.array(*map(F.lit, fitted.categories[c])).cast("array<string>"))])
    counts = long.groupBy("feature", "category").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(~F.array_contains(seen[F.col("feature")], F.col("category")))


def require_known_categories(fitted: FittedPreprocessor, df: DataFrame) -> DataFrame:
    """``df`` itself, for strict encoding; fails and names a value that the fitted rows never had."""
    first = unseen_categories(fitted, df).orderBy("feature", "category").first()
    if first is not None:
        raise ValueError(f"unseen category in {first['feature']}: {first['category']!r}")
    return df


def infer_feature_roles(schema: T.StructType, exclude: Sequence[str] = (),
                        requested: Sequence[str] | None = None) -> list[tuple[str, str]]:
    """``(column, role)``: numeric types are ``numeric``, strings ``categorical``; others get none."""
    out = []
    names = set(requested) if requested is not None else None
    for f in schema.fields:
        if f.name in exclude or (names is not None and f.name not in names):
            continue
        if isinstance(f.dataType, T.NumericType):
            out.append((f.name, "numeric"))
        elif isinstance(f.dataType, T.StringType):
            out.append((f.name, "categorical"))
    return out


def category_vocabulary(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``(feature, category, position, n)``: distinct non-null values in code-point order."""
    from pyspark.sql import Window

    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("category")) for c in features])))
    counts = long.where(F.col("category").isNotNull()).groupBy("feature", "category").agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("feature").orderBy("category")
    return counts.select("feature", "category", F.row_number().over(w).cast("int").alias("position"), "n")
