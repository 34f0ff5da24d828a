"""Quality classifier: a generalised additive model with pairwise interactions.

Every text measure is cut into bins and gets one lookup table of log-odds. The
tables grow by cyclic boosting: round after round, each measure in turn fits a
shallow tree to what the model still gets wrong. Then pairs of measures with the
largest remaining gain get two-way tables in the same way. A score is the sum of
the tables' entries for a document's bins.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentforge.llm.measures import COUNTS, SHARES, measure_table, with_measures
from rentforge.llm.text import labelled_sample, one_per_id, with_text_columns

MAX_LABELLED_ROWS = 20_000


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class AdditiveModel:
    """Bin edges per feature, one table per feature and one per chosen pair."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, x[:, i], side="left") for i, e in enumerate(self.edges)]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        out = np.full(len(x), self.base)
        for i, table in enumerate(self.tables):
            out += table[b[i]]
        for (i, j), table in self.pairs.items():
            out += table[b[i], b[j]]
        return out

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.log_odds(x))


def newton(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Regularised leaf value of summed gradients and curvatures."""
    return g / (h + 1.0)


def shallow_tree(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """Step function over ordered bins: the best splits of summed gradients, down to ``depth``."""
    if depth and len(g) > 1:
        gl, hl = g.cumsum()[:-1], h.cumsum()[:-1]
        gain = gl**2 / (hl + 1) + (g.sum() - gl)**2 / (h.sum() - hl + 1)
        i = int(gain.argmax()) + 1
        if gain[i - 1] > g.sum()**2 / (h.sum() + 1) + 1e-12:
            return np.concatenate([shallow_tree(g[:i], h[:i], depth - 1), shallow_tree(g[i:], h[i:], depth - 1)])
    return np.full(len(g), newton(g.sum(), h.sum()))


def quadrant_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """One cut along each of two features; returns the gain and the two-way table."""
    gc, hc = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)
    total_g, total_h = gc[-1, -1], hc[-1, -1]
    parts = [(gc[:-1, :-1], hc[:-1, :-1]),
             (gc[:-1, -1:] - gc[:-1, :-1], hc[:-1, -1:] - hc[:-1, :-1]),
             (gc[-1:, :-1] - gc[:-1, :-1], hc[-1:, :-1] - hc[:-1, :-1])]
    parts.append((total_g - sum(p[0] for p in parts), total_h - sum(p[1] for p in parts)))
    gain = sum(a**2 / (b + 1) for a, b in parts)
    if not gain.size:
        return 0.0, np.zeros_like(g)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    a, b, c, d = (newton(p[0][i, j], p[1][i, j]) for p in parts)
    table = np.full_like(g, d)
    table[:i + 1, :j + 1], table[:i + 1, j + 1:], table[i + 1:, :j + 1] = a, b, c
    return float(gain[i, j] - total_g**2 / (total_h + 1)), table


def fit_additive_model(x: np.ndarray, y: np.ndarray, rounds: int = 120, rate: float = 0.2,
                       max_bins: int = 32, n_pairs: int = 6, depth: int = 2) -> AdditiveModel:
    """Boost the lookup tables on rows ``x`` with 0/1 labels ``y``.

    Without rows every score is one half; with one class all scores lean to it.
    """
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, max_bins + 1)[1:-1])) if len(c) else np.zeros(0)
             for c in x.T]
    prior = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(edges, float(np.log(prior / (1 - prior))), [np.zeros(len(e) + 1) for e in edges], {})
    if not len(y):
        return model
    bins, z = model.bins(x), np.full(len(y), model.base)
    for _ in range(rounds):
        for i, b in enumerate(bins):
            p = sigmoid(z)
            n = len(edges[i]) + 1
            step = rate * shallow_tree(np.bincount(b, y - p, n), np.bincount(b, p * (1 - p), n), depth)
            model.tables[i] += step
            z += step[b]

    def sums(i, j, p):
        shape = (len(edges[i]) + 1, len(edges[j]) + 1)
        flat = bins[i] * shape[1] + bins[j]
        return (flat, np.bincount(flat, y - p, shape[0] * shape[1]).reshape(shape),
                np.bincount(flat, p * (1 - p), shape[0] * shape[1]).reshape(shape))

    p = sigmoid(z)
    gains = {(i, j): quadrant_tree(*sums(i, j, p)[1:])[0] for i, j in combinations(range(x.shape[1]), 2)}
    chosen = sorted(gains, key=gains.get, reverse=True)[:n_pairs]
    model.pairs = {(i, j): np.zeros((len(edges[i]) + 1, len(edges[j]) + 1)) for i, j in chosen}
    for _ in range(rounds // 4):
        for i, j in chosen:
            flat, g, h = sums(i, j, sigmoid(z))
            step = rate * quadrant_tree(g, h)[1]
            model.pairs[i, j] += step
            z += step.ravel()[flat]
    return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, keep: Column | None = None,
                      max_rows: int = MAX_LABELLED_ROWS) -> AdditiveModel:
    """Fit on the measures of at most ``max_rows`` labelled documents (``labels.quality``)."""
    sample = with_measures(labelled_sample(docs, labels, "quality", max_rows, keep), F.col("text"))
    rows = one_per_id(sample, "label", *SHARES).toPandas()
    return fit_additive_model(rows[SHARES].to_numpy(float), (rows["label"].to_numpy(float) > 0.5).astype(float))


def score_quality(docs: DataFrame, model: AdditiveModel, text: Column | None = None,
                  score_col: str = "score") -> DataFrame:
    """Add the probability that a document is of good quality, from its whole text.

    Null and empty texts are scored like any other, with all measures at zero.
    """
    schema = T.StructType([T.StructField(score_col, T.DoubleType())])
    return with_text_columns(docs, F.col("text") if text is None else text, schema,
                             lambda texts: [model.score(measure_table(texts)[:, len(COUNTS):])])
