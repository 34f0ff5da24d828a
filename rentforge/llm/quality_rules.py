"""Quality rules learned as a decision list.

Sequential covering finds one rule at a time: a conjunction of thresholds on
text measures that picks out low-quality documents. A rule is grown on one part
of the labelled rows, pruned on the other, and the rows it covers are set aside
before the next rule is sought. The list becomes one ordered Spark CASE
expression, so scoring needs no model file and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentforge.llm.measures import SHARES, with_measures
from rentforge.llm.text import labelled_sample, one_per_id

MAX_LABELLED_ROWS = 20_000


@dataclass
class Rule:
    """``feature > threshold`` or ``feature <= threshold`` tests that must all hold."""

    tests: list[tuple[str, str, float]]
    precision: float = 0.0
    covered: int = 0

    def mask(self, x: dict[str, np.ndarray]) -> np.ndarray:
        hit = np.ones(len(next(iter(x.values()))), bool)
        for name, op, threshold in self.tests:
            hit &= x[name] > threshold if op == ">" else x[name] <= threshold
        return hit

    def column(self) -> Column:
        out = F.lit(True)
        for name, op, threshold in self.tests:
            out = out & (F.col(name) > threshold if op == ">" else F.col(name) <= threshold)
        return out

    def __str__(self) -> str:
        return " and ".join(f"{n} {o} {t:.6g}" for n, o, t in self.tests)


@dataclass
class DecisionList:
    """Ordered rules for the unwanted class; a row that no rule covers is kept."""

    rules: list[Rule] = field(default_factory=list)

    def rejecting_rule(self) -> Column:
        """Number of the first rule that covers the row, from 1; null if none does."""
        out = F.lit(None).cast("int")
        for i in range(len(self.rules), 0, -1):
            out = F.when(self.rules[i - 1].column(), F.lit(i)).otherwise(out)
        return out


def grow(x: dict[str, np.ndarray], y: np.ndarray, max_tests: int, cuts: int) -> Rule:
    """Add the threshold test with the largest information gain until none helps."""
    rule, inside = Rule([]), np.ones(len(y), bool)
    for _ in range(max_tests):
        p0, n0 = y[inside].sum(), (~y[inside]).sum()
        if not p0 or not n0:
            break
        best = (1e-9, None)
        for name, values in x.items():
            v, t = values[inside], y[inside]
            edges = np.unique(np.quantile(v, np.linspace(0, 1, cuts + 1)[:-1]))
            edges = np.unique(np.concatenate([edges, np.quantile(v[t], np.linspace(0, 1, 9))]))
            bins = np.searchsorted(edges, v, side="left")
            pos = np.bincount(bins[t], minlength=len(edges) + 1).cumsum()
            neg = np.bincount(bins[~t], minlength=len(edges) + 1).cumsum()
            for op, p, n in (("<=", pos[:-1], neg[:-1]), (">", p0 - pos[:-1], n0 - neg[:-1])):
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(p > 0, p * (np.log2(p / (p + n)) - np.log2(p0 / (p0 + n0))), -1)
                i = int(gain.argmax())
                if gain[i] > best[0]:
                    # Halfway to the next value, so that unseen rows near the edge fall on their own side.
                    threshold = (v[v <= edges[i]].max(initial=edges[0]) + v[v > edges[i]].min(initial=edges[-1])) / 2
                    best = (gain[i], (name, op, float(threshold)))
        if best[1] is None:
            break
        rule.tests.append(best[1])
        inside = rule.mask(x)
    return rule


def prune(rule: Rule, x: dict[str, np.ndarray], y: np.ndarray) -> Rule:
    """Drop final tests as long as that does not lower the rule's worth on unseen rows."""
    def worth(tests):
        hit = Rule(tests).mask(x)
        p, n = y[hit].sum(), (~y[hit]).sum()
        return (p - n) / (p + n) if p + n else -1.0

    tests = rule.tests
    best = max(range(1, len(tests) + 1), key=lambda k: (worth(tests[:k]), -k), default=0)
    return Rule(tests[:best])


def learn_decision_list(x: dict[str, np.ndarray], unwanted: np.ndarray, part: np.ndarray, max_rules: int = 12,
                        max_tests: int = 4, min_precision: float = 0.9, cuts: int = 64) -> DecisionList:
    """Learn rules for the rows marked as unwanted.

    Rules grow on the rows for which ``part`` holds and are pruned on the others. Stops when the next rule is right for less than ``min_precision`` of the
    unseen rows that it covers, so doubtful documents are kept. Without rows of
    both classes the list is empty.
    """
    out = DecisionList()
    y = unwanted.astype(bool)
    left = np.ones(len(y), bool)
    for _ in range(max_rules):
        g, h = left & part, left & ~part
        if not y[g].any() or not y[h].any():
            break
        rule = grow({k: v[g] for k, v in x.items()}, y[g], max_tests, cuts)
        if not rule.tests:
            break
        rule = prune(rule, {k: v[h] for k, v in x.items()}, y[h])
        hit = rule.mask(x)
        unseen = hit & h
        rule.precision = float(y[unseen].mean()) if unseen.any() else 0.0
        rule.covered = int((hit & left).sum())
        if rule.precision < min_precision:
            break
        out.rules.append(rule)
        left &= ~hit
    return out


def fit_quality_rules(docs: DataFrame, labels: DataFrame, keep: Column | None = None,
                      max_rows: int = MAX_LABELLED_ROWS) -> DecisionList:
    """Learn the list from at most ``max_rows`` labelled documents (``labels.quality``).

    Only their measures reach the driver, a few numbers per document.
    """
    sample = with_measures(labelled_sample(docs, labels, "quality", max_rows, keep), F.col("text"))
    rows = one_per_id(sample, "label", *SHARES).toPandas()
    return learn_decision_list({c: rows[c].to_numpy(float) for c in SHARES}, rows["label"].to_numpy(float) < 0.5,
                               part=rows["draw"].to_numpy("int64") % 3 != 0)


def apply_quality_rules(docs: DataFrame, rules: DecisionList, text: Column | None = None,
                        min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Add the text measures, ``base_failed``, ``rule`` and ``kept``.

    A document fails the base check if it has fewer than ``min_words`` words or
    if more than ``max_repeat_percent`` of its words lie in repeated three-word
    windows. Otherwise the first learned rule that covers it rejects it. Null
    and empty texts have no words and fail the base check.
    """
    out = with_measures(docs, F.col("text") if text is None else text)
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (out.withColumn("base_failed", failed).withColumn("rule", rules.rejecting_rule())
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
