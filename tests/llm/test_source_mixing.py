"""Mixing: budgets, fitted lengths and repeatable choices."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentforge.llm import source_mixing
from rentforge.llm.source_mixing import fit_budget, mix_sources, targets


def test_targets_reshare_what_a_source_cannot_take():
    got = targets({"b": 100, "a": 10, None: 400, "": 90}, (3, 1, 2), 1.5, 2)
    # Code-point order "", a, b, null weighs 3, 1, 2, 3 of 900 words.
    assert got == pytest.approx({"": 180, "a": 20, "b": 200, None: 500})
    assert targets({}, (1,), 1.5, 2) == {} and targets({"a": 0}, (1,), 1.5, 2) == {"a": 0}


def test_fitted_sums_are_the_nearest(monkeypatch):
    rng = np.random.default_rng(4)
    for _ in range(150):
        lengths = rng.choice(np.arange(0, 40), rng.integers(1, 5), replace=False)
        counts = rng.integers(1, 4, len(lengths))
        budget = int(rng.integers(0, lengths @ counts + 1))
        taken = fit_budget(lengths, counts, budget)
        assert ((taken >= 0) & (taken <= counts)).all()
        share = np.array([c * budget // max(1, lengths @ counts) for c in counts])
        sums = [int((share + extra) @ lengths) for extra in product(*[range(c - s + 1) for c, s in zip(counts, share)])]
        assert abs(int(taken @ lengths) - budget) == min(abs(s - budget) for s in sums)


def test_a_large_budget_is_met_exactly():
    lengths, counts = np.array([1, 30, 700, 20_000]), np.array([9, 10 ** 7, 10 ** 6, 10 ** 4])
    budget = int(lengths @ counts) // 3 + 11
    assert int(fit_budget(lengths, counts, budget) @ lengths) == budget


@pytest.mark.parametrize("group_rows", [50_000, 7])
def test_mix_meets_its_targets_and_repeats(spark, documents, monkeypatch, group_rows):
    monkeypatch.setattr(source_mixing, "GROUP_ROWS", group_rows)
    rng = np.random.default_rng(1)
    # Made-up texts; every third one has five words.
    texts = [None, "", "a\tb\n"] + ["w " * (5 if i % 3 == 0 else int(rng.integers(1, 60))) for i in range(600)]
    docs = documents(texts).withColumn("source", F.when(F.col("doc_id") < 90, None).when(F.col("doc_id") < 300, "x").otherwise("y"))
    docs = docs.union(docs.where("doc_id = 12"))
    mix = lambda d: mix_sources(spark, d, (3, 1, 2), share=1.5).toPandas().sort_values(["doc_id", "taken"]).reset_index(drop=True)
    got = mix(docs)
    assert len(got) == 604 and got["size"].tolist()[:3] == [0, 0, 2]
    assert (got.taken <= 2 * got["size"]).all() and (got.taken % got["size"].clip(lower=1) == 0).all()
    for _, own in got.groupby(got.source.fillna("null")):
        assert abs(own.taken.sum() - own.target.iloc[0]) <= 1 and own["size"].sum() == own.source_size.iloc[0]
    assert got.equals(mix(docs.repartition(5)))
    assert mix_sources(spark, docs.limit(0), (1,)).count() == 0
