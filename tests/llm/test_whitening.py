"""Whitening against NumPy's own decompositions."""

import numpy as np
import pytest

from rentforge.llm import jobs
from rentforge.llm.whitening import fit_whitening, principal_directions, steps


@pytest.mark.parametrize("kind", ["plain", "graded", "equal", "low rank", "constant columns"])
@pytest.mark.parametrize("d", [1, 2, 7, 64])
def test_directions_solve_the_eigenproblem(kind, d):
    rng = np.random.default_rng(d)
    rows = rng.normal(size=(3 * d + 2, d))
    rows = {"plain": rows, "graded": rows * np.logspace(0, -6, d), "equal": np.linalg.qr(rows)[0],
            "low rank": rows[:, :1] @ rng.normal(size=(1, d)), "constant columns": rows * (np.arange(d) % 2 == 0)}[kind]
    squares, v = principal_directions(np.linalg.qr(rows, mode="r"), 4)
    want = np.linalg.svd(rows, compute_uv=False) ** 2
    assert len(squares) == min(4, (want > 1e-20 * want[0]).sum())
    assert squares == pytest.approx(want[:len(squares)], rel=1e-12)
    assert np.abs(v @ v.T - np.eye(len(v))).max() < 1e-11
    assert np.abs(v @ (rows.T @ rows) - squares[:, None] * v).max() < 1e-12 * want[0]


def test_job_equals_a_plain_eigendecomposition(spark, tmp_path):
    rng = np.random.default_rng(8)
    rows = [[float(x) for x in r] for r in rng.normal(size=(300, 6)) * [3, 1, 2, 0.5, 1, 1]]
    # Repeats, and made-up rows without a usable vector.
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    vectors = rows + rows[:40] + odd
    spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").repartition(7).write.parquet(
        str(tmp_path / "embeddings.parquet"))
    got = jobs.whitened_embeddings(spark, str(tmp_path)).toPandas().sort_values(["component", "vec_id"])
    x = np.floor(np.array(vectors[:340], dtype=np.float32).astype(float) * 256)
    fit = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * 340 and set(got.n) == {len(fit)}
    for k in range(4):
        own = got[got.component == k + 1]
        want = (x - fit.mean(axis=0)) @ directions[:, -1 - k] / np.sqrt(values[-1 - k])
        assert own.whitened.to_numpy() * np.sign(own.whitened.iloc[0] * want[0]) == pytest.approx(want, abs=1e-9)
        assert own.explained.iloc[0] == pytest.approx(values[-1 - k] / values.sum())
        assert own.deviation.tolist() == [int(v) for v in ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)]
    assert got.identity_error.max() < 1e-9


def test_without_vectors_or_deviation(spark, tmp_path):
    for name, vectors in {"empty": [], "one": [[1.0, 2.0]] * 3}.items():
        spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").write.parquet(
            str(tmp_path / name / "embeddings.parquet"))
        assert jobs.whitened_embeddings(spark, str(tmp_path / name)).count() == 0
    empty = steps(spark.createDataFrame([], "embedding array<float>"), "embedding", "s").select("s")
    assert fit_whitening(spark, empty, 4) is None


def test_many_triangles_are_merged(spark):
    rng = np.random.default_rng(2)
    rows = rng.integers(-99, 99, (500, 5))
    frame = spark.createDataFrame([([int(v) for v in r],) for r in rows], "x array<long>")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 70)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        model = fit_whitening(spark, frame, 5)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.enabled", True)
    assert model.variances == pytest.approx(np.linalg.eigvalsh(np.cov(rows.T, bias=True))[::-1])
