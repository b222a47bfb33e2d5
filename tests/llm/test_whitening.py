"""Leading components against an eigenvalue decomposition of the whole covariance, on made-up vectors."""

from __future__ import annotations

import numpy as np

from courtline.llm import whitening


def _frame(spark, rows):
    return spark.createDataFrame([(i, [int(x) for x in row]) for i, row in enumerate(rows)], "vec_id long, vector array<long>")


def _compare(spark, rows, components):
    fitted = whitening.fit_components(_frame(spark, rows), components)
    values, axes = np.linalg.eigh(np.cov(rows.T, bias=True))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    assert fitted.count == len(rows) and (fitted.sums == rows.sum(axis=0)).all()
    np.testing.assert_allclose(fitted.variances, values, rtol=1e-11)
    np.testing.assert_allclose(np.abs((fitted.axes * axes).sum(axis=0)), 1, atol=1e-12)
    assert fitted.identity_error < 1e-9
    return fitted


def test_components_and_whitened_rows(spark):
    rng = np.random.default_rng(1)
    rows = (rng.standard_normal((700, 30)) * np.linspace(90, 20, 30)).astype(np.int64) + 1000
    fitted = _compare(spark, rows, 4)
    found = whitening.whiten(_frame(spark, rows), fitted).toPandas().sort_values(["vec_id", "component"])
    white = found["whitened"].to_numpy().reshape(-1, 4)
    np.testing.assert_allclose(white, (rows - rows.mean(axis=0)) @ fitted.axes / np.sqrt(fitted.variances), atol=1e-11)
    np.testing.assert_allclose(np.cov(white.T, bias=True), np.eye(4), atol=1e-9)
    exact = ((rows.astype(object) * 700 - rows.sum(axis=0)) ** 2).sum(axis=1)
    assert found["deviation"].tolist()[::4] == exact.tolist()


def test_nearly_equal_eigenvalues(spark):
    rng = np.random.default_rng(2)
    _compare(spark, (rng.standard_normal((400, 24)) * 100).astype(np.int64), 4)


def test_few_dimensions_and_vectors_without_variance(spark):
    rows = np.array([[0, 5, 1], [2, 5, 1], [4, 5, 1]])
    fitted = whitening.fit_components(_frame(spark, rows), 4)
    assert fitted.axes.shape == (3, 1) and np.isclose(fitted.variances[0], 8 / 3)
    same = whitening.fit_components(_frame(spark, rows[:1]), 4)
    assert whitening.whiten(_frame(spark, rows), same).count() == 0
    assert whitening.fit_components(_frame(spark, rows[:0]), 4) is None


def test_embedding_query_with_odd_rows(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in row]) for i, row in enumerate(rng.standard_normal((60, 6)))]
    odd = [(60, rows[0][1]), (None, rows[1][1]), (61, None), (62, [1.0, None] * 3), (63, [float("nan")] * 6), (64, [float("inf")] * 6), (65, [1.0])]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitening.embedding_components(spark, str(tmp_path)).toPandas()
    assert len(found) == 62 * 4 and set(found["n"]) == {60} and found["identity_error"].max() < 1e-9
    assert (found[found["vec_id"] == 0]["whitened"].tolist() == found[found["vec_id"] == 60]["whitened"].tolist())
    shares = found.groupby("component")["explained"].first().tolist()
    assert shares == sorted(shares, reverse=True) and 0 < sum(shares) < 1
    spark.createDataFrame([], "vec_id long, embedding array<double>").write.mode("overwrite").parquet(f"{tmp_path}/embeddings.parquet")
    assert whitening.embedding_components(spark, str(tmp_path)).count() == 0
