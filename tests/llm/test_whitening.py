"""Whitening against numpy's own eigenvectors, with odd vectors among the rows."""

import numpy as np
import pytest

from consultlake.llm.jobs import whitened_vectors
from consultlake.llm.whitening import eigenvectors_in, fit_whitening, intervals, negative_eigenvalues, whiten


@pytest.mark.parametrize("matrix, wanted", [
    (np.cov(np.random.default_rng(1).normal(size=(64, 300))), 32),
    (np.diag([1.0] * 40 + [0.0] * 24), 32),  # all components equal
    (np.diag(2.0 ** -np.arange(50)), 20),
    (np.ones((5, 5)), 5),
    (np.zeros((4, 4)), 4),
])
def test_contour_integrals_miss_no_component(matrix, wanted):
    values, vectors = np.linalg.eigh(matrix)
    shift = 0.37 * values[-1] + 0.01
    assert negative_eigenvalues(matrix - shift * np.eye(len(matrix))) == (values < shift).sum()
    parts = intervals(matrix, wanted)
    found = np.hstack([eigenvectors_in(matrix, *p) for p in parts] or [np.zeros((len(matrix), 0))])
    largest = values[::-1][:wanted]
    largest = largest[largest > 1e-9]
    got = np.sort(np.einsum("ij,ij->j", found, matrix @ found))[::-1][:wanted]
    np.testing.assert_allclose(got[:len(largest)], largest, rtol=1e-12)
    np.testing.assert_allclose(found.T @ found, np.eye(found.shape[1]), atol=1e-10)


def test_scores_match_the_eigenvectors_of_numpy(spark, scratch_dir):
    rng = np.random.default_rng(5)
    sound = (rng.normal(size=(300, 40)) * np.linspace(0.2, 3, 40) + 5).astype(np.float32)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(sound)] + [(7, sound[7].tolist(), None), (None, sound[8].tolist(), None)]
    odd = [(900, None, ""), (901, [None] * 40, ""), (902, [float("nan")] * 40, ""), (903, [float("-inf")] * 40, "")]
    schema = "vec_id long, embedding array<float>, component string"
    spark.createDataFrame(rows + odd, schema).write.parquet(f"{scratch_dir}/embeddings.parquet")
    got = whitened_vectors(spark, scratch_dir).toPandas()
    x = np.floor(64 * np.array([r[1] for r in rows])).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    assert len(got) == n * 32 and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    centred = x - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:32], axes[:, ::-1][:, :32]
    want = centred @ axes / np.sqrt(values)
    for i in (0, 7, 299):
        mine = got[got["vec_id"] == i]
        assert set(mine["deviation"]) == {int(((n * x[i] - total) ** 2).sum())}
        np.testing.assert_allclose(np.abs(mine.sort_values("component")["whitened"].to_numpy()[:32 if i != 7 else 1]),
                                   np.abs(want[i][:32 if i != 7 else 1]), atol=1e-7)
    shares = got.groupby("component")["explained"].first().to_numpy()
    np.testing.assert_allclose(shares, values / np.trace(centred.T @ centred / n), rtol=1e-9)


def test_fractions_and_tables_without_variance(spark):
    frame = spark.createDataFrame([(1, [0.5, 1.0]), (2, [1.5, 1.0]), (3, [1.0, 1.0])], "id int, v array<double>")
    rows = whiten(frame, fit_whitening(frame, "v"), "v", ["id"]).collect()
    assert {(r.id, r.component, round(abs(r.whitened), 6), r.explained) for r in rows} == {
        (1, 1, 1.224745, 1.0), (2, 1, 1.224745, 1.0), (3, 1, 0.0, 1.0)}
    same = frame.where("id = 1")
    assert whiten(same, fit_whitening(same, "v"), "v", ["id"]).count() == 0
    none = frame.limit(0)
    assert fit_whitening(none, "v") is None and whiten(none, None, "v", ["id"]).count() == 0
