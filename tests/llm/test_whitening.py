import numpy as np
import pytest

from lakeforge.llm.spectrum import Spectrum
from lakeforge.llm.whitening import whitened_vectors

VECTORS = "vec_id long, embedding array<double>, n string"


@pytest.mark.parametrize("size, count", [(1, 5), (3, 2), (6, 60), (40, 300), (40, 12)])
def test_rank_one_updates_and_merging_give_the_scatter_matrix(size, count):
    rng = np.random.default_rng(size)
    rows = np.floor(64 * rng.standard_normal((count, size)) * rng.choice([0.05, 0.5], size)).astype(np.int64)
    rows[:, -1] = rows[:, 0]  # a direction without variance
    whole, first, second = (Spectrum.empty(size) for _ in range(3))
    for i, row in enumerate(rows):
        whole.add(row)
        (first if i % 3 else second).add(row)
    first.merge(second)
    apart = rows - rows.mean(axis=0)
    for found in (whole, first):
        assert found.count == count and (found.sums == rows.sum(axis=0)).all()
        assert np.allclose(found.vectors.T @ found.vectors, np.eye(size), atol=1e-12)
        assert np.allclose(found.vectors * found.values @ found.vectors.T, apart.T @ apart, rtol=1e-11, atol=1e-9)


def test_whitened_vectors_against_a_dense_decomposition(spark):
    rng = np.random.default_rng(1)
    table = rng.standard_normal((700, 20)) @ rng.standard_normal((20, 20)) * 0.1 + 3
    rows = [(i, v.tolist()) for i, v in enumerate(table)] + [(1000 + i, table[5].tolist()) for i in range(300)]
    odd = [(None, table[6].tolist()), (7, table[8].tolist()), (2000, None), (2001, []), (2002, [float("nan")] * 20),
           (2003, [None] + [0.5] * 19), (2004, [1.0, 2.0]), (2005, [float("-inf")] * 20), (2006, [1e300] * 20)]
    docs = spark.createDataFrame([(*r, "x") for r in rows + odd], VECTORS)
    found = whitened_vectors(docs.repartition(20), components=4).collect()
    assert len(found) == len(rows) + 2
    grid = np.unique(np.floor(64 * table).astype(np.int64) + 1_000_000, axis=0)
    n, sums = len(grid), grid.sum(axis=0)
    apart = (grid * n - sums) / n
    values, vectors = np.linalg.eigh(apart.T @ apart / n)
    own = {r["vec_id"]: r for r in found}
    x = np.floor(64 * table).astype(np.int64) + 1_000_000
    whitened = np.array([own[i]["whitened"] for i in range(len(table)) if i != 7])
    expected = (np.delete((x * n - sums) / n, 7, axis=0) @ vectors)[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    signs = np.sign((whitened * expected).sum(axis=0))
    assert np.allclose(whitened, expected * signs, atol=1e-9)
    assert own[3]["deviation"] == int(((x[3] * n - sums) ** 2).sum()) and own[3]["n"] == n
    assert np.allclose(own[3]["explained"], values[::-1][:4] / values.sum(), rtol=1e-10)
    assert own[3]["identity_error"] < 1e-10 and own[1000]["whitened"] == own[5]["whitened"]


def test_tables_with_nothing_to_fit(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert whitened_vectors(empty).count() == 0
    alike = whitened_vectors(spark.createDataFrame([(i, [0.5, 0.25], "x") for i in range(4)], VECTORS)).collect()
    assert [(r["n"], r["deviation"], r["whitened"]) for r in alike] == [(1, 0, [])] * 4
