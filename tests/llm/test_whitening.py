import math
from fractions import Fraction

import numpy as np
import pytest

from checkpost.llm import whitening

RANDOM = np.random.default_rng(7)
MATRICES = {
    "many rows": RANDOM.normal(size=(4000, 48)),
    "graded": RANDOM.normal(size=(300, 40)) * np.logspace(0, -6, 40),
    "equal values": np.vstack([np.eye(16)] * 3) @ np.linalg.qr(RANDOM.normal(size=(16, 16)))[0],
    "low rank": RANDOM.normal(size=(300, 3)) @ RANDOM.normal(size=(3, 40)),
    "fewer rows than columns": RANDOM.normal(size=(5, 40)),
    "no variance": np.zeros((9, 4)),
    "one column": np.ones((7, 1)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_the_solver_finds_singular_values_and_directions(name):
    rows = MATRICES[name]
    square = np.zeros((rows.shape[1],) * 2)
    r = np.linalg.qr(rows, mode="r")
    square[: len(r)] = r
    diagonal, upper, v = whitening.bidiagonal(square)
    squares = whitening.squared_singular_values(diagonal, upper)
    reference = np.zeros(len(squares))
    values = np.linalg.svd(rows, compute_uv=False)
    reference[: len(values)] = values
    largest = max(reference[0], 1e-300)
    assert np.abs(np.sqrt(squares) - reference).max() <= 1e-13 * largest
    some = squares[squares > 1e-20 * largest**2]
    directions = v @ whitening.singular_directions(diagonal, upper, some)
    assert np.abs(directions.T @ directions - np.eye(len(some))).max(initial=0) < 1e-9
    assert np.abs(rows.T @ (rows @ directions) - directions * some).max(initial=0) <= 1e-12 * largest**2


def test_whitened_vectors_equal_a_plain_decomposition(spark):
    entries = (RANDOM.normal(size=(600, 40)) * np.linspace(3, 0.2, 40)).astype(np.float32)
    rows = [(i, [float(c) for c in row], "mine") for i, row in enumerate(entries)]
    odd = [(-1, None, ""), (-2, [None] * 40, ""), (-3, [math.nan] * 40, ""), (-4, [math.inf] * 40, ""), (-5, [1.0], ""), (-6, [], ""), (None, rows[0][1], ""), (1, rows[1][1], "")]
    embeddings = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>, n string").repartition(7)
    found = whitening.whiten(embeddings).collect()

    fitted = {**{r[0]: r[1] for r in rows}, None: rows[0][1]}
    x = np.array([[math.floor(c * 64) + 1_000_000 for c in row] for row in [*[r[1] for r in rows], rows[0][1], rows[1][1]]])
    n, centred = len(x), x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = centred @ vectors / np.sqrt(values)
    assert len(found) == n * 32 and {r.vec_id for r in found} == set(fitted)
    signs: dict = {}
    sums = [int(s) for s in x.sum(axis=0)]
    for row in found:
        at = row.vec_id if row.vec_id is not None else 600
        own = expected[at, row.component - 1]
        sign = signs.setdefault(row.component, np.sign(own * row.whitened))
        assert row.n == n and abs(row.whitened - sign * own) < 1e-8
        assert abs(row.explained - values[row.component - 1] / values.sum()) < 1e-10
        assert row.identity_error < 1e-9
        if row.component == 1:
            assert row.deviation == sum((n * int(c) - s) ** 2 for c, s in zip(x[at], sums, strict=True))


def test_deviations_beyond_a_long_stay_exact(spark):
    rows = [(i, [float(i * 10**9), 1.0 - i]) for i in range(3)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).filter("component = 1").collect()
    x = [[math.floor(64 * c) for c in row] for _, row in rows]
    means = [Fraction(sum(column), 3) for column in zip(*x, strict=True)]
    assert {r.vec_id: int(r.deviation) for r in found} == {i: sum((3 * (c - m)) ** 2 for c, m in zip(row, means, strict=True)) for i, row in enumerate(x)}


def test_tables_without_variance_have_no_components(spark):
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, []), (2, [])], [(1, None)]):
        assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0
