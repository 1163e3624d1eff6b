"""Tests for sparse and dense matrix algebra and vector distances."""

import math
import random
from itertools import combinations

import numpy as np
import pytest

from kgrank.operators import dense, matrix, vectors
from kgrank.operators.matrix import Shape
from kgrank.sources.tables import MATRIX_SCHEMA, SCHEMAS
from tests.comparing import assert_rows

A, B = [[2, 1], [1, 1]], [[1, 3], [1, 1]]


def cells(rows):
    return [
        (i, j, float(value))
        for i, row in enumerate(rows)
        for j, value in enumerate(row)
    ]


@pytest.fixture
def sparse(table):
    return lambda rows: table(rows, MATRIX_SCHEMA)


def test_operations_on_fully_populated_matrices(sparse):
    a, b = sparse(cells(A)), sparse(cells(B))
    assert_rows(matrix.add(a, b), cells([[3, 4], [2, 2]]))
    assert_rows(matrix.multiply(a, b), cells([[3, 7], [2, 4]]))
    assert_rows(matrix.divide(a, b), cells([[3, 5 / 3], [2, 4 / 3]]))
    assert_rows(matrix.scale(a, 2), cells([[4, 2], [2, 2]]))
    assert_rows(matrix.divide_by_scalar(a, 2), cells([[1, 0.5], [0.5, 0.5]]))
    assert_rows(matrix.transpose(b), cells([[1, 1], [3, 1]]))
    merged = cells([[0, 0, 2, 1], [0, 0, 1, 1], [1, 3, 0, 0], [1, 1, 0, 0]])
    assert_rows(matrix.merge_bipartite(a, b), [cell for cell in merged if cell[2]])


def test_add_sparse_matrices(sparse):
    a = sparse([(0, 0, 1.0), (1, 1, 2.0)])
    b = sparse([(0, 1, 5.0), (1, 1, 1.0), (1, 1, -3.0)])
    assert_rows(matrix.add(a, b), [(0, 0, 1.0), (0, 1, 5.0), (1, 1, 0.0)])
    assert_rows(matrix.add(a, b, common_only=True), [(1, 1, 0.0)])


@pytest.mark.parametrize("other", [Shape(3, 2), Shape(2, 3)])
def test_add_rejects_mismatched_shapes(sparse, other):
    a = sparse(cells(A))
    with pytest.raises(ValueError, match="shapes"):
        matrix.add(a, sparse([(other.n_rows - 1, other.n_cols - 1, 1.0)]))
    with pytest.raises(ValueError, match="shapes"):
        matrix.add(a, a, Shape(2, 2), other)


def test_multiply_validates_declared_shapes(sparse):
    a = sparse(cells(A))
    assert matrix.multiply(a, a, Shape(2, 5), Shape(5, 2)).count() == 4
    with pytest.raises(ValueError, match="shapes"):
        matrix.multiply(a, a, Shape(2, 5), Shape(2, 5))


def test_division_by_zero_follows_ieee_754(sparse):
    column = sparse([(0, 0, 1.0), (1, 0, -1.0), (2, 0, 0.0)])
    expected = [(0, 0, math.inf), (1, 0, -math.inf), (2, 0, math.nan)]
    assert_rows(matrix.divide_by_scalar(column, 0), expected)
    assert_rows(matrix.divide(column, sparse([(0, 0, 0.0), (0, 0, 2.0)])), expected)
    opposite_signs = sparse([(0, 0, 3.0), (0, 0, -1.0)])
    assert_rows(
        matrix.divide(opposite_signs, sparse([(0, 0, 0.0)])), [(0, 0, math.nan)]
    )


@pytest.mark.parametrize(
    "dividends, divisor, quotient",
    [([1e-310], 1e-310, 1.0), ([0.0], 1e-310, 0.0), ([1e308, 1e308], 1e10, 2e298)],
)
def test_extreme_values_are_divided_pairwise(sparse, dividends, divisor, quotient):
    left = sparse([(0, 0, value) for value in dividends])
    assert_rows(matrix.divide(left, sparse([(0, 0, divisor)])), [(0, 0, quotient)])


def test_multiply_with_skewed_inner_index(sparse, either_size):
    rng = np.random.default_rng(0)
    a, b = (
        rng.integers(1, 9, (30, 30)) * (rng.random((30, 30)) < 0.05) for _ in range(2)
    )
    a[:, 0], b[0, :] = 2, 3
    left, right, product = ([c for c in cells(rows) if c[2]] for rows in (a, b, a @ b))
    assert_rows(matrix.multiply(sparse(left), sparse(right)), product)


@pytest.mark.parametrize("width", [4, 100])
def test_dense_to_sparse_round_trip(table, width):
    rows = [(4, [1.0, None, 0.0, 2.5]), (9, [None, 7.0]), (11, None)]
    actual_df = dense.from_sparse(
        dense.to_sparse(table(rows, SCHEMAS["dense_rows"])), width
    )
    padding = [0.0] * (width - 4)
    assert_rows(
        actual_df,
        [(4, [1.0, 0.0, 0.0, 2.5, *padding]), (9, [0.0, 7.0, 0.0, 0.0, *padding])],
    )


def test_transpose_preserves_order_across_blocks(table):
    indices = random.Random(0).sample(range(-20_000, 20_000), 300)
    df = table([(i, [float(i), -float(i)]) for i in indices], SCHEMAS["dense_rows"])
    column = sorted(map(float, indices))
    assert_rows(dense.transpose(df), [(0, column), (1, [-value for value in column])])


def test_euclidean_distance_joins_on_index(table):
    left = table([(0, 4.0), (1, -8.0), (2, -9.0), (3, 100.0)], "i bigint, val double")
    right = table([(2, -5.0), (0, 2.0), (1, -3.0)], "i bigint, val double")
    assert vectors.euclidean_distance(left, right) == pytest.approx(math.sqrt(45))


@pytest.mark.parametrize("n_columns", [1, 3, 12])
def test_pairwise_column_distances(sparse, as_if_huge, n_columns):
    rng = random.Random(n_columns)
    columns = [
        {i: rng.random() for i in rng.sample(range(12), 3)} for _ in range(n_columns)
    ]
    expected = [
        (a, b, len(common), math.dist([x[i] for i in common], [y[i] for i in common]))
        for (a, x), (b, y) in combinations(enumerate(columns), 2)
        if (common := x.keys() & y.keys())
    ]
    entries = [
        (i, j, value) for j, column in enumerate(columns) for i, value in column.items()
    ]
    assert_rows(vectors.column_distances(sparse(entries)), expected)
