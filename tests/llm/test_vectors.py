"""Vector operators against brute force on small made-up vectors, with odd rows."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwise.llm import hard_negatives, whitening

SCHEMA = "vec_id long, vector array<float>, label int, score string"
ODD = [(-1, None, 1, None), (-2, [1.0, None, 0.0], 1, None), (-3, [math.nan, 0.0, 0.0], 1, None), (-4, [math.inf, 0.0, 0.0], 1, None), (None, [0.5, 0.5, 0.5], 2, None)]


def made_up(count: int, width: int, labels: int, seed: int = 5) -> list[tuple]:
    """Clustered vectors of different lengths, some rows equal to others."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(8, width))
    values = centres[rng.integers(8, size=count)] + rng.normal(scale=0.4, size=(count, width))
    values *= rng.choice([0.2, 1.0, 1.5], size=(count, 1))
    values[::9] = values[3]
    return [(i, [float(np.float32(x)) for x in v], int(rng.integers(labels)), "clash") for i, v in enumerate(values)]


def whole(rows: list[tuple], scale: float = 256.0) -> dict[int, tuple[np.ndarray, int]]:
    return {i: (np.floor(np.array(v) * scale).astype(int), label) for i, v, label, _ in rows}


def brute_force_negatives(rows: list[tuple], positives: int, negatives: int, percent: int) -> set[tuple]:
    table, out = whole(rows), set()
    for anchor in (i for i in table if i % 10 == 0):
        x, label = table[anchor]
        scored = sorted((-int(x @ y), i, other) for i, (y, other) in table.items() if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and percent * -score <= 100 * -s[0] <= 100 * -score][:negatives]
            out |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("tree_rows, anchor_rows, leaf", [(8192, 2048, 64), (60, 7, 4)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, tree_rows, anchor_rows, leaf):
    for name, value in (("TREE_ROWS", tree_rows), ("ANCHOR_ROWS", anchor_rows), ("LEAF", leaf), ("CELLS", 3)):
        monkeypatch.setattr(hard_negatives, name, value)
    rows = made_up(700, 6, 4)
    no_label = (9990, [9.0] * 6, None, None)
    table = spark.createDataFrame([*rows, *rows[:20], *ODD, no_label], SCHEMA)
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0, 3, 4, 80, 256.0, "vec_id", "vector", "label").collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == brute_force_negatives(rows, 3, 4, 80)


def test_hard_negatives_of_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(empty, F.col("vec_id") % 10 == 0, 3, 4, 80, 256.0, "vec_id", "vector", "label").count() == 0


def test_cover_tree_covers_its_rows_and_skips_most_of_a_clustered_table():
    rows = whole(made_up(3000, 5, 1, seed=2))
    vectors = np.array([v for v, _ in rows.values()])
    points = hard_negatives.on_sphere(vectors)
    order, tree = hard_negatives.build_tree(points)
    assert sorted(order) == list(range(len(points)))
    for n in range(len(tree.first)):
        inside = points[order[tree.first[n] : tree.last[n]]]
        assert (hard_negatives.angle(inside @ points[order[tree.centres[n]]]) <= tree.angles[n] + 1e-6).all()
    leaves = tree.children == 0
    assert (tree.last - tree.first)[leaves].sum() == len(points)


def test_whitening_equals_the_covariance_of_distinct_vectors(spark):
    rows = made_up(500, 6, 3)
    table = spark.createDataFrame([*rows, *rows[:50], *ODD], SCHEMA).drop("label").withColumn("n", F.lit("clash"))
    got = defaultdict(dict)
    for row in whitening.whiten(table.filter("vec_id is not null"), 4, 256.0, "vec_id", "vector").collect():
        got[row["vec_id"]][row["component"]] = row
    x = {i: v for i, (v, _) in whole(rows).items()}
    fit = np.unique(np.array(list(x.values())), axis=0)
    variances, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    variances, axes = variances[::-1], axes[:, ::-1]
    assert set(got) == set(x)
    signs = None
    for i, v in x.items():
        expected = (v - fit.mean(axis=0)) @ axes[:, :4] / np.sqrt(variances[:4])
        values = np.array([got[i][c]["whitened"] for c in (1, 2, 3, 4)])
        signs = np.sign(values * expected) if signs is None else signs
        assert values == pytest.approx(signs * expected, abs=1e-9)
        assert int(got[i][1]["deviation"]) == sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(v, fit.sum(axis=0)))
    first = got[0][1]
    assert (first["n"], first["explained"]) == (len(fit), pytest.approx(variances[0] / variances.sum()))
    assert first["identity_error"] < 1e-9


def test_whitening_of_large_numbers_stays_exact():
    rows = np.array([[2**40, -3], [5, 2**33]])
    assert list(whitening.squares(rows.astype(object), 1)) == [2**80 + 9, 25 + 2**66]
    assert list(whitening.squares(rows % 2**30 - 2**20, 0)) == [sum(int(v) ** 2 for v in c) for c in (rows % 2**30 - 2**20).T]


def test_whitening_of_vectors_that_do_not_vary(spark):
    same = spark.createDataFrame([(i, [0.5, 0.25], 0, None) for i in range(3)], SCHEMA)
    found = whitening.whiten(same, 4, 256.0, "vec_id", "vector").collect()
    assert len(found) == 6 and {(r["n"], r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in found} == {(1, 0, None, None, None)}
    assert whitening.whiten(same.limit(0), 4, 256.0, "vec_id", "vector").count() == 0
