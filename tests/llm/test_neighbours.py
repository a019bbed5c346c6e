"""Neighbour search against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from wayfare.llm import neighbours
from wayfare.llm.neighbours import chi_square_quantile, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.mark.parametrize("cell_rows", (400, 65_536))
def test_recall_and_scores(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(neighbours, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((1500, 16)) * rng.uniform(0.5, 2, (1500, 1))).astype(np.float32)
    vectors[200:400] = vectors[7]  # many copies
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(9000, None, ""), (9020, [0.0] * 16, ""), (9040, [float("nan")] * 16, ""), (9060, [None] + [1.0] * 15, ""), (None, [1.0] * 16, "")]
    found = {}
    for r in nearest_neighbours(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 20 == 0, k=10).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 1500, 20))
    hits = 0
    wide = vectors.astype(np.float64)
    for q, of in found.items():
        scores = (wide * wide[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:10]
        assert list(sorted(of)) == list(range(1, 11)) and all(s == scores[i] for i, s in of.values())
        hits += len({int(i) for i in best} & {i for i, _ in of.values()})
    assert hits >= 0.95 * 10 * len(found)


def test_repeated_rows_and_keys(spark):
    rows = [(0, [1.0, 0.0], "")] * 30 + [(1, [0.5, 0.0], ""), (1, [0.25, 0.0], ""), (2, [0.125, 1.0], "")]
    got = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0, k=3).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(got)] == [(1, 1, 0.5), (2, 1, 0.25), (3, 2, 0.125)]


def test_few_and_no_vectors(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [1.0, 1.0], ""), (2, [1.0, 1.0], ""), (20, [1.0], "")], SCHEMA)
    got = nearest_neighbours(rows, F.col("vec_id") % 20 == 0).collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in sorted(got)] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert nearest_neighbours(rows.where("false"), F.lit(True)).isEmpty()


def test_chi_square():
    assert abs(chi_square_quantile(0.95, 8) - 15.507) < 1e-3
