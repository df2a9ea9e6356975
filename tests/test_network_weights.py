"""Losses of proposed network weights against a plain forward pass."""

import math

import numpy as np
import pytest

from quarry.operators import candidates


def test_scores_equal_a_plain_forward_pass(spark, monkeypatch):
    monkeypatch.setattr(candidates, "BLOCK_VECTORS", 2)
    monkeypatch.setattr(candidates, "BLOCK_ROWS", 7)
    random, layout = np.random.default_rng(5), candidates.Layout(3, 5, 4)
    x, y, part = random.normal(size=(60, 3)), random.integers(0, 3, 60), np.where(random.random(60) < 0.3, "test", "train")
    vectors = random.normal(size=(9, layout.size))
    rows = spark.createDataFrame([(x[n].tolist(), int(y[n]), str(part[n])) for n in range(60)],
                                 "features array<double>, label int, part string").repartition(4)
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vector_id long, weights array<double>")
    got = {(r.vector_id, r.part): r for r in candidates.network_scores(rows, table, layout, "part").collect()}
    assert len(got) == 18
    for n, v in enumerate(vectors):
        for name in ("train", "test"):
            odds, true = [], y[part == name]
            for row in x[part == name]:
                hidden = [math.tanh(sum(v[5 * i + h] * value for i, value in enumerate([*row, 1.0]))) for h in range(5)]
                raw = [sum(v[20 + 4 * h + c] * hidden[h] for h in range(5)) for c in range(4)]
                odds.append([r - math.log(sum(map(math.exp, raw))) for r in raw])
            said = np.argmax(odds, axis=1)
            f1 = [2 * ((said == c) & (true == c)).sum() / max(1, (said == c).sum() + (true == c).sum()) for c in range(4)]
            assert got[n, name].loss == pytest.approx(-np.mean([o[t] for o, t in zip(odds, true)]))
            assert got[n, name].f1 == pytest.approx(np.mean(f1))


def test_invalid_vectors_have_a_reason(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0]), (3, [1.0, None]), (4, [1.0, float("nan")]), (5, None), (6, [float("inf"), 0.0])]
    table = spark.createDataFrame(rows, "vector_id long, weights array<double>")
    reasons = {r.vector_id: r.reason for r in table.select("vector_id", candidates.invalid_reason("weights", 2).alias("reason")).collect()}
    assert reasons == {1: None, 2: "1 weights in place of 2", 3: "missing weight", 4: "weight is not finite", 5: "no weights",
                       6: "weight is not finite"}
