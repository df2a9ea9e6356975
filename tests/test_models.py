"""Model selection, clustering and recommender evaluation: brute-force
comparisons on small tables built here, and properties of the terrain and
conversion jobs on the smallest tables."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import selection


def _auc_brute(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_grouped_auc_matches_pairs(spark):
    rng = np.random.default_rng(3)
    rows = [(g, float(rng.integers(0, 5)), int(rng.integers(0, 2))) for g in ("a", "b") for _ in range(40)]
    df = spark.createDataFrame(rows, "g string, s double, y int")
    got = {r["g"]: r["auc"] for r in selection.grouped_auc(df, ["g"], "s", "y").collect()}
    for g in ("a", "b"):
        mine = [(s, y) for gg, s, y in rows if gg == g]
        assert got[g] == pytest.approx(_auc_brute([s for s, _ in mine], [y for _, y in mine]))
