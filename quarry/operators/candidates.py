"""Scoring proposed weight vectors of a small network over a labelled table.

A weight search proposes many weight vectors, and each needs its loss over the
whole table. Vectors and rows are both packed into blocks on the executors; each
task runs the vectors of one block over one block of rows, and only sums leave
it. Neither weights nor rows pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_by_value

ship_by_value(__name__)

# Vectors and rows in a block.
BLOCK_VECTORS, BLOCK_ROWS = 64, 4096


@dataclass(frozen=True)
class Layout:
    """A network with one layer of tanh units, which also see a constant 1, and softmax
    outputs. Its weights are those of each input in turn, the constant last, then
    those of each unit."""
    inputs: int
    hidden: int
    classes: int

    @property
    def size(self) -> int:
        return (self.inputs + 1) * self.hidden + self.hidden * self.classes


def log_probabilities(x: np.ndarray, weights: np.ndarray, inputs: int, hidden: int, classes: int) -> np.ndarray:
    """Logarithm of the probability of each class for each row of inputs."""
    split = (inputs + 1) * hidden
    into, out = weights[:split].reshape(inputs + 1, hidden), weights[split:].reshape(hidden, classes)
    raw = np.tanh(x @ into[:-1] + into[-1]) @ out
    raw -= raw.max(axis=1, keepdims=True)
    return raw - np.log(np.exp(raw).sum(axis=1, keepdims=True))


def invalid_reason(weights: str, size: int) -> Column:
    """Why a weight vector can't be scored, null if it can."""
    return (F.when(F.col(weights).isNull(), "no weights")
            .when(F.size(weights) != size, F.format_string("%d weights in place of %d", F.size(weights), F.lit(size)))
            .when(F.exists(weights, lambda w: w.isNull()), "missing weight")
            .when(F.exists(weights, lambda w: F.isnan(w) | (F.abs(w) == float("inf"))), "weight is not finite"))


def pack_labelled(rows: DataFrame, part: str) -> DataFrame:
    """Rows (features, label, ``part``) as blocks of one part each."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for own, found in batch.groupby("part"):
                for at in range(0, len(found), BLOCK_ROWS):
                    block = found.iloc[at:at + BLOCK_ROWS]
                    yield pd.DataFrame({"part": [own], "x": [np.stack(block["features"].to_numpy()).tobytes()],
                                        "y": [block["label"].to_numpy(np.int64).tobytes()]})

    rows = rows.select("features", "label", F.col(part).cast("string").alias("part"))
    return rows.mapInPandas(pack, "part string, x binary, y binary")


def class_counts(rows: DataFrame, vectors: DataFrame, layout: Layout, part: str) -> DataFrame:
    """For each vector, part of the rows and class: the ``loss`` of its rows in all,
    their number ``actual``, how often the class was ``said``, and rightly so
    (``hits``). The likeliest class is said, ties to the smallest."""
    inputs, hidden, classes = layout.inputs, layout.hidden, layout.classes

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                y = np.frombuffer(block.y, np.int64)
                x = np.frombuffer(block.x).reshape(len(y), inputs)
                for vector in block.vectors:
                    odds = log_probabilities(x, np.asarray(vector["weights"]), inputs, hidden, classes)
                    said = odds.argmax(axis=1)
                    count = lambda of, by=None: np.bincount(of, by, minlength=classes)
                    yield pd.DataFrame({"vector_id": vector["vector_id"], "part": block.part, "class": np.arange(classes),
                                        "loss": count(y, -odds[np.arange(len(y)), y]), "actual": count(y),
                                        "said": count(said), "hits": count(y[said == y])})

    blocks = 1 + vectors.count() // BLOCK_VECTORS
    dealt = vectors.select(F.pmod(F.xxhash64("vector_id"), F.lit(blocks)).alias("block"), F.struct("vector_id", "weights").alias("v"))
    dealt = dealt.groupBy("block").agg(F.collect_list("v").alias("vectors"))
    packed = pack_labelled(rows, part).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    scored = packed.join(dealt, "block").select("part", "x", "y", "vectors").mapInPandas(
        score, "vector_id long, part string, class int, loss double, actual long, said long, hits long")
    return scored.groupBy("vector_id", "part", "class").agg(*[F.sum(c).alias(c) for c in ("loss", "actual", "said", "hits")])


def network_scores(rows: DataFrame, vectors: DataFrame, layout: Layout, part: str) -> DataFrame:
    """Mean negative log probability of the true class, ``loss``, and the plain mean of
    the classes' F1 (0 where undefined), ``f1``, of each valid vector (vector_id,
    weights) on each part of the rows (features, 0-based label)."""
    f1 = F.when(F.col("actual") + F.col("said") > 0, 2 * F.col("hits") / (F.col("actual") + F.col("said"))).otherwise(0.0)
    return class_counts(rows, vectors, layout, part).groupBy("vector_id", "part").agg(
        (F.sum("loss") / F.sum("actual")).alias("loss"), F.avg(f1).alias("f1"))
