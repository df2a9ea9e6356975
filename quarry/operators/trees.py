"""Decision trees scored at every depth, or least gain of a split, from one fit.

A Gini tree grown with maximum depth d is the depth-d truncation of the same
tree grown deeper: growth is level by level, a node's split depends only on
its rows, and every node keeps the majority class of its rows as its
prediction. So one deep fit per fold gives the predictions of all shallower
trees. The fitted tree's nodes are read from its saved table into flat arrays
and shipped with the task; rows are walked down it in NumPy
batches, recording the prediction at each depth.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_path, ship_by_value

ship_by_value(__name__)


def tree_nodes(model) -> DataFrame:
    """The nodes of a fitted tree, forest or boosted model, as a table: tree, node
    (0 is the root), left and right (-1 at leaves), feature, threshold and
    prediction. Rows with value <= threshold go left.

    The model is saved in the shared folder, where Spark writes its nodes as a
    table, so no node is asked for one by one.
    """
    spark = SparkSession.active()
    path = scratch_path(spark, "tree-nodes")
    model.save(path)
    nodes = spark.read.parquet(f"{path}/data")
    nodes = nodes.select("treeID", "nodeData.*") if "nodeData" in nodes.columns else nodes.withColumn("treeID", F.lit(0))
    return nodes.select(F.col("treeID").alias("tree"), F.col("id").alias("node"), F.col("leftChild").alias("left"),
                        F.col("rightChild").alias("right"), F.col("split.featureIndex").alias("feature"),
                        F.get("split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"), "prediction", "gain")


def flatten_trees(model) -> list[dict[str, np.ndarray]]:
    """For each tree of a model the arrays feature, threshold, left, right (-1 at
    leaves), prediction and gain, node 0 the root."""
    nodes = tree_nodes(model).toPandas().fillna({"threshold": 0.0}).sort_values(["tree", "node"])
    return [{c: own[c].to_numpy() for c in ("feature", "threshold", "left", "right", "prediction", "gain")}
            for _, own in nodes.groupby("tree")]


def flatten_tree(model) -> dict[str, np.ndarray]:
    """The arrays of a single tree."""
    return flatten_trees(model)[0]


def depth_predictions(x: np.ndarray, tree: dict, max_depth: int) -> np.ndarray:
    """(n x max_depth) predictions of the tree truncated at depths 1..max_depth."""
    n = x.shape[0]
    node = np.zeros(n, dtype=np.int64)
    out = np.empty((n, max_depth))
    rows = np.arange(n)
    for depth in range(max_depth):
        internal = tree["left"][node] >= 0
        f = np.where(internal, tree["feature"][node], 0)
        go_left = x[rows, f] <= tree["threshold"][node]
        node = np.where(internal, np.where(go_left, tree["left"][node], tree["right"][node]), node)
        out[:, depth] = tree["prediction"][node]
    return out


def gain_predictions(x: np.ndarray, tree: dict, gains: Sequence[float]) -> np.ndarray:
    """(n x gains) predictions of the tree grown with each least gain of a split: rows
    stop at the first node whose split gains less."""
    out = np.empty((len(x), len(gains)))
    for i, least in enumerate(gains):
        out[:, i] = leaf_values(x, {**tree, "left": np.where(tree["gain"] >= least, tree["left"], -1)})
    return out


def truncated_confusion(data: DataFrame, trees: Sequence[tuple], vec: str, label: str, fold_col: str,
                        predict: Callable, name: str, settings: Sequence) -> DataFrame:
    """Binary confusion counts (tp, fp, fn, n) per fold, part and setting (column
    ``name``) for ``trees = [(fold, flat_tree)]`` fitted without their fold.
    ``predict(x, tree)`` gives a column of predictions for each setting. One pass
    over the rows; each task emits its partial counts."""
    trees = list(trees)

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack([np.asarray(v, dtype=np.float64) for v in pdf[vec].to_numpy()])
            y = pdf[label].to_numpy().astype(np.float64) == 1.0
            folds = pdf[fold_col].to_numpy()
            for f, tree in trees:
                pred = predict(x, tree) == 1.0
                for part, mask in (("valid", folds == f), ("train", folds != f)):
                    if not mask.any():
                        continue
                    p, t = pred[mask], y[mask][:, None]
                    tp = (p & t).sum(axis=0)
                    fp = (p & ~t).sum(axis=0)
                    fn_ = (~p & t).sum(axis=0)
                    for i, setting in enumerate(settings):
                        a = acc.setdefault((f, part, setting), [0, 0, 0, 0])
                        a[0] += int(tp[i]); a[1] += int(fp[i]); a[2] += int(fn_[i])
                        a[3] += int(mask.sum())
        if acc:
            yield pd.DataFrame([(k[0], k[1], k[2], *v) for k, v in acc.items()],
                               columns=["fold", "part", name, "tp", "fp", "fn", "n"])

    schema = f"fold int, part string, {name} double, tp long, fp long, fn long, n long"
    parts = data.select(vec, label, fold_col).mapInPandas(fn, schema)
    return parts.groupBy("fold", "part", name).sum("tp", "fp", "fn", "n").toDF(
        "fold", "part", name, "tp", "fp", "fn", "n")


def leaf_values(x: np.ndarray, tree: dict) -> np.ndarray:
    """Value of the leaf each row reaches."""
    node = np.zeros(x.shape[0], dtype=np.int64)
    rows = np.arange(x.shape[0])
    while True:
        internal = tree["left"][node] >= 0
        if not internal.any():
            return tree["prediction"][node]
        f = np.where(internal, tree["feature"][node], 0)
        go_left = x[rows, f] <= tree["threshold"][node]
        node = np.where(internal, np.where(go_left, tree["left"][node], tree["right"][node]), node)


def staged_confusion(data: DataFrame, models: Sequence[tuple], vec: str, label: str, fold_col: str,
                     rounds: Sequence[int]) -> DataFrame:
    """Binary confusion counts per (fold, part, rounds) of boosted models cut
    to their first ``rounds`` trees: the margin is the weighted sum of the
    first trees and class 1 is predicted when it is positive. ``models`` holds
    (fold, trees, weights) fitted without the fold."""
    models = list(models)
    rounds = sorted(rounds)

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack([np.asarray(v, dtype=np.float64) for v in pdf[vec].to_numpy()])
            y = pdf[label].to_numpy().astype(np.float64) == 1.0
            folds = pdf[fold_col].to_numpy()
            for f, tree_list, weights in models:
                use = min(len(tree_list), rounds[-1])
                margins = np.cumsum(np.stack([weights[t] * leaf_values(x, tree_list[t]) for t in range(use)],
                                             axis=1), axis=1)
                for part, mask in (("valid", folds == f), ("train", folds != f)):
                    if not mask.any():
                        continue
                    t = y[mask]
                    for m in rounds:
                        p = margins[mask, min(m, use) - 1] > 0
                        a = acc.setdefault((f, part, m), [0, 0, 0, 0])
                        a[0] += int((p & t).sum()); a[1] += int((p & ~t).sum()); a[2] += int((~p & t).sum())
                        a[3] += int(mask.sum())
        if acc:
            yield pd.DataFrame([(k[0], k[1], k[2], *v) for k, v in acc.items()],
                               columns=["fold", "part", "rounds", "tp", "fp", "fn", "n"])

    schema = "fold int, part string, rounds int, tp long, fp long, fn long, n long"
    parts = data.select(vec, label, fold_col).mapInPandas(fn, schema)
    return parts.groupBy("fold", "part", "rounds").sum("tp", "fp", "fn", "n").toDF(
        "fold", "part", "rounds", "tp", "fp", "fn", "n")


def setting_predictions(x: np.ndarray, grown: Sequence[dict]) -> np.ndarray:
    """(n x trees) predictions, one column for each setting's own tree."""
    return np.stack([leaf_values(x, tree) for tree in grown], axis=1)


def boosted_predictions(x: np.ndarray, models: Sequence[list[dict]]) -> np.ndarray:
    """(n x models) predictions of boosted models: 1 where the sum of a model's trees is
    positive."""
    return np.stack([sum(leaf_values(x, tree) for tree in model) > 0 for model in models], axis=1).astype(np.float64)


def with_prediction(rows: DataFrame, features: str, label: str, predict: Callable) -> DataFrame:
    """``label`` and ``prediction`` of each row, the last column that ``predict`` gives."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                x = np.stack(pdf["features"].to_numpy())
                yield pd.DataFrame({"label": pdf["label"], "prediction": predict(x)[:, -1]})

    rows = rows.select(F.col(features).alias("features"), F.col(label).cast("double").alias("label"))
    return rows.mapInPandas(run, "label double, prediction double")
