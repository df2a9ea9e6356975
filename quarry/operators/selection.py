"""Model selection on Spark: fold fits, grouped scores, curves and feature
elimination.

Every fit is a distributed ``pyspark.ml`` fit over one cached and folded input. Sweeps over settings and folds submit their fits from a few
driver threads (each fit is itself a set of Spark jobs), and each thread
scores its model right away: grouped aggregations reduce the predictions to
confusion counts, per-score counts or log-loss sums, and only those numbers
reach the driver.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators import sampling

# Fits in flight at once; each is a distributed job, so a few suffice to keep
# the executors busy when single fits are small.
FIT_THREADS = 8
# Ranges of scores that are ranked apart.
SCORE_BUCKETS = 1024


def run_parallel(fn: Callable, items: Sequence, threads: int = FIT_THREADS) -> list:
    """``[fn(x) for x in items]`` with up to ``threads`` calls in flight."""
    if threads <= 1 or len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(threads, len(items))) as pool:
        return list(pool.map(fn, items))


def as_vectors(df: DataFrame, features: str = "features", out: str = "fv") -> DataFrame:
    """Array column to the ML vector type, at the estimator boundary only."""
    return df.withColumn(out, array_to_vector(F.col(features)))


def folded(df: DataFrame, id_col: str, k: int, seed, stratify: str | None = None,
           fold_col: str = "fold") -> DataFrame:
    """Rows tagged with a stratified fold 0..k-1 (exact shares, hash order),
    cached because every fit of a sweep reads it."""
    return sampling.assign_folds(df, id_col, k, seed, stratify=stratify, name=fold_col).cache()


def fit_timed(estimator, data: DataFrame, params: dict | None = None):
    start = time.perf_counter()
    model = estimator.copy(params or {}).fit(data)
    return model, time.perf_counter() - start


def fold_fits(estimator, data: DataFrame, k: int, settings: Sequence[dict] = ({},),
              fold_col: str = "fold", threads: int = FIT_THREADS,
              train_filter: Callable[[DataFrame, int], DataFrame] | None = None) -> list[tuple]:
    """One fit per (setting, fold) on the rows outside the fold:
    ``[(setting_index, fold, model, seconds)]``. ``train_filter`` may cut the
    training part further (learning curves)."""
    tasks = [(i, f) for i in range(len(settings)) for f in range(k)]

    def one(task):
        i, f = task
        train = data.where(F.col(fold_col) != f)
        if train_filter is not None:
            train = train_filter(train, i)
        model, secs = fit_timed(estimator, train, settings[i])
        return i, f, model, secs

    return run_parallel(one, tasks, threads)


def positive_probability(prob_col: str = "probability", index: int = 1):
    return vector_to_array(F.col(prob_col))[index]


# ---------------------------------------------------------------------------
# Grouped scores.

def binary_scores(pred: DataFrame, by: Sequence[str], label: str = "label",
                  prediction: str = "prediction") -> DataFrame:
    """Per group: F1, precision and recall of class 1, and accuracy (0 when
    undefined)."""
    y, p = F.col(label) == 1, F.col(prediction) == 1
    c = pred.groupBy(*by).agg(
        F.sum((y & p).cast("long")).alias("tp"), F.sum((~y & p).cast("long")).alias("fp"),
        F.sum((y & ~p).cast("long")).alias("fn"), F.count(F.lit(1)).alias("n"),
        F.sum((F.col(label) == F.col(prediction)).cast("long")).alias("ok"))
    return c.select(
        *by,
        F.when(2 * F.col("tp") + F.col("fp") + F.col("fn") > 0,
               2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + F.col("fn"))).otherwise(0.0).alias("f1"),
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(0.0)
        .alias("precision"),
        F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).otherwise(0.0)
        .alias("recall"),
        (F.col("ok") / F.col("n")).alias("accuracy"))


def macro_f1_scores(pred: DataFrame, by: Sequence[str], label: str = "label",
                    prediction: str = "prediction") -> DataFrame:
    """Per group: unweighted mean over classes (seen as label or prediction)
    of each class's F1, and accuracy."""
    by = list(by)
    conf = pred.groupBy(*by, F.col(label).alias("__y"), F.col(prediction).alias("__p")).agg(
        F.count(F.lit(1)).alias("n"))
    support = conf.groupBy(*by, F.col("__y").alias("c")).agg(F.sum("n").alias("support"))
    predicted = conf.groupBy(*by, F.col("__p").alias("c")).agg(F.sum("n").alias("predicted"))
    correct = conf.where(F.col("__y") == F.col("__p")).groupBy(*by, F.col("__y").alias("c")).agg(
        F.sum("n").alias("correct"))
    per = (support.join(predicted, by + ["c"], "full").join(correct, by + ["c"], "left")
           .select(*by, *[F.coalesce(F.col(x), F.lit(0)).alias(x) for x in ("support", "predicted", "correct")]))
    f1 = F.when(F.col("support") + F.col("predicted") > 0,
                2 * F.col("correct") / (F.col("support") + F.col("predicted"))).otherwise(0.0)
    return per.groupBy(*by).agg(F.avg(f1).alias("macro_f1"),
                                (F.sum("correct") / F.sum("support")).alias("accuracy"))


def grouped_auc(scored: DataFrame, by: Sequence[str], score: str, label: str) -> DataFrame:
    """ROC AUC per group by exact rank sums: ties count half, and groups with one
    class only are left out.

    Scores are dealt to SCORE_BUCKETS ranges, so no task orders all scores of a
    group; what lies in lower ranges is added from their totals.
    """
    by, s = list(by), F.col(score).cast("double")
    # Rises with the score over all numbers, so equal scores share a range and order is kept.
    place = F.floor(SCORE_BUCKETS / 2 * F.signum(s) * (1 - 1 / (1 + F.abs(s))))
    positive = F.col(label).cast("long")
    counts = scored.groupBy(*by, place.alias("__b"), s.alias("__s")).agg(
        F.sum(positive).alias("pos"), F.sum(1 - positive).alias("neg"))
    lower = Window.partitionBy(*by, "__b").orderBy("__s").rowsBetween(Window.unboundedPreceding, -1)
    inside = counts.withColumn("below", F.coalesce(F.sum("neg").over(lower), F.lit(0)))
    ranges = inside.groupBy(*by, "__b").agg(
        F.sum(F.col("pos") * (F.col("below") + 0.5 * F.col("neg"))).alias("u"), F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"))
    before = Window.partitionBy(*(by or [F.lit(0)])).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("below", F.coalesce(F.sum("neg").over(before), F.lit(0)))
    per = ranges.groupBy(*by).agg(F.sum(F.col("u") + F.col("pos") * F.col("below")).alias("u"),
                                  F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return per.where((F.col("P") > 0) & (F.col("N") > 0)).select(
        *by, (F.col("u") / (F.col("P") * F.col("N"))).alias("auc"))


def multiclass_auc(scored: DataFrame, by: Sequence[str], prob: str, label: str,
                   n_classes: int) -> DataFrame:
    """Macro one-vs-rest AUC per group from a probability vector column and a
    0-based class label; classes absent from a group are left out of its mean."""
    by = list(by)
    probs = scored.select(*by, F.col(label).cast("int").alias("__y"),
                          F.posexplode(vector_to_array(F.col(prob))).alias("__c", "__p"))
    probs = probs.where(F.col("__c") < n_classes).withColumn("__is", (F.col("__y") == F.col("__c")).cast("int"))
    per = grouped_auc(probs, by + ["__c"], "__p", "__is")
    return per.groupBy(*by).agg(F.avg("auc").alias("auc"))


def grouped_log_loss(scored: DataFrame, by: Sequence[str], prob: str, label: str,
                     eps: float = 1e-15) -> DataFrame:
    """Mean negative log probability of the true (0-based) class per group."""
    p_true = F.element_at(vector_to_array(F.col(prob)), F.col(label).cast("int") + 1)
    return scored.groupBy(*by).agg(F.avg(-F.log(F.greatest(p_true, F.lit(eps)))).alias("log_loss"))


def binary_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                   score: str | None = None) -> dict:
    """F1, precision, recall and accuracy of one scored table, plus ROC AUC of
    ``score`` when given (None with one class). Two small aggregations."""
    scored = scored.cache()
    out = binary_scores(scored, [], label, prediction).first().asDict()
    if score is not None:
        r = grouped_auc(scored, [], score, label).collect()
        out["auc"] = float(r[0]["auc"]) if r else None
    scored.unpersist()
    return out


def multiclass_metrics(scored: DataFrame, label: str, prob: str, n_classes: int,
                       prediction: str = "prediction") -> dict:
    """Macro-F1, accuracy, log loss and macro one-vs-rest AUC of one scored
    table."""
    scored = scored.cache()
    out = macro_f1_scores(scored, [], label, prediction).first().asDict()
    out["log_loss"] = grouped_log_loss(scored, [], prob, label).first()["log_loss"]
    r = multiclass_auc(scored, [], prob, label, n_classes).collect()
    out["auc"] = float(r[0]["auc"]) if r and r[0]["auc"] is not None else None
    scored.unpersist()
    return out


def fold_summary(values: Sequence[float]) -> tuple[float | None, float | None]:
    """Mean and population deviation of per-fold values (None ignored)."""
    v = [x for x in values if x is not None]
    if not v:
        return None, None
    m = sum(v) / len(v)
    return m, math.sqrt(sum((x - m) ** 2 for x in v) / len(v))


def f1_from_counts() -> "F.Column":
    return F.when(2 * F.col("tp") + F.col("fp") + F.col("fn") > 0,
                  2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + F.col("fn"))).otherwise(0.0)


def nested_prefix(fractions: Sequence[float], seed, id_col: str) -> Callable[[DataFrame, int], DataFrame]:
    """Training-part filter for learning curves: setting i keeps the first
    ``ceil(fractions[i] * n)`` rows of the training part in seeded-hash order,
    so smaller subsets nest in larger ones and sizes are exact."""
    def keep(train: DataFrame, i: int) -> DataFrame:
        n = train.count()
        m = int(math.ceil(fractions[i] * n - 1e-9))
        ranked = sampling.hashed_rank(sampling.with_hash(train, id_col, seed), "__h", [id_col])
        return ranked.where(F.col("__rank") <= F.lit(m)).drop("__h", "__rank")
    return keep


def learning_curve(estimator, data: DataFrame, k: int, fractions: Sequence[float], seed, id_col: str,
                   label: str = "label", fold_col: str = "fold", threads: int = FIT_THREADS) -> list[dict]:
    """Binary F1 on the training subset and on the held-out fold (mean and
    population deviation over folds) for nested subsets of each training fold:
    ``[{fraction, train_rows, train, train_sd, valid, valid_sd}]``. Each fit is
    scored in its own thread right after fitting."""
    cut = nested_prefix(fractions, seed, id_col)
    tasks = [(i, f) for i in range(len(fractions)) for f in range(k)]

    def one(task):
        i, f = task
        train = cut(data.where(F.col(fold_col) != f), i).cache()
        model, _ = fit_timed(estimator, train)
        tr = binary_metrics(model.transform(train).select(label, "prediction"), label)["f1"]
        va = binary_metrics(model.transform(data.where(F.col(fold_col) == f)).select(label, "prediction"), label)["f1"]
        rows = train.count()
        train.unpersist()
        return i, f, rows, tr, va

    got = run_parallel(one, tasks, threads)
    out = []
    for i, frac in enumerate(fractions):
        mine = [g for g in got if g[0] == i]
        tr, tr_sd = fold_summary([g[3] for g in mine])
        va, va_sd = fold_summary([g[4] for g in mine])
        out.append({"fraction": float(frac), "train_rows": sum(g[2] for g in mine) / len(mine), "train": tr,
                    "train_sd": tr_sd, "valid": va, "valid_sd": va_sd})
    return out


def cross_val_predict(estimator, data: DataFrame, k: int, keep: Sequence[str], fold_col: str = "fold",
                      threads: int = FIT_THREADS) -> DataFrame:
    """Out-of-fold predictions: each row scored by the model fitted without its
    fold."""
    fits = fold_fits(estimator, data, k, fold_col=fold_col, threads=threads)
    out = None
    for _, f, model, _ in fits:
        p = model.transform(data.where(F.col(fold_col) == f)).select(*keep)
        out = p if out is None else out.unionByName(p)
    return out


def recursive_elimination(fit_weights: Callable[[DataFrame, list[int]], tuple],
                          score: Callable[[object, DataFrame, list[int]], float],
                          data: DataFrame, n_features: int, k: int, step: int = 2,
                          fold_col: str = "fold", threads: int = FIT_THREADS):
    """Recursive feature elimination with cross-validation. On each fold, fit on
    the kept features, score the held-out fold, then drop the ``step`` kept
    features with the smallest absolute weight (ties to the lower index), down
    to one feature. The best count has the highest mean validation score (ties
    to fewer features). The same elimination on all rows, run alongside the
    folds, passes through every count of the folds' path, so its kept set at
    the best count is the answer. ``fit_weights(train, kept) -> (model,
    weights)`` and ``score(model, valid, kept) -> float`` close over the
    estimator. Returns the curve [(count, mean, deviation)], the best count
    and the kept feature indexes."""
    def eliminate(train: DataFrame, valid: DataFrame | None):
        kept = list(range(n_features))
        trace = []
        while True:
            model, w = fit_weights(train, kept)
            trace.append((len(kept), score(model, valid, kept) if valid is not None else list(kept)))
            if len(kept) <= 1:
                return trace
            drop = min(step, len(kept) - 1)
            order = sorted(range(len(kept)), key=lambda j: (abs(w[j]), j))
            gone = {kept[j] for j in order[:drop]}
            kept = [f for f in kept if f not in gone]

    def one(f):
        if f < 0:
            return eliminate(data, None)
        return eliminate(data.where(F.col(fold_col) != f), data.where(F.col(fold_col) == f))

    traces = run_parallel(one, [-1, *range(k)], threads)
    path = dict(traces[0])
    by_count: dict = {}
    for trace in traces[1:]:
        for n, s in trace:
            by_count.setdefault(n, []).append(s)
    curve = []
    for n, v in sorted(by_count.items()):
        m = sum(v) / len(v)
        curve.append((n, m, math.sqrt(sum((x - m) ** 2 for x in v) / len(v))))
    best = max(curve, key=lambda r: (r[1], -r[0]))[0]
    return curve, best, path[best]
