"""Terrain cells: labels, standardisation, label agreement, projections,
nearest-neighbour classification, ROC and cluster sweeps.

Distinct cells are the unit everywhere (a cell delivered twice is an exact
copy). Standardisation and projections learn only moments on the executors;
pairwise work (neighbours, silhouette) uses the blocked exact operators.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import metrics, pairs, reduce, sampling, selection
from quarry.session import scratch_path
from quarry.sources.tables import read_table, write_tables

MEASUREMENTS = ["elevation", "aspect", "slope", "horizontal_distance_to_hydrology",
                "vertical_distance_to_hydrology", "horizontal_distance_to_roadways", "hillshade_9am",
                "hillshade_noon", "hillshade_3pm", "horizontal_distance_to_fire_points"]
FEATURES = MEASUREMENTS + [f"wilderness_area{i}" for i in range(1, 5)] + [f"soil_type{i}" for i in range(1, 41)]
POSITIVE_COVERS = (4, 5)
PCA_SCORES = 10
RECON_KS = [1, 2, 3, 4] + list(range(5, 33, 3))
KNN_K = 5
TEST_EVERY = 5
SAMPLE_FRACTION, SAMPLE_SEED = 0.1, 29


def distinct_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "terrain").select("cell_id", *FEATURES, "cover_type").distinct()


def terrain_fraction_sample(spark: SparkSession, data_dir: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """A random tenth of the cells with their raw features, for trying out clusterings."""
    cells = distinct_cells(spark, data_dir).select("cell_id", F.array(*FEATURES).alias("features"), "cover_type")
    return sampling.sample_fraction(cells, SAMPLE_FRACTION, ["cell_id"], seed)


def cover_binary_label(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = read_table(spark, data_dir, "terrain").select("cell_id", "cover_type").distinct()
    return cells.select("cell_id", "cover_type",
                        F.when(F.col("cover_type").isin(*POSITIVE_COVERS), 1).otherwise(0).alias("label"))


def terrain_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = cover_binary_label(spark, data_dir)
    long = lab.select(F.lit("cover_type").alias("target"), F.col("cover_type").alias("class")).unionByName(
        lab.select(F.lit("label").alias("target"), F.col("label").alias("class")))
    counts = long.groupBy("target", "class").agg(F.count(F.lit(1)).alias("n"))
    total = lab.agg(F.count(F.lit(1)).alias("cells"))
    return metrics.with_scalars(counts, total).select("target", "class", "n",
                                                     (F.col("n") / F.col("cells")).alias("share"))


def standardize_cells(cells: DataFrame) -> DataFrame:
    """(x - mean) / population deviation per feature over the given cells; a
    constant feature gives 0. One aggregation learns all 2 x 54 moments."""
    stats = cells.agg(*[F.avg(c).alias(f"m_{c}") for c in FEATURES],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES]).collect()[0]
    parts = []
    for c in FEATURES:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        parts.append(F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s))
    return cells.select("cell_id", F.array(*parts).alias("features"), "cover_type")


def terrain_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize_cells(distinct_cells(spark, data_dir))


def wilderness_index() -> F.Column:
    idx = F.lit(0)
    for i in range(4, 0, -1):
        idx = F.when(F.col(f"wilderness_area{i}") == 1, F.lit(i)).otherwise(idx)
    return idx


def label_agreement_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = distinct_cells(spark, data_dir).select("cover_type", wilderness_index().alias("area"))
    return metrics.agreement_frame(spark, metrics.agreement_scores(metrics.contingency(cells, "cover_type", "area")))


def terrain_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette per cover class and overall (cover_type null), plain
    Euclidean distance, computed with blocked exact distance sums."""
    std = terrain_standardized(spark, data_dir).cache()
    n = std.count()
    sums = pairs.blocked_class_distance_sums(std, "cell_id", "features", "cover_type", n_rows=n).cache()
    own = sums.where(F.col("cover_type") == F.col("other_cover_type")).select(
        "cell_id", "cover_type", F.col("count").alias("n_own"), F.col("dist_sum").alias("d_own"))
    other = sums.where((F.col("cover_type") != F.col("other_cover_type")) & (F.col("count") > 0)).groupBy(
        "cell_id").agg(F.min(F.col("dist_sum") / F.col("count")).alias("b"))
    s = own.join(other, "cell_id", "left").select(
        "cell_id", "cover_type",
        F.when(F.col("n_own") == 0, F.lit(0.0)).otherwise(F.col("d_own") / F.col("n_own")).alias("a"), "b", "n_own")
    s = s.withColumn("s", F.when((F.col("n_own") == 0) | F.col("b").isNull(), F.lit(0.0))
                     .when(F.greatest("a", "b") == 0, F.lit(0.0))
                     .otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b"))).cache()
    per = s.groupBy("cover_type").agg(F.count(F.lit(1)).alias("cells"), F.avg("s").alias("silhouette"))
    overall = s.agg(F.lit(None).cast("int").alias("cover_type"), F.count(F.lit(1)).alias("cells"),
                    F.avg("s").alias("silhouette"))
    return per.unionByName(overall)


def pca_parts(spark: SparkSession, data_dir: str):
    std = terrain_standardized(spark, data_dir).cache()
    m = reduce.moments(std, "features", len(FEATURES))
    return std, m, reduce.fit_pca(m)


def terrain_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, model = pca_parts(spark, data_dir)
    return spark.createDataFrame(reduce.explained_variance(model),
                                 "component int, variance double, share double, cumulative double")


def terrain_pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    std, _, model = pca_parts(spark, data_dir)
    return std.select("cell_id", reduce.whitened_scores("features", model, PCA_SCORES).alias("scores"))


def pca_reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    _, m, model = pca_parts(spark, data_dir)
    return spark.createDataFrame([(k, reduce.reconstruction_error(m, model, k)) for k in RECON_KS],
                                 "k int, error double")


def terrain_label_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = read_table(spark, data_dir, "terrain").select("cell_id", "cover_type").distinct()
    classes = sorted(r[0] for r in cells.select("cover_type").distinct().collect())
    arr = F.array(*[F.lit(c) for c in classes])
    return cells.select("cell_id", "cover_type",
                        F.transform(arr, lambda c: F.when(c == F.col("cover_type"), 1.0).otherwise(0.0))
                        .alias("onehot"))


def knn_predictions(std: DataFrame, k: int = KNN_K, test_every: int = TEST_EVERY) -> DataFrame:
    """k nearest training cells of each test cell (distance ties by smaller
    cell id) and the majority cover class among them (ties to the smaller
    class)."""
    test = std.where(F.col("cell_id") % test_every == 0)
    train = std.where(F.col("cell_id") % test_every != 0).withColumnRenamed("cover_type", "neighbour_cover")
    nl, nr = test.count(), train.count()
    near = pairs.blocked_top_k(test.select("cell_id", "features"), train.select(
        F.col("cell_id").alias("train_id"), "features", "neighbour_cover"), "cell_id", "train_id", "features", k,
        metric="euclidean", carry=("neighbour_cover",), n_left=nl, n_right=nr)
    votes = near.groupBy("cell_id", "neighbour_cover").agg(F.count(F.lit(1)).alias("votes"))
    best = votes.groupBy("cell_id").agg(
        F.max(F.struct("votes", (-F.col("neighbour_cover")).alias("neg"))).alias("__b")).select(
        "cell_id", (-F.col("__b.neg")).alias("prediction"))
    return test.select("cell_id", "cover_type").join(best, "cell_id", "left").select(
        "cell_id", "cover_type", F.col("prediction").cast("int").alias("prediction"))


def cover_knn_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return knn_predictions(terrain_standardized(spark, data_dir).cache())


def classification_report_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(cover_knn_holdout(spark, data_dir), "cover_type", "prediction")


def binary_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = distinct_cells(spark, data_dir).select(
        "elevation", F.when(F.col("cover_type").isin(*POSITIVE_COVERS), 1).otherwise(0).alias("label"))
    return metrics.roc_curve(cells, "elevation", "label")


def export_projected_features(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[str, str]:
    """Write whitened scores as headerless CSV (cell_id first) and the labels
    as a second CSV keyed by cell_id."""
    scores = terrain_pca_scores(spark, data_dir)
    feat_path, label_path = os.path.join(out_dir, "features"), os.path.join(out_dir, "labels")
    scores.select("cell_id", *[F.col("scores")[i].alias(f"s{i}") for i in range(PCA_SCORES)]).write.mode(
        "overwrite").option("header", False).csv(feat_path)
    cover_binary_label(spark, data_dir).select("cell_id", "cover_type").write.mode("overwrite").option(
        "header", True).csv(label_path)
    return feat_path, label_path


def read_projected_features(spark: SparkSession, feat_path: str, label_path: str, width: int = PCA_SCORES):
    schema = ", ".join(["cell_id bigint"] + [f"s{i} double" for i in range(width)])
    feats = spark.read.schema(schema).option("header", False).csv(feat_path)
    labels = spark.read.schema("cell_id bigint, cover_type int").option("header", True).csv(label_path)
    return feats.join(labels, "cell_id").select(
        "cell_id", F.array(*[F.col(f"s{i}") for i in range(width)]).alias("scores"), "cover_type")


def projected_feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "projected_features")
    return read_projected_features(spark, *export_projected_features(spark, data_dir, out))


RP_WIDTHS = [2, 5, 10, 20]
RP_SEED = 0


def terrain_random_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse random projections of the standardized features at several
    widths: one row per (cell, width)."""
    std = terrain_standardized(spark, data_dir)
    d = len(FEATURES)
    per = [std.select("cell_id", F.lit(k).alias("width"),
                      reduce.random_projection_scores("features", d, k, RP_SEED + k).alias("features"), "cover_type")
           for k in RP_WIDTHS]
    out = per[0]
    for p in per[1:]:
        out = out.unionByName(p)
    return out


FA_FACTORS = 10


def terrain_factor_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadings and noise variance per feature."""
    std = terrain_standardized(spark, data_dir).cache()
    m = reduce.moments(std, "features", len(FEATURES))
    fa = reduce.fit_factor_analysis(m, FA_FACTORS)
    rows = [(FEATURES[i], [float(x) for x in fa.loadings[i]], float(fa.noise[i])) for i in range(len(FEATURES))]
    return spark.createDataFrame(rows, "feature string, loadings array<double>, noise double")


SCORE_FACTORS, SCORE_ROUNDS = len(FEATURES), 5


def terrain_factor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected factors of each cell under a factor model with as many factors as
    features, those of largest variance first; factors that explain nothing are 0."""
    std = terrain_standardized(spark, data_dir).cache()
    m = reduce.moments(std, "features", len(FEATURES))
    return std.select("cell_id", reduce.project_batches("features", factor_directions(m), m.mean).alias("scores"))


def factor_directions(m: reduce.Moments) -> np.ndarray:
    """Feature weights of the factors, one column each, by falling variance."""
    weights = reduce.factor_weights(reduce.fit_factor_analysis(m, SCORE_FACTORS, max_iter=SCORE_ROUNDS))
    variance = np.diag(weights.T @ m.cov_pop @ weights)
    return np.where(variance > 1e-9, weights, 0.0)[:, np.argsort(-variance, kind="stable")]


def independent_components(spark: SparkSession, data_dir: str):
    """Standardized cells, their mean, and the feature weights and kurtosis of their
    independent components: one for each direction in which the features vary, most
    peaked weights first, the largest weight of each positive."""
    std, m, model = pca_parts(spark, data_dir)
    k = reduce.varying_directions(model)
    white = reduce.whitening(model, k)
    scores = std.select(reduce.project_batches("features", white, m.mean).alias("z"))
    weights = reduce.fit_ica(scores, "z", k, seed=0) @ white.T
    weights *= np.sign(weights[np.arange(k), np.abs(weights).argmax(axis=1)])[:, None]
    kurtosis = np.array([reduce.excess_kurtosis_corrected(w) for w in weights])
    order = np.argsort(-kurtosis, kind="stable")
    return std, m.mean, weights[order], kurtosis[order]


PROJECTIONS = ["pca", "ica", "random", "factor"]


def projections(spark: SparkSession, data_dir: str, width: int,
                methods: list[str] = PROJECTIONS) -> tuple[DataFrame, dict[str, np.ndarray]]:
    """Standardized cells, and for each method the feature weights of its ``width``
    leading outputs, one column each. Independent components come by falling
    kurtosis."""
    std, m, model = pca_parts(spark, data_dir)
    learn = {"pca": lambda: reduce.whitening(model, width),
             "ica": lambda: independent_components(spark, data_dir)[2].T,
             "random": lambda: reduce.sparse_projection_matrix(len(FEATURES), width, RP_SEED),
             "factor": lambda: factor_directions(m)}
    return std, {method: learn[method]()[:, :width] for method in methods}


def component_table(spark: SparkSession, weights: np.ndarray, kurtosis: np.ndarray) -> DataFrame:
    return spark.createDataFrame([(i + 1, float(x), w.tolist()) for i, (x, w) in enumerate(zip(kurtosis, weights))],
                                 "rank int, kurtosis double, weights array<double>")


def terrain_ica_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature weights of the independent components, by falling kurtosis."""
    _, _, weights, kurtosis = independent_components(spark, data_dir)
    return component_table(spark, weights, kurtosis)


def terrain_ica_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent components of each cell. The table of their weights and kurtosis is
    written beside."""
    std, mean, weights, kurtosis = independent_components(spark, data_dir)
    write_tables(spark, "terrain_components", components=component_table(spark, weights, kurtosis))
    return std.select("cell_id", reduce.project_batches("features", weights.T, mean).alias("scores"))


RECON_ROUNDS = 20


def ica_reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of rebuilding the cells from k independent components. They only turn the
    k leading principal directions, so a few rounds of fitting are enough."""
    std, m, model = pca_parts(spark, data_dir)

    def error(k: int) -> tuple[int, float]:
        width = min(k, reduce.varying_directions(model))
        white = reduce.whitening(model, width)
        scores = std.select(reduce.project_batches("features", white, m.mean).alias("z"))
        unmix = reduce.fit_ica(scores, "z", width, seed=0, max_iter=RECON_ROUNDS) @ white.T
        return k, reduce.rebuilding_error(m, np.linalg.pinv(unmix) @ unmix)

    return spark.createDataFrame(selection.run_parallel(error, RECON_KS), "k int, error double")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_CELLS = f"(SELECT DISTINCT cell_id, {', '.join(FEATURES)}, cover_type FROM terrain)"

COVER_BINARY_LABEL_SQL = """
SELECT cell_id, cover_type, CASE WHEN cover_type IN (4, 5) THEN 1 ELSE 0 END AS label
FROM (SELECT DISTINCT cell_id, cover_type FROM terrain)
"""

TERRAIN_CLASS_BALANCE_SQL = f"""
WITH l AS ({COVER_BINARY_LABEL_SQL}),
u AS (SELECT 'cover_type' AS target, cover_type AS class FROM l UNION ALL SELECT 'label', label FROM l)
SELECT target, class, CAST(count(*) AS BIGINT) AS n, count(*) / (SELECT count(*) FROM l) AS share
FROM u GROUP BY target, class
"""

TERRAIN_STANDARDIZED_SQL = f"""
SELECT cell_id, [{', '.join(
    f"CASE WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END"
    for c in FEATURES)}] AS features, cover_type
FROM {_CELLS}
"""

TERRAIN_LABEL_INDICATORS_SQL = """
WITH c AS (SELECT DISTINCT cell_id, cover_type FROM terrain),
k AS (SELECT list(DISTINCT cover_type ORDER BY cover_type) AS classes FROM c)
SELECT cell_id, cover_type, list_transform(classes, lambda x: CASE WHEN x = cover_type THEN 1.0 ELSE 0.0 END) AS onehot
FROM c, k
"""

COVER_KNN_HOLDOUT_SQL = f"""
WITH s AS ({TERRAIN_STANDARDIZED_SQL}),
te AS (SELECT * FROM s WHERE cell_id % {TEST_EVERY} = 0),
tr AS (SELECT * FROM s WHERE cell_id % {TEST_EVERY} <> 0),
d AS (SELECT te.cell_id, te.cover_type, tr.cell_id AS tid, tr.cover_type AS nc,
             round(sqrt(list_sum(list_transform(list_zip(te.features, tr.features), lambda p: (p[1] - p[2]) * (p[1] - p[2])))), 12) AS dist
      FROM te, tr),
r AS (SELECT *, row_number() OVER (PARTITION BY cell_id ORDER BY dist, tid) AS rk FROM d),
v AS (SELECT cell_id, cover_type, nc, count(*) AS votes FROM r WHERE rk <= {KNN_K} GROUP BY ALL)
SELECT cell_id, cover_type, CAST(arg_max(nc, (votes, -nc)) AS INTEGER) AS prediction FROM v GROUP BY cell_id, cover_type
"""

BINARY_ROC_CURVE_SQL = f"""
WITH c AS (SELECT CAST(elevation AS DOUBLE) AS score, CASE WHEN cover_type IN (4, 5) THEN 1 ELSE 0 END AS label
           FROM {_CELLS}),
g AS (SELECT score, sum(label) AS pos, sum(1 - label) AS neg FROM c GROUP BY score),
r AS (SELECT score, pos, neg, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
             sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM g)
SELECT score, CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr,
  CASE WHEN P > 0 AND N > 0 THEN sum((neg / N) * ((tp - pos / 2.0) / P)) OVER () END AS auc
FROM r
"""
