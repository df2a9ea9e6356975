"""Comparing searches for the weights of a network that names the cover class.

The searches propose weight vectors; a vector that can't be a network is
reported with the reason and left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.candidates import Layout, invalid_reason, network_scores
from quarry.plans import terrain
from quarry.sources.tables import read_table, write_tables

LAYOUT = Layout(inputs=len(terrain.FEATURES), hidden=20, classes=7)


def checked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = read_table(spark, data_dir, "network_weights")
    return vectors.withColumn("reason", invalid_reason("weights", LAYOUT.size))


def labelled_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    held_out = F.col("cell_id") % terrain.TEST_EVERY == 0
    return terrain.terrain_standardized(spark, data_dir).select(
        "features", (F.col("cover_type") - 1).alias("label"), F.when(held_out, "test").otherwise("train").alias("part"))


def candidate_network_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss of each proposed weight vector over all terrain cells, and its rank
    among those of its search (1 is the lowest loss, ties to the smaller id). An
    invalid vector has its reason in place of both."""
    vectors = checked_vectors(spark, data_dir)
    cells = labelled_cells(spark, data_dir).withColumn("part", F.lit("all"))
    scores = network_scores(cells, vectors.where("reason is null"), LAYOUT, "part")
    place = F.row_number().over(Window.partitionBy("algorithm").orderBy(F.asc_nulls_last("loss"), "vector_id"))
    return vectors.join(scores, "vector_id", "left").select(
        "algorithm", "vector_id", F.col("loss").alias("log_loss"), F.when(F.col("loss").isNotNull(), place).alias("rank"), "reason")


def network_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best vector of each search: the one with the lowest loss on the training
    cells, with its loss and mean F1 there and on the held-out cells (every fifth
    cell_id), and its smallest, largest and mean weight. Invalid vectors are
    written to a report with their reasons."""
    vectors = checked_vectors(spark, data_dir)
    write_tables(spark, "network-search", invalid_vectors=vectors.where("reason is not null").drop("weights"))
    valid = vectors.where("reason is null")
    scores = network_scores(labelled_cells(spark, data_dir), valid, LAYOUT, "part")
    by_part = scores.groupBy("vector_id").agg(*[
        F.max(F.when(F.col("part") == part, F.col(score))).alias(f"{part}_{score}")
        for score in ("loss", "f1") for part in ("train", "test")])
    described = valid.select(
        "algorithm", "vector_id", F.array_min("weights").alias("min_weight"), F.array_max("weights").alias("max_weight"),
        (F.aggregate("weights", F.lit(0.0), lambda a, w: a + w) / F.size("weights")).alias("mean_weight"))
    described = described.join(by_part, "vector_id", "left")
    columns = ["train_loss", "test_loss", "train_f1", "test_f1", "min_weight", "max_weight", "mean_weight"]
    order = F.struct(F.col("train_loss").isNull(), "train_loss", "vector_id")
    best = described.groupBy("algorithm").agg(F.count("*").alias("vectors"),
                                              F.min_by(F.struct("vector_id", *columns), order).alias("best"))
    return best.select("algorithm", "vectors", "best.*")
