"""Exact search for the vectors with the highest inner products.

The search follows the three phases of the uniform threshold algorithm. The
components of the vectors form a few lists, each with partial scores. First,
every block of vectors gives each query the best of each list, with exact
scores; the k-th best score found so is a safe cutoff, as the result can't be
worse. Second, the cutoff goes back to all blocks: a vector that reaches it has
a partial score of at least its even share in some list, so the others are
passed over. Third, the exact scores of the remaining vectors are worked out
and the best are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import ship_by_value
from quarry.sources.tables import read_table

ship_by_value(__name__)

# Lists that the components are dealt to, and vectors and queries in a block.
LISTS = 4
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 1024
# The searched vectors' own scale: components are floor(SCALE * x).
SCALE = 256
RESULTS, EVERY = 5, 50

FOUND = "query_id long, vec_id long, score long"


def whole_components(vector: str) -> Column:
    """Components as whole numbers, null where one is null or not finite."""
    values = F.transform(vector, lambda x: x.cast("double"))
    odd = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(F.col(vector).isNotNull() & ~odd, F.transform(values, lambda x: F.floor(SCALE * x).cast("double")))


def as_blocks(vectors: DataFrame, most: int) -> DataFrame:
    """Rows (id, components) packed into rows of at most ``most`` ids and their
    components, both as bytes, within each partition."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, most):
                part = batch.slice(at, most)
                ids = part.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
                values = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array([ids.tobytes()], type=pa.binary()),
                                                  pa.array([values.tobytes()], type=pa.binary())],
                                                 names=["ids", "components"])

    return vectors.mapInArrow(pack, "ids binary, components binary")


def best_places(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 cutoffs: np.ndarray | None, k: int) -> list[tuple[int, int, int]]:
    """(query, vector, score) of a block's best vectors for each query. Without
    cutoffs they come from the best of each list, else from all vectors whose
    partial score reaches an even share of the cutoff in some list."""
    lists = [slice(n, None, LISTS) for n in range(min(LISTS, vectors.shape[1]))]
    partial = np.stack([queries[:, own] @ vectors[:, own].T for own in lists])
    found = []
    for q, query_id in enumerate(query_ids.tolist()):
        if cutoffs is None:
            chosen = np.unique(np.concatenate([np.argpartition(-p[q], min(k, len(ids) - 1))[:k + 1] for p in partial]))
        else:
            chosen = np.flatnonzero((partial[:, q] >= cutoffs[q] / len(lists)).any(axis=0))
        chosen = chosen[ids[chosen] != query_id]
        scores = partial[:, q, chosen].sum(axis=0)
        if cutoffs is not None:
            chosen, scores = chosen[scores >= cutoffs[q]], scores[scores >= cutoffs[q]]
        found += [(query_id, int(ids[chosen[p]]), int(scores[p])) for p in best_places(scores, ids[chosen], k)]
    return found


def search_blocks(blocks: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The best vectors of each block for each query. ``queries`` has a row for each
    block of queries: part, and arrays of query_id, query and maybe cutoff."""
    cut = "cutoff" in queries.columns

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                row = {name: batch.column(name)[n] for name in batch.schema.names}
                ids = np.frombuffer(row["ids"].as_py(), dtype=np.int64)
                vectors = np.frombuffer(row["components"].as_py(), dtype=np.float64).reshape(len(ids), -1)
                query_ids = row["query_id"].values.to_numpy(zero_copy_only=False)
                asked = row["query"].values.flatten().to_numpy(zero_copy_only=False).reshape(len(query_ids), -1)
                cutoffs = row["cutoff"].values.to_numpy(zero_copy_only=False) if cut else None
                found = search_block(ids, vectors, query_ids, asked, cutoffs, k)
                yield pa.RecordBatch.from_arrays([pa.array(c, type=pa.int64()) for c in zip(*found)] if found else
                                                 [pa.array([], type=pa.int64())] * 3, names=["query_id", "vec_id", "score"])

    return blocks.join(queries, "part").drop("part").mapInArrow(search, FOUND)


def top_vectors(vectors: DataFrame, asked: Column, k: int, vec_id: str = "vec_id",
                vector: str = "embedding") -> DataFrame:
    """For each row where ``asked`` holds, the k other rows with the highest inner
    product of whole components: query_id, rank from 1, vec_id and score. Ties
    go to the smaller id; with fewer other rows, all are returned.

    Vectors that are null or hold null or non-finite components take no part.
    All vectors must have one length. Queries are searched for in blocks, so
    each task holds one block of queries and one of vectors.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), whole_components(vector).alias("components"),
                          F.coalesce(asked, F.lit(False)).alias("asked"))
    rows = rows.where("components is not null and size(components) > 0")
    parts = 1 + rows.where("asked").count() // BLOCK_QUERIES
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    queries = rows.where("asked").select("id", "components", part.alias("part"))
    blocks = as_blocks(rows.select("id", "components"), BLOCK_VECTORS)
    blocks = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1).cast("int"))))

    def packed(queries: DataFrame, *more: str) -> DataFrame:
        columns = {"query_id": "id", "query": "components"} | {c: c for c in more}
        together = queries.groupBy("part").agg(F.collect_list(F.struct(*[F.col(c).alias(n) for n, c in columns.items()]))
                                               .alias("queries"))
        return together.select("part", *[F.col(f"queries.{n}").alias(n) for n in columns])

    first = search_blocks(blocks, packed(queries), k)
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    place = F.row_number().over(by_score)
    cutoffs = first.withColumn("rank", place).where(F.col("rank") == k).select(F.col("query_id").alias("id"),
                                                                              F.col("score").cast("double").alias("cutoff"))
    queries = queries.join(cutoffs, "id", "left").fillna(float("-inf"), ["cutoff"])
    found = search_blocks(blocks, packed(queries, "cutoff"), k)
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all the others."""
    return top_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % EVERY == 0, RESULTS)
