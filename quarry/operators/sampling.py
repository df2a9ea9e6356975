"""Seeded, partition-independent sampling and splitting.

Every draw orders rows by :func:`quarry.functions.columns.seeded_hash` of their
key, so the same seed picks the same rows however the data is partitioned.
Exact-size draws of a fraction use a distributed rank: rows are bucketed by the
leading bits of their hash, bucket sizes are counted (a table of groups x
buckets), their running offsets are broadcast back, and a ``row_number`` within
each (group, bucket) completes the rank. No window is ever partitioned by a
low-cardinality label alone, so a class holding most rows still spreads over
many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import seeded_hash

HASH_BITS = 60
# Broadcast a key list only when it is known to be at most this long.
BROADCAST_KEYS = 2_000_000


def with_hash(df: DataFrame, key: str | Sequence[str], seed, name: str = "__h") -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    return df.withColumn(name, seeded_hash(seed, *keys))


def hashed_rank(df: DataFrame, hash_col: str, tie: Sequence[str], by: Sequence[str] = (),
                bucket_bits: int = 12, name: str = "__rank") -> DataFrame:
    """Exact 1-based rank of each row within ``by`` ordered by (hash, tie...)."""
    by = list(by)
    bucket = F.shiftrightunsigned(F.col(hash_col), HASH_BITS - bucket_bits).cast("int")
    b = df.withColumn("__bucket", bucket)
    sizes = b.groupBy(*by, "__bucket").agg(F.count(F.lit(1)).alias("__size"))
    # groups x 2^bucket_bits rows at most: small enough to order in one partition
    # per group and to broadcast.
    w = Window.partitionBy(*by).orderBy("__bucket") if by else Window.orderBy("__bucket")
    offsets = sizes.select(*by, "__bucket",
                           (F.sum("__size").over(w) - F.col("__size")).alias("__offset"))
    joined = b.join(F.broadcast(offsets), by + ["__bucket"])
    wr = Window.partitionBy(*by, "__bucket").orderBy(F.col(hash_col), *[F.col(t) for t in tie])
    return (joined.withColumn(name, F.col("__offset") + F.row_number().over(wr))
            .drop("__bucket", "__offset"))


def sample_keys(df: DataFrame, key: str, n: int, seed) -> DataFrame:
    """Exactly ``min(n, distinct keys)`` distinct non-null keys, uniformly at
    random for ``seed``. A top-n over the seeded hash (per-task top-n, then a
    merge of at most n rows per task)."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    return (with_hash(keys, key, seed).orderBy("__h", key).limit(n).select(key))


def restrict_to_keys(df: DataFrame, keys: DataFrame, on: str | Sequence[str],
                     max_keys: int | None = None) -> DataFrame:
    """Semi join to a key list; broadcast only when its size is known to be small."""
    if max_keys is not None and max_keys <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    return df.join(keys, on, "left_semi")


def sample_entities(df: DataFrame, key: str, n: int, seed) -> DataFrame:
    """All rows of ``min(n, distinct keys)`` randomly chosen keys."""
    return restrict_to_keys(df, sample_keys(df, key, n, seed), key, max_keys=n)


def largest_remainder(counts: dict, total_pick: int) -> dict:
    """Split ``total_pick`` among groups in proportion to ``counts``: floors first,
    then one more to the largest remainders (ties by group order)."""
    n = sum(counts.values())
    if n == 0:
        return {g: 0 for g in counts}
    exact = {g: total_pick * c / n for g, c in counts.items()}
    quota = {g: int(math.floor(v)) for g, v in exact.items()}
    left = total_pick - sum(quota.values())
    order = sorted(counts, key=lambda g: (-(exact[g] - quota[g]), str(g)))
    for g in order[:left]:
        quota[g] += 1
    return quota


def train_test_split(df: DataFrame, id_col: str, test_size: float, seed,
                     stratify: str | None = None, name: str = "is_test") -> DataFrame:
    """Tag rows ``is_test``: exactly ``ceil(test_size * N)`` test rows, shared
    among classes by largest remainder, uniform within each class."""
    by = [stratify] if stratify else []
    counts = {(r[stratify] if stratify else None): r["n"]
              for r in df.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    quota = largest_remainder(counts, int(math.ceil(test_size * total - 1e-9)))
    ranked = hashed_rank(with_hash(df, id_col, seed), "__h", [id_col], by)
    if stratify:
        q = df.sparkSession.createDataFrame(
            [(k, int(v)) for k, v in quota.items()],
            f"{stratify} {df.schema[stratify].dataType.simpleString()}, __quota bigint")
        ranked = ranked.join(F.broadcast(q), stratify)
    else:
        ranked = ranked.withColumn("__quota", F.lit(quota[None]))
    return ranked.withColumn(name, F.col("__rank") <= F.col("__quota")).drop("__h", "__rank", "__quota")


def assign_folds(df: DataFrame, id_col: str, k: int, seed, stratify: str | None = None,
                 name: str = "fold") -> DataFrame:
    """Fold number 0..k-1; with ``stratify``, each class is dealt round-robin in
    hash order so every fold gets its share of each class."""
    by = [stratify] if stratify else []
    ranked = hashed_rank(with_hash(df, id_col, seed), "__h", [id_col], by)
    return ranked.withColumn(name, ((F.col("__rank") - 1) % k).cast("int")).drop("__h", "__rank")


def sample_fraction(df: DataFrame, fraction: float, keys: Sequence[str], seed) -> DataFrame:
    """Exactly ``fraction`` of the rows, to the nearest whole number, each with the
    same chance. The rows drawn depend only on the seed and on their ``keys``."""
    drawn = math.floor(fraction * df.count() + 0.5)
    hashed = df.withColumn("__h", seeded_hash(seed, *[F.col(k).cast("string") for k in keys]))
    return hashed_rank(hashed, "__h", list(keys)).where(F.col("__rank") <= drawn).drop("__h", "__rank")


def mask_pairs(df: DataFrame, keys: Sequence[str], pct: float, seed, name: str = "held_out") -> DataFrame:
    """Flag exactly ``ceil(pct * rows)`` rows, chosen uniformly by the seeded hash
    of ``keys``."""
    total = df.count()
    pick = int(math.ceil(pct * total - 1e-9))
    h = df.withColumn("__h", seeded_hash(seed, *keys))
    ranked = hashed_rank(h, "__h", list(keys))
    return ranked.withColumn(name, F.col("__rank") <= F.lit(pick)).drop("__h", "__rank")


def uniform(seed, *keys) -> F.Column:
    """A seeded uniform draw in [0, 1) per key: the 60-bit seeded hash scaled
    down, the same for a key however the rows are partitioned."""
    return seeded_hash(seed, *keys).cast("double") / F.lit(float(2 ** HASH_BITS))
