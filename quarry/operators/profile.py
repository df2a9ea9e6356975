"""Profiling aggregates: null profile, numeric summary, level counts,
percentiles, histograms and activity statistics.

Each operator is one or two aggregations; wide profiles are computed in a single
pass over the table and reshaped with ``unpivot`` rather than one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, floor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Parts that a range of values is counted in.
RANGE_PARTS = 1024


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: type name, non-null count and percent missing, in one pass."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(cols)])
    types = {c: df.schema[c].dataType.simpleString() for c in cols}
    long = counts.unpivot("__rows", [f"n{i}" for i in range(len(cols))], "slot", "non_null")
    names = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(f"n{i}"), F.lit(c))])
    tmap = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(types[c]))])
    return (long.withColumn("column", names[F.col("slot")])
            .select("column", F.element_at(tmap, F.col("column")).alias("type"),
                    F.col("non_null").cast("bigint").alias("non_null"),
                    F.try_divide(100.0 * (F.col("__rows") - F.col("non_null")),
                                 F.col("__rows")).alias("pct_missing")))


def order_statistics(values: DataFrame, wanted: Sequence[tuple[str, int]]) -> dict[tuple[str, int], float]:
    """For each wanted (column, place) the value at that place, from 0, among the
    column's sorted values. ``values`` has rows (column, value) without nulls; NaN
    sorts last.

    Each pass counts the values in equal parts of the range that still holds a
    place, for all of them at once, and goes on with one part. Ranges end at real
    values, so they shrink until one value is left, and no task sorts or keeps a
    column's values.
    """
    spark = values.sparkSession
    ends = {r["column"]: (r["lo"], r["hi"]) for r in
            values.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi")).collect()}
    open_ranges = {(column, place): (*ends[column], place) for column, place in wanted}
    found = {}
    half = lambda a, b: F.col(a) / 2 - F.col(b) / 2  # the whole difference may overflow
    share = F.nanvl(F.coalesce(F.try_divide(half("value", "lo"), half("hi", "lo")), F.lit(0.0)), F.lit(0.0))
    part = (F.when(F.col("value") == F.col("lo"), -1).when(F.col("value") == F.col("hi"), RANGE_PARTS)
            .otherwise(F.least(F.floor(share * RANGE_PARTS), F.lit(RANGE_PARTS - 1))))
    while open_ranges:
        ranges = spark.createDataFrame([(*key, lo, hi) for key, (lo, hi, _) in open_ranges.items()],
                                       "column string, place long, lo double, hi double")
        counted = (values.join(F.broadcast(ranges), "column").where("value between lo and hi")
                   .groupBy("column", "place", part.alias("part"))
                   .agg(F.count("*").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")))
        parts = {}
        for r in counted.collect():
            parts.setdefault((r["column"], r["place"]), []).append((r["part"], r["n"], r["lo"], r["hi"]))
        left = {}
        for key, (_, _, before) in open_ranges.items():
            for _, n, lo, hi in sorted(parts[key], key=lambda p: p[0]):
                if before < n:
                    break
                before -= n
            if lo == hi or lo != lo:
                found[key] = lo
            else:
                left[key] = (lo, hi, before)
        open_ranges = left
    return found


def numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles (linear interpolation
    at p * (n - 1)) and max of each column over its non-null values.

    The columns are unpivoted into (column, value), so one grouped aggregation
    covers all of them, and so does each pass that narrows the quartiles down."""
    long = (df.select([F.col(c).cast("double").alias(c) for c in cols])
            .unpivot([], list(cols), "column", "value")
            .where(F.col("value").isNotNull()))
    moments = {r["column"]: r for r in long.groupBy("column").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"), F.max("value").alias("max")).collect()}
    places = {(c, p): p * (r["n"] - 1) for c, r in moments.items() for p in (0.25, 0.5, 0.75)}
    at = order_statistics(long, sorted({(c, end) for (c, _), x in places.items() for end in (floor(x), ceil(x))}))

    def quartile(column: str, p: float) -> float:
        place = places[column, p]
        low, high = at[column, floor(place)], at[column, ceil(place)]
        return low if low == high else (ceil(place) - place) * low + (place - floor(place)) * high

    rows = []
    for c in cols:
        r = moments.get(c)
        rows.append((c, r["n"], r["mean"], r["sd"] if r["n"] >= 2 else None, r["min"],
                     *[quartile(c, p) for p in (0.25, 0.5, 0.75)], r["max"]) if r else (c, 0, *[None] * 7))
    return df.sparkSession.createDataFrame(rows, "column string, n long, mean double, sd double, min double, "
                                                 "p25 double, p50 double, p75 double, max double")


def level_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count and share of every non-null level of each column (levels as text)."""
    long = (df.select([F.col(c).cast("string").alias(c) for c in cols])
            .unpivot([], list(cols), "column", "level")
            .where(F.col("level").isNotNull()))
    counts = long.groupBy("column", "level").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(w))


def percentiles(df: DataFrame, col: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact linearly interpolated percentiles of the non-null values of ``col``,
    one row per (group, prob), with the count ``n``."""
    x = F.col(col).cast("double")
    agg = (df.where(x.isNotNull()).groupBy(*by)
           .agg(F.percentile(x, list(probs)).alias("q"), F.count(x).alias("n")))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("prob"),
                         F.col("q").alias("value"))
    return (agg.select(*by, F.explode(pairs).alias("pq"), "n")
            .select(*by, F.col("pq.prob").alias("prob"), F.col("pq.value").alias("value"), "n"))


def approx_percentiles(df: DataFrame, col: str, probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Values whose rank is within ``1/accuracy`` of each requested rank, from a
    mergeable quantile sketch (one pass, constant memory per task)."""
    x = F.col(col).cast("double")
    agg = df.where(x.isNotNull()).agg(F.percentile_approx(x, list(probs), accuracy).alias("q"),
                                      F.count(x).alias("n"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("prob"),
                         F.col("q").alias("value"))
    return (agg.select(F.explode(pairs).alias("pq"), "n")
            .select(F.col("pq.prob").alias("prob"), F.col("pq.value").alias("value"), "n"))


def histogram(df: DataFrame, col: str, bins: int, lo: float, hi: float) -> DataFrame:
    """Equal-width bins over [lo, hi]; the last bin is closed and values outside
    the range are not counted. Empty bins are kept; share is over counted values."""
    spark = df.sparkSession
    x = F.col(col).cast("double")
    width = (hi - lo) / bins
    b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1))
    counted = (df.where(x.isNotNull() & (x >= lo) & (x <= hi))
               .groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n")))
    edges = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + F.col("id") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("id") + 1) * F.lit(width)).alias("upper"))
    out = edges.join(F.broadcast(counted), "bin", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return out.select("bin", "lower", "upper", "n",
                      F.when(total > 0, F.col("n") / total).alias("share"))


def activity_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key (partial and final hash aggregate)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def activity_distribution(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """How many keys have each count value, their share, and the long-tail
    percentages (count = 1 and count < 10) rounded half away from zero."""
    dist = counts.groupBy(*by, "n").agg(F.count(F.lit(1)).alias("keys"))
    side = (counts.groupBy(*by).agg(
        F.count(F.lit(1)).alias("ids"),
        F.count_if(F.col("n") == 1).alias("ones"),
        F.count_if(F.col("n") < 10).alias("below10")))
    j = dist.join(F.broadcast(side), list(by), "inner") if by else \
        dist.select("*", *[F.lit(v).alias(k) for k, v in side.collect()[0].asDict().items()])
    return j.select(*by, "n", "keys", (F.col("keys") / F.col("ids")).alias("share"),
                    F.round(100.0 * F.col("ones") / F.col("ids"), 2).alias("pct_one"),
                    F.round(100.0 * F.col("below10") / F.col("ids"), 2).alias("pct_below_10"))


def interaction_density(df: DataFrame, user: str, item: str) -> DataFrame:
    """Rows, distinct users, distinct items and ``100 * rows / (users * items)``."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.countDistinct(user).alias("users"),
                  F.countDistinct(item).alias("items")).select(
        "rows", "users", "items",
        F.when(F.col("rows") > 0, 100.0 * F.col("rows")
               / (F.col("users").cast("double") * F.col("items").cast("double"))).alias("density"))
