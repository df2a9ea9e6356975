"""Product reviews and item metadata: extract, deduplicate, profile sparsity,
sample working sets, keep current ratings and prepare the joined analysis table.

Skew: one item can hold a tenth of all reviews. Counts are partial aggregates
(map-side combine) and are joined back with plain equi-joins, so adaptive
execution may broadcast the small count table or split the hot key's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import month_day_year_date
from quarry.operators import profile, sampling
from quarry.session import scratch_path
from quarry.sources import records, versioned
from quarry.sources.tables import read_table, write_tables

AFTER = "2012-01-01"
RATING_COLS = ["reviewer_id", "asin", "overall", "review_date"]
USER_THRESHOLD = 5
ITEM_THRESHOLD = 5
ACTIVE_THRESHOLD = 50
ACTIVE_ITEMS = 300
SAMPLE_REVIEWERS = 3000
SAMPLE_SEED = 7
LIKE_THRESHOLD = 3


def parse_review_dates(raw: DataFrame) -> DataFrame:
    return raw.withColumn("review_date", month_day_year_date("review_time"))


def extract_reviews(raw: DataFrame, after: str = AFTER) -> DataFrame:
    """Rating fields of reviews dated strictly after ``after``; repeats kept."""
    return (parse_review_dates(raw.select("reviewer_id", "asin", "overall", "review_time"))
            .where(F.col("review_date") > F.lit(after).cast("date"))
            .select(*RATING_COLS))


def recent_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_reviews(read_table(spark, data_dir, "reviews"))


def extract_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Write the ``extract``, ordered by asin then review_date (a range-partitioned
    sort, so files are in order too), and a ``report`` with the number of dates
    that did not parse."""
    dates = parse_review_dates(read_table(spark, data_dir, "reviews").select("review_time"))
    report = dates.agg(F.count_if(F.col("review_date").isNull()).alias("unparseable_dates"))
    return write_tables(spark, "reviews", extract=recent_reviews(spark, data_dir).orderBy("asin", "review_date"),
                        report=report)


def review_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_tables(spark, data_dir)["extract"]


def review_distinct_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return recent_reviews(spark, data_dir).distinct()


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = review_distinct_ratings(spark, data_dir).groupBy("overall").agg(F.count(F.lit(1)).alias("n"))
    # one row per rating value, so a window over the whole table is small
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return counts.select("overall", "n", (F.col("n") / total).alias("share"))


def activity_by_side(ratings: DataFrame) -> DataFrame:
    per_user = profile.activity_counts(ratings, "reviewer_id").select(
        F.lit("reviewer").alias("side"), F.col("reviewer_id").alias("id"), "n")
    per_item = profile.activity_counts(ratings, "asin").select(
        F.lit("item").alias("side"), F.col("asin").alias("id"), "n")
    return per_user.unionByName(per_item)


def rating_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_by_side(review_distinct_ratings(spark, data_dir))


def rating_activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.activity_distribution(rating_activity_counts(spark, data_dir), by=["side"])


def sparsity_filter(ratings: DataFrame, user_threshold: int = USER_THRESHOLD,
                    item_threshold: int = ITEM_THRESHOLD) -> DataFrame:
    """Rows whose reviewer has more than ``user_threshold`` rows and whose item
    more than ``item_threshold``; both counts are taken once on the input."""
    users = ratings.groupBy("reviewer_id").agg(F.count(F.lit(1)).alias("user_n"))
    items = ratings.groupBy("asin").agg(F.count(F.lit(1)).alias("item_n"))
    return (ratings.join(users.where(F.col("user_n") > user_threshold), "reviewer_id")
            .join(items.where(F.col("item_n") > item_threshold), "asin")
            .select(*RATING_COLS, "user_n", "item_n"))


def sparsity_filtered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sparsity_filter(review_distinct_ratings(spark, data_dir))


def interaction_density(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = review_distinct_ratings(spark, data_dir)
    before = profile.interaction_density(ratings, "reviewer_id", "asin").select(F.lit("all").alias("stage"), "*")
    after = profile.interaction_density(sparsity_filter(ratings), "reviewer_id", "asin").select(
        F.lit("filtered").alias("stage"), "*")
    return before.unionByName(after)


def sample_active_items(ratings: DataFrame, threshold: int = ACTIVE_THRESHOLD, n: int = ACTIVE_ITEMS,
                        seed=SAMPLE_SEED) -> DataFrame:
    """All rows of ``min(n, eligible)`` random items having more than
    ``threshold`` rows, with the item's row count."""
    items = ratings.groupBy("asin").agg(F.count(F.lit(1)).alias("item_n")).where(F.col("item_n") > threshold)
    chosen = sampling.with_hash(items, "asin", seed).orderBy("__h", "asin").limit(n).select("asin", "item_n")
    return ratings.join(F.broadcast(chosen), "asin").select(*RATING_COLS, "item_n")


def active_item_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_active_items(review_distinct_ratings(spark, data_dir))


def review_user_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = review_distinct_ratings(spark, data_dir)
    return sampling.sample_entities(ratings, "reviewer_id", SAMPLE_REVIEWERS, SAMPLE_SEED)


# ---------------------------------------------------------------------------
# Current rating per (reviewer, item), kept as a versioned keyed table.

CURRENT_SCHEMA = T.StructType([
    T.StructField("reviewer_id", T.StringType()), T.StructField("asin", T.StringType()),
    T.StructField("unix_review_time", T.LongType()), T.StructField("overall", T.DoubleType()),
    T.StructField("n_records", T.LongType())])


def combine_current(rows: DataFrame) -> DataFrame:
    """One row per pair: the record with the greatest time (ties: greater
    rating) and the number of merged rows. Associative and idempotent on the
    chosen record."""
    return (rows.groupBy("reviewer_id", "asin")
            .agg(F.max(F.struct("unix_review_time", "overall")).alias("__c"),
                 F.sum("n_records").alias("n_records"))
            .select("reviewer_id", "asin", F.col("__c.unix_review_time").alias("unix_review_time"),
                    F.col("__c.overall").alias("overall"), F.col("n_records").cast("bigint").alias("n_records")))


def as_current_rows(reviews: DataFrame) -> DataFrame:
    """Raw reviews pre-aggregated to the current-table layout (map-side combine
    before the merge shuffle)."""
    return combine_current(reviews.select("reviewer_id", "asin", F.col("unix_review_time").cast("bigint"),
                                          F.col("overall").cast("double"), F.lit(1).cast("bigint").alias("n_records")))


def merge_reviews(spark: SparkSession, table_root: str, batch: DataFrame, version: int | None = None) -> str:
    """Upsert a batch of raw reviews into the current-rating table."""
    v = versioned.next_version(spark, table_root) if version is None else version
    return versioned.merge_snapshot(spark, table_root, v, as_current_rows(batch), combine_current)


def read_current(spark: SparkSession, table_root: str) -> DataFrame:
    cur = versioned.read_latest(spark, table_root, CURRENT_SCHEMA)
    if cur is None:
        cur = spark.createDataFrame([], CURRENT_SCHEMA)
    return cur.select("reviewer_id", "asin", "overall",
                      F.date_from_unix_date(F.floor(F.col("unix_review_time") / 86400).cast("int")).alias("review_date"),
                      "n_records")


def review_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole review table into a fresh current-rating table and read it."""
    root = scratch_path(spark, "review_current")
    merge_reviews(spark, root, read_table(spark, data_dir, "reviews"))
    return read_current(spark, root)


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-rating relation computed directly (same rows as a one-batch
    merge), for jobs that only need the ratings."""
    cur = as_current_rows(read_table(spark, data_dir, "reviews"))
    return cur.select("reviewer_id", "asin", "overall",
                      F.date_from_unix_date(F.floor(F.col("unix_review_time") / 86400).cast("int")).alias("review_date"),
                      "n_records")


# ---------------------------------------------------------------------------
# Item metadata and the joined analysis table.

def item_metadata(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = read_table(spark, data_dir, "item_lines")
    good, bad = records.parse_records(lines)
    return records.distinct_by_key(good), bad


def item_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Write the ``items``, and the ``quarantine`` of lines that hold none."""
    items, rejected = item_metadata(spark, data_dir)
    return write_tables(spark, "items", items=items, quarantine=rejected)


def item_metadata_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_tables(spark, data_dir)["items"]


def join_metadata(facts: DataFrame, meta: DataFrame, on: str = "asin") -> DataFrame:
    """All facts with their item's metadata, and the items without facts; null
    keys never match. A left join and an anti join say the same as a full join,
    but an item with very many facts can be split in them."""
    return facts.join(meta, on, "left").unionByName(meta.join(facts.select(on).distinct(), on, "left_anti"),
                                                    allowMissingColumns=True)


def prepared_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Write the joined ``analysis`` table, and the ``quarantine`` of rejected
    metadata lines."""
    items, rejected = item_metadata(spark, data_dir)
    joined = join_metadata(recent_reviews(spark, data_dir), items.drop("categories"))
    return write_tables(spark, "prepared-reviews", quarantine=rejected, analysis=joined.select(
        "asin", "reviewer_id", "overall", "review_date", "title", "description", "price", "brand"))


def prepare_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_tables(spark, data_dir)["analysis"]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_DATE_SQL = ("CASE WHEN regexp_full_match(trim(review_time), '[0-9]{1,2} [0-9]{1,2}, [0-9]{4}') THEN "
             "try_strptime(trim(review_time), '%m %d, %Y')::DATE END")

REVIEW_EXTRACT_SQL = f"""
SELECT reviewer_id, asin, overall, review_date FROM (
  SELECT reviewer_id, asin, overall, {_DATE_SQL} AS review_date FROM reviews)
WHERE review_date > DATE '{AFTER}'
"""

REVIEW_DISTINCT_RATINGS_SQL = f"SELECT DISTINCT * FROM ({REVIEW_EXTRACT_SQL})"

RATING_DISTRIBUTION_SQL = f"""
WITH d AS ({REVIEW_DISTINCT_RATINGS_SQL}), c AS (SELECT overall, CAST(count(*) AS BIGINT) AS n FROM d GROUP BY overall)
SELECT overall, n, n / sum(n) OVER () AS share FROM c
"""

RATING_ACTIVITY_COUNTS_SQL = f"""
WITH d AS ({REVIEW_DISTINCT_RATINGS_SQL})
SELECT 'reviewer' AS side, reviewer_id AS id, CAST(count(*) AS BIGINT) AS n FROM d GROUP BY reviewer_id
UNION ALL
SELECT 'item', asin, CAST(count(*) AS BIGINT) FROM d GROUP BY asin
"""

RATING_ACTIVITY_DISTRIBUTION_SQL = f"""
WITH c AS ({RATING_ACTIVITY_COUNTS_SQL}),
k AS (SELECT side, n, CAST(count(*) AS BIGINT) AS keys FROM c GROUP BY side, n),
s AS (SELECT side, count(*) AS ids, count(*) FILTER (WHERE n = 1) AS ones,
             count(*) FILTER (WHERE n < 10) AS below FROM c GROUP BY side)
SELECT k.side, k.n, k.keys, k.keys / s.ids AS share,
  round(100.0 * s.ones / s.ids, 2) AS pct_one, round(100.0 * s.below / s.ids, 2) AS pct_below_10
FROM k JOIN s USING (side)
"""

SPARSITY_FILTERED_RATINGS_SQL = f"""
WITH d AS ({REVIEW_DISTINCT_RATINGS_SQL}),
u AS (SELECT reviewer_id, CAST(count(*) AS BIGINT) AS user_n FROM d GROUP BY reviewer_id),
i AS (SELECT asin, CAST(count(*) AS BIGINT) AS item_n FROM d GROUP BY asin)
SELECT d.reviewer_id, d.asin, d.overall, d.review_date, u.user_n, i.item_n
FROM d JOIN u USING (reviewer_id) JOIN i USING (asin)
WHERE u.user_n > {USER_THRESHOLD} AND i.item_n > {ITEM_THRESHOLD}
"""

INTERACTION_DENSITY_SQL = f"""
WITH d AS ({REVIEW_DISTINCT_RATINGS_SQL}), f AS ({SPARSITY_FILTERED_RATINGS_SQL})
SELECT 'all' AS stage, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT reviewer_id) AS BIGINT) AS users,
  CAST(count(DISTINCT asin) AS BIGINT) AS items,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) / (count(DISTINCT reviewer_id)::DOUBLE * count(DISTINCT asin)) END AS density
FROM d
UNION ALL
SELECT 'filtered', CAST(count(*) AS BIGINT), CAST(count(DISTINCT reviewer_id) AS BIGINT),
  CAST(count(DISTINCT asin) AS BIGINT),
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) / (count(DISTINCT reviewer_id)::DOUBLE * count(DISTINCT asin)) END
FROM f
"""

_CURRENT_SQL = """
SELECT reviewer_id, asin, arg_max(overall, (unix_review_time, overall)) AS overall,
  DATE '1970-01-01' + CAST(floor(max(unix_review_time) / 86400) AS INTEGER) AS review_date,
  CAST(count(*) AS BIGINT) AS n_records
FROM reviews GROUP BY reviewer_id, asin
"""

REVIEW_LATEST_UPSERT_SQL = _CURRENT_SQL

USER_LIKES_SQL = f"""
SELECT reviewer_id, asin, CASE WHEN overall >= {LIKE_THRESHOLD} THEN 1 ELSE 0 END AS liked
FROM ({_CURRENT_SQL})
"""

ITEM_POPULARITY_SQL = f"SELECT asin, CAST(sum(liked) AS BIGINT) AS likes FROM ({USER_LIKES_SQL}) GROUP BY asin"

ITEM_RATING_VECTORS_SQL = f"""
SELECT asin, map_from_entries(list((reviewer_id, overall))) AS ratings, CAST(count(*) AS BIGINT) AS n_ratings
FROM ({_CURRENT_SQL}) GROUP BY asin
"""
