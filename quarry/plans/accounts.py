"""Sign-up accounts: ingest, profile, clean, encode and label for conversion
modelling.

Order of work (it matters): sentinels become null on ingest; the missing-age
flag is set before implausible ages are nulled; rare levels are counted over all
ingested accounts, before the creation-date cutoff drops any of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import (AGE_BOUNDS, AGE_FALLBACK, SENTINELS, bucketize, day_lag,
                                      digits_timestamp, missing_indicator, null_outside,
                                      null_sentinel, weekday_monday0)
from quarry.operators import features, profile, sampling
from quarry.sources.tables import read_csv, read_table, write_tables

STRING_COLS = ["id", "gender", "signup_method", "language", "affiliate_channel", "affiliate_provider",
               "first_affiliate_tracked", "signup_app", "first_device_type", "first_browser",
               "country_destination"]
LEVEL_COLS = ["gender", "signup_method", "signup_flow", "language", "affiliate_channel",
              "affiliate_provider", "first_affiliate_tracked", "signup_app", "first_device_type",
              "first_browser", "country_destination"]
MODEL_LEVEL_COLS = ["dac_year", "dac_month", "dac_dfw", "gender", "signup_method", "signup_flow",
                    "language", "affiliate_channel", "affiliate_provider", "first_affiliate_tracked",
                    "signup_app", "first_device_type", "first_browser"]
NUMERIC_COLS = ["age", "signup_flow", "timestamp_first_active"]
AGE_LO, AGE_HI = 5, 90
RARE_PCT = 0.01
HORIZON_DAYS = 60
CUTOFF = "2015-10-05"
LAG_PROBS = [0.6, 0.8]
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


ACCOUNT_SCHEMA = """id string, date_account_created date, timestamp_first_active long, date_first_booking date,
gender string, age double, signup_method string, signup_flow int, language string, affiliate_channel string,
affiliate_provider string, first_affiliate_tracked string, signup_app string, first_device_type string,
first_browser string, country_destination string"""


def read_account_files(spark: SparkSession, path: str) -> DataFrame:
    """Sign-ups as delivered in CSV files, as a typed table. Sentinels such as
    ``-unknown-`` are still ordinary texts; an age that is not a number is null."""
    return read_csv(spark, path, ACCOUNT_SCHEMA)


def ingest_accounts(raw: DataFrame) -> DataFrame:
    """Typed account table: parsed first-activity time, sentinels as null,
    booking lag in days."""
    s = {c: null_sentinel(c).alias(c) for c in STRING_COLS}
    return raw.select(
        s["id"], "date_account_created",
        digits_timestamp("timestamp_first_active").alias("first_active"),
        "date_first_booking",
        day_lag("date_account_created", "date_first_booking").alias("book_lag"),
        s["gender"], "age", s["signup_method"], "signup_flow", s["language"],
        s["affiliate_channel"], s["affiliate_provider"], s["first_affiliate_tracked"],
        s["signup_app"], s["first_device_type"], s["first_browser"], s["country_destination"])


def typed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_accounts(read_table(spark, data_dir, "accounts"))


def ingested_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Write the typed ``accounts``, and a ``report`` with their number and how many
    first-activity values did not parse."""
    accounts = write_tables(spark, "accounts", accounts=typed_accounts(spark, data_dir))["accounts"]
    report = accounts.agg(F.count(F.lit(1)).alias("rows"),
                          F.count_if(F.col("first_active").isNull()).alias("unparseable_first_active"))
    return {"accounts": accounts} | write_tables(spark, "accounts-report", report=report)


def account_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingested_tables(spark, data_dir)["accounts"]


def account_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_profile(typed_accounts(spark, data_dir)).select("column", "non_null", "pct_missing")


def account_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_summary(read_table(spark, data_dir, "accounts"), NUMERIC_COLS)


def account_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.level_counts(read_table(spark, data_dir, "accounts"), LEVEL_COLS)


def booking_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    lags = typed_accounts(spark, data_dir).select("book_lag")
    return profile.percentiles(lags, "book_lag", LAG_PROBS).select(
        "prob", F.col("value").alias("lag_days"), "n")


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.histogram(read_table(spark, data_dir, "accounts").select("age"), "age", 20, 0.0, 100.0)


def age_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    ages = read_table(spark, data_dir, "accounts").select("age").where(F.col("age").between(AGE_LO, AGE_HI))
    return profile.approx_percentiles(ages, "age", DECILES, accuracy=1000).select(
        "prob", F.col("value").alias("age"), "n")


def clean_features(typed: DataFrame) -> DataFrame:
    """Missing-age flag, plausible ages, filled levels and calendar parts."""
    d = F.col("date_account_created")
    return typed.select(
        "id", "date_account_created", "book_lag",
        missing_indicator("age").alias("age_missing"),
        null_outside("age", AGE_LO, AGE_HI).alias("age"),
        F.year(d).cast("string").alias("dac_year"),
        F.month(d).cast("string").alias("dac_month"),
        weekday_monday0(d).cast("string").alias("dac_dfw"),
        F.coalesce("gender", F.lit("missing")).alias("gender"),
        "signup_method", F.col("signup_flow").cast("string").alias("signup_flow"), "language",
        "affiliate_channel", "affiliate_provider",
        F.coalesce("first_affiliate_tracked", F.lit("missing")).alias("first_affiliate_tracked"),
        "signup_app", "first_device_type", "first_browser")


def model_levels(typed: DataFrame, min_pct: float = RARE_PCT) -> DataFrame:
    """Cleaned, bucketed and rare-level-collapsed categorical features."""
    clean = clean_features(typed)
    levels = features.frequent_levels(clean, MODEL_LEVEL_COLS, min_pct)
    return clean.select(
        "id", "age_missing", bucketize("age", AGE_BOUNDS, AGE_FALLBACK).alias("age_interv"),
        *[features.collapse_levels(c, levels[c]).alias(c) for c in MODEL_LEVEL_COLS])


def account_model_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_levels(typed_accounts(spark, data_dir))


def label_conversions(typed: DataFrame, horizon: int = HORIZON_DAYS, cutoff: str = CUTOFF,
                      keep: tuple[str, ...] = ("id", "book_lag")) -> DataFrame:
    """The columns to ``keep`` and book = 1 when the lag is at most ``horizon`` days
    (negative included); accounts created on or after ``cutoff`` are dropped."""
    return (typed.where(F.col("date_account_created") < F.lit(cutoff).cast("date"))
            .select(*keep,
                    F.when(F.col("book_lag") <= horizon, 1).otherwise(0).alias("book")))


def conversion_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_conversions(typed_accounts(spark, data_dir))


def conversion_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.class_weights(conversion_labels(spark, data_dir), "book")


SPLIT_SEED = 42
TEST_SIZE = 0.2


def conversion_split(spark: SparkSession, data_dir: str, seed=SPLIT_SEED) -> DataFrame:
    labels = conversion_labels(spark, data_dir).select("id", "book")
    return sampling.train_test_split(labels, "id", TEST_SIZE, seed, stratify="book")


MODEL_CATEGORICALS = ["age_interv"] + MODEL_LEVEL_COLS


def model_table_parts(spark: SparkSession, data_dir: str, seed=SPLIT_SEED):
    """Labelled level table with the split flag: one row per labelled account."""
    typed = typed_accounts(spark, data_dir)
    levels = model_levels(typed)
    labels = label_conversions(typed).select("id", "book")
    split = sampling.train_test_split(labels, "id", TEST_SIZE, seed, stratify="book")
    return levels.join(split, "id")


def encode_model_table(levels_df: DataFrame, fit_on: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """Indicator columns for every level seen in ``fit_on`` (default: the input),
    plus ``age_missing``; returns the table and its feature names."""
    enc = features.fit_levels(fit_on if fit_on is not None else levels_df, MODEL_CATEGORICALS)
    keep = [c for c in ("id", "book", "is_test") if c in levels_df.columns] + ["age_missing"]
    table = features.one_hot(levels_df, enc, keep=keep)
    names = [c for c in table.columns if c not in ("id", "book", "is_test")]
    return table, names


def conversion_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One indicator column per feature level plus the label and split flag,
    written as the model table; levels are learned on the training rows only."""
    parts = model_table_parts(spark, data_dir)
    table, _ = encode_model_table(parts, fit_on=parts.where(~F.col("is_test")))
    return write_tables(spark, "conversion", model_table=table)["model_table"]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the queries above return, over views
# named after the tables.

def _sentinel_sql(c: str) -> str:
    vals = ", ".join(f"'{v}'" for v in SENTINELS)
    return f"CASE WHEN {c} IN ({vals}) THEN NULL ELSE {c} END AS {c}"


ACCOUNT_FILES_SQL = """
SELECT * REPLACE (nullif(gender, '') AS gender, nullif(language, '') AS language,
  nullif(first_affiliate_tracked, '') AS first_affiliate_tracked, nullif(first_browser, '') AS first_browser)
FROM accounts
"""

ACCOUNT_INGEST_SQL = f"""
SELECT {_sentinel_sql('id')}, date_account_created,
  CASE WHEN regexp_full_match(CAST(timestamp_first_active AS VARCHAR), '[0-9]{{14}}')
       THEN try_strptime(CAST(timestamp_first_active AS VARCHAR), '%Y%m%d%H%M%S') END AS first_active,
  date_first_booking,
  CAST(date_diff('day', date_account_created, date_first_booking) AS INTEGER) AS book_lag,
  {_sentinel_sql('gender')}, age, {_sentinel_sql('signup_method')}, signup_flow, {_sentinel_sql('language')},
  {_sentinel_sql('affiliate_channel')}, {_sentinel_sql('affiliate_provider')},
  {_sentinel_sql('first_affiliate_tracked')}, {_sentinel_sql('signup_app')},
  {_sentinel_sql('first_device_type')}, {_sentinel_sql('first_browser')},
  {_sentinel_sql('country_destination')}
FROM accounts
"""

_INGEST_COLS = ["id", "date_account_created", "first_active", "date_first_booking", "book_lag", "gender",
                "age", "signup_method", "signup_flow", "language", "affiliate_channel",
                "affiliate_provider", "first_affiliate_tracked", "signup_app", "first_device_type",
                "first_browser", "country_destination"]

ACCOUNT_NULL_PROFILE_SQL = f"""
WITH ing AS ({ACCOUNT_INGEST_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST(count({c}) AS BIGINT) AS non_null, "
    f"100.0 * (count(*) - count({c})) / count(*) AS pct_missing FROM ing" for c in _INGEST_COLS)

ACCOUNT_NUMERIC_SUMMARY_SQL = """
WITH long AS (
  SELECT 'age' AS "column", CAST(age AS DOUBLE) AS v FROM accounts
  UNION ALL SELECT 'signup_flow', CAST(signup_flow AS DOUBLE) FROM accounts
  UNION ALL SELECT 'timestamp_first_active', CAST(timestamp_first_active AS DOUBLE) FROM accounts)
SELECT "column", CAST(count(v) AS BIGINT) AS n, avg(v) AS mean,
  CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS sd, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
  max(v) AS max
FROM long GROUP BY "column"
"""

ACCOUNT_LEVEL_COUNTS_SQL = """
WITH long AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS level FROM accounts" for c in LEVEL_COLS) + """),
c AS (SELECT "column", level, CAST(count(*) AS BIGINT) AS n FROM long WHERE level IS NOT NULL GROUP BY ALL)
SELECT "column", level, n, n / sum(n) OVER (PARTITION BY "column") AS share FROM c
"""

BOOKING_LAG_PERCENTILES_SQL = f"""
WITH ing AS ({ACCOUNT_INGEST_SQL})
SELECT unnest([0.6, 0.8]) AS prob, unnest(quantile_cont(CAST(book_lag AS DOUBLE), [0.6, 0.8])) AS lag_days,
  CAST(count(book_lag) AS BIGINT) AS n
FROM ing WHERE book_lag IS NOT NULL
"""

AGE_HISTOGRAM_SQL = """
WITH b AS (SELECT CAST(least(floor(age / 5.0), 19) AS INTEGER) AS bin FROM accounts
           WHERE age IS NOT NULL AND age >= 0 AND age <= 100),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
e AS (SELECT CAST(i AS INTEGER) AS bin FROM range(20) t(i))
SELECT e.bin, 5.0 * e.bin AS lower, 5.0 * (e.bin + 1) AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS n,
  CASE WHEN sum(coalesce(c.n, 0)) OVER () > 0 THEN coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER () END AS share
FROM e LEFT JOIN c USING (bin)
"""

_BUCKET_SQL = "CASE " + " ".join(f"WHEN age < {b} THEN {i}" for i, b in enumerate(AGE_BOUNDS)) + \
    f" ELSE {AGE_FALLBACK} END"

ACCOUNT_MODEL_LEVELS_SQL = f"""
WITH ing AS ({ACCOUNT_INGEST_SQL}),
base AS (
  SELECT id, CASE WHEN age IS NULL THEN 1 ELSE 0 END AS age_missing,
    CASE WHEN age BETWEEN {AGE_LO} AND {AGE_HI} THEN age END AS age,
    CAST(year(date_account_created) AS VARCHAR) AS dac_year,
    CAST(month(date_account_created) AS VARCHAR) AS dac_month,
    CAST(isodow(date_account_created) - 1 AS VARCHAR) AS dac_dfw,
    coalesce(gender, 'missing') AS gender, signup_method, CAST(signup_flow AS VARCHAR) AS signup_flow,
    language, affiliate_channel, affiliate_provider,
    coalesce(first_affiliate_tracked, 'missing') AS first_affiliate_tracked,
    signup_app, first_device_type, first_browser
  FROM ing)
SELECT id, age_missing, {_BUCKET_SQL} AS age_interv,
""" + ",\n".join(
    f"  CASE WHEN {c} IS NULL THEN NULL WHEN count(*) OVER (PARTITION BY {c}) / count(*) OVER () < {RARE_PCT} "
    f"THEN 'other' ELSE {c} END AS {c}" for c in MODEL_LEVEL_COLS) + "\nFROM base\n"

CONVERSION_LABELS_SQL = f"""
WITH ing AS ({ACCOUNT_INGEST_SQL})
SELECT id, book_lag, CASE WHEN book_lag <= {HORIZON_DAYS} THEN 1 ELSE 0 END AS book
FROM ing WHERE date_account_created < DATE '{CUTOFF}'
"""

CONVERSION_CLASS_WEIGHTS_SQL = f"""
WITH l AS ({CONVERSION_LABELS_SQL}),
c AS (SELECT book, CAST(count(*) AS BIGINT) AS n FROM l GROUP BY book)
SELECT book, n, max(n) OVER () / n AS weight FROM c
"""

COHORT_COLS = ("dac_year", "affiliate_channel")


def conversion_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of accounts converting within the horizon, by sign-up year and
    affiliate channel (rare channels collapsed): the headline conversion report."""
    clean = clean_features(typed_accounts(spark, data_dir))
    levels = features.frequent_levels(clean, COHORT_COLS, RARE_PCT)
    return (label_conversions(clean, keep=COHORT_COLS)
            .groupBy(*[features.collapse_levels(c, levels[c]).alias(c) for c in COHORT_COLS])
            .agg(F.count(F.lit(1)).alias("accounts"), F.sum("book").cast("bigint").alias("converted"))
            .withColumn("rate", F.col("converted") / F.col("accounts")))


CONVERSION_BY_COHORT_SQL = f"""
WITH ing AS ({ACCOUNT_INGEST_SQL}),
y AS (SELECT *, CAST(year(date_account_created) AS VARCHAR) AS dac_year FROM ing),
lv AS (SELECT date_account_created, book_lag,
""" + ",\n".join(
    f"  CASE WHEN {c} IS NULL THEN NULL WHEN count(*) OVER (PARTITION BY {c}) / count(*) OVER () < {RARE_PCT} "
    f"THEN 'other' ELSE {c} END AS {c}" for c in COHORT_COLS) + f"""
  FROM y)
SELECT dac_year, affiliate_channel, CAST(count(*) AS BIGINT) AS accounts,
  CAST(count(*) FILTER (book_lag <= {HORIZON_DAYS}) AS BIGINT) AS converted,
  count(*) FILTER (book_lag <= {HORIZON_DAYS}) / count(*) AS rate
FROM lv WHERE date_account_created < DATE '{CUTOFF}' GROUP BY ALL
"""
