"""Hand-computed cases, brute-force comparisons and invariance checks for the
operators."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.columns import bucketize, digits_timestamp, missing_indicator, month_day_year_date, null_outside
from quarry.operators import  profile, sampling, text
from quarry.plans import accounts, reviews
from quarry.sources import records


def test_age_cleaning_order(spark):
    ages = [None, 4.0, 5.0, 15.0, 59.0, 60.0, 90.0, 91.0]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(ages)], "i int, age double")
    out = df.select("i", missing_indicator("age").alias("m"), null_outside("age", 5, 90).alias("age"))
    out = out.select("i", "m", bucketize("age").alias("b")).orderBy("i").collect()
    assert [r.m for r in out] == [1, 0, 0, 0, 0, 0, 0, 0]
    assert [r.b for r in out] == [15, 15, 0, 1, 6, 7, 7, 15]


def test_conversion_label_lags(spark):
    df = spark.createDataFrame([(str(i), "2014-01-01", lag) for i, lag in enumerate([None, -1, 60, 61])],
                               "id string, date_account_created string, book_lag int")
    df = df.withColumn("date_account_created", F.to_date("date_account_created"))
    got = [r.book for r in accounts.label_conversions(df).orderBy("id").collect()]
    assert got == [0, 1, 1, 0]


def test_digits_timestamp_rejects_garbage(spark):
    vals = [20130101123045, 0, 2014010, 20131301000000, 99999999999999]
    df = spark.createDataFrame([(v,) for v in vals], "t bigint")
    got = [r.ts for r in df.select(digits_timestamp("t").alias("ts")).collect()]
    assert got[0] is not None and got[0].year == 2013 and got[0].second == 45
    assert got[1:] == [None, None, None, None]


def test_review_date_parse(spark):
    df = spark.createDataFrame([("07 4, 2013",), ("12 25, 2011",), ("13 1, 2012",), ("bad",)], "t string")
    got = [r.d for r in df.select(month_day_year_date("t").alias("d")).collect()]
    assert str(got[0]) == "2013-07-04" and str(got[1]) == "2011-12-25" and got[2] is None and got[3] is None


def test_lexicon_sentiment_hand_case(spark):
    docs = spark.createDataFrame([(1, "Good, good; isn't bad 42"), (2, "")], "doc_id bigint, text string")
    lex = spark.createDataFrame([("GOOD\r", "positive"), ("  bad", "negative"), ("", "negative")],
                                "word string, polarity string")
    out = {r.doc_id: r for r in text.lexicon_sentiment(docs, lex, lexicon_size=3).collect()}
    assert out[1].n_tokens == 5 and out[1].n_pos == 2 and out[1].n_neg == 1
    assert math.isclose(out[1].score, 0.2)
    assert out[2].n_tokens == 0 and out[2].score is None


def test_lexicon_word_in_both_lists_is_positive(spark):
    lex = spark.createDataFrame([("CLAIMS\r", "negative"), ("claims", "positive")], "word string, polarity string")
    assert [tuple(r) for r in text.clean_lexicon(lex).collect()] == [("claims", "positive")]


def test_sampling_independent_of_partitioning(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("id"), (F.col("id") % 3).alias("c"))
    a = sampling.train_test_split(df, "id", 0.2, 9, stratify="c")
    b = sampling.train_test_split(df.repartition(13), "id", 0.2, 9, stratify="c")
    ta = sorted(r.id for r in a.where("is_test").collect())
    tb = sorted(r.id for r in b.where("is_test").collect())
    assert ta == tb and len(ta) == 1000
    per = {r.c: r["count"] for r in a.where("is_test").groupBy("c").count().collect()}
    assert sorted(per.values()) == [333, 333, 334]
    keys = sampling.sample_keys(df, "id", 37, seed=2).collect()
    keys2 = sampling.sample_keys(df.repartition(7), "id", 37, seed=2).collect()
    assert sorted(keys) == sorted(keys2) and len(keys) == 37


def test_hashed_rank_is_a_permutation(spark):
    df = spark.range(3000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 2).alias("g"))
    ranked = sampling.hashed_rank(sampling.with_hash(df, "k", 1), "__h", ["k"], by=["g"], bucket_bits=4)
    for g in (0, 1):
        ranks = sorted(r[0] for r in ranked.where(F.col("g") == g).select("__rank").collect())
        assert ranks == list(range(1, 1501))


def test_assign_folds_balanced(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("id"), (F.col("id") % 4 == 0).cast("int").alias("y"))
    folds = sampling.assign_folds(df, "id", 5, seed=3, stratify="y")
    counts = {(r.fold, r.y): r["count"] for r in folds.groupBy("fold", "y").count().collect()}
    assert all(counts[(f, 1)] == 50 for f in range(5)) and all(counts[(f, 0)] == 150 for f in range(5))


def test_percentile_hand_case(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = profile.percentiles(df, "x", [0.6]).collect()[0]
    assert math.isclose(r.value, 2.8) and r.n == 4


def _numpy_value_iteration(rows, gamma, theta, max_iter):
    entered = {r[3] for r in rows if r[5]}
    own = {}
    for r in rows:
        own.setdefault(r[0], []).append(r[5])
    terminal = {s for s in entered if all(own.get(s, [True]))}
    states = sorted({r[0] for r in rows} | {r[3] for r in rows})
    v = {s: 0.0 for s in states}
    for it in range(1, max_iter + 1):
        q = {}
        for s, a, p, ns, rw, d in rows:
            if s in terminal:
                continue
            q[(s, a)] = q.get((s, a), 0.0) + p * (rw + (0.0 if d else gamma * v[ns]))
        new = {s: 0.0 for s in states}
        for (s, a), val in q.items():
            new[s] = max(new.get(s, -1e300) if (s, "seen") in q else -1e300, val) if False else new[s]
        best = {}
        for (s, a), val in q.items():
            best[s] = max(best.get(s, -1e300), val)
        new.update(best)
        delta = max(abs(new[s] - v[s]) for s in states)
        v = new
        if delta < theta:
            return v, it, True
    return v, max_iter, False


def test_parse_records_quarantines_literals(spark):
    # made-up metadata lines for the test, one of each awkward kind
    lines = ['{"asin": "A1", "title": "x", "price": 1.5, "categories": [["a", "b"]], "imUrl": "u"}',
             "  {'asin': 'A2', 'title': 'y'}  ",
             "{'asin': 'A3', 'discontinued': None}",
             '{"asin": "A4", "title": "tru',
             '{"title": "no key"}',
             "   ",
             '{"asin": "A1", "title": "x", "price": 1.5, "categories": [["a", "b"]], "imUrl": "u"}']
    df = spark.createDataFrame([("f", l) for l in lines], "file string, line string")
    good, bad = records.parse_records(df)
    items = {r.asin: r for r in records.distinct_by_key(good).collect()}
    assert set(items) == {"A1", "A2"} and items["A1"].categories == [["a", "b"]] and items["A1"].price == 1.5
    assert bad.count() == 3


def test_current_rating_merge_any_split(spark, scratch):
    rows = [("u1", "i1", 5.0, 100), ("u1", "i1", 2.0, 200), ("u1", "i1", 4.0, 200), ("u2", "i1", 1.0, 50),
            ("u2", "i2", 3.0, 10), ("u2", "i2", 3.0, 10)]
    schema = "reviewer_id string, asin string, overall double, unix_review_time bigint"
    whole = os.path.join(scratch, "whole")
    reviews.merge_reviews(spark, whole, spark.createDataFrame(rows, schema))
    split = os.path.join(scratch, "split")
    for part in (rows[:2], rows[2:4], rows[4:]):
        reviews.merge_reviews(spark, split, spark.createDataFrame(part, schema))
    a = sorted(tuple(r) for r in reviews.read_current(spark, whole).collect())
    b = sorted(tuple(r) for r in reviews.read_current(spark, split).collect())
    assert a == b
    assert [r for r in a if r[0] == "u1"][0][2] == 4.0
    reviews.merge_reviews(spark, split, spark.createDataFrame(rows[4:], schema))
    c = {(r[0], r[1]): r for r in reviews.read_current(spark, split).collect()}
    assert c[("u2", "i2")][2] == 3.0 and c[("u2", "i2")][4] == 4


def test_ngrams_skip_stop_words(spark):
    docs = spark.createDataFrame([("d1", "The quick brown fox"), ("d2", None)], "asin string, title string")
    docs = docs.select("asin", F.coalesce("title", F.lit("")).alias("title"))
    terms = {(r.asin, r.term): r.c for r in text.document_terms(docs, "asin", "title", ["the"]).collect()}
    assert ("d1", "quick brown fox") in terms and ("d1", "the quick") not in terms and len(terms) == 6


@pytest.mark.parametrize("n", [0, 1])
def test_histogram_empty_bins(spark, n):
    df = spark.createDataFrame([(float(v),) for v in [100.0] * n], "age double")
    rows = profile.histogram(df, "age", 20, 0.0, 100.0).orderBy("bin").collect()
    assert len(rows) == 20 and rows[-1].n == n and (rows[0].share is None) == (n == 0)
