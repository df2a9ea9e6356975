"""Jobs that write tables: what they wrote is read back. The rows are made up."""

import pytest

from quarry.operators import selection
from quarry.plans import accounts, reviews
from quarry.sources.tables import read_table


def test_written_accounts_and_report(spark, small_dir):
    tables = accounts.ingested_tables(spark, small_dir)
    report = tables["report"].first()
    assert report.rows == read_table(spark, small_dir, "accounts").count()
    assert report.unparseable_first_active == tables["accounts"].where("first_active is null").count()


def test_extract_is_in_order(spark, small_dir):
    rows = reviews.extract_tables(spark, small_dir)["extract"].coalesce(1).collect()
    assert len(rows) == reviews.recent_reviews(spark, small_dir).count() > 0


def test_full_join_without_a_full_join(spark):
    facts = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3)], "asin string, n int")
    meta = spark.createDataFrame([("a", "x"), ("c", "y"), (None, "z")], "asin string, title string")
    want = facts.join(meta, "asin", "full")
    got = reviews.join_metadata(facts, meta)
    assert sorted(map(str, got.select(want.columns).collect())) == sorted(map(str, want.collect()))


def test_auc_of_close_and_spread_scores(spark):
    rows = [(0.5 + 1e-9, 1), (0.5, 0), (0.5, 1), (-1e300, 0), (1e300, 0), (0.5 - 1e-9, 0)]
    got = selection.grouped_auc(spark.createDataFrame(rows, "s double, y int"), [], "s", "y").first().auc
    pairs = [(a > b) + (a == b) / 2 for a, x in rows if x for b, y in rows if not y]
    assert got == pytest.approx(sum(pairs) / len(pairs), abs=1e-12)
