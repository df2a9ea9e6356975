"""Exact order statistics and quartiles against NumPy."""

import numpy as np

from quarry.operators import profile


def test_order_statistics_equal_sorted_values(spark):
    rng = np.random.default_rng(5)
    columns = {"skewed": np.exp(rng.normal(0, 40, 300)), "tied": rng.integers(0, 4, 300).astype(float),
               "extreme": np.array([-np.inf, -1.7e308, -1.0, 0.0, 5e-324, 1e-323, 2.0, 1.7e308, np.inf, np.nan, np.nan]),
               "single": np.array([7.0])}
    rows = [(name, float(v)) for name, values in columns.items() for v in values]
    values = spark.createDataFrame(rows, "column string, value double")
    wanted = [(name, place) for name, v in columns.items() for place in range(0, len(v), 1 if len(v) < 20 else 37)]
    found = profile.order_statistics(values, wanted)
    assert set(found) == set(wanted)
    for name, place in wanted:
        np.testing.assert_equal(found[name, place], np.sort(columns[name])[place])


def test_quartiles_interpolate_and_empty_columns_are_null(spark):
    rows = spark.createDataFrame([(float(v) ** 3, None) for v in range(10)] + [(None, None)], "a double, b int")
    a, b = profile.numeric_summary(rows, ["a", "b"]).collect()
    np.testing.assert_allclose([a.p25, a.p50, a.p75], np.quantile(np.arange(10.0) ** 3, [0.25, 0.5, 0.75]))
    assert (a.n, a["min"], a["max"]) == (10, 0.0, 729.0)
    assert tuple(b) == ("b", 0, None, None, None, None, None, None, None)
