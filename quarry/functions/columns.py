"""Column-level helpers. Everything here returns a ``Column`` built from Spark
built-ins, so it stays inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Whole-cell placeholder values that mean "not known" in raw account exports.
SENTINELS = ("-unknown-", "untracked", "Other/Unknown")

# Upper bounds of the age intervals; the interval index is the position of the
# first bound above the age, and FALLBACK marks a null age or one above them all.
AGE_BOUNDS = (15, 20, 25, 30, 35, 40, 60, 100)
AGE_FALLBACK = 15


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_timestamp(c) -> Column:
    """A ``yyyyMMddHHmmss`` number as TIMESTAMP_NTZ; null unless it is exactly
    14 digits forming a real calendar time."""
    s = col_of(c).cast("string")
    ok = s.rlike("^[0-9]{14}$")
    ts = F.try_make_timestamp_ntz(
        F.substring(s, 1, 4).cast("int"), F.substring(s, 5, 2).cast("int"),
        F.substring(s, 7, 2).cast("int"), F.substring(s, 9, 2).cast("int"),
        F.substring(s, 11, 2).cast("int"), F.substring(s, 13, 2).cast("int"))
    return F.when(ok, ts)


def month_day_year_date(c) -> Column:
    """Parse text such as ``07 4, 2013`` (month, day, four-digit year; no leading
    zeros required) to a DATE; null when it does not parse."""
    s = F.trim(col_of(c))
    m = F.regexp_extract(s, r"^(\d{1,2}) (\d{1,2}), (\d{4})$", 1)
    d = F.regexp_extract(s, r"^(\d{1,2}) (\d{1,2}), (\d{4})$", 2)
    y = F.regexp_extract(s, r"^(\d{1,2}) (\d{1,2}), (\d{4})$", 3)
    return F.when(m != "", F.try_make_timestamp_ntz(
        y.cast("int"), m.cast("int"), d.cast("int"), F.lit(0), F.lit(0), F.lit(0)).cast("date"))


def day_lag(start, end) -> Column:
    """Whole days from ``start`` to ``end``; negative allowed, null if either is null."""
    return F.datediff(col_of(end), col_of(start))


def weekday_monday0(c) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(col_of(c))


def null_sentinel(c, values: Sequence[str] = SENTINELS) -> Column:
    """Whole-value, case-sensitive matches of ``values`` become null."""
    x = col_of(c)
    return F.when(~x.isin(*values), x)


def null_sentinels(df: DataFrame, values: Sequence[str] = SENTINELS) -> DataFrame:
    """Apply :func:`null_sentinel` to every string column, keeping column order."""
    return df.select([
        null_sentinel(f.name, values).alias(f.name) if isinstance(f.dataType, StringType)
        else F.col(f.name) for f in df.schema.fields])


def missing_indicator(c) -> Column:
    return col_of(c).isNull().cast("int")


def null_outside(c, lo: float, hi: float) -> Column:
    """Values outside [lo, hi] become null; the bounds themselves are kept."""
    x = col_of(c)
    return F.when(x.between(lo, hi), x)


def bucketize(c, uppers: Sequence[float] = AGE_BOUNDS, fallback: int = AGE_FALLBACK) -> Column:
    """Index of the first bound strictly above the value; ``fallback`` when the
    value is null or not below any bound."""
    x = col_of(c)
    expr = None
    for i, b in enumerate(uppers):
        expr = F.when(x < b, F.lit(i)) if expr is None else expr.when(x < b, F.lit(i))
    return expr.otherwise(F.lit(fallback))


def seeded_hash(seed, *keys) -> Column:
    """Uniform 60-bit BIGINT from ``md5(seed || ':' || key)``: the first 15 hex
    digits of the digest. Deterministic, so draws do not depend on partitioning.
    Several keys are joined with an ASCII unit separator."""
    key = keys[0] if len(keys) == 1 else F.concat_ws("\u001f", *[col_of(k).cast("string") for k in keys])
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col_of(key).cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def ascii_words(c) -> Column:
    """Lower-case, then maximal runs of a-z. Digits, apostrophes, hyphens and
    accented letters split words."""
    return F.regexp_extract_all(F.lower(F.coalesce(col_of(c), F.lit(""))), F.lit("[a-z]+"), 0)


def word_tokens(c) -> Column:
    """Lower-cased runs of two or more word characters (Unicode letters, digits,
    underscore)."""
    return F.regexp_extract_all(F.lower(F.coalesce(col_of(c), F.lit(""))),
                                F.lit(r"(?U)\b\w\w+\b"), 0)
