"""Nested records delivered one per text line.

Lines are parsed with Spark's JSON reader in lenient mode (single-quoted names
and strings accepted). Nothing is ever evaluated: a line that is not such an
object, including Python-literal text with ``None`` or ``True``, goes to the
quarantine with its file and raw text. So does a line with anything after the
object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# Fields of the item metadata kept for analysis; image, related-item and
# sales-rank fields (and anything unknown) are pruned at parse time.
ITEM_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("brand", T.StringType()),
    T.StructField("categories", T.ArrayType(T.ArrayType(T.StringType()))),
])

LENIENT_JSON = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false",
                "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def only_object(line: str) -> Column:
    """Whether a line holds one object and nothing else: followed by a second one that
    we know, it makes a list of two."""
    both = F.concat(F.lit("["), F.col(line), F.lit(',{"end_of_line":true}]'))
    ends = F.from_json(both, "array<struct<end_of_line:boolean>>", LENIENT_JSON)
    return F.coalesce((F.size(ends) == 2) & F.get(ends, F.lit(1))["end_of_line"], F.lit(False))


def parse_records(lines: DataFrame, schema: T.StructType = ITEM_SCHEMA, line_col: str = "line",
                  key: str = "asin", keep: tuple[str, ...] = ("file",)) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (parsed records, quarantine).

    Lines of white space are skipped. A record is valid when its line is one object
    that carries ``key``; the quarantine keeps ``keep`` columns, the line and a
    reason. Numbers may be quoted; what is not a number is null.
    """
    numeric = {f.name for f in schema.fields if isinstance(f.dataType, T.NumericType)}
    read_as = [T.StructField(f.name, T.StringType()) if f.name in numeric else f for f in schema.fields]
    with_corrupt = T.StructType([*read_as, T.StructField(CORRUPT, T.StringType())])
    parsed = (lines.where(F.col(line_col).rlike(r"(?U)\S"))
              .select(*keep, line_col, F.from_json(F.col(line_col), with_corrupt, LENIENT_JSON).alias("__r"),
                      only_object(line_col).alias("__only")))
    valid = F.col("__only") & F.col(f"__r.{key}").isNotNull()
    good = parsed.where(valid).select(*[
        (F.col(f"__r.{f.name}").try_cast(f.dataType) if f.name in numeric else F.col(f"__r.{f.name}")).alias(f.name)
        for f in schema.fields])
    bad = parsed.where(~valid).select(
        *keep, line_col,
        F.when(~F.col("__only") | F.col(f"__r.{CORRUPT}").isNotNull(), F.lit("not lenient JSON object"))
         .otherwise(F.lit(f"no {key}")).alias("reason"))
    return good, bad


def distinct_by_key(records: DataFrame, key: str = "asin") -> DataFrame:
    """One row per key: identical deliveries collapse; among differing records
    the smallest by value is kept, so the choice is deterministic."""
    others = [c for c in records.columns if c != key]
    return (records.groupBy(key).agg(F.min(F.struct(*others)).alias("__v"))
            .select(key, *[F.col(f"__v.{c}").alias(c) for c in others]))
