"""Lexicon sentiment of annual-report risk sections.

Tokens are lower-cased runs of a-z over the whole text; every occurrence of a
lexicon word counts, with no stemming or negation. The word list is cleaned
once and broadcast after its size has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import ascii_words
from quarry.operators import text
from quarry.sources.tables import read_table


def lexicon_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.clean_lexicon(read_table(spark, data_dir, "lexicon"))


def filing_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "filings")
    return docs.select("doc_id", F.size(ascii_words("text")).cast("bigint").alias("n_tokens"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The text files of a folder as documents, each whole and unchanged, with its
    number of words; a file is named by its number."""
    # Spark's file sources pass over empty files; this reader does not.
    files = spark.createDataFrame(spark.sparkContext.wholeTextFiles(f"{folder}/*.txt"), "path string, text string")
    return files.select(F.regexp_extract("path", r"([0-9]+)[.]txt$", 1).cast("bigint").alias("doc_id"), "text",
                        F.size(ascii_words("text")).cast("bigint").alias("n_tokens"))


def score_filings(filings: DataFrame, lexicon: DataFrame) -> DataFrame:
    size = text.clean_lexicon(lexicon).count()
    return text.lexicon_sentiment(filings, lexicon, "doc_id", "text", carry=("company", "fiscal_year"),
                                  lexicon_size=size)


def filing_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_filings(read_table(spark, data_dir, "filings"), read_table(spark, data_dir, "lexicon"))


def pool_by_company_year(scored: DataFrame) -> DataFrame:
    """Pooled tokens of each company's filings per fiscal year."""
    return (scored.where(F.col("company").isNotNull())
            .groupBy("company", "fiscal_year")
            .agg(F.count(F.lit(1)).alias("filings"), F.sum("n_tokens").cast("bigint").alias("n_tokens"),
                 F.sum("n_pos").cast("bigint").alias("n_pos"), F.sum("n_neg").cast("bigint").alias("n_neg"))
            .withColumn("score", F.try_divide(F.col("n_pos") - F.col("n_neg"), F.col("n_tokens")).cast("double")))


def company_year_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return pool_by_company_year(filing_sentiment(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

LEXICON_WORDS_SQL = r"""
SELECT word, CASE WHEN max(CASE WHEN pol = 'positive' THEN 1 ELSE 0 END) = 1 THEN 'positive' ELSE 'negative' END AS polarity
FROM (SELECT lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) AS word, lower(trim(polarity)) AS pol FROM lexicon)
WHERE word <> '' GROUP BY word
"""

FILING_WORD_COUNTS_SQL = """
SELECT doc_id, CAST(len(regexp_extract_all(lower(coalesce(text, '')), '[a-z]+')) AS BIGINT) AS n_tokens FROM filings
"""

FILING_SENTIMENT_SQL = f"""
WITH lex AS ({LEXICON_WORDS_SQL}),
tok AS (SELECT doc_id, company, fiscal_year, regexp_extract_all(lower(coalesce(text, '')), '[a-z]+') AS t FROM filings),
w AS (SELECT doc_id, unnest(t) AS word FROM tok),
c AS (SELECT doc_id, count(*) FILTER (WHERE polarity = 'positive') AS n_pos,
             count(*) FILTER (WHERE polarity = 'negative') AS n_neg
      FROM w JOIN lex USING (word) GROUP BY doc_id)
SELECT doc_id, company, fiscal_year, CAST(len(t) AS BIGINT) AS n_tokens,
  CAST(coalesce(n_pos, 0) AS BIGINT) AS n_pos, CAST(coalesce(n_neg, 0) AS BIGINT) AS n_neg,
  CASE WHEN len(t) > 0 THEN (coalesce(n_pos, 0) - coalesce(n_neg, 0)) / len(t) END AS score
FROM tok LEFT JOIN c USING (doc_id)
"""

COMPANY_YEAR_SENTIMENT_SQL = f"""
WITH s AS ({FILING_SENTIMENT_SQL})
SELECT company, fiscal_year, CAST(count(*) AS BIGINT) AS filings, CAST(sum(n_tokens) AS BIGINT) AS n_tokens,
  CAST(sum(n_pos) AS BIGINT) AS n_pos, CAST(sum(n_neg) AS BIGINT) AS n_neg,
  CASE WHEN sum(n_tokens) > 0 THEN (sum(n_pos) - sum(n_neg)) / sum(n_tokens) END AS score
FROM s WHERE company IS NOT NULL GROUP BY company, fiscal_year
"""
