"""Text operators: token counts, lexicon sentiment, n-gram vocabulary and
TF-IDF, all as array expressions and grouped aggregates.

Documents are never gathered: tokens are exploded to (doc, term) rows and
counted with partial aggregation; the lexicon and the vocabulary are small,
bounded tables joined by broadcast.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import ascii_words, word_tokens

STOP_WORDS_FILE = os.path.join(os.path.dirname(__file__), "..", "functions", "english_stop_words.txt")
# Largest lexicon that is broadcast to every task; larger word lists are joined
# with a shuffle instead.
MAX_BROADCAST_WORDS = 5_000_000


def english_stop_words(path: str = STOP_WORDS_FILE) -> list[str]:
    with open(path, encoding="utf-8") as fh:
        return [w.strip() for w in fh if w.strip() and not w.startswith("#")]


def clean_lexicon(lexicon: DataFrame, word: str = "word", polarity: str = "polarity") -> DataFrame:
    """One lower-case word per row, stripped of white space (carriage returns
    included); empty words dropped; a word in both lists is positive."""
    w = F.lower(F.regexp_replace(F.col(word), r"^\s+|\s+$", ""))
    cleaned = lexicon.select(w.alias("word"), F.lower(F.trim(F.col(polarity))).alias("polarity")).where(
        F.col("word") != "")
    return (cleaned.groupBy("word")
            .agg(F.max((F.col("polarity") == "positive").cast("int")).alias("__pos"))
            .select("word", F.when(F.col("__pos") == 1, F.lit("positive")).otherwise(F.lit("negative"))
                    .alias("polarity")))


def lexicon_sentiment(docs: DataFrame, lexicon: DataFrame, id_col: str = "doc_id", text: str = "text",
                      carry: Sequence[str] = (), lexicon_size: int | None = None) -> DataFrame:
    """Per document: tokens, positive and negative occurrences and
    ``(pos - neg) / tokens`` (null for an empty document, which is kept).

    Tokens are exploded and joined to the lexicon (broadcast when its size is
    known to be bounded), then counted back per document."""
    toks = docs.select(id_col, *carry, ascii_words(text).alias("__t"))
    n_tok = toks.select(id_col, *carry, F.size("__t").cast("bigint").alias("n_tokens"))
    words = toks.select(id_col, F.explode("__t").alias("word"))
    lex = clean_lexicon(lexicon)
    if lexicon_size is not None and lexicon_size <= MAX_BROADCAST_WORDS:
        lex = F.broadcast(lex)
    hits = (words.join(lex, "word")
            .groupBy(id_col).agg(F.count_if(F.col("polarity") == "positive").alias("n_pos"),
                                 F.count_if(F.col("polarity") == "negative").alias("n_neg")))
    out = n_tok.join(hits, id_col, "left").select(
        id_col, *carry, "n_tokens",
        F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("bigint").alias("n_neg"))
    return out.withColumn("score", F.try_divide(F.col("n_pos") - F.col("n_neg"), F.col("n_tokens")).cast("double"))


def ngrams(tokens: Column, n_min: int = 1, n_max: int = 3) -> Column:
    """All n-grams of length n_min..n_max, tokens joined by one space."""
    parts = []
    for n in range(n_min, n_max + 1):
        starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - F.lit(n - 1), F.lit(0)))
        parts.append(F.when(F.size(tokens) >= n, F.transform(
            starts, lambda i: F.array_join(F.slice(tokens, i, n), " "))).otherwise(F.array().cast("array<string>")))
    return F.concat(*parts)


def document_terms(docs: DataFrame, id_col: str, text: str, stop_words: Sequence[str],
                   n_min: int = 1, n_max: int = 3) -> DataFrame:
    """(id, term, c): count of each n-gram in each document, stop words removed
    before n-grams are formed."""
    toks = F.filter(word_tokens(text), lambda t: ~t.isin(*stop_words)) if stop_words else word_tokens(text)
    # As an argument the tokens are found once for each document, not once for each of its n-grams.
    terms = F.flatten(F.transform(F.array(toks), lambda found: ngrams(found, n_min, n_max)))
    return (docs.select(id_col, F.explode(terms).alias("term"))
            .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("c")))


def fit_vocabulary(terms: DataFrame, n_docs: int, min_df: float, max_df: float,
                   max_features: int) -> DataFrame:
    """Terms with ``min_df * N <= df <= max_df * N`` (inclusive), then the
    ``max_features`` largest by total count, ties by term. A top-k over one row
    per term."""
    stats = terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("c").cast("bigint").alias("total"))
    kept = stats.where((F.col("df") >= F.lit(min_df * n_docs)) & (F.col("df") <= F.lit(max_df * n_docs)))
    return kept.orderBy(F.col("total").desc(), F.col("term")).limit(max_features)


def tfidf(terms: DataFrame, vocabulary: DataFrame, n_docs: int, id_col: str) -> DataFrame:
    """``c * (ln((1 + N) / (1 + df)) + 1)`` per (doc, vocabulary term),
    L2-normalised per document; the vocabulary is a bounded broadcast table."""
    v = F.broadcast(vocabulary.select("term", "df"))
    raw = terms.join(v, "term").select(
        id_col, "term", (F.col("c") * (F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0)).alias("raw"))
    norm = raw.groupBy(id_col).agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("__norm"))
    return raw.join(norm, id_col).select(id_col, "term", (F.col("raw") / F.col("__norm")).alias("weight"))


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """Best ``k`` rows of each group under a total order (``row_number``;
    Spark plans a per-task group limit before the shuffle)."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
