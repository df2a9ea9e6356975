"""Ranked search against scores of every document, worked out one by one."""

import math
import os
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected_ranks(docs, items, k=10):
    counts = [(doc_id, Counter(words_of(text))) for doc_id, text in docs]
    documents = sum(bool(c) for _, c in counts)
    all_words = sum(c.total() for _, c in counts)
    having = Counter(w for _, c in counts for w in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(words_of(text))
    rows = []
    for item, words in wanted.items():
        scores = []
        for doc_id, own in counts:
            norm = 10 + 90 * own.total() * documents // max(1, all_words)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * having[w] + 1)))
                        * (10 ** 9 * own[w] // (1000 * own[w] + 8 * norm)) for w in words if w in own)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        rows += [(item, rank, None if none else doc_id, -score)
                 for rank, (score, none, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


def found_ranks(docs, items):
    return sorted(map(tuple, ranked_search.rank_documents(docs, items).collect()), key=str)


def test_ranks_equal_those_of_all_scores(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text")
    items = spark.read.parquet(os.path.join(small_dir, "benchmark.parquet")).select("item_id", "text")
    assert found_ranks(docs, items) == expected_ranks(docs.collect(), items.collect())


def test_odd_rows_and_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_WORDS", 4)
    monkeypatch.setattr(ranked_search, "BUCKET_VECTORS", 5)
    docs = [(n, f"red fox {'blue ' * (n % 4)} word{n % 7}") for n in range(40)]
    docs += [(None, "green fox"), (3, "red fox"), (3, "red fox"), (50, None), (51, ""), (52, ";; "), (53, "Fox É é " * 3000)]
    items = [(1, "The FOX is red"), (2, "blue, blue; green"), (3, None), (4, ""), (5, "unheard"), (6, "É word3"), (2, "word1")]
    table = spark.createDataFrame([(*row, "own") for row in docs], "doc_id long, text string, score string")
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert found_ranks(table, asked) == expected_ranks(docs, items)
    assert found_ranks(table.limit(0), asked) == [] == found_ranks(table, asked.limit(0))


def test_bounds_leave_out_most_scores():
    random = np.random.default_rng(1)
    matrix = np.where(random.random((256, 40)) < 0.2, random.integers(1, 1000, (256, 40)), 0)
    matrix[:12] += 900
    lengths = np.sqrt((matrix.astype(float) ** 2).sum(axis=1))
    order = np.argsort(-lengths)
    block = ranked_search.item_blocks([np.arange(10), np.arange(20, 40)], np.arange(40))[0]
    best = ranked_search.BestDocuments(np.ones(2, dtype=np.int64), 10)
    ids, scored = np.arange(256), 0
    for at in range(0, 256, 32):
        part = order[at:at + 32]
        scored += ranked_search.search_bucket(block, ids[part], lengths[part], matrix[part][:, block.words], best)
    assert scored < 256
    for item, own in enumerate([slice(0, 10), slice(20, 40)]):
        scores = matrix[:, own].sum(axis=1)
        assert best.ids[item].tolist() == np.lexsort((ids, -scores))[:10].tolist()


def test_ids_keep_their_type(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    items = spark.createDataFrame([("q", "b")], "item_id string, text string")
    row = ranked_search.rank_documents(docs, items).select("*", F.lit(1).alias("one")).first()
    assert row.item_id == "q" and row.doc_id == 1 and row["rank"] == 1
