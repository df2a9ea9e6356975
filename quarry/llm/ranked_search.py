"""Ranked word search: the documents that match each item best, exactly.

Every document becomes a vector of impacts, whole numbers that say how much each
word of the items counts in it. An item's score for a document is the sum of the
impacts of its words. Vectors are searched in order of length, in buckets:

- the Cauchy-Schwarz inequality bounds the score by the vector's length, so a
  bucket ends, or is left out, where that can't reach the item's cutoff;
- within it, the exact impacts of the item's rarest words and the length of the
  rest give a closer bound for each vector;
- what is left is scored exactly in integers.

The longest vectors of all are searched first, and give the first cutoffs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import map_texts
from quarry.llm.contamination import folded_words, item_parts
from quarry.session import scratch_path, ship_by_value
from quarry.sources.tables import read_table

ship_by_value(__name__)

RESULTS = 10
# Vectors in a bucket, and distinct words of the items that are searched for together, one item at least.
BUCKET_VECTORS, BLOCK_WORDS = 256, 8192
# Rarest words of an item whose impacts are looked at first.
FOCUS = 3
# The longest vectors that give the first cutoffs, as a share of all.
LONGEST = 0.01
# Stands for a document id that is null, which comes after all others.
NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class ItemBlock:
    """Items that are searched for together."""
    items: np.ndarray  # places in the list of all items
    words: np.ndarray  # numbers of their distinct words, sorted
    own: list[np.ndarray]  # for each item the places of its words in ``words``, rarest first


def item_words(rows: Sequence) -> dict[str, set[str]]:
    """The distinct words of each item, from (id, text) rows. Rows of one id are
    one item with the words of all of them."""
    found: dict[str, set[str]] = {}
    for item, text in rows:
        found.setdefault(item, set()).update(w for w in folded_words(text or "") if w)
    return {item: words for item, words in found.items() if words}


def item_blocks(items: list[np.ndarray], weights: np.ndarray) -> list[ItemBlock]:
    """The items, as arrays of word numbers, in blocks of few distinct words."""
    blocks, chosen, words = [], [], set()

    def close() -> None:
        known = np.array(sorted(words), dtype=np.int64)
        own = [np.searchsorted(known, items[i][np.argsort(-weights[items[i]], kind="stable")]) for i in chosen]
        blocks.append(ItemBlock(np.array(chosen), known, own))

    for place, own in enumerate(items):
        if chosen and len(words | set(own.tolist())) > BLOCK_WORDS:
            close()
            chosen, words = [], set()
        chosen.append(place)
        words |= set(own.tolist())
    if chosen:
        close()
    return blocks


def count_item_words(docs: DataFrame, doc_id: str, text: str, vocabulary: dict[str, int]) -> DataFrame:
    """Each document's number of words, ``n_words``, and how often it has each word
    of the items: ``words`` and ``counts``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        def count(t: str) -> tuple:
            found = Counter(map(shared.value.get, all_words := [w for w in folded_words(t) if w]))
            found.pop(None, None)
            return len(all_words), list(found), list(found.values())

        return lambda texts: [count(t) for t in texts]

    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    return map_texts(rows, "text", ("doc_id",), "n_words long, words array<int>, counts array<int>", start)


def impact_vectors(counted: DataFrame, weights: np.ndarray, documents: int, all_words: int) -> DataFrame:
    """The ``impacts`` of each document's ``words``, and the ``length`` of that
    vector. Only documents with a word of the items are kept."""
    shared = counted.sparkSession.sparkContext.broadcast(weights)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, offsets = batch.column("words"), batch.column("words").offsets.to_numpy().astype(np.int64)
            sizes = np.diff(offsets)
            n_words = batch.column("n_words").to_numpy().astype(np.int64)
            norm = np.repeat(10 + 90 * n_words * documents // all_words, sizes)
            counts = batch.column("counts").flatten().to_numpy().astype(np.int64)
            impacts = shared.value[words.flatten().to_numpy()] * (1_000_000_000 * counts // (1000 * counts + 8 * norm))
            squares = np.concatenate([[0.0], np.cumsum(impacts.astype(np.float64) ** 2)])
            # Whole squares of this size aren't exact in a sum, so the bound is rounded up.
            length = np.sqrt(squares[offsets[1:] - offsets[0]] - squares[offsets[:-1] - offsets[0]] + squares[-1] * 1e-12)
            lists = pa.ListArray.from_arrays(pa.array((offsets - offsets[0]).astype(np.int32)), pa.array(impacts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), words, lists, pa.array(length)],
                                             names=["doc_id", "words", "impacts", "length"])

    return counted.where(F.size("words") > 0).mapInArrow(
        weigh, "doc_id long, words array<int>, impacts array<long>, length double")


class BestDocuments:
    """The best documents met so far for each item, and the score that the next one
    has to reach."""

    def __init__(self, cutoffs: np.ndarray, k: int):
        self.cutoffs, self.k = cutoffs.copy(), k
        self.scores = [np.zeros(0, dtype=np.int64)] * len(cutoffs)
        self.ids = [np.zeros(0, dtype=np.int64)] * len(cutoffs)

    def add(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores[item], scores]), np.concatenate([self.ids[item], ids])
        best = np.lexsort((ids, -scores))[:self.k]
        self.scores[item], self.ids[item] = scores[best], ids[best]
        if len(best) == self.k:
            self.cutoffs[item] = max(self.cutoffs[item], scores[best[-1]])


def search_bucket(block: ItemBlock, ids: np.ndarray, lengths: np.ndarray, matrix: np.ndarray, best: BestDocuments) -> int:
    """Search a bucket, vectors in falling order of length, for the items of a block.
    ``matrix`` holds the impacts of the block's words. Returns the number of
    scores worked out."""
    scored = 0
    for item, own in zip(block.items.tolist(), block.own):
        cutoff = best.cutoffs[item]
        reach = int(np.searchsorted(-lengths, -cutoff / np.sqrt(len(own)), side="right"))
        if not reach:
            continue
        first = matrix[:reach, own[:FOCUS]].astype(np.float64)
        rest = np.sqrt(np.maximum(lengths[:reach] ** 2 * (1 + 1e-9) - (first ** 2).sum(axis=1), 0))
        bound = first.sum(axis=1) + rest * np.sqrt(max(0, len(own) - FOCUS))
        left = np.flatnonzero(bound * (1 + 1e-9) >= cutoff)
        scores = matrix[np.ix_(left, own)].sum(axis=1)
        scored += len(left)
        good = scores >= cutoff
        if good.any():
            best.add(item, ids[left[good]], scores[good])
    return scored


def search_vectors(vectors: DataFrame, items: list[np.ndarray], weights: np.ndarray, cutoffs: np.ndarray,
                   k: int) -> DataFrame:
    """``item`` (its place), ``doc_id`` and ``score`` of the best vectors of each
    partition for each item, with a score of its cutoff at least. Items are given
    by the numbers of their words."""
    shared = vectors.sparkSession.sparkContext.broadcast((items, weights, cutoffs))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, cutoffs = shared.value
        blocks = item_blocks(items, weights)
        best = BestDocuments(cutoffs, k)
        for batch in batches:
            batch = batch.take(pa.array(np.argsort(-batch.column("length").to_numpy(), kind="stable")))
            for at in range(0, batch.num_rows, BUCKET_VECTORS):
                part = batch.slice(at, BUCKET_VECTORS)
                ids = part.column("doc_id").fill_null(NO_ID).to_numpy()
                lengths = part.column("length").to_numpy()
                rows = np.repeat(np.arange(part.num_rows), np.diff(part.column("words").offsets.to_numpy()))
                words, impacts = (part.column(c).flatten().to_numpy() for c in ("words", "impacts"))
                for block in blocks:
                    if (lengths[0] * np.sqrt([len(own) for own in block.own]) < best.cutoffs[block.items]).all():
                        continue
                    places = np.minimum(np.searchsorted(block.words, words), len(block.words) - 1)
                    held = block.words[places] == words
                    matrix = np.zeros((part.num_rows, len(block.words)), dtype=np.int64)
                    matrix[rows[held], places[held]] = impacts[held]
                    search_bucket(block, ids, lengths, matrix, best)
        places = np.repeat(np.arange(len(cutoffs)), [len(s) for s in best.scores])
        if len(places):
            ids = np.concatenate(best.ids)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(ids, mask=ids == NO_ID),
                                              pa.array(np.concatenate(best.scores))], names=["item", "doc_id", "score"])

    return vectors.mapInArrow(search, "item long, doc_id long, score long")


def best_of_all(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each item with their ``rank``."""
    by_score = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = RESULTS, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """For each item the k documents with the highest scores above 0: item_id, rank
    from 1, doc_id and score.

    Words are runs of letters and digits; only A-Z are lower-cased. Null and empty
    texts have none. A word's weight is floor(1000 ln((2N + 2) / (2 df + 1))) for N
    documents with words, df of them with this one; its impact falls with the
    document's length. Equal scores are in order of doc_id, a whole number, null
    last. Items are searched for in parts of bounded size; each part reads the
    documents once.
    """
    spark, results = docs.sparkSession, []
    for part in item_parts(items, item_id, item_text):
        wanted = item_words(part.select(F.col(item_id).cast("string"), item_text).collect())
        vocabulary = {word: n for n, word in enumerate(sorted(set().union(*wanted.values())))}
        folder = scratch_path(spark, "ranked-search")
        count_item_words(docs, doc_id, text, vocabulary).write.parquet(f"{folder}/counts")
        counted = spark.read.parquet(f"{folder}/counts")
        total = counted.where("n_words > 0").agg(F.count("*"), F.sum("n_words")).first()
        documents, all_words = total[0], total[1] or 1
        having = np.zeros(len(vocabulary), dtype=np.int64)
        for word, n in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect():
            having[word] = n
        weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * having + 1))).astype(np.int64)
        impact_vectors(counted, weights, documents, all_words).write.parquet(f"{folder}/vectors")
        vectors = spark.read.parquet(f"{folder}/vectors")
        asked = [np.array(sorted(vocabulary[w] for w in words)) for words in wanted.values()]

        cutoffs = np.ones(len(wanted), dtype=np.int64)
        longest = vectors.agg(F.percentile_approx("length", 1 - LONGEST)).first()[0]
        if longest is not None:
            first = best_of_all(search_vectors(vectors.where(F.col("length") >= longest), asked, weights, cutoffs, k), k)
            for row in first.where(F.col("rank") == k).collect():
                cutoffs[row.item] = row.score
        found = best_of_all(search_vectors(vectors, asked, weights, cutoffs, k), k)
        names = F.array(*map(F.lit, wanted)) if wanted else F.array(F.lit(""))
        results.append(found.select(F.get(names, F.col("item").cast("int")).cast(items.schema[item_id].dataType).alias(item_id),
                                    "rank", F.col("doc_id").alias(doc_id), "score"))
    ranked = results[0]
    for more in results[1:]:
        ranked = ranked.union(more)
    return ranked


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
