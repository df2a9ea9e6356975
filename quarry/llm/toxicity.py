"""Toxic documents, found by a small convolutional network over hashed words.

A word's vector is the sum of the vectors of its pieces: the word itself and its
beginnings, each by hash from one table. Filters of several widths slide over
the words of a text: narrow ones see words in order, wide ones add up the words
in their window, so that they tell scattered abuse from a single odd word. Of
each filter the highest value in the text counts. All labelled documents are
learned from: they are dealt into parts, a copy of the network learns from each
part, and after each pass the copies are averaged.

A document's score is 0.5 where it is as likely toxic as not among the labelled
documents that are kept from the network. These also give each language a
threshold of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import map_texts
from quarry.llm.contamination import FOLD
from quarry.llm.quality import held_out
from quarry.session import ship_by_value
from quarry.sources.tables import read_table

ship_by_value(__name__)

# Bytes of labelled text, about, that one copy of the network learns from in a pass.
PART_BYTES = 24_000_000
TOXIC_FROM = 0.5
# One in so many of them is kept to set thresholds.
CALIBRATION = 5
# A language with fewer toxic documents among those takes the threshold of all.
LEAST_TOXIC = 10

BUCKETS, DIMENSIONS = 1 << 17, 8
# Bytes of a word's beginnings that are pieces beside the word itself.
BEGINNINGS = (4, 5, 6, 7)
# Filters of each width. Those up to NARROW have weights of their own for each place.
WIDTHS, NARROW, FILTERS = (1, 3, 16, 64), 3, 8
# Pieces in fewer of the labelled texts say nothing.
LEAST_TEXTS = 8
EPOCHS, BATCH, RATE, DECAY, SEED = 5, 64, 0.05, 1e-4, 5
# Texts whose words are hashed together.
TOGETHER = 16
# Words of a text that the filters see at one time.
SPAN = 1 << 16
# Bits for each labelled document in the filter that goes before the join.
MARKS = 16
# Numbers of a vector that are added up together.
CHUNK = 1 << 14

ODD = np.uint64(0x9E3779B97F4A7C15)


def word_pieces(text: str) -> np.ndarray:
    """For each word of a text the table rows of its pieces. Words are runs of
    letters and digits, with only A-Z lower-cased."""
    return pieces_of([text])[0]


def pieces_of(texts: Sequence[str]) -> list[np.ndarray]:
    """``word_pieces`` of each text; numpy is slow on short texts one by one."""
    found = []
    for first in range(0, len(texts), TOGETHER):
        some = [b" " + text.encode("utf-8").translate(FOLD) for text in texts[first:first + TOGETHER]]
        data = np.frombuffer(b"".join(some) + b" ", dtype=np.uint8)
        edges = np.flatnonzero(np.diff(data != 32)) + 1
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        ends = np.cumsum([len(text) for text in some])
        found += np.split(hashed(data, starts, lengths), np.searchsorted(starts, ends[:-1]))
    return found


def hashed(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Table rows of the pieces of the words that lie in ``data``."""
    if not len(starts):
        return np.zeros((0, 1 + len(BEGINNINGS)), dtype=np.int32)
    powers = np.cumprod(np.full(int(lengths.max()) + 1, ODD))
    data, starts = data[starts[0]:], starts - starts[0]
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    summed = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * powers.take(place, mode="clip"), out=summed[1:])
    before = summed.take(starts)
    mixed = np.empty((len(starts), 1 + len(BEGINNINGS)), dtype=np.uint64)
    mixed[:, 0] = summed.take(starts + lengths) - before + ODD
    for n, size in enumerate(BEGINNINGS, 1):
        mixed[:, n] = summed.take(starts + np.minimum(size, lengths)) - before + np.uint64(size)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(BUCKETS)).astype(np.int32)


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """What a filter of a width sees at each place: the last ``width`` word vectors,
    one after the other if narrow, else their sum. Wide ones are powers of 2."""
    if width <= NARROW:
        size = words.shape[1]
        seen = np.zeros((len(words), width * size), words.dtype, order="F")
        for n in range(min(width, len(words))):
            seen[n:, n * size:(n + 1) * size] = words[:len(words) - n]
        return seen
    summed, seen = words.copy(order="F"), 1
    while seen < min(width, len(words)):
        summed[seen:] += summed[:-seen].copy(order="F")
        seen *= 2
    return summed


def spread(slopes: np.ndarray, width: int) -> np.ndarray:
    """The reverse of ``windows``: slopes of word vectors from those of windows."""
    if width > NARROW:
        return windows(slopes[::-1], width)[::-1]
    size = slopes.shape[1] // width
    total = slopes[:, :size].copy(order="F")
    for n in range(1, width):
        total[:-n] += slopes[n:, n * size:(n + 1) * size]
    return total


def texts_having(texts: Sequence[np.ndarray]) -> np.ndarray:
    """For each table row the number of texts with such a piece."""
    having = np.zeros(BUCKETS, dtype=np.int64)
    for text in texts:
        having[text] += 1  # once, however often a piece occurs
    return having


def first_weights(texts: Sequence[np.ndarray]) -> dict[str, np.ndarray]:
    """Random weights to begin with; pieces that few of the texts have stay at 0."""
    return weights_for(texts_having(texts))


def weights_for(having: np.ndarray) -> dict[str, np.ndarray]:
    """As ``first_weights``, from the number of texts that have each piece."""
    random = np.random.default_rng(SEED)

    def drawn(*shape: int, scale: float) -> np.ndarray:
        return random.normal(0, scale, shape).astype(np.float32)

    weights = {"table": drawn(BUCKETS, DIMENSIONS, scale=0.05) * (having >= LEAST_TEXTS)[:, None],
               "out": drawn(len(WIDTHS) * FILTERS, scale=0.3), "shift": np.zeros(1, np.float32)}
    for width in WIDTHS:
        seen = DIMENSIONS * (width if width <= NARROW else 1)
        weights[f"filter{width}"] = drawn(seen, FILTERS, scale=0.5 / np.sqrt(seen))
        weights[f"bias{width}"] = np.zeros(FILTERS, np.float32)
    return weights


class TextNetwork:
    """Scores texts by its weights, and learns them."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights
        self.known = weights["table"].any(axis=1)
        self.squares = {name: np.full_like(w, 1e-6) for name, w in weights.items()}

    def vectors(self, pieces: np.ndarray) -> np.ndarray:
        total = self.weights["table"].take(pieces[:, 0], axis=0)
        for n in range(1, pieces.shape[1]):
            total += self.weights["table"].take(pieces[:, n], axis=0)
        return np.maximum(total, 0, order="F")

    def raw_score(self, pieces: np.ndarray) -> float:
        """The score of a text before the logistic function. Long texts are seen in
        overlapping parts."""
        peaks = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        for at in range(0, len(pieces), SPAN):
            before = min(at, WIDTHS[-1])
            words = self.vectors(pieces[at - before:at + SPAN])
            found = [(windows(words, w)[before:] @ self.weights[f"filter{w}"] + self.weights[f"bias{w}"]).max(axis=0)
                     for w in WIDTHS]
            peaks = np.maximum(peaks, np.concatenate(found))
        return float(peaks @ self.weights["out"] + self.weights["shift"][0])

    def laid_out(self, texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Texts one after the other, with room before each for windows that begin
        before it: all pieces, where each text starts, each word's place, and the word
        vectors by place."""
        pieces = np.concatenate(texts)
        starts = np.cumsum([WIDTHS[-1] + len(t) for t in texts]) - [len(t) for t in texts]
        places = np.concatenate([np.arange(s, s + len(t)) for s, t in zip(starts, texts)])
        words = np.zeros((int(places[-1]) + 1, DIMENSIONS), np.float32, order="F")
        for column, own in zip(words.T, self.vectors(pieces).T):
            column[places] = own
        return pieces, starts, places, words

    def raw_scores(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """``raw_score`` of each text, many at a time."""
        short = np.array([0 < len(t) <= SPAN for t in texts], dtype=bool)
        scores = np.array([0 if few else self.raw_score(t) for few, t in zip(short, texts)], dtype=np.float64)
        short = np.flatnonzero(short)
        for some in (short[at:at + BATCH] for at in range(0, len(short), BATCH)):
            own = [texts[n] for n in some]
            _, starts, _, words = self.laid_out(own)
            # The highest values within each text; those between texts are left out.
            bounds = np.stack([starts, starts + [len(t) for t in own]], axis=1).ravel()[:-1]
            found = [np.maximum.reduceat(self.weights[f"filter{w}"].T @ windows(words, w).T, bounds, axis=1)[:, ::2].T
                     + self.weights[f"bias{w}"] for w in WIDTHS]
            scores[some] = np.maximum(np.concatenate(found, axis=1), 0) @ self.weights["out"] + self.weights["shift"][0]
        return scores

    def step(self, name: str, slope: np.ndarray, rows: np.ndarray | None = None) -> None:
        weights, squares = self.weights[name], self.squares[name]
        rows = np.arange(len(weights)) if rows is None else rows
        before = weights.take(rows, axis=0)
        slope = slope + DECAY * before
        summed = squares.take(rows, axis=0) + slope ** 2
        squares[rows], weights[rows] = summed, before - RATE * slope / np.sqrt(summed)

    def learn(self, texts: Sequence[np.ndarray], labels: np.ndarray) -> None:
        """One step of gradient descent over a batch of texts, none without words."""
        pieces, starts, places, words = self.laid_out(texts)
        seen, peaks, peak_at = {}, [], []
        for width in WIDTHS:
            seen[width] = windows(words, width)
            # A row for each filter, so that the values of one lie side by side.
            values = self.weights[f"filter{width}"].T @ seen[width].T
            at = np.stack([s + values[:, s:s + len(t)].argmax(axis=1) for s, t in zip(starts, texts)])
            peaks.append(np.maximum(values[np.arange(FILTERS), at] + self.weights[f"bias{width}"], 0))
            peak_at.append(at)
        features = np.concatenate(peaks, axis=1)
        raw = features @ self.weights["out"] + self.weights["shift"][0]
        error = ((1 / (1 + np.exp(-raw))) - labels).astype(np.float32) / len(texts)
        slopes = np.where(features > 0, error[:, None] * self.weights["out"], 0)
        word_slopes = np.zeros_like(words)  # in the same order
        for n, width in enumerate(WIDTHS):
            own = slopes[:, n * FILTERS:(n + 1) * FILTERS]
            of_peaks = np.zeros((FILTERS, len(words)), np.float32)
            of_peaks[np.arange(FILTERS), peak_at[n]] = own
            word_slopes += spread((self.weights[f"filter{width}"] @ of_peaks).T, width)
            self.step(f"filter{width}", (of_peaks @ seen[width]).T)
            self.step(f"bias{width}", own.sum(axis=0))
        self.step("out", features.T @ error)
        self.step("shift", error.sum(keepdims=True))
        word_slopes *= words > 0
        moved = np.flatnonzero(word_slopes.T.any(axis=0))
        if len(moved):
            rows = pieces.take(np.searchsorted(places, moved), axis=0).ravel()
            known = np.flatnonzero(self.known.take(rows))
            order = known.take(np.argsort(rows.take(known), kind="stable"))
            rows = rows.take(order)
            begins = np.flatnonzero(np.diff(rows, prepend=-1))
            slopes = np.ascontiguousarray(word_slopes[moved]).take(order // pieces.shape[1], axis=0)
            if len(begins):
                self.step("table", np.add.reduceat(slopes, begins, axis=0), rows.take(begins))


def learn_texts(network: TextNetwork, texts: Sequence[np.ndarray], labels: np.ndarray, random: np.random.Generator) -> None:
    """One pass over texts, given as word pieces, in random order. Of a very long text
    the part with the highest score is learned from."""
    chosen, words = [], 0
    for n in random.permutation(np.flatnonzero([len(t) > 0 for t in texts])):
        text = texts[n]
        if len(text) > SPAN:
            text = max((text[at:at + SPAN] for at in range(0, len(text), SPAN)), key=network.raw_score)
        if chosen and (len(chosen) == BATCH or words + len(text) > 2 * SPAN):
            network.learn([t for t, _ in chosen], np.array([label for _, label in chosen]))
            chosen, words = [], 0
        chosen.append((text, labels[n]))
        words += len(text)
    if chosen:
        network.learn([t for t, _ in chosen], np.array([label for _, label in chosen]))


def labelled(rows: Iterator[Row], kept: bool) -> Iterator[list[Row]]:
    """Those rows that are ``kept`` from the network, or the others, in lists with about
    PART_BYTES of text."""
    found, size = [], 0
    for row in rows:
        if row.kept == kept:
            found.append(row)
            size += len(row.text or "")
            if size >= PART_BYTES:
                yield found
                found, size = [], 0
    if found:
        yield found


def add_up(rows: RDD, vectors: Callable[[Iterator[tuple[list[np.ndarray], np.ndarray]]], np.ndarray],
           partitions: list[int] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The sum of the vectors made from each partition, or from some, and for each
    number how many partitions had another one than 0. Partitions are read as lists of
    texts, in word pieces, and their labels."""
    def cut(part: Iterator[Row]) -> Iterator[tuple[int, np.ndarray]]:
        found = vectors((pieces_of([row.text or "" for row in some]), np.array([row.label for row in some]))
                        for some in labelled(part, kept=False))
        for at in range(0, found.shape[1], CHUNK):
            chunk = found[:, at:at + CHUNK]
            if at + CHUNK >= found.shape[1] or chunk.any():
                yield at, chunk.copy()

    def add(chunks: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        total, having = 0, 0
        for chunk in chunks:
            total, having = total + chunk.astype(np.float64), having + (chunk != 0).astype(np.float32)
        return total, having

    cuts = rows.mapPartitions(cut)
    if partitions is None:
        sums = cuts.groupByKey().mapValues(add).collect()
    else:
        sums = [(at, add([chunk])) for at, chunk in rows.context.runJob(cuts, lambda chunks: chunks, partitions)]
    last, (end, _) = max(sums, key=lambda own: own[0])
    total = np.zeros((len(end), last + end.shape[1]))
    having = np.zeros(total.shape, np.float32)
    for at, (numbers, nonzero) in sums:
        total[:, at:at + CHUNK], having[:, at:at + CHUNK] = numbers, nonzero
    return total, having


def flat(arrays: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([a.ravel() for a in arrays.values()])


def shaped(numbers: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The reverse of ``flat``."""
    parts = np.split(numbers.astype(np.float32), np.cumsum([a.size for a in like.values()])[:-1])
    return {name: part.reshape(a.shape) for (name, a), part in zip(like.items(), parts)}


def train_network(rows: RDD) -> TextNetwork:
    """A network that tells each ``text`` with ``label`` 1 from the others, but for those
    that are ``kept`` from it. Each partition is learned from by a copy of its own."""
    def count(texts: Iterator[tuple[list[np.ndarray], np.ndarray]]) -> np.ndarray:
        return sum((texts_having(own) for own, _ in texts), np.zeros(BUCKETS, dtype=np.int64))[None]

    def one_pass(network: TextNetwork, number: int, partitions: list[int] | None = None) -> TextNetwork:
        shared = rows.context.broadcast((network.weights, network.squares))

        def learn(texts: Iterator[tuple[list[np.ndarray], np.ndarray]]) -> np.ndarray:
            weights, squares = shared.value
            own, random = TextNetwork({k: w.copy() for k, w in weights.items()}), np.random.default_rng((SEED, number))
            own.squares = {k: w.copy() for k, w in squares.items()}
            for part, labels in texts:
                learn_texts(own, part, labels, random)
            return np.stack([flat(own.weights) - flat(weights), flat(own.squares) - flat(squares)])

        (moves, steps), (_, copies) = add_up(rows, learn, partitions)
        shared.unpersist()
        # A weight that only some copies have moved is averaged over those.
        copies = np.maximum(copies, 1)
        after = TextNetwork(shaped(flat(network.weights) + moves / copies, network.weights))
        after.squares = shaped(flat(network.squares) + steps / copies, network.squares)
        return after

    network = TextNetwork(weights_for(add_up(rows, count)[0][0]))
    # Copies of a network that knows nothing yet would learn in different ways, so the first part goes ahead.
    network = one_pass(network, 0, [0])
    for number in range(1, EPOCHS + 1):
        network = one_pass(network, number)
    return network


def best_threshold(scores: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> float:
    """The threshold with the best F1, halfway between two scores, from the number of
    texts with each score and how many are toxic; 0 if none is."""
    if not toxic.any():
        return 0.0
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.cumsum(texts[order]) + toxic.sum())
    ends = np.append(np.diff(scores[order]) != 0, True)
    best = int(np.where(ends, f1, -1).argmax())
    low = scores[order[best + 1]] if best + 1 < len(order) else scores[order[best]] - 1
    return float((scores[order[best]] + low) / 2)


def logistic(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -60, 60))))


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` of the network, none if there was nothing to tell apart; the raw
    score that counts as 0.5; and for each language its threshold of the score."""
    weights: dict[str, np.ndarray] | None
    middle: float
    thresholds: dict[str, float]

    def flagged(self, lang: Column) -> Column:
        """Whether a ``score`` reaches the threshold of its document's language."""
        threshold = F.lit(TOXIC_FROM)
        for name, value in self.thresholds.items():
            threshold = F.when(lang == name, value).otherwise(threshold)
        return F.col("score") >= threshold


def maybe_known(docs: DataFrame, known: DataFrame, doc_id: str) -> DataFrame:
    """``docs`` without most of those whose id is not in ``known``, and with all others,
    so that a join with it shuffles few texts in vain. Each known id sets a bit at a hashed
    place; the bits, 64 in a row, are small enough to be sent to all tasks."""
    bits = MARKS * max(known.count(), 1)

    def place(ids: DataFrame) -> Column:
        return F.pmod(F.xxhash64(ids[doc_id]), F.lit(bits))

    marks = known.select(place(known).alias("place")).groupBy(F.shiftright("place", 6).alias("row_of_bits")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits"))
    held = (F.shiftright(place(docs), 6) == marks["row_of_bits"]) & (
        F.bit_get(marks["bits"], place(docs).bitwiseAND(F.lit(63)).cast("int")) == 1)
    return docs.join(F.broadcast(marks), held, "left_semi")


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                   label: str = "toxic") -> ToxicityModel:
    """Learn from all documents labelled 1 (toxic) or 0. If there is only one label, or
    none, every score is the share of toxic ones, or 0."""
    known = labels.where(F.col(label).isNotNull()).groupBy(doc_id).agg(F.max(F.col(label).cast("int")).alias("label"))
    # Sizes are taken before the join, so that adding them up moves no texts.
    rows = docs.select(docs[doc_id], docs[text].alias("text"), docs[lang].alias("lang"), F.octet_length(docs[text]).alias("size"))
    rows = maybe_known(rows, known, doc_id)
    # Joined by shuffling both, whatever their sizes, so that each partition has documents of all kinds.
    rows = rows.join(known.hint("merge"), doc_id).select(
        "text", "lang", "label", "size", (F.pmod(F.xxhash64(doc_id), F.lit(CALIBRATION)) == 0).alias("kept"))
    seen = rows.agg(F.min("label").alias("least"), F.max("label").alias("most"), F.sum("size").alias("size")).first()
    if seen.least == seen.most:
        return ToxicityModel(None, float(seen.most or 0), {})
    # All passes read the shuffled texts of one RDD, so that no second copy of them is stored.
    rows = rows.drop("size").coalesce(1 + (seen.size or 0) // PART_BYTES).rdd
    network = train_network(rows)
    weights = docs.sparkSession.sparkContext.broadcast(network.weights)

    def score(part: Iterator[Row]) -> Iterator[tuple[str | None, float, int]]:
        own = TextNetwork(weights.value)
        for some in labelled(part, kept=True):
            scores = own.raw_scores(pieces_of([row.text or "" for row in some]))
            yield from ((row.lang, round(float(raw), 2), row.label) for row, raw in zip(some, scores))

    # Scores are rounded, so that there are few of them however many documents there are.
    scored = rows.mapPartitions(score).toDF("lang string, raw double, label int").groupBy("lang", "raw")
    found = scored.agg(F.sum("label").alias("toxic"), F.count("*").alias("texts")).toPandas()
    raw, toxic, texts = (found[c].to_numpy(dtype=np.float64) for c in ("raw", "toxic", "texts"))
    langs, middle, thresholds = found["lang"].to_numpy(), best_threshold(raw, toxic, texts), {}
    for name in sorted({name for name in langs if name is not None}):
        own = langs == name
        if toxic[own].sum() >= LEAST_TOXIC:
            thresholds[name] = logistic(best_threshold(raw[own], toxic[own], texts[own]) - middle)
    return ToxicityModel(network.weights, middle, thresholds)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Columns ``keep`` of each document with its ``score``, 0 to 1, from the whole
    text alone. A null text counts as empty."""
    if model.weights is None:
        return docs.select(*[c for c in keep if c != "score"], F.lit(model.middle).alias("score"))
    shared, middle = docs.sparkSession.sparkContext.broadcast(model.weights), model.middle

    def start():
        network = TextNetwork(shared.value)
        return lambda texts: [(logistic(raw - middle),) for raw in network.raw_scores(pieces_of(texts))]

    return map_texts(docs, text, keep, "score double", start)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it reaches its language's
    threshold. A fifth of the documents is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_toxicity(docs.where(~held_out()), read_table(spark, data_dir, "labels").where(~held_out()))
    return score_toxicity(docs, model, keep=("doc_id", "lang")).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        model.flagged(F.col("lang")).alias("flagged"))
