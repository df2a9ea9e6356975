"""Near-duplicate documents by consistent weighted sampling.

A document is a bag of shingles, five words each, weighted by TF-IDF. Improved
consistent weighted sampling draws shingles so that two documents draw the same
one with the probability of their weighted Jaccard similarity. Draws are put
into bands. All documents with an equal band are compared with the most central
of them. Those that are not linked by that are compared with all that share one
of their rarest shingles, as no two alike documents lack such a one. Linked
documents form a class.

Shingle frequencies are counted over all documents in a table of fixed size, by
hash, so the weights stay small enough to send to every task at any scale.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import SLICE_BYTES, map_texts, slices
from quarry.llm.contamination import FOLD
from quarry.session import scratch_path, ship_by_value
from quarry.sources.tables import read_table

ship_by_value(__name__)

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Two documents at the similarity above share no band once in about 1,300 cases,
# at 0.85 once in 14,000.
BANDS, DRAWS = 10, 3
# Places of the frequency table, and the least weight of a shingle that is in
# every document, relative to one that is in a single document.
FREQUENCY_PLACES = 1 << 18
LEAST_WEIGHT = 0.8
# So many documents of a bucket meet so many others in one task.
BLOCK_ROWS = 1000
# Row numbers sent to all tasks at most; beyond it a shuffle brings them to their rows.
BROADCAST_ROWS = 100_000

ODD = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


# For each of five random variables and each sample, how a shingle's hash gives its value.
SEEDS = mix(np.arange(1, 5 * BANDS * DRAWS + 1, dtype=np.uint64) * ODD).reshape(5, BANDS * DRAWS, 1)
XORED, TIMES = (SEEDS >> np.uint64(32)).astype(np.uint32), SEEDS.astype(np.uint32) | np.uint32(1)


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of a text, in order, and how often each
    occurs. Words are runs of letters and digits in lower case. A text of fewer
    words is one shingle, and one without words has none."""
    data = np.frombuffer(b" " + text.encode("utf-8").translate(FOLD) + b" ", dtype=np.uint8)
    inside = data != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    lengths = ends - starts
    letters = data[inside].astype(np.uint64) + np.uint64(1)
    begins = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    powers = np.cumprod(np.full(int(lengths.max()), ODD))
    words = mix(np.add.reduceat(letters * powers[np.arange(len(letters)) - np.repeat(begins, lengths)], begins))
    size = min(SHINGLE_WORDS, len(words))
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for n in range(size):
        total = total * ODD + words[n:len(words) - size + 1 + n]
    return np.unique(mix(total), return_counts=True)


def frequency_place(ids: np.ndarray) -> np.ndarray:
    """From the lower half of a hash or all of it."""
    return (ids & ids.dtype.type(FREQUENCY_PLACES - 1)).astype(np.int64)


def shingle_weights(ids: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF weights: 1 + ln of the occurrences, times the rarity of the shingle."""
    return (1 + np.log(counts)) * rarity[frequency_place(ids)]


def uniform(ids: np.ndarray, variable: int) -> np.ndarray:
    """For each sample and shingle the value of a variable, uniform in 0 to 1 and
    fixed by the shingle's hash."""
    bits = ids ^ XORED[variable]
    bits *= TIMES[variable]
    bits >>= np.uint32(9)
    values = bits.astype(np.float32)
    values += np.float32(0.5)
    values *= np.float32(2 ** -23)
    return values


def draw_shingles(ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One draw for each of the BANDS * DRAWS samples, as a hash of the shingle and
    of its weight's level.

    Each sample gives a shingle a step and a value c, both of a gamma distribution,
    and a shift. The logarithm of the weight is rounded down on the ladder of
    these steps, and the shingle with the least c over the next rung is drawn.
    """
    logs = np.log(weights).astype(np.float32)
    samples = np.arange(BANDS * DRAWS)
    best, drawn = np.full(len(samples), np.inf, dtype=np.float32), np.zeros(len(samples), dtype=np.uint64)
    for at in range(0, len(ids), 1024):
        part = ids[at:at + 1024]
        bits = (part >> np.uint64(20)).astype(np.uint32)
        step = uniform(bits, 0)
        step *= uniform(bits, 1)
        np.negative(np.log(step, out=step), out=step)
        shift = uniform(bits, 2)
        level = np.floor(logs[at:at + 1024] / step + shift)
        value = uniform(bits, 3)
        value *= uniform(bits, 4)
        np.negative(np.log(value, out=value), out=value)
        np.log(value, out=value)
        value -= step * (level - shift + np.float32(1))
        least = value.argmin(axis=1)
        found = value[samples, least]
        hashes = mix(part[least] + level[samples, least].astype(np.int64).astype(np.uint64) * ODD)
        drawn = np.where(found < best, hashes, drawn)
        best = np.minimum(found, best)
    return drawn


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two documents given as shingles, in order, and
    their weights."""
    place = np.minimum(np.searchsorted(b[0], a[0]), max(0, len(b[0]) - 1))
    in_a = np.flatnonzero(b[0][place] == a[0]) if len(b[0]) else np.zeros(0, dtype=np.int64)
    shared = np.minimum(a[1][in_a], b[1][place[in_a]]).sum()
    total = a[1].sum() + b[1].sum() - shared
    return float(shared / total) if total else 1.0


def shingle_rarity(docs: DataFrame, text: str) -> np.ndarray:
    """For each place of the frequency table the weight of its shingles, from the
    share of documents that have one of them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, documents = np.zeros(FREQUENCY_PLACES, dtype=np.int64), 0
        for batch in batches:
            documents += batch.num_rows
            for at, n in slices(batch.column(0), SLICE_BYTES):
                ids = np.concatenate([shingles(t or "")[0] for t in batch.column(0).slice(at, n).to_pylist()])
                found += np.bincount(frequency_place(ids), minlength=FREQUENCY_PLACES)
        places = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *places]), pa.array([documents, *found[places]])],
                                         names=["place", "documents"])

    counted = docs.select(text).mapInArrow(count, "place long, documents long")
    table = counted.groupBy("place").agg(F.sum("documents").alias("documents")).toArrow()
    places, documents = (table.column(c).to_numpy() for c in ("place", "documents"))
    total = max(1, int(documents[places < 0].sum()))
    frequency = np.ones(FREQUENCY_PLACES)
    frequency[places[places >= 0]] = documents[places >= 0]
    rarity = np.log(total / np.minimum(frequency, total)) / np.log(max(2, total))
    return (LEAST_WEIGHT + (1 - LEAST_WEIGHT) * rarity).astype(np.float32)


def keep(table: DataFrame) -> DataFrame:
    """The table, worked out once and written to a folder of its own."""
    path = scratch_path(table.sparkSession, "near-duplicates-step")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def join_rows(rows: DataFrame, others: DataFrame, on: str | list[str] | Column, how: str = "inner") -> DataFrame:
    """A join by shuffles alone. Both sides grow with the documents, and the driver would
    hold several times what a broadcast join sends of them."""
    return rows.join(others.hint("merge"), on, how)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of earlier rounds. It does so once the JVM of
    its driver has collected their handles, which may else take half an hour."""
    spark.sparkContext._jvm.System.gc()


def connect(links: DataFrame) -> DataFrame:
    """The least ``member`` id reachable from each linked document. Each step links
    the neighbours of a document to the least of them, then every document to the
    least it is linked to, so long chains shrink by halves."""
    def both_ways(pairs: DataFrame) -> DataFrame:
        return pairs.select("a", "b").union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def state(pairs: DataFrame) -> Row:
        return pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    pairs, before = keep(pairs), None
    while (now := state(pairs)) != before:
        before = now
        around = both_ways(pairs)
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = join_rows(around.where("b > a"), least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        both = F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))
        small = join_rows(large, least, "a").select(F.explode(both))
        pairs = keep(small.select("col.a", "col.b").where("a > b").distinct())
        release_shuffles(links.sparkSession)
    return pairs.select(F.col("a").alias("member"), F.col("b").alias("class_id"))


def bucket_members(originals: DataFrame) -> DataFrame:
    """Each document (``row``, with its ``draws``) once for every ``bucket`` of an
    equal band that it shares with others, and how ``central`` it is: the documents
    met in all its buckets. The text that many others were edited from is the most
    central."""
    bands = [F.xxhash64(F.lit(n), F.slice("draws", n * DRAWS + 1, DRAWS)) for n in range(BANDS)]
    rows = originals.select("row", F.explode(F.array(*bands)).alias("bucket"))
    # Kept in a table of its own, so that the join can split the rows of a large bucket.
    shared = keep(rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"))
    rows = keep(join_rows(rows, shared, "bucket"))
    return join_rows(rows.drop("n"), rows.groupBy("row").agg(F.sum("n").alias("central")), "row")


def without_leaders(members: DataFrame) -> DataFrame:
    """All but the most central member of each bucket, which is their ``leader``, with
    its class."""
    lead = members.groupBy("bucket").agg(F.max(F.struct("central", "row", "class_id")).alias("lead"))
    lead = keep(lead.select("bucket", F.col("lead.row").alias("leader"), F.col("lead.class_id").alias("leader_class")))
    return keep(join_rows(members, lead, "bucket").where("row != leader"))


def pairs_with_leaders(led: DataFrame) -> DataFrame:
    return led.where("class_id != leader_class").select(F.col("row").alias("a"), F.col("leader").alias("b"))


def keep_mixed(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Members of the buckets that hold several classes, with their ``class_id`` and the
    bucket's size ``n``."""
    members = members.drop("class_id", "n", "leader", "leader_class")
    members = join_rows(members, classes, F.col("row") == F.col("member"), "left")
    members = keep(members.withColumn("class_id", F.coalesce("class_id", "row")).drop("member"))
    mixed = members.groupBy("bucket").agg(F.min("class_id").alias("least"), F.max("class_id").alias("most"),
                                          F.count("*").alias("n"))
    return keep(join_rows(members, keep(mixed.where("least < most").select("bucket", "n")), "bucket"))


def pairs_between_classes(members: DataFrame, threshold: float) -> DataFrame:
    """All pairs (a, b) of documents of different classes that may be alike with the
    bucket's shingle as the rarest that they share: the weights of both from there on
    allow it.

    Members of a large bucket are dealt into blocks, and each two blocks meet in a
    cell of their own, so that no task gets all its pairs."""
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("long")
    rows = members.withColumn("block", F.pmod(F.xxhash64("row"), blocks))
    rows = rows.withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    rows = rows.select("bucket", F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"),
                       "block", "row", "class_id", "total", "rest")
    others = rows.select("bucket", "low", "high", *[F.col(c).alias(f"other_{c}") for c in rows.columns[3:]])
    met = join_rows(rows, others, ["bucket", "low", "high"]).where("class_id < other_class_id")
    met = met.where("(block = other_block) = (low = high)")
    shared, total = F.least("rest", "other_rest"), F.col("total") + F.col("other_total")
    # A little less than the threshold, as sums are rounded.
    met = met.where(shared >= (threshold - 1e-6) * (total - shared))
    return met.select(F.greatest("row", "other_row").alias("a"), F.least("row", "other_row").alias("b"))


def leading_shingles(bags: DataFrame, threshold: float) -> DataFrame:
    """For each ``row`` the rarest of its shingles, as ``bucket``: so many that the others
    weigh less than the threshold's share of it, without those that no other row has.
    ``total`` is the weight of the row, ``rest`` that of all but the rarer shingles.
    ``bags`` holds a ``weight`` for each ``row`` and ``shingle``.

    Two documents that are alike have one of these in common: all that they share
    would else be among the others of one of them.
    """
    rows = join_rows(bags, bags.groupBy("shingle").agg(F.count("*").alias("n")), "shingle")
    of_row = Window.partitionBy("row")
    rarer = of_row.orderBy("n", "shingle").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({"total": F.sum("weight").over(of_row), "rarer": F.coalesce(F.sum("weight").over(rarer), F.lit(0.0))})
    rows = rows.select("row", F.col("shingle").alias("bucket"), "n", "total", (F.col("total") - F.col("rarer")).alias("rest"))
    # A little less than the threshold, as sums are rounded.
    return rows.where((F.col("n") > 1) & (F.col("rest") >= (threshold - 1e-6) * F.col("total"))).drop("n")


def find_links(members: DataFrame, compare: Callable[[DataFrame], DataFrame],
               leading: Callable[[DataFrame], DataFrame], threshold: float) -> DataFrame:
    """The class of each ``member`` that is alike another of its bucket: all that such
    links join, directly or through others, are one class. ``compare`` returns those
    of its pairs (a, b) that are alike, ``leading`` the leading shingles of each
    ``row``, as ``bucket``.

    As a rule the most central document links its whole bucket. What it has not
    linked meets again where it shares a leading shingle, as all that are alike do:
    first the most central of those with the shingle, then all others that are not
    of one class yet.
    """
    def add(classes: DataFrame, pairs: DataFrame) -> DataFrame:
        return connect(classes.toDF("a", "b").union(compare(pairs.distinct())))

    led = without_leaders(members.withColumn("class_id", F.col("row")))
    classes = connect(compare(pairs_with_leaders(led).distinct()))
    left = keep(keep_mixed(led, classes).select("row", "central").distinct())
    if left.isEmpty():
        return classes
    led = without_leaders(keep_mixed(join_rows(left, leading(left.select("row")), "row"), classes))
    classes = add(classes, pairs_with_leaders(led))
    return add(classes, pairs_between_classes(keep_mixed(led, classes), threshold))


def only_rows(table: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of a table whose ``row`` is wanted. The numbers go to the rows, which
    are long, if they are few enough to be sent."""
    wanted = keep(wanted.distinct())
    few = wanted.count() <= BROADCAST_ROWS
    return table.join(F.broadcast(wanted), "row", "left_semi") if few else join_rows(table, wanted, "row", "left_semi")


def classify_rows(docs: DataFrame, doc_id: str, text: str, threshold: float) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs``, each as a struct ``record`` with its number ``row``, and
    for each number the id, the ``class_id`` and whether it is the one row that
    ``stands_for_class``.

    Rows are told apart by a number of their own, as ids may be null or repeated.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "near-duplicates")
    numbered = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("record"),
                           F.monotonically_increasing_id().alias("row"))
    numbered.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    # Documents are ordered by id, those without one last.
    id_of = F.col("record")[doc_id]
    texts = rows.select(F.struct(id_of.isNull().alias("unnamed"), id_of.alias("id"), "row").alias("doc"),
                        F.col("record")[text].alias("text"))
    rarity = spark.sparkContext.broadcast(shingle_rarity(texts, "text"))

    def start():
        def draws(t: str) -> tuple:
            ids, counts = shingles(t)
            if not len(ids):
                return 0, 0, []
            own = mix(ids * ODD + counts.astype(np.uint64))
            drawn = draw_shingles(ids, shingle_weights(ids, counts, rarity.value))
            return int(own.sum().view(np.int64)), int(np.bitwise_xor.reduce(mix(own)).view(np.int64)), \
                (drawn >> np.uint64(32)).astype(np.uint32).view(np.int32).tolist()

        return lambda texts: [draws(t) for t in texts]

    fields = "content long, content_check long, draws array<int>"
    map_texts(texts, "text", ("doc",), fields, start).write.parquet(f"{folder}/draws")
    drawn = spark.read.parquet(f"{folder}/draws")
    content = ["content", "content_check"]
    copies = keep(drawn.groupBy(*content).agg(F.min("doc").alias("first_copy"), F.min_by("draws", "doc").alias("draws")))
    originals = copies.where(F.size("draws") > 0).select("first_copy.row", "draws")
    members = keep(bucket_members(originals))

    # Only documents that are compared need their shingles again. Half of each hash is enough to tell them apart.
    texts_by_row = rows.select("row", F.col("record")[text].alias("text"))
    moved = only_rows(texts_by_row, members.select("row"))

    def start_packing():
        def pack(t: str) -> tuple:
            ids, counts = shingles(t)
            ids = ids.astype(np.uint32)
            order = np.argsort(ids)
            return ids[order].tobytes(), counts[order].astype(np.uint32).tobytes()

        return lambda texts: [pack(t) for t in texts]

    map_texts(moved, "text", ("row",), "ids binary, counts binary", start_packing).write.parquet(f"{folder}/shingles")
    packed = spark.read.parquet(f"{folder}/shingles")

    def bags(ids: pa.Array, counts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for own, n in zip(ids, counts):
            own = np.frombuffer(own.as_buffer(), np.uint32)
            yield own, shingle_weights(own, np.frombuffer(n.as_buffer(), np.uint32), rarity.value)

    def weigh_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (bags(batch.column(f"ids_{side}"), batch.column(f"counts_{side}")) for side in "ab")
            like = [similarity(x, y) >= threshold for x, y in zip(a, b)]
            yield batch.select(["a", "b"]).filter(pa.array(like, type=pa.bool_()))

    def compare(pairs: DataFrame) -> DataFrame:
        # Leaders, which are in many pairs, come first, while the rows are short.
        for side in "ba":
            own = packed.select(F.col("row").alias(side), F.col("ids").alias(f"ids_{side}"), F.col("counts").alias(f"counts_{side}"))
            pairs = join_rows(pairs, own, side)
        return pairs.select("a", "b", "ids_a", "ids_b", "counts_a", "counts_b").mapInArrow(weigh_pairs, "a long, b long")

    def weigh_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (ids, weights) in zip(batch.column("row").to_pylist(), bags(batch.column("ids"), batch.column("counts"))):
                yield pa.RecordBatch.from_arrays([np.full(len(ids), row), ids.astype(np.int64), weights.astype(np.float64)],
                                                 names=["row", "shingle", "weight"])

    def leading(wanted: DataFrame) -> DataFrame:
        own = join_rows(packed, wanted, "row", "left_semi").mapInArrow(weigh_shingles, "row long, shingle long, weight double")
        return leading_shingles(keep(own), threshold)

    classes = find_links(members, compare, leading, threshold).withColumnRenamed("class_id", "least_row")
    found = join_rows(copies, classes, F.col("first_copy.row") == F.col("member"), "left")
    found = keep(found.select(*content, "first_copy", F.coalesce("least_row", "first_copy.row").alias("least_row")))
    names = found.groupBy("least_row").agg(F.min("first_copy").alias("class"))
    # Kept in a table of its own, so that the join below can split the rows of a text with very many copies.
    found = keep(join_rows(found, names, "least_row").select(*content, "class"))
    found = join_rows(drawn.select("doc", *content), found, content)
    return rows, found.select(F.col("doc.row").alias("row"), F.col("doc.id").alias("id"), F.col("class.id").alias("class_id"),
                              (F.col("doc.row") == F.col("class.row")).alias("stands_for_class"))


def find_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         threshold: float = SIMILARITY) -> DataFrame:
    """One row for each document: its id, ``class_id``, the least id among the
    documents that it is linked to, directly or through others, and
    ``stands_for_class``, true for one row of each class.

    Texts with equal words are copies whatever their punctuation. A text without
    words, null or empty included, is a copy of the others without words.
    """
    _, found = classify_rows(docs, doc_id, text, threshold)
    return found.select(F.col("id").alias(doc_id), "class_id", "stands_for_class")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """Of each class of near duplicates the row with the least id, with all
    columns."""
    rows, found = classify_rows(docs, "doc_id", "text", SIMILARITY)
    return join_rows(rows, found.where("stands_for_class"), "row", "left_semi").select("record.*")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and whether it is the one that
    stands for its class."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))
