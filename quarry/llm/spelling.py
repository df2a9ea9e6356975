"""Grouping the spelling variants of the words of a corpus.

Words that differ by one inserted, deleted or replaced letter are near. A word
is cut into thirds; one edit leaves two of them as they are, so near words meet
in a group of words that share two thirds. Each group is dealt into tiles of
bounded size. A tile compares its words densely, as rows of code points: they are
near if their common prefix and their common suffix together reach the longer
word's length less one.

A word's form is its most frequent near word, if that is at least twice as
frequent, and forms lead on to a root.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir, ship_by_value

ship_by_value(__name__)

# Latin letters with and without accents.
LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH, LEAST_COUNT = 5, 3
# A form is at least so many times as frequent as its variants.
TIMES = 2
# Words of one side of a tile, and code points compared at one time.
TILE_WORDS = 512
COMPARED = 1 << 21


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and how often it occurs, ``n``, over all texts. Only A-Z are
    lower-cased. Null and empty texts have no words."""
    words = F.explode(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(LETTERS), F.lit(0)))
    return docs.select(words.alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def shared_parts(words: DataFrame) -> DataFrame:
    """Each word once for every group that it belongs to: the group's ``size``, the
    length of its shorter words; the ``third`` that may differ; a hash of the
    other two as ``shared``; and whether the word is one letter ``longer``."""
    length, groups = F.length("word"), []
    for longer in (0, 1):
        size = length - longer
        cuts = [F.lit(0), F.floor(size / 3), F.floor(size * 2 / 3), size]
        for third in range(3):
            kept = [F.substring("word", F.lit(1), cuts[third]),
                    F.substring("word", cuts[third + 1] + longer + 1, length)]
            groups.append(F.struct(size.cast("int").alias("size"), F.lit(third).alias("third"),
                                   F.xxhash64(size, F.lit(third), *kept).alias("shared"),
                                   F.lit(bool(longer)).alias("longer")))
    return words.select("word", "n", F.explode(F.array(*groups)).alias("group")).select("word", "n", "group.*")


def tiles(parts: DataFrame) -> DataFrame:
    """The groups as rows of at most two blocks of words: size, third, and
    ``members`` with word, n, longer and block. Any two words of a group share at
    least one tile: a group of one block is one tile, and in larger ones each
    block meets itself and every other."""
    key = ["size", "third", "shared"]
    large = parts.groupBy(*key).agg(F.count("*").alias("words")).where(F.col("words") > TILE_WORDS)
    large = large.select(*key, F.ceil(F.col("words") / TILE_WORDS).cast("int").alias("blocks")).checkpoint()
    dealt = parts.join(large, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tile = [F.least("block", "other").alias("first_block"), F.greatest("block", "other").alias("last_block")]
    members = F.collect_list(F.struct("word", "n", "longer", "block")).alias("members")
    return dealt.groupBy(*key, *tile).agg(members).where(F.size("members") > 1).select(
        "size", "third", (F.col("first_block") < F.col("last_block")).alias("across"), "members")


def pair_places(sizes: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of places within consecutive groups of the given sizes, in parts
    of about ``most`` pairs."""
    ends = np.repeat(np.cumsum(sizes), sizes)
    later = ends - np.arange(len(ends)) - 1
    total, at = np.cumsum(later), 0
    while at < len(later):
        end = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + most, side="right")))
        own = later[at:end]
        first = np.repeat(np.arange(at, end), own)
        yield first, first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(own) - own, own)
        at = end


def common_length(codes: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many code points from places a and b on are equal, stepping forward or
    backward, for each pair up to its own ``most``."""
    columns = np.arange(int(most.max()) + 1)
    at = np.minimum(columns, most[:, None]) * step
    last = len(codes) - 1
    same = codes[np.clip(a[:, None] + at, 0, last)] == codes[np.clip(b[:, None] + at, 0, last)]
    same &= columns < most[:, None]
    return same.argmin(axis=1)


def near_in_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of the tiles, each pair in both directions."""
    for batch in batches:
        order = np.argsort(batch.column("size").to_numpy(), kind="stable")
        batch = batch.take(pa.array(order))
        members = batch.column("members")
        tile_sizes = np.diff(members.offsets.to_numpy())
        own = {name: values for name, values in zip(members.type.value_type.names, members.flatten().flatten())}
        words = own["word"]
        codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), dtype=np.uint32)
        n, longer = own["n"].to_numpy(), own["longer"].to_numpy(zero_copy_only=False)
        block = own["block"].to_numpy()
        size, third, across = (np.repeat(batch.column(c).to_numpy(zero_copy_only=False), tile_sizes)
                               for c in ("size", "third", "across"))
        lengths = size + longer
        starts = np.cumsum(lengths) - lengths
        # Tiles are in order of length, so few code points are compared in vain.
        for a, b in pair_places(tile_sizes, max(1, COMPARED // int(lengths.max()))):
            apart = ~(longer[a] & longer[b]) & ~(across[a] & (block[a] == block[b]))
            a, b = a[apart], b[apart]
            if not len(a):
                continue
            shorter = np.minimum(lengths[a], lengths[b])
            prefix = common_length(codes, starts[a], starts[b], shorter, 1)
            suffix = common_length(codes, starts[a] + lengths[a] - 1, starts[b] + lengths[b] - 1, shorter, -1)
            near = prefix + suffix >= np.maximum(lengths[a], lengths[b]) - 1
            # Of the groups where two words meet, the first one counts.
            meets_in = np.full(len(a), 3)
            for part in (2, 1, 0):
                held = (prefix >= size[a] * part // 3) & (suffix >= size[a] - size[a] * (part + 1) // 3)
                meets_in[held] = part
            near &= meets_in == third[a]
            one, two = np.concatenate([a[near], b[near]]), np.concatenate([b[near], a[near]])
            yield pa.RecordBatch.from_arrays([words.take(pa.array(one)), words.take(pa.array(two)), pa.array(n[two])],
                                             names=["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words, in both directions, as ``word``, ``near`` and
    ``near_n``, from distinct words with their counts ``n``."""
    ensure_checkpoint_dir(words.sparkSession)
    return tiles(shared_parts(words)).mapInArrow(near_in_tiles, "word string, near string, near_n long")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form that its forms lead to. Each step
    doubles the distance, and counts at least double from a word to its form, so
    steps are few."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                          F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_variants(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH,
                   least_count: int = LEAST_COUNT) -> DataFrame:
    """One row for each word of the texts that is long and frequent enough: its
    count ``n``, the number of near words ``n_near``, its ``form`` with the count
    ``form_n``, and its ``root``.

    Of equally frequent near words the first in the order of code points is the
    form. A word without a form is its own root. No texts, or none with such
    words, give no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = count_words(docs, text).where((F.length("word") >= least_length) & (F.col("n") >= least_count)).checkpoint()
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"),
                                                 F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
    found = found.withColumn("form_n", F.when(F.col("form_n") >= TIMES * F.col("n"), F.col("form_n")))
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n",
                         F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form")).checkpoint()
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"),
                                                    "n", "n_near", "form_n")
