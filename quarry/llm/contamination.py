"""Finding passages of test sets in documents.

Test items are cut into windows of consecutive words, and one Aho-Corasick
automaton holds the windows of all items. Each document is normalised in the
same way and scanned once. Matches are mapped to word numbers and to offsets
in the original text.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import as_records, map_texts
from quarry.session import ship_by_value
from quarry.sources.tables import read_table

ship_by_value(__name__)

WINDOW_WORDS = 10
# Item text held by one automaton. Larger test sets are scanned for in parts.
PART_CHARS = 8_000_000

# Digits, ASCII letters and everything beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Byte by byte: A-Z to lower case, digits, a-z and bytes from 128 on kept, all else a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def folded_words(text: str) -> list[str]:
    """Words of a text in lower case, each with its UTF-8 bytes as characters."""
    return text.encode("utf-8").translate(FOLD).decode("latin-1").split(" ")


def build_automaton(items: list[tuple[int, str]], window: int) -> ahocorasick.Automaton:
    """An automaton over the windows of (number, text) items; each window gives
    the numbers of its items and its length in words."""
    owners: dict[str, tuple[set[int], int]] = {}
    for number, text in items:
        words = [w for w in folded_words(text) if w]
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            owners.setdefault(f" {' '.join(words[at:at + size])} ", (set(), size))[0].add(number)
    automaton = ahocorasick.Automaton()
    for key, (numbers, size) in owners.items():
        automaton.add_word(key, (tuple(sorted(numbers)), size))
    automaton.make_automaton()
    return automaton


def scan_text(text: str, automaton: ahocorasick.Automaton) -> tuple[int, list[tuple[int, int, int, int, int]]]:
    """The number of words of a text, and where items occur in it: (item number,
    first word, last word, start, end) for each run of overlapping windows."""
    words = [w for w in folded_words(text) if w]
    if not words or not len(automaton):
        return len(words), []
    line = f" {' '.join(words)} "
    runs: dict[int, list[list[int]]] = {}
    spaces = None
    for at, (numbers, size) in automaton.iter(line):
        if spaces is None:
            spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), dtype=np.uint8) == 32)
        last = int(np.searchsorted(spaces, at)) - 1
        first = last - size + 1
        for number in numbers:
            own = runs.setdefault(number, [])
            if own and first <= own[-1][1] + 1:
                own[-1][1] = max(last, own[-1][1])
            else:
                own.append([first, last])
    if not runs:
        return len(words), []
    spans = [m.span() for m in WORD.finditer(text)]
    return len(words), [(number, first, last, spans[first][0], spans[last][1])
                        for number in sorted(runs) for first, last in runs[number]]


def item_parts(items: DataFrame, item_id: str, text: str) -> list[DataFrame]:
    """The items in parts of about PART_CHARS characters, cut by a hash."""
    chars = items.agg(F.sum(F.length(text))).first()[0] or 0
    parts = 1 + int(chars) // PART_CHARS
    part = F.pmod(F.xxhash64(item_id, text), F.lit(parts))
    return [items.where(part == n) for n in range(parts)]


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
               item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Columns ``keep`` of each document with ``n_words`` and ``passages``: the
    item, first and last word (from 0), and start and end in code points of each
    passage shared with an item.

    An item shorter than a window is one window. Null and empty texts and items
    have no words. Items are sent to all tasks in parts of bounded size; with
    more than one part, the documents are scanned once for each.
    """
    fields = "n_words long, passages array<struct<item:string,first_word:int,last_word:int,start:int,end:int>>"
    names = ("item", "first_word", "last_word", "start", "end")
    parts = item_parts(items, item_id, item_text)
    for n, part in enumerate(parts):
        rows = part.select(F.col(item_id).cast("string"), item_text).collect()
        shared = docs.sparkSession.sparkContext.broadcast([(r[0], r[1] or "") for r in rows])

        def start(shared=shared):
            ids = [i for i, _ in shared.value]
            automaton = build_automaton([(n, t) for n, (_, t) in enumerate(shared.value)], window)

            def scan(t: str) -> tuple:
                n_words, passages = scan_text(t, automaton)
                return n_words, [dict(zip(names, (ids[p[0]], *p[1:]))) for p in passages]

            return lambda texts: [scan(t) for t in texts]

        more = n + 1 < len(parts)
        columns = dict.fromkeys([*keep, *[text] * more, *["earlier_passages"] * (n > 0)])
        docs = map_texts(docs, text, list(columns), fields, start)
        if n:
            docs = docs.withColumn("passages", F.concat("earlier_passages", "passages")).drop("earlier_passages")
        if more:
            docs = docs.withColumnRenamed("passages", "earlier_passages")
    return docs


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The documents that share no window with an item, with all their columns."""
    found = find_items(as_records(docs, text), items, keep=("record",))
    return found.where(F.size("passages") == 0).select("record.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many lie in passages of test items, and which
    items those are: their number and a digest of their sorted ids."""
    found = find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hit_words = F.array_distinct(F.flatten(F.transform("passages", lambda p: F.sequence(p.first_word, p.last_word))))
    items = F.array_sort(F.array_distinct(F.array_compact(F.transform("passages", lambda p: p.item))))
    return found.select("doc_id", "n_words", F.size(hit_words).cast("long").alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
                        (F.size("passages") > 0).alias("contaminated"))
