"""Counting the tokens of texts without encoding most of them.

A vocabulary string that the merges rebuild from its bytes into one token is a
whole-token string. These strings are proved once, before the texts are read.
A piece of text that is such a string counts as one token at once; only the
other pieces are merged, and each distinct one only once in a task.
"""

from __future__ import annotations

from array import array

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import map_texts
from quarry.llm.byte_pairs import BytePairs, byte_letters, load_byte_pairs, merge_words, tokenizer_file
from quarry.session import ship_by_value
from quarry.sources.tables import read_table

ship_by_value(__name__)

# How byte-level vocabularies of this family split texts into pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKENIZER = "byte_bpe_50k.json"
# Longest text, in tokens, that fits the model's context.
TOKEN_LIMIT = 1024
# Distinct pieces remembered in one task, and bytes of text split before merging.
REMEMBERED = 1_000_000
MERGED_BYTES = 32 << 20


def whole_tokens(pairs: BytePairs) -> list[str]:
    """Texts of the vocabulary strings that the merges turn into one token."""
    back = {letter: byte for byte, letter in enumerate(byte_letters())}
    texts = []
    for token in pairs.tokens.values():
        if token not in pairs.specials:
            try:
                texts.append(bytes(back[c] for c in token).decode("utf-8"))
            except UnicodeDecodeError:  # part of a character: never a piece of text
                continue
    _, ends = merge_words(texts, pairs)
    return [t for t, n in zip(texts, np.diff(ends, prepend=0)) if n == 1]


class Numbers(dict):
    """Numbers strings in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = n = len(self)
        return n


class TokenCounter:
    """Token counts of texts, for one task."""

    def __init__(self, whole: list[str], pairs: BytePairs):
        self.whole, self.pairs = whole, pairs
        self.pieces = regex.compile(PIECES).findall
        self.special = regex.compile("|".join(map(regex.escape, sorted(pairs.specials)))) if pairs.specials else None
        self.forget()

    def forget(self) -> None:
        self.numbers = Numbers(zip(self.whole, range(len(self.whole))))
        self.lengths = np.ones(len(self.whole), dtype=np.int64)

    def split(self, text: str) -> tuple[int, array]:
        """Special tokens in a text, and the numbers of its other pieces."""
        number = self.numbers.__getitem__
        if self.special is None or not self.special.search(text):
            return 0, array("I", map(number, self.pieces(text)))
        parts = self.special.split(text)
        found = array("I")
        for part in parts:
            found.extend(map(number, self.pieces(part)))
        return len(parts) - 1, found

    def count(self, texts: list[str]) -> list[int]:
        if len(self.numbers) > len(self.whole) + REMEMBERED:
            self.forget()
        known = len(self.numbers)
        split = [self.split(t) for t in texts]
        rest = list(self.numbers)[known:]
        _, ends = merge_words(rest, self.pairs)
        self.lengths = np.concatenate([self.lengths, np.diff(ends, prepend=0)])
        return [n + int(self.lengths[np.frombuffer(found, dtype=np.uint32)].sum()) if found else n
                for n, found in split]


def count_tokens(docs: DataFrame, path: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` of each row with ``n_bytes``, its text's length in UTF-8,
    and ``n_tokens``, the length of its encoding by the vocabulary in ``path``.
    Strings of special tokens inside a text count as those tokens. Null and
    empty texts have 0 of both."""
    pairs = load_byte_pairs(path)
    shared = docs.sparkSession.sparkContext.broadcast((whole_tokens(pairs), pairs))

    def start():
        count = TokenCounter(*shared.value).count
        return lambda texts: [(len(t.encode("utf-8")), n) for t, n in zip(texts, count(texts))]

    return map_texts(docs, text, keep, "n_bytes long, n_tokens long", start, MERGED_BYTES)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the limit."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file(TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
