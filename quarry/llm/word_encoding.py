"""Encoding texts with a word-level byte-pair vocabulary, and decoding them.

A task numbers the distinct words of its texts and merges the new ones
together through a pair occurrence index. Texts are then put together from the
tokens of their words.
"""

from __future__ import annotations

import hashlib
import unicodedata
from array import array

import regex
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.batches import map_texts
from quarry.llm.byte_pairs import BytePairs, load_byte_pairs, merge_words, tokenizer_file
from quarry.llm.token_counts import Numbers
from quarry.session import ship_by_value
from quarry.sources.tables import read_table

ship_by_value(__name__)

# How the vocabulary splits normalised texts into words; white space is dropped.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
TOKENIZER = "word_bpe_49k.json"
# Distinct words remembered in one task, about 0.3 KB each, and bytes of text split
# before merging, which take many times their size.
REMEMBERED = 200_000
MERGED_BYTES = 4 << 20

ENCODING_FIELDS = "n_tokens long, token_ids binary, decoded string"


def normalise(text: str) -> str:
    """Composed characters in lower case, each character on its own (a final
    capital sigma becomes the common small sigma)."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class WordEncoder:
    """Ids and token strings of texts, for one task."""

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs
        self.find_words = regex.compile(WORDS).findall
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(pairs.specials))) + ")") \
            if pairs.specials else None
        self.forget()

    def forget(self) -> None:
        self.numbers = Numbers(zip(self.pairs.specials, range(len(self.pairs.specials))))
        self.ids = [array("I", [i]).tobytes() for i in self.pairs.specials.values()]
        self.tokens = list(self.pairs.specials)

    def split(self, text: str) -> array:
        """The numbers of a text's words and special tokens."""
        number = self.numbers.__getitem__
        if self.special is None or not self.special.search(text):
            return array("I", map(number, self.find_words(normalise(text))))
        found = array("I")
        for n, part in enumerate(self.special.split(text)):
            found.extend([number(part)] if n % 2 else map(number, self.find_words(normalise(part))))
        return found

    def learn(self, words: list[str]) -> None:
        """Merge new words, all together."""
        merged, ends = merge_words(words, self.pairs)
        data, strings, ends = merged.tobytes(), [self.pairs.tokens[i] for i in merged.tolist()], ends.tolist()
        for a, b in zip([0, *ends], ends):
            self.ids.append(data[4 * a:4 * b])
            self.tokens.append(" ".join(strings[a:b]))

    def encode(self, texts: list[str]):
        """For each text its ids as little-endian 32-bit integers and its decoded
        text, which has the token strings with a space between."""
        if len(self.numbers) > REMEMBERED:
            self.forget()
        known = len(self.numbers)
        split = [self.split(t) for t in texts]
        self.learn(list(self.numbers)[known:])
        for found in split:
            yield b"".join(map(self.ids.__getitem__, found)), " ".join(map(self.tokens.__getitem__, found))


def encode_texts(docs: DataFrame, path: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` of each row with ``n_tokens``, ``token_ids`` (little-endian
    unsigned 32-bit integers) and ``decoded``, the text that the ids stand for.
    Null and empty texts have no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(load_byte_pairs(path))

    def start():
        encode = WordEncoder(shared.value).encode
        return lambda texts: [(len(ids) // 4, ids, decoded) for ids, decoded in encode(texts)]

    return map_texts(docs, text, keep, ENCODING_FIELDS, start, MERGED_BYTES // 2)


def encoding_digests(docs: DataFrame, path: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """As ``encode_texts``, with SHA-256 digests in place of ids and decoded text,
    taken where the texts are encoded so that neither has to be moved."""
    shared = docs.sparkSession.sparkContext.broadcast(load_byte_pairs(path))

    def digest(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    def start():
        encode = WordEncoder(shared.value).encode
        return lambda texts: [(len(ids) // 4, digest(ids), digest(decoded.encode("utf-8")))
                              for ids, decoded in encode(texts)]

    return map_texts(docs, text, keep, "n_tokens long, ids_sha256 string, decoded_sha256 string", start, MERGED_BYTES)


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and decoded text."""
    return encoding_digests(read_table(spark, data_dir, "documents"), tokenizer_file(TOKENIZER))
