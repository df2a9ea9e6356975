"""Byte-pair vocabularies of public tokenizers, and merging many words at once.

Words are merged together through a pair occurrence index: each mergeable pair
is mapped to all its positions in the words. Pairs are applied in ascending
rank, each at all its positions in one step, and the lists of the pairs that a
step creates are extended.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from quarry.session import ship_by_value

ship_by_value(__name__)


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies:
    visible Latin-1 characters stand for themselves, the other bytes for the
    letters from code point 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    letters = []
    for byte in range(256):
        letters.append(chr(byte) if byte in visible else chr(256 + byte - sum(v < byte for v in visible)))
    return letters


@dataclass
class BytePairs:
    """A byte-pair vocabulary by token ids. Rank r merges ``left[r]`` and
    ``right[r]`` into ``merged[r]``; ``codes`` are the sorted pair codes with
    their ``code_ranks``. ``inner`` and ``last`` give the first token of each
    byte within a word and at its end. ``specials`` are strings that become one
    token wherever a text has them."""
    tokens: dict[int, str]
    specials: dict[str, int]
    left: np.ndarray
    right: np.ndarray
    merged: np.ndarray
    codes: np.ndarray
    code_ranks: np.ndarray
    inner: np.ndarray
    last: np.ndarray

    def ranks_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 where it never merges."""
        code = (a.astype(np.int64) << 32) | b
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return np.where(self.codes[at] == code, self.code_ranks[at], -1)


def load_byte_pairs(path: str) -> BytePairs:
    """Read a byte-pair model from a tokenizer's JSON file. It has the size of a
    vocabulary, so it can be broadcast.

    Each token must have one merge that makes it, before any merge that uses it;
    then applying a pair everywhere at once equals merging word by word.
    """
    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    model = file["model"]
    ids, end = model["vocab"], model.get("end_of_word_suffix") or ""
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    made: dict[str, int] = {}
    for rank, (a, b) in enumerate(merges):
        if a + b in made or any(part not in made and len(part.removesuffix(end)) > 1 for part in (a, b)):
            raise ValueError(f"{path}: merge {rank} is not in order of making")
        made[a + b] = rank
    left, right, merged = (np.array(x, dtype=np.int64) for x in
                           zip(*((ids[a], ids[b], ids[a + b]) for a, b in merges)))
    codes = (left << 32) | right
    order = np.argsort(codes)
    letters = byte_letters()
    return BytePairs({i: t for t, i in ids.items()}, {t["content"]: t["id"] for t in file["added_tokens"]},
                     left, right, merged, codes[order], order, np.array([ids[c] for c in letters]),
                     np.array([ids[c + end] for c in letters]))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that the
    environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def every_other(positions: np.ndarray, after: np.ndarray) -> np.ndarray:
    """From each chain of neighbouring positions the first, third and so on: the
    occurrences of a doubled symbol that merging from the left takes."""
    begins = np.ones(len(positions), dtype=bool)
    begins[1:] = after[positions[:-1]] != positions[1:]
    numbers = np.arange(len(positions))
    return positions[(numbers - np.maximum.accumulate(np.where(begins, numbers, 0))) % 2 == 0]


def merge_words(words: Sequence[str], pairs: BytePairs) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all the words in a row, and where each word's tokens end."""
    if not words:
        return np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)
    encoded = [w.encode("utf-8") for w in words]
    ends = np.cumsum([len(w) for w in encoded])
    starts = np.concatenate([[0], ends[:-1]])
    data = np.frombuffer(b"".join(encoded), dtype=np.uint8)
    symbols = pairs.inner[data]
    symbols[ends - 1] = pairs.last[data[ends - 1]]
    after = np.arange(1, len(data) + 1)
    before = np.arange(-1, len(data) - 1)
    after[ends - 1] = before[starts] = -1

    index: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def add(positions: np.ndarray) -> None:
        """Put the pairs that begin at these positions into the index."""
        ranks = pairs.ranks_of(symbols[positions], symbols[after[positions]])
        positions, ranks = positions[ranks >= 0], ranks[ranks >= 0]
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        positions, ranks = positions[order], ranks[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for rank, a, b in zip(ranks[cuts[:-1]].tolist(), cuts, cuts[1:]):
            if rank not in index:
                index[rank] = []
                heapq.heappush(active, rank)
            index[rank].append(positions[a:b])

    add(np.flatnonzero(after >= 0))
    while active:
        rank = heapq.heappop(active)
        lists = index.pop(rank)
        left, right = pairs.left[rank], pairs.right[rank]
        at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
        at = at[(symbols[at] == left) & (after[at] >= 0)]
        at = at[symbols[after[at]] == right]
        if left == right:
            at = every_other(np.unique(at), after)
        if not len(at):
            continue
        gone = after[at]
        following = after[gone]
        symbols[at], symbols[gone] = pairs.merged[rank], -1
        after[at], after[gone] = following, -1
        linked = following >= 0
        before[following[linked]] = at[linked]
        previous = before[at]
        add(np.concatenate([previous[previous >= 0], at[linked]]))
    kept = symbols >= 0
    return symbols[kept].astype(np.uint32), np.cumsum(kept)[ends - 1]
