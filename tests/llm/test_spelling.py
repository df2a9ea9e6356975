"""Spelling variants against a search through all single edits. All words are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from quarry.llm import spelling


def edits(word):
    """Patterns that two words share if they differ by one edit."""
    return {word[:i] + "*" + word[i + 1:] for i in range(len(word))} | {word[:i] + "*" + word[i:] for i in range(len(word) + 1)}


def expected_groups(texts, least_length=5, least_count=3):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall(spelling.LETTERS, t or ""))
    words = {w: n for w, n in counts.items() if n >= least_count and len(w) >= least_length}
    sharing, near = defaultdict(set), {w: set() for w in words}
    for word in words:
        for pattern in edits(word):
            sharing[pattern].add(word)
    for group in sharing.values():
        for word in group:
            near[word] |= group - {word}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[word] = best if best and words[best] >= 2 * words[word] else None
    rows = {}
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        rows[word] = (form[word], root, n, len(near[word]), words.get(form[word]))
    return rows


def found_groups(docs, **bounds):
    rows = spelling.group_variants(docs, **bounds).collect()
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(found) == len(rows)
    return found


def made_up_texts():
    draw = random.Random(3)
    stems = ["".join(draw.choice("abcé") for _ in range(draw.randint(4, 9))) for _ in range(60)]
    texts = []
    for _ in range(400):
        words = []
        for stem in draw.choices(stems, k=20):
            at = draw.randrange(len(stem))
            words.append(draw.choice([stem, stem, stem, stem[:at] + stem[at + 1:], stem[:at] + draw.choice("abc") + stem[at:],
                                      stem[:at] + draw.choice("abc") + stem[at + 1:]]))
        texts.append(draw.choice([" ", ", ", "\n"]).join(words))
    return texts + [None, "", "ÀÉéà Ééé", "x" * 3000 + " " + "x" * 2999, "12 ;"] * 3


@pytest.mark.parametrize("tile", [512, 7])
def test_variants_equal_a_search_through_all_edits(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE_WORDS", tile)
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert found_groups(docs) == expected_groups(texts)


def test_forms_lead_to_the_last_one(spark):
    # Each word is twice as frequent as the one before it, and one letter longer.
    words = ["aaaaa", "aaaaab", "aaaaabb", "aaaaabbb", "aaaaabbbb", "aaaaabbbbb"]
    docs = spark.createDataFrame([(" ".join([w] * 3 * 2 ** n),) for n, w in enumerate(words)], "text string")
    found = found_groups(docs)
    assert {row[1] for row in found.values()} == {words[-1]}
    assert found["aaaaabbb"][0] == "aaaaabbbb"


def test_no_words_give_no_rows(spark):
    docs = spark.createDataFrame([(None,), ("ab cd",)], "text string")
    assert found_groups(docs) == {} == found_groups(docs.limit(0))
