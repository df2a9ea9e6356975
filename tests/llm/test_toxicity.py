"""The toxicity network: held-out labels, and each part against a plain version."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import toxicity
from quarry.llm.quality import held_out


def test_pieces_depend_on_the_word_alone():
    alone = toxicity.word_pieces("Nonsense")
    among = toxicity.word_pieces("é, a nonsense; nonsenses" + " x" * 50)
    assert (alone[0] == among[2]).all()
    # The longer word shares its beginnings, but is another word.
    assert (among[2, 1:] == among[3, 1:]).all() and among[2, 0] != among[3, 0]
    assert toxicity.word_pieces(" ;").shape == (0, 1 + len(toxicity.BEGINNINGS))


@pytest.mark.parametrize("width", toxicity.WIDTHS)
def test_slopes_are_spread_as_windows_see_words(width):
    random = np.random.default_rng(width)
    words, slopes = random.normal(size=(90, 4)).astype(np.float32), None
    seen = toxicity.windows(words, width)
    slopes = random.normal(size=seen.shape).astype(np.float32)
    # Both are linear, so the products with either side must agree.
    assert np.isclose((seen * slopes).sum(), (words * toxicity.spread(slopes, width)).sum(), rtol=1e-3)


def test_long_texts_are_seen_whole(monkeypatch):
    texts = [toxicity.word_pieces(" ".join(f"w{(n * k) % 50}" for n in range(300))) for k in range(1, 20)]
    network = toxicity.TextNetwork(toxicity.first_weights(texts))
    whole = [network.raw_score(t) for t in texts]
    monkeypatch.setattr(toxicity, "SPAN", 70)
    assert np.allclose(whole, [network.raw_score(t) for t in texts], atol=1e-3)


def test_texts_are_scored_together_as_alone():
    random = np.random.default_rng(8)
    texts = [" ".join(f"Word{n}" for n in random.integers(0, 90, size)) for size in (5, 0, 1, 300, 64, 2, 700)] + [" é;"]
    pieces = toxicity.pieces_of(texts)
    assert all((own == toxicity.word_pieces(t)).all() and len(own) == len(t.split()) for own, t in zip(pieces, texts))
    network = toxicity.TextNetwork(toxicity.first_weights(pieces * 3))
    assert np.allclose(network.raw_scores(pieces), [network.raw_score(p) for p in pieces], atol=1e-4)


def test_only_texts_that_may_be_labelled_are_shuffled(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    known = docs.where("doc_id % 10 = 3").select("doc_id")
    left = toxicity.maybe_known(docs, known, "doc_id")
    assert left.join(known, "doc_id").count() == 2000 and left.count() < 4000
    assert toxicity.maybe_known(docs, known.limit(0), "doc_id").isEmpty()


def test_held_out_documents_are_told_apart(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = toxicity.document_toxicity(spark, data)
    labels = spark.read.parquet(os.path.join(data, "labels.parquet"))
    rows = scored.join(labels, "doc_id").where("held_out").groupBy("toxic").agg(
        F.avg("predicted").alias("predicted"), F.avg(F.col("flagged").cast("int")).alias("flagged"))
    shares = {r.toxic: r for r in rows.collect()}
    assert shares[1].predicted > 0.8 and shares[1].flagged > 0.8
    assert shares[0].predicted < 0.02 and shares[0].flagged < 0.05


def test_all_labelled_documents_are_learned_from(spark, monkeypatch):
    for bound in ("PART_BYTES", "TRAINING_BYTES"):
        monkeypatch.setattr(toxicity, bound, 60_000, raising=False)
    # Made-up texts: each insult is in one of 150, so that a small part of them shows few.
    random, words = np.random.default_rng(4), np.array([f"word{n}" for n in range(200)])
    texts = [" ".join(random.choice(words, 12)) + (f" insult{n // 3 % 50}x" if n % 3 == 0 else "") for n in range(3000)]
    docs = spark.createDataFrame([(n, t, "en", int(n % 3 == 0)) for n, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, toxic int")
    model = toxicity.learn_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    seen = toxicity.texts_having([toxicity.word_pieces(t) for t in texts if "insult" in t]) > 0
    insults = [toxicity.word_pieces(f"insult{n}x")[0, 0] for n in range(50)]
    assert seen[insults].all() and model.weights["table"][insults].any(axis=1).all()
    scored = toxicity.score_toxicity(docs, model, keep=("doc_id", "toxic"))
    assert scored.where((F.col("score") >= 0.5) == (F.col("toxic") == 1)).count() > 2900


def test_odd_rows(spark):
    # Made up for the test; the insult stands for toxic text.
    rows = [(n, "you fool, you fool" if n % 2 else "a fine day", "en", n % 2) for n in range(60)]
    rows += [(100, None, None, 1), (101, "", "en", 0), (102, "day", "xx", None), (None, "fine", "en", 0), (1, "you fool", "en", 1)]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, lang string, toxic int, score string")
    model = toxicity.learn_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(docs, model, keep=("doc_id", "lang", "score"))
    assert scored.count() == len(rows) and scored.columns == ["doc_id", "lang", "score"]
    assert scored.where("score is null or score < 0 or score > 1").isEmpty()
    for label, share in ((1, 1.0), (0, 0.0)):
        one = toxicity.learn_toxicity(docs.drop("toxic"), docs.select("doc_id", F.lit(label).alias("toxic")))
        assert {r.score for r in toxicity.score_toxicity(docs, one).collect()} == {share}
    assert toxicity.learn_toxicity(docs.limit(0), docs.limit(0)).weights is None
    assert docs.select(held_out().alias("h")).where("h is null").count() == 1
