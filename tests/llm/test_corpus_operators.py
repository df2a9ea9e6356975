"""The corpus operators against brute-force versions, public tokenizer libraries
and held-out labels. All texts, keys and messages here are made up."""

import base64
import datetime as dt
import hashlib
import itertools
import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import (contamination, fixity, near_duplicates, page_text, quality, quotations, secret_scan,
                        token_counts, vector_search, word_encoding)
from quarry.llm.byte_pairs import load_byte_pairs, tokenizer_file

ODD_TEXTS = [None, "", " ", "a", "Don't  STOP'S\n\n x", "ΑΣ ΣΑΣ İstanbul ſecret", "é Å ﬁ", "漢字かな 😀👩‍👧 ½ ١٢٣",
             "<|endoftext|>a<|startoftext|> b<|endoftext|>", "aaaa" * 700, "a\x1cb\x85c d　", "x" * 3 + " " * 50]


@pytest.fixture(scope="module")
def documents(spark, medium_dir):
    return spark.read.parquet(os.path.join(medium_dir, "documents.parquet"))


def odd_documents(spark):
    # With a repeated row and columns named as the operators' own.
    rows = [(i, t, "n", 1) for i, t in enumerate(ODD_TEXTS)] + [(3, "a", "n", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, spans int")


def test_token_counts_equal_the_library(spark, documents):
    from tokenizers import Tokenizer
    docs = odd_documents(spark).select("doc_id", "text").union(documents.select(F.col("doc_id") + 1000, "text"))
    library = Tokenizer.from_file(tokenizer_file(token_counts.TOKENIZER))
    got = token_counts.count_tokens(docs, tokenizer_file(token_counts.TOKENIZER), keep=("doc_id", "text")).collect()
    assert len(got) == docs.count()
    for row in got:
        text = row.text or ""
        assert row.n_bytes == len(text.encode())
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids), text[:50]


def test_encoding_equals_the_library(spark, documents):
    from tokenizers import Tokenizer
    docs = odd_documents(spark).select("doc_id", "text").union(documents.select(F.col("doc_id") + 1000, "text"))
    library = Tokenizer.from_file(tokenizer_file(word_encoding.TOKENIZER))
    library.no_truncation()
    library.no_padding()
    got = word_encoding.encode_texts(docs, tokenizer_file(word_encoding.TOKENIZER), keep=("doc_id", "text")).collect()
    for row in got:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, dtype="<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert word_encoding.encode_texts(docs.limit(0), tokenizer_file(word_encoding.TOKENIZER)).count() == 0


def test_encoding_remembers_a_bounded_number_of_words():
    encoder = word_encoding.WordEncoder(load_byte_pairs(tokenizer_file(word_encoding.TOKENIZER)))
    letters = "abcdefghijklmnopqrst"
    # Made-up words, 40,000 new ones in each text.
    texts = [" ".join(letters[n] + "".join(w) for w in itertools.islice(itertools.product(letters, repeat=4), 40_000))
             for n in range(8)]
    first = list(encoder.encode(texts[:1]))
    for text in texts[1:]:
        list(encoder.encode([text]))
        assert len(encoder.numbers) <= 250_000
    assert list(encoder.encode(texts[:1])) == first


def der(tag: int, content: bytes) -> bytes:
    size = len(content)
    length = bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2, "big")
    return bytes([tag]) + length + content


def test_secrets_are_confirmed_by_structure():
    key = der(0x30, der(2, b"\0") + b"".join(der(2, bytes([7 + n]) * 40) for n in range(8)))  # invented numbers
    good, cut = base64.b64encode(key).decode(), base64.b64encode(key[:-3]).decode()
    token = ".".join(base64.urlsafe_b64encode(json.dumps(part).encode()).decode().rstrip("=")
                     for part in ({"alg": "HS256"}, {"sub": "nobody"})) + ".c2lnbmVk"
    kinds = lambda text: [k for k, _, _ in secret_scan.find_secrets(text)]
    assert kinds(f"see {good} here") == ["private_key"]
    assert kinds(f"see {cut} here") == []
    assert kinds(key.hex()) == ["hex", "private_key"]
    assert kinds(f"é {token}") == ["signed_token"]
    assert kinds("eyJub3QiOiAiYSBoZWFkZXIifQ.e30.x") == []
    assert secret_scan.find_secrets('é PassWord : "hunter2x" api_key=short') == [("assign", 2, 22)]
    assert kinds("secret=token: abcdefgh") == []  # a failing match takes its text
    assert kinds("AKIA" + "A" * 16) == ["access"] and kinds("AKIA" + "A" * 15) == []
    assert secret_scan.mask_secrets("a token=abcdef01 b") == "a [secret] b"


def test_private_keys_are_found_in_all_written_forms():
    # Invented numbers and bytes, no real keys.
    key = der(0x30, der(2, b"\0") + b"".join(der(2, bytes([7 + n]) * 40) for n in range(8)))
    wrapped = lambda oid: der(0x30, der(0x30, der(6, bytes.fromhex(oid)) + der(0x30, b"")) + der(4, b"x" * 160))

    def armoured(data, name="RSA PRIVATE KEY", headers=""):
        return f"-----BEGIN {name}-----\n{headers}{base64.encodebytes(data).decode()}-----END {name}-----"

    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00112233445566778899AABB\n\n"
    forms = [armoured(key), json.dumps(armoured(key))[1:-1], json.dumps(armoured(key))[1:-1].replace("/", "\\/"),
             armoured(bytes(range(160)), headers=headers), json.dumps(armoured(bytes(range(160)), headers=headers))[1:-1],
             armoured(wrapped("2a864886f70d01050d"), "ENCRYPTED PRIVATE KEY")]
    for form in forms:
        assert secret_scan.mask_secrets(f"é {form} b") == "é [secret] b", form
    for other in (armoured(key[:-3]), armoured(bytes(range(157)), headers=headers), armoured(wrapped("608648016503040201"))):
        assert "private_key" not in [k for k, _, _ in secret_scan.find_secrets(other)]


def test_secret_scan_of_odd_rows(spark):
    docs = odd_documents(spark)
    found = secret_scan.scan_secrets(docs).where(F.size("secrets") > 0).collect()
    assert [(r.doc_id, r.secrets[0].kind) for r in found] == [(9, "hex")]  # the long run of one letter
    redacted = secret_scan.redact_secrets(docs)
    assert redacted.columns == docs.columns and redacted.count() == docs.count()


def brute_contamination(text, items, window):
    words = [w.lower() for w in contamination.WORD.findall(text)]
    hit, found = set(), set()
    for name, item in items:
        own = [w.lower() for w in contamination.WORD.findall(item)]
        size = min(window, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            for i in range(len(words) - size + 1):
                if words[i:i + size] == own[at:at + size]:
                    hit |= set(range(i, i + size))
                    found.add(name)
    return len(words), hit, found


def test_contamination_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    draw = lambda n: " ".join(rng.choice(["Ab", "c,", "é", "d1", "e."], n))
    items = [(str(n), draw(k)) for n, k in enumerate([3, 4, 5, 7, 2, 0])]
    texts = [draw(n) for n in (0, 1, 3, 8, 40, 200)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(99, None)], "doc_id long, text string")
    table = spark.createDataFrame([*items, ("null", None)], "item_id string, text string")
    got = {r.doc_id: r for r in contamination.find_items(docs, table, window=4).collect()}
    for n, text in enumerate(texts):
        words, hit, found = brute_contamination(text, items, 4)
        passages = got[n].passages
        assert got[n].n_words == words and {p.item for p in passages} == found
        assert {i for p in passages for i in range(p.first_word, p.last_word + 1)} == hit
        for p in passages:
            assert len(contamination.WORD.findall(text[p.start:p.end])) == p.last_word - p.first_word + 1
    assert got[99].n_words == 0 and not got[99].passages
    assert contamination.find_items(docs, table.limit(0)).where(F.size("passages") > 0).count() == 0


def test_contamination_in_parts_is_the_same(spark, documents, medium_dir, monkeypatch):
    items = spark.read.parquet(os.path.join(medium_dir, "benchmark.parquet"))
    found = lambda: sorted((r.doc_id, sorted(p.item for p in r.passages), r.n_words)
                           for r in contamination.find_items(documents, items).collect())
    whole = found()
    monkeypatch.setattr(contamination, "PART_CHARS", 3000)
    assert found() == whole and any(items for _, items, _ in whole)


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    def page(article, extra=""):
        return (f"<html><head><title>T</title><script>var t='</p>'</script></head><body><nav><a href='/'>Menu</a></nav>{extra}"
                f"<div class='post-12'>{article}</div><div class='comments'><p>I disagree</p></div><footer>&copy;</footer>")
    long = "<h1>Head</h1><p>One &amp; <b>two\n three</b><br>four " + "word " * 60 + "<p>Next<form>Sign up</form>"
    rows = [(n, "https://a.example/x", page(long)) for n in range(3)]
    # This page has little text, so only its host's path finds the article.
    rows += [(3, "https://a.example/y", page("<p>Short", "<div class='box'><p>" + "other words " * 9 + "</p></div>")),
             (4, None, None), (5, "no url", ""), (6, "https://b.example", "plain < text &lt;")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_texts(pages).collect()}
    assert got[0] == "Head\n\nOne & two three four " + ("word " * 60).strip() + "\n\nNext"
    assert got[3] == "Short" and got[4] == got[5] == "" and got[6] == "plain < text <"


def test_page_text_keeps_what_stands_beside_the_largest_part():
    def text(body):
        source = f"<html><body><nav>Menu</nav>{body}<div class='box'><p>Other</p></div></body></html>"
        return page_text.text_at(source, page_text.voted_path(source)).split("\n\n")

    long = "word " * 80 + "end"
    assert text(f"<article><h1>Head</h1><p>Lead</p><div class='body'><p>{long}</p></div></article>") == ["Head", "Lead", long]
    assert text(f"<article><div><h1>Head</h1></div><div class='body'><p>{long}</p></div></article>") == ["Head", long]
    assert text(f"<div class='post'><p>Before</p><ul><li>{long}</ul><p>After</p></div>") == ["Before", long, "After"]
    assert text(f"<div class='post'><p>{long}</p></div>") == [long]


def test_quality_on_held_out_labels(spark, documents, medium_dir):
    labels = spark.read.parquet(os.path.join(medium_dir, "labels.parquet"))
    ensemble = quality.learn_quality(documents, labels)
    scored = quality.score_documents(documents, ensemble).join(labels, "doc_id").where(quality.held_out())
    rows = [(r.score, r.quality) for r in scored.collect()]
    pairs = [(a > b) + (a == b) / 2 for a, x in rows if x == 1 for b, y in rows if y == 0]
    assert np.mean(pairs) > 0.95
    assert quality.score_documents(odd_documents(spark), ensemble).where("score between 0 and 1").count() == 13
    none = quality.learn_quality(documents, labels.limit(0))
    assert quality.score_documents(documents, none).where("score = 0.5").count() == documents.count()


def test_near_duplicates_find_all_links(spark):
    rng = np.random.default_rng(5)
    words = np.array([f"w{n}" for n in range(3000)])
    texts = []
    for _ in range(40):
        base = rng.choice(words, 300)
        texts.append(" ".join(base))
        for edits in (0, 2, 4, 30):
            copy = base.copy()
            copy[rng.choice(300, edits, replace=False)] = rng.choice(words, edits)
            texts.append(" ".join(copy).upper())
    texts += ["", None, "!!", "one two", "One, two."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.find_near_duplicates(docs).collect()}
    bags = [near_duplicates.shingles(t or "") for t in texts]
    like = lambda a, b: near_duplicates.similarity(bags[a], bags[b])
    for first in range(0, 200, 5):
        for n in range(first + 1, first + 5):
            assert (got[n] == first) == (n - first < 4), (first, n, like(first, n))
    assert got[200] == got[201] == got[202] == 200 and got[203] == got[204] == 203
    assert near_duplicates.find_near_duplicates(docs.limit(0)).count() == 0
    assert near_duplicates.keep_one_of_each(docs).count() == len(set(got.values()))


def edited_copies(rng, copies, words=150, edits=2):
    """A made-up text in the middle of copies that each have edits of their own."""
    base = [f"w{n}" for n in range(words)]
    texts = []
    for n in range(copies):
        copy = list(base)
        for at in rng.choice(words // 10, edits, replace=False):
            copy[at * 10 + 5] = f"edit{n}at{at}"
        texts.append(" ".join(copy))
    return [*texts[:copies // 2], " ".join(base), *texts[copies // 2:]]


def test_copies_unlike_each_other_are_linked_by_their_original(spark):
    docs = spark.createDataFrame(list(enumerate(edited_copies(np.random.default_rng(8), 200))), "doc_id long, text string")
    assert {r.class_id for r in near_duplicates.find_near_duplicates(docs).collect()} == {0}


def test_classes_linked_by_their_edges_are_one(spark):
    # Made-up texts, each the one before it with three more words changed: only those close by are alike.
    chain, text = [], [f"w{n}" for n in range(200)]
    for n in range(12):
        chain.append(" ".join(text))
        for at in (0, 66, 132):
            text[at + 5 * n] = f"edit{n}at{at}"
    docs = spark.createDataFrame(list(enumerate(chain)), "doc_id long, text string")
    assert {r.class_id for r in near_duplicates.find_near_duplicates(docs).collect()} == {0}


def test_no_link_is_lost_in_a_large_bucket(spark, monkeypatch):
    def draw_one_band(ids, weights):
        """Equal draws in the first band, and in the others none that two texts share."""
        own = near_duplicates.mix(ids.sum() + np.arange(near_duplicates.BANDS * near_duplicates.DRAWS, dtype=np.uint64))
        return np.where(np.arange(len(own)) < near_duplicates.DRAWS, np.uint64(0), own)

    monkeypatch.setattr(near_duplicates, "draw_shingles", draw_one_band)
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 7, raising=False)
    # Made-up texts, each with one copy that has another word in its middle.
    texts = [" ".join(f"w{n // 2}at{at}" if at != 50 else f"edit{n}" for at in range(100)) for n in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.find_near_duplicates(docs).collect()}
    assert got == {n: n // 2 * 2 for n in range(120)}


def test_pairs_between_classes_come_once(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 4)
    members = spark.createDataFrame([(1, n, n % 3, 15, 1.0, 1.0) for n in range(15)],
                                    "bucket long, row long, class_id long, n long, total double, rest double")
    pairs = [tuple(r) for r in near_duplicates.pairs_between_classes(members, 0.8).collect()]
    assert sorted(pairs) == sorted((a, b) for a in range(15) for b in range(a) if a % 3 != b % 3)
    # Where too little is left to share, no pair can be alike.
    assert near_duplicates.pairs_between_classes(members.withColumn("rest", F.lit(0.88)), 0.8).isEmpty()


def test_alike_documents_share_a_leading_shingle(spark):
    rng = np.random.default_rng(3)
    ids = [rng.choice(40, rng.integers(25, 40), replace=False) for _ in range(40)]
    weights = [rng.uniform(0.8, 2, len(own)) for own in ids]
    rows = [(n, int(i), float(w)) for n in range(40) for i, w in zip(ids[n], weights[n])]
    found = near_duplicates.leading_shingles(spark.createDataFrame(rows, "row long, shingle long, weight double"), 0.6)
    leading = {n: set() for n in range(40)}
    for r in found.collect():
        leading[r.row].add(r.bucket)
    bags = [(np.sort(i), w[np.argsort(i)]) for i, w in zip(ids, weights)]
    alike = [(a, b) for a in range(40) for b in range(a) if near_duplicates.similarity(bags[a], bags[b]) >= 0.6]
    assert len(alike) > 50 and all(leading[a] & leading[b] for a, b in alike)
    assert sum(map(len, leading.values())) < 0.6 * len(rows)


def test_tables_that_grow_with_the_documents_are_not_broadcast(spark):
    links = near_duplicates.connect(spark.createDataFrame([(2, 1), (3, 2)], "a long, b long"))
    members = spark.createDataFrame([(1, n, 2, n) for n in range(3)], "bucket long, row long, central long, class_id long")
    docs = spark.createDataFrame([(1, "a text of its own"), (2, "and one more text")], "doc_id long, text string")
    assert sorted(map(tuple, links.collect())) == [(2, 1), (3, 1)]
    for table in (near_duplicates.join_rows(members, links, members.row == links.member), near_duplicates.keep_one_of_each(docs),
                  near_duplicates.find_near_duplicates(docs)):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_one_row_of_each_class_is_kept_whatever_its_id(spark):
    rows = [(None, "a text of its own"), (None, "and one more text"), (1, "twice delivered"), (1, "twice delivered"),
            (2, "Twice, delivered!"), (None, "twice delivered"), (3, "last of all")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [
        (0, "a text of its own"), (0, "and one more text"), (1, "twice delivered"), (3, "last of all")]


def test_draws_agree_as_often_as_documents_are_alike():
    rng = np.random.default_rng(1)
    agree = []
    for _ in range(200):
        ids = np.sort(rng.integers(0, 2 ** 63, 300).astype(np.uint64))
        a, b = np.ones(300), np.where(np.arange(300) % 2, 1.0, 2.5)
        agree.append((near_duplicates.draw_shingles(ids, a) == near_duplicates.draw_shingles(ids, b)).mean())
    assert np.mean(agree) == pytest.approx(300 / (150 + 375), abs=0.03)


def test_vector_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 5)
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(160, 6)), 1)  # coarse, so that scores tie
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)]
    odd = [(200, None), (201, [None] * 6), (202, [float("nan")] * 6), (203, [float("inf")] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(3)
    got = sorted(tuple(r) for r in vector_search.top_vectors(table, F.col("vec_id") % 10 == 0, 5).collect())
    whole = np.floor(256 * vectors.astype(np.float32).astype(float))
    want = []
    for q in range(0, 160, 10):
        scores = whole @ whole[q]
        best = [n for n in np.lexsort((np.arange(160), -scores)) if n != q][:5]
        want += [(q, place + 1, int(n), int(scores[n])) for place, n in enumerate(best)]
    assert got == want
    few = vector_search.top_vectors(table.where("vec_id < 3"), F.col("vec_id") == 0, 5)
    assert few.count() == 2 and vector_search.top_vectors(table.limit(0), F.lit(True), 5).count() == 0


def test_conversations_follow_quotations(spark):
    at = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(hours=20 * n)
    rows = [("a", at(0), "u", "Hello there\n\nSecond part"), ("b", at(1), "v", "> hello   THERE\n\nHi"),
            ("c", at(2), "u", ">> Hello there\n> Hi\n\nBye"), ("d", at(3), "u", "Hello there"),
            ("e", at(4), "v", "Other\n> Hello there"), ("f", at(5), "v", "> never said\nAlone"), ("g", None, None, None)]
    messages = spark.createDataFrame(rows, "message_id string, sent timestamp, role string, text string")
    got = {r.message_id: (r.conversation_id, r.depth, r.text) for r in quotations.build_conversations(messages).collect()}
    assert got == {"a": ("a", 0, "Hello there\n\nSecond part"), "b": ("a", 1, "Hi"), "c": ("a", 2, "Bye"),
                   "d": ("d", 0, "Hello there"), "e": ("d", 1, "Other"), "f": ("f", 0, "Alone"), "g": ("g", 0, "")}
    assert quotations.build_conversations(messages.limit(0)).count() == 0


def test_fixity_audit_finds_the_damage(spark):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    ours = [(f"x{n % 7}", 40_000 * n, digest(str(n))) for n in range(300)] + [(None, None, None)]
    theirs = [(a, s, digest("bad") if s == 40_000 * 11 else d) for a, s, d in ours if s != 40_000 * 50]
    theirs.append(("new", 0, digest("new")))
    tree = lambda rows: fixity.hash_tree(spark.createDataFrame(rows, "archive string, start long, digest string"))
    first, second = tree(ours), tree(theirs)
    found = {(r.archive, r.start, r.state) for r in fixity.compare_trees(first, second).collect()}
    assert found == {("x4", 440_000, "damaged"), ("x1", 2_000_000, "missing"), ("new", 0, "extra")}
    assert fixity.compare_trees(first, tree(ours[::-1])).count() == 0
    assert fixity.compare_trees(tree([]), tree([])).count() == 0
