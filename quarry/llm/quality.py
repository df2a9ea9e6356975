"""Document quality from an ensemble of readable rules.

Small decision trees over text statistics are taken apart: each path from a
root is a rule, a conjunction of bounds on statistics. A lasso-penalised
logistic regression weighs the rules and drops most of them. What remains is
compiled into one Spark column expression that scores every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import as_records, map_texts
from quarry.operators.trees import tree_nodes
from quarry.session import ship_by_value
from quarry.sources.tables import read_table

ship_by_value(__name__)

# Labelled documents that the rules are learned from, at most.
TRAINING_ROWS = 20_000
TREES, DEPTH, PENALTY, SEED = 12, 3, 0.0005, 17
# Documents scoring less are rejected.
KEEP_FROM = 0.3

STATISTICS = ("characters", "mean_word", "distinct_words", "distinct_lines", "symbols", "separators", "capitals",
              "digits", "stops", "exclamations")
# The characters that some of them count, as shares of a text's bytes.
COUNTED = {"symbols": b"#$%&*~^_=+<>@\\/{}[]|", "separators": b"|\t", "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
           "digits": b"0123456789", "stops": b".,;:", "exclamations": b"!?"}


def text_statistics(text: str) -> dict[str, float]:
    """The statistics of one text. An empty text has 0 of everything."""
    words, lines, data = text.split(), text.split("\n"), text.encode("utf-8")
    found = {"characters": float(len(text)), "mean_word": len(text) / max(1, len(words)),
             "distinct_words": len(set(words)) / max(1, len(words)), "distinct_lines": len(set(lines)) / len(lines)}
    for name, letters in COUNTED.items():
        found[name] = (len(data) - len(data.translate(None, letters))) / max(1, len(data))
    return found if text else dict.fromkeys(found, 0.0)


def with_statistics(docs: DataFrame, text: str, keep: Sequence[str]) -> DataFrame:
    """Columns ``keep`` with a struct ``statistics`` of each text; null counts as
    empty."""
    def start():
        return lambda texts: [(text_statistics(t),) for t in texts]

    return map_texts(docs, text, keep, f"statistics struct<{','.join(f'{s}:double' for s in STATISTICS)}>", start)


@dataclass(frozen=True)
class Rule:
    """Bounds that all must hold: (statistic, over, up to), None where open."""
    bounds: tuple[tuple[str, float | None, float | None], ...]

    def holds(self) -> Column:
        test = F.lit(True)
        for name, low, high in self.bounds:
            value = F.col(f"statistics.{name}")
            test = test & (value > low if low is not None else F.lit(True))
            test = test & (value <= high if high is not None else F.lit(True))
        return test


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of their sum."""
    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        """Over a column ``statistics``."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(rule.holds(), weight).otherwise(0.0)
        return 1.0 / (1.0 + F.exp(-total))


def tree_rules(nodes: Sequence, names: Sequence[str]) -> list[Rule]:
    """A rule for each path from a root to another node, without repeats. The
    nodes have tree, node, left, right, feature and threshold."""
    by_place = {(n.tree, n.node): n for n in nodes}
    rules: dict[Rule, None] = {}

    def walk(node, bounds: dict[str, tuple[float | None, float | None]]) -> None:
        if bounds:
            rules[Rule(tuple((s, *bounds[s]) for s in names if s in bounds))] = None
        if node.left < 0:
            return
        name = names[node.feature]
        low, high = bounds.get(name, (None, None))
        walk(by_place[node.tree, node.left], bounds | {name: (low, node.threshold)})
        walk(by_place[node.tree, node.right], bounds | {name: (node.threshold, high)})

    for tree, place in sorted(by_place):
        if place == 0:
            walk(by_place[tree, place], {})
    return list(rules)


def fit_rules(labelled: DataFrame, label: str = "label") -> RuleEnsemble:
    """Learn the ensemble from rows with ``statistics`` and a 0/1 label. If all
    rows have one label, or there are none, the score is that share, or 0.5."""
    counts = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    if len(counts) < 2:
        return RuleEnsemble({0: -4.0, 1: 4.0}.get(next(iter(counts), None), 0.0), ())
    rows = labelled.select(F.col(label).cast("double").alias("label"), "statistics", "statistics.*")
    rows = VectorAssembler(inputCols=list(STATISTICS), outputCol="vector").transform(rows)
    forest = RandomForestClassifier(featuresCol="vector", numTrees=TREES, maxDepth=DEPTH, seed=SEED,
                                    featureSubsetStrategy="onethird").fit(rows)
    rules = tree_rules(tree_nodes(forest).collect(), STATISTICS)
    if not rules:
        return RuleEnsemble(0.0, ())
    held = rows.select("label", F.array(*[r.holds().cast("double") for r in rules]).alias("held"))
    held = held.select("label", array_to_vector("held").alias("vector")).persist()
    lasso = LogisticRegression(featuresCol="vector", elasticNetParam=1.0, regParam=PENALTY, standardization=False,
                               maxIter=60, tol=1e-5).fit(held)
    held.unpersist()
    weights = lasso.coefficients.toArray()
    return RuleEnsemble(float(lasso.intercept), tuple((r, float(w)) for r, w in zip(rules, weights) if w))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def learn_quality(docs: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Rules that tell documents labelled 1 from those labelled 0, learned from at
    most TRAINING_ROWS labelled documents outside the held-out fifth, taken by a
    hash of their id."""
    chosen = (labels.where(F.col("quality").isNotNull() & ~held_out()).select("doc_id", F.col("quality").alias("label"))
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = with_statistics(rows, "text", ["label"]).persist()
    ensemble = fit_rules(rows)
    rows.unpersist()
    return ensemble


def score_documents(docs: DataFrame, ensemble: RuleEnsemble, keep: Sequence[str] = ("doc_id",),
                    text: str = "text") -> DataFrame:
    """Columns ``keep`` of each document with its ``score``, 0 to 1."""
    return with_statistics(docs, text, keep).select(*keep, ensemble.score().alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_documents(docs, learn_quality(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, labelled_docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules don't reject, with all their columns."""
    ensemble = learn_quality(labelled_docs, labels)
    scored = with_statistics(as_records(docs, "text"), "text", ("record",))
    return scored.where(ensemble.score() >= KEEP_FROM).select("record.*")
