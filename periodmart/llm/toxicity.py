"""Toxicity scores from gradient-boosted trees over dense text features.

The lexicon of toxic words and word beginnings is learned from labelled documents, so it
covers whatever languages they have. Trees then weigh its density against how near the
hits stand to second-person words, capitals, punctuation and disguised spellings, and an
isotonic fit on other rows turns their output into probabilities.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodmart.llm.batches import map_batches, stream_batches
from periodmart.session import ensure_checkpoint_dir

SECOND_PERSON = frozenset("you your yours u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre "
                          "vos tú ti tus usted ustedes vosotros vuestro".split())
LOOKALIKES = str.maketrans("013457@$!|", "oieastasil")
EDGES = string.punctuation + "¡¿«»“”„…"
STEMS = (4, 5)
NEAR_WORDS = 5
MIN_DOCUMENTS = 4
MIN_LOG_ODDS = 2.0
CACHED_WORDS = 500_000
DISGUISED = 1000.0


def plain_word(word: str) -> tuple[str, bool]:
    """A word in lower case without punctuation around it, and whether it was disguised (``id1ot``)."""
    word = word.lower().strip(EDGES)
    if not word or word.isalpha() or word.isdigit():
        return word, False
    spelled = "".join(c for c in word.translate(LOOKALIKES) if c.isalpha())
    return spelled, spelled != word


def lexicon_terms(word: str) -> tuple[str, ...]:
    """What the lexicon may hold of a word: itself, and its beginnings (marked ``-``)."""
    return (word, *(f"{word[:n]}-" for n in STEMS if len(word) > n))


def capitals(text: str) -> int:
    """Letters that have a lower case of the same length in UTF-8 and aren't in it."""
    raw, lower = text.encode(), text.lower().encode()
    if len(raw) != len(lower):
        return sum(map(str.isupper, text))
    return int(np.count_nonzero(np.frombuffer(raw, np.uint8) != np.frombuffer(lower, np.uint8)))


class WordWeights(dict):
    """Lexicon weights of words as they stand between spaces, kept once worked out.

    Disguised words have ``DISGUISED`` added, and -1 stands for punctuation alone.
    """

    def __init__(self, lexicon: dict[str, float]) -> None:
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        plain, disguised = plain_word(word)
        weight = max(map(self.lexicon.get, lexicon_terms(plain), (0.0,) * 3)) + DISGUISED * disguised if plain else -1.0
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = weight
        return weight


def text_features(text: str | None, weights: WordWeights) -> list[float]:
    """Numbers that the trees see; all zero for an empty text."""
    if not text:
        return [0.0] * 9
    words = text.split()
    found = np.fromiter(map(weights.__getitem__, words), np.float64, len(words))
    disguised = int(np.count_nonzero(found >= DISGUISED))
    weight = np.maximum(np.where(found >= DISGUISED, found - DISGUISED, found), 0.0)
    hits = np.flatnonzero(weight)
    near = sum(any(plain_word(w)[0] in SECOND_PERSON for w in words[max(0, i - NEAR_WORDS):i + NEAR_WORDS + 1])
               for i in hits.tolist())
    n = max(1, int(np.count_nonzero(found >= 0)))
    return [
        len(hits) / n,
        math.log1p(len(hits)),
        float(weight.sum()) / n,
        float(weight.max(initial=0.0)),
        near / n,
        capitals(text) / len(text),
        (text.count("!") + text.count("?")) / len(text),
        disguised / n,
        math.log1p(n),
    ]


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Terms over-represented in toxic documents, with their log odds.

    ``labelled`` has ``text`` and ``toxic``. Tasks count terms first. Those that enough toxic
    documents have, and clean ones hardly ever, reach the driver; the number of labelled
    documents bounds them.
    """
    def count(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        found: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                words = {plain_word(w)[0] for w in set((text or "").split())} - {""}
                found[toxic == 1].update({term for w in words for term in lexicon_terms(w)})
        terms = list(found[0].keys() | found[1].keys())
        yield {"term": terms, "clean": [found[0][t] for t in terms], "toxic": [found[1][t] for t in terms]}

    totals = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"), F.count("*").alias("n")).first()
    odds = (F.log((F.col("toxic") + 0.5) / (totals.toxic + 1))
            - F.log((F.col("clean") + 0.5) / (totals.n - totals.toxic + 1)))
    terms = (stream_batches(labelled.select("text", "toxic"), count, "term string, clean long, toxic long")
             .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where(F.col("toxic") >= MIN_DOCUMENTS).withColumn("odds", odds).where(F.col("odds") >= MIN_LOG_ODDS))
    return {r.term: r.odds for r in terms.collect()}


@dataclass
class ToxicityModel:
    """A fitted lexicon, trees and calibration; without trees every score is ``base``."""

    lexicon: dict[str, float]
    base: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """``docs`` with ``toxicity``, the probability that a document is toxic.

        Null and empty texts get a score as well, that of a text without any features.
        Columns named ``toxicity`` or ``toxicity_*`` are replaced.
        """
        docs = docs.drop("toxicity")
        if self.trees is None or self.calibration is None:
            return docs.withColumn("toxicity", F.lit(self.base))
        raw = tree_output(self.trees, with_features(docs, self.lexicon, text_column))
        scored = self.calibration.setPredictionCol("toxicity").transform(raw)
        return scored.select(*docs.columns, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "toxicity")).alias("toxicity"))


def with_features(docs: DataFrame, lexicon: dict[str, float], text_column: str = "text") -> DataFrame:
    """``docs`` with ``toxicity_features``, a vector."""
    weights = WordWeights(lexicon)

    def features(batch: dict[str, list]) -> dict[str, list]:
        return batch | {"toxicity_features": [text_features(t, weights) for t in batch[text_column]]}

    docs = docs.drop("toxicity_features")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    found = map_batches(docs, features, f"{schema}, toxicity_features array<double>")
    return found.withColumn("toxicity_features", array_to_vector("toxicity_features"))


def tree_output(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``toxicity_trees``, the uncalibrated probability."""
    trees = trees.setPredictionCol("toxicity_class").setProbabilityCol("toxicity_pair").setRawPredictionCol("")
    return trees.transform(rows).withColumn("toxicity_trees", vector_to_array("toxicity_pair")[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labels: int = 24_000, seed: int = 7) -> ToxicityModel:
    """Fit on the documents that ``labels`` (``doc_id``, ``toxic``) covers.

    At most about ``max_labels`` labels are used, a fixed pseudo-random choice by
    ``doc_id``. Each half gets its features from the lexicon of the other half, so that the
    trees see hits as they will be in new texts; a fifth of the rows is kept for the
    calibration. Null labels are left out. Without any toxic or any clean document, every
    score is the share of toxic ones.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    labels = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    share = min(1.0, max_labels / max(1, labels.count()))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < share * 1_000_000
    # Bounded by max_labels, so the texts need no shuffle.
    chosen = F.broadcast(labels.where(drawn).dropDuplicates(["doc_id"])
                         .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(10))))
    known = docs.select("doc_id", "text").join(chosen, "doc_id").drop("doc_id").checkpoint()
    halves = [known.where("part < 5"), known.where("part >= 5")]
    fitted = (with_features(halves[0], learn_lexicon(halves[1]))
              .unionAll(with_features(halves[1], learn_lexicon(halves[0])))
              .select("toxicity_features", F.col("toxic").cast("double").alias("toxic"), "part").checkpoint())
    lexicon = learn_lexicon(known)
    training, held = fitted.where("part % 5 > 0"), fitted.where("part % 5 = 0")
    n, toxic = fitted.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0.0))).first()
    classes = training.select("toxic").distinct().count()
    if classes < 2 or held.isEmpty():
        return ToxicityModel(lexicon, toxic / max(1, n))
    trees = GBTClassifier(featuresCol="toxicity_features", labelCol="toxic", maxIter=20, maxDepth=3, seed=seed,
                          minInstancesPerNode=5).fit(training)
    calibration = IsotonicRegression(featuresCol="toxicity_trees", labelCol="toxic").fit(tree_output(trees, held))
    return ToxicityModel(lexicon, toxic / n, trees, calibration)
