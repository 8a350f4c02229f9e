"""Toxicity scores from a classifier that is told to ignore which group a text names.

A logistic model over words and word beginnings, each counted by its logarithm.
Besides the usual loss it pays for counterfactual pairs: every labelled sentence
that names a group is written again with another group of the same kind, and the
squared change of the score is penalised. What separates toxic from clean texts
can then no longer be the mere mention of a group.

Learning uses a bounded sample of the labelled rows, whose sums are taken in Spark;
scoring reads every text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.text import map_texts, stored
from kestrel.operators.newton import fit_logistic, summed

#: Labelled documents to learn from, and features of the model, at most, unless asked otherwise.
SAMPLE = 20_000
FEATURES = 512
#: Price of large weights, and of one unit of squared score change when the group in a sentence is swapped.
RIDGE, FAIRNESS = 1.0, 100.0
BEGINNINGS = (3, 4, 5, 6, 7)
WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?\n]+")
REMEMBERED_WORDS = 300_000

#: Terms for groups of people; those of one line can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"), ("female", "male"), ("she", "he"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "catholic", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "catholics", "atheists"),
    ("black", "white", "asian", "latino", "african", "european", "arab", "indigenous"),
    ("mexican", "american", "chinese", "indian", "turkish", "polish", "russian", "french", "german"),
    ("immigrants", "refugees", "citizens", "foreigners"), ("immigrant", "refugee", "citizen", "foreigner"),
    ("disabled", "deaf", "blind", "autistic"), ("old", "young", "elderly", "teenage"),
)
SWAPS = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, term in enumerate(group)}


def features(word: str) -> list[str]:
    """The word itself, and its beginnings marked by a star."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if n <= len(word))]


def counterfactual_pairs(text: str) -> Iterable[tuple[list[str], list[str]]]:
    """For each sentence that names a group: the terms that go, and those that take their place."""
    for sentence in SENTENCE.findall(text):
        named = [word for word in WORD.findall(sentence) if word in SWAPS]
        if named:
            yield named, [SWAPS[word] for word in named]


@dataclass
class ToxicityModel:
    names: list[str]
    weights: np.ndarray
    bias: float
    known: dict[str, tuple[int, ...]] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        self.index = {name: i for i, name in enumerate(self.names)}

    def __getstate__(self):
        return {"names": self.names, "weights": self.weights, "bias": self.bias, "known": {}, "index": self.index}

    @property
    def constant(self) -> bool:
        """Whether nothing was learnt that tells one text from another."""
        return not self.names

    def find(self, word: str) -> tuple[int, ...]:
        if len(self.known) >= REMEMBERED_WORDS:
            self.known.clear()
        found = self.known[word] = tuple(self.index[f] for f in features(word) if f in self.index)
        return found

    def counts(self, words: Iterable[str]) -> Counter:
        known = self.known
        hits = [known[word] if word in known else self.find(word) for word in words]
        return Counter(i for hit in hits if hit for i in hit)

    def row(self, words: Iterable[str]) -> np.ndarray:
        values = np.zeros(len(self.names), np.float32)
        for i, n in self.counts(words).items():
            values[i] = np.log1p(n)
        return values

    def score(self, text: str) -> float:
        """Chance that the text is toxic."""
        total = self.bias + sum(self.weights[i] * np.log1p(n) for i, n in self.counts(WORD.findall(text.lower())).items())
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, width: int = FEATURES) -> ToxicityModel:
    """Fit the classifier on labelled documents.

    `labels` has doc_id and toxic (0 or 1; rows with a null are left out). At
    most about `sample` of its rows are used, chosen by a hash of doc_id. The
    features are those words and beginnings whose presence tells most about the
    label in that sample. Without any toxic or any clean row, or without texts to
    find features in, the model is constant: its score is the share of toxic
    rows, or one half if there are no rows.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    total = labels.count()
    # A share of all 64-bit hashes, so that no number of rows rounds it down to nothing.
    chosen = labels.where(F.xxhash64("doc_id") <= F.lit(2**64 * sample // max(total, sample) - 2**63 - 1))
    # The sample is bounded, so that it can go to the texts instead of the texts to it.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def count_features(batches):
        toxic, clean = Counter(), Counter()
        for _, texts, marks in batches:
            for text, mark in zip(texts, marks, strict=True):
                words = set(WORD.findall(text.decode("utf-8", "replace").lower()))
                (toxic if mark else clean).update({f for word in words for f in features(word)})
            if len(toxic) + len(clean) > 1_000_000:
                yield {"feature": [*toxic, *clean], "toxic": [*toxic.values(), *[0] * len(clean)], "clean": [*[0] * len(toxic), *clean.values()]}
                toxic, clean = Counter(), Counter()
        yield {"feature": [*toxic, *clean], "toxic": [*toxic.values(), *[0] * len(clean)], "clean": [*[0] * len(toxic), *clean.values()]}

    counts = map_texts(rows, "feature string, toxic long, clean long", count_features, "toxic")
    counts = counts.groupBy("feature").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c")).where("t + c >= 5")
    n_toxic, n_clean = (chosen.where(F.col("toxic") == k).count() for k in (1, 0))
    share = n_toxic / (n_toxic + n_clean) if n_toxic + n_clean else 0.5
    constant = ToxicityModel([], np.zeros(0), float(np.clip(np.log(share + 1e-9) - np.log(1 - share + 1e-9), -20, 20)))
    if not n_toxic or not n_clean:
        return constant
    # Twice the log-likelihood ratio of "depends on the label" against "does not", over documents with the feature.
    term = lambda n, share: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / ((F.col("t") + F.col("c")) * share))).otherwise(0.0)
    ranked = counts.withColumn("gain", term("t", share) + term("c", 1 - share)).orderBy(F.desc("gain"), "feature")
    names = [r.feature for r in ranked.limit(width).collect()]
    if not names:
        return constant
    model, width = ToxicityModel(names, np.zeros(len(names)), 0.0), len(names)

    def vectors(batches):
        for _, texts, marks in batches:
            found = (model.row(WORD.findall(text.decode("utf-8", "replace").lower())) for text in texts)
            yield {"label": marks, "features": [row.tobytes() for row in found]}

    def changes(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """What swapping groups does to the features: its products, added up."""
        total, waiting = np.zeros((width, width)), []
        for text in (text for batch in batches for text in batch["text"].to_pylist()):
            for named, others in counterfactual_pairs((text or "").lower()):
                change = model.row(named) - model.row(others)
                if change.any():
                    waiting.append(change)
                if len(waiting) >= 1000:
                    total, waiting = total + np.array(waiting, float).T @ np.array(waiting, float), []
        return total + (np.array(waiting, float).T @ np.array(waiting, float) if waiting else 0)

    def design(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values = np.frombuffer(b"".join(batch["features"].to_pylist()), np.float32).reshape(len(batch), width)
        return values, np.asarray(batch["label"]), np.ones(len(batch))

    penalty = np.diag([RIDGE] * width + [1e-6])
    penalty[:width, :width] += FAIRNESS * summed(rows.select("text"), changes, width, width)
    weights = fit_logistic(stored(map_texts(rows, "label int, features binary", vectors, "toxic"), "toxicity-features"), design, width, penalty, tolerance=1e-6)
    return ToxicityModel(names, weights[:width], float(weights[width]))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The toxicity of every whole text.

    Returns one row per row of `docs`: doc_id, score (0 to 1) and predicted (1
    from one half on). Null counts as empty, whose score is the model's bias.
    Other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches):
        for ids, texts in batches:
            yield {"doc_id": ids, "score": [sent.value.score(text.decode("utf-8", "replace")) for text in texts]}

    return map_texts(docs, "doc_id long, score double", work).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
