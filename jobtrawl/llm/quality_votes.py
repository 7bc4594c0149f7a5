"""Quality scores by votes of the nearest labelled documents.

A document becomes a vector of term weights: hashed letter pairs, triples of
character classes (which show markup, capitals and symbols), and repeated words and lines.
Latent semantic analysis, fitted on labelled documents, condenses it to ``TOPICS`` numbers. The
labelled vectors go to every task, which computes their exact cosines with its
documents block by block; the ``NEIGHBOURS`` nearest vote, weighted by similarity.

``MOST_EXAMPLES`` bounds the labelled documents, hence the driver's work and what is
broadcast (``MOST_EXAMPLES * TOPICS`` floats), whatever the size of the corpus.

Defined results: null and empty texts are scored like any other, as texts
without terms; labels that are null or whose document is missing are ignored;
without any labels every score is 0.5. Extra columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_EXAMPLES = 4000
TOPICS = 48
NEIGHBOURS = 15
BLOCK = 256
SHARPNESS = 4

PAIRS = 1024
CLASSES = 12
TERMS = PAIRS + CLASSES ** 3 + 2


def _character_classes() -> np.ndarray:
    """The class of each UTF-8 byte: letters by case, digits, blanks, lines and kinds of signs."""
    classes = np.full(256, 11, dtype=np.int64)
    for n, members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r",
                                 b"\n", b".,;:'\"-()", b"!?", b"#*%&$@^~", b"|<>/\\_=+", b"[]{}`")):
        classes[list(members)] = n
    classes[128:] = 0
    return classes


def term_weights(text: str | None, classes: np.ndarray) -> np.ndarray:
    """Square roots of the terms' shares; they make rare and frequent terms comparable."""
    weights = np.zeros(TERMS, dtype=np.float32)
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    if len(raw) >= 3:
        wide = raw.astype(np.int64)
        pairs = (wide[:-1] * 257 + wide[1:]) * 40503 >> 6 & PAIRS - 1
        kinds = classes[raw]
        triples = (kinds[:-2] * CLASSES + kinds[1:-1]) * CLASSES + kinds[2:]
        weights[:PAIRS] = np.bincount(pairs, minlength=PAIRS) / len(pairs)
        weights[PAIRS:-2] = np.bincount(triples, minlength=CLASSES ** 3) / len(triples)
        words, lines = text.split(), text.split("\n")
        weights[-2] = sum(map(eq, words, words[1:])) / max(1, len(words))
        weights[-1] = 1 - len(set(lines)) / len(lines)
    return np.sqrt(weights)


@dataclass
class Votes:
    """The fitted projection and the labelled vectors that vote."""

    topics: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, weights: np.ndarray) -> np.ndarray:
        vectors = weights @ self.topics
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def score(self, weights: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(weights), 0.5)
        cosines = self.project(weights) @ self.vectors.T
        near = min(NEIGHBOURS, len(self.labels))
        voters = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
        power = np.maximum(np.take_along_axis(cosines, voters, axis=1), 1e-3).astype(np.float64) ** SHARPNESS
        return np.clip((power * self.labels[voters]).sum(axis=1) / power.sum(axis=1), 0, 1)


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``most`` labelled documents, picked by a hash of the id; of
    several texts under one id, the first in order."""
    known = labels.where(F.col("label").isNotNull()).groupBy("doc_id").agg(F.max("label").alias("label"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("doc_id", "text", "label")


def fit(docs: DataFrame, labels: DataFrame, most: int = MOST_EXAMPLES) -> Votes:
    """Fit on ``docs`` with ``(doc_id, text)`` and ``labels`` with ``(doc_id, label)``."""
    classes = _character_classes()

    @F.pandas_udf("binary")
    def weigh(texts: pd.Series) -> pd.Series:
        return pd.Series([term_weights(t, classes).tobytes() for t in texts], dtype=object)

    rows = labelled_sample(docs, labels, most).select("doc_id", "label", weigh("text").alias("weights")).collect()
    if not rows:
        return Votes(np.zeros((TERMS, TOPICS), np.float32), np.zeros((0, TOPICS), np.float32), np.zeros(0))
    rows.sort(key=lambda r: r.doc_id)
    weights = np.stack([np.frombuffer(r.weights, dtype=np.float32) for r in rows])
    rarity = np.log((1 + len(weights)) / (1 + (weights > 0).sum(axis=0))).astype(np.float32) + 1
    # Subspace iteration: the leading right singular vectors of the weighted terms.
    scaled = weights * rarity
    basis = np.random.default_rng(1).standard_normal((TERMS, TOPICS)).astype(np.float32)
    for _ in range(8):
        basis, _ = np.linalg.qr(scaled.T @ (scaled @ basis))
    votes = Votes((rarity[:, None] * basis).astype(np.float32), np.zeros((0, TOPICS)), np.array([r.label for r in rows], float))
    votes.vectors = votes.project(weights)
    return votes


def score(docs: DataFrame, votes: Votes) -> DataFrame:
    """``(doc_id, score)`` per document: near 1 where similar documents are labelled 1."""
    shared = docs.sparkSession.sparkContext.broadcast((votes.topics, votes.vectors, votes.labels))
    classes = _character_classes()

    @F.pandas_udf("double")
    def vote(texts: pd.Series) -> pd.Series:
        votes, scores = Votes(*shared.value), [np.zeros(0)]
        for at in range(0, len(texts), BLOCK):
            scores.append(votes.score(np.stack([term_weights(t, classes) for t in texts.iloc[at:at + BLOCK]])))
        return pd.Series(np.concatenate(scores))

    return docs.select("doc_id", vote("text").alias("score"))
