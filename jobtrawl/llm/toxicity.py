"""Toxicity scores by a support vector machine on a string subsequence kernel.

The kernel compares two strings by the ``LETTERS``-letter subsequences they share,
within a span of ``SPAN`` letters; each skipped letter costs a factor ``DECAY``. An
insult with letters inserted, left out or spaced apart so still resembles the plain one.
Subsequences count by how well they tell toxic documents from clean ones.

Training takes labelled documents apart into sentences. A sentence is as toxic
as its worst stretch of ``STRETCH`` letters, so the worst stretches stand for
the sentences: those of toxic documents against those of clean ones. The
machine works in the space that a few hundred landmark stretches span (Nyström).
There its decision is one weight per subsequence, and scoring a text means adding
up weights: one pass over its letters, without comparing it to any landmark. A text is
cut into parts of ``PART`` letters, and its ``WORST`` worst parts make its score.

``MOST_EXAMPLES`` bounds the documents of each label to learn from, and ``LONGEST_EXAMPLE`` their characters, and so what
the driver gets. Scores always cover whole texts.

Defined results: null and empty texts score like a text without any
suspicious letters; null labels are ignored; with fewer than five documents of either label every score is 0.
Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from unicodedata import normalize

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrawl.llm.quality_votes import labelled_sample

MOST_EXAMPLES = 1000
LONGEST_EXAMPLE = 50_000
LANDMARKS = 800
LETTERS = 5
SPAN = 7
DECAY = 0.7
STRETCH = 14
PART = 32
WORST = 3
CERTAIN = 2
TELLING = 1.0
PENALTY = 1.0
DECISION = 0.3
ALARM_COST = 2
CAUTION = 0.1

# Subsequences are hashed to this many bits.
HASH_BITS = 22
SUBSEQUENCES = 2 ** HASH_BITS
GAPS = list(combinations(range(1, SPAN), LETTERS - 1))
SENTENCE_ENDS = [ord(c) for c in ".!?\n"]
# Digits that stand for letters.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}


def _alphabet() -> np.ndarray:
    """The number of each character: 0 for blanks, 1-26 for a-z with or without accents, 27-63 for other letters, -1 for the rest."""
    numbers = np.full(65536, -1, dtype=np.int8)
    for code in range(65, 65536):
        if not 0xD800 <= code < 0xE000 and chr(code).isalpha():
            plain = ord(normalize("NFD", chr(code))[0].lower()[0])
            numbers[code] = plain - 96 if 97 <= plain <= 122 else 27 + plain % 37
    for digit, letter in LOOKALIKES.items():
        numbers[ord(digit)] = numbers[ord(letter)]
    numbers[[9, 10, 11, 12, 13, 32]] = 0
    return numbers


def read_letters(text: str | None, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text as letter numbers, with single blanks around words and no other
    signs, and where its sentences start. Letters that stand alone in a row make one word."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    sentence = np.cumsum(np.isin(codes, SENTENCE_ENDS), dtype=np.int32)
    numbers = alphabet[np.minimum(codes, 65535)]
    known = numbers >= 0
    numbers, sentence = numbers[known], sentence[known]
    keep = np.ones(len(numbers), dtype=bool)
    keep[1:] = (numbers[1:] != 0) | (numbers[:-1] != 0)
    numbers, sentence = numbers[keep], sentence[keep]
    blank = numbers == 0
    alone = ~blank
    alone[1:] &= blank[:-1]
    alone[:-1] &= blank[1:]
    keep = np.ones(len(numbers), dtype=bool)
    keep[1:-1] = ~(alone[:-2] & blank[1:-1] & alone[2:])
    return numbers[keep].astype(np.int32), np.flatnonzero(np.diff(sentence[keep], prepend=-1))


def _starting_at(numbers: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """For each pattern of gaps its factor and the subsequence at each letter."""
    size = len(numbers)
    padded = np.concatenate([numbers, np.zeros(SPAN, dtype=np.int32)]).astype(np.uint32)
    pairs = {d: padded[:size + SPAN - d] << 6 | padded[d:] for d in range(1, SPAN)}
    for a, b, c, d in GAPS:
        letters = pairs[a][:size] << 18 | pairs[c - b][b:b + size] << 6 | padded[d:d + size]
        yield DECAY ** (d - LETTERS + 1), letters * np.uint32(2654435761) >> np.uint32(32 - HASH_BITS)


def rate_letters(numbers: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weight of the subsequences that start at each letter."""
    rates = np.zeros(len(numbers), dtype=np.float32)
    for factor, found in _starting_at(numbers):
        rates += np.float32(factor) * weights[found]
    return rates


def stretches(rates: np.ndarray) -> np.ndarray:
    """The sum over the ``STRETCH`` letters from each letter on."""
    sums = np.concatenate([[0], np.cumsum(rates, dtype=np.float64)])
    ends = np.minimum(np.arange(len(rates)) + STRETCH, len(rates))
    return sums[ends] - sums[:-1]


def embed(numbers: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A string in the kernel's space: its subsequences of any value, and their coordinates."""
    found = np.concatenate([x for _, x in _starting_at(numbers)])
    factors = np.repeat([f for f, _ in _starting_at(numbers)], len(numbers))
    some = value[found] > 0
    names, where = np.unique(found[some], return_inverse=True)
    return names, np.bincount(where, factors[some], minlength=len(names)) * np.sqrt(value[names])


@dataclass
class Machine:
    """One weight per subsequence, and the scale that turns margins into probabilities."""

    weights: np.ndarray
    slope: float = 0.0
    middle: float = 0.0

    def margin(self, numbers: np.ndarray) -> float:
        """The mean over the ``WORST`` worst parts of a text, each as bad as its worst stretch."""
        rates = np.maximum(stretches(rate_letters(numbers, self.weights)), 0)
        parts = np.sort(np.maximum.reduceat(rates, np.arange(0, len(rates), PART)))
        return float(parts[-WORST:].sum() / WORST)

    def score(self, margin: float) -> float:
        if not self.slope:
            return 0.0
        return float(1 / (1 + np.exp(np.clip(-self.slope * (margin - self.middle), -50, 50))))


def telling(toxic: list[np.ndarray], clean: list[np.ndarray]) -> np.ndarray:
    """The value of each subsequence to the kernel, 0 to 1.

    It is the standard score by which the share of toxic documents that hold the
    subsequence exceeds that of clean ones, beyond ``CERTAIN``. Those less than
    ``exp(TELLING)`` times as frequent in toxic documents have no value.
    """
    counts = np.zeros((2, SUBSEQUENCES))
    seen_in = np.full(SUBSEQUENCES, -1, dtype=np.int32)
    for i, (count, numbers) in enumerate((c, x) for c, group in zip(counts, (toxic, clean)) for x in group):
        for _, found in _starting_at(numbers):
            new = found[seen_in[found] != i]
            seen_in[new] = i
            count[new] += 1  # once for each distinct subsequence
    bad, good = counts[0] / len(toxic), counts[1] / len(clean)
    score = (bad - good) / np.sqrt((good + 1 / len(clean)) / len(toxic))
    ratio = np.log((counts[0] + 0.1) / (len(toxic) + 0.2)) - np.log((counts[1] + 0.5) / (len(clean) + 1))
    value = np.where(ratio > TELLING, np.maximum(score - CERTAIN, 0), 0)
    return (value / max(value.max(), 1e-12)).astype(np.float32)


def _worst(numbers: np.ndarray, starts: np.ndarray, weights: np.ndarray, sentences: int) -> list[np.ndarray]:
    """The worst stretch of each of the worst sentences."""
    rates = stretches(rate_letters(numbers, weights))
    worst = np.argsort(-np.maximum.reduceat(rates, starts), kind="stable")[:sentences]
    ends = np.append(starts[1:], len(numbers))
    places = [starts[i] + int(rates[starts[i]:ends[i]].argmax()) for i in worst]
    return [numbers[at:at + STRETCH] for at in places]


def _separate(points: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps.
    The last weight is the bias."""
    points = np.hstack([points, np.ones((len(points), 1))])
    balance = np.where(sides > 0, 0.5 / max(1, (sides > 0).sum()), 0.5 / max(1, (sides < 0).sum())) * len(sides)
    plane = np.zeros(points.shape[1])
    for _ in range(30):
        active = sides * (points @ plane) < 1
        x, weight = points[active], balance[active, None] * PENALTY
        step = np.linalg.solve(np.eye(len(plane)) + x.T @ (weight * x), x.T @ (weight[:, 0] * sides[active]))
        if np.allclose(step, plane, atol=1e-9):
            break
        plane = step
    return plane


def _learn(bad: list[np.ndarray], good: list[np.ndarray], value: np.ndarray) -> np.ndarray:
    """The decision between two groups of stretches, as weights of subsequences."""
    pick = np.random.default_rng(1)
    marks = [embed(group[i], value) for group in (bad, good) for i in pick.permutation(len(group))[:LANDMARKS // 2]]
    dense = np.zeros(SUBSEQUENCES)

    def compare(strings: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        owner = np.repeat(np.arange(len(strings)), [len(names) for names, _ in strings])
        names, values = (np.concatenate(x) for x in zip(*strings))
        columns = []
        for where, what in marks:
            dense[where] = what
            columns.append(np.bincount(owner, dense[names] * values, minlength=len(strings)))
            dense[where] = 0
        return np.stack(columns, axis=1)

    scale, axes = np.linalg.eigh(compare(marks))
    used = scale > max(1e-6 * scale[-1], 1e-12)
    root = axes[:, used] / np.sqrt(scale[used])
    points = compare([embed(x, value) for x in bad + good]) @ root
    plane = _separate(points, np.array([1.0] * len(bad) + [-1.0] * len(good)))
    weights = np.zeros(SUBSEQUENCES, dtype=np.float32)
    for (where, what), share in zip(marks, root @ plane[:-1]):
        weights[where] += np.float32(share) * (what * np.sqrt(value[where])).astype(np.float32)
    return weights


def _calibrate(machine: Machine, toxic: list[np.ndarray], clean: list[np.ndarray]) -> None:
    """Put a score of ``DECISION`` where the two kinds of documents part best."""
    high = np.array([machine.margin(x) for x in toxic])
    low = np.array([machine.margin(x) for x in clean])
    cuts = np.unique(np.concatenate([high, low]))
    wrong = np.array([(high < c).mean() + ALARM_COST * (low >= c).mean() for c in cuts])
    best = cuts[wrong <= wrong.min() + 1e-9]
    below = low[low < best[0]].max(initial=0)
    # Nearer to the clean ones, since insults are written in more ways than the examples show.
    cut = below + CAUTION * (best[0] - below)
    machine.slope = float(4 / max(np.median(high) - np.median(low), 1e-6))
    machine.middle = float(cut + np.log(1 / DECISION - 1) / machine.slope)


def train(examples: list[tuple[str, int]]) -> Machine:
    """Train on ``(text, label)``; runs on the driver, over a bounded number of examples.

    Which sentence makes a document toxic isn't labelled, so the one with the most
    telling stretch stands for it, against the two worst sentences of each clean
    document. A fifth of the documents is kept aside to calibrate the scores.
    """
    alphabet = _alphabet()
    groups = {label: [read_letters(text, alphabet) for text, known in examples if known == label] for label in (1, 0)}
    if min(map(len, groups.values())) < 5:
        return Machine(np.zeros(SUBSEQUENCES, dtype=np.float32))
    toxic, clean = ([x for i, x in enumerate(groups[label]) if i % 5] for label in (1, 0))
    value = telling([x for x, _ in toxic], [x for x, _ in clean])
    bad = [s for x in toxic for s in _worst(*x, value, 1)]
    good = [s for x in clean for s in _worst(*x, value, 2)]
    machine = Machine(_learn(bad, good, value))
    _calibrate(machine, *([x for x, _ in groups[label][::5]] for label in (1, 0)))
    return machine


def fit(docs: DataFrame, labels: DataFrame, most: int = MOST_EXAMPLES) -> Machine:
    """Fit on ``docs`` with ``(doc_id, text)`` and ``labels`` with ``(doc_id, label)``."""
    docs = docs.where(F.coalesce(F.length("text"), F.lit(0)) <= LONGEST_EXAMPLE)
    rows = [r for wanted in (0, 1) for r in labelled_sample(docs, labels.where(F.col("label") == wanted), most).collect()]
    return train([(r.text, r.label) for r in sorted(rows, key=lambda r: r.doc_id)])


def score(docs: DataFrame, machine: Machine) -> DataFrame:
    """``(doc_id, score)`` per document, over its whole text."""
    shared = docs.sparkSession.sparkContext.broadcast((machine.weights, machine.slope, machine.middle))

    @F.pandas_udf("double")
    def rate(texts: pd.Series) -> pd.Series:
        alphabet, machine = _alphabet(), Machine(*shared.value)
        return pd.Series([machine.score(machine.margin(read_letters(t, alphabet)[0])) for t in texts], dtype="float64")

    return docs.select("doc_id", rate("text").alias("score"))
