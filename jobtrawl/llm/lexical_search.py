"""Ranked search: the documents of a corpus that fit each query's terms best.

A term is a run of letters, digits and characters beyond ASCII, with A-Z in lower
case. A document scores by how often it holds a query's terms, more for rare terms and less in
long documents (BM25 in whole numbers, so that results are equal on every machine).

Scores are added up term by term, rarest first, into accumulators, one per document. The
most that the terms still to come can add is known from their best document in the corpus.
Once that falls below the score of the current last winner, no document
without an accumulator can win, so no more are created; those that can still
win are carried on exactly. Frequent terms, which make up most of the work, so touch
few documents.

One pass over the texts keeps, per document, the query terms it holds. Each
task then ranks its own documents, and the best of all tasks are merged. Queries go to every task,
so they are taken in blocks of about ``BLOCK_LETTERS`` characters, however many there are.

Defined results: null texts and texts without terms match nothing and count nowhere; documents without a
term of the query aren't returned; equal scores go by ``doc_id``, null ids last; rows that
repeat an id are ranked each; extra columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from jobtrawl.session import fresh_work_dir

BLOCK_LETTERS = 20_000_000
WINNERS = 10

# Bytes that are no part of a term become blanks, A-Z become a-z.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


@dataclass
class Query:
    """Its terms, rarest first, with their weights and the most that each and its successors can add."""

    terms: np.ndarray
    weights: np.ndarray
    rest: np.ndarray


def index_documents(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n, terms, counts)`` per document: its number of terms, and how often it holds those in ``numbers``."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    @F.pandas_udf("n long, terms array<int>, counts array<int>")
    def count(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = terms_of(text)
            held = Counter(map(shared.value.get, found))
            held.pop(None, None)
            rows.append((len(found), list(held), list(held.values())))
        return pd.DataFrame(rows, columns=["n", "terms", "counts"])

    return docs.select("doc_id", count("text").alias("found")).select("doc_id", "found.*")


def plan_queries(texts: list[str | None], numbers: dict[bytes, int], documents: int, seen: list[Row]) -> list[Query]:
    """The queries with the weights of their terms; ``seen`` has ``(term, df, best)`` per term of the corpus."""
    weights, best = np.zeros((2, len(numbers)), dtype=np.int64)
    frequency = np.zeros(len(numbers), dtype=np.int64)
    for row in seen:
        frequency[row.term], best[row.term] = row.df, row.best
        weights[row.term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row.df + 1)))
    queries = []
    for text in texts:
        times = Counter(numbers[t] for t in terms_of(text))
        terms = np.array(sorted((t for t in times if frequency[t]), key=lambda t: (frequency[t], t)), dtype=np.int64)
        worth = weights[terms] * np.array([times[t] for t in terms], dtype=np.int64)
        queries.append(Query(terms, worth, np.cumsum((worth * best[terms])[::-1])[::-1]))
    return queries


class Postings:
    """The documents of one batch that hold each term, with what a weight of 1 adds to their score."""

    def __init__(self, batch: pa.RecordBatch, terms: int):
        lists = batch.column("terms")
        held, lengths = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
        order = np.argsort(held, kind="stable")
        self.documents = np.repeat(np.arange(len(batch)), lengths)[order]
        self.impacts = batch.column("impacts").flatten().to_numpy()[order]
        self.starts = np.searchsorted(held[order], np.arange(terms + 1))
        self.size = len(batch)

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.starts[term], self.starts[term + 1])
        return self.documents[part], self.impacts[part]

    def scores(self, query: Query, bar: int, winners: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and their scores: all that can be among the winners, given that a score below ``bar`` can't."""
        sums = np.zeros(self.size, dtype=np.int64)
        total = query.rest[0] if len(query.terms) else 0
        for at, (term, weight, rest) in enumerate(zip(query.terms, query.weights, query.rest)):
            if total - rest > rest and winners <= self.size:  # else the last winner can't be ahead of the rest
                bar = max(bar, int(np.partition(sums, -winners)[-winners]))
            if rest < bar:
                return self.finish(query, at, sums, bar)
            documents, impacts = self.of(term)
            sums[documents] += weight * impacts
        found = np.flatnonzero(sums >= max(bar, 1))
        return found, sums[found]

    def finish(self, query: Query, at: int, sums: np.ndarray, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """Go on with existing accumulators only, as long as they can reach the bar."""
        alive = np.flatnonzero(sums)
        sums = sums[alive]
        for term, weight, rest in zip(query.terms[at:], query.weights[at:], query.rest[at:]):
            able = sums + rest >= bar
            alive, sums = alive[able], sums[able]
            documents, impacts = self.of(term)
            if len(documents) and len(alive):
                where = np.minimum(np.searchsorted(documents, alive), len(documents) - 1)
                sums += np.where(documents[where] == alive, weight * impacts[where], 0)
        return alive[sums >= bar], sums[sums >= bar]


def _rank_block(docs: DataFrame, items: list[Row], winners: int) -> DataFrame:
    """``(number, doc_id, score)``: the winners of each task for each item, by its place in ``items``."""
    spark = docs.sparkSession
    numbers = {term: i for i, term in enumerate(sorted({t for item in items for t in terms_of(item.text)}))}
    folder = fresh_work_dir(spark, "search")
    index_documents(docs, numbers).write.parquet(folder)
    index = spark.read.parquet(folder).where("n > 0")
    documents, length = index.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(1))).first()
    # Long documents need more occurrences for the same score.
    needed = F.expr(f"8 * (25 + (75 * n * {documents}L) div {length}L)")
    rated = index.where(F.size("terms") > 0).withColumn("needed", needed).select(
        "doc_id", "terms", F.expr("transform(counts, c -> (1000000000L * c) div (1000 * c + needed))").alias("impacts"))
    seen = rated.select(F.explode(F.arrays_zip("terms", "impacts")).alias("t")).groupBy(F.col("t.terms").alias("term")).agg(
        F.count(F.lit(1)).alias("df"), F.max("t.impacts").alias("best")).collect()
    shared = spark.sparkContext.broadcast(plan_queries([item.text for item in items], numbers, documents, seen))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bars = [0] * len(shared.value)
        for batch in batches:
            postings, ids = Postings(batch, len(numbers)), batch.column("doc_id")
            order = ids.fill_null(2 ** 63 - 1).to_numpy()
            for number, query in enumerate(shared.value):
                found, scores = postings.scores(query, bars[number], winners)
                best = np.lexsort((order[found], -scores))[:winners]
                if len(best) == winners:
                    bars[number] = max(bars[number], int(scores[best[-1]]))
                if len(best):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(best), number)), ids.take(pa.array(found[best])),
                                                      pa.array(scores[best])], ["number", "doc_id", "score"])

    return rated.mapInArrow(rank, "number long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, winners: int = WINNERS) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``winners`` best documents ``(doc_id, text)`` for each item
    ``(item_id, text)``, from rank 1."""
    spark = docs.sparkSession
    items = items.select("item_id", "text").where("text is not null").distinct()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_LETTERS
    found = spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long, number long")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)],
                                      f"_number long, item_id {items.schema['item_id'].dataType.simpleString()}")
        ranked = _rank_block(docs.select("doc_id", "text"), rows, winners)
        found = found.unionByName(ranked.join(names, F.col("number") == F.col("_number")).select(
            "item_id", "doc_id", "score", "number"))
    order = Window.partitionBy("item_id", "number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= winners).select(
        "item_id", "rank", "doc_id", "score")
