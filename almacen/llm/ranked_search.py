"""Ranks documents for each item of a query table by the words they share.

What a word of a query adds to a document's score is its impact.  The impacts in
a document are hashed into a sketch of fixed width that keeps the greatest of
each column.  Looking up a query's words there gives a score that the document
can't exceed, for all queries at once by one matrix product.  Documents are then
scored exactly by descending bound, until the bound falls below the k-th best.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almacen.llm.common import read

BEST = 20
WIDTH = 1024  # columns of a sketch
TOGETHER = 512  # documents sketched at a time
QUERY_WORDS = 1 << 18  # of all queries that are ranked in one pass over the documents
SCALE = 1_000_000_000

# Letters, digits and everything beyond ASCII belong to terms, A-Z lower-cased; the rest parts them.
_LOWER = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()


class Queries(NamedTuple):
    """Some queries over one numbering of their distinct terms."""

    ids: list
    number: dict[bytes, int]
    terms: list[np.ndarray]  # of each query, its distinct terms
    repeats: list[np.ndarray]  # and how often it holds them

    @classmethod
    def of(cls, items: list[tuple[int, list[bytes]]]) -> Queries:
        number: dict[bytes, int] = {}
        counted = [np.unique([number.setdefault(term, len(number)) for term in words], return_counts=True) for _, words in items]
        return cls([item for item, _ in items], number, [t for t, _ in counted], [n for _, n in counted])


def _query_blocks(items: DataFrame) -> Iterator[Queries]:
    block, size = [], 0
    for row in items.toLocalIterator():
        words = terms(row["text"])
        if block and size + len(words) > QUERY_WORDS:
            yield Queries.of(block)
            block, size = [], 0
        if words:
            block.append((row["item_id"], words))
            size += len(words)
    if block:
        yield Queries.of(block)


def _occurrences(texts: pd.Series, number: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For texts, their number of terms; and (text, query term, occurrences) in that order."""
    sizes, found = [], []
    for text in texts:
        words = terms(text)
        sizes.append(len(words))
        found.append([number[word] for word in words if word in number])
    text = np.repeat(np.arange(len(found)), list(map(len, found)))
    pairs, times = np.unique(text * len(number) + np.fromiter((t for f in found for t in f), np.int64, len(text)), return_counts=True)
    return np.array(sizes, np.int64), pairs // len(number), pairs % len(number), times


class Collection(NamedTuple):
    """Counts over all documents: those with terms, their terms, and those that hold each query term."""

    documents: int
    terms: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * n + 1))) for n in self.holding.tolist()], np.int64)


def count_terms(documents: DataFrame, queries: Queries) -> Collection:
    number = documents.sparkSession.sparkContext.broadcast(queries.number)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding, total, used = np.zeros(len(number.value), np.int64), 0, 0
        for batch in batches:
            sizes, _, term, _ = _occurrences(batch["text"], number.value)
            holding += np.bincount(term, minlength=len(holding))
            total, used = total + int(sizes.sum()), used + int((sizes > 0).sum())
        seen = np.flatnonzero(holding)
        yield pd.DataFrame({"term": [-2, -1, *seen], "n": [used, total, *holding[seen]]})

    counted = documents.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {row["term"]: row["n"] for row in counted.toLocalIterator()}
    number.unpersist()
    return Collection(found.get(-2, 0), found.get(-1, 0), np.array([found.get(i, 0) for i in range(len(queries.number))], np.int64))


class Ranking:
    """The best documents so far for each query, among those given to `add`."""

    def __init__(self, queries: Queries, collection: Collection, k: int, width: int):
        self.queries, self.collection, self.k, self.width = queries, collection, k, width
        self.weights = collection.weights()
        self.column = np.array([zlib.crc32(term) % width for term in queries.number], np.int64)
        self.lookup = np.zeros((width, len(queries.ids)))
        for query, (term, times) in enumerate(zip(queries.terms, queries.repeats)):
            np.add.at(self.lookup[:, query], self.column[term], times)
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries.ids]  # scores, documents

    def impacts(self, sizes: np.ndarray, text: np.ndarray, term: np.ndarray, times: np.ndarray) -> np.ndarray:
        length = 75 + 25 * sizes * self.collection.documents // max(1, self.collection.terms)
        return self.weights[term] * (SCALE * times // (1000 * times + 12 * length[text]))

    def add(self, ids: np.ndarray, texts: pd.Series) -> None:
        sizes, text, term, times = _occurrences(texts, self.queries.number)
        impact = self.impacts(sizes, text, term, times)
        sketch = np.zeros((len(ids), self.width))
        np.maximum.at(sketch, (text, self.column[term]), impact)
        # One more than a rounding error of these sums, so that a bound is never below the score.
        bounds = (sketch @ self.lookup) * (1 + 1e-9)
        pair = np.r_[text * len(self.column) + term, np.iinfo(np.int64).max]
        impact = np.r_[impact, 0]
        for query, (wanted, repeats) in enumerate(zip(self.queries.terms, self.queries.repeats)):
            self._search(query, ids, bounds[:, query], pair, impact, wanted, repeats)

    def _search(self, query, ids, bound, pair, impact, wanted, repeats) -> None:
        scores, found = self.best[query]
        least = max(1, scores[-1]) if len(scores) == self.k else 1
        rows = np.flatnonzero(bound >= least)
        rows = rows[np.argsort(-bound[rows])]
        for start in range(0, len(rows), 2 * self.k):
            some = rows[start : start + 2 * self.k]
            if len(scores) == self.k and bound[some[0]] < scores[-1]:
                break
            key = some[:, None] * len(self.column) + wanted
            at = np.searchsorted(pair, key)
            score = np.where(pair[at] == key, impact[at], 0) @ repeats
            scores, found = np.r_[scores, score[score > 0]], np.r_[found, ids[some][score > 0]]
            order = np.lexsort((found, -scores))[: self.k]
            scores, found = scores[order], found[order]
        self.best[query] = scores, found


def rank_documents(documents: DataFrame, items: DataFrame, k: int = BEST, width: int = WIDTH) -> DataFrame:
    """The k documents of the highest score above 0 for each item: item_id, rank (from 1), doc_id, score.

    `documents` has doc_id and text, `items` has item_id and text.  Equal scores
    go by ascending doc_id.  Null and empty texts hold no terms and are never
    found.  Documents without an id count in the statistics but are not ranked;
    repeated rows are ranked each on its own.  Of items with the same id only
    the one with the greatest text is ranked, and items without an id are not.
    Narrower sketches take less time to make but rule out fewer documents.
    """
    spark = documents.sparkSession
    once = items.filter("item_id is not null").groupBy("item_id").agg(F.max("text").alias("text"))
    item_type, doc_type = items.schema["item_id"].dataType.simpleString(), documents.schema["doc_id"].dataType.simpleString()
    schema = f"item_id {item_type}, doc_id {doc_type}, score long"
    found = spark.createDataFrame([], schema)
    for queries in _query_blocks(once):
        shared = spark.sparkContext.broadcast((queries, count_terms(documents, queries)))

        def rank(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            ranking = Ranking(*shared.value, k, width)
            for batch in batches:
                for start in range(0, len(batch), TOGETHER):
                    some = batch.iloc[start : start + TOGETHER]
                    ranking.add(some["doc_id"].to_numpy(), some["text"])
            rows = [(item, doc, score) for item, best in zip(ranking.queries.ids, ranking.best) for score, doc in zip(*map(np.ndarray.tolist, best))]
            yield pd.DataFrame(rows, columns=["item_id", "doc_id", "score"])

        found = found.unionByName(documents.filter("doc_id is not null").select("doc_id", "text").mapInPandas(rank, schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents closest to every benchmark item."""
    return rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
