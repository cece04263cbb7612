"""A text quality classifier on document statistics.

Random Fourier features turn a linear model into one with a Gaussian kernel.
Ridge regression needs only sums over the labelled documents, which every
partition adds up for itself.  Isotonic regression on each labelled document's
leave-one-out score then turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.llm.common import read, stored, text_hash

FEATURES = 192
KERNEL_WIDTH = 4.0
PENALTY = 1.0
SCORE_BINS = 2000
ACCEPT = 0.3

_UPPER = slice(ord("A"), ord("Z") + 1)
_LOWER = slice(ord("a"), ord("z") + 1)
_DIGIT = slice(ord("0"), ord("9") + 1)
_SENTENCE = [ord(c) for c in ".,"]
_SPACE = [9, 10, 11, 12, 13, 32]


def statistics(text: str) -> list[float]:
    """Shares and lengths that describe how a text is written, whatever its language."""
    data = text.encode("utf-8", "surrogatepass")
    size = max(1, len(data))
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256) if data else np.zeros(256)
    upper, lower, digits, space = count[_UPPER].sum(), count[_LOWER].sum(), count[_DIGIT].sum(), count[_SPACE].sum()
    sentence, beyond = count[_SENTENCE].sum(), count[128:].sum()
    symbols = count[:128].sum() - upper - lower - digits - space - sentence
    words = data.split()
    n = max(1, len(words))
    distinct = len(set(words))
    lines = [line for line in data.split(b"\n") if line]
    return [
        np.log1p(len(data)),
        upper / max(1, upper + lower),
        digits / size,
        10 * np.sqrt(symbols / size),
        sentence / n,
        beyond / size,
        len(data) / n if len(words) else 0.0,
        np.log(n / max(1, distinct)),
        np.log1p(distinct),
        sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / max(1, len(lines)),
        np.log1p(max(map(len, words), default=0)),
    ]


def document_statistics(documents: DataFrame) -> DataFrame:
    """doc_id, text_hash and stats of every document; a null text counts as empty."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "stats": [statistics(text) for text in batch["text"]]})

    rows = documents.select("doc_id", text_hash().alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(measure, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, text_hash long, stats array<double>")


class Kernel:
    """Standardised statistics and their random Fourier features, with a constant."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray):
        random = np.random.default_rng(20)
        self.mean, self.spread = mean, spread
        self.waves = random.normal(size=(len(mean), FEATURES)) / KERNEL_WIDTH
        self.phases = random.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, stats: pd.Series) -> np.ndarray:
        x = np.clip((np.stack(stats.to_list()) - self.mean) / self.spread, -8, 8)
        return np.c_[np.sqrt(2 / FEATURES) * np.cos(x @ self.waves + self.phases), np.ones(len(x))]


def _summed(rows: DataFrame, kernel: Kernel) -> np.ndarray:
    """Rows of the normal equations: Z'Z with Z'y as the last column.

    Partitions emit their own sums row by row; each row number is then added up
    by one task, which holds a matrix of fixed size at most.
    """

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                z = kernel(batch["stats"])
                total += z.T @ np.c_[z, batch["y"].to_numpy(float)]
        yield pd.DataFrame({"i": range(len(total)), "sums": list(total)})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, row in zip(batch["i"], batch["sums"]):
                sums[i] = sums[i] + row if i in sums else np.array(row)
        if sums:
            yield pd.DataFrame({"i": list(sums), "sums": list(sums.values())})

    kind = "i int, sums array<double>"
    parts = rows.mapInPandas(gather, kind).repartition("i").mapInPandas(add, kind)
    total = np.zeros((FEATURES + 1, FEATURES + 2))
    for row in parts.collect():
        total[row["i"]] = row["sums"]
    return total


def isotonic(scores: np.ndarray, positives: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-decreasing rates closest to positives / counts, by pooling neighbours that are out of order."""
    pools: list[list[float]] = []
    for p, n in zip(positives, counts):
        pools.append([p, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.concatenate([np.full(int(size), p / n) for p, n, size in pools])


class Model:
    """Probability that a document is of good quality."""

    def __init__(self, kernel: Kernel, weights: np.ndarray, scores: np.ndarray, rates: np.ndarray):
        self.kernel, self.weights, self.scores, self.rates = kernel, weights, scores, rates

    def __call__(self, stats: pd.Series) -> np.ndarray:
        return np.interp(self.kernel(stats) @ self.weights, self.scores, self.rates)


def fit(labelled: DataFrame) -> Model | float:
    """Fits on rows of stats and y (0 or 1); without rows, the answer is always 0.5."""
    width = 12
    moments = labelled.select(*[F.get("stats", i).alias(f"s{i}") for i in range(width)]).agg(
        F.count("*").alias("n"), *[f(f"s{i}").alias(f"{name}{i}") for i in range(width) for name, f in (("mean", F.mean), ("sd", F.stddev_pop))]
    )
    known = moments.first()
    if not known["n"]:
        return 0.5
    spread = np.array([known[f"sd{i}"] for i in range(width)])
    kernel = Kernel(np.array([known[f"mean{i}"] for i in range(width)]), np.where(spread > 1e-9, spread, 1.0))
    sums = _summed(labelled, kernel)
    inverse = np.linalg.inv(sums[:, :-1] + PENALTY * np.eye(len(sums)))
    weights = inverse @ sums[:, -1]

    def left_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                z, y = kernel(batch["stats"]), batch["y"].to_numpy(float)
                pull = np.einsum("ij,jk,ik->i", z, inverse, z)
                score = (z @ weights - pull * y) / (1 - np.minimum(pull, 0.999))
                yield pd.DataFrame({"bin": np.floor(np.clip(score, -1, 2) * SCORE_BINS / 3).astype("int32"), "score": score, "y": y})

    bins = labelled.mapInPandas(left_out, "bin int, score double, y double").groupBy("bin").agg(F.mean("score").alias("score"), F.sum("y").alias("y"), F.count("*").alias("n"))
    table = bins.toPandas().sort_values("bin")
    return Model(kernel, weights, table["score"].to_numpy(), isotonic(table["score"], table["y"].to_numpy(float), table["n"].to_numpy(float)))


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document, learnt from the labelled ones that are not held out.

    Columns: doc_id, held_out, score (0 to 1), predicted (1 from a score of
    0.3), text_hash.  A fifth of the ids is held out.  Labels that are null or name no
    document are not used; of repeated labels the highest counts.  Empty and
    null texts are scored like others; without any label every score is 0.5.
    Repeated documents keep a row each.
    """
    stats = stored(document_statistics(documents), "quality")
    marks = labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~_held_out(F.col("doc_id")))
    marks = marks.groupBy("doc_id").agg(F.max("quality").cast("double").alias("y"))
    model = fit(stored(stats.join(marks, "doc_id").select("stats", "y"), "quality-labelled"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "score": model(batch["stats"]) if isinstance(model, Model) else model})

    scored = stats.mapInPandas(score, f"doc_id {stats.schema['doc_id'].dataType.simpleString()}, text_hash long, score double")
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"), "text_hash")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learnt from the stored labels."""
    return score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
