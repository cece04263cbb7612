"""Hard negatives for contrastive training, mined with the threshold algorithm.

An anchor's positives are the vectors of its own label that score best.  For
each positive, its hard negatives are the best vectors of other labels in a
window of scores just below the positive's.  Candidates are cut into blocks that
hold a sorted list for every dimension.  An anchor reads the lists from the end
that its own sign favours, scores what it meets, and stops once no unread vector
can reach the k-th score of any window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almacen.llm.common import exact_integers, stored, within_64_bits

SCALE = 256
BLOCK = 8192


class ScoreWindow(NamedTuple):
    """Wants scores from `low` to `high`; None leaves a side open."""

    low: int | None = None
    high: int | None = None

    def holds(self, scores: np.ndarray) -> np.ndarray:
        fits = np.ones(len(scores), bool)
        if self.low is not None:
            fits &= (scores >= self.low).astype(bool)
        if self.high is not None:
            fits &= (scores <= self.high).astype(bool)
        return fits


def first_in_windows(vectors: np.ndarray, ids: np.ndarray, lists: np.ndarray, eligible: np.ndarray, anchor: np.ndarray, windows: list[ScoreWindow], k: int) -> list[list[tuple[int, int]]]:
    """For each window the k best (score, id) of the eligible rows, ties by smaller id.

    `lists[d]` holds the row numbers by ascending component d.
    """
    best = [(np.empty(0, vectors.dtype), np.empty(0, np.int64)) for _ in windows]
    used = np.flatnonzero(anchor)
    up, n = anchor[used] > 0, len(ids)
    seen = np.zeros(n, bool)
    open_ = list(range(len(windows)))
    depth, step = 0, 8 * k
    while open_ and depth < n:
        upto = min(n, depth + step) if len(used) else n
        met = np.zeros(n, bool)
        if len(used):
            met[lists[used[up], n - upto : n - depth]] = True
            met[lists[used[~up], depth:upto]] = True
        else:
            met[:] = True
        rows = np.flatnonzero(met & ~seen & eligible)
        seen |= met
        scores = vectors[rows] @ anchor
        depth, step = upto, 2 * step
        # What a vector of the components read last would score: no unread one scores more.
        edge = np.where(up, lists[used, n - depth], lists[used, depth - 1])
        threshold = (vectors[edge, used] * anchor[used]).sum()
        for w in list(open_):
            fits = windows[w].holds(scores)
            score, found = np.concatenate([best[w][0], scores[fits]]), np.concatenate([best[w][1], ids[rows[fits]]])
            order = np.lexsort((found, -score))[:k]
            best[w] = score[order], found[order]
            full = len(order) == k and threshold < best[w][0][-1]
            if full or (windows[w].low is not None and threshold < windows[w].low):
                open_.remove(w)
    return [list(zip(map(int, score), found.tolist())) for score, found in best]


def _search(anchors: DataFrame, others: DataFrame, shelf: str, same_label: bool, k: int, block: int) -> DataFrame:
    """Searches the vectors on an anchor's shelf in blocks: anchor_id, window (its number), vec_id, score.

    `anchors` has also windows, an array of (low, high).
    """

    def search(anchors: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(anchors) and len(block):
            vectors, wanted = exact_integers(block["v"], anchors["v"])
            ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
            lists = np.argsort(vectors.T, axis=1, kind="stable")
            for own, label, anchor, windows in zip(anchors["id"], anchors["label"], wanted, anchors["windows"]):
                eligible = (labels == label) == same_label
                eligible &= ids != own
                found = first_in_windows(vectors, ids, lists, eligible, anchor, [ScoreWindow(w["low"], w["high"]) for w in windows], k)
                rows += [(own, w, other, within_64_bits(score)) for w, best in enumerate(found) for score, other in best]
        return pd.DataFrame(rows, columns=["anchor_id", "window", "vec_id", "score"]).astype("int64")

    def blocks(df: DataFrame) -> int:
        largest = df.groupBy("dims", shelf).count().agg(F.max("count")).first()[0] or 0
        return max(1, -(-largest // block))

    def numbers(n: int) -> Column:
        # Long like the remainder of a hash: rows of both sides meet only if their keys have one type.
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    mine, theirs = blocks(anchors), blocks(others)
    place = F.xxhash64("id")
    left = anchors.withColumns({"a": F.pmod(place, F.lit(mine)), "b": numbers(theirs)})
    right = others.withColumns({"b": F.pmod(place, F.lit(theirs)), "a": numbers(mine)})
    cell = ["dims", shelf, "a", "b"]
    met = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(search, "anchor_id long, window long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, block: int = BLOCK) -> DataFrame:
    """For each anchor and each of its best positives, the best vectors of other labels that score nearly as high.

    `vectors` has vec_id, embedding and label.  Components x count as
    floor(256 x), and a score is the inner product with the anchor.  Positives
    are the `positives` best other vectors of the anchor's label; negatives
    score from `least_percent` percent of the positive's score up to all of it,
    so a positive of negative score has none.  Ties go by smaller vec_id.

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score.  Rows without an id, label or vector, or with a null or
    non-finite component, take no part.  Of rows with the same id the one with
    the greatest label, then vector, counts.  Only vectors of equal length are
    compared.  Scores beyond 64 bits are given as the nearest that fits,
    and those of different blocks then count as equal.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    whole = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    once = whole.groupBy("vec_id").agg(F.max(F.struct("label", F.transform("embedding", lambda x: x.cast("double") * SCALE).alias("v"))).alias("r"))
    rows = stored(
        once.select(F.col("vec_id").alias("id"), "r.label", "r.v", F.size("r.v").alias("dims"), F.lit(0).alias("all"), is_anchor.alias("is_anchor")), "vectors"
    )
    anchors, others = rows.filter("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    open_window = F.array(F.struct(F.lit(None).cast("long").alias("low"), F.lit(None).cast("long").alias("high")))
    best = _search(anchors.withColumn("windows", open_window), others, "label", True, positives, block)
    best = stored(best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), "rank"), "positives")

    percent = F.col("positive_score").cast("decimal(38,0)") * least_percent
    low = F.ceil(percent / 100).cast("long")
    ordered = F.array_sort(F.collect_list(F.struct("rank", low.alias("low"), F.col("positive_score").alias("high"))))
    windows = best.groupBy("anchor_id").agg(F.transform(ordered, lambda w: F.struct(w["low"].alias("low"), w["high"].alias("high"))).alias("windows"))
    wanted = stored(anchors.join(windows, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "anchors")
    found = _search(wanted, others, "all", False, negatives, block)
    found = found.select("anchor_id", (F.col("window") + 1).alias("positive_rank"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    named = best.withColumnRenamed("rank", "positive_rank")
    return found.join(named, ["anchor_id", "positive_rank"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
