"""Compression-like similarity of documents from Lempel-Ziv phrases.

A text is read once, character by character, and cut into phrases: each phrase
is the shortest stretch that has not been a phrase before (LZ78).  Texts that
would compress well together share many phrases.  The fingerprint keeps the
smallest hashes of a document's phrase set; two fingerprints estimate the
Jaccard similarity of the sets, exactly so for sets that fit whole.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.llm.common import read

KEPT_HASHES = 64
_ODD = 0x9E3779B97F4A7C15  # the golden ratio as a 64-bit fraction; odd, so it has an inverse
_INVERSE = pow(_ODD, -1, 2**64)


def cut_phrases(text: str, known: set[str], begun: str, ends: list[int], offset: int) -> str:
    """Appends the phrase ends of `text` to `ends` and the phrases to `known`; returns what is left over."""
    add, end, phrase = known.add, ends.append, begun
    at = offset
    for character in text:
        at += 1
        phrase += character
        if phrase not in known:
            add(phrase)
            end(at)
            phrase = ""
    return phrase


class _Powers:
    """Powers of an odd number and of its inverse modulo 2^64, as far as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) <= n:
            size = 2 * n + 1024
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(size, _ODD, np.uint64)])
            self.down = np.cumprod(np.r_[np.uint64(1), np.full(size, _INVERSE, np.uint64)])


_powers = _Powers()


def smallest_hashes(text: str, ends: list[int]) -> np.ndarray:
    """The smallest distinct 32-bit hashes of the phrases of `text` that stop at `ends`."""
    if not ends:
        return np.empty(0, np.uint32)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    _powers.reach(len(codes))
    sums = np.r_[np.uint64(0), np.cumsum((codes + np.uint64(1)) * _powers.up[: len(codes)])]
    stops = np.asarray(ends)
    starts = np.r_[0, stops[:-1]]
    h = (sums[stops] - sums[starts]) * _powers.down[starts]
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h = np.sort((h >> np.uint64(32)).astype(np.uint32))
    return h[np.r_[True, h[1:] != h[:-1]]][:KEPT_HASHES].copy()


def fingerprints(text: str, tail: str, kept: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of `text`, and of its first `kept` characters followed by `tail`."""
    known: set[str] = set()
    ends: list[int] = []
    begun = cut_phrases(text[:kept], known, "", ends, 0)
    edited_known, edited_ends = (known.copy(), ends.copy()) if tail or kept < len(text) else (set(), ends)
    cut_phrases(text[kept:], known, begun, ends, kept)
    if edited_ends is not ends:
        cut_phrases(tail, edited_known, begun, edited_ends, kept)
    return smallest_hashes(text, ends), smallest_hashes(text[:kept] + tail, edited_ends)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the smallest hashes of both sets together that each of them has; 1 for two empty texts."""
    both = np.union1d(a, b)[:KEPT_HASHES]
    return float(np.isin(both, np.intersect1d(a, b)).mean()) if len(both) else 1.0


def _text_form(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype("<u4").tobytes()).decode()


COLUMNS = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compare_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows in order, the last ones guests: the row after the partition's own."""

    def finished(row: tuple, hashes: np.ndarray, edited: np.ndarray, sha: str, following: np.ndarray) -> tuple:
        doc_id, text = row
        return doc_id, len(text), sha, _text_form(hashes), _text_form(edited), likeness(hashes, edited), likeness(hashes, following)

    names = ["doc_id", *(c.split()[0] for c in COLUMNS.split(", "))]
    current = before = None
    out: list[tuple] = []
    for batch in batches:
        for doc_id, text, guest in zip(batch["doc_id"], batch["text"], batch["guest"]):
            if current is not None:
                moved = len(current[1]) // 4
                kept, tail = len(current[1]) - moved, text[:moved]
                hashes, edited = fingerprints(current[1], tail, kept)
                if before is not None:
                    out.append(finished(*before, hashes))
                before = (current, hashes, edited, hashlib.sha256((current[1][:kept] + tail).encode()).hexdigest())
            current = None if guest else (doc_id, text)
            if guest:
                if before is not None:
                    out.append(finished(*before, fingerprints(text, "", len(text))[0]))
                before = None
                break
        yield pd.DataFrame(out, columns=names).astype({"n_chars": "int64", "near_edited": "float64", "near_next": "float64"})
        out = []


def _range_of(key: Column, bounds: list[int]) -> Column:
    """How many of the ascending `bounds` are at most `key`, by binary search."""
    if not bounds:
        return F.lit(0)
    stops = F.array(*map(F.lit, bounds))
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(stops, at + step - 1) <= key, at + step).otherwise(at))


def compare_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited text, and how alike they are.

    The edited text has the last quarter of the characters replaced by the
    beginning of the next document by doc_id; the first follows the last.  Rows
    without an id come first, repeated ids are ordered by text.  Null texts
    count as empty.  A document alone is its own next one.

    Documents are dealt out by ranges of the id, each with a copy of the row
    that opens the next range, so texts are shuffled once.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    cuts = [i / parts for i in range(1, parts)] or [0.5]
    found = documents.agg(F.min(key).alias("first"), F.percentile_approx(key, cuts, max(10_000, 20 * parts)).alias("bounds")).first()
    bounds = sorted({b for b in found["bounds"] or [] if b > found["first"]})
    own = _range_of(F.col("key"), bounds)
    opens = F.array_position(F.array(*map(F.lit, bounds)), F.col("key")) > 0 if bounds else F.lit(False)
    guest_of = F.when(F.col("key") == F.lit(found["first"]), F.lit(len(bounds))).when(opens, F.col("own") - 1)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key")).withColumn("own", own)
    places = F.array_compact(F.array(F.struct(F.lit(False).alias("guest"), F.col("own").alias("part")), F.when(guest_of.isNotNull(), F.struct(F.lit(True).alias("guest"), guest_of.alias("part")))))
    dealt = rows.withColumn("place", F.explode(places)).select("doc_id", "text", "key", "place.*")
    ordered = dealt.repartitionById(len(bounds) + 1, F.col("part").cast("int")).sortWithinPartitions("part", "guest", "key", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return ordered.select("doc_id", "text", "guest").mapInPandas(_compare_in_order, f"doc_id {kind}, {COLUMNS}")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """All documents against their edited texts and their successors."""
    return compare_edits(read(spark, folder, "documents"))
