"""Removes passages that also stand elsewhere, found by sorting suffixes.

Suffixes are sorted deep and shallow: a multikey quicksort orders them by their
first symbols, then blind tries order the groups that still agree.  A suffix
whose common prefix with a neighbour is long enough starts a repeated passage.

Most suffixes need no sorting.  Every string of the wanted length has an anchor,
the place with the smallest hash near its start, and equal strings have equal
anchors.  Texts are cut where the anchor changes, pieces whose anchor's bytes
are found only once are left out, and pieces with equal anchors are sorted
together.  Equal pieces travel once for each batch of documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.llm.common import read, stored

LENGTH = 200
KEY = 48  # bytes from an anchor on that tell it from others
SHALLOW = 2  # symbols of 8 bytes ordered by the quicksort
SEGMENTS = 4096  # of the table of repeated anchors, 2^16 bits each
CROWDED = 1 << 18  # an anchor found more often has its strings sorted one by one
STRETCH = 1 << 20  # bytes of texts cut at a time
SORTED_AT_ONCE = 1 << 22  # bytes of pieces, more only if they have one anchor

_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)]


def _words(text: bytes) -> np.ndarray:
    """The 8 bytes from every place of a text on, as one number."""
    return np.ndarray((max(0, len(text) - 7),), "<u8", text, strides=(1,))


def _first_byte(difference: np.ndarray) -> np.ndarray:
    """Which of 8 bytes is the first that differs, from the XOR of two words."""
    lowest = difference & (~difference + np.uint64(1))
    return (np.frexp(lowest.astype(np.float64))[1] - 1) >> 3


def sort_suffixes(text: bytes, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorts suffixes of a text by their first `length` bytes, all of them within the text.

    Returns the order of `starts`, and for each suffix in that order how many
    bytes it shares with the one before.  `length` must be at least 16.
    """
    text += bytes(8)  # the last word of a suffix may reach beyond it
    size = -(-length // 8) * 8
    byte, word = np.frombuffer(text, np.uint8), _words(text)
    whole = np.ndarray((len(text) - size + 1,), f"V{size}", text, strides=(1,))
    order, shared = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    group = np.zeros(len(starts), np.int64)  # the place where the group of each place begins
    open_ = np.arange(len(starts))  # places in groups that are not in order yet

    def begins(values: np.ndarray) -> np.ndarray:
        return np.r_[True, values[1:] != values[:-1]][: len(values)]

    def split(by: np.ndarray, fresh: np.ndarray, done: np.ndarray | None = None) -> np.ndarray:
        """Puts the open places in a new order, with a new group at each fresh one; returns those still open."""
        order[open_] = order[open_[by]]
        group[open_] = open_[np.maximum.accumulate(np.where(fresh, np.arange(len(open_)), 0))]
        alone = fresh & np.r_[fresh[1:], True][: len(fresh)]
        return open_[~(alone if done is None else alone | done)]

    # Multikey quicksort: order by one symbol of 8 bytes, go on to the next only where it is equal.
    for step in range(0, 8 * SHALLOW, 8):
        symbol = word[starts[order[open_]] + step].byteswap()
        by = np.lexsort((symbol, group[open_])) if step else np.argsort(symbol)
        symbol, first = symbol[by], begins(group[open_])
        cut = np.flatnonzero(begins(symbol) & ~first)
        shared[open_[cut]] = step + _first_byte((symbol[cut] ^ symbol[cut - 1]).byteswap())
        open_ = split(by, begins(symbol) | first)

    # Blind tries: a suffix is compared with one leaf of its trie, which tells where it branches off and by which byte.
    while len(open_):
        own, leaf = starts[order[open_]], starts[order[group[open_]]]
        common = np.empty(len(own), np.int64)
        for a in range(0, len(own), 1 << 14):
            part = slice(a, a + (1 << 14))
            difference = whole[own[part]].view("<u8").reshape(-1, size // 8)
            difference ^= whole[leaf[part]].view("<u8").reshape(-1, size // 8)
            at = (difference != 0).argmax(1)
            found = difference[np.arange(len(at)), at]
            common[part] = np.where(found != 0, 8 * at + _first_byte(np.maximum(found, np.uint64(1))), length)
        common = np.minimum(common, length)
        branch = np.where(common < length, byte[own + common], 0).astype(np.int64)
        after = (common < length) & (branch > byte[leaf + common])
        place = np.where(after, 2 * length - common, common) << 8 | branch
        by = np.lexsort((place, group[open_]))
        place, common, first = place[by], common[by], begins(group[open_])
        cut = np.flatnonzero(~first)
        shared[open_[cut]] = np.minimum(common[cut], common[cut - 1])
        open_ = split(by, begins(place) | first, common == length)
    return order, shared


class Pieces(NamedTuple):
    """Stretches of texts: the strings of text number `text` that start from `first` to before `end` have the anchor `key`."""

    key: np.ndarray
    text: np.ndarray
    first: np.ndarray
    end: np.ndarray


def pieces(texts: Iterable[bytes], length: int) -> Iterator[Pieces]:
    """Cuts texts where the anchor of their strings of a length changes, some megabytes at a time."""
    parts, size = [], 0
    for number, text in enumerate(texts):
        for start in range(0, len(text) - length + 1, STRETCH):
            parts.append((number, start, text[start : start + STRETCH + length - 1]))
            size += len(parts[-1][2])
            if size > STRETCH:
                yield _pieces(parts, length)
                parts, size = [], 0
    if parts:
        yield _pieces(parts, length)


def _pieces(parts: list[tuple[int, int, bytes]], length: int) -> Pieces:
    numbers, offsets, texts = zip(*parts)
    text = b"".join(texts)
    reach = length - KEY + 1
    word = _words(text)
    value = word * _MIX[0]
    value ^= value >> np.uint64(29)
    value *= _MIX[3]
    places = len(text) - KEY + 1
    value = value[:places]
    value &= np.uint64(0xFFFFFFFF00000000)
    value |= np.arange(places, dtype=np.uint64)
    # The smallest of any `reach` neighbours, from running minima to both sides of every multiple of `reach`.
    blocks = np.concatenate([value, np.full(-places % reach, np.iinfo(np.uint64).max)]).reshape(-1, reach)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(text) - length + 1
    smallest = np.minimum(behind[:count], ahead[reach - 1 : reach - 1 + count])
    begin = np.cumsum([0, *map(len, texts)])
    first = np.union1d(np.flatnonzero(smallest[1:] != smallest[:-1]) + 1, begin[:-1])
    part = np.searchsorted(begin, first, "right") - 1
    end = np.minimum(np.r_[first[1:], count], begin[part + 1] - length + 1)
    inside = first < end
    part, first, end = part[inside], first[inside], end[inside]
    anchor = (smallest[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    key = np.zeros(len(first), np.uint64)
    for i, by in enumerate(_MIX[: KEY // 8]):
        key = (key ^ word[anchor + 8 * i]) * by
        key ^= key >> np.uint64(31)
    shift = np.array(offsets)[part] - begin[part]
    return Pieces(key, np.array(numbers)[part], first + shift, end + shift)


class Anchors(NamedTuple):
    """Marks the anchors found more than once in a table of fixed size, and lists the crowded ones.

    An anchor found once may be marked by chance, which costs time but changes nothing.
    """

    repeated: np.ndarray
    crowded: np.ndarray

    def marked(self, key: np.ndarray) -> np.ndarray:
        slot = (key >> np.uint64(36)).astype(np.int64)
        return (self.repeated[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def count_anchors(texts: DataFrame, length: int, crowded: int) -> Anchors:
    """Counts the anchors of all texts."""

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [found.key for found in pieces(batch["text"], length)]
            if keys:
                key, count = np.unique(np.concatenate(keys), return_counts=True)
                segment = (key >> np.uint64(52)).astype(np.int64)
                cuts = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]][: len(segment)])
                spans = list(zip(cuts.tolist(), np.r_[cuts[1:], len(key)].tolist()))
                count = count.astype(np.uint32)
                yield pd.DataFrame({"segment": segment[cuts], "keys": [key[a:b].tobytes() for a, b in spans], "counts": [count[a:b].tobytes() for a, b in spans]})

    def mark(rows: list[tuple[bytes, bytes]]) -> tuple[bytes, bytes]:
        key, at = np.unique(np.concatenate([np.frombuffer(keys, np.uint64) for keys, _ in rows]), return_inverse=True)
        count = np.bincount(at, np.concatenate([np.frombuffer(counts, np.uint32) for _, counts in rows]))
        bits = np.zeros(1 << 16, bool)
        bits[((key[count > 1] >> np.uint64(36)) & np.uint64(0xFFFF)).astype(np.int64)] = True
        return np.packbits(bits, bitorder="little").tobytes(), key[count > crowded].tobytes()

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = chain.from_iterable(zip(b["segment"], b["keys"], b["counts"]) for b in batches)
        marked = ((segment, *mark([row[1:] for row in found])) for segment, found in groupby(rows, itemgetter(0)))
        for some in batched(marked, 256):
            yield pd.DataFrame(some, columns=["segment", "bits", "crowded"])

    parts = texts.select("text").mapInPandas(spread, "segment int, keys binary, counts binary")
    marked = parts.repartition("segment").sortWithinPartitions("segment").mapInPandas(merge, "segment int, bits binary, crowded binary")
    table, often = np.zeros((SEGMENTS, 1 << 13), np.uint8), [np.empty(0, np.uint64)]
    for row in marked.toLocalIterator():
        table[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
        often.append(np.frombuffer(row["crowded"], np.uint64))
    return Anchors(table.ravel(), np.concatenate(often))


def _shared_pieces(texts: Sequence[bytes], length: int, anchors: Anchors) -> Iterator[tuple[int, int, int, bytes]]:
    """(key, text number, place, bytes) of the pieces whose anchor is found elsewhere too."""
    for found in pieces(texts, length):
        marked = anchors.marked(found.key)
        key, number, first, end = (column[marked] for column in found)
        crowded = np.isin(key, anchors.crowded) if len(anchors.crowded) else np.zeros(len(key), bool)
        for k, n, a, b, one_by_one in zip(key.view(np.int64).tolist(), number.tolist(), first.tolist(), end.tolist(), crowded.tolist()):
            if one_by_one:
                for start in range(a, b):
                    string = texts[n][start : start + length]
                    yield xxhash.xxh3_64_intdigest(string) - (1 << 63), n, start, string
            else:
                yield k, n, a, texts[n][a : b + length - 1]


def _repeated_in(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """For each piece with repeated strings, where the first and the last of them start.

    All strings of a piece have an anchor in common, so what lies between the two is covered.
    """
    rows = rows.groupby("piece", sort=False).agg(key=("key", "first"), text=("text", "first"), several=("several", "any"), n=("key", "size")).reset_index()
    several = (rows["several"] | (rows["n"] > 1)).to_numpy()
    size = rows["text"].map(len).to_numpy() - length + 1
    low, high = np.where(several, 0, size), np.where(several, size - 1, -1)
    together = np.flatnonzero(rows["key"].duplicated(keep=False))
    if len(together):
        text = b"".join(rows["text"].iloc[together])
        base = np.cumsum(size[together] + length - 1) - size[together] - length + 1
        owner = np.repeat(np.arange(len(together)), size[together])
        within = np.arange(len(owner)) - np.repeat(np.cumsum(size[together]) - size[together], size[together])
        order, shared = sort_suffixes(text, base[owner] + within, length)
        full = shared >= length
        repeated = order[full | np.r_[full[1:], False]]
        np.minimum.at(low, together[owner[repeated]], within[repeated])
        np.maximum.at(high, together[owner[repeated]], within[repeated])
    return pd.DataFrame({"piece": rows["piece"], "low": low, "high": high})[high >= 0]


def repeated_spans(texts: DataFrame, length: int, crowded: int = CROWDED) -> DataFrame:
    """(text_id, spans): the repeated stretches, as [from, to) in bytes, of each text that has any.

    `texts` has text_id, equal for equal texts only, and text as binary.  Spans may overlap.
    """
    anchors = texts.sparkSession.sparkContext.broadcast(count_anchors(texts, length, crowded))

    def contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[bytes, list] = {}
            for key, _, _, part in _shared_pieces(batch["text"].to_list(), length, anchors.value):
                name = xxhash.xxh3_128_digest(part)
                if name in found:
                    found[name][3] = True
                else:
                    found[name] = [key, name, part, False]
            yield pd.DataFrame(list(found.values()), columns=["key", "piece", "text", "several"])

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            once = dict(zip(batch["text_id"], batch["text"]))
            names = list(once)
            rows = [(names[n], place, xxhash.xxh3_128_digest(part)) for _, n, place, part in _shared_pieces(list(once.values()), length, anchors.value)]
            yield pd.DataFrame(rows, columns=["text_id", "place", "piece"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += int(batch["text"].map(len).sum()) if len(batch) else 0
            if size > SORTED_AT_ONCE:
                rows = pd.concat(waiting, ignore_index=True)
                last = rows["key"] == rows["key"].iloc[-1]  # more pieces with this anchor may follow
                if not last.all():
                    yield _repeated_in(rows[~last], length)
                waiting = [rows[last]]
                size = int(waiting[0]["text"].map(len).sum())
        if waiting:
            yield _repeated_in(pd.concat(waiting, ignore_index=True), length)

    met = texts.mapInPandas(contents, "key long, piece binary, text binary, several boolean").repartition("key").sortWithinPartitions("key")
    repeated = stored(met.mapInPandas(compare, "piece binary, low int, high int"), "repeated-pieces")
    placed = texts.mapInPandas(places, "text_id binary, place long, piece binary").join(repeated, "piece")
    span = F.struct((F.col("place") + F.col("low")).alias("from"), (F.col("place") + F.col("high") + length).alias("to"))
    return placed.groupBy("text_id").agg(F.collect_set(span).alias("spans"))


def _kept(text: bytes, spans: list) -> tuple[bytes, int]:
    """What is left of a text without its spans, and how many stretches went."""
    left, upto, removed = [], 0, 0
    for start, end in sorted(spans):
        if start > upto or not removed:
            left.append(text[upto:start])
            removed += 1
        upto = max(upto, end)
    return b"".join([*left, text[upto:]]), removed


def without_repeats(documents: DataFrame, length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """Every document without the bytes that a string of `length` bytes covers which also starts elsewhere.

    Elsewhere is any other place of any document, the same one included; all
    strings are judged on the texts as given, so every copy of a passage goes.
    Columns: doc_id, n_bytes, n_removed, n_spans (stretches removed), kept (the
    bytes left, which may cut a character).  A null text is empty; repeated rows
    are copies of each other and each is returned; ids may be null.  `length`
    must be at least 56.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("doc_id", text.cast("binary").alias("text"), F.unhex(F.md5(text)).alias("text_id"))
    spans = repeated_spans(rows.filter(F.octet_length("text") >= length).select("text_id", "text"), length, crowded)

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                _kept(text, [(s["from"], s["to"]) for s in spans]) if spans is not None else (text, 0) for text, spans in zip(batch["text"], batch["spans"])
            ]
            size = batch["text"].map(len)
            kept = [left for left, _ in found]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": size, "n_removed": size - list(map(len, kept)), "n_spans": [n for _, n in found], "kept": kept})

    kind = documents.schema["doc_id"].dataType.simpleString()
    joined = rows.join(spans, "text_id", "left").select("doc_id", "text", "spans")
    return joined.mapInPandas(remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document, as a digest, once its repeated passages of 200 bytes and more are gone."""
    rows = without_repeats(read(spark, folder, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
