"""Near copies of documents: an exact Jaccard join on word n-grams.

Every document is the set of its distinct n-grams.  Two sets of similarity t or
more differ in few n-grams, so in any order common to all documents they share
one among the first |A| - ceil(t |A|) + 1 of either: its prefix.  The order here
puts rare n-grams before frequent ones.

* A rare n-gram of a prefix is indexed by itself.
* Sets that share no rare n-gram must agree on frequent ones.  A frequent n-gram
  would bring together everything that quotes the same passage, so there the
  prefix is extended until two sets must share a pair of n-grams that are
  neighbours in both, and those pairs are indexed.

Sets found under one key are first compared with the smallest of them only, so
a group of thousands of near copies costs thousands of comparisons, not
millions.  Where that leaves more than one component under a key, the sets of
different components are compared as well, unless counts of their n-grams by
class already rule a pair out.  No pair of similar sets is missed, up to equal
64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.llm.common import in_slices, read, stored, text_hash
from almacen.llm.components import connected_components

NGRAM = 5
THRESHOLD = Fraction(3, 4)
FREQUENT = 32  # documents from which on an n-gram is frequent
# Bits of a table for each n-gram that it marks, and of any table.  One that gets fuller marks more by chance.
BITS_EACH, MOST_BITS = 8, 1 << 30
MEMBERS_PER_TASK = 512
CLASSES = 32  # of n-grams, by hash; two sets share no more of a class than the one with fewer has
EARLIER_GROUPS = 24  # groups of a set that are looked up to tell whether a pair has met before

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def ngram_set(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word n-grams of a text.

    Words are runs without white space, A-Z lower-cased.  Fewer words than an
    n-gram has count as one n-gram; a text without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(NGRAM, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total += h[i : i + count] * _MIX[i]
    total = np.sort(_mixed(total))
    return total[np.r_[True, total[1:] != total[:-1]]]


def set_id(ngrams: np.ndarray) -> int:
    """Equal for equal sets."""
    return xxhash.xxh3_64_intdigest(ngrams.tobytes()) - (1 << 63)


def _buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """A bucket for each hash, ascending with the hash."""
    return ((hashes >> np.uint64(40)) * np.uint64(buckets)) >> np.uint64(24)


def _cut(order: np.ndarray, buckets: int) -> np.ndarray:
    return np.searchsorted(order, np.arange(buckets + 1))


def _low(hashes: np.ndarray) -> np.ndarray:
    """32 bits that tell hashes of one bucket apart, which stands for their upper bits."""
    return (_mixed(hashes) >> np.uint64(32)).astype(np.uint32)


def _places(low: np.ndarray, size: int) -> np.ndarray:
    """Where hashes are marked among the `size` bits of their bucket."""
    return ((low.astype(np.uint64) * np.uint64(size)) >> np.uint64(32)).astype(np.int64)


class Frequencies(NamedTuple):
    """Bit tables that mark the n-grams found in several and in many documents, bucket after bucket.

    An n-gram without a mark is in fewer documents.  One may be marked by
    chance, which costs time but loses nothing.
    """

    shared: np.ndarray
    frequent: np.ndarray

    def ranks(self, ngrams: np.ndarray, buckets: int) -> np.ndarray:
        """0 for n-grams of a single document, 1 for rare, 2 for frequent ones."""
        low, bucket = _low(ngrams), _buckets(ngrams, buckets).astype(np.int64)

        def marked(table: np.ndarray) -> np.ndarray:
            size = len(table) * 8 // buckets
            at = bucket * size + _places(low, size)
            return (table[at >> 3] >> (at & 7).astype(np.uint8)) & 1

        shared = marked(self.shared)
        return shared + (shared & marked(self.frequent))


def bucket_bits(n: int, buckets: int) -> int:
    """Bits of each bucket of a table that marks n n-grams."""
    return 8 * (min(BITS_EACH * n, MOST_BITS) // (8 * buckets) + 1)


def ngram_frequencies(documents: DataFrame, buckets: int) -> Frequencies:
    """Counts every n-gram of every document."""

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches):
            sets = [ngram_set(text) for text in batch["text"]]
            hashes = np.sort(np.concatenate(sets))
            cuts = _cut(_buckets(hashes, buckets), buckets)
            low = _low(hashes)
            yield pd.DataFrame({"bucket": range(buckets), "data": [_packed(low[a:b]) for a, b in zip(cuts, cuts[1:])]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for bucket, data in zip(batch["bucket"], batch["data"]):
                found.setdefault(bucket, []).append(_unpacked(data))
        for bucket in list(found):
            values, counts = np.unique(np.concatenate(found.pop(bucket)), return_counts=True)
            rare, frequent = values[(counts > 1) & (counts < FREQUENT)], values[counts >= FREQUENT]
            yield pd.DataFrame({"bucket": [bucket], "n_rare": len(rare), "n_frequent": len(frequent), "rare": [rare.tobytes()], "frequent": [frequent.tobytes()]})

    parts = documents.select(F.coalesce("text", F.lit("")).alias("text")).mapInPandas(spread, "bucket int, data binary")
    fields = "bucket int, n_rare long, n_frequent long, rare binary, frequent binary"
    counted = stored(parts.repartition(buckets, "bucket").mapInPandas(count, fields), "frequencies")

    def table(*kinds: str) -> np.ndarray:
        n = counted.agg(F.coalesce(F.sum(sum(F.col(f"n_{kind}") for kind in kinds)), F.lit(0))).first()[0]
        size = bucket_bits(n, buckets)

        def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples():
                    marks = np.zeros(size, bool)
                    for kind in kinds:
                        marks[_places(np.frombuffer(getattr(row, kind), np.uint32), size)] = True
                    yield pd.DataFrame({"bucket": [row.bucket], "bits": [np.packbits(marks, bitorder="little").tobytes()]})

        bits = np.zeros((buckets, size // 8), np.uint8)
        for bucket, data in counted.select("bucket", *kinds).mapInPandas(mark, "bucket int, bits binary").toLocalIterator():
            bits[bucket] = np.frombuffer(data, np.uint8)
        return bits.ravel()

    return Frequencies(table("rare", "frequent"), table("frequent"))


def _packed(values: np.ndarray) -> bytes:
    """Sorted gaps of 32-bit values, low halves before high ones, which are mostly zero and compress away."""
    gaps = np.diff(np.sort(values), prepend=np.uint32(0))
    return np.concatenate([(gaps & np.uint32(0xFFFF)).astype(np.uint16), (gaps >> np.uint32(16)).astype(np.uint16)]).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    low, high = np.frombuffer(data, np.uint16).reshape(2, -1).astype(np.uint32)
    return np.cumsum(low | (high << np.uint32(16)), dtype=np.uint32)


def index_keys(ngrams: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keys of a set: different sets of the threshold similarity share at least one.

    `ranks` says whether an n-gram is of a single document (0), rare (1) or
    frequent (2).  With t the threshold, a similar set lacks at most
    (1 - t) |A| n-grams of A, and the two differ in at most (1 - t) |A| / t in
    all.  If they share no rare n-gram, each one that is not frequent is such a
    difference, and every further difference parts at most one pair of
    neighbours among the shared frequent ones.
    """
    size = len(ngrams)
    lacking = size - math.ceil(THRESHOLD * size)
    single, rare, often = (ngrams[ranks == rank] for rank in range(3))
    keys = rare[: max(0, lacking + 1 - len(single))]
    unshared = size - len(often)
    if unshared <= lacking and len(often) > 1:
        apart = math.floor((1 - THRESHOLD) * size / THRESHOLD) - unshared
        extended = often[: lacking - unshared + apart + 2]
        keys = np.r_[keys, _mixed(extended[:-1] * _MIX[0] + extended[1:] * _MIX[1])]
    return keys


def key_groups(documents: DataFrame, buckets: int, shared: Broadcast) -> DataFrame:
    """(group, members): the ids of the different sets that share a key, ascending; equal groups once.

    `shared` holds the Frequencies of the documents.
    """

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequencies = shared.value
        for batch in in_slices(batches):
            sets = {set_id(s): s for s in map(ngram_set, batch["text"]) if len(s)}
            if not sets:
                continue
            keys, owners = [], []
            for own, ngrams in sets.items():
                found = index_keys(ngrams, frequencies.ranks(ngrams, buckets))
                keys.append(found)
                owners.append(np.full(len(found), own))
            key, owner = np.concatenate(keys), np.concatenate(owners)
            order = np.argsort(key)
            key, owner = key[order], owner[order]
            cuts = _cut(_buckets(key, buckets), buckets)
            spans = list(zip(cuts, cuts[1:]))
            yield pd.DataFrame({"bucket": range(buckets), "keys": [key[a:b].tobytes() for a, b in spans], "owners": [owner[a:b].tobytes() for a, b in spans]})

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for bucket, keys, owners in zip(batch["bucket"], batch["keys"], batch["owners"]):
                parts.setdefault(bucket, []).append((np.frombuffer(keys, np.uint64), np.frombuffer(owners, np.int64)))
        for bucket in list(parts):
            key, owner = map(np.concatenate, zip(*parts.pop(bucket)))
            order = np.lexsort((owner, key))
            key, owner = key[order], owner[order]
            fresh = np.r_[True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])][: len(key)]
            key, owner = key[fresh], owner[fresh]
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][: len(key)])
            ends = np.r_[starts[1:], len(key)]
            several = ends - starts > 1
            groups = {owner[a:b].tobytes() for a, b in zip(starts[several].tolist(), ends[several].tolist())}
            names = [xxhash.xxh3_64_intdigest(members) - (1 << 63) for members in groups]
            if names:
                yield pd.DataFrame({"group": names, "members": [np.frombuffer(m, np.int64) for m in groups]})

    rows = documents.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("text")
    parts = rows.mapInPandas(index, "bucket int, keys binary, owners binary").repartition(buckets, "bucket")
    return parts.mapInPandas(meet, "group long, members array<long>").dropDuplicates(["group"])


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether the Jaccard similarity of two sorted sets reaches the threshold."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) < THRESHOLD * len(b):
        return False
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    common = int((b[at] == a).sum())
    return common >= THRESHOLD * (len(a) + len(b) - common)


def verified(pairs: DataFrame, documents: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are similar enough.

    The text of one document for each set is read again.  Sets meet at the
    first of their pair; one with many partners is sent to several tasks.
    """
    partners = pairs.groupBy("a").agg((F.floor(F.count("*") / MEMBERS_PER_TASK) + 1).cast("int").alias("tasks"))
    to = pairs.join(partners, "a").select(F.col("b").alias("set_id"), F.struct("a", F.pmod(F.xxhash64("b"), F.col("tasks")).cast("int").alias("task")).alias("to"))
    own = partners.select("a", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task")).select(F.col("a").alias("set_id"), F.struct("a", "task").alias("to"))
    sent = to.unionByName(own).groupBy("set_id").agg(F.collect_list("to").alias("to")).join(sets.select("set_id", F.col("first_doc").alias("doc_id")), "set_id")
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, first = None, np.empty(0, np.uint64)
        for batch in batches:
            links = []
            for a, task, b, text in zip(batch["a"], batch["task"], batch["b"], batch["text"]):
                ngrams = ngram_set(text)
                if set_id(ngrams) != b:  # another row with the same id
                    continue
                if a == b:
                    place, first = (a, task), ngrams
                elif place == (a, task) and similar(first, ngrams):
                    links.append((a, b))
            yield pd.DataFrame(links, columns=["a", "b"]).astype("int64")

    placed = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(sent, "doc_id").select(F.explode("to").alias("to"), F.col("set_id").alias("b"), "text")
    met = placed.select("to.*", "b", "text").repartition("a", "task").sortWithinPartitions("a", "task", F.col("a") != F.col("b"))
    return met.mapInPandas(compare, "a long, b long").distinct()


def total(counts: Column | str) -> Column:
    return F.aggregate(counts, F.lit(0), lambda a, b: a + b)


def enough(common: Column) -> Column:
    """Whether sets of n and n_b n-grams with that many in common reach the threshold."""
    return common * (THRESHOLD.numerator + THRESHOLD.denominator) >= THRESHOLD.numerator * (F.col("n") + F.col("n_b"))


def unconnected_pairs(groups: DataFrame, links: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b): sets that share a key, are not connected by `links` and may be similar.

    A pair that shares many keys is made under the first of them; beyond
    EARLIER_GROUPS groups of a set it may be made again.
    """
    known = connected_components(links)
    members = groups.filter(F.size("members") > 2).select("group", F.explode("members").alias("node")).join(known, "node", "left")
    members = stored(members.select("group", "node", F.coalesce("component", "node").alias("component")), "members")
    open_groups = members.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("group")
    apart = stored(members.join(open_groups, "group"), "members")
    places = apart.groupBy("node").agg(F.slice(F.array_sort(F.collect_set("group")), 1, EARLIER_GROUPS).alias("places"))
    described = places.join(sets.select(F.col("set_id").alias("node"), "n", "counts", total("counts").alias("met")), "node")
    earlier = F.filter("places", lambda x: x < F.col("group")).alias("earlier")
    apart = stored(apart.join(described, "node").select("group", "node", "component", "n", "met", "counts", earlier, F.get("places", 0).alias("place")), "members")
    other = apart.select("group", *(F.col(name).alias(f"{name}_b") for name in apart.columns[1:]))
    met_at_first = (F.col("place") == F.col("place_b")) & (F.col("place") != F.col("group"))
    new = (F.col("node") < F.col("node_b")) & (F.col("component") != F.col("component_b")) & ~met_at_first
    # The loop over classes is a higher-order function: spelled out, it makes the code of the join too long to be compiled.
    similar_counts = enough(F.least("met", "met_b")) & enough(total(F.zip_with("counts", "counts_b", lambda a, b: F.least(a, b))))
    across = apart.join(other, "group").filter(new & similar_counts & ~F.arrays_overlap("earlier", "earlier_b"))
    return across.select(F.col("node").alias("a"), F.col("node_b").alias("b")).distinct()


def near_copies(documents: DataFrame) -> DataFrame:
    """Which documents are near copies of one another, directly or through others.

    Columns: doc_id, n_shingles (distinct 5-word shingles), component_id (the
    smallest doc_id that links of similarity 0.75 or more lead to).  Null and
    empty texts have no shingles and stand alone.  Rows without an id are
    compared with nothing and have no component.  Repeated rows each get the
    same result.  Where an id is repeated with different texts, text_hash tells
    its rows apart, and component, null without shingles, the components that
    have it as their name.
    """
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(ngram_frequencies(documents, buckets))

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequencies = shared.value
        for batch in in_slices(batches):
            sets = [ngram_set(text) for text in batch["text"]]
            met = [s[frequencies.ranks(s, buckets) > 0] for s in sets]  # n-grams of a single document are common to no two sets
            counts = [np.bincount((s % np.uint64(CLASSES)).astype(np.int64), minlength=CLASSES) for s in met]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "n_shingles": list(map(len, sets)), "set_id": [set_id(s) for s in sets], "counts": counts})

    texts = documents.select("doc_id", text_hash().alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))
    profiles = stored(texts.mapInPandas(profile, f"doc_id {kind}, text_hash long, n_shingles long, set_id long, counts array<int>"), "shingles")
    sets = profiles.filter("doc_id is not null and n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_doc"), F.max("n_shingles").alias("n"), F.first("counts").alias("counts"))
    groups = stored(key_groups(documents, buckets, shared), "groups")
    shared.unpersist()

    first = stored(groups.select(F.get("members", 0).alias("a"), F.explode(F.slice("members", F.lit(2), F.size("members"))).alias("b")).distinct(), "pairs")
    links = stored(verified(first, documents, sets), "links")
    # Sets under one key that are not connected yet, though each was compared with the first of them.
    rest = stored(unconnected_pairs(groups, links, sets).join(first, ["a", "b"], "left_anti"), "pairs")
    components = connected_components(links.unionByName(verified(rest, documents, sets)))

    joined = sets.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").select("set_id", "first_doc", F.coalesce("component", "set_id").alias("component"))
    joined = stored(joined, "components")
    named = joined.join(joined.groupBy("component").agg(F.min("first_doc").alias("component_id")), "component").select("set_id", "component", "component_id")
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    return profiles.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(alone, "component_id")).alias("component_id"), "text_hash", "component"
    )


def one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without near copies: of each component the one with the smallest id stays.

    Of repeated rows one stays; of different texts under that id, one for each
    component they belong to.  Rows without an id all stay.  All columns are
    kept, whatever their names.
    """
    found = near_copies(documents).filter("doc_id is not null")
    alone = F.when(F.col("component").isNull(), F.struct("doc_id", "text_hash"))
    kept = found.groupBy("component", alone).agg(F.min(F.struct("doc_id", "text_hash")).alias("kept")).select("kept").distinct()
    rows = documents.select(F.struct(*documents.columns).alias("document"), F.struct("doc_id", text_hash().alias("text_hash")).alias("kept"))
    chosen = rows.join(kept, "kept", "left_semi").dropDuplicates(["kept"])
    return chosen.unionByName(rows.filter("document.doc_id is null")).select("document.*")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents."""
    return near_copies(read(spark, folder, "documents"))
