"""Similarity search: fuzzy text joins by trigram Jaccard similarity and
nearest-neighbour search over embedding vectors.

Text joins use prefix filtering (Chaudhuri, Ganti and Kaushik 2006; Bayardo,
Ma and Srikant 2007): trigrams are ordered from rarest to most common, and two
sets whose Jaccard index reaches t must share a trigram among the first
|A| - ceil(t |A|) + 1 of either set, and fewer of the smaller one.  Sets meet
only under those, their rarest trigrams, and are compared there by short bit
sketches, many at once.  No qualifying pair is missed.  The few pairs left are
then verified with the exact similarity.

Vector search compares large blocks of vectors with matrix products inside each
task; only the best k of each vector in a block leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from almacen.functions.trigrams import jaccard, trigram_set
from almacen.sources.workspace import new_run_folder

# Slack subtracted before rounding prefix sizes up, so float error can only lengthen a prefix.
_EPS = 1e-9
# Text joins: buckets in which tokens are counted, and texts holding a token from which on its candidates are split.
BUCKETS, CANDIDATES = 1 << 16, 1 << 16
# Vector search: bytes of the candidates that a task holds, parts that a group is cut into, and what is compared at once.
BLOCK_BYTES, PARTS = 1 << 25, 8
QUERIES_AT_ONCE, TILE, PAIRS_AT_ONCE = 512, 8192, 1 << 17
SAMPLE_VALUES = 1 << 22


def _numbered_sets(texts: DataFrame) -> DataFrame:
    """(k, t, g, tokens): a number for each text that has trigrams, these and their hashes; computed once."""
    spark = texts.sparkSession
    path = new_run_folder(spark, "trigramas")
    sets = texts.select("t", trigram_set(F.col("t")).alias("g"))
    sets.select(F.monotonically_increasing_id().alias("k"), "t", "g", F.transform("g", lambda g: F.xxhash64(g)).alias("tokens")).write.parquet(path)
    return spark.read.parquet(path).filter(F.size("g") > 0)


def _token_counts(*sets: DataFrame) -> np.ndarray:
    """How many texts hold the tokens of each of BUCKETS buckets."""
    counts = np.zeros(BUCKETS, np.int64)
    for part in sets:
        tokens = part.select(F.explode("tokens").alias("token"))
        for row in tokens.groupBy(F.col("token").bitwiseAND(F.lit(BUCKETS - 1)).alias("bucket")).count().collect():
            counts[row["bucket"]] += row["count"]
    return counts


def _least_common(sizes: np.ndarray | int, threshold: float) -> np.ndarray:
    """Tokens that two sets with that many in all must share to reach the threshold."""
    return np.ceil(sizes * (threshold / (1 + threshold)) - _EPS).astype(np.int64)


def _prefixes(sets: DataFrame, counts: Broadcast, threshold: float, is_query: bool) -> DataFrame:
    """The rarest tokens of each set, a row for each: token, part, is_query, n (the set's size), k, and two sketches.

    Queries look for sets of their own size or larger, so fewer tokens will do.
    The candidates of a frequent token are dealt to several parts, and its
    queries go to all of them.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            size = batch["tokens"].map(len).to_numpy()
            start = np.cumsum(size) - size
            token, owner = np.concatenate(batch["tokens"].to_list()), np.repeat(np.arange(len(size)), size)
            # A bit of a sketch says whether the tokens that fall on it are odd in number.
            sketches = [np.bitwise_xor.reduceat(np.int64(1) << (token >> shift & 63), start) for shift in (20, 40)]
            count = counts.value[token & (BUCKETS - 1)]
            order = np.lexsort((token, count, owner))
            least = _least_common(2 * size, threshold) if is_query else np.ceil(size * threshold - _EPS).astype(np.int64)
            order = order[np.arange(len(token)) - start[owner] <= (size - least)[owner]]
            parts, owner = -(-count[order] // CANDIDATES), owner[order]
            k = batch["k"].to_numpy()[owner]
            if is_query:
                order, owner, k = (np.repeat(x, parts) for x in (order, owner, k))
                part = np.arange(len(order)) - np.repeat(np.cumsum(parts) - parts, parts)
            else:
                part = k % parts
            yield pd.DataFrame({"token": token[order], "part": part, "is_query": is_query, "n": size[owner], "k": k, "sketch": sketches[0][owner], "second": sketches[1][owner]})

    return sets.select("k", "tokens").mapInPandas(cut, "token long, part long, is_query boolean, n long, k long, sketch long, second long")


def _close_sets(block: pd.DataFrame, queries: pd.DataFrame, threshold: float) -> Iterator[pd.DataFrame]:
    """Pairs (query, k) that may reach the threshold; both tables are sorted by size.

    Sets differ in at least as many tokens as their sketches differ in bits.
    """
    sizes, sketch, second, k = (block[name].to_numpy() for name in ("n", "sketch", "second", "k"))
    for n, rows in queries.groupby("n"):
        low, high = np.searchsorted(sizes, [n, int(n / threshold + _EPS) + 1])
        if low == high:
            continue
        both = n + sizes[low:high]
        apart = np.minimum(both - 2 * _least_common(both, threshold), 64).astype(np.uint8)
        step = max(1, PAIRS_AT_ONCE // (high - low))
        for at in range(0, len(rows), step):
            part = rows.iloc[at : at + step]
            q, c = np.nonzero(np.bitwise_count((part["sketch"].to_numpy()[:, None] ^ sketch[low:high]).view(np.uint64)) <= apart)
            near = np.bitwise_count((part["second"].to_numpy()[q] ^ second[low:high][c]).view(np.uint64)) <= apart[c]
            if near.any():
                yield pd.DataFrame({"query": part["k"].to_numpy()[q[near]], "k": k[low:high][c[near]]})


def likely_pairs(queries: DataFrame, candidates: DataFrame, counts: Broadcast, threshold: float) -> DataFrame:
    """(query, k): every pair of sets that reaches the threshold with the query not the larger one, and few others.

    Pairs are compared where they meet, under a token of both prefixes; only
    those whose sketches agree leave the task.
    """
    unit = ["token", "part"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, block, waiting = None, None, []
        for batch in batches:
            for (*key, is_query), rows in batch.groupby([*unit, "is_query"], sort=False):
                if key != place:
                    place, block, waiting = key, None, []
                if not is_query:
                    waiting.append(rows)
                elif block is not None or waiting:
                    if block is None:
                        block, waiting = pd.concat(waiting), []
                    yield from _close_sets(block, rows, threshold)

    rows = _prefixes(candidates, counts, threshold, False).unionByName(_prefixes(queries, counts, threshold, True))
    tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *unit).sortWithinPartitions(*unit, "is_query", "n").mapInPandas(compare, "query long, k long")


def similarity_join(left: DataFrame, right: DataFrame, threshold: float, self_join: bool = False) -> DataFrame:
    """Pairs (a, b, similitud) of texts with trigram similarity >= threshold.

    `left` and `right` hold distinct texts in a column `t`.  With `self_join`
    they are the same frame and each unordered pair is reported once, a < b.
    Pairs that pass the filters are verified with the exact similarity; none is
    lost by the filters.
    """
    assert threshold > 0
    ls = _numbered_sets(left)
    rs = ls if self_join else _numbered_sets(right)
    counts = left.sparkSession.sparkContext.broadcast(_token_counts(ls) if self_join else _token_counts(ls, rs))
    found = likely_pairs(ls, rs, counts, threshold).select(F.col("query").alias("k_a"), F.col("k").alias("k_b"))
    if self_join:
        found = found.filter("k_a <> k_b").select(F.least("k_a", "k_b").alias("k_a"), F.greatest("k_a", "k_b").alias("k_b"))
    else:
        found = found.unionByName(likely_pairs(rs, ls, counts, threshold).select(F.col("k").alias("k_a"), F.col("query").alias("k_b")))
    # Only these pairs fetch their texts and full trigram sets.
    a = ls.select(F.col("k").alias("k_a"), F.col("t").alias("a"), F.col("g").alias("g_a"))
    b = rs.select(F.col("k").alias("k_b"), F.col("t").alias("b"), F.col("g").alias("g_b"))
    scored = found.distinct().join(a, "k_a").join(b, "k_b").select("a", "b", jaccard(F.col("g_a"), F.col("g_b")).alias("similitud"))
    scored = scored.filter(F.col("similitud") >= F.lit(threshold))
    return scored.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "similitud") if self_join else scored


def trigram_match(productos: DataFrame, categorias: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Free-text product categories matched to registered category names."""
    left = productos.filter(F.col("categoria").isNotNull()).select(F.col("categoria").alias("t")).distinct()
    right = categorias.filter(F.col("nombre").isNotNull()).select(F.col("nombre").alias("t")).distinct()
    pairs = similarity_join(left, right, threshold)
    return pairs.select(F.col("a").alias("categoria"), F.col("b").alias("nombre"), "similitud")


def _set_key(text: Column) -> Column:
    """The trigram set as a sorted array, usable as an equi-join key."""
    return F.array_sort(trigram_set(text))


def fuzzy_customer_match(
    ventas: DataFrame, clientes: DataFrame, threshold: float = 0.6, workdir: str | None = None
) -> DataFrame:
    """Each copied sale name linked to its most similar registered customer.

    Most copied names have a registered name with the very same trigram set
    (they differ at most in case, padding or punctuation); for those the best
    similarity is 1.0 and the answer is the smallest id with that set, found
    by an equi-join on the sorted set.  Only the remaining names go through
    the prefix-filtered similarity join.  Similarity is computed once per
    distinct pair of texts; registered customers sharing a name are expanded
    afterwards, and the best candidate per sale name is chosen by an aggregate
    (highest similarity, then smallest id), not by sorting all candidates.

    The distinct sale names are written to `workdir` first (a fresh folder
    under the shared checkpoint root by default): without that barrier the
    optimizer would push the filters on trigram sets below the distinct and
    compute the sets once per sale instead of once per name.
    """
    spark = ventas.sparkSession
    names = f"{workdir or new_run_folder(spark, 'nombres')}/nombres_venta"
    ventas.filter(F.col("cliente_nombre").isNotNull()).select(F.col("cliente_nombre").alias("t")).distinct().write.parquet(names)
    left = spark.read.parquet(names)
    reg = clientes.filter(F.col("nombre").isNotNull()).select("id", "nombre")
    left_keys = left.select("t", _set_key(F.col("t")).alias("s")).filter(F.size("s") > 0)
    reg_keys = reg.select("id", _set_key(F.col("nombre")).alias("s")).filter(F.size("s") > 0)
    exact = (
        left_keys.join(reg_keys.groupBy("s").agg(F.min("id").alias("cliente_id")), "s")
        .select(F.col("t").alias("cliente_nombre"), "cliente_id", F.lit(1.0).alias("similitud"))
    )
    rest = left_keys.join(reg_keys.select("s").distinct(), "s", "left_anti").select("t")
    right = reg.select(F.col("nombre").alias("t")).distinct()
    pairs = similarity_join(rest, right, threshold)
    by_name = reg.groupBy("nombre").agg(F.min("id").alias("cliente_id"))
    j = pairs.join(by_name, pairs["b"] == by_name["nombre"])
    best = j.groupBy("a").agg(F.min(F.struct((-F.col("similitud")).alias("s"), F.col("cliente_id"))).alias("m"))
    fuzzy = best.select(
        F.col("a").alias("cliente_nombre"),
        F.col("m.cliente_id").alias("cliente_id"),
        (-F.col("m.s")).alias("similitud"),
    )
    return exact.unionByName(fuzzy)


def product_name_dedup(productos: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of products (id_a < id_b) whose names are near-identical."""
    named = productos.filter(F.col("nombre").isNotNull()).select("id", "nombre")
    texts = named.select(F.col("nombre").alias("t")).distinct()
    pairs = similarity_join(texts, texts, threshold, self_join=True)
    # Distinct texts that qualify, in both orientations, plus each text with itself.
    sets = texts.select("t", F.size(trigram_set(F.col("t"))).alias("_n"))
    same = sets.filter(F.col("_n") > 0).select(F.col("t").alias("a"), F.col("t").alias("b"), F.lit(1.0).alias("similitud"))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "similitud")).unionByName(same)
    ia = named.select(F.col("id").alias("id_a"), F.col("nombre").alias("a"))
    ib = named.select(F.col("id").alias("id_b"), F.col("nombre").alias("b"))
    out = both.join(ia, "a").join(ib, "b").filter(F.col("id_a") < F.col("id_b"))
    return out.select("id_a", "id_b", "similitud")


# ---------------------------------------------------------------- vectors


def usable_vectors(df: DataFrame, key: str, vec: str) -> DataFrame:
    """(id, v, dim) for non-NULL vectors without NULL elements and with a non-zero norm."""
    v = F.col(vec)
    x = df.filter(v.isNotNull()).select(F.col(key).alias("id"), F.transform(v, lambda e: e.cast("double")).alias("v"))
    x = x.filter(~F.exists("v", lambda e: e.isNull()))
    norm2 = F.aggregate("v", F.lit(0.0), lambda acc, e: acc + e * e)
    return x.filter(norm2 > 0).select("id", "v", F.size("v").alias("dim"))


def vector_type(vectors: DataFrame, vec: str) -> type:
    return np.float32 if isinstance(vectors.schema[vec].dataType.elementType, FloatType) else np.float64


def packed_vectors(vectors: DataFrame, key: str, vec: str) -> DataFrame:
    """(id, dim, v) as `usable_vectors`, `v` being the bytes of the numbers in their stored type."""
    number = vector_type(vectors, vec)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(v=[np.asarray(v, number).tobytes() for v in batch["v"]])

    return usable_vectors(vectors, key, vec).select("id", "dim", "v").mapInPandas(pack, "id long, dim int, v binary")


def _merged(row: np.ndarray, near: np.ndarray, sims: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first k of each row by similarity, ties by smaller id."""
    order = np.lexsort((near, -sims, row))
    row, near, sims = row[order], near[order], sims[order]
    first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]][: len(row)])
    kept = np.arange(len(row)) - np.repeat(first, np.diff(np.r_[first, len(row)])) < k
    return row[kept], near[kept], sims[kept]


class _Block:
    """Candidates that queries are compared with."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        norms = np.linalg.norm(vectors.astype(np.float64), axis=1)
        usable = np.isfinite(norms)
        self.ids, self.vectors, self.norms = ids[usable], vectors[usable], norms[usable]
        self.unit = (self.vectors / self.norms[:, None]).astype(np.float32)

    def best(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query id, candidate id, cosine) of the best k of each query, itself left out.

        Products of 32-bit unit vectors, less their greatest error, choose the
        pairs whose cosine is then computed in 64 bits.
        """
        query = _Block(ids, vectors)
        error = (vectors.shape[1] + 8) * 2.0**-22
        row, near, sims = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        floor = np.full(len(query.ids), -np.inf)
        for at in range(0, len(self.ids), TILE):
            found = query.unit @ self.unit[at : at + TILE].T
            if at == 0 and found.shape[1] > k:
                found[query.ids[:, None] == self.ids[None, :TILE]] = -np.inf
                floor = np.partition(found, -k, axis=1)[:, -k].astype(np.float64)
            hits = np.flatnonzero(found >= (floor - error).astype(np.float32)[:, None])
            for part in np.split(hits, range(PAIRS_AT_ONCE, len(hits), PAIRS_AT_ONCE)):
                q, c = np.divmod(part, found.shape[1])
                c += at
                other = query.ids[q] != self.ids[c]
                q, c = q[other], c[other]
                cosine = np.einsum("ij,ij->i", query.vectors[q], self.vectors[c], dtype=np.float64) / (query.norms[q] * self.norms[c])
                row, near, sims = _merged(np.r_[row, q], np.r_[near, self.ids[c]], np.r_[sims, cosine], k)
            full = np.flatnonzero(np.bincount(row, minlength=len(floor)) == k)
            last = np.searchsorted(row, full, "right") - 1
            floor[full] = np.maximum(floor[full], sims[last])
        return query.ids[row], near, sims


UNIT = ["grp", "blocks", "slices"]


def dealt_to_tasks(candidates: DataFrame, queries: DataFrame, parts: int) -> DataFrame:
    """Every vector once for each task that compares it: UNIT (which names the task), is_query, id, v.

    The candidates of a group are cut into blocks that fit a task and its queries
    into slices, at least `parts` of each if there are enough.  Every slice meets
    every block, so a vector is sent once for each of them and not for each
    thousand others.
    """
    size = F.max(F.length("v")).alias("bytes")
    sizes = candidates.groupBy("grp").agg(F.count("*").alias("n"), size).join(queries.groupBy("grp").agg(F.count("*").alias("n_queries")), "grp")

    def cuts(n: str, most: Column) -> Column:
        return F.greatest(F.least(F.lit(parts), F.ceil(F.col(n) / 1024)), F.ceil(F.col(n) / most)).cast("int")

    most = F.greatest(F.lit(BLOCK_BYTES) / F.col("bytes"), F.lit(1))
    sizes = F.broadcast(sizes.select("grp", cuts("n", most).alias("blocks"), cuts("n_queries", 8 * most).alias("slices")))

    def dealt(rows: DataFrame, own: str, others: str, is_query: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own)
        return rows.join(sizes, "grp").select("grp", mine, F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(others), F.lit(is_query).alias("is_query"), "id", "v")

    return dealt(candidates, "blocks", "slices", False).unionByName(dealt(queries, "slices", "blocks", True))


def nearest_in_groups(candidates: DataFrame, queries: DataFrame, number: type, k: int, parts: int = 1) -> DataFrame:
    """(id, rango, vecino_id, similitud): the best k candidates of each query by cosine, ties by smaller id.

    Both tables hold (grp, id, v), `v` as in `packed_vectors`, of type `number`; a
    query is compared with all candidates of its groups.
    """
    tasks = max(int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")), parts * parts)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, block, waiting = None, None, []
        for batch in batches:
            for (*key, is_query), rows in batch.groupby([*UNIT, "is_query"], sort=False):
                if key != place:
                    place, block, waiting = key, None, []
                ids, vectors = rows["id"].to_numpy(), np.frombuffer(b"".join(rows["v"]), number).reshape(len(rows), -1)
                if not is_query:
                    waiting.append((ids, vectors))
                    continue
                if block is None:
                    block, waiting = _Block(*map(np.concatenate, zip(*waiting))), []
                for at in range(0, len(ids), QUERIES_AT_ONCE):
                    part = slice(at, at + QUERIES_AT_ONCE)
                    yield pd.DataFrame(dict(zip(("id", "vecino_id", "similitud"), block.best(ids[part], vectors[part], k))))

    found = dealt_to_tasks(candidates, queries, parts).repartition(tasks, *UNIT).sortWithinPartitions(*UNIT, "is_query").mapInPandas(compare, "id long, vecino_id long, similitud double")
    found = found.repartition("id").groupBy("id", "vecino_id").agg(F.max("similitud").alias("similitud"))
    w = Window.partitionBy("id").orderBy(F.desc("similitud"), F.asc("vecino_id"))
    return found.withColumn("rango", F.row_number().over(w)).filter(F.col("rango") <= k).select("id", "rango", "vecino_id", "similitud")


def vector_top_k(embeddings: DataFrame, k: int = 10, key: str = "vec_id") -> DataFrame:
    """Exact k most similar other vectors of every vector (cosine; equal lengths only)."""
    v = packed_vectors(embeddings, key, "embedding").withColumnRenamed("dim", "grp")
    return nearest_in_groups(v, v, vector_type(embeddings, "embedding"), k, PARTS).select(F.col("id").alias(key), "rango", "vecino_id", "similitud")


def cell_centres(sample: np.ndarray, cells: int) -> np.ndarray:
    """Directions around which the vectors of a sample lie, by k-means on the sphere."""
    unit = (sample / np.linalg.norm(sample, axis=1, keepdims=True)).astype(np.float32)
    centres = unit[:cells]
    for _ in range(8):
        nearest = np.concatenate([np.argmax(part @ centres.T, axis=1) for part in np.array_split(unit, len(unit) // 4096 + 1)])
        order = np.argsort(nearest, kind="stable")
        used, starts = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(unit[order], starts)
        centres = centres.copy()
        centres[used] = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), np.float32(1e-12))
    return centres


def similar_products(vectores: DataFrame, k: int = 5, cell: int = 4096, probes: int = 16) -> DataFrame:
    """Approximate k most similar other products per product embedding.

    An inverted file: every vector belongs to the cell of its nearest centre and
    is compared with all vectors of the `probes` cells nearest to it.  A cell
    holds about `cell` vectors, so work and data moved grow with the catalog, not
    with its square.  Up to `probes` cells all pairs are compared, which is
    exact.  Centres are fitted on a sample of at most SAMPLE_VALUES numbers,
    chosen by a hash of the id; every vector is indexed.  Similarities reported
    are exact cosines, and vectors of every length take part, each with its like.
    """
    spark = vectores.sparkSession
    path = new_run_folder(spark, "vectores")
    packed = packed_vectors(vectores, "producto_id", "embedding")
    packed.write.parquet(path)
    v = spark.read.schema(packed.schema).parquet(path)
    number = vector_type(vectores, "embedding")
    centres = {}
    for dim, n in v.groupBy("dim").count().filter(F.col("count") > cell * probes).collect():
        sample = v.filter(F.col("dim") == dim).orderBy(F.xxhash64("id"), "id").limit(max(probes, SAMPLE_VALUES // dim)).select("v").toPandas()["v"]
        vectors = np.frombuffer(b"".join(sample), number).reshape(-1, dim).astype(np.float64)
        vectors = vectors[np.isfinite(np.linalg.norm(vectors, axis=1))]
        centres[dim] = cell_centres(vectors, min(-(-n // cell), max(1, len(vectors) // 16)))
    shared = spark.sparkContext.broadcast(centres)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, rows in batch.groupby("dim"):
                cells = np.zeros((len(rows), 1), np.int64)
                if dim in shared.value:
                    near = np.frombuffer(b"".join(rows["v"]), number).reshape(-1, dim) @ shared.value[dim].T
                    cells = np.argsort(-near, axis=1, kind="stable")[:, :probes]
                yield pd.DataFrame({"id": rows["id"], "v": rows["v"], "grps": list((cells << 32) + dim)})

    path = new_run_folder(spark, "celdas")
    v.mapInPandas(place, "id long, v binary, grps array<long>").write.parquet(path)
    placed = spark.read.parquet(path)
    top = nearest_in_groups(placed.select(F.get("grps", 0).alias("grp"), "id", "v"), placed.select(F.explode("grps").alias("grp"), "id", "v"), number, k, 1 if centres else PARTS)
    return top.select(F.col("id").alias("producto_id"), "rango", "vecino_id", "similitud")
