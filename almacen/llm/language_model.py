"""Scores documents with a causal self-attention model over subword ids.

The corpus gives the counts: how often each word occurs, and how often each
subword follows each class of subwords.  The attention model, trained on all
windows of the training documents, says how likely each class is next; the
counts say how likely a subword is within its class.  Documents are scored in
overlapping windows, each token once.  A plain word-frequency score of each
document stands beside the model's.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import tiktoken
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.llm.attention import CLASSES, SCORED, WIDTH, Attention, Learner, token_classes, windows
from almacen.llm.common import read, stored

PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PASSES, RATE = 3, 0.01  # times that the network reads all texts, and the step size of the first
FREQUENT = 256  # subwords whose company tells the classes apart
BLOCK = 64  # rows of the network's weights that are summed together
# Words looked up on the spot; the counts of all others are joined.
COMMON_WORDS = 1 << 18
KEPT_WORDS = 200_000
PAIRS_AT_ONCE = 1 << 20  # neighbours sorted together when they are counted
WORDS_AT_ONCE = 1 << 21  # the same for words
DOCUMENTS_AT_ONCE = 128
WINDOWS_AT_ONCE = 256
SMOOTHING = 0.1  # added to every count of a word or subword
BACKOFF = 20.0  # weight of a subword's overall frequency against that after the class before it


class Lexicon(dict):
    """Numbers for the words met lately, with a hash and the subword ids of each."""

    def __init__(self, ranks: bytes):
        super().__init__()
        tokens = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.end = len(tokens)
        self.split = tiktoken.Encoding("subwords", pat_str=PIECES, mergeable_ranks=tokens, special_tokens={}).encode_ordinary
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.hashes, self.tokens, self.ends = array("q"), array("i"), array("q", [0])

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.hashes)
        self.hashes.append(xxhash.xxh3_64_intdigest(word) - (1 << 63))
        self.tokens.extend(self.split(" " + word.decode("utf-8", "replace")))
        self.ends.append(len(self.tokens))
        return number

    def read(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the words of the texts end to end, the number of words of each, their subword ids, each text closed by the end token, and where each starts."""
        split = [text.encode("utf-8", "surrogatepass").lower().split() for text in texts]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        words = np.fromiter(map(self.__getitem__, chain.from_iterable(split)), np.int64, int(sizes.sum()))
        # Views, not copies; they must be gone before the next word is added.
        ends, tokens, hashes = np.asarray(self.ends), np.asarray(self.tokens), np.asarray(self.hashes)
        lengths = ends[words + 1] - ends[words]
        before = np.r_[0, np.cumsum(lengths)]
        ids = tokens[np.arange(before[-1]) + np.repeat(ends[words] - before[:-1], lengths)] if len(words) else np.empty(0, np.int32)
        stops = before[np.cumsum(sizes)]
        closed = np.insert(ids, stops, self.end)
        return hashes[words], sizes, closed, np.r_[0, stops[:-1] + np.arange(1, len(sizes))]


_lexicons: dict[str, Lexicon] = {}


def lexicon_of(ranks: bytes) -> Lexicon:
    """One lexicon per worker process."""
    name = xxhash.xxh3_64_hexdigest(ranks)
    if name not in _lexicons:
        _lexicons.clear()
        _lexicons[name] = Lexicon(ranks)
    return _lexicons[name]


def _few_at_once(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), DOCUMENTS_AT_ONCE):
            yield batch.iloc[at : at + DOCUMENTS_AT_ONCE]


def encoded(documents: DataFrame, ranks: Broadcast, kind: np.dtype) -> DataFrame:
    """Every document with the hashes of its words and its subword ids, closed by the end token, in place of its text.

    All later steps read these, so that texts are split into words and subwords
    once.  `kind` is the type of the ids.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = lexicon_of(ranks.value)
        for batch in _few_at_once(batches):
            if len(lexicon) > KEPT_WORDS:
                lexicon.forget()
            words, sizes, tokens, starts = lexicon.read(batch["text"].to_list())
            parts = np.split(words, np.cumsum(sizes)[:-1]), np.split(tokens.astype(kind), starts[1:])
            yield batch[["doc_id", "held_out"]].assign(**{name: [x.tobytes() for x in part] for name, part in zip(("words", "tokens"), parts)})
        # Later tasks of this worker read numbers, not words.
        lexicon.forget()

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return stored(documents.mapInPandas(encode, f"doc_id {doc_id}, held_out boolean, words binary, tokens binary"), "subwords")


def _joined(arrays: pd.Series, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Stored arrays end to end, and the length of each."""
    return np.frombuffer(b"".join(arrays), kind), np.fromiter(map(len, arrays), np.int64, len(arrays)) // np.dtype(kind).itemsize


def _ids(batches: Iterator[pd.DataFrame], kind: np.dtype) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ids of a few texts end to end, and where each text starts."""
    for batch in _few_at_once(batches):
        tokens, sizes = _joined(batch["tokens"], kind)
        yield tokens.astype(np.int32), np.cumsum(sizes) - sizes


def _sums(rows: DataFrame) -> pd.DataFrame:
    return rows.groupBy("key").agg(F.sum("n").alias("n")).toPandas()


def learn_classes(texts: DataFrame, end: int, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """How often every subword occurs in all texts, and its class."""

    def count_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = np.zeros(end + 1, np.int64)
        for tokens, _ in _ids(batches, kind):
            count += np.bincount(tokens, minlength=len(count))
        met = np.flatnonzero(count)
        yield pd.DataFrame({"key": met, "n": count[met]})

    found = _sums(texts.mapInPandas(count_tokens, "key long, n long"))
    count = np.zeros(end + 1, np.int64)
    count[found["key"]] = found["n"]
    seen = np.flatnonzero(count)
    often = seen[np.argsort(-count[seen], kind="stable")[:FREQUENT]]
    wide = np.int32 if (end + 1) * 2 * FREQUENT < 1 << 31 else np.int64
    column = np.full(end + 1, -1, wide)
    column[often] = np.arange(len(often))

    def count_company(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [np.empty(0, wide)], 0

        def sums() -> pd.DataFrame:
            key, n = np.unique(np.concatenate(waiting), return_counts=True)
            return pd.DataFrame({"key": key.astype(np.int64), "n": n})

        for tokens, _ in _ids(batches, kind):
            before = np.r_[np.int32(end), tokens[:-1]]
            for token, beside, shift in ((before, tokens, 0), (tokens, before, FREQUENT)):
                known = column[beside] >= 0
                waiting.append(token[known].astype(wide) * (2 * FREQUENT) + column[beside[known]] + shift)
                size += len(waiting[-1])
            if size >= PAIRS_AT_ONCE:
                yield sums()
                waiting, size = [np.empty(0, wide)], 0
        yield sums()

    company = np.zeros((len(seen), 2 * FREQUENT), np.float32)
    if len(seen) > CLASSES:
        found = _sums(texts.mapInPandas(count_company, "key long, n long"))
        company[np.searchsorted(seen, found["key"] // (2 * FREQUENT)), found["key"] % (2 * FREQUENT)] = found["n"]
    return count, token_classes(count, company)


def train_network(texts: DataFrame, end: int, kind: np.dtype) -> tuple[Attention, np.ndarray]:
    """The attention model and the class of every subword, learnt from every window of all texts.

    In each pass every task trains a copy of the model on its texts.  The new
    weights are the mean over the copies, each weighted by how many tokens
    moved that row of the weights, so a subword that few tasks met is learnt
    from those.  The sums are made in tasks; only their total is collected.
    """
    count, classes = learn_classes(texts, end, kind)
    network = Attention(np.flatnonzero(count), len(count))
    for turn in range(PASSES):
        shared = texts.sparkSession.sparkContext.broadcast((network, classes))
        rate = RATE * (1 - turn / PASSES) ** 2

        def learn(batches: Iterator[pd.DataFrame], shared: Broadcast = shared, rate: float = rate) -> Iterator[pd.DataFrame]:
            network, classes = shared.value
            learner = Learner(network, rate)
            for tokens, starts in _ids(batches, kind):
                seen, scored, text = windows(tokens, starts, end)
                learner.learn(seen, classes[scored], text >= 0)
            rows, moves = learner.moves()
            blocks, at = np.unique(rows // BLOCK, return_index=True)
            parts = [(r.astype(np.int64).tobytes(), m.tobytes()) for r, m in zip(np.split(rows, at[1:]), np.split(moves, at[1:]))] if len(rows) else []
            yield pd.DataFrame({"block": blocks, "task": TaskContext.get().partitionId(), "rows": [r for r, _ in parts], "moves": [m for _, m in parts]})

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total: dict[int, np.ndarray] = {}
            for batch in batches:
                for block, rows, moves in zip(batch["block"], batch["rows"], batch["moves"]):
                    sums = total.setdefault(block, np.zeros((BLOCK, WIDTH + 1)))
                    sums[np.frombuffer(rows, np.int64) % BLOCK] += np.frombuffer(moves, np.float32).reshape(-1, WIDTH + 1)
            yield pd.DataFrame({"block": list(total), "sums": [sums.tobytes() for sums in total.values()]})

        moved = texts.mapInPandas(learn, "block long, task long, rows binary, moves binary")
        for block, sums in moved.repartition("block").sortWithinPartitions("task").mapInPandas(add, "block long, sums binary").collect():
            part = network.weights[block * BLOCK : (block + 1) * BLOCK]
            sums = np.frombuffer(sums).reshape(BLOCK, WIDTH + 1)[: len(part)]
            part += (sums[:, :-1] / np.maximum(sums[:, -1:], 1)).astype(np.float32)
    return network, classes


def corpus_counts(texts: DataFrame, classes: np.ndarray, end: int, kind: np.dtype) -> DataFrame:
    """(kind, key, n) over all texts: `word` counts by hash, `pair` counts of a subword after a class."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = np.zeros(CLASSES * len(classes), np.int64)
        near: list[np.ndarray] = []
        words: list[bytes] = []

        def word_rows() -> pd.DataFrame:
            key, n = np.unique(np.frombuffer(b"".join(words), np.int64), return_counts=True)
            return pd.DataFrame({"kind": "word", "key": key, "n": n})

        size = 0
        for batch in _few_at_once(batches):
            tokens, _ = _joined(batch["tokens"], kind)
            near.append(classes[np.r_[end, tokens[:-1]]] * len(classes) + tokens)
            if len(near) == 32:
                pairs += np.bincount(np.concatenate(near), minlength=len(pairs))
                near = []
            words.extend(batch["words"])
            size += sum(map(len, batch["words"]))
            if size >= 8 * WORDS_AT_ONCE:
                yield word_rows()
                words, size = [], 0
        if near:
            pairs += np.bincount(np.concatenate(near), minlength=len(pairs))
        yield word_rows()
        used = np.flatnonzero(pairs)
        yield pd.DataFrame({"kind": "pair", "key": used, "n": pairs[used]})

    rows = texts.select("words", "tokens").mapInPandas(count, "kind string, key long, n long")
    return stored(rows.groupBy("kind", "key").agg(F.sum("n").alias("n")), "counts")


def within_class(pairs: pd.DataFrame, classes: np.ndarray) -> np.ndarray:
    """log10 probability of each subword given its class and the class before it."""
    size = len(classes)
    count = np.zeros((CLASSES, size), np.float32)
    count.ravel()[pairs["key"].to_numpy()] = pairs["n"].to_numpy()
    member = classes[:, None] == np.arange(CLASSES)
    overall = count.sum(0, dtype=np.float64) + SMOOTHING
    share = (overall / (overall @ member)[classes]).astype(np.float32)
    for row in count:
        total = np.bincount(classes, row, CLASSES)
        row[:] = np.log10((row + BACKOFF * share) / (total[classes] + BACKOFF))
    return count


def common_words(words: DataFrame) -> pd.DataFrame:
    """Hash and count of the most frequent words, at most COMMON_WORDS of them, by hash."""
    level = F.floor(4 * F.log2("n"))
    least, total = 0, 0
    for row in words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > COMMON_WORDS:
            least = row["level"] + 1
            break
    return words.filter(level >= least).select("key", "n").toPandas().sort_values("key")


def score_documents(documents: DataFrame, held_out: Column, ranks_file: str | None = None) -> DataFrame:
    """log10 probability of every text under the model and under word frequencies.

    Both learn from the documents that are not `held_out`.  Columns: doc_id,
    held_out, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (word frequencies), score (the model).  A-Z are
    lower-cased and white space only separates words.  Null and empty texts are
    an end alone.  Repeated rows get a row each.  Without any training document
    all counts are zero and scores rest on smoothing.

    `ranks_file` is a byte-level BPE vocabulary as ranks; by default
    byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    spark = documents.sparkSession
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    end = lexicon_of(ranks.value).end
    ids = np.min_scalar_type(end)
    rows = encoded(rows, ranks, ids)
    training = rows.filter(~F.col("held_out"))
    network, classes = train_network(training.select("tokens"), end, ids)
    counts = corpus_counts(training, classes, end, ids)
    words = counts.filter("kind = 'word'")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    texts = training.count()
    train_tokens = total["n"] + texts
    scale = float(np.log10(max(train_tokens + SMOOTHING * (total["distinct"] + (texts > 0) + 1), SMOOTHING)))
    common = common_words(words)
    table = within_class(counts.filter("kind = 'pair'").toPandas(), classes)
    shared = spark.sparkContext.broadcast((network, classes, table, common["key"].to_numpy(), common["n"].to_numpy()))
    kind = documents.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        network, classes, table, keys, often = shared.value
        logs = np.log10(np.r_[often, texts] + SMOOTHING) - scale
        row = TaskContext.get().partitionId() << 33
        for batch in _few_at_once(batches):
            hashes, sizes = _joined(batch["words"], np.int64)
            tokens, lengths = _joined(batch["tokens"], ids)
            at = np.searchsorted(keys, hashes)
            is_common = np.r_[keys, 0][at] == hashes
            is_common &= at < len(keys)
            text = np.repeat(np.arange(len(sizes)), sizes)
            base = np.bincount(text[is_common], logs[at[is_common]], len(sizes)) + logs[-1]
            known = np.bincount(text[is_common], minlength=len(sizes)) + (texts > 0)
            rest = np.split(hashes[~is_common], np.cumsum(np.bincount(text[~is_common], minlength=len(sizes)))[:-1])
            seen, scored, owner = windows(tokens.astype(np.int32), np.cumsum(lengths) - lengths, end)
            model = np.zeros(len(sizes))
            for i in range(0, len(seen), WINDOWS_AT_ONCE):
                part = slice(i, i + WINDOWS_AT_ONCE)
                before, after, whose = seen[part, -SCORED:], scored[part], owner[part]
                value = network.class_log10(seen[part], classes[after]) + table[classes[before], after]
                real = whose >= 0
                model += np.bincount(whose[real], value[real], len(sizes))
            yield pd.DataFrame(
                {"row": range(row, row + len(sizes)), "doc_id": batch["doc_id"].to_numpy(), "held_out": batch["held_out"].to_numpy(), "n_tokens": sizes + 1, "known": known, "base": base, "rest": rest, "score": model}
            )
            row += len(sizes)

    fields = f"row long, doc_id {kind}, held_out boolean, n_tokens long, known long, base double, rest array<long>, score double"
    scored = stored(rows.mapInPandas(score, fields), "scores")
    rare = scored.select("row", F.explode("rest").alias("key")).join(words.select("key", "n"), "key", "left")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING) - scale).alias("rare_base"), F.count("n").alias("rare_known"))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, a tenth of which the model has not learnt from."""
    return score_documents(read(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
