"""Exact byte-pair encoding without replaying merges.

For every prefix of a piece of text exactly one token can end its encoding: the
token that ends there and is compatible with the last token of the prefix
before it.  An automaton over the vocabulary reports which tokens end at each
position (it follows the longest suffix read so far that may still grow into a
token), a compatibility test picks the one that fits, and following the stored
tokens back from the end gives the ids that merging would have given.

Two neighbouring tokens are compatible if no merge across their border comes
before the merges that built them.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.llm.common import in_slices, read

# The byte-level split pattern of the vocabulary, and the white space it knows.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACES = "\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Cuts text where no piece can cross: before a word with its leading space, and around white space.
CHUNKS = re.compile(f" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
# Memory of a worker: entries kept, and the longest text kept.
KEPT, KEPT_LENGTH = 1 << 18, 48


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Any(dict):
    """Every token may start a text."""

    def __missing__(self, token: int) -> bool:
        return True


_ANY = _Any()


class _Followers(dict):
    """Whether a token may follow a given one; tests each pair once."""

    def __init__(self, vocabulary: Vocabulary, left: int):
        super().__init__()
        self.vocabulary, self.left = vocabulary, left

    def __missing__(self, right: int) -> bool:
        self.vocabulary.tested += 1
        fits = self[right] = self.vocabulary.compatible(self.left, right)
        return fits


class Vocabulary:
    """Tokens, merges and the automaton of one byte-level BPE vocabulary file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        alphabet = byte_alphabet()
        plain = {token: "".join(chr(alphabet[c]) for c in token) for token in spec["model"]["vocab"]}
        ids = {plain[token]: i for token, i in spec["model"]["vocab"].items()}
        self.bytes = {i: token.encode("latin-1") for token, i in ids.items()}
        self.special = {}
        for added in spec["added_tokens"]:
            if added["single_word"] or added["lstrip"] or added["rstrip"] or added["normalized"]:
                raise ValueError(f"unsupported options of the added token {added['content']!r}")
            self.special[added["content"]] = added["id"]
            self.bytes[added["id"]] = added["content"].encode()
        self.cut_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.merged: dict[tuple[int, int], int] = {}  # rank of the merge of two ids
        self.built: dict[int, tuple[int, int, int]] = {}  # id: rank of its merge, left id, right id
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            left, right = plain[left], plain[right]
            self.merged[ids[left], ids[right]] = rank
            self.built.setdefault(ids[left + right], (rank, ids[left], ids[right]))
        self.suffixes = ahocorasick.Automaton()
        for token, i in ids.items():
            if len(token) == 1 or i in self.built:
                self.suffixes.add_word(token, (i, len(token)))
        self.suffixes.make_automaton()
        self.after: dict[int, _Followers] = {}
        self.tested = 0
        self.pieces: dict[str, bytes] = {}
        self.chunks = _Chunks(self)

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives just these two tokens.

        Undoes the merges on both sides of the border, latest first.  A merge
        across the border that would have come before the merge just undone
        would have prevented it.  Among equal ranks the leftmost comes first.
        """
        limit, tie = len(self.merged), False
        while True:
            across = self.merged.get((left, right))
            if across is not None and (across < limit or (tie and across == limit)):
                return False
            a, b = self.built.get(left), self.built.get(right)
            if b and (not a or b[0] >= a[0]):
                limit, tie, right = b[0], True, b[1]
            elif a:
                limit, tie, left = a[0], False, a[2]
            else:
                return True

    def encode_piece(self, piece: str) -> bytes:
        """The ids of a piece, as little-endian unsigned 32-bit integers."""
        data = piece.encode("utf-8").decode("latin-1")
        size = len(data)
        tokens, starts = [0] * (size + 1), [0] * (size + 1)  # the last token of each prefix, and where it starts
        followers: list[dict[int, bool]] = [_ANY] * (size + 1)  # which tokens may come after each prefix
        after, done = self.after, -1
        for last, (token, length) in self.suffixes.iter(data):
            if last == done:
                continue
            start = last + 1 - length
            if followers[start][token]:
                done = last
                tokens[last + 1], starts[last + 1] = token, start
                followers[last + 1] = after.get(token) or self.followers(token)
        out, at = [], size
        while at:
            out.append(tokens[at])
            at = starts[at]
        return struct.pack(f"<{len(out)}I", *out[::-1])

    def followers(self, token: int) -> _Followers:
        if self.tested >= KEPT:
            self.after.clear()
            self.tested = 0
        return self.after.setdefault(token, _Followers(self, token))

    def encode_chunk(self, chunk: str) -> bytes:
        if chunk[chunk[0] == " " :].isalpha():  # one piece
            return self.encode_piece(chunk)
        out = []
        for piece in PIECES.findall(chunk):
            ids = self.pieces.get(piece)
            if ids is None:
                ids = self.encode_piece(piece)
                if len(piece) <= KEPT_LENGTH:
                    if len(self.pieces) >= KEPT:
                        self.pieces.clear()
                    self.pieces[piece] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        parts = self.cut_special.split(text) if self.cut_special and any(s in text for s in self.special) else [text]
        chunks = self.chunks
        return b"".join(
            struct.pack("<I", self.special[part]) if i % 2 else b"".join([chunks[c] for c in CHUNKS.findall(part)]) for i, part in enumerate(parts)
        )

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


class _Chunks(dict):
    """Ids of the chunks met lately; works out those it lacks."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, chunk: str) -> bytes:
        ids = self.vocabulary.encode_chunk(chunk)
        if len(chunk) <= KEPT_LENGTH:
            if len(self) >= KEPT:
                self.clear()
            self[chunk] = ids
        return ids


_loaded: dict[str, Vocabulary] = {}


def vocabulary_of(content: str) -> Vocabulary:
    """One vocabulary per worker process, built at first use."""
    name = hashlib.sha256(content.encode()).hexdigest()
    if name not in _loaded:
        _loaded.clear()
        _loaded[name] = Vocabulary(content)
    return _loaded[name]


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The vocabulary file (a few MB), read once and sent to the executors.

    Without a path it is byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_documents(documents: DataFrame, path: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Token ids of every text and the text that they decode to.

    Columns: doc_id, those named in `keep`, n_tokens, ids (little-endian
    unsigned 32-bit integers), decoded.  A special token written out in a text becomes that token.  Null
    and empty texts have no ids.  Repeated rows give repeated results.
    """
    shared = broadcast_vocabulary(documents.sparkSession, path)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = vocabulary_of(shared.value)
        for batch in in_slices(batches):
            ids = [vocabulary.encode(text) for text in batch["text"]]
            decoded = [vocabulary.decode(x) for x in ids]
            yield batch[kept].assign(n_tokens=[len(x) // 4 for x in ids], ids=ids, decoded=decoded)

    kept = ["doc_id", *keep]
    rows = documents.select(*kept, F.coalesce("text", F.lit("")).alias("text"))
    fields = "".join(f"{name} {documents.schema[name].dataType.simpleString()}, " for name in kept)
    return rows.mapInPandas(encode, f"{fields}n_tokens long, ids binary, decoded string")


def token_digests(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Number of tokens of every document and SHA-256 of its ids and of the decoded text."""
    return encode_documents(documents, path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of all documents."""
    return token_digests(read(spark, folder, "documents"))
