"""License texts in documents, found by an exact set-similarity join.

A block of a document is a run of as many words as a template has.  A block
matches when it holds at least a given share of the template's distinct words.
Words of the templates are ordered by how many documents hold them, rarest
first.  A matching block must hold one of a template's first words in that order
(its prefix), so only blocks around those rare words are looked at.  The first of
a block's words in that order leaves only later ones to be shared, so a block
with too few of these is passed over before its words are compared.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.llm.common import read

# Phrases that name a license by themselves: every word, in order.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
# Opening statements of licenses: most words, in any order.
STATEMENTS = (
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under the apache license version 2 0 you may not use this file except in compliance with the license", "apache"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("licensed under cc by 4 0", "cc-by"),
    ("licensed under cc by sa 4 0", "cc-by-sa"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under cc by nc sa 4 0", "cc-by-nc-sa"),
    ("licensed under cc by nd 4 0", "cc-by-nd"),
)
STATEMENT_SHARE = 0.9

# Lower-cases A-Z and turns every ASCII byte but digits and letters into a space.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str) -> list[bytes]:
    """Words of a text: runs of a-z, 0-9 and characters beyond ASCII, after lower-casing A-Z."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split()


class Template(NamedTuple):
    words: tuple[bytes, ...]
    label: str
    share: float  # of its distinct words that a block must hold
    exact: bool  # whether the words must also stand in this order


def templates(phrases: Sequence[tuple[str, str]] = PHRASES, statements: Sequence[tuple[str, str]] = STATEMENTS, share: float = STATEMENT_SHARE) -> list[Template]:
    whole = [Template(tuple(words_of(text)), label, 1.0, True) for text, label in phrases]
    return whole + [Template(tuple(words_of(text)), label, share, False) for text, label in statements]


class BlockIndex:
    """Finds matching blocks by the rare words of the templates."""

    def __init__(self, wanted: Sequence[Template], frequency: Mapping[bytes, int]):
        self.templates = [(t, frozenset(t.words), math.ceil(t.share * len(set(t.words)) - 1e-9)) for t in wanted]
        self.by_word: dict[bytes, list[int]] = defaultdict(list)
        every = sorted(frozenset().union(*(words for _, words, _ in self.templates)), key=lambda w: (frequency.get(w, 0), w))
        self.place = {word: place for place, word in enumerate(every)}
        for i, (_, words, need) in enumerate(self.templates):
            for word in sorted(words, key=self.place.__getitem__)[: len(words) - need + 1]:
                self.by_word[word].append(i)
        self.prefixes = frozenset(self.by_word)

    def find(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """(template number, first word, share of the template's words held) of every matching block."""
        if self.prefixes.isdisjoint(words):
            return []
        found, looked = [], set()
        for at, word in enumerate(words):
            if word not in self.prefixes:
                continue
            for i in self.by_word[word]:
                template, wanted, need = self.templates[i]
                size = len(template.words)
                if len(words) < need or (template.exact and len(words) < size):
                    continue
                first, last = max(0, at - size + 1), max(0, min(at, len(words) - size))
                # Places up to each word that hold this word of the template or one later in the order.
                later = [0, *accumulate(w in wanted and self.place[w] >= self.place[word] for w in words[first : last + size])]
                for start in range(first, last + 1):
                    if later[min(start + size, len(words)) - first] - later[start - first] < need or (i, start) in looked:
                        continue
                    looked.add((i, start))
                    block = words[start : start + size]
                    held = len(wanted.intersection(block))
                    if held >= need and (not template.exact or tuple(block) == template.words):
                        found.append((i, start, held / len(wanted)))
        return found


def word_frequencies(documents: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """Number of documents that hold each word of a small vocabulary."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(vocabulary.intersection(words_of(text)))
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())}).astype({"n": "int64"})

    rows = documents.filter(F.col("text").isNotNull()).select("text")
    totals = rows.mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in totals.collect()}


def find_blocks(documents: DataFrame, wanted: Sequence[Template]) -> DataFrame:
    """All blocks of each document that match a template.

    Columns: doc_id, n_words, blocks (template number, first word from 0,
    share of the template's words).  Null and empty texts have no words and no
    blocks; repeated rows give repeated results.
    """
    frequency = word_frequencies(documents, frozenset(w for t in wanted for w in t.words))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = BlockIndex(wanted, frequency)
        for batch in filter(len, batches):
            counts, blocks = [], []
            for text in batch["text"]:
                words = words_of(text)
                counts.append(len(words))
                blocks.append([{"template": i, "start": s, "share": h} for i, s, h in index.find(words)])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": counts, "blocks": blocks})

    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(search, f"doc_id {kind}, n_words long, blocks array<struct<template: int, start: long, share: double>>")


def license_report(documents: DataFrame, wanted: Sequence[Template] | None = None) -> DataFrame:
    """Which licenses each document names.

    n_base, first_word, last_word and base_labels speak of places where a
    license's name stands word for word; labels adds the licenses whose
    statement is there in most of its words.  score is the largest share of a
    template found, 0 if none matches.
    """
    wanted = wanted or templates()
    labels = F.array(*[F.lit(t.label) for t in wanted])
    named = [i for i, t in enumerate(wanted) if t.exact]
    base = F.filter("blocks", lambda b: b["template"].isin(named))
    starts = F.transform(base, lambda b: b["start"])

    def joined(blocks: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(blocks, lambda b: F.get(labels, b["template"])))), ",")

    return find_blocks(documents, wanted).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("blocks")).alias("labels"),
        F.coalesce(F.array_max(F.transform("blocks", lambda b: b["share"])), F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license report of all documents."""
    return license_report(read(spark, folder, "documents"))
