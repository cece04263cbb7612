"""Trigram sets of texts, as Spark array expressions.

A text is lower-cased and split into words, the maximal runs of Unicode
letters and digits (anything else, combining marks included, separates
words).  Each word is padded with two spaces before and one after, and its
trigrams are all its 3-character substrings.  Two texts' similarity is the
Jaccard index of their trigram sets (0 when both are empty).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def trigram_set(text: Column) -> Column:
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.transform(
        padded,
        lambda p: F.transform(F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substr(p, i, F.lit(3))),
    )
    return F.array_distinct(F.flatten(grams))


def jaccard(a: Column, b: Column) -> Column:
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(0.0)).otherwise(F.size(F.array_intersect(a, b)) / union)
