import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from almacen.llm.repeats import sort_suffixes, without_repeats


def brute_force(texts, length):
    """(bytes, bytes removed, stretches removed, what is left) of each text."""
    texts = [(text or "").encode() for text in texts]
    strings = Counter(text[i : i + length] for text in texts for i in range(len(text) - length + 1))
    out = []
    for text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if strings[text[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int((gone[1:] & ~gone[:-1]).sum()) + int(gone[0])
        out.append((len(text), int(gone.sum()), runs, bytes(b for b, g in zip(text, gone) if not g)))
    return out


def result(df, **options):
    return sorted((r[0] if r[0] is not None else -1, r[1], r[2], r[3], bytes(r[4])) for r in without_repeats(df, **options).collect())


def expected(rows, length=200):
    return sorted((r[0] if r[0] is not None else -1, *found) for r, found in zip(rows, brute_force([r[1] for r in rows], length)))


@pytest.mark.parametrize("seed", range(60))
def test_suffixes_are_sorted(seed):
    r = random.Random(seed)
    text = bytes(r.choice([b"a", b"ab", b"abcdefgh"][seed % 3]) for _ in range(r.randint(45, 90))) * r.choice([1, 4])
    length = r.choice([16, 17, 24, 29, 40])
    starts = np.array(r.sample(range(len(text) - length + 1), r.randint(1, len(text) - length + 1)))
    order, shared = sort_suffixes(text, starts, length)
    found = [text[i : i + length] for i in starts[order]]
    assert found == sorted(found)
    for before, after, common in zip(found, found[1:], shared[1:].tolist()):
        assert common == next((i for i in range(length) if before[i] != after[i]), length)


@pytest.fixture()
def rows(prose):
    """Texts that share passages of 199, 200 and more bytes, within and across documents."""
    base, passage = [prose(seed, 150) for seed in range(30)], prose(99, 120)
    texts = [
        base[0],
        base[0],  # a copy
        base[1][:300] + passage + base[2],
        base[3] + passage,
        base[4] + passage[100:299],  # one byte short of a repeat
        base[5] + passage[100:300] + base[5][:50],
        base[6] + base[6],  # repeats itself
        base[7][:400] + "#" + base[7][401:],
        base[7],
        "=" * 1000,
        "ñandú " * 60,
        passage[:250] + "!" + passage[251:],
        None,
        "",
        "corto",
        *base[10:20],
    ]
    return list(enumerate(texts)) + [(None, base[0]), (3, base[3] + passage)]


@pytest.mark.parametrize("crowded", [1 << 18, 2])
def test_what_is_left_equals_a_count_of_all_strings(documents, rows, crowded):
    """With a low limit, the anchors found more than twice have their strings sorted one by one."""
    df = documents(rows).withColumns({"spans": F.lit(1), "text_id": F.lit("x"), "piece": F.lit(None)})
    assert result(df, crowded=crowded) == expected(rows)


def test_other_lengths(documents, rows):
    assert result(documents(rows), length=77) == expected(rows, 77)


def test_a_long_text(documents, prose):
    """Longer than is cut at a time, with a repeat across the cut."""
    text = prose(1, 330_000)
    assert len(text.encode()) > (1 << 20) + 500
    rows = [(1, text), (2, prose(2, 50) + text[(1 << 20) - 300 : (1 << 20) + 300])]
    (_, size, removed, spans, _), other = result(documents(rows))
    assert (removed, spans) == (600, 1) and size == len(text) and other[2:4] == (600, 1)


def test_no_documents(documents):
    assert result(documents([(1, None)]).filter("doc_id = 0")) == []
