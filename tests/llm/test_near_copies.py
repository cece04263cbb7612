"""The near-copy join against a comparison of all pairs."""

import itertools
import random
import re

import numpy as np

from almacen.llm import near_copies as operator
from almacen.llm.components import connected_components
from almacen.llm.near_copies import index_keys, near_copies, ngram_frequencies, ngram_set, one_of_each, similar


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_components(rows):
    sets = {i: shingles(text) for i, text in rows}
    name = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and name[a] != name[b]:
                name[a] = name[b] = min(name[a], name[b])
                changed = True
    return {i: (len(sets[i]), name[i]) for i in sets}


def test_matches_all_pairs(documents, prose, keyed):
    passage = prose("shared", 60)
    rows = [(i, prose(i, 80)) for i in range(10)]
    rows += [(100 + i, f"{prose(i, 40)} {passage} {prose(-i, 40)}") for i in range(40)]
    base = prose("base", 120).split()
    for i in range(45):  # near copies of one text, each with a few words changed
        words = list(base)
        for at in random.Random(i).sample(range(len(words)), i % 6):
            words[at] = f"changed{i}"
        rows.append((200 + i, " ".join(words)))
    rows += [(300, "one two"), (301, "ONE\ttwo"), (302, "one two three"), (303, ""), (304, None), (305, " \n "), (306, "A b c d e f g h"), (307, "a b c d e f g h i")]
    rows += [(400, f"{passage} {passage}"), (401, passage), (402, f"{passage} end")]
    assert keyed(near_copies(documents(rows)), "n_shingles", "component_id") == expected_components(rows)


def test_one_document_of_each_group_stays(documents, prose):
    rows = [(5, prose(1, 50)), (3, prose(1, 50)), (8, prose(2, 50)), (8, prose(2, 50)), (None, prose(1, 50)), (9, None)]
    kept = one_of_each(documents(rows)).toPandas()["doc_id"]
    assert sorted(kept.dropna()) == [3, 8, 9] and kept.isna().sum() == 1


def test_a_null_text_under_the_id_of_a_near_copy(documents, prose):
    rows = [(1, prose(1, 50)), (1, None), (2, prose(1, 50) + " y"), (3, prose(1, 50) + " z")]
    found = sorted(tuple(r)[:3] for r in near_copies(documents(rows)).collect())
    assert found == [(1, 0, 1), (1, 46, 1), (2, 47, 1), (3, 47, 1)]


def test_empty_table(documents):
    assert near_copies(documents([])).count() == 0


def test_similar_sets_share_a_key():
    """Any split into single, rare and frequent n-grams that both sets agree on keeps a common key."""
    r = np.random.default_rng(1)
    for _ in range(3000):
        size = int(r.integers(3, 40))
        common = r.integers(0, 2**63, size).astype(np.uint64)
        a, b = (np.sort(np.r_[common, r.integers(0, 2**63, int(r.integers(0, size // 3 + 1))).astype(np.uint64)]) for _ in range(2))
        if not similar(a, b) or np.array_equal(a, b):
            continue
        share = r.random()
        rank = {h: (2 if (int(h) * 7919 >> 5) % 1000 < 1000 * share else 1) for h in np.union1d(a, b).tolist()}
        for h in set(a.tolist()) ^ set(b.tolist()):
            rank[h] = int(r.integers(0, 3))
        keys = [set(index_keys(s, np.array([rank[h] for h in s.tolist()])).tolist()) for s in (a, b)]
        assert keys[0] & keys[1]


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 103), (101, 103)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100, 103: 100}


def test_fewer_words_than_an_ngram():
    assert len(ngram_set("a b")) == 1 and len(ngram_set("")) == 0
    assert not np.array_equal(ngram_set("a b"), ngram_set("b a"))


def test_single_ngrams_are_told_apart_whatever_the_table_holds(documents, prose, monkeypatch):
    """Texts without a copy need no keys, also when more n-grams are shared than a table has room to mark apart."""
    monkeypatch.setattr(operator, "MOST_BITS", 1 << 12)
    rows = [(i, prose(i // 2, 60)) for i in range(80)] + [(100 + i, prose(1000 + i, 60)) for i in range(20)]
    frequencies = ngram_frequencies(documents(rows), 8)
    ranks = [frequencies.ranks(ngram_set(text), 8) for _, text in rows]
    assert all(r.all() for r in ranks[:80])
    assert not any(len(index_keys(ngram_set(text), r)) for (_, text), r in zip(rows[80:], ranks[80:]))


def test_tables_grow_with_the_corpus():
    """Up to a hundred million shared n-grams each has as many bits as in a small corpus."""
    assert all(operator.bucket_bits(n, 200) * 200 >= 8 * n for n in (10**5, 10**7, 10**8))
