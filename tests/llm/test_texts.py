"""Operators that read each text: tokens, licenses, fingerprints, archive records, model scores."""

import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from almacen.llm import bpe, fingerprint, language_model, licenses, warc
from almacen.llm.attention import CLASSES, READ, SCORED, Attention

ODD_TEXTS = [
    None,
    "",
    " ",
    "Hello  world\n\n I'll go, they've 1234½ left\t\tnow ",
    "<|endoftext|> twice <|endoftext|><|endoftext|>",
    "café 中文 \U0001f600‍ naïve　x\x85y\x1cz",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa",
    "word " * 5000,
    "word " * 5000,
]


def test_tokens_match_the_tokenizers_library(documents, keyed):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = keyed(bpe.token_digests(documents(list(enumerate(ODD_TEXTS)))), "n_tokens", "ids_sha256", "decoded_sha256")
    for i, text in enumerate(ODD_TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert found[i] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())


def test_license_report(documents, keyed):
    rows = [
        (1, "Released under the MIT License. The mit-license!"),
        (2, "Licensed under the Apache License, Version 2.0."),
        (3, "GNU General Public License; mit, license mit"),
        (4, "Licensed under CC BY-NC 4.0."),
        (5, "Licensed under CC BY 3.0, or a public general license"),
        (6, None),
        (7, "license " * 3000 + "mit"),
        (8, "permission is hereby granted free of charge to every person obtaining a copy of this software"),
    ]
    found = keyed(licenses.license_report(documents(rows)), "n_words", "n_base", "base_labels", "labels", "score")
    assert found[1] == (8, 2, "mit", "mit", 1.0)
    assert found[2] == (8, 1, "apache", "apache", 1.0)
    assert found[3] == (7, 2, "gpl,mit", "gpl,mit", 1.0)
    assert found[4] == (7, 0, "", "cc-by-nc", 1.0)
    assert found[5][1:] == (0, "", "", 0.0) and found[6] == (0, 0, "", "", 0.0) and found[7][1] == 0
    assert found[8][2:4] == ("", "mit") and 0.9 <= found[8][4] < 1
    assert licenses.license_report(documents([])).count() == 0


def test_every_matching_block_is_found():
    """Against every block of a text, for words of every frequency order."""
    wanted = licenses.templates([("a b", "x")], [("a b c d e f g h i j", "y"), ("a a k", "z")], 0.7)
    words = [bytes([c]) for c in np.random.default_rng(3).choice(list(b"abcdefghijkz"), 400)]
    expected = set()
    for i, t in enumerate(wanted):
        for start in range(len(words) - len(t.words) + 1):
            block = words[start : start + len(t.words)]
            held = len(set(block) & set(t.words)) / len(set(t.words))
            if held >= t.share and (not t.exact or tuple(block) == t.words):
                expected.add((i, start, held))
    for frequency in ({}, {b"a": 5, b"k": 9}, {bytes([c]): 200 - c for c in b"abcdefghijk"}):
        assert set(licenses.BlockIndex(wanted, frequency).find(words)) == expected


def test_fingerprints_of_edits(documents, prose):
    texts = {7: prose(1, 400), 2: prose(2, 300), 11: None, 4: "ab", 30: prose(1, 400), 9: "\U0001f600" * 9, 12: "x" * 50_000}
    rows = fingerprint.compare_edits(documents(list(texts.items()))).toPandas().set_index("doc_id")
    order = sorted(texts)
    for i, following in zip(order, order[1:] + order[:1]):
        text, after = texts[i] or "", texts[following] or ""
        moved = len(text) // 4
        edited = text[: len(text) - moved] + after[:moved]
        assert rows.loc[i, "n_chars"] == len(text) and rows.loc[i, "edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        alone = fingerprint.smallest_hashes
        ends = []
        fingerprint.cut_phrases(edited, set(), "", ends, 0)
        assert rows.loc[i, "edited_fingerprint"] == fingerprint._text_form(alone(edited, ends))
    assert rows.loc[7, "fingerprint"] == rows.loc[30, "fingerprint"]
    assert rows.loc[7, "near_edited"] > 0.4 > rows.loc[12, "near_next"]
    one = fingerprint.compare_edits(documents([(1, "alone here")])).first()
    assert one["near_next"] == 1.0
    assert fingerprint.compare_edits(documents([])).count() == 0


def test_archive_records(spark):
    # Made-up responses for this test.
    page = "<html><head><title>A &amp; B</title><style>p{}</style></head><body><script>var t='</p>'</script><p>One<br>two &lt;3</p><!-- no --></body></html>"
    rows = [("<urn:uuid:1>", "http://x.example/", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: test", page, "sha1:ABC"), ("<urn:uuid:2>", None, None, None, None, None)]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, date string, http_headers string, payload string, payload_digest string")
    found = {(r["refers_to"], r["warc_type"]): r for r in warc.derive_records(responses).collect()}
    assert len(found) == 4
    text, about = found["<urn:uuid:1>", "conversion"], found["<urn:uuid:1>", "metadata"]
    assert text["block"] == "One\ntwo <3" and text["content_length"] == len(text["block"].encode())
    assert "title: A & B\r\n" in about["block"] and "http-server: test\r\n" in about["block"] and "source-digest: sha1:ABC\r\n" in about["block"]
    assert "WARC-Refers-To: <urn:uuid:1>\r\n" in text["header"] and text["source_digest"] == "sha1:ABC"
    assert found["<urn:uuid:2>", "conversion"]["block"] == "" and "WARC-Target-URI" not in found["<urn:uuid:2>", "metadata"]["header"]
    assert warc.derive_records(responses.limit(0)).count() == 0


def test_page_text_after_a_head_left_open():
    # Made-up pages for this test.
    head = "<html><head><meta charset=utf-8><title>A <b> title</title><script>var t='</head>'</script><link rel=icon>"
    for body in ("<body class=x><p>One</p>two", "<p>One</p>two", "\nOne<br>two", "</head><body>One<p>two", "<body>One<pre>two</head></pre>"):
        assert warc.plain_text(head + body) == "One\ntwo"
    assert warc.plain_text("<head><title>Not closed<p>One") == "One"
    assert warc.plain_text("<header>One</header>two") == "One\ntwo"


def test_page_text_with_quoted_values_and_without_a_head():
    # Made-up pages for this test.
    assert warc.plain_text("<p title='a>b'>hi<img alt = \"x > <y>\">there") == "hithere"
    assert warc.plain_text("<p title=don't>hi</p>it's") == "hi\nit's"
    assert warc.plain_text("<p title='open>hi</p>there") == "hi\nthere"
    assert warc.plain_text("<!doctype html><title lang='a>b'>Shop & co</title><meta charset=utf-8><p>One") == "One"
    assert warc.plain_text("<html><title>Shop</title><body data-x='>'>One") == "One"
    assert warc.plain_text("1 < 2 and 3 > 2") == "1 < 2 and 3 > 2"


def test_model_scores(documents, prose):
    rows = [(i, prose(i, 60)) for i in range(60)] + [(100, None), (101, ""), (102, "Unseen WORDS here"), (103, prose(1, 3000))]
    out_of_training = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    found = language_model.score_documents(documents(rows), out_of_training).toPandas().set_index("doc_id")
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()) + [None] for i, text in rows}
    count = collections.Counter(t for i in tokens if zlib.crc32(str(i).encode()) % 10 for t in tokens[i])
    total = sum(count.values())
    for i, own in tokens.items():
        base = sum(math.log10((count[t] + 0.1) / (total + 0.1 * (len(count) + 1))) for t in own)
        assert found.loc[i, "base_score"] == pytest.approx(base)
        assert tuple(found.loc[i, ["n_tokens", "n_known", "train_tokens"]]) == (len(own), sum(count[t] > 0 for t in own), total)
    assert (found["score"] < 0).all()
    assert language_model.score_documents(documents([]), out_of_training).count() == 0


def test_model_reads_every_text_once(spark, documents, prose):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def text(value):
        read.add(1)
        return value

    rows = documents([(i, prose(i, 30)) for i in range(40)]).withColumn("text", text("text"))
    assert language_model.score_documents(rows, F.col("doc_id") % 10 == 0).count() == 40
    assert read.value == 40


def test_model_learns_from_short_texts(documents):
    """Made-up texts of one sentence each, too short to fill a window."""
    sentences = ["red apples fall far", "the old man sleeps", "we went home early"]
    rows = [(i, sentences[i % 3]) for i in range(12_000)]
    found = language_model.score_documents(documents(rows).coalesce(1), F.col("doc_id") % 10 == 0).toPandas()
    tried = found[found["held_out"]]
    assert tried["score"].sum() > tried["base_score"].sum()


def test_model_probabilities_sum_to_one():
    network = Attention(np.arange(5), 10)
    read = np.random.default_rng(0).integers(0, 10, (1, READ))
    every = [network.class_log10(read, np.full((1, SCORED), c)) for c in range(CLASSES)]
    assert np.allclose(sum(10.0**x for x in every), 1, atol=1e-4)


def test_gradients_match_small_steps():
    r = np.random.default_rng(1)
    network = Attention(np.arange(30), 40)
    network.weights = weights = r.normal(0, 0.5, network.weights.shape)
    read, target, real = r.integers(0, 40, (3, READ)), r.integers(0, CLASSES, (3, SCORED)), r.random((3, SCORED)) < 0.8
    used, gradient = network.gradients(network.row[read], target, real)
    step = r.normal(0, 1e-4, weights.shape)
    loss = []
    for network.weights in (weights - step, weights + step):
        loss.append(-network.class_log10(read, target)[real].mean() * math.log(10))
    assert len(set(used)) == len(used)
    assert loss[1] - loss[0] == pytest.approx(2 * (gradient * step[used]).sum(), rel=1e-3)
