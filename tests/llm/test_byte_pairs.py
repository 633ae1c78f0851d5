"""The tree encoder against the tokenizer library, and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from roastline.llm.byte_pairs import RANKS, SPLIT, PairEncoder, encode_texts, read_vocabulary, token_report


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))


@pytest.fixture(scope="module")
def library(ranks):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("library", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def test_long_pieces_match_the_library(ranks, library):
    rng, encoder = random.Random(2), PairEncoder(ranks)
    for alphabet in ("a", "ab", "theinon", "aé日ß", "=-", "0123"):
        for n in (1, 63, 64, 65, 130, 700, 5000):
            text = "".join(rng.choice(alphabet) for _ in range(n))
            assert encoder.encode(text.encode()) == library._encode_single_piece(text)


def test_join_is_associative(ranks):
    rng, encoder = random.Random(3), PairEncoder(ranks)
    for _ in range(300):
        a, b, c = (encoder.encode("".join(rng.choice("internationalization") for _ in range(rng.randint(0, 40))).encode()) for _ in range(3))
        assert encoder.join(encoder.join(a, b), c) == encoder.join(a, encoder.join(b, c))


def test_common_words_are_joined_from_parts(ranks, library):
    encoder, joined = PairEncoder(ranks), []
    join = encoder.join
    encoder.join = lambda left, right: joined.append(1) or join(left, right)
    for word in (" the", " house", " international", "überall"):
        before = len(joined)
        assert np.frombuffer(encoder[word], "<u4").tolist() == library._encode_single_piece(word)
        assert (len(joined) > before) == (len(word.encode()) > 6)


def test_odd_rows(spark, ranks, library):
    texts = [None, "", " ", "\n\n  x", "I'll say <|endoftext|>", "x" * 300_000, "é" * 999, "\u0000  a", "same", "same"]
    df = spark.createDataFrame([(1, t, "old") for t in texts], "doc_id long, text string, ids string")
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in encode_texts(df, ranks).collect()] == [library.encode_ordinary(t or "") for t in texts]
    assert encode_texts(df.limit(0), ranks).count() == 0
    more = df.selectExpr("array(doc_id) AS `a.b`", "text", "1 AS decoded", "2 AS data", "struct(doc_id, text) AS c0")
    out = encode_texts(more, ranks, decode=True)
    assert out.columns == ["a.b", "data", "c0", "ids", "decoded"]
    assert [(r["a.b"], r["data"], r["c0"]["text"], r["decoded"].decode()) for r in out.collect()] == [([1], 2, t, t or "") for t in texts]


def test_report_matches_the_library(spark, sf0001, library):
    out = {r["doc_id"]: r for r in token_report(spark, sf0001).collect()}
    for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect():
        ids = np.array(library.encode_ordinary(r["text"] or ""), dtype="<u4")
        found = out.pop(r["doc_id"])
        assert (found["n_tokens"], found["ids_sha256"]) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert found["decoded_sha256"] == hashlib.sha256((r["text"] or "").encode()).hexdigest()
    assert not out
