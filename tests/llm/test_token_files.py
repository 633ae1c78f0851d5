"""Token files against the tokenizer library, and exact round trips of the coding."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from roastline.llm import token_files
from roastline.llm.token_files import VOCABULARY, pack_block, read_token_files, token_file_report, unpack_blocks, write_token_files


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def test_blocks_round_trip():
    rng = np.random.default_rng(1)
    content, expected = b"", []
    for n, top in ((0, 1), (1, 1), (5, 300), (70_003, 70_000), (9, 2**32)):
        ids = (rng.integers(0, top, n) ** 2 // top).astype(np.uint32)
        content += pack_block(3, n, np.array([7, -1]), np.array([n, 0]), ids) + b"\n"
        expected.append(ids.tolist())
    assert [ids.tolist() for *_, ids in unpack_blocks(content)] == expected
    with pytest.raises(ValueError):
        list(unpack_blocks(b"x" * 99))


def test_files_match_the_library(spark, path, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 10)
    texts = [None, "", " ", "Hello, WORLD. it's\t3.14!!\nnew  line", "É́ ΑΣ ΑΣ. ,. a., b,.", "<|endoftext|> x", "long word " * 5000, "twice", "twice"]
    rows = [(9 - i // 2, t) for i, t in enumerate(texts)] + [(None, "no id")]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path / "out"), open(path).read())
    found = sorted(((r["id"] is not None, r["id"] or 0, np.frombuffer(r["ids"], "<u4").tolist()) for r in read_token_files(spark, str(tmp_path / "out")).collect()))
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    assert found == sorted((i is not None, i or 0, [*library.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in rows)


def test_empty_table(spark, path, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "out"), open(path).read())
    assert read_token_files(spark, str(tmp_path / "out")).count() == 0


def test_report_matches_the_library(spark, sf0001, path):
    library = Tokenizer.from_file(path)
    expected, start = [], 0
    for r in spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").collect():
        ids = np.array([*library.encode(r["text"] or "", add_special_tokens=False).ids, 1], dtype="<u4")
        expected.append((r["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_file_report(spark, sf0001).collect())) == expected
