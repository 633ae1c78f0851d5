"""Fill-in-middle outputs against a plain version, and the way back to the text."""

from __future__ import annotations

import hashlib
import random
import re

from roastline.llm.fill_middle import fill_in_middle, fill_middle_report, output_digests

COLUMNS = "n", "form", "prefix_chars", "middle_chars"


def plain_version(key: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_rows() -> list[tuple[int | None, str | None]]:
    """Invented texts: odd rows, repeated rows and ids, marks within texts, and texts of many pieces."""
    rng = random.Random(5)
    texts = [None, "", "x", " ", "a<P>b", "<M", "é日😀 ß", "\u0000\n\t", "x" * 200_000, "é1" * 60_000, "ab " * 70_000]
    texts += ["".join(rng.choice("ab é日<>PSM1\n") for _ in range(rng.randint(0, 60))) for _ in range(300)]
    rows = list(enumerate(texts))
    return [*rows, *rows[5:12], *rows[5:12], (None, None), (None, "no id"), (None, "no id"), (None, "nor here"), (3, "another text")]


def order(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def test_outputs_and_digests_match_a_plain_version(spark):
    rows = made_up_rows()
    df = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, output string, n int")
    expected = [(k, *plain_version(k, t)) for k, t in rows]
    assert order([tuple(r) for r in fill_in_middle(df).collect()]) == order(expected)
    digests = [(*x[:5], sha(x[5]), sha(t or "")) for x, (_, t) in zip(expected, rows)]
    assert order([tuple(r) for r in output_digests(df).collect()]) == order(digests)
    assert {x[2] for x in expected} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle(empty).count() == output_digests(empty).count() == 0


def test_restoring_needs_no_second_shuffle(spark):
    lineage = output_digests(spark.createDataFrame([(1, "a b")], "doc_id long, text string")).rdd.toDebugString().decode()
    assert lineage.count("PairwiseRDD") == 1


def test_report_covers_every_document(spark, sf0001):
    found = {r["doc_id"]: r for r in fill_middle_report(spark, sf0001).collect()}
    for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect():
        *facts, output = plain_version(r["doc_id"], r["text"])
        row = found.pop(r["doc_id"])
        assert [row[c] for c in COLUMNS] == facts
        assert (row["output_sha256"], row["restored_sha256"]) == (sha(output), sha(r["text"] or ""))
    assert not found
