"""The secret scan against a plain version in Python. All credentials here are made up."""

from __future__ import annotations

import hashlib
import random
import re

from roastline.llm.secret_scan import find_secrets, secret_report

ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]+")


def named_spans(text: str | None) -> list[tuple[int, int, str, int]]:
    """Start, rank, kind and end of the spans of the three named kinds."""
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in HEX.finditer(text) if len(m[0]) >= 32]
    return sorted(found)


def joined(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)


def test_named_spans_match_a_plain_version(spark):
    rng = random.Random(9)
    parts = ["token", "SECRET", "api_key", "apikey", "Passwd", "=", ": ", " ", "'", '"', "abc", "é😀", "12345678", "AKIA", "AKIAABCDEFGH12", "ZZ", "0123456789abcdef" * 2, "ſecret", "\n", "x=", "\u0000"]
    texts = [None, "", "token: secret: abcdefghijk", "token=" * 3000 + "x", "AKIA" * 5000, "f" * 100_000]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 25))) for _ in range(400)]
    rows = [(i, t, None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS spans", "2 AS owner")
    found = {r["doc_id"]: [(s["start"], s["rank"], s["kind"], s["end"]) for s in r["secrets"] if s["kind"] != "random"] for r in find_secrets(df).collect()}
    assert [found[i] for i in range(len(texts))] == [named_spans(t) for t in texts]


def test_owners_tell_examples_from_live_secrets(spark):
    example, live, own = "aB3" * 8, "Zx9" * 8, "q7W" * 8
    rows = [(i, f"put {example} here", f"owner{i % 3}") for i in range(9)]
    rows += [(i, f"é {live}", "owner1") for i in range(9, 20)]
    rows += [(20, f"password={example} {live} {own}", "owner2"), (21, own, None), (21, own, None), (None, own, None), (None, None, None)]
    out = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(out) == len(rows)
    by_id = {r["doc_id"]: [(s["kind"], s["start"], s["documents"], s["owners"], s["copied"]) for s in r["secrets"]] for r in out if r["doc_id"] is not None}
    assert by_id[0] == [] and by_id[9] == [("random", 2, 12, 2, False)]
    assert by_id[20] == [("assign", 0, 10, 3, True), ("random", 34, 12, 2, False)]
    assert by_id[21] == []  # three owners: owner2, document 21 and the one without an id


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "token=abcdefgh", "a")] * 3 + [(1, "token=abcdefgh and more", "a")]
    out = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert [[(s["documents"], s["owners"]) for s in r["secrets"]] for r in out] == [[(1, 1)]] * 4
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_plan_has_no_python(spark, sf0001):
    assert not re.search("Python|Arrow|Pandas", secret_report(spark, sf0001)._jdf.queryExecution().toString())


def test_report_covers_every_document(spark, sf001):
    found = {r["doc_id"]: r for r in secret_report(spark, sf001).collect()}
    seen = 0
    for r in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        spans, row = named_spans(r["text"]), found.pop(r["doc_id"])
        seen += len(spans)
        assert [row[f"n_{kind}"] for kind in ("assign", "access", "hex")] == [sum(s[2] == kind for s in spans) for kind in ("assign", "access", "hex")]
        assert row["base_sha256"] == hashlib.sha256(joined(spans).encode()).hexdigest()
        assert set(joined(spans).split(",")) - {""} <= set(row["spans"].split(","))
    assert seen and not found
