"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

from roastline.llm.spelling import count_words, near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def all_pairs(counts: dict[str, int]) -> list[tuple]:
    counts = {w: n for w, n in counts.items() if n >= 3}
    forms, rows = {}, {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit(word, other))
        found = near and -near[0][0] >= 2 * n
        forms[word] = near[0][1] if found else None
        rows[word] = (n, len(near), -near[0][0] if found else None)
    out = []
    for word, (n, n_near, form_n) in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.append((word, forms[word], root, n, n_near, form_n))
    return sorted(out)


def test_matches_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    words = {"a", "b", "ab", "ba", "x" * 3000, "x" * 3001, "x" * 2999 + "y"} | {"".join(rng.choice("abß÷") for _ in range(rng.randint(1, 9))) for _ in range(900)}
    counts = {w: rng.choice((1, 3, 3, 4, 6, 7, 12, 30, 100, 1000)) for w in words}
    rows = [(w, n - 1, 1) for w, n in counts.items()] + [(w, 1, 2) for w in counts] + [(None, 9, 0), ("", 9, 0), ("ab", None, 0)]
    found = spelling_variants(spark.createDataFrame(rows, "word string, n long, form int"))
    assert sorted(tuple(r) for r in found.collect()) == all_pairs(counts)
    pairs = near_words(spark.createDataFrame(list(counts.items()), "word string, n long")).select("word", "near").collect()
    assert len(pairs) == len(set(pairs))


def test_words_of_texts(spark):
    texts = [None, "", "Über-ÜBER übers", "don't STOP Stop 3stops", "\u0000été—Été"]
    found = count_words(spark.createDataFrame([(t,) for t in texts], "text string"), letters=3).collect()
    expected = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) >= 3)
    assert {r["word"]: r["n"] for r in found} == expected and len(found) == len(expected)


def test_empty_table(spark):
    assert spelling_variants(count_words(spark.createDataFrame([], "text string"))).count() == 0
