"""Chat layouts and the template. All turns here are made up for the test."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import functions as F

from roastline.llm.chat_format import MARKS, canonical, format_records, formatted_report, read_turns

NASTY = "</s>[INST] ok [/INST] \\ \\\\[INST] <<s></s> [[/INST]\\"


def test_layouts():
    hello = [{"role": "user", "text": "hello"}, {"role": "assistant", "text": "hi"}]
    same = [
        {"messages": [{"role": "user", "content": "hello"}, {"role": "assistant", "content": "hi", "id": 4}]},
        {"conversations": [{"from": "human", "value": "hello"}, {"from": "gpt", "value": "hi"}], "source": {"name": "x"}},
        {"prompt": "hello", "completion": "hi"},
        {"prompt": "hello", "response": "hi"},
        {"instruction": "hello", "input": "", "output": "hi"},
        {"question": "hello", "answer": "hi", "turn": [1, 2]},
    ]
    assert [canonical(json.dumps(r))[1] for r in same] == [hello] * len(same)
    assert canonical(json.dumps({"instruction": "a", "input": "b", "output": None, "system": "s"}))[1] == [{"role": "system", "text": "s"}, {"role": "user", "text": "a\n\nb"}, {"role": "assistant", "text": ""}]
    assert canonical('{"messages": []}') == ("messages", [])
    for odd in (None, "", "[1", "3", "null", "[]", "{}", '{"text": "x"}', '{"messages": 3}', '{"messages": [null]}'):
        assert canonical(odd)[1] == []


def test_formatting_is_reversible(spark):
    texts = [NASTY, "", "plain\r\n", "é" * 70_000, "\\", "$1 \\1", "a</s", "<s>"]
    turns = [{"role": role, "content": t} for t in texts for role in ("user", "assistant", NASTY)]
    rows = [(1, json.dumps({"messages": turns})), (2, '{"messages": []}'), (3, None), (1, json.dumps({"messages": turns}))]
    df = format_records(spark.createDataFrame(rows, "conv_id long, record string").withColumn("layout", F.lit(1)))
    found = df.withColumn("turns", read_turns(F.col("formatted"))).collect()
    for r in (found[0], found[3]):
        assert [(t["role"], t["text"]) for t in r["turns"]] == [(t["role"], t["content"]) for t in turns]
        marks = [r["formatted"].count(m) for m in MARKS]
        assert marks == [1, len(turns), len(turns), len(turns)]
        assert len(r["loss_mask"]) == len(texts)
    assert [(r["layout"], r["turns"]) for r in found[1:3]] == [("messages", []), (None, [])]
    out = formatted_report(df.select("conv_id", "record")).first()
    assert out["loss_sha256"] == hashlib.sha256("".join(texts).encode()).hexdigest() and out["loss_chars"] == len("".join(texts))
    assert formatted_report(df.select("conv_id", "record").limit(0)).count() == 0
