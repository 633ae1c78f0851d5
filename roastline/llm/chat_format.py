"""Chat records of different layouts, brought to one form and written with a training template.

A record is JSON. The paths of its fields, hashed, are the fingerprint of its layout, and
the fingerprint selects a declarative mapping from fields to turns. Fields that no layout
knows do not count. Formatted conversations mark where turns begin and end; the marks
are escaped inside texts, so that no text can imitate them and every conversation can be
read back exactly. A loss mask covers what the assistant says.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastline.functions.shipping import ship_package

Turns = list[dict[str, str]]


@dataclass(frozen=True)
class Messages:
    """A list of messages with a field for the speaker and one for the text."""

    name: str
    items: str
    role: str
    text: str

    def fingerprints(self) -> list[int]:
        inside = [f"{self.items}[].{self.role}", f"{self.items}[].{self.text}"]
        return [fingerprint({self.items, f"{self.items}[]", *inside}), fingerprint({self.items})]

    def turns(self, record: dict) -> Turns:
        found = [(_text(m.get(self.role)), _text(m.get(self.text))) for m in record[self.items] or []]
        return [{"role": ROLES.get(role.lower(), role), "text": text} for role, text in found]


@dataclass(frozen=True)
class Fields:
    """One field per turn. Optional ones may be missing; those of one role are joined by an empty line."""

    name: str
    required: tuple[tuple[str, str], ...]
    optional: tuple[tuple[str, str], ...] = ()
    order: tuple[str, ...] = ("system", "user", "assistant")

    def fingerprints(self) -> list[int]:
        names = [path for _, path in self.required]
        spare = [path for _, path in self.optional]
        return [fingerprint({*names, *more}) for n in range(len(spare) + 1) for more in combinations(spare, n)]

    def turns(self, record: dict) -> Turns:
        out = []
        for role in self.order:
            found = [_text(record[path]) for who, path in self.required if who == role]
            found += [x for who, path in self.optional if who == role and (x := _text(record.get(path)))]
            if found:
                out.append({"role": role, "text": "\n\n".join(found)})
        return out


def _text(value: object) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


#: Names that data sets use for the same speaker.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

LAYOUTS = (
    Messages("messages", "messages", "role", "content"),
    Messages("conversations", "conversations", "from", "value"),
    Messages("turns", "turns", "role", "text"),
    Fields("prompt", (("user", "prompt"), ("assistant", "completion"))),
    Fields("response", (("user", "prompt"), ("assistant", "response")), (("system", "system"),)),
    Fields("instruction", (("user", "instruction"), ("assistant", "output")), (("user", "input"), ("system", "system"))),
    Fields("question", (("user", "question"), ("assistant", "answer")), (("system", "context"),)),
)


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """Paths of all nested fields; items of a list share one."""
    if isinstance(value, dict):
        for key, inside in value.items():
            yield (below := f"{path}.{key}" if path else key)
            yield from field_paths(inside, below)
    elif isinstance(value, list):
        for inside in value:
            yield f"{path}[]"
            yield from field_paths(inside, f"{path}[]")


def fingerprint(paths: set[str]) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(sorted(paths)))


def _known_paths() -> set[str]:
    out: set[str] = set()
    for layout in LAYOUTS:
        if isinstance(layout, Messages):
            out |= {layout.items, f"{layout.items}[]", f"{layout.items}[].{layout.role}", f"{layout.items}[].{layout.text}"}
        else:
            out |= {path for _, path in layout.required + layout.optional}
    return out


_KNOWN = _known_paths()
_BY_FINGERPRINT = {f: layout for layout in LAYOUTS for f in layout.fingerprints()}


def canonical(record: str | None) -> tuple[str | None, Turns]:
    """Name of the layout and turns of a record; None and no turns if it is no JSON object of a known layout."""
    try:
        value = json.loads(record or "")
        layout = _BY_FINGERPRINT.get(fingerprint(_KNOWN.intersection(field_paths(value))))
        return (layout.name, layout.turns(value)) if layout else (None, [])
    except (ValueError, AttributeError, TypeError):
        return None, []


def _canonical(records: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([canonical(r) for r in records], columns=["layout", "turns"])


#: Strings with a meaning for training; no text may contain them.
MARKS = ("<s>", "</s>", "[INST]", "[/INST]")
_MARK_START = r"([<\[])(?=/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Double backslashes, and part each mark after its first character by one."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _MARK_START, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(turns: Column) -> Column:
    """``<s>`` and, for each turn, ``[INST]role[/INST]text</s>``."""
    turn = lambda t: F.concat(F.lit("[INST]"), escape(t["role"]), F.lit("[/INST]"), escape(t["text"]), F.lit("</s>"))
    return F.concat(F.lit("<s>"), F.array_join(F.transform(turns, turn), ""))


def read_turns(formatted: Column) -> Column:
    """Turns of a formatted conversation: ``role``, ``text``, and ``start`` and ``length`` of the escaped text in it."""
    parts = F.filter(F.split(F.substring(formatted, 4, 2**31 - 1), "</s>"), lambda x: x != "")
    step = lambda s, x: F.struct(
        (s["at"] + F.length(x) + 4).alias("at"),
        F.concat(s["turns"], F.array(F.struct(
            F.substring_index(F.substring(x, 7, 2**31 - 1), "[/INST]", 1).alias("role"),
            (s["at"] + F.instr(x, "[/INST]") + 6).alias("start"),
            (F.length(x) - F.instr(x, "[/INST]") - 6).alias("length"),
        ))).alias("turns"),
    )
    start = F.struct(F.lit(3).alias("at"), F.array().cast("array<struct<role string, start int, length int>>").alias("turns"))
    found = F.aggregate(parts, start, step, lambda s: s["turns"])
    return F.transform(found, lambda t: F.struct(unescape(t["role"]).alias("role"), unescape(formatted.substr(t["start"] + 1, t["length"])).alias("text"), t["start"].alias("start"), t["length"].alias("length")))


def format_records(records: DataFrame, record_column: str = "record") -> DataFrame:
    """Add ``layout``, ``formatted`` and ``loss_mask`` to every row, replacing columns of these names.

    ``loss_mask`` lists the stretches (``start``, ``length`` in characters) of what the
    assistant says. A null text is empty. Records that are null, broken or of no known
    layout have a null layout and a conversation without turns.
    """
    ship_package(records.sparkSession)
    read = F.pandas_udf(_canonical, "layout string, turns array<struct<role string, text string>>").asNondeterministic()
    found = records.withColumn("formatted", read(F.col(record_column).cast("string")))
    found = found.withColumn("layout", F.col("formatted.layout")).withColumn("formatted", format_turns(F.col("formatted.turns")))
    said = F.filter(read_turns(F.col("formatted")), lambda t: t["role"] == "assistant")
    return found.withColumn("loss_mask", F.transform(said, lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))))


def formatted_report(records: DataFrame) -> DataFrame:
    """What can be read back from the formatted form of each record (``conv_id``, ``record``)."""
    found = format_records(records)
    text = F.col("formatted")
    masked = F.array_join(F.transform("loss_mask", lambda m: unescape(text.substr(m["start"] + 1, m["length"]))), "")
    found = found.withColumn("turns", read_turns(text)).withColumn("said", masked)
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("said").cast("long").alias("loss_chars"), F.sha2(F.col("said").cast("binary"), 256).alias("loss_sha256"), F.length(text).cast("long").alias("formatted_chars"),
    )
