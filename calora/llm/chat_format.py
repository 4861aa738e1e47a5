"""Conversations of any known layout as one training string each, with a loss mask.

A layout is recognised by the fingerprint of its nested field paths, which
selects a declarative mapping to canonical turns (role, text). A table may
unite several layouts; each row is read by those whose columns it fills.
Columns that no layout knows are ignored.

In the output every turn reads ``<s>ROLE\\nTEXT</s>``. ROLE is URL-encoded. In
TEXT every control string gets a backslash after its first character, and one
that already has backslashes there gets one more, so the texts are recovered
exactly and never contain a control string.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Turns of one conversation that are first gathered together.
TURN_BLOCK = 256

_TURNS = "array<struct<role:string,text:string>>"
_CONTROL = r"(?:/?s>|/?INST\])"
_ROLES = "CASE {0} WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE {0} END"


@dataclass(frozen=True)
class Layout:
    """Field paths of a layout, and SQL for its turns as an array of (role, text)."""

    paths: tuple[str, ...]
    turns: str

    @property
    def roots(self) -> set[str]:
        return {p.split(".")[0].removesuffix("[]") for p in self.paths}


LAYOUTS = (
    Layout(("turn", "role", "text"), "array(struct(role, text))"),
    Layout(("messages[].role", "messages[].content"), "transform(messages, m -> struct(m.role AS role, m.content AS text))"),
    Layout(
        ("conversations[].from", "conversations[].value"),
        f"transform(conversations, m -> struct({_ROLES.format('m.from')} AS role, m.value AS text))",
    ),
    Layout(
        ("instruction", "input", "output"),
        "array(struct('user' AS role, concat_ws('\\n\\n', instruction, nullif(input, '')) AS text), struct('assistant' AS role, output AS text))",
    ),
    Layout(("prompt", "response"), "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, response AS text))"),
    Layout(("prompt", "completion"), "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, completion AS text))"),
)


def field_paths(kind: T.DataType, prefix: str = "") -> list[str]:
    """Paths of all leaves of a type; ``[]`` marks an array's elements."""
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)]
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    return [prefix]


def fingerprint(paths) -> str:
    """Hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()


_BY_FINGERPRINT = {fingerprint(layout.paths): layout for layout in LAYOUTS}


def layouts_of(schema: T.StructType) -> list[Layout]:
    """The layouts whose fingerprints the schema has under their top-level columns.

    Those with the most paths come first, then the first listed. A schema of
    no known layout raises ValueError.
    """
    found = []
    for layout in LAYOUTS:
        own = T.StructType([f for f in schema.fields if f.name in layout.roots])
        if match := _BY_FINGERPRINT.get(fingerprint(field_paths(own))):
            found.append(match)
    if not found:
        raise ValueError(f"no known conversation layout has the fields {', '.join(field_paths(schema))}")
    return sorted(found, key=lambda layout: -len(layout.paths))


def _filled(names: set[str]) -> Column:
    return reduce(or_, (F.col(name).isNotNull() for name in sorted(names)))


def _said(layouts: list[Layout]) -> Column:
    """A row's turns by every layout that has text in a column of its own.

    Equal conversations in two layouts count once. A row with text only in
    shared columns, or none, is read by the first layout with any value.
    """
    turns = [F.expr(layout.turns).cast(_TURNS) for layout in layouts]
    if len(layouts) == 1:
        return turns[0]
    own = [
        _filled(layout.roots - {"turn", "role"} - {name for other in layouts if other is not layout for name in other.roots})
        for layout in layouts
    ]
    every = F.filter(F.array(*(F.when(has, said) for has, said in zip(own, turns))), lambda said: said.isNotNull())
    first = F.coalesce(*(F.when(_filled(layout.roots), said) for layout, said in zip(layouts, turns)), turns[0])
    return F.when(reduce(or_, own), F.flatten(F.array_distinct(every))).otherwise(first)


def canonical_turns(records: DataFrame, id_column: str) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` of every turn; NULL roles and texts become empty."""
    layouts = layouts_of(records.schema)
    others = [layout for layout in layouts if "turn" not in layout.roots]
    numbered = F.lit(len(others) < len(layouts))
    if others and len(others) < len(layouts):
        numbered = F.col("text").isNotNull() | ~reduce(or_, (_filled(layout.roots) for layout in others))
    turns = records.select(
        F.col(id_column).alias("conv_id"),
        (F.col("turn").cast("long") if len(others) < len(layouts) else F.lit(None).cast("long")).alias("given"),
        numbered.alias("numbered"),
        F.posexplode(_said(layouts)).alias("place", "said"),
    )
    return turns.select(
        "conv_id",
        F.when(F.col("numbered"), F.col("given") + F.col("place")).otherwise(F.col("place").cast("long")).alias("turn"),
        F.coalesce("said.role", F.lit("")).alias("role"),
        F.coalesce("said.text", F.lit("")).alias("text"),
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*{_CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*{_CONTROL})", "$1$2")


def format_conversations(records: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` lists the assistant texts, each as the number of its turn in
    ``formatted`` (from 0), the place of its first character within that turn
    (from 1) and its length. Turns are ordered by turn, role and text; NULL
    turns come first, repeated rows stay repeated, and rows without an id form
    one conversation. An empty table gives no rows.
    """
    turns = canonical_turns(records, id_column)
    said = turns.select(
        "conv_id",
        F.floor(F.col("turn") / TURN_BLOCK).alias("block"),
        F.struct(
            "turn",
            "role",
            "text",
            F.concat(F.lit("<s>"), F.url_encode("role"), F.lit("\n")).alias("head"),
            escape(F.col("text")).alias("body"),
        ).alias("said"),
    )
    blocks = said.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list("said")).alias("said"))
    whole = blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "said"))).alias("blocks"))
    whole = whole.select("conv_id", F.flatten("blocks.said").alias("said"))
    spans = F.transform(
        "said",
        lambda s, i: F.struct(
            i.alias("turn"), (F.length(s["head"]) + 1).alias("start"), F.length(s["body"]).alias("length"), s["role"].alias("role")
        ),
    )
    spans = F.transform(F.filter(spans, lambda s: s["role"] == "assistant"), lambda s: s.dropFields("role"))
    return whole.select(
        "conv_id",
        F.concat_ws("", F.transform("said", lambda s: F.concat(s["head"], s["body"], F.lit("</s>")))).alias("formatted"),
        spans.alias("loss_spans"),
    )


def read_turns(formatted: DataFrame) -> DataFrame:
    """Add what the formatted strings say: ``turns`` (role, text) and ``loss_texts``, both unescaped."""
    parts = formatted.withColumn("parts", F.split("formatted", "</s>", -1))
    parts = parts.withColumn("parts", F.slice("parts", 1, F.size("parts") - 1))

    def turn(part: Column) -> Column:
        return F.struct(
            F.url_decode(F.substring_index(F.substr(part, F.lit(4)), "\n", 1)).alias("role"),
            unescape(F.substr(part, F.instr(part, "\n") + 1)).alias("text"),
        )

    def under_mask(span: Column) -> Column:
        return unescape(F.substr(F.get("parts", span["turn"]), span["start"], span["length"]))

    return parts.withColumns({"turns": F.transform("parts", turn), "loss_texts": F.transform("loss_spans", under_mask)}).drop("parts")
