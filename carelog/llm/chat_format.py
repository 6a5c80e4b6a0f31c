"""Conversations from many sources as training texts of one format.

Sources hold chats in layouts of their own: prompt and completion, instruction and output, lists of
messages. The paths of a record's nested fields, without the values, are hashed: this fingerprint of its
schema selects the layout, and the layout says where the turns are.

Formatted, a conversation is one text with a mark before each role and text and after each turn. Marks
start with ``<|``. Where a role or a text has such characters itself, a backslash goes between them, or one
more if there are some already, so a conversation can be read back just as it was.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>\n"
#: The scalar type of a field in the schema of a variant.
SCALAR = r"(?<=: )[A-Z_]++(?:\(\d+,\d+\))?(?=[,>])"


@dataclass(frozen=True)
class Layout:
    """How one kind of record holds its turns: JSON examples with the same fields, where lists hold
    objects or nothing, and an SQL expression over ``{record}``, a variant, for an array of structs of
    ``role`` and ``text``."""

    name: str
    examples: tuple[str, ...]
    turns: str


def fields(*turns: tuple[str, str]) -> str:
    """Turns that each are one field: pairs of a role and the field's name."""
    return "array(" + ", ".join(
        f"named_struct('role', '{role}', 'text', try_variant_get({{record}}, '$.{name}', 'string'))"
        for role, name in turns) + ")"


LAYOUTS = (
    Layout("messages", ('{"messages": [{"role": "", "content": ""}]}', '{"messages": []}'),
           "transform(try_variant_get({record}, '$.messages', 'array<struct<role: string, content: string>>'),"
           " m -> named_struct('role', m.role, 'text', m.content))"),
    Layout("speakers", ('{"conversations": [{"from": "", "value": ""}]}', '{"conversations": []}'),
           "transform(try_variant_get({record}, '$.conversations', 'array<struct<from: string, value: string>>'),"
           " m -> named_struct('role', decode(m.from, 'human', 'user', 'gpt', 'assistant', m.from),"
           " 'text', m.value))"),
    Layout("completion", ('{"prompt": "", "completion": ""}',),
           fields(("user", "prompt"), ("assistant", "completion"))),
    Layout("question", ('{"system_prompt": "", "question": "", "response": ""}',),
           fields(("system", "system_prompt"), ("user", "question"), ("assistant", "response"))),
    Layout("instruction", ('{"instruction": "", "output": ""}',),
           fields(("user", "instruction"), ("assistant", "output"))),
    Layout("instruction with input", ('{"instruction": "", "input": "", "output": ""}',),
           "array(named_struct('role', 'user', 'text', concat_ws('\\n\\n',"
           " try_variant_get({record}, '$.instruction', 'string'),"
           " nullif(try_variant_get({record}, '$.input', 'string'), ''))),"
           " named_struct('role', 'assistant', 'text', try_variant_get({record}, '$.output', 'string')))"),
)


def shape(value) -> str:
    """The nested field names of a JSON value, as ``schema_fingerprint`` reads them in records."""
    if isinstance(value, dict):
        return f"OBJECT<{', '.join(f'{name}: {shape(value[name])}' for name in sorted(value))}>"
    return f"ARRAY<{shape(value[0]) if value else 'VOID'}>" if isinstance(value, list) else ""


def schema_fingerprint(record: Column) -> Column:
    """SHA-256 of the paths of all fields in a variant, whatever their values and scalar types."""
    return F.sha2(F.regexp_replace(F.schema_of_variant(record), SCALAR, ""), 256)


def with_turns(records: DataFrame, record: str = "record",
               layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """``records`` with the columns ``fingerprint``, ``layout`` and ``turns`` (structs of ``role`` and
    ``text``), made from the variant column ``record``.

    Null roles and texts become ''. A record that fits no layout has a null ``layout`` and null
    ``turns``; its fingerprint tells which other records are like it. A null record has none either.
    Existing columns of these names are replaced; every row stays.
    """
    known = {sha256(shape(json.loads(example)).encode()).hexdigest(): layout
             for layout in layouts for example in layout.examples}
    found = records.withColumn("fingerprint", schema_fingerprint(F.col(record)))

    def choose(value) -> Column:
        return reduce(lambda chosen, item: chosen.when(F.col("fingerprint") == item[0], value(item[1])),
                      known.items(), F.when(F.lit(False), value(layouts[0])))

    turns = choose(lambda layout: F.expr(layout.turns.format(record=f"`{record}`")))
    return found.withColumn("layout", choose(lambda layout: F.lit(layout.name))).withColumn(
        "turns", F.transform(turns, lambda turn: F.struct(
            *(F.coalesce(turn[name], F.lit("")).alias(name) for name in ("role", "text")))))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def segments(turns: Column, learnt: Sequence[str] = ("assistant",)) -> Column:
    """The formatted conversation in pieces: structs of ``text`` and of ``learn``, the loss mask.

    Joined, the pieces are the formatted text; only those with ``learn``, the texts of ``learnt`` roles,
    count for the training loss."""

    def piece(text: Column, learn: Column) -> Column:
        return F.struct(text.alias("text"), learn.alias("learn"))

    no = F.lit(False)
    return F.flatten(F.transform(turns, lambda turn: F.array(
        piece(F.concat(F.lit(ROLE), escaped(turn["role"]), F.lit(TEXT)), no),
        piece(escaped(turn["text"]), turn["role"].isin(*learnt)),
        piece(F.lit(END), no))))


def formatted(pieces: Column) -> Column:
    """The text of ``segments``."""
    return F.array_join(F.transform(pieces, lambda piece: piece["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation, as ``with_turns`` gives them."""
    parts = F.split(text, END.replace("|", r"\|"))

    def turn(part: Column) -> Column:
        role, said = (F.get(F.split(part, r"<\|(?:role|text)\|>"), F.lit(i)) for i in (1, 2))
        return F.struct(unescaped(role).alias("role"), unescaped(said).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def learnt_text(pieces: Column) -> Column:
    """All text under the loss mask of ``segments``, without escapes."""
    return F.array_join(F.transform(F.filter(pieces, lambda piece: piece["learn"]),
                                    lambda piece: unescaped(piece["text"])), "")
