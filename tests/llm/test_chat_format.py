"""Chats of several layouts, formatted and read back."""

import pytest
from pyspark.sql import functions as F

from carelog.llm import chat_format as C

#: Made-up records: each known layout, nulls, numbers for texts, unknown and broken ones.
RECORDS = {
    '{"messages": [{"role": "user", "content": "a"}, {"role": null, "content": null}]}':
        ("messages", [("user", "a"), ("", "")]),
    '{"messages": [{"role": "user", "content": 3}, {"role": "x", "content": {"y": 1}}]}':
        ("messages", [("user", "3"), ("x", '{"y":1}')]),
    '{"messages": []}': ("messages", []),
    '{"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": ""}, {"from": "z", "value": "c"}]}':
        ("speakers", [("user", "a"), ("assistant", ""), ("z", "c")]),
    '{"prompt": "a", "completion": "b"}': ("completion", [("user", "a"), ("assistant", "b")]),
    '{"system_prompt": "s", "question": "a", "response": "b"}':
        ("question", [("system", "s"), ("user", "a"), ("assistant", "b")]),
    '{"instruction": "a", "output": null}': ("instruction", [("user", "a"), ("assistant", "")]),
    '{"instruction": "a", "input": "b", "output": "c"}':
        ("instruction with input", [("user", "a\n\nb"), ("assistant", "c")]),
    '{"instruction": "a", "input": "", "output": "c"}':
        ("instruction with input", [("user", "a"), ("assistant", "c")]),
    '{"prompt": "a"}': (None, None),
    '{"messages": ["a"]}': (None, None),
    '{"prompt": ["a"], "completion": "b"}': (None, None),
    "[]": (None, None),
    "{": (None, None),
    None: (None, None),
}


def test_each_layout_gives_its_turns(spark):
    rows = spark.createDataFrame([(r, "kept") for r in RECORDS] * 2, "json string, layout string")
    found = C.with_turns(rows.withColumn("raw record", F.try_parse_json("json")), "raw record").collect()
    assert len(found) == 2 * len(RECORDS)
    for row in found:
        layout, turns = RECORDS[row.json]
        assert (row.layout, row.turns) == (layout, turns), row
    prints = {row.json: row.fingerprint for row in found}
    assert prints['{"prompt": "a"}'] not in (None, prints['{"messages": ["a"]}']) and prints[None] is None
    assert C.with_turns(rows.limit(0).withColumn("record", F.try_parse_json("json"))).count() == 0


@pytest.fixture(scope="module")
def awkward(spark):
    """Every pair of made-up texts that look like marks, one as role and one as text."""
    texts = ["", "<|", "<\\|", "<\\\\|end|>\n", "<|end|>\n", "<<||>>", "a<|role|>x<|text|>", "\n", "<",
             "\\|", "|>", None, "$1 \\1", "assistant", "long " * 200_000 + "<|"]
    pairs = [(a, b) for a in texts for b in texts if not a or len(a) < 100]
    rows = spark.createDataFrame(pairs, "role string, content string")
    message = F.struct("role", "content")
    return C.with_turns(rows.select("*", F.to_variant_object(
        F.struct(F.array(message, message).alias("messages"))).alias("record")))


def test_formatted_conversations_read_back(awkward):
    pieces = awkward.withColumn("pieces", C.segments(F.col("turns")))
    read = pieces.select("role", "content", "turns", C.read_turns(C.formatted(F.col("pieces"))).alias("read"),
                         C.learnt_text(F.col("pieces")).alias("learnt")).collect()
    for row in read:
        turn = (row.role or "", row.content or "")
        assert row.turns == row.read == [turn, turn]
        assert row.learnt == (2 * turn[1] if turn[0] == "assistant" else "")


def test_marks_occur_only_where_turns_are_marked(awkward):
    text = C.formatted(C.segments(F.col("turns")))
    assert awkward.where(F.regexp_count(text, F.lit(r"<\|")) != 6).count() == 0
