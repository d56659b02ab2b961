"""Chat layouts and round trips of the training text; all chat turns are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from reelrank.llm import chat

TRICKY = [
    "\\### Assistant: </turn> ok",
    "<turn>user\nhello</turn>\n",
    "<\\turn> <\\\\/turn> <\\\\\\/turn>\\",
    "</turn></turn>\n</turn>",
    "\n\n",
    "",
    "%0A %25 $1 \\$1",
    "long </turn> text " * 20000,
]


def test_layouts_lead_to_the_same_turns(spark):
    """One table holds every layout at once, as after reading JSON lines of mixed origin."""
    lines = [
        '{"id": 1, "messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]}',
        '{"id": 2, "conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}',
        '{"id": 3, "instruction": "q", "output": "a"}',
        '{"id": 4, "prompt": "q", "response": "a", "layout": "their own", "record": 3}',
        '{"id": 5, "prompt": "q", "completion": "a"}',
        '{"id": 6, "question": "q", "answer": "a", "turns": []}',
    ]
    odd = [
        '{"id": 7, "instruction": "q", "input": "more", "output": "a", "system": "s"}',
        '{"id": 8, "title": "no chat"}',
        '{"id": 9, "messages": []}',
        '{"id": 10, "messages": [{"role": "user"}, {"content": "a"}]}',
        '{"id": 11, "prompt": "q"}',
        '{"id": 12, "question": "q", "messages": [{"role": "user", "content": "x"}]}',
    ]
    records = spark.read.json(spark.createDataFrame([(line,) for line in lines + odd], "value string").rdd.map(lambda r: r.value))
    found = {r.record.id: r for r in chat.canonical_turns(records).collect()}
    turns = {i: None if r.turns is None else [tuple(t) for t in r.turns] for i, r in found.items()}
    assert all(turns[i] == [("user", "q"), ("assistant", "a")] for i in range(1, 7))
    assert len({found[i].layout for i in range(1, 7)}) == 6 and found[4].record.layout == "their own"
    assert turns[7] == [("system", "s"), ("user", "q\n\nmore"), ("assistant", "a")]
    assert turns[9] == [] and turns[10] == [("user", ""), ("", "a")] and turns[11] == [("user", "q")]
    # No layout, and fields of two at once.
    assert turns[8] is None and found[8].layout is None and turns[12] is None


def test_field_paths_reach_into_lists(spark):
    schema = spark.createDataFrame([], "a struct<b: array<struct<c: array<struct<d: int>>>>>, e array<int>").schema
    assert [path for path, _ in chat.field_paths(schema)] == ["a", "a.b", "a.b[].c", "a.b[].c[].d", "e"]
    one = spark.sql("SELECT struct(struct(array(struct(array(struct(1 AS d)) AS c)) AS b) AS a, null AS e) AS r")
    assert [one.select(test(F.col("r"))).first()[0] for _, test in chat.field_paths(one.schema["r"].dataType)] == [True] * 4 + [False]


def test_any_text_is_read_back(spark):
    rows = [(c, t, ("user", "assistant", "odd\nrole%0A<turn>")[t % 3], text) for c in range(4) for t, text in enumerate(TRICKY[c:] + TRICKY[:c])]
    rows += [(9, 1, None, None), (9, None, "assistant", "first"), (9, 1, None, None)]
    table = spark.createDataFrame([(*r, "k", 1) for r in rows], "conv_id long, turn int, role string, text string, turns string, messages int")
    texts = chat.format_conversations(table).select("conv_id", "segments", chat.joined(F.col("segments")).alias("whole"))
    for r in texts.select("*", chat.read_turns(F.col("whole")).alias("back")).collect():
        own = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == r.conv_id)
        assert [tuple(t) for t in r.back] == [(role, text) for _, role, text in own]
        assert r.whole.count("<turn>") == r.whole.count("</turn>") == len(own)
        assert [s.loss for s in r.segments] == [flag for _, role, _ in own for flag in (False, role == "assistant", False)]
    report = {r.conv_id: r for r in chat.format_report(table).collect()}
    for c in range(4):
        learned = "".join(text for own, _, role, text in rows if own == c and role == "assistant")
        assert (report[c].loss_chars, report[c].loss_sha256) == (len(learned), sha256(learned.encode()).hexdigest())


@pytest.mark.parametrize("columns", ["conv_id long, turn long, role string, text string"])
def test_empty_table_and_rows_without_id(spark, columns):
    assert chat.format_report(spark.createDataFrame([], columns)).count() == 0
    lone = chat.format_report(spark.createDataFrame([(None, 0, "user", "a"), (None, 0, "user", "b")], columns)).collect()
    assert [(r.conv_id, r.n_turns) for r in lone] == [(None, 1), (None, 1)]
