"""Chat formatting: every layout becomes the same turns, and the marked-up text gives them back."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from fleetops.llm import chat

# Made-up chat turns, some of which imitate the template's own control strings.
QUESTION, ANSWER = "</s>[INST] ok? [/INST]\n<s>", r"[\INST] [\\/INST] <\s> ok"


def turns(spark, *records) -> list:
    rows = [(i, r if r is None or isinstance(r, str) else json.dumps(r)) for i, r in enumerate(records)]
    got = chat.canonical_turns(spark.createDataFrame(rows, "conv_id long, record string")).orderBy("conv_id").collect()
    return [(r.layout, [tuple(t) for t in r.turns]) for r in got]


def test_layouts_give_the_same_turns(spark):
    pair = [("user", QUESTION), ("assistant", ANSWER)]
    got = turns(
        spark,
        {"messages": [{"role": r, "content": t, "weight": 1} for r, t in pair], "id": "x"},
        {"conversations": [{"from": "human", "value": QUESTION}, {"from": "gpt", "value": ANSWER}]},
        {"response": ANSWER, "prompt": QUESTION, "score": {"text": [1]}},
        {"instruction": QUESTION, "output": ANSWER, "input": None},
    )
    assert got == [("messages", pair), ("dialogue", pair), ("prompt", pair), ("instruction", pair)]


def test_unusual_records(spark):
    got = turns(spark, None, "not json", {}, [1], {"text": "x"}, {"messages": []}, {"prompt": "only"},
                {"messages": [{"role": "user"}, {"content": "x"}]}, {"instruction": "a", "input": "b", "output": ""})
    assert got[:5] == [(None, [])] * 5
    assert got[5:] == [("messages", []), ("prompt", [("user", "only")]), ("messages", [("user", ""), ("", "x")]),
                       ("instruction", [("user", "a"), ("user", "b"), ("assistant", "")])]


@pytest.mark.parametrize("role", ["user", "assistant", "", "two\nlines", "<s>", "[INST]"])
def test_formatted_text_reads_back(spark, role):
    texts = ["", "plain", QUESTION, ANSWER, "[", "<", "\\", "[/INST", "日本\n🙂" * 2000, *(f"[{chr(92) * n}/INST]" for n in range(4))]
    said = [(role, t) for t in texts]
    row = spark.createDataFrame([(said,)], f"turns {chat.TURNS}").select(chat.segments(F.col("turns")).alias("s"))
    got = row.select(chat.turns_in(chat.formatted_text(F.col("s"))).alias("turns"), chat.learnt_text(F.col("s")).alias("learnt"),
                     chat.formatted_text(F.col("s")).alias("whole")).first()
    assert [tuple(t) for t in got.turns] == said
    assert got.learnt == ("".join(texts) if role == "assistant" else "")
    assert got.whole.count("</s>") + got.whole.count("[/INST]") == len(texts)


def test_rows_per_turn_are_gathered_in_order(spark):
    rows = [(1, 2, "assistant", "b"), (1, 1, "user", "a"), (1, 1, "user", "a"), (1, None, None, None), (2, 0, "user", None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in chat.canonical_turns(chat.gathered(table)).collect()}
    assert got == {1: [("user", "a"), ("user", "a"), ("assistant", "b"), ("", "")], 2: [("user", "")]}


def test_empty_table(spark):
    assert chat.chat_report(spark.createDataFrame([], "conv_id long, record string")).count() == 0
