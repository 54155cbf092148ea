"""Chat examples: reversible escapes, whole contexts, and replies trained on once. The turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sendwatch.llm import chat

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, reply STRING, example INT"
PARTS = ["<turn user>\n", "</turn>\n", "<\\turn", "<\\\\/turn", "\\", "<", "turn", "/", ">", "\n", " ok", "\\n", "é", "$1"]


@pytest.fixture(scope="module")
def turns(spark):
    pick = random.Random(4)
    rows = []
    for conversation in range(60):
        for turn in range(pick.randint(1, 9)):
            role = pick.choice(["user", "assistant", "assistant", "system", None, "odd\\n\nrole>", "<turn x"])
            text = pick.choice([None, "", "".join(pick.choices(PARTS, k=pick.randint(1, 12)))])
            rows.append((conversation, pick.choice([turn, turn, 3, None]), role, text, "x", 1))
    rows += [rows[0], rows[0]]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def expected(turns) -> dict:
    by_conversation = defaultdict(list)
    for row in turns.collect():
        by_conversation[row.conv_id].append((row.turn is not None, row.turn or 0, row.role or "", row.text or ""))
    return {k: [(role, text) for *_, role, text in sorted(v)] for k, v in by_conversation.items()}


def test_escapes_are_reversible_and_hide_control_strings(spark):
    pick = random.Random(9)
    texts = [("".join(pick.choices(PARTS, k=pick.randint(0, 9))),) for _ in range(3000)]
    frame = spark.createDataFrame(texts, "text STRING").withColumn("escaped", chat.escape(F.col("text")))
    for row in frame.withColumn("back", chat.unescape(F.col("escaped"))).collect():
        assert row.back == row.text
        assert "<turn" not in row.escaped and "</turn" not in row.escaped


def test_read_back(turns):
    rows = {r.conv_id: r for r in chat.read_back(chat.full_examples(chat.expand_examples(turns), with_rest=True)).collect()}
    said = expected(turns)
    assert set(rows) == set(said)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conversation, conversation_turns in said.items():
        row = rows[conversation]
        replies = "".join(text for role, text in conversation_turns if role == "assistant")
        assert row.n_turns == len(conversation_turns)
        assert row.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in conversation_turns))
        assert (row.loss_chars, row.loss_sha256) == (len(replies), digest(replies))


def test_full_contexts(turns):
    examples = chat.expand_examples(turns)
    lengths = {(r.conv_id, r.example): r.context_chars for r in examples.collect()}
    full = {(r.conv_id, r.example): r for r in chat.full_examples(examples).collect()}
    said = expected(turns)
    assert len(full) == sum(role == "assistant" for v in said.values() for role, _ in v)
    for key, row in full.items():
        replies = [i for i, (role, _) in enumerate(said[key[0]]) if role == "assistant"]
        assert row.context.count("</turn>\n") == replies[key[1]]
        assert row.context.endswith("<turn assistant>\n")
        assert len(row.context) == lengths[key]


def test_each_example_alone_says_all_before_it(turns):
    full = chat.full_examples(chat.expand_examples(turns), with_rest=True)
    said = expected(turns)
    for example in (1, 2):
        alone = chat.read_back(full.where((F.col("example") == example) & F.col("reply").isNotNull())).collect()
        assert alone
        for row in alone:
            replies = [i for i, (role, _) in enumerate(said[row.conv_id]) if role == "assistant"]
            before = said[row.conv_id][: replies[example] + 1]
            text = "".join(f"{role}\n{text}\n" for role, text in before)
            assert row.turns_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_no_turns(turns):
    assert chat.read_back(chat.full_examples(chat.expand_examples(turns.where("false")))).count() == 0
