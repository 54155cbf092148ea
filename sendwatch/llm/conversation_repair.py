"""Repairs the turn structure of conversations with the fewest, cheapest edits.

A well-formed conversation is empty or reads: perhaps a system turn, then user and assistant in turn,
ending with an assistant. Each turn is kept, given another role or deleted, and empty turns may be
inserted. The audit has one letter for each edit: ``K``, ``R``, ``D`` or ``I``.

The choice is a shortest path over (turn, role expected next), found from the last turn backwards.
The weight of a path is one integer. Its high digits are the cost. Its low digits spell the audit,
first letter highest, one digit a letter and zeros behind the last, so that comparing two integers
compares first costs and then audits as text. Plain ``min`` therefore settles every tie.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sendwatch.llm.frames import with_computed

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# Letters in the order of their characters, as hexadecimal digits from 1; 0 means no letter.
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
LETTERS = str.maketrans("1234", "DIKR")
DIGIT_BITS = 4
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1

# What may follow: at the start, after a system turn, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
COMPLETE = (START, ASSISTANT)
LEGAL_PAIRS = {"su", "ua", "au"}

TURN = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
COUNTS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
REPAIR = T.StructType(
    [*(T.StructField(c, T.LongType()) for c in COUNTS), T.StructField("audit", T.StringType()), T.StructField("repaired", T.ArrayType(TURN))]
)


def first_faults(turns: Iterable[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text): nothing but white space, said before, or cut off."""
    seen, faults = set(), []
    for turn in turns:
        said = turn[1].rstrip(WHITE_SPACE)
        fault = BLANK if not said else DUPLICATE if turn in seen else TRUNCATED if said[-1] not in SENTENCE_ENDS else None
        seen.add(turn)
        faults.append(fault)
    return faults


def cheapest_edits(initials: list[str], faults: list[str | None]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; of equally cheap ones, the first audit as text.

    Between two turns at most two insertions can pay, and two only once, hence the width.
    """
    width = DIGIT_BITS * (2 * len(initials) + 4)
    audits = (1 << width) - 1
    first_letter = width - DIGIT_BITS

    def before(edit: int, rest: int, extra: int = 0) -> int:
        """The weight of an edit followed by the edits of ``rest``."""
        spelled = rest & audits
        return rest - spelled + (spelled >> DIGIT_BITS) + (COST[edit] + extra << width) + (edit << first_letter)

    def with_insertions(weights: list[int]) -> list[int]:
        for _ in range(2):
            inserted = [min(before(INSERT, weights[FOLLOWS[s]["a" if s == USER else "u"]]), weights[s]) for s in range(4)]
            weights = inserted
        return weights

    never = 8 * (len(initials) + 2) << width
    weights = with_insertions([0 if state in COMPLETE else never for state in range(4)])
    for initial, fault in zip(reversed(initials), reversed(faults)):
        found = [before(DELETE, weights[state]) for state in range(4)]
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if fault else 0
            for state, follows in enumerate(FOLLOWS):
                if initial in follows:
                    found[state] = min(found[state], before(KEEP, weights[follows[initial]], extra))
                target = follows["a" if state == USER else "u"]
                found[state] = min(found[state], before(REROLE, weights[target], extra))
        weights = with_insertions(found)
    return weights[START] >> width, f"{weights[START] & audits:0{width // 4}x}".rstrip("0").translate(LETTERS)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The conversation after the edits of an audit."""
    repaired: list[tuple[str, str]] = []
    rest = iter(turns)
    for letter in audit:
        role = "assistant" if repaired and repaired[-1][0][:1] == "u" else "user"
        if letter == "I":
            repaired.append((role, ""))
            continue
        turn = next(rest)
        if letter != "D":
            repaired.append(turn if letter == "K" else (role, turn[1]))
    return repaired


def repair_one(turns: list[dict]) -> dict:
    """All findings on one conversation, whose turns come in any order."""
    turns = sorted(turns, key=lambda t: (t["turn"] is not None, t["turn"] or 0, t["role"], t["text"]))
    said = [(t["role"], t["text"]) for t in turns]
    numbers = {t["turn"] for t in turns} - {None}
    initials = [role[:1] for role, _ in said]
    faults = first_faults(said)
    cost, audit = cheapest_edits(initials, faults)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        BLANK: faults.count(BLANK),
        DUPLICATE: faults.count(DUPLICATE),
        TRUNCATED: faults.count(TRUNCATED),
        "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits(said, audit)],
    }


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
    ordered by ``turn`` (null first), then role and text. A null role or text counts as one space, so
    that such a text is blank. Conversations listed in ``conversations`` (a ``conv_id`` column, repeats
    allowed) also get a row if they have no turns: all counts zero, an empty audit, nothing repaired.

    Turns meet in one task per conversation, since its repaired form is one value. The weights have a
    digit for each edit, so the work grows with the square of a conversation's length.
    """
    space = F.lit(" ")
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    rows = turns.select("conv_id", turn.alias("said"))
    if conversations is not None:
        listed = conversations.select("conv_id").distinct()
        rows = rows.unionByName(listed.withColumn("said", F.lit(None).cast(rows.schema["said"].dataType)))
    gathered = rows.groupBy("conv_id").agg(F.collect_list("said").alias("said"))

    def start():
        return lambda said: pa.array([repair_one(turns) for turns in said.to_pylist()], ARROW_REPAIR)

    return with_computed(gathered, ["said"], start, REPAIR, "repair").select("conv_id", "repair.*")


ARROW_REPAIR = pa.struct(
    [
        *((c, pa.int64()) for c in COUNTS),
        ("audit", pa.string()),
        ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
    ]
)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cost and audit of each conversation, with a digest of its repaired turns."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    digest = F.sha2(F.array_join(lines, "\n").cast("binary"), 256)
    return repair_conversations(turns, conversations).select("conv_id", *COUNTS, "audit", digest.alias("repaired_sha256"))
