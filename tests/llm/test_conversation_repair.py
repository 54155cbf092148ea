"""Repairs against a search over all edits. All conversations are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256

from sendwatch.llm.conversation_repair import apply_edits, cheapest_edits, first_faults, repair_conversations, repair_report

WELL_FORMED = re.compile(r"(s?(ua)+)?")


def search(initials: str, faults: list[str | None]) -> tuple[int, str]:
    """Tries edits in order of cost and then audit, until one gives a well-formed conversation."""
    waiting = [(0, "", 0, "")]
    while True:
        cost, audit, done, roles = heapq.heappop(waiting)
        if done == len(initials) and WELL_FORMED.fullmatch(roles):
            return cost, audit
        if len(roles) <= 2 * len(initials) + 2:
            for role in "ua":
                heapq.heappush(waiting, (cost + 2, audit + "I", done, roles + role))
        if done < len(initials):
            heapq.heappush(waiting, (cost + 3, audit + "D", done + 1, roles))
            if faults[done] in (None, "truncated"):
                extra = cost + (faults[done] is not None)
                heapq.heappush(waiting, (extra, audit + "K", done + 1, roles + initials[done]))
                for role in "ua":
                    heapq.heappush(waiting, (extra + 2, audit + "R", done + 1, roles + role))


def test_cheapest_edits_and_ties():
    pick = random.Random(6)
    for _ in range(250):
        initials = "".join(pick.choices("suaa ", k=pick.randint(0, 4)))
        faults = [pick.choice([None, None, "truncated", "blank", "duplicate"]) for _ in initials]
        assert cheapest_edits(list(initials), faults) == search(initials, faults), (initials, faults)


def test_long_conversations_are_repaired():
    turns = [("user" if i % 3 else "assistant", f"line {i}.") for i in range(3000)]
    cost, audit = cheapest_edits([r[0] for r, _ in turns], first_faults(turns))
    repaired = apply_edits(turns, audit)
    assert WELL_FORMED.fullmatch("".join(role[0] for role, _ in repaired))
    assert cost == 2 * audit.count("I") + 2 * audit.count("R") + 3 * audit.count("D")


def test_report(spark):
    rows = [
        (1, 0, "user", "Hi."),
        (1, 1, "assistant", "Hello!"),
        (1, 3, "user", "And"),
        (1, 3, "user", "And"),
        (2, None, "assistant", None),
        (2, 5, None, "x."),
        (3, 0, "system", "Be kind."),
        (None, 0, "user", "Why?"),
        (None, 1, "assistant", "So."),
    ]
    turns = spark.createDataFrame(rows, "conv_id LONG, turn INT, role STRING, text STRING").selectExpr("*", "1 AS said", "2 AS cost")
    listed = spark.createDataFrame([(1,), (4,), (4,)], "conv_id LONG")
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(turns, listed).collect()}

    def digest(*lines: str) -> str:
        return sha256("\n".join(lines).encode()).hexdigest()

    assert found == {
        1: (1, 0, 1, 1, 1, 6, "KKDD", digest("user:Hi.", "assistant:Hello!")),
        2: (0, 1, 0, 0, 1, 6, "DD", digest("")),
        3: (0, 0, 0, 0, 0, 3, "D", digest("")),
        4: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:Why?", "assistant:So.")),
    }


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id LONG, turn INT, role STRING, text STRING")
    assert repair_conversations(empty).collect() == []
