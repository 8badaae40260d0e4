"""Conversation repair against a search over all edits."""

from __future__ import annotations

import random
import re
from heapq import heappop, heappush

import pytest

from tallyspark.llm.repair import repair_conversations, repair_turns

WHOLE = re.compile(r"(s?(ua)+)?")


def brute_repair(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """The first finished conversation of a search by cost, then letters; roles are checked at the end only."""
    must_go, cut = [], []
    for i, (role, text) in enumerate(turns):
        solid = re.findall(r"[^\x20\x09-\x0D]", text)
        must_go.append(not solid or (role, text) in turns[:i])
        cut.append(bool(solid) and solid[-1] not in ".!?")
    queue = [(0, "", 0, ())]
    while True:
        cost, audit, at, made = heappop(queue)
        if at == len(turns) and WHOLE.fullmatch("".join(r[:1] for r, _ in made)):
            return cost, audit, list(made)
        if len(made) <= 2 * len(turns) + 1:
            for role in ("user", "assistant"):
                heappush(queue, (cost + 3, audit + "I", at, (*made, (role, ""))))
        if at < len(turns):
            role, text = turns[at]
            heappush(queue, (cost + 4, audit + "D", at + 1, made))
            if not must_go[at]:
                heappush(queue, (cost + 3 * cut[at], audit + "K", at + 1, (*made, (role, text))))
                for new in ("user", "assistant"):
                    heappush(queue, (cost + 3 + 3 * cut[at], audit + "R", at + 1, (*made, (new, text))))


def test_edits_are_the_cheapest_and_first_of_all():
    """The turns are made up; many are faulty on purpose."""
    draw = random.Random(5)
    for _ in range(250):
        turns = [(draw.choice(["user", "assistant", "system", "tool", " "]), draw.choice(["Yes.", "No!", "cut off", " \n", "So? ", "a.\x85"])) for _ in range(draw.randint(0, 4))]
        made = repair_turns([{"turn": None, "role": r, "text": t} for r, t in turns])
        assert (made["cost"], made["audit"], [(t["role"], t["text"]) for t in made["repaired"]]) == brute_repair(turns), turns


def test_counts_of_faults(spark):
    """The turns are made up."""
    turns = [(None, None, None), (2, "user", "Hi."), (2, "user", "Hi."), (7, "user", "cut"), (5, "assistant", "Ok.")]
    rows = [(1, turns, "a"), (1, turns, "a"), (None, [], "b"), (2, None, None), (3, [(None, "system", "Be kind.")], "c")]
    frame = spark.createDataFrame(rows, "conv_id long, turns array<struct<turn:long,role:string,text:string>>, cost string")
    got = sorted(repair_conversations(frame).collect(), key=lambda r: (r.conv_id or 0, r.cost))
    assert [tuple(r)[:8] for r in got] == [
        (None, 0, 0, 0, 0, 0, 0, ""), (1, 3, 1, 1, 1, 3, 12, "DKDDK"), (1, 3, 1, 1, 1, 3, 12, "DKDDK"), (2, 0, 0, 0, 0, 0, 0, ""), (3, 0, 0, 0, 0, 0, 4, "D")
    ]
    assert repair_conversations(frame.limit(0)).count() == 0


@pytest.mark.parametrize("n", [3000])
def test_a_long_conversation(n):
    """The turns are made up."""
    rows = [{"turn": i, "role": "user", "text": f"Turn {i}."} for i in range(n)]
    made = repair_turns(rows)
    assert made["cost"] == 3 * n // 2 and made["audit"] == "KR" * (n // 2) and len(made["repaired"]) == n
