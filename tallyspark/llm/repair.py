"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation has an optional system turn, then pairs of a user and
an assistant turn. The cheapest edits that lead there come from a shortest path
over the turns. Every path has one whole number as its weight: its high digits
are the cost, its low digits the letters of its edits, one digit each from the
left, filled up with zeros. The least number is the cheapest path and, of
equally cheap ones, that whose letters come first in the alphabet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tallyspark.llm.rows import map_rows

#: What an edit costs: keep, change the role, delete, insert an empty turn; and a cut-off turn that stays.
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3

#: The edits' initials in the order of the alphabet; a letter's digit is its place, from 1.
LETTERS = "DIKR"
_DIGIT = 3

#: Which role's initial may follow which in a repaired conversation, and where it may end.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
_ROLES = {"u": "user", "a": "assistant"}

_BLANK = " \t\n\v\f\r"
_TURN = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text): blank, duplicate (of any earlier turn) or truncated."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].rstrip(_BLANK)
        found.append("blank" if not text else "duplicate" if turn in seen else "truncated" if text[-1] not in ".!?" else None)
        seen.add(turn)
    return found


def cheapest_edits(initials: list[str], found: list[str | None]) -> tuple[int, str]:
    """Cost and letters of the best edits of turns with these role initials and faults."""
    width = _DIGIT * (3 * len(initials) + 2)
    letters_only = (1 << width) - 1

    def edit(letter: str, cost: int, rest: int) -> int:
        """The weight of ``rest`` with one edit before it: its letters move one place to the right."""
        letters = (LETTERS.index(letter) + 1) << (width - _DIGIT) | (rest & letters_only) >> _DIGIT
        return ((rest >> width) + cost) << width | letters

    def with_inserts(best: dict[str, int]) -> dict[str, int]:
        # A third insert in one place would only repeat a pair that costs and changes nothing.
        for _ in range(2):
            best = {last: min(best[last], *(edit("I", INSERT, best[r]) for r in follows if r in _ROLES)) for last, follows in FOLLOWS.items()}
        return best

    # The least weight of all edits from a turn on, by the initial that the repaired turns before it end with.
    unfinished = (DELETE + CUT_OFF) * (len(initials) + 2) << width
    best = with_inserts({last: 0 if last in ENDS else unfinished for last in FOLLOWS})
    for initial, fault in zip(reversed(initials), reversed(found)):
        extra = CUT_OFF if fault == "truncated" else 0
        here = {}
        for last, follows in FOLLOWS.items():
            ways = [edit("D", DELETE, best[last])]
            if fault not in ("blank", "duplicate"):
                ways += [edit("R", REROLE + extra, best[r]) for r in follows if r in _ROLES]
                ways += [edit("K", KEEP + extra, best[initial])] if initial and initial in follows else []
            here[last] = min(ways)
        best = with_inserts(here)
    weight = best[""]
    digits = [(weight >> at) & 7 for at in range(width - _DIGIT, -1, -_DIGIT)]
    return weight >> width, "".join(LETTERS[d - 1] for d in digits if d)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired turns; new and changed roles follow from the turn before."""
    repaired, left = [], iter(turns)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(left)
        if letter == "D":
            continue
        if letter != "K":
            role = _ROLES["a" if repaired and repaired[-1][0][:1] == "u" else "u"]
        repaired.append((role, text))
    return repaired


def repair_turns(rows: list[dict]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation."""
    turns = [(" " if r["role"] is None else r["role"], " " if r["text"] is None else r["text"]) for r in rows]
    numbers = {r["turn"] for r in rows} - {None}
    found, initials = faults(turns), [role[:1] for role, _ in turns]
    cost, audit = cheapest_edits(initials, found)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)],
    }


def repair_conversations(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """Each conversation with its faults, the cheapest edits and its ``repaired`` turns (role, text).

    ``turns_col`` is an array of structs with ``turn``, ``role`` and ``text``,
    in order. Columns: the id; gaps (turn numbers missing between the least and
    the largest; null numbers do not count); blank, duplicate and truncated
    (turns by their first fault); illegal (neighbours whose roles may not
    follow each other); cost; audit (the initials of Keep, Rerole, Delete and
    Insert, in order) and repaired.

    A null role or text counts as one space. Blank and duplicate turns are
    always deleted, and turns whose role is not that of a system, user or
    assistant turn get another role or go. A null or empty array gives zeros
    and nothing repaired. Every input row gives a row, null and repeated ids
    included; other columns are not read. One conversation has to fit in a
    task's memory, as its audit is one value.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = T.StructType(
        [T.StructField(id_col, conversations.schema[id_col].dataType)]
        + [T.StructField(c, T.LongType()) for c in counts]
        + [T.StructField("audit", T.StringType()), T.StructField("repaired", T.ArrayType(_TURN))]
    )
    return conversations.select(id_col, turns_col).mapInArrow(map_rows(lambda r: {id_col: r[id_col]} | repair_turns(r[turns_col] or []), schema), schema)
