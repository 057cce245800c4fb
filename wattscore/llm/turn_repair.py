"""Conversations brought back to a well-formed order of turns by the cheapest edits.

A well-formed conversation is empty, or alternates between user and assistant
from a user to an assistant, behind at most one system turn.  Its edits are
steps through a lattice whose nodes are the number of turns read and the role
that came last.  An auction finds the cheapest way: the path's last node
raises its price to what its best arc asks and steps back, or steps forward
if it can pay already.  In the end a node's price is its distance to the end,
so every cheapest way runs over arcs that cost just the difference in price;
of these the one with the least letters is followed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: What may follow: nothing yet, a system, a user and an assistant turn.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
REROLE, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1

_TURN = "struct<turn:long,role:string,text:string>"
_RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "turns array<struct<role:string,text:string>>")


def repair_turns(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the repaired ``turns`` (role and text).

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  ``conversations``
    names further ``conv_id`` that shall have a row even without turns.

    ``gaps`` counts missing numbers between the least and the largest
    ``turn``.  ``blank``, ``duplicate`` (an earlier turn has the same role and
    text) and ``truncated`` (no sentence end) count turns by their first
    fault, ``illegal`` neighbours whose roles may not follow each other.
    ``audit`` has a letter for each edit: Keep, Rerole to user or assistant,
    Delete, which blank and repeated turns must suffer, and Insert an empty
    turn.  ``cost`` adds one for each truncated turn that stays.  Of equally
    cheap edits those with the least ``audit`` are taken.

    Turns are ordered by ``turn``, null first, ties by role and text.  Null
    roles and texts count as empty.  A role goes by its first letter, and one
    that is neither system, user nor assistant cannot be kept.  Rows without a
    ``conv_id`` form one conversation.  An empty table gives no rows.  One
    task holds the turns of one conversation, as its repaired text is one value.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.select("conv_id", turn.alias("t"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None).cast(_TURN)))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    return whole.select(F.col("conv_id").cast("long").alias("conv_id"), "turns").mapInArrow(_repair, _RESULT)


@lru_cache(1 << 14)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits for turns given as one letter each.

    The letter is that of the role, in upper case if the turn is truncated,
    or ``x`` if the turn must go.
    """
    count = len(turns)

    def arcs(node):
        """Edits at a node with their cost and where they lead, by letter."""
        at, last = node
        if at < count:
            yield "D", DELETE, (at + 1, last)
        for role in NEXT[last]:
            if role != "s":
                yield "I", INSERT, (at, role)
            if at < count and turns[at] != "x":
                cut = CUT_SHORT * turns[at].isupper()
                if turns[at].lower() == role:
                    yield "K", cut, (at + 1, role)
                elif role != "s":
                    yield "R", REROLE + cut, (at + 1, role)

    # Origins run from the last turns to the first, so a path is done as soon as it meets a node whose price is final.
    # No way on is cheaper than the cheapest from the next turn: prices start there, and rise by a few steps only.
    price, final, least = {}, {(count, last) for last in COMPLETE}, 0
    for at in range(count, -1, -1):
        price.update({(at, last): least for last in NEXT})
        for last in NEXT:
            path = [(at, last)]
            while path[-1] not in final:
                node = path[-1]
                asked, target = min((cost + price[to], to) for _, cost, to in arcs(node))
                if price[node] < asked:
                    price[node] = asked
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(target)
            final.update(path)
        least = min(price[at, last] for last in NEXT)

    node, letters = (0, ""), []
    while node[0] < count or node[1] not in COMPLETE:
        letter, node = min((letter, to) for letter, cost, to in arcs(node) if cost + price[to] == price[node])
        letters.append(letter)
    return price[0, ""], "".join(letters)


def _apply(audit: str, turns: list[tuple[str, str]]) -> list[dict]:
    """The turns after the edits."""
    left, out, last = iter(turns), [], ""
    for letter in audit:
        role, text = next(left) if letter != "I" else ("", "")
        if letter == "D":
            continue
        if letter != "K":
            role = ROLES[NEXT[last][-1]]
        last = role[0]
        out.append({"role": role, "text": text})
    return out


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("conv_id", pa.int64()), *[(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        ("audit", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
    for batch in batches:
        found = []
        for conv_id, rows in zip(batch["conv_id"].to_pylist(), batch["turns"].to_pylist()):
            numbers = {r["turn"] for r in rows} - {None}
            turns, seen, letters = [(r["role"], r["text"]) for r in rows], set(), []
            counts = {"blank": 0, "duplicate": 0, "truncated": 0}
            for role, text in turns:
                said = text.rstrip(BLANKS)
                fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in SENTENCE_ENDS else None
                seen.add((role, text))
                if fault:
                    counts[fault] += 1
                letter = role[:1] if role[:1] in ROLES else "o"
                letters.append("x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
            cost, audit = cheapest_edits("".join(letters))
            found.append({
                "conv_id": conv_id, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **counts,
                "illegal": sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
                "cost": cost, "audit": audit, "turns": _apply(audit, turns)})
        yield pa.RecordBatch.from_pylist(found, schema)
