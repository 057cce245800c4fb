import itertools
import random
import re

from wattscore.llm.turn_repair import _apply, cheapest_edits, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string"
COSTS = {"D": 3, "I": 2, "R": 2, "K": 0}


def tried(turns):
    """Cheapest edits found by trying all of them."""
    best = None
    for length in range(len(turns) + 3):
        for letters in itertools.product("DIKR", repeat=length):
            if length - letters.count("I") != len(turns):
                continue
            read, cost, roles = iter(turns), 0, [""]
            for letter in letters:
                cost += COSTS[letter]
                turn = next(read) if letter != "I" else "?"
                if letter == "D":
                    continue
                if turn == "x":
                    cost = 10 ** 6
                cost += turn.isupper()
                roles = [r + new for r in roles for new in (turn.lower() if letter == "K" else "ua")]
            if any(re.fullmatch("(s?(ua)+)?", r) for r in roles):
                best = min(best or (cost, "".join(letters)), (cost, "".join(letters)))
    return best


def test_edits_are_the_cheapest_and_least():
    pick = random.Random(1)
    some = ["".join(t) for count in range(3) for t in itertools.product("suaoxSUAO", repeat=count)]
    for turns in some + ["".join(pick.choice("suaoxSUAO") for _ in range(3 + k % 2)) for k in range(200)]:
        assert cheapest_edits(turns) == tried(turns), turns


def test_long_conversations_stay_well_formed():
    pick = random.Random(3)
    turns = "".join(pick.choice("uuaaasxUAo") for _ in range(20000))
    cost, audit = cheapest_edits(turns)
    named = {"u": "user", "a": "assistant", "s": "system", "x": "user", "o": "other"}
    roles = "".join(t["role"][0] for t in _apply(audit, [(named[t.lower()], "") for t in turns]))
    assert re.fullmatch("(s?(ua)+)?", roles) and 0 < cost < 3 * len(turns)


def test_faults_and_odd_rows(spark):
    # Turns made up for the test.
    rows = [
        (1, 0, "system", "Be short."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Yes!"),
        (2, 1, "user", "One?"), (2, 1, "user", "One?"), (2, 4, "assistant", "cut short"), (2, None, "user", " \t"),
        (3, None, None, None), (None, 5, "narrator", "Once."), (None, None, "user", "x" * 200000 + "."),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as cost", "'a' as audit").repartition(3)
    named = spark.createDataFrame([(1,), (4,)], "conv_id long")
    found = {r.conv_id: r for r in repair_turns(turns, named).collect()}
    assert set(found) == {1, 2, 3, 4, None}
    facts = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert facts(found[1]) == (0, 0, 0, 0, 0, 0, "KKK") and len(found[1].turns) == 3
    assert facts(found[2]) == (2, 1, 1, 1, 2, 7, "DKDK")
    assert [(t.role, t.text) for t in found[2].turns] == [("user", "One?"), ("assistant", "cut short")]
    assert facts(found[3]) == (0, 1, 0, 0, 0, 3, "D") and found[3].turns == []
    assert facts(found[4]) == (0, 0, 0, 0, 0, 0, "") and found[4].turns == []
    assert facts(found[None]) == (0, 0, 0, 0, 1, 2, "KR")
    assert repair_turns(turns.limit(0)).collect() == []
