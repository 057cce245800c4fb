import random

from wattscore.llm.chat import END, START, format_conversations, read_conversations

# All turns are made up for the test.
PARTS = ["<|start|>", "<|end|>", "<|next|>", "<\\|end|>", "<", "|", "</s>", "<s>", "[INST] ok [/INST]", "[\\INST]", "\\", "[", "é𝒳", "\n", "word ", "$1", "<|message|>"]
SCHEMA = "conv_id long, turn long, role string, text string, turns int, pieces string"


def test_round_trip(spark):
    pick = random.Random(6)
    rows = []
    for conv in [None, *range(60)]:
        for turn in range(pick.randrange(1, 9)):
            rows.append((conv, pick.choice([turn, turn, None]), pick.choice(["user", "assistant", "assistant", "system", None, "a<|end|>"]),
                         pick.choice([None, "".join(pick.choice(PARTS) for _ in range(pick.randrange(7)))]), 1, "x"))
    rows += [rows[5], (99, 1, "assistant", "long " * 50000, 1, "x"), (100, 1, "assistant", "", 1, "x")]
    shuffled = pick.sample(rows, len(rows))
    formatted = format_conversations(spark.createDataFrame(shuffled, SCHEMA).repartition(3))
    got = {r.conv_id: r for r in read_conversations(formatted).collect()}
    assert len(got) == len({r[0] for r in rows})
    for conv, r in got.items():
        turns = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text, *_ in rows if c == conv))
        assert [tuple(t) for t in r.turns] == [t[2:] for t in turns]
        assert r.trained == [text for *_, role, text in turns if role == "assistant"]


def test_adjacent_turns_of_a_role_share_a_block(spark):
    rows = [(1, k, role, f"t{k}", 1, "") for k, role in enumerate(["user", "user", "assistant", "user"])]
    text = format_conversations(spark.createDataFrame(rows, SCHEMA)).first().formatted
    assert text == "<|start|>user<|message|>t0<|next|>t1<|end|><|start|>assistant<|message|>t2<|end|><|start|>user<|message|>t3<|end|>"
    assert text.count(START) == text.count(END) == 3


def test_empty_table(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
