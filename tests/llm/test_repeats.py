import random
import re

from wattscore.llm.repeats import remove_repeats


def expected(rows, window):
    """Every window of every document against all earlier documents, in plain Python."""
    words = [(d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in rows]
    first = {}
    for doc, w in words:
        for i in range(len(w) - window + 1):
            key = tuple(w[i:i + window])
            if doc is not None:
                first[key] = min(doc, first.get(key, doc))
    out = []
    for doc, w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if doc is not None and first[tuple(w[i:i + window])] < doc:
                gone.update(range(i, i + window))
        out.append((doc, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=repr)


def result(spark, rows, window=13):
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, key int, known string")
    return sorted((tuple(r) for r in remove_repeats(docs.repartition(3), window).collect()), key=repr)


def test_matches_brute_force(spark):
    pick = random.Random(5)
    vocabulary = [f"w{k}é"[:3 + k % 2] for k in range(40)]
    passages = [[pick.choice(vocabulary) for _ in range(n)] for n in (12, 13, 14, 20, 45)]
    rows = []
    for doc in range(60):
        text = []
        for _ in range(pick.randrange(5)):
            text += [pick.choice(vocabulary) for _ in range(pick.randrange(12))] + pick.choice(passages)[pick.randrange(3):]
        rows.append((doc - 5, pick.choice([" ", "\n", " \t "]).join(text)))
    rows += [rows[7], rows[9], (3, rows[20][1]), (None, rows[12][1]), (None, None), (70, None), (71, ""), (72, " \n"), (73, "a"),
             (74, " ".join(["long"] * 30000)), (75, " ".join(["long"] * 14))]
    assert result(spark, rows) == expected(rows, 13)


def test_short_windows(spark):
    rows = [(1, "a b c d"), (2, "b c d e"), (3, "x c d y"), (4, "b c d")]
    for window in (1, 2, 3, 5):
        assert result(spark, rows, window) == expected(rows, window)


def test_empty_table(spark):
    assert result(spark, []) == []
