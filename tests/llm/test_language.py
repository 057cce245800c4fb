import itertools
import math
import random

import numpy as np

from wattscore.llm.language import codewords, identify, train

SYLLABLES = {"aa": "ka lo mi ne ru", "bb": "sch ei ung ver der", "cc": "eau que les tion é", "dd": "ción las ñ que do"}


def sentence(pick, lang, words):
    # Invented words, made for the test.
    return " ".join("".join(pick.choice(SYLLABLES[lang].split()) for _ in range(pick.randrange(1, 4))) for _ in range(words))


def test_held_out_accuracy_and_odd_rows(spark):
    pick = random.Random(4)
    rows = [(k, sentence(pick, lang, pick.randrange(4, 200)), lang) for k, lang in enumerate(itertools.islice(itertools.cycle(SYLLABLES), 600))]
    odd = [(None, None, "aa"), (1, "", None), (2, "12 34 !", "bb"), (3, "é", None), (4, sentence(pick, "bb", 60000), None), rows[0]]
    schema = "doc_id long, text string, lang string"
    model = train(spark.createDataFrame(rows[:400] + odd, schema).repartition(3))
    found = identify(spark.createDataFrame(rows[400:], schema), model).collect()
    truth = {d: lang for d, _, lang in rows}
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in found]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)
    found = identify(spark.createDataFrame(odd, schema), model).collect()
    assert [r.lang_pred for r in found[:3]] == ["und"] * 3 and found[4].lang_pred == "bb" and found[5].lang_pred == "aa"


def decoded(text, model):
    """The language and its score, worked out one 3-gram, bit and language at a time."""
    data = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode()
    grams = [int.from_bytes(data[k:k + 3], "big") * 2654435761 % (1 << 32) >> 18 for k in range(len(data) - 2)]
    outputs = [sum(float(bit[g]) for g in grams) / max(1, len(grams)) for bit in model.weights]
    losses = [round(sum(w * math.log(1 + math.exp(-3 * c * out)) for w, c, out in zip(worth, code, outputs)), 12)
              for worth, code in zip(model.worth.tolist(), model.codes.tolist())]
    fit = [math.exp(-4 * (loss - min(losses))) for loss in losses]
    return model.languages[fit.index(max(fit))], max(fit) / sum(fit)


def test_decoding_matches_plain_loops(spark):
    pick = random.Random(9)
    schema = "doc_id long, text string, lang string"
    model = train(spark.createDataFrame([(k, sentence(pick, lang, 30), lang) for k, lang in enumerate(list(SYLLABLES) * 20)], schema))
    mixed = [" ".join(sentence(pick, pick.choice(list(SYLLABLES)), pick.randrange(1, 9)) for _ in range(pick.randrange(1, 4))) for _ in range(80)]
    texts = mixed + ["a", "ab", "abc", "É", "KA LO", "x" * 5000]
    found = identify(spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], schema).repartition(3), model).collect()
    assert len(found) == len(texts)
    for row in found:
        lang, score = decoded(texts[row.doc_id], model)
        assert (row.lang_pred, round(row.score, 6)) == (lang, round(score, 6)), texts[row.doc_id]
    # Without any 3-gram all languages fit alike, and the first is taken.
    assert {row.lang_pred for row in found if texts[row.doc_id] in ("a", "ab", "É")} == {"aa"}


def test_nothing_or_one_language_learned(spark):
    schema = "doc_id long, text string, lang string"
    docs = spark.createDataFrame([(1, "text", "aa"), (2, None, "aa")], schema)
    assert [r.lang_pred for r in identify(docs, train(docs.limit(0))).collect()] == ["und", "und"]
    assert [r.lang_pred for r in identify(docs, train(docs)).collect()] == ["aa", "und"]
    assert identify(docs.limit(0), train(docs)).collect() == []


def test_codewords_are_far_apart():
    for count in (2, 3, 4, 7, 30):
        codes = codewords(count)
        assert min((a != b).sum() for a, b in itertools.combinations(codes, 2)) >= (codes.shape[1] + 1) // 2 - 12
        assert (np.abs(codes.sum(axis=0)) < count).all() or count > 7
