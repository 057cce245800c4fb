from wattscore.llm.licenses import NOTICES, align, find_licenses


def test_finds_whole_and_changed_notices_only(spark):
    prose = "the work is in the park and under the tree this is general " * 30
    changed = NOTICES["MIT"].upper().replace("SOFTWARE WITHOUT", "PROGRAM WITHOUT").replace(" ", "\n# ")
    rows = [(1, prose + NOTICES["MIT"] + prose), (2, prose + changed), (3, prose), (4, None), (5, ""), (6, " ."), (7, NOTICES["MIT"][:300]),
            (8, "Released under the MIT License. " * 3 + prose), (9, prose + "This work is licensed under the GNU General Public License, version 3."),
            (None, NOTICES["ISC"]), (9, "Licensed under CC BY 4.0."), (10, "Licence: CC BY 4.0. Licensed by the city.")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, license string")
    found = find_licenses(docs).collect()
    assert sorted(((r.doc_id, r.license) for r in found), key=repr) == sorted([
        (1, "MIT"), (2, "MIT"), *[(8, "MIT (named)")] * 3, (9, "GPL-3.0 (named)"), (None, "ISC"), (9, "CC-BY-4.0 (named)")], key=repr)
    exact = {r.doc_id: r for r in found}
    words = len(prose.split())
    assert exact[1].coverage == 1 and exact[1].first_word == words and 0.9 < exact[2].coverage < 1
    assert sorted((r.first_word, r.last_word) for r in found if r.doc_id == 8) == [(0, 4), (5, 9), (10, 14)]


def test_finds_the_usual_wordings_of_common_licenses(spark):
    told = {
        "Licensed under the MIT License.": "MIT (named)", "It is available under the terms of the MIT license": "MIT (named)",
        "SPDX-License-Identifier: MPL-2.0": "MPL-2.0 (named)", "Distributed under the BSD 3-Clause License.": "BSD-3-Clause (named)",
        "Released under CC BY-SA 4.0.": "CC-BY-SA-4.0 (named)", "Licensed under the GNU GPL v2": "GPL-2.0 (named)",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0 (named)",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0 (named)",
        "Published under version 2.1 of the GNU Lesser General Public License": "LGPL-2.1 (named)",
        "Released under the Apache License, Version 2.0": "Apache-2.0 (named)", "(c) The authors. All rights reserved.": "All rights reserved",
        NOTICES["BSD-2-Clause"]: "BSD-2-Clause", NOTICES["BSD-3-Clause"]: "BSD-3-Clause", NOTICES["MPL-2.0"]: "MPL-2.0",
        "They work under a professor of MIT and have rights.": None}
    docs = spark.createDataFrame(list(enumerate(told)), "doc_id long, text string")
    assert sorted((r.doc_id, r.license) for r in find_licenses(docs).collect()) == [(k, name) for k, name in enumerate(told.values()) if name]


def test_finds_a_notice_without_one_of_its_words_that_stands_elsewhere(spark):
    lacking = NOTICES["MIT"].replace("hereby ", "")
    prose = "the work is in the park and under the tree this is general " * 30
    words = [w for w in dict.fromkeys(NOTICES["MIT"].split()) if NOTICES["MIT"].split().count(w) == 1]
    rows = [(0, f"We hereby begin. {prose} {lacking} {prose} {lacking[:200]}")]
    rows += [(k, f"{w} {prose} {' '.join(v for v in NOTICES['MIT'].split() if v != w)}") for k, w in enumerate(words, 1)]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(k, "MIT") for k in range(len(rows))]


def test_gives_every_place_of_every_notice(spark):
    prose = " the work is in the park and under the tree this is general " * 3
    texts = ["Licensed under CC BY-NC 4.0." + prose + "Licensed under CC BY 4.0.", "Licensed under CC BY-NC 4.0. Licensed under CC BY 4.0.",
             (NOTICES["MIT"] + " ") * 3 + prose + NOTICES["ISC"] + NOTICES["MIT"], "All rights reserved. " * 4]
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [[r.license for r in sorted(found, key=lambda r: r.first_word) if r.doc_id == k] for k in range(4)] == [
        ["CC-BY-NC-4.0 (named)", "CC-BY-4.0 (named)"], ["CC-BY-NC-4.0 (named)", "CC-BY-4.0 (named)"],
        ["MIT", "MIT", "MIT", "ISC", "MIT"], ["All rights reserved"] * 4]


def test_alignment_keeps_order():
    assert align([1, 2, 3, 4, 5], [9, 2, 1, 3, 5, 4]) in ([(1, 1), (2, 3), (3, 5)], [(0, 2), (2, 3), (3, 5)], [(0, 2), (2, 3), (4, 4)], [(1, 1), (2, 3), (4, 4)])
    assert align([1, 2], []) == [] and align([7], [7]) == [(0, 0)]


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_other_words_may_stand_in_between(spark):
    words = NOTICES["MIT"].split()
    padded = " ".join(w + " indeed" * (k % 2) for k, w in enumerate(words))
    far = "Licensed under " + "this and that " * 40 + "the terms of the MIT License."
    rows = [(1, "Licensed under the permissive and very widely used terms of the MIT License."), (2, padded), (3, far)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id, r.license, r.coverage) for r in find_licenses(docs).collect()) == [(1, "MIT (named)", 1.0), (2, "MIT", 1.0)]
    assert {r.doc_id for r in find_licenses(docs, spread=None).collect()} == {1, 2, 3}
