"""License notices in documents, found by patience alignment.

A notice and a document are aligned on the words that each has exactly once:
of those, the longest run that is in the same order in both is kept, and the
stretches between its words are aligned in the same way.  The share of the
notice's words that find a partner is its coverage, which stays high when a
notice was rewrapped, filled in or slightly changed.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattscore.llm.text_arrays import Words, chunks, lower_ascii

#: Whole notices by SPDX identifier.
_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice shall be included in all copies or substantial portions of the Software.""",
    "MIT-0": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "0BSD": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "BSL-1.0": """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
        accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and
        transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software
        is furnished to do so.""",
    "Zlib": """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
        it and redistribute it freely, subject to the following restrictions.""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
        commercial or non-commercial, and by any means.""",
}
_TEXTS["BSD-3-Clause"] = _TEXTS["BSD-2-Clause"] + """ Neither the name of the copyright holder nor the names of its contributors may be
    used to endorse or promote products derived from this software without specific prior written permission."""
#: What short notices call a license.  A name without a version stands for any; where one with a version fits too, that one has more words.
_NAMES = {
    "MIT": ["MIT", "MIT License", "Expat License"],
    "MIT-0": ["MIT-0", "MIT No Attribution License"],
    "ISC": ["ISC", "ISC License"],
    "0BSD": ["0BSD", "Zero-Clause BSD License"],
    "BSD": ["BSD", "BSD License", "BSD-style License"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License"],
    "BSL-1.0": ["Boost License", "Boost Software License", "Boost Software License 1.0"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0", "CC0 1.0", "Creative Commons Zero"],
    "OFL-1.1": ["SIL Open Font License", "SIL Open Font License 1.1"],
    "Artistic-2.0": ["Artistic License 2.0"],
}
for _license, _versions, *_names in [
        ("Apache", ["1.0", "1.1", "2.0"], "Apache", "Apache License", "Apache Software License"),
        ("MPL", ["1.0", "1.1", "2.0"], "MPL", "Mozilla Public License"), ("EPL", ["1.0", "2.0"], "EPL", "Eclipse Public License"),
        ("GPL", ["1.0", "2.0", "3.0"], "GPL", "GNU General Public License"), ("AGPL", ["3.0"], "AGPL", "GNU Affero General Public License"),
        ("LGPL", ["2.0", "2.1", "3.0"], "LGPL", "GNU Lesser General Public License", "GNU Library General Public License")]:
    _NAMES[_license] = _names
    for _version in _versions:
        _forms = dict.fromkeys([_version, _version.removesuffix(".0")])
        _NAMES[f"{_license}-{_version}"] = [f"{n} {mark}{v}" for n in _names for v in _forms for mark in ("", "v")] + [
            f"{_license}v{v}" for v in _forms] + [f"version {v} of the {n}" for n in _names for v in _forms]
for _terms, _words in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for _version in ("", "1.0", "2.0", "2.5", "3.0", "4.0"):
        _NAMES[f"CC-{_terms}-{_version}".strip("-")] = [f"CC {_terms} {_version}", f"Creative Commons {_words} {_version}"]
for _license, _name, _version in [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
                                  ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]:
    _TEXTS[_license] = f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_name} Public
        License as published by the Free Software Foundation, either version {_version} of the License, or (at your option) any
        later version."""


def _wordings(license: str, names: list[str]) -> tuple[str, ...]:
    """The usual short notices; articles and "version" may stand between their words.

    A lone word such as MIT names a license only where a verb says so.
    """
    verbs = ("", "licensed", "released", "distributed", "published", "available", "provided", "this work is licensed")
    links = ("under", "under the terms of the")
    return (f"SPDX-License-Identifier: {license}", *(f"{v} {link} {n}" for n in names for v in verbs for link in links if v or " " in n))


#: One wording or several for each SPDX identifier; "(named)" marks notices that only name the license.
NOTICES: dict[str, str | tuple[str, ...]] = {
    **_TEXTS, **{f"{license} (named)": _wordings(license, names) for license, names in _NAMES.items()}, "All rights reserved": "All rights reserved."}
#: Every byte but digits, ASCII letters and those of other characters parts words.
_PARTS = np.array([not (b >= 0x80 or chr(b).isalnum()) for b in range(256)])
#: Documents that are matched with all notices at once.
_DOCS = 1000
FOUND = "doc_id long, license string, coverage double, first_word long, last_word long"


def find_licenses(docs: DataFrame, notices: dict[str, str | tuple[str, ...]] = NOTICES, least: float = 0.9, spread: float | None = 1.0) -> DataFrame:
    """A row for each place in a document where a notice has a coverage of at least ``least``.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``license``,
    ``coverage``, and the positions of the first and last aligned word.
    Case and punctuation do not count.  Of places that overlap, only the one
    with the most aligned words is given.

    Other words may stand between those of a notice: up to ``spread`` times
    its length, and two more, on either side of each aligned word.  Without a
    limit, None, words of short notices are also found pages apart.

    Null, empty and blank texts have no notices.  Repeated rows and rows
    without an id are scanned like others.
    """
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _scan(batches, notices, least, spread), FOUND)


def _scan(batches: Iterator[pa.RecordBatch], notices: dict[str, str | tuple[str, ...]], least: float, spread: float | None) -> Iterator[pa.RecordBatch]:
    wordings = [(name, text) for name, texts in notices.items() for text in ([texts] if isinstance(texts, str) else texts)]
    told = Words(lower_ascii(pa.array([text for _, text in wordings], pa.string())), _PARTS)
    vocabulary, numbers = np.unique(told.hashes(), return_inverse=True)
    lists = [numbers[a:b].tolist() for a, b in zip(told.first, told.first[1:])]
    shares = np.array([np.bincount(words, minlength=len(vocabulary)) / max(1, len(words)) for words in lists], np.float32)
    for batch in (part for whole in batches for part in chunks(whole)):
        words = Words(lower_ascii(batch["text"]), _PARTS)
        hashes = words.hashes()
        number = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        number[vocabulary[number] != hashes] = -1
        present = np.zeros((len(batch), len(vocabulary)), bool)
        known = number >= 0
        present[words.text[known], number[known]] = True
        # No alignment covers more of a notice than the words that the document has at all.
        held = (np.argwhere(present[k:k + _DOCS] @ shares.T >= least - 1e-4) + [k, 0] for k in range(0, len(batch), _DOCS))
        able: dict[int, list[int]] = {}
        for doc, notice in (pair for part in held for pair in part.tolist()):
            able.setdefault(doc, []).append(notice)
        rows = []
        for doc, some in able.items():
            text = number[words.first[doc]:words.first[doc + 1]].tolist()
            spots: dict[int, list[int]] = {}
            for k, word in enumerate(text):
                if word >= 0:
                    spots.setdefault(word, []).append(k)
            places = {(-count, -count / len(lists[k]), last - first, first, k) for k in some for count, first, last in find_places(lists[k], text, spots, least, spread)}
            rows += [(doc, wordings[k][0], -coverage, first, first + length) for _, coverage, length, first, k in _apart(places, len(text))]
        docs, names, coverage, first, last = zip(*rows) if rows else ((),) * 5
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"].take(pa.array(docs, pa.int64())), "license": pa.array(names, pa.string()),
            "coverage": pa.array(coverage, pa.float64()), "first_word": pa.array(first, pa.int64()), "last_word": pa.array(last, pa.int64())})


def _apart(places: set[tuple], size: int) -> list[tuple]:
    """The places that overlap none before them in sorted order, by where they begin."""
    taken, kept = bytearray(size), []
    for place in sorted(places):
        first, end = place[3], place[3] + place[2] + 1
        if taken.find(1, first, end) < 0:
            taken[first:end] = b"\1" * (end - first)
            kept.append(place)
    return sorted(kept, key=lambda place: place[3])


def find_places(notice: list[int], text: list[int], spots: dict[int, list[int]], least: float, spread: float | None) -> Iterator[tuple[int, int, int]]:
    """Every place with the least coverage: how many words are aligned, and where the first and the last are.

    A word that the whole text repeats can still be unique near the notice, so
    each stretch that may hold the notice is aligned by itself.  Stretches lie
    around the notice's rarest words, so many of them that the least coverage
    cannot do without all.  Where every word is there in order, the nearest ones
    are taken, which also parts copies that follow each other.  ``spots`` has
    the positions of each word in ``text``.
    """
    size, own = len(notice), Counter(notice)
    needed = max(1, ceil(least * size - 1e-9))
    anchors, spare, aligned = set(), size - needed, set()
    for word in sorted(own, key=lambda w: len(spots.get(w, ()))):
        anchors.update((at - k, k) for k, w in enumerate(notice) if w == word for at in spots.get(word, ()))
        spare -= own[word]
        if spare < 0:
            break
    room = len(text) if spread is None else int(size * spread) + 2  # for words put in between
    for start, k in anchors:
        low, high = max(0, start - room), min(len(text), max(0, start + size + room))
        whole = _whole(notice, text, k, start + k, low, high)
        if whole:
            yield size, *whole
        elif needed < size and start not in aligned:
            aligned.add(start)
            part = text[low:high]
            pairs = align(notice, part) if sum(map(own.__contains__, part)) >= needed else []
            if len(pairs) >= needed:
                first, last = _tight([notice[k] for k, _ in pairs], part)
                yield len(pairs), low + first, low + last


def _whole(notice: list[int], text: list[int], k: int, at: int, low: int, high: int) -> tuple[int, int] | None:
    """The first and the last place of all words of the notice, in order and next to its word ``k`` at ``at``."""
    first = last = at
    for word in notice[k + 1:]:
        last += 1
        while last < high and text[last] != word:
            last += 1
        if last >= high:
            return None
    for word in reversed(notice[:k]):
        first -= 1
        while first >= low and text[first] != word:
            first -= 1
        if first < low:
            return None
    return first, last


def _tight(run: list[int], part: list[int]) -> tuple[int, int]:
    """Where the run of words ends first in ``part``, and the last place where it can begin for that end."""
    end = 0
    for word in run:
        end = part.index(word, end) + 1
    first = end
    for word in reversed(run):
        first -= 1
        while part[first] != word:
            first -= 1
    return first, end - 1


def align(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of positions with equal words, rising in both lists; stretches still to align wait on a stack."""
    pairs, waiting = [], [(0, len(a), 0, len(b))]
    while waiting:
        a0, a1, b0, b1 = waiting.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        anchors = _anchors(a, b, a0, a1, b0, b1)
        if anchors:
            pairs += anchors
            ends = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            waiting += [(x + 1, u, y + 1, v) for (x, y), (u, v) in zip(ends, ends[1:]) if x + 1 < u and y + 1 < v]
    return sorted(pairs)


def _anchors(a: list[int], b: list[int], a0: int, a1: int, b0: int, b1: int) -> list[tuple[int, int]]:
    """The longest rising run of words that both stretches have exactly once."""
    ours, theirs = Counter(a[a0:a1]), Counter(b[b0:b1])
    places = {w: k for k, w in enumerate(b[b0:b1], b0) if theirs[w] == 1}
    unique = [(k, places[w]) for k, w in enumerate(a[a0:a1], a0) if ours[w] == 1 and w in places]
    tops, ends, before = [], [], []
    for k, (_, place) in enumerate(unique):
        pile = bisect_left(tops, place)
        before.append(ends[pile - 1] if pile else None)
        tops[pile:pile + 1], ends[pile:pile + 1] = [place], [k]
    run, k = [], ends[-1] if ends else None
    while k is not None:
        run.append(unique[k])
        k = before[k]
    return run[::-1]
