import os
import random
import struct
from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from wattscore.llm.packing import pack, plan_slots


@pytest.fixture(scope="module")
def vocabulary():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def test_every_token_is_packed_once_and_without_gaps(spark, vocabulary):
    pick = random.Random(9)
    parts = ["The", "the.", "don't", "É.", "été,", "x!.", "..", "<|endoftext|>", "<|ENDOFTEXT|>.", "1234.", "ΟΔΟΣ", "é", "\x0b", " ", "İ", "secretlongwords"]
    rows = [(k, pick.choice([" ", "\n"]).join(pick.choice(parts) for _ in range(pick.randrange(60)))) for k in range(150)]
    rows += [rows[3], (None, "no id"), (None, None), (200, None), (201, ""), (202, " "), (203, "many words " * 3000)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, length int, task string")
    found = pack(docs.repartition(3), vocabulary, size=64).collect()
    plain = Tokenizer.from_str(vocabulary)
    want = Counter()
    for doc, text in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        for k in range(0, len(ids), 64):
            part = ids[k:k + 64]
            want[doc, k // 64, k, len(part), crc32(struct.pack(f"<{len(part)}I", *part))] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == want
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= -(-sum(r.length for r in found) // 64) + 1


def test_plan_is_best_fit(spark):
    pick = random.Random(1)
    for _ in range(60):
        size = pick.choice([5, 16, 50])
        counts = {n: pick.randrange(1, 40) for n in pick.sample(range(1, size + 1), pick.randrange(1, min(size, 12)))}
        free = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                fitting = [k for k, room in enumerate(free) if room >= length]
                if fitting:
                    free[min(fitting, key=lambda k: free[k])] -= length
                else:
                    free.append(size - length)
        used = defaultdict(int)
        for length, low, high, sequence, each, offset in plan_slots(counts, size):
            for k in range(high - low):
                assert used[sequence + k // each] == offset + k % each * length
                used[sequence + k // each] += length
        assert sorted(used.values()) == sorted(size - room for room in free)


def test_empty_table(spark, vocabulary):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), vocabulary).collect() == []
