import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from emberlake.llm.packing import best_fit_plan, pack
from tests.llm.corpus import documents, empty_documents, made_up_texts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_token_has_one_place(spark):
    texts = made_up_texts(200)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    rows = pack(documents(spark, texts), VOCABULARY, capacity=64).collect()
    ids, places = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) and (r.piece == 0 or r.length == 64)
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        places[r.sequence_id].append((r.offset, r.length))
    assert ids == expected
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64


def test_plan_equals_best_fit_decreasing_piece_by_piece():
    pick = random.Random(5)
    for _ in range(200):
        capacity = pick.randint(1, 40)
        counts = {n: pick.randint(1, 30) for n in pick.sample(range(1, capacity + 1), pick.randint(1, capacity))}
        free: list[int] = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                fitting = [(room, i) for i, room in enumerate(free) if room >= length]
                if fitting:
                    free[min(fitting)[1]] -= length
                else:
                    free.append(capacity - length)
        used = defaultdict(int)
        for run in best_fit_plan(counts, capacity):
            for i in range(run.count):
                where = run.bin + i // run.per_bin
                assert used[where] == run.offset + i % run.per_bin * run.length
                used[where] += run.length
        assert sorted(capacity - n for n in used.values()) == sorted(free)


def test_empty_table(spark):
    assert pack(empty_documents(spark), VOCABULARY).collect() == []
