import re

import numpy as np
import xxhash

from emberlake.operators.components import components
from emberlake.llm.near_duplicates import fingerprint, group_links, near_duplicates
from tests.llm.corpus import documents, empty_documents, made_up_texts


def plain_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, linked):
    """Smallest reachable node of each, by following every link."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_same_groups_as_comparing_all_pairs(spark):
    texts = made_up_texts(150)
    base = "birch cedar dune ember fern grove heath iris jade " * 30
    texts += [base + str(i) for i in range(60)]
    prints = [plain_fingerprint(t) for t in texts]
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    expected = roots(range(len(texts)), pairs)
    found = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {
        i: (prints[i], expected[i]) for i in range(len(texts))}


def test_large_group_is_connected_without_all_pairs():
    pick = np.random.default_rng(2)
    prints = np.unique(pick.integers(0, 2**14, 5000, dtype=np.uint64))
    links = [(int(a), int(b)) for x, y in group_links(prints, 2, list(range(14))) for a, b in zip(x, y)]
    assert len(links) < 20 * len(prints)
    known = set(map(int, prints))
    near = [(p, q) for p in known for i in range(14) for j in range(i, 14)
            if (q := p ^ (1 << i) ^ ((1 << j) if j > i else 0)) in known]
    assert roots(known, links) == roots(known, near)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(8, 40)]
    found = components(spark.createDataFrame(chain + star + [(3, 3)], "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {**{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(8, 40)}}


def test_no_words_and_empty_table(spark):
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0
    assert near_duplicates(empty_documents(spark)).collect() == []
