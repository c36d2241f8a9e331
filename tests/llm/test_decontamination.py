import re

from emberlake.llm.decontamination import find_passages
from tests.llm.corpus import documents, empty_documents, made_up_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window=10):
    doc, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        n = min(window, len(item))
        for i in range(len(item) - n + 1 if item else 0):
            for k in range(len(doc) - n + 1):
                if doc[k:k + n] == item[i:i + n]:
                    hit.update(range(k, k + n))
                    names.add(str(name))
    return len(doc), hit, sorted(names)


def test_same_words_as_brute_force(spark):
    texts = made_up_texts(120)
    items = [(10, texts[40]), (9, "Amber"), (8, "cedar, DUNE"), (7, None), (6, "..."), (5, texts[60]), (5, texts[61]),
             (4, "same line here same")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = {i: brute_force(t, items) for i, t in enumerate(texts)}
    for block in (2_000_000, 300):  # one search table, then several
        found = find_passages(documents(spark, texts), bench, block_bytes=block).collect()
        assert {r.doc_id: (r.n_words, {w for s in r.spans for w in range(s.start, s.end)}, r["items"])
                for r in found} == expected


def test_empty_tables(spark):
    bench = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(empty_documents(spark), bench).collect() == []
    assert find_passages(documents(spark, ["a b"]), bench).first()["items"] == []
