import os

import sentencepiece

from emberlake.llm.token_counts import count_tokens
from tests.llm.corpus import documents, empty_documents, made_up_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_equal_encoding_whole_texts(spark):
    texts = made_up_texts(200)
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(documents(spark, texts), MODEL).collect()}
    assert found == {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(texts)}


def test_empty_table_and_repeated_rows(spark):
    assert count_tokens(empty_documents(spark), MODEL).collect() == []
    docs = documents(spark, ["a b", "c"])
    assert count_tokens(docs.union(docs), MODEL).count() == 4
