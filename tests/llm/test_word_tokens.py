import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelcat.llm.tokens import tokenizer_text
from reelcat.llm.word_tokens import TOKENIZER_FILE, decode_documents, encode_documents

PARTS = [" ", "  ", "\n", "\r\n", "a", "Bc", "É", "é", "́", "　", "中", "ß", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "'s", "don't",
         "12", "!", ",", ".", "\x1c", "\x85", "\xa0", "😀", "Σ", "word", "="]


@pytest.fixture(scope="module")
def definition():
    return tokenizer_text(TOKENIZER_FILE)


def test_equals_the_library(spark, documents_of, definition):
    chance, whole = random.Random(5), Tokenizer.from_str(definition)
    texts = ["".join(chance.choices(PARTS, k=chance.randint(0, 14))) for _ in range(4000)] + [None, "", " \n", "Some Words. " * 9000, "again", "again"]
    table = documents_of(texts, ids=["own"] * len(texts), block=[1] * len(texts), codes=["x"] * len(texts))
    rows = decode_documents(encode_documents(table, definition), definition).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = whole.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids, repr(texts[row.doc_id])
        assert row.text == whole.decode(ids, skip_special_tokens=False)


def test_empty_table(spark, documents_of, definition):
    assert decode_documents(encode_documents(documents_of(["a"]).limit(0), definition), definition).count() == 0


def test_batches_that_end_at_other_rows(spark, documents_of, definition):
    """The documents are read twice, with other columns; small batches then end at different rows."""
    whole, setting = Tokenizer.from_str(definition), "spark.sql.execution.arrow.maxBytesPerBatch"
    texts = [None if i % 7 == 0 else f"word{i % 50} text {i} " * (i % 90) for i in range(3000)]
    spark.conf.set(setting, 60_000)
    try:
        rows = encode_documents(documents_of(texts).coalesce(2), definition).collect()
    finally:
        spark.conf.unset(setting)
    assert len(rows) == len(texts)
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == whole.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
