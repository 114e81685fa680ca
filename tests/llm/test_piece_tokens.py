import os
import random

import pytest
import sentencepiece

from reelcat.llm.piece_tokens import MODEL_FILE, decode_documents, encode_documents, read_model

PARTS = [" ", "  ", "   ", "\n", "\t", "a", "aa", "aaaa", "The", "ing", "tion", "É", "é", "́", "　", "中", "▁", "<s>", "</s>", "<0x0A>", "<unk>", "'s",
         "12", "000", "!", "...", "====", "\x00", "\xa0", "😀", "Σ", "word", "�", "ſ", "straße"]


@pytest.fixture(scope="module")
def model():
    return read_model()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def test_equals_the_library(spark, documents_of, model, library):
    chance = random.Random(3)
    texts = ["".join(chance.choices(PARTS, k=chance.randint(0, 14))) for _ in range(4000)]
    texts += ["".join(chance.choices("etaoinshrdlu", k=chance.randint(1, 40))) for _ in range(3000)]
    texts += [None, "", " ", "  ", "Some Words. " * 9000, "x" * 30000, "ab" * 9000, "again", "again"]
    table = documents_of(texts, ids=["own"] * len(texts), id=[1] * len(texts))
    rows = decode_documents(encode_documents(table, model), model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "")
        assert row.ids == ids, repr(texts[row.doc_id])
        assert row.text == library.decode(ids), repr(texts[row.doc_id])


def test_decodes_any_ids_as_the_library_does(spark, model, library):
    chance = random.Random(4)
    lists = [[chance.choice([chance.randrange(3, 259), chance.randrange(259, 32000)]) for _ in range(chance.randint(1, 6))] for _ in range(2000)]
    table = spark.createDataFrame(list(enumerate([*lists, [], None])), "doc_id long, ids array<int>")
    for row in decode_documents(table, model).collect():
        assert row.text == library.decode(row.ids or []), row.ids


def test_empty_table(documents_of, model):
    assert decode_documents(encode_documents(documents_of(["a"]).limit(0), model), model).count() == 0
