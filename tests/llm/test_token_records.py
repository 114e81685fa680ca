import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelcat.llm.token_records import TOKENIZER_FILE, masked_crc32c, read_token_records, write_token_records
from reelcat.llm.tokens import WordEncoder, tokenizer_text
from reelcat.session import fresh_dir

PARTS = [" ", "  ", "\n", "\r\n", "a", "Bc", "é", " ", "中", "<|endoftext|>", "'s", "12", "!", ",", "\x1c", "\x85", " ", "́", "😀", "word"]


@pytest.fixture(scope="module")
def definition():
    return tokenizer_text(TOKENIZER_FILE)


def plain_crc32c(data):
    register = 0xFFFFFFFF
    for byte in data:
        register ^= byte
        for _ in range(8):
            register = (register >> 1) ^ (0x82F63B78 if register & 1 else 0)
    return register ^ 0xFFFFFFFF


def test_checksum():
    assert plain_crc32c(b"123456789") == 0xE3069283  # the published check value
    chance = random.Random(1)
    parts = [chance.randbytes(n) for n in (2, 8, 510, 512, 514, 1024, 5000)]
    masked = [((c >> 15 | c << 17) + 0xA282EAD8) & 0xFFFFFFFF for c in map(plain_crc32c, parts)]
    assert masked_crc32c([np.frombuffer(p, np.uint8) for p in parts]).tolist() == masked


def test_encodes_like_the_library(definition):
    import pyarrow as pa

    chance, whole, encoder = random.Random(3), Tokenizer.from_str(definition), WordEncoder(definition)
    texts = ["".join(chance.choices(PARTS, k=chance.randint(0, 12))) for _ in range(5000)]
    for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_round_trip_in_order(spark, documents_of, definition):
    whole = Tokenizer.from_str(definition)
    texts = ["Some words, and more.", None, "", "é " * 20_000, "Some words, and more.", "x"]
    table = documents_of(texts, file=["own"] * 6, size=[1] * 6, ids=["own"] * 6).union(spark.sql("select null, 'no id', 'f', 1L, 'i'"))
    index = write_token_records(table, fresh_dir(spark, "records"), definition)
    rows = sorted(read_token_records(index.repartition(3, "doc_id")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 4, 5]
    start = 0
    for row, text in zip(rows, ["no id", *texts], strict=True):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.ids) == (start, np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert spark.range(1).selectExpr("crc32(x'01000000')").first()[0] == zlib.crc32(b"\1\0\0\0")


def test_damage_is_noticed(spark, documents_of, definition):
    index = write_token_records(documents_of(["some words here"]), fresh_dir(spark, "records"), definition)
    path = index.first().file.removeprefix("file:")
    with open("/" + path.lstrip("/"), "r+b") as file:
        file.seek(13)
        file.write(b"\xff")
    with pytest.raises(Exception, match="damaged record"):
        read_token_records(index).collect()


def test_empty_table(spark, documents_of, definition):
    index = write_token_records(documents_of(["a"]).limit(0), fresh_dir(spark, "records"), definition)
    assert read_token_records(index).count() == 0
