"""Encoding with a tokenizer that drops white space, through a table of distinct words.

Texts are split into words in Spark tasks, each distinct word of the corpus is
encoded once, and the token ids are joined back to every position. Decoding
joins each id with its piece of the vocabulary.

Null texts count as empty and give no ids. Repeated documents are encoded one
by one. Only the id and text columns are read, so others may have any name.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from reelcat.llm.arrow_text import SPACED, pieces, release_memory, text_bytes
from reelcat.llm.tokens import GROUP, tokenizer_text, word_encoder
from reelcat.llm.word_blocks import packed, packed_block_words, splitter, unpacked, with_block_words
from reelcat.session import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
# The word table is dealt out in a few more parts than Spark has shuffle partitions, to even them out
PARTS_PER_PARTITION = 4
# No unit of the tokenizer crosses white space or starts with a letter and goes on with a mark
SPLIT = splitter(SPACED, before_marks=True)


def encode_documents(documents: DataFrame, tokenizer: str, document_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id of each document and ``ids``, its token ids as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the definition, as JSON text, of a tokenizer whose units are words without white space.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer)

    def encode(batches):
        """Joins the words of all blocks that fall into one part with their ids; each is encoded once."""
        known: dict[str, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                words = pa.decompress(row["words"], decompressed_size=row["size"], codec="zstd", asbytes=True).decode().split("\n")[:-1]
                new = [word for word in words if word not in known]
                for start in range(0, len(new), GROUP):
                    group = new[start : start + GROUP]
                    encodings = word_encoder(definition.value).tokenizer.encode_batch_fast(group, add_special_tokens=False)
                    known.update((word, np.array(e.ids, np.uint32)) for word, e in zip(group, encodings, strict=True))
                ids = [known[word] for word in words]
                yield pa.RecordBatch.from_pylist(
                    [{"block": row["block"], "codes": row["codes"], "sizes": packed(np.array([len(i) for i in ids])), "ids": packed(np.concatenate(ids))}],
                    pa.schema({"block": pa.int64(), "codes": pa.binary(), "sizes": pa.binary(), "ids": pa.binary()}))
        # A worker lives on after the task; it should not keep the tokenizer
        word_encoder.cache_clear()
        known.clear()
        release_memory()

    parts = PARTS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    encoded = packed_block_words(documents, text, SPLIT, parts).repartition("part").mapInArrow(encode, "block long, codes binary, sizes binary, ids binary")

    def join_ids(rows, codes, ends, own_words):
        own, sizes, ids = (np.concatenate([np.zeros(0, np.int64), *map(unpacked, own_words[c].to_pylist())]) for c in ("codes", "sizes", "ids"))
        offsets = pa.py_buffer(np.concatenate([[0], 4 * np.cumsum(sizes)]).astype(np.int32))
        by_word = pa.Array.from_buffers(pa.binary(), len(own), [None, offsets, pa.py_buffer(ids.astype("<u4"))])
        placed = by_word.take(pa.array(np.argsort(own)[codes]))
        bounds = pa.py_buffer(text_bytes(placed)[1][ends].astype(np.int32))
        return pa.table({"id": rows["id"], "ids": pa.Array.from_buffers(pa.binary(), len(rows), [None, bounds, placed.buffers()[2] or pa.py_buffer(b"")])})

    schema = T.StructType([T.StructField("id", documents.schema[document_id].dataType), T.StructField("ids", T.BinaryType())])
    return with_block_words(documents, {"id": document_id}, text, SPLIT, encoded, join_ids, schema).withColumnRenamed("id", document_id)


def decode_documents(encoded: DataFrame, tokenizer: str, document_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The id of each document and its ``text``: the pieces of its ``ids``, with a space between two of them.

    The id-to-piece table is the tokenizer's vocabulary, special tokens included. The tokenizer must have no
    decoder of its own. Ids that the vocabulary lacks are skipped.
    """
    vocabulary = Tokenizer.from_str(tokenizer).get_vocab(with_added_tokens=True)
    by_id = [""] * (max(vocabulary.values()) + 2)
    for piece, number in vocabulary.items():
        by_id[number] = f"{piece} "
    table = encoded.sparkSession.sparkContext.broadcast(by_id)

    def decode(batches):
        by_id = pa.array(table.value)
        for piece in pieces(batches, "ids"):
            data, offsets = text_bytes(piece["ids"].cast(pa.binary()))
            numbers = np.minimum(data.view("<u4"), len(by_id) - 1)
            _, ends = text_bytes(found := by_id.take(pa.array(numbers)))
            bounds = ends[offsets // 4]
            joined = found.buffers()[2].to_pybytes() if len(found) else b""
            texts = [joined[a : max(a, b - 1)].decode() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([piece["id"], piece["ids"], pa.array(texts, pa.string())], names=["id", "ids", "text"])

    fields = T.StructType.fromDDL("ids binary, text string").fields
    schema = T.StructType([T.StructField("id", encoded.schema[document_id].dataType), *fields])
    return (encoded.select(F.col(document_id).alias("id"), F.col(ids).alias("ids")).mapInArrow(decode, schema)
            .withColumnRenamed("id", document_id))


def word_token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its number of tokens, and digests of its token ids and of the text decoded from them."""
    tokenizer = tokenizer_text(TOKENIZER_FILE, tokenizer_dir)
    decoded = decode_documents(encode_documents(read_table(spark, tables_dir, "documents"), tokenizer), tokenizer)
    return decoded.select("doc_id", F.expr("cast(length(ids) div 4 as long)").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
