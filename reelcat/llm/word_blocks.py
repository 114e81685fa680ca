"""Joining whole documents with a table of words, without a row per word occurrence.

Documents are taken in blocks. Within a block its distinct words are numbered,
and the documents become one sequence of word numbers. Only the distinct
words of each block are joined with the table, on the word; what they are
joined with goes back to the block and from there to each position.

The documents are read once for the words and once for the sequences. The id of
a block is a digest of its words, so if a table changed between both readings,
the blocks would not meet, and the job fails instead of mixing words up.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat.llm.arrow_text import Tokens, as_array, release_memory, split, word_hashes

BLOCK_BYTES = 6 << 20


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in blocks of at most ``BLOCK_BYTES`` bytes of text, or one row if that alone has more.

    Blocks run across batches, since these end at other rows when other columns are read.
    """
    held, room = [], BLOCK_BYTES
    for batch in batches:
        ends, start = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64), 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = int(np.searchsorted(ends, before + room, "right"))
            if stop <= start and held:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, room = [], BLOCK_BYTES
                continue
            stop = max(stop, start + 1)
            held.append(batch.slice(start, stop - start))
            room -= ends[stop - 1] - before
            start = stop
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _blocks(batches, split_texts: Callable[[pa.Array], Tokens]):
    """Each block's rows, its id and its tokens."""
    for number, piece in enumerate(_cut(batches)):
        tokens = split_texts(as_array(piece["text"]))
        digest = hashlib.blake2b(f"{TaskContext.get().partitionId()} {number} {len(piece)}".encode(), digest_size=8)
        for buffer in tokens.words.buffers()[1:]:
            digest.update(buffer or b"")
        yield piece, int.from_bytes(digest.digest(), "little", signed=True), tokens
        del piece, tokens
    release_memory()


def splitter(classes: np.ndarray, **options: bool) -> Callable[[pa.Array], Tokens]:
    """A function that splits texts in one way, for both functions below."""
    return lambda texts: split(texts, classes, **options)


def packed_block_words(documents: DataFrame, text: str, split_texts: Callable[[pa.Array], Tokens], parts: int) -> DataFrame:
    """The distinct words of each ``block``, as few rows: one for each of ``parts`` parts that words fall into by their hash.

    ``words`` has the words of a part, each followed by a line break, and ``codes`` their packed codes.
    """

    def words(batches):
        for _, block, tokens in _blocks(batches, split_texts):
            part = (word_hashes(tokens.words) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            bounds = np.searchsorted(part[order], np.arange(parts + 1)).tolist()
            texts = tokens.words.to_numpy(zero_copy_only=False)[order]
            for number, (start, stop) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                if stop > start:
                    joined = "".join(f"{word}\n" for word in texts[start:stop].tolist()).encode()
                    yield pa.RecordBatch.from_pylist(
                        [{"part": number, "block": block, "size": len(joined), "words": pa.compress(joined, codec="zstd", asbytes=True), "codes": packed(order[start:stop])}],
                        pa.schema({"part": pa.int32(), "block": pa.int64(), "size": pa.int64(), "words": pa.binary(), "codes": pa.binary()}))

    return documents.select(F.col(text).alias("text")).mapInArrow(words, "part int, block long, size long, words binary, codes binary")


def block_words(documents: DataFrame, text: str, split_texts: Callable[[pa.Array], Tokens], counted: str | None = None) -> DataFrame:
    """The distinct ``word``s of each ``block`` with their ``code`` in it.

    ``n`` is the number of occurrences in documents for which the boolean column ``counted`` holds.
    """

    def words(batches):
        for piece, block, tokens in _blocks(batches, split_texts):
            use = np.repeat(piece["counted"].to_numpy(zero_copy_only=False).astype(bool), tokens.counts)
            n = np.bincount(tokens.codes[use], minlength=len(tokens.words))
            size = len(tokens.words)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(size, block)), pa.array(np.arange(size, dtype=np.int32)), tokens.words, pa.array(n.astype(np.int64))],
                names=["block", "code", "word", "n"])

    use = F.lit(False) if counted is None else F.coalesce(F.col(counted), F.lit(False))
    return documents.select(F.col(text).alias("text"), use.alias("counted")).mapInArrow(words, "block long, code int, word string, n long")


def packed(numbers: np.ndarray) -> bytes:
    """Non-negative numbers in few bytes: all their first bytes, then all second ones and so on, compressed."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return len(numbers).to_bytes(4, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that ``packed`` took."""
    size = int.from_bytes(data[:4], "little")
    planes = pa.decompress(data[4:], decompressed_size=4 * size, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, size).T).view("<u4").ravel().astype(np.int64)


def with_block_words(documents: DataFrame, columns: dict[str, str], text: str, split_texts: Callable[[pa.Array], Tokens], words: DataFrame,
                     function: Callable[[pa.Table, np.ndarray, np.ndarray, pa.Table], pa.Table], schema: str | T.StructType) -> DataFrame:
    """Bring rows about the words of each ``block`` back to its documents.

    ``function`` gets the documents' ``columns`` under their new names, all word codes of the block, where each
    document starts and ends among them, and the block's rows of ``words`` in any order; it returns the result's rows.
    """

    def code(batches):
        for piece, block, tokens in _blocks(batches, split_texts):
            rows = pa.BufferOutputStream()
            with pa.ipc.new_stream(rows, (kept := piece.select(list(columns))).schema) as stream:
                stream.write_batch(kept)
            yield pa.RecordBatch.from_pylist([{"block": block, "rows": rows.getvalue().to_pybytes(), "counts": packed(tokens.counts), "codes": packed(tokens.codes)}],
                                             pa.schema({"block": pa.int64(), "rows": pa.binary(), "counts": pa.binary(), "codes": pa.binary()}))

    def attach(coded: pa.Table, own_words: pa.Table) -> pa.Table:
        results = []
        for row in coded.to_pylist():  # one, unless two blocks are equal
            codes = unpacked(row["codes"])
            if len(codes) and not len(own_words):
                raise RuntimeError("the documents changed while they were read")
            rows = pa.ipc.open_stream(row["rows"]).read_all()
            results.append(function(rows, codes, np.concatenate([[0], np.cumsum(unpacked(row["counts"]))]), own_words))
            del codes, rows
            release_memory()
        return pa.concat_tables(results) if results else pa.schema([]).empty_table()

    narrow = documents.select(*(F.col(old).alias(new) for new, old in columns.items()), F.col(text).alias("text"))
    coded = narrow.mapInArrow(code, "block long, rows binary, counts binary, codes binary")
    return coded.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(attach, schema)
