"""Token ids of documents as length-delimited binary records, with an index for shuffled reads.

A record file is a row of records. Each record holds:

* 8 bytes: length of the payload, unsigned, little-endian
* 4 bytes: masked CRC-32C of these 8 bytes
* the payload: the token ids of one document, little-endian, of 2 bytes each if the vocabulary allows, else 4
* 4 bytes: masked CRC-32C of the payload

The index is a Parquet table with one row per document: its id, the record's
file, position and payload size, the bytes per token id, and ``start``, the
number of tokens in all documents before it. Documents are in ascending order
of their id over all files, null first; documents that share an id are ordered
by a hash of their text.

Every write attempt makes a file of its own name, and only files named in the
index count, so a task that is run again after a lost executor does no harm.
"""

import struct
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from reelcat.llm.arrow_text import as_array, pieces
from reelcat.llm.tokens import tokenizer_text, word_encoder
from reelcat.session import fresh_dir, read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
READ_BYTES = 4 << 20
BLOCK = 512


def _crc_table() -> np.ndarray:
    """CRC-32C register after two more zero bytes, by its lower 16 bits."""
    table = np.arange(1 << 16, dtype=np.uint32)
    for _ in range(16):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0x82F63B78), table >> 1).astype(np.uint32)
    return table


CRC_TABLE = _crc_table()


def _fed(register: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Registers after the byte pairs of each column."""
    for pair in pairs:
        register = register ^ pair
        register = (register >> 16) ^ CRC_TABLE[register & 0xFFFF]
    return register


# Registers after BLOCK zero bytes, by each of their four bytes
CRC_BLOCK = [_fed(np.arange(256, dtype=np.uint32) << np.uint32(8 * k), np.zeros((BLOCK // 2, 1), np.uint32)) for k in range(4)]


def masked_crc32c(parts: list[np.ndarray]) -> np.ndarray:
    """Masked CRC-32C of some byte arrays of even, positive length.

    All blocks of all parts are summed side by side, then the sums of each part are chained.
    """
    sizes = np.array([len(p) for p in parts])
    blocks = -(-sizes // BLOCK)
    ends = np.cumsum(blocks)
    padded = np.zeros(int(ends[-1]) * BLOCK, np.uint8)
    for part, end in zip(parts, (ends * BLOCK).tolist(), strict=True):
        padded[end - len(part) : end] = part  # zeros before the first byte do not count
    sums = _fed(np.zeros(int(ends[-1]), np.uint32), np.ascontiguousarray(padded.view("<u2").reshape(-1, BLOCK // 2).T))
    # The start value 0xFFFFFFFF moves on by as many bytes as the first block of a part has
    moved = [np.full(1, 0xFFFFFFFF, np.uint32)]
    for _ in range(BLOCK // 2):
        moved.append(_fed(moved[-1], np.zeros((1, 1), np.uint32)))
    total = np.concatenate(moved)[(sizes - (blocks - 1) * BLOCK) // 2] ^ sums[ends - blocks]
    for step in range(1, int(blocks.max())):
        more = np.flatnonzero(blocks > step)
        old = total[more]
        moved_on = CRC_BLOCK[0][old & 0xFF] ^ CRC_BLOCK[1][(old >> 8) & 0xFF] ^ CRC_BLOCK[2][(old >> 16) & 0xFF] ^ CRC_BLOCK[3][old >> 24]
        total[more] = moved_on ^ sums[(ends - blocks)[more] + step]
    total = ~total
    return ((total >> 15) | (total << 17)) + np.uint32(0xA282EAD8)


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _frames(payloads: list[np.ndarray]) -> list[bytes]:
    """The records of some payloads."""
    sizes = np.array([p.nbytes for p in payloads], "<u8")
    of_sizes = masked_crc32c(list(sizes.view(np.uint8).reshape(-1, 8))).tolist()
    of_payloads = masked_crc32c([p.view(np.uint8) for p in payloads]).tolist()
    return [struct.pack("<QI", p.nbytes, a) + p.tobytes() + struct.pack("<I", b) for p, a, b in zip(payloads, of_sizes, of_payloads, strict=True)]


def write_token_records(documents: DataFrame, folder: str, tokenizer: str, document_id: str = "doc_id", text: str = "text",
                        end: int = END_OF_DOCUMENT) -> DataFrame:
    """Encode all texts, write them as records below a new ``folder``, and return the index.

    ``tokenizer`` is the definition of a byte-level tokenizer as JSON text. Each document gets the id ``end``
    appended; null texts count as empty, so they have that id alone.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer)
    fields = [documents.schema[document_id], *T.StructType.fromDDL("part int, file string, position long, size int, id_bytes int, start long").fields]

    def write(batches):
        encoder, part = word_encoder(definition.value), TaskContext.get().partitionId()
        name = f"{folder.rstrip('/')}/part-{part:06d}-{uuid.uuid4().hex}.records"
        store, path = _filesystem(name)
        store.create_dir(path.rpartition("/")[0])
        position = start = 0
        with store.open_output_stream(path) as out:
            for piece in pieces(batches, "text"):
                ids = encoder.encode(as_array(piece["text"]), end)
                records = _frames(ids)
                out.write(b"".join(records))
                positions = position + np.cumsum([0, *map(len, records)])
                starts = start + np.cumsum([0, *map(len, ids)])
                position, start = int(positions[-1]), int(starts[-1])
                n = len(ids)
                yield pa.RecordBatch.from_arrays(
                    [piece["id"], pa.array([part] * n, pa.int32()), pa.array([name] * n), pa.array(positions[:-1]),
                     pa.array([i.nbytes for i in ids], pa.int32()), pa.array([encoder.dtype.itemsize] * n, pa.int32()), pa.array(starts[:-1])],
                    names=[f.name for f in fields])

    ordered = (documents.select(F.col(document_id).alias("id"), F.col(text).alias("text"))
               .repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text")))
    ordered.mapInArrow(write, T.StructType(fields)).write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")
    # One row per file: where its tokens start among all
    n_tokens = F.sum((F.col("size") / F.col("id_bytes")).cast("long"))
    before = (parts.groupBy("part").agg(n_tokens.alias("n"))
              .select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")))
    return parts.join(before, "part").withColumn("start", F.col("start") + F.col("before")).drop("part", "before")


def read_token_records(index: DataFrame) -> DataFrame:
    """The documents of an index with their token ids, as read from the record files.

    Replaces the columns ``file``, ``position``, ``size`` and ``id_bytes`` by ``ids``, the token ids as
    little-endian unsigned 32-bit integers. The index may be filtered or shuffled before. Fails on a wrong checksum.
    """
    kept = [f for f in index.schema.fields if f.name not in ("file", "position", "size", "id_bytes")]

    def read(batches):
        opened: tuple[str, pa.NativeFile | None] = ("", None)
        for batch in batches:
            names, positions, sizes = (batch[c].to_pylist() for c in ("file", "position", "size"))
            row = 0
            while row < len(names):
                # Neighbouring records are read at once
                stop, end = row + 1, positions[row] + sizes[row] + 16
                while stop < len(names) and names[stop] == names[row] and positions[stop] == end and end - positions[row] < READ_BYTES:
                    end += sizes[stop] + 16
                    stop += 1
                if opened[0] != names[row]:
                    store, path = _filesystem(names[row])
                    opened = (names[row], store.open_input_file(path))
                data = np.frombuffer(opened[1].read_at(end - positions[row], positions[row]), np.uint8)
                at = np.array(positions[row:stop]) - positions[row]
                payloads = [data[a + 12 : a + 12 + n] for a, n in zip(at.tolist(), sizes[row:stop], strict=True)]
                if b"".join(_frames(payloads)) != data.tobytes():
                    raise ValueError(f"damaged record in {names[row]}, bytes {positions[row]} to {end}")
                kinds = batch["id_bytes"].to_pylist()[row:stop]
                ids = [p.view(f"<u{k}").astype("<u4").tobytes() for p, k in zip(payloads, kinds, strict=True)]
                part = batch.slice(row, stop - row)
                yield pa.RecordBatch.from_arrays([*(part[f.name] for f in kept), pa.array(ids, pa.binary())], names=[*(f.name for f in kept), "ids"])
                row = stop

    return index.mapInArrow(read, T.StructType([*kept, T.StructField("ids", T.BinaryType())]))


def token_record_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token records, read them back, and give each document's place, length and checksum."""
    tokenizer = tokenizer_text(TOKENIZER_FILE, tokenizer_dir)
    index = write_token_records(read_table(spark, tables_dir, "documents"), fresh_dir(spark, "token-records"), tokenizer)
    return read_token_records(index).select(
        "doc_id", "start", F.expr("cast(length(ids) div 4 as long)").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
