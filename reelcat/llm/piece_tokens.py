"""SentencePiece encoding and decoding with a model that merges pieces (BPE).

What a text is split into can be read off its prefixes. Each prefix, taken as a
text of its own, ends with one certain piece; the splitting of the prefix before
that piece is the same as alone. So a table with the last piece of each prefix
is enough, and the pieces of the text follow from its end backwards. An automaton
over the vocabulary finds the pieces that end at a position. The one that counts
is the one that stays apart from the last piece before it when both are merged.

No piece has a space after another character, so texts are cut before their
spaces and each distinct part is encoded once in a process.

Null and empty texts give no ids, and repeated documents are encoded one by one.
Only the id and text columns are read, so others may have any name.
"""

import codecs
import functools
import os
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat.llm.arrow_text import as_array, pieces, text_bytes
from reelcat.session import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in the pieces of a model
CACHED_PARTS = 200_000
NEVER = -float("inf")


class PieceModel(NamedTuple):
    """Pieces by id, with plain spaces: those that merges make, with their scores, and what each id decodes to."""

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    decoded: list[bytes]


def read_model(file_name: str = MODEL_FILE, folder: str | None = None) -> PieceModel:
    """A model file of the folder, by default the one that TOKENIZER_DIR names.

    The model must merge pieces, write unknown characters as bytes and leave texts as they are but for a first space.
    """
    from sentencepiece import sentencepiece_model_pb2 as definition

    model = definition.ModelProto()
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), "rb") as file:
        model.ParseFromString(file.read())
    kind, rules, trained = definition.ModelProto.SentencePiece, model.normalizer_spec, model.trainer_spec
    plain = not rules.precompiled_charsmap and rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
    if not plain or trained.model_type != trained.BPE or not trained.byte_fallback or trained.treat_whitespace_as_suffix:
        raise ValueError(f"{file_name} is not a merging model with bytes for unknown characters and unchanged texts")
    texts = [p.piece.replace(SPACE, " ") for p in model.pieces]
    normal = {texts[i]: i for i, p in enumerate(model.pieces) if p.type == kind.NORMAL}
    if any(p.type in (kind.USER_DEFINED, kind.UNUSED) for p in model.pieces) or any(" " in text.lstrip(" ") for text in normal):
        raise ValueError(f"{file_name} has pieces of a kind that is not supported")
    decoded = {kind.CONTROL: lambda _: b"", kind.UNKNOWN: lambda _: trained.unk_surface.encode(), kind.BYTE: lambda text: bytes([int(text[3:5], 16)])}
    return PieceModel(
        {text: model.pieces[i].score for text, i in normal.items()}, normal,
        [i for _, i in sorted((p.piece, i) for i, p in enumerate(model.pieces) if p.type == kind.BYTE)],
        [decoded.get(p.type, str.encode)(text) for text, p in zip(texts, model.pieces, strict=True)])


class PartEncoder:
    """Encodes parts of texts to ids; up to ``CACHED_PARTS`` parts are remembered between batches."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.automaton = ahocorasick.Automaton()
        for text in model.scores:
            self.automaton.add_word(text, text)
        self.automaton.make_automaton()
        self.merges = functools.lru_cache(len(model.scores))(self._merges)
        self.stay_apart = functools.lru_cache(1 << 19)(self._stay_apart)
        self.known: dict[str, np.ndarray] = {}

    def _merges(self, text: str) -> tuple[list[float], list[str], list[str]]:
        """The scores of the merges within a text in their order, and its first and its last piece before, between and after them."""
        parts, scores, first, last = list(text), [], [text[0]], [text[-1]]
        while True:
            found = [(-self.model.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.model.scores]
            if not found:
                return [*scores, NEVER], first, last
            score, i = min(found)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            scores.append(-score)
            first.append(parts[0])
            last.append(parts[-1])

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging both texts in a row, of which ``left`` may be empty, gives just these two pieces."""
        scores_after, first, _ = self.merges(right)
        if first[-1] != right or not left:
            return first[-1] == right
        scores_before, _, last = self.merges(left)
        i = j = 0
        while True:
            across = self.model.scores.get(last[i] + first[j], NEVER)
            before, after = scores_before[i], scores_after[j]
            # The best merge comes first, and of equal ones the leftmost
            if across > before and across >= after:
                return False
            if before == after == NEVER:
                return True
            if before >= after:
                i += 1
            else:
                j += 1

    def ids(self, part: str) -> np.ndarray:
        """The ids of a part of a text."""
        last = [""] * (len(part) + 1)
        for end, piece in self.automaton.iter(part):
            start = end + 1 - len(piece)
            # Nothing but itself ends with a character that no piece has
            if not last[end + 1] and self.stay_apart(last[start] or part[max(0, start - 1) : start], piece):
                last[end + 1] = piece
        ids, end = [], len(part)
        while end:
            if piece := last[end]:
                ids.append(self.model.ids[piece])
            else:
                piece = part[end - 1]
                ids.extend(self.model.byte_ids[byte] for byte in reversed(piece.encode()))
            end -= len(piece)
        return np.array(ids[::-1], np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        texts = pc.replace_substring(texts, SPACE, " ")
        data, offsets = text_bytes(pc.binary_join_element_wise(pc.if_else(pc.equal(texts, ""), "", " "), texts, ""))
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        cut[offsets] = True
        starts = np.flatnonzero(cut)
        parts = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)).dictionary_encode()
        distinct = parts.dictionary.to_pylist()
        if len(self.known) + len(distinct) > CACHED_PARTS:
            self.known.clear()
        for part in distinct:
            if part not in self.known:
                self.known[part] = self.ids(part)
        ids = pa.array([self.known[part] for part in distinct], pa.list_(pa.int32())).take(parts.indices)
        ends = ids.offsets.to_numpy()[np.searchsorted(starts, offsets)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids.values)


@functools.lru_cache(maxsize=1)
def _encoder(model: Broadcast) -> PartEncoder:
    """The encoder of this process, which all tasks with the same model share."""
    return PartEncoder(model.value)


def encode_documents(documents: DataFrame, model: PieceModel, document_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id of each document and ``ids``, the ids of its pieces, without begin or end ids."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def encode(batches):
        for piece in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays([piece["id"], _encoder(shared).encode(as_array(piece["text"]))], names=["id", "ids"])

    schema = T.StructType([T.StructField("id", documents.schema[document_id].dataType), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return documents.select(F.col(document_id).alias("id"), F.col(text).alias("text")).mapInArrow(encode, schema).withColumnRenamed("id", document_id)


def _replace_each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


def decode_documents(encoded: DataFrame, model: PieceModel, document_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The id of each document, its ``ids`` and the ``text`` that they decode to; bytes that form no character become U+FFFD."""
    shared, space_byte = encoded.sparkSession.sparkContext.broadcast(model.decoded), model.byte_ids[0x20]

    def decode(batches):
        codecs.register_error("replace_each_byte", _replace_each_byte)
        by_id = pa.array(shared.value, pa.binary())
        for batch in batches:
            lists = batch["ids"].fill_null([])
            found = by_id.take(lists.flatten())
            data, ends = text_bytes(found)
            bounds = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)]
            # The first space was put before the text, unless it is a byte of its own
            joined, first = data.tobytes(), pc.list_slice(lists, 0, 1).to_pylist()
            texts = [(joined[a:b] if own == [space_byte] else joined[a:b].removeprefix(b" ")).decode(errors="replace_each_byte")
                     for a, b, own in zip(bounds[:-1].tolist(), bounds[1:].tolist(), first, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["ids"], pa.array(texts, pa.string())], names=["id", "ids", "text"])

    fields = T.StructType.fromDDL("ids array<int>, text string").fields
    schema = T.StructType([T.StructField("id", encoded.schema[document_id].dataType), *fields])
    return encoded.select(F.col(document_id).alias("id"), F.col(ids).alias("ids")).mapInArrow(decode, schema).withColumnRenamed("id", document_id)


def piece_token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its number of tokens, and digests of its token ids and of the text decoded from them."""
    model = read_model(MODEL_FILE, tokenizer_dir)
    decoded = decode_documents(encode_documents(read_table(spark, tables_dir, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
