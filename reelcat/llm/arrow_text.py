"""Splitting text columns into words directly on Arrow buffers.

All word definitions here are given by ASCII separators, so a text can be cut
at byte level: bytes of 0x80 and above always belong to a word. Whole batches
are split with a few NumPy passes, and each distinct word of a batch is held once.
"""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20


def _classes(separators: bytes) -> np.ndarray:
    table = np.ones(256, np.uint8)
    table[list(separators)] = 0
    return table


# Words between white space: [^\x20\x09-\x0D]+
SPACED = _classes(b" \t\n\x0b\x0c\r")
# Words of letters and digits, with all non-ASCII characters: [^\x00-\x2F\x3A-\x60\x7B-\x7F]+ in lower-cased text
ALPHANUMERIC = _classes(bytes(range(0x30)) + bytes(range(0x3A, 0x61)) + bytes(range(0x7B, 0x80)))
# As ALPHANUMERIC, but runs of punctuation are tokens of their own and capitals count as letters
WORDS_AND_MARKS = SPACED.copy()
WORDS_AND_MARKS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 2

# A punctuation mark after an ASCII letter, as at the end of a sentence
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
MARK = np.zeros(256, bool)
MARK[list(b".,;:!?")] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Tokens(NamedTuple):
    """Tokens of a batch of texts: ``words[codes]``, of which each text has ``counts``."""

    codes: np.ndarray
    words: pa.StringArray
    counts: np.ndarray

    def rows(self) -> np.ndarray:
        """The text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def ends(self) -> np.ndarray:
        """For each text, the number of tokens up to its end, after a first 0."""
        return np.concatenate([[0], np.cumsum(self.counts)])


def as_array(column) -> pa.Array:
    """One contiguous string array, with null as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.string()), "")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and ends."""
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    return np.frombuffer(data, np.uint8, ends[-1] - ends[0], ends[0]), ends - ends[0]


def release_memory() -> None:
    """Hand freed memory back to the system. Workers live on after a task, and would keep it beside the next one's."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        trim(0)


def pieces(batches: Iterable[pa.RecordBatch], text: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most so many bytes of text, or one row if that alone has more."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop
    release_memory()


def split(texts: pa.Array, classes: np.ndarray, lower: bool = False, before_marks: bool = False) -> Tokens:
    """Cut texts into runs of bytes of one class; bytes of class 0 separate tokens.

    ``lower`` lower-cases A-Z first; ``before_marks`` also cuts between an ASCII letter and a punctuation mark.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return Tokens(np.zeros(0, np.int64), pa.array([], pa.string()), np.zeros(len(texts), np.int64))
    if lower:
        data = LOWER[data]
    kind = classes[data]
    changed = np.ones(len(data), bool)
    np.not_equal(kind[1:], kind[:-1], out=changed[1:])
    if before_marks:
        changed[1:] |= LETTER[data[:-1]] & MARK[data[1:]]
    changed[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(changed)
    lengths = np.diff(starts, append=len(data))
    used = kind[starts] != 0
    starts, lengths = starts[used], lengths[used]
    ends = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(lengths, out=ends[1:])
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(data[kind != 0]))
    coded = words.dictionary_encode()
    return Tokens(coded.indices.to_numpy().astype(np.int64), coded.dictionary, np.diff(np.searchsorted(starts, offsets)))


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that each input bit changes half of the output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def windows(tokens: Tokens, size: int) -> np.ndarray:
    """Positions at which ``size`` consecutive tokens of one text start."""
    left = np.repeat(tokens.ends()[1:], tokens.counts) - np.arange(len(tokens.codes))
    return np.flatnonzero(left >= size)


def window_hashes(tokens: Tokens, size: int, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``size`` consecutive tokens from each start on."""
    hashes = word_hashes(tokens.words)[tokens.codes]
    total = hashes[starts]
    for step in range(1, size):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + hashes[starts + step])
    return total
