"""Encoding with a byte-level tokenizer file, one distinct word at a time.

A byte-level tokenizer never merges across a white-space character that is
followed by a visible one, nor from a letter to a punctuation mark. Texts are
cut there, and each distinct part is encoded once by the tokenizers library.
"""

import functools
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelcat.llm.arrow_text import LETTER, MARK, SPACED, text_bytes

# Bytes that start a visible character: printable ASCII, and the first bytes of ranges without white space
VISIBLE = np.zeros(256, bool)
VISIBLE[0x21:0x7F] = VISIBLE[0xC3:0xE0] = VISIBLE[0xE4:0xEE] = True

# Parts that are one unit for the merges; all characters of these ranges are letters
PLAIN = re.compile(" ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+")

CACHED_WORDS = 1_000_000
GROUP = 1000


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else the next free one."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()


def tokenizer_text(file_name: str, folder: str | None = None) -> str:
    """A tokenizer file of the folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts to token ids as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    Up to ``CACHED_WORDS`` parts are remembered between batches.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}

    def _parts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All parts in a row, and the number of parts up to the end of each text, after a first 0."""
        data, offsets = text_bytes(texts)
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = (SPACED[data[:-1]] == 0) & VISIBLE[data[1:]]
        cut[1:-1] |= LETTER[data[:-1]] & MARK[data[1:]]
        for token in self.special:
            for row in np.flatnonzero(pc.match_substring(texts, token).to_numpy(zero_copy_only=False)):
                cut[offsets[row] : offsets[row + 1]] = False
        # A white-space character at the end of a text has its follower in the next one
        cut[offsets[1:][offsets[1:] > offsets[:-1]] - 1] &= np.diff(offsets)[np.diff(offsets) > 0] == 1
        cut[offsets] = True
        starts = np.flatnonzero(cut)
        parts = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data))
        return parts, np.searchsorted(starts, offsets)

    def encode(self, texts: pa.Array, end: int | None = None) -> list[np.ndarray]:
        """Token ids of each text, with ``end`` appended if given."""
        if not sum(text_bytes(texts)[1][-1:]):
            return [np.array([] if end is None else [end], self.dtype)] * len(texts)
        parts, ends = self._parts(texts)
        coded = parts.dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) + len(words) > CACHED_WORDS:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        model, other = self.tokenizer.model, []
        for word in new:
            if PLAIN.fullmatch(word):
                letters = word.encode().decode("latin-1").translate(BYTE_LETTERS)
                self.known[word] = array(self.dtype.char, [t.id for t in model.tokenize(letters)]).tobytes()
            else:
                other.append(word)
        for start in range(0, len(other), GROUP):
            group = other[start : start + GROUP]
            for word, encoding in zip(group, self.tokenizer.encode_batch_fast(group, add_special_tokens=False), strict=True):
                self.known[word] = array(self.dtype.char, encoding.ids).tobytes()
        ids = pa.array([self.known[w] for w in words], pa.binary()).take(coded.indices)
        data, offsets = text_bytes(ids)
        flat, bounds = data.view(self.dtype), offsets[ends] // self.dtype.itemsize
        out = [flat[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        return out if end is None else [np.append(x, self.dtype.type(end)) for x in out]


@functools.lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this process, which all its tasks share."""
    return WordEncoder(definition)
