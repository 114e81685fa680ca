"""Finding and removing benchmark passages in training documents.

The benchmark items become one generalised suffix automaton over words. Each
document streams through it; at every word the automaton knows the longest
passage ending there that also occurs in an item. A passage of ``window``
words, or a whole item that is shorter, counts as contamination.

Words are runs of ASCII letters and digits and of all non-ASCII characters,
with A-Z lower-cased. Null and empty texts have no words. Repeated documents
are judged one by one; items that share an id count as one item, and an item
without an id marks words but is not listed. Only the id and text columns are
read, so other columns may have any name.

An automaton holds at most ``block_words`` words of items, which bounds the
memory of a worker. Larger benchmarks are cut into several automata, and the
documents pass them one after the other.
"""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat.llm.arrow_text import ALPHANUMERIC, as_array, pieces, split
from reelcat.session import read_table, shared_dir

WINDOW = 10
BLOCK_WORDS = 300_000
# A document loses its contaminated spans, and goes altogether if they are more than this share of its words
MOST_COVERAGE = 0.5
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

_MARKS = "spans array<struct<first:int,last:int>>, items array<string>"


class ItemAutomaton:
    """Suffix automaton of several word sequences, which finds their passages in other sequences.

    ``items`` are (id, words) pairs. A sequence of fewer than ``window`` words is one passage.
    """

    def __init__(self, items: list[tuple[str | None, list[str]]], window: int):
        symbols: dict[str, int] = {}
        self.steps: list[dict[int, int]] = [{}]
        self.shorter, self.length = [-1], [0]
        coded = [(item, [symbols.setdefault(w, len(symbols)) for w in words]) for item, words in items if words]
        for _, word_ids in coded:
            state = 0
            for symbol in word_ids:
                state = self._extend(state, symbol)
        self.words = pa.array(list(symbols), pa.string())
        self.least = min((min(window, len(word_ids)) for _, word_ids in coded), default=1)
        self.passages: dict[int, dict[int, set]] = {}
        for item, word_ids in coded:
            self._mark(item, word_ids, min(window, len(word_ids)))
        self.nearest = self._nearest_passages()

    def _state(self, length: int, steps: dict[int, int], shorter: int) -> int:
        self.steps.append(steps)
        self.length.append(length)
        self.shorter.append(shorter)
        return len(self.length) - 1

    def _extend(self, last: int, symbol: int) -> int:
        """The state of the current sequence with one more word."""
        if symbol in self.steps[last]:
            return self._exact(last, symbol)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and symbol not in self.steps[last]:
            self.steps[last][symbol] = new
            last = self.shorter[last]
        if last >= 0:
            self.shorter[new] = self._exact(last, symbol)
        return new

    def _exact(self, state: int, symbol: int) -> int:
        """The target of a step, split off if it also stands for longer passages."""
        target = self.steps[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.steps[target]), self.shorter[target])
        self.shorter[target] = copy
        while state >= 0 and self.steps[state].get(symbol) == target:
            self.steps[state][symbol] = copy
            state = self.shorter[state]
        return copy

    def _mark(self, item: str | None, word_ids: list[int], size: int) -> None:
        state = 0
        for position, symbol in enumerate(word_ids, 1):
            state = self.steps[state][symbol]
            if position >= size:
                passage = state
                while self.length[self.shorter[passage]] >= size:
                    passage = self.shorter[passage]
                self.passages.setdefault(passage, {}).setdefault(size, set()).add(item)

    def _nearest_passages(self) -> list[int]:
        """For each state, the first one with passages on its way to the empty passage, or -1."""
        nearest = [-1] * len(self.length)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            nearest[state] = state if state in self.passages else nearest[self.shorter[state]]
        return nearest

    def scan(self, word_ids: list[int]) -> tuple[list[list[int]], set]:
        """Spans (first word, word after the last) that passages cover, and the ids of their items."""
        state = matched = 0
        spans: list[list[int]] = []
        found: set = set()
        for position, symbol in enumerate(word_ids, 1):
            while state and symbol not in self.steps[state]:
                state = self.shorter[state]
                matched = self.length[state]
            state = self.steps[state].get(symbol, 0)
            matched = matched + 1 if state else 0
            passage, longest = self.nearest[state], 0
            while passage > 0:
                for size, items in self.passages[passage].items():
                    if size <= matched:
                        longest = max(longest, size)
                        found |= items
                passage = self.nearest[self.shorter[passage]]
            if longest:
                first = position - longest
                while spans and spans[-1][0] >= first:
                    spans.pop()
                if spans and spans[-1][1] >= first:
                    spans[-1][1] = position
                else:
                    spans.append([first, position])
        return spans, found

    def find(self, texts: pa.Array) -> tuple[np.ndarray, dict[int, tuple[list, set]]]:
        """Words of each text, and what ``scan`` finds in those texts that have a passage."""
        tokens = split(texts, ALPHANUMERIC, lower=True)
        known = pc.fill_null(pc.index_in(tokens.words, value_set=self.words), -1).to_numpy()
        ids, ends = known[tokens.codes], tokens.ends()
        # Only runs of words that all occur in items can hold a passage
        cut = np.ones(len(ids) + 1, bool)
        cut[1:-1] = (ids[1:] < 0) | (ids[:-1] < 0)
        cut[ends] = True
        starts = np.flatnonzero(cut)
        long = np.diff(starts) >= self.least
        found: dict[int, tuple[list, set]] = {}
        for start, stop in zip(starts[:-1][long].tolist(), starts[1:][long].tolist(), strict=True):
            spans, items = self.scan(ids[start:stop].tolist())
            if spans:
                row = int(np.searchsorted(ends, start, "right")) - 1
                row_spans, row_items = found.setdefault(row, ([], set()))
                row_spans += [(start - int(ends[row]) + a, start - int(ends[row]) + b) for a, b in spans]
                row_items |= items
        return tokens.counts, found


def _item_words(text: str | None) -> list[str]:
    return [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]


def _blocks(items: DataFrame, item_id: str, text: str, window: int, block_words: int) -> Iterator[ItemAutomaton]:
    """Automata of at most about ``block_words`` words each.

    Long items are cut into parts that overlap by a window less one word, so no passage is lost.
    """
    size = max(block_words // 10, 2 * window)
    words = F.regexp_extract_all(text, F.lit(WORD.pattern), 0)
    parts = items.dropna(subset=[text]).select(F.col(item_id).cast("string").alias("item"), words.alias("words")).select(
        "item",
        F.explode(F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)), F.lit(size - window + 1)),
                              lambda start: F.slice("words", start + 1, size))).alias("words"),
    )
    total = parts.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = -(-total // block_words) or 1
    for block in range(blocks):
        rows = parts.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block).collect()
        yield ItemAutomaton([(r.item, _item_words(" ".join(r.words))) for r in rows], window)


def _scan(documents: DataFrame, text: str, automata: Iterator[ItemAutomaton], last: Callable, schema) -> DataFrame:
    """Pass the documents by each automaton; ``last`` makes the result from rows, word counts and findings."""
    context = documents.sparkSession.sparkContext
    marked = documents.select(F.struct("*").alias("document"), F.col(text).alias("text"),
                              F.expr("cast(array() as array<struct<first:int,last:int>>)").alias("spans"),
                              F.expr("cast(array() as array<string>)").alias("items"))
    passing, automaton = marked.schema, next(automata)
    for following in [*automata, None]:
        shared = context.broadcast(automaton)

        def match(batches, shared=shared, final=following is None):
            for piece in pieces(batches, "text"):
                n_words, found = shared.value.find(as_array(piece["text"]))
                earlier = {i: x for i, x in enumerate(zip(piece["spans"].to_pylist(), piece["items"].to_pylist(), strict=True)) if x[0]}
                for row, (spans, ids) in earlier.items():
                    row_spans, row_ids = found.setdefault(row, ([], set()))
                    row_spans += [(s["first"], s["last"]) for s in spans]
                    row_ids |= set(ids)
                if final:
                    yield last(piece["document"], n_words, found)
                    continue
                spans = [[{"first": a, "last": b} for a, b in found[i][0]] if i in found else [] for i in range(len(piece))]
                ids = [[x for x in found[i][1] if x is not None] if i in found else [] for i in range(len(piece))]
                yield pa.RecordBatch.from_arrays(
                    [piece["document"], piece["text"], pa.array(spans, piece.schema.field("spans").type), pa.array(ids, piece.schema.field("items").type)],
                    schema=piece.schema)

        marked = marked.mapInArrow(match, schema if following is None else passing)
        if following is not None:
            shared_dir(documents.sparkSession)
            marked = marked.checkpoint()
            automaton = following
    return marked


def _covered(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words as disjoint spans in order."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def find_contamination(documents: DataFrame, items: DataFrame, document_id: str = "doc_id", item_id: str = "item_id",
                       text: str = "text", window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per document: its id, ``n_words``, the contaminated word ``spans`` and the sorted ids of their ``items``.

    Spans are disjoint and in order; each has the position of its first word and of the word after its last.
    """
    fields = [T.StructField(document_id, documents.schema[document_id].dataType), T.StructField("n_words", T.LongType())]
    schema = T.StructType(fields + T.StructType.fromDDL(_MARKS).fields)

    def report(rows, n_words, found):
        spans = [[{"first": a, "last": b} for a, b in _covered(found[i][0])] if i in found else [] for i in range(len(rows))]
        ids = [sorted(x for x in found[i][1] if x is not None) if i in found else [] for i in range(len(rows))]
        pair = pa.struct([("first", pa.int32()), ("last", pa.int32())])
        return pa.RecordBatch.from_arrays(
            [rows.field(document_id), pa.array(n_words, pa.int64()), pa.array(spans, pa.list_(pair)), pa.array(ids, pa.list_(pa.string()))],
            names=[document_id, "n_words", "spans", "items"])

    narrow = documents.select(*dict.fromkeys([document_id, text]))
    return _scan(narrow, text, _blocks(items, item_id, text, window, block_words), report, schema)


def remove_contamination(documents: DataFrame, items: DataFrame, item_id: str = "item_id", text: str = "text", window: int = WINDOW,
                         most_coverage: float = MOST_COVERAGE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents without their contaminated spans, in the same columns.

    A cut leaves a line break. Documents of which the spans cover more than ``most_coverage`` of the words
    are left out. Documents without contamination, null texts among them, stay as they are.
    """
    names = documents.columns

    def cut(value: str, spans: list[tuple[int, int]]) -> str:
        words, kept, start = [m.span() for m in WORD.finditer(value)], [], 0
        for first, last in spans:
            kept.append(value[start : words[first][0]].rstrip())
            start = words[last - 1][1]
        return "\n".join(x for x in [*kept, value[start:].lstrip(" .,;:!?")] if x)

    def clean(rows, n_words, found):
        out = pa.RecordBatch.from_arrays(rows.flatten(), names=names)
        if not found:
            return out
        values, keep = out[text].to_pylist(), np.ones(len(rows), bool)
        for row, (spans, _) in found.items():
            spans = _covered(spans)
            keep[row] = sum(b - a for a, b in spans) <= most_coverage * n_words[row]
            values[row] = cut(values[row], spans)
        place = names.index(text)
        return out.set_column(place, out.schema.field(place), pa.array(values, out.schema.field(place).type)).filter(pa.array(keep))

    return _scan(documents, text, _blocks(items, item_id, text, window, block_words), clean, documents.schema)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of how many items."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
