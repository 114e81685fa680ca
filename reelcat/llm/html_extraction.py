"""Main text of web pages, by a linear-chain conditional random field over text blocks.

A page is a row of leaf blocks: text between two boundaries of block elements.
Features of a block are the names, classes and ids of the elements around it,
its length, its punctuation and how much of it is links. The field is trained on
labelled pages and labels the blocks of a page together by the Viterbi algorithm, so
neighbours support each other.

White space inside a block, line breaks among it, becomes one space; kept blocks are
joined by line breaks. Scripts, styles, comments in the markup and the head never
count. Null, empty and textless pages give an empty text; repeated pages are read one
by one. Only the wanted columns are read, so others may have any name.
"""

import math
import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat.llm.arrow_text import pieces
from reelcat.llm.labelled_pages import LABELLED_PAGES
from reelcat.session import read_table

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup "
                   "time tt u var wbr".split())
SILENT = frozenset("head script style template noscript svg math iframe object select textarea".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element that starts ends an open one of its kind, up to the element that holds both
SIBLINGS = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
HOLDERS = frozenset("ul ol dl table body article section div aside nav main header footer form blockquote".split())
NAME_PART = re.compile(r"[a-z]+")


class _Blocks(HTMLParser):
    """Collects the blocks of a page: features, text, and whether it is main text if the page is labelled."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...], bool]] = []
        self.silent = self.links = self.linked = 0
        self.parts: list[str] = []
        self.found: list[tuple[list[str], str, bool]] = []

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_block()
        if tag in VOID:
            if tag == "br":
                self.parts.append(" ")
            return
        if ends := SIBLINGS.get(tag):
            ends = ends.split()
            for place in range(len(self.open) - 1, -1, -1):
                if self.open[place][0] in ends:
                    self._close(place)
                    break
                if self.open[place][0] in HOLDERS:
                    break
        names, main = [f"in {tag}"], self.open[-1][2] if self.open else False
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                names += [f"named {part}" for part in NAME_PART.findall(value.lower())]
            elif name in ("main", "aside"):
                main = name == "main"
        self.open.append((tag, tuple(names), main))
        self.silent += tag in SILENT
        self.links += tag == "a"

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                self._close(place)
                break

    def _close(self, place: int) -> None:
        for tag, _, _ in self.open[place:]:
            self.silent -= tag in SILENT
            self.links -= tag == "a"
        del self.open[place:]

    def handle_data(self, data):
        if not self.silent:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0

    def end_block(self) -> None:
        if self.parts:
            whole = "".join(self.parts)
            if text := " ".join(whole.split()):
                names = {name for _, names, _ in self.open for name in names}
                self.found.append(([*names, *_text_features(text, self.linked / len(whole))], text, bool(self.open and self.open[-1][2])))
            self.parts, self.linked = [], 0


def _text_features(text: str, linked: float) -> list[str]:
    out = ["any", f"length {min(len(text).bit_length(), 10)}", f"links {round(linked * 2)}"]
    if text[-1] in ".!?":
        out.append("sentence")
    if "\xa9" in text:
        out.append("copyright")
    return out


def page_blocks(html: str | None) -> list[tuple[list[str], str, bool]]:
    """Features, text and label of each block."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.found


class ConditionalRandomField:
    """Two labels, 1 for main text: a weight for each feature and for each pair of neighbouring labels."""

    def __init__(self, pages: list[list[tuple[list[str], str, bool]]], penalty: float = 0.02, steps: int = 400):
        names = sorted({name for page in pages for features, _, _ in page for name in features})
        place = {name: i for i, name in enumerate(names)}
        tables = [np.zeros((len(page), len(names))) for page in pages]
        for table, page in zip(tables, pages, strict=True):
            for row, (features, _, _) in enumerate(page):
                table[row, [place[name] for name in features]] = 1
        labels = [np.array([int(main) for _, _, main in page]) for page in pages]
        weights, pairs = np.zeros(len(names)), np.zeros((2, 2))
        speed = [np.full(len(names), 1e-8), np.full((2, 2), 1e-8)]
        for _ in range(steps):
            slope, pair_slope = -penalty * weights, -penalty * pairs
            for table, label in zip(tables, labels, strict=True):
                single, double = self._expected(table @ weights, pairs)
                slope = slope + table.T @ (label - single)
                np.add.at(double := -double, (label[:-1], label[1:]), 1)
                pair_slope = pair_slope + double
            speed[0] += slope**2
            speed[1] += pair_slope**2
            weights += 0.5 * slope / np.sqrt(speed[0])
            pairs += 0.5 * pair_slope / np.sqrt(speed[1])
        self.weights = dict(zip(names, weights.tolist(), strict=True))
        self.pairs = pairs.tolist()

    @staticmethod
    def _expected(scores: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How probable label 1 is at each block, and the expected number of each pair of labels."""
        own = np.stack([np.zeros(len(scores)), scores], axis=1)
        forward, backward = own.copy(), np.zeros_like(own)
        for i in range(1, len(own)):
            forward[i] += np.logaddexp.reduce(forward[i - 1][:, None] + pairs, axis=0)
        for i in range(len(own) - 2, -1, -1):
            backward[i] = np.logaddexp.reduce(pairs + own[i + 1] + backward[i + 1], axis=1)
        total = np.logaddexp.reduce(forward[-1])
        double = np.exp(forward[:-1, :, None] + pairs + (own + backward)[1:, None, :] - total).sum(axis=0)
        return np.exp(forward[:, 1] + backward[:, 1] - total), double

    def labels(self, page: list[tuple[list[str], str, bool]]) -> list[int]:
        """The most probable labels of all blocks together. Features that training did not see count for nothing."""
        (stay_0, to_1), (to_0, stay_1) = self.pairs
        best_0, best_1, back = 0.0, -math.inf, []
        for number, (features, _, _) in enumerate(page):
            score = sum(self.weights.get(name, 0.0) for name in features)
            if number:
                from_0, from_1 = best_0 + stay_0 < best_1 + to_0, best_0 + to_1 < best_1 + stay_1
                back.append((int(from_0), int(from_1)))
                best_0, best_1 = max(best_0 + stay_0, best_1 + to_0), max(best_0 + to_1, best_1 + stay_1) + score
            else:
                best_1 = score
        out = [int(best_1 > best_0)] if page else []
        for choice in reversed(back):
            out.append(choice[out[-1]])
        return out[::-1]


def extract_main_text(pages: DataFrame, page_id: str = "page_id", html: str = "html", other: tuple[str, ...] = (),
                      labelled_pages: list[str] = LABELLED_PAGES) -> DataFrame:
    """The id of each page, its ``other`` columns, and its main ``text``."""
    model = pages.sparkSession.sparkContext.broadcast(ConditionalRandomField([page_blocks(page) for page in labelled_pages]))
    kept = [T.StructField(name, pages.schema[name].dataType) for name in dict.fromkeys([page_id, *other])]
    schema = T.StructType([*(T.StructField(f"kept_{i}", f.dataType) for i, f in enumerate(kept)), T.StructField("text", T.StringType())])

    def extract(batches):
        for piece in pieces(batches, "html"):
            texts = []
            for page in piece["html"].to_pylist():
                blocks = page_blocks(page)
                texts.append("\n".join(text for (_, text, _), main in zip(blocks, model.value.labels(blocks), strict=True) if main))
            yield pa.RecordBatch.from_arrays([*piece.columns[:-1], pa.array(texts, pa.string())], names=schema.names)

    narrow = pages.select(*(F.col(f.name).alias(f"kept_{i}") for i, f in enumerate(kept)), F.col(html).alias("html"))
    return narrow.mapInArrow(extract, schema).select(*(F.col(f"kept_{i}").alias(f.name) for i, f in enumerate(kept)), "text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_main_text(read_table(spark, tables_dir, "pages"), other=("url",))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
