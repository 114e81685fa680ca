"""Language-model scores from a class-based bigram model.

Exchange clustering puts the most frequent words into classes so that a word's
class says as much as possible about the class of the next word. Then every
other word that the training texts have twice or more takes the class that fits
the words around it best. Words seen once or never share a class of their own,
in which the probability of a word is that of its spelling: of each byte after
the one before, as in the words seen once. A text's probability is the product,
over its words and an end mark, of the probability of each class after the one
before and of the word within its class.

Words are runs of characters other than white space, with A-Z lower-cased. Null
and empty texts have the end mark alone. Repeated documents are scored, and
learnt from, one by one. Only the named columns are read, so others may have any
name. Counts cover all training texts. The first clustering sees the transitions
between the ``HEAD_WORDS`` most frequent words, a table of bounded size.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat.llm.arrow_text import SPACED, as_array, pieces, split, text_bytes
from reelcat.llm.word_blocks import BLOCK_BYTES, block_words, splitter, with_block_words
from reelcat.session import fresh_dir, read_table

HEAD_WORDS = 1000
CLASSES = 64
# Weight, in occurrences, of the overall frequency of a class or byte in its frequency after another
SMOOTHING = 5.0
BASE_PRIOR = 0.1
# Clustering ends after a round that makes the training texts less than so much likelier per word (natural logarithm)
LEAST_GAIN = 1e-3
SPLIT = splitter(SPACED, lower=True)


def _transitions(documents: DataFrame, text: str, head: list[str]) -> np.ndarray:
    """How often each frequent word follows another; the last two places are all other words and the end of a text."""
    shared = documents.sparkSession.sparkContext.broadcast(head)

    def numbers(texts):
        tokens = split(as_array(texts), SPACED, lower=True)
        places = pc.index_in(tokens.words, value_set=pa.array(shared.value, pa.string()))
        return pc.fill_null(places, len(shared.value)).to_numpy().astype(np.int64)[tokens.codes], tokens.ends()

    return _counted(documents, text, len(head) + 2, numbers)


def _pairs(numbers: np.ndarray, ends: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's numbers and a final ``end``, and what stands before each of them; before the first stands ``end``."""
    after = np.insert(numbers, ends[1:], end)
    return np.concatenate([[end], after[:-1]])[: len(after)], after


def _entropy(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def exchange_classes(matrix: np.ndarray, n_classes: int) -> np.ndarray:
    """A class for each word of a transition matrix; its last two places keep classes of their own.

    Each word in turn goes to the class that makes the transitions between classes most likely, until a round gains less than ``LEAST_GAIN``.
    """
    n_words = len(matrix) - 2
    classes = np.append(np.minimum(np.arange(n_words), n_classes - 1), [n_classes, n_classes + 1])
    size = n_classes + 2
    between = np.zeros((size, size))
    np.add.at(between, (classes[:, None], classes[None, :]), matrix)
    gained = np.inf
    while gained > LEAST_GAIN * matrix.sum():
        gained = 0.0
        for word in range(n_words):
            own, old = matrix[word, word], classes[word]
            after = np.bincount(classes, matrix[word], size)
            before = np.bincount(classes, matrix[:, word], size)
            after[old] -= own
            before[old] -= own
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= own
            rest, diagonal = between[:n_classes], np.arange(n_classes)
            columns = between[:, :n_classes].T
            gain = (_entropy(rest + after) - _entropy(rest)).sum(1) + (_entropy(columns + before) - _entropy(columns)).sum(1)
            corner = between[diagonal, diagonal]
            gain -= _entropy(corner + after[diagonal]) + _entropy(corner + before[diagonal]) - _entropy(corner)
            gain += _entropy(corner + after[diagonal] + before[diagonal] + own)
            # How often each class stands first and second in a pair, wherever the word goes
            n_after, n_before = rest.sum(1) + before[diagonal], columns.sum(1) + after[diagonal]
            gain -= _entropy(n_after + after.sum() + own) - _entropy(n_after) + _entropy(n_before + before.sum() + own) - _entropy(n_before)
            new = int(np.argmax(gain))
            gained += gain[new] - gain[old]
            classes[word] = new
            between[new] += after
            between[:, new] += before
            between[new, new] += own
    return classes


def smoothed(counts: np.ndarray) -> np.ndarray:
    """The share of each column in its row of counts, drawn towards its share in all rows."""
    overall = (counts.sum(0) + 0.5) / (counts.sum() + 0.5 * len(counts))
    return (counts + SMOOTHING * overall) / (counts.sum(1, keepdims=True) + SMOOTHING)


def _neighbours(parts: DataFrame, head: list[str], classes: np.ndarray, rare: int) -> DataFrame:
    """The classes that stand before and after each less frequent ``word`` in a training text, as pairs of bytes, in some rows per word."""
    shared = parts.sparkSession.sparkContext.broadcast((head, classes))

    def find(batches):
        frequent, known = pa.array(shared.value[0], pa.string()), np.append(shared.value[1], rare).astype(np.uint8)
        for piece in pieces(batches, "text", BLOCK_BYTES):
            tokens = split(as_array(piece["text"]), SPACED, lower=True)
            own = known[pc.fill_null(pc.index_in(tokens.words, value_set=frequent), -1).to_numpy()]
            sequence = own[tokens.codes]
            before, after = _pairs(sequence, tokens.ends(), rare + 1)
            inner = np.ones(len(after), bool)
            inner[tokens.ends()[1:] + np.arange(len(piece))] = False
            around = np.stack([before[inner], np.roll(after, -1)[inner]], 1)
            used = (sequence == rare) & np.repeat(piece["training"].to_numpy(zero_copy_only=False), tokens.counts)
            codes = tokens.codes[used]
            sizes = np.bincount(codes, minlength=len(tokens.words))
            data = around[used][np.argsort(codes, kind="stable")].astype(np.uint8).tobytes()
            ends = pa.py_buffer(np.concatenate([[0], 2 * np.cumsum(sizes)]).astype(np.int32))
            found = pa.Array.from_buffers(pa.binary(), len(sizes), [None, ends, pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([tokens.words, found], names=["word", "around"]).filter(pa.array(own == rare))

    return parts.select("text", "training").mapInArrow(find, "word string, around binary")


def _best_classes(neighbours: DataFrame, between: np.ndarray) -> DataFrame:
    """Each ``word`` with its count ``n`` and the class in which the words around it are likeliest.

    Words seen once or never stay in the class of rare words. All rows of a word pass through one task in a row and are summed up as they come.
    """
    rare = len(between) - 2
    likely = np.log(np.concatenate([smoothed(between.T)[:rare].T, smoothed(between)[:rare].T]))

    def rows(words: pa.Array, n: np.ndarray, gains: np.ndarray) -> pa.RecordBatch:
        classes = np.where(n > 1, gains.argmax(1), rare)
        return pa.RecordBatch.from_arrays([words, pa.array(n.astype(np.int64)), pa.array(classes.astype(np.int32))], names=["word", "n", "class"])

    def choose(batches):
        last = None
        for batch in batches:
            if not len(batch):
                continue
            coded = batch["word"].dictionary_encode()
            data, ends = text_bytes(batch["around"])
            owner, size = np.repeat(coded.indices.to_numpy(), np.diff(ends)), len(coded.dictionary)
            places = owner * len(likely) + np.arange(len(data)) % 2 * len(between) + data
            counts = np.bincount(places, minlength=size * len(likely)).reshape(size, -1)
            n, gains = counts.sum(1) // 2, counts @ likely
            if last and last[0][0] == coded.dictionary[0]:
                n[0] += last[1][0]
                gains[0] += last[2][0]
            elif last:
                yield rows(*last)
            yield rows(coded.dictionary[:-1], n[:-1], gains[:-1])
            last = coded.dictionary[-1:], n[-1:], gains[-1:]
        if last:
            yield rows(*last)

    return neighbours.repartition("word").sortWithinPartitions("word").mapInArrow(choose, "word string, n long, class int")


def word_classes(parts: DataFrame, counts: DataFrame, head_words: int = HEAD_WORDS, n_classes: int = CLASSES) -> DataFrame:
    """Each ``word`` of the column ``text``, with ``n``, its count in rows with ``training``, and its ``class``.

    ``counts`` has a number ``n`` for each ``word``, in any number of rows. Class ``n_classes`` is that of words seen once or never.
    """
    frequent = counts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "word").limit(head_words).collect()
    head = [r.word for r in frequent]
    matrix = _transitions(parts.where("training"), "text", head)
    classes = exchange_classes(matrix, n_classes)
    between = np.zeros((n_classes + 2, n_classes + 2))
    np.add.at(between, (classes[:, None], classes[None, :]), matrix)
    rows = [(r.word, r.n, int(c)) for r, c in zip(frequent, classes, strict=False)]
    others = _best_classes(_neighbours(parts, head, classes[:-2], n_classes), between)
    return others.unionByName(parts.sparkSession.createDataFrame(rows, others.schema))


def _counted(rows: DataFrame, column: str, size: int, numbers: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """How often each number follows another in the sequences of a column; ``size - 1`` marks their start and end."""

    def count(batches):
        totals = np.zeros(size * size, np.int64)
        for piece in pieces(batches, column):
            before, after = _pairs(*numbers(piece[column]), size - 1)
            totals += np.bincount(before * size + after, minlength=size * size)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["pair", "n"])

    found = rows.select(column).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    matrix = np.zeros(size * size)
    matrix[found["pair"]] = found["n"]
    return matrix.reshape(size, size)


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of each text's values."""
    return np.bincount(np.repeat(np.arange(len(ends) - 1), np.diff(ends)), values, len(ends) - 1)


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, ends = text_bytes(column)
    return data.astype(np.int64), ends


def _chances(rows: DataFrame, column: str, chances: np.ndarray, result: str) -> DataFrame:
    """Add the log10 probability of each sequence of bytes, by a table of what follows what."""
    shared = rows.sparkSession.sparkContext.broadcast(np.log10(chances))

    def add(batches):
        for piece in pieces(batches, column):
            data, ends = _bytes(piece[column])
            before, after = _pairs(data, ends, len(shared.value) - 1)
            yield piece.append_column(result, pa.array(_sums(shared.value[before, after], ends + np.arange(len(ends)))))

    return rows.mapInArrow(add, T.StructType([*rows.schema.fields, T.StructField(result, T.DoubleType())]))


def score_documents(documents: DataFrame, held_out: str, document_id: str = "doc_id", text: str = "text", head_words: int = HEAD_WORDS,
                    n_classes: int = CLASSES) -> DataFrame:
    """Per document: ``id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The model learns from documents for which the boolean column ``held_out`` is not true. Scores are log10
    probabilities: ``score`` by the classes, ``base_score`` by the smoothed frequency of each word. ``n_classes`` is at most 250.
    The documents are read several times and must come in the same order each time, as from a written table.
    """
    spark = documents.sparkSession
    folder = fresh_dir(spark, "class-model")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    parts = documents.select(F.col(document_id).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"))
    training = parts.withColumn("training", ~F.col("held_out"))
    words = kept(block_words(training, "text", SPLIT, "training"), "words")
    classes = kept(word_classes(training, words, head_words, n_classes), "classes")

    n_texts = training.where("training").count()
    sizes = {r["class"]: r for r in classes.where("n > 0").groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()}
    n_tokens, n_words = sum(r.n for r in sizes.values()) + n_texts, sum(r.words for r in sizes.values()) + (n_texts > 0)
    # New words are spelt like those seen once
    spelling = smoothed(_counted(classes.where(f"n = 1 and class = {n_classes}"), "word", 257, _bytes))
    rare = _chances(classes.where(f"class = {n_classes}"), "word", spelling, "inside")
    total = F.element_at(F.create_map(*(F.lit(x) for c, r in sizes.items() for x in (c, float(r.n)))), F.col("class")) if sizes else F.lit(None)
    known = rare.unionByName(classes.where(f"class < {n_classes}").withColumn("inside", F.log10(F.col("n") / total)))

    def base(counts):
        return np.log10((counts + BASE_PRIOR) / (n_tokens + BASE_PRIOR * (n_words + 1)))

    def attach(rows, codes, ends, own_words):
        own_words = own_words.sort_by("code")
        counts, inside = own_words["n"].to_numpy(), own_words["inside"].to_numpy()
        sequence = pa.py_buffer(own_words["class"].to_numpy().astype(np.uint8)[codes])
        return pa.table({
            "id": rows["id"], "held_out": rows["held_out"], "n_tokens": pa.array(np.diff(ends) + 1),
            "n_known": pa.array(_sums(counts[codes] > 0, ends).astype(np.int64) + (n_texts > 0)),
            "base_score": pa.array(_sums(base(counts)[codes], ends) + base(n_texts)), "inside": pa.array(_sums(inside[codes], ends)),
            "classes": pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends.astype(np.int32)), sequence])})

    fields = T.StructType.fromDDL("held_out boolean, n_tokens long, n_known long, base_score double, inside double, classes binary").fields
    schema = T.StructType([T.StructField("id", documents.schema[document_id].dataType), *fields])
    placed = words.join(known, "word").select("block", "code", known["n"], "class", "inside")
    coded = kept(with_block_words(parts, {"id": "id", "held_out": "held_out"}, "text", SPLIT, placed, attach, schema), "coded")
    steps = smoothed(_counted(coded.where("not held_out"), "classes", n_classes + 2, _bytes))
    return _chances(coded, "classes", steps, "steps").select(
        "id", "held_out", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score",
        (F.col("steps") + F.col("inside")).alias("score"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model that learns from nine tenths of them, chosen by a checksum of their id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return score_documents(documents, "held_out").withColumnRenamed("id", "doc_id")
