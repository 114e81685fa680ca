"""Quality rules: how much a text resembles trusted text rather than the raw corpus.

Two hashed n-gram multinomials, one of trusted documents and one of the whole
corpus, give each document a log-likelihood ratio. Divided by the number of its
n-grams, it is compared with one fixed threshold, so the same corpus always gives the
same verdicts. Short and very repetitive texts fail before that.

Null and empty texts have no words and fail. Repeated documents get the same
verdict each. A document is trusted if all labels of its id say so; labels
without an id and documents without one are not used as trusted ones.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.llm.arrow_text import SPACED, Tokens, as_array, pieces, split, text_bytes, windows
from reelcat.llm.ngram_models import NgramModels, fit, mark_trusted, trusted_sample
from reelcat.session import read_table

LEAST_WORDS = 50
MOST_REPEATED = 0.5
REPEAT_WINDOW = 3
# Documents go if their n-grams are on average this much less likely in trusted text (natural logarithm)
LEAST_RATIO = -0.35

SYMBOLS = np.zeros(256, np.int64)
SYMBOLS[list(b"#*$%&|<>")] = 1
LINES = np.ones(256, np.uint8)
LINES[10] = 0

FEATURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, log_ratio double, kept boolean")


def _per_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[ends[1:]] - sums[ends[:-1]]


def duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text, per text."""
    lines = split(texts, LINES)
    with_word = np.array([bool(line.strip(" \t\n\x0b\x0c\r")) for line in lines.words.to_numpy(zero_copy_only=False)], bool)
    rows, codes = lines.rows(), lines.codes
    use = with_word[codes] if len(codes) else np.zeros(0, bool)
    first = np.unique(rows[use] * max(len(lines.words), 1) + codes[use]) // max(len(lines.words), 1)
    return np.bincount(rows[use], minlength=len(texts)) - np.bincount(first, minlength=len(texts))


def repeated_words(tokens: Tokens, size: int = REPEAT_WINDOW) -> np.ndarray:
    """Words in windows of ``size`` words that occur twice or more in their text, per text."""
    starts, kinds = windows(tokens, size), len(tokens.words)
    keys, most = tokens.rows()[starts], len(tokens.counts)
    for step in range(size):
        if most * kinds >= 1 << 62:  # number the different windows so far anew, so that keys stay exact
            keys = np.unique(keys, return_inverse=True)[1]
            most = len(keys)
        keys, most = keys * kinds + tokens.codes[starts + step], most * kinds
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys) + 1, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    covered = np.zeros(len(tokens.codes) + size, bool)
    for step in range(size):
        covered[starts[repeated[:-1]] + step] = True
    return _per_text(covered[: len(tokens.codes)], tokens.ends())


def judge(models: NgramModels) -> Column:
    """A function of a text column and of whether the text is trusted, which gives the ``FEATURES`` of each document."""
    shared = models

    @F.arrow_udf(FEATURES)
    def features(texts: pa.Array, trusted: pa.Array) -> pa.Array:
        parts = [_features(piece, shared) for piece in pieces([pa.RecordBatch.from_arrays([texts, trusted], names=["text", "trusted"])], "text")]
        return pa.concat_arrays(parts)

    return features


def _features(piece: pa.RecordBatch, models: NgramModels) -> pa.StructArray:
    texts = as_array(piece["text"])
    tokens, (data, ends) = split(texts, SPACED), text_bytes(texts)
    n_words, repeated = tokens.counts, repeated_words(tokens)
    starts_character = ((data & 0xC0) != 0x80) & (SPACED[data] != 0)
    failed = (n_words < LEAST_WORDS) | (repeated > MOST_REPEATED * n_words)
    ratio, size = models.log_ratios(texts, piece["trusted"].to_numpy(zero_copy_only=False).astype(float))
    ratio /= np.maximum(size, 1)
    values = {"n_words": n_words, "word_chars": _per_text(starts_character, ends), "n_symbols": _per_text(SYMBOLS[data], ends),
              "n_dup_lines": duplicate_lines(texts), "n_repeat_words": repeated, "base_failed": failed, "log_ratio": ratio,
              "kept": ~failed & (ratio >= LEAST_RATIO)}
    return pa.StructArray.from_arrays([pa.array(v) for v in values.values()], names=list(values))


def judge_documents(documents: DataFrame, labels: DataFrame, document_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each ``document`` as a struct of its columns, with its ``features``; those with ``features.kept`` pass.

    ``labels`` has ``quality`` 1 for trusted documents, by their id.
    """
    marked = mark_trusted(documents, trusted_sample(labels, F.col("quality") == 1, document_id), document_id, text)
    return marked.select("document", judge(fit(marked))("text", "trusted").alias("features"))


def keep_good(documents: DataFrame, labels: DataFrame, document_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that pass, in the same columns."""
    return judge_documents(documents, labels, document_id, text).where("features.kept").select("document.*")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The features and the verdict of every document."""
    judged = judge_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judged.select("document.doc_id", "features.*")
