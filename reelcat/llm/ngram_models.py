"""Hashed n-gram models of a trusted part of a corpus and of the whole corpus.

A text is a bag of single tokens and pairs of neighbours, hashed into a fixed
number of buckets. Words and runs of punctuation are separate tokens. Two
multinomials over the buckets, one of trusted texts and one of all texts, say
how much more likely a text is under the trusted one. A document never counts
as evidence for itself: its own n-grams are taken out of both models before it
is scored.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat.llm.arrow_text import WORDS_AND_MARKS, as_array, mix, pieces, split, window_hashes, windows, word_hashes

BUCKET_BITS = 16
# With few occurrences, the trusted model stays close to the raw one, as if it had seen so many n-grams of each bucket there
PRIOR = 2.0
TRUSTED_SAMPLE = 20_000


def text_ngrams(texts: pa.Array, bits: int = BUCKET_BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-gram buckets that occur in each text: text, bucket and number of occurrences."""
    tokens = split(texts, WORDS_AND_MARKS)
    rows, starts = tokens.rows(), windows(tokens, 2)
    hashes = np.concatenate([mix(word_hashes(tokens.words))[tokens.codes], window_hashes(tokens, 2, starts)])
    buckets = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    keys, counts = np.unique((np.concatenate([rows, rows[starts]]) << bits) + buckets, return_counts=True)
    return keys >> bits, keys & ((1 << bits) - 1), counts


def trusted_sample(labels: DataFrame, trusted: Column, document_id: str = "doc_id", most: int = TRUSTED_SAMPLE) -> DataFrame:
    """At most ``most`` ids of labelled documents for which ``trusted`` holds in every label they have."""
    sure = F.min(F.coalesce(trusted, F.lit(False)))
    return (labels.dropna(subset=[document_id]).groupBy(document_id).agg(sure.alias("trusted")).where("trusted")
            .select(document_id).orderBy(F.xxhash64(document_id), document_id).limit(most))


def mark_trusted(documents: DataFrame, sample: DataFrame, document_id: str, text: str) -> DataFrame:
    """All documents, each as a struct ``document`` with its columns, beside ``id``, ``text`` and ``trusted``.

    The sample is small by its bound, so it goes to all tasks.
    """
    ids = sample.select(F.col(document_id).alias("trusted_id"))
    return (documents.select(F.struct("*").alias("document"), F.col(document_id).alias("id"), F.col(text).alias("text"))
            .join(F.broadcast(ids), F.col("id") == F.col("trusted_id"), "left")
            .select("document", "id", "text", F.col("trusted_id").isNotNull().alias("trusted")))


class NgramModels(NamedTuple):
    """Occurrences of each bucket in trusted texts and in all texts."""

    trusted: np.ndarray
    raw: np.ndarray

    def log_ratios(self, texts: pa.Array, is_trusted: np.ndarray, prior: float = PRIOR, most: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
        """Of each text, the log-likelihood ratio between trusted and raw model, and its number of n-grams.

        Only n-grams with a log ratio of at most ``most`` add to the ratio of a text.
        """
        rows, buckets, counts = text_ngrams(texts, len(self.raw).bit_length() - 1)
        size = np.bincount(rows, counts, len(texts))
        own = counts * is_trusted[rows]
        found = np.maximum(self.trusted[buckets] - own, 0)
        share = np.maximum(self.raw[buckets] - counts, 0) / np.maximum(self.raw.sum() - size[rows], 1)
        expected = np.maximum(self.trusted.sum() - (size * is_trusted)[rows], 0) * share
        ratios = np.log((found + prior) / (expected + prior))
        return np.bincount(rows, counts * np.where(ratios <= most, ratios, 0), len(texts)), size


def fit(marked: DataFrame, bits: int = BUCKET_BITS) -> NgramModels:
    """Count the n-grams of all documents that ``mark_trusted`` gave; only the totals of the buckets reach the driver."""

    n_buckets = 1 << bits

    def count(batches):
        totals = np.zeros((2, n_buckets), np.int64)
        for piece in pieces(batches, "text"):
            rows, buckets, counts = text_ngrams(as_array(piece["text"]), bits)
            trusted = piece["trusted"].to_numpy(zero_copy_only=False).astype(bool)[rows]
            totals[0] += np.bincount(buckets[trusted], counts[trusted], n_buckets).astype(np.int64)
            totals[1] += np.bincount(buckets, counts, n_buckets).astype(np.int64)
        used = np.flatnonzero(totals[1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[0][used]), pa.array(totals[1][used])], names=["bucket", "trusted", "raw"])

    sums = (marked.select("text", "trusted").mapInArrow(count, "bucket long, trusted long, raw long")
            .groupBy("bucket").agg(F.sum("trusted").alias("trusted"), F.sum("raw").alias("raw")).toPandas())
    models = NgramModels(np.zeros(n_buckets), np.zeros(n_buckets))
    models.trusted[sums["bucket"]] = sums["trusted"]
    models.raw[sums["bucket"]] = sums["raw"]
    return models
