"""Quality classifier by importance resampling.

The ratio of two hashed n-gram models, one of target text and one of the raw
corpus, weighs each document. Only n-grams that are clearly rarer in the target count,
so a few insults weigh in a long text that is otherwise like the target. The corpus
is then resampled without replacement by Gumbel top-k: a document's key is its log
weight plus Gumbel noise, and the k largest keys are taken. By default k is the
number of documents above the log weight that best parts the labelled target
documents from the other labelled ones.

The noise is a hash of the document's id and the seed, so a repeated run
draws the same sample. Documents that tie with the last one are drawn with it. Null
and empty texts have weight 1, as they hold nothing that speaks against them.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.llm.arrow_text import as_array, pieces
from reelcat.llm.ngram_models import NgramModels, fit, mark_trusted, trusted_sample
from reelcat.session import fresh_dir, read_table

SEED = 17
# Log weights count as if each text had so many n-grams, so that its length does not matter
NGRAMS = 1000
# More buckets than for whole texts, as single n-grams must stand out from others in their bucket
BUCKET_BITS = 18
# N-grams count if their log ratio is at most this; the prior keeps rare ones, of which little is known, above it
FOREIGN = -0.5
PRIOR = 10.0
BINS = 1000


def mean_log_ratio(models: NgramModels) -> Column:
    """A function of a text column and of whether the text is trusted: log-likelihood ratio of foreign n-grams, per n-gram of the text."""

    @F.arrow_udf("double")
    def ratio(texts: pa.Array, trusted: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for piece in pieces([pa.RecordBatch.from_arrays([texts, trusted], names=["text", "trusted"])], "text"):
            trusted_ones = piece["trusted"].to_numpy(zero_copy_only=False).astype(float)
            total, size = models.log_ratios(as_array(piece["text"]), trusted_ones, PRIOR, FOREIGN)
            out.append(total / np.maximum(size, 1))
        return pa.array(np.concatenate(out))

    return ratio


def gumbel_key(ratio: Column, document_id: Column, seed: int = SEED) -> Column:
    """Log weight plus Gumbel noise drawn from the document's id."""
    uniform = (F.shiftrightunsigned(F.xxhash64(document_id, F.lit(seed)), 12) + 0.5) / float(1 << 52)
    return ratio * NGRAMS - F.log(-F.log(uniform))


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The k-th largest value, found by counting in ever narrower bins; only counts reach the driver."""
    low, high, n = values.agg(F.min(column), F.max(column), F.count(column)).first()
    if k <= 0 or not n:
        return math.inf
    if k >= n:
        return low
    while low < high:
        width = (high - low) / BINS
        if low + width == low or high - width == high:  # neighbouring numbers
            above = values.where(F.col(column) > high).count()
            ends = values.where(F.col(column).between(low, high)).groupBy(column).count().orderBy(F.desc(column)).collect()
            return next(value for value, n_below in zip((r[0] for r in ends), np.cumsum([r[1] for r in ends]), strict=True) if above + n_below >= k)
        number = F.least(F.floor((F.col(column) - low) / width), F.lit(BINS - 1))
        bins = (values.where(F.col(column).between(low, high)).groupBy(number.alias("bin"))
                .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).orderBy(F.desc("bin")).collect())
        left = k - values.where(F.col(column) > high).count()
        for part in bins:
            if part.n >= left:
                low, high = part.low, part.high
                break
            left -= part.n
    return low


def least_ratio(scored: DataFrame, others: DataFrame) -> float:
    """The log ratio from which on documents count as target, with the fewest errors among labelled documents.

    ``scored`` has ``id``, ``trusted`` and ``log_ratio``; ``others`` has the ids of labelled documents outside the
    target. Only counts of rounded ratios reach the driver.
    """
    others = others.toDF("other_id")
    labelled = scored.join(F.broadcast(others), F.col("id") == F.col("other_id"), "left").where(F.col("trusted") | F.col("other_id").isNotNull())
    counts = (labelled.groupBy(F.round("log_ratio", 4).alias("ratio")).agg(F.count_if("trusted").alias("target"), F.count_if(~F.col("trusted")).alias("other"))
              .toPandas().sort_values("ratio"))
    if counts.empty:
        return -math.inf
    ratios, target, other = (counts[name].to_numpy() for name in ("ratio", "target", "other"))
    # Errors if all from this ratio on are kept; the last place keeps none
    errors = np.append(0, np.cumsum(target)) + np.append(np.cumsum(other[::-1])[::-1], 0)
    best = int(np.argmin(errors[:-1]))
    return float(ratios[max(best - 1, 0)] + ratios[best]) / 2


def resample(documents: DataFrame, labels: DataFrame, document_id: str = "doc_id", text: str = "text", size: int | None = None,
             seed: int = SEED) -> DataFrame:
    """Each ``document`` as a struct of its columns, with its ``log_ratio`` per n-gram, its ``key`` and whether it is ``kept``.

    ``labels`` marks target documents by their id: ``quality`` 1 and not ``toxic``. ``size`` is the number of
    documents to draw.
    """
    spark = documents.sparkSession
    target = F.coalesce((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), F.lit(False))
    marked = mark_trusted(documents, trusted_sample(labels, target, document_id), document_id, text)
    ratio = mean_log_ratio(fit(marked, BUCKET_BITS))("text", "trusted").alias("log_ratio")
    scored = marked.select("document", "id", "trusted", ratio).withColumn("key", gumbel_key(F.col("log_ratio"), F.col("id"), seed))
    folder = fresh_dir(spark, "sampling-keys")
    scored.drop("document").write.parquet(folder)
    keys = spark.read.parquet(folder)
    if size is None:
        others = trusted_sample(labels, (F.col("quality") == 0) | (F.col("toxic") == 1), document_id)
        size = keys.where(F.col("log_ratio") >= least_ratio(keys, others)).count()
    least = kth_largest(keys, "key", size)
    return scored.select("document", "log_ratio", "key").withColumn("kept", F.col("key") >= least)


def keep_sampled(documents: DataFrame, labels: DataFrame, document_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The sampled documents, in the same columns."""
    return resample(documents, labels, document_id, text).where("kept").select("document.*")


def importance_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log ratio and key, and whether the sample holds it."""
    drawn = resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return drawn.select("document.doc_id", "log_ratio", "key", "kept")
