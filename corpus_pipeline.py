"""Prepares the documents of a corpus for language-model training, stage by stage.

Each stage takes the documents that the one before left and returns them in the
same columns; the last one returns token ids. ``run`` writes every stage to the
shared folder of the session before the next one reads it, so no stage is computed twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.llm.decontamination import remove_contamination
from reelcat.llm.importance_sampling import keep_sampled
from reelcat.llm.ngram_join import keep_one_of_each_group
from reelcat.llm.quality_rules import keep_good
from reelcat.llm.tokens import tokenizer_text
from reelcat.llm.word_tokens import TOKENIZER_FILE, decode_documents, encode_documents
from reelcat.session import fresh_dir, read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents, and those unlike documents labelled as good."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the sample that resembles good and harmless documents."""
    return keep_sampled(docs, read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word sequences."""
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    clean = remove_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, and the text that they decode to.

    The ids are written in between, so that no task needs Python workers for encoding and decoding at once.
    """
    tokenizer, folder = tokenizer_text(TOKENIZER_FILE), fresh_dir(spark, "token-ids")
    encode_documents(docs, tokenizer).write.parquet(folder)
    return decode_documents(spark.read.parquet(folder), tokenizer)


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    folder, docs = fresh_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
