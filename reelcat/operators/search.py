"""A word index over stored movies, and looking words up in it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.functions.text import folded_text
from reelcat.sources.layout import cluster_for_write

# Runs of letters, marks and digits of any script
TERM = r"[\p{L}\p{M}\p{N}]+"
BUCKETS = 64


def _bucket(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(BUCKETS)).cast("int")


def title_and_overview_terms(movies: DataFrame) -> DataFrame:
    """How often each ``term`` occurs in the title and in the overview of each ``id``; null texts hold none."""

    def terms(column: str) -> DataFrame:
        found = F.regexp_extract_all(folded_text(F.col(column)), F.lit(TERM), F.lit(0))
        return movies.select("id", F.explode(found).alias("term"), F.lit(int(column == "title")).alias("titled"))

    return (
        terms("title").unionByName(terms("overview")).groupBy("term", "id")
        .agg(F.sum("titled").alias("in_title"), F.sum(1 - F.col("titled")).alias("in_overview"))
    )


def write_search_index(spark: SparkSession, movies: DataFrame, folder: str) -> DataFrame:
    """Write the index of movies with unique ids to a folder, laid out by term; returns it without the layout column.

    ``movies`` is the number of movies that hold the term. The occurrences are written first, so texts are split once.
    """
    title_and_overview_terms(movies).write.parquet(f"{folder}/occurrences")
    occurrences = spark.read.parquet(f"{folder}/occurrences")
    holders = occurrences.groupBy("term").agg(F.count("*").alias("movies"))
    index = occurrences.join(holders, "term").withColumn("bucket", _bucket(F.col("term")))
    laid_out = cluster_for_write(index, ("bucket",), ("term", "id")).sortWithinPartitions("bucket", "term", "id")
    laid_out.write.partitionBy("bucket").parquet(f"{folder}/index")
    return spark.read.schema(index.schema).parquet(f"{folder}/index").drop("bucket")


def look_up(spark: SparkSession, folder: str, word: str) -> DataFrame:
    """The movies that hold a word, titles first; only the word's part of the index is read."""
    term = spark.range(1).select(folded_text(F.lit(word))).first()[0]
    index = spark.read.parquet(f"{folder}/index")
    found = index.where((F.col("bucket") == _bucket(F.lit(term))) & (F.col("term") == term))
    return found.drop("bucket").orderBy(F.desc("in_title"), F.desc("in_overview"), "id")


MOVIE_SEARCH_INDEX_SQL = """
WITH first_stored AS (
  SELECT * FROM movie_store QUALIFY row_number() OVER (PARTITION BY id
    ORDER BY created_at, title NULLS LAST, popularity NULLS LAST) = 1),
texts AS (SELECT id, 1 AS titled, title AS text FROM first_stored UNION ALL SELECT id, 0, overview FROM first_stored),
terms AS (SELECT id, titled, unnest(regexp_extract_all(fold(text), '[\\p{L}\\p{M}\\p{N}]+')) AS term FROM texts),
occurrences AS (SELECT term, id, sum(titled)::BIGINT AS in_title, sum(1 - titled)::BIGINT AS in_overview FROM terms GROUP BY term, id)
SELECT *, count(*) OVER (PARTITION BY term) AS movies FROM occurrences
"""
