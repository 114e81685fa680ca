"""Dimension tables that later runs add to.

Each keeps a state table next to it, with one row per smallest unit that runs can
report on twice. A merge adds the new rows to the state and rebuilds the affected
rows of the dimension from it, so loading in parts, in any order, gives the same
table as loading everything at once.
"""

from pyspark.sql import DataFrame, SparkSession

from reelcat.operators import credits, graph_algos, trending
from reelcat.sources import tables


def merge_people(spark: SparkSession, folder: str, landed: DataFrame) -> DataFrame:
    """Merge landed credits into the people table of a folder; returns the whole table."""
    news = credits.person_movies(landed)
    state = tables.merge(spark, f"{folder}/person_movies", news, credits.combined_person_movies)
    affected = state.join(news.select("person_id").distinct(), "person_id", "left_semi")
    return tables.upsert(spark, f"{folder}/people", credits.people_of(affected), ["person_id"])


def merge_title_history(spark: SparkSession, folder: str, listed: DataFrame) -> DataFrame:
    """Merge listings into the title history of a folder; returns the whole history."""
    news = trending.daily_titles(listed)
    state = tables.merge(spark, f"{folder}/days", news, trending.combined_daily_titles)
    affected = state.join(news.select("id").distinct(), "id", "left_semi")
    # All versions of an affected movie are replaced
    return tables.upsert(spark, f"{folder}/history", trending.title_versions(affected), ["id"])


def merge_components(spark: SparkSession, folder: str, vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Merge vertices and links into the component table of a folder; returns the whole table."""
    known = tables.read_current(spark, folder)
    if known is None:
        known = spark.createDataFrame([], "vertex string, component string")
    version = tables.latest_version(spark, folder) + 1
    tables.write_version(graph_algos.merged_components(known, vertices, links), folder, version)
    return spark.read.parquet(f"{folder}/version={version}")
