"""The actor-movie pair list: which actors appear in which movies.

Each stored movie yields one row per cast member; pairs are then made unique by
``(title, actor)``, because the graph keys movies by title and actors by name.
The surviving id is fixed (smallest id, then media type, then language) so the
result is deterministic.

The de-duplication is one aggregation on ``(title, actor)`` with map-side
partial aggregation, so repeated store rows collapse before the shuffle, and
grouping on both keys spreads a prolific actor or a much-remade title over many
tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_COLUMNS = ["id", "title", "media_type", "original_language", "actor"]


def cast_rows(store: DataFrame) -> DataFrame:
    """One row per cast element of every stored movie; a null or empty cast gives none.

    Only ``original_name`` is read from the nested list, so the Parquet scan
    prunes the other member fields.
    """
    return store.select(
        "id",
        "title",
        "media_type",
        "original_language",
        F.explode("cast").alias("member"),
    ).select(
        "id",
        "title",
        "media_type",
        "original_language",
        F.col("member.original_name").alias("actor"),
    )


def dedup_pairs(rows: DataFrame, key: tuple[str, ...] = ("title", "actor")) -> DataFrame:
    """Keep one row per key: the smallest (id, media_type, original_language)."""
    survivor = F.min(F.struct("id", "media_type", "original_language")).alias("w")
    return rows.groupBy(*key).agg(survivor).select(
        F.col("w.id").alias("id"),
        "title",
        F.col("w.media_type").alias("media_type"),
        F.col("w.original_language").alias("original_language"),
        "actor",
    )


def actor_movie_pairs(store: DataFrame) -> DataFrame:
    """The pair list handed to the graph load: one row per distinct (title, actor)."""
    return dedup_pairs(cast_rows(store))


ACTOR_MOVIE_PAIRS_SQL = """
WITH rows AS (
  SELECT id, title, media_type, original_language, m.original_name AS actor
  FROM (SELECT *, unnest("cast") AS m FROM movie_store))
SELECT id, title, media_type, original_language, actor FROM rows
QUALIFY row_number() OVER (PARTITION BY title, actor
                           ORDER BY id, media_type NULLS FIRST, original_language NULLS FIRST) = 1
"""
