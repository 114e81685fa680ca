"""Movies with overlapping casts: exact top-k and approximate all-pairs search.

A movie's cast set is the distinct non-null ``original_name`` values over all
its stored rows. Jaccard similarity is |A ∩ B| / |A ∪ B|.

* Exact top-k counts intersections through an inverted index within each pair of
  blocks of movies, and only the best of each block are shuffled. Work grows with
  the sum over actors of their movie count squared, spread over all blocks.
* The approximate search uses MinHash signatures with banding (locality
  sensitive hashing): movies are candidates only when a whole band of their
  signatures matches, then each candidate's exact Jaccard is computed from the
  two sets. No pair is generated from a shared actor alone.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat.operators.shared_contexts import context_lists, map_partners


def cast_sets(store: DataFrame) -> DataFrame:
    """(id, names): the distinct non-null cast names of each id; empty sets left out."""
    return (
        store.select("id", F.explode("cast").alias("m"))
        .select("id", F.col("m.original_name").alias("name"))
        .where(F.col("name").isNotNull())
        .groupBy("id")
        .agg(F.array_sort(F.collect_set("name")).alias("names"))
    )


def _jaccard(a, b):
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def similar_by_cast(store: DataFrame, k: int = 5) -> DataFrame:
    """For each id, the k other ids with the highest cast Jaccard (ties by id)."""

    def best(ids, ranks, sizes, one, two, shared):
        """The first k partners that each id has in a block."""
        other = ranks[one] != ranks[two]
        one, two, shared = one[other], two[other], shared[other]
        jaccard = shared / (sizes[one] + sizes[two] - shared)
        order = np.lexsort((ranks[two], -jaccard, one))
        place = np.arange(len(one)) - np.searchsorted(one, one)
        order = order[place < k]
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(one[order])), ids.take(pa.array(two[order])), pa.array(jaccard[order])], names=["id", "other_id", "jaccard"])

    names = store.select("id", F.explode("cast").alias("m")).select("id", F.col("m.original_name").alias("name"))
    kind = store.schema["id"].dataType
    schema = T.StructType([T.StructField("id", kind), T.StructField("other_id", kind), T.StructField("jaccard", T.DoubleType())])
    found = map_partners(context_lists(names, "id", "name"), "id", best, schema)
    # An id has at most k rows from each block
    ranked = Window.partitionBy("id").orderBy(F.col("jaccard").desc(), "other_id")
    return found.withColumn("rank", F.row_number().over(ranked).cast("int")).where(F.col("rank") <= k).select("id", "rank", "other_id", "jaccard")


def minhash_signatures(sets: DataFrame, num_hashes: int) -> DataFrame:
    """Add ``sig``: for each of ``num_hashes`` seeded hashes, the minimum over the set."""
    sig = F.transform(
        F.sequence(F.lit(0), F.lit(num_hashes - 1)),
        lambda i: F.array_min(F.transform("names", lambda n: F.xxhash64(n, i))),
    )
    return sets.withColumn("sig", sig)


def similar_pairs_approx(
    store: DataFrame, bands: int = 40, rows: int = 4, min_jaccard: float = 0.5
) -> DataFrame:
    """Pairs id_a < id_b with exact cast Jaccard at least ``min_jaccard``, found by MinHash LSH.

    With 40 bands of 4 rows a pair at Jaccard 0.6 becomes a candidate with
    probability 1 - (1 - 0.6^4)^40 > 0.99, one at 0.2 with about 0.06. Every
    candidate is then checked exactly, so no output pair is below the bar.
    """
    sets = minhash_signatures(cast_sets(store), bands * rows)
    band_keys = sets.select(
        "id",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(bands - 1)),
                lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows)),
            )
        ).alias("band", "key"),
    )
    candidates = (
        band_keys.select(F.col("id").alias("id_a"), "band", "key")
        .join(band_keys.select(F.col("id").alias("id_b"), "band", "key"), ["band", "key"])
        .where(F.col("id_a") < F.col("id_b"))
        .select("id_a", "id_b")
        .distinct()
    )
    a = sets.select(F.col("id").alias("id_a"), F.col("names").alias("na"))
    b = sets.select(F.col("id").alias("id_b"), F.col("names").alias("nb"))
    return (
        candidates.join(a, "id_a")
        .join(b, "id_b")
        .select("id_a", "id_b", _jaccard(F.col("na"), F.col("nb")).alias("jaccard"))
        .where(F.col("jaccard") >= min_jaccard)
    )


SIMILAR_MOVIES_BY_CAST_SQL = """
WITH s AS (SELECT id, list_distinct(list(m.original_name) FILTER (WHERE m.original_name IS NOT NULL)) AS names
           FROM (SELECT id, unnest("cast") AS m FROM movie_store) GROUP BY id),
s2 AS (SELECT * FROM s WHERE len(names) > 0),
p AS (SELECT id, unnest(names) AS name FROM s2),
i AS (SELECT a.id, b.id AS other_id, count(*) AS inter FROM p a JOIN p b ON a.name = b.name AND a.id <> b.id
      GROUP BY ALL),
j AS (SELECT i.id, i.other_id, inter / (len(x.names) + len(y.names) - inter) AS jaccard
      FROM i JOIN s2 x ON x.id = i.id JOIN s2 y ON y.id = i.other_id),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY jaccard DESC, other_id)::INT AS rank FROM j)
SELECT id, rank, other_id, jaccard FROM r WHERE rank <= 5
"""
