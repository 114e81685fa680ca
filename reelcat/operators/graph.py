"""The actor-movie property graph as vertex and edge tables.

Movies are keyed by title and actors by name, as in the pair list; null keys
make no vertex or edge. Merging into an already loaded graph adds only missing
nodes and edges (an anti-join per table) and never changes existing rows.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcat.operators.shared_contexts import context_lists, map_partners

ACTED_IN = "ACTED_IN"
MOVIE = "Movie"
ACTOR = "Actor"


def movie_vertices(pairs: DataFrame) -> DataFrame:
    """One vertex per distinct non-null title (movies without cast get none)."""
    return pairs.where(F.col("title").isNotNull()).select("title").distinct()


def actor_vertices(pairs: DataFrame) -> DataFrame:
    """One vertex per distinct non-null actor name; namesakes are one vertex."""
    return (
        pairs.where(F.col("actor").isNotNull())
        .select(F.col("actor").alias("name"))
        .distinct()
    )


def acted_in_edges(pairs: DataFrame) -> DataFrame:
    """One ACTED_IN edge per distinct (actor, title) with both keys present."""
    return (
        pairs.where(F.col("actor").isNotNull() & F.col("title").isNotNull())
        .select(F.col("actor").alias("src"), F.col("title").alias("dst"))
        .distinct()
        .withColumn("relationship", F.lit(ACTED_IN))
    )


def _node_element(label: str, keys: DataFrame) -> DataFrame:
    return keys.select(
        F.lit(label).alias("label"),
        F.col(keys.columns[0]).alias("key"),
        F.lit(None).cast("string").alias("src"),
        F.lit(None).cast("string").alias("dst"),
    )


def _edge_element(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.lit(ACTED_IN).alias("label"),
        F.lit(None).cast("string").alias("key"),
        "src",
        "dst",
    )


def loaded_edge_keys(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Loaded ACTED_IN edges as (src, dst) node keys; edges to missing nodes drop out."""
    src = nodes.select(F.col("node_id").alias("src_node"), F.col("key").alias("src"))
    dst = nodes.select(F.col("node_id").alias("dst_node"), F.col("key").alias("dst"))
    return (
        edges.where(F.col("relationship") == ACTED_IN)
        .select("edge_id", "src_node", "dst_node")
        .join(src, "src_node")
        .join(dst, "dst_node")
    )


def missing_elements(pairs: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Nodes and edges of the pair list's graph that the loaded graph lacks."""
    loaded_movies = nodes.where(F.col("label") == MOVIE).select(F.col("key").alias("title"))
    loaded_actors = nodes.where(F.col("label") == ACTOR).select(F.col("key").alias("name"))
    new_movies = movie_vertices(pairs).join(loaded_movies, "title", "left_anti")
    new_actors = actor_vertices(pairs).join(loaded_actors, "name", "left_anti")
    loaded = loaded_edge_keys(nodes, edges).select("src", "dst")
    new_edges = acted_in_edges(pairs).join(loaded, ["src", "dst"], "left_anti")
    return (
        _node_element(MOVIE, new_movies)
        .unionByName(_node_element(ACTOR, new_actors))
        .unionByName(_edge_element(new_edges))
    )


def stale_elements(pairs: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Loaded nodes and edges that the pair list's graph no longer produces."""
    movies = nodes.where(F.col("label") == MOVIE).select(F.col("key").alias("title")).distinct()
    actors = nodes.where(F.col("label") == ACTOR).select(F.col("key").alias("name")).distinct()
    stale_movies = movies.join(movie_vertices(pairs), "title", "left_anti")
    stale_actors = actors.join(actor_vertices(pairs), "name", "left_anti")
    loaded = loaded_edge_keys(nodes, edges).select("src", "dst").distinct()
    stale_edges = loaded.join(acted_in_edges(pairs), ["src", "dst"], "left_anti")
    return (
        _node_element(MOVIE, stale_movies)
        .unionByName(_node_element(ACTOR, stale_actors))
        .unionByName(_edge_element(stale_edges))
    )


def vertex_name(label: Column, key: Column) -> Column:
    """A node as one text: ``A:`` and the actor's name, or ``M:`` and the movie's title."""
    return F.concat(F.when(label == ACTOR, "A:").when(label == MOVIE, "M:"), key)


def graph_links(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Loaded edges of any relationship from an actor to a movie, as vertex names (u, v)."""
    def ends(label: str, node: str, name: str) -> DataFrame:
        return nodes.where(F.col("label") == label).select(F.col("node_id").alias(node), vertex_name(F.col("label"), F.col("key")).alias(name))

    return edges.select("src_node", "dst_node").join(ends(ACTOR, "src_node", "u"), "src_node").join(ends(MOVIE, "dst_node", "v"), "dst_node").select("u", "v")


def _max_id(table: DataFrame, column: str) -> int:
    """Largest id in a table, -1 when empty: one scalar aggregated on the cluster."""
    value = table.agg(F.max(column)).first()[0]
    return -1 if value is None else int(value)


def assign_new_nodes(missing: DataFrame, nodes: DataFrame, loaded_at) -> DataFrame:
    """Missing node elements as graph_nodes rows with fresh, unique node ids.

    Fresh ids start above the loaded graph's largest id; the offset comes from
    ``monotonically_increasing_id`` so no single task numbers all rows.
    """
    base = _max_id(nodes, "node_id")
    new = missing.where(F.col("key").isNotNull()).select("label", "key")
    return new.select(
        (F.lit(base + 1) + F.monotonically_increasing_id()).alias("node_id"),
        "label",
        "key",
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
    )


def assign_new_edges(missing: DataFrame, nodes: DataFrame, edges: DataFrame, loaded_at) -> DataFrame:
    """Missing edge elements as graph_edges rows, resolved to node ids.

    ``nodes`` must already hold the new nodes. A key held by several nodes
    resolves to its smallest node id.
    """
    actor_ids = (
        nodes.where(F.col("label") == ACTOR)
        .groupBy(F.col("key").alias("src"))
        .agg(F.min("node_id").alias("src_node"))
    )
    movie_ids = (
        nodes.where(F.col("label") == MOVIE)
        .groupBy(F.col("key").alias("dst"))
        .agg(F.min("node_id").alias("dst_node"))
    )
    base = _max_id(edges, "edge_id")
    return (
        missing.where(F.col("src").isNotNull())
        .select("label", "src", "dst")
        .join(actor_ids, "src")
        .join(movie_ids, "dst")
        .select(
            (F.lit(base + 1) + F.monotonically_increasing_id()).alias("edge_id"),
            "src_node",
            "dst_node",
            F.col("label").alias("relationship"),
            F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
        )
    )


def integrity_findings(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Repeated node keys, repeated edges (through node keys) and dangling edges."""
    dup_keys = (
        nodes.groupBy("label", "key")
        .agg(F.count("*").alias("n"))
        .where("n >= 2")
        .select(
            F.lit("duplicate_key").alias("problem"),
            F.concat_ws("|", "label", "key").alias("subject"),
            "n",
        )
    )
    dup_edges = (
        loaded_edge_keys(nodes, edges)
        .groupBy("src", "dst")
        .agg(F.count("*").alias("n"))
        .where("n >= 2")
        .select(
            F.lit("duplicate_edge").alias("problem"),
            F.concat(F.col("src"), F.lit("|"), F.col("dst")).alias("subject"),
            "n",
        )
    )
    actors = nodes.where(F.col("label") == ACTOR).select(
        F.col("node_id").alias("src_node"), F.lit(True).alias("src_ok")
    )
    movies = nodes.where(F.col("label") == MOVIE).select(
        F.col("node_id").alias("dst_node"), F.lit(True).alias("dst_ok")
    )
    dangling = (
        edges.select("edge_id", "src_node", "dst_node")
        .join(actors, "src_node", "left")
        .join(movies, "dst_node", "left")
        .where(F.col("src_ok").isNull() | F.col("dst_ok").isNull())
        .select(
            F.lit("dangling_edge").alias("problem"),
            F.col("edge_id").cast("string").alias("subject"),
            F.lit(1).cast("long").alias("n"),
        )
    )
    return dup_keys.unionByName(dup_edges).unionByName(dangling)


def node_survivors(nodes: DataFrame) -> DataFrame:
    """Each node with its ``label`` and the ``survivor`` of all nodes with its label and key: the smallest node id."""
    smallest = nodes.groupBy("label", "key").agg(F.min("node_id").alias("survivor"))
    return nodes.select("node_id", "label", "key").join(smallest, ["label", "key"]).select("node_id", "label", "survivor")


def surviving_nodes(nodes: DataFrame, survivors: DataFrame) -> DataFrame:
    """The nodes that are their own survivors, as loaded."""
    return nodes.join(survivors.where("node_id = survivor"), "node_id", "left_semi")


def moved_edges(edges: DataFrame, survivors: DataFrame) -> DataFrame:
    """Edges between the survivors of their nodes; ``dangling`` ones do not lead from an actor to a movie and keep their ends."""
    ends = {
        end: survivors.where(F.col("label") == label).select(F.col("node_id").alias(end), F.col("survivor").alias(f"new_{end}"))
        for end, label in (("src_node", ACTOR), ("dst_node", MOVIE))
    }
    found = edges.join(ends["src_node"], "src_node", "left").join(ends["dst_node"], "dst_node", "left")
    dangling = F.col("new_src_node").isNull() | F.col("new_dst_node").isNull()
    moved = [F.when(dangling, F.col(end)).otherwise(F.col(f"new_{end}")).alias(end) for end in ends]
    return found.select("edge_id", *moved, "relationship", "loaded_at", dangling.alias("dangling"))


def distinct_edges(edges: DataFrame) -> DataFrame:
    """The edge with the smallest id among those with the same ends and relationship."""
    first = F.min_by(F.struct("edge_id", "loaded_at"), "edge_id").alias("first")
    return (
        edges.groupBy("src_node", "dst_node", "relationship").agg(first)
        .select("first.edge_id", "src_node", "dst_node", "relationship", "first.loaded_at")
    )


def actor_degree(edges: DataFrame) -> DataFrame:
    """Number of distinct movie titles per actor vertex."""
    return edges.groupBy(F.col("src").alias("actor")).agg(
        F.count_distinct("dst").alias("movies")
    )


def top_actors(degree: DataFrame, k: int = 20) -> DataFrame:
    """The k actors with the most movies, ties by name; ``rank`` 1 to k."""
    top = degree.orderBy(F.col("movies").desc(), F.col("actor").asc()).limit(k)
    order = Window.orderBy(F.col("movies").desc(), F.col("actor").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "actor", "movies")


def coactor_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs of actors sharing a title, with the number of shared titles.

    The pairs are made where they are returned; only the actors' lists of titles are shuffled.
    """

    def named(actors, ranks, sizes, one, two, shared):
        once = ranks[one] < ranks[two]
        return pa.RecordBatch.from_arrays(
            [actors.take(pa.array(one[once])), actors.take(pa.array(two[once])), pa.array(shared[once])], names=["actor_a", "actor_b", "shared"])

    return map_partners(context_lists(edges, "src", "dst"), "src", named, "actor_a string, actor_b string, shared long")


# Expected-result SQL for the tests (DuckDB dialect) over the store and the loaded graph.
def _with_edges(body: str) -> str:
    from reelcat.operators.pairs import ACTOR_MOVIE_PAIRS_SQL

    return (
        f"WITH pairs AS ({ACTOR_MOVIE_PAIRS_SQL}),\n"
        "edges AS (SELECT DISTINCT actor AS src, title AS dst FROM pairs "
        "WHERE actor IS NOT NULL AND title IS NOT NULL)" + body
    )


GRAPH_BUILD_SQL = _with_edges(" SELECT src, dst, 'ACTED_IN' AS relationship FROM edges")

ACTOR_DEGREE_SQL = _with_edges(" SELECT src AS actor, count(DISTINCT dst) AS movies FROM edges GROUP BY src")

TOP_ACTORS_SQL = _with_edges(
    """, d AS (SELECT src AS actor, count(DISTINCT dst) AS movies FROM edges GROUP BY src)
SELECT row_number() OVER (ORDER BY movies DESC, actor)::INT AS rank, actor, movies
FROM d ORDER BY movies DESC, actor LIMIT 20"""
)

COACTOR_PAIRS_SQL = _with_edges(
    """ SELECT a.src AS actor_a, b.src AS actor_b, count(DISTINCT a.dst) AS shared
FROM edges a JOIN edges b ON a.dst = b.dst AND a.src < b.src GROUP BY ALL"""
)

_LOADED_SQL = """,
le AS (SELECT DISTINCT s.key AS src, d.key AS dst FROM graph_edges e
       JOIN graph_nodes s ON s.node_id = e.src_node JOIN graph_nodes d ON d.node_id = e.dst_node
       WHERE e.relationship = 'ACTED_IN')"""

GRAPH_MERGE_SQL = _with_edges(
    _LOADED_SQL
    + """
SELECT DISTINCT 'Movie' AS label, title AS key, NULL AS src, NULL AS dst FROM pairs
WHERE title IS NOT NULL AND title NOT IN (SELECT key FROM graph_nodes WHERE label = 'Movie')
UNION ALL
SELECT DISTINCT 'Actor', actor, NULL, NULL FROM pairs
WHERE actor IS NOT NULL AND actor NOT IN (SELECT key FROM graph_nodes WHERE label = 'Actor')
UNION ALL
SELECT 'ACTED_IN', NULL, src, dst FROM edges WHERE (src, dst) NOT IN (SELECT (src, dst) FROM le)"""
)

GRAPH_STALE_ELEMENTS_SQL = _with_edges(
    _LOADED_SQL
    + """
SELECT DISTINCT label, key, NULL AS src, NULL AS dst FROM graph_nodes
WHERE (label = 'Movie' AND key NOT IN (SELECT title FROM pairs WHERE title IS NOT NULL))
   OR (label = 'Actor' AND key NOT IN (SELECT actor FROM pairs WHERE actor IS NOT NULL))
UNION ALL
SELECT 'ACTED_IN', NULL, src, dst FROM le WHERE (src, dst) NOT IN (SELECT (src, dst) FROM edges)"""
)

GRAPH_INTEGRITY_SQL = """
SELECT 'duplicate_key' AS problem, label || '|' || key AS subject, count(*) AS n
FROM graph_nodes GROUP BY label, key HAVING count(*) >= 2
UNION ALL
SELECT 'duplicate_edge', s.key || '|' || d.key, count(*) FROM graph_edges e
JOIN graph_nodes s ON s.node_id = e.src_node JOIN graph_nodes d ON d.node_id = e.dst_node
WHERE e.relationship = 'ACTED_IN' GROUP BY s.key, d.key HAVING count(*) >= 2
UNION ALL
SELECT 'dangling_edge', e.edge_id::VARCHAR, 1 FROM graph_edges e
WHERE e.src_node NOT IN (SELECT node_id FROM graph_nodes WHERE label = 'Actor')
   OR e.dst_node NOT IN (SELECT node_id FROM graph_nodes WHERE label = 'Movie')
"""


GRAPH_REPAIR_SQL = """
WITH n AS (SELECT node_id, label, min(node_id) OVER (PARTITION BY label, key) AS survivor FROM graph_nodes)
SELECT e.edge_id, a.survivor AS src_node, m.survivor AS dst_node, e.relationship, e.loaded_at
FROM graph_edges e JOIN n a ON a.node_id = e.src_node AND a.label = 'Actor'
JOIN n m ON m.node_id = e.dst_node AND m.label = 'Movie'
QUALIFY row_number() OVER (PARTITION BY a.survivor, m.survivor, e.relationship ORDER BY e.edge_id) = 1
"""
