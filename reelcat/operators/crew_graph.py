"""Directors, writers and producers as typed relationships of the loaded graph.

The graph has one label for people, so a director who also acts stays one node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.operators.graph import ACTOR, MOVIE
from reelcat.operators.store_ops import CREW_MOVIE_EDGES_SQL

RELATIONSHIPS = {
    "Director": "DIRECTED",
    "Writer": "WROTE",
    "Screenplay": "WROTE",
    "Producer": "PRODUCED",
    "Executive Producer": "PRODUCED",
}


def crew_relationships(crew_edges: DataFrame) -> DataFrame:
    """Distinct (src person, dst title, label) for the jobs that have a relationship."""
    label = F.coalesce(*[F.when(F.col("job") == job, name) for job, name in RELATIONSHIPS.items()])
    named = crew_edges.select(F.col("person").alias("src"), F.col("title").alias("dst"), label.alias("label"))
    return named.where("label IS NOT NULL").distinct()


def missing_crew_elements(crew_edges: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Nodes and relationships of crew members that the loaded graph lacks."""
    wanted = crew_relationships(crew_edges)
    ends = wanted.select(F.explode(F.array(
        F.struct(F.lit(ACTOR).alias("label"), F.col("src").alias("key")), F.struct(F.lit(MOVIE).alias("label"), F.col("dst").alias("key"))
    )).alias("n")).select("n.*").distinct()
    new_nodes = ends.join(nodes, ["label", "key"], "left_anti")

    def keys(label: str, node: str, end: str) -> DataFrame:
        return nodes.where(F.col("label") == label).select(F.col("node_id").alias(node), F.col("key").alias(end))

    loaded = (
        edges.where(F.col("relationship").isin(*set(RELATIONSHIPS.values())))
        .join(keys(ACTOR, "src_node", "src"), "src_node").join(keys(MOVIE, "dst_node", "dst"), "dst_node")
        .select("src", "dst", F.col("relationship").alias("label"))
    )
    new_edges = wanted.join(loaded, ["src", "dst", "label"], "left_anti")
    return new_nodes.unionByName(new_edges, allowMissingColumns=True).select("label", "key", "src", "dst")


CREW_GRAPH_MERGE_SQL = f"""
WITH w AS (SELECT DISTINCT person AS src, title AS dst, CASE job WHEN 'Director' THEN 'DIRECTED' WHEN 'Writer' THEN 'WROTE'
             WHEN 'Screenplay' THEN 'WROTE' WHEN 'Producer' THEN 'PRODUCED' WHEN 'Executive Producer' THEN 'PRODUCED' END AS label
           FROM ({CREW_MOVIE_EDGES_SQL}) WHERE label IS NOT NULL),
n AS (SELECT 'Actor' AS label, src AS key FROM w UNION SELECT 'Movie', dst FROM w),
l AS (SELECT a.key AS src, m.key AS dst, e.relationship AS label FROM graph_edges e
      JOIN graph_nodes a ON a.node_id = e.src_node AND a.label = 'Actor'
      JOIN graph_nodes m ON m.node_id = e.dst_node AND m.label = 'Movie')
SELECT label, key, NULL AS src, NULL AS dst FROM n ANTI JOIN graph_nodes g USING (label, key)
UNION ALL SELECT label, NULL, src, dst FROM w ANTI JOIN l USING (src, dst, label)
"""
