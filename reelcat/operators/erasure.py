"""Erasing one person from stored movies, landed credits and the loaded graph.

Stored lists hold names only, so an entry counts as the person's if it has one of their
names, unless the movie's landed credits are known and never name the person: then it is a namesake's.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat.operators.credits import PEOPLE_DIMENSION_SQL
from reelcat.operators.graph import acted_in_edges, loaded_edge_keys
from reelcat.operators.pairs import actor_movie_pairs

LISTS = ("cast", "crew")


def names_of(credits: DataFrame, person: int) -> list[str]:
    """The names that landed credits have for one person: a handful, so they go into the plan."""
    members = F.concat(*[F.transform(F.coalesce(role, F.array()), lambda m: F.struct(m["id"].alias("id"), m["original_name"].alias("name"))) for role in LISTS])
    named = credits.select(F.explode(members).alias("m")).where((F.col("m.id") == person) & F.col("m.name").isNotNull())
    return [r.name for r in named.select("m.name").distinct().orderBy("name").collect()]


def without_person(store: DataFrame, credits: DataFrame, person: int, names: list[str]) -> DataFrame:
    """All stored rows without the person's entries; ``removed`` counts those taken out, and an emptied list is null."""
    def credited(role: str) -> Column:
        return F.coalesce(F.exists(role, lambda m: m["id"] == person), F.lit(False))

    people = credits.where("id IS NOT NULL").groupBy("id").agg(
        F.max((F.size(F.coalesce("cast", F.array())) > 0) | (F.size(F.coalesce("crew", F.array())) > 0)).alias("known"),
        F.max(credited("cast") | credited("crew")).alias("theirs"),
    )
    erasable = ~F.coalesce("known", F.lit(False)) | F.col("theirs")

    def kept(role: str) -> Column:
        return F.filter(role, lambda m: ~(erasable & F.coalesce(m["original_name"].isin(names), F.lit(False))))

    def size(column: str) -> Column:
        return F.size(F.coalesce(column, F.array()))

    rows = store.join(people, "id", "left").withColumns({f"kept_{role}": kept(role) for role in LISTS})
    removed = sum((size(role) - size(f"kept_{role}") for role in LISTS), F.lit(0)).cast("long")
    emptied = {role: F.when((size(f"kept_{role}") > 0) | (size(role) == 0), F.col(f"kept_{role}")) for role in LISTS}
    return rows.withColumn("removed", removed).withColumns(emptied).select(*store.columns, "removed")


def credits_without_person(credits: DataFrame, person: int) -> DataFrame:
    """Landed credits without the person's entries."""
    return credits.withColumns({role: F.filter(role, lambda m: ~m["id"].eqNullSafe(F.lit(person))) for role in LISTS})


def graph_without(nodes: DataFrame, edges: DataFrame, before: DataFrame, after: DataFrame, names: list[str]) -> tuple[DataFrame, DataFrame]:
    """The loaded nodes and edges without what only erased entries produced.

    ``before`` and ``after`` are the store's rows around the erasure. Nodes go if they lose their last edge.
    """
    def theirs(store: DataFrame) -> DataFrame:
        return acted_in_edges(actor_movie_pairs(store)).where(F.col("src").isin(names))

    gone = theirs(before).join(theirs(after), ["src", "dst"], "left_anti")
    erased = loaded_edge_keys(nodes, edges).join(gone, ["src", "dst"], "left_semi")
    kept_edges = edges.join(erased, "edge_id", "left_anti")

    def ends(table: DataFrame) -> DataFrame:
        return table.select(F.explode(F.array("src_node", "dst_node")).alias("node_id")).distinct()

    bare = ends(erased).join(ends(kept_edges), "node_id", "left_anti")
    return nodes.join(bare, "node_id", "left_anti"), kept_edges


PERSON_ERASURE_SQL = f"""
WITH p AS (SELECT person_id FROM ({PEOPLE_DIMENSION_SQL}) ORDER BY movies DESC, person_id LIMIT 1),
m AS (SELECT id, x.id AS person_id, x.original_name AS name FROM (SELECT id, unnest("cast") AS x FROM movie_credits)
      UNION ALL SELECT id, x.id, x.original_name FROM (SELECT id, unnest(crew) AS x FROM movie_credits)),
n AS (SELECT coalesce(list(DISTINCT name) FILTER (name IS NOT NULL), []) AS names FROM m JOIN p USING (person_id)),
k AS (SELECT id, coalesce(bool_or(person_id = (SELECT person_id FROM p)), false) AS theirs FROM m GROUP BY id),
s AS (SELECT s.id, s."cast" AS c, s.crew AS w,
        list_filter(s."cast", lambda x: NOT coalesce(list_contains(names, x.original_name), false)) AS kc,
        list_filter(s.crew, lambda x: NOT coalesce(list_contains(names, x.original_name), false)) AS kw
      FROM movie_store s CROSS JOIN n LEFT JOIN k ON k.id = s.id WHERE coalesce(k.theirs, true)),
r AS (SELECT *, coalesce(len(c), 0) - coalesce(len(kc), 0) + coalesce(len(w), 0) - coalesce(len(kw), 0) AS removed FROM s)
SELECT id, CASE WHEN len(kc) > 0 OR len(c) = 0 THEN kc END AS "cast", CASE WHEN len(kw) > 0 OR len(w) = 0 THEN kw END AS crew, removed
FROM r WHERE removed > 0
"""
