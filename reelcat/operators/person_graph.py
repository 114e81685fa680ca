"""The graph keyed by person id instead of name, and documents per person.

Names are shared by different people, and one person can be credited under several
names. Landed credits carry person ids, so they tell who is meant. Every join here is on
a movie id, or on a title and a name together, so neither a much-credited person nor a
much-remade title gathers in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat.functions.nested import sorted_distinct
from reelcat.operators.credits import PEOPLE_DIMENSION_SQL, USABLE_CREDITS_SQL, current_raw_credits
from reelcat.operators.graph import ACTED_IN, ACTOR, MOVIE
from reelcat.operators.ingest import INGEST_BACKFILL_SQL


def nulls_last(*columns: str) -> list[Column]:
    """Struct fields that order rows by the columns, nulls last."""
    return [part for name in columns for part in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]


def person_keyed_pairs(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """One row per title and person id in the current casts of stored movies.

    ``id``, ``media_type`` and ``original_language`` are those of the smallest movie id that yields the
    pair; ``actor`` is the person's smallest name there.
    """
    cast = current_raw_credits(credits, ("cast",)).select("id", F.explode("cast").alias("p")).where("p.id IS NOT NULL")
    members = cast.select("id", F.col("p.id").alias("person_id"), F.col("p.original_name").alias("actor"))
    first = F.min(F.struct("id", *nulls_last("media_type", "original_language"))).alias("first")
    return (
        movies.select("id", "title", "media_type", "original_language").join(members, "id")
        .groupBy("title", "person_id").agg(first, F.min("actor").alias("actor"))
        .select("first.id", "title", "first.media_type", "first.original_language", "person_id", "actor")
    )


def edge_persons(nodes: DataFrame, edges: DataFrame, store: DataFrame, credits: DataFrame) -> DataFrame:
    """The people that each loaded acting edge can stand for: everyone of that name in a landed cast of a movie of that title.

    An edge has one row per person, or one with a null ``person_id``; ``persons`` counts them.
    """
    def ends(label: str, node: str, key: str) -> DataFrame:
        return nodes.where(F.col("label") == label).select(F.col("node_id").alias(node), F.col("key").alias(key))

    acting = (
        edges.where(F.col("relationship") == ACTED_IN).select("edge_id", "src_node", "dst_node")
        .join(ends(ACTOR, "src_node", "actor"), "src_node").join(ends(MOVIE, "dst_node", "title"), "dst_node")
        .select("edge_id", "actor", "title")
    )
    cast = (
        credits.where(~F.col("success").eqNullSafe(False)).select("id", F.explode("cast").alias("p"))
        .select("id", F.col("p.original_name").alias("actor"), F.col("p.id").alias("person_id"))
        .dropna().distinct()
    )
    titles = store.select("id", "title").dropna().distinct()
    found = cast.join(titles, "id").select("actor", "title", "person_id").distinct()
    counts = found.groupBy("actor", "title").agg(F.count("*").alias("persons"))
    return (
        acting.join(counts, ["actor", "title"], "left").join(found, ["actor", "title"], "left")
        .select("edge_id", "person_id", "actor", "title", F.coalesce("persons", F.lit(0)).cast("long").alias("persons"))
    )


def filmographies(movies: DataFrame, credits: DataFrame, people: DataFrame) -> DataFrame:
    """One document per credited person: their movies in release order, with characters and jobs.

    ``movies`` has one row per id and ``people`` one per ``person_id``. A document is as long as the person's career.
    """
    current = current_raw_credits(credits)
    none = F.lit(None).cast("string")

    def members(role: str, character: Column, job: Column) -> DataFrame:
        return current.select("id", F.explode(role).alias("p")).select("id", F.col("p.id").alias("person_id"), character.alias("character"), job.alias("job"))

    credited = members("cast", F.nullif("p.character", F.lit("")), none).unionByName(members("crew", none, F.col("p.job")))
    roles = credited.where("person_id IS NOT NULL").groupBy("person_id", "id").agg(
        sorted_distinct(F.collect_set("character")).alias("characters"), sorted_distinct(F.collect_set("job")).alias("jobs")
    )
    film = F.struct(F.col("release_date").isNull().alias("undated"), "release_date", "id", "title", "characters", "jobs")
    films = F.transform(
        F.array_sort(F.collect_list(film)),
        lambda f: F.struct(*[f[name].alias(name) for name in ("id", "title", "release_date", "characters", "jobs")]),
    )
    careers = roles.join(movies.select("id", "title", "release_date"), "id").groupBy("person_id").agg(films.alias("films"))
    return careers.join(people.select("person_id", "name"), "person_id").select("person_id", "name", "films")


# Expected results in SQL for DuckDB. ``stored`` holds the stored movies and those that the catch-up adds.
_CURRENT_SQL = f"""
stored AS (SELECT * FROM movie_store UNION ALL BY NAME ({INGEST_BACKFILL_SQL})),
cur AS (SELECT * FROM ({USABLE_CREDITS_SQL}) QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1)"""

PERSON_KEYED_PAIRS_SQL = f"""
WITH {_CURRENT_SQL},
p AS (SELECT s.id, s.title, s.media_type, s.original_language, c.m.id AS person_id, c.m.original_name AS actor
      FROM stored s JOIN (SELECT id, unnest("cast") AS m FROM cur) c ON c.id = s.id WHERE c.m.id IS NOT NULL)
SELECT id, title, media_type, original_language, person_id, min(actor) OVER (PARTITION BY title, person_id) AS actor FROM p
QUALIFY row_number() OVER (PARTITION BY title, person_id ORDER BY id, media_type NULLS LAST, original_language NULLS LAST) = 1
"""

EDGE_PERSONS_SQL = """
WITH e AS (SELECT e.edge_id, a.key AS actor, m.key AS title FROM graph_edges e
           JOIN graph_nodes a ON a.node_id = e.src_node AND a.label = 'Actor'
           JOIN graph_nodes m ON m.node_id = e.dst_node AND m.label = 'Movie' WHERE e.relationship = 'ACTED_IN'),
c AS (SELECT id, unnest("cast") AS m FROM movie_credits WHERE success IS DISTINCT FROM false),
f AS (SELECT DISTINCT s.title, c.m.original_name AS actor, c.m.id AS person_id
      FROM c JOIN movie_store s ON s.id = c.id WHERE c.m.id IS NOT NULL)
SELECT e.edge_id, f.person_id, e.actor, e.title, count(f.person_id) OVER (PARTITION BY e.edge_id) AS persons
FROM e LEFT JOIN f ON f.title = e.title AND f.actor = e.actor
"""

FILMOGRAPHIES_SQL = f"""
WITH {_CURRENT_SQL},
movies AS (SELECT * FROM stored QUALIFY row_number() OVER (
             PARTITION BY id ORDER BY created_at, title NULLS LAST, popularity NULLS LAST) = 1),
r AS (SELECT id, m.id AS person_id, nullif(m.character, '') AS character, NULL AS job FROM (SELECT id, unnest("cast") AS m FROM cur)
      UNION ALL SELECT id, m.id, NULL, m.job FROM (SELECT id, unnest(crew) AS m FROM cur)),
f AS (SELECT person_id, id, coalesce(list_sort(list(DISTINCT character) FILTER (character IS NOT NULL)), []) AS characters,
             coalesce(list_sort(list(DISTINCT job) FILTER (job IS NOT NULL)), []) AS jobs
      FROM r WHERE person_id IS NOT NULL GROUP BY ALL)
SELECT f.person_id, any_value(p.name) AS name,
       list({{'id': m.id, 'title': m.title, 'release_date': m.release_date, 'characters': f.characters, 'jobs': f.jobs}}
            ORDER BY m.release_date NULLS LAST, m.id) AS films
FROM f JOIN movies m ON m.id = f.id JOIN ({PEOPLE_DIMENSION_SQL}) p ON p.person_id = f.person_id GROUP BY f.person_id
"""
