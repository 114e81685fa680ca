"""Operators over landed cast-and-crew responses.

A movie's credits land once per run that lists it, so ids repeat across runs
and feeds, and one pinned blockbuster holds a large share of all rows. Every
per-id reduction here is a hash or sort aggregate with map-side partial
aggregation, so a hot id collapses to one row per map task before the shuffle
instead of sending all its rows to one reducer.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcat.functions.nested import list_size, sorted_distinct, trim_cast, trim_crew


def usable_credits(credits: DataFrame) -> DataFrame:
    """Responses that carry credits: a movie id and a success flag that is not false."""
    return credits.where(F.col("id").isNotNull() & ~F.col("success").eqNullSafe(False))


def latest_per_id(credits: DataFrame, payload: list[Column | str]) -> DataFrame:
    """One row per id: the payload of its latest landing, plus ``landed_at``.

    Rows landed at the same instant are interchangeable; ``max_by`` keeps one.
    """
    body = F.struct(F.col("landed_at"), *[F.col(c) if isinstance(c, str) else c for c in payload])
    latest = F.max_by(body, F.col("landed_at")).alias("latest")
    return credits.groupBy("id").agg(latest).select("id", "latest.*")


def credits_latest(credits: DataFrame) -> DataFrame:
    """One current row per movie, trimmed to the stored member fields.

    Lists are trimmed before the aggregation, so only the stored fields are
    shuffled. ``cast_size`` and ``crew_size`` count the landed elements.
    """
    trimmed = usable_credits(credits).select(
        "id",
        "landed_at",
        trim_cast(F.col("cast")).alias("cast"),
        trim_crew(F.col("crew")).alias("crew"),
        list_size(F.col("cast")).cast("int").alias("cast_size"),
        list_size(F.col("crew")).cast("int").alias("crew_size"),
    )
    return latest_per_id(trimmed, ["cast", "crew", "cast_size", "crew_size"])


def current_raw_credits(credits: DataFrame, lists: tuple[str, ...] = ("cast", "crew")) -> DataFrame:
    """One row per movie with its latest landed cast and crew, or one of them, untrimmed."""
    return latest_per_id(usable_credits(credits), list(lists))


def credited_people(credits: DataFrame) -> DataFrame:
    """One row per cast or crew element with a person id, over all usable responses."""
    usable = usable_credits(credits)

    def members(role: str, role_rank: int) -> DataFrame:
        return usable.select(
            "id",
            "landed_at",
            "run_date",
            F.lit(role).alias("role"),
            F.lit(role_rank).alias("role_rank"),
            F.posexplode(role).alias("idx", "p"),
        ).select(
            "id",
            "landed_at",
            "run_date",
            "role",
            "role_rank",
            "idx",
            F.struct(
                F.col("p.id").alias("id"),
                F.col("p.name").alias("name"),
                F.col("p.original_name").alias("original_name"),
                F.col("p.gender").alias("gender"),
                F.col("p.known_for_department").alias("known_for_department"),
            ).alias("p"),
        ).where(F.col("p.id").isNotNull())

    return members("cast", 0).unionByName(members("crew", 1))


def person_movies(credits: DataFrame) -> DataFrame:
    """One row per credited person and movie: the member that describes the person best, first run day and roles."""
    best = F.struct(
        (-F.unix_micros("landed_at")).alias("newest"),
        F.col("role_rank"),
        F.col("idx"),
        F.col("id").alias("movie"),
        F.col("p.name").alias("name"),
        F.col("p.original_name").alias("original_name"),
        F.col("p.gender").alias("gender"),
        F.col("p.known_for_department").alias("known_for_department"),
    )
    roles = [(F.col("role") == role).cast("long").alias(f"as_{role}") for role in ("cast", "crew")]
    return combined_person_movies(
        credited_people(credits).select(F.col("p.id").alias("person_id"), "id", best.alias("best"), F.col("run_date").alias("first_seen"), *roles)
    )


def combined_person_movies(rows: DataFrame) -> DataFrame:
    """Rows of :func:`person_movies` from several loads as one row per person and movie."""
    return rows.groupBy("person_id", "id").agg(
        F.min("best").alias("best"),
        F.min("first_seen").alias("first_seen"),
        F.max("as_cast").alias("as_cast"),
        F.max("as_crew").alias("as_crew"),
    )


def people_of(person_movies: DataFrame) -> DataFrame:
    """One row per person with current attributes and how widely they work.

    Attributes come from the latest landing holding the person, cast before
    crew, then the earliest list position.
    """
    return (
        person_movies.groupBy("person_id")
        .agg(
            F.min("best").alias("a"),
            F.min("first_seen").alias("first_seen"),
            F.count("*").alias("movies"),
            F.sum("as_cast").alias("as_cast"),
            F.sum("as_crew").alias("as_crew"),
        )
        .select("person_id", "a.name", "a.original_name", "a.gender", "a.known_for_department", "first_seen", "movies", "as_cast", "as_crew")
    )


def movie_people_bridge(credits: DataFrame) -> DataFrame:
    """One row per credited person and role in each movie's current credits."""
    current = current_raw_credits(credits)

    def members(role: str, detail: str) -> DataFrame:
        return current.select("id", F.posexplode(role).alias("idx", "p")).select(
            "id",
            F.lit(role).alias("role"),
            F.col("idx").cast("int").alias("idx"),
            F.col("p.id").alias("person_id"),
            F.col("p.credit_id").alias("credit_id"),
            F.col("p.name").alias("name"),
            F.col(f"p.{detail}").alias("detail"),
        )

    return members("cast", "character").unionByName(members("crew", "job"))


def namesakes(credits: DataFrame) -> DataFrame:
    """Cast names held by two or more distinct person ids."""
    cast = (
        usable_credits(credits)
        .select(F.explode("cast").alias("p"))
        .select(F.col("p.original_name").alias("name"), F.col("p.id").alias("person_id"))
        .where(F.col("name").isNotNull() & F.col("person_id").isNotNull())
        .distinct()
    )
    return (
        cast.groupBy("name")
        .agg(F.count("*").alias("persons"), F.array_sort(F.collect_list("person_id")).alias("person_ids"))
        .where(F.col("persons") >= 2)
    )


def directors_per_movie(credits: DataFrame) -> DataFrame:
    """Distinct director names per movie from its current crew, where it has any."""
    directors = F.transform(
        F.filter("crew", lambda m: (m["job"] == "Director") & m["original_name"].isNotNull()),
        lambda m: m["original_name"],
    )
    return (
        current_raw_credits(credits, ("crew",))
        .select("id", sorted_distinct(directors).alias("directors"))
        .where(F.size("directors") > 0)
    )


def dual_role_people(credits: DataFrame) -> DataFrame:
    """People in both the cast and the crew of a movie's current credits, with their jobs."""
    current = current_raw_credits(credits)
    in_cast = F.filter(
        "crew",
        lambda m: m["id"].isNotNull()
        & F.coalesce(F.array_contains(F.transform("cast", lambda c: c["id"]), m["id"]), F.lit(False)),
    )
    return (
        current.select("id", F.explode(in_cast).alias("p"))
        .groupBy("id", F.col("p.id").alias("person_id"))
        .agg(F.array_sort(F.collect_set("p.job")).alias("jobs"))
    )


def credits_changes(credits: DataFrame) -> DataFrame:
    """Names entering and leaving a movie's cast between successive landings.

    A movie's landings can be a hot group (the pinned blockbuster lands with
    every listing), so the previous landing is found in two levels instead of
    one window over all of a movie's landings: within each (id, UTC day), and
    for a day's first landing, the last landing of the movie's previous day
    from a per-day summary that holds one row per movie and day.
    """
    names = sorted_distinct(F.transform(F.coalesce("cast", F.array()), lambda m: m["original_name"]))
    landings = (
        usable_credits(credits)
        .select("id", "landed_at", names.alias("names"))
        .groupBy("id", "landed_at")
        .agg(F.min("names").alias("names"))
        .withColumn("day", F.to_date(F.col("landed_at")))
    )
    in_day = Window.partitionBy("id", "day").orderBy("landed_at")
    within = landings.select(
        "id",
        "day",
        "landed_at",
        "names",
        F.lag("names").over(in_day).alias("prev_in_day"),
    )
    day_last = landings.groupBy("id", "day").agg(F.max_by("names", "landed_at").alias("last_names"))
    by_day = Window.partitionBy("id").orderBy("day")
    prev_day = day_last.select("id", "day", F.lag("last_names").over(by_day).alias("prev_day_names"))
    return (
        within.join(prev_day, ["id", "day"])
        .withColumn("prev", F.coalesce("prev_in_day", "prev_day_names"))
        .where(F.col("prev").isNotNull() & (F.col("names") != F.col("prev")))
        .select(
            "id",
            "landed_at",
            F.array_sort(F.array_except("names", "prev")).alias("added"),
            F.array_sort(F.array_except("prev", "names")).alias("removed"),
        )
    )


def frequent_cast_members(credits: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Names making up at least ``min_share`` of all landed cast entries.

    Counts are exact: a grouped count with partial aggregation scales with the
    number of distinct names, and the total is one scalar aggregate.
    """
    entries = (
        credits.select(F.explode("cast").alias("p"))
        .select(F.col("p.original_name").alias("name"))
        .where(F.col("name").isNotNull())
    )
    counts = entries.groupBy("name").count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    if total == 0:
        return counts.select("name", F.lit(0.0).alias("share")).limit(0)
    return counts.select("name", (F.col("count") / F.lit(float(total))).alias("share")).where(
        F.col("share") >= min_share
    )


USABLE_CREDITS_SQL = "SELECT * FROM movie_credits WHERE id IS NOT NULL AND success IS DISTINCT FROM false"

CREDITS_LATEST_SQL = f"""
WITH u AS ({USABLE_CREDITS_SQL})
SELECT id, landed_at,
  CASE WHEN len("cast") > 0 THEN list_transform("cast", lambda x: {{'known_for_department': x.known_for_department, 'original_name': x.original_name}}) END AS "cast",
  CASE WHEN len(crew) > 0 THEN list_transform(crew, lambda x: {{'job': x.job, 'original_name': x.original_name}}) END AS crew,
  coalesce(len("cast"), 0)::INT AS cast_size, coalesce(len(crew), 0)::INT AS crew_size
FROM u QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1
"""

NAMESAKES_SQL = f"""
WITH u AS ({USABLE_CREDITS_SQL}),
c AS (SELECT DISTINCT m.original_name AS name, m.id AS person_id
      FROM (SELECT unnest("cast") AS m FROM u) WHERE m.id IS NOT NULL AND m.original_name IS NOT NULL)
SELECT name, count(*) AS persons, list_sort(list(person_id)) AS person_ids
FROM c GROUP BY name HAVING count(*) >= 2
"""

DIRECTORS_PER_MOVIE_SQL = f"""
WITH u AS ({USABLE_CREDITS_SQL}),
cur AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1),
d AS (SELECT id, m.original_name AS name FROM (SELECT id, unnest(crew) AS m FROM cur)
      WHERE m.job = 'Director' AND m.original_name IS NOT NULL)
SELECT id, list_sort(list(DISTINCT name)) AS directors FROM d GROUP BY id
"""

MOVIE_PEOPLE_BRIDGE_SQL = f"""
WITH u AS ({USABLE_CREDITS_SQL}),
cur AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1)
SELECT id, 'cast' AS role, (i - 1)::INT AS idx, "cast"[i].id AS person_id, "cast"[i].credit_id AS credit_id,
       "cast"[i].name AS name, "cast"[i].character AS detail
FROM cur, range(1, len("cast") + 1) r(i)
UNION ALL
SELECT id, 'crew', (i - 1)::INT, crew[i].id, crew[i].credit_id, crew[i].name, crew[i].job
FROM cur, range(1, len(crew) + 1) r(i)
"""

DUAL_ROLE_PEOPLE_SQL = f"""
WITH u AS ({USABLE_CREDITS_SQL}),
cur AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1),
ca AS (SELECT DISTINCT id, m.id AS person_id FROM (SELECT id, unnest("cast") AS m FROM cur) WHERE m.id IS NOT NULL),
cr AS (SELECT id, m.id AS person_id, m.job AS job FROM (SELECT id, unnest(crew) AS m FROM cur) WHERE m.id IS NOT NULL)
SELECT cr.id, cr.person_id, coalesce(list_sort(list(DISTINCT cr.job) FILTER (WHERE cr.job IS NOT NULL)), []) AS jobs
FROM cr JOIN ca USING (id, person_id) GROUP BY cr.id, cr.person_id
"""

PEOPLE_DIMENSION_SQL = f"""
WITH u AS ({USABLE_CREDITS_SQL}),
p AS (
  SELECT id, landed_at, run_date, 'cast' AS role, 0 AS rr, i AS idx, "cast"[i] AS m FROM u, range(1, len("cast") + 1) r(i)
  UNION ALL
  SELECT id, landed_at, run_date, 'crew', 1, i, crew[i] FROM u, range(1, len(crew) + 1) r(i)),
q AS (SELECT * FROM p WHERE m.id IS NOT NULL)
SELECT m.id AS person_id,
  arg_min_null(m.name, (-epoch_us(landed_at), rr, idx, id)) AS name,
  arg_min_null(m.original_name, (-epoch_us(landed_at), rr, idx, id)) AS original_name,
  arg_min_null(m.gender, (-epoch_us(landed_at), rr, idx, id)) AS gender,
  arg_min_null(m.known_for_department, (-epoch_us(landed_at), rr, idx, id)) AS known_for_department,
  min(run_date) AS first_seen, count(DISTINCT id) AS movies,
  count(DISTINCT id) FILTER (WHERE role = 'cast') AS as_cast,
  count(DISTINCT id) FILTER (WHERE role = 'crew') AS as_crew
FROM q GROUP BY m.id
"""

CREDITS_CHANGES_SQL = f"""
WITH u AS ({USABLE_CREDITS_SQL}),
l AS (SELECT id, landed_at,
        min(coalesce(list_sort(list_distinct(list_filter(list_transform("cast", lambda x: x.original_name), lambda x: x IS NOT NULL))), [])) AS names
      FROM u GROUP BY id, landed_at),
w AS (SELECT *, lag(names) OVER (PARTITION BY id ORDER BY landed_at) AS prev FROM l)
SELECT id, landed_at, list_sort(list_filter(names, lambda x: NOT list_contains(prev, x))) AS added,
       list_sort(list_filter(prev, lambda x: NOT list_contains(names, x))) AS removed
FROM w WHERE prev IS NOT NULL AND names <> prev
"""

FREQUENT_CAST_MEMBERS_SQL = """
WITH e AS (SELECT m.original_name AS name FROM (SELECT unnest("cast") AS m FROM movie_credits)
           WHERE m.original_name IS NOT NULL),
c AS (SELECT name, count(*) AS n FROM e GROUP BY name)
SELECT name, n / (SELECT sum(n) FROM c) AS share FROM c WHERE n / (SELECT sum(n) FROM c) >= 0.01
"""
