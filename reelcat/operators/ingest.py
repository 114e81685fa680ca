"""The daily ingest: new movies from the trending feed, enriched and appended to the store.

For one run ``(feed, day)`` the ingest takes each movie's first listing in the
run, keeps ids the store does not hold yet (an anti-join against the store's
ids, never a driver-side set), attaches the run's latest landed credits
trimmed to the stored fields, types the dates and stamps the ingest day.

A catch-up over many runs gives the same rows as running them one by one in
day order: for every unseen id, the row comes from its first listing ordered by
run date, feed, page and position. That is one per-id aggregation with map-side
partial aggregation, so a movie listed on every page of every run (the pinned
blockbuster) is reduced in each map task before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat import schemas
from reelcat.functions.dates import date_to_utc_midnight, parse_day_text
from reelcat.functions.nested import trim_cast, trim_crew
from reelcat.operators.listings import LISTED_CTES, RUN, listings

LISTING_ORDER = ["run_date", "feed", "request_page", "position"]


def run_credits(credits: DataFrame) -> DataFrame:
    """Per (id, feed, run_date): the latest landed cast and crew, trimmed.

    Trimming happens before the aggregation, so only stored fields shuffle.
    """
    trimmed = credits.where(F.col("id").isNotNull()).select(
        "id",
        *RUN,
        "landed_at",
        trim_cast(F.col("cast")).alias("cast"),
        trim_crew(F.col("crew")).alias("crew"),
    )
    latest = F.max_by(F.struct("cast", "crew"), F.col("landed_at")).alias("c")
    return trimmed.groupBy("id", *RUN).agg(latest).select(
        "id", *RUN, "c.cast", "c.crew", F.lit(True).alias("has_credits")
    )


def first_listing_per_id(listed: DataFrame) -> DataFrame:
    """Each id's first listing over all runs: (id, run keys, page, position, m)."""
    first = F.min(F.struct(*LISTING_ORDER, "m")).alias("f")
    return (
        listed.where("first_in_run")
        .groupBy(F.col("m.id").alias("id"))
        .agg(first)
        .select("id", "f.*")
    )


def new_movies(pages: DataFrame, store: DataFrame) -> DataFrame:
    """The first listing of each movie that the store lacks, as a day-ordered catch-up takes it."""
    return first_listing_per_id(listings(pages)).join(store.select("id"), "id", "left_anti")


def to_store_rows(enriched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Listed movie + run + credits as store rows: typed dates and the ingest day.

    ``keep`` names extra columns (such as the listing's feed) to carry along.
    """
    m = F.col("m")
    return enriched.select(
        m["id"].alias("id"),
        m["adult"].alias("adult"),
        m["backdrop_path"].alias("backdrop_path"),
        F.col("cast").cast(schemas.CAST).alias("cast"),
        F.col("crew").cast(schemas.CREW).alias("crew"),
        date_to_utc_midnight(F.col("run_date")).alias("created_at"),
        m["genre_ids"].alias("genre_ids"),
        m["media_type"].alias("media_type"),
        m["original_language"].alias("original_language"),
        m["original_title"].alias("original_title"),
        m["overview"].alias("overview"),
        m["popularity"].alias("popularity"),
        m["poster_path"].alias("poster_path"),
        parse_day_text(m["release_date"]).alias("release_date"),
        m["title"].alias("title"),
        m["video"].alias("video"),
        m["vote_average"].alias("vote_average"),
        m["vote_count"].alias("vote_count"),
        F.col("run_date").alias("ingest_date"),
        *keep,
    )


def _enrich(
    first: DataFrame,
    store_ids: DataFrame,
    credits: DataFrame,
    keep: tuple[str, ...] = (),
    strict: bool = False,
) -> DataFrame:
    new = first.join(store_ids, "id", "left_anti")
    enriched = new.join(run_credits(credits), ["id", *RUN], "left")
    if strict:
        missing = F.concat(F.lit("no credits landed for movie "), F.col("id").cast("string"))
        enriched = enriched.withColumn(
            "cast", F.when(F.col("has_credits"), F.col("cast")).otherwise(F.raise_error(missing))
        )
    return to_store_rows(enriched, keep)


def ingest_backfill(
    pages: DataFrame, credits: DataFrame, store: DataFrame, keep_feed: bool = False, strict: bool = False
) -> DataFrame:
    """Rows that a day-ordered catch-up of every landed run appends to the store.

    With ``keep_feed`` the rows also carry the feed of the run that supplied
    them. A movie whose run has no landed credits is stored with null cast and
    crew, or fails the job with ``strict`` (use it when credits can land late,
    since a stored id is never revisited).
    """
    first = first_listing_per_id(listings(pages))
    return _enrich(first, store.select("id"), credits, ("feed",) if keep_feed else (), strict)


def ingest_run(
    pages: DataFrame, credits: DataFrame, store: DataFrame, feed: str, day, strict: bool = False
) -> DataFrame:
    """Rows one run ``(feed, day)`` appends: its first listings of ids the store lacks.

    The run filter is applied at the scan of pages and credits, so only that
    run's files are read when the landing is partitioned by run. With
    ``strict`` a movie without landed credits fails the job instead of being
    stored with null cast and crew.
    """
    in_run = (F.col("feed") == feed) & (F.col("run_date") == F.lit(day).cast("date"))
    listed = listings(pages.where(in_run)).where("first_in_run")
    first = listed.select(F.col("m.id").alias("id"), *RUN, "m")
    return _enrich(first, store.select("id"), credits.where(in_run), strict=strict)


def batch_readiness(appended: DataFrame, pages: DataFrame) -> DataFrame:
    """Per calendar day between the first and last run: rows appended and a ready flag."""
    bounds = pages.agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("ingest_date"))
    counts = appended.groupBy("ingest_date").agg(F.count("*").alias("rows"))
    return (
        days.join(counts, "ingest_date", "left")
        .select("ingest_date", F.coalesce("rows", F.lit(0)).alias("rows"))
        .withColumn("ready", F.col("rows") > 0)
    )


def stage_audit(pages: DataFrame, listed: DataFrame, appended: DataFrame) -> DataFrame:
    """Per run and stage: rows and distinct non-null ids, zero-filled.

    Stages: landed pages, kept listings, first listings, new movies, and new
    movies with a cast.
    """
    landed = pages.select(*RUN, F.explode_outer("results.id").alias("id"))
    landed_rows = pages.groupBy(*RUN).agg(F.count("*").alias("rows"))
    landed_ids = landed.groupBy(*RUN).agg(F.count_distinct("id").alias("distinct_ids"))
    stages = [
        ("landed", landed_rows.join(landed_ids, RUN, "left")),
        ("kept", _counts(listed.select(*RUN, F.col("m.id").alias("id")))),
        ("first", _counts(listed.where("first_in_run").select(*RUN, F.col("m.id").alias("id")))),
        ("new", _counts(appended.select(F.col("ingest_date").alias("run_date"), "feed", "id"))),
        (
            "credited",
            _counts(
                appended.where(F.col("cast").isNotNull()).select(
                    F.col("ingest_date").alias("run_date"), "feed", "id"
                )
            ),
        ),
    ]
    runs = pages.select(*RUN).distinct()
    out = None
    for name, counts in stages:
        part = runs.join(counts, RUN, "left").select(
            *RUN,
            F.lit(name).alias("stage"),
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
            F.coalesce("distinct_ids", F.lit(0)).cast("long").alias("distinct_ids"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def _counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*RUN).agg(
        F.count("*").alias("rows"), F.count_distinct("id").alias("distinct_ids")
    )


def apply_credit_repairs(store: DataFrame, repairs: DataFrame) -> DataFrame:
    """Store rows with cast and crew replaced for the repaired ids; other rows unchanged."""
    fix = repairs.select(
        "id", F.col("cast").alias("new_cast"), F.col("crew").alias("new_crew"), F.lit(True).alias("fixed")
    )
    return (
        store.join(fix, "id", "left")
        .withColumn("cast", F.when(F.col("fixed"), F.col("new_cast")).otherwise(F.col("cast")))
        .withColumn("crew", F.when(F.col("fixed"), F.col("new_crew")).otherwise(F.col("crew")))
        .select(*schemas.STORE_COLUMNS)
    )


def backfill_credit_repairs(appended: DataFrame, latest: DataFrame) -> DataFrame:
    """Cast and crew for newly stored movies that were stored without a cast.

    ``latest`` is the current-credits table; a repair needs its cast non-null.
    """
    targets = appended.where(F.col("cast").isNull()).select("id").distinct()
    return targets.join(
        latest.where(F.col("cast").isNotNull()).select("id", "cast", "crew", "landed_at"), "id"
    )


# Expected-result SQL for the tests (DuckDB dialect); ``__LISTED__`` stands for the listing CTEs.
_STORE_ROW_SQL = """
  m.id AS id, m.adult AS adult, m.backdrop_path AS backdrop_path,
  CASE WHEN len(c."cast") > 0 THEN list_transform(c."cast", lambda x: {'known_for_department': x.known_for_department,
       'original_name': x.original_name}) END AS "cast",
  CASE WHEN len(c.crew) > 0 THEN list_transform(c.crew, lambda x: {'job': x.job, 'original_name': x.original_name})
       END AS crew,
  n.run_date::TIMESTAMP AS created_at, m.genre_ids AS genre_ids, m.media_type AS media_type,
  m.original_language AS original_language, m.original_title AS original_title, m.overview AS overview,
  m.popularity AS popularity, m.poster_path AS poster_path,
  CASE WHEN regexp_full_match(m.release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime(m.release_date, '%Y-%m-%d') END AS release_date,
  m.title AS title, m.video AS video, m.vote_average AS vote_average, m.vote_count AS vote_count,
  n.run_date AS ingest_date
"""

_RUN_CREDITS_SQL = """
cr AS (SELECT id, feed, run_date, "cast", crew FROM movie_credits WHERE id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY id, feed, run_date ORDER BY landed_at DESC) = 1)
"""

_BACKFILL_CTES = (
    "__LISTED__,"
    + """
first AS (SELECT * FROM listed WHERE first_in_run
          QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY run_date, feed, request_page, position) = 1),
n AS (SELECT * FROM first WHERE m.id NOT IN (SELECT id FROM movie_store)),"""
    + _RUN_CREDITS_SQL
    + """,
backfill AS (SELECT n.feed AS feed, """
    + _STORE_ROW_SQL
    + """ FROM n LEFT JOIN cr c ON c.id = n.m.id AND c.feed = n.feed AND c.run_date = n.run_date)
"""
).replace("__LISTED__", LISTED_CTES)

_STORE_COLUMNS_SQL = (
    'id, adult, backdrop_path, "cast", crew, created_at, genre_ids, media_type, original_language, '
    "original_title, overview, popularity, poster_path, release_date, title, video, vote_average, "
    "vote_count, ingest_date"
)

INGEST_BACKFILL_SQL = f"WITH {_BACKFILL_CTES} SELECT {_STORE_COLUMNS_SQL} FROM backfill"

INGEST_RUN_SQL = (
    "WITH __LISTED__,"
    + """
run AS (SELECT run_date, feed FROM feed_pages ORDER BY run_date, feed LIMIT 1),
n AS (SELECT l.* FROM listed l JOIN run USING (run_date, feed)
      WHERE first_in_run AND m.id NOT IN (SELECT id FROM movie_store)),"""
    + _RUN_CREDITS_SQL
    + ", rows AS (SELECT "
    + _STORE_ROW_SQL
    + """ FROM n LEFT JOIN cr c ON c.id = n.m.id AND c.feed = n.feed AND c.run_date = n.run_date)
SELECT * FROM rows"""
).replace("__LISTED__", LISTED_CTES)

BATCH_READINESS_SQL = f"""
WITH {_BACKFILL_CTES},
days AS (SELECT unnest(generate_series(min(run_date)::TIMESTAMP, max(run_date)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS d
         FROM feed_pages),
c AS (SELECT ingest_date, count(*) AS n FROM backfill GROUP BY ingest_date)
SELECT d AS ingest_date, coalesce(n, 0) AS rows, coalesce(n, 0) > 0 AS ready
FROM days LEFT JOIN c ON c.ingest_date = days.d
"""

STAGE_AUDIT_SQL = f"""
WITH {_BACKFILL_CTES},
runs AS (SELECT DISTINCT feed, run_date FROM feed_pages),
landed AS (SELECT p.feed, p.run_date, count(*) AS rows,
                  (SELECT count(DISTINCT x.id) FROM (SELECT unnest(q.results) AS x FROM feed_pages q
                     WHERE q.feed = p.feed AND q.run_date = p.run_date)) AS distinct_ids
           FROM feed_pages p GROUP BY p.feed, p.run_date),
kept_c AS (SELECT feed, run_date, count(*) AS rows, count(DISTINCT m.id) AS distinct_ids FROM listed GROUP BY ALL),
firsts AS (SELECT feed, run_date, count(*) AS rows, count(DISTINCT m.id) AS distinct_ids FROM listed
           WHERE first_in_run GROUP BY ALL),
news AS (SELECT feed, ingest_date AS run_date, count(*) AS rows, count(DISTINCT id) AS distinct_ids
         FROM backfill GROUP BY ALL),
cred AS (SELECT feed, ingest_date AS run_date, count(*) AS rows, count(DISTINCT id) AS distinct_ids
         FROM backfill WHERE "cast" IS NOT NULL GROUP BY ALL),
st AS (SELECT 'landed' AS stage, * FROM landed UNION ALL SELECT 'kept', * FROM kept_c
       UNION ALL SELECT 'first', * FROM firsts UNION ALL SELECT 'new', * FROM news
       UNION ALL SELECT 'credited', * FROM cred),
stages AS (SELECT unnest(['landed', 'kept', 'first', 'new', 'credited']) AS stage)
SELECT r.feed, r.run_date, s.stage, coalesce(st.rows, 0)::BIGINT AS rows,
       coalesce(st.distinct_ids, 0)::BIGINT AS distinct_ids
FROM runs r CROSS JOIN stages s
LEFT JOIN st ON st.feed = r.feed AND st.run_date = r.run_date AND st.stage = s.stage
"""

BACKFILL_MISSING_CREDITS_SQL = f"""
WITH {_BACKFILL_CTES},
cur AS (SELECT * FROM movie_credits WHERE id IS NOT NULL AND success IS DISTINCT FROM false
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1)
SELECT b.id,
  list_transform(cur."cast", lambda x: {{'known_for_department': x.known_for_department,
       'original_name': x.original_name}}) AS "cast",
  CASE WHEN len(cur.crew) > 0 THEN list_transform(cur.crew, lambda x: {{'job': x.job,
       'original_name': x.original_name}}) END AS crew,
  cur.landed_at
FROM (SELECT DISTINCT id FROM backfill WHERE "cast" IS NULL) b JOIN cur ON cur.id = b.id
WHERE len(cur."cast") > 0
"""


def _json_values_sql(source: str, fields: str, kind: str) -> str:
    """``name: value`` pairs of a DuckDB struct, each null unless the JSON value has one of the types of ``kind``."""
    types = {"VARCHAR": "('VARCHAR')", "BOOLEAN": "('BOOLEAN')", "BIGINT": "('BIGINT', 'UBIGINT')", "DOUBLE": "('BIGINT', 'UBIGINT', 'DOUBLE')"}
    return ", ".join(
        f"'{name}': CASE WHEN json_type({source}, '$.{name}') IN {types[kind]} THEN try_cast(json_extract_string({source}, '$.{name}') AS {kind}) END"
        for name in fields.split()
    )


_RAW_MOVIE_SQL = ", ".join(
    [
        _json_values_sql("x", "adult video", "BOOLEAN"),
        _json_values_sql("x", "backdrop_path media_type original_language original_title overview poster_path release_date title", "VARCHAR"),
        _json_values_sql("x", "id vote_count", "BIGINT"),
        _json_values_sql("x", "popularity vote_average", "DOUBLE"),
        "'genre_ids': CASE WHEN json_type(x, '$.genre_ids') = 'ARRAY' THEN CAST(json_extract(x, '$.genre_ids') AS BIGINT[]) END",
    ]
)

INGEST_RAW_RESPONSES_SQL = f"""
WITH body AS (SELECT *, CASE WHEN json_valid(body) AND json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body::JSON END AS j
              FROM raw_responses),
feed_pages AS (
  SELECT feed, run_date, request_page, landed_at, CASE WHEN j IS NULL THEN body END AS _corrupt_record,
         CASE WHEN json_type(j, '$.success') = 'BOOLEAN' THEN (j->>'$.success')::BOOLEAN END AS success,
         CASE WHEN json_type(j, '$.results') = 'ARRAY'
              THEN list_transform(CAST(json_extract(j, '$.results') AS JSON[]), lambda x: {{{_RAW_MOVIE_SQL}}}) END AS results
  FROM body WHERE endpoint = 'trending' AND request_page IS NOT NULL),
movie_credits AS (
  SELECT feed, run_date, landed_at, CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN (j->>'$.id')::BIGINT END AS id,
         CASE WHEN json_type(j, '$.success') = 'BOOLEAN' THEN (j->>'$.success')::BOOLEAN END AS success,
         CASE WHEN json_type(j, '$.cast') = 'ARRAY' THEN list_transform(CAST(json_extract(j, '$.cast') AS JSON[]), lambda x:
              {{{_json_values_sql("x", "known_for_department original_name", "VARCHAR")}}}) END AS "cast",
         CASE WHEN json_type(j, '$.crew') = 'ARRAY' THEN list_transform(CAST(json_extract(j, '$.crew') AS JSON[]), lambda x:
              {{{_json_values_sql("x", "job original_name", "VARCHAR")}}}) END AS crew
  FROM body WHERE endpoint = 'credits' AND j IS NOT NULL),
{INGEST_BACKFILL_SQL.removeprefix("WITH ")}
"""
