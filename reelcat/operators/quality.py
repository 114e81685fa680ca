"""Data-quality reports over the landing: rule violations, unusable responses, late files.

Findings are reported, never used to drop rows from the listings themselves.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat.functions.dates import day_text_to_date
from reelcat.operators.listings import (
    LISTED_CTES,
    PAGE_KEY,
    RUN,
    listing_elements,
    kept_pages,
    page_reasons,
    with_first_in_run,
)

# Field rules of a listed movie, in report order.
LISTING_RULES = [
    "null_id",
    "null_title",
    "empty_release_date",
    "bad_release_date",
    "vote_average_range",
    "negative_vote_count",
    "media_type",
    "repeat_in_run",
]


def _violations(m: Column, first_in_run: Column) -> list[Column]:
    release = m["release_date"]
    bad_day = release.isNotNull() & (release != "") & day_text_to_date(release).isNull()
    checks = [
        m["id"].isNull(),
        m["title"].isNull(),
        release == "",
        bad_day,
        (m["vote_average"] < 0) | (m["vote_average"] > 10),
        m["vote_count"] < 0,
        ~F.coalesce(m["media_type"] == "movie", F.lit(False)),
        first_in_run.eqNullSafe(False),
    ]
    return [F.when(check, F.lit(rule)) for rule, check in zip(LISTING_RULES, checks)]


def listing_validation(pages: DataFrame) -> DataFrame:
    """One row per kept listing element and field rule it breaks.

    All elements of kept pages are checked, including those with a null id.
    The rules are evaluated as one array per element and exploded, one pass.
    """
    elements = with_first_in_run(listing_elements(kept_pages(pages)))
    rules = F.filter(F.array(*_violations(F.col("m"), F.col("first_in_run"))), lambda r: r.isNotNull())
    return elements.select(*PAGE_KEY, "position", F.explode(rules).alias("rule"))


def landing_quarantine(pages: DataFrame, credits: DataFrame, with_raw: bool = False) -> DataFrame:
    """Every landed page or credits row the ingest cannot use, with the reason.

    Repeated rows are all reported. With ``with_raw`` the rows also carry
    ``raw``: the unparsed text or the error message, for re-fetching.
    """
    page_rows = page_reasons(pages).select(
        F.lit("feed_pages").alias("source"),
        *RUN,
        "request_page",
        "landed_at",
        "reason",
        "raw",
    )
    credit_rows = credits.where(
        F.col("id").isNull() | F.col("success").eqNullSafe(False)
    ).select(
        F.lit("movie_credits").alias("source"),
        *RUN,
        F.lit(None).cast("int").alias("request_page"),
        "landed_at",
        F.lit("error_body").alias("reason"),
        F.col("status_message").alias("raw"),
    )
    out = page_rows.unionByName(credit_rows)
    return out if with_raw else out.drop("raw")


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def late_landings(pages: DataFrame, credits: DataFrame) -> DataFrame:
    """Per source and run: rows that landed after the run day, and the worst delay."""

    def late(rows: DataFrame, source: str) -> DataFrame:
        days_late = F.datediff(utc_date(F.col("landed_at")), F.col("run_date"))
        return (
            rows.select(*RUN, days_late.alias("days_late"))
            .where(F.col("days_late") > 0)
            .groupBy(*RUN)
            .agg(F.count("*").alias("late_rows"), F.max("days_late").cast("int").alias("max_days_late"))
            .select(F.lit(source).alias("source"), *RUN, "late_rows", "max_days_late")
        )

    return late(pages, "feed_pages").unionByName(late(credits, "movie_credits"))


LISTING_VALIDATION_SQL = f"""
WITH {LISTED_CTES},
e AS (SELECT *, CASE WHEN m.id IS NOT NULL THEN row_number() OVER (PARTITION BY feed, run_date, m.id
                      ORDER BY request_page, position) = 1 END AS fir FROM elems),
v AS (
  SELECT *, 'null_id' AS rule FROM e WHERE m.id IS NULL
  UNION ALL SELECT *, 'null_title' FROM e WHERE m.title IS NULL
  UNION ALL SELECT *, 'empty_release_date' FROM e WHERE m.release_date = ''
  UNION ALL SELECT *, 'bad_release_date' FROM e WHERE m.release_date <> '' AND NOT coalesce(
      regexp_full_match(m.release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      AND try_strptime(m.release_date, '%Y-%m-%d') IS NOT NULL, false)
  UNION ALL SELECT *, 'vote_average_range' FROM e WHERE m.vote_average < 0 OR m.vote_average > 10
  UNION ALL SELECT *, 'negative_vote_count' FROM e WHERE m.vote_count < 0
  UNION ALL SELECT *, 'media_type' FROM e WHERE m.media_type IS DISTINCT FROM 'movie'
  UNION ALL SELECT *, 'repeat_in_run' FROM e WHERE fir = false)
SELECT feed, run_date, request_page, position, rule FROM v
"""

LANDING_QUARANTINE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feed, run_date, request_page
                               ORDER BY _corrupt_record IS NOT NULL, landed_at) AS copy_rank
  FROM feed_pages),
stops AS (SELECT feed, run_date, min(request_page) FILTER (WHERE success = false AND copy_rank = 1) AS stop_page
          FROM ranked GROUP BY ALL),
r AS (SELECT ranked.*, CASE
        WHEN _corrupt_record IS NOT NULL THEN 'unparsed'
        WHEN success = false THEN 'failed'
        WHEN copy_rank > 1 THEN 'duplicate'
        WHEN request_page >= 25 OR request_page > coalesce(stop_page, 2147483647) THEN 'after_stop' END AS reason
      FROM ranked JOIN stops USING (feed, run_date))
SELECT 'feed_pages' AS source, feed, run_date, request_page, landed_at, reason FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT 'movie_credits', feed, run_date, NULL::INT, landed_at, 'error_body' FROM movie_credits
WHERE id IS NULL OR success = false
"""

LATE_LANDINGS_SQL = """
WITH l AS (
  SELECT 'feed_pages' AS source, feed, run_date, (landed_at AT TIME ZONE 'UTC')::DATE - run_date AS d FROM feed_pages
  UNION ALL
  SELECT 'movie_credits', feed, run_date, (landed_at AT TIME ZONE 'UTC')::DATE - run_date FROM movie_credits)
SELECT source, feed, run_date, count(*) AS late_rows, max(d)::INT AS max_days_late FROM l WHERE d > 0 GROUP BY ALL
"""
