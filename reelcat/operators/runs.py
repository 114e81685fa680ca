"""Reports over whole runs of a feed: what must be asked for again, and how ranks move."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcat.operators.listings import LAST_PAGE, LISTED_CTES, PAGE_KEY, RUN, counted_pages, listings, with_stops

# A move is suspicious from this many times the usual (root mean square) move of its feed
UNUSUAL = 4


def refetch_plan(pages: DataFrame, credits: DataFrame) -> DataFrame:
    """Each page and each movie's credits for which a run has no usable answer.

    A run wants the pages before its first failed one and before the last, and the credits of every movie that it lists.
    """
    counted = with_stops(counted_pages(pages, [*PAGE_KEY, "landed_at", "success", "_corrupt_record"]))
    parsed = F.when(F.col("_corrupt_record").isNull(), F.col("request_page"))
    runs = counted.groupBy(*RUN).agg(F.min("stop_page").alias("stop_page"), F.collect_set(parsed).alias("parsed"))
    wanted = F.filter(F.sequence(F.lit(1), F.lit(LAST_PAGE - 1)), lambda page: page < F.coalesce("stop_page", F.lit(LAST_PAGE)))
    missing_pages = runs.select(
        *RUN, F.lit("trending").alias("endpoint"), F.explode(F.array_except(wanted, "parsed")).alias("request_page"), F.lit(None).cast("long").alias("id")
    )
    listed = listings(pages).where("first_in_run").select(*RUN, F.col("m.id").alias("id"))
    answered = credits.where(~F.col("success").eqNullSafe(False)).select(*RUN, "id").distinct()
    missing_credits = listed.join(answered, [*RUN, "id"], "left_anti").select(
        *RUN, F.lit("credits").alias("endpoint"), F.lit(None).cast("int").alias("request_page"), "id"
    )
    return missing_pages.unionByName(missing_credits)


def rank_drift(history: DataFrame) -> DataFrame:
    """Per feed and movie: how its rank moves between runs that follow each other; a rise is positive.

    A movie is flagged if its largest move is at least ``UNUSUAL`` times the usual one of its feed.
    """
    runs = history.select(*RUN).distinct().withColumn("run_before", F.lag("run_date").over(Window.partitionBy("feed").orderBy("run_date")))
    series = Window.partitionBy("feed", "id").orderBy("run_date")
    follows = F.lag("run_date").over(series) == F.col("run_before")
    moves = history.select(*RUN, "id", "rank").join(runs, RUN).select(
        *RUN, "id", F.when(follows, F.lag("rank").over(series) - F.col("rank")).alias("move")
    )
    largest = F.struct(F.abs("move").alias("size"), (-F.unix_date("run_date")).alias("earliest"), "move", "run_date")
    movies = moves.groupBy("feed", "id").agg(
        F.count("*").alias("runs"), F.count("move").alias("moves"), F.avg(F.abs("move")).alias("mean_move"),
        F.max(F.when(F.col("move").isNotNull(), largest)).alias("largest"), F.sum(F.col("move").cast("long") * F.col("move")).alias("squares"),
    )
    feeds = movies.groupBy("feed").agg(F.sum("moves").alias("feed_moves"), F.sum("squares").alias("feed_squares"))
    size = F.col("largest.size").cast("long")
    unusual = (size > 0) & (size * size * F.col("feed_moves") >= UNUSUAL * UNUSUAL * F.col("feed_squares"))
    return movies.join(feeds, "feed").select(
        "feed", "id", "runs", "moves", "mean_move", F.col("largest.move").alias("max_move"), F.col("largest.run_date").alias("max_move_date"),
        F.coalesce(unusual, F.lit(False)).alias("flagged"),
    )


REFETCH_PLAN_SQL = f"""
WITH {LISTED_CTES},
w AS (SELECT feed, run_date, p::INT AS request_page FROM stops, range(1, 25) r(p) WHERE stop_page IS NULL OR p < stop_page)
SELECT feed, run_date, 'trending' AS endpoint, request_page, NULL::BIGINT AS id FROM w
ANTI JOIN (SELECT * FROM feed_pages WHERE _corrupt_record IS NULL) g USING (feed, run_date, request_page)
UNION ALL
SELECT feed, run_date, 'credits', NULL, id FROM (SELECT DISTINCT feed, run_date, m.id AS id FROM listed)
ANTI JOIN (SELECT * FROM movie_credits WHERE success IS DISTINCT FROM false) c USING (feed, run_date, id)
"""

RANK_DRIFT_SQL = f"""
WITH {LISTED_CTES},
h AS (SELECT feed, run_date, m.id AS id, row_number() OVER (PARTITION BY feed, run_date ORDER BY request_page, position) AS rank
      FROM listed WHERE first_in_run),
r AS (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY run_date) AS k FROM (SELECT DISTINCT feed, run_date FROM h)),
s AS (SELECT h.*, r.k FROM h JOIN r USING (feed, run_date)),
m AS (SELECT b.feed, b.id, b.run_date, a.rank - b.rank AS move FROM s b LEFT JOIN s a ON a.feed = b.feed AND a.id = b.id AND a.k = b.k - 1),
u AS (SELECT feed, sum(move * move) / count(move) AS usual FROM m GROUP BY feed)
SELECT feed, id, count(*) AS runs, count(move) AS moves, avg(abs(move)) AS mean_move,
       (arg_max(move, (abs(move), -(run_date - DATE '1970-01-01'))) FILTER (move IS NOT NULL))::INT AS max_move,
       arg_max(run_date, (abs(move), -(run_date - DATE '1970-01-01'))) FILTER (move IS NOT NULL) AS max_move_date,
       coalesce(max(abs(move)) > 0 AND max(move * move) >= {UNUSUAL * UNUSUAL} * any_value(usual), false) AS flagged
FROM m JOIN u USING (feed) GROUP BY feed, id
"""
