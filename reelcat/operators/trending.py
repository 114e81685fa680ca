"""Analytics over the trending listings: the fact table and what is derived from it.

``listing_history`` is the fact table: one row per movie per run with its rank.
Everything else aggregates it. Per-run windows are partitioned by the run, the
same key the listings were shuffled on, so they add no shuffle; per-movie series
(streaks, changes, versions) are partitioned by movie and hold one row per run
day, so even a movie listed in every run stays a small partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcat.functions.dates import day_text_to_date
from reelcat.operators.listings import LISTED_CTES, RUN
from reelcat.operators.store_ops import store_dedup


def history_rows(listed: DataFrame) -> DataFrame:
    """First listings of each run with their rank and listed fields (wide form)."""
    order = Window.partitionBy(*RUN).orderBy("request_page", "position")
    return (
        listed.where("first_in_run")
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .select(
            *RUN,
            F.col("m.id").alias("id"),
            "rank",
            F.col("m.popularity").alias("popularity"),
            F.col("m.vote_average").alias("vote_average"),
            F.col("m.vote_count").alias("vote_count"),
            F.col("m.title").alias("title"),
            F.col("m.original_language").alias("original_language"),
            F.col("m.genre_ids").alias("genre_ids"),
        )
    )


def listing_history(listed: DataFrame) -> DataFrame:
    """The trending fact table: (feed, run_date, id) with rank, popularity and votes."""
    return history_rows(listed).select(
        *RUN, "id", "rank", "popularity", "vote_average", "vote_count"
    )


def movie_trending_summary(history: DataFrame) -> DataFrame:
    """Per movie: first and last run day, runs, distinct days and best rank."""
    return history.groupBy("id").agg(
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
        F.count("*").alias("runs"),
        F.count_distinct("run_date").alias("days"),
        F.min("rank").alias("best_rank"),
    )


def trending_streaks(history: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar days a movie stayed in a feed's list.

    Gaps and islands: a day minus its ordinal in the (feed, id) series is
    constant within a streak.
    """
    days = history.select("feed", "id", "run_date").distinct()
    order = Window.partitionBy("feed", "id").orderBy("run_date")
    island = F.date_sub(F.col("run_date"), F.row_number().over(order))
    return (
        days.withColumn("island", island)
        .groupBy("feed", "id", "island")
        .agg(F.min("run_date").alias("streak_start"), F.max("run_date").alias("streak_end"))
        .select(
            "feed",
            "id",
            "streak_start",
            "streak_end",
            (F.datediff("streak_end", "streak_start") + 1).cast("int").alias("days"),
        )
    )


def list_churn(history: DataFrame) -> DataFrame:
    """Per feed and run: ids entering, leaving and staying versus the feed's previous run."""
    members = history.select(*RUN, "id").distinct()
    sizes = members.groupBy(*RUN).agg(F.count("*").alias("n"))
    prev = F.lag("run_date").over(Window.partitionBy("feed").orderBy("run_date"))
    runs = sizes.withColumn("prev_run_date", prev).where(F.col("prev_run_date").isNotNull())
    prev_sizes = sizes.select("feed", F.col("run_date").alias("prev_run_date"), F.col("n").alias("n_prev"))
    prev_members = members.select("feed", F.col("run_date").alias("prev_run_date"), "id")
    stayed = (
        members.join(runs.select(*RUN, "prev_run_date"), RUN)
        .join(prev_members, ["feed", "prev_run_date", "id"])
        .groupBy(*RUN)
        .agg(F.count("*").alias("stayed"))
    )
    return (
        runs.join(prev_sizes, ["feed", "prev_run_date"])
        .join(stayed, RUN, "left")
        .select(
            *RUN,
            "prev_run_date",
            (F.col("n") - F.coalesce("stayed", F.lit(0))).alias("entered"),
            (F.col("n_prev") - F.coalesce("stayed", F.lit(0))).alias("exited"),
            F.coalesce("stayed", F.lit(0)).alias("stayed"),
        )
    )


def popularity_change(history: DataFrame) -> DataFrame:
    """Each listing's popularity against the same feed's previous listing of the movie."""
    prev = F.lag("popularity").over(Window.partitionBy("feed", "id").orderBy("run_date"))
    return history.select(*RUN, "id", "popularity").withColumn("prev_popularity", prev).withColumn(
        "change", F.col("popularity") - F.col("prev_popularity")
    )


def top_movies_per_run(history: DataFrame, k: int = 10) -> DataFrame:
    """The k most popular movies of each run (nulls last, ties by id)."""
    order = Window.partitionBy(*RUN).orderBy(F.col("popularity").desc_nulls_last(), F.col("id"))
    return (
        history.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select(*RUN, "rank", "id", "title", "popularity")
    )


def language_share_per_day(history: DataFrame) -> DataFrame:
    """Share of each original language among the day's first listings, all feeds."""
    counts = history.groupBy("run_date", "original_language").agg(F.count("*").alias("listings"))
    day_total = F.sum("listings").over(Window.partitionBy("run_date"))
    return counts.withColumn("share", F.col("listings") / day_total)


def week_start(day) -> "F.Column":
    """The Monday on or before a date."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def genre_counts_per_week(history: DataFrame) -> DataFrame:
    """Weekly first listings and distinct movies per genre id."""
    genres = F.array_distinct(F.filter("genre_ids", lambda g: g.isNotNull()))
    return (
        history.select(week_start(F.col("run_date")).alias("week_start"), "id", F.explode(genres).alias("genre_id"))
        .groupBy("week_start", "genre_id")
        .agg(F.count("*").alias("listings"), F.count_distinct("id").alias("movies"))
    )


def feed_overlap(history: DataFrame) -> DataFrame:
    """Per day and pair of feeds with runs that day: shared ids and Jaccard similarity.

    Shared ids come from a join on (run_date, id), so the work grows with the
    listings, not with the square of a day's listings.
    """
    members = history.select(*RUN, "id").distinct()
    sizes = members.groupBy(*RUN).agg(F.count("*").alias("n"))
    a = sizes.select("run_date", F.col("feed").alias("feed_a"), F.col("n").alias("n_a"))
    b = sizes.select("run_date", F.col("feed").alias("feed_b"), F.col("n").alias("n_b"))
    pairs = a.join(b, "run_date").where(F.col("feed_a") < F.col("feed_b"))
    ma = members.select("run_date", "id", F.col("feed").alias("feed_a"))
    mb = members.select("run_date", "id", F.col("feed").alias("feed_b"))
    common = (
        ma.join(mb, ["run_date", "id"])
        .where(F.col("feed_a") < F.col("feed_b"))
        .groupBy("run_date", "feed_a", "feed_b")
        .agg(F.count("*").alias("common"))
    )
    out = pairs.join(common, ["run_date", "feed_a", "feed_b"], "left").withColumn(
        "common", F.coalesce("common", F.lit(0)).cast("long")
    )
    return out.select(
        "run_date",
        "feed_a",
        "feed_b",
        "common",
        (F.col("common") / (F.col("n_a") + F.col("n_b") - F.col("common"))).alias("jaccard"),
    )


def days_to_trend(listed: DataFrame) -> DataFrame:
    """Days from each movie's release to its first trending day, for valid release dates."""
    first = F.min(F.struct("run_date", "feed", "request_page", "position", F.col("m.release_date").alias("r")))
    per_id = listed.groupBy(F.col("m.id").alias("id")).agg(first.alias("f"))
    release = day_text_to_date(F.col("f.r"))
    return (
        per_id.select("id", release.alias("release"), F.col("f.run_date").alias("first_run_date"))
        .where(F.col("release").isNotNull())
        .withColumn("days", F.datediff("first_run_date", "release").cast("int"))
    )


def approx_distinct_movies_per_day(listed: DataFrame, index_bits: int = 16) -> DataFrame:
    """Approximate distinct movies listed per day over all feeds (HyperLogLog)."""
    return listed.groupBy("run_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("m.id"), index_bits)).cast("double").alias("movies")
    )


def approx_popularity_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of first-listing popularity per day."""
    q = F.percentile_approx("popularity", [0.5, 0.9, 0.99], accuracy)
    return (
        history.where(F.col("popularity").isNotNull())
        .groupBy("run_date")
        .agg(q.alias("q"))
        .select("run_date", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def daily_titles(listed: DataFrame) -> DataFrame:
    """One row per movie and run day with its ``last`` listing of that day."""
    last = F.struct(
        "feed",
        "request_page",
        "position",
        F.col("m.title").alias("title"),
        F.col("m.vote_average").alias("vote_average"),
    )
    return combined_daily_titles(listed.select(F.col("m.id").alias("id"), "run_date", last.alias("last")))


def combined_daily_titles(rows: DataFrame) -> DataFrame:
    """Rows of :func:`daily_titles` from several loads as one row per movie and day."""
    return rows.groupBy("id", "run_date").agg(F.max("last").alias("last"))


def title_versions(days: DataFrame) -> DataFrame:
    """Type-2 versions of each movie's listed (title, vote_average) over its run days."""
    daily = days.select("id", "run_date", "last.title", "last.vote_average")
    series = Window.partitionBy("id").orderBy("run_date")
    with_prev = daily.select(
        "*",
        F.lag("run_date").over(series).alias("p_date"),
        F.lag("title").over(series).alias("p_title"),
        F.lag("vote_average").over(series).alias("p_vote_average"),
    )
    same = F.col("p_title").eqNullSafe(F.col("title")) & F.col("p_vote_average").eqNullSafe(
        F.col("vote_average")
    )
    starts = with_prev.where(F.col("p_date").isNull() | ~same).select(
        "id", "title", "vote_average", F.col("run_date").alias("valid_from")
    )
    nxt = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return starts.withColumn("valid_to", nxt).withColumn("current", F.col("valid_to").isNull())


def latest_listing_stats(listed: DataFrame) -> DataFrame:
    """Per id: stats of its latest listing by run_date, feed, page, position."""
    last = F.max(
        F.struct(
            "run_date",
            "feed",
            "request_page",
            "position",
            F.col("m.title").alias("title"),
            F.col("m.popularity").alias("popularity"),
            F.col("m.vote_average").alias("vote_average"),
            F.col("m.vote_count").alias("vote_count"),
        )
    )
    return listed.groupBy(F.col("m.id").alias("id")).agg(last.alias("l")).select(
        "id",
        F.col("l.title").alias("title"),
        F.col("l.popularity").alias("popularity"),
        F.col("l.vote_average").alias("vote_average"),
        F.col("l.vote_count").alias("vote_count"),
        F.col("l.run_date").alias("stats_date"),
    )


def stats_dimension(store: DataFrame) -> DataFrame:
    """The movie dimension as first stored: one row per id with its stored stats."""
    return store_dedup(store, ["id", "title", "popularity", "vote_average", "vote_count", "ingest_date"]).select(
        "id",
        "title",
        "popularity",
        "vote_average",
        "vote_count",
        F.col("ingest_date").alias("stats_date"),
    )


def stats_updates(dimension: DataFrame, listed: DataFrame) -> DataFrame:
    """Dimension rows to upsert from the latest listings.

    Ids already in the dimension keep their title and take the listed stats;
    unseen ids come in with the listing's title.
    """
    known = dimension.select("id", F.col("title").alias("known_title"), F.lit(True).alias("known"))
    return latest_listing_stats(listed).join(known, "id", "left").select(
        "id",
        F.when(F.col("known"), F.col("known_title")).otherwise(F.col("title")).alias("title"),
        "popularity",
        "vote_average",
        "vote_count",
        "stats_date",
    )


def movie_stats_upsert(store: DataFrame, listed: DataFrame) -> DataFrame:
    """The movie dimension after upserting the latest listed stats (pure form)."""
    dimension = stats_dimension(store)
    updates = stats_updates(dimension, listed)
    return dimension.join(updates.select("id"), "id", "left_anti").unionByName(updates)


def popularity_forecast(history: DataFrame) -> DataFrame:
    """Next-day popularity of each trending movie: its last value and a damped part of its last change.

    A movie's value per day is the highest over all feeds. How much of a change
    carries on to the next day is one factor for all movies, fitted by least
    squares on every pair of successive daily changes; if changes do not carry
    on, the forecast is the last value. Forecasts are never below zero.
    """
    daily = (
        history.where(F.col("popularity").isNotNull())
        .groupBy("id", "run_date")
        .agg(F.max("popularity").alias("y"))
    )
    # A movie has one row per day here
    days = Window.partitionBy("id").orderBy("run_date")
    pace = (F.col("y") - F.lag("y").over(days)) / F.datediff("run_date", F.lag("run_date").over(days))
    paced = daily.withColumn("pace", pace)
    pairs = paced.withColumn("before", F.lag("pace").over(days))
    carried = pairs.agg((F.sum(F.col("pace") * F.col("before")) / F.nullif(F.sum(F.when(F.col("pace").isNotNull(), F.col("before") ** 2)), F.lit(0.0))).alias("f"))
    factor = min(max(carried.first()["f"] or 0.0, 0.0), 1.0)
    last = paced.groupBy("id").agg(F.max(F.struct("run_date", "y", "pace")).alias("last"), F.count("*").alias("days_observed"))
    return last.select(
        "id",
        F.col("last.run_date").alias("last_run_date"),
        F.col("last.y").alias("last_popularity"),
        F.date_add("last.run_date", 1).alias("forecast_date"),
        F.greatest(F.col("last.y") + F.coalesce("last.pace", F.lit(0.0)) * factor, F.lit(0.0)).alias("forecast_popularity"),
        "days_observed",
    )


HISTORY_CTES = f"""{LISTED_CTES},
history AS (
  SELECT feed, run_date, m.id AS id,
         row_number() OVER (PARTITION BY feed, run_date ORDER BY request_page, position)::INT AS rank,
         m.popularity AS popularity, m.vote_average AS vote_average, m.vote_count AS vote_count,
         m.title AS title, m.original_language AS original_language, m.genre_ids AS genre_ids
  FROM listed WHERE first_in_run)
"""

LISTING_HISTORY_SQL = f"""
WITH {HISTORY_CTES}
SELECT feed, run_date, id, rank, popularity, vote_average, vote_count FROM history
"""

MOVIE_TRENDING_SUMMARY_SQL = f"""
WITH {HISTORY_CTES}
SELECT id, min(run_date) AS first_run_date, max(run_date) AS last_run_date, count(*) AS runs,
       count(DISTINCT run_date) AS days, min(rank) AS best_rank
FROM history GROUP BY id
"""

TRENDING_STREAKS_SQL = f"""
WITH {HISTORY_CTES},
d AS (SELECT DISTINCT feed, id, run_date FROM history),
g AS (SELECT *, run_date - row_number() OVER (PARTITION BY feed, id ORDER BY run_date)::INT AS island FROM d)
SELECT feed, id, min(run_date) AS streak_start, max(run_date) AS streak_end,
       (max(run_date) - min(run_date) + 1)::INT AS days
FROM g GROUP BY feed, id, island
"""

LIST_CHURN_SQL = f"""
WITH {HISTORY_CTES},
mem AS (SELECT DISTINCT feed, run_date, id FROM history),
runs AS (SELECT DISTINCT feed, run_date FROM mem),
pr AS (SELECT feed, run_date, lag(run_date) OVER (PARTITION BY feed ORDER BY run_date) AS prev_run_date FROM runs)
SELECT pr.feed, pr.run_date, pr.prev_run_date,
  (SELECT count(*) FROM mem c WHERE c.feed = pr.feed AND c.run_date = pr.run_date
     AND c.id NOT IN (SELECT id FROM mem p WHERE p.feed = pr.feed AND p.run_date = pr.prev_run_date)) AS entered,
  (SELECT count(*) FROM mem p WHERE p.feed = pr.feed AND p.run_date = pr.prev_run_date
     AND p.id NOT IN (SELECT id FROM mem c WHERE c.feed = pr.feed AND c.run_date = pr.run_date)) AS exited,
  (SELECT count(*) FROM mem c WHERE c.feed = pr.feed AND c.run_date = pr.run_date
     AND c.id IN (SELECT id FROM mem p WHERE p.feed = pr.feed AND p.run_date = pr.prev_run_date)) AS stayed
FROM pr WHERE prev_run_date IS NOT NULL
"""

POPULARITY_CHANGE_SQL = f"""
WITH {HISTORY_CTES}
SELECT feed, run_date, id, popularity,
       lag(popularity) OVER (PARTITION BY feed, id ORDER BY run_date) AS prev_popularity,
       popularity - lag(popularity) OVER (PARTITION BY feed, id ORDER BY run_date) AS change
FROM history
"""

TOP_MOVIES_PER_RUN_SQL = f"""
WITH {HISTORY_CTES},
r AS (SELECT *, row_number() OVER (PARTITION BY feed, run_date
                                   ORDER BY popularity DESC NULLS LAST, id)::INT AS rk FROM history)
SELECT feed, run_date, rk AS rank, id, title, popularity FROM r WHERE rk <= 10
"""

LANGUAGE_SHARE_PER_DAY_SQL = f"""
WITH {HISTORY_CTES},
c AS (SELECT run_date, original_language, count(*) AS listings FROM history GROUP BY ALL)
SELECT run_date, original_language, listings,
       listings / sum(listings) OVER (PARTITION BY run_date) AS share
FROM c
"""

GENRE_COUNTS_PER_WEEK_SQL = f"""
WITH {HISTORY_CTES},
g AS (SELECT run_date, id, unnest(list_distinct(list_filter(genre_ids, lambda x: x IS NOT NULL))) AS genre_id
      FROM history)
SELECT (run_date - ((dayofweek(run_date) + 6) % 7)::INT) AS week_start, genre_id,
       count(*) AS listings, count(DISTINCT id) AS movies
FROM g GROUP BY ALL
"""

FEED_OVERLAP_SQL = f"""
WITH {HISTORY_CTES},
mem AS (SELECT DISTINCT feed, run_date, id FROM history),
runs AS (SELECT feed, run_date, count(*) AS n FROM mem GROUP BY ALL),
pairs AS (
  SELECT a.run_date, a.feed AS feed_a, b.feed AS feed_b, a.n AS n_a, b.n AS n_b,
    (SELECT count(*) FROM mem x JOIN mem y ON x.id = y.id
       WHERE x.feed = a.feed AND y.feed = b.feed AND x.run_date = a.run_date AND y.run_date = a.run_date) AS common
  FROM runs a JOIN runs b ON a.run_date = b.run_date AND a.feed < b.feed)
SELECT run_date, feed_a, feed_b, common, common / (n_a + n_b - common) AS jaccard FROM pairs
"""

DAYS_TO_TREND_SQL = f"""
WITH {LISTED_CTES},
f AS (SELECT m.id AS id, min(run_date) AS first_run_date,
             arg_min_null(m.release_date, (run_date, feed, request_page, position)) AS r
      FROM listed GROUP BY m.id),
v AS (SELECT id, first_run_date,
             CASE WHEN regexp_full_match(r, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(r, '%Y-%m-%d')::DATE END AS release
      FROM f)
SELECT id, release, first_run_date, (first_run_date - release)::INT AS days FROM v WHERE release IS NOT NULL
"""

MOVIE_SCD2_HISTORY_SQL = f"""
WITH {LISTED_CTES},
d AS (SELECT m.id AS id, run_date,
             arg_max_null(m.title, (feed, request_page, position)) AS title,
             arg_max_null(m.vote_average, (feed, request_page, position)) AS vote_average
      FROM listed GROUP BY m.id, run_date),
l AS (SELECT *, lag(run_date) OVER w AS p_date, lag(title) OVER w AS p_title,
             lag(vote_average) OVER w AS p_va
      FROM d WINDOW w AS (PARTITION BY id ORDER BY run_date)),
s AS (SELECT id, title, vote_average, run_date AS valid_from FROM l
      WHERE p_date IS NULL OR p_title IS DISTINCT FROM title OR p_va IS DISTINCT FROM vote_average)
SELECT id, title, vote_average, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) IS NULL AS current
FROM s
"""

MOVIE_STATS_UPSERT_SQL = f"""
WITH {LISTED_CTES},
st AS (SELECT * FROM movie_store
       QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at, title NULLS LAST, popularity NULLS LAST) = 1),
l AS (SELECT m.id AS id,
             arg_max_null(m.title, (run_date, feed, request_page, position)) AS title,
             arg_max_null(m.popularity, (run_date, feed, request_page, position)) AS popularity,
             arg_max_null(m.vote_average, (run_date, feed, request_page, position)) AS vote_average,
             arg_max_null(m.vote_count, (run_date, feed, request_page, position)) AS vote_count,
             max(run_date) AS stats_date
      FROM listed GROUP BY m.id)
SELECT coalesce(st.id, l.id) AS id,
       CASE WHEN st.id IS NOT NULL THEN st.title ELSE l.title END AS title,
       CASE WHEN l.id IS NOT NULL THEN l.popularity ELSE st.popularity END AS popularity,
       CASE WHEN l.id IS NOT NULL THEN l.vote_average ELSE st.vote_average END AS vote_average,
       CASE WHEN l.id IS NOT NULL THEN l.vote_count ELSE st.vote_count END AS vote_count,
       coalesce(l.stats_date, st.ingest_date) AS stats_date
FROM st FULL OUTER JOIN l ON st.id = l.id
"""
