"""From landed trending pages to movie listings.

A run is one ``(feed, run_date)``. It requests pages 1, 2, ... and stops at the
first failed page or at page 25, which is fetched and thrown away, so only pages
1 to 24 before the first failure count. A page that landed more than once
counts once: parsed copies before unparsed ones, then the earliest landing.

Copies of a page are collapsed by an aggregation with map-side partial
aggregation, so a page landed any number of times is reduced before the
shuffle. After that every window is partitioned by the run or a finer key that
contains it and sees one row per distinct page, which the fetch loop bounds.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN = ["feed", "run_date"]
PAGE_KEY = RUN + ["request_page"]
LAST_PAGE = 25  # the page that is fetched and discarded; pages stop before it


def is_failed(success: Column) -> Column:
    """A page failed when ``success`` is false; a missing flag counts as success."""
    return success.eqNullSafe(False)


def copy_order() -> Column:
    """Which copy of a page counts: parsed before unparsed, then the earliest landing."""
    return F.struct(F.col("_corrupt_record").isNotNull().alias("unparsed"), F.col("landed_at"))


# Page columns the listings need; the copy aggregation carries only these, so
# the scan prunes the rest.
LISTING_PAGE_COLUMNS = PAGE_KEY + ["landed_at", "success", "results", "_corrupt_record"]


def counted_pages(pages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per page (feed, run_date, request_page): the copy that counts.

    An aggregation rather than a window, so any number of landed copies of a
    page collapse map-side (partial aggregation) before the shuffle. Only
    ``columns`` (default: what the listings need) are carried along.
    """
    keep = columns or LISTING_PAGE_COLUMNS
    row = F.struct(*[F.col(c) for c in keep])
    return pages.groupBy(*PAGE_KEY).agg(F.min_by(row, copy_order()).alias("p")).select(
        *[F.col(f"p.{c}").alias(c) for c in keep]
    )


def with_stops(counted: DataFrame) -> DataFrame:
    """Add ``stop_page`` (the run's smallest failed page) and ``kept`` to counted pages.

    The window holds one row per distinct page of a run, which the fetch loop
    bounds (it stops at page 25), so no run is a hot partition.
    """
    failed_page = F.when(is_failed(F.col("success")), F.col("request_page"))
    marked = counted.withColumn("stop_page", F.min(failed_page).over(Window.partitionBy(*RUN)))
    limit = F.least(F.col("stop_page"), F.lit(LAST_PAGE))
    return marked.withColumn("kept", F.col("request_page") < limit)


def kept_pages(pages: DataFrame) -> DataFrame:
    """The counted pages of each run before its first failure and before page 25."""
    return with_stops(counted_pages(pages)).where("kept")


def page_reasons(pages: DataFrame) -> DataFrame:
    """Every landed page row that is not used, with its reason, repeated rows included.

    Rows are grouped by what the report shows (page key, landing instant,
    parse and success state, raw text); a group's rows are identical in the
    report, so its size says how many to emit. In the group of the counted copy
    one row counts and the rest are duplicates. No window ranks copies, so a
    page landed any number of times never sits in one task.
    """
    raw = F.coalesce("_corrupt_record", "status_message")
    groups = pages.groupBy(
        *PAGE_KEY,
        "landed_at",
        F.col("_corrupt_record").isNotNull().alias("unparsed"),
        F.col("success"),
        raw.alias("raw"),
    ).agg(F.count("*").alias("n"))
    page_cols = PAGE_KEY + ["landed_at", "success", "status_message", "_corrupt_record"]
    chosen = with_stops(counted_pages(pages, page_cols)).select(
        *PAGE_KEY,
        F.col("landed_at").alias("c_landed_at"),
        F.col("_corrupt_record").isNotNull().alias("c_unparsed"),
        F.col("success").alias("c_success"),
        F.coalesce("_corrupt_record", "status_message").alias("c_raw"),
        "kept",
        "stop_page",
    )
    joined = groups.join(chosen, PAGE_KEY)
    is_chosen = (
        (F.col("landed_at") == F.col("c_landed_at"))
        & (F.col("unparsed") == F.col("c_unparsed"))
        & F.col("success").eqNullSafe(F.col("c_success"))
        & F.col("raw").eqNullSafe(F.col("c_raw"))
    )
    own = (
        F.when(F.col("unparsed"), "unparsed")
        .when(is_failed(F.col("success")), "failed")
        .when(~F.col("kept"), "after_stop")
    )
    # The chosen group yields one row with the counted copy's own reason (none
    # when kept) and n - 1 duplicates; other groups yield n duplicates, unless a
    # stronger reason (unparsed, failed) applies to them.
    first_reason = F.when(is_chosen, own).otherwise(F.coalesce(own_unless_after(), F.lit("duplicate")))
    rest_reason = F.coalesce(own_unless_after(), F.lit("duplicate"))
    rest_count = F.col("n") - 1
    emitted = joined.select(
        *PAGE_KEY,
        "landed_at",
        "raw",
        F.explode(
            F.concat(
                F.array(first_reason),
                F.array_repeat(rest_reason, rest_count.cast("int")),
            )
        ).alias("reason"),
    )
    return emitted.where(F.col("reason").isNotNull())


def own_unless_after() -> Column:
    """A copy's own reason that outranks being a duplicate: unparsed or failed."""
    return F.when(F.col("unparsed"), "unparsed").when(is_failed(F.col("success")), "failed")


def listing_elements(kept: DataFrame) -> DataFrame:
    """One row per results element of the kept pages, null ids included.

    Columns: run keys, ``request_page``, ``landed_at``, ``position`` (1-based)
    and ``m``, the listed movie struct.
    """
    return kept.select(
        *PAGE_KEY,
        "landed_at",
        F.posexplode("results").alias("pos", "m"),
    ).select(*PAGE_KEY, "landed_at", (F.col("pos") + 1).alias("position"), "m")


def with_first_in_run(elements: DataFrame) -> DataFrame:
    """Flag the first listing of each id in its run, by page then position.

    Elements with a null id are never first; they are not listings.
    """
    order = Window.partitionBy(*RUN, F.col("m.id")).orderBy("request_page", "position")
    first = F.when(F.col("m.id").isNotNull(), F.row_number().over(order) == 1)
    return elements.withColumn("first_in_run", first)


def listings(pages: DataFrame) -> DataFrame:
    """Kept listings with a non-null id, with the listed struct ``m`` and ``first_in_run``."""
    elements = listing_elements(kept_pages(pages)).where(F.col("m.id").isNotNull())
    return with_first_in_run(elements)


def feed_listings(pages: DataFrame) -> DataFrame:
    """One row per movie listing on the kept pages, in the listing table's columns."""
    return listings(pages).select(
        *PAGE_KEY,
        "position",
        F.col("m.id").alias("id"),
        F.col("m.title").alias("title"),
        F.col("m.original_language").alias("original_language"),
        F.col("m.popularity").alias("popularity"),
        F.col("m.vote_count").alias("vote_count"),
        F.col("m.release_date").alias("release_date"),
        "first_in_run",
    )


# Expected-result SQL for the tests (DuckDB dialect). Shared CTEs: kept elements (``elems``) and listings
# with ``first_in_run`` (``listed``), each carrying the listed struct ``m``.
LISTED_CTES = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feed, run_date, request_page
                               ORDER BY _corrupt_record IS NOT NULL, landed_at) AS copy_rank
  FROM feed_pages),
counted AS (SELECT * FROM ranked WHERE copy_rank = 1),
stops AS (
  SELECT feed, run_date, min(request_page) FILTER (WHERE success = false) AS stop_page
  FROM counted GROUP BY feed, run_date),
kept AS (
  SELECT c.* FROM counted c JOIN stops s USING (feed, run_date)
  WHERE c.request_page < 25 AND (s.stop_page IS NULL OR c.request_page < s.stop_page)),
elems AS (
  SELECT feed, run_date, request_page, i AS position, results[i] AS m
  FROM kept, range(1, coalesce(len(results), 0) + 1) r(i)),
listed AS (
  SELECT *, row_number() OVER (PARTITION BY feed, run_date, m.id ORDER BY request_page, position) = 1
            AS first_in_run
  FROM elems WHERE m.id IS NOT NULL)
"""

FEED_LISTINGS_SQL = f"""
WITH {LISTED_CTES}
SELECT feed, run_date, request_page, position, m.id AS id, m.title AS title,
       m.original_language AS original_language, m.popularity AS popularity,
       m.vote_count AS vote_count, m.release_date AS release_date, first_in_run
FROM listed
"""
