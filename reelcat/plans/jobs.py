"""Runnable jobs: each reads a folder of landed and published tables and returns a result.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet table per name (``feed_pages.parquet``, ``movie_credits.parquet``,
``movie_store.parquet``, ``snapshot_lines.parquet``, ``graph_nodes.parquet``,
``graph_edges.parquet``). Jobs that write (store appends, snapshots, catalog
tables, CSV hand-overs) write into a fresh folder under the cluster's shared
folder (``spark.checkpoint.dir``) and return what they read back.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat import schemas
from reelcat.functions.dates import date_to_utc_midnight, parse_day_text
from reelcat.operators import (
    credits,
    crew_graph,
    erasure,
    graph,
    graph_algos,
    ingest,
    listings,
    pairs,
    person_graph,
    quality,
    reconcile,
    runs,
    search,
    similarity,
    store_ops,
    trending,
)
from reelcat.plans import daily, dimensions
from reelcat.session import fresh_dir, read_table, table_path, unique_name, use_utc
from reelcat.sources import csv_handover, landing, responses, snapshot, tables, warehouse
from reelcat.sources.layout import cluster_for_write
from reelcat.sources.parquet import write_snappy_parquet
from reelcat.sources.store import append_to_store, scan_store
from reelcat.streaming import credits_upsert, landing_counts
from reelcat.streaming.ingest_stream import IngestStream


# The fields of listed movies that have rules
_CHECKED_FIELDS = ("id", "title", "release_date", "vote_average", "vote_count", "media_type")
# The fields of cast and crew members that the store keeps
_STORED_FIELDS = ("original_name", "known_for_department", "job")


def _pages(spark: SparkSession, tables_dir: str, *movie_fields: str) -> DataFrame:
    """Landed pages, with only the named fields of the listed movies if any are named."""
    path = table_path(tables_dir, "feed_pages")
    return landing.read_feed_pages(use_utc(spark), path, movie_fields=movie_fields or None)


def _credits(spark: SparkSession, tables_dir: str, *member_fields: str) -> DataFrame:
    """Landed credits, with only the named fields of cast and crew members if any are named."""
    path = table_path(tables_dir, "movie_credits")
    return landing.read_credits(use_utc(spark), path, member_fields=member_fields or None)


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(use_utc(spark), tables_dir, "movie_store", schemas.STORE)


def _nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(use_utc(spark), tables_dir, "graph_nodes", schemas.GRAPH_NODES)


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(use_utc(spark), tables_dir, "graph_edges", schemas.GRAPH_EDGES)


# Listings ---------------------------------------------------------------------


def feed_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept trending listings, one row per movie on a counted page before the stop."""
    fields = ("id", "title", "original_language", "popularity", "vote_count", "release_date")
    return listings.feed_listings(_pages(spark, tables_dir, *fields))


# Pair list and graph ----------------------------------------------------------


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.actor_movie_pairs(_store(spark, tables_dir))


def actor_movie_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which actors appear in which movies, one row per distinct (title, actor).

    The pair list is also handed over as CSV with a header under a fresh folder.
    """
    pair_list = _pairs(spark, tables_dir)
    csv_handover.write_csv(pair_list, fresh_dir(spark, "pairs-csv"))
    return pair_list


def _built_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.acted_in_edges(_pairs(spark, tables_dir))


def graph_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the store's pair list into the loaded graph; returns the missing elements.

    New nodes and edges get fresh ids above the loaded ones and are appended to
    graph tables under a fresh folder; loaded rows are never changed.
    """
    nodes, edges = _nodes(spark, tables_dir), _edges(spark, tables_dir)
    return _add_to_graph(spark, graph.missing_elements(_pairs(spark, tables_dir), nodes, edges), nodes, edges)


def _add_to_graph(spark: SparkSession, elements: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Write elements that the graph lacks, and the new rows of its tables; returns the elements."""
    out = fresh_dir(spark, "graph-merge")
    elements.write.parquet(f"{out}/missing")
    missing = spark.read.parquet(f"{out}/missing")
    loaded_at = datetime.now(timezone.utc).replace(tzinfo=None)
    graph.assign_new_nodes(missing, nodes, loaded_at).write.mode("append").parquet(f"{out}/nodes")
    all_nodes = nodes.unionByName(spark.read.parquet(f"{out}/nodes"))
    graph.assign_new_edges(missing, all_nodes, edges, loaded_at).write.mode("append").parquet(
        f"{out}/edges"
    )
    return missing


def crew_graph_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge directors, writers and producers of stored movies into the loaded graph; returns the missing elements."""
    nodes, edges = _nodes(spark, tables_dir), _edges(spark, tables_dir)
    crew = store_ops.crew_movie_edges(_store(spark, tables_dir))
    return _add_to_graph(spark, crew_graph.missing_crew_elements(crew, nodes, edges), nodes, edges)


def graph_component_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of the loaded graph, kept up to date while the store's pairs are merged into it.

    The component table is written in versions, and each merge starts from the last one.
    """
    nodes, edges = _nodes(spark, tables_dir), _edges(spark, tables_dir)
    folder = fresh_dir(spark, "graph-components")
    names = nodes.select(graph.vertex_name(F.col("label"), F.col("key")).alias("vertex")).dropna()
    dimensions.merge_components(spark, folder, names, graph.graph_links(nodes, edges))
    missing = graph_merge(spark, tables_dir)
    new_names = missing.where("key IS NOT NULL").select(graph.vertex_name(F.col("label"), F.col("key")).alias("vertex"))
    new_links = missing.where("key IS NULL").select(F.concat(F.lit("A:"), "src").alias("u"), F.concat(F.lit("M:"), "dst").alias("v"))
    return graph_algos.with_sizes(dimensions.merge_components(spark, folder, new_names, new_links))


def graph_split_namesakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whom each loaded acting edge stands for, by person id; also writes the graph keyed by person.

    Edges without a known person keep the actor's name.
    """
    out = fresh_dir(spark, "graph-by-person")
    store, landed = _store(spark, tables_dir), _credits(spark, tables_dir, "id", "original_name")
    graph_tables = _nodes(spark, tables_dir), _edges(spark, tables_dir)
    person_graph.edge_persons(*graph_tables, store, landed).write.parquet(f"{out}/edge_persons")
    found = spark.read.parquet(f"{out}/edge_persons")
    people = found.where("person_id IS NOT NULL")
    people.groupBy("person_id").agg(F.min("actor").alias("name")).write.parquet(f"{out}/actors")
    people.select("person_id", "title").distinct().write.parquet(f"{out}/edges")
    found.where("person_id IS NULL").select("actor", "title").distinct().write.parquet(f"{out}/edges_by_name")
    return found


def person_keyed_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pair list by person id, so that namesakes are separate actors; also writes its graph."""
    out = fresh_dir(spark, "pairs-by-person")
    movies = _all_movies(spark, tables_dir)
    person_graph.person_keyed_pairs(movies, _credits(spark, tables_dir, "id", "original_name")).write.parquet(f"{out}/pairs")
    found = spark.read.parquet(f"{out}/pairs")
    found.groupBy("person_id").agg(F.min("actor").alias("name")).write.parquet(f"{out}/actor_vertices")
    found.select("title").dropna().distinct().write.parquet(f"{out}/movie_vertices")
    found.where("title IS NOT NULL").select("person_id", "title", F.lit(graph.ACTED_IN).alias("relationship")).write.parquet(f"{out}/edges")
    return found


def graph_stale_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded nodes and edges the current store no longer produces."""
    return graph.stale_elements(
        _pairs(spark, tables_dir),
        _nodes(spark, tables_dir),
        _edges(spark, tables_dir),
    )


def graph_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated keys, repeated edges and dangling edges of the loaded graph."""
    return graph.integrity_findings(_nodes(spark, tables_dir), _edges(spark, tables_dir))


def graph_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the loaded graph: one node per key, no repeated or dangling edges; returns the edges.

    Repaired nodes and edges are written, and dangling edges apart from them for review.
    """
    out = fresh_dir(spark, "graph-repair")
    nodes, edges = _nodes(spark, tables_dir), _edges(spark, tables_dir)
    survivors = graph.node_survivors(nodes)
    graph.surviving_nodes(nodes, survivors).write.parquet(f"{out}/nodes")
    graph.moved_edges(edges, survivors).write.parquet(f"{out}/moved")
    moved = spark.read.parquet(f"{out}/moved")
    moved.where("dangling").select(*schemas.GRAPH_EDGES.fieldNames()).write.parquet(f"{out}/dangling")
    graph.distinct_edges(moved.where("not dangling")).write.parquet(f"{out}/edges")
    return spark.read.parquet(f"{out}/edges")


def actor_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct movie titles per actor in the graph built from the store."""
    return graph.actor_degree(_built_edges(spark, tables_dir))


def top_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty actors with the most movies."""
    return graph.top_actors(actor_degree(spark, tables_dir))


def coactor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of actors sharing at least one title, with the count of shared titles."""
    return graph.coactor_pairs(_built_edges(spark, tables_dir))


# Credits ----------------------------------------------------------------------


def credits_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current, trimmed cast-and-crew row per movie."""
    return credits.credits_latest(_credits(spark, tables_dir, "original_name", "known_for_department", "job"))


def people_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per credited person with current attributes and reach, merged into the people table."""
    fields = ("id", "name", "original_name", "gender", "known_for_department")
    return dimensions.merge_people(spark, fresh_dir(spark, "people"), _credits(spark, tables_dir, *fields))


def _all_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored movies and those that the catch-up would add, without their credits and long texts."""
    store = _store(spark, tables_dir)
    fields = ("id", "title", "media_type", "original_language", "popularity", "release_date")
    first = ingest.new_movies(_pages(spark, tables_dir, *fields), store)
    new = first.select(
        *[F.col(f"m.{name}").alias(name) for name in fields[:-1]],
        parse_day_text(F.col("m.release_date")).alias("release_date"), date_to_utc_midnight(F.col("run_date")).alias("created_at"),
    )
    return store.select(*new.columns).unionByName(new)


def person_filmographies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per credited person with their movies in release order, also written as JSON Lines."""
    out = fresh_dir(spark, "filmographies")
    movies = store_ops.store_dedup(_all_movies(spark, tables_dir), ["id", "title", "release_date"])
    landed = _credits(spark, tables_dir, "id", "name", "original_name", "gender", "known_for_department", "character", "job")
    people = credits.people_of(credits.person_movies(landed))
    person_graph.filmographies(movies, landed, people).write.parquet(f"{out}/documents")
    documents = spark.read.parquet(f"{out}/documents")
    documents.write.option("ignoreNullFields", False).json(f"{out}/json")
    return documents


def person_erasure(spark: SparkSession, tables_dir: str, person: int | None = None) -> DataFrame:
    """Erase one person (default: the one with the most movies); returns the changed rows of the store.

    Writes the affected ingest days of the store and run days of the landed credits in full, and the graph that is left.
    """
    store, landed = _store(spark, tables_dir), _credits(spark, tables_dir)
    if person is None:
        people = credits.people_of(credits.person_movies(landed))
        busiest = people.orderBy(F.desc("movies"), "person_id").first()
        person = busiest.person_id if busiest else -1
    out, names = fresh_dir(spark, "erasure"), erasure.names_of(landed, person)
    erasure.without_person(store, landed, person, names).where("removed > 0").write.parquet(f"{out}/changed")
    changed = spark.read.parquet(f"{out}/changed")
    days = changed.select("ingest_date").distinct()
    rewritten = erasure.without_person(store.join(days, "ingest_date", "left_semi"), landed, person, names)
    append_to_store(rewritten.select(*schemas.STORE_COLUMNS), f"{out}/store")
    holds = [F.exists(role, lambda m: m["id"] == person) for role in erasure.LISTS]
    run_days = landed.where(F.coalesce(holds[0], F.lit(False)) | F.coalesce(holds[1], F.lit(False))).select("run_date").distinct()
    erasure.credits_without_person(landed.join(run_days, "run_date", "left_semi"), person).write.parquet(f"{out}/credits")
    after = store.join(days, "ingest_date", "left_anti").unionByName(scan_store(spark, f"{out}/store"))
    nodes, edges = erasure.graph_without(_nodes(spark, tables_dir), _edges(spark, tables_dir), store, after, names)
    nodes.write.parquet(f"{out}/graph_nodes")
    edges.write.parquet(f"{out}/graph_edges")
    return changed.select("id", "cast", "crew", "removed")


def movie_people_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movie's current credits, one row per person and role."""
    return credits.movie_people_bridge(_credits(spark, tables_dir, "id", "credit_id", "name", "character", "job"))


def namesakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast names shared by different people."""
    return credits.namesakes(_credits(spark, tables_dir, "id", "original_name"))


def directors_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directors of each movie from its current credits."""
    return credits.directors_per_movie(_credits(spark, tables_dir, "original_name", "job"))


def dual_role_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People both in the cast and in the crew of a movie."""
    return credits.dual_role_people(_credits(spark, tables_dir, "id", "job"))


def credits_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast names added and removed between successive landings of a movie."""
    return credits.credits_changes(_credits(spark, tables_dir, "original_name"))


def frequent_cast_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names holding at least one percent of all landed cast entries."""
    return credits.frequent_cast_members(_credits(spark, tables_dir, "original_name"))


# Store ------------------------------------------------------------------------


def store_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store rewritten with one row per id, its first stored version, as a new store folder."""
    out = fresh_dir(spark, "store-dedup")
    deduped = store_ops.store_dedup(_store(spark, tables_dir))
    append_to_store(deduped, out)
    return deduped


def movie_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A word index over the titles and overviews of stored movies, laid out by term."""
    movies = store_ops.store_dedup(_store(spark, tables_dir), ["id", "title", "overview"])
    return search.write_search_index(spark, movies, fresh_dir(spark, "search-index")).select("term", "id", "in_title", "in_overview", "movies")


def store_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingest day: rows, newly stored ids and the running id total."""
    return store_ops.store_growth(_store(spark, tables_dir))


def release_decade_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored movies per release decade and language."""
    return store_ops.release_decade_counts(_store(spark, tables_dir))


def title_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles carried by more than one movie id."""
    return store_ops.title_collisions(_store(spark, tables_dir))


def title_normalization_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw titles that differ only in case, spacing or Unicode form."""
    return store_ops.title_normalization_groups(_store(spark, tables_dir))


def crew_movie_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person-title-job edges from stored crew lists."""
    return store_ops.crew_movie_edges(_store(spark, tables_dir))


def director_actor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each director works with each actor."""
    return store_ops.director_actor_pairs(_store(spark, tables_dir))


def approx_distinct_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct cast names per original language."""
    return store_ops.approx_distinct_actors(_store(spark, tables_dir))


def conform_legacy_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store rows cast to the legacy warehouse table's declared types."""
    return store_ops.conform_legacy_schema(_store(spark, tables_dir))


# Ingest -----------------------------------------------------------------------


def ingest_run(spark: SparkSession, tables_dir: str, feed: str | None = None, day=None) -> DataFrame:
    """Daily ingest of one run (default: the earliest landed run).

    Appends the run's new movies to a store folder partitioned by ingest day,
    writes the landing rows it cannot use to a quarantine folder, and returns
    the appended rows read back. Running it again over the base store plus that
    folder appends nothing.
    """
    pages, creds = _pages(spark, tables_dir), _credits(spark, tables_dir, *_STORED_FIELDS)
    if feed is None or day is None:
        feed, day = daily.first_run_of(pages)
    out = fresh_dir(spark, "ingest-run")
    in_run = (F.col("feed") == feed) & (F.col("run_date") == F.lit(day).cast("date"))
    quality.landing_quarantine(pages.where(in_run), creds.where(in_run), with_raw=True).write.parquet(
        f"{out}/quarantine"
    )
    rows = ingest.ingest_run(pages, creds, _store(spark, tables_dir), feed, day)
    append_to_store(rows, f"{out}/store")
    return scan_store(spark, f"{out}/store")


def ingest_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch up every landed run in day order; returns the appended rows read back.

    The day-ordered result is computed in one pass (first listing per unseen
    id), so it is appended as one write partitioned by ingest day instead of one
    driver-side loop iteration per run.
    """
    rows = ingest.ingest_backfill(
        _pages(spark, tables_dir), _credits(spark, tables_dir, *_STORED_FIELDS), _store(spark, tables_dir)
    )
    out = fresh_dir(spark, "ingest-backfill")
    append_to_store(rows, f"{out}/store")
    return scan_store(spark, f"{out}/store")


def ingest_raw_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch up every run from response bodies as text; returns the appended rows read back.

    Responses that no ingest can use are written with their text to a quarantine folder.
    """
    landed = read_table(use_utc(spark), tables_dir, "raw_responses", schemas.RAW_RESPONSE)
    out = fresh_dir(spark, "ingest-responses")
    responses.unusable_responses(landed).write.parquet(f"{out}/quarantine")
    stored_fields = landing.narrow(schemas.CREDITS, ("cast", "crew"), _STORED_FIELDS)
    rows = ingest.ingest_backfill(
        responses.response_pages(landed), responses.response_credits(landed, stored_fields), _store(spark, tables_dir)
    )
    append_to_store(rows, f"{out}/store")
    return scan_store(spark, f"{out}/store")


def _backfill_rows(spark: SparkSession, tables_dir: str, keep_feed: bool = False) -> DataFrame:
    return ingest.ingest_backfill(
        _pages(spark, tables_dir),
        _credits(spark, tables_dir, *_STORED_FIELDS),
        _store(spark, tables_dir),
        keep_feed=keep_feed,
    )


def batch_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar day of the landing: rows the catch-up appended and whether it is ready."""
    pages = _pages(spark, tables_dir, "id")
    new = ingest.new_movies(pages, _store(spark, tables_dir))
    return ingest.batch_readiness(new.select(F.col("run_date").alias("ingest_date")), pages)


def stage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: rows and distinct ids at each ingest stage."""
    pages = _pages(spark, tables_dir, "id")
    landed = ingest.run_credits(_credits(spark, tables_dir, *_STORED_FIELDS)).select("id", *listings.RUN, "cast")
    new = ingest.new_movies(pages, _store(spark, tables_dir)).join(landed, ["id", *listings.RUN], "left")
    return ingest.stage_audit(pages, listings.listings(pages), new.withColumnRenamed("run_date", "ingest_date"))


def backfill_missing_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair newly ingested movies stored without a cast once their credits have landed.

    The catch-up's rows are appended to a store folder; the repaired rows'
    ingest days are then rewritten in place (dynamic partition overwrite), so
    other days are untouched. Returns the repairs.
    """
    out = fresh_dir(spark, "backfill-credits")
    append_to_store(_backfill_rows(spark, tables_dir), f"{out}/store")
    appended = scan_store(spark, f"{out}/store")
    repairs = ingest.backfill_credit_repairs(appended, credits.credits_latest(_credits(spark, tables_dir, *_STORED_FIELDS)))
    repairs.write.parquet(f"{out}/repairs")
    repairs = spark.read.parquet(f"{out}/repairs")
    days = appended.join(repairs.select("id"), "id", "left_semi").select("ingest_date").distinct()
    touched = appended.join(days, "ingest_date", "left_semi")
    repaired = ingest.apply_credit_repairs(touched, repairs).select(*schemas.STORE_COLUMNS).checkpoint(eager=True)
    (
        cluster_for_write(repaired, ("ingest_date",), ("id",))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingest_date")
        .parquet(f"{out}/store")
    )
    return repairs.select("id", "cast", "crew", "landed_at")


# Landing quality --------------------------------------------------------------


def listing_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field-rule violations of every kept listing, written to a findings table."""
    out = fresh_dir(spark, "findings")
    quality.listing_validation(_pages(spark, tables_dir, *_CHECKED_FIELDS)).write.parquet(out)
    return spark.read.parquet(out)


def landing_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed page or credits row the ingest cannot use, with the reason.

    The rows are written with their raw text to a quarantine folder.
    """
    out = fresh_dir(spark, "quarantine")
    rows = quality.landing_quarantine(_pages(spark, tables_dir), _credits(spark, tables_dir), with_raw=True)
    rows.write.parquet(out)
    return spark.read.parquet(out).drop("raw")


def late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose pages or credits landed after the run day."""
    return quality.late_landings(_pages(spark, tables_dir), _credits(spark, tables_dir))


def refetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request for which a run still lacks a usable answer."""
    return runs.refetch_plan(_pages(spark, tables_dir, "id"), _credits(spark, tables_dir, "id"))


# Trending analytics -----------------------------------------------------------


# What the analytics use of a listed movie; long texts such as the overview stay unread
_TRENDING_FIELDS = (
    "id", "title", "popularity", "vote_average", "vote_count", "original_language", "genre_ids", "release_date"
)


def _listed(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = table_path(tables_dir, "feed_pages")
    return listings.listings(landing.read_feed_pages(use_utc(spark), path, movie_fields=_TRENDING_FIELDS))


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trending.history_rows(_listed(spark, tables_dir))


def listing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trending fact table, written partitioned by run_date and read back."""
    out = fresh_dir(spark, "listing-history")
    facts = trending.listing_history(_listed(spark, tables_dir))
    cluster_for_write(facts, ("run_date",), ("feed", "id")).write.partitionBy("run_date").parquet(out)
    return spark.read.schema(facts.schema).parquet(out).select(*facts.columns)


def movie_trending_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie: first and last trending day, runs, days and best rank."""
    return trending.movie_trending_summary(_history(spark, tables_dir))


def trending_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive-day trending streaks per feed and movie."""
    return trending.trending_streaks(_history(spark, tables_dir))


def list_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies entering, leaving and staying per feed run."""
    return trending.list_churn(_history(spark, tables_dir))


def popularity_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in listed popularity since the previous listing in the same feed."""
    return trending.popularity_change(_history(spark, tables_dir))


def listing_rank_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each movie's rank moves from run to run, with suspicious moves flagged."""
    return runs.rank_drift(_history(spark, tables_dir))


def top_movies_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most popular movies of each run."""
    return trending.top_movies_per_run(_history(spark, tables_dir))


def language_share_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each original language among a day's trending listings."""
    return trending.language_share_per_day(_history(spark, tables_dir))


def genre_counts_per_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly listings and distinct movies per genre."""
    return trending.genre_counts_per_week(_history(spark, tables_dir))


def feed_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarity of different feeds' lists on the same day."""
    return trending.feed_overlap(_history(spark, tables_dir))


def days_to_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from release to first trending day per movie."""
    return trending.days_to_trend(_listed(spark, tables_dir))


def approx_distinct_movies_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct movies trending per day."""
    return trending.approx_distinct_movies_per_day(_listed(spark, tables_dir))


def approx_popularity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate popularity quantiles per day."""
    return trending.approx_popularity_quantiles(_history(spark, tables_dir))


def movie_scd2_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history of each movie's listed title and vote average, merged into the history table."""
    return dimensions.merge_title_history(spark, fresh_dir(spark, "movie-history"), _listed(spark, tables_dir))


def movie_stats_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the latest listed stats into the movie dimension (seeded from the store)."""
    out = fresh_dir(spark, "movie-stats")
    tables.write_version(trending.stats_dimension(_store(spark, tables_dir)), out, 1)
    dimension = tables.read_current(spark, out)
    updates = trending.stats_updates(dimension, _listed(spark, tables_dir))
    return tables.upsert(spark, out, updates, ["id"])


def popularity_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day popularity forecast for every trending movie."""
    return trending.popularity_forecast(_history(spark, tables_dir))


# Snapshots, warehouse table and hand-overs ------------------------------------


def export_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the store as a JSON snapshot with $date-wrapped dates; returns it decoded."""
    out = fresh_dir(spark, "snapshot")
    snapshot.export_snapshot(_store(spark, tables_dir), f"{out}/snapshot")
    parsed = snapshot.parse_snapshot_text(snapshot.read_snapshot_folder(spark, f"{out}/snapshot"))
    return snapshot.decode_documents(parsed)


def publish_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish landed snapshot lines: decode, write Snappy Parquet, create or load the table.

    Unparseable lines go to a quarantine folder with their line_id. Returns the
    table's rows after loading into a new, empty table.
    """
    out = fresh_dir(spark, "publish")
    lines = read_table(use_utc(spark), tables_dir, "snapshot_lines")
    parsed = snapshot.parse_snapshot_text(lines, "line")
    parsed.where("bad_line").select("line_id", "object_key", "line_no", "line").write.parquet(
        f"{out}/quarantine"
    )
    docs = snapshot.decode_documents(parsed.where(~F.col("bad_line")), keep=("line_id",))
    write_snappy_parquet(docs, f"{out}/staging")
    staged = spark.read.parquet(f"{out}/staging")
    table = warehouse.create_or_load(
        spark, staged, unique_name("warehouse"), "movies", f"{out}/warehouse",
        comment="Movies published from a store snapshot",
    )
    return spark.table(table).select("line_id", *schemas.MOVIE_COLUMNS)


def snapshot_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies that differ between landed snapshot lines and the store.

    Unparseable lines are reported apart with their line_id.
    """
    out = fresh_dir(spark, "reconcile")
    parsed = snapshot.parse_snapshot_text(read_table(use_utc(spark), tables_dir, "snapshot_lines"), "line")
    parsed.where("bad_line").select("line_id", "object_key", "line_no", "line").write.parquet(f"{out}/unparseable")
    snapshot.decode_documents(parsed.where("not bad_line")).write.parquet(f"{out}/documents")
    return reconcile.snapshot_differences(spark.read.parquet(f"{out}/documents"), _store(spark, tables_dir))


def store_to_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the store into a catalog table partitioned by ingest day and media type.

    Partition folders cannot tell an empty text from null, so the table is
    partitioned by a copy of the media type and keeps the original as data.
    """
    out = fresh_dir(spark, "warehouse")
    table = warehouse.create_or_load(
        spark,
        _store(spark, tables_dir).withColumn("media", F.nullif("media_type", F.lit(""))),
        unique_name("warehouse"),
        "movies",
        out,
        partition_by=("ingest_date", "media"),
        comment="Movie store by ingest day and media type",
    )
    return spark.table(table).select(*schemas.STORE_COLUMNS)


def pairs_csv_handover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the pair list as CSV with a header and read the folder back by header name."""
    out = fresh_dir(spark, "pairs-csv")
    csv_handover.write_csv(_pairs(spark, tables_dir), out)
    return csv_handover.read_csv(spark, out, schemas.PAIRS)


def store_day_slice(spark: SparkSession, tables_dir: str, day=None, media_type: str = "movie") -> DataFrame:
    """One ingest day's movies of one media type (default: the store's latest day)."""
    store = _store(spark, tables_dir)
    if day is None:
        day = store.agg(F.max("ingest_date")).first()[0]
    return store_ops.day_slice(store, day, media_type)


def graph_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write movie vertices, actor vertices and ACTED_IN edges; returns the edges."""
    out = fresh_dir(spark, "graph")
    pair_list = _pairs(spark, tables_dir)
    graph.movie_vertices(pair_list).write.parquet(f"{out}/movie_vertices")
    graph.actor_vertices(pair_list).write.parquet(f"{out}/actor_vertices")
    graph.acted_in_edges(pair_list).write.parquet(f"{out}/edges")
    return spark.read.parquet(f"{out}/edges").select("src", "dst", "relationship")


def daily_end_to_end(spark: SparkSession, tables_dir: str, feed: str | None = None, day=None) -> DataFrame:
    """One scheduled day (default: the earliest landed run) end to end; returns the pair list."""
    pages = _pages(spark, tables_dir)
    if feed is None or day is None:
        feed, day = daily.first_run_of(pages)
    inputs = daily.DailyInputs(
        pages=pages,
        credits=_credits(spark, tables_dir, *_STORED_FIELDS),
        base_store=table_path(tables_dir, "movie_store"),
        graph_nodes=_nodes(spark, tables_dir),
        graph_edges=_edges(spark, tables_dir),
    )
    root = fresh_dir(spark, "daily")
    where = daily.DailyLocations(
        store=f"{root}/store",
        warehouse=f"{root}/warehouse",
        database=unique_name("warehouse"),
        graph=f"{root}/graph",
        run=f"{root}/runs/{day}-{unique_name('run')}",
    )
    return daily.run_day(spark, inputs, where, feed, day)


# Graph algorithms and similarity ----------------------------------------------


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the actor-movie graph, labelled by their smallest vertex."""
    return graph_algos.connected_components(_built_edges(spark, tables_dir))


def actor_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every actor and movie vertex in the undirected graph."""
    return graph_algos.pagerank(_built_edges(spark, tables_dir))


def degrees_of_separation(spark: SparkSession, tables_dir: str, actor: str | None = None) -> DataFrame:
    """Co-star distance from one actor (default: the actor with the most movies)."""
    edges = _built_edges(spark, tables_dir)
    if actor is None:
        top = graph.top_actors(graph.actor_degree(edges), 1).first()
        if top is None:
            return spark.createDataFrame([], "actor string, distance int")
        actor = top["actor"]
    return graph_algos.degrees_of_separation(edges, actor)


def coactor_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per actor, the number of co-star triangles it belongs to."""
    return graph_algos.coactor_triangles(_built_edges(spark, tables_dir))


def actor_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities of actors who share more titles than chance would give."""
    return graph_algos.actor_communities(_built_edges(spark, tables_dir))


def similar_movies_by_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each stored movie, the five movies whose casts overlap it most."""
    return similarity.similar_by_cast(_store(spark, tables_dir))


def similar_movies_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of stored movies with strongly overlapping casts, by MinHash LSH."""
    return similarity.similar_pairs_approx(_store(spark, tables_dir))


# Streaming --------------------------------------------------------------------


def _stream_path(tables_dir: str, name: str) -> str:
    """A glob over a table's file or folder, as file streams need a folder or pattern."""
    return f"{table_path(tables_dir, name)}*"


def ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming ingest over everything landed; returns the appended rows."""
    job = IngestStream(
        spark=use_utc(spark),
        pages_path=_stream_path(tables_dir, "feed_pages"),
        credits_path=_stream_path(tables_dir, "movie_credits"),
        store_paths=(table_path(tables_dir, "movie_store"),),
        work=fresh_dir(spark, "ingest-stream"),
    )
    job.run_available_now()
    return job.appended()


def stream_landing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed pages into hourly counts per feed; returns the counts table."""
    work = fresh_dir(use_utc(spark), "landing-counts")
    query = landing_counts.start_landing_counts(
        spark, _stream_path(tables_dir, "feed_pages"), f"{work}/deltas", f"{work}/_checkpoint",
        {"availableNow": True},
    )
    query.awaitTermination()
    return landing_counts.landing_counts_table(spark, f"{work}/deltas")


def stream_credits_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed credits into the current-credits table; returns the table."""
    work = fresh_dir(use_utc(spark), "credits-latest")
    query = credits_upsert.start_credits_upsert(
        spark, _stream_path(tables_dir, "movie_credits"), f"{work}/log", f"{work}/_checkpoint",
        {"availableNow": True},
    )
    query.awaitTermination()
    return credits_upsert.current_credits(spark, f"{work}/log")
