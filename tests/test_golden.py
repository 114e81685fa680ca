"""The hand-sized landing end to end: listings, ingest, pair list and graph."""

import datetime as dt

from pyspark.sql import functions as F

from reelcat import schemas

from reelcat.operators import graph, ingest, listings, pairs, quality
from reelcat.sources.store import append_to_store, scan_store
from tests import golden


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_listings_keep_pages_before_failure(spark):
    got = listings.feed_listings(golden.golden_pages(spark))
    assert _rows(got, "request_page", "position", "id", "first_in_run") == [
        (1, 1, 1, True),
        (1, 2, 2, True),
        (1, 3, 3, True),
        (2, 1, 1, False),
        (2, 2, 4, True),
        (2, 3, 5, True),
    ]


def test_quarantine_reasons(spark):
    got = quality.landing_quarantine(golden.golden_pages(spark), golden.golden_credits(spark))
    assert _rows(got, "source", "request_page", "reason") == sorted(
        [
            ("feed_pages", 1, "duplicate"),
            ("feed_pages", 3, "failed"),
            ("feed_pages", 4, "after_stop"),
            ("feed_pages", 5, "unparsed"),
            ("movie_credits", None, "error_body"),
        ],
        key=lambda r: (r[0], r[1] or 0, r[2]),
    )


def test_ingest_run_appends_new_ids_and_replay_adds_nothing(spark, scratch):
    pages, creds, store = golden.golden_pages(spark), golden.golden_credits(spark), golden.golden_store(spark)
    base = f"{scratch}/base"
    append_to_store(store, base)
    new = f"{scratch}/new"
    rows = ingest.ingest_run(pages, creds, scan_store(spark, base, new), golden.FEED, golden.DAY)
    append_to_store(rows, new)
    appended = scan_store(spark, new)
    assert sorted(r.id for r in appended.collect()) == [1, 2, 3, 4]
    by_id = {r.id: r for r in appended.collect()}
    assert by_id[2].cast is None and by_id[2].release_date is None
    assert by_id[3].release_date == dt.datetime(1960, 5, 13)
    assert by_id[1].created_at == dt.datetime(2024, 3, 1)
    assert [m.original_name for m in by_id[1].cast] == ["Ana", "Bo", "Ana"]
    assert by_id[1].crew[0].job == "Director"
    replay = ingest.ingest_run(pages, creds, scan_store(spark, base, new), golden.FEED, golden.DAY)
    assert replay.count() == 0


def test_backfill_equals_day_ordered_runs(spark, scratch):
    pages = golden.golden_pages(spark)
    later = golden.page(1, [golden.ALPHA, golden.ZETA], day=golden.DAY + dt.timedelta(days=1))
    pages = pages.unionByName(spark.createDataFrame([later], pages.schema))
    creds, store = golden.golden_credits(spark), golden.golden_store(spark)
    at_once = ingest.ingest_backfill(pages, creds, store)
    path = f"{scratch}/store"
    append_to_store(store, path)
    for day in (golden.DAY, golden.DAY + dt.timedelta(days=1)):
        append_to_store(ingest.ingest_run(pages, creds, scan_store(spark, path), golden.FEED, day), path)
    one_by_one = scan_store(spark, path).where(F.col("id") != 5)
    cols = ["id", "title", "ingest_date", "cast"]
    assert sorted(map(tuple, at_once.select(cols).collect())) == sorted(map(tuple, one_by_one.select(cols).collect()))
    assert {r.id: r.ingest_date for r in at_once.collect()}[6] == golden.DAY + dt.timedelta(days=1)


def test_pairs_and_graph(spark, scratch):
    pages, creds, store = golden.golden_pages(spark), golden.golden_credits(spark), golden.golden_store(spark)
    after = store.unionByName(ingest.ingest_run(pages, creds, store, golden.FEED, golden.DAY))
    pair_list = pairs.actor_movie_pairs(after)
    assert _rows(pair_list, "id", "title", "media_type", "original_language", "actor") == [
        (1, "Alpha", "movie", "en", "Ana"),
        (1, "Alpha", "movie", "en", "Bo"),
        (3, "Gamma", "movie", "fr", "Bo"),
        (4, "Alpha", "movie", "ja", "Di"),
        (5, "Delta", "movie", "en", "Cy"),
    ]
    assert graph.movie_vertices(pair_list).count() == 3
    assert graph.actor_vertices(pair_list).count() == 4
    edges = graph.acted_in_edges(pair_list)
    assert edges.count() == 5
    dangling = edges.join(graph.actor_vertices(pair_list), F.col("src") == F.col("name"), "left_anti")
    assert dangling.count() == 0


def test_graph_merge_adds_nothing_the_second_time(spark):
    pages, creds, store = golden.golden_pages(spark), golden.golden_credits(spark), golden.golden_store(spark)
    pair_list = pairs.actor_movie_pairs(store.unionByName(ingest.ingest_run(pages, creds, store, golden.FEED, golden.DAY)))
    nodes = spark.createDataFrame([(1, "Actor", "Cy", dt.datetime(2024, 1, 1))], "node_id long, label string, key string, loaded_at timestamp")
    edges = spark.createDataFrame([], "edge_id long, src_node long, dst_node long, relationship string, loaded_at timestamp")
    missing = graph.missing_elements(pair_list, nodes, edges)
    assert missing.where("label = 'Movie'").count() == 3
    assert missing.where("label = 'Actor'").count() == 3
    assert missing.where("label = 'ACTED_IN'").count() == 5
    new_nodes = graph.assign_new_nodes(missing, nodes, dt.datetime(2024, 3, 2))
    all_nodes = nodes.unionByName(new_nodes).cache()
    assert all_nodes.select("node_id").distinct().count() == all_nodes.count()
    new_edges = graph.assign_new_edges(missing, all_nodes, edges, dt.datetime(2024, 3, 2))
    all_edges = edges.unionByName(new_edges)
    assert graph.missing_elements(pair_list, all_nodes, all_edges).count() == 0
    assert graph.stale_elements(pair_list, all_nodes, all_edges).count() == 0
    assert graph.integrity_findings(all_nodes, all_edges).count() == 0


def test_credit_repairs_touch_only_target_rows(spark):
    store = golden.golden_store(spark)
    pages, creds = golden.golden_pages(spark), golden.golden_credits(spark)
    appended = ingest.ingest_run(pages, creds, store, golden.FEED, golden.DAY)
    # Made-up late credits for Beta (id 2), which was stored without a cast.
    late = spark.createDataFrame(
        [golden.credits_row(2, [golden.person("Flo", 16)], landed=golden.LANDED + dt.timedelta(days=2))],
        creds.schema,
    )
    from reelcat.operators.credits import credits_latest

    repairs = ingest.backfill_credit_repairs(appended, credits_latest(creds.unionByName(late)))
    assert [r.id for r in repairs.collect()] == [2]
    fixed = {r.id: r for r in ingest.apply_credit_repairs(appended, repairs).collect()}
    before = {r.id: r for r in appended.collect()}
    assert [m.original_name for m in fixed[2].cast] == ["Flo"]
    assert all(fixed[i] == before[i] for i in before if i != 2)


def test_replaying_a_day_adds_nothing(spark, scratch):
    from reelcat.plans import daily
    from reelcat.session import unique_name

    base = f"{scratch}/base"
    append_to_store(golden.golden_store(spark), base)
    nodes = spark.createDataFrame([], "node_id long, label string, key string, loaded_at timestamp")
    edges = spark.createDataFrame([], "edge_id long, src_node long, dst_node long, relationship string, loaded_at timestamp")
    inputs = daily.DailyInputs(golden.golden_pages(spark), golden.golden_credits(spark), base, nodes, edges)
    db = unique_name("wh")

    def where(attempt):
        return daily.DailyLocations(f"{scratch}/store", f"{scratch}/wh", db, f"{scratch}/graph", f"{scratch}/run{attempt}")

    first = daily.run_day(spark, inputs, where(1), golden.FEED, golden.DAY)
    assert first.count() == 5
    second = daily.run_day(spark, inputs, where(2), golden.FEED, golden.DAY)
    assert second.count() == 5
    assert scan_store(spark, f"{scratch}/store").count() == 4
    assert spark.table(f"{db}.movies").count() == 5
    assert spark.read.parquet(f"{scratch}/run2/new_rows").count() == 0
    assert spark.read.parquet(f"{scratch}/run2/graph_missing").count() == 0
    assert spark.read.parquet(f"{scratch}/graph/nodes").count() == 7
    assert spark.read.parquet(f"{scratch}/graph/edges").count() == 5


def _expected_page_reasons(rows):
    """The reporting rules, applied row by row in plain Python."""
    by_page = {}
    for r in rows:
        by_page.setdefault((r["feed"], r["run_date"], r["request_page"]), []).append(r)
    counted = {k: min(v, key=lambda r: (r["_corrupt_record"] is not None, r["landed_at"])) for k, v in by_page.items()}
    stops = {}
    for (feed, day, page), r in counted.items():
        if r["success"] is False:
            stops[(feed, day)] = min(stops.get((feed, day), page), page)
    out = []
    for r in rows:
        key = (r["feed"], r["run_date"], r["request_page"])
        stop = min(stops.get(key[:2], 10**9), 25)
        if r["_corrupt_record"] is not None:
            reason = "unparsed"
        elif r["success"] is False:
            reason = "failed"
        elif r is not counted[key]:
            reason = "duplicate"
        elif r["request_page"] >= stop:
            reason = "after_stop"
        else:
            continue
        out.append((key[2], r["landed_at"], reason))
    return sorted(out)


def test_page_reasons_with_many_copies(spark):
    # Made-up landings: one page landed five times at one instant, a failed page
    # retried later, an unparsed copy next to a parsed one, and pages past the stop.
    later = golden.LANDED + dt.timedelta(hours=3)
    rows = (
        [golden.page(1, [golden.ALPHA]) for _ in range(5)]
        + [golden.page(2, None, success=False), golden.page(2, [golden.BETA], success=True, landed=later)]
        + [golden.page(3, None, corrupt='{"results": ['), golden.page(3, [golden.GAMMA], landed=later)]
        + [golden.page(4, [golden.ZETA]), golden.page(25, [golden.DELTA])]
    )
    df = spark.createDataFrame(rows, schemas.PAGE)
    got = sorted((r.request_page, r.landed_at, r.reason) for r in listings.page_reasons(df).collect())
    assert got == _expected_page_reasons(rows)
    assert [r.request_page for r in listings.kept_pages(df).collect()] == [1]
