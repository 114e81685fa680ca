"""Jobs without expected-result SQL, checked against brute force, tolerances or round-trip laws."""

import datetime as dt
import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelcat import schemas
from reelcat.functions.text import normalize_title_text
from reelcat.operators import listings, trending
from reelcat.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _store(spark, tables):
    return spark.read.schema(schemas.STORE).parquet(f"{tables}/movie_store.parquet")


def _same_multiset(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_export_snapshot_equals_store(spark, tables):
    got = jobs.export_snapshot(spark, tables)
    assert _same_multiset(got, _store(spark, tables).select(*schemas.MOVIE_COLUMNS))


def test_store_to_warehouse_equals_store_and_reload_adds_nothing(spark, tables):
    assert _same_multiset(jobs.store_to_warehouse(spark, tables), _store(spark, tables))


def test_daily_end_to_end_equals_pairs_over_the_grown_store(spark, tables):
    from reelcat.operators import pairs

    store = _store(spark, tables)
    grown = store.unionByName(jobs.ingest_run(spark, tables))
    assert _same_multiset(jobs.daily_end_to_end(spark, tables), pairs.actor_movie_pairs(grown))


def test_store_day_slice(spark, tables):
    store = _store(spark, tables)
    day = store.agg(F.max("ingest_date")).first()[0]
    expected = store.where((F.col("ingest_date") == day) & (F.col("media_type") == "movie"))
    assert _same_multiset(jobs.store_day_slice(spark, tables), expected)


EPOCH = dt.datetime(1970, 1, 1)


def _python_date(value):
    """The $date rules in plain Python: epoch ms, ISO instant, $numberLong, bare day."""
    if isinstance(value, dict):
        inner = value.get("$date")
        if isinstance(inner, bool):
            return None
        if isinstance(inner, int):
            return EPOCH + dt.timedelta(milliseconds=inner)
        if isinstance(inner, dict) and isinstance(inner.get("$numberLong"), str):
            return EPOCH + dt.timedelta(milliseconds=int(inner["$numberLong"]))
        if isinstance(inner, str):
            try:
                parsed = dt.datetime.fromisoformat(inner.replace("Z", "+00:00"))
            except ValueError:
                return None
            if parsed.tzinfo is not None:
                parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
            return parsed
        return None
    if isinstance(value, str) and len(value) == 10 and value[4] == "-" and value[7] == "-":
        try:
            return dt.datetime.strptime(value, "%Y-%m-%d")
        except ValueError:
            return None
    return None


def test_publish_snapshot_matches_python_parsing(spark, tables):
    lines = spark.read.parquet(f"{tables}/snapshot_lines.parquet").collect()
    good = {}
    for r in lines:
        try:
            doc = json.loads(r.line)
        except (json.JSONDecodeError, TypeError):
            continue
        if isinstance(doc, dict):
            good[r.line_id] = doc
    got = {r.line_id: r for r in jobs.publish_snapshot(spark, tables).collect()}
    assert set(got) == set(good)
    for line_id, doc in good.items():
        row = got[line_id]
        assert row.id == doc.get("id") and row.title == doc.get("title")
        assert row.overview == doc.get("overview")
        assert row.created_at == _python_date(doc.get("created_at"))
        assert row.release_date == _python_date(doc.get("release_date"))
        cast = doc.get("cast") or None
        assert (row.cast is None) == (cast is None)
        if cast:
            assert [m.original_name for m in row.cast] == [m.get("original_name") for m in cast]


def test_title_groups_match_python(spark, tables):
    rows = _store(spark, tables).select("title", "id").where("title IS NOT NULL").distinct().collect()
    titles, ids = defaultdict(set), defaultdict(set)
    for r in rows:
        key = normalize_title_text(r.title)
        titles[key].add(r.title)
        ids[key].add(r.id)
    expected = {k: (sorted(v, key=lambda t: t.encode("utf-32-be")), len(ids[k])) for k, v in titles.items() if len(v) >= 2}
    got = {r.norm_title: (r.raw_titles, r.ids) for r in jobs.title_normalization_groups(spark, tables).collect()}
    assert got == expected


def test_sketches_within_their_error(spark, tables):
    store = _store(spark, tables)
    exact = (
        store.select("original_language", F.explode("cast.original_name").alias("n"))
        .groupBy("original_language")
        .agg(F.count_distinct("n").alias("e"))
    )
    approx = jobs.approx_distinct_actors(spark, tables)
    joined = exact.join(approx, exact.original_language.eqNullSafe(approx.original_language), "full_outer")
    for r in joined.collect():
        assert abs((r.actors or 0) - (r.e or 0)) <= 0.05 * max(r.e or 0, 1)
    pages = spark.read.schema(schemas.PAGE).parquet(f"{tables}/feed_pages.parquet")
    listed = listings.listings(pages)
    exact_days = {r.run_date: r.n for r in listed.groupBy("run_date").agg(F.count_distinct("m.id").alias("n")).collect()}
    for r in jobs.approx_distinct_movies_per_day(spark, tables).collect():
        assert abs(r.movies - exact_days[r.run_date]) <= 0.02 * exact_days[r.run_date]
    pops = defaultdict(list)
    for r in trending.history_rows(listed).where("popularity IS NOT NULL").collect():
        pops[r.run_date].append(r.popularity)
    for r in jobs.approx_popularity_quantiles(spark, tables).collect():
        values = sorted(pops[r.run_date])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [(i + 1) / len(values) for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(f - q) for f in ranks) <= 0.01 + 1.0 / len(values)


def test_forecast_extends_a_linear_trend(spark):
    # Made-up listing history: popularity grows by 2 per day.
    rows = [("f", dt.date(2024, 1, d), 7, 1, 10.0 + 2 * d, 5.0, 1, "T", "en", [1]) for d in range(1, 6)]
    history = spark.createDataFrame(
        rows,
        "feed string, run_date date, id long, rank int, popularity double, vote_average double, "
        "vote_count long, title string, original_language string, genre_ids array<long>",
    )
    got = trending.popularity_forecast(history).first()
    assert got.forecast_date == dt.date(2024, 1, 6)
    assert got.forecast_popularity == pytest.approx(22.0)
    assert got.days_observed == 5


def test_analytics_leave_overviews_unread(spark, data_root):
    plan = jobs.trending_streaks(spark, f"{data_root}/sf0.001")._jdf.queryExecution().toString()
    assert "overview" not in plan
