"""Catalog tables (create, load twice, partition pruning) and physical-plan properties."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from reelcat import schemas
from reelcat.operators import credits, listings, pairs
from reelcat.plans import jobs
from reelcat.session import unique_name
from reelcat.sources import warehouse
from reelcat.sources.store import read_merged_store


@pytest.fixture(scope="module")
def store(spark, data_root):
    return spark.read.schema(schemas.STORE).parquet(f"{data_root}/sf0.01/movie_store.parquet")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_partitioned_table_loads_once_and_prunes(spark, store, scratch):
    db = unique_name("wh")
    args = dict(partition_by=("ingest_date", "media_type"), comment="movie store")
    name = warehouse.create_or_load(spark, store, db, "movies", scratch, **args)
    warehouse.create_or_load(spark, store, db, "movies", scratch, **args)
    table = spark.table(name).select(*schemas.STORE_COLUMNS)
    assert table.exceptAll(store).count() == 0 and store.exceptAll(table).count() == 0
    day = store.agg(F.max("ingest_date")).first()[0]
    one_day = spark.table(name).where(F.col("ingest_date") == F.lit(day))
    assert one_day.count() == store.where(F.col("ingest_date") == F.lit(day)).count()
    plan = _plan(one_day)
    assert "PartitionFilters: [isnotnull(ingest_date" in plan


def test_second_load_adds_no_rows_without_id(spark, scratch):
    db, schema = unique_name("wh"), "id long, title string, genre_ids array<int>"
    rows = spark.createDataFrame([(1, "a", [1]), (None, "b", None), (None, "b", None), (None, None, [2])], schema)
    name = warehouse.create_or_load(spark, rows, db, "movies", scratch)
    assert spark.table(name).count() == 4
    more = rows.unionByName(spark.createDataFrame([(None, "c", [])], schema))
    warehouse.create_or_load(spark, more, db, "movies", scratch)
    assert sorted(r.title or "" for r in spark.table(name).collect()) == ["", "a", "b", "b", "c"]


def test_warehouse_keeps_empty_media_types(spark, store, scratch):
    kinds = F.when(F.col("id") % 3 == 0, "").when(F.col("id") % 3 == 1, F.col("media_type"))
    store.withColumn("media_type", kinds).write.parquet(f"{scratch}/movie_store.parquet")
    rows = spark.read.parquet(f"{scratch}/movie_store.parquet").select(*schemas.STORE_COLUMNS)
    table = jobs.store_to_warehouse(spark, scratch)
    assert table.exceptAll(rows).count() == 0 and rows.exceptAll(table).count() == 0


def test_credits_jobs_read_only_their_member_fields(spark, data_root):
    for job in (jobs.credits_latest, jobs.directors_per_movie, jobs.dual_role_people, jobs.credits_changes):
        assert "credit_id" not in _plan(job(spark, f"{data_root}/sf0.01"))


def test_merged_schema_read_fills_missing_columns(spark, store, scratch):
    old = store.where("ingest_date < '2024-01-01'").drop("crew", "genre_ids")
    old.write.partitionBy("ingest_date").parquet(f"{scratch}/s")
    store.where("ingest_date >= '2024-01-01'").write.mode("append").partitionBy("ingest_date").parquet(f"{scratch}/s")
    got = read_merged_store(spark, f"{scratch}/s")
    expected = store.withColumn("crew", F.when(F.col("ingest_date") >= "2024-01-01", F.col("crew"))).withColumn(
        "genre_ids", F.when(F.col("ingest_date") >= "2024-01-01", F.col("genre_ids"))
    )
    assert got.columns == schemas.STORE_COLUMNS
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_pair_list_reads_only_the_cast_name(spark, data_root):
    path = f"{data_root}/sf0.01/movie_store.parquet"
    df = pairs.actor_movie_pairs(spark.read.schema(schemas.STORE).parquet(path))
    plan = _plan(df)
    read_schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert "original_name" in read_schema
    assert "known_for_department" not in read_schema
    assert "overview" not in read_schema
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan


def test_listings_collapse_copies_before_shuffling(spark, data_root):
    pages = spark.read.schema(schemas.PAGE).parquet(f"{data_root}/sf0.01/feed_pages.parquet")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(listings.feed_listings(pages))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Copies are reduced map-side, then one shuffle by page and one by run.
    assert "partial_min_by" in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_credit_reductions_aggregate_partially(spark, data_root):
    creds = spark.read.schema(schemas.CREDITS).parquet(f"{data_root}/sf0.01/movie_credits.parquet")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(credits.credits_latest(creds))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "mode=Partial" in plan.replace("partial_", "mode=Partial") or "partial_max_by" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_table_helpers(spark, store, scratch):
    db = unique_name("wh")
    name = warehouse.create_or_load(spark, store, db, "movies", scratch)
    assert warehouse.table_exists(spark, db, "movies")
    assert not warehouse.table_exists(spark, db, "nothing")
    one = warehouse.scan_table(spark, name, ["id", "title"], F.col("id") == store.first().id)
    assert one.columns == ["id", "title"] and one.count() >= 1
