"""Streaming jobs across several arrivals and a restart from the checkpoint."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelcat import schemas
from reelcat.operators.credits import credits_latest
from reelcat.operators.ingest import ingest_backfill
from reelcat.streaming import credits_upsert, landing_counts
from reelcat.streaming.ingest_stream import IngestStream


@pytest.fixture(scope="module")
def tables(spark, data_root):
    base = f"{data_root}/sf0.01"
    return {
        "pages": spark.read.schema(schemas.PAGE).parquet(f"{base}/feed_pages.parquet"),
        "credits": spark.read.schema(schemas.CREDITS).parquet(f"{base}/movie_credits.parquet"),
        "store_path": f"{base}/movie_store.parquet",
    }


def _land_in_chunks(df, folder, chunks, descending=False, shuffled=False):
    """Write rows to a landing folder as ``chunks`` files in landed_at order; returns writers."""
    order = F.col("landed_at").desc() if descending else F.col("landed_at")
    order = F.xxhash64("landed_at", "feed") if shuffled else order
    ranked = df.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy(order)))

    def land(i):
        ranked.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.mode("append").parquet(folder)

    return [lambda i=i: land(i) for i in range(1, chunks + 1)]


def _await(queries):
    for q in queries:
        q.awaitTermination()
        assert q.exception() is None


@pytest.mark.parametrize("order", [{}, {"descending": True}, {"shuffled": True}], ids=["oldest", "newest", "shuffled"])
def test_ingest_stream_equals_backfill_across_restart(spark, tables, scratch, order):
    pages_dir, credits_dir, work = f"{scratch}/pages", f"{scratch}/credits", f"{scratch}/work"
    page_chunks = _land_in_chunks(tables["pages"], pages_dir, 4, **order)
    credit_chunks = _land_in_chunks(tables["credits"], credits_dir, 4, **order)
    for land in page_chunks[:2] + credit_chunks[:2]:
        land()

    def job():
        return IngestStream(spark, pages_dir, credits_dir, (tables["store_path"],), work, max_files=1)

    _await(job().start({"availableNow": True}))
    for land in page_chunks[2:] + credit_chunks[2:]:
        land()
    restarted = job()
    restarted.run_available_now()
    restarted.close_all()
    got = restarted.appended()
    store = spark.read.schema(schemas.STORE).parquet(tables["store_path"])
    expected = ingest_backfill(tables["pages"], tables["credits"], store)
    assert got.count() == got.select("id").distinct().count()
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0


def test_landing_counts_survive_restart_in_any_order(spark, tables, scratch):
    landing, out, ckpt = f"{scratch}/pages", f"{scratch}/deltas", f"{scratch}/ckpt"
    chunks = _land_in_chunks(tables["pages"], landing, 3, descending=True)
    chunks[0]()
    _await([landing_counts.start_landing_counts(spark, landing, out, ckpt, {"availableNow": True}, 1)])
    for land in chunks[1:]:
        land()
    _await([landing_counts.start_landing_counts(spark, landing, out, ckpt, {"availableNow": True}, 1)])
    got = landing_counts.landing_counts_table(spark, out)
    expected = landing_counts.hourly_counts(tables["pages"])
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_credits_upsert_keeps_newest_in_any_order(spark, tables, scratch):
    landing, out, ckpt = f"{scratch}/credits", f"{scratch}/log", f"{scratch}/ckpt"
    chunks = _land_in_chunks(tables["credits"], landing, 3, descending=True)
    chunks[0]()
    _await([credits_upsert.start_credits_upsert(spark, landing, out, ckpt, {"availableNow": True}, 1)])
    for land in chunks[1:]:
        land()
    _await([credits_upsert.start_credits_upsert(spark, landing, out, ckpt, {"availableNow": True}, 1)])
    got = credits_upsert.current_credits(spark, out)
    expected = credits_latest(tables["credits"])
    key = ["id", "landed_at", "cast_size", "crew_size"]
    assert sorted(map(tuple, got.select(key).collect())) == sorted(map(tuple, expected.select(key).collect()))
