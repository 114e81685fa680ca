"""Response bodies as text: worked cases of the parsing rules, and the ingest of them as a stream."""

import datetime as dt

from pyspark.sql import functions as F

from reelcat import schemas
from reelcat.plans import jobs
from reelcat.sources.responses import response_credits, response_pages, unusable_responses
from reelcat.streaming.ingest_stream import ResponseIngestStream

DAY, STAMP = dt.date(2024, 5, 1), dt.datetime(2024, 5, 1, 3)


def _responses(spark, *bodies, endpoint="trending", page=1):
    return spark.createDataFrame([(i, endpoint, "us", DAY, page, STAMP, body) for i, body in enumerate(bodies)], schemas.RAW_RESPONSE)


def test_fields_are_null_by_themselves(spark):
    """Made-up bodies with missing, mistyped and unknown fields."""
    body = (
        ' {"results": [{"id": 7, "vote_count": "12", "popularity": 3, "title": "\\u00c9t\\u00e9", "shelf": {"a": 1}},\n'
        '{"id": "8", "title": 9, "vote_average": 7.25, "genre_ids": [1, "2", 3], "adult": 0}, 5], "page": 1.5, "total_pages": null}\n'
    )
    page = response_pages(_responses(spark, body)).first()
    first, second, third = page.results
    assert (first.id, first.vote_count, first.popularity, first.title, first.overview) == (7, None, 3.0, "Été", None)
    assert (second.id, second.title, second.vote_average, second.genre_ids, second.adult) == (None, None, 7.25, [1, None, 3], None)
    assert (third.id, page.page, page.total_pages, page.success, page._corrupt_record) == (None, None, None, None, None)
    assert (page.feed, page.run_date, page.request_page, page.landed_at) == ("us", DAY, 1, STAMP)


def test_only_one_complete_object_is_parsed(spark):
    """Made-up bodies that are cut off, doubled, followed by other text or no object."""
    bad = ["", " ", '{"page": 1', '{"page": 1} x', '{"page": 1}{"page": 2}', '{"page": 1}]', '{"page": 1}}', '[{"page": 1}]', "<html></html>", "1", "null"]
    rows = response_pages(_responses(spark, *bad, '\n{"page": 1}\t')).collect()
    assert [row._corrupt_record for row in rows] == [*bad, None]
    assert [row.page for row in rows] == [None] * len(bad) + [1]
    assert response_credits(_responses(spark, *bad, '{"id": 1}', endpoint="credits")).count() == 1


def test_unusable_responses_have_a_reason(spark):
    refused = '{"success": false, "status_code": 34}'
    rows = (
        unusable_responses(_responses(spark, "{", refused, "{}"))
        .unionByName(unusable_responses(_responses(spark, "{}", page=None)))
        .unionByName(unusable_responses(_responses(spark, "{}", endpoint="people")))
    )
    assert [(r.reason, r.body) for r in rows.collect()] == [
        ("unparsed", "{"), ("refused", refused), ("no_request_page", "{}"), ("unknown_endpoint", "{}")]


def test_stream_equals_batch_across_a_restart(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    landed = spark.read.schema(schemas.RAW_RESPONSE).parquet(f"{tables}/raw_responses.parquet").withColumn("part", F.pmod(F.xxhash64("response_id"), F.lit(2)))

    def run():
        job = ResponseIngestStream(spark, f"{scratch}/landing", f"{scratch}/landing", (f"{tables}/movie_store.parquet",), f"{scratch}/work")
        for query in job.start({"availableNow": True}):
            query.awaitTermination()
        return job

    for part in (1, 0):
        landed.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        job = run()
    job.close_all()
    job.close_all()
    key = ["id", "ingest_date", "title", "cast", "vote_count"]
    assert sorted(map(repr, job.appended().select(key).collect())) == sorted(map(repr, jobs.ingest_raw_responses(spark, tables).select(key).collect()))
