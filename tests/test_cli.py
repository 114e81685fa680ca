"""The command-line runner runs a job and writes its result."""

from reelcat import schemas
from reelcat.__main__ import available_jobs, main


def test_cli_lists_every_job():
    names = available_jobs()
    assert {"actor_movie_pairs", "ingest_run", "daily_end_to_end", "ingest_stream"} <= set(names)
    assert not any(n.startswith("_") for n in names)


def test_cli_writes_the_result(spark, data_root, scratch):
    out = main(["actor_movie_pairs", f"{data_root}/sf0.001", f"{scratch}/pairs"])
    written = spark.read.parquet(out)
    assert written.columns == [f.name for f in schemas.PAIRS.fields]
    assert written.count() > 0
