"""Properties: results do not depend on partitioning; date typing agrees with Python."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelcat import schemas
from reelcat.functions.dates import day_text_to_date
from reelcat.operators import ingest, listings, pairs
from tests import golden


@pytest.mark.parametrize("partitions", [1, 7, 64])
def test_results_do_not_depend_on_partitioning(spark, data_root, partitions):
    base = f"{data_root}/sf0.01"
    pages = spark.read.schema(schemas.PAGE).parquet(f"{base}/feed_pages.parquet")
    store = spark.read.schema(schemas.STORE).parquet(f"{base}/movie_store.parquet")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    reference = (listings.feed_listings(pages).collect(), pairs.actor_movie_pairs(store).collect())
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = (
            listings.feed_listings(pages.repartition(partitions)).collect(),
            pairs.actor_movie_pairs(store.repartition(partitions)).collect(),
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    for a, b in zip(reference, got):
        assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def _python_day(text):
    if text is None or len(text) != 10 or text[4] != "-" or text[7] != "-":
        return None
    if not (text[:4] + text[5:7] + text[8:]).isdigit() or not text.isascii():
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d").date()
    except ValueError:
        return None


day_like = st.one_of(
    st.tuples(st.integers(1, 9999), st.integers(0, 19), st.integers(0, 39)).map(
        lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}"
    ),
    st.text(alphabet="123456789- T:Z", max_size=12),
    st.none(),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(day_like, min_size=1, max_size=200))
def test_day_typing_agrees_with_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(day_text_to_date(F.col("t")).alias("d")).collect()]
    expected = [_python_day(t) for t in texts]
    assert got == expected


def test_strict_ingest_fails_without_credits(spark):
    pages, store = golden.golden_pages(spark), golden.golden_store(spark)
    no_credits = spark.createDataFrame([], schemas.CREDITS)
    lenient = ingest.ingest_run(pages, no_credits, store, golden.FEED, golden.DAY)
    assert lenient.where("cast IS NOT NULL").count() == 0 and lenient.count() == 4
    with pytest.raises(Exception, match="no credits landed"):
        ingest.ingest_run(pages, no_credits, store, golden.FEED, golden.DAY, strict=True).collect()


def test_title_udf_runs_where_workers_cannot_import_the_package(tmp_path):
    import os
    import subprocess
    import sys
    from pathlib import Path

    repo = str(Path(__file__).resolve().parents[1])
    script = (
        "import sys\n"
        f"sys.path.insert(0, {repo!r})\n"
        "from pyspark.sql import SparkSession\n"
        "from reelcat.functions.text import normalized_title\n"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "df = spark.createDataFrame([('  The  LAST\\nLighthouse ',)], 't string')\n"
        "print('RESULT', df.select(normalized_title(df.t).alias('n')).first().n)\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300
    )
    assert "RESULT the last lighthouse" in out.stdout, out.stderr[-2000:]
