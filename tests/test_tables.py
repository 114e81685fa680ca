"""Versioned tables: upserts replace matched keys, insert new ones and are repeatable."""

from reelcat.sources import tables


def test_upsert_twice_gives_the_same_table(spark, scratch):
    base = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0)], "id long, title string, pop double")
    updates = spark.createDataFrame([(2, "b", 5.0), (3, "c", 3.0)], "id long, title string, pop double")
    path = f"{scratch}/dim"
    tables.write_version(base, path, 1)
    once = sorted(map(tuple, tables.upsert(spark, path, updates, ["id"]).collect()))
    twice = sorted(map(tuple, tables.upsert(spark, path, updates, ["id"]).collect()))
    assert once == twice == [(1, "a", 1.0), (2, "b", 5.0), (3, "c", 3.0)]
    assert tables.latest_version(spark, path) == 3


def test_missing_table_reads_as_none(spark, scratch):
    assert tables.read_current(spark, f"{scratch}/nothing") is None
    assert tables.latest_version(spark, f"{scratch}/nothing") == 0
