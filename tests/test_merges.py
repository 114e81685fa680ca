"""Dimensions loaded in parts, the repaired graph, and lookups in the word index."""

import pytest
from pyspark.sql import functions as F

from reelcat import schemas
from reelcat.operators import graph, listings, search
from reelcat.plans import dimensions


def _same(left, right):
    assert sorted(map(repr, left.collect())) == sorted(map(repr, right.collect()))


@pytest.mark.parametrize("name", ["people", "history"])
def test_loading_in_parts_equals_loading_at_once(spark, data_root, scratch, name):
    """Every second day first, then the rest, then some of it again."""
    if name == "people":
        rows, merge = spark.read.schema(schemas.CREDITS).parquet(f"{data_root}/sf0.01/movie_credits.parquet"), dimensions.merge_people
    else:
        pages = spark.read.schema(schemas.PAGE).parquet(f"{data_root}/sf0.01/feed_pages.parquet")
        rows, merge = listings.listings(pages), dimensions.merge_title_history
    odd_day = F.dayofyear("run_date") % 2 == 1
    whole = merge(spark, f"{scratch}/whole", rows)
    for part in (odd_day, ~odd_day, F.dayofyear("run_date") % 5 == 0):
        parts = merge(spark, f"{scratch}/parts", rows.where(part))
    _same(whole, parts)
    if name == "history":
        assert parts.where("current").groupBy("id").count().where("count > 1").isEmpty()


def _repaired(nodes, edges):
    survivors = graph.node_survivors(nodes)
    moved = graph.moved_edges(edges, survivors)
    return graph.surviving_nodes(nodes, survivors), graph.distinct_edges(moved.where("not dangling")), moved.where("dangling")


def test_repair_of_a_small_graph(spark):
    nodes = spark.createDataFrame(
        [(1, "Actor", "Ann"), (2, "Actor", "Ann"), (3, "Actor", "ann"), (4, "Movie", "Ann"), (5, "Movie", "Up"), (6, "Movie", "Up")],
        "node_id long, label string, key string").withColumn("loaded_at", F.lit("2024-01-01").cast("timestamp"))
    edges = spark.createDataFrame(
        [(10, 2, 6), (11, 1, 5), (12, 1, 4), (13, 3, 5), (14, 4, 5), (15, 1, 99), (16, 5, 1)],
        "edge_id long, src_node long, dst_node long").select("*", F.lit("ACTED_IN").alias("relationship"), F.lit("2024-01-01").cast("timestamp").alias("loaded_at"))
    kept, joined, dangling = _repaired(nodes, edges)
    assert sorted(r.node_id for r in kept.collect()) == [1, 3, 4, 5]
    assert sorted((r.edge_id, r.src_node, r.dst_node) for r in joined.collect()) == [(10, 1, 5), (12, 1, 4), (13, 3, 5)]
    assert sorted((r.edge_id, r.src_node, r.dst_node) for r in dangling.collect()) == [(14, 4, 5), (15, 1, 99), (16, 5, 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nothing_is_left_to_repair(spark, data_root, folder):
    nodes, edges = (spark.read.parquet(f"{data_root}/{folder}/graph_{name}.parquet") for name in ("nodes", "edges"))
    kept, joined, _ = _repaired(nodes, edges)
    kept, joined = kept.checkpoint(), joined.checkpoint()
    assert graph.integrity_findings(kept, joined).isEmpty()
    again = _repaired(kept, joined)
    _same(again[0], kept)
    _same(again[1], joined.select(again[1].columns))
    assert again[2].isEmpty()
    before = graph.loaded_edge_keys(nodes.where("label = 'Actor' or label = 'Movie'"), edges).select("src", "dst").distinct()
    _same(before, graph.loaded_edge_keys(kept, joined).select("src", "dst"))


def test_lookup_reads_one_part_of_the_index(spark, scratch):
    movies = spark.createDataFrame(
        [(1, "Été in Paris", "été, ÉTÉ! été"), (2, "ETE", None), (3, None, "Straße 12-B"), (4, "", "One summer: ete.")], "id long, title string, overview string")
    index = search.write_search_index(spark, movies, scratch)
    assert {(r.term, r.id, r.in_title, r.in_overview, r.movies) for r in index.where("id < 4").collect()} == {
        ("été", 1, 1, 3, 1), ("in", 1, 1, 0, 1), ("paris", 1, 1, 0, 1), ("ete", 2, 1, 0, 2), ("strasse", 3, 0, 1, 1), ("12", 3, 0, 1, 1), ("b", 3, 0, 1, 1)}
    assert [r.id for r in search.look_up(spark, scratch, "Ete").collect()] == [2, 4]
    plan = search.look_up(spark, scratch, "été")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(term,été)" in plan
