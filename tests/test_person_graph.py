"""Erasure and crew merges on small cases worked out by hand. All names and credits are made up for the test."""

from datetime import date, datetime

from reelcat import schemas
from reelcat.operators import crew_graph, erasure

CREDITS = "id long, cast array<struct<id:long,original_name:string>>, crew array<struct<id:long,original_name:string>>"


def _store(spark, rows):
    """Stored rows of (id, title, cast names, crew (job, name) pairs)."""
    filled = [
        {"id": i, "title": title, "cast": cast and [(None, name) for name in cast], "crew": crew,
         "created_at": datetime(2024, 1, 1), "ingest_date": date(2024, 1, 1)}
        for i, title, cast, crew in rows
    ]
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.STORE_COLUMNS) for r in filled], schemas.STORE)


def test_erasure_spares_namesakes(spark):
    landed = spark.createDataFrame([(1, [(7, "Ana Roe"), (8, "Bo")], None), (2, [(9, "Ana Roe")], []), (4, None, [(7, "A. Roe")]), (5, [], None)], CREDITS)
    store = _store(spark, [
        (1, "One", ["Ana Roe", "Bo", None], None),
        (2, "Two", ["Ana Roe"], None),  # credits name another person of that name
        (3, "Three", ["Ana Roe"], [("Writer", "A. Roe"), ("Writer", "Bo")]),  # no credits landed
        (4, "Four", None, [("Writer", "A. Roe")]),
        (5, "Five", ["A. Roe"], None),  # credits landed empty
    ])
    names = erasure.names_of(landed, 7)
    assert names == ["A. Roe", "Ana Roe"]
    left = erasure.without_person(store, landed, 7, names)
    got = {r.id: (r.cast and [m.original_name for m in r.cast], r.crew and [m.original_name for m in r.crew], r.removed) for r in left.collect()}
    assert got == {1: (["Bo", None], None, 1), 2: (["Ana Roe"], None, 0), 3: (None, ["Bo"], 2), 4: (None, None, 1), 5: (None, None, 1)}
    assert erasure.without_person(left.drop("removed"), landed, 7, names).where("removed > 0").isEmpty()


def test_erasure_leaves_no_bare_nodes(spark):
    before = _store(spark, [(1, "One", ["Ana", "Bo"], None), (2, "Two", ["Ana"], None)])
    after = _store(spark, [(1, "One", ["Bo"], None), (2, "Two", None, None)])
    nodes = spark.createDataFrame([(1, "Actor", "Ana"), (2, "Actor", "Bo"), (3, "Movie", "One"), (4, "Movie", "Two"), (5, "Movie", "Alone")],
                                  "node_id long, label string, key string")
    edges = spark.createDataFrame([(1, 1, 3, "ACTED_IN"), (2, 2, 3, "ACTED_IN"), (3, 1, 4, "ACTED_IN")],
                                  "edge_id long, src_node long, dst_node long, relationship string")
    left_nodes, left_edges = erasure.graph_without(nodes, edges, before, after, ["Ana"])
    assert {r.node_id for r in left_nodes.collect()} == {2, 3, 5}
    assert {r.edge_id for r in left_edges.collect()} == {2}


def test_crew_merge_adds_only_what_is_missing(spark):
    crew = spark.createDataFrame([("Ana", "One", "Director"), ("Ana", "One", "Writer"), ("Ana", "One", "Screenplay"), ("Bo", "One", "Driver")],
                                 "person string, title string, job string")
    nodes = spark.createDataFrame([(1, "Actor", "Ana")], "node_id long, label string, key string")
    edges = spark.createDataFrame([], "edge_id long, src_node long, dst_node long, relationship string")
    got = {tuple(r) for r in crew_graph.missing_crew_elements(crew, nodes, edges).collect()}
    assert got == {("Movie", "One", None, None), ("DIRECTED", None, "Ana", "One"), ("WROTE", None, "Ana", "One")}
    nodes = nodes.union(spark.createDataFrame([(2, "Movie", "One")], nodes.schema))
    edges = spark.createDataFrame([(1, 1, 2, "DIRECTED"), (2, 1, 2, "WROTE")], edges.schema)
    assert crew_graph.missing_crew_elements(crew, nodes, edges).isEmpty()
