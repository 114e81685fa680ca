"""Graph algorithms and cast similarity against brute-force Python versions."""

import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelcat import schemas
from reelcat.operators import graph, pairs, similarity
from reelcat.plans import dimensions, jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def store(request, spark, data_root):
    path = f"{data_root}/{request.param}/movie_store.parquet"
    if not os.path.exists(path):
        pytest.skip(f"no {request.param} tables")
    return spark.read.schema(schemas.STORE).parquet(path)


@pytest.fixture(scope="module")
def edges(store):
    return graph.acted_in_edges(pairs.actor_movie_pairs(store)).cache()


@pytest.fixture(scope="module")
def edge_list(edges):
    return [(r.src, r.dst) for r in edges.collect()]


def _adjacency(edge_list):
    adj = defaultdict(set)
    for a, m in edge_list:
        adj["A:" + a].add("M:" + m)
        adj["M:" + m].add("A:" + a)
    return adj


def _groups(links, vertices):
    """The smallest vertex connected to each one, by repeated relabelling in plain Python."""
    root = {v: v for v in vertices}
    changed = True
    while changed:
        changed = False
        for u, v in links:
            low = min(root[u], root[v])
            changed |= root[u] != low or root[v] != low
            root[u] = root[v] = low
    return root


def test_components_merged_in_parts_equal_those_found_at_once(spark, scratch):
    rng = random.Random(5)
    vertices = [f"{kind}:{i}" for kind in "AM" for i in range(60)]
    links = [(f"A:{rng.randrange(60)}", f"M:{rng.randrange(60)}") for _ in range(70)] + [("A:1", "M:1")] * 2
    for order in (1, -1):
        parts, seen, before = [links[:40], links[40:]][::order], [], {}
        for i, part in enumerate(parts):
            # The first part brings half of the vertices and those of its links, the second all that are left
            names = {v for link in part for v in link} | set(vertices[: 60 * (i + 1)])
            table = dimensions.merge_components(
                spark, f"{scratch}/{order}", spark.createDataFrame([(v,) for v in sorted(names)], "vertex string"),
                spark.createDataFrame(part, "u string, v string"),
            )
            seen += part
            got = {r.vertex: (r.component_before, r.component) for r in table.collect()}
            now = _groups(seen, set(before) | names)
            assert got == {v: (before.get(v), root) for v, root in now.items()}
            before = now


def test_component_updates_equal_a_search_of_the_merged_graph(spark, data_root):
    tables = f"{data_root}/sf0.001"
    nodes = spark.read.parquet(f"{tables}/graph_nodes.parquet")
    loaded = [tuple(r) for r in graph.graph_links(nodes, spark.read.parquet(f"{tables}/graph_edges.parquet")).collect()]
    names = {r[0] for r in nodes.select(graph.vertex_name(F.col("label"), F.col("key"))).collect()}
    built = graph.acted_in_edges(pairs.actor_movie_pairs(spark.read.schema(schemas.STORE).parquet(f"{tables}/movie_store.parquet")))
    added = [("A:" + r.src, "M:" + r.dst) for r in built.collect()]
    before, after = _groups(loaded, names), _groups(loaded + added, names | {v for link in added for v in link})
    sizes = Counter(after.values())
    got = {r.vertex: (r.component_before, r.component, r.size) for r in jobs.graph_component_updates(spark, tables).collect()}
    assert got == {v: (before.get(v), root, sizes[root]) for v, root in after.items()}


def _cast_sets(store):
    sets = defaultdict(set)
    for r in store.select("id", "cast").collect():
        for m in r.cast or []:
            if m.original_name is not None:
                sets[r.id].add(m.original_name)
    return {k: v for k, v in sets.items() if v}


def test_similar_by_cast_matches_brute_force(store):
    sets = _cast_sets(store)
    expected = {}
    for a in sets:
        scored = []
        for b in sets:
            if a != b:
                j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
                if j > 0:
                    scored.append((-j, b))
        expected[a] = [(b, -nj) for nj, b in sorted(scored)[:5]]
    got = defaultdict(list)
    for r in similarity.similar_by_cast(store).orderBy("id", "rank").collect():
        got[r.id].append((r.other_id, r.jaccard))
    assert set(got) == {k for k, v in expected.items() if v}
    for k, v in got.items():
        assert [b for b, _ in v] == [b for b, _ in expected[k]]
        assert all(abs(x - y) < 1e-12 for (_, x), (_, y) in zip(v, expected[k]))


def test_similar_approx_recall_and_precision(store):
    sets = _cast_sets(store)
    truth = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        truth[(a, b)] = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    got = {(r.id_a, r.id_b): r.jaccard for r in similarity.similar_pairs_approx(store).collect()}
    strong = {p for p, j in truth.items() if j >= 0.6}
    assert all(truth[p] >= 0.3 and abs(truth[p] - j) < 1e-12 for p, j in got.items())
    if strong:
        assert len(strong & set(got)) >= 0.95 * len(strong)
