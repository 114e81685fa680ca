"""Pairs of members that share contexts, on made-up casts."""

import numpy as np
import pyarrow as pa

from reelcat.operators import graph, similarity


def test_coactor_pairs_are_not_shuffled(spark):
    edges = spark.createDataFrame([("b", "T"), ("a", "T"), ("a", "T"), ("é", "T"), ("a", "U"), ("b", "U"), ("c", None)], "src string, dst string")
    found = graph.coactor_pairs(edges)
    assert sorted(map(tuple, found.collect())) == [("a", "b", 2), ("a", "é", 1), ("b", "é", 1)]
    assert "hashpartitioning(actor_a" not in found._jdf.queryExecution().executedPlan().toString()


def test_only_the_best_similar_movies_are_shuffled(spark):
    # Made-up movies that all share one actor; equal overlaps go by id
    store = spark.sql("SELECT id, array(named_struct('original_name', 'x')) AS cast FROM range(40)")
    found = similarity.similar_by_cast(store)
    assert [tuple(r) for r in found.where("id = 3").orderBy("rank").collect()] == [(3, i + 1, other, 1.0) for i, other in enumerate([0, 1, 2, 4, 5])]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "other_id" not in "".join(line for line in plan.splitlines() if "hashpartitioning" in line)
