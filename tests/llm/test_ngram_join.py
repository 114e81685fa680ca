import random

import pytest
from pyspark.sql import functions as F

from reelcat.llm import components
from reelcat.llm.components import connected_groups
from reelcat.llm.key_sketch import sketch_of, split_by_sketch
from reelcat.llm.ngram_join import choose_bands, keep_one_of_each_group, similar_documents
from reelcat.session import fresh_dir


def near_copies(chance):
    """Made-up texts: three families of near copies, one of exact copies, and texts on their own."""
    word = lambda: "".join(chance.choices("abcdefgh", k=6))
    texts = []
    for size, edits, copies in ((200, 12, 40), (90, 3, 25), (60, 1, 12)):
        base = [word() for _ in range(size)]
        for _ in range(copies):
            text = list(base)
            for _ in range(chance.randint(0, edits)):
                text[chance.randrange(size)] = word()
            texts.append(" ".join(text))
    texts += [" ".join(word() for _ in range(50))] * 6 + [" ".join(word() for _ in range(chance.randint(1, 80))) for _ in range(40)]
    texts += ["two words", "two  words", "two words more", None, None, "", " \n", "many words " * 5000]
    chance.shuffle(texts)
    return texts


def by_hand(texts):
    words = [(t or "").split() for t in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set() for w in words]
    links = {i: {j for j in range(len(texts)) if j != i and sets[i] and sets[j] and 10 * len(sets[i] & sets[j]) >= 8 * len(sets[i] | sets[j])}
             for i in range(len(texts))}
    group = {i: i for i in links}
    changed = True
    while changed:
        changed = False
        for i, own in links.items():
            least = min([group[i], *(group[j] for j in own)])
            changed |= least != group[i]
            group[i] = least
    return {i: (group[i], len(links[i])) for i in links}


@pytest.mark.parametrize("tile_members", [1000, 7])
def test_equals_comparison_of_all_pairs(spark, documents_of, tile_members):
    texts = near_copies(random.Random(11))
    table = documents_of(texts, digest=[1] * len(texts), bands=["x"] * len(texts))
    rows = similar_documents(table, recall=1 - 1e-9, tile_members=tile_members).collect()
    assert {r.id: (r.group.id, r.n_links) for r in rows} == by_hand(texts)
    assert len(rows) == len(texts)


def test_keeps_one_document_of_each_group(spark, documents_of):
    texts = near_copies(random.Random(12))
    table = documents_of(texts, group=[1] * len(texts), own=["x"] * len(texts))
    repeated = table.union(table.where("doc_id % 3 = 0")).union(spark.sql("select null, 'no id but words in this text', 1L, 'x'"))
    kept = keep_one_of_each_group(repeated, recall=1 - 1e-9)
    assert kept.columns == table.columns
    expected = [i for i, (group, _) in by_hand(texts).items() if group == i]
    expected += [i for i in expected if i % 3 == 0 and not (texts[i] or "").strip()]
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(None) == 1
    assert sorted(i for i in ids if i is not None) == sorted(expected)


def test_texts_without_links_are_not_shuffled(spark, documents_of):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(setting, -1)  # as if the groups were many
    try:
        plan = keep_one_of_each_group(documents_of(near_copies(random.Random(13))))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(setting)
    last_branch = plan.rpartition("\n   +- ")[2]
    assert "SortMergeJoin" in plan
    assert "SortMergeJoin" not in last_branch


def test_sketch_keeps_every_row_with_a_partner(spark):
    rows = spark.sql("SELECT nullif(id, 0) AS id, 'x' AS row FROM range(20000)")
    keys = rows.where("id % 7 = 0 OR id IS NULL").withColumnRenamed("id", "key")
    maybe, alone = split_by_sketch(rows, "id", sketch_of(keys, "key"))
    assert maybe.columns == alone.columns == rows.columns
    assert maybe.count() + alone.count() == 20000
    assert not alone.where("id % 7 = 0 OR id IS NULL").count()
    assert maybe.count() < 1.01 * keys.count()


def test_bands_reach_the_recall():
    for threshold in (0.5, 0.8, 0.9):
        bands, rows = choose_bands(threshold, 0.999)
        assert 1 - (1 - threshold**rows) ** bands >= 0.999


def test_connected_groups(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 101), (7, 7)]
    found = connected_groups(spark.createDataFrame(chain, "a long, b long"), fresh_dir(spark, "groups"))
    assert {r.node: r.root for r in found.collect()} == {i: 0 for i in range(41)} | {100: 100, 101: 100, 103: 100}


def test_plans_of_rounds_stay_small(spark, monkeypatch):
    plans, turned = [], components._turned

    def noted(*args, **options):
        result = turned(*args, **options)
        plans.append(result._jdf.queryExecution().executedPlan().toString())
        return result

    monkeypatch.setattr(components, "_turned", noted)
    connected_groups(spark.createDataFrame([(1, 2), (2, 3)], "a long, b long"), fresh_dir(spark, "groups"))
    assert plans
    assert max(plan.count("FileScan") for plan in plans) <= 3


def test_empty_table(documents_of):
    table = documents_of(["a b"]).limit(0)
    assert similar_documents(table).agg(F.count("*")).first()[0] == 0
    assert keep_one_of_each_group(table).count() == 0
