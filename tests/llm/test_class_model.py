import math
import random
from collections import Counter

import numpy as np
import pytest

from pyspark.sql import functions as F

from reelcat.llm.class_model import SMOOTHING, exchange_classes, score_documents, word_classes

# Made-up texts: nouns and verbs in turn
NOUNS, VERBS = ["cat", "dog", "bird", "fish"], ["runs", "eats", "sleeps", "sings"]


def test_scores(spark, documents_of):
    chance = random.Random(3)
    texts = [" ".join(w for _ in range(chance.randint(5, 30)) for w in (chance.choice(NOUNS), chance.choice(VERBS))) for _ in range(200)]
    texts += [None, "", "Unseen words HERE", "CAT runs"]
    held_out = [int(i % 10 == 0) for i in range(len(texts))]
    table = documents_of(texts, held=held_out, score=["own"] * len(texts)).selectExpr("*", "held = 1 as held_out")
    rows = score_documents(table, "held_out", head_words=8, n_classes=2).collect()
    train = Counter(w for t, h in zip(texts, held_out, strict=True) if not h for w in [*(t or "").lower().split(), None])
    total, kinds = sum(train.values()), len(train)
    assert len(rows) == len(texts)
    for r in rows:
        words = [*(texts[r.id] or "").lower().split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in train for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((train[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words))
    unseen = [r for r in rows if r.held_out and r.id < 200]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 0.2 * sum(r.n_tokens for r in unseen)


def test_exchange_finds_planted_classes():
    matrix = np.zeros((10, 10))
    matrix[:4, 4:8] = matrix[4:8, :4] = 50
    classes = exchange_classes(matrix, 2)
    assert len(set(classes[:4])) == len(set(classes[4:8])) == 1
    assert classes[0] != classes[4]


def _made_up_texts(chance, n, nouns, verbs):
    return [" ".join(w for _ in range(chance.randint(5, 30)) for w in (chance.choice(nouns), chance.choice(verbs))) for _ in range(n)]


def _followers(sequences, kinds):
    """Smoothed probabilities of what follows what; None stands before the first and after the last."""
    pairs = Counter((a, b) for s in sequences for a, b in zip([None, *s], [*s, None], strict=True))
    first, second = Counter(), Counter()
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    overall = {b: (second[b] + 0.5) / (sum(second.values()) + 0.5 * len(kinds)) for b in kinds}
    return lambda s: sum(math.log10((pairs[a, b] + SMOOTHING * overall[b]) / (first[a] + SMOOTHING)) for a, b in zip([None, *s], [*s, None], strict=True))


def test_all_words_get_classes_and_scores_equal_brute_force(spark, documents_of):
    chance = random.Random(8)
    nouns, verbs = [f"noun{i}" for i in range(20)], [f"verb{i}" for i in range(20)]
    texts = _made_up_texts(chance, 300, nouns, verbs)
    texts = [f"{t} once{i}" if i % 5 == 0 else t for i, t in enumerate(texts)] + [texts[0], texts[0], None, "noun1 \u00e9t\u00e9 verb1", "x" * 50_000]
    held = [i % 10 == 3 or i >= 303 for i in range(len(texts))]
    table = documents_of(texts, held=[int(h) for h in held]).withColumn("held_out", F.col("held") == 1)
    parts = table.withColumn("training", ~F.col("held_out"))
    counts = table.where("not held_out").select(F.explode(F.split("text", " ")).alias("word")).withColumn("n", F.lit(1))
    classes = {r.word: r for r in word_classes(parts, counts, head_words=10, n_classes=2).collect()}
    training = [(t or "").split() for t, h in zip(texts, held, strict=True) if not h]
    n = Counter(w for t in training for w in t)
    assert {w: r.n for w, r in classes.items() if r.n} == n
    assert len({classes[w]["class"] for w in nouns}) == len({classes[w]["class"] for w in verbs}) == 1
    assert classes["noun1"]["class"] != classes["verb1"]["class"]
    assert all(r["class"] == 2 for r in classes.values() if r.n < 2)

    sizes = Counter()
    for word, count in n.items():
        sizes[classes[word]["class"]] += count
    steps = _followers([[classes[w]["class"] for w in t] for t in training], [0, 1, 2, None])
    spelling = _followers([w.encode() for w in n if n[w] == 1], [*range(256), None])
    for r in score_documents(table, "held_out", head_words=10, n_classes=2).collect():
        words = (texts[r.id] or "").split()
        inside = sum(math.log10(n[w] / sizes[classes[w]["class"]]) if n[w] > 1 else spelling(w.encode()) for w in words)
        assert r.score == pytest.approx(steps([classes[w]["class"] for w in words]) + inside), texts[r.id]


def test_random_letters_score_below_text(spark, documents_of):
    chance = random.Random(2)
    texts = _made_up_texts(chance, 200, NOUNS + ["nightingale"], VERBS)
    texts += [" ".join("".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(20)) for _ in range(5)]
    table = documents_of(texts).withColumn("held_out", F.col("doc_id") >= 190)
    found = {r.id: r.score / r.n_tokens for r in score_documents(table, "held_out").where("held_out").collect()}
    assert max(found[i] for i in range(200, 205)) < min(found[i] for i in range(190, 200)) - 2


def test_empty_tables(spark, documents_of):
    table = documents_of(["a"]).withColumn("held_out", F.lit(True))
    assert score_documents(table.limit(0), "held_out").count() == 0
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in score_documents(table, "held_out").collect()] == [(2, 0, 0)]
