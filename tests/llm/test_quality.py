import random
import re

import pytest

from reelcat.llm.importance_sampling import keep_sampled, kth_largest, resample
from reelcat.llm.quality_rules import judge_documents, keep_good

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up texts: prose from a few words, and the same with marks after each word
WORDS = ["the", "river", "runs", "over", "old", "stones", "and", "a", "bird", "sings", "while", "it", "drinks", "from", "cold", "water"]


def prose(chance, n):
    return " ".join(chance.choices(WORDS, k=n))


def junk(chance, n):
    return " ".join(w + chance.choice(["$$$", "%%%", "&&&"]) for w in chance.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def corpus(spark, documents_of):
    chance = random.Random(4)
    texts = [junk(chance, 80) if i % 5 == 0 else prose(chance, 80) for i in range(300)]
    labels = [(i, int(i % 5 > 0), 0) for i in range(0, 300, 2)] + [(None, 1, 0), (3, None, None)]
    return documents_of(texts, kept=[7] * 300, key=["own"] * 300), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def by_hand(text):
    words, lines = WORD.findall(text or ""), (text or "").split("\n")
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
    n_dup = sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), n_dup, len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_counts_equal_plain_python(spark, documents_of, corpus):
    chance = random.Random(9)
    texts = ["".join(chance.choices(["a", "b", "é", "😀", " ", "\n", "\t", "#", "|", "\xa0"], k=chance.randint(0, 90))) for _ in range(400)]
    texts += [None, "", "\n\n \n \n", "one two", "x " * 3000, "long line\n" * 40]
    rows = judge_documents(documents_of(texts), corpus[1]).select("document.doc_id", "features.*").collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == by_hand(texts[r.doc_id])
        assert not (r.base_failed and r.kept)
    assert len(rows) == len(texts)


@pytest.mark.parametrize("keep", [keep_good, keep_sampled])
def test_keeps_prose_and_drops_junk(corpus, keep):
    documents, labels = corpus
    kept = keep(documents, labels)
    assert kept.columns == documents.columns
    ids = {r.doc_id for r in kept.collect()}
    clean = {i for i in range(300) if i % 5}
    assert len(ids & clean) >= 0.98 * len(clean)
    assert len(ids - clean) <= 3


def test_drops_long_texts_with_a_few_insults(spark, documents_of):
    chance = random.Random(6)
    # Made-up insults, 2% of the words of every fifth text; half of the texts have labels
    texts = [" ".join(chance.choice(["idiot", "scum", "moron"]) if i % 5 == 0 and chance.random() < 0.02 else w for w in prose(chance, 500).split())
             for i in range(600)]
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(0, 600, 2)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in keep_sampled(documents_of(texts), labels).collect()}
    held_out = set(range(1, 600, 2))
    clean = {i for i in held_out if i % 5}
    assert len(kept & clean) >= 0.97 * len(clean)
    assert len(kept & held_out - clean) <= 0.05 * len(held_out - clean)


def test_sample_of_a_given_size_is_repeatable(corpus):
    documents, labels = corpus
    draw = lambda: {r.document.doc_id for r in resample(documents, labels, size=100).where("kept").collect()}
    first = draw()
    assert len(first) == 100
    assert first == draw()


def test_kth_largest(spark):
    chance = random.Random(2)
    values = [chance.gauss(0, 1) ** 9 for _ in range(2000)] + [0.5] * 500 + [0.5 + 1e-16, 0.5 + 2e-16]
    table = spark.createDataFrame([(v,) for v in values], "value double")
    for k in (1, 7, 400, 900, 2501, 2502, 9999):
        assert kth_largest(table, "value", k) == sorted(values, reverse=True)[min(k, len(values)) - 1]


def test_without_rows_or_labels(corpus):
    documents, labels = corpus
    assert keep_good(documents.limit(0), labels).count() == 0
    assert keep_sampled(documents.limit(0), labels).count() == 0
    assert judge_documents(documents, labels.limit(0)).count() == 300
