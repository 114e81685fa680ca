import random
import re

import pytest

from reelcat.llm.decontamination import find_contamination, remove_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_hand(text, items, window):
    """Every occurrence of every window, found by comparing slices."""
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        parts = words(item_text)
        size = min(window, len(parts))
        passages = {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if parts else set()
        for i in range(len(own) - size + 1 if passages else 0):
            if tuple(own[i : i + size]) in passages:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("block_words", [300_000, 25])
def test_equals_comparison_of_all_windows(spark, documents_of, block_words):
    chance = random.Random(7)
    make = lambda low, high: " ".join(chance.choice(["a", "B", "c", "é", "d1"]) for _ in range(chance.randint(low, high)))
    items = [(i, make(1, 14)) for i in range(8)] + [(90, None), (91, ""), (3, "x y z"), (92, "...")]
    texts = [make(0, 60) for _ in range(60)] + [None, "", "...", make(3000, 3000), "X, y\nZ!"]
    result = find_contamination(documents_of(texts), spark.createDataFrame(items, "item_id long, text string"), window=5, block_words=block_words)
    for row in result.collect():
        hit = {w for s in row.spans for w in range(s.first, s.last)}
        assert (row.n_words, len(hit), row["items"]) == by_hand(texts[row.doc_id], items, 5)


def test_cuts_passages_and_drops_covered_documents(spark, documents_of):
    items = spark.createDataFrame([(1, "one two three four five")], "item_id long, text string")
    clean = "nothing of this is known"
    texts = [f"{clean}. One two, three four FIVE. {clean}", "one two three four five", clean, None, "", clean]
    table = documents_of(texts, spans=[1] * 6, items=["x"] * 6)
    result = remove_contamination(table, items, window=5)
    assert result.columns == table.columns
    assert {r.doc_id: r.text for r in result.collect()} == {0: f"{clean}.\n{clean}", 2: clean, 3: None, 4: "", 5: clean}


def test_empty_tables(spark, documents_of):
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(documents_of(["a b"]), items).first().spans == []
    assert find_contamination(documents_of(["a b"]).limit(0), items).count() == 0
