import random
import re
from collections import Counter

import pytest

from reelcat.llm.spelling_variants import spelling_variants


def is_near(a, b):
    """Whether one inserted, deleted or replaced character turns one word into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def forms(texts):
    """The expected rows by comparing all words with each other."""
    found = Counter(run for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    counts = {word: n for word, n in found.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in counts if is_near(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(word, form[word], root(word), n, len(near[word]), counts.get(form[word])) for word, n in counts.items()}


@pytest.fixture(scope="module")
def texts():
    """Made-up words with one to three changed characters, the later ones rarer."""
    chance, words = random.Random(7), []
    letters = "etaonzqéÉß×"
    for _ in range(60):
        word = "".join(chance.choices(letters, k=chance.randint(4, 9)))
        for times in (64, 30, 12, 5, 3):
            words += [word] * chance.choice([times, times, 3])
            at, kind = chance.randrange(len(word)), chance.random()
            word = word[:at] + (chance.choice(letters) if kind < 0.7 else "") + word[at + (kind > 0.3) :]
    words += [w for w in ("aaaaa", "aaaaaa", "aaaaaaa", "abcde", "abced", "abcdE", "LETTER", "letter", "Latter") for _ in range(4)]
    chance.shuffle(words)
    return [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)] + [None, "", "12 !", "one-more_word", "rareword", "x" * 100_000]


def test_equals_comparing_all_words(spark, documents_of, texts):
    table = documents_of(texts, word=["own"] * len(texts), n=[1] * len(texts), letters=["own"] * len(texts))
    rows = spelling_variants(table).collect()
    expected = forms(texts)
    assert {tuple(row) for row in rows} == expected and len(rows) == len(expected)
    ways = {word: form for word, form, *_ in expected}
    assert any(ways.get(ways.get(form)) for form in ways.values() if form), "no way of three steps in the test"


def test_no_words(documents_of):
    assert spelling_variants(documents_of([None, "", "a b"])).count() == 0
    assert spelling_variants(documents_of(["a"]).limit(0)).count() == 0
