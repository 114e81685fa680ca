import random
import re
from collections import Counter

import numpy as np
import pytest

from reelcat.llm import collocations as operator
from reelcat.llm import phrase_trie
from reelcat.llm.collocations import SCORE, collocations, phrase_counts


def counts(rows):
    """Counts of the words and phrases of all documents, by language, in plain Python."""
    found = Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                found.update((lang or "und", tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    return found


def best(rows, least, most):
    found, result = counts(rows), {}
    for (lang, words), a in found.items():
        if len(words) == 1 or a < least:
            continue
        if any(o == lang and len(longer) == 3 and len(words) == 2 and n >= least and words in (longer[:2], longer[1:]) and 100 * n >= 50 * a
               for (o, longer), n in found.items()):
            continue
        cuts = [(1_000_000 * a * a // (found[lang, words[:k]] * found[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        result.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), found[lang, words[:k]], found[lang, words[k:]]))
    totals = Counter()
    for (lang, words), n in found.items():
        totals[lang] += n * (len(words) == 1)
    return {(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
            for lang, items in result.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(items)[:most], 1)}


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(11)
    words = ["new", "York", "ÉTÉ", "of", "the", "The", "a", "b", "naïve", "中文", "x\x00"]
    marks = [" ", " ", " ", " ", "  ", "\t", ", ", ". ", "\n", "\x0b", "!", " ", " \r\n"]
    rows = [("".join(w + chance.choice(marks) for w in chance.choices(words, range(11, 0, -1), k=chance.randint(0, 60))), chance.choice(["en", "en", "de", None]))
            for _ in range(300)]
    return [*rows, (None, "en"), ("", "fr"), (" ,. ", "fr"), *[("same words here again", "it")] * 12]


def table(spark, rows):
    return spark.createDataFrame([(*row, "own", 1) for row in rows], "text string, lang string, phrase string, n int")


@pytest.mark.parametrize("most", [2000, 7])
def test_equals_plain_python(spark, texts, most):
    found = collocations(table(spark, texts), best=most).collect()
    assert len(found) == len({(r.lang, r.rank) for r in found})
    assert {tuple(r) for r in found} == best(texts, 10, most)


def test_full_tries_lose_nothing(texts, monkeypatch):
    """With tiny limits every container bursts and subtrees leave the trie again and again."""
    for name, value in {"BURST": 3, "MOST_WORDS": 12}.items():
        monkeypatch.setattr(phrase_trie, name, value)
    trie, runs, expected = phrase_trie.PhraseTrie(), [], Counter()
    chance = random.Random(2)
    for _ in range(60):
        words = [None, *(f"w{chance.choice(['', chr(1)])}{chance.randrange(8)}" for _ in range(6))]
        codes = np.array(chance.choices(range(7), k=30))
        owners = np.repeat(np.arange(3), 10)
        trie.add(codes, words, owners)
        row = [words[c] for c in codes]
        for size in (1, 2, 3):
            expected.update(" ".join(row[i : i + size]) for i in range(31 - size) if None not in row[i : i + size] and owners[i] == owners[i + size - 1])
        if len(trie) > 60:
            runs.extend(trie.spill())
    runs.extend(trie.finish())
    found = Counter()
    for run in runs:
        rows = run.to_pylist()
        assert [r["phrase"] for r in rows] == sorted(r["phrase"] for r in rows)
        for row in rows:
            found[row["phrase"]] += row["n"]
    assert len(runs) > 5 and found == expected


def test_runs_are_merged_in_small_steps(spark, texts, monkeypatch):
    """Tries and merges that hold a few phrases at once count as plain Python does."""
    for name, value in {"FULL": 40, "CHUNK": 5}.items():
        monkeypatch.setattr(operator, name, value)
    rows = [(text, lang) for text, lang in texts if lang in ("en", "it")][:80]
    found = operator.phrase_counts(table(spark, rows).repartition(3)).where("phrase != ''").collect()
    assert {(r.lang, r.phrase): r.n for r in found} == {(lang, " ".join(words)): n for (lang, words), n in counts(rows).items()}
    assert len(found) == len({(r.lang, r.phrase) for r in found})


def test_exact_beyond_64_bits(spark):
    row = spark.sql("select 3000000000L a, 4000000000L l, 5000000000L r").selectExpr(SCORE).first()
    assert row[0] == 1_000_000 * 3_000_000_000**2 // (4_000_000_000 * 5_000_000_000)


def test_no_phrases(spark):
    assert collocations(table(spark, [(None, None), ("", "en")])).count() == 0
    assert phrase_counts(table(spark, [("a", "en")]).limit(0)).count() == 0
