"""Grouping the spellings of a word: which words are a character away from a more common one.

The letters of a word, without their order, are a vector, and two words that differ
by one inserted, deleted or replaced character differ by one or two letters in it.
Letters are dealt to a few parts. Such words agree in all parts but one or two, so
each word gets a signature for every choice of these: the letters of all other
parts, and how many the chosen ones hold. One changed character also leaves the
first or the last half of a word as it is, so each signature comes with either.
Words that share one are joined and then compared character by character.

Null and empty texts hold no words, repeated documents count each time, and of
equally common spellings the first in code-point order counts. Only the text column
is read, so others may have any name.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat.session import shared_dir

WORD = "[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The letters of European languages, most common ones first, are dealt out in turn; a last part has all other characters
COMMON = "entiahrosulcdgbmpfvwkyzxqj"
PARTS = [COMMON[i::3] for i in range(3)]


def word_counts(documents: DataFrame, text: str = "text", shortest: int = 5, least: int = 3) -> DataFrame:
    """The distinct ``word``s of the texts, with A-Z in lower case, that occur ``n`` times."""
    runs = F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit(WORD), F.lit(0))
    return (documents.select(F.explode(runs).alias("word")).where(F.length("word") >= shortest)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by exactly one inserted, deleted or replaced character, in both directions.

    Each ``word`` comes with ``near``, the other one, and its ``near_n``.
    """
    letters = F.array_join(F.array_sort(F.split("word", "")), "")
    others = "".join(PARTS)
    parts = [F.regexp_replace("letters", f"[^{part}]" if part else f"[{others}]", "") for part in [*PARTS, ""]]
    columns = [f"p{i}" for i in range(len(parts))]
    split = words.withColumn("letters", letters).select("word", "n", *(part.alias(name) for name, part in zip(columns, parts, strict=True)))

    def signatures(change: int) -> Column:
        """All signatures; with a ``change`` of 1, those of a word with a letter more in one part or moved to it from another."""
        found = []
        for side in ("left", "right"):
            half = F.call_function(side, "word", F.expr("cast(length(word) div 2 as int)"))
            half_of_shorter = half if change else F.call_function(side, "word", F.expr("cast((length(word) - 1) div 2 as int)"))
            for first, second in combinations(columns, 2):
                rest = [c for c in columns if c not in (first, second)]
                found.append(F.xxhash64(F.lit(f"{side} {first} {second}"), half, *rest, F.length(first) + change, F.length(second) - change))
            for only in columns:
                rest = [c for c in columns if c != only]
                found.append(F.xxhash64(F.lit(f"{side} {only} more"), half_of_shorter, *rest, F.length(only) + change))
                found.append(F.xxhash64(F.lit(f"{side} {only}"), half, *rest, F.length(only)))
        return F.explode(F.array(*found)).alias("signature")

    near = split.select(signatures(1), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = split.select(signatures(0), "word", "n").join(near, "signature").where(F.levenshtein("word", "near", 1) == 1).drop("signature")
    turned = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.unionByName(turned).distinct().select("word", "near", "near_n")


def spelling_variants(documents: DataFrame, text: str = "text", shortest: int = 5, least: int = 3) -> DataFrame:
    """Each word of the texts with the ``form`` it is a variant of: the most common near word, if that is twice as common or more.

    ``root`` is the last word on the way from form to form, ``n_near`` the number of near words.
    """
    shared_dir(documents.sparkSession)
    words = word_counts(documents, text, shortest, least).checkpoint()
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    common = -F.col("best.order") >= 2 * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.order")).alias("form_n")).checkpoint()

    # Each round doubles the way that is known; counts double on it as well, so it has less than 64 steps
    roots = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    for _ in range(6):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
