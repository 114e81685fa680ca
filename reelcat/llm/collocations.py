"""Finding phrases whose words occur together far more often than alone.

Words are runs of other characters than spaces and tabs, in lower case as far as
A-Z goes; phrases do not run across punctuation marks or line breaks. Every phrase
of up to three words is counted, in each language apart: tasks count in a trie
over words that writes sorted runs when it is full. The runs are dealt out by the
first two words of their phrases and merged from their beginnings, so that memory
depends on the number of runs and not on that of phrases.

A phrase is rated at its weakest cut into two parts: how often it occurs, squared,
against how often its parts do, in millionths. One that mostly occurs within a
longer phrase is left out.

Null and empty texts hold no phrases, a null language counts as ``und``, repeated
documents count each time, and equal scores are ordered by count, then by phrase.
Only the text and language columns are read, so others may have any name.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcat.llm.arrow_text import SPACED, as_array, pieces, split
from reelcat.llm.phrase_trie import LONGEST, MOST_WORDS, PhraseTrie
from reelcat.llm.word_blocks import packed, unpacked
from reelcat.session import fresh_dir, read_table

BREAKS = ".,;:!?\n\x0b\x0c\r"
PHRASE_PARTS = SPACED.copy()
PHRASE_PARTS[list(BREAKS.encode())] = 2
# Phrases that a task holds at once, about 100 MB of memory, and those of one chunk of a run
FULL = 1 << 20
CHUNK = 1 << 14
CHUNKS = pa.schema({"part": pa.int32(), "lang": pa.string(), "first": pa.string(), "size": pa.int64(), "phrases": pa.binary(), "counts": pa.binary()})
# Phrases are dealt out in a few more parts than Spark has shuffle partitions, to even them out
PARTS_PER_PARTITION = 4
# How often a phrase ``a`` and its parts ``l`` and ``r`` occur together, in millionths; products of counts pass 64 bits
SCORE = """(cast(cast(a as decimal(18, 0)) * cast(a as decimal(18, 0)) as decimal(32, 0)) * 1000000)
           div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))"""
# The best phrases of a language are first found in so many parts of its phrases
SHARES = 64


def phrase_counts(documents: DataFrame, least: int = 1, text: str = "text", language: str = "lang") -> DataFrame:
    """The count ``n`` of every ``phrase`` of each ``lang`` that occurs ``least`` times or more.

    Rows with an empty phrase add up to the number of all words of the language.
    """
    parts = PARTS_PER_PARTITION * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches):
        tries: dict[str, PhraseTrie] = {}
        for piece in pieces(batches, "text", 4 << 20):
            for lang in pc.unique(piece["lang"]).to_pylist():
                tokens = split(as_array(piece.filter(pc.equal(piece["lang"], lang))["text"]), PHRASE_PARTS, lower=True)
                words = [None if word[0] in BREAKS else word for word in tokens.words.to_pylist()]
                trie = tries.setdefault(lang, PhraseTrie())
                trie.add(tokens.codes, words, tokens.rows())
                while sum(map(len, tries.values())) > FULL or len(trie.ids) > MOST_WORDS:
                    fullest = lang if len(trie.ids) > MOST_WORDS else max(tries, key=lambda name: len(tries[name]))
                    yield from chunks(tries[fullest].spill(), fullest)
        for lang, trie in tries.items():
            yield from chunks(trie.finish(), lang)

    def chunks(runs, lang):
        """Packs each part of a run in chunks that are sorted as the run is."""
        for run in runs:
            part = (run["prefix"].to_numpy() % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            phrases, counts = run["phrase"].take(pa.array(order)).to_pylist(), run["n"].to_numpy()[order]
            ends, rows = np.searchsorted(part[order], np.arange(parts + 1)).tolist(), []
            for number, (start, stop) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
                for at in range(start, stop, CHUNK):
                    joined = "\n".join(phrases[at : min(at + CHUNK, stop)]).encode()
                    rows.append({"part": number, "lang": lang, "first": phrases[at], "size": len(joined),
                                 "phrases": pa.compress(joined, codec="zstd", asbytes=True), "counts": packed(counts[at : min(at + CHUNK, stop)])})
            yield pa.RecordBatch.from_pylist(rows, CHUNKS)

    def merge(batches):
        """Adds up the chunks of a part in the order of their first phrases; what comes before the next chunk is complete."""
        held, place = [], None
        for batch in batches:
            for row in batch.to_pylist():
                if place not in (None, (row["part"], row["lang"])):
                    yield from complete(held, place[1], None)
                place = row["part"], row["lang"]
                if sum(map(len, held)) > FULL:
                    yield from complete(held, row["lang"], row["first"])
                joined = pa.decompress(row["phrases"], decompressed_size=row["size"], codec="zstd", asbytes=True).decode()
                held.append(pa.table({"phrase": joined.split("\n"), "n": unpacked(row["counts"])}))
        if held:
            yield from complete(held, place[1], None)

    def complete(held, lang, before):
        """Takes out of the held counts those of phrases ``before`` a phrase, or all, and returns the frequent ones."""
        added = pa.concat_tables(held).group_by("phrase", use_threads=False).aggregate([("n", "sum")])
        early = pa.array(np.ones(len(added), bool)) if before is None else pc.less(added["phrase"], before)
        held[:] = [] if before is None else [added.filter(pc.invert(early)).rename_columns(["phrase", "n"])]
        done = added.filter(early)
        words = pc.sum(done.filter(pc.invert(pc.match_substring(done["phrase"], " ")))["n_sum"]).as_py() or 0
        frequent = done.filter(pc.greater_equal(done["n_sum"], least))
        size = len(frequent) + 1
        table = pa.table({"lang": pa.array([lang] * size, pa.string()), "phrase": [*frequent["phrase"].to_pylist(), ""], "n": [*frequent["n_sum"].to_pylist(), words]})
        yield from table.to_batches()

    narrow = documents.select(F.col(text).alias("text"), F.coalesce(F.col(language), F.lit("und")).alias("lang"))
    runs = narrow.mapInArrow(count, "part int, lang string, first string, size long, phrases binary, counts binary")
    return runs.repartition("part").sortWithinPartitions("part", "lang", "first").mapInArrow(merge, "lang string, phrase string, n long")


def collocations(documents: DataFrame, least: int = 10, best: int = 2000, within: int = 50, text: str = "text", language: str = "lang") -> DataFrame:
    """The ``best`` phrases of two or three words of each ``lang``, by ``rank``, that occur ``least`` times or more.

    ``a``, ``l`` and ``r`` count the phrase and its parts at the weakest cut, and ``n`` all words of the language.
    A phrase is left out if a longer one holds it in at least ``within`` percent of its occurrences.
    """
    spark = documents.sparkSession
    path = fresh_dir(spark, "phrases")
    phrase_counts(documents, least, text, language).write.parquet(path)
    counted = spark.read.parquet(path)
    frequent = counted.where("phrase != ''").withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
    totals = counted.where("phrase = ''").groupBy("lang").agg(F.sum("n").alias("n"))

    phrases = frequent.where("size > 1").withColumnRenamed("n", "a")
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, F.lit(LONGEST)), " ").alias("rest"))
    part = frequent.select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    rated = (cuts.join(part.withColumnsRenamed({"part": "first", "times": "l"}), ["lang", "first"])
             .join(part.withColumnsRenamed({"part": "rest", "times": "r"}), ["lang", "rest"]))
    weakest = (rated.select("lang", "phrase", "a", F.struct(F.expr(SCORE).alias("score"), "k", "l", "r").alias("cut"))
               .groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut")))

    held = (phrases.where("size > 2").select("lang", "a", F.explode(F.array_distinct(F.array(*(F.array_join(F.slice("words", i, 2), " ") for i in (1, 2))))).alias("phrase"))
            .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    free = (weakest.join(held, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < within * F.col("a"), F.lit(True)))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))).orderBy(*order)
    leading = free.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= best)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best collocations of each language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
