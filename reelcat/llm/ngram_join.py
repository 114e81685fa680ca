"""Join of documents that share most of their word n-grams, by MinHash banding.

Two documents are linked if the Jaccard similarity of their sets of
``SIZE``-word n-grams is at least ``THRESHOLD``. Words are runs of characters
other than white space. A text of fewer words is one n-gram, so it links to equal texts
only; null texts and texts without words link to nothing.

Steps:

1. Documents with the same words in the same order form one class. All later steps work on classes.
2. Each class gets MinHash bands. Numbers of bands and rows follow from the threshold and the wanted recall.
3. Classes that share a band meet in a bucket. Of buckets with the same members only one is used.
4. All pairs of a bucket are compared on their full n-gram sets inside a task, by matrix products. A pair is
   counted only in the first bucket it shares. Pairs never become rows: a task returns the number of links of
   each member and one edge to the first member it is connected with. Large buckets are cut into tiles, and
   each pair of tiles is a unit of work of bounded size.
5. Connected classes form groups.

The work on a bucket of different texts that are all alike grows with the square
of their number, as the number of links does; exact copies cost nothing.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat.llm.arrow_text import SPACED, Tokens, as_array, mix, pieces, split, window_hashes, windows, word_hashes
from reelcat.llm.components import connected_groups
from reelcat.llm.key_sketch import sketch_of, split_by_sketch
from reelcat.session import fresh_dir, read_table

SIZE = 5
THRESHOLD = 0.8
# Share of pairs right at the threshold that meet in a bucket; pairs above it meet more surely still
RECALL = 0.9999
TILE_MEMBERS = 1000
TILE_NGRAMS = 2_000_000
COLUMNS = 4096


def choose_bands(threshold: float, recall: float) -> tuple[int, int]:
    """Fewest rows per band, and the bands they need, so that pairs at the threshold meet with probability
    ``recall`` and pairs of half that similarity with at most a quarter."""
    for rows in range(1, 65):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if 1 - (1 - (threshold / 2) ** rows) ** bands <= 0.25:
            break
    return bands, rows


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of 64-bit hashes per text; they wrap around."""
    totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return totals[ends[1:]] - totals[ends[:-1]]


def word_digests(tokens: Tokens) -> pa.Array:
    """128 bits that stand for the words of each text and their order; null without words."""
    hashes, ends = word_hashes(tokens.words)[tokens.codes], tokens.ends()
    place = (np.arange(len(tokens.codes)) - np.repeat(ends[:-1], tokens.counts)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    both = np.stack([_sums(mix(hashes + place), ends), _sums(mix(hashes ^ mix(place + np.uint64(1))), ends)], axis=1)
    return pa.array([d.tobytes() if n else None for d, n in zip(both, tokens.counts, strict=True)], pa.binary())


def min_hash_bands(tokens: Tokens, size: int, bands: int, rows: int) -> tuple[list, np.ndarray]:
    """Band hashes of each text, none for texts of fewer than ``size`` words, and its number of n-grams."""
    starts = windows(tokens, size)
    hashes = window_hashes(tokens, size, starts)
    n_grams = np.maximum(tokens.counts - size + 1, 0)
    full = np.flatnonzero(n_grams)
    if not len(full):
        return [[]] * len(tokens.counts), n_grams
    first = np.concatenate([[0], np.cumsum(n_grams[full])[:-1]])
    out = np.zeros((len(full), bands), np.uint64)
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    for band in range(bands):
        key = np.full(len(full), band, np.uint64)
        for factor in factors[band * rows : (band + 1) * rows]:
            key = mix(key * np.uint64(31) + np.minimum.reduceat(hashes * factor, first))
        out[:, band] = key
    found: list = [[]] * len(tokens.counts)
    for row, keys in zip(full.tolist(), out.view(np.int64), strict=True):
        found[row] = keys
    return found, n_grams


def digest_of(text: str | Column) -> Column:
    """The digest of the words of each text."""

    @F.arrow_udf("binary")
    def digest(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        parts = [word_digests(split(as_array(piece["text"]), SPACED)) for piece in pieces([batch], "text")]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return digest(text)


def _signatures(documents: DataFrame, document_id: str, text: str, size: int, bands: int, rows: int) -> DataFrame:
    schema = T.StructType([T.StructField("id", documents.schema[document_id].dataType),
                           *T.StructType.fromDDL("digest binary, bands array<long>, n_grams long").fields])

    def sign(batches):
        for piece in pieces(batches, "text"):
            tokens = split(as_array(piece["text"]), SPACED)
            found, n_grams = min_hash_bands(tokens, size, bands, rows)
            yield pa.RecordBatch.from_arrays([piece["id"], word_digests(tokens), pa.array(found, pa.list_(pa.int64())), pa.array(n_grams)],
                                             names=schema.names)

    return documents.select(F.col(document_id).alias("id"), F.col(text).alias("text")).mapInArrow(sign, schema)


def _n_gram_sets(documents: DataFrame, size: int) -> DataFrame:
    """The distinct n-grams, as hashes, of texts with at least ``size`` words."""

    def sets(batches):
        for piece in pieces(batches, "text"):
            tokens = split(as_array(piece["text"]), SPACED)
            hashes = window_hashes(tokens, size, windows(tokens, size)).view(np.int64)
            ends = np.concatenate([[0], np.cumsum(np.maximum(tokens.counts - size + 1, 0))]).tolist()
            found = [np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([word_digests(tokens), pa.array(found, pa.list_(pa.int64()))], names=["digest", "n_grams"])

    return documents.mapInArrow(sets, "digest binary, n_grams array<long>")


def _runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The rows of each key, from batches in order of the key."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy(zero_copy_only=False)
        starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, stop in zip(starts[:-1], starts[1:], strict=True):
            part = batch.slice(start, stop - start)
            if waiting and waiting[-1][key][0] != part[key][0]:
                yield pa.concat_batches(waiting)
                waiting = []
            if stop > start:
                waiting.append(part)
    if waiting:
        yield pa.concat_batches(waiting)


def shared_n_grams(sets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of some sets, and the sizes of all their intersections."""
    sizes = np.diff(sets.offsets.to_numpy())
    rows = np.repeat(np.arange(len(sets)), sizes)
    codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
    common = np.bincount(codes) > 1
    number = np.cumsum(common) - 1
    use = common[codes]
    rows, codes = rows[use], number[codes[use]]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(codes, kind="stable")
    rows, codes = rows[order], codes[order]
    for start in range(0, int(codes[-1]) + 1 if len(codes) else 0, COLUMNS):
        a, b = np.searchsorted(codes, [start, start + COLUMNS])
        has = np.zeros((len(sets), int(codes[b - 1]) - start + 1), np.float32)
        has[rows[a:b], codes[a:b] - start] = 1
        shared += has @ has.T
    return sizes, shared


def _links(threshold: float):
    """Compares the members of each bucket or pair of tiles."""

    def compare(batches):
        for group in _runs(batches, "unit"):
            sizes, shared = shared_n_grams(pa.array(group["sets"]))
            linked = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-6
            np.fill_diagonal(linked, False)
            tile, place = group["tile"].to_numpy(), group["band"][0].as_py()
            if tile.min() != tile.max():
                linked &= tile[:, None] != tile[None, :]
            if place and linked.any():  # pairs that share an earlier band are counted there
                keys = np.stack(group["bands"].to_numpy(zero_copy_only=False))
                for band in range(place):
                    linked &= keys[:, band][:, None] != keys[:, band][None, :]
            some = np.flatnonzero(linked.any(axis=1))
            if not len(some):
                continue
            linked = linked[np.ix_(some, some)]
            root = np.arange(len(some))
            while True:
                nearest = np.minimum(root, np.where(linked, root[None, :], len(some)).min(axis=1))
                nearest = nearest[nearest]
                if (nearest == root).all():
                    break
                root = nearest
            digests, copies = group["digest"].take(pa.array(some)), group["copies"].to_numpy()[some]
            yield pa.RecordBatch.from_arrays([digests, pa.array(linked @ copies), digests.take(pa.array(root))], names=["digest", "n_links", "root"])

    return compare


def similar_documents(documents: DataFrame, document_id: str = "doc_id", text: str = "text", size: int = SIZE, threshold: float = THRESHOLD,
                      recall: float = RECALL, tile_members: int = TILE_MEMBERS) -> DataFrame:
    """Per document: its ``id``, the ``digest`` of its words, its ``group`` and its ``n_links``.

    ``n_links`` counts the other documents it is linked to, exact copies among them. ``group`` has the smallest id
    (``id``) among documents that are linked directly or through others, the ``digest`` of that document, and how
    many documents have both (``n_first``, more than 1 only if rows repeat).
    """
    spark = documents.sparkSession
    folder = fresh_dir(spark, "ngram-join")
    _signatures(documents, document_id, text, size, *choose_bands(threshold, recall)).write.parquet(f"{folder}/documents")
    signed = spark.read.parquet(f"{folder}/documents")
    (signed.where("digest is not null").groupBy("digest")
     .agg(F.count("*").alias("copies"), F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("n_grams").alias("n_grams"))
     .write.parquet(f"{folder}/classes"))
    classes = spark.read.parquet(f"{folder}/classes")

    in_bucket = classes.select("digest", "n_grams", F.posexplode("bands").alias("band", "bucket"))
    members = [F.bit_xor(F.xxhash64("digest", F.lit(seed))).alias(f"members_{seed}") for seed in (1, 2)]
    buckets = in_bucket.groupBy("band", "bucket").agg(F.count("*").alias("n"), F.sum("n_grams").alias("n_grams"), *members).where("n > 1")
    buckets = (buckets.groupBy("n", "members_1", "members_2").agg(F.min(F.struct("band", "bucket", "n_grams")).alias("b"))
               .select("b.band", "b.bucket", F.ceil(F.greatest(F.col("n") / tile_members, F.col("b.n_grams") / TILE_NGRAMS)).cast("int").alias("tiles")))
    buckets.write.parquet(f"{folder}/buckets")
    used = (classes.select("digest", "copies", "bands", F.posexplode("bands").alias("band", "bucket"))
            .join(spark.read.parquet(f"{folder}/buckets"), ["band", "bucket"]))

    wanted = used.select("digest").distinct().join(classes.select("digest", "id"), "digest").select(F.col("id").alias("wanted_id")).distinct()
    wanted.write.parquet(f"{folder}/wanted")  # as a table its size is known, so texts are only shuffled if it is large
    wanted = spark.read.parquet(f"{folder}/wanted")
    texts, _ = split_by_sketch(documents.select(F.col(document_id).alias("id"), F.col(text).alias("text")), "id", sketch_of(wanted, "wanted_id"))
    texts = texts.join(wanted, F.col("id").eqNullSafe(F.col("wanted_id")), "left_semi")
    sets = _n_gram_sets(texts.select("text"), size).dropDuplicates(["digest"]).withColumnRenamed("n_grams", "sets")

    tile = F.pmod(F.xxhash64("digest"), F.col("tiles"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    units = (used.withColumn("tile", tile.cast("int")).withColumn("other", other)
             .withColumn("unit", F.xxhash64("band", "bucket", F.least("tile", "other"), F.greatest("tile", "other")))
             .select("unit", "digest", "copies", "bands", "band", "tile").join(sets, "digest")
             .repartition("unit").sortWithinPartitions("unit"))
    units.mapInArrow(_links(threshold), "digest binary, n_links long, root binary").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    groups = connected_groups(links.select(F.col("digest").alias("a"), F.col("root").alias("b")), f"{folder}/groups")
    n_links = links.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
    (classes.select("digest", "id", "copies").join(groups.withColumnRenamed("node", "digest"), "digest", "left").join(n_links, "digest", "left")
     .withColumn("root", F.coalesce("root", "digest")).write.parquet(f"{folder}/grouped"))
    grouped = spark.read.parquet(f"{folder}/grouped")
    same_id = signed.groupBy("digest", "id").agg(F.count("*").alias("n_first"))
    first = grouped.groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "digest")).alias("first"))
    first = first.select("root", F.col("first.id").alias("id"), F.col("first.digest").alias("digest"))
    first = first.join(same_id.withColumnRenamed("id", "same"), "digest").where(F.col("id").eqNullSafe(F.col("same")))
    found = (grouped.where("copies > 1 or n_links is not null").join(first.select("root", F.struct("id", "digest", "n_first").alias("group")), "root")
             .select("digest", "group", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    own = F.struct("id", "digest", F.lit(1).cast("long").alias("n_first"))
    return signed.select("id", "digest").join(found, "digest", "left").select(
        "id", "digest", F.coalesce("group", own).alias("group"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each_group(documents: DataFrame, document_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents without those that are linked to a kept one, in the same columns.

    Of each group the document with the smallest id stays. Documents without words stay.
    """
    spark, path = documents.sparkSession, fresh_dir(documents.sparkSession, "document-groups")
    similar_documents(documents, document_id, text, **options).where("n_links > 0").write.parquet(f"{path}/linked")
    linked = spark.read.parquet(f"{path}/linked")
    linked.select(F.col("digest").alias("own_digest"), "group").dropDuplicates(["own_digest"]).write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")
    # Most documents are linked to none; their texts need not be shuffled
    maybe, alone = split_by_sketch(documents, document_id, sketch_of(linked, "id"))
    marked = maybe.select(F.struct("*").alias("document"), digest_of(text).alias("own")).join(groups, F.col("own") == F.col("own_digest"), "left")
    first = F.col(f"document.{document_id}").eqNullSafe(F.col("group.id")) & (F.col("own") == F.col("group.digest"))
    kept = marked.where(F.col("group").isNull() | (first & (F.col("group.n_first") == 1)))
    if groups.where("group.n_first > 1").head(1):
        kept = kept.unionByName(marked.where(first & (F.col("group.n_first") > 1)).dropDuplicates(["own"]))
    return kept.select("document.*").unionByName(alone)


def near_duplicate_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with its class of near-duplicates and its number of links."""
    found = similar_documents(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("group.id").alias("class_id"), "n_links")
