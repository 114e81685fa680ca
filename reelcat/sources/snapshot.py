"""JSON Lines snapshots of the store, with dates as Extended-JSON ``$date`` wrappers.

Export writes one JSON object per stored row, null fields included, and both
dates wrapped as ``{"$date": <epoch ms>}``. Publishing parses snapshot text
with an explicit schema (never inferred: wrapped and bare dates in one column
would infer as text), quarantines lines that are empty or cut off, and decodes
every date form back to a UTC timestamp.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat import schemas
from reelcat.functions.dates import decode_ejson_date, encode_ejson_date
from reelcat.functions.json_values import is_complete_object
from reelcat.functions.nested import empty_to_null

DATE_COLUMNS = ("created_at", "release_date")

# The movie document as text-level JSON: dates kept as raw JSON text for decoding.
SNAPSHOT_DOCUMENT = T.StructType(
    [
        T.StructField(f.name, T.StringType()) if f.name in DATE_COLUMNS else f
        for f in schemas.MOVIE.fields
    ]
    + [T.StructField("_corrupt_record", T.StringType())]
)
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}


def encode_snapshot(store: DataFrame) -> DataFrame:
    """Store rows as snapshot documents: every movie column, dates wrapped."""
    return store.select(
        *[
            encode_ejson_date(F.col(c)).alias(c) if c in DATE_COLUMNS else F.col(c)
            for c in schemas.MOVIE_COLUMNS
        ]
    )


def export_snapshot(store: DataFrame, path: str, replace: bool = False) -> None:
    """Write the store as a JSON Lines snapshot folder.

    An existing folder is replaced only when the caller asks for it with
    ``replace``; otherwise the write fails rather than remove anything.
    """
    (
        encode_snapshot(store)
        .write.mode("overwrite" if replace else "errorifexists")
        .option("ignoreNullFields", "false")
        .option("compression", "none")
        .json(path)
    )


def parse_snapshot_text(lines: DataFrame, text: str = "line") -> DataFrame:
    """Parse a text column of snapshot lines into documents plus a ``bad_line`` flag.

    A line is bad unless it is one complete JSON object. A field of another type
    than expected does not make it bad; the field becomes null.
    """
    doc = F.from_json(F.col(text), SNAPSHOT_DOCUMENT, _PARSE_OPTIONS)
    return lines.withColumn("doc", doc).withColumn("bad_line", ~is_complete_object(F.col(text)))


def decode_documents(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed documents as movie rows: dates decoded, lists trimmed, empty as null."""
    d = F.col("doc")
    cols = []
    for f in schemas.MOVIE.fields:
        c = d[f.name]
        if f.name in DATE_COLUMNS:
            c = decode_ejson_date(c)
        elif f.name in ("cast", "crew"):
            c = empty_to_null(c)
        cols.append(c.alias(f.name))
    return docs.select(*keep, *cols)


def read_snapshot_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported snapshot folder as text lines (column ``line``)."""
    return spark.read.text(path).withColumnRenamed("value", "line")
