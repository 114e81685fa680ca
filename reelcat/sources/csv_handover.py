"""CSV hand-over of flat tables (the pair list) with a header, lossless both ways.

Defaults of Spark's CSV writer would trim padding and escape quotes with a
backslash, and would make null and the empty string look alike. These options
keep text exactly: quotes are doubled, whitespace is kept, null is written as
``\\N`` and the empty string as ``""``, and multi-line values are quoted and
read back with ``multiLine``. The folder is read as a whole, by header name.

Spark's CSV reader cannot tell a quoted empty field from an unquoted one, so
null needs a token of its own. A text that starts with a backslash is written
with one more, so the text ``\\N`` differs from that token.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = "\\N"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_TOKEN,
    "emptyValue": '""',
    "encoding": "UTF-8",
}


def _escaped(text: Column) -> Column:
    return F.when(text.startswith("\\"), F.concat(F.lit("\\"), text)).otherwise(text)


def _unescaped(text: Column) -> Column:
    return F.when(text.startswith("\\"), F.substring(text, 2, 2**31 - 1)).otherwise(text)


def write_csv(df: DataFrame, path: str, single_file: bool = False, replace: bool = False) -> None:
    """Write a folder of CSV part files with a header.

    ``replace`` replaces an existing folder (only when the caller asks for it;
    otherwise the write fails). ``single_file`` funnels all rows through one
    task into one part file; use it only when a consumer cannot read a folder.
    """
    out = df.select(*[_escaped(F.col(f"`{f.name}`")).alias(f.name) if f.dataType == T.StringType() else F.col(f"`{f.name}`") for f in df.schema.fields])
    out = out.repartition(1) if single_file else out
    out.write.mode("overwrite" if replace else "errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read every part file of a CSV folder by header name, cast to ``schema``.

    Columns are looked up by the names in the header, not by position, so a
    writer that reorders columns still reads correctly.
    """
    raw = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("inferSchema", "false")
        .option("emptyValue", "")
        .csv(path)
    )
    return raw.select(*[_unescaped(F.col(f"`{f.name}`")).cast(f.dataType).alias(f.name) for f in schema.fields])
