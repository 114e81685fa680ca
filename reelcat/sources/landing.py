"""Readers for landed API responses: trending pages and cast-and-crew credits.

Responses land either as JSON Lines (one response per line) or as Parquet. Both
are read with an explicit schema, never inferred, and a JSON line that does not
parse is kept in ``_corrupt_record`` instead of failing the read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelcat import schemas


def _json_reader(spark: SparkSession, schema: T.StructType):
    return (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
    )


def narrow(schema: T.StructType, lists: tuple[str, ...], fields: tuple[str, ...] | None) -> T.StructType:
    """The schema, with only the named fields in the elements of its ``lists`` if given."""
    if fields is None:
        return schema

    def narrowed(column: T.StructField) -> T.StructField:
        if column.name not in lists:
            return column
        element = column.dataType.elementType
        return T.StructField(column.name, T.ArrayType(T.StructType([f for f in element.fields if f.name in fields])))

    return T.StructType([narrowed(f) for f in schema.fields])


def read_feed_pages(
    spark: SparkSession, path: str, fmt: str = "parquet", movie_fields: tuple[str, ...] | None = None
) -> DataFrame:
    """Landed trending pages; with ``movie_fields`` only these fields of the movies are read."""
    schema = narrow(schemas.PAGE, ("results",), movie_fields)
    if fmt == "json":
        return _json_reader(spark, schema).json(path)
    return spark.read.schema(schema).parquet(path)


def read_credits(
    spark: SparkSession, path: str, fmt: str = "parquet", member_fields: tuple[str, ...] | None = None
) -> DataFrame:
    """Landed credits responses; with ``member_fields`` only these fields of cast and crew members are read."""
    schema = narrow(schemas.CREDITS, ("cast", "crew"), member_fields)
    if fmt == "json":
        schema = T.StructType(schema.fields + [T.StructField("_corrupt_record", T.StringType())])
        return _json_reader(spark, schema).json(path)
    return spark.read.schema(schema).parquet(path)
