"""Comparing an exported snapshot with the store, movie by movie.

Both sides are first reduced to a digest per movie, so only ids and digests are
shuffled; whole rows are compared field by field only where digests differ.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat import schemas
from reelcat.functions.nested import empty_to_null

COMPARED = [f for f in schemas.MOVIE.fields if f.name != "id"]


def _value(field: T.StructField) -> Column:
    """A field with an empty list as null."""
    return empty_to_null(F.col(field.name)) if isinstance(field.dataType, T.ArrayType) else F.col(field.name)


def _digest() -> Column:
    """A digest of all compared fields; null fields count, and stamps count to the microsecond."""
    exact = [F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType) else _value(f).alias(f.name) for f in COMPARED]
    return F.unhex(F.sha2(F.to_json(F.struct(*exact), {"ignoreNullFields": "false"}), 256))


def _first_versions(rows: DataFrame, value: Column) -> DataFrame:
    """``value`` of the first stored version of each id: by creation, title and popularity, nulls last."""
    order = [part for name in ("created_at", "title", "popularity") for part in (F.col(name).isNull(), F.col(name))]
    return rows.groupBy("id").agg(F.min_by(value, F.struct(*order, "digest")).alias("value"))


def snapshot_differences(documents: DataFrame, store: DataFrame) -> DataFrame:
    """One row per id that only one side has, or whose fields differ.

    ``status`` is ``store_only``, ``snapshot_only`` or ``differs``; ``fields`` names the differing columns in
    alphabetical order. Nulls equal each other and an empty list. Documents without id are left out.
    """
    sides = [rows.where("id is not null").withColumn("digest", _digest()) for rows in (store, documents)]
    stored, exported = (_first_versions(rows, F.col("digest")) for rows in sides)
    both = stored.withColumnRenamed("value", "stored").join(exported.withColumnRenamed("value", "exported"), "id", "full_outer")
    status = F.when(F.col("exported").isNull(), "store_only").when(F.col("stored").isNull(), "snapshot_only").otherwise("differs")
    found = both.where(~F.col("stored").eqNullSafe(F.col("exported"))).select("id", status.alias("status"))

    row = F.struct(*(_value(f).alias(f.name) for f in COMPARED))
    suspects = found.where("status = 'differs'").select("id")
    left, right = (_first_versions(rows.join(suspects, "id", "left_semi"), row) for rows in sides)
    names = sorted(f.name for f in COMPARED)
    differing = F.array_compact(F.array(*(F.when(~F.col(f"l.{n}").eqNullSafe(F.col(f"r.{n}")), F.lit(n)) for n in names)))
    compared = left.withColumnRenamed("value", "l").join(right.withColumnRenamed("value", "r"), "id").select("id", differing.alias("fields"))
    missing = found.where("status <> 'differs'").withColumn("fields", F.lit(None).cast("array<string>"))
    return missing.unionByName(compared.where(F.size("fields") > 0).select("id", F.lit("differs").alias("status"), "fields"))
