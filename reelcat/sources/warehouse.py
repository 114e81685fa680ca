"""Catalog tables of the warehouse: create if absent, load only unseen ids, read back.

Tables are Parquet data-source tables (``USING parquet``) with an explicit
location, so they work with Spark's built-in catalog or a Hive metastore alike.
Loading appends only rows whose id the table does not hold yet, an anti-join
against the table itself, so loading the same data twice adds nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat.sources.layout import cluster_for_write


def column_ddl(schema: T.StructType) -> str:
    """Column definitions for CREATE TABLE from a schema."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_table(
    spark: SparkSession,
    database: str,
    table: str,
    schema: T.StructType,
    location: str,
    partition_by: tuple[str, ...] = (),
    comment: str = "",
) -> str:
    """Create the database and a Snappy Parquet table if absent; returns the full name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}/_db'")
    name = f"`{database}`.`{table}`"
    partitioned = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    escaped = comment.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({column_ddl(schema)}) USING parquet "
        f"OPTIONS (compression 'snappy') {partitioned} "
        f"LOCATION '{location}/{table}' COMMENT '{escaped}'"
    )
    return name


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    """Whether the catalog holds the table."""
    return spark.catalog.tableExists(table, database)


def scan_table(spark: SparkSession, table: str, columns: list[str] | None = None, where=None) -> DataFrame:
    """Read a catalog table with an optional projection and filter (pushed to the scan)."""
    df = spark.table(table)
    if where is not None:
        df = df.where(where)
    return df.select(*columns) if columns else df


def load_unseen(
    spark: SparkSession, rows: DataFrame, table: str, key: str = "id", partition_by: tuple[str, ...] = ()
) -> None:
    """Append the rows whose key the table does not hold yet.

    Rows without a key are compared as a whole. Columns are matched by name and reordered to the table's order (partition
    columns last) before the positional ``insertInto``. For a partitioned
    table the rows are range-partitioned on the partition columns and the key
    first, so each partition gets few files and a large one is split over
    several tasks.
    """
    target = spark.table(table)
    new = rows.where(F.col(key).isNotNull()).join(target.select(key).distinct(), key, "left_anti")
    held = target.where(F.col(key).isNull()).select([F.col(f"`{c}`").alias(f"held_{c}") for c in target.columns])
    same = [F.col(f"`{c}`").eqNullSafe(F.col(f"`held_{c}`")) for c in target.columns]
    new = new.unionByName(rows.where(F.col(key).isNull()).join(held, same, "left_anti"))
    if partition_by:
        new = cluster_for_write(new, partition_by, (key,))
    new.select(*[F.col(f"`{c}`") for c in target.columns]).write.insertInto(table)


def create_or_load(
    spark: SparkSession,
    rows: DataFrame,
    database: str,
    table: str,
    location: str,
    partition_by: tuple[str, ...] = (),
    comment: str = "",
    key: str = "id",
) -> str:
    """Create the table on first use, then load the unseen rows into it."""
    data_cols = [f for f in rows.schema.fields if f.name not in partition_by]
    part_cols = [rows.schema[c] for c in partition_by]
    schema = T.StructType(data_cols + part_cols)
    name = create_table(spark, database, table, schema, location, partition_by, comment)
    load_unseen(spark, rows, name, key, partition_by)
    return name
