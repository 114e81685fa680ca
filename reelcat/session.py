"""Session-level helpers: time zone, table paths and the shared work folder."""

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; the feed's days and stamps are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def table_path(tables_dir: str, name: str) -> str:
    """Path of a landed or published table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    """Read one Parquet table, with an explicit schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir`` (or the context's
    checkpoint folder). Only a local-mode session without one gets a fresh
    local folder, since its tasks and driver share one machine; on a cluster a
    missing setting is an error rather than a silent machine-local path.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="reelcat-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one job's outputs."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:16]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique name, so jobs sharing one session never collide."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def read_parquet_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a Parquet location, or return None when it does not exist yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
