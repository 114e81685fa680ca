"""One scheduled day end to end, as a chain of Spark jobs.

ingest the run -> append to the store -> export a JSON snapshot -> publish it
as Snappy Parquet and create or load the warehouse table -> rebuild the pair
list and hand it over as CSV -> merge it into the graph tables -> record counts
per stage.

Every stage writes its output and the next stage reads it back, so lineage is
cut at each hand-over and a lost executor only recomputes the current stage.
All outputs go under one run folder that the caller names.
"""

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat import schemas
from reelcat.operators import graph, ingest, pairs
from reelcat.session import read_parquet_if_exists
from reelcat.sources import csv_handover, snapshot, warehouse
from reelcat.sources.parquet import write_snappy_parquet
from reelcat.sources.store import append_to_store, scan_store


@dataclass(frozen=True)
class DailyInputs:
    """Landed and published tables the day reads."""

    pages: DataFrame
    credits: DataFrame
    base_store: str
    graph_nodes: DataFrame
    graph_edges: DataFrame


@dataclass(frozen=True)
class DailyLocations:
    """Where the day writes.

    ``store``, ``warehouse`` and ``graph`` are stable across days: the store
    folder the runs append to, the warehouse table's location (and its database
    name), and the folder holding appended graph nodes and edges. ``run`` is a
    new folder for this run's own artifacts (snapshot, staging, pair list,
    audit), so a replayed day never overwrites an earlier run's files.
    """

    store: str
    warehouse: str
    database: str
    graph: str
    run: str


def run_day(spark: SparkSession, inputs: DailyInputs, where: DailyLocations, feed: str, day) -> DataFrame:
    """Run one day for run ``(feed, day)``; returns the rebuilt pair list.

    Replaying a day appends no store rows, loads no table rows and adds no
    graph elements, because every append is an anti-join against what exists.
    """
    run = where.run
    before = scan_store(spark, inputs.base_store, where.store)
    new_rows = ingest.ingest_run(inputs.pages, inputs.credits, before, feed, day)
    new_rows.write.parquet(f"{run}/new_rows")
    append_to_store(spark.read.schema(schemas.STORE).parquet(f"{run}/new_rows"), where.store)
    store = scan_store(spark, inputs.base_store, where.store)

    snapshot.export_snapshot(store, f"{run}/snapshot")
    parsed = snapshot.parse_snapshot_text(snapshot.read_snapshot_folder(spark, f"{run}/snapshot"))
    docs = snapshot.decode_documents(parsed.where(~F.col("bad_line")))
    write_snappy_parquet(docs, f"{run}/staging")
    staged = spark.read.schema(schemas.MOVIE).parquet(f"{run}/staging")
    table = warehouse.create_or_load(
        spark,
        staged,
        where.database,
        "movies",
        where.warehouse,
        comment="Trending movies with cast and crew",
    )

    pair_list = pairs.actor_movie_pairs(store)
    csv_handover.write_csv(pair_list, f"{run}/pairs_csv")
    handed = csv_handover.read_csv(spark, f"{run}/pairs_csv", schemas.PAIRS)

    loaded_at = datetime.now(timezone.utc).replace(tzinfo=None)
    nodes = _with_appended(spark, inputs.graph_nodes, f"{where.graph}/nodes")
    edges = _with_appended(spark, inputs.graph_edges, f"{where.graph}/edges")
    graph.missing_elements(handed, nodes, edges).write.parquet(f"{run}/graph_missing")
    missing = spark.read.parquet(f"{run}/graph_missing")
    graph.assign_new_nodes(missing, nodes, loaded_at).write.mode("append").parquet(f"{where.graph}/nodes")
    nodes = _with_appended(spark, inputs.graph_nodes, f"{where.graph}/nodes")
    graph.assign_new_edges(missing, nodes, edges, loaded_at).write.mode("append").parquet(
        f"{where.graph}/edges"
    )

    stage_counts(
        {
            "landed_pages": inputs.pages.where(
                (F.col("feed") == feed) & (F.col("run_date") == F.lit(day).cast("date"))
            ),
            "appended": spark.read.parquet(f"{run}/new_rows"),
            "store": store,
            "table": spark.table(table),
            "pairs": handed,
            "new_graph_elements": missing,
        }
    ).write.parquet(f"{run}/audit")
    return pair_list


def _with_appended(spark: SparkSession, loaded: DataFrame, appended_dir: str) -> DataFrame:
    """A loaded graph table plus the rows earlier runs appended to it."""
    extra = read_parquet_if_exists(spark, appended_dir, loaded.schema)
    return loaded if extra is None else loaded.unionByName(extra.select(*loaded.columns))


def stage_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """Rows per stage as one small table, computed in one Spark job."""
    parts = [
        df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("stage"), "rows")
        for name, df in stages.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def first_run_of(pages: DataFrame) -> tuple[str, object]:
    """The earliest landed run (feed, run_date) by day, then feed."""
    row = pages.agg(F.min(F.struct("run_date", "feed")).alias("r")).first()["r"]
    if row is None:
        raise ValueError("no landed pages")
    return row["feed"], row["run_date"]



def _daily_pairs_sql() -> str:
    from reelcat.operators.ingest import INGEST_RUN_SQL
    from reelcat.operators.pairs import ACTOR_MOVIE_PAIRS_SQL

    cols = 'id, title, media_type, original_language, "cast"'
    grown = (
        f"grown AS (SELECT {cols} FROM movie_store UNION ALL "
        f"SELECT {cols} FROM ({INGEST_RUN_SQL}) run_rows)"
    )
    body = ACTOR_MOVIE_PAIRS_SQL.strip().replace("WITH rows AS", ", rows AS", 1).replace("movie_store", "grown")
    return f"WITH {grown}\n{body}"


# Expected result of one scheduled day (the earliest run): the pair list over the grown store.
DAILY_END_TO_END_SQL = _daily_pairs_sql()
