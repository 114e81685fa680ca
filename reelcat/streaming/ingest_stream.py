"""Streaming form of the ingest: landed pages and credits in, new movies appended once per id.

Two file streams stage the landed pages and credits, each micro-batch into its
own folder (replays overwrite their own folder), in whatever order files
arrive. Nothing is appended until the caller declares the landing complete with
:meth:`IngestStream.close_all`, because any later file could change which
listing of a movie is its first. The appended rows are then exactly those of a
day-ordered catch-up over all staged files.

Appends go to ``sink/emit_id=<n>`` and skip ids already in the store or the
sink (an anti-join), so restarts and repeated calls never repeat or rewrite a row.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat import schemas
from reelcat.operators.ingest import ingest_backfill
from reelcat.session import read_parquet_if_exists
from reelcat.sources.layout import cluster_for_write
from reelcat.sources.responses import response_credits, response_pages
from reelcat.sources.store import scan_store
from reelcat.streaming.common import file_stream

SINK = T.StructType(schemas.STORE.fields + [T.StructField("emit_id", T.StringType())])


@dataclass
class IngestStream:
    """The streaming ingest over landing paths, a base store and a work folder of its own."""

    spark: SparkSession
    pages_path: str
    credits_path: str
    store_paths: tuple[str, ...]
    work: str
    max_files: int | None = None

    @property
    def sink(self) -> str:
        return f"{self.work}/sink"

    def _staged(self, name: str, schema: T.StructType) -> DataFrame:
        # An explicit schema: a folder another query has only just created reads as empty.
        df = read_parquet_if_exists(self.spark, f"{self.work}/staged_{name}", schema)
        if df is None:
            return self.spark.createDataFrame([], schema)
        return df.select(*schema.fieldNames())

    def _stage(self, name: str, batch: DataFrame, batch_id: int) -> None:
        """Stage one batch under its own folder, partitioned by run day."""
        tie = ("feed", "request_page") if name == "pages" else ("feed", "id")
        (
            cluster_for_write(batch, ("run_date",), tie)
            .write.mode("overwrite")
            .partitionBy("run_date")
            .parquet(f"{self.work}/staged_{name}/batch_id={batch_id}")
        )

    def appended(self) -> DataFrame:
        """Rows the job has appended so far (store columns)."""
        df = read_parquet_if_exists(self.spark, self.sink, SINK)
        if df is None:
            return self.spark.createDataFrame([], schemas.STORE)
        return df.select(*schemas.STORE_COLUMNS)

    def start(self, trigger: dict):
        """Start both staging streams; returns (credits query, pages query)."""
        credits = (
            file_stream(self.spark, self.credits_path, schemas.CREDITS, self.max_files)
            .writeStream.foreachBatch(lambda df, bid: self._stage("credits", df, bid))
            .option("checkpointLocation", f"{self.work}/_checkpoints/credits")
            .trigger(**trigger)
            .start()
        )
        pages = (
            file_stream(self.spark, self.pages_path, schemas.PAGE, self.max_files)
            .writeStream.foreachBatch(lambda df, bid: self._stage("pages", df, bid))
            .option("checkpointLocation", f"{self.work}/_checkpoints/pages")
            .trigger(**trigger)
            .start()
        )
        return credits, pages

    def run_available_now(self) -> None:
        """Drain everything that has landed, then append the new movies."""
        for q in self.start({"availableNow": True}):
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()
        self.close_all()

    def close_all(self) -> None:
        """Declare the landing complete: append the new movies of every staged run."""
        known = scan_store(self.spark, *self.store_paths).select("id").unionByName(self.appended().select("id"))
        rows = ingest_backfill(self._staged("pages", schemas.PAGE), self._staged("credits", schemas.CREDITS), known)
        rows.write.parquet(f"{self.sink}/emit_id=close-{uuid.uuid4().hex[:12]}")


class ResponseIngestStream(IngestStream):
    """The same ingest over one landing of response bodies as text, which both paths name."""

    def _stage_both(self, batch: DataFrame, batch_id: int) -> None:
        self._stage("pages", response_pages(batch), batch_id)
        self._stage("credits", response_credits(batch), batch_id)

    def start(self, trigger: dict):
        """Start the staging stream; returns its query in a tuple."""
        query = (
            file_stream(self.spark, self.pages_path, schemas.RAW_RESPONSE, self.max_files)
            .writeStream.foreachBatch(self._stage_both)
            .option("checkpointLocation", f"{self.work}/_checkpoints/responses")
            .trigger(**trigger)
            .start()
        )
        return (query,)
