"""Streaming ingest of feed rows: distinct dated outside visits.

Feed rows are read as a file stream (each landed file once, tracked in the
checkpoint), cleaned like the batch feed, and aggregated per visit key with
the earliest load time in the state store.  Each micro-batch writes the keys
it updated into its own folder, overwritten if the batch is replayed after a
failure, so the sink is exactly-once.  Reading the sink takes the earliest
load time per key across batches; replays and repeated files change nothing
because the minimum is idempotent.  No watermark bounds the state: late
rows, months after the visit, must still count, and the state is no larger
than the output table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.schemas import FEED_SCHEMA
from careflow.session import read_if_written
from careflow.sources.feed import clean_feed

VISIT_KEY = ("mrn", "practice_name", "visit_date")


def feed_visit_updates(stream: DataFrame, period_start: date) -> DataFrame:
    """Streaming aggregate: earliest load time per dated outside visit."""
    rows = clean_feed(stream).filter(F.col("visit_date") >= F.lit(period_start))
    return rows.groupBy(*VISIT_KEY).agg(F.min("loaded_at").alias("first_loaded_at"))


def start_feed_ingest(
    spark: SparkSession,
    source: str,
    sink_dir: str,
    checkpoint_dir: str,
    *,
    period_start: date = date(2026, 1, 1),
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Starts the ingest query; returns the ``StreamingQuery``.

    ``source`` is a folder (or glob) where feed row files land as Parquet.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    updates = feed_visit_updates(reader.parquet(source), period_start)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/batch={batch_id}")

    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


SINK_SCHEMA = "mrn string, practice_name string, visit_date date, first_loaded_at timestamp_ntz"


def read_feed_visits(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The ingested table: one row per visit key with its first load time."""
    written = read_if_written(spark, sink_dir, SINK_SCHEMA)
    if written is None:
        written = spark.createDataFrame([], SINK_SCHEMA)
    return written.groupBy(*VISIT_KEY).agg(F.min("first_loaded_at").alias("first_loaded_at"))


def ingest_feed(spark: SparkSession, source: str, out_dir: str, **options) -> DataFrame:
    """Runs the ingest over everything landed so far and returns the table."""
    query = start_feed_ingest(
        spark, source, f"{out_dir}/visits", f"{out_dir}/checkpoint", available_now=True, **options
    )
    query.awaitTermination()
    return read_feed_visits(spark, f"{out_dir}/visits")
