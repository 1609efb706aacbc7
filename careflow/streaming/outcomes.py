"""Follow-up outcomes kept current as encounters, diagnoses and feed rows arrive.

Three file streams land new encounter, diagnosis and feed rows exactly once: each
micro-batch is written to its own folder, overwritten if the batch is replayed, and the
stream checkpoints record which files were taken.

:class:`OutcomeTable` then brings the outcomes up to date.  Its state is keyed by visit id.
A refresh looks at the batches that landed since the last one and recomputes only visits that
they can change, from the whole history of those visits' patients.  So a late follow-up
still turns a failure into a success, and a late acute encounter still excludes a visit.
A refresh counts once its last file, the progress record, is written.  One that was
stopped before that is simply done again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from careflow.config import MeasureConfig
from careflow.functions.text import clean_field
from careflow.operators.joins import join_on_keys
from careflow.plans.measure import OUTCOME_COLUMNS, Measure
from careflow.schemas import FEED_SCHEMA, WAREHOUSE_SCHEMAS
from careflow.session import read_if_written, scratch_dir
from careflow.sources.feed import clean_feed
from careflow.sources.warehouse import Warehouse

STREAMED_TABLES = ("encounter", "diagnosis_event", "external_visit")


def _schema(table: str):
    return FEED_SCHEMA if table == "external_visit" else WAREHOUSE_SCHEMAS[table]


def start_landing(
    spark: SparkSession,
    table: str,
    source: str,
    landed_dir: str,
    checkpoint_dir: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Starts a stream copying newly arrived rows of ``table`` into ``landed_dir``."""
    reader = spark.readStream.schema(_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{landed_dir}/{table}/batch={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", f"{checkpoint_dir}/{table}")
    writer = writer.foreachBatch(write_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_landed(spark: SparkSession, table: str, landed_dir: str) -> DataFrame:
    """All landed rows of a table, with the ``batch`` that brought them."""
    schema = _schema(table)
    df = read_if_written(spark, f"{landed_dir}/{table}", StructType([*schema.fields, StructField("batch", LongType())]))
    return spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("long")) if df is None else df


OUTCOMES_SCHEMA = (
    "patient_id long, mrn string, patient_name string, birth_date date, pcp string, visit_id long, payer_class string, "
    "department string, start_date date, end_date date, age int, visit_date date, practice_name string, success int, refresh long"
)


class OutcomeTable:
    """Follow-up outcomes as a log of refreshes under ``root``, each replacing the visits it recomputed.

    A full refresh starts the log anew.  Do one after changing a setting other than ``as_of``
    or a static table, or when reading many small refreshes becomes slow.
    """

    def __init__(self, spark: SparkSession, root: str, static: Warehouse, cfg: MeasureConfig | None = None):
        self.spark, self.root, self.static, self.cfg = spark, root.rstrip("/"), static, cfg or MeasureConfig()

    def _read(self, part: str, schema: str) -> DataFrame:
        written = read_if_written(self.spark, f"{self.root}/{part}", schema)
        return self.spark.createDataFrame([], schema) if written is None else written

    def _write(self, part: str, refresh: int, rows: DataFrame) -> DataFrame:
        path = f"{self.root}/{part}/refresh={refresh}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _done(self) -> tuple[int, int, dict[str, int]]:
        """The last finished refresh, the last full one (-1: none), and the last batch that was used of each table."""
        progress = self._read("progress", "table string, batch long, full boolean, refresh long")
        rows = progress.groupBy("table").agg(F.max("refresh"), F.max(F.when(F.col("full"), F.col("refresh"))), F.max_by("batch", "refresh")).collect()
        return (rows[0][1], rows[0][2], {r[0]: r[3] for r in rows}) if rows else (-1, -1, {})

    def outcomes(self) -> DataFrame:
        """The current outcomes of all mature visits."""
        last, full, _ = self._done()
        current = F.col("refresh").between(full, last)
        rows = self._read("outcomes", OUTCOMES_SCHEMA).filter(current)
        latest = self._read("visits", "visit_id long, refresh long").filter(current).groupBy("visit_id").agg(F.max("refresh").alias("refresh"))
        kept = join_on_keys(rows, latest, ["visit_id", "refresh"], "left_semi")
        return kept.filter(F.col(self.cfg.report_day) < F.lit(self.cfg.cutoff)).select(*OUTCOME_COLUMNS)

    def refresh(self, landed_dir: str, full: bool = False) -> None:
        """Takes in what has landed since the last refresh, or everything."""
        last, base, used = self._done()
        full = full or base < 0
        landed = {table: read_landed(self.spark, table, landed_dir) for table in STREAMED_TABLES}
        newest = {table: rows.agg(F.max("batch")).first()[0] for table, rows in landed.items()}
        newest = {table: -1 if batch is None else batch for table, batch in newest.items()}
        if not full and newest == used:
            return
        number = last + 1
        encounter, diagnosis, feed = (landed[table].drop("batch") for table in STREAMED_TABLES)
        if full:
            visits = self._write("visits", number, encounter.select("visit_id").distinct())
        else:
            new = {table: rows.filter(F.col("batch") > used[table]) for table, rows in landed.items()}
            visits = self._write("visits", number, self._touched_visits(encounter, **new))
            encounter, feed = self._history_of(visits, encounter, feed)
        # Visits that are not yet mature are kept as well; a later report date needs no refresh.
        everything = self.cfg.with_(as_of=date(9999, 1, 1))
        measure = Measure(
            self.static.replace(encounter=encounter, diagnosis_event=diagnosis), feed, everything, work_dir=scratch_dir(self.spark, "refresh")
        )
        self._write("outcomes", number, join_on_keys(measure.follow_up_outcomes, visits, ["visit_id"], "left_semi"))
        marks = [(table, batch, full) for table, batch in newest.items()]
        self._write("progress", number, self.spark.createDataFrame(marks, "table string, batch long, full boolean"))

    def _sharing_a_number(self, patients: DataFrame) -> DataFrame:
        """All patients with a record number of one of ``patients``; visits are matched by these numbers."""
        versions = self.static.patient.select("patient_id", "mrn").distinct()
        numbers = versions.join(patients, "patient_id", "left_semi").select("mrn").distinct()
        return join_on_keys(versions, numbers, ["mrn"], "left_semi").select("patient_id").unionByName(patients).distinct()

    def _touched_visits(self, encounters: DataFrame, encounter: DataFrame, diagnosis_event: DataFrame, external_visit: DataFrame) -> DataFrame:
        """Ids of the visits whose outcome new rows of the three tables can change."""
        seen = clean_feed(external_visit).filter(F.col("visit_date") >= F.lit(self.cfg.period_start)).select("mrn").distinct()
        patients = (
            encounter.select("patient_id")
            .unionByName(encounters.join(diagnosis_event.select("encounter_key").distinct(), "encounter_key", "left_semi").select("patient_id"))
            .unionByName(join_on_keys(self.static.patient, seen, ["mrn"], "left_semi").select("patient_id"))
            .distinct()
        )
        return encounters.join(self._sharing_a_number(patients), "patient_id", "left_semi").select("visit_id").distinct()

    def _history_of(self, visits: DataFrame, encounters: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The encounters and feed rows that decide the outcomes of ``visits``."""
        patients = join_on_keys(encounters, visits, ["visit_id"], "left_semi").select("patient_id").distinct()
        numbers = self.static.patient.join(patients, "patient_id", "left_semi").select(F.col("mrn").alias("_clean")).distinct()
        theirs = join_on_keys(feed.withColumn("_clean", clean_field("mrn")), numbers, ["_clean"], "left_semi").drop("_clean")
        return encounters.join(self._sharing_a_number(patients), "patient_id", "left_semi"), theirs


def maintain_outcomes(
    spark: SparkSession,
    static: Warehouse,
    sources: dict[str, str],
    work_dir: str,
    cfg: MeasureConfig | None = None,
    **options,
) -> DataFrame:
    """Lands everything that arrived on the three streams, refreshes the table and returns the outcomes."""
    landed, checkpoints = f"{work_dir}/landed", f"{work_dir}/checkpoints"
    queries = [
        start_landing(spark, t, sources[t], landed, checkpoints, **options)
        for t in STREAMED_TABLES
    ]
    for q in queries:
        q.awaitTermination()
    table = OutcomeTable(spark, f"{work_dir}/outcomes", static, cfg)
    table.refresh(landed)
    return table.outcomes()
