"""Feed jobs: landing the cleaned feed and merging files into a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.functions.dates import month_start
from careflow.plans.quality import feed_date_parse_failures
from careflow.session import read_if_written

VISIT_KEY = ("mrn", "practice_name", "visit_date")
REPORTS_SCHEMA = (
    "mrn string, practice_name string, visit_date date, source_file string, line_no int, "
    "loaded_at timestamp_ntz, visit_month date"
)
VISITS_SCHEMA = f"{REPORTS_SCHEMA}, reports bigint"


def land_feed(feed: DataFrame, out_dir: str) -> dict[str, str]:
    """Writes the cleaned feed rows and, beside them, the quarantined rows
    whose date text could not be read.  Both replace earlier copies."""
    paths = {"feed": f"{out_dir}/feed", "quarantine": f"{out_dir}/feed_quarantine"}
    feed.write.mode("overwrite").parquet(paths["feed"])
    feed_date_parse_failures(feed).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


class FeedVisitTable:
    """A persistent table of outside visits keyed by (mrn, practice, date).

    The table keeps every distinct report of a visit (file, line, load time)
    in ``reports/`` and the keyed rows in ``visits/``, both partitioned by
    visit month.  A merge rewrites only the months its rows touch, so merging
    a week's file costs that week's months, not the whole table.  Merging is
    a set union, so merging a file again, or files in another order, leaves
    the table unchanged.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def reports_path(self) -> str:
        return f"{self.root}/reports"

    @property
    def visits_path(self) -> str:
        return f"{self.root}/visits"

    def merge(self, feed: DataFrame) -> None:
        """Merges cleaned feed rows (any number of files) into the table."""
        incoming = (
            feed.filter(F.col("visit_date").isNotNull())
            .select(*VISIT_KEY, "source_file", "line_no", "loaded_at")
            .withColumn("visit_month", month_start("visit_date"))
            .distinct()
        )
        existing = read_if_written(self.spark, self.reports_path, REPORTS_SCHEMA)
        if existing is not None:
            # As plain values, at most one for each month, these reach the scan, which then opens only their folders.
            touched = [r["visit_month"] for r in incoming.select("visit_month").distinct().collect()]
            incoming = incoming.unionByName(existing.filter(F.col("visit_month").isin(touched))).distinct()
        # Materialise before overwriting the months being read.
        merged = incoming.checkpoint()
        writer_opts = {"partitionOverwriteMode": "dynamic"}
        merged.write.mode("overwrite").options(**writer_opts).partitionBy("visit_month").parquet(
            self.reports_path
        )
        keyed_visits(merged).write.mode("overwrite").options(**writer_opts).partitionBy(
            "visit_month"
        ).parquet(self.visits_path)

    def visits(self) -> DataFrame:
        """The keyed rows; none if nothing has been merged yet."""
        df = read_if_written(self.spark, self.visits_path, VISITS_SCHEMA)
        if df is None:
            df = self.spark.createDataFrame([], VISITS_SCHEMA)
        return df.select(*VISIT_KEY, "source_file", "line_no", "loaded_at", "reports")


def keyed_visits(reports: DataFrame) -> DataFrame:
    """One row per visit key: its first report and how many reports it has."""
    first = F.min(F.struct("loaded_at", "source_file", "line_no"))
    return reports.groupBy(*VISIT_KEY, "visit_month").agg(
        first.alias("_first"),
        F.count_distinct("source_file", "line_no").alias("reports"),
    ).select(
        *VISIT_KEY,
        F.col("_first.source_file").alias("source_file"),
        F.col("_first.line_no").alias("line_no"),
        F.col("_first.loaded_at").alias("loaded_at"),
        "reports",
        "visit_month",
    )


def merge_in_load_order(table: FeedVisitTable, feed: DataFrame, batches: int = 4) -> FeedVisitTable:
    """Merges cleaned feed rows in ``batches`` consecutive load-date ranges.

    Only the distinct load days travel to the driver, to cut the ranges.
    """
    days = sorted(
        r[0] for r in feed.select(F.to_date("loaded_at").alias("d")).distinct().collect()
        if r[0] is not None
    )
    if not days:
        return table
    step = max(1, -(-len(days) // batches))
    bounds = [days[i] for i in range(0, len(days), step)] + [None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        day = F.to_date("loaded_at")
        part = feed.filter((day >= F.lit(lo)) & (day < F.lit(hi)) if hi is not None else day >= F.lit(lo))
        table.merge(part)
    return table
