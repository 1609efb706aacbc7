"""A whole measure run: warehouse and feed in, three report folders out."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.config import MeasureConfig
from careflow.plans.measure import Measure, widen_providers
from careflow.schemas import WAREHOUSE_SCHEMAS
from careflow.session import scratch_dir
from careflow.sources.feed import read_csv_folder, write_csv
from careflow.sources.warehouse import Warehouse, land_tables, read_table

REPORTS = ("visit_report", "provider_attribution", "follow_up_detail")


def provider_slot_count(report: DataFrame, fixed: int | None) -> int:
    """Columns needed for the widest provider list, checked against ``fixed``."""
    widest = report.agg(F.max(F.size("providers"))).first()[0] or 0
    if fixed is None:
        return max(int(widest), 1)
    if widest > fixed:
        raise ValueError(f"a visit has {widest} provider labels, more than {fixed} slots")
    return fixed


def write_report(measure: Measure, name: str, out_dir: str) -> DataFrame:
    """Writes one of ``REPORTS`` as a headed CSV folder of its name, replacing an old one, and returns its rows.

    In the file, a visit's providers have a column each.  The rows are computed once
    and kept as a stage table, because the file, its width and the caller all need them.
    """
    rows = measure.written(name)
    wide = widen_providers(rows, provider_slot_count(rows, measure.cfg.provider_slots)) if name == "visit_report" else rows
    write_csv(wide, f"{out_dir}/{name}")
    return rows


def run_measure(measure: Measure, out_dir: str) -> DataFrame:
    """Builds the measure and writes the three reports as headed CSV folders.

    A rerun after a stop replaces what is there.  Returns the visit report.
    """
    return [write_report(measure, name, out_dir) for name in REPORTS][0]


def run_measure_from_dir(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    cfg: MeasureConfig | None = None,
    *,
    feed_dir: str | None = None,
    header_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Runs the measure over landed tables and writes its reports to ``out_dir``.

    Outside visits come from the CSV files in ``feed_dir`` (see ``read_csv_folder``
    for ``header_names``), or else from the landed table ``external_visit``.
    """
    wh = Warehouse.from_dir(spark, tables_dir)
    # Line numbers take no part in the measure.
    feed = read_csv_folder(spark, feed_dir, header_names=header_names, line_numbers=False) if feed_dir else read_table(spark, tables_dir, "external_visit")
    return run_measure(Measure(wh, feed, cfg, work_dir=scratch_dir(spark, "measure")), out_dir)


def extract_warehouse(spark: SparkSession, wh: Warehouse, out_dir: str) -> DataFrame:
    """Lands the typed warehouse tables as Parquet and returns their row counts."""
    tables = {name: getattr(wh, name) for name in WAREHOUSE_SCHEMAS}
    paths = land_tables(spark, tables, out_dir)
    counts = None
    for name, path in paths.items():
        c = spark.read.parquet(path).groupBy().count().select(
            F.lit(name).alias("table"), F.lit(path).alias("path"), F.col("count").alias("rows")
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts
