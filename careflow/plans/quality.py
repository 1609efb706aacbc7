"""Data-quality checks on the warehouse tables and the feed.

Each check returns the offending keys with a short reason or count, so the
rows can be routed to the teams that own the source systems.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.functions.dates import parse_feed_date
from careflow.functions.text import clean_field
from careflow.sources.feed import accepted_file
from careflow.sources.warehouse import Warehouse


def _known(keys: DataFrame, key: str, flag: str) -> DataFrame:
    return keys.select(F.col(key).alias(flag)).distinct()


def current_version_anomalies(patient: DataFrame) -> DataFrame:
    """Patients with no current version or more than one."""
    return (
        patient.groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count(F.when(F.col("is_current"), 1)).alias("current_versions"),
        )
        .filter(F.col("current_versions") != 1)
    )


def mrn_crosswalk(patient: DataFrame) -> DataFrame:
    """Each medical record number with the patients that carried it."""
    pairs = (
        patient.filter(F.col("mrn").isNotNull())
        .groupBy("mrn", "patient_id")
        .agg(F.max(F.coalesce(F.col("is_current"), F.lit(False))).alias("is_current"))
    )
    sharing = pairs.groupBy(F.col("mrn").alias("_mrn")).agg(
        F.count(F.lit(1)).alias("patients_sharing")
    )
    return pairs.join(sharing, F.col("mrn") == F.col("_mrn")).select(
        "mrn", "patient_id", "is_current", "patients_sharing"
    )


def encounter_orphan_keys(wh: Warehouse) -> DataFrame:
    """One row per encounter and dimension key that does not resolve."""
    e = wh.encounter.select(
        "encounter_key", "patient_id", "department_key", "age_key",
        "start_date_key", "end_date_key", "coverage_key",
    )
    dates = wh.calendar_day.filter(F.col("calendar_date").isNotNull())
    e = (
        e.join(_known(wh.patient, "patient_id", "_p"), F.col("patient_id") == F.col("_p"), "left")
        .join(_known(wh.department, "department_key", "_d"), F.col("department_key") == F.col("_d"), "left")
        .join(_known(wh.age_dim, "age_key", "_a"), F.col("age_key") == F.col("_a"), "left")
        .join(_known(dates, "date_key", "_s"), F.col("start_date_key") == F.col("_s"), "left")
        .join(_known(dates, "date_key", "_e"), F.col("end_date_key") == F.col("_e"), "left")
        .join(_known(wh.coverage, "coverage_key", "_c"), F.col("coverage_key") == F.col("_c"), "left")
    )
    problems = F.array_compact(
        F.array(
            F.when(F.col("_p").isNull(), F.lit("patient")),
            F.when(F.col("_d").isNull(), F.lit("department")),
            F.when(F.col("_a").isNull(), F.lit("age")),
            F.when(F.col("_s").isNull(), F.lit("start_date")),
            F.when(F.col("_e").isNull(), F.lit("end_date")),
            F.when(F.col("coverage_key").isNotNull() & F.col("_c").isNull(), F.lit("coverage")),
        )
    )
    return e.select("encounter_key", F.explode(problems).alias("problem")).distinct()


def diagnosis_event_orphans(wh: Warehouse) -> DataFrame:
    """Diagnosis events pointing to no encounter or no diagnosis code."""
    d = wh.diagnosis_event.select("diagnosis_event_key", "encounter_key", "diagnosis_key")
    d = d.join(
        _known(wh.encounter, "encounter_key", "_e"), F.col("encounter_key") == F.col("_e"), "left"
    ).join(
        _known(wh.diagnosis_code, "diagnosis_key", "_c"), F.col("diagnosis_key") == F.col("_c"), "left"
    )
    problems = F.array_compact(
        F.array(
            F.when(F.col("_e").isNull(), F.lit("encounter")),
            F.when(F.col("_c").isNull(), F.lit("diagnosis")),
        )
    )
    return d.select("diagnosis_event_key", F.explode(problems).alias("problem")).distinct()


def duplicate_visit_ids(encounter: DataFrame) -> DataFrame:
    return (
        encounter.filter(F.col("visit_id").isNotNull())
        .groupBy("visit_id")
        .agg(F.count(F.lit(1)).alias("encounters"))
        .filter(F.col("encounters") >= 2)
    )


def feed_date_parse_failures(feed: DataFrame) -> DataFrame:
    """Cleaned feed rows with date text that could not be read."""
    return (
        feed.filter(F.col("last_seen").isNotNull() & F.col("visit_date").isNull())
        .select("source_file", "line_no", "last_seen")
        .distinct()
    )


def feed_unmatched_mrn(feed: DataFrame, patient: DataFrame) -> DataFrame:
    """Feed record numbers unknown to the warehouse, compared as exact text."""
    known = patient.filter(F.col("mrn").isNotNull()).select(F.col("mrn").alias("_known")).distinct()
    return (
        feed.filter(F.col("mrn").isNotNull())
        .join(known, F.col("mrn") == F.col("_known"), "left_anti")
        .groupBy("mrn")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def feed_duplicate_keys(feed: DataFrame) -> DataFrame:
    """Outside visits reported more than once, within or across files."""
    return (
        feed.filter(F.col("visit_date").isNotNull())
        .groupBy("mrn", "practice_name", "visit_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("source_file").alias("files"),
        )
        .filter(F.col("rows") > 1)
    )


def feed_late_arrivals(feed: DataFrame, days: int = 14) -> DataFrame:
    """Feed rows delivered more than ``days`` after the visit.

    A line delivered several times keeps its earliest late delivery (then
    the earliest visit date, then a known record number before a missing one).
    """
    late = feed.filter(F.col("visit_date").isNotNull() & F.col("loaded_at").isNotNull()).withColumn(
        "days_late", F.datediff(F.to_date("loaded_at"), F.col("visit_date"))
    ).filter(F.col("days_late") > days)
    first = F.min(
        F.struct("loaded_at", "visit_date", F.col("mrn").isNull().alias("_no_mrn"), "mrn", "days_late")
    )
    return (
        late.groupBy("source_file", "line_no")
        .agg(first.alias("_f"))
        .select(
            "source_file", "line_no", F.col("_f.mrn").alias("mrn"),
            F.col("_f.visit_date").alias("visit_date"), F.col("_f.loaded_at").alias("loaded_at"),
            F.col("_f.days_late").alias("days_late"),
        )
    )


def feed_file_inventory(feed_raw: DataFrame) -> DataFrame:
    """One line per delivered file, read or skipped, with its size and dates."""
    dated = feed_raw.withColumn("_visit_date", parse_feed_date(clean_field("last_seen")))
    return dated.groupBy("source_file").agg(
        F.max(accepted_file("source_file")).alias("accepted"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("loaded_at").alias("loads"),
        F.count("_visit_date").alias("dated_rows"),
        F.min("_visit_date").alias("min_visit_date"),
        F.max("_visit_date").alias("max_visit_date"),
    )
