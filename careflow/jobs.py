"""Entry points: one function per report or job, each taking a session and
the folder holding the landed tables (``<name>.parquet`` per table).

Every function reads the whole tables and returns a DataFrame.  Stages that
several reports share are written to shared storage while it is built.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from careflow.config import ADMISSION_FOLLOW_UP, BROAD_CODE_SET, MeasureConfig
from careflow.plans import reviews
from careflow.plans.measure import Measure
from careflow.session import checkpoint_root, scratch_dir
from careflow.sources.feed import write_csv
from careflow.sources.warehouse import Warehouse, read_table, table_path


def stream_source(tables_dir: str, name: str) -> str:
    """A file-stream path for a landed table, whether it is one file or a folder."""
    return table_path(tables_dir, name) + "*"


def measure(spark: SparkSession, tables_dir: str, cfg: MeasureConfig | None = None) -> Measure:
    """A measure run over the warehouse tables and feed rows in ``tables_dir``.

    Shared stages are materialised in a fresh folder under the session's
    checkpoint root.
    """
    return Measure(
        Warehouse.from_dir(spark, tables_dir),
        read_table(spark, tables_dir, "external_visit"),
        cfg,
        work_dir=scratch_dir(spark, "measure"),
    )


def _written_report(spark: SparkSession, tables_dir: str, name: str, out_dir: str | None) -> DataFrame:
    """Without ``out_dir``, the report goes to a new folder on shared storage."""
    from careflow.plans.run import write_report

    return write_report(measure(spark, tables_dir), name, out_dir or scratch_dir(spark, "reports"))


def code_set_narrow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measure(spark, tables_dir).code_set_narrow


def code_set_broad(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measure(spark, tables_dir).code_set_broad


def index_visit_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measure(spark, tables_dir).index_visit_detail


def index_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measure(spark, tables_dir).index_visits


def index_visits_broad(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measure(spark, tables_dir, MeasureConfig(index_codes=BROAD_CODE_SET)).index_visits


def acute_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measure(spark, tables_dir).acute_encounters


def excluded_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measure(spark, tables_dir).excluded_visits


def denominator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measure(spark, tables_dir).denominator


def outpatient_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measure(spark, tables_dir).outpatient_visits


def feed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measure(spark, tables_dir).feed


def external_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measure(spark, tables_dir).external_visits


def follow_up_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measure(spark, tables_dir).follow_up_pool


def follow_up_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measure(spark, tables_dir).follow_up_outcomes


def follow_up_outcomes_strict_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measure(spark, tables_dir, MeasureConfig(null_keys_match=False)).follow_up_outcomes


def provider_attribution(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the agency labels of each reported visit as a CSV folder and returns the rows."""
    return _written_report(spark, tables_dir, "provider_attribution", out_dir)


def visit_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the report of one row for each index visit as a CSV folder and returns the rows."""
    return _written_report(spark, tables_dir, "visit_report", out_dir)


def follow_up_detail(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the follow-ups of each reported visit as a CSV folder and returns the rows."""
    return _written_report(spark, tables_dir, "follow_up_detail", out_dir)


def follow_up_code_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    from careflow.plans.measure import follow_up_code_set as build

    m = measure(spark, tables_dir)
    return build(m.wh, m.cfg)


# --------------------------------------------------------------------------
# Reports over the measure


def _report(name: str):
    from careflow.plans import reports

    return getattr(reports, name)


def index_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report("index_code_counts")(measure(spark, tables_dir).index_visit_detail)


def agency_label_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = measure(spark, tables_dir)
    return _report("agency_label_comparison")(m.index_visit_detail, m.cfg)


def agency_caseload_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = measure(spark, tables_dir)
    return _report("agency_caseload_monthly")(m.wh, m.cfg)


def ed_return_rate_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = measure(spark, tables_dir)
    return _report("ed_return_rate_monthly")(m.index_visits, m.excluded_visits)


def exclusion_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report("exclusion_reasons")(measure(spark, tables_dir).excluded_visits)


def frequent_ed_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report("frequent_ed_patients")(measure(spark, tables_dir).index_visits)


def index_visit_counts_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report("index_visit_counts_monthly")(measure(spark, tables_dir).index_visits)


def care_team_missed_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    from careflow.plans.measure import index_encounters

    m = measure(spark, tables_dir)
    enc = index_encounters(m.wh, m.cfg, m.index_codes)
    return _report("care_team_missed_overlaps")(enc, m.wh, m.cfg)


def agency_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = measure(spark, tables_dir)
    return _report("agency_roster")(m.visit_report, m.provider_attribution)


def monthly_follow_up_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report("monthly_follow_up_rate")(measure(spark, tables_dir).reported_visits)


def follow_up_rate_by_month_payer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report("follow_up_rate_by_month_payer")(measure(spark, tables_dir).reported_visits)


def agency_follow_up_rate_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report("agency_follow_up_rate_monthly")(measure(spark, tables_dir).visit_report)


def follow_up_rate_by_department_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day follow-up rate for each complete report month and index department."""
    return _report("follow_up_rate_by_department_month")(measure(spark, tables_dir).reported_visits)


def follow_up_rate_by_payer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report("follow_up_rate_by_payer")(measure(spark, tables_dir).reported_visits)


def follow_up_rate_by_pcp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report("follow_up_rate_by_pcp")(measure(spark, tables_dir).reported_visits)


def follow_up_rate_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report("follow_up_rate_by_department")(measure(spark, tables_dir).reported_visits)


def follow_up_rate_by_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report("follow_up_rate_by_agency")(measure(spark, tables_dir).visit_report)


def index_visit_age_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report("index_visit_age_profile")(measure(spark, tables_dir).reported_visits)


def patient_follow_up_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report("patient_follow_up_summary")(measure(spark, tables_dir).reported_visits)


def days_to_follow_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report("days_to_follow_up")(measure(spark, tables_dir).follow_up_outcomes)


def follow_up_gap_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    days = _report("days_to_follow_up")(measure(spark, tables_dir).follow_up_outcomes)
    return _report("follow_up_gap_histogram")(days)


def follow_up_gap_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = measure(spark, tables_dir)
    days = _report("days_to_follow_up")(m.follow_up_outcomes)
    return _report("follow_up_gap_percentiles")(m.reported_visits, days)


def follow_up_30_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = measure(spark, tables_dir)
    wide = m.with_config(follow_up_days=30)
    return _report("follow_up_30_day_report")(m.follow_up_outcomes, wide.follow_up_outcomes)


def follow_up_cumulative_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = measure(spark, tables_dir)
    return _report("follow_up_cumulative_curve")(m.reported_visits, m.denominator, m.follow_up_pool, m.cfg)


def follow_up_by_practice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report("follow_up_by_practice")(measure(spark, tables_dir).follow_up_detail)


def follow_up_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = measure(spark, tables_dir)
    return _report("follow_up_source_mix")(m.denominator, m.outpatient_visits, m.external_visits, m.cfg)


def measure_funnel_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = measure(spark, tables_dir)
    return _report("measure_funnel_monthly")(
        m.index_visits, m.excluded_visits, m.denominator, m.reported_visits, m.cfg
    )


def care_gap_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = measure(spark, tables_dir)
    return _report("care_gap_worklist")(m.denominator, m.follow_up_pool, m.cfg)


def missed_follow_up_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = measure(spark, tables_dir)
    return _report("missed_follow_up_alerts")(m.denominator, m.follow_up_pool, m.cfg)


def late_data_outcome_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome changes caused by feed rows loaded on or after 2026-06-01."""
    from pyspark.sql import functions as F

    m = measure(spark, tables_dir)
    snapshot = F.lit("2026-06-01 00:00:00").cast("timestamp_ntz")
    before = m.with_feed(m.feed_raw.filter(F.col("loaded_at") < snapshot))
    return _report("late_data_outcome_changes")(before.follow_up_outcomes, m.follow_up_outcomes)


def chart_audit_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report("chart_audit_sample")(measure(spark, tables_dir).visit_report)


def outpatient_mrn_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report("outpatient_mrn_fanout")(measure(spark, tables_dir).outpatient_visits)


def practice_name_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report("practice_name_near_duplicates")(measure(spark, tables_dir).follow_up_pool)


def top_follow_up_practices(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = measure(spark, tables_dir)
    return _report("top_follow_up_practices")(m.follow_up_pool, m.cfg.period_start.year)


def approx_distinct_patients_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = measure(spark, tables_dir)
    return _report("approx_distinct_patients_monthly")(m.follow_up_pool, m.cfg.period_start.year)


def approx_practice_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report("approx_practice_patients")(measure(spark, tables_dir).external_visits)


def follow_up_failure_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    from careflow.plans.risk import follow_up_failure_risk as score

    return score(measure(spark, tables_dir))


# --------------------------------------------------------------------------
# Patients


def mrn_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    from careflow.plans.patients import mrn_identity_clusters as build

    checkpoint_root(spark)
    return build(read_table(spark, tables_dir, "patient"))


def ed_visit_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from careflow.plans.patients import ed_visit_episodes as build

    return build(measure(spark, tables_dir).index_visits)


# --------------------------------------------------------------------------
# Data quality


def _quality(name: str):
    from careflow.plans import quality

    return getattr(quality, name)


def current_version_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality("current_version_anomalies")(read_table(spark, tables_dir, "patient"))


def mrn_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality("mrn_crosswalk")(read_table(spark, tables_dir, "patient"))


def encounter_orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality("encounter_orphan_keys")(Warehouse.from_dir(spark, tables_dir))


def diagnosis_event_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality("diagnosis_event_orphans")(Warehouse.from_dir(spark, tables_dir))


def duplicate_visit_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality("duplicate_visit_ids")(read_table(spark, tables_dir, "encounter"))


def feed_date_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the cleaned feed and its quarantine, and returns the quarantine."""
    from careflow.plans.feed_jobs import land_feed

    paths = land_feed(measure(spark, tables_dir).feed, scratch_dir(spark, "feed"))
    return spark.read.parquet(paths["quarantine"])


def feed_unmatched_mrn(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = measure(spark, tables_dir)
    return _quality("feed_unmatched_mrn")(m.feed, m.wh.patient)


def feed_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality("feed_duplicate_keys")(measure(spark, tables_dir).feed)


def feed_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality("feed_late_arrivals")(measure(spark, tables_dir).feed)


def feed_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality("feed_file_inventory")(read_table(spark, tables_dir, "external_visit"))


# --------------------------------------------------------------------------
# Jobs that write


def feed_load_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the cleaned feed (and its quarantine) and returns the written rows."""
    from careflow.plans.feed_jobs import land_feed

    paths = land_feed(measure(spark, tables_dir).feed, scratch_dir(spark, "feed"))
    return spark.read.parquet(paths["feed"])


def feed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the feed into a fresh keyed table in load order and returns it."""
    from careflow.plans.feed_jobs import FeedVisitTable, merge_in_load_order

    table = FeedVisitTable(spark, scratch_dir(spark, "feed-visits"))
    merge_in_load_order(table, measure(spark, tables_dir).feed)
    return table.visits()


def follow_up_measure_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes all three reports, to a new folder unless ``out_dir`` is given, and returns the visit report."""
    from careflow.plans.run import run_measure

    return run_measure(measure(spark, tables_dir), out_dir or scratch_dir(spark, "measure-run"))


def admission_follow_up_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole run for patients sent home from a hospital admission; returns the visit report.

    The three reports go to a folder ``admissions`` in ``out_dir``, beside those of the emergency visits.
    """
    from careflow.plans.run import run_measure

    folder = out_dir or scratch_dir(spark, "measure-run")
    return run_measure(measure(spark, tables_dir, ADMISSION_FOLLOW_UP), f"{folder}/admissions")


def warehouse_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    from careflow.plans.run import extract_warehouse

    return extract_warehouse(spark, Warehouse.from_dir(spark, tables_dir), scratch_dir(spark, "warehouse"))


def feed_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from careflow.streaming.feed_ingest import ingest_feed

    return ingest_feed(spark, stream_source(tables_dir, "external_visit"), scratch_dir(spark, "feed-stream"))


def follow_up_outcomes_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from careflow.streaming.outcomes import STREAMED_TABLES, maintain_outcomes

    sources = {t: stream_source(tables_dir, t) for t in STREAMED_TABLES}
    return maintain_outcomes(
        spark, Warehouse.from_dir(spark, tables_dir), sources, scratch_dir(spark, "outcome-stream")
    )


# --------------------------------------------------------------------------
# Reviews of the measure


def repeat_failure_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients with two or more reported visits in a row that had no follow-up."""
    return reviews.repeat_failure_patients(measure(spark, tables_dir).follow_up_outcomes)


def follow_up_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits without follow-up, with the nearly counting visits that their patients had."""
    m = measure(spark, tables_dir)
    return reviews.follow_up_near_misses(m.follow_up_outcomes, m.follow_up_pool, m.wh, m.cfg)


def care_team_version_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignments that the report misses because they hang on an older patient version, per agency."""
    m = measure(spark, tables_dir)
    return reviews.care_team_version_losses(m.follow_up_outcomes, m.provider_attribution, m.wh, m.cfg)


def agency_rate_vs_expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each agency's successes beside those expected from its patients' payer classes and ages."""
    return reviews.agency_rate_vs_expected(measure(spark, tables_dir).written("visit_report"))


def rate_revision_history(spark: SparkSession, tables_dir: str, report_dates: Sequence[date] | None = None) -> DataFrame:
    """Every month's rate as reported on each of ``report_dates``, by default the first of each month from March to July 2026."""
    m = measure(spark, tables_dir)
    dates = report_dates or [date(2026, month, 1) for month in range(3, 8)]
    return reviews.rate_revision_history(m.index_visits, m.outpatient_visits, m.feed, m.wh, m.cfg, dates)


def care_before_index_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reported visit with the patient's care in the 90 days before it, as known on arrival."""
    m = measure(spark, tables_dir)
    return reviews.care_before_index_visit(m.follow_up_outcomes, m.feed, m.wh, m.cfg)


def agency_care_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The continuous periods that each patient was with an agency."""
    return reviews.agency_care_periods(Warehouse.from_dir(spark, tables_dir), MeasureConfig())


def agency_follow_up_continuity(spark: SparkSession, tables_dir: str, practices: DataFrame) -> DataFrame:
    """How many of each agency's reported visits its own ``practices`` (provider, practice_name) followed up."""
    m = measure(spark, tables_dir)
    return reviews.agency_follow_up_continuity(m.provider_attribution, m.follow_up_detail, practices)


def follow_up_code_update_impact(spark: SparkSession, tables_dir: str, members: DataFrame, out_dir: str | None = None) -> DataFrame:
    """How each month's follow-up rate would change with the follow-up diagnoses of ``members``.

    ``members`` has the columns of the value_set table. The codes that it adds or drops are written as
    the CSV folder ``follow_up_code_changes`` in ``out_dir``, by default a new folder.
    """
    old = measure(spark, tables_dir)
    new = old.with_follow_up_codes(members)
    changes = reviews.follow_up_code_changes(old.follow_up_code_set, new.follow_up_code_set)
    write_csv(changes, f"{out_dir or scratch_dir(spark, 'reports')}/follow_up_code_changes")
    return reviews.follow_up_code_update_impact(old.follow_up_outcomes, new.follow_up_outcomes, old.cfg)
