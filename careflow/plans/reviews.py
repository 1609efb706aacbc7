"""Reports that review the measure itself: its missed visits, its agencies, the care before a visit and its revisions.

Each function takes the stages it needs and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careflow.config import MeasureConfig
from careflow.functions.dates import at_midnight, complete_month, days_between, month_start
from careflow.functions.text import equals_folded
from careflow.operators.joins import join_on_keys
from careflow.operators.periods import with_period_start
from careflow.operators.temporal import band_join
from careflow.plans.measure import (
    REPORT_KEY_COLUMNS,
    acute_encounter_base,
    report_label,
)
from careflow.sources.warehouse import Warehouse

VISIT = ("patient_id", "visit_id", "start_date", "end_date")


# --------------------------------------------------------------------------
# Visits without follow-up


def repeat_failure_patients(outcomes: DataFrame, least: int = 2) -> DataFrame:
    """Each patient's longest unbroken series of reported visits without follow-up, if it has ``least`` visits.

    Of equally long series the latest counts.  A series is known by the number of
    followed-up visits before it.  These are counted within each month and then
    carried over the patient's earlier months, so a patient with very many visits
    is spread over as many groups as there are months.
    """
    order = [F.col(c).asc_nulls_last() for c in ("start_date", "end_date", "visit_id")]
    visits = outcomes.select(*VISIT, "success").distinct().withColumn("month", month_start("start_date"))
    earlier = Window.partitionBy("patient_id").orderBy(F.col("month").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    months = visits.groupBy("patient_id", "month").agg(F.sum("success").alias("_in_month"))
    carried = months.select("patient_id", "month", F.coalesce(F.sum("_in_month").over(earlier), F.lit(0)).alias("_before"))
    in_month = F.sum("success").over(Window.partitionBy("patient_id", "month").orderBy(*order))
    numbered = join_on_keys(visits.withColumn("_so_far", in_month), carried, ["patient_id", "month"]).withColumn(
        "series", F.col("_so_far") + F.col("_before")
    )
    # The followed-up visit that opens a series doesn't belong to it.
    failed = F.col("success") == 0
    place = F.struct(*(part for c in ("start_date", "end_date", "visit_id") for part in (F.col(c).isNull(), F.col(c))))
    series = numbered.groupBy("patient_id", "series").agg(
        F.count(F.when(failed, 1)).alias("visits"),
        F.min_by("start_date", F.when(failed, place)).alias("first_start"),
        F.max_by("start_date", F.when(failed, place)).alias("last_start"),
    )
    longest = series.groupBy("patient_id").agg(
        F.max(F.struct("visits", "series", "first_start", "last_start")).alias("run"), F.max("series").alias("last_series")
    )
    names = outcomes.groupBy("patient_id").agg(F.min("mrn").alias("mrn"), F.min("patient_name").alias("patient_name"))
    return join_on_keys(longest.filter(F.col("run.visits") >= least), names, ["patient_id"]).select(
        "patient_id",
        "mrn",
        "patient_name",
        F.col("run.visits").alias("failures_in_row"),
        F.col("run.first_start").alias("first_start"),
        F.col("run.last_start").alias("last_start"),
        (F.col("run.series") == F.col("last_series")).alias("ongoing"),
    )


def _without_zeros(number: str) -> Column:
    """A record number without leading zeros; null if nothing is left."""
    return F.nullif(F.ltrim(F.col(number), F.lit("0")), F.lit(""))


def follow_up_near_misses(outcomes: DataFrame, pool: DataFrame, wh: Warehouse, cfg: MeasureConfig) -> DataFrame:
    """Which nearly counting visits the patient had, for each reported visit without follow-up.

    ``late_visit``: a follow-up after the window, up to day 30.  ``other_number_visit``: one in the
    window under another spelling or another of the patient's record numbers.
    ``other_outpatient_visit``: an outpatient encounter in the window that doesn't qualify or was
    not matched.  All three tests run as one join over a single stream of dated events.
    """
    failed = outcomes.filter(F.col("success") == 0)
    visits = failed.select(*VISIT).distinct()
    numbers = wh.patient.select("patient_id", _without_zeros("mrn").alias("key")).filter("key is not null").distinct()
    days = cfg.follow_up_days

    def looked_for(rows: DataFrame, kind: str, key: Column, low: int, high: int) -> DataFrame:
        return rows.select(*VISIT, F.lit(kind).alias("kind"), key.cast("string").alias("key"), F.lit(low).alias("low"), F.lit(high).alias("high"))

    def events(rows: DataFrame, kind: str, key: Column, day: str) -> DataFrame:
        return rows.select(F.lit(kind).alias("_kind"), key.cast("string").alias("_key"), F.col(day).alias("_day"))

    probes = [
        looked_for(failed, "late_visit", F.col("mrn"), days + 1, 30),
        looked_for(visits.join(numbers, "patient_id"), "other_number_visit", F.col("key"), 0, days),
        looked_for(visits, "other_outpatient_visit", F.col("patient_id"), 0, days),
    ]
    outpatient = wh.encounter.filter(~F.col("is_admission") & equals_folded("admission_type", "Not Applicable")).join(
        wh.calendar_day.select(F.col("date_key").alias("start_date_key"), "calendar_date"), "start_date_key"
    )
    happened = [
        events(pool, "late_visit", F.col("mrn"), "visit_date"),
        events(pool, "other_number_visit", _without_zeros("mrn"), "visit_date").filter("_key is not null"),
        events(outpatient, "other_outpatient_visit", F.col("patient_id"), "calendar_date"),
    ]
    # Distinct events, so that a visit meets at most one for each day of its window.
    pairs = band_join(
        reduce(DataFrame.unionByName, probes).distinct(),
        reduce(DataFrame.unionByName, happened).distinct(),
        left_key="key",
        right_key="_key",
        left_date="end_date",
        right_date="_day",
        low=0,
        high=30,
        null_safe=True,
        condition=(F.col("kind") == F.col("_kind"))
        & F.datediff("_day", "end_date").between(F.col("low"), F.col("high")),
    )
    kinds = ("late_visit", "other_number_visit", "other_outpatient_visit")
    found = pairs.groupBy(*VISIT).agg(*(F.bool_or(F.col("kind") == kind).alias(kind) for kind in kinds))
    return join_on_keys(visits, found, VISIT, "left").select(
        *VISIT, *(F.coalesce(F.col(kind), F.lit(False)).alias(kind) for kind in kinds)
    )


# --------------------------------------------------------------------------
# Care before a visit


def care_before_index_visit(outcomes: DataFrame, feed: DataFrame, wh: Warehouse, cfg: MeasureConfig, days: int = 90) -> DataFrame:
    """Each reported visit with the patient's care in the ``days`` days before it, as known on arrival.

    ``admissions``, ``ed_visits`` and ``outpatient_visits`` count warehouse encounters;
    ``outside_visits`` counts feed visits under any of the patient's record numbers, delivered
    before the day of arrival. Both are first counted for each patient and day, so that a visit
    meets few rows, in one join. Only patients with reported visits are counted, and no day is read that
    lies too far before the period.
    """
    key = ["patient_id", "visit_id", "start_date"]
    visits = outcomes.groupBy(*key).agg(F.max("success").alias("success"))
    admission, emergency = F.col("is_admission"), ~F.col("is_admission") & F.col("is_ed")
    outpatient = ~F.col("is_admission") & ~F.col("is_ed") & equals_folded("admission_type", "Not Applicable")
    patients = visits.select("patient_id").distinct()
    first_day = F.lit(cfg.period_start - timedelta(days=days))
    calendar = wh.calendar_day.filter(F.col("calendar_date") >= first_day)
    warehouse = (
        wh.encounter.filter(F.col("start_date_key") >= calendar.select(F.min("date_key")).scalar())
        .join(patients, "patient_id", "left_semi")
        .join(calendar, F.col("start_date_key") == F.col("date_key"))
        .groupBy(F.col("patient_id").alias("_patient"), F.col("calendar_date").alias("_day"))
        .agg(F.count_if(admission).alias("admissions"), F.count_if(emergency).alias("ed_visits"), F.count_if(outpatient).alias("outpatient_visits"))
    )
    numbers = wh.patient.join(patients, "patient_id", "left_semi").select(F.col("patient_id").alias("_patient"), "mrn").distinct()
    outside = (
        feed.filter(F.col("loaded_at").isNotNull() & (F.col("visit_date") >= first_day))
        .join(numbers, "mrn")
        .groupBy("_patient", "practice_name", F.col("visit_date").alias("_day"))
        .agg(F.min("loaded_at").alias("_known"))
        .groupBy("_patient", "_day", F.to_date("_known").alias("_known"))
        .agg(F.count(F.lit(1)).alias("outside_visits"))
    )
    counts = ("admissions", "ed_visits", "outpatient_visits", "outside_visits")
    before = band_join(
        visits.select(*key),
        warehouse.unionByName(outside, allowMissingColumns=True),
        left_key="patient_id",
        right_key="_patient",
        left_date="start_date",
        right_date="_day",
        low=-days,
        high=-1,
        # Warehouse encounters are known at once.
        condition=F.col("_known").isNull() | (F.col("_known") < F.col("start_date")),
    )
    acute = F.when((F.col("admissions") > 0) | (F.col("ed_visits") > 0), F.col("_day"))
    found = before.groupBy(*key).agg(F.max(acute).alias("_acute"), *(F.sum(c).alias(c) for c in counts))
    number = {c: F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in counts}
    return join_on_keys(visits, found, key, "left").select(
        *key,
        *(number[c] for c in counts[:3]),
        days_between("start_date", "_acute").alias("days_since_acute"),
        number["outside_visits"],
        "success",
    )


# --------------------------------------------------------------------------
# Agencies


def care_team_version_losses(outcomes: DataFrame, attribution: DataFrame, wh: Warehouse, cfg: MeasureConfig) -> DataFrame:
    """Assignments that cover a reported visit but hang on an older version of its patient, per agency label.

    ``unlabelled_visits`` counts the visits that the report shows without this label.
    """
    old = wh.patient.filter(~F.col("is_current")).select("patient_id", "patient_version_key")
    team = (
        wh.care_team.filter(equals_folded("care_role", cfg.care_role))
        .join(old, "patient_version_key")
        .join(wh.provider.select("provider_key", "provider_name"), "provider_key", "left")
        .select("patient_id", "care_team_key", "start_ts", "end_ts", report_label("provider_name", cfg).alias("provider"))
    )
    covered = lambda day: at_midnight(day).between(F.col("start_ts"), F.col("end_ts"))
    lost = outcomes.select(*VISIT).distinct().join(team, "patient_id").filter(covered("start_date") | covered("end_date"))
    shown = attribution.select("visit_id", "provider", F.lit(True).alias("shown")).distinct()
    visits = join_on_keys(lost.select("visit_id", "provider").distinct(), shown, ["visit_id", "provider"], "left")
    by_visit = visits.groupBy("provider").agg(
        F.count(F.lit(1)).alias("visits"), F.count(F.when(F.col("shown").isNull(), 1)).alias("unlabelled_visits")
    )
    by_assignment = lost.groupBy("provider").agg(F.count_distinct("care_team_key").alias("assignments"))
    return join_on_keys(by_assignment, by_visit, ["provider"]).select("provider", "assignments", "visits", "unlabelled_visits")


def agency_rate_vs_expected(report: DataFrame) -> DataFrame:
    """Each agency's successes beside those expected from its patients' payer classes and ages.

    A visit's expected success is the success rate of all reported visits of its payer class and age.
    """
    alike = ["payer_class", "age"]
    rates = report.groupBy(*alike).agg(F.avg("success").alias("_expected"))
    each = join_on_keys(report.select(*alike, "success", "providers"), rates, alike)
    groups = (
        each.withColumn("provider", F.explode(F.array_distinct("providers")))
        .groupBy("provider")
        .agg(F.count(F.lit(1)).alias("visits"), F.sum("success").alias("successes"), F.sum("_expected").alias("expected"))
    )
    return groups.withColumn("ratio", F.when(F.col("expected") > 0, F.col("successes") / F.col("expected")))


def agency_care_periods(wh: Warehouse, cfg: MeasureConfig) -> DataFrame:
    """The continuous periods that each patient was with an agency, from overlapping assignments.

    Assignments count whichever version of the patient they hang on. Those that end before
    they start are left out. ``end_ts`` is null while an assignment is open, and ``gap_days`` are the days
    since the patient's previous period with the same agency.
    """
    team = wh.care_team.filter(
        equals_folded("care_role", cfg.care_role)
        & F.col("start_ts").isNotNull()
        & (F.col("end_ts").isNull() | (F.col("end_ts") >= F.col("start_ts")))
    )
    assigned = (
        team.join(wh.patient.select("patient_id", "patient_version_key"), "patient_version_key")
        .join(wh.provider.select("provider_key", "provider_name"), "provider_key", "left")
        .select("patient_id", report_label("provider_name", cfg).alias("provider"), "care_team_key", "start_ts", "end_ts")
    )
    key = ["patient_id", "provider"]
    periods = (
        with_period_start(assigned, key, "start_ts", "end_ts")
        .groupBy(*key, "period_start")
        .agg(
            F.when(~F.bool_or(F.col("end_ts").isNull()), F.max("end_ts")).alias("end_ts"),
            F.count_distinct("care_team_key").alias("assignments"),
        )
        .withColumnRenamed("period_start", "start_ts")
    )
    previous = F.lag("end_ts").over(Window.partitionBy(*key).orderBy("start_ts"))
    gap = days_between(F.to_date("start_ts"), F.to_date(previous))
    return periods.select(*key, "start_ts", "end_ts", "assignments", gap.alias("gap_days"))


def agency_follow_up_continuity(attribution: DataFrame, detail: DataFrame, practices: DataFrame) -> DataFrame:
    """How many of each agency's reported visits its own practices followed up, others did, or nobody.

    ``practices`` lists the practices of each agency (provider, practice_name). A visit
    with several agencies counts for each of them; visits without an agency are left out.
    """
    visits = attribution.filter("provider is not null and provider != 'None'").distinct()
    seen = detail.filter("visit_date is not null").select("visit_id", "practice_name").distinct()
    followed = seen.select("visit_id", F.lit(True).alias("_followed")).distinct()
    own = seen.join(practices.select("provider", "practice_name"), "practice_name").select("visit_id", "provider", F.lit(True).alias("_own")).distinct()
    each = join_on_keys(join_on_keys(visits, followed, ["visit_id"], "left"), own, ["visit_id", "provider"], "left")
    is_own, is_followed = F.col("_own").isNotNull(), F.col("_followed").isNotNull()
    return (
        each.groupBy("provider")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_if(is_own).alias("own"),
            F.count_if(is_followed & ~is_own).alias("elsewhere"),
            F.count_if(~is_followed).alias("missed"),
        )
        .withColumn("own_share", F.col("own") / F.col("visits"))
    )


# --------------------------------------------------------------------------
# Revisions


def rate_revision_history(
    index: DataFrame, outpatient: DataFrame, feed: DataFrame, wh: Warehouse, cfg: MeasureConfig, report_dates: Sequence[date]
) -> DataFrame:
    """Every month's follow-up rate as the report of each date showed it, from what was known then.

    An encounter is known from the day after its start and a feed row from the day after its delivery.
    One pass finds from when each visit counts as excluded and from when as followed up; the report dates
    are then compared with these days.  So a date's rows don't depend on the other dates.
    """
    visits = index.select("patient_id", "visit_id", "mrn", "start_date", "end_date").distinct()
    acute = acute_encounter_base(wh, cfg).select(
        F.col("patient_id").alias("_patient"), F.col("visit_id").alias("_visit"), F.col("start_date").alias("_day")
    )
    known = F.greatest("start_date", "_known")
    excluded = (
        band_join(
            visits.filter("visit_id is not null"),
            acute.withColumn("_known", F.col("_day")).distinct(),
            left_key="patient_id",
            right_key="_patient",
            left_date="end_date",
            right_date="_day",
            low=0,
            high=cfg.exclusion_days,
            condition=F.col("visit_id") != F.col("_visit"),
        )
        .groupBy("visit_id")
        .agg(F.min(known).alias("excluded_on"))
    )
    delivered = feed.filter(F.col("visit_date") >= F.lit(cfg.period_start)).select("mrn", "visit_date", F.to_date("loaded_at").alias("_known"))
    pool = (
        outpatient.select("mrn", "visit_date", F.col("visit_date").alias("_known"))
        .unionByName(delivered)
        .groupBy(F.col("mrn").alias("_mrn"), F.col("visit_date").alias("_day"))
        .agg(F.min("_known").alias("_known"))
    )
    followed = (
        band_join(
            visits,
            pool,
            left_key="mrn",
            right_key="_mrn",
            left_date="end_date",
            right_date="_day",
            low=0,
            high=cfg.follow_up_days,
            null_safe=cfg.null_keys_match,
        )
        .groupBy("visit_id")
        .agg(F.min(known).alias("followed_on"))
    )
    rows = index.select(*(c for c in REPORT_KEY_COLUMNS if c != "success")).distinct()
    rows = join_on_keys(join_on_keys(rows, excluded, ["visit_id"], "left"), followed, ["visit_id"], "left")
    dated = rows.select("start_date", "excluded_on", "followed_on", F.explode(F.array(*map(F.lit, report_dates))).alias("as_of"))
    cutoff, month = F.date_sub("as_of", cfg.maturity_days), month_start("start_date")
    reported = dated.filter(
        (F.col("start_date") < cutoff) & (month < month_start(cutoff)) & F.coalesce(F.col("excluded_on") >= F.col("as_of"), F.lit(True))
    )
    success = F.col("followed_on") < F.col("as_of")
    return (
        reported.groupBy("as_of", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("visits"), F.count(F.when(success, 1)).alias("successes"))
        .withColumn("rate", F.col("successes") / F.col("visits"))
    )


def follow_up_code_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The diagnosis codes (``code``) that only one of two lists admits, with ``change``: added or dropped."""
    sides = old.select("code", F.lit(False).alias("_new")).unionByName(new.select("code", F.lit(True).alias("_new")))
    lists = sides.groupBy("code").agg(F.bool_or("_new").alias("_in_new"), F.bool_and("_new").alias("_only_new"))
    return lists.filter(F.col("_in_new") == F.col("_only_new")).select(
        "code", F.when(F.col("_in_new"), "added").otherwise("dropped").alias("change")
    )


def follow_up_code_update_impact(old: DataFrame, new: DataFrame, cfg: MeasureConfig) -> DataFrame:
    """Every complete month's follow-up rate under two lists of follow-up diagnoses, from the outcomes under each.

    Both hold the same visits. ``gained`` and ``lost`` count visits that only the new or only the old list
    counts as followed up.
    """
    key = [c for c in REPORT_KEY_COLUMNS if c != "success"]
    none = F.lit(0)
    outcomes = old.select(*key, F.col("success").alias("old"), none.alias("new")).unionByName(
        new.select(*key, none.alias("old"), F.col("success").alias("new"))
    )
    visits = outcomes.withColumn("month", complete_month(cfg.report_day, cfg.complete_month_before)).filter("month is not null")
    each = visits.groupBy("month", *key).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    return (
        each.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.sum("old").alias("successes_old"),
            F.sum("new").alias("successes_new"),
            F.count_if(F.col("new") > F.col("old")).alias("gained"),
            F.count_if(F.col("new") < F.col("old")).alias("lost"),
        )
        .withColumn("rate_old", F.col("successes_old") / F.col("visits"))
        .withColumn("rate_new", F.col("successes_new") / F.col("visits"))
    )
