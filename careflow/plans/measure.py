"""The seven-day follow-up measure, one function per stage.

Every stage is a plain ``DataFrame -> DataFrame`` function.  Stage order:

    code sets -> index visit detail -> index visits --+--> denominator --+
                 acute encounters  -> excluded visits +                  |
                 outpatient visits --+--> follow-up pool ----------------+--> outcomes
                 feed -> external visits                                      |
                                    provider attribution <--------------------+
                                    visit report, follow-up detail <----------+

:class:`Measure` wires the stages to one warehouse and feed, building each
stage once per run so downstream reports share the same plan fragments.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.config import BROAD_CODE_SET, NARROW_CODE_SET, CodeSetRules, MeasureConfig
from careflow.functions.codesets import in_code_set
from careflow.functions.dates import at_midnight, complete_month, days_between
from careflow.functions.text import (
    equals_folded,
    folded,
    in_folded,
    label_by_rules,
    mark_listed,
    normalized_code,
    recode,
)
from careflow.operators.joins import join_on_keys
from careflow.operators.temporal import band_join
from careflow.sources.feed import clean_feed
from careflow.sources.warehouse import Warehouse

INDEX_VISIT_COLUMNS = (
    "patient_id", "mrn", "patient_name", "birth_date", "pcp", "visit_id",
    "payer_class", "department", "start_date", "end_date", "age",
)
DETAIL_COLUMNS = (
    "patient_id", "mrn", "patient_name", "birth_date", "pcp", "visit_id", "admission_type",
    "code", "coverage_key", "payer_class", "department", "start_date", "end_date",
    "disposition", "age", "provider", "care_role", "is_primary_care_role",
    "care_start_ts", "care_end_ts", "sql_label",
)
OUTCOME_COLUMNS = INDEX_VISIT_COLUMNS + ("visit_date", "practice_name", "success")
REPORT_KEY_COLUMNS = (
    "visit_id", "mrn", "patient_name", "birth_date", "payer_class", "pcp",
    "department", "start_date", "end_date", "age", "success",
)


# --------------------------------------------------------------------------
# Code sets


def code_set(diagnosis_code: DataFrame, rules: CodeSetRules, code_system: str) -> DataFrame:
    """Distinct normalised codes of one code system matching ``rules``."""
    code = normalized_code("code")
    return (
        diagnosis_code.filter(equals_folded("code_system", code_system))
        .select(code.alias("code"))
        .filter(in_code_set("code", rules))
        .distinct()
    )


def qualifying_diagnoses(wh: Warehouse, cfg: MeasureConfig, codes: DataFrame) -> DataFrame:
    """Live primary diagnoses of the configured kind whose code is in ``codes``.

    Returns ``encounter_key`` and the stored ``code``.  Codes are compared
    ignoring case and trailing spaces.
    """
    dx = live_primary_diagnoses(wh, cfg)
    coded = wh.diagnosis_code.filter(equals_folded("code_system", cfg.code_system)).select(
        "diagnosis_key", "code", folded("code").alias("_folded")
    )
    in_set = coded.join(codes.select(F.col("code").alias("_folded")), "_folded", "left_semi")
    return dx.join(in_set.select("diagnosis_key", "code"), "diagnosis_key").select(
        "encounter_key", "code"
    )


def live_primary_diagnoses(wh: Warehouse, cfg: MeasureConfig) -> DataFrame:
    return wh.diagnosis_event.filter(
        equals_folded("kind", cfg.diagnosis_kind)
        & F.col("is_primary")
        & ~F.col("is_deleted")
    ).select("encounter_key", "diagnosis_key")


# --------------------------------------------------------------------------
# Dimension lookups


def _start_dates(wh: Warehouse, cfg: MeasureConfig, name: str = "start_date") -> DataFrame:
    return wh.calendar_day.filter(F.col("calendar_date") >= F.lit(cfg.period_start)).select(
        F.col("date_key").alias("start_date_key"), F.col("calendar_date").alias(name)
    )


def _encounters(wh: Warehouse, cfg: MeasureConfig) -> DataFrame:
    """Encounters without those whose date key lies below the period's first.

    The bound is a scalar subquery, which reaches the scan as a plain value, so
    files and row groups of earlier months are skipped.
    """
    first = _start_dates(wh, cfg).select(F.min("start_date_key")).scalar()
    return wh.encounter.filter(F.col("start_date_key") >= first)


def _end_dates(wh: Warehouse) -> DataFrame:
    return wh.calendar_day.select(
        F.col("date_key").alias("end_date_key"), F.col("calendar_date").alias("end_date")
    )


def _departments(wh: Warehouse, codes: tuple[str, ...] | None = None) -> DataFrame:
    dept = wh.department
    if codes is not None:
        dept = dept.filter(in_folded("department_code", codes))
    return dept.select("department_key", F.col("department_name").alias("department"))


def _current_versions(wh: Warehouse) -> DataFrame:
    return wh.patient.filter(F.col("is_current"))


# --------------------------------------------------------------------------
# Index visits


def index_encounters(wh: Warehouse, cfg: MeasureConfig, codes: DataFrame) -> DataFrame:
    """Qualifying ED encounters, or admissions if so configured, with their code and current patient version.

    One row per encounter x qualifying code x current version, before the
    care-team and lookup joins.
    """
    admitted = F.col("is_admission") if cfg.index_admissions else ~F.col("is_admission")
    enc = _encounters(wh, cfg).filter(admitted & in_folded("disposition", cfg.home_dispositions))
    if cfg.index_admission_types is not None:
        enc = enc.filter(in_folded("admission_type", cfg.index_admission_types))
    enc = (
        enc.join(_departments(wh, cfg.index_departments), "department_key")
        .join(_start_dates(wh, cfg), "start_date_key")
        .join(_end_dates(wh), "end_date_key")
        .join(wh.age_dim.select("age_key", F.col("years").cast("int").alias("age")), "age_key")
    )
    if cfg.index_admissions:  # without a last day, the patient is still in hospital
        enc = enc.filter(F.col("end_date").isNotNull())
    enc = enc.join(qualifying_diagnoses(wh, cfg, codes), "encounter_key")
    versions = _current_versions(wh).select(
        "patient_id", "patient_version_key", "mrn", "patient_name", "birth_date", "pcp_key"
    )
    return enc.join(versions, "patient_id")


def _within_assignment(day: str):
    """The day, as midnight, lies within the assignment's closed bounds."""
    return at_midnight(day).between(F.col("care_start_ts"), F.col("care_end_ts"))


def index_visit_detail(wh: Warehouse, cfg: MeasureConfig, codes: DataFrame) -> DataFrame:
    """Qualifying ED visits sent home, one row per visit x code x assignment.

    A care-team assignment of the current version matches when it has the
    configured role and the arrival or the discharge date (as midnight) lies
    within its bounds; a visit with no match keeps null care fields.
    """
    enc = index_encounters(wh, cfg, codes)
    team = wh.care_team.filter(equals_folded("care_role", cfg.care_role)).select(
        F.col("patient_version_key").alias("_ct_version"),
        F.col("provider_key").alias("_ct_provider"),
        "care_role",
        "is_primary_care_role",
        F.col("start_ts").alias("care_start_ts"),
        F.col("end_ts").alias("care_end_ts"),
    )
    enc = enc.join(
        team,
        (F.col("patient_version_key") == F.col("_ct_version"))
        & (_within_assignment("start_date") | _within_assignment("end_date")),
        "left",
    )
    providers = wh.provider.select(
        F.col("provider_key").alias("_ct_provider"), F.col("provider_name").alias("provider")
    )
    pcps = wh.provider.select(
        F.col("provider_key").alias("pcp_key"), F.col("provider_name").alias("pcp")
    )
    enc = (
        enc.join(providers, "_ct_provider", "left")
        .join(pcps, "pcp_key", "left")
        .join(wh.coverage.select("coverage_key", "payer_class"), "coverage_key", "left")
    )
    enc = enc.withColumn(
        "sql_label", label_by_rules("provider", cfg.warehouse_label_rules, case_sensitive=False)
    )
    return enc.select(*DETAIL_COLUMNS).distinct()


def index_visits(detail: DataFrame) -> DataFrame:
    """Index visits collapsed to one row per visit and patient attributes."""
    return detail.select(*INDEX_VISIT_COLUMNS).distinct()


# --------------------------------------------------------------------------
# Exclusions


def acute_encounter_base(wh: Warehouse, cfg: MeasureConfig) -> DataFrame:
    """Admissions and ED visits that can disqualify an index visit (no code)."""
    enc = _encounters(wh, cfg).filter(
        (F.col("is_admission") | F.col("is_ed"))
        & F.col("admission_type").isNotNull()
        & ~equals_folded("admission_type", cfg.non_excluding_type)
        & F.col("visit_id").isNotNull()
    )
    enc = enc.join(_departments(wh), "department_key").join(_start_dates(wh, cfg), "start_date_key")
    versions = _current_versions(wh).select("patient_id", "mrn")
    return enc.join(versions, "patient_id")


def acute_encounters(wh: Warehouse, cfg: MeasureConfig) -> DataFrame:
    """Acute encounters with the ICD code of each live primary diagnosis."""
    dx = live_primary_diagnoses(wh, cfg).join(
        wh.diagnosis_code.filter(equals_folded("code_system", cfg.code_system)).select(
            "diagnosis_key", "code"
        ),
        "diagnosis_key",
        "left",
    )
    return (
        acute_encounter_base(wh, cfg)
        .join(dx.select("encounter_key", "code"), "encounter_key", "left")
        .select(
            "patient_id", "mrn", "visit_id", "admission_type", "department",
            "start_date", "is_admission", "code",
        )
        .distinct()
    )


def excluded_visits(index: DataFrame, acute: DataFrame, cfg: MeasureConfig) -> DataFrame:
    """Index visits with a different acute encounter 0-N days after discharge."""
    left = index.filter(F.col("visit_id").isNotNull()).select(
        "patient_id", "visit_id", "end_date"
    ).distinct()
    right = acute.select(
        F.col("patient_id").alias("acute_patient_id"),
        F.col("visit_id").alias("acute_visit_id"),
        F.col("start_date").alias("acute_start_date"),
    ).distinct()
    pairs = band_join(
        left,
        right,
        left_key="patient_id",
        right_key="acute_patient_id",
        left_date="end_date",
        right_date="acute_start_date",
        low=0,
        high=cfg.exclusion_days,
        condition=F.col("visit_id") != F.col("acute_visit_id"),
    )
    return pairs.select(
        "visit_id",
        "end_date",
        "acute_visit_id",
        "acute_start_date",
        days_between("acute_start_date", "end_date").alias("gap"),
    ).distinct()


def denominator(index: DataFrame, excluded: DataFrame) -> DataFrame:
    """Index visits whose visit_id was not excluded; a null id never is."""
    removed = excluded.select(F.col("visit_id").alias("_excluded_id")).distinct()
    return index.join(removed, F.col("visit_id") == F.col("_excluded_id"), "left_anti")


# --------------------------------------------------------------------------
# Follow-up sources


def follow_up_code_set(wh: Warehouse, cfg: MeasureConfig) -> DataFrame:
    """Diagnosis keys admitted by the follow-up value sets, per set."""
    members = wh.value_set.filter(equals_folded("code_system", cfg.value_set_system))
    if cfg.follow_up_value_sets is not None:
        members = members.filter(in_folded("set_name", cfg.follow_up_value_sets))
    members = members.select(
        F.col("concept_key").alias("_concept"), folded("code").alias("_code"), "set_name"
    )
    codes = wh.diagnosis_code.filter(equals_folded("code_system", cfg.code_system))
    return (
        codes.join(
            members,
            (F.col("concept_key") == F.col("_concept")) & (folded("code") == F.col("_code")),
        )
        .select("diagnosis_key", "set_name", "code")
        .distinct()
    )


def outpatient_visits(wh: Warehouse, cfg: MeasureConfig) -> DataFrame:
    """Outpatient visits with a primary diagnosis in a follow-up value set.

    Every version of the patient, current or not, gives a row, so one visit
    can appear under several medical record numbers.
    """
    admitted = follow_up_code_set(wh, cfg).select("diagnosis_key", "code").distinct()
    dx = live_primary_diagnoses(wh, cfg).join(admitted, "diagnosis_key").select(
        "encounter_key", "code"
    )
    enc = _encounters(wh, cfg).filter(
        ~F.col("is_admission") & in_folded("admission_type", cfg.outpatient_admission_types)
    )
    enc = (
        enc.join(_start_dates(wh, cfg, "visit_date"), "start_date_key")
        .join(_departments(wh), "department_key")
        .join(dx, "encounter_key")
        .join(wh.patient.select("patient_id", "mrn"), "patient_id")
    )
    return enc.select(
        "patient_id", "mrn", "visit_type", "is_face_to_face", "visit_id",
        "admission_type", "department", "visit_date", "code", "disposition",
    ).distinct()


def external_visits(feed: DataFrame, cfg: MeasureConfig) -> DataFrame:
    """Distinct dated outside visits from cleaned feed rows, from the period start."""
    return (
        feed.filter(F.col("visit_date") >= F.lit(cfg.period_start))
        .select("mrn", "practice_name", "visit_date")
        .distinct()
    )


def follow_up_pool(outpatient: DataFrame, external: DataFrame) -> DataFrame:
    """Warehouse and feed follow-ups in one distinct table."""
    warehouse = outpatient.select(
        "mrn", "visit_date", F.col("department").alias("practice_name")
    )
    return warehouse.unionByName(external.select("mrn", "visit_date", "practice_name")).distinct()


# --------------------------------------------------------------------------
# Outcomes


def _window_matches(
    visits: DataFrame, pool: DataFrame, days: int, null_keys_match: bool
) -> DataFrame:
    candidates = pool.select(
        F.col("mrn").alias("_pool_mrn"), "visit_date", "practice_name"
    )
    return band_join(
        visits,
        candidates,
        left_key="mrn",
        right_key="_pool_mrn",
        left_date="end_date",
        right_date="visit_date",
        low=0,
        high=days,
        null_safe=null_keys_match,
    )


def follow_up_outcomes(denom: DataFrame, pool: DataFrame, cfg: MeasureConfig) -> DataFrame:
    """Earliest follow-up per practice for each mature denominator visit.

    Matches are grouped by (visit_id, practice) and attached to every
    denominator row with that visit_id; rows with none get one failure row.
    With ``cfg.null_keys_match`` false, a null mrn matches nothing and each
    row keeps only its own matches.
    """
    if not cfg.null_keys_match:
        return _strict_outcomes(denom, pool, cfg)
    visits = denom.select("visit_id", "mrn", "end_date").distinct()
    hits = (
        _window_matches(visits, pool, cfg.follow_up_days, True)
        .groupBy("visit_id", "practice_name")
        .agg(F.min("visit_date").alias("visit_date"))
    )
    out = join_on_keys(denom, hits, ["visit_id"], "left", null_safe=True)
    return _finish_outcomes(out, cfg)


def _strict_outcomes(denom: DataFrame, pool: DataFrame, cfg: MeasureConfig) -> DataFrame:
    rows = denom.select(*INDEX_VISIT_COLUMNS).distinct()
    hits = (
        _window_matches(rows, pool, cfg.follow_up_days, False)
        .groupBy(*INDEX_VISIT_COLUMNS, "practice_name")
        .agg(F.min("visit_date").alias("visit_date"))
    )
    out = join_on_keys(rows, hits, list(INDEX_VISIT_COLUMNS), "left", null_safe=True)
    return _finish_outcomes(out, cfg)


def _finish_outcomes(out: DataFrame, cfg: MeasureConfig) -> DataFrame:
    return (
        out.filter(F.col(cfg.report_day) < F.lit(cfg.cutoff))
        .withColumn("success", F.col("visit_date").isNotNull().cast("int"))
        .select(*OUTCOME_COLUMNS)
    )


# --------------------------------------------------------------------------
# Reports


def report_label(provider, cfg: MeasureConfig):
    """The report's agency label: case-sensitive rules, 'None' for no provider."""
    return label_by_rules(provider, cfg.report_label_rules, case_sensitive=True, null_label="None")


def provider_attribution(outcomes: DataFrame, detail: DataFrame, cfg: MeasureConfig) -> DataFrame:
    """Distinct agency labels of each reported visit."""
    visits = outcomes.select("visit_id").distinct()
    names = join_on_keys(detail.select("visit_id", "provider"), visits, ["visit_id"], "left_semi")
    return names.select("visit_id", report_label("provider", cfg).alias("provider")).distinct()


def provider_lists(attribution: DataFrame) -> DataFrame:
    """Each visit's labels as an array, ascending with null last."""
    return attribution.groupBy("visit_id").agg(
        F.array_sort(
            F.transform(F.collect_list(F.struct("provider")), lambda s: s["provider"])
        ).alias("providers")
    )


def reported_visits(outcomes: DataFrame, cfg: MeasureConfig) -> DataFrame:
    """One row per reported visit with outcome, month and relabels, without its agencies."""
    return outcomes.select(*REPORT_KEY_COLUMNS).distinct().select(
        "visit_id",
        "mrn",
        "patient_name",
        "birth_date",
        recode("payer_class", cfg.payer_recodes).alias("payer_class"),
        mark_listed("pcp", cfg.marked_pcps, cfg.pcp_mark).alias("pcp"),
        "department",
        "start_date",
        "end_date",
        "age",
        "success",
        complete_month(cfg.report_day, cfg.complete_month_before).alias("month"),
        (F.lit(1) - F.col("success")).cast("int").alias("failure"),
    )


def visit_report(visits: DataFrame, attribution: DataFrame) -> DataFrame:
    """The reported visits with the agency labels of each."""
    report = join_on_keys(visits, provider_lists(attribution), ["visit_id"], "left")
    labels = F.coalesce(F.col("providers"), F.array().cast("array<string>")).alias("providers")
    return report.select(*visits.columns[:-2], labels, *visits.columns[-2:])


def follow_up_detail(outcomes: DataFrame) -> DataFrame:
    """Where and when each reported visit was followed up."""
    return outcomes.select("visit_id", "visit_date", "practice_name").distinct()


def widen_providers(report: DataFrame, slots: int) -> DataFrame:
    """The report with ``providers`` spread into provider_1..provider_N columns."""
    cols = [c for c in report.columns if c != "providers"]
    slot_cols = [
        F.try_element_at(F.col("providers"), F.lit(i + 1)).alias(f"provider_{i + 1}")
        for i in range(slots)
    ]
    pos = cols.index("success") + 1
    return report.select(*cols[:pos], *slot_cols, *cols[pos:])


# --------------------------------------------------------------------------
# One run


# Settings that change only the outcome stage and what follows it.
_OUTCOME_SETTINGS = frozenset({"follow_up_days", "null_keys_match", "as_of", "maturity_days"})
# What the outcome stage and the reports read, by where it comes from.
_WAREHOUSE_STAGES = ("index_visit_detail", "index_visits", "denominator", "outpatient_visits")
_FEED_STAGES = ("feed", "external_visits", "follow_up_pool")


class Measure:
    """All stages of one measure run over one warehouse and one feed.

    Each stage is built once per instance.  With ``work_dir`` set, the
    stages that several others read (index visit detail, denominator,
    outcomes) are written there as Parquet tables when first needed and read
    back.  That shares one computation
    between all consumers, keeps each plan small, and cuts the lineage, so a
    lost executor recomputes from the stage table rather than from the
    warehouse.  ``work_dir`` should be on shared storage.
    """

    def __init__(
        self,
        wh: Warehouse,
        feed_raw: DataFrame | None,
        cfg: MeasureConfig | None = None,
        work_dir: str | None = None,
    ):
        self.wh = wh
        self.feed_raw = feed_raw
        self.cfg = cfg or MeasureConfig()
        self.work_dir = work_dir.rstrip("/") if work_dir else None
        self._variant = 0

    def with_config(self, **changes) -> Measure:
        """The same run with other settings; unaffected stages are shared."""
        stages = ()
        if set(changes) <= _OUTCOME_SETTINGS:
            stages = _WAREHOUSE_STAGES + (() if self.feed_raw is None else _FEED_STAGES)
        return self._variant_of(self.wh, self.feed_raw, self.cfg.with_(**changes), stages)

    def with_feed(self, feed_raw: DataFrame) -> Measure:
        """The same run with another feed; the warehouse stages are shared."""
        return self._variant_of(self.wh, feed_raw, self.cfg, _WAREHOUSE_STAGES)

    def with_follow_up_codes(self, members: DataFrame) -> Measure:
        """The same run with follow-up diagnoses from ``members``, all of them; the index visits are shared.

        ``members`` has the columns of the value_set table.
        """
        cfg = self.cfg.with_(follow_up_value_sets=None)
        stages = ("index_visit_detail", "index_visits", "denominator", "feed", "external_visits")
        return self._variant_of(self.wh.replace(value_set=members), self.feed_raw, cfg, stages)

    def _variant_of(self, wh: Warehouse, feed_raw: DataFrame | None, cfg: MeasureConfig, stages: tuple[str, ...]) -> Measure:
        self._variant += 1
        work = f"{self.work_dir}/variant-{self._variant}" if self.work_dir else None
        other = Measure(wh, feed_raw, cfg, work)
        for name in stages:
            other.__dict__[name] = getattr(self, name)
        return other

    def _shared(self, name: str, df: DataFrame) -> DataFrame:
        if self.work_dir is None:
            return df
        path = f"{self.work_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)

    def written(self, name: str) -> DataFrame:
        """A stage as a table of its own, for callers that read it more than once."""
        return self._shared(f"{name}_rows", getattr(self, name))

    @cached_property
    def code_set_narrow(self) -> DataFrame:
        return code_set(self.wh.diagnosis_code, NARROW_CODE_SET, self.cfg.code_system)

    @cached_property
    def code_set_broad(self) -> DataFrame:
        return code_set(self.wh.diagnosis_code, BROAD_CODE_SET, self.cfg.code_system)

    @cached_property
    def index_codes(self) -> DataFrame:
        return code_set(self.wh.diagnosis_code, self.cfg.index_codes, self.cfg.code_system)

    @cached_property
    def index_visit_detail(self) -> DataFrame:
        return self._shared(
            "index_visit_detail", index_visit_detail(self.wh, self.cfg, self.index_codes)
        )

    @cached_property
    def index_visits(self) -> DataFrame:
        return index_visits(self.index_visit_detail)

    @cached_property
    def acute_encounters(self) -> DataFrame:
        return acute_encounters(self.wh, self.cfg)

    @cached_property
    def excluded_visits(self) -> DataFrame:
        return excluded_visits(self.index_visits, acute_encounter_base(self.wh, self.cfg), self.cfg)

    @cached_property
    def denominator(self) -> DataFrame:
        return self._shared("denominator", denominator(self.index_visits, self.excluded_visits))

    @cached_property
    def follow_up_code_set(self) -> DataFrame:
        return follow_up_code_set(self.wh, self.cfg)

    @cached_property
    def outpatient_visits(self) -> DataFrame:
        return outpatient_visits(self.wh, self.cfg)

    @cached_property
    def feed(self) -> DataFrame:
        if self.feed_raw is None:
            raise ValueError("this run has no feed")
        return clean_feed(self.feed_raw)

    @cached_property
    def external_visits(self) -> DataFrame:
        return external_visits(self.feed, self.cfg)

    @cached_property
    def follow_up_pool(self) -> DataFrame:
        return follow_up_pool(self.outpatient_visits, self.external_visits)

    @cached_property
    def follow_up_outcomes(self) -> DataFrame:
        return self._shared(
            "follow_up_outcomes", follow_up_outcomes(self.denominator, self.follow_up_pool, self.cfg)
        )

    @cached_property
    def provider_attribution(self) -> DataFrame:
        return provider_attribution(self.follow_up_outcomes, self.index_visit_detail, self.cfg)

    @cached_property
    def reported_visits(self) -> DataFrame:
        return reported_visits(self.follow_up_outcomes, self.cfg)

    @cached_property
    def visit_report(self) -> DataFrame:
        return visit_report(self.reported_visits, self.provider_attribution)

    @cached_property
    def follow_up_detail(self) -> DataFrame:
        return follow_up_detail(self.follow_up_outcomes)
