"""Reports built on the measure stages: rates, counts, worklists and audits.

Each function takes the stage DataFrames it needs and returns a lazy
DataFrame.  Rates are computed from pre-aggregated counts, so no report
gathers a whole group into one task.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careflow.config import MeasureConfig
from careflow.functions.dates import at_midnight, days_between, month_start
from careflow.functions.text import collapse_space, equals_folded, label_by_rules, normalized_code
from careflow.operators.joins import join_on_keys
from careflow.operators.temporal import band_anti, band_join, band_semi
from careflow.sources.warehouse import Warehouse


def _rate(successes: str = "successes", visits: str = "visits") -> Column:
    return (F.col(successes) / F.col(visits)).cast("double").alias("rate")


def rate_by(report: DataFrame, *keys: str) -> DataFrame:
    """Visits, successes and follow-up rate per group; null is its own group."""
    return (
        report.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.sum("success").cast("long").alias("successes"),
        )
        .select(*keys, "visits", "successes", _rate())
    )


def _agency_rows(report: DataFrame) -> DataFrame:
    """One row per report row and distinct label in its provider list."""
    return report.withColumn("provider", F.explode(F.array_distinct("providers")))


# --------------------------------------------------------------------------
# Follow-up rates


def monthly_follow_up_rate(report: DataFrame) -> DataFrame:
    return rate_by(report.filter(F.col("month").isNotNull()), "month")


def follow_up_rate_by_month_payer(report: DataFrame) -> DataFrame:
    return rate_by(report.filter(F.col("month").isNotNull()), "month", "payer_class")


def follow_up_rate_by_department_month(report: DataFrame) -> DataFrame:
    return rate_by(report.filter(F.col("month").isNotNull()), "month", "department")


def agency_follow_up_rate_monthly(report: DataFrame) -> DataFrame:
    return rate_by(_agency_rows(report.filter(F.col("month").isNotNull())), "month", "provider")


def follow_up_rate_by_payer(report: DataFrame) -> DataFrame:
    return rate_by(report, "payer_class")


def follow_up_rate_by_pcp(report: DataFrame) -> DataFrame:
    return rate_by(report, "pcp")


def follow_up_rate_by_department(report: DataFrame) -> DataFrame:
    return rate_by(report, "department")


def follow_up_rate_by_agency(report: DataFrame) -> DataFrame:
    return rate_by(_agency_rows(report), "provider")


def index_visit_age_profile(report: DataFrame) -> DataFrame:
    return rate_by(report, "age").select("age", "visits", "successes")


def patient_follow_up_summary(report: DataFrame) -> DataFrame:
    return report.groupBy("mrn").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("success").cast("long").alias("successes"),
        F.max("start_date").alias("last_start_date"),
    )


# --------------------------------------------------------------------------
# Days to follow-up


def days_to_follow_up(outcomes: DataFrame) -> DataFrame:
    """First follow-up date at any practice per (visit_id, end_date)."""
    return (
        outcomes.groupBy("visit_id", "end_date")
        .agg(F.min("visit_date").alias("first_follow_up"))
        .withColumn("days", days_between("first_follow_up", "end_date"))
    )


def follow_up_gap_histogram(days: DataFrame) -> DataFrame:
    return (
        days.filter(F.col("days").isNotNull())
        .groupBy("days")
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def nearest_rank_percentiles(
    values: DataFrame, group: str, value: str, fractions: dict[str, float]
) -> DataFrame:
    """Exact nearest-rank percentiles of an integer column per group.

    Values are first counted per (group, value), so the window runs over one
    row per distinct value rather than over every input row.  Percentile p is
    the smallest value with at least p of the group's values at or below it.
    """
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_k"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum("_k").over(w)).withColumn(
        "_n", F.sum("_k").over(Window.partitionBy(group))
    )
    aggs = [F.max("_n").alias("n")]
    for name, p in fractions.items():
        aggs.append(
            F.min(F.when(F.col("_cum") >= F.ceil(F.col("_n") * F.lit(p)), F.col(value)))
            .cast("int")
            .alias(name)
        )
    return cum.groupBy(group).agg(*aggs)


def follow_up_gap_percentiles(report: DataFrame, days: DataFrame) -> DataFrame:
    followed = report.filter(F.col("month").isNotNull() & (F.col("success") == 1)).select(
        "visit_id", "end_date", "month"
    )
    joined = join_on_keys(followed, days.select("visit_id", "end_date", "days"),
                          ["visit_id", "end_date"], "inner")
    vals = joined.filter(F.col("days").isNotNull())
    return nearest_rank_percentiles(vals, "month", "days", {"p50": 0.5, "p90": 0.9}).select(
        "month", F.col("n").cast("long").alias("n"), "p50", "p90"
    )


def follow_up_30_day_report(outcomes_7: DataFrame, outcomes_30: DataFrame) -> DataFrame:
    """Seven- and thirty-day success per mature (visit_id, end_date)."""

    def per_visit(o: DataFrame, name: str) -> DataFrame:
        return o.groupBy("visit_id", "end_date").agg(F.max("success").cast("int").alias(name))

    return join_on_keys(
        per_visit(outcomes_7, "success_7"),
        per_visit(outcomes_30, "success_30"),
        ["visit_id", "end_date"],
        "inner",
    ).select("visit_id", "end_date", "success_7", "success_30")


def follow_up_cumulative_curve(
    report: DataFrame, denom: DataFrame, pool: DataFrame, cfg: MeasureConfig, last_day: int = 30
) -> DataFrame:
    """Share of each complete month's visits followed up by each day after discharge.

    Every month has a row for each day from 0 to ``last_day``.
    """
    first = (
        band_join(
            denom.select("visit_id", "mrn", "end_date").distinct(),
            pool.select(F.col("mrn").alias("_pool_mrn"), "visit_date").distinct(),
            left_key="mrn",
            right_key="_pool_mrn",
            left_date="end_date",
            right_date="visit_date",
            low=0,
            high=last_day,
            null_safe=cfg.null_keys_match,
        )
        .groupBy("visit_id")
        .agg(F.min(days_between("visit_date", "end_date")).alias("first_day"))
    )
    visits = report.filter(F.col("month").isNotNull()).select("month", "visit_id")
    counted = join_on_keys(visits, first, ["visit_id"], "left").groupBy("month", "first_day").count()
    reached = F.when(F.col("first_day") <= F.col("day"), F.col("count")).otherwise(0)
    return (
        counted.withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(last_day))))
        .groupBy("month", "day")
        .agg(F.sum("count").alias("visits"), F.sum(reached).alias("followed_up"))
        .withColumn("share", F.col("followed_up") / F.col("visits"))
    )


def follow_up_by_practice(detail: DataFrame) -> DataFrame:
    return (
        detail.filter(F.col("practice_name").isNotNull())
        .select("practice_name", "visit_id")
        .distinct()
        .groupBy("practice_name")
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def follow_up_source_mix(
    denom: DataFrame, outpatient: DataFrame, external: DataFrame, cfg: MeasureConfig
) -> DataFrame:
    """Mature visits by where their follow-up was found: warehouse, feed, both, none."""
    base = (
        denom.filter(F.col(cfg.report_day) < F.lit(cfg.cutoff))
        .select("visit_id", "mrn", "end_date")
        .distinct()
    )

    def found_in(source: DataFrame, flag: str) -> DataFrame:
        hits = band_semi(
            base,
            source.select(F.col("mrn").alias("_src_mrn"), F.col("visit_date").alias("_src_date")),
            left_key="mrn",
            right_key="_src_mrn",
            left_date="end_date",
            right_date="_src_date",
            low=0,
            high=cfg.follow_up_days,
            null_safe=cfg.null_keys_match,
        )
        return hits.withColumn(flag, F.lit(True))

    keys = ["visit_id", "mrn", "end_date"]
    flagged = join_on_keys(base, found_in(outpatient, "w"), keys, "left")
    flagged = join_on_keys(flagged, found_in(external, "f"), keys, "left")
    w, f = F.coalesce(F.col("w"), F.lit(False)), F.coalesce(F.col("f"), F.lit(False))
    source = (
        F.when(w & f, "both").when(w, "warehouse").when(f, "feed").otherwise("none")
    )
    return flagged.groupBy(source.alias("source")).agg(F.count(F.lit(1)).alias("visits"))


# --------------------------------------------------------------------------
# Worklists


def care_gap_worklist(denom: DataFrame, pool: DataFrame, cfg: MeasureConfig) -> DataFrame:
    """Recent visits whose follow-up window is open and has no follow-up yet."""
    as_of = F.lit(cfg.as_of)
    base = (
        denom.filter(
            F.col("end_date").isNotNull()
            & (F.col("end_date") <= as_of)
            & (F.date_add("end_date", cfg.follow_up_days) >= as_of)
        )
        .select("visit_id", "mrn", "patient_name", "end_date")
        .distinct()
    )
    open_rows = band_anti(
        base,
        pool.select(F.col("mrn").alias("_pool_mrn"), F.col("visit_date").alias("_pool_date")),
        left_key="mrn",
        right_key="_pool_mrn",
        left_date="end_date",
        right_date="_pool_date",
        low=0,
        high=cfg.follow_up_days,
        null_safe=cfg.null_keys_match,
        condition=F.col("_pool_date") <= as_of,
    )
    due = F.date_add("end_date", cfg.follow_up_days)
    return open_rows.select(
        "visit_id", "mrn", "patient_name", "end_date",
        due.alias("due_date"), days_between(due, as_of).alias("days_left"),
    )


def missed_follow_up_alerts(denom: DataFrame, pool: DataFrame, cfg: MeasureConfig) -> DataFrame:
    """Visits whose window closed before the report date with no follow-up."""
    base = (
        denom.filter(
            F.col("end_date").isNotNull()
            & (F.date_add("end_date", cfg.follow_up_days) < F.lit(cfg.as_of))
        )
        .select("visit_id", "mrn", "end_date")
        .distinct()
    )
    missed = band_anti(
        base,
        pool.select(F.col("mrn").alias("_pool_mrn"), F.col("visit_date").alias("_pool_date")),
        left_key="mrn",
        right_key="_pool_mrn",
        left_date="end_date",
        right_date="_pool_date",
        low=0,
        high=cfg.follow_up_days,
        null_safe=cfg.null_keys_match,
    )
    return missed.select(
        "visit_id", "mrn", "end_date", F.date_add("end_date", cfg.follow_up_days).alias("due_date")
    )


def agency_roster(report: DataFrame, attribution: DataFrame) -> DataFrame:
    """Each agency's reported visits, for sharing with that agency."""
    labels = attribution.filter(
        F.col("provider").isNotNull() & (F.col("provider") != "None")
    )
    rows = join_on_keys(
        report.select("visit_id", "mrn", "patient_name", "start_date", "end_date", "success"),
        labels,
        ["visit_id"],
        "inner",
    )
    return rows.select(
        "provider", "visit_id", "mrn", "patient_name", "start_date", "end_date", "success"
    ).distinct()


def chart_audit_sample(report: DataFrame, fraction: float = 0.1, seed: int = 2026) -> DataFrame:
    """A reproducible random share of reported visits for chart review.

    Selection hashes each visit's identity with the seed, so a rerun, a retry
    after a lost executor or another partitioning draws the same visits, and
    every row of a visit is drawn together.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    buckets = 1_000_000
    draw = F.pmod(F.xxhash64(F.lit(seed), "visit_id", "end_date"), F.lit(buckets))
    return report.filter(draw < F.lit(int(round(fraction * buckets)))).withColumn(
        "audit_seed", F.lit(seed)
    )


def late_data_outcome_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Visits whose success changed between two outcome computations."""

    def per_visit(o: DataFrame, name: str) -> DataFrame:
        return o.groupBy("visit_id", "end_date").agg(F.max("success").cast("int").alias(name))

    joined = join_on_keys(
        per_visit(before, "success_before"),
        per_visit(after, "success_after"),
        ["visit_id", "end_date"],
        "inner",
    )
    return joined.filter(F.col("success_before") != F.col("success_after")).select(
        "visit_id", "end_date", "success_before", "success_after"
    )


# --------------------------------------------------------------------------
# Index-visit profiles


def index_code_counts(detail: DataFrame) -> DataFrame:
    return detail.groupBy(normalized_code("code").alias("code")).agg(
        F.count_distinct("visit_id").alias("visits"),
        F.count_distinct("patient_id").alias("patients"),
    )


def index_visit_counts_monthly(index: DataFrame) -> DataFrame:
    return index.groupBy(month_start("start_date").alias("month"), "department").agg(
        F.count_distinct("visit_id").alias("visits"),
        F.count_distinct("patient_id").alias("patients"),
    )


def frequent_ed_patients(index: DataFrame, min_visits: int = 4) -> DataFrame:
    return (
        index.filter(F.col("visit_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count_distinct("visit_id").alias("index_visits"),
            F.min("start_date").alias("first_start"),
            F.max("start_date").alias("last_start"),
        )
        .filter(F.col("index_visits") >= min_visits)
    )


def ed_return_rate_monthly(index: DataFrame, excluded: DataFrame) -> DataFrame:
    visits = (
        index.filter(F.col("end_date").isNotNull() & F.col("visit_id").isNotNull())
        .select(month_start("end_date").alias("month"), "visit_id")
        .distinct()
    )
    returned = excluded.select(F.col("visit_id").alias("_rid")).distinct()
    flagged = visits.join(returned, F.col("visit_id") == F.col("_rid"), "left")
    return (
        flagged.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("index_visits"),
            F.count("_rid").alias("returns"),
        )
        .select("month", "index_visits", "returns", _rate("returns", "index_visits"))
    )


def exclusion_reasons(excluded: DataFrame) -> DataFrame:
    first = F.min(F.struct("gap", "acute_visit_id"))
    return (
        excluded.groupBy("visit_id", "end_date")
        .agg(first.alias("_first"), F.count_distinct("acute_visit_id").alias("acute_visits"))
        .select(
            "visit_id",
            "end_date",
            F.col("_first.gap").alias("gap"),
            F.col("_first.acute_visit_id").alias("first_acute_visit_id"),
            "acute_visits",
        )
    )


def measure_funnel_monthly(
    index: DataFrame, excluded: DataFrame, denom: DataFrame, report: DataFrame,
    cfg: MeasureConfig,
) -> DataFrame:
    """Index, excluded, immature, reported and successful visits per arrival month."""
    month = month_start("start_date").alias("month")
    idx = index.select(month, "visit_id").distinct()
    removed = excluded.select(F.col("visit_id").alias("_xid")).distinct()
    parts = [
        idx.withColumn("kind", F.lit("index_visits")),
        idx.join(removed, F.col("visit_id") == F.col("_xid"), "left_semi").withColumn(
            "kind", F.lit("excluded")
        ),
        denom.filter(F.col(cfg.report_day) >= F.lit(cfg.cutoff))
        .select(month, "visit_id").distinct().withColumn("kind", F.lit("immature")),
        report.select(month, "visit_id").distinct().withColumn("kind", F.lit("reported")),
        report.filter(F.col("success") == 1)
        .select(month, "visit_id").distinct().withColumn("kind", F.lit("successes")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    kinds = ["index_visits", "excluded", "immature", "reported", "successes"]
    counts = stacked.groupBy("month").agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in kinds]
    )
    return counts.filter(F.col("index_visits") > 0).select("month", *kinds)


def care_team_missed_overlaps(
    encounters: DataFrame, wh: Warehouse, cfg: MeasureConfig
) -> DataFrame:
    """Assignments overlapping an index stay that the endpoint test misses.

    ``encounters`` holds the qualifying index encounters with their current
    patient version (``index_encounters``).
    """
    stays = encounters.filter(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    ).select("visit_id", "patient_version_key", "start_date", "end_date").distinct()
    team = wh.care_team.filter(
        equals_folded("care_role", cfg.care_role) & F.col("start_ts").isNotNull()
    ).select(
        F.col("patient_version_key").alias("_ct_version"),
        "care_team_key", "provider_key", "start_ts", "end_ts",
    )
    starts, ends = at_midnight("start_date"), at_midnight("end_date")

    def inside(ts: Column) -> Column:
        return F.coalesce(ts.between(F.col("start_ts"), F.col("end_ts")), F.lit(False))

    overlap = (F.col("start_ts") < at_midnight(F.date_add("end_date", 1))) & (
        F.col("end_ts").isNull() | (F.col("end_ts") >= starts)
    )
    missed = stays.join(
        team,
        (F.col("patient_version_key") == F.col("_ct_version"))
        & overlap & ~inside(starts) & ~inside(ends),
    )
    names = wh.provider.select("provider_key", F.col("provider_name").alias("provider"))
    return (
        missed.join(names, "provider_key", "left")
        .select("visit_id", "care_team_key", "provider", "start_ts", "end_ts")
        .distinct()
    )


def agency_label_comparison(detail: DataFrame, cfg: MeasureConfig) -> DataFrame:
    """Warehouse-side and report-side agency labels of each provider name."""
    names = detail.filter(F.col("provider").isNotNull()).select("provider").distinct()
    out = names.select(
        "provider",
        label_by_rules("provider", cfg.warehouse_label_rules, case_sensitive=False).alias("sql_label"),
        label_by_rules("provider", cfg.report_label_rules, case_sensitive=True).alias("report_label"),
    )
    return out.withColumn("differs", ~F.col("sql_label").eqNullSafe(F.col("report_label")))


def agency_caseload_monthly(wh: Warehouse, cfg: MeasureConfig) -> DataFrame:
    """Distinct patients each agency carries per month of the measurement period."""
    first = cfg.period_start.replace(day=1)
    last = (cfg.as_of - timedelta(days=1)).replace(day=1)
    team = wh.care_team.filter(
        equals_folded("care_role", cfg.care_role) & F.col("start_ts").isNotNull()
    )
    lo = F.greatest(F.trunc(F.to_date("start_ts"), "month"), F.lit(first))
    hi = F.least(F.coalesce(F.trunc(F.to_date("end_ts"), "month"), F.lit(last)), F.lit(last))
    months = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>")
    )
    spans = team.select(
        "patient_version_key", "provider_key", F.explode(months).alias("month")
    )
    current = wh.patient.filter(F.col("is_current")).select("patient_version_key", "patient_id")
    names = wh.provider.select("provider_key", "provider_name")
    rows = spans.join(current, "patient_version_key").join(names, "provider_key", "left")
    label = label_by_rules("provider_name", cfg.report_label_rules, case_sensitive=True)
    return (
        rows.select("month", label.alias("label"), "patient_id")
        .groupBy("month", "label")
        .agg(F.count_distinct("patient_id").alias("patients"))
    )


# --------------------------------------------------------------------------
# Follow-up sources


def outpatient_mrn_fanout(outpatient: DataFrame) -> DataFrame:
    return (
        outpatient.filter(F.col("visit_id").isNotNull() & F.col("mrn").isNotNull())
        .groupBy("visit_id")
        .agg(F.count_distinct("mrn").alias("mrns"))
        .filter(F.col("mrns") >= 2)
    )


def practice_name_near_duplicates(pool: DataFrame) -> DataFrame:
    return (
        pool.filter(F.col("practice_name").isNotNull())
        .groupBy(collapse_space("practice_name").alias("normalized"))
        .agg(F.count_distinct("practice_name").alias("spellings"))
        .filter(F.col("spellings") >= 2)
    )


def top_follow_up_practices(pool: DataFrame, year: int, top: int = 20) -> DataFrame:
    """The practices with the most candidate follow-up visits in ``year``."""
    counts = (
        pool.filter(
            F.col("practice_name").isNotNull()
            & (F.col("visit_date") >= F.lit(date(year, 1, 1)))
            & (F.col("visit_date") < F.lit(date(year + 1, 1, 1)))
        )
        .groupBy("practice_name")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    ranked = counts.orderBy(F.desc("visits"), F.asc("practice_name")).limit(top)
    w = Window.orderBy(F.desc("visits"), F.asc("practice_name"))
    return ranked.select(F.row_number().over(w).alias("rank"), "practice_name", "visits")


def distinct_count(col: str, rsd: float | None) -> Column:
    """Distinct values of ``col``: exact by default, a sketch when ``rsd`` is given.

    The exact count is a two-phase aggregation (distinct pairs, then a
    count), so it scales like any grouped count.  A HyperLogLog sketch uses
    a fixed amount of memory per group but can miss by a whole patient on a
    small group, more than 5%, so it is opt-in for very large groups.
    """
    expr = F.count_distinct(col) if rsd is None else F.approx_count_distinct(col, rsd)
    return expr.cast("double")


def approx_distinct_patients_monthly(
    pool: DataFrame, year: int, rsd: float | None = None
) -> DataFrame:
    return (
        pool.filter(
            F.col("mrn").isNotNull()
            & (F.col("visit_date") >= F.lit(date(year, 1, 1)))
            & (F.col("visit_date") < F.lit(date(year + 1, 1, 1)))
        )
        .groupBy(month_start("visit_date").alias("month"))
        .agg(distinct_count("mrn", rsd).alias("patients"))
    )


def approx_practice_patients(external: DataFrame, rsd: float | None = None) -> DataFrame:
    return (
        external.filter(F.col("mrn").isNotNull() & F.col("practice_name").isNotNull())
        .groupBy("practice_name")
        .agg(distinct_count("mrn", rsd).alias("patients"))
    )
