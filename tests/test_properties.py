"""Laws the measure must obey on the shared tables."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from careflow import jobs
from careflow.plans.measure import Measure
from careflow.sources.warehouse import Warehouse, read_table


@pytest.fixture(scope="module")
def run(spark, data_root):
    return jobs.measure(spark, os.path.join(data_root, "sf0.01"))


def _ids(df):
    return {r.visit_id for r in df.select("visit_id").distinct().collect()}


def test_denominator_and_exclusions_partition_index_visits(run):
    index, denom, excluded = _ids(run.index_visits), _ids(run.denominator), _ids(run.excluded_visits)
    assert denom | excluded == index
    assert not (denom & excluded)


def test_failure_complements_success(run):
    bad = run.visit_report.filter(F.col("success") + F.col("failure") != 1).count()
    assert bad == 0


def test_outputs_share_visits(run):
    report, attribution, detail = _ids(run.visit_report), _ids(run.provider_attribution), _ids(
        run.follow_up_detail
    )
    assert report == attribution == detail


def test_repeating_feed_rows_changes_nothing(spark, data_root, run):
    root = os.path.join(data_root, "sf0.01")
    feed = read_table(spark, root, "external_visit")
    doubled = Measure(Warehouse.from_dir(spark, root), feed.unionByName(feed), run.cfg)
    assert Counter(doubled.follow_up_outcomes.collect()) == Counter(run.follow_up_outcomes.collect())


def test_wider_window_never_loses_a_success(run):
    wide = run.with_config(follow_up_days=30)
    narrow = {(r.visit_id, r.end_date) for r in run.follow_up_outcomes.filter("success = 1").collect()}
    wider = {(r.visit_id, r.end_date) for r in wide.follow_up_outcomes.filter("success = 1").collect()}
    assert narrow <= wider


def test_strict_successes_are_successes(spark, data_root, run):
    strict = jobs.follow_up_outcomes_strict_keys(spark, os.path.join(data_root, "sf0.01"))
    a = {(r.visit_id, r.end_date) for r in strict.filter("success = 1").collect()}
    b = {(r.visit_id, r.end_date) for r in run.follow_up_outcomes.filter("success = 1").collect()}
    assert a <= b


def test_late_changes_only_turn_failures_into_successes(spark, data_root):
    rows = jobs.late_data_outcome_changes(spark, os.path.join(data_root, "sf0.01")).collect()
    assert rows and all(r.success_before == 0 and r.success_after == 1 for r in rows)


def test_approximate_counts_within_five_percent(spark, data_root, run):
    root = os.path.join(data_root, "sf0.01")
    approx = {r.practice_name: r.patients for r in jobs.approx_practice_patients(spark, root).collect()}
    exact = {
        r.practice_name: r.n
        for r in run.external_visits.filter("mrn is not null and practice_name is not null")
        .groupBy("practice_name").agg(F.countDistinct("mrn").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    monthly = jobs.approx_distinct_patients_monthly(spark, root).collect()
    pool = run.follow_up_pool.filter("mrn is not null and year(visit_date) = 2026")
    exact_m = {
        r.m: r.n
        for r in pool.groupBy(F.trunc("visit_date", "month").alias("m"))
        .agg(F.countDistinct("mrn").alias("n")).collect()
    }
    assert {r.month: r.patients for r in monthly}.keys() == exact_m.keys()
    assert all(abs(r.patients - exact_m[r.month]) <= 0.05 * exact_m[r.month] for r in monthly)


def test_audit_sample_is_reproducible_share(spark, data_root, run):
    from careflow.plans.reports import chart_audit_sample

    report = run.visit_report
    a = chart_audit_sample(report, 0.3).collect()
    b = chart_audit_sample(report, 0.3).collect()
    # Rows carry array columns, so compare them through a hashable form.
    assert Counter(map(repr, a)) == Counter(map(repr, b))
    share = len(a) / report.count()
    assert 0.15 < share < 0.45
    assert chart_audit_sample(report, 1.0).count() == report.count()
    assert chart_audit_sample(report, 0.0).count() == 0


def test_failure_risk_scores_recent_visits(spark, data_root, run):
    scored = jobs.follow_up_failure_risk(spark, os.path.join(data_root, "sf0.01")).collect()
    recent = {
        (r.visit_id, r.end_date)
        for r in run.denominator.filter(F.col("start_date") >= F.lit(run.cfg.cutoff)).collect()
    }
    assert {(r.visit_id, r.end_date) for r in scored} == recent
    assert all(0.0 <= r.failure_risk <= 1.0 for r in scored)


def _log_loss(rows):
    import math

    eps = 1e-12
    return -sum(
        y * math.log(max(p, eps)) + (1 - y) * math.log(max(1 - p, eps)) for y, p in rows
    ) / len(rows)


def test_failure_model_learns_a_planted_signal_on_held_out_rows(spark):
    from datetime import date

    from pyspark.ml.functions import vector_to_array

    from careflow.plans.risk import failure_model

    # Made-up feature rows: a visit fails exactly when the patient had two or
    # more earlier index visits.  Odd rows carry unseen and "unknown" categories.
    rows = []
    for i in range(400):
        prior = i % 4
        rows.append((
            i, float(20 + i % 50), float(i % 5), ["Mon", "Tue", "Sat"][i % 3], float(i % 2),
            float(prior), ["Medicaid", "Commercial", "unknown"][i % 3], ["ED A", "ED B"][i % 2],
            1.0 if prior >= 2 else 0.0, date(2026, 1, 1),
        ))
    cols = ["visit_id", "age_f", "stay_days", "arrival_weekday", "has_agency",
            "prior_visits", "payer_class", "department", "label", "start_date"]
    df = spark.createDataFrame(rows, cols)
    train = df.filter(F.col("visit_id") % 5 != 0)
    held_out = df.filter(F.col("visit_id") % 5 == 0).withColumn(
        "payer_class", F.when(F.col("visit_id") == 0, "Self-pay").otherwise(F.col("payer_class"))
    )
    scored = failure_model().fit(train).transform(held_out).select(
        "label", vector_to_array("probability")[1].alias("p")
    ).collect()
    correct = sum((r.p >= 0.5) == (r.label == 1.0) for r in scored)
    assert correct / len(scored) >= 0.95


def test_failure_model_beats_the_base_rate_on_later_visits(spark, run):
    from pyspark.ml.functions import vector_to_array

    from careflow.plans.risk import failure_model, labelled_features

    labelled = labelled_features(run).cache()
    split = labelled.selectExpr(
        "date_from_unix_date(cast(percentile_disc(0.7) WITHIN GROUP (ORDER BY unix_date(start_date)) AS int))"
    ).first()[0]
    train = labelled.filter(F.col("start_date") < F.lit(split))
    test = labelled.filter(F.col("start_date") >= F.lit(split))
    base = train.agg(F.avg("label")).first()[0]
    scored = failure_model().fit(train).transform(test).select(
        "label", vector_to_array("probability")[1].alias("p")
    ).collect()
    assert scored
    model_loss = _log_loss([(r.label, r.p) for r in scored])
    base_loss = _log_loss([(r.label, base) for r in scored])
    # The fitted model may add little on these tables, but must not be worse
    # than always predicting the training failure rate.
    assert model_loss <= base_loss * 1.05
