"""Reviews of the measure over small made-up visits, and revisions against a full run for each date."""

import datetime as dt
import os
import random
from itertools import groupby

from pyspark.sql import functions as F

from careflow import jobs
from careflow.config import MeasureConfig
from careflow.operators.periods import with_period_start
from careflow.plans import reviews
from careflow.plans.measure import Measure
from careflow.plans.reports import monthly_follow_up_rate
from careflow.sources.warehouse import Warehouse, read_table

D = dt.date
OUTCOMES = "patient_id long, mrn string, patient_name string, visit_id long, start_date date, end_date date, success int"


def longest_series(visits):
    """(length, first start, last start, ongoing) of the latest longest series of failures."""
    best, place = None, 0
    for success, group in groupby(visits, key=lambda v: v[3]):
        group = list(group)
        place += len(group)
        if not success and (best is None or len(group) >= best[0]):
            best = (len(group), group[0][1], group[-1][1], place == len(visits))
    return best


def test_repeat_failures_against_a_plain_search(spark):
    rng = random.Random(8)
    rows, expected = [], {}
    for patient in range(60):
        days = sorted(rng.choices(range(120), k=rng.choice([1, 2, 5, 40])))
        visits = [(v, D(2026, 1, 1) + dt.timedelta(d), D(2026, 1, 1) + dt.timedelta(d + v % 2), rng.random() < 0.4) for v, d in enumerate(days)]
        visits.sort(key=lambda v: (v[1], v[2], v[0]))
        found = longest_series(visits)
        if found and found[0] >= 2:
            expected[patient] = found
        for k in (0, 1):  # a visit may come back for each practice and attribute
            rows += [(patient, [None, "7"][k], "X" * (k + 1), v, s, e, int(ok)) for v, s, e, ok in visits]
    found = reviews.repeat_failure_patients(spark.createDataFrame(rows, OUTCOMES)).collect()
    assert {r.patient_id: (r.failures_in_row, r.first_start, r.last_start, r.ongoing) for r in found} == expected
    assert {(r.mrn, r.patient_name) for r in found} == {("7", "X")}


def test_expected_successes_add_up(spark):
    rows = [("A", 30, 1, ["x", "y", "x"]), ("A", 30, 0, ["x"]), (None, None, 0, [None]), (None, None, 1, ["None"]), ("B", 4, 0, ["z"])]
    report = spark.createDataFrame(rows, "payer_class string, age int, success int, providers array<string>")
    found = {r.provider: tuple(r)[1:] for r in reviews.agency_rate_vs_expected(report).collect()}
    assert found == {"x": (2, 1, 1.0, 1.0), "y": (1, 1, 0.5, 2.0), None: (1, 0, 0.5, 0.0), "None": (1, 1, 0.5, 2.0), "z": (1, 0, 0.0, None)}


def test_revisions_equal_a_measure_over_what_was_known(spark, data_root):
    root, as_of = os.path.join(data_root, "sf0.01"), D(2026, 5, 1)
    dates = [D(2026, 4, 1), as_of]
    history = jobs.rate_revision_history(spark, root, dates).collect()
    alone = jobs.rate_revision_history(spark, root, [as_of]).collect()
    rows = sorted(tuple(r)[1:] for r in history if r.as_of == as_of)
    assert rows == sorted(tuple(r)[1:] for r in alone)
    wh, feed = Warehouse.from_dir(spark, root), read_table(spark, root, "external_visit")
    known = wh.replace(encounter=wh.encounter.filter(F.col("start_date_key") < 20260501))
    then = Measure(known, feed.filter(F.col("loaded_at") < F.lit("2026-05-01")), MeasureConfig(as_of=as_of))
    assert rows == sorted(map(tuple, monthly_follow_up_rate(then.reported_visits).collect())) and len(rows) == 3


def test_periods_against_joining_intervals_one_by_one(spark):
    rng, rows, expected = random.Random(5), [], {}
    for key in (None, "a", "b", "c"):
        for start in rng.choices(range(0, 3000, 10), k=80 if key == "b" else 12):
            rows.append((key, start, None if rng.random() < 0.02 else start + rng.choice([0, 3, 10, 25, 200]), len(rows)))
        open_start, reached = None, None
        for _, start, end, number in sorted((r for r in rows if r[0] == key), key=lambda r: r[1]):
            if reached is None or start > reached:
                open_start = start
            reached = max(reached or 0, 10**6 if end is None else end)
            expected[number] = open_start
    moment = lambda hours: None if hours is None else dt.datetime(2026, 1, 1) + dt.timedelta(hours=hours)
    table = spark.createDataFrame([(k, moment(s), moment(e), n) for k, s, e, n in rows], "k string, s timestamp_ntz, e timestamp_ntz, n int")
    found = {r.n: r.period_start for r in with_period_start(table, ["k"], "s", "e").collect()}
    assert found == {n: moment(start) for n, start in expected.items()}
    assert with_period_start(table.limit(0), ["k"], "s", "e").count() == 0


def test_continuity_counts_each_agency_of_a_visit(spark):
    attribution = spark.createDataFrame([(1, "A"), (1, "B"), (2, "A"), (None, "A"), (3, None), (3, "None")], "visit_id long, provider string")
    day = D(2026, 3, 1)
    detail = spark.createDataFrame([(1, day, "pa"), (1, day, "x"), (2, None, None), (None, day, None)], "visit_id long, visit_date date, practice_name string")
    practices = spark.createDataFrame([("A", "pa"), ("A", "pa"), ("B", "pb")], "provider string, practice_name string")
    found = {r.provider: tuple(r)[1:] for r in reviews.agency_follow_up_continuity(attribution, detail, practices).collect()}
    assert found == {"A": (3, 1, 1, 1, 1 / 3), "B": (1, 0, 1, 0, 0.0)}


def test_new_follow_up_codes_change_only_outcomes(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    members = read_table(spark, root, "value_set").filter(F.trim("set_name").isin("MH DIAGNOSIS SET 2025", "SELF HARM SET 2025"))
    same = jobs.follow_up_code_update_impact(spark, root, members.union(members)).collect()
    assert same and all(r.gained == r.lost == 0 and r.rate_old == r.rate_new for r in same)
    rates = {r.month: (r.visits, r.successes) for r in jobs.monthly_follow_up_rate(spark, root).collect()}
    none = jobs.follow_up_code_update_impact(spark, root, members.limit(0)).collect()
    assert {r.month: (r.visits, r.successes_old) for r in none} == rates
    assert all(r.gained == 0 and r.successes_new == r.successes_old - r.lost for r in none) and sum(r.lost for r in none) > 0


def test_code_changes_name_what_only_one_list_has(spark):
    old, new = (spark.createDataFrame([(c,) for c in codes], "code string") for codes in (["F1", "F2", "F2"], ["F2", "F9"]))
    assert {tuple(r) for r in reviews.follow_up_code_changes(old, new).collect()} == {("F1", "dropped"), ("F9", "added")}


def test_admission_run_leaves_other_reports_alone(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    jobs.follow_up_measure_run(spark, root, scratch)
    before = {p: os.path.getmtime(p) for p in (os.path.join(scratch, n) for n in os.listdir(scratch))}
    rows = jobs.admission_follow_up_run(spark, root, scratch)
    assert rows.filter("end_date is null or end_date >= '2026-06-17'").count() == 0
    written = spark.read.option("header", True).option("escape", '"').csv(f"{scratch}/admissions/visit_report")
    assert written.count() == rows.count() > 0
    assert before == {p: os.path.getmtime(p) for p in before}
