"""Plan shape: measure stages stay inside the JVM and never pair all rows."""

import os

import pytest

from careflow import jobs
from careflow.plans.measure import Measure
from careflow.sources.warehouse import Warehouse, read_table

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
STAGES = (
    "index_visit_detail", "acute_encounters", "excluded_visits", "denominator",
    "outpatient_visits", "external_visits", "follow_up_pool", "follow_up_outcomes",
    "provider_attribution", "visit_report", "follow_up_detail",
)


@pytest.fixture(scope="module")
def lazy_run(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    return Measure(Warehouse.from_dir(spark, root), read_table(spark, root, "external_visit"))


@pytest.mark.parametrize("stage", STAGES)
def test_no_python_or_cartesian_operators(lazy_run, stage):
    plan = getattr(lazy_run, stage)._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{stage} uses {op}"


def test_scans_prune_columns_and_push_filters(lazy_run):
    plan = lazy_run.index_visit_detail._jdf.queryExecution().executedPlan().toString()
    encounter_scan = [line for line in plan.splitlines() if "encounter.parquet" in line and "Scan" in line]
    assert encounter_scan
    assert all("IsNotNull(is_admission)" in s.split("PushedFilters:")[1] for s in encounter_scan)
    assert all("visit_type" not in s for s in encounter_scan)


@pytest.mark.parametrize("stage", ("index_visit_detail", "acute_encounters", "outpatient_visits"))
def test_scans_skip_encounters_before_the_period(lazy_run, stage):
    plan = getattr(lazy_run, stage)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "encounter.parquet" in line and "Scan" in line]
    assert scans
    assert all("GreaterThanOrEqual(start_date_key" in s.split("PushedFilters:")[1] for s in scans)


def test_rates_do_not_read_agencies(spark, data_root):
    rates = jobs.monthly_follow_up_rate(spark, os.path.join(data_root, "sf0.001"))
    plan = rates._jdf.queryExecution().optimizedPlan().toString()
    assert "provider" not in plan and plan.count("Join") == 0


def test_a_written_report_is_computed_once(spark, data_root):
    report = jobs.visit_report(spark, os.path.join(data_root, "sf0.001"))
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan
