"""The measure on a small hand-built scenario with known answers."""

import datetime as dt

import pytest

import golden
from careflow.plans.measure import Measure


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("feed")
    return Measure(golden.warehouse(spark), golden.feed(spark, str(folder)), golden.CONFIG)


def test_index_and_exclusion_counts(run):
    index_ids = {r.visit_id for r in run.index_visits.collect()}
    assert index_ids == {101, 201, 301, 401, 501, 601, 602, 701, 702, 801, 901, 1001, 1201, 1301}
    excluded = {r.visit_id for r in run.excluded_visits.collect()}
    assert excluded == {401, 601, 602}
    denominator = {r.visit_id for r in run.denominator.collect()}
    assert denominator == index_ids - excluded


def test_exclusion_gaps(run):
    pairs = {(r.visit_id, r.acute_visit_id, r.gap) for r in run.excluded_visits.collect()}
    assert pairs == {(401, 402, 7), (601, 602, 0), (602, 601, 0)}


def test_visit_report_matches_expected(run):
    rows = {r.visit_id: r for r in run.visit_report.collect()}
    assert set(rows) == set(golden.EXPECTED)
    for visit, (success, month, providers, _) in golden.EXPECTED.items():
        r = rows[visit]
        assert (r.success, r.month, list(r.providers)) == (success, month, providers), visit
        assert r.failure == 1 - r.success


def test_follow_up_detail_and_attribution(run):
    detail = sorted(
        (r.visit_id, r.visit_date or dt.date.min, r.practice_name or "")
        for r in run.follow_up_detail.collect()
    )
    expected = sorted(
        (v, d or dt.date.min, p or "")
        for v, (_, _, _, fu) in golden.EXPECTED.items() for d, p in fu
    )
    assert detail == expected
    attribution = run.provider_attribution.collect()
    assert len(attribution) == 11
    assert {(r.visit_id, r.provider) for r in attribution if r.visit_id == 101} == {
        (101, "Alpha"), (101, "Beta")
    }


def test_strict_keys_turn_null_mrn_into_failure(run):
    strict = run.with_config(null_keys_match=False)
    base = {r.visit_id: r.success for r in run.visit_report.collect()}
    other = {r.visit_id: r.success for r in strict.visit_report.collect()}
    assert other[1301] == 0 and base[1301] == 1
    assert {k: v for k, v in other.items() if k != 1301} == {
        k: v for k, v in base.items() if k != 1301
    }


def test_feed_skips_other_suffixes_and_aligns_headers(run):
    rows = run.feed.collect()
    assert {r.source_file for r in rows} == {"week1.csv", "week2.csv"}
    by_date = {(r.mrn, r.practice_name, r.last_seen): r.visit_date for r in rows}
    assert by_date[("008", "Clinic A", "2026-02-03")] == dt.date(2026, 2, 3)
    assert by_date[("008", "Practice Y", "2/30/2026")] is None
    assert by_date[(None, "Practice Z", "2/11/2026")] == dt.date(2026, 2, 11)
    assert all(r.extra_1 is None for r in rows)


def test_external_visits_drop_early_and_unreadable(run):
    visits = {(r.mrn, r.practice_name, r.visit_date) for r in run.external_visits.collect()}
    assert ("008", "Practice Y", dt.date(2025, 12, 31)) not in visits
    assert ("008", "Practice X", dt.date(2026, 2, 4)) in visits
    assert len([v for v in visits if v[1] == "Practice X" and v[0] == "008"]) == 2
