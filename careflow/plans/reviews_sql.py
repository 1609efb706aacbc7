"""Reference SQL for the jobs of :mod:`careflow.plans.reviews`, written for DuckDB."""

from __future__ import annotations

from careflow.plans.reference_sql import MEASURE_STAGES, REPORT_LABEL_CASE
from careflow.plans.reports_sql import AGENCY_ROWS, _with

REPEAT_FAILURE_PATIENTS_SQL = _with(
    """reported AS (
  SELECT DISTINCT patient_id, visit_id, start_date, end_date, success FROM follow_up_outcomes
),
placed AS (
  SELECT *, row_number() OVER w AS place, count(*) OVER (PARTITION BY patient_id) AS visits,
    sum(success) OVER (w ROWS UNBOUNDED PRECEDING) AS series
  FROM reported
  WINDOW w AS (PARTITION BY patient_id ORDER BY start_date NULLS LAST, end_date NULLS LAST, visit_id NULLS LAST)
),
runs AS (
  SELECT patient_id, series, count(*) AS failures_in_row, arg_min(start_date, place) AS first_start,
    arg_max(start_date, place) AS last_start, max(place) = max(visits) AS ongoing
  FROM placed WHERE success = 0 GROUP BY patient_id, series HAVING count(*) >= 2
),
names AS (SELECT patient_id, min(mrn) AS mrn, min(patient_name) AS patient_name FROM follow_up_outcomes GROUP BY patient_id)""",
    """SELECT patient_id, mrn, patient_name, failures_in_row, first_start, last_start, ongoing
FROM runs JOIN names USING (patient_id)
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY failures_in_row DESC, series DESC) = 1""",
)

FOLLOW_UP_NEAR_MISSES_SQL = _with(
    "",
    """SELECT patient_id, visit_id, start_date, end_date,
  bool_or(EXISTS (SELECT 1 FROM follow_up_pool f WHERE f.mrn IS NOT DISTINCT FROM o.mrn
    AND f.visit_date BETWEEN o.end_date + 8 AND o.end_date + 30)) AS late_visit,
  bool_or(EXISTS (SELECT 1 FROM follow_up_pool f JOIN patient p ON ltrim(p.mrn, '0') = ltrim(f.mrn, '0')
    WHERE p.patient_id = o.patient_id AND ltrim(f.mrn, '0') <> ''
    AND f.visit_date BETWEEN o.end_date AND o.end_date + 7)) AS other_number_visit,
  bool_or(EXISTS (SELECT 1 FROM encounter e JOIN calendar_day c ON c.date_key = e.start_date_key
    WHERE e.patient_id = o.patient_id AND NOT e.is_admission AND upper(rtrim(e.admission_type)) = 'NOT APPLICABLE'
    AND c.calendar_date BETWEEN o.end_date AND o.end_date + 7)) AS other_outpatient_visit
FROM follow_up_outcomes o WHERE success = 0 GROUP BY patient_id, visit_id, start_date, end_date""",
)

CARE_TEAM_VERSION_LOSSES_SQL = _with(
    f"""lost AS (
  SELECT DISTINCT {REPORT_LABEL_CASE.format(p='n.provider_name')} AS provider, t.care_team_key, o.visit_id
  FROM follow_up_outcomes o
  JOIN patient v ON v.patient_id = o.patient_id AND NOT v.is_current
  JOIN care_team t ON t.patient_version_key = v.patient_version_key AND upper(rtrim(t.care_role)) = 'BEHAVIORAL HEALTH AGENCY'
    AND (CAST(o.start_date AS TIMESTAMP) BETWEEN t.start_ts AND t.end_ts OR CAST(o.end_date AS TIMESTAMP) BETWEEN t.start_ts AND t.end_ts)
  LEFT JOIN provider n ON n.provider_key = t.provider_key
),
visits AS (
  SELECT provider, visit_id, NOT EXISTS (SELECT 1 FROM provider_attribution a
      WHERE a.visit_id IS NOT DISTINCT FROM l.visit_id AND a.provider IS NOT DISTINCT FROM l.provider) AS unlabelled
  FROM (SELECT DISTINCT provider, visit_id FROM lost) l
)""",
    """SELECT a.provider, a.assignments, v.visits, v.unlabelled AS unlabelled_visits
FROM (SELECT provider, count(DISTINCT care_team_key) AS assignments FROM lost GROUP BY provider) a
JOIN (SELECT provider, count(*) AS visits, count(*) FILTER (unlabelled) AS unlabelled FROM visits GROUP BY provider) v
  ON v.provider IS NOT DISTINCT FROM a.provider""",
)

AGENCY_RATE_VS_EXPECTED_SQL = _with(
    AGENCY_ROWS
    + """,
alike AS (SELECT payer_class, age, avg(success) AS rate FROM visit_report GROUP BY payer_class, age)""",
    """SELECT provider_label AS provider, count(*) AS visits, CAST(sum(success) AS BIGINT) AS successes, sum(rate) AS expected,
  CASE WHEN sum(rate) > 0 THEN sum(success) / sum(rate) END AS ratio
FROM agency_rows r JOIN alike e ON e.payer_class IS NOT DISTINCT FROM r.payer_class AND e.age IS NOT DISTINCT FROM r.age
GROUP BY provider_label""",
)

RATE_REVISION_HISTORY_SQL = _with(
    """dates AS (SELECT unnest([DATE '2026-03-01', DATE '2026-04-01', DATE '2026-05-01', DATE '2026-06-01', DATE '2026-07-01']) AS as_of),
known_index AS (SELECT as_of, i.* FROM dates JOIN index_visits i ON i.start_date < as_of),
known_denominator AS (
  SELECT * FROM known_index k WHERE NOT EXISTS (
    SELECT 1 FROM known_index i JOIN acute_encounters a ON a.patient_id = i.patient_id AND a.visit_id <> i.visit_id
      AND a.start_date BETWEEN i.end_date AND i.end_date + 7 AND a.start_date < i.as_of
    WHERE i.visit_id = k.visit_id AND i.as_of = k.as_of)
),
known_pool AS (
  SELECT DISTINCT as_of, mrn, visit_date FROM dates JOIN outpatient_visits ON visit_date < as_of
  UNION
  SELECT as_of, mrn, visit_date FROM dates JOIN feed_load ON loaded_at < CAST(as_of AS TIMESTAMP) WHERE visit_date >= DATE '2026-01-01'
),
known_hits AS (
  SELECT DISTINCT d.as_of, d.visit_id FROM known_denominator d
  JOIN known_pool f ON f.as_of = d.as_of AND f.mrn IS NOT DISTINCT FROM d.mrn AND f.visit_date BETWEEN d.end_date AND d.end_date + 7
),
known_report AS (
  SELECT DISTINCT d.as_of, d.visit_id, mrn, patient_name, birth_date, payer_class, pcp, department, start_date, end_date, age,
    CASE WHEN h.as_of IS NULL THEN 0 ELSE 1 END AS success
  FROM known_denominator d LEFT JOIN known_hits h ON h.as_of = d.as_of AND h.visit_id IS NOT DISTINCT FROM d.visit_id
  WHERE start_date < d.as_of - 14 AND date_trunc('month', start_date) < date_trunc('month', d.as_of - 14)
)""",
    """SELECT as_of, CAST(date_trunc('month', start_date) AS DATE) AS month, count(*) AS visits,
  CAST(sum(success) AS BIGINT) AS successes, CAST(sum(success) AS DOUBLE) / count(*) AS rate
FROM known_report GROUP BY 1, 2""",
)

CARE_BEFORE_INDEX_VISIT_SQL = _with(
    """visits AS (
  SELECT patient_id, visit_id, start_date, max(success) AS success FROM follow_up_outcomes GROUP BY ALL
),
earlier AS (
  SELECT v.*, c.calendar_date AS day, CASE WHEN e.is_admission THEN 'admission' WHEN e.is_ed THEN 'emergency'
    WHEN upper(rtrim(e.admission_type)) = 'NOT APPLICABLE' THEN 'outpatient' END AS kind
  FROM visits v LEFT JOIN (encounter e JOIN calendar_day c ON c.date_key = e.start_date_key)
    ON e.patient_id = v.patient_id AND c.calendar_date BETWEEN v.start_date - 90 AND v.start_date - 1
)""",
    """SELECT patient_id, visit_id, start_date, count(*) FILTER (kind = 'admission') AS admissions,
  count(*) FILTER (kind = 'emergency') AS ed_visits, count(*) FILTER (kind = 'outpatient') AS outpatient_visits,
  CAST(start_date - max(day) FILTER (kind IN ('admission', 'emergency')) AS INTEGER) AS days_since_acute,
  (SELECT count(*) FROM (
    SELECT DISTINCT f.practice_name, f.visit_date FROM feed_load f JOIN patient p ON p.mrn = f.mrn
    WHERE p.patient_id = earlier.patient_id AND f.visit_date BETWEEN earlier.start_date - 90 AND earlier.start_date - 1
      AND f.loaded_at < CAST(earlier.start_date AS TIMESTAMP))) AS outside_visits,
  success
FROM earlier GROUP BY patient_id, visit_id, start_date, success""",
)

AGENCY_CARE_PERIODS_SQL = f"""WITH assigned AS (
  SELECT p.patient_id, {REPORT_LABEL_CASE.format(p='n.provider_name')} AS provider, t.care_team_key, t.start_ts,
    coalesce(t.end_ts, TIMESTAMP 'infinity') AS end_ts
  FROM care_team t JOIN patient p USING (patient_version_key) LEFT JOIN provider n USING (provider_key)
  WHERE upper(rtrim(t.care_role)) = 'BEHAVIORAL HEALTH AGENCY' AND t.start_ts IS NOT NULL
    AND (t.end_ts IS NULL OR t.end_ts >= t.start_ts)
),
reached AS (
  SELECT *, max(end_ts) OVER (PARTITION BY patient_id, provider ORDER BY start_ts, care_team_key
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_end FROM assigned
),
numbered AS (
  SELECT *, count(*) FILTER (latest_end IS NULL OR start_ts > latest_end)
    OVER (PARTITION BY patient_id, provider ORDER BY start_ts, care_team_key ROWS UNBOUNDED PRECEDING) AS period FROM reached
),
periods AS (
  SELECT patient_id, provider, period, min(start_ts) AS start_ts, max(end_ts) AS end_ts, count(DISTINCT care_team_key) AS assignments
  FROM numbered GROUP BY ALL
)
SELECT patient_id, provider, start_ts, CASE WHEN isfinite(end_ts) THEN end_ts END AS end_ts, assignments,
  CAST(CAST(start_ts AS DATE) - CAST(lag(end_ts) OVER (PARTITION BY patient_id, provider ORDER BY period) AS DATE) AS INTEGER) AS gap_days
FROM periods"""


def _after_admission() -> str:
    """The stages with hospital admissions in place of emergency visits, reported by their last day."""
    stages = MEASURE_STAGES
    for emergency, admission in (
        ("NOT v.is_admission AND v.admission IN ('EMERGENCY', 'URGENT')", "v.is_admission AND last_day.calendar_date IS NOT NULL"),
        ("AND upper(rtrim(v.department_code)) IN ('61000101', '61000114')", ""),
        ("WHERE d.start_date < DATE '2026-06-17'", "WHERE d.end_date < DATE '2026-06-17'"),
        ("date_trunc('month', b.start_date)", "date_trunc('month', b.end_date)"),
    ):
        assert emergency in stages
        stages = stages.replace(emergency, admission)
    return stages


ADMISSION_FOLLOW_UP_RUN_SQL = _with("", "SELECT * FROM visit_report", _after_admission())
