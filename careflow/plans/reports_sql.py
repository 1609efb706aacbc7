"""Reference SQL for the reports and data-quality checks, written for DuckDB.

Each statement extends the stage chain of :mod:`careflow.plans.reference_sql`
with the report's own steps.  Reports whose output is an estimate, a random
draw or a fitted model have no statement here.
"""

from __future__ import annotations

from careflow.plans.reference_sql import (
    MEASURE_STAGES,
    REPORT_LABEL_CASE,
    WAREHOUSE_LABEL_CASE,
    _clean,
    _parse_date,
)


def _with(extra_ctes: str, select: str, stages: str = MEASURE_STAGES) -> str:
    body = stages.rstrip()
    if extra_ctes:
        body += ",\n" + extra_ctes
    return body + "\n" + select


def _rate(keys: str, source: str, where: str = "TRUE") -> str:
    return _with(
        "",
        f"SELECT {keys}, count(*) AS visits, CAST(sum(success) AS BIGINT) AS successes, "
        f"CAST(sum(success) AS DOUBLE) / count(*) AS rate FROM {source} WHERE {where} GROUP BY {keys}",
    )


BROAD_STAGES = MEASURE_STAGES.replace("(SELECT code FROM code_set_narrow)", "(SELECT code FROM code_set_broad)")

# One row per report row and distinct label of its visit, null labels included.
AGENCY_ROWS = """agency_rows AS (
  SELECT r.*, p.provider AS provider_label
  FROM visit_report r
  JOIN (SELECT DISTINCT visit_id, provider FROM provider_attribution) p
    ON p.visit_id IS NOT DISTINCT FROM r.visit_id
)"""

DAYS = """days_to_follow_up AS (
  SELECT visit_id, end_date, min(visit_date) AS first_follow_up,
    CAST(date_diff('day', end_date, min(visit_date)) AS INTEGER) AS days
  FROM follow_up_outcomes GROUP BY visit_id, end_date
)"""

FEED_ALL = f"""feed_all AS (
  SELECT source_file, loaded_at, {_parse_date(_clean('last_seen'))} AS visit_date FROM external_visit
)"""

HITS_30 = """hits_30 AS (
  SELECT d.visit_id, f.practice_name, min(f.visit_date) AS visit_date
  FROM denominator d
  JOIN follow_up_pool f ON f.mrn IS NOT DISTINCT FROM d.mrn
    AND f.visit_date BETWEEN d.end_date AND d.end_date + 30
  GROUP BY d.visit_id, f.practice_name
),
outcomes_30 AS (
  SELECT d.visit_id, d.end_date, CASE WHEN h.visit_date IS NULL THEN 0 ELSE 1 END AS success
  FROM denominator d LEFT JOIN hits_30 h ON h.visit_id IS NOT DISTINCT FROM d.visit_id
  WHERE d.start_date < DATE '2026-06-17'
)"""

EPISODES = """ep_rows AS (
  SELECT DISTINCT patient_id, visit_id, start_date, end_date FROM index_visits
  WHERE visit_id IS NOT NULL
),
ep_prev AS (
  SELECT *, max(coalesce(end_date, start_date)) OVER (
      PARTITION BY patient_id ORDER BY start_date, visit_id, end_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM ep_rows
),
ep_no AS (
  SELECT *, CAST(sum(CASE WHEN prev_end IS NULL OR start_date > prev_end + 7 THEN 1 ELSE 0 END)
      OVER (PARTITION BY patient_id ORDER BY start_date, visit_id, end_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS episode_no
  FROM ep_prev
)"""

CLUSTERS = """links AS (
  SELECT DISTINCT patient_id, mrn FROM patient WHERE mrn IS NOT NULL
),
pairs AS (
  SELECT DISTINCT a.patient_id AS p, b.patient_id AS q
  FROM links a JOIN links b ON a.mrn = b.mrn
),
reach(p, q) AS (
  SELECT p, q FROM pairs
  UNION
  SELECT r.p, pr.q FROM reach r JOIN pairs pr ON pr.p = r.q
),
nodes AS (SELECT DISTINCT patient_id FROM patient),
cluster_of AS (
  SELECT n.patient_id, coalesce(min(r.q), n.patient_id) AS cluster_id
  FROM nodes n LEFT JOIN reach r ON r.p = n.patient_id GROUP BY n.patient_id
)"""

REPORT_SQL: dict[str, str] = {
    "index_visits_broad": _with("", "SELECT * FROM index_visits", BROAD_STAGES),
    "agency_label_comparison": _with(
        "",
        f"""SELECT provider, sql_label, report_label,
          NOT (sql_label IS NOT DISTINCT FROM report_label) AS differs
        FROM (SELECT DISTINCT provider,
                {WAREHOUSE_LABEL_CASE.format(p='provider')} AS sql_label,
                CASE WHEN provider IS NULL THEN NULL ELSE {REPORT_LABEL_CASE.format(p='provider')} END AS report_label
              FROM index_visit_detail WHERE provider IS NOT NULL)""",
    ),
    "index_code_counts": _with(
        "",
        r"""SELECT upper(regexp_replace(code, '^\s+|\s+$', '', 'g')) AS code,
          count(DISTINCT visit_id) AS visits, count(DISTINCT patient_id) AS patients
        FROM index_visit_detail GROUP BY 1""",
    ),
    "agency_caseload_monthly": f"""
        WITH months AS (
          SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2026-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) t(m)
        )
        SELECT m.month, {REPORT_LABEL_CASE.format(p='pr.provider_name').replace("WHEN pr.provider_name IS NULL THEN 'None'", "WHEN FALSE THEN NULL")} AS label,
          count(DISTINCT p.patient_id) AS patients
        FROM care_team ct
        JOIN patient p ON p.patient_version_key = ct.patient_version_key AND p.is_current
        LEFT JOIN provider pr ON pr.provider_key = ct.provider_key
        JOIN months m ON ct.start_ts < m.month + INTERVAL 1 MONTH
          AND (ct.end_ts IS NULL OR ct.end_ts >= m.month)
        WHERE upper(rtrim(ct.care_role)) = 'BEHAVIORAL HEALTH AGENCY' AND ct.start_ts IS NOT NULL
        GROUP BY 1, 2""",
    "ed_return_rate_monthly": _with(
        "",
        """SELECT month, count(*) AS index_visits, count(x.visit_id) AS returns,
          CAST(count(x.visit_id) AS DOUBLE) / count(*) AS rate
        FROM (SELECT DISTINCT CAST(date_trunc('month', end_date) AS DATE) AS month, visit_id
              FROM index_visits WHERE end_date IS NOT NULL AND visit_id IS NOT NULL) i
        LEFT JOIN (SELECT DISTINCT visit_id FROM excluded_visits) x USING (visit_id)
        GROUP BY month""",
    ),
    "exclusion_reasons": _with(
        "",
        """SELECT visit_id, end_date, min(gap) AS gap,
          arg_min(acute_visit_id, (gap, acute_visit_id)) AS first_acute_visit_id,
          count(DISTINCT acute_visit_id) AS acute_visits
        FROM excluded_visits GROUP BY visit_id, end_date""",
    ),
    "frequent_ed_patients": _with(
        "",
        """SELECT patient_id, count(DISTINCT visit_id) AS index_visits, min(start_date) AS first_start,
          max(start_date) AS last_start
        FROM index_visits WHERE visit_id IS NOT NULL GROUP BY patient_id
        HAVING count(DISTINCT visit_id) >= 4""",
    ),
    "index_visit_counts_monthly": _with(
        "",
        """SELECT CAST(date_trunc('month', start_date) AS DATE) AS month, department,
          count(DISTINCT visit_id) AS visits, count(DISTINCT patient_id) AS patients
        FROM index_visits GROUP BY 1, 2""",
    ),
    "care_team_missed_overlaps": _with(
        """stays AS (
          SELECT DISTINCT e.visit_id, p.patient_version_key, sd.calendar_date AS start_date,
            ed.calendar_date AS end_date
          FROM encounter e
          JOIN patient p ON p.patient_id = e.patient_id AND p.is_current
          JOIN age_dim a ON a.age_key = e.age_key
          JOIN diagnosis_event de ON de.encounter_key = e.encounter_key
            AND upper(rtrim(de.kind)) = 'ENCOUNTER DIAGNOSIS' AND de.is_primary AND NOT de.is_deleted
          JOIN department d ON d.department_key = e.department_key
            AND upper(rtrim(d.department_code)) IN ('61000101', '61000114')
          JOIN diagnosis_code dc ON dc.diagnosis_key = de.diagnosis_key
            AND upper(rtrim(dc.code_system)) = 'ICD-10-CM'
          JOIN code_set_narrow cs ON cs.code = upper(rtrim(dc.code))
          JOIN calendar_day sd ON sd.date_key = e.start_date_key AND sd.calendar_date >= DATE '2026-01-01'
          JOIN calendar_day ed ON ed.date_key = e.end_date_key
          WHERE NOT e.is_admission
            AND upper(rtrim(e.admission_type)) IN ('EMERGENCY', 'URGENT')
            AND upper(rtrim(e.disposition)) IN ('ROUTINE DISCHARGE TO HOME', 'HOME OR SELF-CARE')
            AND sd.calendar_date IS NOT NULL AND ed.calendar_date IS NOT NULL
        )""",
        """SELECT DISTINCT s.visit_id, ct.care_team_key, pr.provider_name AS provider, ct.start_ts, ct.end_ts
        FROM stays s
        JOIN care_team ct ON ct.patient_version_key = s.patient_version_key
        LEFT JOIN provider pr ON pr.provider_key = ct.provider_key
        WHERE upper(rtrim(ct.care_role)) = 'BEHAVIORAL HEALTH AGENCY' AND ct.start_ts IS NOT NULL
          AND ct.start_ts < CAST(s.end_date + 1 AS TIMESTAMP)
          AND (ct.end_ts IS NULL OR ct.end_ts >= CAST(s.start_date AS TIMESTAMP))
          AND NOT coalesce(CAST(s.start_date AS TIMESTAMP) BETWEEN ct.start_ts AND ct.end_ts, FALSE)
          AND NOT coalesce(CAST(s.end_date AS TIMESTAMP) BETWEEN ct.start_ts AND ct.end_ts, FALSE)""",
    ),
    "agency_roster": _with(
        "",
        """SELECT DISTINCT a.provider, r.visit_id, r.mrn, r.patient_name, r.start_date, r.end_date, r.success
        FROM visit_report r JOIN provider_attribution a ON a.visit_id IS NOT DISTINCT FROM r.visit_id
        WHERE a.provider IS NOT NULL AND a.provider <> 'None'""",
    ),
    "monthly_follow_up_rate": _rate("month", "visit_report", "month IS NOT NULL"),
    "follow_up_rate_by_month_payer": _rate("month, payer_class", "visit_report", "month IS NOT NULL"),
    "follow_up_rate_by_payer": _rate("payer_class", "visit_report"),
    "follow_up_rate_by_pcp": _rate("pcp", "visit_report"),
    "follow_up_rate_by_department": _rate("department", "visit_report"),
    "agency_follow_up_rate_monthly": _with(
        AGENCY_ROWS,
        """SELECT month, provider_label AS provider, count(*) AS visits,
          CAST(sum(success) AS BIGINT) AS successes, CAST(sum(success) AS DOUBLE) / count(*) AS rate
        FROM agency_rows WHERE month IS NOT NULL GROUP BY 1, 2""",
    ),
    "follow_up_rate_by_agency": _with(
        AGENCY_ROWS,
        """SELECT provider_label AS provider, count(*) AS visits,
          CAST(sum(success) AS BIGINT) AS successes, CAST(sum(success) AS DOUBLE) / count(*) AS rate
        FROM agency_rows GROUP BY 1""",
    ),
    "index_visit_age_profile": _with(
        "", "SELECT age, count(*) AS visits, CAST(sum(success) AS BIGINT) AS successes FROM visit_report GROUP BY age"
    ),
    "patient_follow_up_summary": _with(
        "",
        """SELECT mrn, count(*) AS visits, CAST(sum(success) AS BIGINT) AS successes,
          max(start_date) AS last_start_date FROM visit_report GROUP BY mrn""",
    ),
    "days_to_follow_up": _with(DAYS, "SELECT * FROM days_to_follow_up"),
    "follow_up_gap_histogram": _with(
        DAYS, "SELECT days, count(*) AS visits FROM days_to_follow_up WHERE days IS NOT NULL GROUP BY days"
    ),
    "follow_up_gap_percentiles": _with(
        DAYS
        + """,
        gap_values AS (
          SELECT r.month, d.days FROM visit_report r
          JOIN days_to_follow_up d ON d.visit_id IS NOT DISTINCT FROM r.visit_id AND d.end_date = r.end_date
          WHERE r.month IS NOT NULL AND r.success = 1 AND d.days IS NOT NULL
        ),
        ranked AS (
          SELECT month, days, row_number() OVER (PARTITION BY month ORDER BY days) AS k,
            count(*) OVER (PARTITION BY month) AS n FROM gap_values
        )""",
        """SELECT month, CAST(max(n) AS BIGINT) AS n,
          CAST(min(CASE WHEN k >= ceil(n * 0.5) THEN days END) AS INTEGER) AS p50,
          CAST(min(CASE WHEN k >= ceil(n * 0.9) THEN days END) AS INTEGER) AS p90
        FROM ranked GROUP BY month""",
    ),
    "follow_up_30_day_report": _with(
        HITS_30,
        """SELECT s7.visit_id, s7.end_date, s7.success_7, s30.success_30
        FROM (SELECT visit_id, end_date, CAST(max(success) AS INTEGER) AS success_7
              FROM follow_up_outcomes GROUP BY 1, 2) s7
        JOIN (SELECT visit_id, end_date, CAST(max(success) AS INTEGER) AS success_30
              FROM outcomes_30 GROUP BY 1, 2) s30
          ON s30.visit_id IS NOT DISTINCT FROM s7.visit_id AND s30.end_date IS NOT DISTINCT FROM s7.end_date""",
    ),
    "follow_up_by_practice": _with(
        "",
        """SELECT practice_name, count(*) AS visits
        FROM (SELECT DISTINCT practice_name, visit_id FROM follow_up_detail WHERE practice_name IS NOT NULL)
        GROUP BY practice_name""",
    ),
    "follow_up_source_mix": _with(
        """mature AS (
          SELECT DISTINCT visit_id, mrn, end_date FROM denominator WHERE start_date < DATE '2026-06-17'
        ),
        flagged AS (
          SELECT m.*,
            EXISTS (SELECT 1 FROM outpatient_visits o WHERE o.mrn IS NOT DISTINCT FROM m.mrn
                    AND o.visit_date BETWEEN m.end_date AND m.end_date + 7) AS w,
            EXISTS (SELECT 1 FROM external_visits x WHERE x.mrn IS NOT DISTINCT FROM m.mrn
                    AND x.visit_date BETWEEN m.end_date AND m.end_date + 7) AS f
          FROM mature m
        )""",
        """SELECT CASE WHEN w AND f THEN 'both' WHEN w THEN 'warehouse' WHEN f THEN 'feed' ELSE 'none' END AS source,
          count(*) AS visits FROM flagged GROUP BY 1""",
    ),
    "measure_funnel_monthly": _with(
        """fm AS (
          SELECT DISTINCT CAST(date_trunc('month', start_date) AS DATE) AS month, visit_id FROM index_visits
        )""",
        """SELECT f.month,
          count(*) AS index_visits,
          count(*) FILTER (WHERE f.visit_id IN (SELECT visit_id FROM excluded_visits)) AS excluded,
          (SELECT count(*) FROM (SELECT DISTINCT visit_id FROM denominator d
             WHERE d.start_date >= DATE '2026-06-17'
               AND CAST(date_trunc('month', d.start_date) AS DATE) = f.month)) AS immature,
          (SELECT count(*) FROM (SELECT DISTINCT visit_id FROM visit_report r
             WHERE CAST(date_trunc('month', r.start_date) AS DATE) = f.month)) AS reported,
          (SELECT count(*) FROM (SELECT DISTINCT visit_id FROM visit_report r
             WHERE r.success = 1 AND CAST(date_trunc('month', r.start_date) AS DATE) = f.month)) AS successes
        FROM fm f GROUP BY f.month""",
    ),
    "care_gap_worklist": _with(
        "",
        """SELECT visit_id, mrn, patient_name, end_date, end_date + 7 AS due_date,
          CAST(date_diff('day', DATE '2026-07-01', end_date + 7) AS INTEGER) AS days_left
        FROM (SELECT DISTINCT visit_id, mrn, patient_name, end_date FROM denominator d
              WHERE end_date IS NOT NULL AND end_date <= DATE '2026-07-01'
                AND end_date + 7 >= DATE '2026-07-01'
                AND NOT EXISTS (SELECT 1 FROM follow_up_pool f WHERE f.mrn IS NOT DISTINCT FROM d.mrn
                                AND f.visit_date BETWEEN d.end_date AND DATE '2026-07-01'))""",
    ),
    "missed_follow_up_alerts": _with(
        "",
        """SELECT visit_id, mrn, end_date, end_date + 7 AS due_date
        FROM (SELECT DISTINCT visit_id, mrn, end_date FROM denominator d
              WHERE end_date IS NOT NULL AND end_date + 7 < DATE '2026-07-01'
                AND NOT EXISTS (SELECT 1 FROM follow_up_pool f WHERE f.mrn IS NOT DISTINCT FROM d.mrn
                                AND f.visit_date BETWEEN d.end_date AND d.end_date + 7))""",
    ),
    "outpatient_mrn_fanout": _with(
        "",
        """SELECT visit_id, count(DISTINCT mrn) AS mrns FROM outpatient_visits
        WHERE visit_id IS NOT NULL AND mrn IS NOT NULL GROUP BY visit_id HAVING count(DISTINCT mrn) >= 2""",
    ),
    "practice_name_near_duplicates": _with(
        "",
        r"""SELECT upper(regexp_replace(regexp_replace(practice_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS normalized,
          count(DISTINCT practice_name) AS spellings
        FROM follow_up_pool WHERE practice_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT practice_name) >= 2""",
    ),
    "top_follow_up_practices": _with(
        "",
        """SELECT CAST(row_number() OVER (ORDER BY visits DESC, practice_name) AS INTEGER) AS rank,
          practice_name, visits
        FROM (SELECT practice_name, count(*) AS visits FROM follow_up_pool
              WHERE practice_name IS NOT NULL AND year(visit_date) = 2026 GROUP BY practice_name)
        ORDER BY visits DESC, practice_name LIMIT 20""",
    ),
    "ed_visit_episodes": _with(
        EPISODES,
        """SELECT e.patient_id, e.visit_id, e.start_date, e.end_date, e.episode_no, s.episode_start, s.episode_visits
        FROM ep_no e JOIN (SELECT patient_id, episode_no, min(start_date) AS episode_start,
                                  count(*) AS episode_visits FROM ep_no GROUP BY 1, 2) s
          USING (patient_id, episode_no)""",
    ),
    "mrn_identity_clusters": f"""WITH RECURSIVE {CLUSTERS}
        SELECT c.patient_id, c.cluster_id, s.cluster_size FROM cluster_of c
        JOIN (SELECT cluster_id, count(*) AS cluster_size FROM cluster_of GROUP BY 1) s USING (cluster_id)""",
    "current_version_anomalies": """SELECT patient_id, count(*) AS versions,
          count(*) FILTER (WHERE is_current) AS current_versions
        FROM patient GROUP BY patient_id HAVING count(*) FILTER (WHERE is_current) <> 1""",
    "mrn_crosswalk": """SELECT mrn, patient_id, bool_or(coalesce(is_current, FALSE)) AS is_current,
          (SELECT count(DISTINCT p2.patient_id) FROM patient p2 WHERE p2.mrn = p.mrn) AS patients_sharing
        FROM patient p WHERE mrn IS NOT NULL GROUP BY mrn, patient_id""",
    "encounter_orphan_keys": """SELECT DISTINCT encounter_key, problem FROM (
          SELECT encounter_key, 'patient' AS problem FROM encounter e
            WHERE NOT EXISTS (SELECT 1 FROM patient p WHERE p.patient_id = e.patient_id)
          UNION ALL SELECT encounter_key, 'department' FROM encounter e
            WHERE e.department_key IS NULL OR NOT EXISTS (SELECT 1 FROM department d WHERE d.department_key = e.department_key)
          UNION ALL SELECT encounter_key, 'age' FROM encounter e
            WHERE NOT EXISTS (SELECT 1 FROM age_dim a WHERE a.age_key = e.age_key)
          UNION ALL SELECT encounter_key, 'start_date' FROM encounter e
            WHERE NOT EXISTS (SELECT 1 FROM calendar_day c WHERE c.date_key = e.start_date_key AND c.calendar_date IS NOT NULL)
          UNION ALL SELECT encounter_key, 'end_date' FROM encounter e
            WHERE NOT EXISTS (SELECT 1 FROM calendar_day c WHERE c.date_key = e.end_date_key AND c.calendar_date IS NOT NULL)
          UNION ALL SELECT encounter_key, 'coverage' FROM encounter e
            WHERE e.coverage_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM coverage c WHERE c.coverage_key = e.coverage_key)
        )""",
    "diagnosis_event_orphans": """SELECT DISTINCT diagnosis_event_key, problem FROM (
          SELECT diagnosis_event_key, 'encounter' AS problem FROM diagnosis_event d
            WHERE NOT EXISTS (SELECT 1 FROM encounter e WHERE e.encounter_key = d.encounter_key)
          UNION ALL SELECT diagnosis_event_key, 'diagnosis' FROM diagnosis_event d
            WHERE NOT EXISTS (SELECT 1 FROM diagnosis_code c WHERE c.diagnosis_key = d.diagnosis_key)
        )""",
    "duplicate_visit_ids": """SELECT visit_id, count(*) AS encounters FROM encounter
        WHERE visit_id IS NOT NULL GROUP BY visit_id HAVING count(*) >= 2""",
    "feed_date_parse_failures": _with(
        "",
        """SELECT DISTINCT source_file, line_no, last_seen FROM feed_load
        WHERE last_seen IS NOT NULL AND visit_date IS NULL""",
    ),
    "feed_unmatched_mrn": _with(
        "",
        """SELECT mrn, count(*) AS rows FROM feed_load f
        WHERE mrn IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patient p WHERE p.mrn = f.mrn)
        GROUP BY mrn""",
    ),
    "feed_duplicate_keys": _with(
        "",
        """SELECT mrn, practice_name, visit_date, count(*) AS rows, count(DISTINCT source_file) AS files
        FROM feed_load WHERE visit_date IS NOT NULL GROUP BY ALL HAVING count(*) > 1""",
    ),
    "feed_late_arrivals": _with(
        "",
        """SELECT source_file, line_no,
          arg_min(mrn, (loaded_at, visit_date, mrn IS NULL, mrn)) AS mrn,
          arg_min(visit_date, (loaded_at, visit_date, mrn IS NULL, mrn)) AS visit_date,
          min(loaded_at) AS loaded_at,
          CAST(arg_min(date_diff('day', visit_date, CAST(loaded_at AS DATE)), (loaded_at, visit_date, mrn IS NULL, mrn)) AS INTEGER) AS days_late
        FROM feed_load
        WHERE visit_date IS NOT NULL AND loaded_at IS NOT NULL
          AND date_diff('day', visit_date, CAST(loaded_at AS DATE)) > 14
        GROUP BY source_file, line_no""",
    ),
    "feed_file_inventory": f"""WITH {FEED_ALL}
        SELECT source_file, bool_or(suffix(source_file, '.csv')) AS accepted, count(*) AS rows,
          count(DISTINCT loaded_at) AS loads, count(visit_date) AS dated_rows,
          min(visit_date) AS min_visit_date, max(visit_date) AS max_visit_date
        FROM feed_all GROUP BY source_file""",
    "feed_upsert": _with(
        "",
        """SELECT mrn, practice_name, visit_date,
          arg_min(source_file, (loaded_at, source_file, line_no)) AS source_file,
          arg_min(line_no, (loaded_at, source_file, line_no)) AS line_no,
          min(loaded_at) AS loaded_at,
          count(DISTINCT (source_file, line_no)) AS reports
        FROM feed_load WHERE visit_date IS NOT NULL GROUP BY mrn, practice_name, visit_date""",
    ),
    "feed_stream_ingest": _with(
        "",
        """SELECT mrn, practice_name, visit_date, min(loaded_at) AS first_loaded_at FROM feed_load
        WHERE visit_date >= DATE '2026-01-01' GROUP BY mrn, practice_name, visit_date""",
    ),
    "follow_up_outcomes_stream": _with("", "SELECT * FROM follow_up_outcomes"),
}
