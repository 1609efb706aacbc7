"""Measure configuration.

Every site-specific value of the seven-day follow-up measure lives here, so
the stage functions stay generic.  The defaults describe the first-half-2026
measurement period used throughout the project's reports.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta

# Agency labels used in the report, first match wins.  Each rule is a
# case-sensitive substring test on the care-team provider name.
REPORT_LABEL_RULES: tuple[tuple[str, str], ...] = (
    ("HARBOR", "Harbor Youth Services"),
    ("MAPLE GROVE", "Maple Grove Counseling"),
    ("RIVERBEND", "Riverbend Family Health"),
    ("COMMUNITY", "Community Wellness Partners"),
    ("SUNRISE", "Sunrise Behavioral"),
    ("CEDAR", "Cedar Hollow Services"),
    ("LANTERN", "Lantern House"),
    ("NORTHSTAR", "Northstar Counseling"),
    ("WILLOW", "Willow Path Center"),
    ("BRIDGEWAY", "Bridgeway Youth"),
    ("KESTREL", "Kestrel Family Services"),
)

# Warehouse-side agency labels, first match wins.  Each rule is a
# case-insensitive substring test on the provider name.
WAREHOUSE_LABEL_RULES: tuple[tuple[str, str], ...] = (
    ("harbor youth", "Harbor Youth Services"),
    ("maple grove", "Maple Grove Counseling"),
    ("riverbend", "Riverbend Family Health"),
    ("community wellness", "Community Wellness Partners"),
    ("sunrise", "Sunrise Behavioral"),
    ("cedar hollow", "Cedar Hollow Services"),
    ("lantern", "Lantern House"),
    ("northstar", "Northstar Counseling"),
    ("willow path", "Willow Path Center"),
    ("bridgeway", "Bridgeway Youth"),
    ("kestrel family", "Kestrel Family Svc"),
)

# Primary-care groups flagged with a leading '*' in the visit report.
MARKED_PCPS: tuple[str, ...] = (
    "ASHFORD 1, PRIMARY CARE CENTER",
    "BRAMBLE PARK 1, HEALTH CENTER GROUP",
    "COLTON 1, PEDIATRIC PRACTICE",
    "DELMAR HEIGHTS 1, FAMILY CLINIC",
    "EASTVALE 1, PRIMARY CARE CENTER",
    "FERNWOOD 1, HEALTH CENTER GROUP",
)

# Payer classes relabelled in the visit report (stored value, shown value).
PAYER_RECODES: tuple[tuple[str, str], ...] = (
    ("Managed Medicaid Capitated", "Managed Medicaid Capitated (ACO)"),
)

# Behavioural-health index cohort: ICD-10-CM code prefixes, as a regex over
# the upper-cased, trimmed code, and exact codes.
NARROW_CODE_PREFIXES = r"^(F0|F[2-6]|F84|F9[0-8]|T14\.91|X7[1-9]|X8[0-3])"
CODE_SET_EXACT: tuple[str, ...] = (
    "F88", "F99", "R45.850", "R45.851", "R45.88",
    "Z72.810", "Z72.811", "Z91.51", "Z91.52",
)
# Extra rules of the wider set: substance use (F10-F16, F18, F19) and
# seven-character poisoning codes T36-T50 with an intent digit 1-4.
BROAD_CODE_PREFIXES = r"^F1[0-689]"
BROAD_CODE_PATTERN = r"^T(3[6-9]|4[0-9]|50)\..{2}[1-4]$"


@dataclass(frozen=True)
class CodeSetRules:
    """A diagnosis code set: regexes over normalised codes plus exact codes."""

    patterns: tuple[str, ...]
    exact: tuple[str, ...] = CODE_SET_EXACT


NARROW_CODE_SET = CodeSetRules(patterns=(NARROW_CODE_PREFIXES,))
BROAD_CODE_SET = CodeSetRules(
    patterns=(NARROW_CODE_PREFIXES, BROAD_CODE_PREFIXES, BROAD_CODE_PATTERN)
)


@dataclass(frozen=True)
class MeasureConfig:
    """Parameters of one run of the seven-day follow-up measure.

    Text parameters compared against warehouse columns are matched ignoring
    case and trailing spaces; report relabels are exact.
    """

    period_start: date = date(2026, 1, 1)
    # The report date.  Maturity and the report month both derive from it,
    # so one value is read once per run.
    as_of: date = date(2026, 7, 1)
    maturity_days: int = 14
    exclusion_days: int = 7
    follow_up_days: int = 7
    code_system: str = "ICD-10-CM"
    diagnosis_kind: str = "encounter diagnosis"
    index_codes: CodeSetRules = NARROW_CODE_SET
    # Index visits are hospital admissions instead of emergency visits.
    index_admissions: bool = False
    # None allows every admission type or department.
    index_admission_types: tuple[str, ...] | None = ("Emergency", "Urgent")
    non_excluding_type: str = "Urgent"
    index_departments: tuple[str, ...] | None = ("61000101", "61000114")
    home_dispositions: tuple[str, ...] = ("Routine Discharge to Home", "Home or Self-Care")
    care_role: str = "Behavioral Health Agency"
    outpatient_admission_types: tuple[str, ...] = ("Not Applicable",)
    # None admits the members of every value set.
    follow_up_value_sets: tuple[str, ...] | None = ("MH DIAGNOSIS SET 2025", "SELF HARM SET 2025")
    value_set_system: str = "ICD-10-CM"
    report_label_rules: tuple[tuple[str, str], ...] = REPORT_LABEL_RULES
    warehouse_label_rules: tuple[tuple[str, str], ...] = WAREHOUSE_LABEL_RULES
    payer_recodes: tuple[tuple[str, str], ...] = PAYER_RECODES
    marked_pcps: tuple[str, ...] = MARKED_PCPS
    pcp_mark: str = "*"
    # Missing keys match each other when joining follow-ups, as the measure
    # has always done; set False to make a null mrn or visit_id match nothing.
    null_keys_match: bool = True
    # Fixed number of provider columns in the wide report, or None to size
    # them from the data.
    provider_slots: int | None = None
    # The day of a visit, start_date or end_date, that decides when it is mature and which month it counts for.
    report_day: str = "start_date"

    @property
    def cutoff(self) -> date:
        """Visits whose ``report_day`` is strictly before this day are mature."""
        return self.as_of - timedelta(days=self.maturity_days)

    @property
    def complete_month_before(self) -> date:
        """Report months before this first-of-month are complete."""
        return self.cutoff.replace(day=1)

    def with_(self, **changes) -> MeasureConfig:
        return replace(self, **changes)


# The same measure for patients sent home from any behavioural-health hospital admission. Stays can be
# long, so they are reported by their last day.
ADMISSION_FOLLOW_UP = MeasureConfig(
    index_admissions=True, index_admission_types=None, index_departments=None, report_day="end_date"
)
