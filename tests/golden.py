"""A small hand-built warehouse and feed covering the measure's edge cases.

Every patient, visit, provider and practice here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from careflow.config import MeasureConfig
from careflow.schemas import WAREHOUSE_SCHEMAS
from careflow.sources.feed import read_csv_folder
from careflow.sources.warehouse import Warehouse

D = dt.date
TS = dt.datetime

CONFIG = MeasureConfig(
    period_start=D(2026, 1, 1),
    as_of=D(2026, 3, 20),
    index_departments=("ED-1",),
    home_dispositions=("Home",),
    care_role="BH",
    outpatient_admission_types=("N/A",),
    follow_up_value_sets=("FOLLOW UP SET",),
    report_label_rules=(("ALPHA", "Alpha"), ("BETA", "Beta")),
)

DEPARTMENTS = {"ED-1": 1, "Ward": 2, "Clinic A": 3, "ED-9": 4}
CODES = {"F32.9": 1, "J06.9": 2, "F10.10": 3}
KINDS = {
    "ED": ("Emergency", True, False, "ED-1"),
    "URG": ("Urgent", True, False, "ED-1"),
    "ADM": ("Elective", False, True, "Ward"),
    "OP": ("N/A", False, False, "Clinic A"),
}

# visit_id, patient_id, kind, start, end, overrides
ENCOUNTERS = [
    (101, 1, "ED", D(2026, 1, 10), D(2026, 1, 10), {}),
    (102, 1, "OP", D(2026, 1, 10), D(2026, 1, 10), {}),
    (201, 2, "ED", D(2026, 1, 10), D(2026, 1, 11), {}),
    (202, 2, "OP", D(2026, 1, 18), D(2026, 1, 18), {}),
    (301, 3, "ED", D(2026, 1, 10), D(2026, 1, 10), {}),
    (302, 3, "OP", D(2026, 1, 18), D(2026, 1, 18), {}),
    (303, 3, "OP", D(2026, 1, 9), D(2026, 1, 9), {}),
    (304, 3, "OP", D(2026, 1, 12), D(2026, 1, 12), {"code": "J06.9"}),
    (401, 4, "ED", D(2026, 1, 10), D(2026, 1, 10), {}),
    (402, 4, "ADM", D(2026, 1, 17), D(2026, 1, 19), {"code": "J06.9"}),
    (501, 5, "ED", D(2026, 1, 10), D(2026, 1, 10), {}),
    (502, 5, "ADM", D(2026, 1, 18), D(2026, 1, 19), {}),
    (503, 5, "ADM", D(2026, 1, 12), D(2026, 1, 13), {"admission_type": None}),
    (601, 6, "ED", D(2026, 1, 10), D(2026, 1, 10), {}),
    (602, 6, "ED", D(2026, 1, 10), D(2026, 1, 10), {}),
    (701, 7, "ED", D(2026, 1, 10), D(2026, 1, 10), {}),
    (702, 7, "URG", D(2026, 1, 12), D(2026, 1, 12), {}),
    (703, 7, "OP", D(2026, 1, 13), D(2026, 1, 13), {}),
    (801, 8, "ED", D(2026, 2, 2), D(2026, 2, 2), {}),
    (802, 8, "OP", D(2026, 2, 3), D(2026, 2, 3), {}),
    (803, 8, "OP", D(2026, 2, 5), D(2026, 2, 5), {}),
    (901, 9, "ED", D(2026, 3, 5), D(2026, 3, 5), {}),
    (1001, 10, "ED", D(2026, 3, 6), D(2026, 3, 6), {}),
    (1101, 11, "ED", D(2026, 1, 10), D(2026, 1, 10), {"code": "F10.10"}),
    (1201, 12, "ED", D(2026, 2, 10), D(2026, 2, 13), {}),
    (1301, 13, "ED", D(2026, 2, 10), D(2026, 2, 10), {}),
    (1401, 14, "ED", D(2025, 12, 31), D(2025, 12, 31), {}),
    (1402, 14, "ED", D(2026, 1, 10), D(2026, 1, 10), {"disposition": "Transfer"}),
    (1403, 14, "ED", D(2026, 1, 20), D(2026, 1, 20), {"is_deleted": True}),
    (1404, 14, "ED", D(2026, 1, 30), D(2026, 1, 30), {"is_primary": False}),
    (1405, 14, "ED", D(2026, 2, 9), D(2026, 2, 9), {"department": "ED-9"}),
]

# patient_id, version, provider, role, start_ts, end_ts
CARE_TEAM = [
    (1, "current", "ALPHA NORTH", "BH", TS(2026, 1, 1), TS(2026, 12, 31)),
    (1, "current", "ALPHA SOUTH", "BH", TS(2026, 1, 1), TS(2026, 12, 31)),
    (1, "current", "BETA HOUSE", "BH", TS(2026, 1, 1), TS(2026, 1, 10)),
    (2, "current", "BETA ALPHA JOINT", "BH", TS(2026, 1, 10, 9), TS(2026, 12, 31)),
    (3, "current", "alpha lower", "BH", TS(2026, 1, 1), TS(2026, 12, 31)),
    (12, "current", "ALPHA NORTH", "BH", TS(2026, 2, 11), TS(2026, 2, 12)),
    (12, "current", "ALPHA NORTH", "BH", TS(2026, 1, 1), None),
    (12, "current", "ALPHA NORTH", "BH", TS(2026, 2, 13, 9), TS(2026, 12, 31)),
    (12, "old", "ALPHA NORTH", "BH", TS(2026, 1, 1), TS(2026, 12, 31)),
    (12, "current", "ALPHA NORTH", "Other", TS(2026, 1, 1), TS(2026, 12, 31)),
]

# Feed files: name -> (header order, rows as mrn, practice, last_seen).
FEED_FILES = {
    "week1.csv": (
        ("mrn", "practice_name", "last_seen", "extra_1", "extra_2"),
        [("008", "Practice X", "2/4/2026"), ("008", "Practice X", "2026-02-04"),
         ("008", "Practice X", "2026-02-06"), ("3", "Practice X", "1/12/2026")],
    ),
    "week2.csv": (
        ("last_seen", "extra_2", "practice_name", "mrn", "extra_1"),
        [("008", "Clinic A", "2026-02-03"), ("008", "Practice Y", "2/30/2026"),
         ("008", "Practice Y", "12/31/2025"), ("NA", "Practice Z", "2/11/2026")],
    ),
    # Not read: the name does not end in '.csv'.
    "week3.CSV": (
        ("mrn", "practice_name", "last_seen", "extra_1", "extra_2"),
        [("001", "Practice Q", "1/11/2026")],
    ),
    "week3.csv.bak": (
        ("mrn", "practice_name", "last_seen", "extra_1", "extra_2"),
        [("002", "Practice Q", "1/12/2026")],
    ),
}

# visit_id -> (success, month, providers, follow-ups)
EXPECTED = {
    101: (1, D(2026, 1, 1), ["Alpha", "Beta"], [(D(2026, 1, 10), "Clinic A")]),
    201: (1, D(2026, 1, 1), ["Alpha"], [(D(2026, 1, 18), "Clinic A")]),
    301: (0, D(2026, 1, 1), [None], [(None, None)]),
    501: (0, D(2026, 1, 1), ["None"], [(None, None)]),
    701: (1, D(2026, 1, 1), ["None"], [(D(2026, 1, 13), "Clinic A")]),
    702: (1, D(2026, 1, 1), ["None"], [(D(2026, 1, 13), "Clinic A")]),
    801: (1, D(2026, 2, 1), ["None"], [(D(2026, 2, 3), "Clinic A"), (D(2026, 2, 4), "Practice X")]),
    901: (0, None, ["None"], [(None, None)]),
    1201: (0, D(2026, 2, 1), ["None"], [(None, None)]),
    1301: (1, D(2026, 2, 1), ["None"], [(D(2026, 2, 11), "Practice Z")]),
}


def _key(d: dt.date | None) -> int:
    return -1 if d is None else d.year * 10000 + d.month * 100 + d.day


def _df(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, WAREHOUSE_SCHEMAS[name])


def warehouse(spark: SparkSession) -> Warehouse:
    days = [D(2025, 12, 1) + dt.timedelta(days=i) for i in range(151)]
    calendar = [(_key(d), d) for d in days] + [(-1, None)]
    patients, providers, team = [], {}, []
    for pid in range(1, 15):
        mrn = None if pid == 13 else f"{pid:03d}"
        patients.append((pid * 10, pid, mrn, f"PATIENT, NUMBER {pid}", D(2010, 1, 1), None, True))
    patients.append((121, 12, "912", "patient, number 12 ", D(2010, 1, 1), None, False))
    for i, (pid, version, name, role, start, end) in enumerate(CARE_TEAM):
        pkey = providers.setdefault(name, 100 + len(providers))
        vkey = pid * 10 + (1 if version == "old" else 0)
        team.append((1000 + i, vkey, pkey, role, False, start, end))
    encounters, diagnoses = [], []
    for i, (visit, pid, kind, start, end, over) in enumerate(ENCOUNTERS):
        adm_type, is_ed, is_adm, dept = KINDS[kind]
        adm_type = over.get("admission_type", adm_type)
        dept = over.get("department", dept)
        enc_key = 5000 + i
        encounters.append((
            enc_key, visit, pid, 1, DEPARTMENTS[dept], _key(start), _key(end), 1, adm_type,
            over.get("disposition", "Home"), "VISIT", is_adm, is_ed, True,
        ))
        diagnoses.append((
            9000 + i, enc_key, CODES[over.get("code", "F32.9")], "encounter diagnosis",
            over.get("is_primary", True), over.get("is_deleted", False),
        ))
    return Warehouse(
        encounter=_df(spark, "encounter", encounters),
        diagnosis_event=_df(spark, "diagnosis_event", diagnoses),
        patient=_df(spark, "patient", patients),
        care_team=_df(spark, "care_team", team),
        calendar_day=_df(spark, "calendar_day", calendar),
        age_dim=_df(spark, "age_dim", [(1, 30)]),
        department=_df(spark, "department", [(k, name, name) for name, k in DEPARTMENTS.items()]),
        coverage=_df(spark, "coverage", [(1, "Commercial")]),
        provider=_df(spark, "provider", [(k, name) for name, k in providers.items()]),
        diagnosis_code=_df(spark, "diagnosis_code", [(k, k, "ICD-10-CM", c) for c, k in CODES.items()]),
        value_set=_df(spark, "value_set", [(1, "F32.9", "ICD-10-CM", "FOLLOW UP SET")]),
    )


def write_feed_files(folder: str) -> None:
    for name, (header, rows) in FEED_FILES.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(",".join(header) + "\n")
            for mrn, practice, seen in rows:
                values = {"mrn": mrn, "practice_name": practice, "last_seen": seen,
                          "extra_1": "NA", "extra_2": ""}
                fh.write(",".join(values[c] for c in header) + "\n")


def feed(spark: SparkSession, folder: str) -> DataFrame:
    write_feed_files(folder)
    return read_csv_folder(spark, folder)
