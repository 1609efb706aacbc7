"""Fixed input schemas of the warehouse tables and the outside-practice feed.

Reading with an explicit schema keeps every run typed the same way: flags are
booleans, date keys are ``yyyymmdd`` integers and care-team bounds are
timestamps without a time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "STRING": StringType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
}


def _schema(columns: str) -> StructType:
    """A flat schema from ``"name TYPE, ..."``; every column is nullable."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "encounter": _schema(
        "encounter_key BIGINT, visit_id BIGINT, patient_id BIGINT, age_key BIGINT, "
        "department_key BIGINT, start_date_key INT, end_date_key INT, coverage_key BIGINT, "
        "admission_type STRING, disposition STRING, visit_type STRING, is_admission BOOLEAN, "
        "is_ed BOOLEAN, is_face_to_face BOOLEAN"
    ),
    "diagnosis_event": _schema(
        "diagnosis_event_key BIGINT, encounter_key BIGINT, diagnosis_key BIGINT, kind STRING, "
        "is_primary BOOLEAN, is_deleted BOOLEAN"
    ),
    "patient": _schema(
        "patient_version_key BIGINT, patient_id BIGINT, mrn STRING, patient_name STRING, "
        "birth_date DATE, pcp_key BIGINT, is_current BOOLEAN"
    ),
    "care_team": _schema(
        "care_team_key BIGINT, patient_version_key BIGINT, provider_key BIGINT, care_role STRING, "
        "is_primary_care_role BOOLEAN, start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ"
    ),
    "calendar_day": _schema("date_key INT, calendar_date DATE"),
    "age_dim": _schema("age_key BIGINT, years INT"),
    "department": _schema(
        "department_key BIGINT, department_code STRING, department_name STRING"
    ),
    "coverage": _schema("coverage_key BIGINT, payer_class STRING"),
    "provider": _schema("provider_key BIGINT, provider_name STRING"),
    "diagnosis_code": _schema(
        "diagnosis_key BIGINT, concept_key BIGINT, code_system STRING, code STRING"
    ),
    "value_set": _schema(
        "concept_key BIGINT, code STRING, code_system STRING, set_name STRING"
    ),
}

# The landed feed: one row per line of a delivered file.
FEED_SCHEMA = _schema(
    "source_file STRING, line_no INT, mrn STRING, practice_name STRING, last_seen STRING, "
    "extra_1 STRING, extra_2 STRING, loaded_at TIMESTAMP_NTZ"
)

# The text columns a practice delivers in each CSV file.
FEED_TEXT_COLUMNS: tuple[str, ...] = ("mrn", "practice_name", "last_seen", "extra_1", "extra_2")

CLEAN_FEED_SCHEMA = _schema(
    "source_file STRING, line_no INT, mrn STRING, practice_name STRING, last_seen STRING, "
    "visit_date DATE, extra_1 STRING, extra_2 STRING, loaded_at TIMESTAMP_NTZ"
)
