"""Declared schemas of the warehouse tables the pipeline reads.

Reading with a declared schema (instead of inferring one) pins column types,
so a drifted upstream file fails loudly at the scan rather than deep inside a
plan, and lets the parquet reader prune to the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import types as T

_B, _D, _I, _S, _TS = T.LongType(), T.DoubleType(), T.IntegerType(), T.StringType(), T.TimestampType()

# The 24 columns of the raw annualized enrollment fact, in table order.
RAW_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("enrollment_annualized_key", _B),
    ("student_key", _B),
    ("school_key", _B),
    ("school_year", _D),
    ("sys_delete_status", _I),
    ("source_enrollment_entry_date", _TS),
    ("source_enrollment_exit_date", _TS),
    ("enrollment_annualized_start_date", _TS),
    ("enrollment_annualized_exit_date", _TS),
    ("exit_calendar_date_key", _I),
    ("exit_school_date_key", _I),
    ("entry_grade_level", _S),
    ("exit_grade_level", _S),
    ("entry_code", _S),
    ("entry_code_description", _S),
    ("exit_code", _S),
    ("exit_code_description", _S),
    ("entry_reason", _S),
    ("exit_reason", _S),
    ("current_enrollment_indicator", _S),
    ("enrollment_type", _S),
    ("enrollment_days", _I),
    ("last_updated_ts", _TS),
    ("created_ts", _TS),
)
RAW_COLUMNS: tuple[str, ...] = tuple(n for n, _ in RAW_FIELDS)

FEED_HEADER_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("change_id", _B),
    ("change_op", _S),
    ("batch_id", _B),
    ("load_ts", _TS),
)

TWENTIETH_DAY_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("snapshot_row_id", _B),
    ("student_key", _B),
    ("school_year", _I),
    ("attending_school_key", _B),
    ("zoned_school_key", _B),
    ("grade_level", _S),
    ("snapshot_date", _TS),
)

SCHOOL_DIM_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("school_key", _B),
    ("school_name", _S),
    ("school_type", _S),
    ("community_area", _I),
    ("grade_span", _S),
    ("open_year", _I),
    ("close_year", _I),
)

CITY_BIRTHS_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("birth_year", _I),
    ("births", _B),
    ("revision", _I),
    ("published_ts", _TS),
    ("status_note", _S),
)

SCHOOL_HISTORY_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("school_version_key", _B),
    ("school_key", _B),
    ("valid_from", _TS),
    ("valid_to", _TS),
    ("school_name", _S),
    ("school_type", _S),
    ("merged_into_key", _B),
)

APPLICATION_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("application_id", _B),
    ("student_key", _B),
    ("school_year", _I),
    ("school_key", _B),
    ("grade_level", _S),
    ("choice_rank", _I),
    ("status", _S),
    ("submitted_ts", _TS),
)


def struct_of(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMA = struct_of(RAW_FIELDS)
FEED_SCHEMA = struct_of(FEED_HEADER_FIELDS + RAW_FIELDS)
TWENTIETH_DAY_SCHEMA = struct_of(TWENTIETH_DAY_FIELDS)
SCHOOL_DIM_SCHEMA = struct_of(SCHOOL_DIM_FIELDS)
CITY_BIRTHS_SCHEMA = struct_of(CITY_BIRTHS_FIELDS)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "enrollment_raw": RAW_SCHEMA,
    "enrollment_feed": FEED_SCHEMA,
    "twentieth_day": TWENTIETH_DAY_SCHEMA,
    "school_dim": SCHOOL_DIM_SCHEMA,
    "city_births": CITY_BIRTHS_SCHEMA,
    "school_history": struct_of(SCHOOL_HISTORY_FIELDS),
    "applications": struct_of(APPLICATION_FIELDS),
}
