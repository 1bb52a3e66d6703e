"""Domain constants and parameters of the enrollment pipeline.

Every value here is a default; operators take them as arguments so a caller
can re-run any step with other settings.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Canonical grade order: grade label -> ordinal (PE 0, PK 1, K 2, "1" 3 ... "12" 14).
GRADE_ORDER: tuple[tuple[str, int], ...] = (
    ("PE", 0), ("PK", 1), ("K", 2),
    ("1", 3), ("2", 4), ("3", 5), ("4", 6), ("5", 7), ("6", 8),
    ("7", 9), ("8", 10), ("9", 11), ("10", 12), ("11", 13), ("12", 14),
)

# Grades where students enter a school level (kindergarten and high school).
ENTRY_GRADES: tuple[str, ...] = ("K", "9")
# Grades classed as pre-kindergarten.
PRE_K_GRADES: tuple[str, ...] = ("PE", "PK")
# Grades the forecasting feature table targets.
TARGET_GRADES: tuple[str, ...] = ("1", "2", "3", "4", "5", "6", "7", "8", "10", "11", "12")

CURRENT_YEAR = 2026            # school years after this one are "future"
SENTINEL_YEAR = 9999           # exit dates in this year mean "still enrolled"
DURATION_CAP_DAYS = 366        # longest duration kept; longer ones are clamped
AS_OF = dt.date(2026, 6, 1)    # reference day for open-ended durations

CONTINUING_CODE = "CONT"       # entry code of a continuing student
CURRENT_YES = "Yes"            # current-enrollment indicator value for "enrolled"
PRIMARY_TYPE = "PRIMARY"       # expected enrollment type

SPARSE_FILL_THRESHOLD = 50.0   # fill % strictly below this marks a sparse column
FEATURE_FILL_OK = 80.0         # feature columns filled above this % are fine
ZERO_DAY_WARN_PCT = 10.0       # warn when zero-day share exceeds this
TRANSFER_RATIO_LIMIT = 1.15    # records per student above this suggests transfers
YOY_ANOMALOUS_PCT = 10.0       # |year-over-year change| above this is anomalous
YOY_NOTABLE_PCT = 5.0          # ... above this is notable
ANOMALY_YEARS: tuple[int, ...] = (2022, 2023, 2024)

# School size bands, right-closed edges 0, 5, 10, 20, 50, 100, infinity.
SIZE_BAND_EDGES: tuple[int, ...] = (0, 5, 10, 20, 50, 100)
SIZE_BAND_LABELS: tuple[str, ...] = ("1-5", "6-10", "11-20", "21-50", "51-100", "100+")

DAYS_HISTOGRAM_BINS = 30
LATEST_SIZE_BINS = 60

# Name fragments that mark load-metadata columns.
META_COLUMN_PATTERNS: tuple[str, ...] = ("sys_", "load", "batch", "version", "insert", "update")

# Feed operations that can be applied; anything else is rejected.
FEED_OPS: tuple[str, ...] = ("U", "I", "D")

# Gradient-boosted tree settings of the forecast model.
GBT_MAX_DEPTH = 5
GBT_MAX_ITER = 100
GBT_STEP_SIZE = 0.1
GBT_SUBSAMPLE = 0.8
GBT_SEED = 42

COHORT_MAX_WINDOW = 10
PROJECTION_HORIZON = 5


@dataclass(frozen=True)
class CleanParams:
    """Parameters of the cleaning step."""

    current_year: int = CURRENT_YEAR
    as_of: dt.date = AS_OF
    duration_cap: int = DURATION_CAP_DAYS
    sentinel_year: int = SENTINEL_YEAR
    entry_grades: tuple[str, ...] = ENTRY_GRADES
    sparse_columns: tuple[str, ...] = ("entry_reason", "exit_reason")
    exit_key_columns: tuple[str, ...] = ("exit_calendar_date_key", "exit_school_date_key")
    sentinel_columns: tuple[str, ...] = (
        "source_enrollment_exit_date", "enrollment_annualized_exit_date")


@dataclass(frozen=True)
class ModelParams:
    """Settings of the gradient-boosted enrollment model."""

    max_depth: int = GBT_MAX_DEPTH
    max_iter: int = GBT_MAX_ITER
    step_size: float = GBT_STEP_SIZE
    subsample: float = GBT_SUBSAMPLE
    seed: int = GBT_SEED
    categorical: tuple[str, ...] = ("school_key", "grade")
    label: str = "enrollment"
    time: str = "school_year"
    exclude: tuple[str, ...] = field(default=("school_year", "enrollment", "grade_numeric"))
