"""Schemas, constants and parameter objects shared by every layer.

The engine keeps four layers of hourly air-quality readings:

* raw        -- every landed reading that passed validation, append-only;
* analytics  -- cleaned, flagged and classified readings, one per raw row transformed;
* daily      -- per date, station code and name rollups of analytics;
* audit      -- one row per executed task, with counts, status and duration.

Plus a quarantine of rejected landed lines and a ledger of committed batches.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Pollutant columns, in the order the landed files and the raw layer use.
POLLUTANTS: tuple[str, ...] = ("so2", "no2", "o3", "co", "pm10", "pm25")

# The nine header names a landed CSV file is expected to carry, in order.
EXPECTED_HEADER: tuple[str, ...] = (
    "Measurement date",
    "Station code",
    "Station name",
    "SO2",
    "NO2",
    "O3",
    "CO",
    "PM10",
    "PM2.5",
)

# Header name -> column name in the landed lines and the raw layer.
HEADER_TO_COLUMN: dict[str, str] = {
    "Measurement date": "measurement_date",
    "Station code": "station_code",
    "Station name": "station_name",
    "SO2": "so2",
    "NO2": "no2",
    "O3": "o3",
    "CO": "co",
    "PM10": "pm10",
    "PM2.5": "pm25",
}

LANDED_TEXT_COLUMNS: tuple[str, ...] = tuple(HEADER_TO_COLUMN.values())

# Cell texts that mean "no value" in a pollutant column (the pandas default NA tokens the
# loaders have always honoured).
MISSING_TOKENS: tuple[str, ...] = ("", "NA", "N/A", "nan", "NaN", "null", "NULL", "None")

# Default text for an absent or empty station code or name.
UNKNOWN = "UNKNOWN"

# Length limits of the stored station code and name.
MAX_CODE_LENGTH = 50
MAX_NAME_LENGTH = 255

# Reading key of the raw layer: a landed reading equal on these columns to a stored one is a repeat.
READING_KEY: tuple[str, ...] = ("measurement_date", "station_code") + POLLUTANTS

# Data-quality flags of the analytics layer.
FLAG_INCOMPLETE = "incomplete_data"
FLAG_OUTLIER = "outlier_detected"
FLAG_CLEAN = "clean"

# Task names written to the audit log by the daily run.
TASK_EXTRACT = "extract_pollution_data"
TASK_LOAD = "load_raw_data"
TASK_STORE = "store_raw_rows"
TASK_TRANSFORM = "transform_and_load_analytics"
TASK_VERIFY = "verify_data_integrity"
TASK_DAILY = "refresh_daily_rollup"
TASK_REPROCESS = "reprocess_load_window"
TASK_RECLASSIFY = "reclassify_levels"
TASK_CORRECT = "apply_corrections"


@dataclass(frozen=True)
class AqiScale:
    """PM2.5 health scale: five ascending inclusive upper bounds and six labels.

    Level ``i`` (1-based) covers values above bound ``i-1`` up to and including bound ``i``;
    anything above the last bound is level 6. There is no lower bound.
    """

    # PM2.5 upper bounds in micrograms per cubic metre for levels 1 to 5.
    bounds: tuple[float, ...] = (12.0, 35.4, 55.4, 150.4, 250.4)
    # Category label of levels 1 to 6.
    labels: tuple[str, ...] = (
        "Good",
        "Moderate",
        "Unhealthy for Sensitive Groups",
        "Unhealthy",
        "Very Unhealthy",
        "Hazardous",
    )

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.bounds) + 1:
            raise ValueError("an AQI scale needs one label more than it has bounds")
        if list(self.bounds) != sorted(self.bounds):
            raise ValueError("AQI bounds must ascend")


DEFAULT_SCALE = AqiScale()


@dataclass(frozen=True)
class OutlierLimits:
    """A reading is an outlier when PM10 or PM2.5 exceeds its limit (strictly)."""

    pm10: float = 500.0
    pm25: float = 250.0


DEFAULT_LIMITS = OutlierLimits()


@dataclass(frozen=True)
class Filters:
    """A dashboard selection: inclusive date range, optional station code, category list.

    ``start`` or ``end`` set to None leaves that side of the range open; both None means
    no date filter at all. An empty ``categories`` means every category.
    """

    start: dt.date | None = None
    end: dt.date | None = None
    station: str | None = None
    categories: tuple[str, ...] = field(default_factory=tuple)

    def date_condition(self, column: str = "measurement_date") -> Column | None:
        c = F.col(column)
        if self.start is not None and self.end is not None:
            return c.between(F.lit(self.start), F.lit(self.end))
        if self.start is not None:
            return c >= F.lit(self.start)
        if self.end is not None:
            return c <= F.lit(self.end)
        return None

    def condition(self, with_categories: bool = True) -> Column | None:
        """The conjunction of the active filters, or None when nothing filters."""
        parts = []
        d = self.date_condition()
        if d is not None:
            parts.append(d)
        if self.station is not None:
            parts.append(F.col("station_code") == F.lit(self.station))
        if with_categories and self.categories:
            parts.append(F.col("pollution_category").isin(list(self.categories)))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out & p
        return out


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
}


def _fields(spec: str) -> T.StructType:
    """A flat schema from ``"name type, name type, ..."`` (no session needed)."""
    out = []
    for item in spec.split(","):
        name, type_name = item.split()
        out.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(out)


RAW_SCHEMA = _fields(
    "id bigint, measurement_date timestamp_ntz, station_code string, station_name string, "
    "so2 double, no2 double, o3 double, co double, pm10 double, pm25 double, "
    "so2_flag string, no2_flag string, o3_flag string, co_flag string, pm10_flag string, "
    "pm25_flag string, measurement_info string, original_row_data string, loaded_at timestamp_ntz"
)

ANALYTICS_SCHEMA = _fields(
    "id bigint, measurement_date date, station_code string, station_name string, "
    "so2_clean double, no2_clean double, o3_clean double, co_clean double, pm10_clean double, "
    "pm25_clean double, air_quality_index double, pollution_category string, "
    "hourly_timestamp timestamp_ntz, data_quality_flag string, transformed_at timestamp_ntz"
)

DAILY_SCHEMA = _fields(
    "id bigint, aggregation_date date, station_code string, station_name string, "
    "avg_so2 double, avg_no2 double, avg_o3 double, avg_co double, avg_pm10 double, "
    "avg_pm25 double, max_aqi double, min_aqi double, avg_aqi double, records_count bigint, "
    "aggregated_at timestamp_ntz"
)

AUDIT_SCHEMA = _fields(
    "id bigint, dag_run_id string, task_name string, task_status string, "
    "records_processed bigint, records_failed bigint, execution_time_seconds double, "
    "error_message string, started_at timestamp_ntz, finished_at timestamp_ntz, "
    "created_at timestamp_ntz"
)

# Landed lines as the landing folder holds them: one row per data line of a CSV file, cells
# bound to columns by the file's header, all text as sent; NULL where the header lacks it.
LANDED_LINE_SCHEMA = _fields(
    "file_id bigint, line_no int, measurement_date string, station_code string, "
    "station_name string, so2 string, no2 string, o3 string, co string, pm10 string, "
    "pm25 string"
)

LANDED_FILE_SCHEMA = _fields(
    "file_id bigint, feed string, file_name string, header_line string, arrived_at timestamp_ntz"
)

QUARANTINE_SCHEMA = _fields(
    "file_id bigint, line_no int, reject_reason string, measurement_date string, "
    "station_code string, station_name string, so2 string, no2 string, o3 string, co string, "
    "pm10 string, pm25 string, batch_id string, quarantined_at timestamp_ntz"
)

# Columns of the transformed readings (the analytics layer without its id), keyed by raw_id.
TRANSFORMED_COLUMNS: tuple[str, ...] = (
    "raw_id",
    "measurement_date",
    "station_code",
    "station_name",
    "so2_clean",
    "no2_clean",
    "o3_clean",
    "co_clean",
    "pm10_clean",
    "pm25_clean",
    "air_quality_index",
    "pollution_category",
    "hourly_timestamp",
    "data_quality_flag",
    "transformed_at",
)

DAILY_COLUMNS: tuple[str, ...] = tuple(f.name for f in DAILY_SCHEMA.fields if f.name not in ("id", "aggregated_at"))
