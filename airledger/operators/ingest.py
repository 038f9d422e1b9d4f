"""Landed CSV lines -> raw readings: bind, type, validate, quarantine, deduplicate, load.

A landed line is one data line of a CSV file with its cells already bound to columns by the
file's header (NULL where the header lacks the column, the empty string for an empty cell).
Everything here is Column expressions plus three keyed operations:

* the file join (files are one row each; AQE broadcasts them when small);
* first-line-wins deduplication as a hash aggregate keyed by the reading, whose partial
  aggregation collapses repeats map-side, so a hot key never lands whole in one task;
* the anti join against stored raw rows, with the stored side first cut down to the reading
  dates of the batch by a broadcast semi join (one row per calendar day, a proven bound).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airledger.functions.parsing import is_missing_token, parse_number, parse_reading_time
from airledger.functions.timeparts import ntz
from airledger.sources.tables import spread
from airledger.schema import (
    EXPECTED_HEADER,
    HEADER_TO_COLUMN,
    LANDED_TEXT_COLUMNS,
    MAX_CODE_LENGTH,
    MAX_NAME_LENGTH,
    POLLUTANTS,
    READING_KEY,
    UNKNOWN,
)

CONFORMED_COLUMNS: tuple[str, ...] = ("file_id", "line_no", "measurement_date", "station_code", "station_name") + POLLUTANTS

# Order in which landed lines count as "first": arrival, then file, then line.
ARRIVAL_ORDER: tuple[str, ...] = ("arrived_at", "file_id", "line_no")

REJECT_BAD_TIME = "bad_time"
REJECT_BAD_NUMBER = "bad_number"
REJECT_CODE_TOO_LONG = "code_too_long"
REJECT_NAME_TOO_LONG = "name_too_long"


def with_file(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Landed lines with their file's feed, name, header and arrival time.

    Parsing a line costs far more than moving it, so lines are spread over all cores first
    when their scan is too coarse to keep them busy.
    """
    return spread(lines).join(files.select("file_id", "feed", "file_name", "header_line", "arrived_at"), "file_id")


def annotate(landed: DataFrame, as_of: Column) -> DataFrame:
    """Typed reading columns plus ``reject_reason`` (NULL for an accepted line).

    ``as_of`` stands in for an absent time column; it may be a literal (one load) or a column
    such as ``arrived_at`` (a stream). The original text columns are kept as ``_t_<name>``.
    """
    t = {c: F.col(c) for c in LANDED_TEXT_COLUMNS}
    passthrough = [c for c in landed.columns if c not in LANDED_TEXT_COLUMNS]
    # Stage 1: parse each cell once. Later stages only read these results, and Spark does not
    # merge a projection into one that would evaluate its expensive expressions twice.
    parsed = landed.select(
        *passthrough,
        parse_reading_time(t["measurement_date"]).alias("_time"),
        F.trim(t["station_code"]).alias("_code"),
        *[parse_number(t[p]).alias(p) for p in POLLUTANTS],
        *[t[c].alias(f"_t_{c}") for c in LANDED_TEXT_COLUMNS],
    )
    # A cell is a bad number when it was sent, is not a missing token, and did not parse.
    bad_number = None
    for p in POLLUTANTS:
        text = F.col(f"_t_{p}")
        bad = text.isNotNull() & F.col(p).isNull() & ~is_missing_token(text)
        bad_number = bad if bad_number is None else bad_number | bad
    time_text = F.col("_t_measurement_date")
    code = F.col("_code")
    name = F.col("_t_station_name")
    reason = (
        F.when(time_text.isNotNull() & F.col("_time").isNull(), F.lit(REJECT_BAD_TIME))
        .when(bad_number, F.lit(REJECT_BAD_NUMBER))
        .when(F.coalesce(F.length(code) > MAX_CODE_LENGTH, F.lit(False)), F.lit(REJECT_CODE_TOO_LONG))
        .when(F.coalesce(F.length(name) > MAX_NAME_LENGTH, F.lit(False)), F.lit(REJECT_NAME_TOO_LONG))
    )
    return parsed.select(
        *passthrough,
        F.when(time_text.isNull(), as_of).otherwise(F.col("_time")).alias("measurement_date"),
        F.when(code.isNull() | (code == F.lit("")), F.lit(UNKNOWN)).otherwise(code).alias("station_code"),
        F.when(name.isNull() | (name == F.lit("")), F.lit(UNKNOWN)).otherwise(name).alias("station_name"),
        *POLLUTANTS,
        reason.alias("reject_reason"),
        *[f"_t_{c}" for c in LANDED_TEXT_COLUMNS],
    )


def arrived_by(files: DataFrame, as_of: dt.datetime) -> DataFrame:
    return files.filter(F.col("arrived_at") <= ntz(as_of))


def conform(files: DataFrame, lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Accepted lines of every landed file, typed (arrival time is not a filter here)."""
    annotated = annotate(with_file(lines, files), ntz(as_of))
    return annotated.filter(F.col("reject_reason").isNull()).select(*CONFORMED_COLUMNS)


def rejected(files: DataFrame, lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Quarantine rows: each rejected line with its first reason and its text as sent."""
    annotated = annotate(with_file(lines, files), ntz(as_of))
    return quarantine_rows(annotated)


def quarantine_rows(annotated: DataFrame) -> DataFrame:
    return annotated.filter(F.col("reject_reason").isNotNull()).select(
        "file_id", "line_no", "reject_reason", *[F.col(f"_t_{c}").alias(c) for c in LANDED_TEXT_COLUMNS]
    )


def key_has_null(key: tuple[str, ...] = READING_KEY) -> Column:
    cond = None
    for k in key:
        c = F.col(k).isNull()
        cond = c if cond is None else cond | c
    return cond


def dedupe_batch(accepted: DataFrame, nulls_equal: bool = False, order: tuple[str, ...] = ARRIVAL_ORDER) -> DataFrame:
    """Keep the first line (in ``order``) of each reading key; the first line's name wins.

    One hash aggregate keyed by the reading: ``min`` over a struct led by the order columns
    picks the first line and carries its other columns. Partial aggregation collapses repeats
    map-side, so a hot key never lands whole in one task. With ``nulls_equal`` False a line
    with a NULL anywhere in its key gets a group of its own (keyed by its file and line), so
    it is always kept and NULL-key lines spread evenly instead of meeting in one group.
    """
    payload = [c for c in accepted.columns if c not in READING_KEY]
    lead = list(order) + [c for c in payload if c not in order]
    keys = [F.col(k) for k in READING_KEY]
    if not nulls_equal:
        keys.append(F.when(key_has_null(), F.struct("file_id", "line_no")).alias("_single"))
    return (
        accepted.groupBy(*keys)
        .agg(F.min(F.struct(*[F.col(c) for c in lead])).alias("_first"))
        .select(*READING_KEY, *[F.col("_first")[c].alias(c) for c in payload])
        .select(*accepted.columns)
    )


def drop_already_loaded(batch: DataFrame, raw: DataFrame, time_range: tuple | None = None) -> DataFrame:
    """Batch lines whose reading key no stored raw row holds (plain equality: NULLs never match).

    The stored side is restricted to the batch's reading dates first; that date list has one
    row per calendar day, so broadcasting it is bounded whatever the data volume. When the
    caller knows the batch's earliest and latest reading time (``time_range``), that range is
    also pushed into the raw scan, where file statistics skip history that cannot match.
    """
    days = (
        batch.select(F.col("measurement_date").cast("date").alias("_day"))
        .filter(F.col("_day").isNotNull())
        .distinct()
    )
    if time_range is not None and time_range[0] is not None:
        lo, hi = time_range
        raw = raw.filter(F.col("measurement_date").between(ntz(lo), ntz(hi)))
    stored = raw.select(*[F.col(k).alias(f"_r_{k}") for k in READING_KEY])
    stored = stored.filter(~key_has_null(tuple(f"_r_{k}" for k in READING_KEY)))
    stored = stored.join(
        F.broadcast(days), F.col("_r_measurement_date").cast("date") == F.col("_day"), "left_semi"
    )
    cond = None
    for k in READING_KEY:
        c = batch[k] == stored[f"_r_{k}"]
        cond = c if cond is None else cond & c
    return batch.join(stored, cond, "left_anti")


@dataclass
class LoadPlan:
    """The DataFrames of one load over the landing folder (all lazy)."""

    annotated: DataFrame  # every line of the files in scope, typed, with reject_reason
    accepted: DataFrame  # accepted lines, conformed columns plus arrival attributes
    kept: DataFrame  # accepted lines to append to raw, with loaded_at
    as_of: dt.datetime


def plan_load(
    files: DataFrame,
    lines: DataFrame,
    raw: DataFrame,
    as_of: dt.datetime,
    nulls_equal: bool = False,
    materialize: bool = False,
) -> LoadPlan:
    """Everything a load at ``as_of`` decides, over files that arrived by then.

    With ``materialize`` the typed lines are checkpointed once, so reports that read them
    several times (counts, kept rows, per-file figures) parse each line only once.
    """
    annotated = annotate(with_file(lines, arrived_by(files, as_of)), ntz(as_of))
    if materialize:
        annotated = annotated.checkpoint()
    accepted = annotated.filter(F.col("reject_reason").isNull()).select(*CONFORMED_COLUMNS, "arrived_at")
    firsts = dedupe_batch(accepted, nulls_equal=nulls_equal)
    kept = drop_already_loaded(firsts, raw).select(*CONFORMED_COLUMNS, ntz(as_of).alias("loaded_at"))
    return LoadPlan(annotated=annotated, accepted=accepted, kept=kept, as_of=as_of)


def dedupe_landed_batch(files: DataFrame, lines: DataFrame, as_of: dt.datetime, nulls_equal: bool = False) -> DataFrame:
    annotated = annotate(with_file(lines, arrived_by(files, as_of)), ntz(as_of))
    accepted = annotated.filter(F.col("reject_reason").isNull()).select(*CONFORMED_COLUMNS, "arrived_at")
    return dedupe_batch(accepted, nulls_equal=nulls_equal).select(*CONFORMED_COLUMNS)


def original_row_json(header_line: Column) -> Column:
    """JSON object of the cells as sent, one member per expected name present in the header."""
    names = F.split(header_line, ",", -1)
    entries = F.array(
        *[F.struct(F.lit(h).alias("key"), F.col(f"_t_{c}").alias("value")) for h, c in HEADER_TO_COLUMN.items()]
    )
    present = F.filter(entries, lambda e: F.array_contains(names, e["key"]))
    return F.to_json(F.map_from_entries(present))


def capture_original_row(files: DataFrame, lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    annotated = annotate(with_file(lines, files), ntz(as_of))
    return annotated.filter(F.col("reject_reason").isNull()).select(
        "file_id", "line_no", original_row_json(F.col("header_line")).alias("original_row_data")
    )


def header_drift(files: DataFrame) -> DataFrame:
    """Per file: expected names missing, unknown names, and whether the known ones moved."""
    names = F.split(F.col("header_line"), ",", -1)
    expected = F.array(*[F.lit(h) for h in EXPECTED_HEADER])
    # A name given twice counts where it stands first.
    present_in_header_order = F.array_distinct(F.filter(names, lambda x: F.array_contains(expected, x)))
    present_in_expected_order = F.filter(expected, lambda x: F.array_contains(names, x))
    return files.select(
        "file_id",
        "file_name",
        F.filter(expected, lambda x: ~F.array_contains(names, x)).alias("missing"),
        F.filter(names, lambda x: ~F.array_contains(expected, x)).alias("extra"),
        (present_in_header_order != present_in_expected_order).alias("reordered"),
    )


def file_load_report(plan: LoadPlan, files: DataFrame) -> DataFrame:
    """Per file in scope: lines, rejected, accepted, stored and skipped as repeats."""
    per_file = plan.annotated.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reject_reason").isNotNull()).alias("rejected")
    )
    stored = plan.kept.groupBy("file_id").agg(F.count(F.lit(1)).alias("stored"))
    scope = arrived_by(files, plan.as_of).select("file_id", "file_name", "arrived_at")
    out = scope.join(per_file, "file_id", "left").join(stored, "file_id", "left")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    rej = F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint")
    st = F.coalesce(F.col("stored"), F.lit(0)).cast("bigint")
    return out.select(
        "file_id",
        "file_name",
        "arrived_at",
        lines.alias("lines"),
        rej.alias("rejected"),
        (lines - rej).alias("accepted"),
        st.alias("stored"),
        (lines - rej - st).alias("skipped"),
    )


def pending_files(files: DataFrame, audit: DataFrame, load_task: str = "load_raw_data") -> DataFrame:
    """Files that arrived after the latest successful load started (all files if none did)."""
    last = audit.filter(
        (F.col("task_name") == F.lit(load_task)) & (F.col("task_status") == F.lit("success"))
    ).agg(F.max("started_at")).scalar()
    return files.filter(last.isNull() | (F.col("arrived_at") > last)).select("file_id", "file_name", "arrived_at")


def data_date(file_name: Column) -> Column:
    return F.regexp_extract(file_name, r"readings_([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)


def redelivered_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Resent files: the latest earlier file of the same feed and data date, and how many of
    the resent file's lines repeat it exactly or change a station-hour it held.

    Files are paired by a window over (feed, data date), a handful of files each; lines are
    then compared by two keyed semi joins against the earlier file's lines, with NULL equal
    to NULL, so no pair of lines is ever enumerated.
    """
    keyed = files.select("file_id", "file_name", "feed", "arrived_at", data_date(F.col("file_name")).alias("_date"))
    w = Window.partitionBy("feed", "_date").orderBy("arrived_at", "file_id")
    pairs = keyed.withColumn("earlier_file_id", F.lag("file_id").over(w)).filter(
        F.col("earlier_file_id").isNotNull()
    ).select("file_id", "file_name", "earlier_file_id")

    text_cols = list(LANDED_TEXT_COLUMNS)
    value_cols = [c for c in text_cols if c != "station_name"]
    resent = lines.join(pairs.select("file_id", "earlier_file_id"), "file_id")
    earlier = lines.select(F.col("file_id").alias("_e_file"), *[F.col(c).alias(f"_e_{c}") for c in value_cols])

    def matches(cols: list[str]) -> Column:
        cond = resent["earlier_file_id"] == earlier["_e_file"]
        for c in cols:
            cond = cond & resent[c].eqNullSafe(earlier[f"_e_{c}"])
        return cond

    same = resent.join(earlier.dropDuplicates(), matches(value_cols), "left_semi").select(
        "file_id", "line_no", F.lit(True).alias("_same")
    )
    hour_keys = earlier.select("_e_file", "_e_measurement_date", "_e_station_code").dropDuplicates()
    touched = resent.join(
        hour_keys,
        (resent["earlier_file_id"] == hour_keys["_e_file"])
        & resent["measurement_date"].eqNullSafe(hour_keys["_e_measurement_date"])
        & resent["station_code"].eqNullSafe(hour_keys["_e_station_code"]),
        "left_semi",
    ).select("file_id", "line_no", F.lit(True).alias("_hour"))
    flagged = resent.select("file_id", "line_no").join(same, ["file_id", "line_no"], "left").join(
        touched, ["file_id", "line_no"], "left"
    )
    counts = flagged.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.coalesce(F.col("_same"), F.lit(False))).alias("same_lines"),
        F.count_if(~F.coalesce(F.col("_same"), F.lit(False)) & F.coalesce(F.col("_hour"), F.lit(False))).alias(
            "changed_lines"
        ),
    )
    out = pairs.join(counts, "file_id", "left")
    return out.select(
        "file_id",
        "file_name",
        "earlier_file_id",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("same_lines"), F.lit(0)).cast("bigint").alias("same_lines"),
        F.coalesce(F.col("changed_lines"), F.lit(0)).cast("bigint").alias("changed_lines"),
    )


# Reference SQL (DuckDB) of the landing queries, loading "now" = the latest arrival.
_TIME_RE = r"^([0-9]{4})(?:-([0-9]{2})-([0-9]{2})|/([0-9]{2})/([0-9]{2}))[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?$"


def _g(i: int) -> str:
    return f"regexp_extract(trim(l.measurement_date), '{_TIME_RE}', {i})"


def _num_ok(c: str) -> str:
    return (
        f"(l.{c} IS NULL OR trim(l.{c}) IN ('', 'NA', 'N/A', 'nan', 'NaN', 'null', 'NULL', 'None') "
        f"OR regexp_full_match(trim(l.{c}), '-?[0-9]+(\\.[0-9]+)?'))"
    )


def _num(c: str) -> str:
    return (
        f"CASE WHEN trim(l.{c}) NOT IN ('', 'NA', 'N/A', 'nan', 'NaN', 'null', 'NULL', 'None') "
        f"AND regexp_full_match(trim(l.{c}), '-?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(l.{c}) AS DOUBLE) END"
    )


_PARSED_TIME = (
    f"CASE WHEN regexp_full_match(trim(l.measurement_date), '{_TIME_RE}') "
    f"AND CAST({_g(6)} AS INTEGER) <= 23 AND CAST({_g(7)} AS INTEGER) <= 59 "
    f"AND CAST(coalesce(nullif({_g(8)}, ''), '0') AS INTEGER) <= 59 "
    f"THEN try_cast({_g(1)} || '-' || coalesce(nullif({_g(2)}, ''), {_g(4)}) || '-' || coalesce(nullif({_g(3)}, ''), {_g(5)}) "
    f"|| ' ' || {_g(6)} || ':' || {_g(7)} || ':' || coalesce(nullif({_g(8)}, ''), '00') || {_g(9)} AS TIMESTAMP) END"
)

LANDED_ANNOTATED_SQL = f"""
WITH p AS (SELECT max(arrived_at) AS as_of FROM reading_files),
l AS (SELECT r.*, f.arrived_at, f.header_line FROM reading_rows r JOIN reading_files f USING (file_id)),
a AS (
  SELECT l.*, p.as_of,
         {_PARSED_TIME} AS parsed_time,
         trim(l.station_code) AS code_t
  FROM l, p)
SELECT a.*,
       CASE WHEN measurement_date IS NOT NULL AND parsed_time IS NULL THEN 'bad_time'
            WHEN NOT ({' AND '.join(_num_ok(c) for c in POLLUTANTS).replace('l.', 'a.')}) THEN 'bad_number'
            WHEN length(code_t) > 50 THEN 'code_too_long'
            WHEN length(station_name) > 255 THEN 'name_too_long' END AS reject_reason,
       CASE WHEN measurement_date IS NULL THEN as_of ELSE parsed_time END AS ts,
       CASE WHEN code_t IS NULL OR code_t = '' THEN 'UNKNOWN' ELSE code_t END AS code,
       CASE WHEN station_name IS NULL OR station_name = '' THEN 'UNKNOWN' ELSE station_name END AS name,
       {', '.join(_num(c).replace('l.', 'a.') + ' AS v_' + c for c in POLLUTANTS)}
FROM a
"""

CONFORM_LANDED_ROWS_SQL = f"""
SELECT file_id, line_no, ts AS measurement_date, code AS station_code, name AS station_name,
       v_so2 AS so2, v_no2 AS no2, v_o3 AS o3, v_co AS co, v_pm10 AS pm10, v_pm25 AS pm25
FROM ({LANDED_ANNOTATED_SQL}) WHERE reject_reason IS NULL
"""

REJECTED_LANDED_ROWS_SQL = f"""
SELECT file_id, line_no, reject_reason, measurement_date, station_code, station_name, so2, no2, o3, co, pm10, pm25
FROM ({LANDED_ANNOTATED_SQL}) WHERE reject_reason IS NOT NULL
"""

DEDUPE_LANDED_BATCH_SQL = f"""
WITH c AS (SELECT * FROM ({LANDED_ANNOTATED_SQL}) WHERE reject_reason IS NULL AND arrived_at <= as_of),
k AS (SELECT *, row_number() OVER (PARTITION BY ts, code, v_so2, v_no2, v_o3, v_co, v_pm10, v_pm25
                                   ORDER BY arrived_at, file_id, line_no) AS rn,
             (ts IS NULL OR code IS NULL OR v_so2 IS NULL OR v_no2 IS NULL OR v_o3 IS NULL OR v_co IS NULL
              OR v_pm10 IS NULL OR v_pm25 IS NULL) AS has_null
      FROM c)
SELECT file_id, line_no, ts AS measurement_date, code AS station_code, name AS station_name,
       v_so2 AS so2, v_no2 AS no2, v_o3 AS o3, v_co AS co, v_pm10 AS pm10, v_pm25 AS pm25
FROM k WHERE has_null OR rn = 1
"""

# The rows a load at the latest arrival keeps: first of its key in the batch and not stored.
LOAD_LANDED_READINGS_SQL = f"""
WITH d AS ({DEDUPE_LANDED_BATCH_SQL})
SELECT d.*, (SELECT max(arrived_at) FROM reading_files) AS loaded_at FROM d
WHERE NOT EXISTS (SELECT 1 FROM raw_pollution r
                  WHERE r.measurement_date = d.measurement_date AND r.station_code = d.station_code
                    AND r.so2 = d.so2 AND r.no2 = d.no2 AND r.o3 = d.o3 AND r.co = d.co
                    AND r.pm10 = d.pm10 AND r.pm25 = d.pm25)
"""

FILE_LOAD_REPORT_SQL = f"""
WITH a AS ({LANDED_ANNOTATED_SQL}),
per AS (SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected FROM a GROUP BY 1),
kept AS (SELECT file_id, count(*) AS stored FROM ({LOAD_LANDED_READINGS_SQL}) GROUP BY 1)
SELECT f.file_id, f.file_name, f.arrived_at, coalesce(lines, 0) AS lines, coalesce(rejected, 0) AS rejected,
       coalesce(lines, 0) - coalesce(rejected, 0) AS accepted, coalesce(stored, 0) AS stored,
       coalesce(lines, 0) - coalesce(rejected, 0) - coalesce(stored, 0) AS skipped
FROM reading_files f LEFT JOIN per USING (file_id) LEFT JOIN kept USING (file_id)
WHERE f.arrived_at <= (SELECT max(arrived_at) FROM reading_files)
"""

HEADER_DRIFT_REPORT_SQL = """
WITH h AS (SELECT file_id, file_name, string_split(header_line, ',') AS names,
                  ['Measurement date', 'Station code', 'Station name', 'SO2', 'NO2', 'O3', 'CO', 'PM10', 'PM2.5'] AS expected
           FROM reading_files)
SELECT file_id, file_name,
       list_filter(expected, lambda x: NOT list_contains(names, x)) AS missing,
       list_filter(names, lambda x: NOT list_contains(expected, x)) AS extra,
       list_filter(names, lambda x: list_contains(expected, x)) <> list_filter(expected, lambda x: list_contains(names, x)) AS reordered
FROM h
"""

PENDING_FILES_SQL = """
WITH t AS (SELECT max(started_at) AS t FROM audit_log WHERE task_name = 'load_raw_data' AND task_status = 'success')
SELECT file_id, file_name, arrived_at FROM reading_files, t WHERE t.t IS NULL OR arrived_at > t.t
"""

CAPTURE_ORIGINAL_ROW_SQL = f"""
SELECT file_id, line_no,
       to_json(map_from_entries(list_filter([
         {{'key': 'Measurement date', 'value': measurement_date}}, {{'key': 'Station code', 'value': station_code}},
         {{'key': 'Station name', 'value': station_name}}, {{'key': 'SO2', 'value': so2}}, {{'key': 'NO2', 'value': no2}},
         {{'key': 'O3', 'value': o3}}, {{'key': 'CO', 'value': co}}, {{'key': 'PM10', 'value': pm10}},
         {{'key': 'PM2.5', 'value': pm25}}], lambda e: list_contains(string_split(header_line, ','), e.key))))::VARCHAR
         AS original_row_data
FROM ({LANDED_ANNOTATED_SQL}) WHERE reject_reason IS NULL
"""

_SAME = " AND ".join(
    f"e.{c} IS NOT DISTINCT FROM r.{c}"
    for c in ("measurement_date", "station_code", "so2", "no2", "o3", "co", "pm10", "pm25")
)

REDELIVERED_FILES_SQL = f"""
WITH f AS (SELECT file_id, file_name, feed, arrived_at,
                  regexp_extract(file_name, 'readings_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS d
           FROM reading_files),
pairs AS (SELECT * FROM (SELECT file_id, file_name,
                                lag(file_id) OVER (PARTITION BY feed, d ORDER BY arrived_at, file_id) AS earlier_file_id
                         FROM f) WHERE earlier_file_id IS NOT NULL),
r AS (SELECT l.*, pairs.earlier_file_id FROM reading_rows l JOIN pairs USING (file_id)),
flags AS (
  SELECT r.file_id, r.line_no,
         EXISTS (SELECT 1 FROM reading_rows e WHERE e.file_id = r.earlier_file_id AND {_SAME}) AS same,
         EXISTS (SELECT 1 FROM reading_rows e WHERE e.file_id = r.earlier_file_id
                   AND e.measurement_date IS NOT DISTINCT FROM r.measurement_date
                   AND e.station_code IS NOT DISTINCT FROM r.station_code) AS hour
  FROM r)
SELECT pairs.file_id, pairs.file_name, pairs.earlier_file_id, count(flags.line_no) AS lines,
       count(*) FILTER (WHERE flags.same) AS same_lines,
       count(*) FILTER (WHERE NOT flags.same AND flags.hour) AS changed_lines
FROM pairs LEFT JOIN flags USING (file_id)
GROUP BY pairs.file_id, pairs.file_name, pairs.earlier_file_id
"""
