"""Operations views over the audit log: run summaries, failure triage, duration percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airledger.schema import TASK_EXTRACT, TASK_LOAD, TASK_TRANSFORM

SUCCESS = "success"
FAILED = "failed"


def _order_key():
    """Execution order of audit rows: start time (unknown first), then id."""
    return F.struct(F.col("started_at"), F.col("id"))


def run_history(audit: DataFrame) -> DataFrame:
    """One summary per run id: rows, failures, final status, volumes and timing.

    Two-level aggregate: per (run, task) the latest row's status and the task's sums, then per
    run. A run with many retries still only ever groups its own rows.
    """
    task = F.col("task_name")
    is_success = F.col("task_status") == F.lit(SUCCESS)
    latest_transform = F.max_by(
        F.col("records_processed"),
        F.when((task == F.lit(TASK_TRANSFORM)) & is_success, _order_key()),
    )
    per_task = audit.groupBy("dag_run_id", "task_name").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("task_status") == F.lit(FAILED)).alias("_failed"),
        F.max_by(F.col("task_status"), _order_key()).alias("_last_status"),
        F.sum("records_processed").alias("_processed"),
        F.sum("records_failed").alias("_rejected"),
        latest_transform.alias("_transformed"),
        F.max(F.when((task == F.lit(TASK_TRANSFORM)) & is_success, _order_key())).alias("_transform_key"),
        F.min("started_at").alias("_started"),
        F.max("finished_at").alias("_finished"),
        F.sum("execution_time_seconds").alias("_busy"),
    )
    t = F.col("task_name")
    return per_task.groupBy("dag_run_id").agg(
        F.sum("_rows").alias("task_rows"),
        F.sum("_failed").alias("failed_rows"),
        F.when(F.max(F.coalesce(F.col("_last_status") != F.lit(SUCCESS), F.lit(True)).cast("int")) == 1, F.lit(FAILED))
        .otherwise(F.lit(SUCCESS))
        .alias("run_status"),
        F.sum(F.when(t == F.lit(TASK_EXTRACT), F.col("_processed"))).alias("lines_read"),
        F.sum(F.when(t == F.lit(TASK_LOAD), F.col("_processed"))).alias("rows_accepted"),
        F.sum(F.when(t == F.lit(TASK_LOAD), F.col("_rejected"))).alias("rows_rejected"),
        F.max_by(F.col("_transformed"), F.col("_transform_key")).alias("rows_transformed"),
        F.min("_started").alias("started_at"),
        F.max("_finished").alias("finished_at"),
        F.sum("_busy").alias("busy_seconds"),
    )


def failed_tasks(audit: DataFrame) -> DataFrame:
    """Every failed execution with its error headline, attempt number and later resolution.

    The window partitions by (run, task): its size is the retries of one task in one run.
    """
    w = Window.partitionBy("dag_run_id", "task_name").orderBy(F.col("started_at").asc_nulls_first(), F.col("id").asc())
    later = w.rowsBetween(1, Window.unboundedFollowing)
    first_line = F.regexp_replace(F.regexp_extract(F.col("error_message"), r"^[^\r\n]*", 0), r"^\s+|\s+$", "")
    return (
        audit.withColumn("attempt", F.row_number().over(w).cast("int"))
        .withColumn(
            "resolved",
            F.coalesce(F.max((F.col("task_status") == F.lit(SUCCESS)).cast("int")).over(later) == 1, F.lit(False)),
        )
        .filter(F.col("task_status") == F.lit(FAILED))
        .select(
            "id",
            "dag_run_id",
            "task_name",
            "started_at",
            F.when(F.col("error_message").isNotNull(), first_line).alias("error_first_line"),
            "attempt",
            "resolved",
        )
    )


def task_duration_quantiles(audit: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 duration per task from a fixed-size quantile sketch."""
    q = F.percentile_approx("execution_time_seconds", [0.5, 0.9, 0.99], accuracy)
    return (
        audit.filter(F.col("execution_time_seconds").isNotNull())
        .groupBy("task_name")
        .agg(F.count(F.lit(1)).alias("runs"), q.alias("_q"))
        .select("task_name", "runs", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def reconcile(audit: DataFrame, raw: DataFrame, analytics: DataFrame) -> DataFrame:
    """For each date of runs, whether the audit log's counts match the rows stored on it.

    Each table is counted by date first; the counts, one row for each table and date, then meet in one
    more grouping, so a date that only one of the tables knows is there too. Raw may hold fewer rows than
    were accepted, as repeats are skipped.
    """
    def logged(task: str):
        return F.when((F.col("task_status") == SUCCESS) & (F.col("task_name") == task), F.col("records_processed"))

    counts = {c: F.lit(0).cast("long") for c in ("logged_accepted", "stored_raw", "logged_transformed", "stored_analytics")}

    def by_date(rows: DataFrame, time: str, **found) -> DataFrame:
        day = F.col(time).cast("date").alias("run_date")
        return rows.filter(F.col(time).isNotNull()).groupBy(day).agg(*[v.alias(c) for c, v in (counts | found).items()])

    parts = by_date(audit, "created_at", logged_accepted=F.sum(logged(TASK_LOAD)), logged_transformed=F.sum(logged(TASK_TRANSFORM)))
    parts = parts.unionByName(by_date(raw, "loaded_at", stored_raw=F.count(F.lit(1))))
    parts = parts.unionByName(by_date(analytics, "transformed_at", stored_analytics=F.count(F.lit(1))))
    totals = parts.groupBy("run_date").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    finding = (
        F.when(F.col("stored_raw") > F.col("logged_accepted"), "raw_exceeds_log")
        .when(F.col("stored_analytics") != F.col("logged_transformed"), "analytics_differ")
        .when((F.col("stored_raw") > 0) & (F.col("stored_analytics") == 0), "not_transformed")
        .otherwise("ok")
    )
    return totals.withColumn("finding", finding)


# Reference SQL (DuckDB) of the audit views.
RUN_HISTORY_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dag_run_id, task_name ORDER BY started_at DESC NULLS LAST, id DESC) AS rk_task,
         row_number() OVER (PARTITION BY dag_run_id, (task_name = 'transform_and_load_analytics' AND task_status = 'success')
                            ORDER BY started_at DESC NULLS LAST, id DESC) AS rk_tr
  FROM audit_log)
SELECT dag_run_id, count(*) AS task_rows, count(*) FILTER (WHERE task_status = 'failed') AS failed_rows,
       CASE WHEN bool_or(rk_task = 1 AND task_status IS DISTINCT FROM 'success') THEN 'failed' ELSE 'success' END AS run_status,
       sum(records_processed) FILTER (WHERE task_name = 'extract_pollution_data') AS lines_read,
       sum(records_processed) FILTER (WHERE task_name = 'load_raw_data') AS rows_accepted,
       sum(records_failed) FILTER (WHERE task_name = 'load_raw_data') AS rows_rejected,
       max(records_processed) FILTER (WHERE task_name = 'transform_and_load_analytics' AND task_status = 'success' AND rk_tr = 1) AS rows_transformed,
       min(started_at) AS started_at, max(finished_at) AS finished_at, sum(execution_time_seconds) AS busy_seconds
FROM ranked GROUP BY dag_run_id
"""

FAILED_TASKS_SQL = """
SELECT id, dag_run_id, task_name, started_at,
       CASE WHEN error_message IS NULL THEN NULL
            ELSE regexp_replace(regexp_extract(error_message, '^[^\\r\\n]*', 0), '^\\s+|\\s+$', '', 'g') END AS error_first_line,
       attempt, resolved
FROM (SELECT *, CAST(row_number() OVER w AS INTEGER) AS attempt,
             coalesce(max(CASE WHEN task_status = 'success' THEN 1 ELSE 0 END)
                      OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) = 1, false) AS resolved
      FROM audit_log
      WINDOW w AS (PARTITION BY dag_run_id, task_name ORDER BY started_at ASC NULLS FIRST, id ASC))
WHERE task_status = 'failed'
"""

RECONCILE_SQL = """
WITH l AS (SELECT CAST(created_at AS DATE) AS run_date,
                  sum(records_processed) FILTER (WHERE task_status = 'success' AND task_name = 'load_raw_data') AS la,
                  sum(records_processed) FILTER (WHERE task_status = 'success' AND task_name = 'transform_and_load_analytics') AS lt
           FROM audit_log GROUP BY 1),
r AS (SELECT CAST(loaded_at AS DATE) AS run_date, count(*) AS sr FROM raw_pollution GROUP BY 1),
a AS (SELECT CAST(transformed_at AS DATE) AS run_date, count(*) AS sa FROM analytics_pollution GROUP BY 1),
j AS (SELECT run_date, CAST(coalesce(la, 0) AS BIGINT) AS logged_accepted, coalesce(sr, 0) AS stored_raw,
             CAST(coalesce(lt, 0) AS BIGINT) AS logged_transformed, coalesce(sa, 0) AS stored_analytics
      FROM l FULL JOIN r USING (run_date) FULL JOIN a USING (run_date))
SELECT *, CASE WHEN stored_raw > logged_accepted THEN 'raw_exceeds_log'
               WHEN stored_analytics <> logged_transformed THEN 'analytics_differ'
               WHEN stored_raw > 0 AND stored_analytics = 0 THEN 'not_transformed' ELSE 'ok' END AS finding
FROM j
"""
