"""Reports over a pipeline run log (one JSON ``details`` document per event).

Every report takes the log as it is.  Rows with the same id are copies, so a
report first selects its event types and updates, which reaches the scan, and
only then removes copies and parses ``details``.  Reports on the latest update
semi-join with a one-row DataFrame holding that update's id - found by a global
``max`` of (timestamp, update_id) over create_update events, a partial aggregate.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.functions.json import parse
from lakeforge.operators.quality import Rule, flag_rows, rule_metrics
from lakeforge.session import fresh_path
from lakeforge.sources.tables import read_table, written

EXPECTATIONS = "array<struct<name:string,dataset:string,passed_records:bigint,failed_records:bigint>>"
DETAILS_DDL = (
    "user_action struct<action:string,user_name:string,user_id:bigint>, "
    "create_update struct<cause:string,full_refresh:boolean,"
    "runtime_version:struct<dbr_version:string>>, "
    "flow_definition struct<output_dataset:string,input_datasets:array<string>,"
    "flow_type:string,schema:array<struct<name:string,data_type:string>>>, "
    f"flow_progress struct<status:string,metrics:struct<num_output_rows:bigint,"
    f"backlog_bytes:double>,data_quality:struct<dropped_records:bigint,expectations:{EXPECTATIONS}>>, "
    "cluster_utilization struct<num_executors:double,avg_num_task_slots:double,"
    "avg_task_slot_utilization:double,avg_num_queued_tasks:double>, "
    "autoscale struct<status:string,desired_num_workers:double,requested_num_workers:double>, "
    "update_progress struct<state:string>"
)
EXCEPTIONS_DDL = "exceptions array<struct<class_name:string,message:string>>"


def distinct_events(log: DataFrame, *event_types: str) -> DataFrame:
    """One row per event id of the given types, with ``d`` = the parsed ``details``."""
    return (log.where(F.col("event_type").isin(*event_types)).dropDuplicates(["id"])
            .withColumn("d", parse("details", DETAILS_DDL)))


def latest_update(log: DataFrame) -> DataFrame:
    """One row: ``update_id`` and ``timestamp`` of the newest create_update event
    (ties broken by the greatest update id)."""
    best = F.max(F.struct(F.col("timestamp"), F.col("origin.update_id").alias("update_id")))
    return (log.where(F.col("event_type") == "create_update").agg(best.alias("b"))
            .where(F.col("b").isNotNull())
            .select(F.col("b.update_id").alias("update_id"), F.col("b.timestamp").alias("timestamp")))


def of_latest_update(log: DataFrame) -> DataFrame:
    """Events belonging to the latest update (semi join with a one-row side)."""
    latest = F.broadcast(latest_update(log).select(F.col("update_id").alias("_latest")))
    return log.join(latest, F.col("origin.update_id") == F.col("_latest"), "left_semi")


def user_audit(log: DataFrame) -> DataFrame:
    return distinct_events(log, "user_action").select(
        "timestamp", F.col("d.user_action.action").alias("action"),
        F.col("d.user_action.user_name").alias("user_name"))


def runtime_version(log: DataFrame) -> DataFrame:
    latest = F.broadcast(latest_update(log).select(
        F.col("update_id").alias("_u"), F.col("timestamp").alias("_t")))
    chosen = log.join(latest, (F.col("origin.update_id") == F.col("_u")) & (F.col("timestamp") == F.col("_t")),
                      "left_semi")
    return distinct_events(chosen, "create_update").select(F.col("d.create_update.runtime_version.dbr_version").alias("dbr_version"))


def lineage(log: DataFrame) -> DataFrame:
    fd = distinct_events(of_latest_update(log), "flow_definition")
    return fd.select(
        F.col("d.flow_definition.output_dataset").alias("output_dataset"),
        F.coalesce(F.col("d.flow_definition.input_datasets"),
                   F.array().cast("array<string>")).alias("input_datasets"),
        F.col("d.flow_definition.flow_type").alias("flow_type"))


def _expectation_rows(events: DataFrame) -> DataFrame:
    return events.select("*", F.explode(F.col("d.flow_progress.data_quality.expectations")).alias("e"))


def quality_totals(log: DataFrame) -> DataFrame:
    fp = distinct_events(of_latest_update(log), "flow_progress")
    return (_expectation_rows(fp)
            .groupBy(F.col("e.dataset").alias("dataset"), F.col("e.name").alias("expectation"))
            .agg(F.sum("e.passed_records").cast("bigint").alias("passing_records"),
                 F.sum("e.failed_records").cast("bigint").alias("failing_records")))


def quality_timeline(log: DataFrame) -> DataFrame:
    fp = (log.withColumn("d", parse("details", DETAILS_DDL))
          .where(F.col("d.flow_progress.metrics").isNotNull()).dropDuplicates(["id"]))
    return _expectation_rows(fp).select(
        "id", "timestamp", F.col("d.flow_progress.status").alias("status_update"),
        F.col("e.dataset").alias("dataset"), F.col("e.name").alias("name"),
        F.col("e.failed_records").alias("failed_records"),
        F.col("e.passed_records").alias("passed_records"))


def cluster_utilization(log: DataFrame) -> DataFrame:
    ev = distinct_events(of_latest_update(log), "cluster_utilization", "flow_progress")
    cu = "d.cluster_utilization"
    return ev.select(
        "timestamp",
        F.col(f"{cu}.num_executors").alias("current_num_executors"),
        F.col(f"{cu}.avg_num_task_slots").alias("avg_num_task_slots"),
        F.col(f"{cu}.avg_task_slot_utilization").alias("avg_task_slot_utilization"),
        F.col(f"{cu}.avg_num_queued_tasks").alias("queue_size"),
        F.col("d.flow_progress.metrics.backlog_bytes").alias("backlog"))


def autoscale(log: DataFrame) -> DataFrame:
    ev = distinct_events(of_latest_update(log), "autoscale")
    status = F.col("d.autoscale.status")
    workers = F.col("d.autoscale.desired_num_workers")
    return ev.select(
        "timestamp",
        *[F.when(status == s, workers).alias(f"{s.lower()}_workers")
          for s in ("REQUESTED", "ACCEPTED", "SUCCEEDED", "REJECTED")])


def flow_status(log: DataFrame) -> DataFrame:
    """Last progress status of each flow in each update (a per-key ``max``)."""
    fp = distinct_events(log.where(F.col("origin.flow_name").isNotNull()), "flow_progress")
    last = F.max(F.struct(F.col("timestamp"), F.col("id"),
                          F.col("d.flow_progress.status").alias("status"),
                          F.col("d.flow_progress.metrics.num_output_rows").alias("rows")))
    return (fp.groupBy(F.col("origin.update_id").alias("update_id"),
                       F.col("origin.flow_name").alias("flow_name"))
              .agg(last.alias("l"))
              .select("update_id", "flow_name", F.col("l.status").alias("status"),
                      F.col("l.timestamp").alias("last_timestamp"),
                      F.col("l.rows").alias("num_output_rows")))


def dropped_records(log: DataFrame) -> DataFrame:
    """Rows lost to drop rules per update and dataset, where the log reports any number."""
    dropped = F.col("d.flow_progress.data_quality.dropped_records")
    return (distinct_events(log, "flow_progress").where(dropped.isNotNull())
            .groupBy(F.col("origin.update_id").alias("update_id"), F.col("origin.dataset_name").alias("dataset"))
            .agg(F.sum(dropped).alias("dropped_records")))


def lineage_schemas(log: DataFrame) -> DataFrame:
    """Every dataset definition of every update with its inputs and columns, one row per column."""
    fd = "d.flow_definition"
    return (distinct_events(log, "flow_definition")
            .select("*", F.posexplode_outer(f"{fd}.schema").alias("at", "column"))
            .select("id", "timestamp", F.col("origin.update_id").alias("update_id"), f"{fd}.output_dataset",
                    F.coalesce(f"{fd}.input_datasets", F.array().cast("array<string>")).alias("input_datasets"),
                    f"{fd}.flow_type", (F.col("at") + 1).alias("position"),
                    F.col("column.name").alias("column_name"), F.col("column.data_type").alias("data_type")))


def failures(log: DataFrame) -> DataFrame:
    """Every error event in time order, with its first exception and one line of text for an alert."""
    first = F.get(parse("error", EXCEPTIONS_DDL)["exceptions"], F.lit(0))
    events = log.where(F.col("level") == "ERROR").dropDuplicates(["id"]).select(
        "id", "timestamp", "origin.pipeline_name", "origin.update_id", "origin.flow_name", "message",
        first["class_name"].alias("exception_class"), first["message"].alias("exception_message"))
    parts = [F.coalesce(c, F.lit("")) for c in ("pipeline_name", "flow_name", "message", "exception_message")]
    return events.withColumn("alert", F.concat_ws(" - ", *parts)).orderBy("timestamp", "id")


def update_history(log: DataFrame) -> DataFrame:
    """When each update started and ended, its cause, its last state and how many of its flows failed.

    All parts are least or greatest values, which copies of an event don't change.
    """
    d = parse("details", DETAILS_DDL)

    def of(event_type: str, *columns) -> Column:
        return F.when(F.col("event_type") == event_type, F.struct("timestamp", "id", *columns))

    updates = (log.where(F.col("origin.update_id").isNotNull()).groupBy(F.col("origin.update_id").alias("update_id"))
               .agg(F.min(of("create_update", d["create_update"]["cause"].alias("cause"), "origin.pipeline_name")).alias("created"),
                    F.max("timestamp").alias("ended_at"),
                    F.max(of("update_progress", d["update_progress"]["state"].alias("state"))).alias("last"))
               .where("created is not null"))
    failed = flow_status(log).where("status = 'FAILED'").groupBy("update_id").agg(F.count("*").alias("failed"))
    return updates.join(failed, "update_id", "left").select(
        "update_id", "created.pipeline_name", "created.cause", F.col("created.timestamp").alias("started_at"), "ended_at",
        "last.state", F.coalesce("failed", F.lit(0)).alias("failed_flows"))


def quality_trend(log: DataFrame) -> DataFrame:
    """Each rule's failure rate in every update, beside its rate in the pipeline's last update that reported the rule."""
    known = log.where("origin.pipeline_id is not null and origin.update_id is not null")
    update = [F.col("origin.pipeline_id").alias("pipeline_id"), F.col("origin.update_id").alias("update_id")]
    starts = known.groupBy(*update).agg(F.min("timestamp").alias("started_at"))
    counts = (_expectation_rows(distinct_events(known, "flow_progress"))
              .groupBy(*update, F.col("e.dataset").alias("dataset"), F.col("e.name").alias("rule"))
              .agg(*[F.sum(F.coalesce(f"e.{c}", F.lit(0))).alias(c) for c in ("passed_records", "failed_records")]))
    records = F.col("passed_records") + F.col("failed_records")
    rates = counts.join(starts, ["pipeline_id", "update_id"]).select(
        "pipeline_id", "update_id", "dataset", "rule", "started_at", "passed_records", "failed_records",
        F.when(records > 0, F.col("failed_records") / records).alias("failure_rate"))
    before = Window.partitionBy("pipeline_id", "dataset", "rule").orderBy("started_at", "update_id")
    return rates.withColumn("previous_failure_rate", F.lag("failure_rate").over(before))


def lineage_impact(log: DataFrame) -> DataFrame:
    """Every dataset that depends on another one, directly or through others, in every update, with the fewest links between.

    Each step takes all datasets one link further and keeps what no shorter way has reached, so circles
    come to an end.  ``status`` is the last one of the flow named as the dataset that others depend on.
    """
    fd = "d.flow_definition"
    links = written(
        distinct_events(log.where("origin.update_id is not null"), "flow_definition")
        .select(F.col("origin.update_id").alias("update_id"), F.explode(f"{fd}.input_datasets").alias("dataset"),
                F.col(f"{fd}.output_dataset").alias("affected_dataset")).dropna().distinct(), "lineage-links")
    key = ["update_id", "dataset", "affected_dataset"]
    further = links.select("update_id", F.col("dataset").alias("via"), F.col("affected_dataset").alias("next"))
    reached = newest = links.withColumn("distance", F.lit(1))
    while not newest.isEmpty():
        step = (newest.withColumnRenamed("affected_dataset", "via").join(further, ["update_id", "via"])
                .select("update_id", "dataset", F.col("next").alias("affected_dataset"), (F.col("distance") + 1).alias("distance")))
        newest = written(step.distinct().join(reached, key, "left_anti"), "lineage-step")
        reached = reached.unionByName(newest)
    status = flow_status(log).select("update_id", F.col("flow_name").alias("dataset"), "status")
    return reached.join(status, ["update_id", "dataset"], "left").select(*key, "distance", "status")


def datasets_of_latest_update(log: DataFrame) -> DataFrame:
    """The latest update's datasets with inputs, rows written and dropped, one row per quality rule (null without rules)."""
    events = of_latest_update(log)
    progress = distinct_events(events, "flow_progress").select(
        F.col("origin.dataset_name").alias("dataset"), F.col("d.flow_progress").alias("p"))
    inputs = lineage(log).select(F.col("output_dataset").alias("dataset"), "input_datasets")
    return (inputs.join(progress, "dataset")
            .select("*", F.explode_outer("p.data_quality.expectations").alias("e"))
            .select("dataset", "input_datasets", "p.metrics.num_output_rows", "p.data_quality.dropped_records",
                    F.col("e.name").alias("rule"), "e.passed_records", "e.failed_records"))


# --- Writing run events --------------------------------------------------------

LOG_COLUMNS = ("id", "sequence", "origin", "timestamp", "message", "level", "error", "details", "event_type", "maturity_level")


@dataclass(frozen=True)
class Update:
    """One run of a pipeline, as its events name it."""

    pipeline: str
    id: str = field(default_factory=lambda: str(uuid.uuid4()))

    def event(self, source: DataFrame, event_type: str, details: Column, seq: int, message: str,
              flow: str | None = None, dataset: str | None = None, error: BaseException | None = None) -> DataFrame:
        """An event per row of ``source`` in the log's columns; ``details`` is what lies under the event type."""
        def text(value: str | None) -> Column:
            return F.lit(value).cast("string")

        problem = F.to_json(F.struct(F.array(F.struct(
            text(type(error).__name__).alias("class_name"), text(str(error)).alias("message"))).alias("exceptions")))
        return source.select(
            F.expr("uuid()").alias("id"), F.to_json(F.struct(F.lit(seq).alias("seq"))).alias("sequence"),
            F.struct(F.lit(None).cast("bigint").alias("org_id"), text(self.pipeline).alias("pipeline_id"),
                     text(self.pipeline).alias("pipeline_name"), text(None).alias("cluster_id"),
                     text(self.id).alias("update_id"), text(flow and f"{flow}-flow").alias("flow_id"),
                     text(flow).alias("flow_name"), text(dataset).alias("dataset_name")).alias("origin"),
            F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("timestamp"),
            text(message).alias("message"), text("ERROR" if error else "INFO").alias("level"),
            (problem if error else text(None)).alias("error"),
            F.to_json(F.struct(details.alias(event_type))).alias("details"),
            text(event_type).alias("event_type"), text("STABLE").alias("maturity_level")).select(*LOG_COLUMNS)

    def started(self, spark: SparkSession) -> DataFrame:
        """The create_update event, which makes this run the log's latest update."""
        return self.event(spark.range(1), "create_update", F.struct(
            F.lit("JOB").alias("cause"), F.lit(True).alias("full_refresh"),
            F.struct(F.lit(spark.version).alias("dbr_version")).alias("runtime_version")), 1, f"{self.pipeline} started")

    def finished(self, spark: SparkSession, error: BaseException | None = None) -> DataFrame:
        """The update_progress event with the run's last state: FAILED with an error, else COMPLETED."""
        state = "FAILED" if error else "COMPLETED"
        return self.event(spark.range(1), "update_progress", F.struct(F.lit(state).alias("state")), 4,
                          f"{self.pipeline} is {state}", error=error)

    def flow(self, flow: str, inputs: Sequence[str], output: str, flow_type: str, rows: DataFrame,
             metrics: DataFrame | None = None) -> DataFrame:
        """The definition of a dataset and its completed progress.

        ``rows`` is one row with the number of rows written, ``n``, and of rows that rules removed,
        ``dropped`` (optional).  ``metrics`` has rule, passed_records and failed_records.
        """
        definition = F.struct(F.lit(output).alias("output_dataset"), F.array(*map(F.lit, inputs)).alias("input_datasets"),
                              F.lit(flow_type).alias("flow_type"))
        if metrics is None:
            expectations = rows.sparkSession.range(1).select(F.lit(None).cast(EXPECTATIONS).alias("ex"))
        else:
            expectations = metrics.agg(F.collect_list(F.struct(
                F.col("rule").alias("name"), F.lit(output).alias("dataset"), "passed_records", "failed_records")).alias("ex"))
        dropped = F.col("dropped") if "dropped" in rows.columns else F.lit(None).cast("bigint")
        progress = F.struct(
            F.lit("COMPLETED").alias("status"), F.struct(F.col("n").alias("num_output_rows")).alias("metrics"),
            F.struct(dropped.alias("dropped_records"), F.col("ex").alias("expectations")).alias("data_quality"))
        # both sides are one row
        return (self.event(rows.sparkSession.range(1), "flow_definition", definition, 2, f"{output} defined", flow, output)
                .unionByName(self.event(rows.crossJoin(expectations), "flow_progress", progress, 3, f"{output} completed", flow, output)))


def record_run(log_path: str, events: DataFrame) -> None:
    """Appends run events to the run-log table at ``log_path``."""
    events.write.mode("append").parquet(log_path)


# --- Jobs ---------------------------------------------------------------------------

#: What a finished flow should report.
FLOW_RULES = (Rule("known_status", "status IS NOT NULL"), Rule("counted_rows", "num_output_rows IS NOT NULL"))


def runlog_quality_trend(spark, data):
    return quality_trend(read_table(spark, data, "run_log"))


def runlog_lineage_impact(spark, data):
    return lineage_impact(read_table(spark, data, "run_log"))


def runlog_user_audit(spark, data):
    return user_audit(read_table(spark, data, "run_log"))


def runlog_latest_update(spark, data):
    return latest_update(read_table(spark, data, "run_log"))


def runlog_lineage(spark, data):
    return lineage(read_table(spark, data, "run_log"))


def runlog_quality_totals(spark, data):
    return quality_totals(read_table(spark, data, "run_log"))


def runlog_quality_timeline(spark, data):
    return quality_timeline(read_table(spark, data, "run_log"))


def runlog_runtime_version(spark, data):
    return runtime_version(read_table(spark, data, "run_log"))


def runlog_cluster_utilization(spark, data):
    return cluster_utilization(read_table(spark, data, "run_log"))


def runlog_autoscale(spark, data):
    return autoscale(read_table(spark, data, "run_log"))


def runlog_flow_status(spark, data):
    return flow_status(read_table(spark, data, "run_log"))


def runlog_dropped_records(spark, data):
    return dropped_records(read_table(spark, data, "run_log"))


def runlog_lineage_schemas(spark, data):
    return lineage_schemas(read_table(spark, data, "run_log"))


def runlog_failures(spark, data):
    return failures(read_table(spark, data, "run_log"))


def runlog_update_history(spark, data):
    return update_history(read_table(spark, data, "run_log"))


def runlog_record_run(spark: SparkSession, data: str) -> DataFrame:
    """Copies the run log, computes the flow-status report from it, and appends
    that report run (inputs, output, row count, rule metrics) to the copied log."""
    log = read_table(spark, data, "run_log")
    path = fresh_path(spark, "run_log")
    log.write.parquet(path)
    report = written(flow_status(spark.read.parquet(path)), "flow_status")
    metrics = rule_metrics(flag_rows(report, FLOW_RULES), FLOW_RULES)
    count = report.agg(F.count(F.lit(1)).alias("n"))
    update = Update("run-log-reports")
    record_run(path, update.started(spark).unionByName(
        update.flow("flow_status", ["run_log"], "flow_status", "COMPLETE", count, metrics)).select(*log.columns))
    return spark.read.parquet(path)


# --- Plain-SQL statements of the same results ------------------------------------

EVENTS_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp) AS _rn FROM run_log)
WHERE _rn = 1
"""

LATEST_UPDATE_SQL = f"""
SELECT origin.update_id AS update_id, timestamp FROM ({EVENTS_SQL})
WHERE event_type = 'create_update'
ORDER BY timestamp DESC, origin.update_id DESC LIMIT 1
"""

RUNLOG_USER_AUDIT_SQL = f"""
SELECT timestamp, json_extract_string(details, '$.user_action.action') AS action,
       json_extract_string(details, '$.user_action.user_name') AS user_name
FROM ({EVENTS_SQL}) WHERE event_type = 'user_action'
"""

RUNLOG_RUNTIME_VERSION_SQL = f"""
SELECT json_extract_string(details, '$.create_update.runtime_version.dbr_version') AS dbr_version
FROM ({EVENTS_SQL}) e JOIN ({LATEST_UPDATE_SQL}) l
  ON e.origin.update_id = l.update_id AND e.timestamp = l.timestamp
WHERE e.event_type = 'create_update'
"""

LATEST_EVENTS_SQL = f"""
SELECT e.* FROM ({EVENTS_SQL}) e WHERE e.origin.update_id IN (SELECT update_id FROM ({LATEST_UPDATE_SQL}))
"""

RUNLOG_LINEAGE_SQL = f"""
SELECT json_extract_string(details, '$.flow_definition.output_dataset') AS output_dataset,
       coalesce(CAST(json_extract(details, '$.flow_definition.input_datasets') AS VARCHAR[]), [])
         AS input_datasets,
       json_extract_string(details, '$.flow_definition.flow_type') AS flow_type
FROM ({LATEST_EVENTS_SQL}) WHERE event_type = 'flow_definition'
"""

EXPECTATION_ROWS_SQL = """
SELECT e.*, x.value AS x FROM ({src}) e,
  json_each(json_extract(e.details, '$.flow_progress.data_quality.expectations')) x
WHERE {cond}
"""

RUNLOG_QUALITY_TOTALS_SQL = f"""
SELECT json_extract_string(x, '$.dataset') AS dataset, json_extract_string(x, '$.name') AS expectation,
       CAST(sum(CAST(json_extract(x, '$.passed_records') AS BIGINT)) AS BIGINT) AS passing_records,
       CAST(sum(CAST(json_extract(x, '$.failed_records') AS BIGINT)) AS BIGINT) AS failing_records
FROM ({EXPECTATION_ROWS_SQL.format(src=LATEST_EVENTS_SQL, cond="e.event_type = 'flow_progress'")})
GROUP BY 1, 2
"""

RUNLOG_QUALITY_TIMELINE_SQL = f"""
SELECT id, timestamp, json_extract_string(details, '$.flow_progress.status') AS status_update,
       json_extract_string(x, '$.dataset') AS dataset, json_extract_string(x, '$.name') AS name,
       CAST(json_extract(x, '$.failed_records') AS BIGINT) AS failed_records,
       CAST(json_extract(x, '$.passed_records') AS BIGINT) AS passed_records
FROM ({EXPECTATION_ROWS_SQL.format(
    src=EVENTS_SQL,
    cond="json_extract(e.details, '$.flow_progress.metrics') IS NOT NULL "
         "AND json_type(json_extract(e.details, '$.flow_progress.metrics')) <> 'NULL'")})
"""

RUNLOG_CLUSTER_UTILIZATION_SQL = f"""
SELECT timestamp,
  TRY_CAST(json_extract_string(details, '$.cluster_utilization.num_executors') AS DOUBLE) AS current_num_executors,
  TRY_CAST(json_extract_string(details, '$.cluster_utilization.avg_num_task_slots') AS DOUBLE) AS avg_num_task_slots,
  TRY_CAST(json_extract_string(details, '$.cluster_utilization.avg_task_slot_utilization') AS DOUBLE)
    AS avg_task_slot_utilization,
  TRY_CAST(json_extract_string(details, '$.cluster_utilization.avg_num_queued_tasks') AS DOUBLE) AS queue_size,
  TRY_CAST(json_extract_string(details, '$.flow_progress.metrics.backlog_bytes') AS DOUBLE) AS backlog
FROM ({LATEST_EVENTS_SQL}) WHERE event_type IN ('cluster_utilization', 'flow_progress')
"""

RUNLOG_AUTOSCALE_SQL = f"""
SELECT timestamp,
  CASE WHEN s = 'REQUESTED' THEN w END AS requested_workers,
  CASE WHEN s = 'ACCEPTED' THEN w END AS accepted_workers,
  CASE WHEN s = 'SUCCEEDED' THEN w END AS succeeded_workers,
  CASE WHEN s = 'REJECTED' THEN w END AS rejected_workers
FROM (SELECT timestamp, json_extract_string(details, '$.autoscale.status') AS s,
             TRY_CAST(json_extract_string(details, '$.autoscale.desired_num_workers') AS DOUBLE) AS w
      FROM ({LATEST_EVENTS_SQL}) WHERE event_type = 'autoscale')
"""

RUNLOG_FLOW_STATUS_SQL = f"""
SELECT update_id, flow_name, status, last_timestamp, num_output_rows FROM (
  SELECT origin.update_id AS update_id, origin.flow_name AS flow_name,
         json_extract_string(details, '$.flow_progress.status') AS status,
         timestamp AS last_timestamp,
         TRY_CAST(json_extract_string(details, '$.flow_progress.metrics.num_output_rows') AS BIGINT)
           AS num_output_rows,
         row_number() OVER (PARTITION BY origin.update_id, origin.flow_name
                            ORDER BY timestamp DESC, id DESC) AS rn
  FROM ({EVENTS_SQL}) WHERE event_type = 'flow_progress' AND origin.flow_name IS NOT NULL)
WHERE rn = 1
"""

RUNLOG_LATEST_UPDATE_SQL = LATEST_UPDATE_SQL

RUNLOG_DROPPED_RECORDS_SQL = f"""
SELECT origin.update_id, origin.dataset_name, CAST(sum(n) AS BIGINT) FROM (
  SELECT origin, TRY_CAST(json_extract_string(details, '$.flow_progress.data_quality.dropped_records') AS BIGINT) AS n
  FROM ({EVENTS_SQL}) WHERE event_type = 'flow_progress')
WHERE n IS NOT NULL GROUP BY ALL
"""

RUNLOG_LINEAGE_SCHEMAS_SQL = f"""
SELECT e.id, e.timestamp, e.origin.update_id, json_extract_string(f, '$.output_dataset'),
       coalesce(CAST(json_extract(f, '$.input_datasets') AS VARCHAR[]), []), json_extract_string(f, '$.flow_type'),
       CAST(x.key AS INTEGER) + 1, json_extract_string(x.value, '$.name'), json_extract_string(x.value, '$.data_type')
FROM (SELECT *, json_extract(details, '$.flow_definition') AS f FROM ({EVENTS_SQL}) WHERE event_type = 'flow_definition') e
LEFT JOIN LATERAL (SELECT key, value FROM json_each(json_extract(e.f, '$.schema'))) x ON true
"""

RUNLOG_FAILURES_SQL = f"""
SELECT id, timestamp, pipeline, update_id, flow, message, class, text,
       concat(pipeline, ' - ', flow, ' - ', message, ' - ', text)
FROM (SELECT *, origin.pipeline_name AS pipeline, origin.update_id AS update_id, origin.flow_name AS flow,
             CASE WHEN json_valid(error) THEN json_extract_string(error, '$.exceptions[0].class_name') END AS class,
             CASE WHEN json_valid(error) THEN json_extract_string(error, '$.exceptions[0].message') END AS text
      FROM ({EVENTS_SQL}) WHERE level = 'ERROR')
"""

RUNLOG_UPDATE_HISTORY_SQL = f"""
WITH e AS (SELECT *, origin.update_id AS u FROM ({EVENTS_SQL})),
created AS (SELECT * FROM e WHERE event_type = 'create_update' AND u IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY u ORDER BY timestamp, id) = 1),
ended AS (SELECT u, max(timestamp) AS t FROM e GROUP BY u),
last AS (SELECT * FROM e WHERE event_type = 'update_progress'
         QUALIFY row_number() OVER (PARTITION BY u ORDER BY timestamp DESC, id DESC) = 1),
failed AS (SELECT update_id AS u, count(*) AS n FROM ({RUNLOG_FLOW_STATUS_SQL}) WHERE status = 'FAILED' GROUP BY 1)
SELECT c.u, c.origin.pipeline_name, json_extract_string(c.details, '$.create_update.cause'), c.timestamp, ended.t,
       json_extract_string(last.details, '$.update_progress.state'), coalesce(failed.n, 0)
FROM created c JOIN ended USING (u) LEFT JOIN last USING (u) LEFT JOIN failed USING (u)
"""

RUNLOG_QUALITY_TREND_SQL = f"""
WITH c AS (
  SELECT origin.pipeline_id AS pipeline_id, origin.update_id AS update_id, json_extract_string(x, '$.dataset') AS dataset,
         json_extract_string(x, '$.name') AS rule,
         CAST(sum(coalesce(CAST(json_extract(x, '$.passed_records') AS BIGINT), 0)) AS BIGINT) AS passed_records,
         CAST(sum(coalesce(CAST(json_extract(x, '$.failed_records') AS BIGINT), 0)) AS BIGINT) AS failed_records
  FROM ({EXPECTATION_ROWS_SQL.format(src=EVENTS_SQL, cond="e.event_type = 'flow_progress'")})
  WHERE origin.pipeline_id IS NOT NULL AND origin.update_id IS NOT NULL GROUP BY ALL),
s AS (SELECT origin.pipeline_id AS pipeline_id, origin.update_id AS update_id, min(timestamp) AS started_at FROM run_log GROUP BY ALL),
r AS (SELECT pipeline_id, update_id, dataset, rule, started_at, passed_records, failed_records,
             CASE WHEN passed_records + failed_records > 0 THEN failed_records / (passed_records + failed_records) END AS failure_rate
      FROM c JOIN s USING (pipeline_id, update_id))
SELECT *, lag(failure_rate) OVER (PARTITION BY pipeline_id, dataset, rule ORDER BY started_at, update_id) AS previous_failure_rate FROM r
"""

RUNLOG_LINEAGE_IMPACT_SQL = f"""
WITH RECURSIVE f AS (
  SELECT origin.update_id AS update_id, json_extract_string(details, '$.flow_definition.output_dataset') AS target,
         unnest(CAST(json_extract(details, '$.flow_definition.input_datasets') AS VARCHAR[])) AS source
  FROM ({EVENTS_SQL}) WHERE event_type = 'flow_definition'),
links AS (SELECT DISTINCT * FROM f WHERE update_id IS NOT NULL AND target IS NOT NULL AND source IS NOT NULL),
ways AS (
  SELECT update_id, source AS dataset, target AS affected_dataset, [target] AS path FROM links
  UNION ALL
  SELECT w.update_id, w.dataset, l.target, list_append(w.path, l.target)
  FROM ways w JOIN links l ON l.update_id = w.update_id AND l.source = w.affected_dataset WHERE NOT list_contains(w.path, l.target))
SELECT w.update_id, w.dataset, affected_dataset, CAST(min(len(path)) AS INT) AS distance, any_value(s.status) AS status
FROM ways w LEFT JOIN ({RUNLOG_FLOW_STATUS_SQL}) s ON s.update_id = w.update_id AND s.flow_name = w.dataset
GROUP BY w.update_id, w.dataset, affected_dataset
"""
