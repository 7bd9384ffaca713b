import pytest

from lakeforge.plans import runlog
from tests.support import assert_same, duck

CASES = [
    (runlog.runlog_user_audit, runlog.RUNLOG_USER_AUDIT_SQL),
    (runlog.runlog_latest_update, runlog.RUNLOG_LATEST_UPDATE_SQL),
    (runlog.runlog_lineage, runlog.RUNLOG_LINEAGE_SQL),
    (runlog.runlog_quality_totals, runlog.RUNLOG_QUALITY_TOTALS_SQL),
    (runlog.runlog_quality_timeline, runlog.RUNLOG_QUALITY_TIMELINE_SQL),
    (runlog.runlog_runtime_version, runlog.RUNLOG_RUNTIME_VERSION_SQL),
    (runlog.runlog_cluster_utilization, runlog.RUNLOG_CLUSTER_UTILIZATION_SQL),
    (runlog.runlog_autoscale, runlog.RUNLOG_AUTOSCALE_SQL),
    (runlog.runlog_flow_status, runlog.RUNLOG_FLOW_STATUS_SQL),
    (runlog.runlog_dropped_records, runlog.RUNLOG_DROPPED_RECORDS_SQL),
    (runlog.runlog_lineage_schemas, runlog.RUNLOG_LINEAGE_SCHEMAS_SQL),
    (runlog.runlog_failures, runlog.RUNLOG_FAILURES_SQL),
    (runlog.runlog_update_history, runlog.RUNLOG_UPDATE_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    path = f"{data_root}/{folder}"
    assert_same(job(spark, path), duck(path), sql)


def test_record_run_can_be_read_back(spark, sf001):
    before = spark.read.parquet(f"{sf001}/run_log.parquet").count()
    out = runlog.runlog_record_run(spark, sf001)
    assert out.count() == before + 3
    status = runlog.flow_status(out).where("flow_name = 'flow_status'").collect()
    assert len(status) == 1 and status[0]["status"] == "COMPLETED"
    assert status[0]["num_output_rows"] == runlog.runlog_flow_status(spark, sf001).count()
    totals = {r["expectation"]: r for r in runlog.quality_totals(out).collect()}
    assert set(totals) == {"known_status", "counted_rows"}
    assert all(r["passing_records"] + r["failing_records"] == status[0]["num_output_rows"] for r in totals.values())
    assert [r["input_datasets"] for r in runlog.lineage(out).collect()] == [["run_log"]]


def test_event_types_are_filtered_in_the_scan(spark, sf001):
    plan = runlog.runlog_user_audit(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(event_type,user_action)" in plan or "In(event_type" in plan
