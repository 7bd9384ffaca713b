import pytest

from lakeforge.plans import customers, lending, risk, runlog
from tests.support import assert_same, duck

CASES = [
    (customers.customer_table_changes, customers.CUSTOMER_TABLE_CHANGES_SQL),
    (lending.loan_month_end_balances, lending.LOAN_MONTH_END_BALANCES_SQL),
    (risk.loan_vintage_returns, risk.LOAN_VINTAGE_RETURNS_SQL),
    (runlog.runlog_quality_trend, runlog.RUNLOG_QUALITY_TREND_SQL),
    (runlog.runlog_lineage_impact, runlog.RUNLOG_LINEAGE_IMPACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    path = f"{data_root}/{folder}"
    found = job(spark, path)
    assert found.count() > 0
    assert_same(found, duck(path), sql)


def test_lineage_in_circles(spark):
    # made-up definitions: a -> b -> c -> a, and c -> d
    links = [("b", "a"), ("c", "b"), ("a", "c"), ("d", "c")]
    rows = [(str(i), {"update_id": "u", "flow_name": None}, "flow_definition",
             f'{{"flow_definition":{{"output_dataset":"{out}","input_datasets":["{source}",null]}}}}') for i, (out, source) in enumerate(links)]
    log = spark.createDataFrame(rows, "id string, origin struct<update_id:string,flow_name:string>, event_type string, details string")
    log = log.selectExpr("*", "timestamp'2024-01-01' AS timestamp")
    found = {(r["dataset"], r["affected_dataset"]): r["distance"] for r in runlog.lineage_impact(log).collect()}
    assert found == {**{(a, b): (ord(b) - ord(a) - 1) % 3 + 1 for a in "abc" for b in "abc"}, ("a", "d"): 3, ("b", "d"): 2, ("c", "d"): 1}
