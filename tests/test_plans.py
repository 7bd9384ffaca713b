"""Physical plans of the batch jobs: no Python UDFs, no unbounded cartesian
products, no single-partition windows, filters and columns pushed to scans."""

import contextlib
import io

import pytest

from lakeforge.plans import customers, lending, pharmacy, risk, runlog

JOBS = [
    lending.loan_total_balances, lending.loan_new_txs_quarantine, customers.customer_scd1,
    customers.customer_scd2, customers.customer_scd2_tracked, pharmacy.allergy_valid_at_sale,
    pharmacy.receipt_latest_version, pharmacy.diagnosis_code_rollup, runlog.runlog_flow_status,
    runlog.runlog_quality_totals, risk.risk_category_index, risk.risk_numeric_impute_scale,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in text, banned
    for section in text.split("\n\n"):
        if ") Window" in section.splitlines()[0]:
            # a window must be partitioned: its partition list is not empty
            assert ", [], [" not in section, section
    assert "ReadSchema" in text


def test_filters_reach_the_scan(spark, sf0001):
    text = plan_text(lending.loan_new_txs_clean(spark, sf0001))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThan(balance,0)" in p and "GreaterThan(arrears_balance,0)" in p
               and "IsNotNull(cost_center_code)" in p for p in pushed)
