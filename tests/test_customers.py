import pytest

from lakeforge.operators.cdc import accepted_changes, scd2, scd2_tracked
from lakeforge.plans import customers
from lakeforge.sources.tables import read_table, written
from tests.support import assert_same, duck

CASES = [
    (customers.customer_feed_clean, customers.CUSTOMER_FEED_CLEAN_SQL),
    (customers.customer_feed_rule_metrics, customers.CUSTOMER_FEED_RULE_METRICS_SQL),
    (customers.customer_scd1, customers.CUSTOMER_SCD1_SQL),
    (customers.customer_scd2, customers.CUSTOMER_SCD2_SQL),
    (customers.customer_scd2_tracked, customers.CUSTOMER_SCD2_TRACKED_SQL),
    (customers.customer_transactions_current, customers.CUSTOMER_TRANSACTIONS_CURRENT_SQL),
    (customers.customer_erasure, customers.CUSTOMER_ERASURE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    path = f"{data_root}/{folder}"
    assert_same(job(spark, path), duck(path), sql)


@pytest.mark.parametrize("job", [customers.customer_scd2, customers.customer_scd2_tracked], ids=["all", "tracked"])
def test_history_shuffles_the_changes_twice(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_history_of_crowded_keys(spark, sf001):
    spec = customers.CUSTOMER_SPEC
    changes = accepted_changes(customers.clean_feed(read_table(spark, sf001, "customer_feed")), spec)
    sizes = [r["count"] for r in changes.groupBy("id").count().collect()]
    assert min(sizes) < 100 < max(sizes)  # some keys are split by time, others are not
    assert_same(scd2(changes, spec, crowded_rows=100), duck(sf001), customers.CUSTOMER_SCD2_SQL)
    assert_same(scd2_tracked(changes, spec, customers.TRACKED_COLUMNS, crowded_rows=100), duck(sf001),
                customers.CUSTOMER_SCD2_TRACKED_SQL)


def test_erasure_keeps_those_who_came_back(spark):
    # made-up changes: "a" left, "b" left and came back, and a delete without an id
    feed = spark.createDataFrame(
        [(None, "DELETE", "01-01-2024 00:00:00"), ("a", "APPEND", "01-01-2024 00:00:00"), ("a", "DELETE", "01-02-2024 00:00:00"), ("b", "DELETE", "01-01-2024 00:00:00"),
         ("b", "UPDATE", "01-03-2024 00:00:00")], "id string, operation string, operation_date string")
    feed = feed.selectExpr("*", *[f"'x' as {c}" for c in ("firstname", "lastname", "email", "address")])
    transactions = spark.createDataFrame([("1", "a"), ("2", "b"), ("2", "b"), ("3", None), ("4", "A")], "id string, customer_id string")
    history, kept = customers.erase_departed(feed, transactions)
    assert [r["id"] for r in history.collect()] == ["b"]
    assert sorted(r["id"] for r in kept.collect()) == ["2", "2", "3", "4"]


def test_erasure_finds_departed_customers_once(spark, sf001, monkeypatch):
    plans = {}

    def stored(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return written(df, name)

    monkeypatch.setattr(customers, "written", stored)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more ids than can be broadcast
    try:
        customers.customer_erasure(spark, sf001)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    for name in ("kept_history", "kept_transactions"):  # each side of the join is shuffled once
        assert plans[name].count("Exchange hashpartitioning") == 2
    assert "_seq" not in plans["kept_transactions"]  # reads no changes
    assert "email" not in plans["departed_customers"]
