import os

import pytest
from pyspark.errors import AnalysisException

from lakeforge.operators.cdc import ChangeSpec
from lakeforge.plans import customers
from lakeforge.session import fresh_path
from lakeforge.streaming.cdc_stream import ScdStore, apply_batch, live_runs, read_scd1, read_scd2
from tests.support import assert_same, duck


def test_bronze_ingest_keeps_every_row(spark, sf001):
    got = customers.customer_feed_ingest(spark, sf001)
    assert_same(got, duck(sf001), "SELECT * FROM customer_feed")


def test_stream_equals_batch(spark, sf001):
    assert_same(customers.customer_scd_stream(spark, sf001), duck(sf001),
                customers.CUSTOMER_SCD2_SQL)


def test_refresh_returns_scd1(spark, sf001):
    assert_same(customers.customer_cdc_refresh(spark, sf001), duck(sf001),
                customers.CUSTOMER_SCD1_SQL)


def test_live_runs():
    assert live_runs(0, 2) == []
    for fan_in in (2, 3, 8):
        for n in range(1, 70):
            runs = live_runs(n, fan_in)
            assert [b for start, end in runs for b in range(start, end)] == list(range(n))
            before = live_runs(n - 1, fan_in)
            assert runs[:-1] == before[:len(runs) - 1]  # a batch writes one run and keeps the others


def test_a_batch_reads_only_the_runs_it_merges(spark):
    store = ScdStore(fresh_path(spark, "scd-reads"), fan_in=2)
    schema = "id string, name string, operation string, operation_date string"
    spec = ChangeSpec(key="id", payload=("name",))
    for i in range(4):
        batch = spark.createDataFrame([("a", f"n{i}", "UPDATE", f"01-0{4 - i}-2022 00:00:00")], schema)
        apply_batch(spark, batch, i, spec, store)
    with pytest.raises(AnalysisException):
        spark.read.parquet(store.run(2, 4))  # the fourth batch merged all four into one
    spark.createDataFrame([("a", "lost")], "id string, name string").write.mode("overwrite").parquet(store.run(0, 2))
    apply_batch(spark, spark.createDataFrame([("b", "x", "UPDATE", "01-01-2022 00:00:00")], schema), 4, spec, store)
    assert sorted(r["name"] for r in read_scd2(spark, store, spec).collect()) == ["n0", "n1", "n2", "n3", "x"]
    assert sorted(r["name"] for r in read_scd1(spark, store, spec).collect()) == ["n0", "x"]


def test_stream_resumes_from_its_root(spark, sf0001):
    root = fresh_path(spark, "scd-resume")
    first = customers.customer_scd_stream(spark, sf0001, root).count()
    assert customers.customer_scd_stream(spark, sf0001, root).count() == first
    assert spark.read.parquet(f"{root}/marks").count() == 1  # the second call found no new file


def test_refresh_rerun_adds_nothing(spark, sf001):
    root = fresh_path(spark, "cdc-rerun")
    first = customers.customer_cdc_refresh(spark, sf001, root).count()
    bronze = spark.read.parquet(f"{root}/bronze").count()
    second = customers.customer_cdc_refresh(spark, sf001, root)
    assert second.count() == first
    assert spark.read.parquet(f"{root}/bronze").count() == bronze
    assert_same(second, duck(sf001), customers.CUSTOMER_SCD1_SQL)
