import pytest
from pyspark.errors import AnalysisException

from lakeforge.plans import catalog, lending, runlog
from lakeforge.session import fresh_path
from tests.support import assert_same, duck

ACCOUNTS = "SELECT * FROM loan_accounts"


@pytest.mark.parametrize("job,sql", [
    (catalog.accounts_path_table, ACCOUNTS),
    (catalog.loan_accounts_cluster, ACCOUNTS),
    (catalog.loan_accounts_compact, ACCOUNTS),
    (catalog.customer_feed_json_export, "SELECT * FROM customer_feed"),
    (lending.loan_history_ingest, "SELECT * FROM loan_stats"),
    (lending.loan_new_txs_stream_join, lending.JOINED_NEW_TXS_SQL),
    (lending.loan_balances_refresh, lending.LOAN_TOTAL_BALANCES_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_row_counts(spark, sf001):
    got = {r["table_name"]: r["row_count"] for r in catalog.table_row_counts(spark, sf001).collect()}
    con = duck(sf001)
    for t in catalog.LENDING_TABLES:
        assert got[t] == con.execute(f"SELECT count(*) FROM {t}").fetchone()[0]


def test_cluster_files_span_narrow_ranges(spark, sf001):
    from pyspark.sql import functions as F
    out = catalog.loan_accounts_cluster(spark, sf001)
    for col in ("country_code", "cost_center_code"):
        per_file = out.groupBy(F.input_file_name()).agg(F.countDistinct(col).alias("n"))
        total = out.select(col).distinct().count()
        assert per_file.agg(F.avg("n")).first()[0] <= 0.6 * total


def test_refresh_fails_on_missing_cost_centre(spark, odd):
    with pytest.raises(Exception, match="Cost center must be specified"):
        lending.loan_balances_refresh(spark, odd)


def test_clean_writer_replay_is_harmless(spark, sf001):
    root = fresh_path(spark, "clean-replay")
    accounts = spark.read.parquet(f"{sf001}/loan_accounts.parquet")
    write = lending.clean_batch_writer(spark, root, spark.read.parquet(f"{sf001}/treatment_codes.parquet"))
    write(accounts, 0)
    write(accounts, 0)
    cleaned = spark.read.parquet(f"{root}/cleaned").drop("batch")
    assert_same(cleaned, duck(sf001), lending.LOAN_NEW_TXS_CLEAN_SQL)
    assert spark.read.parquet(f"{root}/metrics").count() == len(lending.CLEANING_RULES)


def test_refresh_rerun_is_stable(spark, sf001):
    root = fresh_path(spark, "lending-rerun")
    lending.loan_balances_refresh(spark, sf001, root)
    cleaned = spark.read.parquet(f"{root}/cleaned").count()
    again = lending.loan_balances_refresh(spark, sf001, root)
    assert spark.read.parquet(f"{root}/cleaned").count() == cleaned
    assert_same(again, duck(sf001), lending.LOAN_TOTAL_BALANCES_SQL)
    assert spark.table("total_loan_balances_2").count() == again.count()


def test_refresh_is_readable_in_the_run_log(spark, sf001):
    assert_same(lending.loan_refresh_run_log(spark, sf001), duck(sf001), lending.LOAN_REFRESH_RUN_LOG_SQL)


def test_failed_refresh_is_logged_and_writes_no_table(spark, odd):
    # the odd tables carry account rows without a cost centre
    root, log = fresh_path(spark, "failed-refresh"), fresh_path(spark, "failed-refresh-log")
    with pytest.raises(Exception, match="Cost center must be specified"):
        lending.recorded_refresh(spark, odd, root, log)
    events = spark.read.parquet(log)
    assert [r["state"] for r in runlog.update_history(events).collect()] == ["FAILED"]
    assert "Cost center must be specified" in runlog.failures(events).first()["alert"]
    for table in ("raw_txs", "raw_history", "cleaned", "quarantine", "historical_txs", "total_loan_balances"):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            spark.read.parquet(f"{root}/{table}")
