import json
import re

import pytest
from pyspark.sql import functions as F

from lakeforge.functions.json_schema import resolve_schema, schema_breaches
from lakeforge.operators.quality import ExpectationFailed
from lakeforge.plans import lending
from tests.support import assert_same, duck

CASES = [
    (lending.loan_new_txs_clean, lending.LOAN_NEW_TXS_CLEAN_SQL),
    (lending.loan_new_txs_quarantine, lending.LOAN_NEW_TXS_QUARANTINE_SQL),
    (lending.loan_expectation_metrics, lending.LOAN_EXPECTATION_METRICS_SQL),
    (lending.loan_quarantine_by_rule, lending.LOAN_QUARANTINE_BY_RULE_SQL),
    (lending.loan_historical_txs, lending.LOAN_HISTORICAL_TXS_SQL),
    (lending.loan_balances_by_cost_center, lending.LOAN_BALANCES_BY_COST_CENTER_SQL),
    (lending.loan_balances_by_country, lending.LOAN_BALANCES_BY_COUNTRY_SQL),
    (lending.loan_total_balances, lending.LOAN_TOTAL_BALANCES_SQL),
    (lending.loan_new_txs_stream_join_batch, lending.JOINED_NEW_TXS_SQL),
    (lending.loan_counts_by_country, lending.LOAN_COUNTS_BY_COUNTRY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_clean_plus_quarantine_is_input(spark, sf001):
    joined = lending.loan_new_txs_stream_join_batch(spark, sf001)
    clean = lending.loan_new_txs_clean(spark, sf001)
    quarantine = lending.loan_new_txs_quarantine(spark, sf001)
    assert clean.count() + quarantine.count() == joined.count()


def test_missing_cost_centre_fails_the_run(spark, odd):
    # the odd tables carry account rows without a cost centre
    with pytest.raises(ExpectationFailed):
        lending.loan_new_txs_clean(spark, odd)
    metrics = lending.loan_expectation_metrics(spark, odd).collect()
    failed = {r["rule"]: r["failed_records"] for r in metrics}
    assert failed["Cost center must be specified"] > 0


def test_hourly_ingest_starts_and_stops(spark, sf001):
    import time
    from lakeforge.session import fresh_path
    root = fresh_path(spark, "hourly-test")
    query = lending.start_history_ingest(spark, sf001, root)
    try:
        # the first trigger fires at once; later ones would wait an hour
        deadline = time.time() + 120
        while not query.recentProgress and time.time() < deadline:
            time.sleep(1)
        assert query.recentProgress and query.recentProgress[0]["numInputRows"] == \
            spark.read.parquet(f"{sf001}/loan_stats.parquet").count()
    finally:
        query.stop()


def test_schema_check_against_plain_json(spark, sf001):
    """Every landed line, and made-up odd ones, against a check with Python's own JSON reader."""
    schema = resolve_schema(lending.LANDING_SCHEMAS["account.json"], lending.LANDING_SCHEMAS)
    class Real(str):
        pass

    def broken(line):
        try:
            record = json.loads(line, parse_float=Real)
        except ValueError:
            record = None
        if not isinstance(record, dict):
            return [(None, "type")]
        found = []
        for name, spec in schema["properties"].items():
            value = record.get(name)
            text = isinstance(value, str) and not isinstance(value, Real)
            whole = isinstance(value, int) and not isinstance(value, bool)
            if name not in record:
                found += [(name, "required")] * (name in schema["required"])
            elif not {"string": text, "integer": whole, "number": whole or isinstance(value, Real)}[spec["type"]]:
                found.append((name, "type"))
            elif spec.get("format") and not re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])-([0-2]\d|3[01])T([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ", value):
                found.append((name, "format"))
            elif value not in spec.get("enum", [value]):
                found.append((name, "enum"))
        return found

    rows = {(r["file_name"], r["line_no"]): r["line"] for r in spark.read.parquet(f"{sf001}/landing_lines.parquet").collect()}
    expected = {(*key, *entry) for key, line in rows.items() for entry in broken(line)}
    found = [tuple(r) for r in lending.landing_schema_check(spark, sf001).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and expected
    odd = ['{"id":"a","date":"2022-13-01T00:00:00Z","balance":5.0,"rate":1e2,"status":"Active","Balance":"x"}', '{"id":null,"balance":1e2}', "[]", "", "{",
           '{"id":"5","date":"2022-01-01T00:00:00Z","balance":-7,"rate":true,"status":1,"customer_id":{"a":1}}']
    got = spark.createDataFrame([(line,) for line in odd], "line string").select("line", schema_breaches(F.col("line"), schema).alias("b")).collect()
    assert {r["line"]: [tuple(x) for x in r["b"]] for r in got} == {line: broken(line) for line in odd}
