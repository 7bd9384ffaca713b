"""Lending pipeline: new loan transactions, historical loans and balance roll-ups.

Flow (each step a DataFrame, so the same code serves batch runs and
micro-batches):

1. ``new_transactions``: account records inner-joined to the accounting
   treatment lookup (rows whose treatment id is NULL or unknown vanish).
2. ``CLEANING_RULES``: two drop rules and one fail rule, evaluated once per
   row; clean and quarantine tables and rule metrics all come from the same
   flags (``operators.quality.apply_rules``).
3. ``historical_transactions``: historical loans whose treatment id exists.
4. Gold tables: balance per cost centre, per country, and the distinct union
   of historical revolving balance per state with new balance per country.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.json_schema import resolve_schema, schema_breaches
from lakeforge.operators.joins import lookup_join
from lakeforge.operators.quality import (FAILED_RULES, QualityResult, Rule, apply_rules, broken_rules, flag_rows, keeps,
                                         raise_on_failures, stored_with_metrics)
from lakeforge.plans.runlog import Update, datasets_of_latest_update, record_run
from lakeforge.sources.tables import read_table, stream_path, written

CLEAN_DATASET = "cleaned_new_txs"

# The cleaning rules of the new-transactions dataset, in report order.
CLEANING_RULES = (
    Rule("Payments should be this year",
         "try_to_date(substr(next_payment_date, 1, 10), 'yyyy-MM-dd') > DATE'2021-12-31'",
         "drop"),
    Rule("Balance should be positive", "balance > 0 AND arrears_balance > 0", "drop"),
    Rule("Cost center must be specified", "cost_center_code IS NOT NULL", "fail"),
)


def new_transactions(accounts: DataFrame, treatment_codes: DataFrame) -> DataFrame:
    """Account rows enriched with the matched treatment id.

    Spark broadcasts the code table if its bytes allow it; the join then needs no shuffle of
    the (large) account side.  Works on a streaming ``accounts`` too: a stream-static join keeps no state.
    """
    codes = treatment_codes.select(F.col("id").alias("accounting_treatment"))
    joined = lookup_join(accounts, codes,
                         accounts["accounting_treatment_id"] == codes["accounting_treatment"])
    return joined.select(*accounts.columns, "accounting_treatment")


def clean_new_transactions(joined: DataFrame) -> QualityResult:
    return apply_rules(joined, CLEANING_RULES)


def dataset_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        F.lit(CLEAN_DATASET).alias("dataset"), "rule", "action",
        "passed_records", "failed_records")


def historical_transactions(loans: DataFrame, treatment_codes: DataFrame) -> DataFrame:
    """Historical loans with a known treatment id (semi join: no duplication)."""
    codes = treatment_codes.select(F.col("id").alias("_code"))
    return lookup_join(loans, codes, loans["accounting_treatment_id"] == codes["_code"],
                       "left_semi")


def balances_by(clean: DataFrame, key: str) -> DataFrame:
    return clean.groupBy(key).agg(F.sum("balance").cast("bigint").alias("total_balance"))


def total_balances(historical: DataFrame, clean: DataFrame) -> DataFrame:
    """Distinct union of historical balance per state and new balance per country."""
    hist = historical.groupBy(F.col("addr_state").alias("location_code")).agg(
        F.sum("revol_bal").alias("bal"))
    new = clean.groupBy(F.col("country_code").alias("location_code")).agg(
        F.sum(F.col("balance").cast("double")).alias("bal"))
    return (hist.select("bal", "location_code")
            .union(new.select("bal", "location_code"))
            .distinct())


def _checked_clean(spark: SparkSession, data: str) -> QualityResult:
    joined = new_transactions(read_table(spark, data, "loan_accounts"),
                              read_table(spark, data, "treatment_codes"))
    result = clean_new_transactions(joined)
    raise_on_failures(result.metrics, CLEAN_DATASET)
    return result


def loan_new_txs_stream_join_batch(spark: SparkSession, data: str) -> DataFrame:
    return new_transactions(read_table(spark, data, "loan_accounts"),
                            read_table(spark, data, "treatment_codes"))


def loan_new_txs_clean(spark: SparkSession, data: str) -> DataFrame:
    return _checked_clean(spark, data).clean


def loan_new_txs_quarantine(spark: SparkSession, data: str) -> DataFrame:
    return _checked_clean(spark, data).quarantine


def loan_expectation_metrics(spark: SparkSession, data: str) -> DataFrame:
    joined = new_transactions(read_table(spark, data, "loan_accounts"),
                              read_table(spark, data, "treatment_codes"))
    return dataset_metrics(clean_new_transactions(joined).metrics)


def loan_quarantine_by_rule(spark: SparkSession, data: str) -> DataFrame:
    """Quarantined rows per broken rule and country; a row that breaks several rules counts under each."""
    joined = new_transactions(read_table(spark, data, "loan_accounts"), read_table(spark, data, "treatment_codes"))
    return (clean_new_transactions(joined).quarantine
            .select(F.explode(FAILED_RULES).alias("rule"), "country_code")
            .groupBy("rule", "country_code").agg(F.count("*").alias("quarantined_records")))


def month_end_positions(accounts: DataFrame, month_ends: Sequence[dt.date]) -> DataFrame:
    """Accounts and their total balance per month end and currency, each account by its latest snapshot so far.

    Snapshots without a time written like 2022-01-31T00:00:00Z don't count.  Of equally late ones the greatest balance,
    then currency, holds.  An account's snapshots are reduced to one per month end before they are shuffled.
    """
    written_right = F.col("date").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$") & F.try_to_timestamp(
        "date", F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")).isNotNull()
    snapshot = F.struct("date", "balance", "currency_code")  # such times sort as text

    def latest(month_end: dt.date) -> Column:
        return F.max(F.when(F.col("date") < f"{month_end + dt.timedelta(days=1)}T", snapshot))

    positions = accounts.where(written_right).groupBy("id").agg(*[latest(m).alias(f"m{i}") for i, m in enumerate(month_ends)])
    each = F.array(*[F.struct(F.lit(m).alias("month_end"), F.col(f"m{i}").alias("at")) for i, m in enumerate(month_ends)])
    return (positions.select(F.inline(each)).where("at is not null")
            .groupBy("month_end", F.col("at.currency_code").alias("currency_code"))
            .agg(F.count("*").alias("accounts"), F.sum("at.balance").alias("total_balance")))


def loan_month_end_balances(spark: SparkSession, data: str) -> DataFrame:
    """The loan book at the ends of January, February and March 2022, per currency."""
    month_ends = [dt.date(2022, 1, 31), dt.date(2022, 2, 28), dt.date(2022, 3, 31)]
    return month_end_positions(read_table(spark, data, "loan_accounts"), month_ends)


#: What every landed record has, and what an account adds to it.
LANDING_SCHEMAS = {
    "record.json": {
        "type": "object", "required": ["id", "date"],
        "properties": {"id": {"type": "string"}, "date": {"type": "string", "format": "date-time"}},
    },
    "account.json": {
        "type": "object", "allOf": [{"$ref": "record.json"}],
        "properties": {
            "balance": {"type": "integer"}, "arrears_balance": {"type": "integer"}, "accounting_treatment_id": {"type": "integer"},
            "rate": {"type": "number"}, "cost_center_code": {"type": "string"}, "customer_id": {"type": "string"},
            "next_payment_date": {"type": "string", "format": "date-time"},
            "status": {"type": "string", "enum": ["active", "cancelled", "cancelled_payout_agreed", "transactional", "other"]},
        },
    },
}


def landing_schema_check(spark: SparkSession, data: str) -> DataFrame:
    """Every field of every landed account line that breaks the account schema."""
    schema = resolve_schema(LANDING_SCHEMAS["account.json"], LANDING_SCHEMAS)
    lines = read_table(spark, data, "landing_lines").dropDuplicates(["file_name", "line_no"])
    return lines.select(F.col("file_name").alias("source_file"), "line_no", F.inline(schema_breaches(F.col("line"), schema)))


LOAN_MONTH_END_BALANCES_SQL = """
WITH m(month_end) AS (VALUES (DATE '2022-01-31'), (DATE '2022-02-28'), (DATE '2022-03-31')),
s AS (SELECT *, try_strptime(date, '%Y-%m-%dT%H:%M:%SZ') AS taken FROM loan_accounts WHERE length(date) = 20),
p AS (SELECT month_end, balance, currency_code, row_number() OVER (PARTITION BY month_end, id
             ORDER BY taken DESC, balance DESC NULLS LAST, currency_code DESC NULLS LAST) AS rn
      FROM s JOIN m ON taken < month_end + INTERVAL 1 DAY)
SELECT month_end, currency_code, count(*) AS accounts, CAST(sum(balance) AS BIGINT) AS total_balance
FROM p WHERE rn = 1 GROUP BY ALL
"""


def landing_outcomes(raw: DataFrame, treatment_codes: DataFrame) -> DataFrame:
    """How many landed lines of each file are clean, quarantined or without a known treatment code.

    ``raw`` is the table of a landing ingest.  Every line has one outcome; rescued lines are counted beside it.
    """
    codes = treatment_codes.where("id is not null").select(F.col("id").alias("accounting_treatment")).distinct()
    lines = lookup_join(raw, codes, raw["accounting_treatment_id"] == codes["accounting_treatment"], "left")
    matched = F.col("accounting_treatment").isNotNull()
    broken = F.size(broken_rules(CLEANING_RULES)) > 0
    return lines.groupBy("source_file").agg(
        F.count("*").alias("lines"), F.count("_rescued_data").alias("rescued_lines"),
        F.count_if(~matched).alias("unmatched_lines"), F.count_if(matched & broken).alias("quarantined_lines"),
        F.count_if(matched & ~broken).alias("clean_lines"))


def loan_historical_txs(spark: SparkSession, data: str) -> DataFrame:
    return historical_transactions(read_table(spark, data, "loan_stats"),
                                   read_table(spark, data, "treatment_codes"))


def loan_balances_by_cost_center(spark: SparkSession, data: str) -> DataFrame:
    return balances_by(_checked_clean(spark, data).clean, "cost_center_code")


def loan_balances_by_country(spark: SparkSession, data: str) -> DataFrame:
    return balances_by(_checked_clean(spark, data).clean, "country_code")


def loan_counts_by_country(spark: SparkSession, data: str) -> DataFrame:
    """Total of the account ``count`` field per country over the cleaned rows."""
    clean = _checked_clean(spark, data).clean
    return clean.groupBy("country_code").agg(F.sum("count").cast("bigint").alias("total_count"))


def loan_total_balances(spark: SparkSession, data: str) -> DataFrame:
    return total_balances(loan_historical_txs(spark, data), _checked_clean(spark, data).clean)


# Plain-SQL statements of the same results over the landing tables.
JOINED_NEW_TXS_SQL = """
SELECT a.*, t.id AS accounting_treatment
FROM loan_accounts a JOIN treatment_codes t ON a.accounting_treatment_id = t.id
"""

NEW_TXS_FLAGS_SQL = f"""
SELECT j.*,
  coalesce(try_cast(substr(next_payment_date, 1, 10) AS DATE) > DATE '2021-12-31', false) AS ok_pay,
  coalesce(balance > 0 AND arrears_balance > 0, false) AS ok_bal,
  coalesce(cost_center_code IS NOT NULL, false) AS ok_cc
FROM ({JOINED_NEW_TXS_SQL}) j
"""

LOAN_NEW_TXS_CLEAN_SQL = f"""
SELECT * EXCLUDE (ok_pay, ok_bal, ok_cc) FROM ({NEW_TXS_FLAGS_SQL}) WHERE ok_pay AND ok_bal AND ok_cc
"""

LOAN_NEW_TXS_QUARANTINE_SQL = f"""
SELECT * EXCLUDE (ok_pay, ok_bal, ok_cc),
  list_filter([CASE WHEN NOT ok_pay THEN 'Payments should be this year' END,
               CASE WHEN NOT ok_bal THEN 'Balance should be positive' END,
               CASE WHEN NOT ok_cc THEN 'Cost center must be specified' END], lambda x: x IS NOT NULL)
    AS failed_rules
FROM ({NEW_TXS_FLAGS_SQL}) WHERE NOT (ok_pay AND ok_bal AND ok_cc)
"""

LOAN_EXPECTATION_METRICS_SQL = f"""
WITH f AS ({NEW_TXS_FLAGS_SQL})
SELECT 'cleaned_new_txs' AS dataset, 'Payments should be this year' AS rule, 'drop' AS action,
       CAST(count_if(ok_pay) AS BIGINT) AS passed_records, CAST(count_if(NOT ok_pay) AS BIGINT) AS failed_records FROM f
UNION ALL
SELECT 'cleaned_new_txs', 'Balance should be positive', 'drop',
       CAST(count_if(ok_bal) AS BIGINT), CAST(count_if(NOT ok_bal) AS BIGINT) FROM f
UNION ALL
SELECT 'cleaned_new_txs', 'Cost center must be specified', 'fail',
       CAST(count_if(ok_cc) AS BIGINT), CAST(count_if(NOT ok_cc) AS BIGINT) FROM f
"""

LOAN_QUARANTINE_BY_RULE_SQL = f"""
WITH f AS ({NEW_TXS_FLAGS_SQL}), broken AS (
  SELECT 'Payments should be this year' AS rule, country_code FROM f WHERE NOT ok_pay
  UNION ALL SELECT 'Balance should be positive', country_code FROM f WHERE NOT ok_bal
  UNION ALL SELECT 'Cost center must be specified', country_code FROM f WHERE NOT ok_cc)
SELECT rule, country_code, count(*) AS quarantined_records FROM broken GROUP BY ALL
"""

LOAN_HISTORICAL_TXS_SQL = """
SELECT * FROM loan_stats WHERE accounting_treatment_id IN (SELECT id FROM treatment_codes)
"""

LOAN_BALANCES_BY_COST_CENTER_SQL = f"""
SELECT cost_center_code, CAST(sum(balance) AS BIGINT) AS total_balance
FROM ({LOAN_NEW_TXS_CLEAN_SQL}) GROUP BY cost_center_code
"""

LOAN_BALANCES_BY_COUNTRY_SQL = f"""
SELECT country_code, CAST(sum(balance) AS BIGINT) AS total_balance
FROM ({LOAN_NEW_TXS_CLEAN_SQL}) GROUP BY country_code
"""

LOAN_TOTAL_BALANCES_SQL = f"""
SELECT sum(revol_bal) AS bal, addr_state AS location_code
FROM ({LOAN_HISTORICAL_TXS_SQL}) GROUP BY addr_state
UNION
SELECT sum(CAST(balance AS DOUBLE)) AS bal, country_code AS location_code
FROM ({LOAN_NEW_TXS_CLEAN_SQL}) GROUP BY country_code
"""


# --- Streaming forms --------------------------------------------------------

def loan_new_txs_stream_join(spark: SparkSession, data: str, root: str | None = None) -> DataFrame:
    """The account stream enriched from the static lookup (no state kept); the same ``root`` resumes it."""
    from lakeforge.session import fresh_path
    from lakeforge.streaming.ingest import file_stream, run_available_now
    accounts = read_table(spark, data, "loan_accounts")
    stream = file_stream(spark, stream_path(data, "loan_accounts"), "parquet", accounts.schema)
    joined = new_transactions(stream, read_table(spark, data, "treatment_codes"))
    root = root or fresh_path(spark, "new_txs_joined")
    run_available_now(joined, f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table")


def loan_history_ingest(spark: SparkSession, data: str, root: str | None = None) -> DataFrame:
    """Historical loan files into a raw table; types inferred once and kept.  The same ``root`` resumes the ingest."""
    from lakeforge.session import fresh_path
    from lakeforge.streaming.ingest import ingest_files
    root = root or fresh_path(spark, "historical_raw")
    return ingest_files(spark, stream_path(data, "loan_stats"), "parquet", f"{root}/table", f"{root}/checkpoint")


def start_history_ingest(spark: SparkSession, data: str, root: str):
    """Starts the historical-loan ingest as a long-running stream that wakes
    every hour; returns the running query (stop it with ``query.stop()``)."""
    from lakeforge.streaming.ingest import HOURLY, file_stream, inferred_once, start_periodic
    source = stream_path(data, "loan_stats")
    schema = inferred_once(spark, source, "parquet", f"{root}/checkpoint/_schema")
    return start_periodic(file_stream(spark, source, "parquet", schema),
                          f"{root}/table", f"{root}/checkpoint", HOURLY)


def clean_batch_writer(spark: SparkSession, root: str, treatment_codes: DataFrame):
    """``foreachBatch`` function writing the raw, clean and quarantine tables.

    A batch is joined and checked once: its flagged rows are stored, and the rules counted on the way.  The fail
    rule is looked at before any table is written; each batch id owns one folder per table, overwritten on replay.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        flagged = flag_rows(new_transactions(batch, treatment_codes), CLEANING_RULES)
        stored, metrics = stored_with_metrics(flagged, CLEANING_RULES, "flagged_txs")
        raise_on_failures(metrics, CLEAN_DATASET)
        tables = {
            "raw_txs": batch,
            "metrics": dataset_metrics(metrics),
            "quarantine": stored.where(F.size(FAILED_RULES) > 0),
            "cleaned": stored.where(keeps(CLEANING_RULES)).drop(FAILED_RULES),
        }
        for name, rows in tables.items():
            rows.write.mode("overwrite").parquet(f"{root}/{name}/batch={batch_id}")
    return write


def loan_balances_refresh(spark: SparkSession, data: str, root: str | None = None) -> DataFrame:
    """Whole lending job; returns the unified balance roll-up.

    New account files are joined to the lookup and split by the rules into
    the cleaned and quarantine tables, beside the raw table; a broken fail
    rule ends the job before any table has new rows.  Historical loans are
    ingested incrementally; the historical table and the gold roll-up are
    recomputed in full; cost-centre and country totals are views; rule
    metrics are stored per batch.  A rerun with the same ``root`` only
    processes files that arrived since.
    """
    from lakeforge.session import fresh_path
    from lakeforge.sources.files import materialize_table, register_table
    from lakeforge.streaming.ingest import file_stream, inferred_once, ingest_files, run_available_now
    root = root or fresh_path(spark, "lending")
    codes = read_table(spark, data, "treatment_codes")
    source = stream_path(data, "loan_accounts")
    schema = inferred_once(spark, source, "parquet", f"{root}/raw_txs_schema")
    run_available_now(file_stream(spark, source, "parquet", schema), f"{root}/cleaned", f"{root}/clean_checkpoint",
                      batch_fn=clean_batch_writer(spark, root, codes))
    history = ingest_files(spark, stream_path(data, "loan_stats"), "parquet", f"{root}/raw_history",
                           f"{root}/raw_history_checkpoint")
    cleaned = spark.read.parquet(f"{root}/cleaned").drop("batch")
    historical = materialize_table(spark, historical_transactions(history, codes),
                                   "historical_txs", f"{root}/historical_txs",
                                   comment="Historical loans with a known treatment code")
    balances_by(cleaned, "cost_center_code").createOrReplaceTempView("new_loan_balances_by_cost_center")
    balances_by(cleaned, "country_code").createOrReplaceTempView("new_loan_balances_by_country")
    gold = materialize_table(spark, total_balances(historical, cleaned), "total_loan_balances_1",
                             f"{root}/total_loan_balances",
                             comment="Historical and new loan balances by location",
                             properties={"quality": "gold"})
    # The second gold table has the same definition: it is registered over the
    # same files instead of being computed twice.
    register_table(spark, "total_loan_balances_2", f"{root}/total_loan_balances",
                   comment="Historical and new loan balances by location",
                   properties={"quality": "gold"})
    return gold


def recorded_refresh(spark: SparkSession, data: str, root: str, log_path: str) -> DataFrame:
    """Runs the lending job in ``root`` and appends its events to the run log at ``log_path``; returns the log.

    A run that fails is logged as FAILED before its error is raised.
    """
    update = Update("lending")
    record_run(log_path, update.started(spark))
    try:
        loan_balances_refresh(spark, data, root)
    except Exception as error:
        record_run(log_path, update.finished(spark, error))
        raise

    def rows(name: str) -> DataFrame:
        return spark.read.parquet(f"{root}/{name}").agg(F.count("*").alias("n"), F.lit(0).cast("bigint").alias("dropped"))

    metrics = (spark.read.parquet(f"{root}/metrics").groupBy("rule")
               .agg(F.sum("passed_records").alias("passed_records"), F.sum("failed_records").alias("failed_records")))
    clean, quarantined = rows("cleaned"), rows("quarantine")
    # every row that breaks a rule leaves the clean table, and every clean row the quarantine
    counts = clean.select(F.col("n").alias("clean")).crossJoin(quarantined.select(F.col("n").alias("quarantined")))
    split = counts.select(F.lit("dropped rows").alias("rule"), F.col("quarantined").alias("passed_records"),
                          F.col("clean").alias("failed_records"))
    new = ["raw_txs", "ref_accounting_treatment"]
    flows = [
        (CLEAN_DATASET, new, counts.select(F.col("clean").alias("n"), F.col("quarantined").alias("dropped")), metrics),
        (f"quarantined_{CLEAN_DATASET}", new, counts.select(F.col("quarantined").alias("n"), F.col("clean").alias("dropped")), split),
        ("historical_txs", ["reference_loan_stats", "ref_accounting_treatment"], rows("historical_txs"), None),
        ("total_loan_balances_1", ["historical_txs", CLEAN_DATASET], rows("total_loan_balances"), None),
    ]
    events = update.finished(spark)
    for name, inputs, written_rows, rules in flows:
        events = events.unionByName(update.flow(name, inputs, name, "COMPLETE", written_rows, rules))
    record_run(log_path, events)
    return spark.read.parquet(log_path)


def loan_refresh_run_log(spark: SparkSession, data: str) -> DataFrame:
    """What the run log says about a run of the lending job: its datasets, row counts and rule results."""
    from lakeforge.session import fresh_path
    log = recorded_refresh(spark, data, fresh_path(spark, "lending"), fresh_path(spark, "lending_log"))
    return datasets_of_latest_update(log)


LOAN_REFRESH_RUN_LOG_SQL = f"""
WITH c AS (SELECT count(*) AS n FROM ({LOAN_NEW_TXS_CLEAN_SQL})), q AS (SELECT count(*) AS n FROM ({LOAN_NEW_TXS_QUARANTINE_SQL}))
SELECT 'cleaned_new_txs' AS dataset, ['raw_txs', 'ref_accounting_treatment'] AS input_datasets, c.n AS num_output_rows,
       q.n AS dropped_records, rule, passed_records, failed_records
FROM c, q, ({LOAN_EXPECTATION_METRICS_SQL})
UNION ALL SELECT 'quarantined_cleaned_new_txs', ['raw_txs', 'ref_accounting_treatment'], q.n, c.n, 'dropped rows', q.n, c.n FROM c, q
UNION ALL SELECT 'historical_txs', ['reference_loan_stats', 'ref_accounting_treatment'], count(*), 0, NULL, NULL, NULL
          FROM ({LOAN_HISTORICAL_TXS_SQL})
UNION ALL SELECT 'total_loan_balances_1', ['historical_txs', 'cleaned_new_txs'], count(*), 0, NULL, NULL, NULL
          FROM ({LOAN_TOTAL_BALANCES_SQL})
"""

LOAN_COUNTS_BY_COUNTRY_SQL = f"""
SELECT country_code, CAST(sum(count) AS BIGINT) AS total_count
FROM ({LOAN_NEW_TXS_CLEAN_SQL}) GROUP BY country_code
"""
