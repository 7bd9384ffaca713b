"""Customer change-capture job: raw change feed to current and historical tables.

Quality rules on the feed: rows without an id or operation are dropped, a
missing address is only counted.  Accepted changes feed an SCD 1 table
(current customers), an SCD 2 table (all versions) and an SCD 2 table that
versions only email and address changes.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.cdc import DELETE, ChangeSpec, accepted_changes, scd1, scd2, scd2_tracked
from lakeforge.operators.joins import delete_by_keys
from lakeforge.operators.quality import Rule, apply_rules, expect_drop
from lakeforge.sources.tables import read_table, stream_path, written

FEED_COLUMNS = ("id", "firstname", "lastname", "email", "address", "operation", "operation_date")
CUSTOMER_SPEC = ChangeSpec(key="id", payload=("firstname", "lastname", "email", "address"))
TRACKED_COLUMNS = ("email", "address")

# Rules of the cleaned feed, in report order.
FEED_RULES = (
    Rule("valid_id", "id IS NOT NULL", "drop"),
    Rule("valid_address", "address IS NOT NULL", "warn"),
    Rule("valid_operation", "operation IS NOT NULL", "drop"),
)


def clean_feed(feed: DataFrame) -> DataFrame:
    """Feed rows meeting the drop rules, columns as in the clean view."""
    return expect_drop(feed, FEED_RULES).select(
        "address", "email", "id", "firstname", "lastname", "operation", "operation_date")


def feed_rule_metrics(feed: DataFrame) -> DataFrame:
    return apply_rules(feed, FEED_RULES).metrics


def _feed(spark: SparkSession, data: str) -> DataFrame:
    return read_table(spark, data, "customer_feed").select(*FEED_COLUMNS)


def customer_feed_clean(spark: SparkSession, data: str) -> DataFrame:
    return clean_feed(_feed(spark, data))


def customer_feed_rule_metrics(spark: SparkSession, data: str) -> DataFrame:
    return feed_rule_metrics(_feed(spark, data))


def customer_scd1(spark: SparkSession, data: str) -> DataFrame:
    return scd1(accepted_changes(clean_feed(_feed(spark, data)), CUSTOMER_SPEC), CUSTOMER_SPEC)


def customer_scd2(spark: SparkSession, data: str) -> DataFrame:
    return scd2(accepted_changes(clean_feed(_feed(spark, data)), CUSTOMER_SPEC), CUSTOMER_SPEC)


def customer_scd2_tracked(spark: SparkSession, data: str) -> DataFrame:
    changes = accepted_changes(clean_feed(_feed(spark, data)), CUSTOMER_SPEC)
    return scd2_tracked(changes, CUSTOMER_SPEC, TRACKED_COLUMNS)


TRANSACTION_SPEC = ChangeSpec(key="id", payload=("customer_id", "transaction_date", "amount", "item_count"))


def current_transactions(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """The latest state of every transaction with its current customer; those of unknown customers are left out."""
    latest = scd1(accepted_changes(transactions, TRANSACTION_SPEC), TRANSACTION_SPEC)
    people = customers.select(F.col("id").alias("customer_id"), "firstname", "lastname", "email", "address")
    return latest.join(people, "customer_id").select(
        "id", *TRANSACTION_SPEC.payload, "firstname", "lastname", "email", "address")


def customer_transactions_current(spark: SparkSession, data: str) -> DataFrame:
    return current_transactions(read_table(spark, data, "transaction_feed"), customer_scd1(spark, data))


def erase_departed(feed: DataFrame, transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The customer history and the transactions without customers whose latest change is a delete.

    Both are stored before they are returned.  Transactions of no customer or an unknown one stay.
    """
    changes = written(accepted_changes(clean_feed(feed), CUSTOMER_SPEC), "customer_changes")
    latest = scd1(changes, replace(CUSTOMER_SPEC, payload=()), keep_deletes=True)
    departed = written(latest.where(F.col(DELETE)).select("id"), "departed_customers")  # never NULL, as in the clean feed
    history = delete_by_keys(scd2(changes, CUSTOMER_SPEC), departed, ["id"], match_nulls=False)
    gone = departed.withColumnRenamed("id", "customer_id")
    kept = delete_by_keys(transactions, gone, ["customer_id"], match_nulls=False)
    return written(history, "kept_history"), written(kept, "kept_transactions")


def customer_erasure(spark: SparkSession, data: str) -> DataFrame:
    return erase_departed(_feed(spark, data), read_table(spark, data, "transaction_feed"))[1]


def table_changes(versions: DataFrame, spec: ChangeSpec, start: str, end: str) -> DataFrame:
    """What turns the table as it was at ``start`` into the table at ``end`` (UTC): inserts, deletes and updates.

    ``versions`` is an SCD 2 history, which holds one version of a key at any time.  An update gives two rows,
    its values before and after.  Keys with equal values at both times give none, whatever happened in between.
    """
    def at(moment: str) -> Column:
        time = F.lit(f"{moment} UTC").cast("timestamp")
        valid = (F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))
        return F.max(F.when(valid, F.struct(*spec.payload)))

    def row(change: str, values: str) -> Column:
        return F.struct(F.lit(change).alias("change_type"), F.col(values).alias("of"))

    before, after = F.col("before"), F.col("after")
    changes = (F.when(before.isNull(), F.array(row("insert", "after"))).when(after.isNull(), F.array(row("delete", "before")))
               .otherwise(F.array(row("update_preimage", "before"), row("update_postimage", "after"))))
    return (versions.groupBy(spec.key).agg(at(start).alias("before"), at(end).alias("after"))
            .where(~before.eqNullSafe(after)).select(spec.key, F.inline(changes))
            .select(spec.key, "change_type", "of.*"))


def customer_table_changes(spark: SparkSession, data: str) -> DataFrame:
    """Changes of the customer table in January 2022, for consumers that keep a copy."""
    return table_changes(customer_scd2(spark, data), CUSTOMER_SPEC, "2021-12-31 23:59:59", "2022-01-31 23:59:59")


CUSTOMER_FEED_CLEAN_SQL = """
SELECT address, email, id, firstname, lastname, operation, operation_date
FROM customer_feed WHERE id IS NOT NULL AND operation IS NOT NULL
"""

CUSTOMER_FEED_RULE_METRICS_SQL = """
WITH t AS (SELECT count(*) AS n,
                  count_if(id IS NOT NULL) AS ok_id,
                  count_if(address IS NOT NULL) AS ok_addr,
                  count_if(operation IS NOT NULL) AS ok_op,
                  count_if(id IS NOT NULL AND operation IS NOT NULL) AS out_n
           FROM customer_feed)
SELECT 'valid_id' AS rule, 'drop' AS action, CAST(ok_id AS BIGINT) AS passed_records,
       CAST(n - ok_id AS BIGINT) AS failed_records, CAST(out_n AS BIGINT) AS output_records FROM t
UNION ALL SELECT 'valid_address', 'warn', ok_addr, n - ok_addr, out_n FROM t
UNION ALL SELECT 'valid_operation', 'drop', ok_op, n - ok_op, out_n FROM t
"""

ACCEPTED_CHANGES_SQL = """
WITH a AS (
  SELECT DISTINCT id, firstname, lastname, email, address, operation = 'DELETE' AS is_del,
         try_strptime(operation_date, '%m-%d-%Y %H:%M:%S') AS seq
  FROM customer_feed WHERE id IS NOT NULL AND operation IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY id, seq ORDER BY is_del DESC,
           firstname DESC NULLS LAST, lastname DESC NULLS LAST,
           email DESC NULLS LAST, address DESC NULLS LAST) AS rn
  FROM a WHERE seq IS NOT NULL)
SELECT id, seq, is_del, firstname, lastname, email, address FROM r WHERE rn = 1
"""

CUSTOMER_SCD1_SQL = f"""
WITH c AS ({ACCEPTED_CHANGES_SQL}),
l AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM c)
SELECT id, firstname, lastname, email, address FROM l WHERE rn = 1 AND NOT is_del
"""

CUSTOMER_SCD2_SQL = f"""
WITH c AS ({ACCEPTED_CHANGES_SQL}),
l AS (SELECT *, lead(seq) OVER (PARTITION BY id ORDER BY seq) AS nxt FROM c)
SELECT id, firstname, lastname, email, address, seq AS valid_from, nxt AS valid_to
FROM l WHERE NOT is_del
"""

CUSTOMER_SCD2_TRACKED_SQL = f"""
WITH c AS ({ACCEPTED_CHANGES_SQL}),
l AS (SELECT *,
        lag(is_del) OVER w AS p_del, lag(email) OVER w AS p_email,
        lag(address) OVER w AS p_addr, lag(seq) OVER w AS p_seq,
        lead(seq) OVER w AS nxt
      FROM c WINDOW w AS (PARTITION BY id ORDER BY seq)),
o AS (SELECT *, (NOT is_del AND (p_seq IS NULL OR p_del
               OR email IS DISTINCT FROM p_email OR address IS DISTINCT FROM p_addr)) AS opens
      FROM l),
v AS (SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY id ORDER BY seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ver FROM o)
SELECT id,
       arg_max({{'v': firstname}}, seq).v AS firstname, arg_max({{'v': lastname}}, seq).v AS lastname,
       arg_min({{'v': email}}, seq).v AS email, arg_min({{'v': address}}, seq).v AS address,
       min(seq) AS valid_from, arg_max({{'v': nxt}}, seq).v AS valid_to
FROM v WHERE NOT is_del GROUP BY id, ver
"""

CUSTOMER_TABLE_CHANGES_SQL = f"""
WITH v AS ({CUSTOMER_SCD2_SQL}),
a AS (SELECT * FROM v WHERE valid_from <= TIMESTAMP '2021-12-31 23:59:59' AND coalesce(valid_to > TIMESTAMP '2021-12-31 23:59:59', true)),
b AS (SELECT * FROM v WHERE valid_from <= TIMESTAMP '2022-01-31 23:59:59' AND coalesce(valid_to > TIMESTAMP '2022-01-31 23:59:59', true)),
changed AS (SELECT a.id FROM a JOIN b USING (id)
            WHERE (a.firstname, a.lastname, a.email, a.address) IS DISTINCT FROM (b.firstname, b.lastname, b.email, b.address))
SELECT id, 'insert' AS change_type, firstname, lastname, email, address FROM b WHERE id NOT IN (SELECT id FROM a)
UNION ALL SELECT id, 'delete', firstname, lastname, email, address FROM a WHERE id NOT IN (SELECT id FROM b)
UNION ALL SELECT id, 'update_preimage', firstname, lastname, email, address FROM a WHERE id IN (SELECT id FROM changed)
UNION ALL SELECT id, 'update_postimage', firstname, lastname, email, address FROM b WHERE id IN (SELECT id FROM changed)
"""

CUSTOMER_TRANSACTIONS_CURRENT_SQL = f"""
WITH a AS (SELECT *, operation = 'DELETE' AS is_del, try_strptime(operation_date, '%m-%d-%Y %H:%M:%S') AS seq
           FROM transaction_feed WHERE id IS NOT NULL AND operation IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, is_del DESC, customer_id DESC NULLS LAST,
             transaction_date DESC NULLS LAST, amount DESC NULLS LAST, item_count DESC NULLS LAST) AS rn
      FROM a WHERE seq IS NOT NULL)
SELECT l.id, customer_id, transaction_date, amount, item_count, firstname, lastname, email, address
FROM l JOIN ({CUSTOMER_SCD1_SQL}) c ON c.id = l.customer_id WHERE rn = 1 AND NOT is_del
"""

DEPARTED_CUSTOMERS_SQL = f"""
SELECT id FROM (SELECT id, arg_max(is_del, seq) AS gone FROM ({ACCEPTED_CHANGES_SQL}) GROUP BY id) WHERE gone
"""

CUSTOMER_ERASURE_SQL = f"""
SELECT * FROM transaction_feed t WHERE NOT EXISTS (SELECT 1 FROM ({DEPARTED_CUSTOMERS_SQL}) d WHERE d.id = t.customer_id)
"""


# --- Streaming forms -------------------------------------------------------

def ingest_feed(spark: SparkSession, data: str, target: str, checkpoint: str) -> DataFrame:
    """Bronze table: every delivered change row, types inferred once and kept."""
    from lakeforge.streaming.ingest import ingest_files
    return ingest_files(spark, stream_path(data, "customer_feed"), "parquet", target, checkpoint)


def customer_feed_ingest(spark: SparkSession, data: str, root: str | None = None) -> DataFrame:
    """The raw table of delivered changes; with the same ``root`` a later call reads only new files."""
    from lakeforge.session import fresh_path
    root = root or fresh_path(spark, "customer_bronze")
    return ingest_feed(spark, data, f"{root}/table", f"{root}/checkpoint").select(*FEED_COLUMNS)


def maintain_customer_tables(spark: SparkSession, changes_stream: DataFrame, root: str):
    from lakeforge.streaming.cdc_stream import ScdStore, maintain_scd_tables
    store = ScdStore(root)
    maintain_scd_tables(spark, changes_stream, CUSTOMER_SPEC, store)
    return store


def customer_scd_stream(spark: SparkSession, data: str, root: str | None = None) -> DataFrame:
    """SCD 2 table maintained from the change stream (SCD 1 kept alongside).

    With the same ``root`` a later call takes in only files that are new.
    """
    from lakeforge.session import fresh_path
    from lakeforge.streaming.cdc_stream import read_scd2
    from lakeforge.streaming.ingest import file_stream
    feed = read_table(spark, data, "customer_feed")
    stream = file_stream(spark, stream_path(data, "customer_feed"), "parquet", feed.schema)
    store = maintain_customer_tables(spark, clean_feed(stream), root or fresh_path(spark, "customer_scd"))
    return read_scd2(spark, store, CUSTOMER_SPEC)


def customer_cdc_refresh(spark: SparkSession, data: str, root: str | None = None) -> DataFrame:
    """Whole job: bronze ingest, clean view with metrics, SCD 1 and SCD 2 tables.

    Returns the SCD 1 table.  The bronze table is itself the stream source of
    the clean view, so each layer only processes rows new to it; rerunning
    with the same ``root`` resumes every layer from its checkpoint.
    """
    from lakeforge.session import fresh_path
    from lakeforge.streaming.cdc_stream import read_scd1
    from lakeforge.streaming.ingest import file_stream
    root = root or fresh_path(spark, "customer_cdc")
    bronze = ingest_feed(spark, data, f"{root}/bronze", f"{root}/bronze_checkpoint")
    feed_rule_metrics(bronze).write.mode("overwrite").parquet(f"{root}/rule_metrics")
    stream = file_stream(spark, f"{root}/bronze", "parquet", bronze.schema)
    store = maintain_customer_tables(spark, clean_feed(stream), f"{root}/silver")
    return read_scd1(spark, store, CUSTOMER_SPEC)
