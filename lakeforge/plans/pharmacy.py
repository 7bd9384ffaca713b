"""Pharmacy reporting: active allergies at sale time, report loads, code roll-ups.

The report load matches each completed, current sale to the patient's
allergy versions valid at the local sale time (an equi-join on the patient
with a range condition), resolves display names through lookups that behave
like scalar subqueries (NULL on no match, failure on several), stamps the rows
with a load id and time, and keeps one row per report key.

Each load's own rows are kept in a load-id partitioned audit table.  Report
storage is copy-on-write: every load writes a complete new version of the
report table and then records its status; readers use the newest
version whose load succeeded, so a failed load leaves none of its rows and
older versions are never touched while a load runs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.text import flatten_bracket_list, strip_brackets
from lakeforge.functions.time import utc_to_local
from lakeforge.operators.dedup import latest_per_key
from lakeforge.operators.joins import lookup_join, unique_lookup, validity_join
from lakeforge.sources.files import append_with_audit
from lakeforge.sources.tables import read_table

CURRENT = "2099-12-31 00:00:00"
DEFAULT_ZONE = "America/Chicago"
NO_ALLERGY = "No known allergies"
REPORT_KEY = ("rx_number_voltage", "dispense_number", "location_code", "allergy_description")
REPORT_COLUMNS = (
    "rx_number", "dispense_number", "location_code", "rx_number_voltage", "sold_datetime",
    "patient_code", "patient_version", "allergy_description", "allergy_reactions_list",
    "allergy_updated_by_user_code", "allergy_updated_by_first_name",
    "allergy_updated_by_middle_name", "allergy_updated_by_last_name",
    "allergy_updated_datetime", "rctl_load_id", "rctl_load_dttm")


# --- Column-level steps -----------------------------------------------------

def with_sold_datetime(receipts: DataFrame) -> DataFrame:
    return receipts.withColumn(
        "sold_datetime", utc_to_local(F.col("pos_tx_timestamp"), F.col("location_timezone_id")))


def resolve_description(allergies: DataFrame, products: DataFrame) -> DataFrame:
    """Adds ``resolved_description``: the product name for product allergies,
    the row's own description otherwise, ``'No known allergies'`` if NULL."""
    product_key = F.when(F.col("allergy_qualifier") == "PRODUCT_ALLERGY",
                         F.col("allergy_condition_code"))
    with_names = unique_lookup(allergies, products, product_key, "actual_product_pack_code",
                               ["product_full_name"], "product lookup")
    described = F.when(F.col("allergy_qualifier") == "PRODUCT_ALLERGY",
                       F.col("product_full_name")).otherwise(F.col("allergy_description"))
    return with_names.withColumn("resolved_description",
                                 F.coalesce(described, F.lit(NO_ALLERGY))).drop("product_full_name")


def with_updater_names(allergies: DataFrame, staff: DataFrame) -> DataFrame:
    """Adds ``first_name``, ``middle_name``, ``last_name`` of the updating user (by key)."""
    return unique_lookup(allergies, staff, F.col("ac_updated_by_user_key"), "user_key",
                         ["first_name", "middle_name", "last_name"], "staff lookup")


def with_update_local_time(allergies: DataFrame, stores: DataFrame) -> DataFrame:
    """Adds ``zone`` and ``allergy_updated_datetime`` (update time in the store's zone)."""
    zones = stores.select(F.col("location_code").alias("_store"), F.col("timezone_id").alias("_tz"))
    joined = lookup_join(allergies, zones, allergies["ac_updated_location_code"] == zones["_store"],
                         "left")
    return (joined.withColumn("zone", F.coalesce(F.col("_tz"), F.lit(DEFAULT_ZONE)))
                  .withColumn("allergy_updated_datetime",
                              utc_to_local(F.col("ac_updated_date_time"), F.col("zone")))
                  .drop("_store", "_tz"))


def receipts_with_allergies(receipts: DataFrame, allergies: DataFrame,
                            half_open: bool = False) -> DataFrame:
    """Every receipt paired with each allergy version of its patient valid at
    the local sale time (both ends inclusive unless ``half_open``)."""
    sold = with_sold_datetime(receipts)
    return validity_join(sold, allergies, "patient_key", "patient_ukey",
                         F.col("sold_datetime"), "ac_from_date", "ac_to_date",
                         CURRENT, half_open)


# --- Report load ------------------------------------------------------------

@dataclass(frozen=True)
class LoadWindow:
    start: str
    end: str
    load_id: str


def report_rows(receipts: DataFrame, allergies: DataFrame, products: DataFrame,
                staff: DataFrame, stores: DataFrame, window: LoadWindow,
                load_time: dt.datetime) -> DataFrame:
    """Rows of one report load, before deduplication against earlier loads."""
    current_sales = receipts.where(
        (F.col("valid_to_dttm") == F.lit(CURRENT).cast("timestamp_ntz"))
        & (F.col("source_name") == "SaleCompleted"))
    a = allergies.withColumnRenamed("rctl_load_dttm", "a_load_dttm")
    start = F.lit(window.start).cast("timestamp_ntz")
    end = F.lit(window.end).cast("timestamp_ntz")
    changed = (F.col("rctl_load_dttm").between(start, end)
               | F.col("a_load_dttm").between(start, end))
    # Lookups run on the matched rows of this load only, as the scalar
    # subqueries of the report select would.
    matched = receipts_with_allergies(current_sales, a).where(changed)
    matched = resolve_description(matched, products)
    matched = with_updater_names(matched, staff)
    matched = with_update_local_time(matched, stores)
    return matched.select(
        "rx_number", "dispense_number", "location_code", "rx_number_voltage", "sold_datetime",
        "patient_code", "patient_version",
        F.col("resolved_description").alias("allergy_description"),
        strip_brackets(F.col("allergy_reactions_list")).alias("allergy_reactions_list"),
        F.col("ac_updated_by_user_code").alias("allergy_updated_by_user_code"),
        F.col("first_name").alias("allergy_updated_by_first_name"),
        F.col("middle_name").alias("allergy_updated_by_middle_name"),
        F.col("last_name").alias("allergy_updated_by_last_name"),
        "allergy_updated_datetime",
        F.lit(window.load_id).alias("rctl_load_id"),
        F.lit(load_time).cast("timestamp_ntz").alias("rctl_load_dttm"))


def dedup_report(rows: DataFrame) -> DataFrame:
    """One row per report key (NULL equal to NULL): latest load, then latest
    update time, then the greatest remaining columns."""
    rest = [c for c in REPORT_COLUMNS
            if c not in REPORT_KEY and c not in ("rctl_load_dttm", "allergy_updated_datetime")]
    return latest_per_key(rows, list(REPORT_KEY),
                          ["rctl_load_dttm", "allergy_updated_datetime", *rest]).select(*REPORT_COLUMNS)


class ReportStore:
    """Copy-on-write report table plus a load-status table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.status_path = f"{root}/load_status"
        self.loads_path = f"{root}/loads"

    def _status(self) -> DataFrame | None:
        """The recorded loads, None before the first one.  Any other failure to read them is raised."""
        try:
            return self.spark.read.parquet(self.status_path)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def current_version(self) -> int | None:
        status = self._status()
        if status is None:
            return None
        row = status.where(F.col("status") == "SUCCEEDED").agg(F.max("version")).first()
        return row[0]

    def table(self) -> DataFrame | None:
        v = self.current_version()
        return None if v is None else self.spark.read.parquet(f"{self.root}/version={v}")

    def next_version(self) -> int:
        status = self._status()
        if status is None:
            return 1
        return (status.agg(F.max("version")).first()[0] or 0) + 1

    def record(self, load_id: str, version: int, status: str, started: dt.datetime,
               error: str | None = None) -> None:
        ended = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = [(load_id, version, status, started, ended, error)]
        (self.spark.createDataFrame(
            row, "report_refresh_id string, version int, status string, "
                 "actual_start_datetime timestamp_ntz, actual_end_datetime timestamp_ntz, "
                 "error_msg string")
         .write.mode("append").parquet(self.status_path))

    def statuses(self) -> DataFrame:
        return self.spark.read.parquet(self.status_path)

    def loads(self) -> DataFrame | None:
        """The audit rows of every load that succeeded, each from its latest success; None before the first one.

        Every attempt has its own version, so a failed rerun neither shows its rows nor hides earlier ones.
        """
        report = self.table()
        if report is None:
            return None
        ok = (self.statuses().where(F.col("status") == "SUCCEEDED")
              .groupBy(F.col("report_refresh_id").alias("rctl_load_id")).agg(F.max("version").alias("version")))
        files = self.spark.read.schema(report.schema.add("version", "integer")).parquet(self.loads_path)
        return files.join(ok, ["rctl_load_id", "version"], "left_semi").drop("version")


def run_report_load(store: ReportStore, receipts: DataFrame, allergies: DataFrame,
                    products: DataFrame, staff: DataFrame, stores: DataFrame,
                    window: LoadWindow, fault: Exception | None = None) -> DataFrame:
    """Appends one load to the report and removes older rows of its keys.

    The merged table is written as a new version; only after that write the
    load is recorded as SUCCEEDED and becomes visible.  On any error the load
    is recorded as FAILED with its end time and message, and the error is
    raised again.  ``fault`` injects an error after the write (for recovery drills).
    """
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    version = store.next_version()
    try:
        new_rows = report_rows(receipts, allergies, products, staff, stores, window, started)
        attempt = f"{store.loads_path}/version={version}"
        append_with_audit(new_rows.drop("rctl_load_id", "rctl_load_dttm"), attempt, window.load_id, started)
        # declared, because a load may have no rows and its id may look like a number
        new_rows = store.spark.read.schema(new_rows.schema).parquet(attempt).select(*REPORT_COLUMNS)
        previous = store.table()
        merged = new_rows if previous is None else previous.select(*REPORT_COLUMNS).unionByName(new_rows)
        dedup_report(merged).write.mode("overwrite").parquet(f"{store.root}/version={version}")
        if fault is not None:
            raise fault
    except Exception as err:
        store.record(window.load_id, version, "FAILED", started, str(err))
        raise
    store.record(window.load_id, version, "SUCCEEDED", started)
    return store.table()


# --- Jobs -------------------------------------------------------------------

def _inputs(spark: SparkSession, data: str):
    return tuple(read_table(spark, data, n) for n in
                 ("rx_receipts", "allergy_history", "product_dim", "team_members",
                  "store_locations"))


MARCH = LoadWindow("2024-03-01 00:00:00", "2024-03-31 23:59:59.999", "load-2024-03")
FEBRUARY = LoadWindow("2024-02-01 00:00:00", "2024-02-29 23:59:59.999", "load-2024-02")


def sale_local_time(spark: SparkSession, data: str) -> DataFrame:
    return with_sold_datetime(read_table(spark, data, "rx_receipts")).select(
        "rx_number", "dispense_number", "location_code", "location_timezone_id",
        "pos_tx_timestamp", "sold_datetime")


def allergy_valid_at_sale(spark: SparkSession, data: str) -> DataFrame:
    matched = receipts_with_allergies(read_table(spark, data, "rx_receipts"),
                                      read_table(spark, data, "allergy_history"))
    return matched.select("rx_number", "dispense_number", "location_code", "patient_key",
                          "sold_datetime", "allergy_qualifier", "allergy_condition_code",
                          "ac_from_date", "ac_to_date")


def allergy_description_resolved(spark: SparkSession, data: str) -> DataFrame:
    out = resolve_description(read_table(spark, data, "allergy_history"),
                              read_table(spark, data, "product_dim"))
    return out.select("patient_ukey", "allergy_qualifier", "allergy_condition_code",
                      "ac_from_date", F.col("resolved_description").alias("allergy_description"))


def allergy_updater_names(spark: SparkSession, data: str) -> DataFrame:
    out = with_updater_names(read_table(spark, data, "allergy_history"),
                             read_table(spark, data, "team_members"))
    return out.select("ac_updated_by_user_code", "ac_updated_by_user_key",
                      "first_name", "middle_name", "last_name")


def allergy_update_local_time(spark: SparkSession, data: str) -> DataFrame:
    out = with_update_local_time(read_table(spark, data, "allergy_history"),
                                 read_table(spark, data, "store_locations"))
    return out.select("patient_ukey", "ac_updated_location_code", "ac_updated_date_time",
                      "zone", "allergy_updated_datetime")


def allergy_reactions_clean(spark: SparkSession, data: str) -> DataFrame:
    return read_table(spark, data, "allergy_history").select(
        "patient_ukey", "allergy_reactions_list",
        flatten_bracket_list(F.col("allergy_reactions_list")).alias("reactions"))


def active_allergy_report(spark: SparkSession, data: str) -> DataFrame:
    from lakeforge.session import fresh_path
    store = ReportStore(spark, fresh_path(spark, "allergy_report"))
    return run_report_load(store, *_inputs(spark, data), MARCH)


def allergy_report_two_loads(spark: SparkSession, data: str) -> DataFrame:
    from lakeforge.session import fresh_path
    store = ReportStore(spark, fresh_path(spark, "allergy_report"))
    inputs = _inputs(spark, data)
    run_report_load(store, *inputs, FEBRUARY)
    return run_report_load(store, *inputs, MARCH)


def receipt_latest_version(spark: SparkSession, data: str) -> DataFrame:
    receipts = read_table(spark, data, "rx_receipts")
    key = ["rx_number", "dispense_number", "location_code"]
    order = ["rctl_load_dttm", "valid_to_dttm", "pos_tx_timestamp"]
    rest = [c for c in receipts.columns if c not in key and c not in order]
    return latest_per_key(receipts, key, [*order, *rest]).select(*receipts.columns)


def _billing_codes(billing: DataFrame) -> DataFrame:
    qualifies = ((F.col("billing_status") == "SUCCESS")
                 & F.col("tpa_diagnostic_codes_complex").isNotNull()
                 & ~F.col("tpa_diagnostic_codes_complex").isin("", "[]"))
    return billing.select("dispense_code", "dispense_version",
                          F.when(qualifies, flatten_bracket_list(
                              F.col("tpa_diagnostic_codes_complex"))).alias("codes"))


def diagnosis_code_rollup(spark: SparkSession, data: str) -> DataFrame:
    from lakeforge.operators.aggregates import sorted_concat
    codes = _billing_codes(read_table(spark, data, "billing_outcomes"))
    return sorted_concat(codes, ["dispense_code", "dispense_version"], "codes", "/",
                         distinct=False, empty_as_null=True).withColumnRenamed("codes", "diagnosis_codes")


def diagnosis_code_distinct(spark: SparkSession, data: str) -> DataFrame:
    from lakeforge.operators.aggregates import sorted_concat
    codes = _billing_codes(read_table(spark, data, "billing_outcomes"))
    return sorted_concat(codes, ["dispense_code", "dispense_version"], "codes", ",",
                         distinct=True, empty_as_null=False).withColumnRenamed("codes", "diagnosis_codes")


def clinical_report(receipts: DataFrame, diagnoses: DataFrame, billing: DataFrame, allergies: DataFrame,
                    products: DataFrame) -> DataFrame:
    """Every completed current sale with its last billed diagnosis codes and its patient's allergies at that time.

    ``diagnoses`` has the joined codes per dispense and version.  A dispense's version is the greatest one billed with
    any status; its codes are null if that one was not successful.  Sales are reduced to the allergies' distinct
    descriptions before these are put in order.
    """
    key = ["rx_number", "dispense_number", "location_code"]
    sales = receipts.where((F.col("valid_to_dttm") == F.lit(CURRENT).cast("timestamp_ntz")) & (F.col("source_name") == "SaleCompleted"))
    last = billing.groupBy("dispense_code").agg(F.max("dispense_version").alias("dispense_version"))
    billed = last.join(diagnoses, ["dispense_code", "dispense_version"], "left")
    had = (resolve_description(receipts_with_allergies(sales, allergies), products)
           .groupBy(*key).agg(F.sort_array(F.collect_set("resolved_description")).alias("allergies")))
    return (sales.select(*key).distinct().withColumn("dispense_code", F.concat_ws("-", "rx_number", "dispense_number"))
            .join(billed, "dispense_code", "left").join(had, key, "left")
            .select(*key, "dispense_version", "diagnosis_codes", F.coalesce("allergies", F.array().cast("array<string>")).alias("allergies")))


def dispense_clinical_report(spark: SparkSession, data: str) -> DataFrame:
    receipts, billing, allergies, products = (
        read_table(spark, data, name) for name in ("rx_receipts", "billing_outcomes", "allergy_history", "product_dim"))
    return clinical_report(receipts, diagnosis_code_rollup(spark, data), billing, allergies.drop("rctl_load_dttm"), products)


# --- Plain-SQL statements of the same results ------------------------------

SOLD_SQL = "timezone(location_timezone_id, timezone('UTC', pos_tx_timestamp))"

SALE_LOCAL_TIME_SQL = f"""
SELECT rx_number, dispense_number, location_code, location_timezone_id, pos_tx_timestamp,
       {SOLD_SQL} AS sold_datetime
FROM rx_receipts
"""

ALLERGY_VALID_AT_SALE_SQL = f"""
WITH r AS (SELECT *, {SOLD_SQL} AS sold_datetime FROM rx_receipts)
SELECT r.rx_number, r.dispense_number, r.location_code, r.patient_key, r.sold_datetime,
       a.allergy_qualifier, a.allergy_condition_code, a.ac_from_date, a.ac_to_date
FROM r JOIN allergy_history a
  ON r.patient_key = a.patient_ukey
 AND r.sold_datetime BETWEEN a.ac_from_date AND coalesce(a.ac_to_date, TIMESTAMP '2099-12-31 00:00:00')
"""

RESOLVED_DESCRIPTION_SQL = """
coalesce(CASE WHEN a.allergy_qualifier = 'PRODUCT_ALLERGY'
              THEN (SELECT p.product_full_name FROM product_dim p
                    WHERE p.actual_product_pack_code = a.allergy_condition_code)
              ELSE a.allergy_description END, 'No known allergies')
"""

ALLERGY_DESCRIPTION_RESOLVED_SQL = f"""
SELECT a.patient_ukey, a.allergy_qualifier, a.allergy_condition_code, a.ac_from_date,
       {RESOLVED_DESCRIPTION_SQL} AS allergy_description
FROM allergy_history a
"""

ALLERGY_UPDATER_NAMES_SQL = """
SELECT a.ac_updated_by_user_code, a.ac_updated_by_user_key, t.first_name, t.middle_name, t.last_name
FROM allergy_history a LEFT JOIN team_members t ON t.user_key = a.ac_updated_by_user_key
"""

ALLERGY_UPDATE_LOCAL_TIME_SQL = """
SELECT a.patient_ukey, a.ac_updated_location_code, a.ac_updated_date_time,
       coalesce(s.timezone_id, 'America/Chicago') AS zone,
       timezone(coalesce(s.timezone_id, 'America/Chicago'), timezone('UTC', a.ac_updated_date_time))
         AS allergy_updated_datetime
FROM allergy_history a LEFT JOIN store_locations s ON s.location_code = a.ac_updated_location_code
"""

ALLERGY_REACTIONS_CLEAN_SQL = """
SELECT patient_ukey, allergy_reactions_list,
       replace(replace(replace(replace(allergy_reactions_list, '],[', '/'), '[', ''), ']', ''), ', ', ' - ')
         AS reactions
FROM allergy_history
"""

RECEIPT_LATEST_VERSION_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY rx_number, dispense_number, location_code
    ORDER BY rctl_load_dttm DESC NULLS LAST, valid_to_dttm DESC NULLS LAST,
             pos_tx_timestamp DESC NULLS LAST, rx_number_voltage DESC NULLS LAST,
             location_timezone_id DESC NULLS LAST, patient_code DESC NULLS LAST,
             patient_version DESC NULLS LAST, patient_key DESC NULLS LAST,
             source_name DESC NULLS LAST) AS rn
  FROM rx_receipts)
WHERE rn = 1
"""

BILLING_CODES_SQL = """
SELECT dispense_code, dispense_version,
  CASE WHEN billing_status = 'SUCCESS' AND tpa_diagnostic_codes_complex IS NOT NULL
        AND tpa_diagnostic_codes_complex NOT IN ('', '[]')
       THEN replace(replace(replace(replace(tpa_diagnostic_codes_complex, '],[', '/'), '[', ''), ']', ''),
                    ', ', ' - ') END AS codes
FROM billing_outcomes
"""

DIAGNOSIS_CODE_ROLLUP_SQL = f"""
SELECT dispense_code, dispense_version, string_agg(codes, '/' ORDER BY codes) AS diagnosis_codes
FROM ({BILLING_CODES_SQL}) GROUP BY dispense_code, dispense_version
"""

DISPENSE_CLINICAL_REPORT_SQL = f"""
WITH r AS (SELECT *, {SOLD_SQL} AS sold_datetime FROM rx_receipts
           WHERE valid_to_dttm = TIMESTAMP '2099-12-31 00:00:00' AND source_name = 'SaleCompleted'),
s AS (SELECT DISTINCT rx_number, dispense_number, location_code, rx_number || '-' || dispense_number AS dispense_code FROM r),
b AS (SELECT dispense_code, max(dispense_version) AS dispense_version FROM billing_outcomes GROUP BY 1),
h AS (SELECT r.rx_number, r.dispense_number, r.location_code, {RESOLVED_DESCRIPTION_SQL} AS description
      FROM r JOIN allergy_history a ON r.patient_key = a.patient_ukey
       AND r.sold_datetime BETWEEN a.ac_from_date AND coalesce(a.ac_to_date, TIMESTAMP '2099-12-31 00:00:00')),
g AS (SELECT rx_number, dispense_number, location_code, list_sort(list(DISTINCT description)) AS allergies FROM h GROUP BY ALL)
SELECT s.rx_number, s.dispense_number, s.location_code, b.dispense_version, d.diagnosis_codes, coalesce(g.allergies, []) AS allergies
FROM s LEFT JOIN b USING (dispense_code)
LEFT JOIN ({DIAGNOSIS_CODE_ROLLUP_SQL}) d ON d.dispense_code = s.dispense_code AND d.dispense_version = b.dispense_version
LEFT JOIN g ON g.rx_number = s.rx_number AND g.dispense_number = s.dispense_number AND g.location_code = s.location_code
"""

DIAGNOSIS_CODE_DISTINCT_SQL = f"""
SELECT dispense_code, dispense_version,
       coalesce(string_agg(DISTINCT codes, ',' ORDER BY codes), '') AS diagnosis_codes
FROM ({BILLING_CODES_SQL}) GROUP BY dispense_code, dispense_version
"""


def report_load_sql(window: LoadWindow, rank: int) -> str:
    """Rows of one load (without its load time), ranked by load order."""
    return f"""
SELECT r.rx_number, r.dispense_number, r.location_code, r.rx_number_voltage, r.sold_datetime,
       r.patient_code, r.patient_version, a.descr AS allergy_description,
       replace(replace(a.allergy_reactions_list, '[', ''), ']', '') AS allergy_reactions_list,
       a.ac_updated_by_user_code AS allergy_updated_by_user_code,
       a.first_name AS allergy_updated_by_first_name,
       a.middle_name AS allergy_updated_by_middle_name,
       a.last_name AS allergy_updated_by_last_name,
       a.upd AS allergy_updated_datetime, '{window.load_id}' AS rctl_load_id, {rank} AS load_rank
FROM (SELECT *, {SOLD_SQL} AS sold_datetime FROM rx_receipts
      WHERE valid_to_dttm = TIMESTAMP '2099-12-31 00:00:00' AND source_name = 'SaleCompleted') r
JOIN (SELECT a.*, {RESOLVED_DESCRIPTION_SQL} AS descr, t.first_name, t.middle_name, t.last_name,
             timezone(coalesce(s.timezone_id, 'America/Chicago'), timezone('UTC', a.ac_updated_date_time)) AS upd
      FROM allergy_history a
      LEFT JOIN team_members t ON t.user_key = a.ac_updated_by_user_key
      LEFT JOIN store_locations s ON s.location_code = a.ac_updated_location_code) a
  ON r.patient_key = a.patient_ukey
 AND r.sold_datetime BETWEEN a.ac_from_date AND coalesce(a.ac_to_date, TIMESTAMP '2099-12-31 00:00:00')
WHERE r.rctl_load_dttm BETWEEN TIMESTAMP '{window.start}' AND TIMESTAMP '{window.end}'
   OR a.rctl_load_dttm BETWEEN TIMESTAMP '{window.start}' AND TIMESTAMP '{window.end}'
"""


def deduplicated_report_sql(*windows: LoadWindow) -> str:
    loads = " UNION ALL ".join(report_load_sql(w, i) for i, w in enumerate(windows))
    return f"""
SELECT * EXCLUDE (rn, load_rank) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY rx_number_voltage, dispense_number, location_code, allergy_description
    ORDER BY load_rank DESC, allergy_updated_datetime DESC NULLS LAST, rx_number DESC NULLS LAST,
             sold_datetime DESC NULLS LAST, patient_code DESC NULLS LAST,
             patient_version DESC NULLS LAST, allergy_reactions_list DESC NULLS LAST,
             allergy_updated_by_user_code DESC NULLS LAST,
             allergy_updated_by_first_name DESC NULLS LAST,
             allergy_updated_by_middle_name DESC NULLS LAST,
             allergy_updated_by_last_name DESC NULLS LAST, rctl_load_id DESC NULLS LAST) AS rn
  FROM ({loads}))
WHERE rn = 1
"""


# The report rows apart from the load time, which is the clock at load.
ACTIVE_ALLERGY_REPORT_SQL = deduplicated_report_sql(MARCH)
ALLERGY_REPORT_TWO_LOADS_SQL = deduplicated_report_sql(FEBRUARY, MARCH)


# --- SQL table function -------------------------------------------------------

def register_staff_by_role(spark: SparkSession, staff: DataFrame,
                           function: str = "staff_by_role") -> str:
    """Registers ``<function>(role)``, a SQL table function over ``staff``.

    Usable in a FROM clause (also laterally, once per row of another table);
    Catalyst inlines the body, so a lateral call becomes an ordinary join.
    """
    view = f"{function}_source"
    staff.createOrReplaceTempView(view)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {function}(r STRING)
        RETURNS TABLE (user_code STRING, first_name STRING, middle_name STRING, last_name STRING)
        RETURN SELECT user_code, first_name, middle_name, last_name FROM {view} WHERE role = r
    """)
    return function


def staff_names_by_role(spark: SparkSession, data: str, role: str = "PHARMACIST") -> DataFrame:
    fn = register_staff_by_role(spark, read_table(spark, data, "team_members"))
    return spark.sql(f"SELECT * FROM {fn}(:role)", args={"role": role})


def register_staff_lookup(spark: SparkSession, staff: DataFrame,
                          function: str = "staff_member") -> str:
    """Registers ``<function>(code, key)``: the staff member with that user
    code, or, when no code is given, with that user key, as (user_code,
    first_name, middle_name, last_name, role).

    Meant for ``LEFT JOIN LATERAL <function>(t.code, t.key)`` - one call
    yields all columns, and Catalyst turns the lateral call into
    joins.
    """
    view = f"{function}_source"
    staff.createOrReplaceTempView(view)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {function}(code STRING, ukey BIGINT)
        RETURNS TABLE (user_code STRING, first_name STRING, middle_name STRING, last_name STRING, role STRING)
        RETURN SELECT user_code, first_name, middle_name, last_name, role FROM {view} WHERE user_code = code
               UNION ALL
               SELECT user_code, first_name, middle_name, last_name, role FROM {view}
               WHERE code IS NULL AND user_key = ukey
    """)
    return function


def updater_names_lateral(spark: SparkSession, allergies: DataFrame) -> DataFrame:
    """Updater names per allergy row through the lateral staff lookup (by key
    only: the code argument is NULL)."""
    allergies.createOrReplaceTempView("allergy_rows")
    return spark.sql("""
        SELECT a.ac_updated_by_user_code, a.ac_updated_by_user_key,
               s.first_name, s.middle_name, s.last_name
        FROM allergy_rows a
        LEFT JOIN LATERAL staff_member(CAST(NULL AS STRING), a.ac_updated_by_user_key) s
    """)


def updates_by_staff(spark: SparkSession, allergies: DataFrame, staff: DataFrame) -> DataFrame:
    """Allergy updates, patients and last update per staff member, found by user key or, without one, by user code.

    Updates by nobody known share one row without a staff member.  Copies of an update count once.
    """
    find = register_staff_lookup(spark, staff)
    allergies.distinct().createOrReplaceTempView("allergy_updates")
    return spark.sql(f"""
        SELECT s.user_code, s.first_name, s.middle_name, s.last_name, s.role, count(*) AS updates,
               count(DISTINCT a.patient_ukey) AS patients, max(a.ac_updated_date_time) AS last_update
        FROM (SELECT *, CASE WHEN ac_updated_by_user_key IS NULL THEN ac_updated_by_user_code END AS code
              FROM allergy_updates) a
        LEFT JOIN LATERAL {find}(a.code, a.ac_updated_by_user_key) s
        GROUP BY ALL
    """)


def allergy_updates_by_staff(spark: SparkSession, data: str) -> DataFrame:
    return updates_by_staff(spark, read_table(spark, data, "allergy_history"), read_table(spark, data, "team_members"))


ALLERGY_UPDATES_BY_STAFF_SQL = """
SELECT s.user_code, s.first_name, s.middle_name, s.last_name, s.role, count(*) AS updates,
       count(DISTINCT a.patient_ukey) AS patients, max(a.ac_updated_date_time) AS last_update
FROM (SELECT DISTINCT * FROM allergy_history) a
LEFT JOIN team_members s ON s.user_key = a.ac_updated_by_user_key
  OR (a.ac_updated_by_user_key IS NULL AND s.user_code = a.ac_updated_by_user_code)
GROUP BY ALL
"""

STAFF_NAMES_BY_ROLE_SQL = """
SELECT user_code, first_name, middle_name, last_name FROM team_members WHERE role = 'PHARMACIST'
"""
