"""Catalog and storage jobs: named tables, path queries, exports and layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.session import fresh_name, fresh_path
from lakeforge.sources.files import (inline_table, materialize_table, query_path, register_table,
                                     table_row_counts as count_tables, write_json_files)
from lakeforge.sources.layout import cluster_rewrite, compact_rewrite
from lakeforge.sources.tables import read_table, table_path

LENDING_TABLES = ("loan_accounts", "landing_lines", "treatment_codes", "loan_stats",
                  "customer_feed", "run_log", "rx_receipts", "allergy_history", "team_members",
                  "store_locations", "product_dim", "billing_outcomes")

def register_database(spark: SparkSession, data: str, tables=LENDING_TABLES) -> str:
    """A fresh database whose tables point at the files of ``data`` (no copy)."""
    db = fresh_name("lending")
    spark.sql(f"CREATE DATABASE {db} LOCATION '{fresh_path(spark, db)}'")
    for t in tables:
        register_table(spark, f"{db}.{t}", table_path(data, t))
    return db


def table_row_counts(spark: SparkSession, data: str) -> DataFrame:
    return count_tables(spark, register_database(spark, data))


def store_code_table(spark: SparkSession, rows, ddl: str, name: str,
                     comment: str) -> DataFrame:
    """Stores a code table given as literal rows under ``name`` (overwrite) and
    returns it read back by name."""
    codes = inline_table(spark, rows, ddl)
    materialize_table(spark, codes, name, fresh_path(spark, name), comment=comment)
    return spark.table(name)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when both hold the same multiset of rows."""
    return a.exceptAll(b).union(b.exceptAll(a)).limit(1).count() == 0


def accounts_path_table(spark: SparkSession, data: str) -> DataFrame:
    """Registers the account files as an external table and queries them by path."""
    path = table_path(data, "loan_accounts")
    name = fresh_name("accounts")
    by_name = register_table(spark, name, path)
    by_path = query_path(spark, "parquet", path)
    if by_name.columns != by_path.columns:
        raise ValueError("table and path views of the account files differ")
    return by_path


def customer_feed_json_export(spark: SparkSession, data: str, files: int = 100) -> DataFrame:
    feed = read_table(spark, data, "customer_feed")
    path = fresh_path(spark, "customer_json")
    write_json_files(feed, path, files)
    return spark.read.schema(feed.schema).json(path)


def loan_accounts_cluster(spark: SparkSession, data: str) -> DataFrame:
    path = fresh_path(spark, "accounts_clustered")
    cluster_rewrite(read_table(spark, data, "loan_accounts"), path,
                    ["country_code", "cost_center_code"])
    return spark.read.parquet(path)


def loan_accounts_compact(spark: SparkSession, data: str) -> DataFrame:
    path = fresh_path(spark, "accounts_compacted")
    compact_rewrite(read_table(spark, data, "loan_accounts"), path)
    return spark.read.parquet(path)
