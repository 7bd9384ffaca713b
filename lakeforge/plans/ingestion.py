"""Landing-folder ingestion jobs: event files, JSON folder refresh, article files.

* ``ingest_event_files``: checkpointed JSON ingest with field types inferred
  once, rows stamped with their source file and processing time, into a
  table named after the running user.
* ``refresh_json_folder``: a batch job whose raw view reads every JSON file
  of a folder and whose table is fully replaced on each refresh.
* ``ingest_article_files``: Parquet files streamed under a declared schema;
  columns the files lack read NULL, extra columns are dropped.
"""

from __future__ import annotations

import getpass
import re

from pyspark.sql import DataFrame, SparkSession

from lakeforge.sources.files import materialize_table, query_path, register_table, scan_json
from lakeforge.streaming.ingest import ingest_files

ARTICLE_SCHEMA = ("title string, id int, revisionId int, revisionTimestamp timestamp, "
                  "revisionUsername string, revisionUsernameId int, text string")


def user_table_name(suffix: str, user: str | None = None) -> str:
    """An identifier-safe table name derived from the user name."""
    who = re.sub(r"[^a-z0-9_]+", "_", (user or getpass.getuser()).lower()).strip("_") or "user"
    return f"{who}_{suffix}"


def ingest_event_files(spark: SparkSession, folder: str, root: str,
                       table: str | None = None) -> DataFrame:
    """Appends not-yet-seen JSON files of ``folder`` to the table under ``root``.

    A fresh ``root`` is a fresh start (new target and checkpoint); reusing a
    ``root`` resumes and reads only files that arrived since.
    """
    out = ingest_files(spark, folder, "json", f"{root}/table", f"{root}/checkpoint",
                       options={"recursiveFileLookup": "true"}, provenance=True)
    register_table(spark, table or user_table_name("events_raw"), f"{root}/table")
    return out


def _entries(folder: str) -> str:
    return folder.rstrip("/") + "/*"


def refresh_json_folder(spark: SparkSession, folder: str, root: str, view: str = "events_json_raw",
                        table: str = "events_json") -> DataFrame:
    """One refresh: the raw view over the folder feeds a fully replaced table.

    The folder is read through the glob ``<folder>/*``, which takes its files
    and the files of its immediate subfolders.
    """
    scan_json(spark, _entries(folder)).createOrReplaceTempView(view)
    return materialize_table(spark, spark.table(view), table, f"{root}/{table}",
                             comment="Every JSON file of the landing folder")


def read_json_folder_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The same folder read from SQL by its path."""
    return query_path(spark, "json", _entries(folder))


def ingest_article_files(spark: SparkSession, folder: str, root: str) -> DataFrame:
    return ingest_files(spark, folder, "parquet", f"{root}/table", f"{root}/checkpoint",
                        schema=ARTICLE_SCHEMA, options={"recursiveFileLookup": "true"})
