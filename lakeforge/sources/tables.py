"""Loading the landing tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reading goes through ``spark.read.parquet`` so filters and column selections
made later in a plan are pushed into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lakeforge.session import fresh_path


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """A path that file streams accept for a table, be it one file or a folder of files.

    Streams take folders and patterns only; the pattern matches nothing but the table itself.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landing table of ``folder`` as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, stored in the session's shared folder and read back without its lineage."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_tables(spark: SparkSession, folder: str,
                names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def register_views(spark: SparkSession, folder: str,
                   names: Iterable[str]) -> None:
    """Expose tables of ``folder`` to SQL as temporary views of their names."""
    for n in names:
        read_table(spark, folder, n).createOrReplaceTempView(n)
