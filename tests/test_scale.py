"""Results that must not depend on how many rows, or how many files, a table has."""

import pytest
from pyspark.sql import functions as F

from lakeforge.operators.joins import dense_index
from lakeforge.plans import customers, lending

ROWS = 1_000_000


def test_row_numbers_of_a_million_rows(spark):
    numbered = dense_index(spark.range(ROWS).select(F.xxhash64("id").alias("key"), F.lit("x").alias("extra")), ["key"], "n")
    found = numbered.agg(F.countDistinct("n"), F.min("n"), F.max("n"), F.count("extra")).first()
    assert tuple(found) == (ROWS, 0, ROWS - 1, ROWS)


@pytest.mark.parametrize("table, job", [("customer_feed", customers.customer_feed_ingest), ("loan_stats", lending.loan_history_ingest)])
def test_streams_read_tables_of_several_files(spark, sf0001, tmp_path, table, job):
    whole = spark.read.parquet(f"{sf0001}/{table}.parquet")
    whole.repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    many = job(spark, str(tmp_path))
    assert many.count() == whole.count() > 0
    assert many.exceptAll(job(spark, sf0001)).isEmpty()
