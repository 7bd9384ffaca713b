"""Emergency-call response ranking.

Calls carry a call type, an area and received/responded times as text in
``M/d/yyyy h:m:s a``.  For each call type of interest a table of the k areas
with the smallest mean response time is materialised; a summary counts on
how many of those lists each area appears.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.time import text_to_epoch
from lakeforge.operators.quality import Rule, expect_drop
from lakeforge.sources.files import materialize_table

CALL_TIME_FORMAT = "M/d/yyyy h:m:s a"
CALL_RULES = (Rule("valid_area", "area IS NOT NULL", "drop"),)


def response_times(calls: DataFrame) -> DataFrame:
    """Calls with a known area and ``response_seconds`` = responded - received."""
    return expect_drop(calls, CALL_RULES).withColumn(
        "response_seconds",
        text_to_epoch(F.col("responded"), CALL_TIME_FORMAT)
        - text_to_epoch(F.col("received"), CALL_TIME_FORMAT))


def fastest_areas(times: DataFrame, call_type: str, k: int = 10) -> DataFrame:
    """The k areas with the smallest mean response for one call type; areas without any response time have no mean."""
    return (times.where(F.col("call_type") == call_type)
            .groupBy("area").agg(F.avg("response_seconds").alias("response_time"))
            .where(F.col("response_time").isNotNull())
            .orderBy(F.col("response_time").asc(), F.col("area").asc())
            .limit(k))


def run(spark: SparkSession, calls: DataFrame, root: str, call_types: Sequence[str],
        k: int = 10) -> DataFrame:
    times = materialize_table(spark, response_times(calls), "calls_clean", f"{root}/calls_clean",
                              comment="Calls with response times")
    tops = []
    for t in call_types:
        name = "fastest_" + re.sub(r"[^a-z0-9_]+", "_", t.lower())
        tops.append(materialize_table(spark, fastest_areas(times, t, k), name, f"{root}/{name}",
                                      comment=f"Fastest areas for {t}"))
    stacked = reduce(DataFrame.unionByName, [t.select("area") for t in tops])
    summary = stacked.groupBy(F.col("area").alias("neighborhood")).agg(
        F.count(F.lit(1)).alias("score"))
    return materialize_table(spark, summary, "fastest_summary", f"{root}/summary",
                             comment="Number of fastest-area lists per area")
