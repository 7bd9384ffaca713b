"""String aggregation per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sorted_concat(df: DataFrame, key: Sequence[str], value: str, sep: str,
                  distinct: bool = False, empty_as_null: bool = True) -> DataFrame:
    """Per key, the non-NULL values in ascending binary order joined by ``sep``.

    Every key of ``df`` appears.  With ``distinct`` repeated values count
    once.  A key without values gives NULL (``empty_as_null``) or ``''``.
    Repeated values are first counted per (key, value) - a partial
    aggregation - so only distinct values travel to the final merge and are
    expanded back by their counts.
    """
    counted = df.groupBy(*key, value).agg(F.count(F.lit(1)).alias("_n"))
    item = F.when(F.col(value).isNotNull(),
                  F.struct(F.col(value).alias("v"), F.col("_n").alias("n")))
    grouped = counted.groupBy(*key).agg(F.sort_array(F.collect_list(item)).alias("_items"))
    if distinct:
        values = F.transform(F.col("_items"), lambda x: x["v"])
    else:
        values = F.flatten(F.transform(F.col("_items"),
                                       lambda x: F.array_repeat(x["v"], x["n"].cast("int"))))
    joined = F.array_join(values, sep)
    if empty_as_null:
        joined = F.when(F.size(F.col("_items")) > 0, joined)
    return grouped.select(*key, joined.alias(value))
