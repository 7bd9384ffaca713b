"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key`` (NULL equal to NULL): the greatest by ``order``.

    ``order`` lists columns compared in turn, descending, NULL lowest, text in
    binary order; listing every non-key column makes the choice total, so
    exact repeats collapse.  Written as ``max(struct(order...))`` per key, an
    aggregate Spark combines per partition before the shuffle, so a key
    holding a large share of the rows is reduced map-side instead of being
    sorted in one task.
    """
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_best")
    out = df.groupBy(*key).agg(best)
    return out.select(*key, *[F.col("_best")[c].alias(c) for c in order])
