"""Joins: code lookups, validity-interval matches, scalar lookups, positional pairing.

No join forces a broadcast of a table: Spark decides by its size in bytes, at run time where that is known late.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.sources.tables import written


def lookup_join(facts: DataFrame, lookup: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a fact table to a code table; Spark broadcasts the code table if its bytes allow it."""
    return facts.join(lookup, on, how)


def unique_lookup(facts: DataFrame, lookup: DataFrame, fact_key: Column,
                  lookup_key: str, value_cols: Sequence[str],
                  what: str = "lookup") -> DataFrame:
    """Left join that behaves like a correlated scalar subquery.

    Every fact row is kept; no match (or a NULL key) gives NULL values, and a
    key matched by several lookup rows fails the job, as a scalar subquery
    returning more than one row does.  The lookup is first reduced to one row
    per key with a match count (a partial aggregation), so the join never
    multiplies fact rows.  ``value_cols`` must not clash with fact columns.
    """
    counted = (lookup.where(F.col(lookup_key).isNotNull())
               .groupBy(F.col(lookup_key).alias("_lookup_key"))
               .agg(F.count(F.lit(1)).alias("_matches"),
                    *[F.first(c).alias(c) for c in value_cols]))
    joined = facts.join(counted, fact_key == counted["_lookup_key"], "left")
    message = F.concat(F.lit(f"{what}: several rows match key "),
                       F.col("_lookup_key").cast("string"))
    for c in value_cols:
        joined = joined.withColumn(
            c, F.when(F.col("_matches") > 1, F.raise_error(message)).otherwise(F.col(c)))
    return joined.drop("_lookup_key", "_matches")


def validity_join(facts: DataFrame, history: DataFrame, fact_key: str,
                  hist_key: str, at: Column | str, valid_from: str,
                  valid_to: str, open_end: str = "2099-12-31 00:00:00",
                  half_open: bool = False) -> DataFrame:
    """Match each fact to every history version valid at time ``at``.

    Equi-join on the key with a range residual.  Both ends are inclusive by
    default (a time on a shared boundary matches two versions); ``half_open``
    gives ``[from, to)``.  A NULL end means open and is read as ``open_end``.
    """
    at_col = F.col(at) if isinstance(at, str) else at
    end = F.coalesce(history[valid_to], F.lit(open_end).cast("timestamp_ntz"))
    upper = at_col < end if half_open else at_col <= end
    cond = ((facts[fact_key] == history[hist_key])
            & (at_col >= history[valid_from]) & upper)
    return facts.join(history, cond, "inner")


def dense_index(df: DataFrame, order: Sequence[Column | str],
                name: str = "row_index", buckets: int | None = None) -> DataFrame:
    """Number rows 0..n-1 in a total order without a single-partition window.

    Rows are range-partitioned on the order, numbered within each partition,
    and shifted by the row count of all earlier partitions.  Only the
    per-partition counts (one row per partition) are combined globally.
    Without ``buckets`` there are up to as many ranges as the session has shuffle partitions.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # stored once: ranges computed a second time may have other bounds, which the offsets would not fit
    ranged = written(df.repartitionByRange(*([buckets] if buckets else []), *cols).withColumn(
        "_part", F.spark_partition_id()), "index-ranges")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*cols)) - 1)
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_offset"))


def positional_join(left: DataFrame, right: DataFrame,
                    left_order: Sequence[str], right_order: Sequence[str],
                    buckets: int | None = None) -> DataFrame:
    """Pair the n-th row of ``left`` with the n-th row of ``right``.

    Both sides get a dense index over an explicit total order, so the pairing
    does not depend on partitioning; rows beyond the shorter side are dropped.
    """
    li = dense_index(left, left_order, "_pos", buckets)
    ri = dense_index(right, right_order, "_pos", buckets)
    return li.join(ri, "_pos").drop("_pos")


def join_using(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``SELECT left.* FROM left JOIN right USING (keys)``: left columns only;
    a key repeated on the right repeats the left row."""
    return left.join(right.select(*keys), list(keys), "inner").select(*left.columns)


def _same_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], match_nulls: bool) -> Column:
    cond = F.lit(True)
    for k in keys:
        doomed = right[f"_del_{k}"]
        cond = cond & (left[k].eqNullSafe(doomed) if match_nulls else left[k] == doomed)
    return cond


def delete_by_keys(df: DataFrame, doomed: DataFrame, keys: Sequence[str], match_nulls: bool = True) -> DataFrame:
    """Rows of ``df`` whose key is not among ``doomed``'s keys (NULL equal to
    NULL): the survivors of ``DELETE ... WHERE key IN (subquery)``.

    Without ``match_nulls`` rows with a NULL key stay.  Where ``doomed`` has no NULLs that gives the same rows,
    and a ``df`` already partitioned by the keys is not shuffled again, as it is for a null-safe comparison.
    """
    right = doomed.select(*[F.col(k).alias(f"_del_{k}") for k in keys]).distinct()
    return df.join(right, _same_keys(df, right, keys, match_nulls), "left_anti")


def deleted_by_keys(df: DataFrame, doomed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows such a delete removes (a null-safe semi join)."""
    right = doomed.select(*[F.col(k).alias(f"_del_{k}") for k in keys]).distinct()
    return df.join(right, _same_keys(df, right, keys, match_nulls=True), "left_semi")
