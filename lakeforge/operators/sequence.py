"""Per-key neighbours and running counts without one task for a crowded key.

A window ``PARTITION BY key ORDER BY seq`` sends every row of a key to one
task; a key holding a third of all rows would then run on a single core.
``with_crowded_apart`` finds such keys.  Their rows are split by (key, time
bucket): neighbours and running counts are computed inside each bucket, and
the gaps between buckets are closed with a small per-(key, bucket) summary,
whose rows per key are bounded by the time span divided by the bucket width
rather than by the key's row count.  All other keys take the plain window,
which shuffles their rows once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600
KEY_GROUPS = 1 << 16
CROWDED_ROWS = 100_000


def with_crowded_apart(df: DataFrame, key: str, step: Callable[[DataFrame, int | None], DataFrame],
                       crowded_rows: int = CROWDED_ROWS) -> DataFrame:
    """``step(rows, bucket_seconds)`` of all rows, where only crowded keys get time buckets.

    Keys are counted in groups by their hash, so the list of groups with more
    than ``crowded_rows`` rows stays short; it decides how rows are spread
    over tasks, never the result.
    """
    group = F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS))
    counts = df.groupBy(group.alias("_group")).count().where(F.col("count") > crowded_rows)
    crowded = [r["_group"] for r in counts.collect()]
    if not crowded:
        return step(df, None)
    return step(df.where(~group.isin(crowded)), None).unionByName(
        step(df.where(group.isin(crowded)), DEFAULT_BUCKET_SECONDS))


def time_bucket(seq: str, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(seq)) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def with_neighbours(df: DataFrame, key: str, seq: str, cols: Sequence[str],
                    bucket_seconds: int | None = DEFAULT_BUCKET_SECONDS,
                    prev_name: str = "_prev", next_name: str = "_next") -> DataFrame:
    """Adds structs ``(seq, *cols)`` of the previous and next row of the same key.

    ``seq`` must be a timestamp unique within a key.  The first row of a key
    has a NULL previous struct and the last a NULL next struct.  Without
    ``bucket_seconds`` a key's rows stay together.
    """
    fields = [seq, *cols]
    packed = F.struct(*[F.col(c) for c in fields])
    if bucket_seconds is None:
        whole = Window.partitionBy(key).orderBy(seq)
        return df.withColumns({prev_name: F.lag(packed).over(whole), next_name: F.lead(packed).over(whole)})
    b = df.withColumn("_bucket", time_bucket(seq, bucket_seconds))
    inner = Window.partitionBy(key, "_bucket").orderBy(seq)
    b = (b.withColumn("_prev_in", F.lag(packed).over(inner))
          .withColumn("_next_in", F.lead(packed).over(inner)))
    edges = b.groupBy(key, "_bucket").agg(F.min(packed).alias("_first"),
                                          F.max(packed).alias("_last"))
    across = Window.partitionBy(key).orderBy("_bucket")
    edges = edges.select(key, "_bucket",
                         F.lag("_last").over(across).alias("_prev_b"),
                         F.lead("_first").over(across).alias("_next_b"))
    return (b.join(edges, [key, "_bucket"])
             .withColumn(prev_name, F.coalesce("_prev_in", "_prev_b"))
             .withColumn(next_name, F.coalesce("_next_in", "_next_b"))
             .drop("_prev_in", "_next_in", "_prev_b", "_next_b", "_bucket"))


def with_running_count(df: DataFrame, key: str, seq: str, flag: Column | str,
                       name: str, bucket_seconds: int | None = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Adds the number of rows of the same key up to and including this one
    (in ``seq`` order) where ``flag`` is true.  Without ``bucket_seconds`` a
    key's rows stay together."""
    f = F.col(flag) if isinstance(flag, str) else flag
    if bucket_seconds is None:
        so_far = Window.partitionBy(key).orderBy(seq).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn(name, F.sum(f.cast("int")).over(so_far))
    b = df.withColumn("_bucket", time_bucket(seq, bucket_seconds)).withColumn(
        "_flag", f.cast("int"))
    inner = Window.partitionBy(key, "_bucket").orderBy(seq).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn("_run_in", F.sum("_flag").over(inner))
    totals = b.groupBy(key, "_bucket").agg(F.sum("_flag").alias("_tot"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    totals = totals.select(key, "_bucket",
                           F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_offset"))
    return (b.join(totals, [key, "_bucket"])
             .withColumn(name, (F.col("_offset") + F.col("_run_in")).cast("long"))
             .drop("_bucket", "_flag", "_run_in", "_offset"))
