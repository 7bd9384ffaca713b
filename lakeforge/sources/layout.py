"""Storage layout rewrites: clustering for data skipping, and compaction.

Both write a new copy at a new path and never touch the source files; the
rows are unchanged (a multiset-preserving rewrite).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.sources.tables import written

BITS = 8


def _quantiles(column: str, count: int) -> Column:
    """``count`` values that cut the rows into parts of equal size; a frequent value is among them several times."""
    ordered = F.sort_array(F.collect_list(column))
    return F.array_compact(F.transform(
        F.sequence(F.lit(1), F.lit(count)), lambda i: F.get(ordered, F.floor(i * F.size(ordered) / (count + 1)).cast("int"))))


def _rank(value: Column, bounds: Column, bits: int) -> Column:
    """The place of ``value`` among fewer than 2^bits ``bounds``, amid those that equal it; 0 for NULL."""
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(bits))])

    def passed(ends: Callable[[Column], Column]) -> Column:  # binary search
        return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(ends(F.get(bounds, at + step - 1)), step).otherwise(0))

    return F.shiftright(passed(lambda bound: bound < value) + passed(lambda bound: bound <= value), 1)


def interleave(cols: Sequence[str], bits: int = BITS):
    """Z-order value: the bits of each column code interleaved (built-in
    shift/and/or expressions, so it runs inside generated code)."""
    z = F.lit(0).cast("long")
    n = len(cols)
    for b in range(bits):
        for i, c in enumerate(cols):
            bit = F.shiftright(F.col(f"_z_{c}"), b).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, b * n + i))
    return z


def cluster_rewrite(df: DataFrame, path: str, columns: Sequence[str],
                    files: int | None = None, bits: int = BITS,
                    rows_per_file: int = 2_000_000, min_files: int = 8, sample_rows: int = 100_000) -> None:
    """Rewrites ``df`` at ``path`` clustered on ``columns`` (Z-order).

    Each column's values are ranked among its quantiles, taken from about ``sample_rows`` rows, so text with a
    long common beginning and skewed numbers spread as well as any other.  Rows are range-partitioned on the interleaved
    ranks (``files`` ranges, by default one per ``rows_per_file`` rows) and sorted within each file, so every file
    covers a narrow range of each clustering column and Parquet min/max statistics let filters on any of them skip files.
    Rows of equal ranks are dealt on by the columns' values, then by a hash of the row, so a frequent value
    fills as many files as it needs.
    """
    rows = df.count()
    if files is None:
        files = max(min_files, -(-rows // rows_per_file))
    sample = df.select(*columns) if rows <= sample_rows else df.select(*columns).sample(sample_rows / rows, seed=1)
    bounds = written(sample.agg(*[_quantiles(c, (1 << bits) - 1).alias(f"_bounds_{c}") for c in columns]), "cluster-bounds")
    coded = df.join(F.broadcast(bounds))  # one row
    for c in columns:
        coded = coded.withColumn(f"_z_{c}", _rank(F.col(c), F.col(f"_bounds_{c}"), bits))
    hashed = [c for c, dtype in df.dtypes if "map<" not in dtype and "variant" not in dtype]
    coded = coded.withColumn("_z", interleave(columns, bits)).withColumn("_row", F.xxhash64(*hashed)).select(*df.columns, "_z", "_row")
    (coded.repartitionByRange(files, "_z", *columns, "_row").sortWithinPartitions("_z", *columns)
          .drop("_z", "_row").write.mode("errorifexists").parquet(path))


def compact_rewrite(df: DataFrame, path: str, max_records_per_file: int = 1_000_000,
                    files: int | None = None) -> None:
    """Rewrites ``df`` at ``path`` as few files of bounded size.

    ``files`` (or adaptive coalescing behind the rebalance hint when not
    given) sets the file count; ``maxRecordsPerFile`` caps each file.
    """
    out = df.coalesce(files) if files else df.hint("rebalance")
    (out.write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file)
        .parquet(path))
