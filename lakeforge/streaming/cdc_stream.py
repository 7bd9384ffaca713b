"""SCD 1 and SCD 2 tables maintained from a change stream.

Each micro-batch (``foreachBatch``) stores its own accepted changes, one per key and sequence, as a run of its
own.  Every ``fan_in`` runs are merged into one, ``fan_in`` of those into a larger one, and so on, so a change is
rewritten once per size of run and a batch reads no more of the past than the runs it merges.  Both tables are read
from the few runs that are left: merging is a maximum per key and sequence, so a late or out-of-order change
closes and opens versions exactly as a batch run over all changes would.  No watermark is used: late changes must never be discarded.

Which runs are merged follows from the batch's number alone.  A replayed batch therefore writes the same
run again and changes nothing.  Runs that a later one has taken in stay in place and are not read any more.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.cdc import ChangeSpec, accepted_changes, resolve_changes, scd1, scd2
from lakeforge.streaming.ingest import run_available_now

MARKS = 16


@dataclass(frozen=True)
class ScdStore:
    """Where a change stream's runs, the number of finished batches and the stream's checkpoint lie.

    ``fan_in`` must stay the same for as long as the store is used.
    """

    root: str
    fan_in: int = 8

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def run(self, start: int, end: int) -> str:
        return f"{self.root}/changes/batches-{start}-{end}"


def live_runs(batches: int, fan_in: int) -> list[tuple[int, int]]:
    """``(start, end)`` of the runs that hold the first ``batches`` batches, the largest ones first."""
    runs, start = [], 0
    while start < batches:
        size = 1
        while start + size * fan_in <= batches:
            size *= fan_in
        runs.append((start, start + size))
        start += size
    return runs


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, spec: ChangeSpec, store: ScdStore) -> None:
    changes = accepted_changes(batch, spec)
    start, end = live_runs(batch_id + 1, store.fan_in)[-1]
    taken_in = [store.run(*run) for run in live_runs(batch_id, store.fan_in) if run[0] >= start]
    if taken_in:
        older = spark.read.schema(changes.schema).parquet(*taken_in)
        changes = resolve_changes(changes.unionByName(older), spec)
    changes.write.mode("overwrite").parquet(store.run(start, end))
    # marks are written in turn: while one is replaced, the one before it still tells a finished state
    (spark.createDataFrame([(end,)], "batches long").coalesce(1)
          .write.mode("overwrite").parquet(f"{store.root}/marks/mark={batch_id % MARKS}"))


def maintain_scd_tables(spark: SparkSession, feed_stream: DataFrame, spec: ChangeSpec, store: ScdStore) -> None:
    """Takes all pending changes of ``feed_stream`` into the store."""

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, batch_id, spec, store)

    run_available_now(feed_stream, store.root, store.checkpoint, batch_fn=batch_fn)


def stored_changes(spark: SparkSession, store: ScdStore, spec: ChangeSpec) -> DataFrame | None:
    """One change per key and sequence over all finished batches; None before the first one."""
    try:
        batches = spark.read.schema("batches long").parquet(f"{store.root}/marks").agg(F.max("batches")).first()[0]
    except AnalysisException:
        return None
    runs = [store.run(*run) for run in live_runs(batches, store.fan_in)]
    changes = spark.read.parquet(*runs)
    return changes if len(runs) == 1 else resolve_changes(changes, spec)


def read_scd1(spark: SparkSession, store: ScdStore, spec: ChangeSpec) -> DataFrame:
    return scd1(_changes(spark, store, spec), spec)


def read_scd2(spark: SparkSession, store: ScdStore, spec: ChangeSpec) -> DataFrame:
    return scd2(_changes(spark, store, spec), spec)


def _changes(spark: SparkSession, store: ScdStore, spec: ChangeSpec) -> DataFrame:
    changes = stored_changes(spark, store, spec)
    if changes is None:
        raise ValueError(f"no batch of changes has been stored in {store.root}")
    return changes
