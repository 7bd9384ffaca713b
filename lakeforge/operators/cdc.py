"""Change data capture into slowly changing dimensions (SCD type 1 and 2).

A change feed row carries a business key, a payload, an operation and a
sequence value.  The rules, shared by batch and streaming use:

* a change needs a non-NULL key, operation and sequence;
* exact repeated rows count once;
* one operation value marks deletes; any other operation is an upsert;
* among changes of one key with equal sequence, a delete wins, otherwise the
  greatest payload (binary order, NULL lowest) - so the result never depends
  on arrival order;
* SCD 1 keeps the latest change per key unless it is a delete;
* SCD 2 keeps one version per upsert, valid from its sequence up to the next
  change of the key (half-open), the newest one open (NULL end).

Every step is either a grouped aggregate of ``max(struct(...))`` (combined
map-side, so a hot key is pre-reduced before the shuffle) or a neighbour
computation (``operators.sequence``) that splits the rows of a crowded key by
time, never a window holding all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.operators.sequence import (CROWDED_ROWS, with_crowded_apart, with_neighbours,
                                          with_running_count)

SEQ = "_seq"
DELETE = "_is_delete"


@dataclass(frozen=True)
class ChangeSpec:
    key: str
    payload: tuple[str, ...]
    operation: str = "operation"
    delete_value: str = "DELETE"
    sequence: str = "operation_date"
    sequence_format: str | None = "MM-dd-yyyy HH:mm:ss"


def parse_sequence(col: Column, fmt: str | None) -> Column:
    """Text in ``fmt`` read as a UTC wall-clock time; anything else is NULL."""
    if fmt is None:
        return col.cast("timestamp")
    return F.try_to_timestamp(F.concat(col, F.lit(" +00:00")), F.lit(fmt + " XXX"))


def accepted_changes(feed: DataFrame, spec: ChangeSpec) -> DataFrame:
    """One row per (key, sequence): key, payload, ``_seq`` and ``_is_delete``.

    Rejects rows with a NULL key, operation or unparseable sequence, collapses
    exact repeats, and resolves equal sequences (delete first, then the
    greatest payload).  A grouped ``max`` of a struct: partial aggregation
    pre-reduces repeated changes of a hot key on the map side.
    """
    seq = parse_sequence(F.col(spec.sequence), spec.sequence_format)
    rows = (feed.where(F.col(spec.key).isNotNull() & F.col(spec.operation).isNotNull())
                .withColumn(SEQ, seq)
                .where(F.col(SEQ).isNotNull())
                .withColumn(DELETE, F.col(spec.operation) == F.lit(spec.delete_value)))
    return resolve_changes(rows, spec)


def resolve_changes(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """One change per (key, ``_seq``): a delete wins, else the greatest payload."""
    best = F.max(F.struct(F.col(DELETE), *[F.col(c) for c in spec.payload])).alias("_w")
    return (changes.groupBy(spec.key, SEQ).agg(best)
                   .select(spec.key, SEQ, F.col("_w")[DELETE].alias(DELETE),
                           *[F.col("_w")[c].alias(c) for c in spec.payload]))


def scd1(changes: DataFrame, spec: ChangeSpec, keep_deletes: bool = False) -> DataFrame:
    """Current rows: the latest accepted change per key, deletes removed.

    ``keep_deletes`` keeps winning deletes as rows flagged ``_is_delete``, for
    stores that must overwrite a key's previous row with a tombstone.
    """
    latest = F.max(F.struct(F.col(SEQ), F.col(DELETE), *[F.col(c) for c in spec.payload]))
    out = changes.groupBy(spec.key).agg(latest.alias("_w")).select(
        spec.key, *[F.col("_w")[c].alias(c) for c in spec.payload],
        F.col("_w")[DELETE].alias(DELETE))
    return out if keep_deletes else out.where(~F.col(DELETE)).drop(DELETE)


def scd2(changes: DataFrame, spec: ChangeSpec, bucket_seconds: int | None = None,
         crowded_rows: int = CROWDED_ROWS) -> DataFrame:
    """One version per upsert: payload, ``valid_from`` and ``valid_to``.

    ``valid_to`` is the sequence of the key's next change (upsert or delete),
    NULL for the newest.  Deletes close a version and open none.  Keys with
    over ``crowded_rows`` changes are split by time, with ``bucket_seconds`` all.
    """
    if bucket_seconds is not None:
        return _versions(changes, spec, bucket_seconds)
    return with_crowded_apart(changes, spec.key, lambda rows, width: _versions(rows, spec, width), crowded_rows)


def _versions(changes: DataFrame, spec: ChangeSpec, bucket_seconds: int | None) -> DataFrame:
    linked = with_neighbours(changes, spec.key, SEQ, [], bucket_seconds)
    return (linked.where(~F.col(DELETE))
                  .select(spec.key, *spec.payload,
                          F.col(SEQ).alias("valid_from"),
                          F.col("_next")[SEQ].alias("valid_to")))


def scd2_tracked(changes: DataFrame, spec: ChangeSpec, tracked: Sequence[str],
                 bucket_seconds: int | None = None, crowded_rows: int = CROWDED_ROWS) -> DataFrame:
    """SCD 2 where only changes to ``tracked`` columns open a version.

    An upsert opens a version when it is the key's first change, follows a
    delete, or differs (NULL-safe) from the previous change in a tracked
    column; otherwise it updates the open version's other columns in place.
    A version runs from its opening change to the change after its last
    member (the next opening upsert or a delete).  Keys with over
    ``crowded_rows`` changes are split by time, with ``bucket_seconds`` all.
    """
    if bucket_seconds is not None:
        return _tracked_versions(changes, spec, tracked, bucket_seconds)
    return with_crowded_apart(
        changes, spec.key, lambda rows, width: _tracked_versions(rows, spec, tracked, width), crowded_rows)


def _tracked_versions(changes: DataFrame, spec: ChangeSpec, tracked: Sequence[str],
                      bucket_seconds: int | None) -> DataFrame:
    linked = with_neighbours(changes, spec.key, SEQ, [DELETE, *tracked], bucket_seconds)
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col("_prev")[c])
    opens = (~F.col(DELETE)) & (F.col("_prev").isNull() | F.col("_prev")[DELETE] | ~same)
    numbered = with_running_count(linked, spec.key, SEQ, opens, "_version", bucket_seconds)
    members = numbered.where(~F.col(DELETE))
    untracked = [c for c in spec.payload if c not in tracked]
    last = F.max(F.struct(F.col(SEQ), F.col("_next")[SEQ].alias("_next_seq"),
                          *[F.col(c) for c in untracked]))
    first = F.min(F.struct(F.col(SEQ), *[F.col(c) for c in tracked]))
    versions = members.groupBy(spec.key, "_version").agg(last.alias("_l"), first.alias("_f"))
    cols = {c: F.col("_f")[c] for c in tracked}
    cols.update({c: F.col("_l")[c] for c in untracked})
    return versions.select(spec.key, *[cols[c].alias(c) for c in spec.payload],
                           F.col("_f")[SEQ].alias("valid_from"),
                           F.col("_l")["_next_seq"].alias("valid_to"))
