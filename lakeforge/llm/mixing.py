"""Mixing sources to target weights by entropy balancing.

Every source gets a target number of words.  The mix closest to taking each document
once, in relative entropy, that meets the targets and takes nothing more than
``max_copies`` times has rates ``min(max_copies, exp(dual * size))``: one dual
variable per source tilts its documents by their size.  The duals solve a convex problem, one
equation per source, by Newton steps; a step is one aggregation of all sources at
once over their size counts.  Rates then become whole copies.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.sources.tables import written

WORD = r"[^\x20\x09-\x0D]+"
TOLERANCE = 1e-9
MAX_STEPS = 100


def document_sizes(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, size)``: the words between ASCII white space; 0 for a null text."""
    return docs.select("doc_id", "source", _size(F.col("text")).alias("size"))


def _size(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """``(source, source_no, source_size, target)``: one row per source.

    Sources in code point order, null last, take the weights in turn.  All
    targets add up to ``share`` of all words.  A target stops at ``max_copies``
    times its source's size and its excess goes to the others by weight.  The
    windows below order sources, never documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    # sources in the order in which they fill up: once one is not full, none after it is
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    level = ((share * F.sum("source_size").over(everything) - F.sum("most").over(filling) + F.col("most"))
             / (F.sum("weight").over(everything) - F.sum("weight").over(filling) + F.col("weight")))
    is_open = F.col("level") * F.col("weight") <= F.col("most")
    open_level = F.first(F.when(is_open, F.col("level")), ignorenulls=True).over(
        filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("source_no", F.row_number().over(by_name) - 1)
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                               (F.col("source_no") % len(weights) + 1).cast("int")))
            .withColumn("most", F.col("source_size") * float(max_copies))
            .withColumn("level", level)
            .select("source", "source_no", "source_size",
                    F.when(is_open, open_level * F.col("weight")).otherwise(F.col("most")).alias("target")))


def solve_duals(sizes: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """``(source_no, dual)``: the tilt with which each source's expected words equal its target.

    A source whose target is all it can give has an infinite dual.  Sources without words are left out.
    """
    counts = written(sizes.where("size > 0").groupBy("source_no", "size").count(), "size-counts")
    scale = counts.groupBy("source_no").agg((1 / F.max("size")).alias("unit"))
    full = F.col("target") >= F.col("source_size") * float(max_copies) * (1 - 1e-12)
    duals = written(
        targets.join(scale, "source_no")
        .select("source_no", "target", F.when(full, math.inf).otherwise(0.0).alias("dual"),
                F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high"), "unit", full.alias("done")), "duals")
    for _ in range(MAX_STEPS):
        moving = duals.where("not done")
        if moving.isEmpty():
            break
        tilted = F.col("dual") * F.col("size")
        free = tilted < math.log(max_copies)
        words = F.col("count") * F.col("size") * F.when(free, F.exp(tilted)).otherwise(float(max_copies))
        sums = (counts.join(moving, "source_no").groupBy("source_no")
                .agg(F.sum(words).alias("words"),
                     F.sum(F.when(free, words * F.col("size")).otherwise(0.0)).alias("slope")))
        off = F.log(F.col("words") / F.col("target"))
        dual, met = F.col("dual"), F.abs(off) < TOLERANCE
        low = F.when(off < 0, dual).otherwise(F.col("low"))
        high = F.when(off > 0, dual).otherwise(F.col("high"))
        newton = dual - off * F.col("words") / F.col("slope")
        leap = F.greatest(F.abs(dual), "unit")
        # where the Newton step is undefined or leaves the known bounds, halve them or leap ahead
        step = (F.when((F.col("slope") > 0) & (newton > low) & (newton < high), newton)
                .when(low == -math.inf, dual - leap).when(high == math.inf, dual + leap)
                .otherwise((low + high) / 2))
        duals = written(
            moving.join(sums, "source_no")
            .select("source_no", "target", F.when(met, dual).otherwise(step).alias("dual"),
                    low.alias("low"), high.alias("high"), "unit", met.alias("done"))
            .unionByName(duals.where("done")), "duals")
    else:
        raise RuntimeError(f"no weights found that meet the targets in {MAX_STEPS} steps")
    return duals.select("source_no", "dual")


def _chance(salt: int) -> Column:
    """A number in [0, 1) that only depends on the document's id."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(salt)), 11) / float(1 << 53)


def _copies(max_copies: int) -> Column:
    """The document's tilted rate, rounded up or down by chance in proportion."""
    rate = F.when(F.col("size") == 0, 1.0).otherwise(
        F.exp(F.least(F.col("dual") * F.col("size"), F.lit(math.log(max_copies)))))
    rate = F.when(F.col("dual") * F.col("size") >= math.log(max_copies), float(max_copies)).otherwise(rate)
    return (F.floor(rate) + (_chance(1) < rate - F.floor(rate)).cast("long")).cast("long")


def mixing_plan(sizes: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """One row per source with its target, its dual and how to make good what rounding leaves.

    Rounding leaves a source a few words off.  Its smallest documents take one copy
    more, or one fewer: all below ``last_size``, and of that size those whose
    chance is at most ``last_turn``.
    """
    targets = written(source_targets(sizes, weights, share, max_copies), "source-targets")
    numbered = (sizes.join(targets.select(F.col("source").alias("named"), "source_no"),
                           F.col("source").eqNullSafe(F.col("named"))).select("doc_id", "size", "source_no"))
    duals = targets.join(solve_duals(numbered, targets, max_copies), "source_no", "left").fillna(0.0, "dual")
    first = numbered.join(duals, "source_no").where("size > 0").withColumn("copies", _copies(max_copies))
    short = written(first.groupBy("source_no", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"))
                    .select("source_no", (F.col("target") - F.col("taken")).alias("short")), "rounding-gaps")
    able = (first.join(short, "source_no")
            .where(F.when(F.col("short") > 0, F.col("copies") < max_copies).otherwise(F.col("copies") > 0))
            .select("source_no", "size", F.abs("short").alias("gap"), _chance(2).alias("turn")))
    rising = Window.partitionBy("source_no").orderBy("size")
    last_size = written(
        able.groupBy("source_no", "size", "gap").agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(rising) - F.col("words"))
        .where("before <= gap and before + words > gap")
        .select("source_no", F.col("size").alias("last_size"),
                F.round((F.col("gap") - F.col("before")) / F.col("size")).alias("wanted")), "last-sizes")
    last_turn = (able.join(last_size.withColumnRenamed("last_size", "size"), ["source_no", "size"])
                 .withColumn("nth", F.row_number().over(Window.partitionBy("source_no").orderBy("turn")))
                 .where("nth <= wanted").groupBy("source_no").agg(F.max("turn").alias("last_turn")))
    return written(duals.join(short, "source_no", "left").join(last_size, "source_no", "left")
                   .join(last_turn, "source_no", "left")
                   .select(F.col("source").alias("named"), "source_size", "target", "dual", "short",
                           F.coalesce("last_size", F.lit((1 << 62))).alias("last_size"),
                           F.coalesce("last_turn", F.lit(-1.0)).alias("last_turn")), "mixing-plan")


def planned_copies(sizes: DataFrame, plan: DataFrame, max_copies: int) -> DataFrame:
    """``sizes`` with ``source_size, target`` of each row's source and the ``copies`` that the mix takes."""
    copies = _copies(max_copies)
    small = (F.col("size") > 0) & ((F.col("size") < F.col("last_size")) | (
        (F.col("size") == F.col("last_size")) & (_chance(2) <= F.col("last_turn"))))
    change = (F.when(small & (F.col("short") > 0) & (copies < max_copies), 1)
              .when(small & (F.col("short") < 0) & (copies > 0), -1).otherwise(0))
    return (sizes.join(plan, F.col("source").eqNullSafe(F.col("named")))
            .select(*sizes.columns, "source_size", "target", (copies + change).alias("copies")))


def mix_sizes(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
              max_copies: int = 2) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies)`` for every row of ``docs(doc_id, text, source)``.

    ``copies``, 0 to ``max_copies``, says how often the mix takes the document.
    Reruns agree, and rows with equal doc_id and size fare alike.  A null source is
    a source of its own; a document without words keeps one copy and takes no words.
    """
    sizes = written(document_sizes(docs), "document-sizes")
    return planned_copies(sizes, mixing_plan(sizes, weights, share, max_copies), max_copies)


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                    max_copies: int = 2) -> DataFrame:
    """The mix itself: every row of ``docs``, all columns kept, as often as it is taken."""
    sizes = written(document_sizes(docs), "document-sizes")
    plan = mixing_plan(sizes, weights, share, max_copies)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "source",
                       _size(F.col("text")).alias("size"))
    return (planned_copies(rows, plan, max_copies)
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*"))
