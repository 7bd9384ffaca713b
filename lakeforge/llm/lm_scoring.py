"""Scoring documents by the difference of two language models.

A target model learns from chosen documents, a background model from all of them.
Both are trigram models over characters with one vocabulary and the same smoothing, so their losses compare.
A document's score is the mean over its characters of the target's loss less the
background's: below zero, it reads more like the chosen documents than the corpus does.

All n-gram counts are Spark aggregations over every document.  The models meet the texts as
one table of loss differences per trigram, in slices of at most about ``SLICE`` rows; a sum over trigrams
is the sum over slices, so models of any size give the same scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.language_id import merged
from lakeforge.sources.tables import written

SLICE = 4_000_000
PIECE = 1 << 20
START = 1
LETTER = (1 << 21) - 1


def trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct character trigrams of a lower-cased text, 21 bits a character, and their counts.

    The first two characters follow START marks.
    """
    parts, before = [], chr(START) * 2
    text = (text or "").lower()
    for at in range(0, len(text), PIECE):
        piece = before + text[at:at + PIECE]
        codes = np.frombuffer(piece.encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        parts.append(np.unique((codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:], return_counts=True))
        before = piece[-2:]
    return merged(parts)


def trigram_counts(docs: DataFrame) -> DataFrame:
    """``(gram, target, background)`` over all rows of ``docs(text, chosen)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[bool, list] = {True: [], False: []}
        for batch in batches:
            for text, chosen in zip(batch.column(0), batch.column(1).to_pylist()):
                totals[chosen].append(trigrams(text.as_py()))
                if len(totals[chosen]) == 256:
                    totals[chosen] = [merged(totals[chosen])]
        for chosen, parts in totals.items():
            grams, counts = merged(parts)
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts * chosen), pa.array(counts)],
                                             ["gram", "target", "background"])

    return (docs.select("text", "chosen").mapInArrow(run, "gram long, target long, background long")
            .groupBy("gram").agg(F.sum("target").alias("target"), F.sum("background").alias("background")))


def loss_differences(counts: DataFrame, weight: float) -> DataFrame:
    """``(gram, difference)``: the target's loss on each trigram's last character less the background's.

    A model's probability mixes what followed the last two characters, the last one and none, each
    shorter context weighing ``weight`` observations; every character of the vocabulary starts with one.
    """
    models = ("target", "background")
    a_b, b, c = F.shiftright("gram", 21), F.shiftright("gram", 21).bitwiseAND(LETTER), F.col("gram").bitwiseAND(LETTER)
    seen = counts.select("gram", *models, a_b.alias("a_b"), b.alias("b"), c.alias("c"))

    def totals(suffix: str, *keys: str) -> DataFrame:
        return seen.groupBy(*keys).agg(*[F.sum(m).alias(m + suffix) for m in models])

    size = seen.agg(F.countDistinct("c").alias("vocabulary"), *[F.sum(m).alias(f"{m}_all") for m in models])
    joined = (seen.join(totals("_a_b", "a_b"), "a_b").join(totals("_b_c", "b", "c"), ["b", "c"])
              .join(totals("_b", "b"), "b").join(totals("_c", "c"), "c").join(F.broadcast(size)))  # size is one row

    def loss(m: str) -> Column:
        one = (F.col(f"{m}_c") + 1) / (F.col(f"{m}_all") + F.col("vocabulary"))
        two = (F.col(f"{m}_b_c") + weight * one) / (F.col(f"{m}_b") + weight)
        return -F.log((F.col(m) + weight * two) / (F.col(f"{m}_a_b") + weight))

    return joined.select("gram", (loss("target") - loss("background")).alias("difference"))


def summed(model: DataFrame) -> Column:
    """Of a text: the sum of the differences of its trigrams that a slice of the model holds."""
    rows = model.toArrow().sort_by("gram")
    shared = model.sparkSession.sparkContext.broadcast((rows["gram"].to_numpy(), rows["difference"].to_numpy()))

    @F.arrow_udf("double")
    def column(texts: pa.Array) -> pa.Array:
        known, difference = shared.value
        sums = []
        for text in texts:
            grams, counts = trigrams(text.as_py())
            at = np.minimum(np.searchsorted(known, grams), len(known) - 1) if len(known) else grams[:0]
            held = known[at] == grams[:len(at)]
            sums.append(float((difference[at][held] * counts[:len(at)][held]).sum()))
        return pa.array(sums, pa.float64())

    return column("text")


def cross_entropy_difference(docs: DataFrame, chosen_ids: DataFrame, weight: float = 5.0) -> DataFrame:
    """``(doc_id, n_chars, score)`` for every row of ``docs(doc_id, text)``.

    ``chosen_ids(doc_id)`` names the target documents; ids that are null, repeated or unknown add
    nothing.  A null or empty text has no characters and a null score.
    """
    # chosen documents grow with the corpus, so this join is by shuffle from the start
    chosen = chosen_ids.select(F.col("doc_id").alias("chosen_id")).dropna().distinct().hint("merge")
    flagged = (docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("chosen_id"), "left")
               .select("text", F.col("chosen_id").isNotNull().alias("chosen")))
    model = written(loss_differences(written(trigram_counts(flagged), "trigram-counts"), weight), "loss-differences")
    slices = max(1, -(-model.count() // SLICE))
    key = F.sha1("text").alias("text_key")
    scored = None
    for i in range(slices):
        part = model.where(F.pmod(F.xxhash64("gram"), F.lit(slices)) == i)
        of_slice = written(docs.select(key, summed(part).alias("sum")).dropDuplicates(["text_key"]), "text-scores")
        scored = of_slice if scored is None else scored.unionByName(of_slice)
    scored = scored.groupBy("text_key").agg(F.sum("sum").alias("sum"))
    n_chars = F.coalesce(F.length(F.lower("text")), F.lit(0)).cast("long")
    return (docs.select("doc_id", key, n_chars.alias("n_chars")).join(scored, "text_key", "left")
            .select("doc_id", "n_chars", F.when(F.col("n_chars") > 0, F.col("sum") / F.col("n_chars")).alias("score")))
