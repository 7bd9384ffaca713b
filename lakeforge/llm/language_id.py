"""Language identification by rank-order profiles of letter n-grams.

Every language has a profile: its most frequent n-grams of one to three letters, word
ends included, by falling frequency.  A document's own most frequent n-grams
are ranked alike and compared with each profile by their out-of-place distance: how
many ranks each n-gram lies from its place in the profile, ``ranks`` for one that the profile lacks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANKS = 400
UNKNOWN = "und"
PIECE = 1 << 20
JOINED = 1 << 16
BREAK = 1


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point its lower-case letter's code point, or BREAK where it is no letter."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else BREAK for c in range(0x110000)])


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text as numbers, 21 bits a letter, and their counts.

    Anything between two words, and each end of the text, is one BREAK.  Very long texts are counted
    a million characters at a time.  Only n-grams of three are counted in the text: each begins with one of
    the pairs, and each pair with one of the letters.
    """
    parts, codes = [], np.array([BREAK])
    for at in range(0, len(text), PIECE):
        more = letters().take(np.frombuffer(text[at:at + PIECE].encode("utf-32-le"), dtype=np.uint32))
        last = at + PIECE >= len(text)
        codes = np.concatenate((codes[-2:], more, [BREAK] if last else codes[:0]))
        word = codes != BREAK
        word[1:] |= word[:-1]
        word[0] = True
        codes = codes[word]
        if last:
            codes = np.concatenate((codes, [BREAK]))  # the last pair begins an n-gram too, one that is left out below
        triples = (((codes[:-2] << 21) | codes[1:-1]) << 21) | codes[2:]
        triples.sort()
        first = firsts(triples)
        parts.append((triples[first], np.concatenate((first[1:], [len(triples)])) - first))
    triples, counts = merged(parts)
    pairs, pair_counts = beginnings(triples, counts)
    singles, single_counts = beginnings(pairs, pair_counts)
    letter, word = singles != BREAK, (triples >> 21) & ((1 << 21) - 1) != BREAK
    return (np.concatenate((singles[letter], pairs, triples[word])),
            np.concatenate((single_counts[letter], pair_counts, counts[word])))


def firsts(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct value of a sorted array begins."""
    return np.flatnonzero(np.concatenate((ordered[:1] == ordered[:1], ordered[1:] != ordered[:-1])))


def beginnings(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted n-grams without their last letters, and how often each of these occurs."""
    shorter = grams >> 21
    first = firsts(shorter)
    return shorter[first], np.add.reduceat(counts, first)


def joined(texts: Iterable[str]) -> Iterator[str]:
    """Texts put together line by line, which have the same n-grams as the single texts."""
    some, length = [], 0
    for text in texts:
        some.append(text)
        length += len(text)
        if length >= JOINED:
            yield "\n".join(some)
            some, length = [], 0
    if some:
        yield "\n".join(some)


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The counts of several texts, or pieces of one, as one."""
    if len(parts) == 1:
        return parts[0]
    grams, place = np.unique(np.concatenate([g for g, _ in parts] or [np.zeros(0, np.int64)]), return_inverse=True)
    counts = np.concatenate([n for _, n in parts] or [np.zeros(0, np.int64)])
    return grams, np.bincount(place, counts, len(grams)).astype(np.int64)


def language_profiles(labelled: DataFrame, ranks: int = RANKS) -> list[tuple[str, list[int]]]:
    """Each language of ``labelled(lang, text)`` with its most frequent n-grams, the first first.

    Every text of a language counts; rows with a null text or lang don't.  What comes to the driver is ``ranks`` numbers a language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, list] = defaultdict(list)
        for batch in batches:
            texts = defaultdict(list)
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                texts[lang].append(text)
            for lang, own in texts.items():
                for text in joined(t.as_py() for t in own):
                    totals[lang].append(ngrams(text))
                    if len(totals[lang]) == 16:
                        totals[lang] = [merged(totals[lang])]
        for lang, parts in totals.items():
            grams, counts = merged(parts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                                             ["lang", "gram", "count"])

    frequent = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    top = (labelled.select("lang", "text").dropna().mapInArrow(run, "lang string, gram long, count long")
           .groupBy("lang", "gram").agg(F.sum("count").alias("count"))
           .withColumn("rank", F.row_number().over(frequent)).where(F.col("rank") <= ranks)
           .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "gram"))).alias("top")))
    return sorted((r["lang"], [x["gram"] for x in r["top"]]) for r in top.collect())


def language_guess(profiles: list[tuple[str, list[int]]], ranks: int = RANKS):
    """A column function from text to ``struct(lang_pred, score)``.

    ``score`` is 1 for a document ranked exactly like its profile and 0 for one that shares
    no n-gram with any.  A null text, one without letters, or no profile at all gives ``und`` and 0.
    Equal distances go to the first language by name.
    """
    grams = np.unique(np.array([g for _, top in profiles for g in top], dtype=np.int64))
    places = np.full((len(profiles), len(grams) + 1), -1)
    for i, (_, top) in enumerate(profiles):
        places[i, np.searchsorted(grams, top)] = np.arange(len(top))

    def guess(text: str | None) -> tuple[str, float]:
        found, counts = ngrams(text or "")
        if not len(found) or not profiles:
            return UNKNOWN, 0.0
        own = found[np.argsort(-counts, kind="stable")[:ranks]]
        at = np.searchsorted(grams, own)
        at = np.where(grams[np.minimum(at, len(grams) - 1)] == own, at, len(grams))
        place = places.take(at, axis=1)
        apart = np.where(place < 0, ranks, np.abs(place - np.arange(len(own)))).sum(axis=1)
        best = int(apart.argmin())
        return profiles[best][0], 1 - float(apart[best]) / (ranks * len(own))

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def column(texts: pa.Array) -> pa.Array:
        langs, scores = zip(*(guess(t.as_py()) for t in texts)) if len(texts) else ((), ())
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang_pred", "score"])

    return column
