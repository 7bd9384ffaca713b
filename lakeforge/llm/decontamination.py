"""Which documents repeat passages of benchmark items.

A passage is a window of ``window`` consecutive words of an item, or a shorter item
as a whole.  The search is a set join with a prefix filter: a document can only hold a
window whose rarest word it holds, so windows are filed under that word (the
prefix that full containment needs) and nothing else of a document is looked at.  The word's
place in the window fixes where the window would start, which must lie inside the document and
leave room for all its words; the words there are then compared one by one.
Rarity is counted over all documents.

The windows travel to the documents in slices of at most ``SLICE``, each within a
known size; a benchmark larger than a slice takes another pass over the documents per slice.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.sources.tables import written

SLICE = 50_000
#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
FOLD = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else 32 if c < 128 else c for c in range(256))
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
FOUND = "struct<hits:array<int>,items:array<string>>"


def words(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters of a UTF-8 text, A-Z in lower case."""
    return (text or b"").translate(FOLD).split()


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """``(words, items)``: every distinct window with the ids of its items; items without id give windows only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                item = words(text)
                found = [item[i:i + window] for i in range(max(1, len(item) - window + 1))] if item else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item_id] * len(found), pa.string()), pa.array(found, pa.list_(pa.binary()))],
                    ["item_id", "words"])

    return (items.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
            .mapInArrow(run, "item_id string, words array<binary>")
            .groupBy("words").agg(F.sort_array(F.collect_set("item_id")).alias("items")))


def word_counts(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often all documents hold each word of a bounded vocabulary."""
    wanted = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, known = Counter(), wanted.value.__contains__
        for batch in batches:
            for text in batch.column(0):
                counts.update(filter(known, words(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                         ["word", "count"])

    counts = docs.select(F.col("text").cast("binary")).mapInArrow(run, "word binary, count long")
    return {bytes(r["word"]): r["count"] for r in counts.groupBy("word").agg(F.sum("count").alias("count")).collect()}


def passages_in(docs: DataFrame, windows: list[tuple[list[bytes], list[str]]]) -> Column:
    """Of a text in binary form: the places of its words inside any window and the items found; null for none."""
    counts = word_counts(docs, {w for passage, _ in windows for w in passage})
    filed = defaultdict(list)
    for passage, items in windows:
        rarest = min(passage, key=lambda w: (counts.get(w, 0), w))
        filed[rarest].append((passage.index(rarest), passage, items))
    index = docs.sparkSession.sparkContext.broadcast(dict(filed))

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        filed, found = index.value, []
        for text in texts:
            doc = words(text.as_py())
            hits, items = set(), set()
            for i, word in enumerate(doc):
                if word in filed:
                    for at, passage, of in filed[word]:
                        start = i - at
                        if start >= 0 and doc[start:start + len(passage)] == passage:
                            hits.update(range(start, start + len(passage)))
                            items.update(of)
            found.append({"hits": sorted(hits), "items": sorted(items)} if hits else None)
        return pa.array(found, pa.struct([("hits", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))]))

    # Spark would search each text a second time, in a second Python process, for a filter on what is found
    return find.asNondeterministic()(F.col("text").cast("binary"))


def contaminated_texts(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """``(text_key, hits, items)``: one row per distinct text that holds a window of ``items(item_id, text)``.

    ``text_key`` is the text's SHA-1, ``hits`` the places of the words inside windows, ``items`` the
    ids of the items they belong to, sorted as strings.
    """
    windows = written(item_windows(items, window), "benchmark-windows")
    slices = max(1, -(-windows.count() * 5 // (SLICE * 4)))
    found = None
    for i in range(slices):
        part = [([bytes(w) for w in r["words"]], r["items"])
                for r in windows.where(F.pmod(F.xxhash64("words"), F.lit(slices)) == i).collect()]
        of_slice = written(docs.select(F.sha1("text").alias("text_key"), passages_in(docs, part).alias("found"))
                           .where("found is not null").dropDuplicates(["text_key"]), "benchmark-passages")
        found = of_slice if found is None else found.unionByName(of_slice)
    return (found.groupBy("text_key")
            .agg(F.array_distinct(F.flatten(F.collect_list("found.hits"))).alias("hits"),
                 F.sort_array(F.array_distinct(F.flatten(F.collect_list("found.items")))).alias("items")))


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, least_share: float = 0.05) -> DataFrame:
    """``(doc_id, n_words, hits, items, contaminated)`` for every row of ``docs(doc_id, text)``.

    A document is contaminated when words inside benchmark windows make up
    ``least_share`` of it or more, and there are any.  Null and empty texts and items have no words.
    """
    found = written(contaminated_texts(docs, items, window), "contaminated-texts")
    counted = docs.select("doc_id", F.sha1("text").alias("text_key"),
                          F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    return (counted.join(found, "text_key", "left")
            .select("doc_id", "n_words", F.coalesce("hits", F.array().cast("array<int>")).alias("hits"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"))
            .withColumn("contaminated", _over(F.size("hits"), least_share)))


def _over(n_hit: Column, least_share: float) -> Column:
    return (n_hit > 0) & (n_hit * round(1 / least_share) >= F.col("n_words"))


def decontaminated(docs: DataFrame, items: DataFrame, window: int = 13, least_share: float = 0.05) -> DataFrame:
    """The rows of ``docs``, all columns kept, that are not contaminated."""
    n_words = F.regexp_count("text", F.lit(WORD))
    found = contaminated_texts(docs, items, window).select("text_key", F.size("hits").alias("n_hit"))
    rejected = written(
        docs.select(F.sha1("text").alias("text_key"), n_words.alias("n_words")).dropDuplicates(["text_key"])
        .join(found, "text_key").where(_over(F.col("n_hit"), least_share)).select("text_key"), "rejected-texts")
    return docs.join(rejected, F.sha1(docs["text"]) == rejected["text_key"], "left_anti")
