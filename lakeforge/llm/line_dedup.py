"""Line deduplication with a deletion-neighbourhood join.

A line repeats an earlier one if both have the same words, or if one word put in, left out or
replaced turns one into the other.  The second rule takes ``min_words`` words in the
shorter line, so that the edit stays small against the line.  The earliest line stays.

Two lines one edit apart become equal when the right word is deleted from one or both.  So a line emits a key
per word left out, and one for the whole line.  A key depends on each word and its place, so rearranged lines
share none.  Lines that share a key meet its earliest line, not each other, and the words of both are then compared.
Only lines with a chance emit keys: one edit leaves either the first or the second half of a line whole, so a
line whose halves are unique has no partner.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.sources.tables import written

WHOLE, ANY_PLACE = -1, -2


def _text_key() -> Column:
    """Tells rows with the same doc_id, or without one, apart."""
    return F.xxhash64("text").alias("text_key")


def _same_row(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_key"] == b["text_key"])


def _words(line: Column) -> Column:
    spaced = F.when(line.rlike(r"[\t\r\f\x0B]"), F.regexp_replace(line, r"[\t\r\f\x0B]", " ")).otherwise(line)
    return F.array_remove(F.split(spaced, " "), "")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _half(words: Column, n: Column) -> list[Column]:
    """Keys of the first and the second half of the shorter of two lines, ``n`` words long."""
    half = F.floor(n / 2).cast("int")
    return [F.xxhash64(F.slice(words, F.lit(1), half), n, F.lit(0)),
            F.xxhash64(F.slice(words, F.size(words) - (n - half) + 1, n - half), n, F.lit(1))]


def _lines(docs: DataFrame) -> DataFrame:
    return (docs.select("doc_id", _text_key(), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .select(F.struct("doc_id", "text_key", "line_no").alias("at"), _words(F.col("line")).alias("words")).where("size(words) > 0"))


def repeated_lines(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """``(doc_id, text_key, line_no)`` of every line of ``docs(doc_id, text)`` that repeats an earlier one.

    Earlier means a smaller doc_id, null first, or the same document and a smaller line number, from 0.
    Documents with the same doc_id, or without one, come in the order of ``text_key``, a hash of the text.
    Lines without words never repeat.  Rows with equal doc_id and text count as one.
    """
    words, n = F.col("words"), F.size("words")
    long_enough = [F.when(n >= min_words, half) for half in _half(words, n)] + [F.when(n > min_words, half) for half in _half(words, n - 1)]
    halves = [half.alias(f"half{i}") for i, half in enumerate(long_enough)]
    hashed = written(_lines(docs).select(
        "at", F.xxhash64("words").alias("h1"), F.xxhash64(F.lit(1), "words").alias("h2"), *halves), "line-hashes")
    first = written(hashed.groupBy("h1", "h2").agg(
        F.min("at").alias("first"), F.count("*").alias("copies"), *[F.min(f"half{i}").alias(f"half{i}") for i in range(4)]), "distinct-lines")
    copied = written(first.where("copies > 1").select("h1", "h2", "first"), "copied-lines")
    same = hashed.join(copied, ["h1", "h2"]).where("at > first").select("at")

    half = (first.where("half0 is not null")
            .select(F.col("first").alias("at"), F.explode(F.array_compact(F.array(*[f"half{i}" for i in range(4)]))).alias("half")))
    shared = written(half.groupBy("half").count().where("count > 1").select("half"), "shared-halves")
    wanted = written(half.join(shared, "half", "left_semi").select("at.*").distinct()
                     .groupBy("doc_id", "text_key").agg(F.collect_set("line_no").alias("wanted")), "wanted-lines")
    # what is wanted grows with the corpus, so whole texts meet it by shuffle from the start
    keyed, wanted = docs.select("doc_id", "text", _text_key()), wanted.hint("merge")
    picked = _let(F.split("text", "\n"), lambda lines: F.transform("wanted", lambda i: F.struct(i.alias("line_no"), F.get(lines, i).alias("line"))))
    near = (keyed.join(wanted, _same_row(keyed, wanted)).select(keyed["doc_id"], keyed["text_key"], F.explode(picked).alias("of"))
            .select(F.struct("doc_id", "text_key", "of.line_no").alias("at"), _words(F.col("of.line")).alias("words"))
            .dropDuplicates(["at"]))
    return same.unionByName(_near_repeats(near)).distinct().select("at.*")


def _xor(keys: Column) -> Column:
    return F.aggregate(keys, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def _running_xor(keys: Column) -> Column:
    """Up to and including each place; sums over blocks of about the root of the length keep long lines cheap."""
    width = F.ceil(F.sqrt(F.size(keys))).cast("int")
    heads = F.transform(F.sequence(F.lit(0), F.floor(F.size(keys) / width).cast("int")), lambda b: _xor(F.slice(keys, F.lit(1), b * width)))
    return _let(heads, lambda heads: F.transform(keys, lambda _, i: F.get(heads, F.floor(i / width).cast("int")).bitwiseXOR(
        _xor(F.slice(keys, i - i % width + 1, i % width + 1)))))


def _variant_keys(words: Column) -> Column:
    """``(place, key)`` for the whole line and for every word left out: the key of a list of words is a sum over word and place."""

    def of(hashes: Column) -> Column:
        # without word 0 all others move up; leaving out word i + 1 instead of i moves one word back and the other up
        without_first = F.transform(F.slice(hashes, F.lit(2), F.size(hashes)), lambda h, i: F.xxhash64(h, i))
        moves = F.transform(F.slice(hashes, F.lit(2), F.size(hashes)),
                            lambda h, i: F.xxhash64(F.get(hashes, i), i).bitwiseXOR(F.xxhash64(h, i)))
        left_out = _let(F.concat(F.array(_xor(without_first)), moves), _running_xor)
        whole = F.struct(F.lit(WHOLE).alias("place"), _xor(F.transform(hashes, lambda h, i: F.xxhash64(h, i))).alias("key"))
        return F.concat(F.array(whole), F.transform(left_out, lambda key, i: F.struct(i.alias("place"), key.alias("key"))))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), of)


def one_word_apart(a: Column, b: Column) -> Column:
    """True if one word put in, left out or replaced turns one list of words into the other."""
    apart = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int")

    def rest(of: Column, other: Column, at: Column) -> Column:
        return F.slice(of, at + F.when(F.size(of) >= F.size(other), 1).otherwise(0), F.size(of))

    return _let(apart, lambda at: (at > 0) & (rest(a, b, at) == rest(b, a, at)))


def _near_repeats(lines: DataFrame) -> DataFrame:
    """``at`` of the lines of ``lines(at, words)`` that are one word off an earlier one; no two have the same words."""
    # numbers in the order of the lines are cheaper to compare than their places
    lines = written(lines.orderBy("at").withColumn("line", F.monotonically_increasing_id()), "lines-with-partners")
    keys = written(lines.select("line", F.inline(_variant_keys(F.col("words")))), "line-variants")
    shared = written(keys.groupBy("key").agg(F.min("line").alias("first"), F.max("line").alias("last"))
                     .where("first < last").select("key"), "shared-variants")
    keys = keys.join(shared, "key")
    # replaced: the same place left out of two lines; put in or left out: a whole line equals a longer one without some word
    whole = F.col("place") == WHOLE
    earliest = (keys.select("key", "line", F.explode(F.when(whole, F.array("place")).otherwise(F.array("place", F.lit(ANY_PLACE)))).alias("met"))
                .groupBy("key", "met").agg(F.min("line").alias("earlier")))
    meets = keys.select("key", "line", F.explode(F.when(whole, F.array(F.lit(ANY_PLACE))).otherwise(F.array("place", F.lit(WHOLE)))).alias("met"))
    pairs = written(meets.join(earliest, ["key", "met"]).where("earlier < line").select("line", "earlier").distinct(), "line-pairs")
    earlier = lines.select(F.col("line").alias("earlier"), F.col("words").alias("earlier_words"))
    return (pairs.join(lines, "line").join(earlier, "earlier")
            .where(one_word_apart(F.col("words"), F.col("earlier_words"))).select("at"))


def _with_copies_marked(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, text_key, again)``: ``again`` is true for all but one of the rows with equal doc_id and text."""
    keyed = docs.select("doc_id", "text", _text_key())
    copied = written(keyed.groupBy("doc_id", "text_key").count().where("count > 1"), "copied-documents")
    marked = keyed.withColumn("again", F.lit(False))
    if copied.isEmpty():
        return marked
    # only copies are stored, so that their row numbers hold
    copies = written(keyed.join(copied, _same_row(keyed, copied)).select(keyed["*"], F.monotonically_increasing_id().alias("row")), "copies")
    first = written(copies.groupBy("doc_id", "text_key").agg(F.min("row").alias("first")), "first-copies")
    return (marked.join(copied, _same_row(marked, copied), "left_anti")
            .unionByName(copies.join(first, _same_row(copies, first)).select(
                copies["doc_id"], "text", copies["text_key"], (F.col("row") > F.col("first")).alias("again"))))


def without_repeated_lines(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """``(doc_id, text, n_lines, n_removed)`` for every row of ``docs``: its text without repeated lines.

    A null text stays null, with 0 lines.  Of rows with equal doc_id and text all but one lose every line with words.
    """
    removed = written(repeated_lines(docs, min_words).groupBy("doc_id", "text_key")
                      .agg(F.collect_set("line_no").alias("removed")), "repeated-lines")
    rows, removed = _with_copies_marked(docs), removed.hint("merge")
    lines = F.col("lines")
    every = F.sequence(F.lit(0), F.size("lines") - 1)
    with_words = F.filter(every, lambda i: F.size(_words(F.get(lines, i))) > 0)
    gone = F.coalesce(F.when(F.col("again"), with_words), "removed", F.array().cast("array<int>"))
    numbers = F.array_except(every, F.col("removed"))
    return (rows.join(removed, _same_row(rows, removed), "left")
            .select(rows["doc_id"], F.split("text", "\n").alias("lines"), "removed", "again")
            .select("doc_id", "lines", gone.alias("removed"))
            .select("doc_id", F.array_join(F.transform(numbers, lambda i: F.get(lines, i)), "\n").alias("text"),
                    F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"), F.size("removed").alias("n_removed")))
