"""Near-duplicate documents by 64-bit SimHash fingerprints, searched with BK-trees.

A fingerprint sums up a text's word shingles: bit i is set when it is set in
more than half of the shingles' XXH64 hashes.  Texts whose fingerprints differ
in at most ``max_bits`` bits are linked.

Search: fingerprints within ``max_bits`` bits agree on at least one of
``max_bits + 1`` bit bands, so each distinct fingerprint is dealt to one shard
per band and looks for neighbours there only.  A shard's fingerprints form a
BK-tree: a node's children are keyed by their Hamming distance to it, and a query at
distance d follows only the edges d - max_bits to d + max_bits.  A tree is sent
to the tasks that hold its queries in blocks of at most ``BLOCK`` fingerprints,
so a crowded shard is many bounded searches, not one large task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.components import component_labels, connected_components
from lakeforge.sources.tables import written

BLOCK = 512
FRONTIER = 1 << 20


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of one UTF-8 text; 0 when it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[shingle_words - 1:] if len(words) >= shingle_words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[s:e], 42) for s, e in zip(starts.tolist(), last.tolist())], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """The fingerprint of every text as a signed 64-bit number ``code``, after the other columns of ``docs``."""
    keys = docs.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *others, texts = batch.columns
            codes = [fingerprint(t.as_py(), shingle_words) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [*others, pa.array(np.array(codes, dtype=np.uint64).view(np.int64))], [*batch.schema.names[:-1], "code"])

    return (docs.select(*keys.columns, F.col("text").cast("binary").alias("text"))
            .mapInArrow(run, keys.withColumn("code", F.lit(0).cast("long")).schema))


class Forest:
    """BK-trees over many shards at once: one tree per distinct value of ``shard``."""

    def __init__(self, shard: np.ndarray, codes: np.ndarray):
        self.codes = codes
        order = np.argsort(shard, kind="stable")
        self.shards, first = np.unique(shard[order], return_index=True)
        self.roots = order[first]
        group = shard[order]
        edges, children = [], []
        while len(order):
            # the first of each group becomes its node; the rest go on by their distance to it
            heads, place = np.unique(group, return_index=True)
            node = order[place][np.searchsorted(heads, group)]
            rest = np.ones(len(order), dtype=bool)
            rest[place] = False
            order, node = order[rest], node[rest]
            key = node * 128 + np.bitwise_count(codes[order] ^ codes[node])
            by_key = np.argsort(key, kind="stable")
            order, group = order[by_key], key[by_key]
            edge, place = np.unique(group, return_index=True)
            edges.append(edge)
            children.append(order[place])
        edges, children = np.concatenate(edges), np.concatenate(children)
        by_edge = np.argsort(edges)
        self.edges, self.children = edges[by_edge], children[by_edge]

    def within(self, shard: np.ndarray, codes: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, tree item) at most ``radius`` bits apart; each query searches its shard's tree."""
        stack = [(np.arange(len(codes)), self.roots[np.searchsorted(self.shards, shard)])]
        while stack:
            query, node = stack.pop()
            if len(query) > FRONTIER:
                stack += [(query[:FRONTIER], node[:FRONTIER]), (query[FRONTIER:], node[FRONTIER:])]
                continue
            apart = np.bitwise_count(codes[query] ^ self.codes[node]).astype(np.int64)
            hit = apart <= radius
            yield query[hit], node[hit]
            low = np.searchsorted(self.edges, node * 128 + np.maximum(apart - radius, 0))
            count = np.searchsorted(self.edges, node * 128 + np.minimum(apart + radius, 127), "right") - low
            if total := int(count.sum()):
                step = np.arange(total) - np.repeat(np.cumsum(count) - count, count)
                stack.append((np.repeat(query, count), self.children[np.repeat(low, count) + step]))


def shard_links(max_bits: int):
    """Links in each row's pair of blocks, cut down to one per fingerprint and component of the batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees, queries = batch.column("tree"), batch.column("queries")
            of_tree = np.repeat(np.arange(len(trees)), np.diff(trees.offsets.to_numpy()))
            of_query = np.repeat(np.arange(len(queries)), np.diff(queries.offsets.to_numpy()))
            tree, query = (x.flatten().to_numpy(zero_copy_only=False) for x in (trees, queries))
            nodes, place = np.unique(np.concatenate([tree, query]), return_inverse=True)
            left, right = [], []
            forest = Forest(of_tree, tree.view(np.uint64))
            for q, t in forest.within(of_query, query.view(np.uint64), max_bits):
                left.append(place[len(tree) + q])
                right.append(place[t])
            labels = component_labels(len(nodes), np.concatenate(left), np.concatenate(right))
            moved = labels != np.arange(len(nodes))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[labels[moved]])], ["a", "b"])

    return run


def code_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``code`` values at most ``max_bits`` bits apart."""
    bands = max_bits + 1
    cuts = [64 * i // bands for i in range(bands + 1)]
    band_value = [F.struct(F.lit(i).alias("band"),
                           F.shiftrightunsigned("code", low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("bits"))
                  for i, (low, high) in enumerate(zip(cuts, cuts[1:]))]
    dealt = codes.select("code", F.explode(F.array(*band_value)).alias("shard"))
    crowded = dealt.groupBy("shard").count().where(F.col("count") > BLOCK)
    blocks = written(
        dealt.join(crowded, "shard", "left")
        .withColumn("blocks", F.coalesce(F.ceil(F.col("count") * 2 / BLOCK), F.lit(1)))
        .groupBy("shard", "blocks", F.pmod(F.xxhash64("code"), "blocks").alias("block"))
        .agg(F.collect_list("code").alias("codes")), "fingerprint-blocks")
    alone = blocks.where("blocks = 1").select(F.col("codes").alias("tree"), F.col("codes").alias("queries"))
    many = blocks.where("blocks > 1")
    pairs = (many.select("shard", F.col("block").alias("first"), F.col("codes").alias("tree"))
             .join(many.select("shard", "block", F.col("codes").alias("queries")), "shard")
             .where("first <= block").select("tree", "queries"))
    return alone.where(F.size("tree") > 1).unionByName(pairs).mapInArrow(shard_links(max_bits), "a long, b long")


def _grouped(codes: DataFrame, max_bits: int) -> DataFrame:
    """``codes``, one row per ``code``, with a ``group`` that linked codes share."""
    reached = connected_components(code_links(codes.select("code"), max_bits)).withColumnRenamed("node", "code")
    return codes.join(reached, "code", "left").withColumn("group", F.coalesce("component", "code"))


def simhash_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id reachable by links, the document's own included.
    Texts without words, null ones too, have fingerprint zero and link like any other.
    Repeated rows are returned as often as they occur.  Rows without doc_id
    take part in links; a group made of such rows alone has no component_id.
    """
    coded = written(fingerprints(docs.select(F.col("doc_id").cast("long"), "text"), shingle_words), "fingerprints")
    grouped = _grouped(coded.groupBy("code").agg(F.min("doc_id").alias("first_doc")), max_bits)
    smallest = grouped.groupBy("group").agg(F.min("first_doc").alias("component_id"))
    named = grouped.join(smallest, "group").select("code", "component_id")
    return (coded.join(named, "code")
            .select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id"))


def one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of ``docs``, all columns kept, for each group of near-duplicates: the one with the smallest doc_id.

    Rows without doc_id stay only if no row with one is in their group.  Rows are told apart by doc_id
    and text, so different texts without doc_id, or under the same one, stay if their groups differ.
    """
    doc_id, text_key = F.col("doc_id").cast("long"), F.xxhash64("text")
    coded = written(fingerprints(docs.select(doc_id.alias("doc_id"), text_key.alias("text_key"), "text"), shingle_words), "fingerprints")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", (F.col("count") > 1).alias("repeated"))
    codes = written(coded.groupBy("code", "doc_id", "text_key").count().groupBy("code").agg(F.min(row).alias("row")), "distinct-fingerprints")
    first = written(_grouped(codes, max_bits).groupBy("group").agg(F.min("row").alias("row"))
                    .select(F.col("group").alias("of_group"), F.col("row.doc_id").alias("first_doc"),
                            F.col("row.text_key").alias("first_text"), "row.repeated"), "first-of-groups")
    whole = docs.select(F.struct("*").alias("doc"))  # so that no column of docs clashes with those of first
    kept = whole.join(first, F.col("doc.doc_id").cast("long").eqNullSafe(F.col("first_doc")) & (F.xxhash64("doc.text") == F.col("first_text")))
    once = kept.where("not repeated").select("doc.*")
    if first.where("repeated").isEmpty():
        return once
    return once.unionByName(kept.where("repeated").dropDuplicates(["of_group"]).select("doc.*"))
