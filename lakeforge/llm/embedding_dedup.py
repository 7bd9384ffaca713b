"""Near-duplicate vectors by cosine, found with a subspace pigeonhole join.

Two unit vectors with cosine c lie at squared distance 2 - 2c.  After a rotation
that spreads the energy evenly, the vectors are split into low-dimensional
blocks, and a pair within the whole squared distance is within a block's share of
it, in proportion to the block's width, in at least one block.  Each block is a range join: vectors are
dealt to cells as wide as the block's radius and meet those of their own and the
next cell.  Every candidate is then checked by its exact cosine.

Cells are cut into tiles of bounded size and compared tile against tile, and a
task returns link counts and one hub per vector, never the pairs.  The number of
comparisons grows with the square of a cell's rows; memory does not.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.llm.components import component_labels, connected_components
from lakeforge.sources.tables import written

BLOCKS = 4
TILE = 1024  # vectors in a tile, or more if they hold fewer numbers than TILE_NUMBERS
TILE_NUMBERS = 1 << 18
DISTANCES = 1 << 18
SLACK = 1e-6
ROUNDING = 1e-4


@lru_cache(maxsize=8)
def rotation(width: int) -> np.ndarray:
    """The same random rotation for all vectors of one width."""
    q, r = np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


def block_bounds(width: int) -> np.ndarray:
    return np.unique(np.linspace(0, width, min(BLOCKS, width) + 1).round().astype(int))


def block_radii(width: int, min_cosine: float) -> np.ndarray:
    """Each block's share of the distance, rounded up by a little."""
    return np.sqrt((2 - 2 * min_cosine) * np.diff(block_bounds(width)) / width) * (1 + SLACK) + 1e-9


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long number lists as rows in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaling by the largest part first keeps tiny and huge vectors exact."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def cells(min_cosine: float):
    """Adds to each vector its cell in every block, by the block's first coordinate."""

    def run(batches):
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                turned = unit(matrix(part.column("embedding"))) @ rotation(width)
                found = np.floor(turned[:, block_bounds(width)[:-1]] / block_radii(width, min_cosine)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(found), pa.list_(pa.int64()))],
                                                 [*part.schema.names, "cells"])

    return run


def near_pairs(part: np.ndarray, second: np.ndarray, itself: bool, limit: float):
    """Pairs of rows within a squared distance, one row of the first tile and one of the ``second``.

    With ``itself`` also the pairs inside the first tile.  Distances are worked out for a few rows at a time and
    in single precision, so pairs that lie farther apart by less than ROUNDING may be among them.
    """
    left, right = np.flatnonzero(~second), np.flatnonzero(second)
    part, limit = part.astype(np.float32), np.float32(limit + ROUNDING)
    half = (part * part).sum(axis=1) / 2
    step = max(1, DISTANCES // len(part))
    for at in range(0, len(left), step):
        some = left[at:at + step]
        others = np.concatenate((left[at:], right)) if itself else right
        closeness = part[some] @ part[others].T
        closeness -= half[others]
        i, j = np.divmod(np.flatnonzero(closeness >= (half[some] - limit / 2)[:, None]), len(others))
        a, b = some[i], others[j]
        once = second[b] | (a < b)
        yield a[once], b[once]


def tile_links(min_cosine: float):
    """Links between the two tiles of a group: per vector its linked rows and the smallest vector it reaches.

    A pair may be close in several blocks; the first of those counts it.
    """

    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        block, width, itself = key[1].as_py(), key[2].as_py(), key[7].as_py()
        rows = rows.sort_by("rep")
        reps, copies = rows["rep"].to_numpy(), rows["copies"].to_numpy()
        x = unit(matrix(rows["embedding"]))
        turned, bounds = x @ rotation(width), block_bounds(width)
        budget = block_radii(width, min_cosine) ** 2
        part = turned[:, bounds[block]:bounds[block + 1]]
        links, hub, every = np.zeros(len(reps)), np.arange(len(reps)), np.arange(len(reps))
        size = max(1, DISTANCES // width)
        for near in near_pairs(part, rows["second_tile"].to_numpy(), itself, budget[block]):
            for at in range(0, len(near[0]), size):
                a, b = (ends[at:at + size] for ends in near)
                apart = np.add.reduceat((turned[a] - turned[b]) ** 2, bounds[:-1], axis=1)
                first = (apart <= budget).argmax(axis=1)
                a, b = a[first == block], b[first == block]
                alike = (x[a] * x[b]).sum(axis=1) >= min_cosine
                a, b = a[alike], b[alike]
                if len(a):
                    links += np.bincount(a, copies[b], len(reps)) + np.bincount(b, copies[a], len(reps))
                    hub = component_labels(len(reps), np.concatenate((every, a)), np.concatenate((hub, b)))
        linked = links > 0
        return pa.table({"rep": reps[linked], "links": links[linked].astype(np.int64), "hub": reps[hub[linked]]})

    return run


def embedding_near_duplicates(vectors: DataFrame, min_cosine: float = 0.93) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding, label)``.

    Only vectors of one label and one length are compared.  Rows with a null
    label or vec_id, and vectors that are null, empty, zero or hold a null or
    non-finite part, link with nothing.  Equal vectors are compared once and
    counted as often as they occur.  ``kept`` marks the smallest vec_id of each component.
    """
    vectors = vectors.select("vec_id", "label", "embedding")
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull()
              & F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf) & ~F.isnan(x))
                           & F.exists("embedding", lambda x: x != 0), F.lit(False)))
    groups = (vectors.where(usable).groupBy("label", "embedding")
              .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
              .withColumn("width", F.size("embedding")))
    distinct = written(groups.mapInArrow(cells(min_cosine), groups.schema.simpleString()[7:-1] + ",cells:array<bigint>"),
                       "distinct-vectors")
    dealt = distinct.select("label", "width", "rep", "copies", "embedding", F.posexplode("cells").alias("block", "cell"))
    place = ["label", "block", "width", "cell"]
    tile_rows = F.greatest(F.lit(TILE), TILE_NUMBERS / F.col("width"))
    sizes = dealt.groupBy(*place).count().withColumn("tiles", F.ceil(F.col("count") * 1.2 / tile_rows).cast("int"))
    row = Window.partitionBy("label", "block", "width").orderBy("cell")
    tiles = written(sizes.select(*place, "tiles", F.max("tiles").over(row.rangeBetween(-1, -1)).alias("before"),
                                 F.max("tiles").over(row.rangeBetween(1, 1)).alias("after")), "vector-tiles")
    placed = dealt.join(tiles, place).withColumn("tile", F.pmod(F.xxhash64("rep"), "tiles").cast("int"))

    def meets(cell, first, step, second, itself, second_tile):
        return F.struct(cell.alias("cell"), first.alias("first"), F.lit(step).alias("step"), second.cast("int").alias("second"),
                        itself.alias("itself"), second_tile.alias("second_tile"))

    def counted(n):
        return F.when(F.coalesce(n, F.lit(0)) > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))

    # a tile meets itself in the group where it meets the next cell's first tile, or alone where no cell follows
    cell, tile, no, yes = F.col("cell"), F.col("tile"), F.lit(False), F.lit(True)
    met = F.concat(
        F.transform(F.filter(counted(F.col("tiles")), lambda t: (t != tile) | F.col("after").isNull()), lambda t: meets(
            cell, F.least(tile, t), 0, F.greatest(tile, t), t == tile, t < tile)),
        F.transform(counted(F.col("after")), lambda t: meets(cell, tile, 1, t, t == 0, no)),
        F.transform(counted(F.col("before")), lambda t: meets(cell - 1, t, 1, tile, tile == 0, yes)))
    links = written(
        placed.select("label", "block", "width", "rep", "copies", "embedding", F.explode(met).alias("pair"))
        .select("label", "block", "width", "rep", "copies", "embedding", "pair.*")
        .groupBy("label", "block", "width", "cell", "first", "step", "second", "itself")
        .applyInArrow(tile_links(min_cosine), "rep long, links long, hub long"), "vector-links")
    reached = connected_components(links.select(F.col("rep").alias("a"), F.col("hub").alias("b")))
    counts = links.groupBy("rep").agg(F.sum("links").alias("links"))
    linked = (distinct.join(counts, "rep", "left").join(reached, F.col("rep") == F.col("node"), "left")
              .select("label", "embedding", "rep", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                      F.coalesce("component", "rep").alias("component")))
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                          F.col("vec_id").alias("component_id"))
    return (vectors.where("vec_id IS NOT NULL").join(linked, ["label", "embedding"])
            .select("vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"))
            .unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id")))
