import math
import random

import numpy as np
import pytest
import xxhash

from lakeforge.llm import embedding_dedup
from lakeforge.llm.components import connected_components
from lakeforge.llm.embedding_dedup import embedding_near_duplicates
from lakeforge.llm.simhash_dedup import Forest, fingerprint, one_of_each_group, simhash_near_duplicates
from lakeforge.sources.tables import written

DOCS = "doc_id long, text string"


def groups_of(links, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, n) for n in range(101, 160)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    nodes = {x for pair in links if None not in pair and pair[0] != pair[1] for x in pair}
    assert {r["node"]: r["component"] for r in found} == groups_of([p for p in links if None not in p], nodes)
    assert len(found) == len(nodes)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("tile", [embedding_dedup.TILE, 8])
def test_vectors_against_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(embedding_dedup, "TILE", tile)
    monkeypatch.setattr(embedding_dedup, "TILE_NUMBERS", tile)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 16))
    rows = [(i, (centres[i % 12] + rng.standard_normal(16) * rng.choice([0.02, 0.1, 0.3])).tolist(), i % 3) for i in range(400)]
    rows += [(1000 + i, rows[4][1], 1) for i in range(50)] + [(1100, [2 * x for x in rows[4][1]], 1)]
    odd = [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [math.nan] * 16, 1), (2003, [None] + [1.0] * 15, 1),
           (2004, rows[4][1], None), (2005, [], 1), (2006, [1.0, 2.0], 1), (2007, [math.inf] * 16, 1)]
    table = spark.createDataFrame([(*r, "extra") for r in rows + odd], "vec_id long, embedding array<double>, label int, component_id string")
    found = {r["vec_id"]: r for r in embedding_near_duplicates(table, 0.93).collect()}
    links = []
    for i, (a, x, la) in enumerate(rows):
        for b, y, lb in rows[:i]:
            if la == lb and np.dot(x, y) / math.sqrt(np.dot(x, x) * np.dot(y, y)) >= 0.93:
                links.append((a, b))
    component = groups_of(links, [r[0] for r in rows + odd])
    count = dict.fromkeys(component, 0)
    for pair in links:
        for node in pair:
            count[node] += 1
    assert links and {k: (r["n_links"], r["component_id"], r["kept"]) for k, r in found.items()} == {
        k: (count[k], component[k], component[k] == k) for k in component}
    assert embedding_near_duplicates(table.limit(0), 0.93).count() == 0


def test_pairs_of_tiles_a_few_rows_at_a_time(monkeypatch):
    monkeypatch.setattr(embedding_dedup, "DISTANCES", 100)
    x = np.random.default_rng(4).standard_normal((90, 3))
    second = np.arange(90) % 3 == 0
    apart = ((x[:, None] - x) ** 2).sum(axis=2)
    for itself in (False, True):
        found = [pair for a, b in embedding_dedup.near_pairs(x, second, itself, 0.5) for pair in zip(a.tolist(), b.tolist())]
        assert len(found) == len(set(found))
        assert set(found) == {(a, b) for a in range(90) for b in range(90)
                              if apart[a, b] <= 0.5 and not second[a] and (second[b] or itself and a < b)}


def test_vectors_are_rotated_once_and_cells_joined_without_moving_them(spark, monkeypatch):
    plans = {}

    def stored(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return written(df, name)

    monkeypatch.setattr(embedding_dedup, "written", stored)
    rows = [(i, [float(i), 1.0], 1) for i in range(20)]
    embedding_near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert [name for name, plan in plans.items() if "MapInArrow" in plan] == ["distinct-vectors"]
    assert plans["vector-links"].count("Exchange hashpartitioning") == 1  # vectors move only to the tiles they meet


def test_fingerprint_by_hand():
    def slow(words, size):
        shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    text = "One  Two\tthree É four\nfive six\x0bseven one two three é four five"
    words = "one two three É four five six seven one two three é four five".split()
    assert fingerprint(text.encode(), 4) == slow(words, 4)
    assert fingerprint(b"A b", 4) == slow(["a", "b"], 4)
    assert fingerprint(b" \n", 4) == fingerprint(None, 4) == 0


def test_tree_finds_what_a_scan_finds():
    rng = random.Random(3)
    codes = [rng.getrandbits(64) for _ in range(60)]
    codes += [c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in codes for _ in range(5)]
    codes = np.array(codes, dtype=np.uint64)
    shard = np.array([rng.randrange(4) for _ in codes])
    found = {(int(q), int(t)) for qs, ts in Forest(shard, codes).within(shard, codes, 3) for q, t in zip(qs, ts)}
    assert found == {(i, j) for i in range(len(codes)) for j in range(len(codes))
                     if shard[i] == shard[j] and int(codes[i] ^ codes[j]).bit_count() <= 3}


def test_documents_in_groups(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=400)) for _ in range(8)]
    rows = [(i * 10, t) for i, t in enumerate(texts)]
    rows += [(i * 10 + j, t + f" {words[j]}") for i, t in enumerate(texts) for j in range(1, 4)]
    rows += [(500, None), (501, ""), (502, " \n"), (503, texts[0]), (503, texts[0]), (None, texts[1])]
    docs = spark.createDataFrame([(*r, 1, 2, 3, 4) for r in rows], DOCS + ", component_id int, repeated int, of_group int, first_doc int")
    found = simhash_near_duplicates(docs).collect()
    assert len(found) == len(rows)
    codes = [(r["doc_id"], int(r["fingerprint"], 16)) for r in found]
    links = [(a, b) for a, x in codes for b, y in codes if a is not None and b is not None and (x ^ y).bit_count() <= 4]
    component = groups_of(links, {a for a, _ in codes if a is not None})
    assert all(r["component_id"] == component[r["doc_id"]] for r in found if r["doc_id"] is not None)
    assert component[502] == 500 and component[503] == 0
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(component.values()))
    assert simhash_near_duplicates(docs.limit(0)).count() == 0 == one_of_each_group(docs.limit(0)).count()


def test_groups_without_ids_or_with_a_reused_id_keep_a_row_each(spark):
    rng = random.Random(2)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]),
            (7, texts[3]), (7, texts[3]), (7, texts[4]), (8, texts[5]), (None, texts[5])]
    kept = one_of_each_group(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == sorted(zip(texts, [None, None, None, 7, 7, 8]))
