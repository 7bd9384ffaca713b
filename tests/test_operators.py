"""Operators on small hand-built rows, checked against brute force."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from lakeforge.operators import cdc, joins
from lakeforge.operators.aggregates import sorted_concat
from lakeforge.operators.dedup import latest_per_key
from lakeforge.operators.quality import ExpectationFailed, Rule, apply_rules, expect_fail


def test_join_using_keeps_left_columns_and_multiplies(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    right = spark.createDataFrame([(1, "x"), (1, "y")], "id long, w string")
    out = joins.join_using(left, right, ["id"])
    assert out.columns == ["id", "v"] and sorted(out.collect()) == [(1, "a"), (1, "a")]


def test_delete_by_keys_is_null_safe_and_exact(spark):
    # keys (1, 23) and (12, 3) would collide if concatenated without a delimiter
    rows = spark.createDataFrame([(1, 23), (12, 3), (None, 5), (7, None)], "a long, b long")
    doomed = spark.createDataFrame([(1, 23), (None, 5)], "a long, b long")
    kept = joins.delete_by_keys(rows, doomed, ["a", "b"]).collect()
    gone = joins.deleted_by_keys(rows, doomed, ["a", "b"]).collect()
    assert sorted(kept, key=str) == sorted([(12, 3), (7, None)], key=str)
    assert sorted(gone, key=str) == sorted([(1, 23), (None, 5)], key=str)
    kept = joins.delete_by_keys(rows, doomed, ["a", "b"], match_nulls=False).collect()
    assert sorted(kept, key=str) == sorted([(12, 3), (None, 5), (7, None)], key=str)


def test_scalar_lookup_zero_one_many(spark):
    facts = spark.createDataFrame([(1,), (2,), (3,), (None,)], "k long")
    lookup = spark.createDataFrame([(2, "two"), (3, "three"), (3, "tres")], "key long, name string")
    ok = joins.unique_lookup(facts.where("k <> 3 OR k IS NULL"), lookup, F.col("k"), "key", ["name"])
    assert sorted(ok.collect(), key=str) == sorted([(1, None), (2, "two"), (None, None)], key=str)
    with pytest.raises(Exception, match="several rows"):
        joins.unique_lookup(facts, lookup, F.col("k"), "key", ["name"]).collect()


def test_validity_join_boundary(spark):
    t = dt.datetime
    facts = spark.createDataFrame([(1, t(2024, 1, 2))], "k long, at timestamp_ntz")
    hist = spark.createDataFrame([(1, t(2024, 1, 1), t(2024, 1, 2)), (1, t(2024, 1, 2), None)],
                                 "hk long, f timestamp_ntz, e timestamp_ntz")
    both = joins.validity_join(facts, hist, "k", "hk", F.col("at"), "f", "e")
    one = joins.validity_join(facts, hist, "k", "hk", F.col("at"), "f", "e", half_open=True)
    assert both.count() == 2 and one.count() == 1


def test_positional_join_pairs_in_order(spark):
    left = spark.range(50).select((F.col("id") * 3).alias("a")).repartition(7)
    right = spark.range(40).select((F.col("id") * 5).alias("b")).repartition(3)
    out = joins.positional_join(left, right, ["a"], ["b"], buckets=4).collect()
    assert sorted((r["a"], r["b"]) for r in out) == [(3 * i, 5 * i) for i in range(40)]


def test_rules_null_is_violation_and_fail_raises(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, -1)], "id long, x long")
    rules = [Rule("positive", "x > 0", "drop"), Rule("has_id", "id IS NOT NULL", "fail")]
    res = apply_rules(df, rules)
    assert [r.id for r in res.clean.collect()] == [1]
    assert sorted(r.id for r in res.quarantine.collect()) == [2, 3]
    m = {r["rule"]: (r["passed_records"], r["failed_records"]) for r in res.metrics.collect()}
    assert m == {"positive": (1, 2), "has_id": (3, 0)}
    with pytest.raises(ExpectationFailed):
        expect_fail(df, [Rule("small", "x < 3", "fail")])
    empty = apply_rules(df.limit(0), rules).metrics.collect()
    assert all(r["passed_records"] == 0 and r["failed_records"] == 0 for r in empty)


SPEC = cdc.ChangeSpec(key="id", payload=("v",), sequence_format=None)


def _changes(spark, rows):
    return spark.createDataFrame(rows, "id string, v string, operation string, operation_date string")


def _scd(spark, rows):
    ch = cdc.accepted_changes(_changes(spark, rows), SPEC)
    s1 = {(r.id, r.v) for r in cdc.scd1(ch, SPEC).collect()}
    s2 = sorted((r.id, r.v, r.valid_from.day if r.valid_from else None,
                 r.valid_to.day if r.valid_to else None) for r in cdc.scd2(ch, SPEC).collect())
    return s1, s2


def test_cdc_late_change_and_delete(spark):
    d = lambda n: f"2022-01-{n:02d} 00:00:00"
    s1, s2 = _scd(spark, [("a", "x1", "UPSERT", d(1)), ("a", "x3", "UPSERT", d(3)),
                          ("a", "x2", "UPSERT", d(2))])
    assert s1 == {("a", "x3")}
    assert s2 == [("a", "x1", 1, 2), ("a", "x2", 2, 3), ("a", "x3", 3, None)]
    s1, s2 = _scd(spark, [("b", None, "DELETE", d(5)), ("b", "y", "UPSERT", d(4))])
    assert s1 == set() and s2 == [("b", "y", 4, 5)]
    s1, s2 = _scd(spark, [("c", "1", "UPSERT", d(1)), ("c", None, "DELETE", d(2)),
                          ("c", "3", "UPSERT", d(3))])
    assert s2 == [("c", "1", 1, 2), ("c", "3", 3, None)]


def test_cdc_matches_replay_for_random_feeds(spark):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        key = rng.choice("abcde")
        day = rng.randint(1, 28)
        hour = rng.choice([0, 23])
        op = rng.choice(["APPEND", "UPDATE", "DELETE"])
        rows.append((key, rng.choice([None, "p", "q", "r"]), op, f"2022-02-{day:02d} {hour:02d}:00:00"))
    ch = cdc.accepted_changes(_changes(spark, rows), SPEC)
    got = sorted(((r.id, r.v, r.valid_from, r.valid_to)
                  for r in cdc.scd2(ch, SPEC, bucket_seconds=86_400 * 3).collect()), key=str)
    # row-by-row replay
    best = {}
    for k, v, op, t in set(rows):
        cand = (op == "DELETE", v is not None, v or "")
        if (k, t) not in best or cand > best[(k, t)][0]:
            best[(k, t)] = (cand, v, op == "DELETE")
    want = []
    for k in "abcde":
        seq = sorted(t for (kk, t) in best if kk == k)
        for i, t in enumerate(seq):
            _, v, dele = best[(k, t)]
            if not dele:
                nxt = seq[i + 1] if i + 1 < len(seq) else None
                want.append((k, v, dt.datetime.fromisoformat(t),
                             dt.datetime.fromisoformat(nxt) if nxt else None))
    assert got == sorted(want, key=str)


def test_latest_per_key_ties_and_nulls(spark):
    df = spark.createDataFrame([(None, 1, "a"), (None, 1, "b"), (1, 2, None), (1, 2, "z")],
                               "k long, t long, x string")
    out = sorted(latest_per_key(df, ["k"], ["t", "x"]).collect(), key=str)
    assert out == sorted([(None, 1, "b"), (1, 2, "z")], key=str)


def test_sorted_concat(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b"), (2, None)], "k long, v string")
    rollup = dict(sorted_concat(df, ["k"], "v", "/").collect())
    distinct = dict(sorted_concat(df, ["k"], "v", ",", distinct=True, empty_as_null=False).collect())
    assert rollup == {1: "a/b/b", 2: None}
    assert distinct == {1: "a,b", 2: ""}
