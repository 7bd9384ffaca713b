import hashlib
import random

import pytest

from lakeforge.llm.periodic_runs import periodic_runs, runs_of, without_runs
from lakeforge.llm.queries import run_digests


def all_runs(words, least_words, least_periods):
    """Every run, by comparing each word with the one a period before it."""
    found, n = [], len(words)
    for period in range(1, n):
        at = 0
        while at + period < n:
            end = at
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            smallest = not any(period % k == 0 and all(words[i] == words[i + k] for i in range(at, at + length - k)) for k in range(1, period))
            if end > at and length >= max(least_words, least_periods * period) and smallest:
                found.append((at, length, period))
            at = max(end, at + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("least_words, least_periods", [(24, 3), (2, 2), (7, 3), (24, 5)])
def test_runs_against_a_scan_of_every_period(least_words, least_periods):
    rng = random.Random(least_words)
    seen = 0
    for _ in range(400):
        words, size = [], rng.choice([0, 1, 5, 30, 140])
        while len(words) < size:
            words += rng.choices("ab" if rng.random() < 0.7 else "abcdefgh", k=rng.randint(1, 12)) * rng.choice([1, 1, 2, 4, 9])
            words = words[:len(words) - rng.randrange(2)]
        expected = all_runs(words, least_words, least_periods)
        assert sorted(runs_of(words, least_words, least_periods), key=lambda run: (run[0], run[2])) == expected
        assert without_runs(" ".join(words).encode(), least_words, least_periods)[0] == expected
        seen += len(expected)
    assert seen > 50


def test_one_word_repeated_very_often():
    runs, text = without_runs(b"so " + b"very " * 300_000 + b"long", 24, 3)
    assert runs == [(1, 300_000, 1)] and text == b"so very long"


def test_texts_keep_the_first_period(spark):
    rows = [(1, "a b c " * 9 + "end"), (2, None), (3, " \n"), (4, "É  x\ty"), (None, "w " * 24), (1, "w " * 23), (1, "w " * 23)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, runs int")
    found = docs.select("doc_id", periodic_runs()("text").alias("f")).select("doc_id", "f.*").collect()
    assert [([tuple(x) for x in r["runs"]], r["text"]) for r in found] == [
        ([(0, 27, 3)], "a b c end"), ([], None), ([], ""), ([], "É x y"), ([(0, 24, 1)], "w"), ([], "w " * 22 + "w"), ([], "w " * 22 + "w")]
    first, second = run_digests(docs).take(2)
    assert tuple(first)[:6] == (1, 1, 0, 27, 3, 9000) and first["runs_sha256"] == hashlib.sha256(b"0,27,3\n").hexdigest()
    assert tuple(second)[1:6] == (0, None, None, None, None) and second["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()
    assert run_digests(docs.limit(0)).count() == 0
