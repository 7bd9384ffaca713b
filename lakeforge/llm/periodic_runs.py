"""Periodic runs in texts: stretches of words that go on repeating the same few words.

A run is a stretch of consecutive words in which words one period apart are equal, which
holds several periods and which neither neighbour continues.  Text generators stuck in a loop,
menus and padding leave such runs; the text keeps the first period of each.

A document's words are appended to a suffix automaton.  Its suffix links make a tree in which the path
from a prefix to the root holds all endings of that prefix.  Each path is then recoloured with the position that it
ends at, as the access step of a link-cut tree does: stretches of equal colour are replaced as a whole.  A
colour found on the way tells where an ending last stood, and its longest ending how far both places
agree.  If they agree over more than their distance, that is a square, and so a run.

Only words that can be part of a run are appended.  A run repeats, one period later, a piece of a known
least length, so words in no repeated piece of that length are left out first, by hashes.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

RUN = "struct<start:bigint,length:bigint,period:bigint>"
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def repeating_stretches(hashes: np.ndarray, least_words: int, least_periods: int) -> list[tuple[int, int]]:
    """``(start, end)`` of the stretches that hold every run, from one hash per word.

    A run without its first period is ``piece`` words or more, all of which stood one period before.
    """
    piece = -(-least_words * (least_periods - 1) // least_periods)
    size = 1 << piece.bit_length() - 1
    found, waiting = [], [(0, len(hashes))]
    while waiting:
        start, end = waiting.pop()
        if end - start < max(least_words, size):
            continue
        mixed, width = hashes[start:end], 1
        while width < size:
            mixed = (mixed[:-width] * FACTOR ^ mixed[:-width] >> np.uint64(29)) + mixed[width:]
            width *= 2
        ordered = np.sort(mixed)
        again = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(again):
            continue
        edge = np.zeros(end - start + 1, dtype=np.int64)
        repeated = np.flatnonzero(np.isin(mixed, again))
        np.add.at(edge, repeated, 1)
        np.add.at(edge, repeated + size, -1)
        held = np.concatenate(([False], edge.cumsum()[:-1] > 0, [False]))
        bounds = np.flatnonzero(held[1:] != held[:-1]) + start
        inner = list(zip(bounds[::2].tolist(), bounds[1::2].tolist()))
        if inner == [(start, end)]:
            found.append((start, end))
        else:  # a piece may have been repeated in another stretch only
            waiting += inner
    return sorted(found)


def suffix_links(words: list) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of ``words``: each state's longest length and suffix link, and the state of each prefix."""
    lengths, links, steps, prefixes = [0], [-1], [{}], []
    last = 0
    for word in words:
        new = len(lengths)
        lengths.append(lengths[last] + 1)
        links.append(0)
        steps.append({})
        prefixes.append(new)
        at, last = last, new
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = links[at]
        if at < 0:
            continue
        after = steps[at][word]
        if lengths[after] > lengths[at] + 1:
            split = len(lengths)
            lengths.append(lengths[at] + 1)
            links.append(links[after])
            steps.append(steps[after].copy())
            links[after] = split
            while at >= 0 and steps[at].get(word) == after:
                steps[at][word] = split
                at = links[at]
            after = split
        links[new] = after
    return lengths, links, prefixes


def heavy_paths(lengths: list[int], links: list[int]) -> list[int]:
    """The top state of each state's path, where a path follows the child with the most states below."""
    order = np.argsort(np.array(lengths), kind="stable").tolist()[1:]
    below, heavy, top = [1] * len(links), [0] * len(links), list(range(len(links)))
    for state in reversed(order):
        below[links[state]] += below[state]
    for state in order:
        parent = links[state]
        if not heavy[parent] or below[state] > below[heavy[parent]]:
            heavy[parent] = state
    for state in order:
        if heavy[links[state]] == state:
            top[state] = top[links[state]]
    return top


def runs_of(words: list, least_words: int, least_periods: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of ``words``, each with its smallest period."""
    lengths, links, prefixes = suffix_links(words)
    top = heavy_paths(lengths, links)
    colours: dict[int, list[tuple[int, int]]] = {}  # by path: (longest ending, last position), nearest to the root last
    found: dict[tuple[int, int], int] = {}
    for end, state in enumerate(prefixes):
        while state > 0:
            path, length = top[state], lengths[state]
            segments = colours.setdefault(path, [])
            while segments:
                longest, before = segments[-1]
                agree, period = min(longest, length), end - before
                if agree >= (least_periods - 1) * period and agree + period >= least_words and (
                        end + 1 == len(words) or words[end + 1] != words[end + 1 - period]):
                    found.setdefault((end, period), agree)  # the first one met is the longest
                if longest > length:
                    break
                segments.pop()
                if longest == length:
                    break
            segments.append((length, end))
            state = links[path]
    return [(end + 1 - agree - period, agree + period, period) for (end, period), agree in found.items()]


def without_runs(text: bytes, least_words: int, least_periods: int) -> tuple[list[tuple[int, int, int]], bytes]:
    """The runs of a text, by start and period, and its words without the repeated periods."""
    words = text.split()
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = sorted((start + first, length, period)
                  for first, end in repeating_stretches(hashes, least_words, least_periods)
                  for start, length, period in runs_of(words[first:end], least_words, least_periods))
    runs.sort(key=lambda run: (run[0], run[2]))
    if runs:
        kept = bytearray(b"\x01") * len(words)
        for start, length, period in runs:
            kept[start + period:start + length] = bytes(length - period)
        words = compress(words, kept)
    return runs, b" ".join(words)


def periodic_runs(least_words: int = 24, least_periods: int = 3):
    """A column function from text to ``struct(runs, text)``.

    ``runs`` lists ``(start, length, period)`` of every run of at least ``least_words`` words and
    ``least_periods`` periods (two or more), in words from 0; ``text`` has the words that are left, joined by one space.
    Words stand between ASCII white space.  A null text has no runs and stays null; one without words becomes empty.
    """
    if least_periods < 2 or least_words < 2:
        raise ValueError("a run has two words and two periods or more")

    @F.arrow_udf(f"struct<runs:array<{RUN}>,text:string>")
    def column(texts: pa.Array) -> pa.Array:
        ends, found, left = [0], [], []
        for text in texts.cast(pa.binary()).to_pylist():
            runs, kept = without_runs(text, least_words, least_periods) if text is not None else ([], None)
            found += runs
            ends.append(len(found))
            left.append(kept)
        columns = zip(*found) if found else ((), (), ())
        runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs), pa.array(left, pa.binary()).cast(pa.string())], ["runs", "text"])

    return column
