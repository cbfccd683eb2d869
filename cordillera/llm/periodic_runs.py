"""Periodic runs in texts: stretches of words that repeat with some period at least twice.

In a run of period q, the words at distance q agree over at least half the least run length, and over q words. So
half of that overlap, an aligned k-gram, is sure to come back q words later. Seeds are the aligned k-grams; their
other occurrences in the same document at the distances (lags) that this k stands for are candidates, at most four for
each word, however often a k-gram occurs. Along a lag only the first of adjoining seeds is extended to both sides:
the others lie in what it covers. Longer lags use longer k-grams, up to the text's length.
"""

from __future__ import annotations

import re
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LEAST = 12
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _named(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number for each pair of values, equal for equal pairs."""
    return np.unique(left * (int(right.max()) + 1) + right, return_inverse=True)[1] if len(right) else left


def _reach(names: list[tuple[int, np.ndarray]], at: np.ndarray, lag: np.ndarray, n: int, forward: bool) -> np.ndarray:
    """How many words from `at` on (or before `at`) agree with those `lag` words later; longest k-grams first."""
    at, moved = at.copy(), np.zeros(len(at), np.int64)
    for k, name in reversed(names):
        open_ = np.arange(len(at))
        while len(open_):
            low = at[open_] if forward else at[open_] - k
            inside = (low >= 0) & (low + lag[open_] + k <= n)
            open_, low = open_[inside], low[inside]
            open_ = open_[name[low] == name[low + lag[open_]]]
            at[open_] += k if forward else -k
            moved[open_] += k
    return moved


def periodic_runs(words: list[str], least: int = LEAST) -> list[tuple[int, int, int]]:
    """(start, length, period) of every maximal run of at least `least` words and two periods, by start and period.

    The period is the smallest one. `least` must be 10 or more. Takes some n log n steps for n words.
    """
    n = len(words)
    if n < least:
        return []
    numbers: dict[str, int] = {}
    one = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, n)
    if len(numbers) == n:
        return []
    k = (least // 2 + 1) // 2
    name = one
    for i in range(1, k):
        name = _named(name[:n - i], one[i:])
    names, found, first_lag = [(1, one), (k, name)], [], 1
    while True:
        places = name * n + np.arange(len(name))
        places.sort()
        next_lag = 4 * k - 1  # from there on, twice as long k-grams will do
        seeds = np.arange(0, len(name), k)
        low = np.searchsorted(places, name[seeds] * n + np.minimum(seeds + first_lag, n))
        high = np.searchsorted(places, name[seeds] * n + np.minimum(seeds + next_lag, n))
        count = np.maximum(high - low, 0)
        at = np.repeat(seeds, count)
        ahead = places[np.repeat(low, count) + np.arange(count.sum()) - np.repeat(count.cumsum() - count, count)] % n
        lag = ahead - at
        if len(at):
            order = np.lexsort((at, lag))
            at, lag = at[order], lag[order]
            covered = np.zeros(len(at), bool)
            covered[1:] = (lag[1:] == lag[:-1]) & (at[1:] == at[:-1] + k)
            found.append((at[~covered], lag[~covered]))
        if 2 * next_lag > n or len(places) < 2 or not (np.diff(places // n) == 0).any():
            break
        name = _named(name[:n - 2 * k + 1], name[k:])
        k, first_lag = 2 * k, next_lag
        names.append((k, name))
    if not found:
        return []
    at, lag = (np.concatenate(c) for c in zip(*found))
    before = _reach(names, at, lag, n, False)
    start, length = at - before, before + _reach(names, at, lag, n, True) + lag
    runs: dict[tuple[int, int], int] = {}
    fits = length >= np.maximum(least, 2 * lag)
    for s, size, q in zip(start[fits].tolist(), length[fits].tolist(), lag[fits].tolist()):
        runs[s, size] = min(q, runs.get((s, size), q))
    return sorted(((s, size, q) for (s, size), q in runs.items()), key=lambda r: (r[0], r[2]))


def kept_words(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """`words` without those that any run holds after its first period."""
    if not runs:
        return words
    depth = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return [w for w, d in zip(words, depth.cumsum().tolist()) if d == 0]


def _finder(least: int):
    def find(texts: pa.Array) -> pa.Array:
        ends, found, left = [0], [], []
        for text in texts.to_pylist():
            words = WORD.findall(text or "")
            runs = periodic_runs(words, least)
            found += runs
            ends.append(len(found))
            left.append(" ".join(kept_words(words, runs)))
        columns = [pa.array(c, pa.int64()) for c in (zip(*found) if found else ((), (), ()))]
        runs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
        return pa.StructArray.from_arrays([runs, pa.array(left, pa.string())], ["runs", "collapsed"])
    return find


def with_periodic_runs(docs: DataFrame, text: str = "text", least: int = LEAST) -> DataFrame:
    """Add `runs` (start, length, period in words, by start and period) and `collapsed`, the text without repetitions.

    A run is a stretch of at least `least` words and two periods that no neighbouring word extends; `collapsed` keeps
    its first period and joins all words left by one space. NULL and empty texts have no runs and collapse to empty
    text. Each row stands alone, so repeated rows and skewed sources need no care; a text of n words takes about
    8 n log2(n) bytes. Columns of `docs` named like an added one are replaced.
    """
    find = F.arrow_udf(_finder(least), f"struct<runs:{RUNS},collapsed:string>")
    both = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("runs", "collapsed")],
                       find(F.col(text)).alias("_found"))
    return both.select("*", "_found.runs", "_found.collapsed").drop("_found")
