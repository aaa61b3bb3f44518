"""Stretches of text in which the same words repeat over and over, found exactly in long texts too.

A run is a maximal stretch of words that equals itself ``period`` words
further on, holds its smallest period at least three times and has at least 24
words.  Loops of a page's navigation, of a log or of a model's output look
like this.  Everything after a run's first period can go.

Long periods are found by minimizers on several scales.  On the scale for
periods up to ``w`` the text's ``w``-word strings are hashed, and in every
window of neighbouring strings the smallest hash is picked.  Inside a run the
windows one period apart are alike, so their picks lie one period apart too,
and no pick between them is equal: each pair of successive equal picks gives a
period and a place from which the run is extended both ways.  The scales lie so
close together that a run's third period always leaves room for such a pair.
Periods of a few words are too short for that and are compared directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .tables import as_batch

MIN_WORDS = 24
MIN_REPEATS = 3
# Periods up to this one are looked for by comparing the words at that distance.
SHORT_PERIOD = 8
# Documents are searched together until they hold so many words.
BATCH_WORDS = 200_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
RUNS_SCHEMA = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash of each pair of hashes."""
    x = (a ^ (b + _MIX + (a << np.uint64(6)) + (a >> np.uint64(2)))) * _MIX
    return x ^ (x >> np.uint64(29))


def _window_minima(x: np.ndarray, size: int) -> np.ndarray:
    """Where each window of ``size`` values has its smallest one, the first of equals; each place once."""
    place = np.arange(len(x))
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        left, right = place[:-step], place[step:]
        place = np.where(x[left] <= x[right], left, right)
        reach += step
    return place[np.flatnonzero(np.diff(place, prepend=-1))]


def _reach(a: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """Start and end of the stretch around ``at`` that repeats with ``period``."""
    step, end = 64, at
    while end + period < len(a):
        n = min(step, len(a) - period - end)
        unlike = np.flatnonzero(a[end:end + n] != a[end + period:end + period + n])
        if len(unlike):
            end += int(unlike[0])
            break
        end, step = end + n, step * 2
    step, start = 64, at
    while start > 0:
        n = min(step, start)
        unlike = np.flatnonzero(a[start - n:start] != a[start - n + period:start + period])
        if len(unlike):
            start -= n - 1 - int(unlike[-1])
            break
        start, step = start - n, step * 2
    return start, end + period


def _scales() -> Iterator[tuple[int, int]]:
    """(longest period, least period) of each scale: 12, 16, 24, 32, 48, ..."""
    below, size = SHORT_PERIOD, SHORT_PERIOD
    while True:
        for w in (size * 3 // 2, size * 2):
            yield w, below + 1
            below = w
        size *= 2


def find_runs(a: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run in ``a``: numbers of the words of documents with these lengths, end to end.

    Each document must end with a number that occurs nowhere else.
    """
    found: list[tuple[int, int, int]] = []
    for period in range(1, SHORT_PERIOD + 1):
        edges = np.flatnonzero(np.diff(a[period:] == a[:-period], prepend=False, append=False)) if len(a) > period else np.zeros(0, int)
        starts, ends = edges[::2], edges[1::2] + period
        long_enough = ends - starts >= max(MIN_WORDS, MIN_REPEATS * period)
        found += [(s, e, period) for s, e in zip(starts[long_enough].tolist(), ends[long_enough].tolist(), strict=True)]

    place, left, hashes, width = np.arange(len(a)), lengths, _mixed(a.astype(np.uint64), np.uint64(len(a))), 1
    seeds: list[np.ndarray] = []
    for w, least in _scales():
        enough = left >= MIN_REPEATS * least
        if not enough.any():
            break
        if not enough.all():  # shorter documents hold no such run
            keep = np.repeat(enough, left)
            place, hashes, left = place[keep[:len(place)]], hashes[keep[:len(hashes)]], left[enough]
        # Strings of w words from two overlapping shorter ones; those that begin near the end of all texts are left out.
        while width < w:
            step = min(width, w - width)
            if len(hashes) <= step:
                return _whole_runs(a, found, seeds)
            hashes, width = _mixed(hashes[:-step], hashes[step:]), width + step
        picks = _window_minima(hashes, w // 3 + 1) if len(hashes) > w // 3 else np.zeros(0, int)
        order = picks[np.argsort(hashes[picks], kind="stable")]
        distance = place[order[1:]] - place[order[:-1]]
        alike = (hashes[order[1:]] == hashes[order[:-1]]) & (distance >= least) & (distance <= w)
        seeds.append(np.stack([distance[alike], place[order[:-1]][alike]], 1))
    return _whole_runs(a, found, seeds)


def _whole_runs(a: np.ndarray, found: list[tuple[int, int, int]], seeds: list[np.ndarray]) -> np.ndarray:
    """The runs found directly and those around the seeds, each once and with its smallest period."""
    pairs = np.concatenate(seeds) if seeds else np.zeros((0, 2), int)
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
    last_period, last_end = 0, 0
    for period, at in pairs.tolist():
        if period != last_period or at + period >= last_end:
            start, last_end = _reach(a, at, period)
            last_period = period
            if last_end - start >= max(MIN_WORDS, MIN_REPEATS * period):
                found.append((start, last_end, period))
    smallest: dict[tuple[int, int], int] = {}
    for start, end, period in found:
        smallest[start, end] = min(period, smallest.get((start, end), period))
    return np.array(sorted((s, e - s, p) for (s, e), p in smallest.items()), np.int64).reshape(-1, 3)


def _collapsed(words: list[bytes], runs: np.ndarray) -> str:
    if len(runs):
        kept = np.ones(len(words), bool)
        for start, length, period in runs.tolist():
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words).decode("utf-8", "replace")


def _searched(ids: list[int | None], texts: list[list[bytes]]) -> dict[str, list]:
    """The columns of the result for these documents, given as words."""
    numbers: dict[bytes, int] = {}
    lengths = np.array([len(words) + 1 for words in texts])
    a = np.empty(int(lengths.sum()), np.int64)
    starts = np.cumsum(lengths) - lengths
    for k, (words, start) in enumerate(zip(texts, starts.tolist(), strict=True)):
        a[start:start + len(words)] = [numbers.setdefault(w, len(numbers)) for w in words]
        a[start + len(words)] = -1 - k
    runs = find_runs(a, lengths)
    cuts = np.searchsorted(runs[:, 0], np.append(starts, len(a)))
    out: dict[str, list] = {"doc_id": ids, "n_words": [len(words) for words in texts], "runs": [], "collapsed": []}
    for k, words in enumerate(texts):
        own = runs[cuts[k]:cuts[k + 1]] - np.array([starts[k], 0, 0])
        out["runs"].append([dict(zip(("start", "length", "period"), r, strict=True)) for r in own.tolist()])
        out["collapsed"].append(_collapsed(words, own))
    return out


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) of every row of ``docs`` (doc_id, text).

    ``runs`` lists start (a word number from 0), length and period, by start
    and then period; ``collapsed`` has the words left when each run keeps its first period
    only, joined by one space.  Words are what ASCII white space separates.  A
    null text has no words.  Rows are taken one by one, so repeated rows and
    ids give as many rows.  A task holds about 200,000 words or one document at a time.
    """
    types = to_arrow_schema(StructType.fromDDL(RUNS_SCHEMA))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                words = (text.as_py() or b"").split()
                ids.append(doc_id.as_py())
                texts.append(words)
                held += len(words)
                if held >= BATCH_WORDS or len(ids) >= BATCH_WORDS // 10:
                    yield as_batch(_searched(ids, texts), types)
                    ids, texts, held = [], [], 0
        if ids:
            yield as_batch(_searched(ids, texts), types)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, RUNS_SCHEMA)
