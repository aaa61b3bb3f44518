"""Periodic runs against a search of every period at every place, on texts made up for the tests."""

import numpy as np

from sensorwatch.llm.periodic_runs import find_runs, periodic_runs


def runs_of(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((s, e - s, p) for (s, e), p in found.items())


def looped(random, n, vocabulary, loops):
    words = random.integers(0, vocabulary, n)
    for _ in range(loops if n > 30 else 0):
        start = int(random.integers(0, n - 25))
        end = int(random.integers(start + 24, n + 1))
        words[start:end] = words[start + np.arange(end - start) % int(random.integers(1, (end - start) // 3 + 1))]
    return words


def test_every_run_is_found_in_texts_laid_end_to_end():
    random, total = np.random.default_rng(5), 0
    for _ in range(250):
        texts = [looped(random, int(random.integers(0, 260)), int(random.choice([2, 3, 50])), int(random.integers(0, 3))) for _ in range(random.integers(1, 5))]
        lengths = np.array([len(t) + 1 for t in texts])
        first = np.cumsum(lengths) - lengths
        want = sorted((s + int(f), n, p) for t, f in zip(texts, first, strict=True) for s, n, p in runs_of(t.tolist()))
        assert [tuple(r) for r in find_runs(np.concatenate([np.append(t, -1 - k) for k, t in enumerate(texts)]), lengths).tolist()] == want
        total += len(want)
    assert total > 300


def test_documents_keep_the_first_period(spark):
    random = np.random.default_rng(2)
    long = [f"w{i}" for i in looped(random, 4000, 5000, 3)]
    rows = [(1, "a b c " * 20), (2, None), (3, ""), (4, " \t\n\x0b"), (5, "é ü x " * 12), (None, "x " * 23), (6, " ".join(long)), (1, "a b c " * 20), (7, "só\n" * 24)]
    got = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string").repartition(2)).collect()
    want = []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        runs = runs_of(words)
        cut = {i for s, n, p in runs for i in range(s + p, s + n)}
        want.append((doc_id, len(words), runs, b" ".join(w for i, w in enumerate(words) if i not in cut).decode()))
    assert sorted(((r[0], r[1], [tuple(x) for x in r[2]], r[3]) for r in got), key=str) == sorted(want, key=str)
    assert [w[3] for w in want if w[0] == 1] == ["a b c"] * 2 and [w[3] for w in want if w[0] == 7] == ["só"]


def test_no_documents(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
