"""Benchmark passages in documents against a comparison of every place with every phrase, on words made up for the tests."""

import numpy as np
import pytest

from sensorwatch.llm import benchmark_overlap
from sensorwatch.llm.benchmark_overlap import words_of


def overlaps(docs, benchmark, size):
    out = []
    for doc_id, text in docs:
        words, hit, items = words_of(text and text.encode()), set(), set()
        for item, passage in benchmark:
            theirs = words_of(passage and passage.encode())
            for start in range(max(1, len(theirs) - size + 1) if theirs else 0):
                phrase = theirs[start:start + size]
                for at in range(len(words) - len(phrase) + 1):
                    if words[at:at + len(phrase)] == phrase:
                        items.add(item)
                        hit.update(range(at, at + len(phrase)))
        spans = [w for w in range(len(words) + 1) if (w in hit) != (w - 1 in hit)]
        out.append((doc_id, len(words), list(zip(spans[::2], spans[1::2], strict=True)), sorted(str(i) for i in items if i is not None)))
    return sorted(out, key=str)


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_spans_and_items(spark, block_bytes):
    random = np.random.default_rng(1)
    text = lambda n, k: " ".join(f"w{i}" for i in random.integers(0, k, n))
    benchmark = [(i % 9, text(int(random.integers(0, 8)), 6)) for i in range(14)] + [(None, "w1 w2 w3"), (20, None), (21, "..!"), (3, "W1-w1 É"), (3, "W1-w1 É")]
    docs = [(i, text(int(random.integers(0, 60)), 9)) for i in range(40)] + [(1, "w1, W1É w1 w1 É"), (None, "W1.W2.W3"), (7, None), (8, ""), (9, text(3000, 9))]
    frames = spark.createDataFrame(docs, "doc_id long, text string").repartition(2), spark.createDataFrame(benchmark, "item_id long, text string")
    got = benchmark_overlap.benchmark_overlap(*frames, phrase_words=4, block_bytes=block_bytes).collect()
    want = overlaps(docs, benchmark, 4)
    assert sorted(((r[0], r[1], [tuple(s) for s in r[2]], list(r[3])) for r in got), key=str) == want
    assert sum(bool(w[2]) for w in want) > 10


def test_without_documents_or_benchmark(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in benchmark_overlap.benchmark_overlap(docs, none).collect()] == [(1, 2, [], [])]
    assert benchmark_overlap.benchmark_overlap(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
