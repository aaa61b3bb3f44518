"""Exact removal of repeated byte strings, by comparing windows that share a sampled string.

A byte goes if a string of ``threshold`` bytes that covers it also begins
anywhere else.  A suffix array would tell, but ranking every position of a
large corpus at every doubling moves the corpus many times.  So windows are
grouped by a sampled string first, and only those still in doubt are sorted:

1. In each window of ``threshold`` bytes the 100-byte string with the smallest
   hash is its anchor.  Equal windows have equal anchors, so windows whose
   anchor string occurs once are unique.  Consecutive windows with the same
   anchor form a segment, and equal segments repeat as a whole.
2. What is left are segments that share an anchor but differ somewhere, at the
   ends of repeated passages.  Each of their windows is known by the pair of
   its first half's hash and that of the half after it; Spark sorts the pairs,
   and windows whose pair occurs again repeat.

Equal strings always have equal hashes; a pair has 96 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import by_own_ids, map_rows, saved

THRESHOLD = 200
# Long enough that few phrases are as long by chance; windows that share one are compared further.
ANCHOR = 100
# Windows of a text that are looked at together; positions inside them take 20 bits.
BLOCK = 1 << 19


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of strings from the hashes of their two parts."""
    a = a[: len(b)]
    return ((a ^ (a >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) + b


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position on, built from those of half the length."""
    part, size = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    whole, done = None, 0
    while True:
        if length & size:
            whole, done = (part, size) if whole is None else (_joined(whole, part[done:]), done + size)
        if done == length:
            break
        part, size = _joined(part, part[size:]), 2 * size
    whole = whole[: max(0, len(data) - length + 1)]
    return (whole ^ (whole >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)


def segments(data: bytes, threshold: int = THRESHOLD) -> Iterator[tuple[int, int, int, int]]:
    """(anchor, content, first, windows): the runs of windows that share an anchor, in order."""
    across = threshold - ANCHOR + 1
    for block in range(0, len(data) - threshold + 1, BLOCK):
        part = data[block:block + BLOCK + threshold - 1]
        hashes = string_hashes(np.frombuffer(part, np.uint8), ANCHOR) >> np.uint64(20) << np.uint64(20)
        least, size = hashes | np.arange(len(hashes), dtype=np.uint64), 1
        while 2 * size <= across:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        if size < across:
            least = np.minimum(least[: len(least) - (across - size)], least[across - size:])
        starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        anchors = (least[starts] >> np.uint64(20)).tolist()
        for anchor, i, j in zip(anchors, starts.tolist(), [*starts[1:].tolist(), len(least)], strict=True):
            yield anchor, xxhash.xxh64_intdigest(part[i:j + threshold - 1]) - (1 << 63), block + i, j - i


def placed_segments(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """(anchor, content, windows, places): the segments of all texts.

    Equal segments of the texts that a task reads together come as one row
    with several (doc_id, first) places, so very common ones are few rows.
    """
    def cut(rows: dict[str, list]) -> dict[str, list]:
        found: dict[tuple[int, int, int], list[dict]] = {}
        for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
            for anchor, content, first, windows in segments((text or "").encode(), threshold):
                found.setdefault((anchor, content, windows), []).append({"doc_id": doc_id, "first": first})
        return {"anchor": [k[0] for k in found], "content": [k[1] for k in found], "windows": [k[2] for k in found], "places": list(found.values())}

    return map_rows(docs.select("doc_id", "text"), cut, "anchor long, content long, windows int, places array<struct<doc_id: long, first: int>>", 1024)


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by (head, tail): the places of those whose pair occurs again."""
    rest = None
    for batch in batches:
        now = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if not len(now[0]):
            continue
        if rest is not None:  # the last row before, and whether it repeats the one before it
            now = [np.concatenate([r, c]) for r, c in zip(rest[0], now, strict=True)]
        same = (now[0][1:] == now[0][:-1]) & (now[1][1:] == now[1][:-1])
        known = np.r_[rest is not None and rest[1], same] | np.r_[same, False]
        rest = [c[-1:] for c in now], bool(known[-1])
        yield pa.RecordBatch.from_arrays([pa.array(c[:-1][known[:-1]]) for c in now[2:]], ["doc_id", "first"])
    if rest is not None and rest[1]:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in rest[0][2:]], ["doc_id", "first"])


def repeated_windows(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """(doc_id, first, windows): runs of windows, from byte ``first`` on, each of which also begins elsewhere."""
    anchor = Window.partitionBy("anchor")
    after = anchor.orderBy("content")
    found = placed_segments(docs, threshold).select(
        "*", (F.min("content").over(anchor) != F.max("content").over(anchor)).alias("shared"),
        F.coalesce(F.lag("content").over(after) == F.col("content"), F.lit(False)).alias("_before"),
        F.coalesce(F.lead("content").over(after) == F.col("content"), F.lit(False)).alias("_after"))
    found = found.withColumn("whole", F.col("_before") | F.col("_after") | (F.size("places") > 1)).where("whole or shared")
    found = saved(found.select("places", "windows", "whole", (F.col("shared") & ~F.col("_after")).alias("compared")))

    half = threshold // 2
    parts = found.where("compared").select(F.col("places")[0].alias("p"), "windows").select("p.doc_id", F.struct("p.first", "windows").alias("part"))
    parts = docs.select("doc_id", "text").join(parts.groupBy("doc_id").agg(F.collect_list("part").alias("parts")), "doc_id")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                hashes = string_hashes(np.frombuffer(row["text"].encode(), np.uint8), half).view(np.int64)
                at = np.concatenate([np.arange(p["first"], p["first"] + p["windows"]) for p in row["parts"]])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    hashes[at], (hashes[at + threshold - half] >> 32).astype(np.int32), np.full(len(at), row["doc_id"]), at.astype(np.int32))], ["head", "tail", "doc_id", "first"])

    sorted_pairs = parts.mapInArrow(pairs, "head long, tail int, doc_id long, first int").repartition("head", "tail").sortWithinPartitions("head", "tail")
    single = sorted_pairs.mapInArrow(_repeats, "doc_id long, first int").withColumn("windows", F.lit(1))
    whole = found.where("whole").select(F.explode("places").alias("p"), "windows").select("p.doc_id", "p.first", "windows")
    return whole.unionByName(single)


def without_repeated_bytes(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): each text's UTF-8 bytes without the repeated ones.

    Every occurrence is removed, the first too; ``n_spans`` counts the
    maximal removed runs.  A null text counts as empty.  Rows that share an
    id, or have none, are compared as documents of their own.
    """
    return by_own_ids(docs.select("doc_id", "text"), lambda own: _without_repeated_bytes(own, threshold))


def _without_repeated_bytes(docs: DataFrame, threshold: int) -> DataFrame:
    # The texts are joined twice.  Without renamed columns both joins have the same input, which Spark then shuffles once.
    found = dict(docs.dtypes)
    docs = docs.select(*[c if found[c] == kind else F.col(c).cast(kind).alias(c) for c, kind in (("doc_id", "bigint"), ("text", "string"))])
    docs = docs.where("doc_id is not null")  # every row has one by now; said here, it holds for both joins
    runs = repeated_windows(docs, threshold).groupBy("doc_id").agg(F.collect_list(F.struct("first", "windows")).alias("runs"))
    marked = docs.join(runs, "doc_id", "left")

    def cut(rows: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {k: [] for k in ("n_bytes", "n_removed", "n_spans", "kept")}
        for text, marks in zip(rows["text"], rows["runs"], strict=True):
            data = np.frombuffer((text or "").encode(), np.uint8)
            edge = np.zeros(len(data) + 1, np.int64)
            if marks:
                first, windows = (np.array([m[k] for m in marks]) for k in ("first", "windows"))
                np.add.at(edge, first, 1)
                np.add.at(edge, first + windows + threshold - 1, -1)
            gone = np.cumsum(edge)[:-1] > 0
            values = len(data), int(gone.sum()), int((np.diff(np.r_[False, gone].astype(np.int8)) == 1).sum()), data[~gone].tobytes()
            for k, v in zip(out, values, strict=True):
                out[k].append(v)
        return {"doc_id": rows["doc_id"]} | out

    return map_rows(marked, cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
