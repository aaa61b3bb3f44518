"""Near-duplicate documents by SimHash, compared exactly in tiles.

A document's fingerprint has 64 bits; each shingle of its words votes on all
of them with its own hash.  Documents whose fingerprints differ in few bits
are linked, and linked documents form groups.

Comparing every fingerprint with every other is cut down in two exact ways.
Two fingerprints that differ in at most ``max_distance`` bits agree wholly in
two or more of ``max_distance + 2`` blocks of bits, so only fingerprints that
share two blocks meet (one table for each pair of blocks).  Those that meet
are sorted by population count and compared in tiles with an exclusive-or and
a bit count; tiles whose population counts differ by more than the distance
are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .tables import map_rows, saved

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
TILE = 1024
# Shingles whose bits are counted at once.
VOTES_AT_ONCE = 65_536


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: bit i is set if it is set in over half of its shingles' hashes.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case.  A text with fewer words than a shingle is one shingle; one without
    words (or null) has fingerprint zero.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[shingle_words - 1:].tolist() or [len(joined)]
    starts = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for k in range(0, len(last), VOTES_AT_ONCE):
        hashes = np.array([digest(joined[i:j], HASH_SEED) for i, j in
                           zip(starts[k:k + VOTES_AT_ONCE], last[k:k + VOTES_AT_ONCE], strict=True)], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(last), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, fingerprint): one row per row of ``docs``, the fingerprint's bits as a signed long."""
    def of(rows: dict[str, list]) -> dict[str, list]:
        prints = np.array([text_fingerprint(t, shingle_words) for t in rows["text"]], np.uint64)
        return {"doc_id": rows["doc_id"], "text_hash": rows["text_hash"], "fingerprint": prints.view(np.int64)}

    picked = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return map_rows(picked.withColumn("text_hash", F.xxhash64("text")), of, "doc_id long, text_hash long, fingerprint long")


def _groups_in_run(prints: np.ndarray, counts: np.ndarray, max_distance: int) -> np.ndarray:
    """For fingerprints sorted by population count: the index of the first one each is linked to."""
    label = np.arange(len(prints))
    for i in range(0, len(prints), TILE):
        for j in range(i, len(prints), TILE):
            if int(counts[j]) - int(counts[min(i + TILE, len(prints)) - 1]) > max_distance:
                break
            apart = np.bitwise_count(prints[i:i + TILE, None] ^ prints[None, j:j + TILE])
            x, y = np.nonzero(apart <= max_distance)
            x, y = x + i, y + j
            while True:
                p, q = label[x], label[y]
                open_ = p != q
                if not open_.any():
                    break
                np.minimum.at(label, np.maximum(p, q)[open_], np.minimum(p, q)[open_])
                while (label[label] != label).any():
                    label = label[label]
    return label


def _links(max_distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[np.ndarray] = [np.zeros(0, np.int64), np.zeros(0, np.uint64)]

        def linked(tables: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            counts = np.bitwise_count(prints)
            cuts = np.flatnonzero(np.diff(tables)) + 1
            starts, ends = np.r_[0, cuts], np.r_[cuts, len(tables)]
            a, b = [prints[:0]], [prints[:0]]
            for s, e in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
                first = _groups_in_run(prints[s:e], counts[s:e], max_distance)
                moved = np.flatnonzero(first != np.arange(e - s))
                a.append(prints[s:e][moved])
                b.append(prints[s:e][first[moved]])
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])

        for batch in batches:
            tables = np.concatenate([rest[0], batch.column(0).to_numpy(zero_copy_only=False)])
            prints = np.concatenate([rest[1], batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
            whole = int(np.searchsorted(tables, tables[-1])) if len(tables) else 0  # the last run may go on
            rest = [tables[whole:], prints[whole:]]
            if whole:
                yield linked(tables[:whole], prints[:whole])
        if len(rest[0]):
            yield linked(*rest)

    return run


def fingerprint_links(prints: DataFrame, column: str = "fingerprint", max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to join all within ``max_distance`` bits.

    Every pair of fingerprints within the distance ends up connected, directly
    or through others; within a run of fingerprints that share two blocks one
    link for each is kept rather than all pairs.  Null fingerprints have no links.
    """
    parts = max_distance + 2
    edges = [64 * k // parts for k in range(parts + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    tables = F.array(*[F.xxhash64(F.lit(k), F.col("p").bitwiseAND(F.lit(signed[i] | signed[j])))
                       for k, (i, j) in enumerate(combinations(range(parts), 2))])
    spread = (prints.select(F.col(column).alias("p")).where(F.col("p").isNotNull()).distinct()
              .select(F.explode(tables).alias("table"), "p").repartition("table")
              .sortWithinPartitions("table", F.bit_count("p"), "p"))
    return spread.mapInArrow(_links(max_distance), "a long, b long").distinct()


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle_words: int, max_distance: int) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component_id), one row per row of ``docs``."""
    prints = saved(fingerprints(docs, doc_id, text, shingle_words))
    groups = connected_components(fingerprint_links(prints, max_distance=max_distance))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    first = first.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    least = first.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = first.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id): each document's group of near duplicates.

    ``component_id`` is the smallest doc_id reachable over links, the document
    itself included.  One row per row of ``docs``; a null text counts as
    empty, all documents without words are linked, rows with a null doc_id
    take part but never name a group.  An empty table gives an empty result.
    """
    return _grouped(docs, doc_id, text, shingle_words, max_distance).drop("text_hash")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: of each group the document with the smallest id stays.

    Rows without an id stay; so do repeated rows of a document that stays.
    Different texts with the same id are judged each on its own.
    """
    groups = _grouped(docs, "doc_id", "text", SHINGLE_WORDS, MAX_DISTANCE)
    gone = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_gone"), "text_hash").distinct()
    match = (docs["doc_id"].cast("long") == gone["_gone"]) & (F.xxhash64(docs["text"].cast("string")) == gone["text_hash"])
    return docs.join(gone, match, "left_anti")
