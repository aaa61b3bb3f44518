"""Passages of benchmark texts inside training documents, to be removed before training.

Every run of ten words of a benchmark text is a phrase; a shorter text is one
phrase.  Documents are read in shards.  Each shard gets a full-text index in
which all phrases are looked up at once; the words that they cover merge into
spans.  Words that no phrase has end a stretch, and stretches shorter than the
shortest phrase hold none, so neither goes into the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .fm_index import FMIndex
from .tables import as_batch, saved

PHRASE_WORDS = 10
# Documents are indexed together until they hold so many words.
SHARD_WORDS = 2_000_000
# Benchmark texts are looked up in blocks of about so many bytes; each block is sent to every executor.
BLOCK_BYTES = 8_000_000

_FOUND = "doc_id long, n_words long, spans array<struct<start:long,end:long>>, items array<string>"
# Letters and digits stay, A-Z in lower case; all other ASCII characters separate words.
_WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


class Phrases:
    """The phrases of some benchmark texts, as rows of word numbers, and which items have each."""

    def __init__(self, items: list[tuple[str | None, bytes]], size: int):
        self.word_numbers: dict[bytes, int] = {}
        numbers: dict[tuple[int, ...], set[str | None]] = {}
        for item, text in items:
            words = [self.word_numbers.setdefault(w, len(self.word_numbers) + 1) for w in words_of(text)]
            for start in range(max(1, len(words) - size + 1) if words else 0):
                numbers.setdefault(tuple(words[start:start + size]), set()).add(item)
        self.items = [sorted(x for x in found if x is not None) for found in numbers.values()]
        self.lengths = np.array([len(p) for p in numbers], np.int64)
        self.rows = np.array([(0,) * (size - len(p)) + p for p in numbers], np.int64).reshape(-1, size)

    def in_shard(self, texts: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, set[str]]]:
        """(text, spans, items) for each text with a phrase; texts are given as word numbers, 0 for words of no phrase."""
        if not len(self.rows):
            return
        words = np.concatenate([x for t in texts for x in (t, [0])]).astype(np.int64)
        edges = np.flatnonzero(np.diff(words != 0, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        enough = ends - starts >= self.lengths.min()
        starts, sizes = starts[enough], (ends - starts)[enough] + 1  # each with the 0 after it
        if not len(starts):
            return
        place = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        phrase, at = FMIndex(words[place], len(self.word_numbers)).find(self.rows, self.lengths)
        begins = place[at]
        covered = np.zeros(len(words) + 1, np.int64)
        np.add.at(covered, begins, 1)
        np.add.at(covered, begins + self.lengths[phrase], -1)
        edges = np.flatnonzero(np.diff(np.cumsum(covered) > 0, prepend=False, append=False)).reshape(-1, 2)
        first = np.cumsum([0, *(len(t) + 1 for t in texts)])
        pairs = np.unique(np.stack([np.searchsorted(first, begins, "right") - 1, phrase], 1), axis=0)
        span_text = np.searchsorted(first, edges[:, 0], "right") - 1
        for text in np.unique(span_text).tolist():
            mine = pairs[slice(*np.searchsorted(pairs[:, 0], [text, text + 1])), 1]
            yield text, edges[span_text == text] - first[text], set().union(*(self.items[p] for p in mine.tolist()))


def merged_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, those that touch joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _looked_up(docs: DataFrame, items: list[tuple[str | None, bytes]], size: int, keep_text: bool) -> DataFrame:
    """``docs`` (doc_id, text, spans, items) with what these benchmark texts add."""
    schema = _FOUND + (", text binary" if keep_text else "")
    types = to_arrow_schema(StructType.fromDDL(schema))
    sent = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases(sent.value, size)
        rows: dict[str, list] = {f.name: [] for f in types}
        texts: list[np.ndarray] = []

        def shard() -> pa.RecordBatch:
            for k, spans, found in phrases.in_shard(texts):
                before = [(s["start"], s["end"]) for s in rows["spans"][k]]
                rows["spans"][k] = [{"start": s, "end": e} for s, e in merged_spans(before + list(map(tuple, spans.tolist())))]
                rows["items"][k] = sorted(found.union(rows["items"][k]))
            return as_batch(rows, types)

        held = 0
        for batch in batches:
            for row in range(batch.num_rows):
                doc_id, text, spans, items = (batch.column(c)[row].as_py() for c in ("doc_id", "text", "spans", "items"))
                words = words_of(text)
                texts.append(np.fromiter(map(phrases.word_numbers.get, words, repeat(0)), np.int32, len(words)))
                for name, value in (("doc_id", doc_id), ("n_words", len(words)), ("spans", spans), ("items", items), ("text", text)):
                    if name in rows:
                        rows[name].append(value)
                held += len(words) + 1
                if held >= SHARD_WORDS:
                    yield shard()
                    rows, texts, held = {f.name: [] for f in types}, [], 0
        if texts:
            yield shard()

    return docs.mapInArrow(run, schema)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, phrase_words: int = PHRASE_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, n_words, spans, items) of every row of ``docs`` (doc_id, text), against ``benchmark`` (item_id, text).

    ``spans`` holds first word and end of each passage to remove, ``items`` the
    item ids, as text, with a phrase in the document.  Words are runs of
    ASCII letters and digits and of all other characters beyond ASCII; A-Z count as a-z.  Null texts have no words.  Benchmark
    rows with the same id are one item; those without an id mark words but are not listed.
    Repeated documents each get their row.  A benchmark too large for one
    block takes one pass over the documents per block.
    """
    texts = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text")).where("text is not null").distinct()
    blocks = max(1, -(-(texts.agg(F.sum(F.length("text"))).first()[0] or 0) // block_bytes))
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), F.expr("cast(array() as array<struct<start:long,end:long>>)").alias("spans"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    for k in range(blocks):
        block = [(r["item_id"], bytes(r["text"])) for r in texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()]
        found = _looked_up(found, block, phrase_words, keep_text=k + 1 < blocks)
        if k + 1 < blocks:
            found = saved(found)
    return found
