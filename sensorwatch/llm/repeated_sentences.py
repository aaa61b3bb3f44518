"""Removal of passages that repeat across or within documents, by spans of consecutive sentences.

From every sentence on, the shortest span of two or more sentences with at
least twenty words is hashed, and so is the shortest that ends with it.
Together they cover all of every longer passage that repeats, whatever the
length of its last sentences.  Long sentences are cut into parts where their
own words say so, so a passage set into the middle of one is cut as elsewhere.  Spans found more than once anywhere keep their
first occurrence, by document id and place; sentences that any later
occurrence covers are removed.
"""

from __future__ import annotations

import re
from operator import itemgetter
from zlib import crc32

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .tables import by_own_ids, map_rows

MIN_SENTENCES = 2
MIN_WORDS = 20
# Sentences with more words are cut, after about every sixth word and at the latest after so many.
LONG_SENTENCE = 16

# A sentence goes up to its closing marks or line end and takes the white space after them.
_SENTENCE = re.compile(r"[^.!?\n]*+(?:[.!?]++|\n|\Z)\s*+")


_WORD = re.compile(r"\s*+\S++\s*+")


def _parts(sentence: str) -> list[str]:
    if len(sentence.split(None, LONG_SENTENCE)) <= LONG_SENTENCE:
        return [sentence]
    words, parts, start = _WORD.findall(sentence), [], 0
    cuts = [k for k, word in enumerate(words, 1) if crc32(word.strip().encode()) % 6 == 0]
    for cut in (*cuts, len(words)):
        while start < cut:
            end = min(start + LONG_SENTENCE, cut)
            parts.append("".join(words[start:end]))
            start = end
    return parts


def sentences(text: str | None) -> list[str]:
    """The text cut into sentences, long ones into parts; joined, they give the text again."""
    return [p for s in _SENTENCE.findall(text or "") if s for p in _parts(s)]


def sentence_spans(parts: list[str], min_sentences: int = MIN_SENTENCES, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(hash, first, last): the shortest spans that begin at or end with each sentence, where the text is long enough; each once.

    Case and the kind of white space make no difference.  Pieces without a
    word belong to no span of their own but may lie inside one; one that
    begins the text goes with what follows it.
    """
    words = [" ".join(p.lower().split()).encode() for p in parts]
    full = [i for i, w in enumerate(words) if w]
    words = [words[i] for i in full]
    joined = b" ".join(words)
    total = np.cumsum([0, *(w.count(b" ") + 1 for w in words)])
    places = np.cumsum([0, *(len(w) + 1 for w in words)]).tolist()
    ends = np.maximum(np.searchsorted(total, total[:-1] + min_words), np.arange(len(full)) + min_sentences)
    starts = np.minimum(np.searchsorted(total, total[1:] - min_words, "right") - 1, np.arange(len(full)) + 1 - min_sentences)
    found = {(i, j) for i, j in enumerate(ends.tolist()) if j <= len(full)} | {(i, j) for j, i in enumerate(starts.tolist(), 1) if i >= 0}
    digest = xxhash.xxh64_intdigest
    return [(digest(joined[places[i]:places[j] - 1]) - (1 << 63), full[i] if i else 0, full[j - 1]) for i, j in sorted(found)]


def spans(docs: DataFrame) -> DataFrame:
    """(known, span, doc_id, first, last): every hashed span of every document with an id.

    Of equal spans in texts that are read together, all but the first are
    ``known`` to repeat and need no comparison.  Their ``span`` is the doc_id,
    so that the places of a very common span don't all come together.
    """
    def of(rows: dict[str, list]) -> dict[str, list]:
        found = [(d, a, b, h) for d, t in sorted(zip(rows["doc_id"], rows["text"], strict=True), key=itemgetter(0))
                 for h, a, b in sentence_spans(sentences(t))]
        found.sort(key=itemgetter(0, 1))
        owner: dict[int, tuple[int, int]] = {}
        known = [owner.setdefault(h, (d, a)) != (d, a) for d, a, _, h in found]
        return {"known": known, "span": [x[0] if k else x[3] for k, x in zip(known, found, strict=True)],
                "doc_id": [x[0] for x in found], "first": [x[1] for x in found], "last": [x[2] for x in found]}

    return map_rows(docs.select("doc_id", "text").where("doc_id is not null"), of,
                    "known boolean, span long, doc_id long, first int, last int", 1024)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, marks): for documents that repeat an earlier span, the (first, last) sentences of those spans."""
    place = F.rank().over(Window.partitionBy("known", "span").orderBy("doc_id", "first"))
    later = spans(docs).withColumn("_place", place).where("known or _place > 1")
    return later.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("marks"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_sentences, n_removed): the texts without the sentences that repeat earlier spans.

    Null texts stay null.  Rows with a null doc_id stay as they are and lend
    no spans.  Rows with the same doc_id and text count as one document: they
    don't repeat each other.  Different texts with one id are documents of their
    own.  A column ``row``, if there is one, is passed on.
    """
    return by_own_ids(docs, _without_repeats, share_equal=True)


def _without_repeats(docs: DataFrame) -> DataFrame:
    more = [c for c in docs.columns if c == "row"]
    marked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *more)
    schema = StructType.fromDDL("doc_id long, text string, n_sentences long, n_removed long")
    for c in more:
        schema.add(marked.schema[c])
    marked = marked.join(repeated_spans(marked), "doc_id", "left")

    def cut(rows: dict[str, list]) -> dict[str, list]:
        texts, counts, removed = [], [], []
        for text, marks in zip(rows["text"], rows["marks"], strict=True):
            parts = sentences(text)
            gone = np.zeros(len(parts) + 1, int)
            for m in marks or ():
                gone[min(m["first"], len(parts))] += 1
                gone[min(m["last"] + 1, len(parts))] -= 1
            gone = np.cumsum(gone)[:-1] > 0
            texts.append(text if text is None or not gone.any() else "".join(p for p, g in zip(parts, gone, strict=True) if not g))
            counts.append(len(parts))
            removed.append(int(gone.sum()))
        return {"doc_id": rows["doc_id"], "text": texts, "n_sentences": counts, "n_removed": removed} | {c: rows[c] for c in more}

    return map_rows(marked, cut, schema)
