"""Language identification: sparse multinomial logistic regression on TF-IDF of character n-grams.

Texts are reduced to letters in lower case, everything else being a gap.
Runs of one to three characters are hashed into buckets; a bucket's value is
its share of the text's runs times its inverse document frequency, scaled to
unit length.  Weights are learned with follow-the-regularised-leader steps
under an elastic-net penalty, which leaves most of them at zero, and a
temperature fitted on examples set aside calibrates the scores.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import map_rows

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
# The most rows, over all languages, that the classifier is fitted on.
TRAINING_ROWS = 4_000
EPOCHS = 3
# Learning rate, its smoothing, and the penalties on absolute and squared weights.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.02, 0.01
# Characters whose n-grams are counted at once.
SLICE_CHARS = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For each code point: the lower-case letter, or a blank if it is no letter."""
    table = np.full(sys.maxunicode + 1, 32, np.uint32)
    for code in range(sys.maxunicode + 1):
        if (c := chr(code)).isalpha():
            table[code] = ord(c.lower()[0])
    return table


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that a text's n-grams fall in, and how many fall in each; empty for a text without letters."""
    counts = np.zeros(BUCKETS, np.int64)
    codes = _letters()[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]
    if not (codes != 32).any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
    for start in range(0, len(codes), SLICE_CHARS):
        hashed = codes[start:start + SLICE_CHARS + 2] * np.uint32(0x9E3779B1)
        own = min(SLICE_CHARS, len(codes) - start)
        for n in range(3):
            if n:
                hashed = (hashed[:-1] ^ (hashed[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + codes[start + n:start + n + len(hashed) - 1]
            buckets = (hashed[:own] * np.uint32(0xC2B2AE35)) >> np.uint32(32 - BUCKET_BITS)
            counts += np.bincount(buckets, minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found]


def tfidf(found: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = counts / counts.sum() * idf[found]
    return values / max(float(np.sqrt(values @ values)), 1e-12)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts each bucket occurs, over all rows; summed by Spark, one row per bucket and task."""
    def count(batches):
        import pyarrow as pa

        seen = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen[ngram_counts(text.as_py())[0]] += 1
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["bucket", "n"])

    total = np.zeros(BUCKETS)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


class LanguageModel:
    """Weights, inverse document frequencies, languages and temperature."""

    def __init__(self, languages: list[str], idf: np.ndarray):
        self.languages, self.idf, self.temperature = languages, idf, 1.0
        self.weights = np.zeros((BUCKETS, len(languages)), np.float32)

    def logits(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return tfidf(found, counts, self.idf) @ self.weights[found]

    def predict(self, text: str | None) -> tuple[str, float]:
        found, counts = ngram_counts(text)
        if not len(found) or not self.languages:
            return "und", 0.0
        p = _softmax(self.logits(found, counts) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]], languages: list[str], idf: np.ndarray) -> LanguageModel:
    """Learn from (buckets, counts, language) examples; every fifth one is set aside to fit the temperature."""
    model = LanguageModel(languages, idf)
    learn, aside = [e for k, e in enumerate(examples) if k % 5], examples[::5]
    z, n = np.zeros((BUCKETS, len(languages))), np.zeros((BUCKETS, len(languages)))
    order = np.random.default_rng(11)
    for _ in range(EPOCHS):
        for k in order.permutation(len(learn)):
            found, counts, label = learn[k]
            x = tfidf(found, counts, idf)
            zf, nf = z[found], n[found]
            w = np.where(np.abs(zf) <= L1, 0, -(zf - np.sign(zf) * L1) / ((BETA + np.sqrt(nf)) / ALPHA + L2))
            error = _softmax(x @ w)
            error[label] -= 1
            g = x[:, None] * error
            z[found] += g - (np.sqrt(nf + g * g) - np.sqrt(nf)) / ALPHA * w
            n[found] += g * g
    model.weights = np.where(np.abs(z) <= L1, 0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2)).astype(np.float32)
    if aside:
        logits, labels = np.array([model.logits(f, c) for f, c, _ in aside]), np.array([y for *_, y in aside])
        losses = {t: -np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in np.geomspace(0.05, 5, 40)}
        model.temperature = float(min(losses, key=losses.get))
    return model


def train(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang); rows without a language are left out.

    Document frequencies cover all rows.  The weights are fitted on about
    ``training_rows`` of them at most, an equal number for each language where
    there are enough, picked by a hash of doc_id.
    """
    docs = docs.where("lang is not null").select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    frequencies = document_frequencies(docs)
    idf = np.log((1 + sum(sizes.values())) / (1 + frequencies)) + 1
    picked = F.lit(False)
    for lang, n in sizes.items():
        share = min(1.0, training_rows / len(sizes) / n)
        picked = picked | ((F.col("lang") == lang) & (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < max(1, round(share * (1 << 20)))))

    def features(rows: dict[str, list]) -> dict[str, list]:
        found = [ngram_counts(t) for t in rows["text"]]
        return {"doc_id": rows["doc_id"], "lang": rows["lang"], "found": [f for f, _ in found], "counts": [c for _, c in found]}

    rows = map_rows(docs.where(picked), features, "doc_id long, lang string, found array<int>, counts array<int>").collect()
    rows.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"], r["lang"]))
    examples = [(np.array(r["found"]), np.array(r["counts"]), languages.index(r["lang"])) for r in rows if r["found"]]
    return fit(examples, languages, idf)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score): the likeliest language of each whole text and its calibrated probability.

    ``und`` with score 0 for a text that is null or has no letter, or if the
    model has learned no language.  One row per row of ``docs``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def guess(rows: dict[str, list]) -> dict[str, list]:
        found = [shared.value.predict(t) for t in rows["text"]]
        return {"doc_id": rows["doc_id"], "lang_pred": [x for x, _ in found], "score": [p for _, p in found]}

    return map_rows(docs.select("doc_id", "text"), guess, "doc_id long, lang_pred string, score double")


def cross_checked(docs: DataFrame) -> DataFrame:
    """Predictions for every document by a model that has not seen a fifth of them.

    ``held_out`` marks that fifth: the documents whose id, as text, has a
    CRC-32 divisible by 5.
    """
    aside = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs.where(~F.coalesce(aside, F.lit(True))))
    found = identify(docs, model)
    return found.select("doc_id", F.coalesce(aside, F.lit(False)).alias("held_out"), "lang_pred", "score")
