"""SimHash fingerprints of texts, and the search for those within a Hamming radius, in SQL functions only.

A text's terms are its runs of three words.  Each term's 64-bit hash votes on
every bit, for or against, with the length of the term's first word as its
weight: long words say more about a text than short ones.  The votes of two
bits are summed in one long, so a text needs 32 sums.

The search keeps the fingerprints in permuted block tables: the 64 bits are
cut into ``radius + 2`` blocks, and there is one table for each pair of blocks,
keyed by their bits.  Fingerprints within the radius agree in at least one of
those pairs, so looking a fingerprint up in every table finds them all.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RADIUS = 3
_TWO_BITS = (1 << 32) + 1


def term_votes(text: Column) -> Column:
    """The text's terms as an array of (term, weight): a hash of three words from each word on."""
    words = F.array_remove(F.split(F.lower(text), r"\s+"), "")
    hashed = F.transform(words, lambda w: F.struct(F.xxhash64(w).alias("h"), F.char_length(w).cast("long").alias("n")))
    # A one-element array keeps the hashed words from being computed again for every term.
    return F.flatten(F.transform(F.array(hashed), lambda a: F.transform(a, lambda x, i: F.struct(
        F.xxhash64(x["h"], F.get(a, i + 1)["h"], F.get(a, i + 2)["h"]).alias("term"), x["n"].alias("weight")))))


def vote(texts: DataFrame, keys: list[str], text: str, out: str = "fingerprint") -> DataFrame:
    """``keys`` and ``out``: one fingerprint for each distinct value of ``keys``, which must determine the text.

    A bit is set if terms of more than half the weight have it set.  Texts
    without words (null ones too) have fingerprint zero.
    """
    terms = texts.select(*keys, F.explode_outer(term_votes(F.col(text))).alias("_v"))
    terms = terms.select(*keys, F.coalesce("_v.term", F.lit(0)).alias("_t"), F.coalesce("_v.weight", F.lit(0)).alias("_w"))
    sums = [F.sum(F.shiftrightunsigned("_t", k).bitwiseAND(F.lit(_TWO_BITS)) * F.col("_w")).alias(f"_s{k}") for k in range(32)]
    summed = terms.groupBy(*keys).agg(F.sum("_w").alias("_all"), *sums)
    bit = lambda votes, k: F.when(votes * 2 > F.col("_all"), F.call_function("shiftleft", F.lit(1).cast("long"), k)).otherwise(F.lit(0).cast("long"))
    two = F.transform(F.array(*[f"_s{k}" for k in range(32)]), lambda s, k: bit(s.bitwiseAND(F.lit((1 << 32) - 1)), k).bitwiseOR(
        bit(F.shiftrightunsigned(s, 32), k + 32)))
    bits = F.aggregate(two, F.lit(0).cast("long"), lambda a, x: a.bitwiseOR(x))
    return summed.select(*keys, bits.alias(out))


def likeness(a: Column, b: Column) -> Column:
    """The share of bits in which two fingerprints agree, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def block_tables(prints: DataFrame, column: str, radius: int = RADIUS) -> DataFrame:
    """``prints`` once for each pair of blocks, with the pair's bits hashed into ``_block``."""
    parts = radius + 2
    edges = [64 * k // parts for k in range(parts + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = [F.xxhash64(F.lit(k), F.col(column).bitwiseAND(F.lit(signed[i] | signed[j])))
            for k, (i, j) in enumerate(combinations(range(parts), 2))]
    return prints.withColumn("_block", F.explode(F.array(*keys)))


def within_radius(queries: DataFrame, prints: DataFrame, column: str = "fingerprint", radius: int = RADIUS) -> DataFrame:
    """(query, found, distance): for each distinct query fingerprint, all distinct ones within ``radius`` bits.

    A fingerprint finds itself if ``prints`` has it.  Nulls neither search nor are found.
    """
    q = block_tables(queries.select(F.col(column).alias("query")).dropna().distinct(), "query", radius)
    p = block_tables(prints.select(F.col(column).alias("found")).dropna().distinct(), "found", radius)
    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("found")))
    return q.join(p, "_block").where(distance <= radius).select("query", "found", distance.alias("distance")).distinct()
