"""Quality rules for documents as a short-circuit cascade, in SQL functions only.

Every rule rejects a document by one cheap measure.  A document needs only one
rejection, so the order of the rules decides how much work is done: each
rule's running time and share of rejected documents are measured on a sample,
and the rules that reject most per second come first.  The order never changes
which documents are kept.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import fenced, saved

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SAMPLE_ROWS = 500
# How often each rule is run over the sample while it is timed.
REPEATS = 20

# Name and SQL condition of each rule.  They read text, n_words, word_chars, n_symbols, n_lines and n_dup_lines.
RULES = {
    "symbols": "n_symbols > 0.1 * n_words",
    "repeated_lines": "n_dup_lines > 0.5 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "shouting": "char_length(regexp_replace(text, '[^A-ZÀ-ÖØ-Þ]+', '')) > 0.3 * word_chars",
    "exclamations": "char_length(text) - char_length(replace(text, '!', '')) > 0.3 * n_words",
    "few_letters": r"char_length(regexp_replace(text, '[^\\p{L}]+', '')) < 0.3 * word_chars",
}


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the counts that the rules and the report use.

    Words are runs of characters other than ASCII white space.
    ``n_repeat_words`` counts the words that lie in an eight-word window found
    twice or more in the text, first occurrences included.  Windows are told
    apart by 64-bit hashes.  A null text has no words.
    """
    w = WINDOW_WORDS
    words = F.array_remove(F.split("text", SPACE), "")
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.translate(x, " \t\n\x0b\x0c\r", "")) > 0)
    found = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = found.withColumns({"_words": words, "_lines": lines})
    found = found.select("doc_id", "text", F.size("_words").cast("long").alias("n_words"),
                         F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                         (F.char_length("text") - F.char_length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
                         F.size("_lines").cast("long").alias("n_lines"),
                         (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                         F.transform("_words", lambda x: F.xxhash64(x)).alias("_hashes"))
    windows = F.slice(F.transform("_hashes", lambda x, i: F.xxhash64(F.slice("_hashes", i + 1, w))), F.lit(1),
                      F.greatest(F.size("_hashes") - (w - 1), F.lit(0)))
    found = found.withColumn("_windows", windows).drop("_hashes")
    twice = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.sort_array(F.transform("_windows", lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    found = found.withColumn("_placed", F.when(twice, placed)).drop("_windows")
    same = lambda x, i: (F.get("_placed", i - 1)["h"].eqNullSafe(x["h"])) | (F.get("_placed", i + 1)["h"].eqNullSafe(x["h"]))
    starts = F.when(F.col("_placed").isNotNull(), F.sort_array(F.transform(F.filter("_placed", same), lambda x: x["i"])))
    found = found.withColumn("_starts", starts).drop("_placed")
    covered = F.aggregate(
        F.transform("_starts", lambda x, i: F.least(F.lit(w), F.coalesce(F.get("_starts", i + 1) - x, F.lit(w))).cast("long")),
        F.lit(0).cast("long"), lambda a, x: a + x)
    return fenced(found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_starts"))


def rejects(rule: str) -> Column:
    return F.coalesce(F.expr(rule), F.lit(False))


def cascade_order(measures: DataFrame, rules: dict[str, str] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules' names, by documents rejected per second on ``sample_rows`` rows, most first."""
    sample = saved(measures.limit(sample_rows))
    often = sample.withColumn("_again", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))

    def timed(rule: str) -> tuple[float, int]:
        began = time.perf_counter()
        n = often.agg(F.count_if(rejects(rule))).first()[0]
        return time.perf_counter() - began, n

    timed("false")
    idle = timed("false")[0]
    gain = {}
    for name, rule in rules.items():
        seconds, rejected = timed(rule)
        gain[name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda name: -gain[name])


def judged(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Each document's counts, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of them in repeated
    windows.  ``kept``: neither that nor rejected by a rule.  ``docs`` has
    doc_id and text; one row per row of it, repeated and null ids included.
    """
    measures = measured(docs)
    order = cascade_order(measures, rules)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    kept = F.lit(True)
    for name in reversed(order):
        kept = F.when(rejects(rules[name]), F.lit(False)).otherwise(kept)
    return measures.withColumn("base_failed", failed).withColumn("kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(kept))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the base checks and every rule, with all their columns.

    Other columns may have any name; the row travels as one value beside the counts.
    """
    counted = docs.select(F.struct("*").alias("doc_id"), F.col("text"))
    return judged(counted).where("kept").select("doc_id.*")
