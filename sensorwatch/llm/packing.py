"""Packing tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut; everything else stays whole, so the
task is bin packing.  The pieces are dealt into groups of a few thousand by a
hash.  Each group is packed by a grouping genetic algorithm on several
islands: a crossover takes whole well-filled sequences from one parent, drops
the other parent's sequences that share documents with them, and puts the
displaced documents back where they fit best.  Between epochs each island
passes its best packing to the next one.  Then the least-filled sequences of
many groups are packed again together, until one group is left, so that the
room left at the end of each group is filled too.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left, insort
from functools import lru_cache
from unicodedata import normalize

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .tables import CHUNK_ROWS, map_rows, saved

SEQUENCE_TOKENS = 4096
END_ID = 1
GROUP_PIECES = 4096
# So many groups give so many of their least-filled sequences to one group of the next round.
JOINED_GROUPS = 32
LOOSE_SEQUENCES = 2
ISLANDS = 2
ISLANDS_PER_TASK = 8
EPOCHS = 2
POPULATION = 4
GENERATIONS = 12
# Parts of words whose ids a task remembers, and the longest it remembers.
CACHED_WORDS = 500_000
CACHED_CHARS = 48
ENCODED_AT_ONCE = 4_000


def word_parts(word: str) -> tuple[str, str]:
    """A word without the marks at its end, and these marks: the tokenizer parts them itself, and A-Z count as a-z for it."""
    stem = word.rstrip(".,;:!?")
    if stem.isascii():
        return (stem.lower(), word[len(stem):]) if stem[-1:].isalnum() else (word, "")
    last = normalize("NFC", stem[-1]).lower()[-1]  # some letters come apart into a letter and a mark
    return (stem, word[len(stem):]) if last.isalnum() else (word, "")


class WordEncoder:
    """Ids of texts, for a tokenizer that drops white space and case and parts words from the marks after them."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.known: dict[str, bytes] = {}

    def _encode(self, parts: list[str]) -> None:
        for start in range(0, len(parts), ENCODED_AT_ONCE):
            some = parts[start:start + ENCODED_AT_ONCE]
            for part, encoded in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False), strict=True):
                self.known[part] = array("I", encoded.ids).tobytes()

    def texts(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; each distinct part of a word is encoded once, and remembered while there is room."""
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        parts = {word: word_parts(word) for word in set().union(*split)}
        new = list({p for both in parts.values() for p in both}.difference(self.known))
        self._encode(new)
        ids = {word: self.known[stem] + self.known[marks] for word, (stem, marks) in parts.items()}
        found = [np.frombuffer(b"".join(map(ids.__getitem__, words)), "<u4") for words in split]
        full = len(self.known) > CACHED_WORDS
        for part in new:
            if full or len(part) > CACHED_CHARS:
                del self.known[part]
        return found


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's ids and an end id, cut where a sequence is full.

    ``ids`` are little-endian unsigned 32-bit integers.  A null text counts as
    empty and gives the end id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(rows: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {k: [] for k in ("doc_id", "piece", "start", "length", "ids")}
        for doc_id, ids in zip(rows["doc_id"], word_encoder(tokenizer.value).texts(rows["text"]), strict=True):
            ids = np.append(ids, np.array([end_id], "<u4"))
            for piece, start in enumerate(range(0, len(ids), sequence_tokens)):
                part = ids[start:start + sequence_tokens]
                for k, v in zip(out, (doc_id, piece, start, len(part), part.tobytes()), strict=True):
                    out[k].append(v)
        return out

    return map_rows(docs.select("doc_id", "text"), cut, "doc_id long, piece int, start long, length long, ids binary", chunk_rows=2 * CHUNK_ROWS)


def put_best_fit(bins: list[list[int]], items: list[int], lengths: list[int], capacity: int) -> list[list[int]]:
    """Put the items, longest first, each where it leaves the least room; new bins only where none has room."""
    room = sorted((capacity - sum(lengths[i] for i in b), k) for k, b in enumerate(bins))
    for i in sorted(items, key=lambda i: -lengths[i]):
        at = bisect_left(room, (lengths[i], -1))
        left, k = room.pop(at) if at < len(room) else (capacity, len(bins))
        if k == len(bins):
            bins.append([])
        bins[k].append(i)
        insort(room, (left - lengths[i], k))
    return bins


def fitness(bins: list[list[int]], lengths: list[int], capacity: int) -> float:
    """Mean squared fill: full bins beside a nearly empty one score better than evenly filled ones."""
    return sum((sum(lengths[i] for i in b) / capacity) ** 2 for b in bins) / max(1, len(bins))


def crossover(a: list[list[int]], b: list[list[int]], lengths: list[int], capacity: int, random: np.random.Generator) -> list[list[int]]:
    """``a`` with some of the well-filled bins of ``b``; what they displace is put back by best fit."""
    full = sorted(b, key=lambda x: -sum(lengths[i] for i in x))[: max(1, len(b) * 3 // 4)]
    taken = [full[k] for k in random.permutation(len(full))[: max(1, len(full) // 2)]]
    inside = {i for x in taken for i in x}
    kept = [x for x in a if inside.isdisjoint(x)]
    displaced = [i for x in a if not inside.isdisjoint(x) for i in x if i not in inside]
    return put_best_fit([list(x) for x in (*taken, *kept)], displaced, lengths, capacity)


def evolve(lengths: list[int], capacity: int, seeds: list[list[list[int]]], random: np.random.Generator) -> list[list[int]]:
    """The best packing after some generations, beginning with ``seeds``, best fit unless there are several, and packings with shuffled beginnings."""
    n, least = len(lengths), -(-sum(lengths) // capacity)
    pool = [*seeds, *([] if len(seeds) > 1 else [put_best_fit([], list(range(n)), lengths, capacity)])]
    score = lambda x: (-len(x), fitness(x, lengths, capacity))
    if min(map(len, pool)) > least:
        while len(pool) < POPULATION:
            first = random.permutation(n)[: n // 4].tolist()
            started = put_best_fit([], first, lengths, capacity)
            pool.append(put_best_fit(started, list(set(range(n)).difference(first)), lengths, capacity))
        for _ in range(GENERATIONS):
            pool.sort(key=score, reverse=True)
            if len(pool[0]) <= least:
                break
            a, b = random.choice(len(pool), 2, replace=False)
            pool[-1] = max(pool[-1], crossover(pool[a], pool[b], lengths, capacity, random), key=score)
    return max(pool, key=score)


def _evolved(state: DataFrame, epoch: int, capacity: int, tasks: int) -> DataFrame:
    """One epoch on every island; the sequences are numbered from the least filled on.  The rows are small and the work on them is not, so the number of tasks is given."""
    def run(rows: dict[str, list]) -> dict[str, list]:
        out = []
        for group, island, lengths, seeds in zip(rows["group"], rows["island"], rows["lengths"], rows["seeds"], strict=True):
            started = []
            for numbers in seeds:
                bins: list[list[int]] = [[] for _ in range(max(numbers) + 1)]
                for item, k in enumerate(numbers):
                    bins[k].append(item)
                started.append([b for b in bins if b])
            best = evolve(lengths, capacity, started, np.random.default_rng([epoch, island, group]))
            numbers = np.zeros(len(lengths), int)
            for k, b in enumerate(sorted(best, key=lambda b: sum(lengths[i] for i in b))):
                numbers[b] = k
            out.append((numbers.tolist(), len(best), fitness(best, lengths, capacity)))
        return {"group": rows["group"], "island": rows["island"], "best": [x[0] for x in out],
                "n_bins": [x[1] for x in out], "fitness": [x[2] for x in out]}

    return map_rows(state.select("group", "island", "lengths", "seeds").repartition(tasks, "group", "island"), run,
                    "group long, island int, best array<int>, n_bins int, fitness double", chunk_rows=4)


def _packed_groups(dealt: DataFrame, groups: int, capacity: int) -> DataFrame:
    """(group, number, item): the sequence of its group in which each item lies; from (group, item, before), ``before`` its sequence so far or null."""
    items = saved(dealt.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("item", "before")), asc=False).alias("items")))
    lengths: Column = F.transform("items", lambda x: x["item"]["_n"])
    before = F.transform("items", lambda x: x["before"])
    islands = items.select("group", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), lengths.alias("lengths"), before.alias("before"))
    state = islands.withColumn("seeds", F.when(F.col("before")[0].isNull(), F.array().cast("array<array<int>>")).otherwise(F.array("before")))
    tasks = -(-groups * ISLANDS // ISLANDS_PER_TASK)
    best = saved(_evolved(state, 0, capacity, tasks))
    for epoch in range(1, EPOCHS):
        migrated = best.select("group", F.expr(f"(island + 1) % {ISLANDS}").cast("int").alias("island"), F.col("best").alias("elite"))
        seeds = best.join(migrated, ["group", "island"]).select("group", "island", F.array("best", "elite").alias("seeds"))
        best = saved(_evolved(islands.join(seeds, ["group", "island"]), epoch, capacity, tasks))
    won = best.groupBy("group").agg(F.max_by("best", F.struct(-F.col("n_bins"), "fitness", "island")).alias("best"))
    placed = items.join(won, "group").select("group", F.explode(F.arrays_zip("items", "best")).alias("_x"))
    return placed.select("group", F.col("_x.best").alias("number"), F.col("_x.items.item").alias("item"))


def pack(pieces: DataFrame, length: str = "length", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: which sequence holds each piece, and where in it.

    No piece may be longer than ``capacity``.  The pieces of a sequence lie
    gapless from offset 0.  Columns must not be named sequence_id or offset.
    """
    names = pieces.columns
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    dealt = pieces.select(F.pmod(F.xxhash64(*names), F.lit(groups)).alias("group"), F.struct(F.col(length).cast("int").alias("_n"), *names).alias("item"),
                          F.lit(None).cast("int").alias("before"))
    placed, earlier = None, 0
    while True:
        packed = _packed_groups(dealt, groups, capacity)
        final = packed if groups == 1 else packed.where(F.col("number") >= LOOSE_SEQUENCES)
        final = final.select(((F.col("group") + earlier) * (1 << 32) + F.col("number")).alias("sequence_id"), F.col("item").alias("_item"))
        placed = final if placed is None else placed.unionByName(final)
        if groups == 1:
            break
        dealt = packed.where(F.col("number") < LOOSE_SEQUENCES).select(
            F.floor(F.col("group") / JOINED_GROUPS).alias("group"), "item",
            (F.col("group") % JOINED_GROUPS * LOOSE_SEQUENCES + F.col("number")).cast("int").alias("before"))
        groups, earlier = -(-groups // JOINED_GROUPS), earlier + groups
    sequences = placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list("_item"), asc=False).alias("_items"))
    offsets = F.transform("_items", lambda x, i: F.struct(x.alias("item"), F.aggregate(
        F.slice("_items", F.lit(1), i), F.lit(0).cast("long"), lambda a, y: a + y["_n"]).alias("offset")))
    out = sequences.select("sequence_id", F.explode(offsets).alias("_y"))
    return out.select(*[F.col("_y.item")[n].alias(n) for n in names], "sequence_id", F.col("_y.offset").alias("offset"))


def packed_documents(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document lies: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    pieces = token_pieces(docs, tokenizer_file, sequence_tokens)
    sized = saved(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return pack(sized, "length", sequence_tokens)
