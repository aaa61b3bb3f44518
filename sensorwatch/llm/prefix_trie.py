"""The tree of shared beginnings of conversations, with what caching them would save.

A node is a sequence of turns with which at least one conversation begins.
Conversations become paths of turn digests; equal ones are merged and the rest
sorted, so that whatever begins alike lies together.  Each slice of the sorted
paths is peeled from its greatest depth up: conversations that end at the depth join
the nodes left from the one below, their last turn is stripped, and what is
then alike forms the nodes one turn higher, with their totals.  Nodes on a
slice's first and last path may go on in its neighbours.  They are few, at
most two a turn of depth in each slice, and are peeled in the same way once all slices
have given their share.  So a beginning that a third of all conversations
have in common needs no more room than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .tables import as_batch, saved

# Turns in one slice, about.
SLICE_TURNS = 400_000
DIGEST_BYTES = 16
ROOT = bytes(DIGEST_BYTES)

_NODE = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, path_id binary"
_PEELED = _NODE + ", id binary, parent_id binary, words long"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, words) of each conversation in ``turns`` (conv_id, turn, role, text).

    ``path`` joins the digests of role and text of its turns by ``turn``,
    nulls first; turns with the same number follow by their digest.  ``words`` counts each
    turn's words.  Null roles and texts are empty.  ``conversations`` (conv_id) may
    name some without turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    each = turns.select("conv_id", F.struct(F.col("turn"), digest.alias("digest"), words.alias("words")).alias("turn"))
    if conversations is not None:
        each = each.unionByName(conversations.select("conv_id", F.lit(None).cast(each.schema["turn"].dataType).alias("turn")))
    ordered = each.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.words").alias("words"))


def _shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their beginning."""
    n = min(len(a), len(b))
    if a[:DIGEST_BYTES] != b[:DIGEST_BYTES] or not n:
        return 0
    unlike = np.flatnonzero(np.frombuffer(a, "u8", n // 8) != np.frombuffer(b, "u8", n // 8))
    return (int(unlike[0]) * 8 if len(unlike) else n) // DIGEST_BYTES


def _prefix_ids(path: bytes) -> list[bytes]:
    """An id for each beginning of a path, the empty one included."""
    ids = [ROOT]
    for at in range(0, len(path), DIGEST_BYTES):
        ids.append(md5(ids[-1] + path[at:at + DIGEST_BYTES]).digest())
    return ids


def _node_columns(nodes: dict[str, np.ndarray], depth: int, parents: np.ndarray, parents_open: np.ndarray, paths: list[bytes], ids: tuple[list[bytes], list[bytes]]) -> dict[str, list]:
    """Nodes of one depth as rows; open ones, and those below an open one, carry ids by which slices are joined."""
    open_, side = nodes["open"].tolist(), (nodes["start"] > 0).astype(int).tolist()
    parent_side = nodes["parent_side"].tolist()
    return {
        "conv_id": nodes["conv"].tolist(), "depth": [depth] * len(open_),
        "parent_conv_id": [None if o else p for o, p in zip(parents_open.tolist(), parents.tolist(), strict=True)],
        "n_convs": nodes["n"].tolist(), "n_children": nodes["children"].tolist(), "n_leaves": nodes["leaves"].tolist(), "saved_tokens": nodes["saved"].tolist(),
        "path_id": [None if row < 0 else md5(paths[row]).digest() for row in nodes["ended"].tolist()],
        "id": [ids[s][depth] if o else None for o, s in zip(open_, side, strict=True)],
        "parent_id": [ids[s][depth - 1] if o and depth else None for o, s in zip(parents_open.tolist(), parent_side, strict=True)],
        "words": nodes["words"].tolist(),
    }


def peel(paths: list[bytes], words: np.ndarray, convs: np.ndarray, counts: np.ndarray) -> Iterator[dict[str, list]]:
    """The nodes of sorted, distinct paths, depth by depth from the greatest.

    ``words`` holds the turns' word counts end to end.  The totals of open
    nodes, those on the first and the last path, leave out their open children.
    """
    n = len(paths)
    turns = np.array([len(p) // DIGEST_BYTES for p in paths])
    first_word = np.cumsum(turns) - turns
    shared = np.array([-1, *map(_shared_turns, paths, paths[1:])])
    ids = _prefix_ids(paths[0]), _prefix_ids(paths[-1])
    by_depth = np.argsort(-turns, kind="stable")
    ends_at = np.searchsorted(-turns[by_depth], -np.arange(turns.max() + 2), "left")
    nodes: dict[str, np.ndarray] | None = None
    for depth in range(int(turns.max()), -1, -1):
        ended = by_depth[ends_at[depth]:ends_at[depth - 1] if depth else n]
        none = np.zeros(len(ended), np.int64)
        new = {"start": ended, "last": ended == n - 1, "n": counts[ended], "conv": convs[ended], "ended": ended, "child": none, "leaves": none, "saved": none}
        if nodes is not None:
            closed = ~nodes["open"]
            old = {"start": nodes["start"], "last": nodes["last"], "n": nodes["n"], "conv": nodes["conv"], "ended": np.full(len(closed), -1),
                   "child": closed.astype(np.int64), "leaves": nodes["leaves"] * closed, "saved": nodes["saved"] * closed}
            new = {k: np.concatenate([old[k], v]) for k, v in new.items()}
        order = np.argsort(new["start"], kind="stable")
        entries = {k: v[order] for k, v in new.items()}
        begins = shared[entries["start"]] < depth
        begins[0] = True
        groups = np.flatnonzero(begins)
        start, last = entries["start"][groups], np.logical_or.reduceat(entries["last"], groups)
        total = {k: np.add.reduceat(entries[k], groups) for k in ("n", "child", "leaves", "saved")}
        own = words[first_word[start] + depth - 1] if depth else np.zeros(1, np.int64)
        open_ = (start == 0) | last
        above = {"start": start, "last": last, "open": open_, "n": total["n"], "conv": np.minimum.reduceat(entries["conv"], groups), "words": own,
                 "ended": np.maximum.reduceat(entries["ended"], groups), "children": total["child"],
                 "leaves": np.where(open_, total["leaves"], np.maximum(total["leaves"], 1)), "saved": total["saved"] + np.where(open_, 0, (total["n"] - 1) * own)}
        if nodes is not None:
            group_of = np.empty(len(order), np.int64)
            group_of[order] = np.cumsum(begins) - 1
            parent = group_of[:len(nodes["start"])]
            nodes["parent_side"] = (start[parent] > 0).astype(int)
            yield _node_columns(nodes, depth + 1, above["conv"][parent], open_[parent], paths, ids)
        nodes = above
    nodes["parent_side"] = np.zeros(1, int)
    yield _node_columns(nodes, 0, np.zeros(1, int), np.ones(1, bool), paths, ids)


def _finished(open_nodes: dict[str, list]) -> dict[str, list]:
    """The totals of nodes that several slices share, from the greatest depth up."""
    rows = [dict(zip(open_nodes, r, strict=True)) for r in zip(*open_nodes.values(), strict=True)]
    by_id = {r["id"]: r for r in rows}
    for r in sorted(rows, key=lambda r: -r["depth"]):
        r["n_leaves"] = max(1, r["n_leaves"])
        r["saved_tokens"] += (r["n_convs"] - 1) * r["words"]
        above = by_id.get(r["parent_id"])
        r["parent_conv_id"] = above and above["conv_id"]
        if above:
            above["n_children"] += 1
            above["n_leaves"] += r["n_leaves"]
            above["saved_tokens"] += r["saved_tokens"]
    return {k: [r[k] for r in rows] for k in open_nodes}


def prefix_trie(paths: DataFrame, slice_turns: int = SLICE_TURNS) -> DataFrame:
    """One row per node of the tree of ``paths`` (see ``conversation_paths``).

    conv_id: the smallest id among the conversations that begin so; with
    ``depth``, the number of turns, it names the node.  parent_conv_id: the parent's.
    n_convs: how many begin so.  n_children; n_leaves: nodes without children in its
    subtree, itself included.  saved_tokens: words that needn't be read again
    if each node of the subtree is read once.  path_id: the digest of the path (``md5``), where
    conversations end here, else null.  Without conversations there is no row.
    """
    types = to_arrow_schema(StructType.fromDDL(_PEELED))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=given)
        if table.num_rows:
            columns = [table.column(c).to_numpy() for c in ("conv_id", "n")]
            words = table.column("words").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            for nodes in peel(table.column("path").to_pylist(), words, *columns):
                yield as_batch(nodes, types)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=types)
        yield as_batch(_finished(table.to_pydict()), types)

    distinct = saved(paths.groupBy("path").agg(F.any_value("words").alias("words"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n")))
    given = to_arrow_schema(distinct.schema)
    slices = -(-(distinct.agg(F.sum(F.size("words") + 1)).first()[0] or 1) // slice_turns)
    peeled = saved(distinct.repartitionByRange(slices, "path").sortWithinPartitions("path").mapInArrow(run, _PEELED))
    shares = peeled.where("id is not null").groupBy("id").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        *[F.max(c).alias(c) for c in ("depth", "parent_conv_id", "path_id", "parent_id", "words")])
    joined = saved(shares.select(*[f.name for f in types]).coalesce(1).mapInArrow(finish, _PEELED))
    names = [c for c in joined.columns if c not in ("id", "parent_id", "words")]
    inner = peeled.where("id is null")
    below = inner.where("parent_id is not null").drop("parent_conv_id").join(
        joined.select(F.col("id").alias("parent_id"), F.col("conv_id").alias("parent_conv_id")), "parent_id")
    return joined.select(names).union(inner.where("parent_id is null").select(names)).union(below.select(names))
