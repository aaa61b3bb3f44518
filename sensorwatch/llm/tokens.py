"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import map_rows

# How texts split before merging; each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts beyond this many characters are encoded in pieces of about that size.
PIECE_CHARS = 50_000

# No match of the split pattern goes on from a character into white space after it.
_SAFE_CUT = regex.compile(r"(?<=\S)(?=\s)")
_SPLIT = regex.compile(SPLIT_PATTERN)


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding that a rank file's content describes."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def text_ids(own: tiktoken.Encoding, text: str) -> np.ndarray:
    """The text's token ids, the same whether or not it is cut on the way."""
    ids, start = [], 0
    while start < len(text):
        cut = _SAFE_CUT.search(text, start + PIECE_CHARS) if len(text) - start > PIECE_CHARS else None
        end = cut.start() if cut else len(text)
        piece = text[start:end]
        if len(piece) <= 2 * PIECE_CHARS:
            ids.append(own.encode_to_numpy(piece))
        else:  # a run without a safe cut: the library's own splitting has a limit on backtracking
            ids.append(np.fromiter((i for m in _SPLIT.finditer(piece) for i in own._encode_single_piece(m[0])), np.uint32))
        start = end
    return np.concatenate(ids) if ids else np.zeros(0, np.uint32)


def encode_texts(docs: DataFrame, rank_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids): the texts' token ids as little-endian unsigned 32-bit integers.

    No special tokens: their strings are ordinary text.  A null text counts as
    empty.  One row per row of ``docs``.
    """
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(rows: dict[str, list]) -> dict[str, list]:
        own = encoding(ranks.value)
        return {"doc_id": rows["doc_id"], "ids": [text_ids(own, t or "").astype("<u4").tobytes() for t in rows["text"]]}

    picked = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return map_rows(picked, encode, "doc_id long, ids binary")


def decode_ids(tokens: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, ids, decoded): the bytes that the token ids of ``encode_texts`` stand for; null ids give null."""
    with open(rank_file, "rb") as file:
        ranks = tokens.sparkSession.sparkContext.broadcast(file.read())

    def decode(rows: dict[str, list]) -> dict[str, list]:
        own = encoding(ranks.value)
        return rows | {"decoded": [None if x is None else own.decode_bytes(np.frombuffer(x, "<u4").tolist()) for x in rows["ids"]]}

    return map_rows(tokens.select("doc_id", "ids"), decode, "doc_id long, ids binary, decoded binary")
