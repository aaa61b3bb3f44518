"""Saving intermediate tables and walking Arrow batches in bounded pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..operators.ordering import number_rows
from ..settings import checkpoint_root

# Rows that a Python task holds as Python objects at once.
CHUNK_ROWS = 256


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, its lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def fenced(df: DataFrame) -> DataFrame:
    """``df`` as it is, but filters above it stay above, so that its columns are computed once.

    A filter pushed below a projection repeats the projection's expressions;
    Spark pushes none through a generator that makes the filtered columns.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def as_batch(columns: dict[str, list], types: pa.Schema) -> pa.RecordBatch:
    """Columns given as lists by name, in the order of ``types``."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in types], schema=types)


def map_rows(df: DataFrame, function: Callable[[dict[str, list]], dict[str, list]], schema: str | StructType,
             chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Apply ``function`` to chunks of rows, given and returned as lists by column name.

    A chunk may give more or fewer rows than it has.  ``schema`` names the
    columns returned, in order.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_rows):
                yield as_batch(function(batch.slice(start, chunk_rows).to_pydict()), types)

    return df.mapInArrow(run, schema)


def with_row(docs: DataFrame) -> DataFrame:
    """doc_id, text, and ``row``: all columns but the text as one value, so that any names may occur among them."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))


def from_row(changed: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` again, from ``row`` and the text as it is now; ``n_chars`` is its length."""
    now = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return changed.select(*[now.get(c, F.col("row")[c]).alias(c) for c in columns])


def by_own_ids(docs: DataFrame, work: Callable[[DataFrame], DataFrame], share_equal: bool = False) -> DataFrame:
    """``work(docs)``, for work that tells documents apart by ``doc_id``: where ids repeat, rows get numbers for it, in the order of id and text.

    Null ids count as repeated.  With ``share_equal`` only different texts with one id
    do, rows with the same id and text share a number, and null ids stay null.
    """
    version = F.xxhash64("text")
    ids, rows = docs.agg(F.count_distinct("doc_id"), F.count_distinct("doc_id", version) if share_equal else F.count(F.lit(1))).first()
    if ids == rows:
        return work(docs)
    if share_equal:
        pairs = number_rows(docs.where("doc_id is not null").select("doc_id", version.alias("_version")).distinct(), [], ["doc_id", "_version"], out="_number")
        numbered = docs.withColumn("_version", version).join(pairs, ["doc_id", "_version"], "left").drop("_version")
    else:
        numbered = number_rows(docs, [], ["doc_id", "text"], out="_number")
    numbered = saved(numbered)
    done = work(numbered.withColumn("doc_id", F.col("_number")).drop("_number"))
    given = numbered.where("_number is not null").select(F.col("_number").alias("_key"), F.col("doc_id").alias("_given")).distinct()
    return done.join(given, done["doc_id"] == given["_key"], "left").select(*[F.col("_given").alias(c) if c == "doc_id" else F.col(c) for c in done.columns])
