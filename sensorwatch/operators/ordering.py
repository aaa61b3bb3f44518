"""Positions in a total order, computed without a single-task window.

``number_rows`` gives each row its 0-based position within its group under a
sort order.  Rows are range-partitioned on (group, order), so each task holds
a contiguous slice of every group; each task counts its rows per group, a
small table of those counts (at most tasks + groups rows) gives every slice
its starting position, and each row adds its index within the slice.  No
group, however large, has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..settings import checkpoint_root

ARRIVAL = ("timestamp", "partition", "offset")

# Row numbers inside a task come from monotonically_increasing_id, which puts
# the task's partition index in the upper 31 bits and the row index below.
_ROW_BITS = 33


# Bytes per range-partitioned slice, at most, as the optimizer expects them.
SLICE_BYTES = 64 << 20
# The optimizer answers with larger sizes where it knows none, as behind a checkpoint.
KNOWN_BYTES = 1 << 57


def slice_count(df: DataFrame, slice_bytes: int = SLICE_BYTES) -> int:
    """How many slices to cut ``df`` into: by its size, and one for every core at least; if its size is unknown, one per shuffle partition."""
    spark = df.sparkSession
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if size > KNOWN_BYTES:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, -(-size // slice_bytes))


def number_rows(df: DataFrame, group_cols: list[str], order_cols: list[str], out: str = "seq",
                num_partitions: int | None = None, broadcast_offsets: bool = True) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its group, by ``order_cols``.

    The ranged, sorted rows are checkpointed (to the session's checkpoint
    folder) so that both uses of them see the same layout.  Set
    ``broadcast_offsets`` to False when the number of groups is unbounded.
    """
    checkpoint_root(df.sparkSession)
    keys = [*group_cols, *order_cols]
    n = num_partitions or slice_count(df)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    ranged = ranged.withColumn("_task", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), _ROW_BITS)
    )
    ranged = ranged.checkpoint(eager=True)
    slices = ranged.groupBy("_task", *group_cols).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy(*group_cols).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    slices = slices.select("_task", *group_cols, "_before", "_first")
    if broadcast_offsets:
        slices = F.broadcast(slices)
    joined = ranged.join(slices, ["_task", *group_cols]) if group_cols else ranged.join(slices, ["_task"])
    return joined.withColumn(out, (F.col("_before") + F.col("_row") - F.col("_first")).cast("bigint")).drop(
        "_task", "_row", "_before", "_first"
    )


TOP_N_LIMIT = 100_000


def first_n(records: DataFrame, n: int, order_cols=ARRIVAL, with_rank: bool = False) -> DataFrame:
    """The first ``n`` rows by ``order_cols``; ``n`` of zero or less keeps all rows.

    Small ``n`` is a top-n selection (each task keeps ``n`` rows before the
    merge); large ``n`` filters a distributed row number.  With ``with_rank``
    a 1-based ``rank`` column is added.
    """
    order_cols = list(order_cols)
    if 0 < n <= TOP_N_LIMIT:
        top = records.orderBy(*order_cols).limit(int(n))
        if not with_rank:
            return top
        return number_rows(top, [], order_cols, out="rank", num_partitions=1).withColumn("rank", F.col("rank") + 1)
    if n <= 0 and not with_rank:
        return records
    numbered = number_rows(records, [], order_cols, out="rank").withColumn("rank", F.col("rank") + 1)
    return numbered if n <= 0 else numbered.where(F.col("rank") <= n)
