"""Global ordering: positions over a total order, and top-k with ranks.

A global 1..n position is computed without funnelling rows through one task:
rows are range-partitioned on the order keys and sorted inside each partition,
each row takes its index within its partition, and per-partition row counts
(one small row per partition) give each partition's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.sources.storage import checkpoint_root

_PID = "__part"
_IDX = "__index"


def with_global_position(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based place of each row in ``order`` over the whole frame.

    ``order`` should be a total order (ending in a unique key) for the positions
    to be reproducible; ties otherwise get distinct but arbitrary positions.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        # Within a partition the generated ids are consecutive in iteration order.
        .withColumn(_IDX, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("bigint"), 33))
        # Range bounds are sampled, so a second evaluation could place rows differently.
        .checkpoint()
    )
    sizes = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__rows"))
    # At most one row per partition, so this window and broadcast are bounded by n.
    offsets = sizes.select(
        _PID,
        F.coalesce(
            F.sum("__rows").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    out = ranged.join(F.broadcast(offsets), _PID).withColumn(name, (F.col("__offset") + F.col(_IDX) + 1).cast("int"))
    return out.drop(_PID, _IDX, "__offset")


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1..k ``rank`` column first.

    Spark plans orderBy + limit as a distributed top-k: each task keeps its own
    best k rows, so only k rows per task move; the rank window sees k rows.
    """
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank, *[c for c in df.columns])
