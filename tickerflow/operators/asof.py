"""Newest event at or before a moment, per key, without a whole key in one task.

Events and moments are dealt out by key and time block. Inside a block a running
window finds the newest event; a moment without one takes the last event of the
earlier blocks, found from one summary row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.operators.firsthit import block_start

HOUR = 3_600_000_000


def newest_before(moments: DataFrame, events: DataFrame, name: str, width: int = HOUR) -> DataFrame:
    """``moments`` with the payload ``name`` of the newest event of the key at or before ``_at``; null without one.

    ``moments`` needs ``_key`` and ``_at``, a whole number; ``events`` needs ``_key``,
    ``_at``, ``_o`` (the greatest wins among equal times) and ``_p``, a struct. Negate
    the times of both to look ahead instead.
    """
    kept = F.struct(*moments.columns)
    rows = (events.select("_key", "_at", F.lit(0).alias("_kind"), "_o", "_p", F.lit(None).alias("_m"))
            .unionByName(moments.select("_key", "_at", F.lit(1).alias("_kind"), F.lit(None).cast("bigint").alias("_o"),
                                        F.lit(None).alias("_p"), kept.alias("_m")))
            .withColumn("_block", block_start("_at", width)))
    inside = Window.partitionBy("_key", "_block").orderBy("_at", "_kind", "_o")
    near = rows.withColumn("_near", F.last("_p", ignorenulls=True).over(inside)).where("_kind = 1")
    earlier = Window.partitionBy("_key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("_key", "_block").agg(F.max(F.when(F.col("_kind") == 0, F.struct("_at", "_o", "_p"))).alias("_l"))
               .select("_key", "_block", F.last("_l._p", ignorenulls=True).over(earlier).alias("_carried")))
    return near.join(carried, ["_key", "_block"]).select("_m.*", F.coalesce("_near", "_carried").alias(name))
