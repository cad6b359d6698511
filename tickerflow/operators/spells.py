"""Spells: events of one key that follow each other closely, without a whole key in one task.

Events are dealt out by key and time block and sorted there. A spell that reaches into a
block from an earlier one is found from one summary row per block.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.operators.firsthit import block_start

HOUR = 3_600_000_000


def spell_starts(events: DataFrame, keys: list[str], at: str, pause: int, width: int = HOUR) -> DataFrame:
    """``events`` with ``started_at``, the time of the first event of their spell.

    Each event of a spell follows the one before it by at most ``pause`` microseconds. Nulls
    in ``keys`` are a value of their own; events without a time have no place and are left out.
    """
    rows = (events.where(F.col(at).isNotNull()).withColumn("_at", F.unix_micros(at))
            .withColumn("_block", block_start("_at", width)))
    inside = Window.partitionBy(*keys, "_block").orderBy("_at")
    before = F.lag("_at").over(inside)
    rows = rows.withColumn("_opens", F.when(before.isNull() | (F.col("_at") - before > pause), F.col("_at")))
    rows = rows.withColumn("_start", F.last("_opens", ignorenulls=True).over(inside))

    blocks = rows.groupBy(*keys, "_block").agg(
        F.min("_at").alias("_first"), F.max("_at").alias("_last"), F.max("_start").alias("_newest"))
    in_turn = Window.partitionBy(*keys).orderBy("_block")
    joined = F.coalesce(F.col("_first") - F.lag("_last").over(in_turn) <= pause, F.lit(False))
    blocks = blocks.withColumn("_joined", joined)
    opened = F.when(~F.col("_joined") | (F.col("_newest") > F.col("_first")), F.col("_newest"))
    earlier = in_turn.rowsBetween(Window.unboundedPreceding, -1)
    blocks = (blocks.withColumn("_carried", F.last(opened, ignorenulls=True).over(earlier)).where("_joined")
              .select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_block").alias("_b"), "_first", "_carried"))
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    same += [F.col("_block") == F.col("_b"), F.col("_start") == F.col("_first")]
    return (rows.join(blocks, reduce(lambda a, b: a & b, same), "left")
            .select(*events.columns, F.timestamp_micros(F.coalesce("_carried", "_start")).alias("started_at")))
