"""Sharp price moves: ticks far below the highest or above the lowest price shortly before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.operators.firsthit import block_start
from tickerflow.operators.spells import spell_starts


def recent_extremes(ticks: DataFrame, span: int) -> DataFrame:
    """Each tick's time and price with the ``highest`` and ``lowest`` price from ``span`` microseconds before it on.

    Time is cut into blocks as long as the span, so a tick looks back over the start of its own block and
    the end of the one before. Every tick therefore also goes into the next block, at the time at which it
    falls out of sight. Two running extremes, forwards over the own ticks and backwards over those of
    the block before, replace a sliding window, whose cost would grow with the ticks in a span.
    """
    own = ticks.select("stock_ticker", "current_price", "time", F.unix_micros("time").alias("_at"))
    rows = (own.withColumn("_sight", F.explode(F.array(F.lit(0), F.lit(1))))
            .withColumn("_at", F.col("_at") + F.col("_sight") * F.lit(span))
            .withColumn("_block", block_start("_at", span)))
    block = Window.partitionBy("stock_ticker", "_block")
    here, past = F.when(F.col("_sight") == 0, F.col("current_price")), F.when(F.col("_sight") == 1, F.col("current_price"))
    since, until = block.orderBy("_at"), block.orderBy(F.desc("_at"))
    return (rows.withColumn("_high", F.max(here).over(since)).withColumn("_low", F.min(here).over(since))
            .withColumn("_past_high", F.max(past).over(until)).withColumn("_past_low", F.min(past).over(until))
            .where("_sight = 0")
            .select("stock_ticker", "time", "current_price", F.greatest("_high", "_past_high").alias("highest"),
                    F.least("_low", "_past_low").alias("lowest")))


def marked_moves(ticks: DataFrame, span: int, min_move: float) -> DataFrame:
    """One row per tick and direction in which its price had moved by ``min_move`` or more within ``span``."""
    seen = recent_extremes(ticks.where("current_price > 0"), span)
    fall, rise = F.col("current_price") / F.col("highest") - 1, F.col("current_price") / F.col("lowest") - 1
    moves = F.array(F.struct(F.lit("fall").alias("direction"), fall.alias("move")),
                    F.struct(F.lit("rise").alias("direction"), rise.alias("move")))
    return (seen.select("stock_ticker", "time", F.inline(moves))
            .where(F.when(F.col("direction") == "fall", F.col("move") <= -min_move).otherwise(F.col("move") >= min_move)))


def move_spells(marked: DataFrame, span: int) -> DataFrame:
    """Marked ticks of one ticker and direction, joined while each follows the previous by at most ``span``."""
    return (spell_starts(marked, ["stock_ticker", "direction"], "time", span)
            .groupBy("stock_ticker", "direction", "started_at")
            .agg(F.max("time").alias("ended_at"), F.max_by("move", F.abs("move")).alias("largest_move")))
