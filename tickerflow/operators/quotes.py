"""Quote board: latest price per ticker against its last stored daily close."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.columns import fixed2, percent_change


def last_closes(bars: DataFrame) -> DataFrame:
    """Latest stored business_day per ticker and that day's close (smallest id on repeats)."""
    newest = F.max(F.struct("business_day", (-F.col("id")).alias("_nid"), "close_price")).alias("_n")
    return (bars.groupBy("ticker").agg(newest)
            .select("ticker", F.col("_n.business_day").alias("business_day"),
                    F.col("_n.close_price").alias("close_price")))


def quote_board(latest: DataFrame, closes: DataFrame) -> DataFrame:
    """Attach the last close to each latest price and compute the percent change.

    Both inputs hold one row per ticker, so the join is one-to-one. Rows come
    back sorted by ticker.
    """
    c = closes.select(F.col("ticker").alias("stock_ticker"), F.col("close_price").alias("last_close"),
                      "business_day")
    return (latest.join(c, "stock_ticker", "left")
            .select("stock_ticker", "current_price", "last_time", "last_close", "business_day",
                    percent_change("current_price", "last_close").alias("price_change"))
            .orderBy("stock_ticker"))


def board_display(board: DataFrame) -> DataFrame:
    """Display texts: two-decimal price, change with '%', and a green/red colour."""
    change = F.col("price_change")
    colour = F.when(change >= 0, F.lit("green")).when(change < 0, F.lit("red"))
    return board.select("stock_ticker", fixed2("current_price").alias("price_text"),
                        F.concat(fixed2(change), F.lit("%")).alias("change_text"),
                        colour.alias("colour"))


def top_movers(board: DataFrame, k: int = 5) -> DataFrame:
    """The k biggest gainers and losers by percent change; ties by ticker."""
    rows = board.where(F.col("price_change").isNotNull()).select("stock_ticker", "current_price", "price_change")

    def side(name: str, order) -> DataFrame:
        top = rows.orderBy(order, F.col("stock_ticker")).limit(k)
        rank = F.row_number().over(Window.orderBy(order, F.col("stock_ticker")))
        return top.select(F.lit(name).alias("side"), rank.alias("rank"), "stock_ticker", "current_price",
                          "price_change")

    return side("gainer", F.col("price_change").desc()).unionByName(side("loser", F.col("price_change").asc()))
