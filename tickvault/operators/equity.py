"""What every paper account was worth at the end of each day.

Cash, positions and prices are known from the days on which they changed. Each
change holds until the next one, so it is spread over the days in between, and the
three meet on equal keys; no range join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.metrics import date_lit, dbl, symbol_key, utc_date
from tickvault.operators.ledger import trades
from tickvault.operators.views import daily_observations


def _each_day(changes: DataFrame, keys: list[str], first: Column, last: Column) -> DataFrame:
    """``changes`` (one per key and ``day``) repeated on every date from ``first`` to ``last`` on which they hold."""
    following = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    until = F.coalesce(F.date_sub(following, 1), last)
    held = changes.where(F.col("day") <= last).withColumn("_until", until).where(F.col("_until") >= first)
    return held.withColumn("snapshot_date", F.explode(F.sequence(F.greatest("day", first), F.col("_until")))).drop("day", "_until")


def daily_symbol_prices(daily_facts: DataFrame, coin_versions: DataFrame, first: Column, last: Column) -> DataFrame:
    """(symbol, snapshot_date, price): the newest price up to each date; of several coins the best ranked, then the lowest coin_id."""
    rows = daily_observations(daily_facts, coin_versions).select(
        "coin_id", F.col("snapshot_date").alias("day"), symbol_key("symbol").alias("symbol"), "market_cap_rank", dbl("price_usd").alias("price"))
    best = F.struct(F.col("market_cap_rank").isNull(), "market_cap_rank", "coin_id")
    return _each_day(rows, ["coin_id"], first, last).groupBy("symbol", "snapshot_date").agg(F.min_by("price", best).alias("price"))


def equity_history(ledger: DataFrame, paper_accounts: DataFrame, daily_facts: DataFrame, coin_versions: DataFrame, first_date, last_date) -> DataFrame:
    """Cash, holdings value and equity of every account at the end of each date of an inclusive range.

    Only trades and prices up to a date count for it, so later ones never change it. A
    position without any price so far adds nothing and is counted.
    """
    first, last = date_lit(first_date), date_lit(last_date)
    days = trades(ledger).withColumn("day", utc_date("placed_at"))
    opening = paper_accounts.select(F.col("id").alias("account_id"), F.lit(None).cast("date").alias("day"), F.col("initial_cash").alias("cash"))
    spent = days.groupBy("account_id", "day").agg(F.max_by("cash_after", "seq").alias("cash"))
    # The initial cash counts from before any trade.
    cash = opening.withColumn("day", F.lit("1900-01-01").cast("date")).unionByName(spent.join(opening.select("account_id"), "account_id", "left_semi"))
    held = days.groupBy("account_id", "symbol", "day").agg(F.max_by("held_after", "seq").alias("quantity"))
    positions = _each_day(held, ["account_id", "symbol"], first, last).where("quantity > 0")
    prices = daily_symbol_prices(daily_facts, coin_versions, first, last)
    holdings = positions.join(prices, ["symbol", "snapshot_date"], "left").groupBy("account_id", "snapshot_date").agg(
        F.coalesce(F.sum(dbl("quantity") * F.col("price")), F.lit(0.0)).alias("_value"), F.count_if(F.col("price").isNull()).alias("_unpriced"))
    value = F.coalesce("_value", F.lit(0.0))
    return _each_day(cash, ["account_id"], first, last).join(holdings, ["account_id", "snapshot_date"], "left").select(
        "account_id", "snapshot_date", F.col("cash").cast("decimal(20,2)").alias("cash"), value.alias("holdings_value"),
        (dbl("cash") + value).alias("equity"), F.coalesce("_unpriced", F.lit(0)).alias("unpriced_positions"))
