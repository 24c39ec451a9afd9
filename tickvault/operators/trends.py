"""Figures for every past date at once, from windows that slide over each coin's days.

Each coin gets one row for each calendar date between its first and last
observation, so a figure exists on dates without an observation too. A coin has one
row a day, so a window's partition stays as small as the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.metrics import chg, dbl
from tickvault.functions.scalars import scalar_columns
from tickvault.operators.ordering import pick_first
from tickvault.operators.views import daily_observations


def _with_calendar(observations: DataFrame, until=None) -> DataFrame:
    """(coin_id, day, price_usd): each observation, and a row without price for each date up to the coin's last one (or ``until``)."""
    day = F.unix_date("snapshot_date").alias("day")
    last = F.max("snapshot_date") if until is None else until
    dates = observations.groupBy("coin_id").agg(F.min("snapshot_date").alias("_first"), last.alias("_last"))
    calendar = dates.select("coin_id", F.explode(F.sequence("_first", "_last")).alias("snapshot_date"))
    return observations.select("coin_id", day, "price_usd", F.lit(False).alias("_blank")).unionByName(
        calendar.select("coin_id", day, F.lit(None).cast("decimal(20,8)").alias("price_usd"), F.lit(True).alias("_blank")))


def _change(first_day: int, last_day: int):
    """Percent change from the first to the last observation of the days around each date; NULL with fewer than two."""
    days = Window.partitionBy("coin_id").orderBy("day").rangeBetween(first_day, last_day)
    first, last = F.first("price_usd", ignorenulls=True).over(days), F.last("price_usd", ignorenulls=True).over(days)
    return F.when(F.count("price_usd").over(days) >= 2, chg(first, last))


def screen_backtest(daily_facts: DataFrame, coin_versions: DataFrame, threshold: float = 5.0, days: int = 7) -> DataFrame:
    """How coins that rose by ``threshold`` percent over ``days`` days moved in as many days after, for every date.

    One row per date with a coin that has both changes: coins, picks, picks that rose,
    and the mean later change of the picks and of all coins.
    """
    observations = daily_observations(daily_facts, coin_versions).select("coin_id", "snapshot_date", "price_usd")
    moves = _with_calendar(observations).withColumn("past", _change(-days, 0)).withColumn("next", _change(0, days)).where("_blank")
    earliest, latest = scalar_columns(observations.agg(F.min("snapshot_date").alias("_earliest"), F.max("snapshot_date").alias("_latest")))
    inside = F.col("day").between(F.unix_date(earliest) + days, F.unix_date(latest) - days)
    pick = F.col("past") >= threshold
    return moves.where(inside & F.col("past").isNotNull() & F.col("next").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("coin_count"), F.count_if(pick).alias("pick_count"), F.count_if(pick & (F.col("next") > 0)).alias("picks_risen"),
        F.avg(F.when(pick, F.col("next"))).alias("pick_change"), F.avg("next").alias("market_change"),
    ).select(F.date_from_unix_date("day").alias("snapshot_date"), "coin_count", "pick_count", "picks_risen", "pick_change", "market_change")


def unusual_volatility(daily_facts: DataFrame, coin_versions: DataFrame, days: int = 7) -> DataFrame:
    """Each coin's price range over the newest ``days`` days against its own ranges at all earlier dates.

    Earlier windows share no date with the newest one. ``lower_percent`` tells how many
    of them were calmer.
    """
    observations = daily_observations(daily_facts, coin_versions).select("coin_id", "snapshot_date", "price_usd")
    newest = observations.agg(F.max("snapshot_date")).scalar()
    span = Window.partitionBy("coin_id").orderBy("day").rangeBetween(-days, 0)
    spread = F.when(F.count("price_usd").over(span) >= 2, chg(F.min("price_usd").over(span), F.max("price_usd").over(span)))
    rows = _with_calendar(observations, F.any_value(newest)).withColumn("volatility", spread).withColumn(
        "_first", F.min("day").over(Window.partitionBy("coin_id"))).where("_blank")
    last = F.unix_date(newest)
    current = rows.where(F.col("day") == last).select("coin_id", F.col("volatility").alias("current_volatility"))
    past = rows.where((F.col("day") >= F.col("_first") + days) & (F.col("day") <= last - days - 1) & F.col("volatility").isNotNull())
    return current.where("current_volatility is not null").join(past.select("coin_id", "volatility"), "coin_id", "left").groupBy(
        "coin_id", "current_volatility").agg(
        F.median("volatility").alias("usual_volatility"),
        F.try_divide(F.count_if(F.col("volatility") < F.col("current_volatility")) * 100.0, F.count("volatility")).alias("lower_percent"),
        F.count("volatility").alias("past_count"))


def market_index(daily_facts: DataFrame, coin_versions: DataFrame) -> DataFrame:
    """Daily index of the whole market, weighted by market cap, from 100 on the first date.

    A date moves the index by the change of its coins since their own previous
    observation, so coins that appear, pause or vanish don't move it.
    """
    by_date = Window.partitionBy("coin_id").orderBy("snapshot_date")
    rows = daily_observations(daily_facts, coin_versions).select(
        "coin_id", "snapshot_date", "market_cap_usd", dbl("price_usd").alias("price"),
        dbl(F.lag("price_usd").over(by_date)).alias("_price"), dbl(F.lag("market_cap_usd").over(by_date)).alias("_weight"))
    moves = (F.col("_price") > 0) & (F.col("_weight") > 0)
    cap = F.col("market_cap_usd")
    dates = rows.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("coin_count"), F.sum(cap).cast("decimal(38,2)").alias("total_market_cap"),
        F.sum(F.when(moves, F.col("_weight") * F.col("price") / F.col("_price"))).alias("_now"), F.sum(F.when(moves, F.col("_weight"))).alias("_before"),
        pick_first(F.struct("coin_id", "market_cap_usd"), [-cap, F.col("coin_id")], cap.isNotNull()).alias("_top"))
    # One row per calendar date.
    so_far = Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = F.product(F.coalesce(F.try_divide("_now", "_before"), F.lit(1.0))).over(so_far) * 100.0
    return dates.select(
        "snapshot_date", "coin_count", "total_market_cap", value.alias("index_value"), F.col("_top.coin_id").alias("top_coin_id"),
        (F.try_divide(dbl("_top.market_cap_usd"), dbl("total_market_cap")) * 100.0).alias("top_share_percent"))
