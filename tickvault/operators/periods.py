"""Period statistics and market leaders.

Every per-coin period figure comes from one **period aggregate**: a single
``groupBy`` with ``min_by``/``max_by`` on time for the first and last
observation, plus ``min``, ``max``, ``avg`` and ``count``. "Start" and "end"
are the first and last observations present in the range; a NULL on that row
stays NULL.

Intraday facts are the largest table and one coin can hold a large share of
them, so the intraday aggregate runs in two levels: first per ``coin_key``
straight off the scan (map-side partial aggregation collapses a hot coin before
the shuffle), then per ``coin_id`` over one small row per coin version.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions.metrics import (
    as_date, as_datetime, chg, date_key_of, date_lit, dbl, midnight_utc, seq_key, ts_lit,
)
from tickvault.functions.scalars import with_scalars
from tickvault.operators.ordering import pick_first, top_k
from tickvault.operators.views import daily_observations, latest_rows


# ---------------------------------------------------------------- daily periods

def period_start(as_of, days: int) -> _dt.date:
    """First date of an ``Nd`` period: the as_of date minus N days (so 7d covers 8 dates)."""
    return as_date(as_of) - _dt.timedelta(days=days)


def observations_between(daily_facts: DataFrame, coin_versions: DataFrame, from_date=None, to_date=None) -> DataFrame:
    """Daily observations restricted to an inclusive date range; the bounds reach the scan."""
    facts = daily_facts
    if from_date is not None:
        facts = facts.filter(F.col("date_key") >= date_key_of(date_lit(from_date)))
    if to_date is not None:
        facts = facts.filter(F.col("date_key") <= date_key_of(date_lit(to_date)))
    return daily_observations(facts, coin_versions)


def daily_period_aggregate(observations: DataFrame, coin_versions: DataFrame) -> DataFrame:
    """The period aggregate over daily observations (one row per coin and date), per coin_id.

    Labels (symbol, name, image) come from the version of the last observation,
    joined after aggregating so the aggregate keeps only numbers in its buffers.
    """
    k = seq_key("snapshot_date", is_date=True)
    agg = observations.groupBy("coin_id").agg(
        F.min("snapshot_date").alias("start_date"),
        F.max("snapshot_date").alias("end_date"),
        F.min_by("price_usd", k).alias("_start_price"),
        F.max_by("price_usd", k).alias("_end_price"),
        F.min_by("market_cap_rank", k).alias("start_rank"),
        F.max_by("market_cap_rank", k).alias("end_rank"),
        F.max_by("volume_24h_usd", k).alias("_last_volume"),
        F.max_by("market_cap_usd", k).alias("_last_cap"),
        F.max_by("coin_key", k).alias("_last_coin_key"),
        F.min("price_usd").alias("_low"),
        F.max("price_usd").alias("_high"),
        F.avg("price_usd").alias("_avg_price"),
        F.avg("volume_24h_usd").alias("_avg_volume"),
        F.count(F.lit(1)).alias("observation_count"),
    )
    labels = coin_versions.select(F.col("coin_key").alias("_last_coin_key"), "symbol", "name", "image_url")
    return agg.join(labels, "_last_coin_key", "left")


def _period_figures(agg: DataFrame) -> DataFrame:
    return agg.select(
        "*",
        dbl("_start_price").alias("start_price"),
        dbl("_end_price").alias("end_price"),
        dbl(F.col("_end_price") - F.col("_start_price")).alias("dollar_change"),
        chg("_start_price", "_end_price").alias("percent_change"),
        dbl("_low").alias("low_price"),
        dbl("_high").alias("high_price"),
        dbl("_avg_price").alias("avg_price"),
        dbl("_avg_volume").alias("avg_volume"),
        chg("_low", "_high").alias("volatility_percent"),
        dbl("_last_cap").alias("market_cap_usd"),
        dbl("_last_volume").alias("volume_24h_usd"),
        (F.col("start_rank") - F.col("end_rank")).cast("int").alias("rank_change"),
    )


PERIOD_STATS_COLUMNS = [
    "coin_id", "symbol", "name", "image_url", "start_date", "end_date", "start_price", "end_price",
    "dollar_change", "percent_change", "low_price", "high_price", "avg_price", "avg_volume",
    "volatility_percent", "market_cap_usd", "start_rank", "end_rank", "rank_change", "observation_count",
]


def period_stats(daily_facts: DataFrame, coin_versions: DataFrame, from_date, to_date) -> DataFrame:
    """The screener's statistics per coin with at least two observations in an inclusive date range."""
    obs = observations_between(daily_facts, coin_versions, from_date, to_date)
    figures = _period_figures(daily_period_aggregate(obs, coin_versions)).filter(F.col("observation_count") >= 2)
    return figures.select(*PERIOD_STATS_COLUMNS)


def history_summary(daily_facts: DataFrame, coin_versions: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Start, end, range and mean of daily prices per coin since ``as_of`` minus ``days`` (no upper bound).

    One observation is enough; it gives a change of 0.
    """
    obs = observations_between(daily_facts, coin_versions, period_start(as_of, days), None)
    f = _period_figures(daily_period_aggregate(obs, coin_versions))
    return f.select(
        "coin_id", "symbol", "name",
        F.col("start_date").alias("period_start_date"),
        F.col("end_date").alias("period_end_date"),
        F.col("start_price").alias("period_start_price"),
        F.col("end_price").alias("period_end_price"),
        F.col("dollar_change").alias("absolute_change"),
        "percent_change",
        F.col("low_price").alias("min_price"),
        F.col("high_price").alias("max_price"),
        "avg_price", "observation_count",
    )


MOVER_COLUMNS = [
    "coin_id", "symbol", "name", "start_price", "end_price", "percent_change", "high_price", "low_price",
    "volatility_percent", "volume_24h_usd", "market_cap_usd", "market_cap_rank", "observation_count",
]


def daily_movers(daily_facts: DataFrame, coin_versions: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per coin with two or more daily observations since as_of minus ``days``: move, range, last figures."""
    obs = observations_between(daily_facts, coin_versions, period_start(as_of, days), None)
    f = _period_figures(daily_period_aggregate(obs, coin_versions)).filter(F.col("observation_count") >= 2)
    return f.withColumn("market_cap_rank", F.col("end_rank")).select(*MOVER_COLUMNS)


# ------------------------------------------------------------- intraday periods

def intraday_period_aggregate(intraday_facts: DataFrame, coin_versions: DataFrame) -> DataFrame:
    """The period aggregate over intraday facts, per coin_id, in two levels.

    Start is the earliest point (ties: lowest intraday_key); end is the latest
    point (ties: lowest intraday_key).
    """
    first_k = seq_key("observation_timestamp", "intraday_key")
    last_k = seq_key("observation_timestamp", "intraday_key", tiebreak_descending=True)
    per_key = intraday_facts.groupBy("coin_key").agg(
        F.min(first_k).alias("_fk"),
        F.max(last_k).alias("_lk"),
        F.min_by("price_usd", first_k).alias("_first_price"),
        F.max_by("price_usd", last_k).alias("_last_price"),
        F.max_by("volume_24h_usd", last_k).alias("_last_volume"),
        F.max_by("market_cap_usd", last_k).alias("_last_cap"),
        F.min("observation_timestamp").alias("first_time"),
        F.max("observation_timestamp").alias("last_time"),
        F.min("price_usd").alias("_low"),
        F.max("price_usd").alias("_high"),
        F.sum("price_usd").alias("_sum"),
        F.count(F.lit(1)).alias("_n"),
    )
    versions = coin_versions.select("coin_key", "coin_id", "symbol", "name")
    keyed = per_key.join(versions, "coin_key", "inner")
    return keyed.groupBy("coin_id").agg(
        F.min_by("_first_price", "_fk").alias("_start_price"),
        F.max_by("_last_price", "_lk").alias("_end_price"),
        F.max_by("_last_volume", "_lk").alias("_last_volume"),
        F.max_by("_last_cap", "_lk").alias("_last_cap"),
        F.max_by("symbol", "_lk").alias("symbol"),
        F.max_by("name", "_lk").alias("name"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.min("_low").alias("_low"),
        F.max("_high").alias("_high"),
        (F.sum("_sum").cast("double") / F.sum("_n")).alias("_avg_price"),
        F.sum("_n").alias("observation_count"),
    )


def intraday_window(intraday_facts: DataFrame, start, end=None, end_inclusive: bool = True) -> DataFrame:
    rows = intraday_facts.filter(F.col("observation_timestamp") >= ts_lit(start))
    if end is not None:
        bound = ts_lit(end)
        rows = rows.filter(F.col("observation_timestamp") <= bound if end_inclusive else F.col("observation_timestamp") < bound)
    return rows


def intraday_summary(intraday_facts: DataFrame, coin_versions: DataFrame, day_start, day_end) -> DataFrame:
    """Per coin, the intraday price range, mean, first and last point and change in [day_start, day_end)."""
    rows = intraday_window(intraday_facts, day_start, day_end, end_inclusive=False)
    a = intraday_period_aggregate(rows, coin_versions)
    return a.select(
        "coin_id",
        dbl("_low").alias("min_price"), dbl("_high").alias("max_price"), dbl("_avg_price").alias("avg_price"),
        "first_time", "last_time",
        dbl("_start_price").alias("first_price"), dbl("_end_price").alias("last_price"),
        chg("_start_price", "_end_price").alias("change_percent"),
        "observation_count",
    )


def intraday_movers(
    intraday_facts: DataFrame, coin_versions: DataFrame, daily_facts: DataFrame, start, end
) -> DataFrame:
    """Per coin with two or more intraday points in [start, end]: move and range, rank from its latest daily row."""
    rows = intraday_window(intraday_facts, start, end, end_inclusive=True)
    a = intraday_period_aggregate(rows, coin_versions).filter(F.col("observation_count") >= 2)
    ranks = latest_rows(daily_observations(daily_facts, coin_versions)).select("coin_id", "market_cap_rank")
    f = a.select(
        "coin_id", "symbol", "name",
        dbl("_start_price").alias("start_price"), dbl("_end_price").alias("end_price"),
        chg("_start_price", "_end_price").alias("percent_change"),
        dbl("_high").alias("high_price"), dbl("_low").alias("low_price"),
        chg("_low", "_high").alias("volatility_percent"),
        dbl("_last_volume").alias("volume_24h_usd"), dbl("_last_cap").alias("market_cap_usd"),
        "observation_count",
    )
    return f.join(ranks, "coin_id", "left").select(*MOVER_COLUMNS)


# ----------------------------------------------------------------- leaders

def leaderboard(movers: DataFrame, limit: int = 5) -> DataFrame:
    """Top and bottom ``limit`` movers by percent change; no sign filter, so a coin can be on both lists."""
    if not 1 <= limit <= 50:
        raise ValueError("limit must be between 1 and 50")
    ranked = movers.filter(F.col("percent_change").isNotNull())
    gainers = top_k(ranked, [F.col("percent_change").desc(), F.col("coin_id").asc()], limit)
    losers = top_k(ranked, [F.col("percent_change").asc(), F.col("coin_id").asc()], limit)
    cols = ["position", "coin_id", "symbol", "percent_change"]
    return (
        gainers.select(F.lit("gainers").alias("side"), *cols)
        .unionByName(losers.select(F.lit("losers").alias("side"), *cols))
    )


def _picked(value_col: str, highest: bool) -> Column:
    """The (coin_id, symbol, value) of the row with the highest (or lowest) non-NULL value, ties by coin_id."""
    value = F.col(value_col)
    return pick_first(F.struct("coin_id", "symbol", dbl(value_col).alias("value")),
                      [-value if highest else value, F.col("coin_id")], value.isNotNull())


def _pick(df: DataFrame, label: str, value_col: str, highest: bool) -> DataFrame:
    """One row naming the row with the highest (or lowest) non-NULL value, ties by coin_id; NULLs when none."""
    return df.agg(_picked(value_col, highest).alias("_p")).select(
        F.lit(label).alias("highlight"), "_p.coin_id", "_p.symbol", "_p.value")


def leader_highlights(movers: DataFrame) -> DataFrame:
    """The movers with the highest last volume, the best (lowest) rank and the highest volatility."""
    ranked = movers.filter(F.col("percent_change").isNotNull())
    return (
        _pick(ranked, "highest_volume", "volume_24h_usd", True)
        .unionByName(_pick(ranked, "best_rank", "market_cap_rank", False))
        .unionByName(_pick(ranked, "most_volatile", "volatility_percent", True))
    )


def leaders_summary(
    daily_facts: DataFrame, coin_versions: DataFrame, pipeline_runs: DataFrame, intraday_facts: DataFrame,
    window_start, window_end,
) -> DataFrame:
    """One row: coin count, last successful warehouse load, and the window's best, worst and mean change."""
    coin_count = latest_rows(daily_observations(daily_facts, coin_versions)).agg(F.count(F.lit(1)).alias("coin_count"))
    last_load = pipeline_runs.filter(
        (F.col("pipeline_name") == "warehouse_load") & (F.col("status") == "succeeded")
    ).agg(F.max("finished_at").alias("latest_update_at"))
    movers = intraday_movers(intraday_facts, coin_versions, daily_facts, window_start, window_end)
    moved = movers.filter(F.col("percent_change").isNotNull())
    # Best, worst and mean change in one pass over the movers.
    changes = moved.agg(_picked("percent_change", True).alias("_best"), _picked("percent_change", False).alias("_worst"),
                        F.avg("percent_change").alias("mean_change")).select(
        F.col("_best.coin_id").alias("best_coin_id"), F.col("_best.value").alias("best_change"),
        F.col("_worst.coin_id").alias("worst_coin_id"), F.col("_worst.value").alias("worst_change"), "mean_change")
    return (
        with_scalars(coin_count, last_load, changes)
        .select("coin_count", "latest_update_at", "best_coin_id", "best_change", "worst_coin_id",
                "worst_change", "mean_change")
    )


def leaders_coverage(
    daily_facts: DataFrame, coin_versions: DataFrame, intraday_facts: DataFrame, as_of, days: int,
    window_start, window_end,
) -> DataFrame:
    """Per grain, how many coins qualify as movers (two or more observations), the observed range, and why none do."""
    obs = observations_between(daily_facts, coin_versions, period_start(as_of, days), None)
    per_coin_daily = obs.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("snapshot_date").alias("lo"), F.max("snapshot_date").alias("hi"))
    daily = per_coin_daily.agg(
        F.count_if(F.col("n") >= 2).alias("qualifying"),
        midnight_utc(F.min("lo")).alias("earliest"),
        midnight_utc(F.max("hi")).alias("latest"),
        F.sum("n").alias("_rows"),
    ).select(F.lit("daily").alias("grain"), "*")

    rows = intraday_window(intraday_facts, window_start, window_end, end_inclusive=True)
    per_key = rows.groupBy("coin_key").agg(
        F.count(F.lit(1)).alias("n"), F.min("observation_timestamp").alias("lo"),
        F.max("observation_timestamp").alias("hi"))
    per_coin = per_key.join(coin_versions.select("coin_key", "coin_id"), "coin_key").groupBy("coin_id").agg(
        F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    intraday = per_coin.agg(
        F.count_if(F.col("n") >= 2).alias("qualifying"),
        F.min("lo").alias("earliest"), F.max("hi").alias("latest"), F.sum("n").alias("_rows"),
    ).select(F.lit("intraday").alias("grain"), "*")

    both = daily.unionByName(intraday)
    empty_reason = F.when(F.col("grain") == "daily", F.lit("no_daily_data")).otherwise(F.lit("no_intraday_data"))
    return both.select(
        "grain", "qualifying", "earliest", "latest",
        F.when(F.col("qualifying") > 0, F.lit(None).cast("string"))
        .when(F.coalesce(F.col("_rows"), F.lit(0)) == 0, empty_reason)
        .otherwise(F.lit("too_few_observations")).alias("reason"),
    )


def history_coverage(daily_facts: DataFrame, coin_versions: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per current coin: observed against requested days for a period, coverage class and chartability."""
    start = period_start(as_of, days)
    requested = (as_date(as_of) - start).days + 1
    obs = observations_between(daily_facts, coin_versions, start, None)
    observed = obs.groupBy("coin_id").agg(F.count(F.lit(1)).alias("observed_days"))
    coins = coin_versions.filter(F.col("is_current")).select("coin_id").distinct()
    joined = coins.join(observed, "coin_id", "left").withColumn(
        "observed_days", F.coalesce("observed_days", F.lit(0)).cast("bigint"))
    return joined.select(
        "coin_id",
        F.lit(requested).cast("int").alias("requested_days"),
        "observed_days",
        F.when(F.col("observed_days") == 0, "none")
        .when(F.col("observed_days") < requested, "partial").otherwise("full").alias("coverage"),
        (F.col("observed_days") >= 2).alias("chartable"),
    )


def intraday_count_today(intraday_facts: DataFrame, as_of) -> DataFrame:
    """Number of intraday rows since UTC midnight of ``as_of`` (repeats counted, no upper bound)."""
    midnight = as_datetime(as_of).replace(hour=0, minute=0, second=0, microsecond=0)
    return intraday_facts.filter(F.col("observation_timestamp") >= ts_lit(midnight)).agg(
        F.count(F.lit(1)).alias("intraday_rows"))


__all__ = [
    "period_stats", "history_summary", "daily_movers", "intraday_summary", "intraday_movers", "leaderboard",
    "leader_highlights", "leaders_summary", "leaders_coverage", "history_coverage", "intraday_count_today",
    "daily_period_aggregate", "intraday_period_aggregate", "observations_between",
]
