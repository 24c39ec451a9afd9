"""Market and coin signals over the live run and the daily history.

The live lists (breadth, movers, most active, momentum, unusual activity)
read the newest staged run. Totals are one-row aggregates, broadcast to the
rows; top-k lists use Spark's distributed ``orderBy().limit()``. The exact
median is found by position in the sorted volumes, so no task holds them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.metrics import chg, dbl, pct
from tickvault.operators.ordering import global_position, top_k

SIGNAL_COLUMNS = [
    "coin_id", "symbol", "price_change_percentage_24h", "volume_24h_usd", "market_cap_usd", "volume_share_percent",
]


def live_signals_input(live: DataFrame) -> DataFrame:
    """Live rows with change, volume and cap as doubles and each coin's share of total volume."""
    typed = live.select(
        "staging_id", "coin_id", "symbol",
        dbl("price_change_percentage_24h").alias("price_change_percentage_24h"),
        dbl("volume_24h_usd").alias("volume_24h_usd"),
        dbl("market_cap_usd").alias("market_cap_usd"),
    )
    total = live.agg(F.sum(dbl("volume_24h_usd")).alias("_total_volume")).scalar()
    return typed.withColumn("volume_share_percent", pct("volume_24h_usd", total))


def _tie_order(primary):
    return [primary, F.col("coin_id").asc(), F.col("staging_id").asc()]


def market_breadth(live: DataFrame) -> DataFrame:
    """Gainers, losers, unchanged (NULL change included), mean change, totals and the market direction."""
    rows = live.select(dbl("price_change_percentage_24h").alias("c"), dbl("volume_24h_usd").alias("v"),
                       dbl("market_cap_usd").alias("m"))
    agg = rows.agg(
        F.count(F.lit(1)).alias("coin_count"),
        F.count_if(F.col("c") > 0).alias("gainers"),
        F.count_if(F.col("c") < 0).alias("losers"),
        F.avg("c").alias("mean_change"),
        F.sum("m").alias("total_market_cap"),
        F.sum("v").alias("total_volume"),
    )
    mean_sign = F.signum("mean_change")
    balance_sign = F.signum((F.col("gainers") - F.col("losers")).cast("double"))
    direction = (
        F.when(F.col("mean_change").isNull() | ((F.col("gainers") == 0) & (F.col("losers") == 0)), "neutral")
        .when(mean_sign == balance_sign,
              F.when(mean_sign > 0, "positive").when(mean_sign < 0, "negative").otherwise("neutral"))
        .otherwise("mixed")
    )
    return agg.select(
        "coin_count", "gainers", "losers",
        (F.col("coin_count") - F.col("gainers") - F.col("losers")).alias("unchanged"),
        "mean_change", "total_market_cap", "total_volume", direction.alias("direction"),
    )


def top_movers_24h(live: DataFrame, limit: int = 5) -> DataFrame:
    """Top ``limit`` live gainers (change > 0) and losers (change < 0) by 24h change."""
    rows = live_signals_input(live)
    change = F.col("price_change_percentage_24h")
    gainers = top_k(rows.filter(change > 0), _tie_order(change.desc()), limit)
    losers = top_k(rows.filter(change < 0), _tie_order(change.asc()), limit)
    return (
        gainers.select(*SIGNAL_COLUMNS, F.lit("gainers").alias("side"), "position")
        .unionByName(losers.select(*SIGNAL_COLUMNS, F.lit("losers").alias("side"), "position"))
    )


def most_active(live: DataFrame, limit: int = 5) -> DataFrame:
    """Top ``limit`` live coins by 24h volume (volume > 0) with their share of total volume."""
    rows = live_signals_input(live)
    volume = F.col("volume_24h_usd")
    return top_k(rows.filter(volume > 0), _tie_order(volume.desc()), limit).select(*SIGNAL_COLUMNS, "position")


def exact_median(values: DataFrame, column: str, tie: str) -> DataFrame:
    """One row holding the exact median of the non-NULL ``column`` (mean of the middle two for an even count).

    The values are numbered in sorted order without gathering them, and only
    the one or two middle rows are kept.
    """
    present = values.filter(F.col(column).isNotNull())
    n = present.agg(F.count(F.lit(1)).alias("_n")).scalar()
    numbered = global_position(present, [F.col(column).asc(), F.col(tie).asc()], "_pos", "bigint")
    middle = numbered.filter((F.col("_pos") == F.floor((n + 1) / 2)) | (F.col("_pos") == F.floor((n + 2) / 2)))
    return middle.agg(F.avg(column).alias("median"))


def positive_momentum(live: DataFrame, limit: int = 3) -> DataFrame:
    """Top ``limit`` gainers among coins trading at least the exact median volume."""
    rows = live_signals_input(live)
    median = exact_median(rows, "volume_24h_usd", "staging_id")
    change = F.col("price_change_percentage_24h")
    candidates = rows.filter((change > 0) & (F.col("volume_24h_usd") >= median.scalar()))
    return top_k(candidates, _tie_order(change.desc()), limit).select(*SIGNAL_COLUMNS, "position")


def unusual_activity(live: DataFrame, limit: int = 3, min_ratio: float = 0.5) -> DataFrame:
    """Top ``limit`` live coins by volume / cap where the ratio is at least ``min_ratio``; zero or NULL caps excluded."""
    rows = live_signals_input(live).withColumn(
        "volume_to_cap", F.try_divide(F.col("volume_24h_usd"), F.col("market_cap_usd")))
    ratio = F.col("volume_to_cap")
    candidates = rows.filter(
        F.col("market_cap_usd").isNotNull() & (F.col("market_cap_usd") != 0) & F.col("volume_24h_usd").isNotNull()
        & (ratio >= min_ratio)
    )
    return top_k(candidates, _tie_order(ratio.desc()), limit).select(*SIGNAL_COLUMNS, "position", "volume_to_cap")


def attention_list(live: DataFrame) -> DataFrame:
    """Momentum, the first three most active, and unusual activity, each row tagged with its category.

    A coin can appear under several categories; repeats are kept.
    """
    momentum = positive_momentum(live).select(
        *SIGNAL_COLUMNS, F.lit("momentum").alias("category"), "position",
        F.format_string("Up %.2f%% in 24h on at least median volume", F.col("price_change_percentage_24h")).alias("reason"))
    active = most_active(live).filter(F.col("position") <= 3).select(
        *SIGNAL_COLUMNS, F.lit("most_active").alias("category"), "position",
        F.format_string("%.2f%% of total 24h volume", F.coalesce(F.col("volume_share_percent"), F.lit(0.0))).alias("reason"))
    unusual = unusual_activity(live).select(
        *SIGNAL_COLUMNS, F.lit("unusual_activity").alias("category"), "position",
        F.format_string("24h volume is %.2f times market cap", F.col("volume_to_cap")).alias("reason"))
    return momentum.unionByName(active).unionByName(unusual)


# --------------------------------------------------------------- coin profiles

def daily_moves(observations: DataFrame) -> DataFrame:
    """Per coin, the mean absolute percent move between consecutive observations (calendar gaps ignored).

    Pairs starting at price 0 are skipped; a coin with no pair left has a NULL mean.
    """
    w = Window.partitionBy("coin_id").orderBy("snapshot_date")
    prev = F.lag("price_usd").over(w)
    moves = observations.select("coin_id", prev.alias("_prev"), F.col("price_usd").alias("_next"))
    move = F.when(F.col("_prev").isNotNull() & (F.col("_prev") != 0),
                  F.abs(chg("_prev", "_next")))
    return moves.groupBy("coin_id").agg(
        F.avg(move).alias("avg_daily_movement"),
        F.count(move).alias("pair_count"),
    )


def avg_daily_movement(observations: DataFrame) -> DataFrame:
    return daily_moves(observations).select("coin_id", "avg_daily_movement", "pair_count")


def coin_profile_rows(live: DataFrame, observations: DataFrame) -> DataFrame:
    """Live quote per coin (lowest staging_id if repeated) with full-history figures, including live volume."""
    first_live = live.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("coin_id").orderBy("staging_id"))).filter("_rn = 1")
    from tickvault.functions.metrics import seq_key

    k = seq_key("snapshot_date", is_date=True)
    history = observations.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("observation_count"),
        F.min_by("price_usd", k).alias("_first"),
        F.max_by("price_usd", k).alias("_last"),
        F.min("price_usd").alias("_min"),
        F.max("price_usd").alias("_max"),
        F.avg("volume_24h_usd").alias("_avg_volume"),
    )
    moves = daily_moves(observations).select("coin_id", "avg_daily_movement")
    joined = first_live.join(history, "coin_id", "left").join(moves, "coin_id", "left")
    live_price = dbl("price_usd")
    return joined.select(
        "coin_id", "symbol",
        live_price.alias("live_price"),
        dbl("price_change_percentage_24h").alias("price_change_percentage_24h"),
        dbl("market_cap_usd").alias("market_cap_usd"),
        "market_cap_rank",
        F.coalesce("observation_count", F.lit(0)).cast("bigint").alias("observation_count"),
        chg("_first", "_last").alias("trend_percent"),
        chg("_min", "_max").alias("volatility_percent"),
        pct("volume_24h_usd", "market_cap_usd").alias("liquidity_percent"),
        dbl("_avg_volume").alias("avg_volume"),
        (F.try_divide(live_price - dbl("_max"), dbl("_max")) * 100.0).alias("distance_from_high_percent"),
        (F.try_divide(live_price - dbl("_min"), dbl("_min")) * 100.0).alias("distance_from_low_percent"),
        "avg_daily_movement",
        dbl("volume_24h_usd").alias("live_volume"),
    )


PROFILE_COLUMNS = [
    "coin_id", "symbol", "live_price", "price_change_percentage_24h", "market_cap_usd", "market_cap_rank",
    "observation_count", "trend_percent", "volatility_percent", "liquidity_percent", "avg_volume",
    "distance_from_high_percent", "distance_from_low_percent", "avg_daily_movement",
]


def coin_profile(live: DataFrame, observations: DataFrame) -> DataFrame:
    """Per live coin, its quote with full-history trend, volatility, liquidity and distance from the high and low."""
    return coin_profile_rows(live, observations).select(*PROFILE_COLUMNS)


def classify(profile_rows: DataFrame) -> DataFrame:
    """Trend, volatility, liquidity, market tier and volume-trend labels; NULL input gives 'unknown'."""
    t, v, liq, cap = F.col("trend_percent"), F.col("volatility_percent"), F.col("liquidity_percent"), F.col("market_cap_usd")
    ratio = F.try_divide(F.col("live_volume"), F.col("avg_volume"))
    return profile_rows.select(
        "coin_id",
        F.when(t.isNull(), "unknown").when(t > 2, "bullish").when(t < -2, "bearish").otherwise("neutral").alias("trend"),
        F.when(v.isNull(), "unknown").when(v < 5, "low").when(v <= 20, "medium").otherwise("high").alias("volatility"),
        F.when(liq.isNull(), "unknown").when(liq < 1, "low").when(liq <= 10, "medium").otherwise("high").alias("liquidity"),
        F.when(cap.isNull(), "unknown").when(cap >= 1e10, "large_cap").when(cap >= 1e9, "mid_cap")
        .when(cap >= 5e7, "small_cap").otherwise("micro_cap").alias("market_tier"),
        F.when(F.col("avg_volume").isNull() | (F.col("avg_volume") == 0) | ratio.isNull(), "unknown")
        .when(ratio >= 1.2, "rising").when(ratio <= 0.8, "falling").otherwise("stable").alias("volume_trend"),
    )


def coin_classes(live: DataFrame, observations: DataFrame) -> DataFrame:
    return classify(coin_profile_rows(live, observations))
