"""Hourly price candles that outlive the intraday points they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.functions.metrics import seq_key

CANDLE_COLUMNS = ["coin_id", "hour_start", "open_price", "high_price", "low_price", "close_price", "market_cap_usd", "volume_24h_usd", "point_count"]


def hourly_candles(intraday_facts: DataFrame, coin_versions: DataFrame) -> DataFrame:
    """One candle per coin and UTC hour with a point; the versions of a coin share it.

    Of points with equal time the one loaded first counts. Cap and volume are the last point's.
    """
    points = intraday_facts.join(coin_versions.select("coin_key", "coin_id"), "coin_key")
    loaded = seq_key("loaded_at", "intraday_key")
    single = points.groupBy("coin_id", "observation_timestamp").agg(
        *[F.min_by(c, loaded).alias(c) for c in ("price_usd", "market_cap_usd", "volume_24h_usd")])
    hour = F.timestamp_seconds(F.floor(F.unix_micros("observation_timestamp") / F.lit(3_600_000_000)) * 3600)
    at = F.col("observation_timestamp")
    return single.groupBy("coin_id", hour.alias("hour_start")).agg(
        F.min_by("price_usd", at).alias("open_price"), F.max("price_usd").alias("high_price"), F.min("price_usd").alias("low_price"),
        F.max_by("price_usd", at).alias("close_price"), F.max_by("market_cap_usd", at).alias("market_cap_usd"),
        F.max_by("volume_24h_usd", at).alias("volume_24h_usd"), F.count(F.lit(1)).alias("point_count"))


def kept_candles(candles: DataFrame, stored: DataFrame, oldest=None) -> DataFrame:
    """``candles`` of the points still there, with the ``stored`` ones of hours that pruning has touched.

    ``oldest`` is the time before which points are pruned. An hour that starts before it
    has lost points, so its stored candle counts.
    """
    if oldest is None:
        return candles.unionByName(stored.join(candles, ["coin_id", "hour_start"], "left_anti"))
    pruned = stored.where(F.col("hour_start") < F.lit(oldest))
    return candles.join(pruned, ["coin_id", "hour_start"], "left_anti").unionByName(pruned)
