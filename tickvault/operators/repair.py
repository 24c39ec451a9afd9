"""Find facts that repeat or disagree with the quotes they came from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.metrics import date_key_of, utc_date
from tickvault.operators import warehouse as W

FIGURES = ["price_usd", "market_cap_usd", "volume_24h_usd", "circulating_supply", "market_cap_rank"]


def _repeats(facts: DataFrame, coin_versions: DataFrame, table: str, key: str, day: str, loaded: str) -> DataFrame:
    """Rows of one fact table that repeat an earlier loaded row of their coin and time, with the row that stays."""
    coin = F.struct("coin_id", F.when(F.col("coin_id").isNull(), F.col("coin_key")).alias("coin_key"))
    rows = facts.select("coin_key", F.col(day).alias("_day"), F.col(key).alias("_key"), loaded, "price_usd").join(
        coin_versions.select("coin_key", "coin_id"), "coin_key", "left").withColumn("_coin", coin)
    # Only keys that occur twice are ordered.
    twice = rows.groupBy("_coin", "_day").agg(F.min_by(F.struct("_key", "price_usd"), F.struct(loaded, "_key")).alias("_kept"), F.count(F.lit(1)).alias("_rows"))
    found = rows.join(twice.where("_rows > 1"), ["_coin", "_day"]).where("_key <> _kept._key")
    return found.select(
        F.lit(table).alias("fact_table"), F.col("_key").alias("removed_key"), F.col("_kept._key").alias("kept_key"), "coin_id",
        (F.col("price_usd") != F.col("_kept.price_usd")).alias("price_differs"))


def repair_duplicates(daily_facts: DataFrame, intraday_facts: DataFrame, coin_versions: DataFrame) -> DataFrame:
    """The rows to remove so that each coin, under all its versions, has one row per day and per intraday time."""
    return _repeats(daily_facts, coin_versions, "daily", "fact_key", "date_key", "dw_loaded_at").unionByName(
        _repeats(intraday_facts, coin_versions, "intraday", "intraday_key", "observation_timestamp", "loaded_at"))


def _first_rows(rows: DataFrame, order: list[str]) -> DataFrame:
    first = F.row_number().over(Window.partitionBy("coin_id", "date_key").orderBy(*order))
    return rows.withColumn("_rn", first).where("_rn = 1").drop("_rn")


def reconcile_facts(daily_facts: DataFrame, coin_versions: DataFrame, staged_quotes: DataFrame, pipeline_runs: DataFrame) -> DataFrame:
    """Compare every coin's daily fact with the first quote staged for that date by a loaded run.

    A row is ``match``, ``differs`` (with the columns that do), ``missing`` where no
    fact was loaded, or ``unsourced`` where no staged quote explains the fact.
    """
    loaded = pipeline_runs.where(
        (F.col("pipeline_name") == W.SNAPSHOT_PIPELINE) & (F.col("status") == "succeeded") & F.col("loaded_at").isNotNull())
    quotes = staged_quotes.join(loaded.select("run_id", date_key_of(utc_date("started_at")).alias("date_key")), "run_id")
    expected = _first_rows(quotes, ["run_id", "staging_id"]).select("coin_id", "date_key", "staging_id", F.struct(*W.fact_values()).alias("_expected"))
    stored = _first_rows(daily_facts.join(coin_versions.select("coin_key", "coin_id"), "coin_key"), ["dw_loaded_at", "fact_key"]).select(
        "coin_id", "date_key", "fact_key", F.struct(*FIGURES).alias("_stored"))

    def differs(name: str) -> Column:
        return F.when(~F.col("_expected")[name].eqNullSafe(F.col("_stored")[name]), F.lit(name))

    both = F.col("staging_id").isNotNull() & F.col("fact_key").isNotNull()
    differing = F.when(both, F.array_compact(F.array(*map(differs, FIGURES)))).otherwise(F.array().cast("array<string>"))
    return expected.join(stored, ["coin_id", "date_key"], "full_outer").withColumn("differing", differing).select(
        "coin_id", "date_key",
        F.when(F.col("fact_key").isNull(), "missing").when(F.col("staging_id").isNull(), "unsourced")
        .when(F.size("differing") > 0, "differs").otherwise("match").alias("outcome"),
        "differing", "staging_id", "fact_key")
