"""Load newly fetched market lists: every fetch is one run, and all runs are taken through the warehouse at once.

The runs build on each other (a coin that one run adds is known to the next), but
no run waits for another: each rule that looks back is a window over a coin's rows
in run order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.metrics import utc_date
from tickvault.functions.scalars import scalar_columns
from tickvault.operators import warehouse as W
from tickvault.operators.ordering import global_position
from tickvault.session import materialize
from tickvault.sources import payloads as PL


def as_landings(fetches: DataFrame) -> DataFrame:
    """Fetched market lists in the shape of landed payloads, numbered by run; a repeated run counts with its earliest fetch."""
    first = Window.partitionBy("run_id").orderBy("fetched_at", F.sha2(F.coalesce("body", F.lit("")), 256))
    once = fetches.where("run_id is not null").withColumn("_rn", F.row_number().over(first)).where("_rn = 1")
    return once.select(F.col("run_id").alias("landing_id"), "run_id", "started_at", "fetched_at", F.lit(PL.MARKETS).alias("endpoint"), "body", "fetch_error")


def snapshot_points(rows: DataFrame, versioned: DataFrame, dimension: DataFrame, coin_versions: DataFrame,
                    intraday_facts: DataFrame) -> DataFrame:
    """One intraday point for each coin and fetch time of staged ``rows``, unless the coin has a point then already."""
    order = Window.partitionBy("coin_id", "ingested_at").orderBy("run_id", "staging_id")
    firsts = rows.withColumn("_rn", F.row_number().over(order)).where("_rn = 1").withColumnRenamed("ingested_at", "observation_timestamp")
    # Stored points outside the fetched time range cannot collide, and the scan skips them.
    first, last = scalar_columns(rows.agg(F.min("ingested_at").alias("_first"), F.max("ingested_at").alias("_last")))
    stored = intraday_facts.where(F.col("observation_timestamp").between(first, last)).join(
        coin_versions.select("coin_key", "coin_id"), "coin_key").select("coin_id", "observation_timestamp")
    fresh = firsts.join(stored, ["coin_id", "observation_timestamp"], "left_anti")
    keys = versioned.select("coin_id", "run_id", "staging_id", "version_no").join(
        dimension.select("coin_id", "version_no", "coin_key"), ["coin_id", "version_no"])
    return fresh.join(keys, ["coin_id", "run_id", "staging_id"]).select(
        "coin_id", "run_id", "coin_key", "observation_timestamp", F.round("current_price", 8).cast("decimal(20,8)").alias("price_usd"),
        F.round("market_cap", 2).cast("decimal(24,2)").alias("market_cap_usd"),
        F.round("total_volume", 2).cast("decimal(24,2)").alias("volume_24h_usd"))


def judge_fetches(landings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(elements of all fetched lists, what is wrong with each run): a run without reasons is valid, even with an empty list."""
    elements = materialize(W.checked_elements(landings), "fetched-elements")
    reasons = F.array_remove(F.array_sort(F.array_distinct(F.flatten(F.collect_set("reasons")))), "empty_list")
    return elements, elements.groupBy("run_id").agg(reasons.alias("reasons"))


def load_runs(staged: DataFrame, starts: DataFrame, coin_versions: DataFrame, daily_facts: DataFrame,
              intraday_facts: DataFrame) -> dict[str, DataFrame]:
    """What ``staged`` rows of the runs ``starts`` (run_id, started_at) change: dimension, facts, calendar and intraday points."""
    rows = staged.join(starts.select("run_id", "started_at"), "run_id").withColumn("snapshot_date", utc_date("started_at"))
    versioned, dimension = W.version_staged_rows(coin_versions, rows)
    known = daily_facts.select("date_key").distinct()
    dates = W.calendar_rows(rows.select(F.col("snapshot_date").alias("full_date")).distinct())
    return {
        "actions": versioned, "dimension": dimension,
        "facts": W.new_daily_facts(rows, versioned, dimension, daily_facts, coin_versions),
        "dates": dates.join(known, "date_key", "left_anti").select(*dates.columns),
        "points": snapshot_points(rows, versioned, dimension, coin_versions, intraday_facts),
    }


def run_outcomes(landings: DataFrame, reasons: DataFrame, staged: DataFrame, load: dict[str, DataFrame]) -> DataFrame:
    """One row per run: whether its list was valid, and how many rows, versions, facts and points came of it."""
    action = F.col("action")
    counts = [
        staged.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_staged")),
        load["actions"].groupBy("run_id").agg(F.count_if(action == "inserted").alias("coins_inserted"), F.count_if(action == "updated").alias("coins_updated")),
        load["facts"].groupBy("run_id").agg(F.count(F.lit(1)).alias("facts_inserted")),
        load["points"].groupBy("run_id").agg(F.count(F.lit(1)).alias("intraday_inserted")),
    ]
    rows = landings.select("run_id", "fetch_error").join(reasons, "run_id")
    for count in counts:
        rows = rows.join(count, "run_id", "left")
    valid = F.size("reasons") == 0
    message = F.concat_ws(": ", F.lit("rejected market list"), F.concat_ws(", ", "reasons"), "fetch_error")
    numbers = ["rows_staged", "coins_inserted", "coins_updated", "facts_inserted", "intraday_inserted"]
    return rows.select(
        "run_id", F.when(valid, "succeeded").otherwise("failed").alias("status"),
        *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in numbers], F.when(~valid, message).alias("error_message"))


def valid_rows(elements: DataFrame, reasons: DataFrame) -> DataFrame:
    """Elements of the valid lists, in list order within their run."""
    return elements.where("position is not null").join(reasons.where(F.size("reasons") == 0), "run_id", "left_semi").drop("reasons")


def refresh_runs(fetches: DataFrame, coin_versions: DataFrame, daily_facts: DataFrame, intraday_facts: DataFrame) -> DataFrame:
    """What taking every fetched market list through staging, dimension, facts and intraday points does, run by run.

    Nothing is written to the warehouse; ``plans.jobs.refresh_runs_job`` takes the same steps and writes them.
    """
    landings = as_landings(fetches)
    elements, reasons = judge_fetches(landings)
    staged = materialize(global_position(valid_rows(elements, reasons), [F.col("run_id").asc(), F.col("position").asc()], "staging_id", "bigint"), "fetched-rows")
    load = load_runs(staged, landings, coin_versions, daily_facts, intraday_facts)
    return run_outcomes(landings, reasons, staged, load)
