"""Warehouse data-quality checks and the combined health report."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.metrics import as_date, as_datetime, date_from_key, date_lit, ts_lit
from tickvault.functions.scalars import with_scalars

STALE_AFTER_DAYS = 3
RECENT_FAILURE_DAYS = 7
# Status severities, lowest first; the overall status is the most severe one.
SEVERITY = ["healthy", "unknown", "warning", "error"]


def warehouse_counts(daily_facts: DataFrame, intraday_facts: DataFrame, coin_versions: DataFrame) -> DataFrame:
    """One row: rows in both facts, current and historical versions, newest daily date and intraday time."""
    daily = daily_facts.agg(F.count(F.lit(1)).alias("daily_rows"),
                            F.max(date_from_key("date_key")).alias("latest_daily_date"))
    intraday = intraday_facts.agg(F.count(F.lit(1)).alias("intraday_rows"),
                                  F.max("observation_timestamp").alias("latest_intraday_at"))
    versions = coin_versions.agg(F.count_if(F.col("is_current")).alias("current_versions"),
                                 F.count_if(~F.col("is_current")).alias("historical_versions"))
    return with_scalars(daily, intraday, versions).select(
        "daily_rows", "intraday_rows", "current_versions", "historical_versions", "latest_daily_date",
        "latest_intraday_at")


def latest_runs(pipeline_runs: DataFrame) -> DataFrame:
    """The newest succeeded and the newest failed run: latest finished_at (NULLs last), started_at, run_id."""
    w = Window.partitionBy("status").orderBy(
        F.col("finished_at").desc_nulls_last(), F.col("started_at").desc(), F.col("run_id").desc())
    return (
        pipeline_runs.filter(F.col("status").isin("succeeded", "failed"))
        .withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
        .select("status", "run_id", "pipeline_name", "started_at", "finished_at", "error_message")
    )


def recent_failures(pipeline_runs: DataFrame, as_of, days: int = RECENT_FAILURE_DAYS) -> DataFrame:
    """Failed runs of any pipeline started within ``days`` before ``as_of``."""
    since = as_datetime(as_of) - _dt.timedelta(days=days)
    return pipeline_runs.filter(
        (F.col("status") == "failed") & (F.col("started_at") >= ts_lit(since))
    ).select("run_id", "pipeline_name", "started_at", "error_message")


def duplicate_keys(daily_facts: DataFrame, intraday_facts: DataFrame) -> DataFrame:
    """Number of grain keys (not rows) held by more than one row, per fact table."""
    def count_repeats(df, keys, label):
        repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
        return repeated.agg(F.count(F.lit(1)).alias("duplicate_keys")).select(
            F.lit(label).alias("fact_table"), "duplicate_keys")

    both = count_repeats(daily_facts, ["date_key", "coin_key"], "daily").unionByName(
        count_repeats(intraday_facts, ["coin_key", "observation_timestamp"], "intraday"))
    return both.withColumn("status", F.when(F.col("duplicate_keys") > 0, "error").otherwise("healthy"))


def stale_coins(daily_facts: DataFrame, coin_versions: DataFrame, stale_after: int = STALE_AFTER_DAYS) -> DataFrame:
    """Current coins with no fact under any version, or whose newest fact lags the warehouse's newest date."""
    facts = daily_facts.select("coin_key", date_from_key("date_key").alias("d"))
    newest = facts.agg(F.max("d").alias("_w")).scalar()
    per_key = facts.groupBy("coin_key").agg(F.max("d").alias("_last"))
    per_coin = per_key.join(coin_versions.select("coin_key", "coin_id"), "coin_key").groupBy("coin_id").agg(
        F.max("_last").alias("last_date"))
    current = coin_versions.filter(F.col("is_current")).select("coin_id", "symbol")
    joined = current.join(per_coin, "coin_id", "left")
    behind = F.datediff(newest, F.col("last_date"))
    return joined.filter(
        newest.isNotNull() & (F.col("last_date").isNull() | (behind > stale_after))
    ).select("coin_id", "symbol", "last_date", behind.cast("int").alias("days_behind"))


def missing_dates(daily_facts: DataFrame, today) -> DataFrame:
    """Dates from the newest loaded date + 1 through ``today`` - 1; none for an empty warehouse."""
    latest = daily_facts.agg(F.max(date_from_key("date_key")).alias("_latest"))
    yesterday = date_lit(as_date(today) - _dt.timedelta(days=1))
    start = F.date_add(F.col("_latest"), 1)
    return latest.filter(F.col("_latest").isNotNull() & (start <= yesterday)).select(
        F.explode(F.sequence(start, yesterday)).alias("missing_date"))


def health_report(
    pipeline_runs: DataFrame, daily_facts: DataFrame, intraday_facts: DataFrame, coin_versions: DataFrame,
    as_of, today,
) -> DataFrame:
    """A status and message per check, plus ``overall``, the most severe of them.

    A check that finds nothing is ``unknown`` when one of its tables is empty.
    """
    runs_present = pipeline_runs.agg(F.count(F.lit(1)).alias("_rows"))
    failures = recent_failures(pipeline_runs, as_of).agg(F.count(F.lit(1)).alias("_n"))
    dup = duplicate_keys(daily_facts, intraday_facts).agg(F.sum("duplicate_keys").alias("_n"))
    facts_present = daily_facts.agg(F.count(F.lit(1)).alias("_rows"))
    intraday_present = intraday_facts.agg(F.count(F.lit(1)).alias("_rows"))
    stale = stale_coins(daily_facts, coin_versions).agg(F.count(F.lit(1)).alias("_n"))
    gaps = missing_dates(daily_facts, today).agg(F.count(F.lit(1)).alias("_n"))

    def check(name, count_df, presence_df, bad_status, label):
        j = with_scalars(count_df, presence_df)
        # What is found counts even when another input of the check is empty.
        status = (F.when(F.col("_n") > 0, bad_status)
                  .when(F.col("_rows") == 0, "unknown").otherwise("healthy"))
        message = (F.when(F.col("_n") > 0, F.format_string(f"%d {label}", F.col("_n")))
                   .when(F.col("_rows") == 0, F.lit(f"no data to check for {label}"))
                   .otherwise(F.lit(f"no {label}")))
        return j.select(F.lit(name).alias("check"), status.alias("status"), message.alias("message"))

    both_facts = with_scalars(facts_present, intraday_present.withColumnRenamed("_rows", "_r2")).select(
        F.least("_rows", "_r2").alias("_rows"))
    coins_present = coin_versions.agg(F.count(F.lit(1)).alias("_r2"))
    facts_and_coins = with_scalars(facts_present, coins_present).select(F.least("_rows", "_r2").alias("_rows"))
    checks = (
        check("recent_failures", failures, runs_present, "warning", "failed runs in the last 7 days")
        .unionByName(check("duplicates", dup, both_facts, "error", "repeated fact keys"))
        .unionByName(check("stale_coins", stale, facts_and_coins, "warning", "stale coins"))
        .unionByName(check("date_gaps", gaps, facts_present, "warning", "missing dates"))
    )
    severity = F.array_position(F.array(*[F.lit(s) for s in SEVERITY]), F.col("status"))
    overall = checks.agg(F.max_by("status", severity).alias("status")).select(
        F.lit("overall").alias("check"), "status",
        F.concat(F.lit("worst status: "), F.col("status")).alias("message"))
    return checks.unionByName(overall)


def run_audit(pipeline_runs: DataFrame) -> DataFrame:
    """The current state of each run with its load marker and duration."""
    return pipeline_runs.select(
        "run_id", "pipeline_name", "status", "started_at", "finished_at", "rows_processed", "error_message",
        F.col("loaded_at").isNotNull().alias("is_loaded"),
        ((F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1e6).alias("duration_seconds"),
    )
