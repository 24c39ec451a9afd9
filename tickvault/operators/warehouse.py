"""Warehouse loading as set operations: validation, staging, the type-2 coin dimension and the facts.

Everything a row-at-a-time loader does per coin and per date is done here for
all coins and dates at once:

* the dimension is versioned with window functions over each coin's staged
  rows in load order (a ``lag`` change flag, a running count for the version
  number, a running last non-NULL image);
* "insert if absent" is a ``left_anti`` join against the existing facts;
* the coin-date plan of a backfill is a generated sequence per coin.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.metrics import (
    as_date, as_datetime, date_from_key, date_key_of, date_lit, ts_lit, utc_date,
)
from tickvault.functions.scalars import scalar_columns, with_scalars
from tickvault.operators.ordering import global_position
from tickvault.sources import payloads as PL

SNAPSHOT_PIPELINE = "market_snapshot"
STAGING_SOURCE = "vendor_api"

STAGED_COLUMNS = [
    "staging_id", "run_id", "source", "ingested_at", "coin_id", "symbol", "name", "current_price", "market_cap",
    "market_cap_rank", "total_volume", "circulating_supply", "image_url", "price_change_percentage_24h",
]


# -------------------------------------------------------------- validation

REASONS = [
    "missing_id", "missing_symbol", "missing_name", "missing_price", "negative_price", "negative_market_cap",
    "negative_volume", "negative_supply", "bad_rank",
]


def element_reasons(rows: DataFrame) -> Column:
    """The quote rules an element breaks, in rule order (empty when valid). Price 0 is valid."""
    checks = [
        F.col("coin_id").isNull(),
        F.col("symbol").isNull(),
        F.col("name").isNull(),
        F.col("current_price").isNull(),
        F.col("current_price") < 0,
        F.col("market_cap") < 0,
        F.col("total_volume") < 0,
        F.col("circulating_supply") < 0,
        F.col("market_cap_rank") <= 0,
    ]
    return F.array_compact(F.array(*[
        F.when(F.coalesce(c, F.lit(False)), F.lit(r)) for c, r in zip(checks, REASONS)
    ]))


def validate_quotes(parsed: DataFrame) -> DataFrame:
    """Reasons per parsed market-list element; a payload is valid when all its elements are (and it has one)."""
    rows = parsed.filter(F.col("is_list") & F.col("position").isNotNull()).withColumn("reasons", element_reasons(parsed))
    per_payload = rows.groupBy("landing_id").agg(
        F.bool_and(F.size("reasons") == 0).alias("payload_valid"))
    return rows.join(per_payload, "landing_id").select("landing_id", "position", "coin_id", "reasons", "payload_valid")


# ------------------------------------------------------------------ staging

# Numbers of a staged quote with their exact types; all but the price may be absent.
STAGED_NUMBERS = {
    "current_price": "decimal(38,18)", "market_cap": "decimal(38,8)", "total_volume": "decimal(38,8)",
    "circulating_supply": "decimal(38,8)",
}


def checked_elements(landings: DataFrame) -> DataFrame:
    """Market-list elements with their staged values and ``reasons``, all that keeps them out of staging.

    Staging and quarantine both follow these reasons. Beyond the quote rules, a value
    that is given but is no number its staged type can hold, an element that is no
    object, an empty list and a body that is no list are reasons.
    """
    rows = PL.snapshot_values(PL.snapshot_elements(distinct_payloads(landings)))
    e = F.col("_elem")
    # The exact numbers are columns of their own, so that they are read once for both the checks and the staged values.
    rows = rows.select("*", *[PL.as_number(e, f"$.{name}", kind).alias(f"exact_{name}") for name, kind in STAGED_NUMBERS.items()])
    exact = {name: F.col(f"exact_{name}") for name in STAGED_NUMBERS}
    given = [
        F.when(value.isNull() & ~PL.is_json_null(PL.field(e, f"$.{name}")), F.lit(f"unreadable_{name}"))
        for name, value in {**exact, "market_cap_rank": F.col("market_cap_rank")}.items()
    ]
    # Only an object has an id; the type of a whole element is costly to find.
    is_object = F.col("coin_id").isNotNull() | F.coalesce(PL.variant_type(e).startswith("OBJECT"), F.lit(False))
    reasons = (
        F.when(~F.col("is_list"), F.array(F.lit("not_a_list")))
        .when(F.col("position").isNull(), F.array(F.lit("empty_list")))
        .when(~is_object, F.array(F.lit("not_an_object")))
        .otherwise(F.concat(element_reasons(rows), F.array_compact(F.array(*given))))
    )
    change = PL.as_number(e, "$.price_change_percentage_24h", "decimal(38,18)")
    return rows.select(
        "landing_id", F.col("position").cast("int").alias("position"), "run_id", F.lit(STAGING_SOURCE).alias("source"),
        F.col("fetched_at").alias("ingested_at"), "coin_id", "symbol", "name", exact["current_price"].alias("current_price"),
        exact["market_cap"].alias("market_cap"), "market_cap_rank", exact["total_volume"].alias("total_volume"),
        exact["circulating_supply"].alias("circulating_supply"), "image_url", change.alias("price_change_percentage_24h"),
        reasons.alias("reasons"))


def quarantine(landings: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Market-list payloads that are not staged, each with the distinct reasons of its elements.

    ``checked``: the ``checked_elements`` of the landings, if they are at hand.
    """
    reasons = F.array_sort(F.array_distinct(F.flatten(F.collect_set("reasons"))))
    checked = checked_elements(landings) if checked is None else checked
    return checked.groupBy("landing_id").agg(reasons.alias("reasons")).filter(F.size("reasons") > 0)


def distinct_payloads(landings: DataFrame, endpoint: str = PL.MARKETS) -> DataFrame:
    """Landings of one endpoint with a repeated (run_id, body) reduced to the lowest landing_id.

    Bodies are compared by a SHA-256 digest so the shuffle moves digests, not bodies.
    """
    rows = landings.filter(F.col("endpoint") == endpoint).withColumn("_digest", F.sha2(F.coalesce("body", F.lit("")), 256))
    first = rows.groupBy("run_id", "_digest", F.col("body").isNull().alias("_null")).agg(
        F.min("landing_id").alias("landing_id"))
    return rows.join(first.select("landing_id"), "landing_id", "left_semi").drop("_digest")


def snapshot_ingest(landings: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Elements of valid market-list payloads as staging rows (one bad element rejects its whole payload).

    ``checked``: the ``checked_elements`` of the landings, if they are at hand.
    """
    worst = F.max(F.size("reasons")).over(Window.partitionBy("landing_id"))
    checked = checked_elements(landings) if checked is None else checked
    return checked.withColumn("_worst", worst).filter("_worst = 0").drop("_worst", "reasons")


SNAPSHOT_INGEST_COLUMNS = [
    "landing_id", "position", "run_id", "source", "ingested_at", "coin_id", "symbol", "name", "current_price",
    "market_cap", "market_cap_rank", "total_volume", "circulating_supply", "image_url", "price_change_percentage_24h",
]


def not_staged(ingested: DataFrame, staged_quotes: DataFrame) -> DataFrame:
    """Rows of payloads that are not staged yet: some coin has no row with the payload's run and fetch time."""
    missing = ingested.join(staged_quotes.select("run_id", "ingested_at", "coin_id"), ["run_id", "ingested_at", "coin_id"], "left_anti")
    return ingested.join(missing.select("landing_id").distinct(), "landing_id", "left_semi").select(*ingested.columns)


def as_staged_rows(ingested: DataFrame, staged_quotes: DataFrame) -> DataFrame:
    """Number newly ingested rows after the highest staging_id already stored, in (landing, position) order."""
    top = staged_quotes.agg(F.coalesce(F.max("staging_id"), F.lit(0)).alias("_top")).scalar()
    numbered = global_position(ingested, [F.col("landing_id").asc(), F.col("position").asc()], "_n", "bigint")
    return numbered.withColumn("staging_id", (top + F.col("_n")).cast("bigint")).select(*STAGED_COLUMNS)


def stage_history(parsed_history: DataFrame) -> DataFrame:
    """Valid history quotes, first landing per (coin_id, snapshot_date) by fetched_at then landing_id."""
    valid = parsed_history.filter(
        F.coalesce(F.col("has_data"), F.lit(False))
        & (F.col("current_price") >= 0)
        & (F.col("market_cap").isNull() | (F.col("market_cap") >= 0))
        & (F.col("total_volume").isNull() | (F.col("total_volume") >= 0))
        & (F.col("market_cap_rank").isNull() | (F.col("market_cap_rank") > 0))
    )
    w = Window.partitionBy("coin_id", "snapshot_date").orderBy("fetched_at", "landing_id")
    return valid.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(
        "coin_id", "snapshot_date", "landing_id", "run_id", "symbol", "name", "current_price", "market_cap",
        "total_volume", "market_cap_rank", F.lit(None).cast("double").alias("circulating_supply"))


# ---------------------------------------------------------------- batches

def pending_runs(pipeline_runs: DataFrame) -> DataFrame:
    return pipeline_runs.filter(
        (F.col("pipeline_name") == SNAPSHOT_PIPELINE) & (F.col("status") == "succeeded") & F.col("loaded_at").isNull())


def pending_batches(pipeline_runs: DataFrame) -> DataFrame:
    """Succeeded snapshot runs not yet loaded, lowest run_id first, numbered by load order."""
    return global_position(pending_runs(pipeline_runs), [F.col("run_id").asc()], "load_order").select(
        "run_id", "started_at", "finished_at", "load_order")


def pending_staged_rows(staged_quotes: DataFrame, pipeline_runs: DataFrame) -> DataFrame:
    """Staged rows of pending runs with their snapshot date (UTC date of the run's start)."""
    runs = pending_runs(pipeline_runs).select("run_id", "started_at")
    return staged_quotes.join(runs, "run_id", "inner").withColumn(
        "snapshot_date", utc_date("started_at"))


def dim_date(pipeline_runs: DataFrame, staged_quotes: DataFrame, daily_facts: DataFrame) -> DataFrame:
    """Calendar rows for dates of staged runs that the warehouse lacks. ISO weekday and week, calendar year."""
    staged_runs = staged_quotes.select("run_id").distinct()
    dates = pipeline_runs.join(staged_runs, "run_id", "left_semi").select(utc_date("started_at").alias("full_date")).distinct()
    known = daily_facts.select(date_from_key("date_key").alias("full_date")).distinct()
    return calendar_rows(dates.join(known, "full_date", "left_anti"))


def calendar_rows(dates: DataFrame) -> DataFrame:
    d = F.col("full_date")
    dow = (F.weekday(d) + 1).cast("smallint")
    return dates.select(
        date_key_of(d).alias("date_key"), d.alias("full_date"),
        F.year(d).cast("smallint").alias("year"), F.quarter(d).cast("smallint").alias("quarter"),
        F.month(d).cast("smallint").alias("month"), F.dayofmonth(d).cast("smallint").alias("day"),
        dow.alias("day_of_week"), F.weekofyear(d).cast("smallint").alias("week_of_year"),
        F.date_format(d, "MMMM").alias("month_name"), F.date_format(d, "EEEE").alias("day_name"),
        (dow >= 6).alias("is_weekend"),
    )


# -------------------------------------------------------------- dimension

def _numbered_versions(coin_versions: DataFrame) -> DataFrame:
    w = Window.partitionBy("coin_id").orderBy("valid_from", "coin_key")
    return coin_versions.withColumn("version_no", F.row_number().over(w).cast("int"))


def new_coin_key(coin_id: Column, version_no: Column) -> Column:
    """Surrogate key of a newly opened version: a 64-bit hash of the business key."""
    return F.xxhash64(coin_id, version_no)


def version_staged_rows(coin_versions: DataFrame, staged_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply staged rows (in run_id, staging_id order) to the dimension.

    Returns (every staged row with its action and the version_no current after
    it, the resulting dimension with version numbers, keys and last actions).
    """
    versions = _numbered_versions(coin_versions)
    current = versions.filter(F.col("is_current"))
    base = versions.groupBy("coin_id").agg(F.max("version_no").alias("_base"))
    seed = current.select(
        "coin_id", "symbol", "name", "image_url",
        F.lit(-1).cast("bigint").alias("run_id"), F.lit(-1).cast("bigint").alias("staging_id"),
        F.col("valid_from").alias("ingested_at"), F.lit(True).alias("_seed"))
    staged = staged_rows.select(
        "coin_id", "symbol", "name", "image_url", "run_id", "staging_id", "ingested_at", F.lit(False).alias("_seed"))
    seq = seed.unionByName(staged).join(base, "coin_id", "left").withColumn("_base", F.coalesce("_base", F.lit(0)))

    order = Window.partitionBy("coin_id").orderBy("run_id", "staging_id")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_symbol, prev_name = F.lag("symbol").over(order), F.lag("name").over(order)
    first = F.row_number().over(order) == 1
    seq = seq.withColumn("_idx", F.row_number().over(order)).withColumn(
        "action",
        F.when(F.col("_seed"), F.lit(None).cast("string"))
        .when(first & (F.col("_base") == 0), F.lit("inserted"))
        .when(first | (F.col("symbol") != prev_symbol) | (F.col("name") != prev_name), F.lit("updated"))
        .otherwise(F.lit("unchanged")),
    )
    opens = F.coalesce(F.col("action").isin("inserted", "updated"), F.lit(False))
    seq = (
        seq.withColumn("version_no", (F.col("_base") + F.sum(opens.cast("int")).over(running)).cast("int"))
        .withColumn("_image_so_far", F.last("image_url", ignorenulls=True).over(running))
    )

    per_version = seq.groupBy("coin_id", "version_no").agg(
        F.min_by("_seed", "_idx").alias("_from_seed"),
        F.min_by("symbol", "_idx").alias("symbol"),
        F.min_by("name", "_idx").alias("name"),
        F.min_by("ingested_at", "_idx").alias("_opened_at"),
        F.min_by("image_url", "_idx").alias("_first_image"),
        F.max_by("_image_so_far", "_idx").alias("_last_image"),
        F.max_by("action", "_idx").alias("last_action"),
        F.count_if(~F.col("_seed")).alias("_staged"),
    )
    vw = Window.partitionBy("coin_id").orderBy("version_no")
    # Versions opened at the same instant (same coin, same run time) are spaced 1 microsecond apart.
    same_time = Window.partitionBy("coin_id", "_opened_at").orderBy("version_no")
    opened = per_version.withColumn(
        "valid_from",
        F.when(F.col("_from_seed"), F.col("_opened_at")).otherwise(
            F.timestamp_micros(F.unix_micros("_opened_at") + F.row_number().over(same_time) - 1)),
    )
    touched = opened.select(
        "coin_id", "version_no", "symbol", "name", "valid_from", "_from_seed", "last_action", "_staged",
        F.lead("valid_from").over(vw).alias("valid_to"),
        F.coalesce(F.lead("_first_image").over(vw), F.col("_last_image")).alias("image_url"),
        F.lead("version_no").over(vw).isNull().alias("is_current"),
    )
    keys = versions.select("coin_id", "version_no", "coin_key")
    touched = touched.join(keys, ["coin_id", "version_no"], "left").withColumn(
        "coin_key", F.coalesce("coin_key", new_coin_key(F.col("coin_id"), F.col("version_no"))))
    # Versions that no staged row reached stay exactly as stored.
    untouched = versions.join(touched.select("coin_id", "version_no"), ["coin_id", "version_no"], "left_anti").select(
        "coin_id", "version_no", "symbol", "name", "valid_from", "valid_to", "is_current", "image_url",
        F.lit(None).cast("string").alias("last_action"), "coin_key")
    dimension = touched.select(
        "coin_id", "version_no", "symbol", "name", "valid_from",
        F.when(F.col("is_current"), F.lit(None).cast("timestamp")).otherwise(F.col("valid_to")).alias("valid_to"),
        "is_current", "image_url",
        F.when(F.col("_staged") > 0, F.col("last_action")).alias("last_action"), "coin_key",
    ).unionByName(untouched)
    rows = seq.filter(~F.col("_seed")).select("coin_id", "run_id", "staging_id", "action", "version_no")
    return rows, dimension


DIMENSION_COLUMNS = ["coin_id", "version_no", "symbol", "name", "valid_from", "valid_to", "is_current", "image_url",
                     "last_action"]


def dim_coin_scd2(coin_versions: DataFrame, staged_quotes: DataFrame, pipeline_runs: DataFrame) -> DataFrame:
    """The whole coin dimension after applying the staged coins of every pending run."""
    _, dimension = version_staged_rows(coin_versions, pending_staged_rows(staged_quotes, pipeline_runs))
    return dimension.select(*DIMENSION_COLUMNS)


# ------------------------------------------------------------------- facts

def fact_values() -> list[Column]:
    """The figures of a daily fact from those of a staged row."""
    return [
        F.round("current_price", 8).cast("decimal(20,8)").alias("price_usd"),
        F.round("market_cap", 2).cast("decimal(24,2)").alias("market_cap_usd"),
        F.round("total_volume", 2).cast("decimal(24,2)").alias("volume_24h_usd"),
        F.round("circulating_supply", 8).cast("decimal(30,8)").alias("circulating_supply"),
        F.col("market_cap_rank"),
    ]


def existing_coin_dates(daily_facts: DataFrame, coin_versions: DataFrame, planned: DataFrame) -> DataFrame:
    """(coin_id, snapshot_date) pairs that already have a fact under any version of the coin.

    Only dates between the first and the last ``snapshot_date`` of ``planned`` are
    looked up; the two bounds are scalars, so the scan skips the rest of the history.
    """
    first, last = scalar_columns(planned.agg(
        F.min(date_key_of("snapshot_date")).alias("_first"), F.max(date_key_of("snapshot_date")).alias("_last")))
    return daily_facts.filter(F.col("date_key").between(first, last)).select("coin_key", date_from_key("date_key").alias("snapshot_date")).join(
        coin_versions.select("coin_key", "coin_id"), "coin_key").select("coin_id", "snapshot_date").distinct()


def new_daily_facts(staged_rows: DataFrame, versioned_rows: DataFrame, dimension: DataFrame,
                    daily_facts: DataFrame, coin_versions: DataFrame) -> DataFrame:
    """The first staged row per (coin_id, date) in load order, unless that coin already has a fact that date."""
    rows = staged_rows.join(versioned_rows.select("coin_id", "run_id", "staging_id", "version_no"),
                            ["coin_id", "run_id", "staging_id"])
    w = Window.partitionBy("coin_id", "snapshot_date").orderBy("run_id", "staging_id")
    firsts = rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    fresh = firsts.join(existing_coin_dates(daily_facts, coin_versions, staged_rows), ["coin_id", "snapshot_date"], "left_anti")
    keys = dimension.select("coin_id", "version_no", "coin_key")
    return fresh.join(keys, ["coin_id", "version_no"], "left").select(
        "coin_id", date_key_of("snapshot_date").alias("date_key"), "run_id", "staging_id", *fact_values(),
        "symbol", "name", "coin_key", "snapshot_date")


WAREHOUSE_LOAD_COLUMNS = ["coin_id", "date_key", "run_id", "staging_id", "price_usd", "market_cap_usd",
                          "volume_24h_usd", "circulating_supply", "market_cap_rank", "symbol", "name"]


def warehouse_load(coin_versions: DataFrame, staged_quotes: DataFrame, pipeline_runs: DataFrame,
                   daily_facts: DataFrame) -> dict[str, DataFrame]:
    """Load every pending run: the new dimension, the new facts and new calendar dates.

    Returns DataFrames keyed ``facts``, ``dimension``, ``actions`` and ``dates``.
    """
    staged = pending_staged_rows(staged_quotes, pipeline_runs)
    versioned, dimension = version_staged_rows(coin_versions, staged)
    facts = new_daily_facts(staged, versioned, dimension, daily_facts, coin_versions)
    known = daily_facts.select(date_from_key("date_key").alias("full_date")).distinct()
    dates = calendar_rows(staged.select(F.col("snapshot_date").alias("full_date")).distinct().join(known, "full_date", "left_anti"))
    return {"facts": facts, "dimension": dimension, "actions": versioned, "dates": dates}


def load_daily_facts(coin_versions: DataFrame, staged_quotes: DataFrame, pipeline_runs: DataFrame,
                     daily_facts: DataFrame) -> DataFrame:
    """Existing facts as stored, plus the facts a load of the pending runs inserts."""
    inserted = warehouse_load(coin_versions, staged_quotes, pipeline_runs, daily_facts)["facts"]
    existing = daily_facts.join(coin_versions.select("coin_key", "coin_id"), "coin_key", "left").select(
        F.lit("existing").alias("fact_source"), "coin_id", "date_key", "price_usd", "market_cap_usd",
        "volume_24h_usd", "circulating_supply", "market_cap_rank")
    return existing.unionByName(inserted.select(
        F.lit("inserted").alias("fact_source"), "coin_id", "date_key", "price_usd", "market_cap_usd",
        "volume_24h_usd", "circulating_supply", "market_cap_rank"))


# ---------------------------------------------------------------- intraday

def intraday_from_staging(staged_quotes: DataFrame, coin_versions: DataFrame, intraday_facts: DataFrame,
                          observation_timestamp, run_id: int | None = None) -> DataFrame:
    """One intraday point per coin staged in a run (default: the newest), stamped with one observation time."""
    # Either way the run is one value, so the filter reaches the Parquet scan.
    run = staged_quotes.agg(F.max("run_id")).scalar() if run_id is None else F.lit(run_id).cast("bigint")
    rows = staged_quotes.filter(F.col("run_id") == run)
    w = Window.partitionBy("coin_id").orderBy("staging_id")
    firsts = rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    current = coin_versions.filter(F.col("is_current")).select("coin_id", "coin_key")
    ts = ts_lit(observation_timestamp)
    points = firsts.join(current, "coin_id", "inner").select(
        "coin_id", "coin_key", ts.alias("observation_timestamp"),
        F.round("current_price", 8).cast("decimal(20,8)").alias("price_usd"),
        F.round("market_cap", 2).cast("decimal(24,2)").alias("market_cap_usd"),
        F.round("total_volume", 2).cast("decimal(24,2)").alias("volume_24h_usd"),
        F.lit("snapshot").alias("source"), "run_id",
    )
    existing = intraday_facts.filter(F.col("observation_timestamp") == ts).select("coin_key", "observation_timestamp")
    return points.join(existing, ["coin_key", "observation_timestamp"], "left_anti").select(
        "coin_id", "coin_key", "observation_timestamp", "price_usd", "market_cap_usd", "volume_24h_usd", "source", "run_id")


def chart_points(landings: DataFrame) -> DataFrame:
    """Valid chart points: price >= 0 and cap and volume NULL or >= 0."""
    points = PL.parse_chart(landings)
    return points.filter(
        (F.col("price") >= 0)
        & (F.col("market_cap").isNull() | (F.col("market_cap") >= 0))
        & (F.col("volume").isNull() | (F.col("volume") >= 0))
    )


def intraday_values() -> list[Column]:
    return [
        F.round(F.col("price").cast("decimal(38,18)"), 8).cast("decimal(20,8)").alias("price_usd"),
        F.round(F.col("market_cap").cast("decimal(38,8)"), 2).cast("decimal(24,2)").alias("market_cap_usd"),
        F.round(F.col("volume").cast("decimal(38,8)"), 2).cast("decimal(24,2)").alias("volume_24h_usd"),
    ]


def intraday_ingest(landings: DataFrame, coin_versions: DataFrame, intraday_facts: DataFrame) -> dict[str, DataFrame]:
    """New intraday points from chart payloads for tracked coins, plus per-coin loaded and skipped counts.

    Repeated points across payloads keep the latest fetched payload (then the
    highest landing_id, then the last-listed pair). A point is new when no
    version of the coin already has that timestamp.
    """
    from tickvault.session import materialize

    points = materialize(chart_points(landings), "chart-points")
    current = coin_versions.filter(F.col("is_current")).select("coin_id", "coin_key")
    tracked = points.join(current, "coin_id", "inner")
    w = Window.partitionBy("coin_id", "observation_timestamp").orderBy(
        F.col("fetched_at").desc(), F.col("landing_id").desc(), F.col("position").desc())
    latest = tracked.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    # Only stored points inside the landed charts' time range can collide. The two bounds are
    # scalars, so the range reaches the intraday scan as pushed filters instead of a full read.
    lo, hi = points.agg(F.min("observation_timestamp"), F.max("observation_timestamp")).first()
    stored_rows = intraday_facts
    if lo is not None:
        stored_rows = intraday_facts.filter(F.col("observation_timestamp").between(F.lit(lo), F.lit(hi)))
    stored = stored_rows.select("coin_key", "observation_timestamp").join(
        coin_versions.select("coin_key", "coin_id"), "coin_key").select("coin_id", "observation_timestamp").distinct()
    new = latest.join(stored, ["coin_id", "observation_timestamp"], "left_anti").select(
        "coin_id", "observation_timestamp", "coin_key", *intraday_values(), "landing_id", "run_id")
    all_points = points.select("coin_id").groupBy("coin_id").agg(F.count(F.lit(1)).alias("points"))
    loaded = new.groupBy("coin_id").agg(F.count(F.lit(1)).alias("loaded"))
    counts = all_points.join(loaded, "coin_id", "left").join(
        current.select("coin_id", F.lit(True).alias("_tracked")), "coin_id", "left").select(
        "coin_id",
        F.coalesce("loaded", F.lit(0)).alias("loaded"),
        (F.col("points") - F.coalesce("loaded", F.lit(0))).alias("skipped"),
        F.when(F.col("_tracked").isNull(), F.lit("failed")).otherwise(F.lit("succeeded")).alias("status"),
    )
    return {"points": new, "counts": counts}


def retention_start(as_of, retention_days: int) -> Column:
    """The oldest observation time that a retention window keeps."""
    return ts_lit(as_datetime(as_of) - _dt.timedelta(days=retention_days))


def prune_intraday(intraday_facts: DataFrame, as_of, retention_days: int | None = 2) -> DataFrame:
    """Rows kept by the retention window: not strictly older than as_of minus ``retention_days`` days."""
    if retention_days is None:
        return intraday_facts
    return intraday_facts.filter(F.col("observation_timestamp") >= retention_start(as_of, retention_days))


def pruned_count(intraday_facts: DataFrame, as_of, retention_days: int | None = 2) -> DataFrame:
    if retention_days is None:
        return intraday_facts.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("rows_pruned"))
    old = F.col("observation_timestamp") < retention_start(as_of, retention_days)
    return intraday_facts.agg(F.count_if(old).alias("rows_pruned"))


# ---------------------------------------------------------------- backfill

def date_range_plan(coins: DataFrame, start_date, end_date) -> DataFrame:
    """Every coin with every date of an inclusive range (none when the range is inverted)."""
    if as_date(start_date) > as_date(end_date):
        return coins.select("coin_id", F.lit(None).cast("date").alias("snapshot_date")).filter(F.lit(False))
    return coins.select("coin_id", F.explode(F.sequence(date_lit(start_date), date_lit(end_date))).alias("snapshot_date"))


def backfill_plan(coin_versions: DataFrame, daily_facts: DataFrame, end_date, days: int) -> DataFrame:
    """Coin-date pairs of the ``days`` dates ending at ``end_date`` without a fact under any version."""
    start = as_date(end_date) - _dt.timedelta(days=days - 1)
    coins = coin_versions.select("coin_id").distinct()
    plan = date_range_plan(coins, start, end_date)
    return plan.join(existing_coin_dates(daily_facts, coin_versions, plan), ["coin_id", "snapshot_date"], "left_anti")


def history_outcomes(plan: DataFrame, landings: DataFrame, daily_facts: DataFrame, coin_versions: DataFrame) -> DataFrame:
    """Outcome of each planned coin-date: skipped (present or no data), failed (no usable payload) or loaded."""
    history = landings.filter(F.col("endpoint") == PL.HISTORY)
    w = Window.partitionBy("coin_id", "request_date").orderBy(F.col("fetched_at").desc(), F.col("landing_id").desc())
    newest = history.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(
        "landing_id", "coin_id", F.col("request_date").alias("snapshot_date"), F.col("body").isNull().alias("_no_body"))
    parsed = PL.parse_history(history).select(
        "landing_id", "parsed", "has_data", "symbol", "name", "current_price", "market_cap", "total_volume",
        "market_cap_rank", "run_id", "fetched_at")
    payload = newest.join(parsed, "landing_id", "left")
    present = existing_coin_dates(daily_facts, coin_versions, plan).withColumn("_present", F.lit(True))
    j = plan.join(present, ["coin_id", "snapshot_date"], "left").join(payload, ["coin_id", "snapshot_date"], "left")
    outcome = (
        F.when(F.coalesce("_present", F.lit(False)), "skipped")
        .when(F.col("landing_id").isNull() | F.col("_no_body") | ~F.coalesce("parsed", F.lit(False)), "failed")
        .when(~F.coalesce("has_data", F.lit(False)), "skipped")
        .otherwise("loaded")
    )
    loaded = outcome == "loaded"
    return j.select(
        "coin_id", "snapshot_date", outcome.alias("outcome"),
        F.when(loaded, F.round(F.col("current_price").cast("decimal(38,18)"), 8).cast("decimal(20,8)")).alias("price_usd"),
        F.when(loaded, F.round(F.col("market_cap").cast("decimal(38,8)"), 2).cast("decimal(24,2)")).alias("market_cap_usd"),
        F.when(loaded, F.round(F.col("total_volume").cast("decimal(38,8)"), 2).cast("decimal(24,2)")).alias("volume_24h_usd"),
        F.when(loaded, F.col("market_cap_rank")).alias("market_cap_rank"),
        F.when(loaded, F.col("symbol")).alias("symbol"), F.when(loaded, F.col("name")).alias("name"),
        "landing_id", "run_id",
    )


HISTORY_BACKFILL_COLUMNS = ["coin_id", "snapshot_date", "outcome", "price_usd", "market_cap_usd", "volume_24h_usd",
                            "market_cap_rank"]


def history_backfill(landings: DataFrame, coin_versions: DataFrame, daily_facts: DataFrame, start_date, end_date) -> DataFrame:
    """Outcome of every coin (any version) and date in an inclusive range, with values for loaded pairs."""
    coins = coin_versions.select("coin_id").distinct()
    return history_outcomes(date_range_plan(coins, start_date, end_date), landings, daily_facts, coin_versions)


def backfill_run_summary(outcomes: DataFrame, max_listed: int = 20) -> DataFrame:
    """One run record: counts, status (failed only if nothing loaded and something failed) and a message."""
    failed_pairs = outcomes.filter(F.col("outcome") == "failed").select(
        F.concat_ws("@", "coin_id", F.date_format("snapshot_date", "yyyy-MM-dd")).alias("pair"))
    listed = failed_pairs.orderBy("pair").limit(max_listed).agg(F.sort_array(F.collect_list("pair")).alias("_listed"))
    counts = outcomes.agg(
        F.count_if(F.col("outcome") == "loaded").alias("loaded"),
        F.count_if(F.col("outcome") == "skipped").alias("skipped"),
        F.count_if(F.col("outcome") == "failed").alias("failed"))
    return with_scalars(counts, listed).select(
        "loaded", "skipped", "failed",
        F.when((F.col("loaded") == 0) & (F.col("failed") > 0), "failed").otherwise("succeeded").alias("status"),
        F.when(F.col("failed") > 0, F.concat(F.lit("failed pairs: "), F.array_join("_listed", ", "))).alias("error_message"))


def gap_outcomes(landings: DataFrame, coin_versions: DataFrame, daily_facts: DataFrame, today) -> DataFrame:
    """The backfill outcome of every current coin on every trailing missing date."""
    from tickvault.operators.health import missing_dates

    bounds = missing_dates(daily_facts, today).agg(
        F.min("missing_date").alias("_first"), F.max("missing_date").alias("_last"))
    coins = coin_versions.filter(F.col("is_current")).select("coin_id").distinct()
    # One bounds row (NULLs when nothing is missing) expands to each coin's dates.
    first, last = scalar_columns(bounds)
    plan = coins.filter(first.isNotNull()).select("coin_id", F.explode(F.sequence(first, last)).alias("snapshot_date"))
    return history_outcomes(plan, landings, daily_facts, coin_versions)


def recovery_status(landings: DataFrame, coin_versions: DataFrame, daily_facts: DataFrame, today) -> DataFrame:
    """One row of the trailing-gap recovery: newest loaded date, expected date, missing and completed dates, failed pairs.

    A missing date is completed when some coin loaded or none failed (a date
    without coins to backfill counts as completed). The status is ``completed``
    when every missing date is, else ``partial_failure``. The arrays grow with the
    number of missing days, not with the data; ``recovery_failures`` lists the pairs.
    """
    from tickvault.operators.health import missing_dates

    per_date = gap_outcomes(landings, coin_versions, daily_facts, today).groupBy("snapshot_date").agg(
        F.count_if(F.col("outcome") == "loaded").alias("_loaded"),
        F.count_if(F.col("outcome") == "failed").alias("_failed"))
    dates = missing_dates(daily_facts, today).select(F.col("missing_date").alias("snapshot_date")).join(
        per_date, "snapshot_date", "left").withColumn(
        "_complete", (F.coalesce("_loaded", F.lit(0)) > 0) | (F.coalesce("_failed", F.lit(0)) == 0))
    summary = dates.agg(
        F.sort_array(F.collect_list("snapshot_date")).alias("missing_dates"),
        F.sort_array(F.collect_list(F.when(F.col("_complete"), F.col("snapshot_date")))).alias("dates_completed"),
        F.coalesce(F.sum("_failed"), F.lit(0)).alias("failed_pairs"),
        F.count_if(~F.col("_complete")).alias("_incomplete"))
    newest = daily_facts.agg(F.max(date_from_key("date_key")).alias("last_daily_snapshot_date"))
    expected = F.when(F.col("last_daily_snapshot_date").isNotNull(), date_lit(as_date(today) - _dt.timedelta(days=1)))
    return with_scalars(newest, summary).select(
        F.when(F.col("_incomplete") == 0, "completed").otherwise("partial_failure").alias("status"),
        "last_daily_snapshot_date", expected.alias("expected_latest_daily_date"), "missing_dates",
        "dates_completed", "failed_pairs")


def recovery_failures(landings: DataFrame, coin_versions: DataFrame, daily_facts: DataFrame, today) -> DataFrame:
    """Every coin and date that the trailing-gap recovery could not load."""
    outcomes = gap_outcomes(landings, coin_versions, daily_facts, today)
    return outcomes.filter(F.col("outcome") == "failed").select("snapshot_date", "coin_id")


def gap_recovery(landings: DataFrame, coin_versions: DataFrame, daily_facts: DataFrame, today) -> DataFrame:
    """Backfill the trailing missing dates for every current coin and report each date's outcome counts."""
    outcomes = gap_outcomes(landings, coin_versions, daily_facts, today)
    per_date = outcomes.groupBy("snapshot_date").agg(
        F.count_if(F.col("outcome") == "loaded").alias("loaded"),
        F.count_if(F.col("outcome") == "skipped").alias("skipped"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
    ).withColumn("complete", (F.col("loaded") > 0) | (F.col("failed") == 0))
    overall = per_date.agg(F.bool_and("complete").alias("_all"))
    return with_scalars(per_date, overall).select(
        "snapshot_date", "loaded", "skipped", "failed", "complete",
        F.when(F.col("_all"), "completed").otherwise("partial_failure").alias("status"))


# ------------------------------------------------------------------ refresh

def runs_with_new_staging(pipeline_runs: DataFrame, new_staged: DataFrame, staged_quotes: DataFrame) -> DataFrame:
    """The run audit as a refresh sees it: runs that just staged rows count as succeeded, unloaded snapshot runs.

    Their row count covers all their staged rows, those stored before (``staged_quotes``) included.
    """
    new_runs = new_staged.groupBy("run_id").agg(F.min("ingested_at").alias("_at"), F.count(F.lit(1)).alias("_new"))
    before = staged_quotes.join(new_runs, "run_id", "left_semi").groupBy("run_id").agg(F.count(F.lit(1)).alias("_before"))
    new_runs = new_runs.join(before, "run_id", "left").select("run_id", "_at", (F.col("_new") + F.coalesce("_before", F.lit(0))).alias("_rows"))
    known = pipeline_runs.join(new_runs, "run_id", "left").select(
        "run_id",
        F.when(F.col("_rows").isNotNull(), F.lit(SNAPSHOT_PIPELINE)).otherwise(F.col("pipeline_name")).alias("pipeline_name"),
        "started_at", "finished_at",
        F.when(F.col("_rows").isNotNull(), F.lit("succeeded")).otherwise(F.col("status")).alias("status"),
        F.coalesce(F.col("_rows").cast("int"), F.col("rows_processed")).alias("rows_processed"),
        "error_message",
        F.when(F.col("_rows").isNotNull(), F.lit(None).cast("timestamp")).otherwise(F.col("loaded_at")).alias("loaded_at"),
    )
    unknown = new_runs.join(pipeline_runs, "run_id", "left_anti").select(
        "run_id", F.lit(SNAPSHOT_PIPELINE).alias("pipeline_name"), F.col("_at").alias("started_at"),
        F.col("_at").alias("finished_at"), F.lit("succeeded").alias("status"), F.col("_rows").cast("int").alias("rows_processed"),
        F.lit(None).cast("string").alias("error_message"), F.lit(None).cast("timestamp").alias("loaded_at"))
    return known.unionByName(unknown)


def refresh_cycle(landings: DataFrame, staged_quotes: DataFrame, pipeline_runs: DataFrame, coin_versions: DataFrame,
                  daily_facts: DataFrame, intraday_facts: DataFrame, as_of, retention_days: int | None = 2,
                  insert_intraday: bool = True) -> dict[str, DataFrame]:
    """One refresh: stage new market payloads, load pending runs, add intraday points, prune old ones.

    A payload that is staged already is left out, so a rerun stages nothing new; a same-day rerun adds intraday points but no daily facts.
    """
    from tickvault.session import materialize

    ingested = snapshot_ingest(landings)
    new_rows = not_staged(ingested, staged_quotes)
    # The new staging rows feed the run audit, the load and the intraday points; write them once.
    new_staged = materialize(as_staged_rows(new_rows, staged_quotes), "refresh-staged")
    staging = staged_quotes.unionByName(new_staged)
    runs = runs_with_new_staging(pipeline_runs, new_staged, staged_quotes)
    load = warehouse_load(coin_versions, staging, runs, daily_facts)
    dimension = load["dimension"].select(
        "coin_key", "coin_id", "symbol", "name", "valid_from", "valid_to", "is_current", "image_url")
    points = intraday_from_staging(staging, dimension, intraday_facts, as_of)
    if not insert_intraday:
        points = points.filter(F.lit(False))
    after = intraday_facts.select("observation_timestamp").unionByName(points.select("observation_timestamp"))
    return {"staged": new_staged, "runs": runs, "facts": load["facts"], "dimension": dimension,
            "actions": load["actions"], "dates": load["dates"], "intraday": points,
            "pruned": pruned_count(after, as_of, retention_days)}


def refresh_report(landings, staged_quotes, pipeline_runs, coin_versions, daily_facts, intraday_facts, as_of,
                   retention_days: int | None = 2, insert_intraday: bool = True) -> DataFrame:
    """One row of refresh counts: rows staged, daily and intraday rows inserted, rows pruned, coins updated."""
    r = refresh_cycle(landings, staged_quotes, pipeline_runs, coin_versions, daily_facts, intraday_facts, as_of,
                      retention_days, insert_intraday)
    return with_scalars(
        r["staged"].agg(F.count(F.lit(1)).alias("rows_staged")),
        r["facts"].agg(F.count(F.lit(1)).alias("daily_rows_inserted")),
        r["intraday"].agg(F.count(F.lit(1)).alias("intraday_rows_inserted")),
        r["pruned"],
        r["actions"].agg(F.count_if(F.col("action").isin("inserted", "updated")).alias("coins_updated")),
    )


# ----------------------------------------------------- batch forms of streams

def daily_load_batch(landings: DataFrame, coin_versions: DataFrame, daily_facts: DataFrame,
                     pipeline_runs: DataFrame) -> DataFrame:
    """Stage every valid market-list payload and load it, in one batch: what the daily-load stream produces."""
    return load_ingested(snapshot_ingest(landings), coin_versions, daily_facts, pipeline_runs)


def load_ingested(ingested: DataFrame, coin_versions: DataFrame, daily_facts: DataFrame, pipeline_runs: DataFrame) -> DataFrame:
    """The daily facts that rows of ``snapshot_ingest`` add to the warehouse."""
    staged = global_position(ingested, [F.col("landing_id").asc(), F.col("position").asc()], "staging_id", "bigint")
    rows = staged.join(pipeline_runs.select("run_id", "started_at"), "run_id", "inner").withColumn(
        "snapshot_date", utc_date("started_at"))
    versioned, dimension = version_staged_rows(coin_versions, rows)
    return new_daily_facts(rows, versioned, dimension, daily_facts, coin_versions)


def earliest_fetched(points: DataFrame) -> DataFrame:
    """Each (coin_id, observation_timestamp) once, from the earliest fetched landing."""
    w = Window.partitionBy("coin_id", "observation_timestamp").orderBy("fetched_at", "landing_id", "position")
    return points.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def first_seen_points(landings: DataFrame, coin_versions: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Chart points of tracked coins, each (coin, timestamp) once from the earliest fetched landing; ``keep`` adds columns."""
    current = coin_versions.filter(F.col("is_current")).select("coin_id", "coin_key")
    first = earliest_fetched(chart_points(landings).join(current, "coin_id", "inner"))
    return first.select("coin_id", "observation_timestamp", "coin_key", *intraday_values(), *(keep or []))
