"""Market views over the warehouse: history, intraday, latest rows, live quotes and lookups.

The coin dimension is joined by ``coin_key``, so each fact keeps the attributes
of the version it was loaded under. The dimension is small next to the facts;
adaptive execution turns these joins into broadcast joins from measured sizes
and splits skewed partitions when it cannot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.metrics import date_from_key, symbol_key, ts_lit
from tickvault.operators.ordering import global_position, top_k

HISTORY_COLUMNS = [
    "coin_id", "symbol", "name", "image_url", "snapshot_date", "price_usd", "market_cap_usd",
    "volume_24h_usd", "circulating_supply", "market_cap_rank", "fact_key", "coin_key",
]

INTRADAY_COLUMNS = [
    "intraday_key", "coin_id", "symbol", "name", "image_url", "observation_timestamp", "price_usd",
    "market_cap_usd", "volume_24h_usd", "source", "run_id",
]

LIVE_COLUMNS = [
    "staging_id", "run_id", "ingested_at", "coin_id", "symbol", "name", "image_url", "price_usd",
    "price_change_percentage_24h", "market_cap_usd", "volume_24h_usd", "circulating_supply", "market_cap_rank",
]

SNAPSHOT_COLUMNS = [
    "coin_id", "symbol", "name", "image_url", "snapshot_date", "price_usd", "market_cap_usd",
    "volume_24h_usd", "circulating_supply", "market_cap_rank",
]


def history_rows(daily_facts: DataFrame, coin_versions: DataFrame) -> DataFrame:
    """Daily facts joined to their own coin version, keeping load time for de-duplication."""
    versions = coin_versions.select("coin_key", "coin_id", "symbol", "name", "image_url")
    facts = daily_facts.withColumn("snapshot_date", date_from_key("date_key"))
    return facts.join(versions, "coin_key", "inner")


def market_history(daily_facts: DataFrame, coin_versions: DataFrame) -> DataFrame:
    """One row per daily fact with its date and the attributes of the version it was loaded under."""
    return history_rows(daily_facts, coin_versions).select(*HISTORY_COLUMNS)


def market_intraday(intraday_facts: DataFrame, coin_versions: DataFrame) -> DataFrame:
    """One row per intraday fact (repeats included) with its version's attributes."""
    versions = coin_versions.select("coin_key", "coin_id", "symbol", "name", "image_url")
    return intraday_facts.join(versions, "coin_key", "inner").select(*INTRADAY_COLUMNS)


def daily_observations(daily_facts: DataFrame, coin_versions: DataFrame) -> DataFrame:
    """One observation per (coin_id, snapshot_date): the earliest loaded fact, then the lowest fact_key.

    A coin renamed on a day has one fact per version that day; the grain of the
    analytics is the coin, so only the first loaded one counts.
    """
    rows = history_rows(daily_facts, coin_versions)
    w = Window.partitionBy("coin_id", "snapshot_date").orderBy(F.col("dw_loaded_at").asc(), F.col("fact_key").asc())
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def latest_rows(observations: DataFrame) -> DataFrame:
    """Each coin's own newest observation (dates may differ between coins).

    A row-number-1 filter lets Spark keep only each partition's newest row per
    coin before the shuffle (a window group limit).
    """
    w = Window.partitionBy("coin_id").orderBy(F.col("snapshot_date").desc())
    return observations.withColumn("_latest", F.row_number().over(w)).filter("_latest = 1").drop("_latest")


def latest_snapshot(daily_facts: DataFrame, coin_versions: DataFrame) -> DataFrame:
    """Newest daily row per coin, numbered by market cap descending (NULLs last), then coin_id."""
    latest = latest_rows(daily_observations(daily_facts, coin_versions)).select(*SNAPSHOT_COLUMNS)
    order = [F.col("market_cap_usd").desc_nulls_last(), F.col("coin_id").asc()]
    return global_position(latest, order, "position").select(*SNAPSHOT_COLUMNS, "position")


def market_overview(daily_facts: DataFrame, coin_versions: DataFrame) -> DataFrame:
    """One row over the latest rows: newest date, coin count, total cap and volume.

    An empty warehouse still gives one row, with a NULL date and a count of 0.
    """
    latest = latest_rows(daily_observations(daily_facts, coin_versions))
    return latest.agg(
        F.max("snapshot_date").alias("latest_date"),
        F.count(F.lit(1)).alias("coin_count"),
        F.sum("market_cap_usd").cast("decimal(38,2)").alias("total_market_cap"),
        F.sum("volume_24h_usd").cast("decimal(38,2)").alias("total_volume"),
    )


def _top_latest(daily_facts, coin_versions, metric: str, limit: int, name: str) -> DataFrame:
    latest = latest_rows(daily_observations(daily_facts, coin_versions)).select(*SNAPSHOT_COLUMNS)
    order = [F.col(metric).desc_nulls_last(), F.col("coin_id").asc()]
    return top_k(latest, order, limit, name).select(*SNAPSHOT_COLUMNS, name)


def top_market_cap(daily_facts: DataFrame, coin_versions: DataFrame, limit: int = 10) -> DataFrame:
    """Latest rows with the largest market caps, numbered by cap (NULLs last, ties by coin_id)."""
    return _top_latest(daily_facts, coin_versions, "market_cap_usd", limit, "market_cap_position")


def top_volume(daily_facts: DataFrame, coin_versions: DataFrame, limit: int = 10) -> DataFrame:
    """Latest rows with the largest 24h volumes, numbered by volume."""
    return _top_latest(daily_facts, coin_versions, "volume_24h_usd", limit, "volume_position")


def live_market(staged_quotes: DataFrame, coin_versions: DataFrame) -> DataFrame:
    """Staged quotes of the highest run_id, loaded or not, with the current version's image.

    The newest run id is a scalar subquery. Spark evaluates it first and pushes
    ``run_id = <value>`` into the Parquet scan, so row groups and partitions of
    older runs are skipped instead of read and joined.
    """
    newest = staged_quotes.agg(F.max("run_id")).scalar()
    rows = staged_quotes.filter(F.col("run_id") == newest)
    current = coin_versions.filter(F.col("is_current")).select("coin_id", F.col("image_url").alias("_dim_image"))
    return rows.join(current, "coin_id", "left").select(
        "staging_id", "run_id", "ingested_at", "coin_id", "symbol", "name",
        F.col("_dim_image").alias("image_url"),
        F.col("current_price").alias("price_usd"),
        "price_change_percentage_24h",
        F.col("market_cap").alias("market_cap_usd"),
        F.col("total_volume").alias("volume_24h_usd"),
        "circulating_supply", "market_cap_rank",
    )


def live_overview(live: DataFrame) -> DataFrame:
    """One row over the live run: newest ingest time, count and totals; no row when nothing is staged."""
    return live.agg(
        F.max("ingested_at").alias("latest_ingested_at"),
        F.count(F.lit(1)).alias("coin_count"),
        F.sum("market_cap_usd").cast("decimal(38,8)").alias("total_market_cap"),
        F.sum("volume_24h_usd").cast("decimal(38,8)").alias("total_volume"),
    ).filter(F.col("coin_count") > 0)


def live_top(live: DataFrame, limit: int = 10) -> DataFrame:
    """Top ``limit`` live coins by market cap and by volume, NULLs last."""
    out = []
    for metric, column in (("market_cap", "market_cap_usd"), ("volume", "volume_24h_usd")):
        order = [F.col(column).desc_nulls_last(), F.col("coin_id").asc(), F.col("staging_id").asc()]
        ranked = top_k(live, order, limit)
        out.append(ranked.select(
            F.lit(metric).alias("metric"), "position", "coin_id", "symbol",
            F.col(column).cast("decimal(38,8)").alias("value"),
        ))
    return out[0].unionByName(out[1])


def best_per_symbol(live: DataFrame) -> DataFrame:
    """One live row per trimmed, upper-cased symbol: best rank (NULLs last), then coin_id, then staging_id."""
    keyed = live.withColumn("symbol_key", symbol_key("symbol"))
    w = Window.partitionBy("symbol_key").orderBy(
        F.col("market_cap_rank").asc_nulls_last(), F.col("coin_id").asc(), F.col("staging_id").asc()
    )
    return keyed.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def symbol_prices(live: DataFrame) -> DataFrame:
    """One live quote per upper-cased symbol; coins sharing a symbol resolve to the best-ranked."""
    return best_per_symbol(live).select(
        F.col("symbol_key").alias("symbol"), "coin_id", "name", "image_url", "price_usd",
        "price_change_percentage_24h", "market_cap_usd", "volume_24h_usd", "market_cap_rank",
    )


def symbol_status(
    daily_facts: DataFrame, coin_versions: DataFrame, trade_orders: DataFrame, portfolio_holdings: DataFrame
) -> DataFrame:
    """For every symbol known anywhere: does it have daily history, and does any coin version carry it?"""
    symbols = (
        coin_versions.select(symbol_key("symbol").alias("symbol"))
        .unionByName(trade_orders.select(symbol_key("coin_symbol").alias("symbol")))
        .unionByName(portfolio_holdings.select(symbol_key("coin_symbol").alias("symbol")))
        .distinct()
    )
    in_history = (
        market_history(daily_facts, coin_versions).select(symbol_key("symbol").alias("symbol")).distinct()
        .withColumn("has_history", F.lit(True))
    )
    in_dim = coin_versions.select(symbol_key("symbol").alias("symbol")).distinct().withColumn("in_dimension", F.lit(True))
    return (
        symbols.join(in_history, "symbol", "left").join(in_dim, "symbol", "left")
        .select("symbol", F.coalesce("has_history", F.lit(False)).alias("has_history"),
                F.coalesce("in_dimension", F.lit(False)).alias("in_dimension"))
    )


def coin_history(
    daily_facts: DataFrame, coin_versions: DataFrame, from_date=None, to_date=None, symbol: str | None = None
) -> DataFrame:
    """Daily history rows with optional inclusive date bounds, optionally for one symbol (case ignored)."""
    from tickvault.functions.metrics import as_date, date_key_of, date_lit

    if from_date is not None and to_date is not None and as_date(from_date) > as_date(to_date):
        raise ValueError("from_date must not be after to_date")
    facts = daily_facts
    # Bounds on the stored date key reach the Parquet scan as pushed filters.
    if from_date is not None:
        facts = facts.filter(F.col("date_key") >= date_key_of(date_lit(from_date)))
    if to_date is not None:
        facts = facts.filter(F.col("date_key") <= date_key_of(date_lit(to_date)))
    rows = market_history(facts, coin_versions)
    if symbol is not None:
        rows = rows.filter(F.upper("symbol") == symbol.strip().upper())
    return rows.select(
        "fact_key", "coin_id", "symbol", "name", "snapshot_date", "price_usd", "market_cap_usd",
        "volume_24h_usd", "market_cap_rank",
    ).orderBy(F.upper("symbol"), "snapshot_date", "fact_key")


def coin_intraday(intraday_facts: DataFrame, coin_versions: DataFrame, since, symbol: str | None = None) -> DataFrame:
    """Intraday points from ``since`` onward (no upper bound), repeats kept."""
    facts = intraday_facts.filter(F.col("observation_timestamp") >= ts_lit(since))
    rows = market_intraday(facts, coin_versions)
    if symbol is not None:
        rows = rows.filter(F.upper("symbol") == symbol.strip().upper())
    return rows.select(
        "intraday_key", "coin_id", "symbol", "observation_timestamp", "price_usd", "market_cap_usd", "volume_24h_usd"
    )


def _search_order() -> list[Column]:
    """Ranked coins by rank, then unranked coins by name; ties by coin_id and staging_id."""
    return [
        F.col("market_cap_rank").isNull().asc(), F.col("market_cap_rank").asc(),
        F.when(F.col("market_cap_rank").isNull(), F.col("name")).asc_nulls_first(),
        F.col("coin_id").asc(), F.col("staging_id").asc(),
    ]


def _matches(needle: Column) -> Column:
    return F.lower("name").contains(needle) | F.lower("symbol").contains(needle)


def coin_search(live: DataFrame, term: str = "", symbols: list[str] | None = None) -> DataFrame:
    """Live coins whose name or symbol contains the trimmed term (case ignored); ranked coins first."""
    needle = term.strip().lower()
    rows = live
    if symbols:
        rows = rows.filter(symbol_key("symbol").isin([s.strip().upper() for s in symbols]))
    if needle:
        rows = rows.filter(_matches(F.lit(needle)))
    return global_position(rows, _search_order(), "position").select(
        "position", "staging_id", "coin_id", "symbol", "name", "market_cap_rank"
    )


def coin_search_terms(live: DataFrame, terms: list[str]) -> DataFrame:
    """The search for several terms at once: one row per (term, matching live coin), numbered within each term.

    Each live row is paired with the requested terms (a list of parameters, not
    data) and kept where it matches. Matches are numbered over all terms in
    (term, search order) and shifted by each term's first number, so a term that
    matches most coins is still numbered across many tasks. A blank term
    matches every coin, as in the single search.
    """
    needles = F.array(*[F.lit(t.strip().lower()) for t in terms]) if terms else F.array().cast("array<string>")
    paired = live.select("*", F.explode(F.array_distinct(needles)).alias("term"))
    matched = paired.filter((F.col("term") == "") | _matches(F.col("term")))
    numbered = global_position(matched, [F.col("term").asc(), *_search_order()], "_n", "bigint")
    # One row per requested term: bounded by the parameter list, never by the data.
    firsts = numbered.groupBy("term").agg(F.min("_n").alias("_first"))
    return numbered.join(F.broadcast(firsts), "term").select(
        "term", (F.col("_n") - F.col("_first") + 1).cast("int").alias("position"),
        "staging_id", "coin_id", "symbol", "name", "market_cap_rank")


def daily_close_history(daily_facts: DataFrame, coin_versions: DataFrame) -> DataFrame:
    """Per coin and date, the kept daily quote labelled with the coin's current symbol and name."""
    obs = daily_observations(daily_facts, coin_versions).select(
        "coin_id", "snapshot_date", "price_usd", "market_cap_usd", "volume_24h_usd"
    )
    current = coin_versions.filter(F.col("is_current")).select("coin_id", "symbol", "name")
    return obs.join(current, "coin_id", "left").select(
        "coin_id", "snapshot_date", "symbol", "name", "price_usd", "market_cap_usd", "volume_24h_usd"
    )


__all__ = [
    "market_history", "market_intraday", "daily_observations", "latest_rows", "latest_snapshot",
    "market_overview", "top_market_cap", "top_volume", "live_market", "live_overview", "live_top",
    "symbol_prices", "best_per_symbol", "symbol_status", "coin_history", "coin_intraday", "coin_search", "coin_search_terms",
    "daily_close_history",
]
