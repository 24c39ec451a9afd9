"""Explicit schemas and readers for the warehouse's Parquet tables.

Each table is one Parquet dataset named ``<table>.parquet`` under a base folder.
Reading with an explicit schema keeps result types stable and lets the scan
prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickvault.sources import runs, storage

SCHEMAS: dict[str, str] = {
    "payload_landings": (
        "landing_id bigint, run_id bigint, fetched_at timestamp, endpoint string, vs_currency string, "
        "coin_id string, request_date date, days int, body string, fetch_error string"
    ),
    "staged_quotes": (
        "staging_id bigint, run_id bigint, source string, ingested_at timestamp, coin_id string, symbol string, "
        "name string, current_price decimal(38,18), market_cap decimal(38,8), market_cap_rank int, "
        "total_volume decimal(38,8), circulating_supply decimal(38,8), image_url string, "
        "price_change_percentage_24h decimal(38,18)"
    ),
    "pipeline_runs": (
        "run_id bigint, pipeline_name string, started_at timestamp, finished_at timestamp, status string, "
        "rows_processed int, error_message string, loaded_at timestamp"
    ),
    "coin_versions": (
        "coin_key bigint, coin_id string, symbol string, name string, valid_from timestamp, valid_to timestamp, "
        "is_current boolean, image_url string"
    ),
    "daily_facts": (
        "fact_key bigint, date_key int, coin_key bigint, price_usd decimal(20,8), market_cap_usd decimal(24,2), "
        "volume_24h_usd decimal(24,2), circulating_supply decimal(30,8), market_cap_rank int, dw_loaded_at timestamp"
    ),
    "intraday_facts": (
        "intraday_key bigint, coin_key bigint, observation_timestamp timestamp, price_usd decimal(20,8), "
        "market_cap_usd decimal(24,2), volume_24h_usd decimal(24,2), source string, loaded_at timestamp, run_id bigint"
    ),
    "paper_accounts": (
        "id bigint, name string, initial_cash decimal(20,2), cash_balance decimal(20,2), created_at timestamp, "
        "updated_at timestamp"
    ),
    "trade_orders": (
        "order_id bigint, account_id bigint, coin_symbol string, side string, quantity decimal(30,8), "
        "placed_at timestamp"
    ),
    "portfolios": "id bigint, name string, description string, created_at timestamp, updated_at timestamp",
    "portfolio_holdings": (
        "id bigint, portfolio_id bigint, coin_symbol string, quantity decimal(30,8), "
        "average_buy_price decimal(20,8), created_at timestamp, updated_at timestamp"
    ),
    "portfolio_edits": (
        "edit_id bigint, changed_at timestamp, entity string, op string, portfolio_id bigint, name string, "
        "description string, coin_symbol string, quantity decimal(30,8), average_buy_price decimal(20,8)"
    ),
    "model_responses": "response_id bigint, kind string, subject_id string, received_at timestamp, text string",
    "snapshot_fetches": (
        "run_id bigint, started_at timestamp, fetched_at timestamp, vs_currency string, body string, fetch_error string"
    ),
}

# Tables that only jobs write.
JOB_TABLES: dict[str, str] = {
    "dim_date": (
        "date_key int, full_date date, year smallint, quarter smallint, month smallint, day smallint, day_of_week smallint, "
        "week_of_year smallint, month_name string, day_name string, is_weekend boolean"
    ),
    "payload_quarantine": "landing_id bigint, run_id bigint, reasons array<string>",
    "intraday_bounds": "oldest timestamp",
    "removed_rows": "fact_table string, row_key bigint",
    "intraday_candles": (
        "coin_id string, hour_start timestamp, open_price decimal(20,8), high_price decimal(20,8), low_price decimal(20,8), "
        "close_price decimal(20,8), market_cap_usd decimal(24,2), volume_24h_usd decimal(24,2), point_count bigint"
    ),
    "run_results": (
        "run_id bigint, status string, rows_staged bigint, coins_inserted bigint, coins_updated bigint, facts_inserted bigint, "
        "intraday_inserted bigint, error_message string"
    ),
    "staged_history": (
        "coin_id string, snapshot_date date, landing_id bigint, run_id bigint, symbol string, name string, current_price double, "
        "market_cap double, total_volume double, market_cap_rank int, circulating_supply double"
    ),
    "order_outcomes": (
        "order_id bigint, account_id bigint, seq bigint, symbol string, side string, status string, reason string, "
        "price decimal(38,18), quantity decimal(30,8), total_value decimal(20,2), realized_profit decimal(20,2), "
        "cash_after decimal(20,2), held_after decimal(30,8), average_cost_after double, exact_cost_after string, placed_at timestamp"
    ),
    "account_states": (
        "account_id bigint, cash decimal(20,2), orders bigint, accepted_orders bigint, realized_profit decimal(20,2), "
        "positions map<string,struct<quantity:decimal(30,8),cost:string>>, last_placed_at timestamp, last_order_id bigint"
    ),
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS.get(name) or JOB_TABLES[name])


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one warehouse table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(base, name))


# Tables of which a job writes only changed rows: the newest row of each key counts.
KEYS = {
    "coin_versions": ["coin_key"], "order_outcomes": ["order_id"], "account_states": ["account_id"],
    "intraday_candles": ["coin_id", "hour_start"],
}
# Tables that a job writes whole: the newest copy counts.
REPLACED = {"portfolios", "portfolio_holdings", "portfolio_change_log", "holding_change_log", "intraday_bounds"}


FACT_KEYS = {"daily_facts": "fact_key", "intraday_facts": "intraday_key"}


class Warehouse:
    """The tables of a warehouse as they are now: ``wh.daily_facts``.

    ``base`` is one folder or a list of folders, newest first. A table is the
    newest full copy (``<table>.parquet``) plus what jobs have written to the folders
    up to that one (see ``sources.runs``). Jobs write new or changed rows only, never
    the whole history. The object shows the state at the time it was made.
    """

    def __init__(self, spark: SparkSession, base):
        self.spark = spark
        self.bases = [base] if isinstance(base, str) else list(dict.fromkeys(base))
        self.base = self.bases[0]
        self._cache: dict[str, DataFrame] = {}
        self._events = {folder: runs.read_events(spark, folder) for folder in self.bases if storage.exists(spark, runs.log_path(folder))}
        self._writes = {folder: runs.committed_writes(events) for folder, events in self._events.items()}

    def written(self, name: str, folder: str) -> list[str]:
        """Folders that hold rows of ``name`` from jobs that succeeded, oldest first."""
        root = runs.runs_path(folder, name)
        there = set(storage.list_names(self.spark, root)) if self._writes.get(folder) else set()
        paths = [f"write_id={w}" for w in self._writes.get(folder, [])]
        return [f"{root}/{p}" for p in paths if p in there and storage.has_rows(self.spark, f"{root}/{p}")]

    def holds(self, name: str) -> bool:
        """Whether the table was ever written, as a full copy or by a job."""
        return any(storage.exists(self.spark, table_path(folder, name)) or self.written(name, folder) for folder in self.bases)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._read(name)
        return self._cache[name]

    def _read(self, name: str) -> DataFrame:
        schema = schema_of(name)
        layers: list[DataFrame] = []
        writes = 0
        for age, folder in enumerate(self.bases):
            paths = self.written(name, folder)
            if name in REPLACED and paths:
                return self.spark.read.schema(schema).parquet(paths[-1])
            writes += len(paths)
            if paths:
                rows = self.spark.read.schema(schema).option("basePath", runs.runs_path(folder, name)).parquet(*paths)
                layers.append(rows.withColumn("_order", F.concat(F.lit(f"{len(self.bases) - age:04d}-"), "write_id")).select(*schema.names, "_order"))
            if storage.exists(self.spark, table_path(folder, name)):
                layers.append(read_table(self.spark, folder, name).withColumn("_order", F.lit("")))
                writes += 1
                break
        if not layers:
            return self.spark.createDataFrame([], schema)
        rows = layers[0]
        for layer in layers[1:]:
            rows = rows.unionByName(layer)
        if name in KEYS and writes > 1:
            newest = rows.groupBy(*KEYS[name]).agg(F.max_by(F.struct(*schema.names), "_order").alias("_row"))
            rows = newest.select("_row.*")
        rows = rows.select(*schema.names)
        if name == "pipeline_runs":
            for folder in reversed(self.bases):
                if folder in self._events:
                    rows = runs.current_runs(rows, self._events[folder])
        if name == "intraday_facts" and self.oldest_intraday() is not None:
            # Pruned rows are hidden by a bound that reaches the scan; a compacted copy leaves them out.
            rows = rows.where(F.col("observation_timestamp") >= F.lit(self.oldest_intraday()))
        if name in FACT_KEYS and self._events and self.holds("removed_rows"):
            removed = self.table("removed_rows").where(F.col("fact_table") == name).select(F.col("row_key").alias(FACT_KEYS[name]))
            rows = rows.join(removed, FACT_KEYS[name], "left_anti").select(*schema.names)
        return rows

    def oldest_intraday(self):
        """The time before which intraday facts were pruned; None when they never were."""
        return self.table("intraday_bounds").agg(F.max("oldest")).first()[0] if self._events else None

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS or name in JOB_TABLES:
            return self.table(name)
        raise AttributeError(name)
