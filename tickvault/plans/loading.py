"""Ready-made loading queries: parse, validate, stage, version and load, as DataFrames.

Each function takes ``(spark, base)`` and shows what a load would produce from
the tables under ``base`` without writing anything; ``tickvault.plans.jobs``
runs the same transforms and writes the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickvault.operators import candles as C
from tickvault.operators import health as H
from tickvault.operators import refresh as RF
from tickvault.operators import repair as RP
from tickvault.operators import warehouse as W
from tickvault.plans.analytics import AS_OF, HEALTH_TODAY, _wh
from tickvault.sources import payloads as PL

BACKFILL_END = "2026-03-30"
BACKFILL_DAYS = 30
BACKFILL_START = "2026-01-01"
RETENTION_DAYS = 2


def parse_snapshots(spark, base) -> DataFrame:
    return PL.parse_snapshots(_wh(spark, base).payload_landings)


def parse_history(spark, base) -> DataFrame:
    return PL.parse_history(_wh(spark, base).payload_landings).select(*PL.HISTORY_COLUMNS)


def parse_chart(spark, base) -> DataFrame:
    return PL.parse_chart(_wh(spark, base).payload_landings).select(*PL.CHART_COLUMNS)


def validate_quotes(spark, base) -> DataFrame:
    return W.validate_quotes(PL.parse_snapshots(_wh(spark, base).payload_landings))


def snapshot_ingest(spark, base) -> DataFrame:
    return W.snapshot_ingest(_wh(spark, base).payload_landings).select(*W.SNAPSHOT_INGEST_COLUMNS)


def stage_history(spark, base) -> DataFrame:
    return W.stage_history(PL.parse_history(_wh(spark, base).payload_landings))


def pending_batches(spark, base) -> DataFrame:
    return W.pending_batches(_wh(spark, base).pipeline_runs)


def dim_date(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return W.dim_date(wh.pipeline_runs, wh.staged_quotes, wh.daily_facts)


def dim_coin_scd2(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return W.dim_coin_scd2(wh.coin_versions, wh.staged_quotes, wh.pipeline_runs)


def load_daily_facts(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return W.load_daily_facts(wh.coin_versions, wh.staged_quotes, wh.pipeline_runs, wh.daily_facts)


def warehouse_load(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    out = W.warehouse_load(wh.coin_versions, wh.staged_quotes, wh.pipeline_runs, wh.daily_facts)
    return out["facts"].select(*W.WAREHOUSE_LOAD_COLUMNS)


def intraday_from_staging(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return W.intraday_from_staging(wh.staged_quotes, wh.coin_versions, wh.intraday_facts, AS_OF)


def intraday_ingest(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return W.intraday_ingest(wh.payload_landings, wh.coin_versions, wh.intraday_facts)["points"]


def prune_intraday(spark, base) -> DataFrame:
    return W.prune_intraday(_wh(spark, base).intraday_facts, AS_OF, RETENTION_DAYS)


def backfill_plan(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return W.backfill_plan(wh.coin_versions, wh.daily_facts, BACKFILL_END, BACKFILL_DAYS)


def history_backfill(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return W.history_backfill(wh.payload_landings, wh.coin_versions, wh.daily_facts, BACKFILL_START,
                              BACKFILL_END).select(*W.HISTORY_BACKFILL_COLUMNS)


def backfill_run_record(spark, base) -> DataFrame:
    """The run record of the history backfill: loaded, skipped and failed counts, status and the first failed pairs."""
    wh = _wh(spark, base)
    outcomes = W.history_backfill(wh.payload_landings, wh.coin_versions, wh.daily_facts, BACKFILL_START, BACKFILL_END)
    return W.backfill_run_summary(outcomes)


def gap_recovery(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return W.gap_recovery(wh.payload_landings, wh.coin_versions, wh.daily_facts, HEALTH_TODAY)


def recovery_status(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return W.recovery_status(wh.payload_landings, wh.coin_versions, wh.daily_facts, HEALTH_TODAY)


def recovery_failures(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return W.recovery_failures(wh.payload_landings, wh.coin_versions, wh.daily_facts, HEALTH_TODAY)


def missing_dates(spark, base) -> DataFrame:
    from tickvault.plans.analytics import GAP_TODAY

    return H.missing_dates(_wh(spark, base).daily_facts, GAP_TODAY)


def refresh_cycle(spark, base) -> DataFrame:
    """One refresh over the tables under ``base``, reported as counts (nothing is written)."""
    wh = _wh(spark, base)
    return W.refresh_report(wh.payload_landings, wh.staged_quotes, wh.pipeline_runs, wh.coin_versions,
                            wh.daily_facts, wh.intraday_facts, AS_OF, RETENTION_DAYS)


def refresh_runs(spark, base) -> DataFrame:
    """What each newly fetched market list would bring into the warehouse, one row per run (nothing is written)."""
    wh = _wh(spark, base)
    return RF.refresh_runs(wh.snapshot_fetches, wh.coin_versions, wh.daily_facts, wh.intraday_facts)


def intraday_candles(spark, base) -> DataFrame:
    """Hourly candles of all intraday points, with the stored ones of points pruned since."""
    wh = _wh(spark, base)
    candles = C.hourly_candles(wh.intraday_facts, wh.coin_versions)
    return C.kept_candles(candles, wh.intraday_candles, wh.oldest_intraday()) if wh.holds("intraday_candles") else candles


def repair_duplicates(spark, base) -> DataFrame:
    """Repeated observations in both fact tables, each with the row that stays (nothing is removed)."""
    wh = _wh(spark, base)
    return RP.repair_duplicates(wh.daily_facts, wh.intraday_facts, wh.coin_versions)


def reconcile_facts(spark, base) -> DataFrame:
    wh = _wh(spark, base)
    return RP.reconcile_facts(wh.daily_facts, wh.coin_versions, wh.staged_quotes, wh.pipeline_runs)


def run_audit(spark, base) -> DataFrame:
    return H.run_audit(_wh(spark, base).pipeline_runs)


__all__ = [n for n in dir() if not n.startswith("_") and callable(globals()[n]) and n not in {"DataFrame"}
           and globals()[n].__module__ == __name__]
