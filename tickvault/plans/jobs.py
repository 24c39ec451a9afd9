"""Jobs that write: refreshes, staging, warehouse load, backfill, gap recovery, pruning, the trade ledger, change requests.

Every job reads the warehouse ``[out, base]`` and writes what changes under
``out``. It opens a run in the log of ``out`` and closes it once; what it wrote
counts from then on (see ``sources.runs``). A job that fails or crashes changes
nothing, and a rerun completes it. Times come from the ``as_of`` argument, never the clock.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.functions.metrics import ts_lit, utc_date
from tickvault.operators import candles as C
from tickvault.operators import ledger as L
from tickvault.operators import portfolio as PF
from tickvault.operators import refresh as RF
from tickvault.operators import repair as RP
from tickvault.operators import screener as S
from tickvault.operators import warehouse as W
from tickvault.operators.ordering import global_position
from tickvault.plans.analytics import _prices
from tickvault.session import ship_package
from tickvault.sources import payloads as PL
from tickvault.sources.runs import Job, run_job
from tickvault.sources.tables import FACT_KEYS, JOB_TABLES, SCHEMAS, Warehouse, schema_of, table_path


def _typed(df: DataFrame, name: str) -> DataFrame:
    """Columns of a stored table in its declared order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(name).fields])


def state(spark: SparkSession, base, out: str) -> Warehouse:
    """The warehouse ``base`` with all that jobs have written to ``out``."""
    return Warehouse(spark, [out, *([base] if isinstance(base, str) else base)])


def _run(spark: SparkSession, base, out: str, pipeline: str, as_of, work, runs=None) -> Warehouse:
    return run_job(lambda: state(spark, base, out), spark, out, pipeline, as_of, work, runs)


def _closed(job: Job, pipeline: str, as_of, rows: int, status: str = "succeeded", message: str | None = None) -> DataFrame:
    """The log entry that closes a job's own run."""
    row = job.warehouse.spark.createDataFrame([(job.run_id, pipeline, status, rows, message)],
                                              "run_id bigint, pipeline_name string, status string, rows_processed int, error_message string")
    return row.withColumn("at", ts_lit(as_of))


def _with(entries: DataFrame, more: DataFrame) -> DataFrame:
    return entries.unionByName(more, allowMissingColumns=True)


# ------------------------------------------------------- tables that loads write

def _top_key(job: Job, table: str) -> Column:
    """The highest key that a fact table has ever used, removed rows included."""
    top = job.warehouse.table(table).agg(F.coalesce(F.max(FACT_KEYS[table]), F.lit(0)).alias("_top")).scalar()
    if not job.warehouse.holds("removed_rows"):
        return top
    removed = job.warehouse.removed_rows.where(F.col("fact_table") == table).agg(F.max("row_key").alias("_top")).scalar()
    return F.greatest(top, removed)


def _write_facts(job: Job, facts: DataFrame, order: list[str], as_of) -> DataFrame:
    """Append daily facts, numbered after the stored ones."""
    top = _top_key(job, "daily_facts")
    numbered = global_position(facts, [F.col(c).asc() for c in order], "_n", "bigint")
    rows = numbered.withColumn("fact_key", top + F.col("_n")).withColumn("dw_loaded_at", ts_lit(as_of))
    return job.write("daily_facts", _typed(rows, "daily_facts"), "date_key")


def _write_points(job: Job, points: DataFrame, as_of) -> DataFrame:
    """Append intraday points, numbered after the stored ones and partitioned by observation date."""
    top = _top_key(job, "intraday_facts")
    numbered = global_position(points, [F.col("coin_id").asc(), F.col("observation_timestamp").asc()], "_n", "bigint")
    rows = numbered.withColumn("intraday_key", top + F.col("_n")).withColumn("loaded_at", ts_lit(as_of))
    return job.write("intraday_facts", _typed(rows, "intraday_facts").withColumn("observation_date", utc_date("observation_timestamp")), "observation_date")


def _write_versions(job: Job, dimension: DataFrame, actions: DataFrame) -> DataFrame:
    """Write the versions of the coins that the load touched."""
    touched = dimension.join(actions.select("coin_id").distinct(), "coin_id", "left_semi")
    return job.write("coin_versions", _typed(touched, "coin_versions"))


# ------------------------------------------------------------------ staging

def snapshot_ingest_job(spark: SparkSession, base, out: str, as_of) -> dict[str, int]:
    """Stage the valid market-list payloads that are not staged yet and quarantine the rejected ones.

    Runs that staged rows count as succeeded from then on, with all their staged rows.
    """
    found: dict[str, int] = {}

    def work(job: Job) -> DataFrame:
        wh = job.warehouse
        new_rows = W.not_staged(W.snapshot_ingest(wh.payload_landings), wh.staged_quotes)
        staged = job.write("staged_quotes", _typed(W.as_staged_rows(new_rows, wh.staged_quotes), "staged_quotes"))
        rejected = W.quarantine(wh.payload_landings).join(wh.payload_quarantine, "landing_id", "left_anti")
        job.write("payload_quarantine", _typed(rejected.join(wh.payload_landings.select("landing_id", "run_id"), "landing_id"), "payload_quarantine"))
        runs = W.runs_with_new_staging(wh.pipeline_runs, staged, wh.staged_quotes).join(staged, "run_id", "left_semi")
        found["rows_staged"] = staged.count()
        return _with(_closed(job, "snapshot_ingest", as_of, found["rows_staged"]), runs.select(
            "run_id", "pipeline_name", "status", F.coalesce("finished_at", "started_at").alias("at"), "rows_processed"))

    _run(spark, base, out, "snapshot_ingest", as_of, work)
    return found


# ----------------------------------------------------------- warehouse load

def warehouse_load_job(spark: SparkSession, base, out: str, as_of) -> dict[str, int]:
    """Load all pending runs: changed coin versions, new facts and calendar dates; the runs count as loaded."""
    found: dict[str, int] = {}

    def work(job: Job) -> DataFrame:
        wh = job.warehouse
        load = W.warehouse_load(wh.coin_versions, wh.staged_quotes, wh.pipeline_runs, wh.daily_facts)
        facts = _write_facts(job, load["facts"], ["run_id", "staging_id"], as_of)
        _write_versions(job, load["dimension"], load["actions"])
        job.write("dim_date", _typed(load["dates"].join(wh.dim_date, "date_key", "left_anti"), "dim_date"))
        actions = load["actions"].agg(F.count_if(F.col("action") == "inserted"), F.count_if(F.col("action") == "updated")).first()
        found.update(facts_inserted=facts.count(), coins_inserted=actions[0], coins_updated=actions[1])
        loaded = W.pending_runs(wh.pipeline_runs).select(
            "run_id", "pipeline_name", F.lit("loaded").alias("status"), ts_lit(as_of).alias("at"), ts_lit(as_of).alias("loaded_at"))
        return _with(_closed(job, "warehouse_load", as_of, found["facts_inserted"]), loaded)

    _run(spark, base, out, "warehouse_load", as_of, work)
    return found


def refresh_runs_job(spark: SparkSession, base, out: str, as_of) -> DataFrame:
    """Take every fetched market list that has no result yet through staging, dimension, facts and intraday points.

    Each fetch is a run of its own: opened with its fetch, closed as succeeded and
    loaded, or as failed with the reasons for which its list was rejected. Returns
    one row for each run handled now.
    """
    report: list[DataFrame] = []

    def waiting(wh: Warehouse) -> DataFrame:
        done = wh.pipeline_runs.where("status <> 'running'").join(wh.run_results, "run_id", "left_semi")
        return RF.as_landings(wh.snapshot_fetches).join(done, "run_id", "left_anti")

    def work(job: Job) -> DataFrame:
        wh = job.warehouse
        landings = waiting(wh)
        elements, reasons = RF.judge_fetches(landings)
        staged = job.write("staged_quotes", _typed(W.as_staged_rows(RF.valid_rows(elements, reasons), wh.staged_quotes), "staged_quotes"))
        rejected = reasons.where(F.size("reasons") > 0).withColumn("landing_id", F.lit(None))
        job.write("payload_quarantine", _typed(rejected, "payload_quarantine"))
        load = RF.load_runs(staged, landings, wh.coin_versions, wh.daily_facts, wh.intraday_facts)
        _write_facts(job, load["facts"], ["run_id", "staging_id"], as_of)
        _write_versions(job, load["dimension"], load["actions"])
        _write_points(job, load["points"].withColumn("source", F.lit("snapshot")), as_of)
        job.write("dim_date", _typed(load["dates"].join(wh.dim_date, "date_key", "left_anti"), "dim_date"))
        outcomes = job.write("run_results", RF.run_outcomes(landings, reasons, staged, load))
        report.append(outcomes)
        return outcomes.join(landings.select("run_id", "fetched_at"), "run_id").select(
            "run_id", F.lit(W.SNAPSHOT_PIPELINE).alias("pipeline_name"), "status", F.col("fetched_at").alias("at"),
            F.col("rows_staged").alias("rows_processed"), "error_message", F.when(F.col("status") == "succeeded", ts_lit(as_of)).alias("loaded_at"))

    after = _run(spark, base, out, W.SNAPSHOT_PIPELINE, as_of, work, lambda wh: waiting(wh).select("run_id", F.col("started_at").alias("at")))
    return report[0] if report else after.run_results.where("false")


# ------------------------------------------------------------------ backfill

def _backfill(job: Job, outcomes: DataFrame, as_of) -> DataFrame:
    """Load the payloads of ``outcomes`` through the dimension and fact rules; return the facts written.

    A payload without symbol or name says nothing about the coin, so it takes those of the current version.
    """
    wh = job.warehouse
    current = wh.coin_versions.where("is_current").select("coin_id", F.col("symbol").alias("_symbol"), F.col("name").alias("_name"))
    landed = wh.payload_landings.select("landing_id", "fetched_at")
    rows = outcomes.where("outcome = 'loaded'").join(landed, "landing_id").join(current, "coin_id", "left").select(
        "coin_id", *[F.when(F.trim(c) != "", F.col(c)).otherwise(F.coalesce(f"_{c}", c)).alias(c) for c in ("symbol", "name")],
        F.lit(None).cast("string").alias("image_url"), "run_id", F.col("landing_id").alias("staging_id"),
        F.col("fetched_at").alias("ingested_at"), F.col("price_usd").alias("current_price"), F.col("market_cap_usd").alias("market_cap"),
        F.col("volume_24h_usd").alias("total_volume"), F.lit(None).cast("decimal(30,8)").alias("circulating_supply"), "market_cap_rank", "snapshot_date")
    versioned, dimension = W.version_staged_rows(wh.coin_versions, rows)
    facts = W.new_daily_facts(rows, versioned, dimension, wh.daily_facts, wh.coin_versions)
    history = W.stage_history(PL.parse_history(wh.payload_landings)).join(wh.staged_history, ["coin_id", "snapshot_date"], "left_anti")
    job.write("staged_history", _typed(history, "staged_history"))
    _write_versions(job, dimension, versioned)
    return _write_facts(job, facts, ["coin_id", "date_key"], as_of)


def _backfill_closed(job: Job, outcomes: DataFrame, as_of) -> tuple[dict, DataFrame]:
    summary = W.backfill_run_summary(outcomes).first().asDict()
    return summary, _closed(job, "history_backfill", as_of, summary["loaded"], summary["status"], summary["error_message"])


def history_backfill_job(spark: SparkSession, base, out: str, start_date, end_date, as_of) -> dict:
    """Backfill daily facts from landed history payloads; the run fails only if nothing loaded and something failed."""
    found: dict = {}

    def work(job: Job) -> DataFrame:
        wh = job.warehouse
        outcomes = W.history_backfill(wh.payload_landings, wh.coin_versions, wh.daily_facts, start_date, end_date)
        _backfill(job, outcomes, as_of)
        summary, closed = _backfill_closed(job, outcomes, as_of)
        found.update(summary)
        return closed

    _run(spark, base, out, "history_backfill", as_of, work)
    return found


def gap_recovery_job(spark: SparkSession, base, out: str, today, as_of) -> DataFrame:
    """Backfill the dates missing since the newest loaded one for every current coin; return each date's outcome counts."""
    report: list[DataFrame] = []

    def work(job: Job) -> DataFrame:
        wh = job.warehouse
        outcomes = W.gap_outcomes(wh.payload_landings, wh.coin_versions, wh.daily_facts, today)
        _backfill(job, outcomes, as_of)
        report.append(job.write("recovered_dates", W.gap_recovery(wh.payload_landings, wh.coin_versions, wh.daily_facts, today)))
        return _backfill_closed(job, outcomes, as_of)[1]

    _run(spark, base, out, "history_backfill", as_of, work)
    return report[0]


# ------------------------------------------------------------------ intraday

def prune_intraday_job(spark: SparkSession, base, out: str, as_of, retention_days: int | None = 2) -> int:
    """Remove intraday facts older than the retention window; return how many.

    The job stores the oldest time that still counts, and every read applies it to
    the scan. ``compact_job`` writes the tables without the removed rows.
    """
    found = [0]

    def work(job: Job) -> DataFrame:
        facts = job.warehouse.intraday_facts
        found[0] = W.pruned_count(facts, as_of, retention_days).first().rows_pruned
        if found[0]:
            job.write("intraday_bounds", spark.range(1).select(W.retention_start(as_of, retention_days).alias("oldest")))
        return _closed(job, "prune_intraday", as_of, found[0])

    _run(spark, base, out, "prune_intraday", as_of, work)
    return found[0]


def candles_job(spark: SparkSession, base, out: str, as_of) -> int:
    """Store hourly candles of all intraday points; those of hours that were pruned since stay as they are."""
    found = [0]

    def work(job: Job) -> DataFrame:
        wh = job.warehouse
        new = C.hourly_candles(wh.intraday_facts, wh.coin_versions)
        if wh.oldest_intraday() is not None:
            pruned = wh.intraday_candles.where(F.col("hour_start") < F.lit(wh.oldest_intraday()))
            new = new.join(pruned, ["coin_id", "hour_start"], "left_anti")
        found[0] = job.write("intraday_candles", _typed(new, "intraday_candles")).count()
        return _closed(job, "intraday_candles", as_of, found[0])

    _run(spark, base, out, "intraday_candles", as_of, work)
    return found[0]


def repair_duplicates_job(spark: SparkSession, base, out: str, as_of) -> DataFrame:
    """Remove repeated observations from both fact tables; return the removed rows.

    Only the keys of removed rows are written; every read leaves these rows out, and ``compact_job`` drops them.
    """
    report: list[DataFrame] = []

    def work(job: Job) -> DataFrame:
        wh = job.warehouse
        report.append(job.write("repaired_rows", RP.repair_duplicates(wh.daily_facts, wh.intraday_facts, wh.coin_versions)))
        removed = report[0].select(F.concat("fact_table", F.lit("_facts")).alias("fact_table"), F.col("removed_key").alias("row_key"))
        return _closed(job, "repair_duplicates", as_of, job.write("removed_rows", removed).count())

    _run(spark, base, out, "repair_duplicates", as_of, work)
    return report[0]


def intraday_ingest_job(spark: SparkSession, base, out: str, as_of) -> DataFrame:
    """Append new chart points; return each coin's loaded and skipped points. The run fails only if every coin fails."""
    report: list[DataFrame] = []

    def work(job: Job) -> DataFrame:
        wh = job.warehouse
        result = W.intraday_ingest(wh.payload_landings, wh.coin_versions, wh.intraday_facts)
        _write_points(job, result["points"].withColumn("source", F.lit("market_chart")), as_of)
        counts = job.write("intraday_counts", result["counts"])
        report.append(counts)
        loaded, coins, failed = counts.agg(F.coalesce(F.sum("loaded"), F.lit(0)), F.count(F.lit(1)), F.count_if(F.col("status") == "failed")).first()
        all_failed = coins > 0 and failed == coins
        return _closed(job, "intraday_ingest", as_of, loaded, "failed" if all_failed else "succeeded",
                       f"{failed} of {coins} coins are not tracked" if failed else None)

    _run(spark, base, out, "intraday_ingest", as_of, work)
    return report[0]


def intraday_append_job(spark: SparkSession, base, out: str, as_of) -> int:
    """Add one intraday point, stamped ``as_of``, for each coin of the newest staged run; return how many."""
    found = [0]

    def work(job: Job) -> DataFrame:
        wh = job.warehouse
        points = W.intraday_from_staging(wh.staged_quotes, wh.coin_versions, wh.intraday_facts, as_of)
        found[0] = _write_points(job, points, as_of).count()
        return _closed(job, "intraday_from_staging", as_of, found[0])

    _run(spark, base, out, "intraday_from_staging", as_of, work)
    return found[0]


def refresh_cycle_job(spark: SparkSession, base, out: str, as_of, retention_days: int | None = 2, insert_intraday: bool = True) -> dict[str, int]:
    """Stage new market payloads, load pending runs, add intraday points and prune old ones.

    Each step is a job with a run of its own. After a crash, a rerun finds the
    finished steps done and goes on with the rest.
    """
    counts = snapshot_ingest_job(spark, base, out, as_of)
    load = warehouse_load_job(spark, base, out, as_of)
    return {
        "rows_staged": counts["rows_staged"], "daily_rows_inserted": load["facts_inserted"],
        "intraday_rows_inserted": intraday_append_job(spark, base, out, as_of) if insert_intraday else 0,
        "rows_pruned": prune_intraday_job(spark, base, out, as_of, retention_days),
        "coins_updated": load["coins_inserted"] + load["coins_updated"],
    }


def compact_job(spark: SparkSession, base, out: str, target: str) -> None:
    """Write every table of ``[out, base]`` as one full copy under ``target``, a new folder that can serve as the next base."""
    wh = state(spark, base, out)
    for name in [*SCHEMAS, *JOB_TABLES]:
        rows = wh.table(name)
        # Bounds and removed rows have done their work in a full copy.
        if name in ("intraday_bounds", "removed_rows") or name in JOB_TABLES and rows.isEmpty():
            continue
        rows.write.parquet(table_path(target, name))


# -------------------------------------------------------- ledger and changes

def settle_job(spark: SparkSession, base, out: str, as_of, orders: DataFrame | None = None) -> None:
    """Settle the orders that have no outcome yet, of the order table or of ``orders``, from the stored state of their accounts.

    Accepted outcomes are the trade ledger. An order that arrives late replays its account alone.
    """
    def work(job: Job) -> DataFrame:
        wh = job.warehouse
        ledger, states = wh.order_outcomes, wh.account_states
        waiting = (wh.trade_orders if orders is None else orders).join(ledger.select("order_id"), "order_id", "left_anti")
        priced = L.price_orders(waiting, wh.staged_quotes, wh.pipeline_runs)
        settled = job.write("order_outcomes", L.settle_new_orders(priced, ledger, states, wh.paper_accounts))
        job.write("account_states", _typed(L.account_states(settled, states), "account_states"))
        return _closed(job, "settle_orders", as_of, settled.count())

    _run(spark, base, out, "settle_orders", as_of, work)


def apply_changes_job(spark: SparkSession, base, out: str, as_of) -> None:
    """Apply portfolio and holding change requests; write both tables and each request's outcome."""
    def work(job: Job) -> DataFrame:
        wh = job.warehouse
        plog = job.write("portfolio_change_log", PF.portfolio_change_log(wh.portfolios, wh.portfolio_edits))
        final = PF.resulting_portfolios(wh.portfolios, wh.portfolio_edits, plog)
        hlog = job.write("holding_change_log", PF.holding_change_log(wh.portfolio_holdings, wh.portfolio_edits, final, plog, _prices(wh)))
        job.write("portfolios", _typed(final, "portfolios"))
        job.write("portfolio_holdings", _typed(PF.resulting_holdings(wh.portfolio_holdings, wh.portfolio_edits, plog, hlog), "portfolio_holdings"))
        return _closed(job, "apply_changes", as_of, wh.portfolio_edits.count())

    _run(spark, base, out, "apply_changes", as_of, work)


def export_csv_job(spark: SparkSession, base, path: str) -> None:
    """Write the 7-day screener matches as one spreadsheet-safe CSV file."""
    from tickvault.plans.analytics import export_csv

    S.write_csv(export_csv(spark, base), path)


JOBS = {
    "refresh": lambda spark, a: refresh_runs_job(spark, a.base, a.out, a.as_of).show(),
    "refresh_cycle": lambda spark, a: refresh_cycle_job(spark, a.base, a.out, a.as_of, a.retention_days),
    "snapshot_ingest": lambda spark, a: snapshot_ingest_job(spark, a.base, a.out, a.as_of),
    "warehouse_load": lambda spark, a: warehouse_load_job(spark, a.base, a.out, a.as_of),
    "history_backfill": lambda spark, a: history_backfill_job(spark, a.base, a.out, a.start, a.end, a.as_of),
    "gap_recovery": lambda spark, a: gap_recovery_job(spark, a.base, a.out, a.as_of[:10], a.as_of).show(),
    "prune_intraday": lambda spark, a: prune_intraday_job(spark, a.base, a.out, a.as_of, a.retention_days),
    "intraday_ingest": lambda spark, a: intraday_ingest_job(spark, a.base, a.out, a.as_of).show(),
    "intraday_from_staging": lambda spark, a: intraday_append_job(spark, a.base, a.out, a.as_of),
    "candles": lambda spark, a: candles_job(spark, a.base, a.out, a.as_of),
    "repair_duplicates": lambda spark, a: repair_duplicates_job(spark, a.base, a.out, a.as_of).show(),
    "settle": lambda spark, a: settle_job(spark, a.base, a.out, a.as_of),
    "apply_changes": lambda spark, a: apply_changes_job(spark, a.base, a.out, a.as_of),
    "export_csv": lambda spark, a: export_csv_job(spark, a.base, os.path.join(a.out, "screener.csv")),
    "compact": lambda spark, a: compact_job(spark, a.base, a.out, a.target),
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Run one warehouse job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--base", required=True, help="warehouse folder to read")
    parser.add_argument("--out", required=True, help="folder to write (must differ from --base)")
    parser.add_argument("--target", help="new folder for the compacted tables")
    parser.add_argument("--as-of", dest="as_of", default="2026-03-31T00:00:00Z")
    parser.add_argument("--start", default="2026-01-01")
    parser.add_argument("--end", default="2026-03-30")
    parser.add_argument("--retention-days", dest="retention_days", type=int, default=2)
    args = parser.parse_args(argv)
    if os.path.abspath(args.base) == os.path.abspath(args.out):
        raise SystemExit("--out must differ from --base")
    spark = SparkSession.builder.getOrCreate()
    ship_package(spark)
    print(JOBS[args.job](spark, args))


if __name__ == "__main__":
    main()
