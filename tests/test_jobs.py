"""Write jobs: reruns give the same tables, and a load leaves nothing pending."""

import csv
import glob

from tickvault.operators import warehouse as W
from tickvault.plans import jobs
from tickvault.sources.tables import Warehouse

AS_OF = "2026-03-31T00:00:00Z"


def _rows(df):
    return sorted((tuple(str(v) for v in r) for r in df.select(*sorted(df.columns)).collect()))


def test_warehouse_load_is_repeatable_and_complete(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.01"
    first, second = str(tmp_path / "a"), str(tmp_path / "b")
    counts = jobs.warehouse_load_job(spark, base, first, "2026-03-31T18:00:00Z")
    jobs.warehouse_load_job(spark, base, second, "2026-03-31T18:00:00Z")
    after, other = Warehouse(spark, [first, base]), Warehouse(spark, [second, base])
    for table in ("coin_versions", "pipeline_runs", "daily_facts", "dim_date"):
        assert _rows(after.table(table)) == _rows(other.table(table))
    assert W.pending_runs(after.pipeline_runs).count() == 0
    assert after.daily_facts.count() == Warehouse(spark, base).daily_facts.count() + counts["facts_inserted"]
    assert after.coin_versions.filter("is_current").groupBy("coin_id").count().filter("count > 1").count() == 0
    again = W.warehouse_load(after.coin_versions, after.staged_quotes, after.pipeline_runs, after.daily_facts)
    assert again["facts"].count() == 0


def test_prune_and_settle_and_changes(spark, data_dir, tmp_path):
    base = f"{data_dir}/odd"
    out = str(tmp_path / "o")
    removed = jobs.prune_intraday_job(spark, base, out, "2026-03-31T00:00:00Z", 2)
    kept = Warehouse(spark, [out, base]).intraday_facts.count()
    assert removed > 0 and kept + removed == Warehouse(spark, base).intraday_facts.count()
    jobs.settle_job(spark, base, out, AS_OF)
    jobs.apply_changes_job(spark, base, out, AS_OF)
    after = Warehouse(spark, [out, base])
    assert after.order_outcomes.count() == after.trade_orders.count()
    holdings, portfolios = after.portfolio_holdings, after.portfolios
    assert holdings.join(portfolios, holdings.portfolio_id == portfolios.id, "left_anti").count() == 0
    assert holdings.groupBy("portfolio_id", "coin_symbol").count().filter("count > 1").count() == 0


def test_export_csv_file(spark, data_dir, tmp_path):
    path = str(tmp_path / "csv")
    jobs.export_csv_job(spark, f"{data_dir}/sf0.01", path)
    files = glob.glob(f"{path}/part-*.csv")
    assert len(files) == 1
    with open(files[0], newline="") as fh:
        header = next(csv.reader(fh))
    assert header[:3] == ["Symbol", "Coin", "Start Date"] and len(header) == 16


def test_history_backfill_rerun_loads_nothing(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.01"
    out = str(tmp_path / "h")
    summary = jobs.history_backfill_job(spark, base, out, "2026-01-01", "2026-03-30", "2026-03-31T00:00:00Z")
    after = Warehouse(spark, [out, base])
    rerun = W.history_backfill(after.payload_landings, after.coin_versions, after.daily_facts, "2026-01-01", "2026-03-30")
    assert rerun.filter("outcome = 'loaded'").count() == 0
    assert summary["status"] in ("succeeded", "failed")


def test_appended_rows_are_read_with_the_table(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.01"
    out = str(tmp_path / "i")
    counts = jobs.intraday_ingest_job(spark, base, out, "2026-03-31T00:00:00Z")
    loaded = sum(r.loaded for r in counts.collect())
    after = Warehouse(spark, [out, base])
    assert after.intraday_facts.count() == Warehouse(spark, base).intraday_facts.count() + loaded
    again = W.intraday_ingest(after.payload_landings, after.coin_versions, after.intraday_facts)["points"]
    assert again.count() == 0
    staged_out = str(tmp_path / "s")
    jobs.snapshot_ingest_job(spark, base, staged_out, AS_OF)
    rerun = Warehouse(spark, [staged_out, base])
    new = W.snapshot_ingest(rerun.payload_landings).join(rerun.staged_quotes.select("run_id").distinct(), "run_id", "left_anti")
    assert new.count() == 0
