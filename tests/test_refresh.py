"""Refreshes: the outcome of every fetched list, failures at every step, crashes and reruns."""

import datetime as dt
import json

import pytest

from tickvault.operators import refresh as RF
from tickvault.plans import jobs
from tickvault.sources import runs
from tickvault.sources.tables import SCHEMAS, Warehouse, table_path

AS_OF = "2026-03-05T00:00:00Z"
DAY = dt.datetime(2026, 3, 4)


def coin(known_as, price=1.0, name=None):
    return {"id": known_as.lower(), "symbol": known_as[:3].lower(), "name": name or known_as, "current_price": price, "market_cap": None,
            "total_volume": 5, "market_cap_rank": 1}


def fetch(run_id, hour, body, day=0, error=None):
    at = DAY + dt.timedelta(days=day, hours=hour)
    return run_id, at, at + dt.timedelta(seconds=5), "usd", body if body is None or isinstance(body, str) else json.dumps(body), error


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """A made-up warehouse: one known coin with a fact on the first day, and eight fetches."""
    folder = str(tmp_path_factory.mktemp("warehouse"))
    fetches = [
        fetch(13, 3, [coin("Alpha", 3.0), coin("Beta", 2.5), coin("Beta", 9.0)]),  # Alpha has a fact that day
        fetch(11, 1, [coin("Beta", 2.0)]),
        fetch(12, 2, None, error="timeout"),
        fetch(14, 4, [coin("Gamma", -1.0), coin("Beta")]),
        fetch(15, 5, []),
        fetch(16, 6, [coin("Alpha", 4.0, name="Alpha Two")], day=1),
        fetch(17, 6, [coin("Alpha", 4.0, name="Alpha Two")], day=1),
        fetch(18, 7, '[{"id": "be'),
    ]
    rows = {
        "snapshot_fetches": fetches,
        "coin_versions": [(1, "alpha", "alp", "Alpha", DAY - dt.timedelta(days=9), None, True, None)],
        "daily_facts": [(1, 20260304, 1, None, None, None, None, None, DAY)],
        "pipeline_runs": [(5, "market_snapshot", DAY, DAY, "succeeded", 1, None, DAY)],
    }
    for name, ddl in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), ddl).write.parquet(table_path(folder, name))
    return folder


EXPECTED = {
    11: ("succeeded", 1, 1, 0, 1, 1), 12: ("failed", 0, 0, 0, 0, 0), 13: ("succeeded", 3, 0, 0, 0, 2), 14: ("failed", 0, 0, 0, 0, 0),
    15: ("succeeded", 0, 0, 0, 0, 0), 16: ("succeeded", 1, 0, 1, 1, 1), 17: ("succeeded", 1, 0, 0, 0, 0), 18: ("failed", 0, 0, 0, 0, 0),
}


def by_run(rows):
    return {r.run_id: (r.status, r.rows_staged, r.coins_inserted, r.coins_updated, r.facts_inserted, r.intraday_inserted) for r in rows.collect()}


def content(warehouse, *tables):
    """Rows of the tables without the free-standing order of Spark's output."""
    return {t: sorted(tuple(map(str, r)) for r in warehouse.table(t).collect()) for t in tables}


DATA = ("staged_quotes", "coin_versions", "daily_facts", "intraday_facts", "dim_date", "payload_quarantine", "run_results")


def test_outcome_of_every_fetch(spark, base):
    wh = Warehouse(spark, base)
    rows = RF.refresh_runs(wh.snapshot_fetches, wh.coin_versions, wh.daily_facts, wh.intraday_facts)
    assert by_run(rows) == EXPECTED
    messages = {r.run_id: r.error_message for r in rows.collect()}
    assert messages[11] is None and "timeout" in messages[12] and "negative_price" in messages[14]
    again = RF.refresh_runs(wh.snapshot_fetches.union(wh.snapshot_fetches), wh.coin_versions, wh.daily_facts, wh.intraday_facts)
    assert by_run(again) == EXPECTED
    assert RF.refresh_runs(wh.snapshot_fetches.limit(0), wh.coin_versions, wh.daily_facts, wh.intraday_facts).count() == 0


def test_refresh_writes_once(spark, base, tmp_path):
    out = str(tmp_path / "out")
    assert by_run(jobs.refresh_runs_job(spark, base, out, AS_OF)) == EXPECTED
    after = Warehouse(spark, [out, base])
    runs_now = {r.run_id: r for r in after.pipeline_runs.collect()}
    assert {k: r.status for k, r in runs_now.items()} == {5: "succeeded"} | {k: v[0] for k, v in EXPECTED.items()}
    assert runs_now[13].rows_processed == 3 and runs_now[13].started_at == DAY + dt.timedelta(hours=3) and runs_now[13].loaded_at
    assert runs_now[14].loaded_at is None and runs_now[14].finished_at and runs_now[5].loaded_at == DAY
    alpha = sorted((r.name, r.is_current) for r in after.coin_versions.where("coin_id = 'alpha'").collect())
    assert alpha == [("Alpha", False), ("Alpha Two", True)]
    assert sorted((r.date_key, float(r.price_usd or 0)) for r in after.daily_facts.collect()) == [(20260304, 0.0), (20260304, 2.0), (20260305, 4.0)]
    assert after.intraday_facts.count() == 4 and after.payload_quarantine.count() == 3
    before = content(after, *DATA, "pipeline_runs")
    assert jobs.refresh_runs_job(spark, base, out, AS_OF).count() == 0
    assert content(Warehouse(spark, [out, base]), *DATA, "pipeline_runs") == before


class Crash(BaseException):
    """Ends a job as a lost driver would: nothing gets to close its runs."""


@pytest.mark.parametrize(("table", "failure"), [
    ("staged_quotes", Crash()), ("daily_facts", OSError("disk full")), ("coin_versions", Crash()), ("intraday_facts", OSError("disk full")), ("run_results", Crash())])
def test_failure_at_any_step_changes_no_data(spark, base, tmp_path, monkeypatch, table, failure):
    out = str(tmp_path / "out")
    untouched = content(Warehouse(spark, base), *DATA)
    write = runs.Job.write

    def fail_after_writing(job, name, rows, partition_by=None):
        written = write(job, name, rows, partition_by)
        if name == table:
            raise failure
        return written

    monkeypatch.setattr(runs.Job, "write", fail_after_writing)
    with pytest.raises(type(failure)):
        jobs.refresh_runs_job(spark, base, out, AS_OF)
    monkeypatch.setattr(runs.Job, "write", write)
    broken = Warehouse(spark, [out, base])
    assert content(broken, *DATA) == untouched
    assert {r.status for r in broken.pipeline_runs.where("run_id > 10").collect()} == {"running" if isinstance(failure, Crash) else "failed"}
    assert by_run(jobs.refresh_runs_job(spark, base, out, AS_OF)) == EXPECTED
    after = Warehouse(spark, [out, base])
    assert after.staged_quotes.count() == 6 and after.daily_facts.count() == 3 and after.intraday_facts.count() == 4
    entries = runs.read_events(spark, out).groupBy("run_id").pivot("status", ["running", "succeeded", "failed"]).count().collect()
    assert all(r.running == (r.succeeded or 0) + (r.failed or 0) == 2 for r in entries)
    assert runs.read_events(spark, out).where("seq = 2").first().error_message in (runs.INTERRUPTED, "OSError: disk full")


def test_refresh_cycle_resumes(spark, data_dir, tmp_path, monkeypatch):
    base, whole, parts = f"{data_dir}/sf0.001", str(tmp_path / "whole"), str(tmp_path / "parts")
    counts = jobs.refresh_cycle_job(spark, base, whole, "2026-03-31T00:00:00Z")
    from tickvault.plans import loading

    assert counts == loading.refresh_cycle(spark, base).first().asDict()
    load = jobs.warehouse_load_job
    monkeypatch.setattr(jobs, "warehouse_load_job", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        jobs.refresh_cycle_job(spark, base, parts, "2026-03-31T00:00:00Z")
    monkeypatch.setattr(jobs, "warehouse_load_job", load)
    jobs.refresh_cycle_job(spark, base, parts, "2026-03-31T00:00:00Z")
    tables = ("staged_quotes", "coin_versions", "daily_facts", "intraday_facts", "dim_date")
    done = content(Warehouse(spark, [whole, base]), *tables)
    assert content(Warehouse(spark, [parts, base]), *tables) == done
    later = jobs.refresh_cycle_job(spark, base, whole, "2026-03-31T01:00:00Z")
    assert (later["rows_staged"], later["daily_rows_inserted"]) == (0, 0) and later["intraday_rows_inserted"] > 0


def test_gap_recovery_fills_the_missing_dates(spark, data_dir, tmp_path):
    base, out = f"{data_dir}/sf0.01", str(tmp_path / "out")
    report = jobs.gap_recovery_job(spark, base, out, "2026-03-31", AS_OF)
    loaded = {r.snapshot_date: r.loaded for r in report.collect()}
    before, after = Warehouse(spark, base), Warehouse(spark, [out, base])
    assert after.daily_facts.count() == before.daily_facts.count() + sum(loaded.values())
    run = after.pipeline_runs.orderBy("run_id", ascending=False).first()
    assert run.pipeline_name == "history_backfill" and run.status in ("succeeded", "failed") and run.rows_processed == sum(loaded.values())
    assert after.coin_versions.where("is_current and (trim(name) = '' or trim(symbol) = '')").count() == 0


def test_compacted_tables_are_the_same_warehouse(spark, data_dir, tmp_path):
    base, out, target = f"{data_dir}/sf0.001", str(tmp_path / "out"), str(tmp_path / "compact")
    jobs.refresh_runs_job(spark, base, out, AS_OF)
    jobs.prune_intraday_job(spark, base, out, "2026-03-31T00:00:00Z")
    jobs.compact_job(spark, base, out, target)
    tables = ("staged_quotes", "coin_versions", "daily_facts", "intraday_facts", "pipeline_runs", "run_results")
    assert content(Warehouse(spark, target), *tables) == content(Warehouse(spark, [out, base]), *tables)
