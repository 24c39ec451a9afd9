"""Settlement goes on from stored account states and equals a full replay, whatever the order of arrival."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tickvault.operators import ledger as L
from tickvault.plans import analytics, jobs
from tickvault.sources.tables import SCHEMAS, Warehouse, table_path

AS_OF = "2026-03-31T00:00:00Z"
LEDGER = ["order_id", "account_id", "seq", "symbol", "status", "reason", "total_value", "realized_profit", "cash_after", "held_after", "exact_cost_after"]


def _rows(df, columns):
    return sorted(tuple(str(r[c]) for c in columns) for r in df.collect())


def test_settling_in_parts_equals_a_full_replay(spark, data_dir, tmp_path):
    base, out = f"{data_dir}/sf0.01", str(tmp_path / "out")
    wh = Warehouse(spark, base)
    full = L.settle_ledger(L.price_orders(wh.trade_orders, wh.staged_quotes, wh.pipeline_runs), wh.paper_accounts)
    early = wh.trade_orders.where("placed_at < '2026-02-10' and order_id % 7 > 0")
    for orders in (early, wh.trade_orders.where("placed_at < '2026-03-01'"), None, None):
        jobs.settle_job(spark, base, out, AS_OF, orders)
    after = Warehouse(spark, [out, base])
    assert _rows(after.order_outcomes, LEDGER) == _rows(full, LEDGER)
    runs = after.pipeline_runs.where("pipeline_name = 'settle_orders'").orderBy("run_id").collect()
    assert runs[-1].rows_processed == 0 and all(r.status == "succeeded" for r in runs)
    balances = {r.account_id: r for r in L.account_balances(after.account_states, wh.paper_accounts).collect()}
    assert {a: r.cash for a, r in balances.items()} == {r.account_id: r.cash for r in L.final_cash(full, wh.paper_accounts).collect() if r.account_id in balances}
    held = {(a, s): q for a, r in balances.items() for s, q in r.holdings.items()}
    assert held == {(r.account_id, r.symbol): r.quantity for r in L.positions(full).collect() if r.account_id in balances}


def test_only_accounts_with_late_orders_are_replayed(spark, tmp_path):
    base, out = str(tmp_path / "base"), str(tmp_path / "out")
    t0 = dt.datetime(2026, 1, 1)
    # A made-up market with one coin at a price of 10.
    quote = (1, 1, "vendor_api", t0, "coin", "c", "Coin", Decimal(10), None, 1, None, None, None, None)
    rows = {"staged_quotes": [quote], "pipeline_runs": [(1, "market_snapshot", t0, t0, "succeeded", 1, None, t0)],
            "paper_accounts": [(a, "x", Decimal(100), Decimal(0), t0, t0) for a in (1, 2, 3)]}
    for name, ddl in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), ddl).write.parquet(table_path(base, name))

    def settle(*orders):
        placed = [(i, account, "c", side, Decimal(quantity), t0 + dt.timedelta(hours=hour)) for i, account, side, quantity, hour in orders]
        jobs.settle_job(spark, base, out, AS_OF, spark.createDataFrame(placed, SCHEMAS["trade_orders"]))
        wh = Warehouse(spark, [out, base])
        written = wh.pipeline_runs.orderBy(F.desc("run_id")).first().rows_processed
        return written, {r.account_id: (float(r.cash), r.accepted_orders, r.rejected_orders, {s: float(q) for s, q in r.holdings.items()}, r.last_order_id)
                         for r in L.account_balances(wh.account_states, wh.paper_accounts).collect()}

    untouched = (100.0, 0, 0, {}, None)
    assert settle((1, 1, "BUY", 6, 5), (2, 2, "BUY", 1, 5)) == (2, {1: (40.0, 1, 0, {"C": 6.0}, 1), 2: (90.0, 1, 0, {"C": 1.0}, 2), 3: untouched})
    assert settle((3, 1, "SELL", 6, 6), (3, 1, "SELL", 6, 6)) == (1, {1: (100.0, 2, 0, {}, 3), 2: (90.0, 1, 0, {"C": 1.0}, 2), 3: untouched})
    # Placed before both orders of account 1: its first buy no longer has the cash, so its sale is short of coins.
    assert settle((4, 1, "BUY", 5, 1), (5, 2, "SELL", 1, 9), (1, 1, "BUY", 6, 5)) == (
        4, {1: (50.0, 1, 2, {"C": 5.0}, 3), 2: (100.0, 2, 0, {}, 5), 3: untouched})


def test_account_queries_read_the_settled_ledger(spark, data_dir, tmp_path):
    base, out, settled = f"{data_dir}/sf0.001", str(tmp_path / "out"), str(tmp_path / "settled")
    jobs.settle_job(spark, base, out, AS_OF)
    jobs.compact_job(spark, base, out, settled)
    names = ("account_review", "account_summary", "value_positions", "trade_history", "realized_pnl")
    spark.sparkContext.setJobGroup("planning", "plans of account queries")
    plans = {name: getattr(analytics, name)(spark, settled) for name in names}
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    for name, plan in plans.items():
        assert _rows(plan, plan.columns) == _rows(getattr(analytics, name)(spark, base), plan.columns)
