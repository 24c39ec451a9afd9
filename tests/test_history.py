"""Daily equity, candles that outlive their points, repairs and reconciliation, on hand-built rows."""

import datetime as dt
from decimal import Decimal

import pytest

from tickvault.operators import equity as E
from tickvault.operators import health as H
from tickvault.operators import ledger as L
from tickvault.operators import repair as RP
from tickvault.operators import trends as T
from tickvault.plans import analytics, jobs, loading
from tickvault.sources.tables import JOB_TABLES, SCHEMAS, Warehouse, table_path

AS_OF = "2026-03-31T00:00:00Z"
JAN = dt.datetime(2026, 1, 1)


def at(day, hour=12, **more):
    return JAN + dt.timedelta(days=day - 1, hours=hour, **more)


def version(key, coin, symbol=None, current=True):
    return key, coin, symbol or coin, coin.upper(), JAN - dt.timedelta(days=90), None, current, None


def fact(key, day, coin_key, price, rank=None, cap=None, loaded=None):
    return key, 20260100 + day, coin_key, Decimal(str(price)), cap, None, None, rank, loaded or at(day)


def test_equity_of_every_day(spark):
    def trade(order_id, account, seq, day, symbol, cash, held, status="accepted"):
        return {"order_id": order_id, "account_id": account, "seq": seq, "symbol": symbol, "status": status, "cash_after": Decimal(cash),
                "held_after": Decimal(held) if status == "accepted" else None, "placed_at": at(day)}

    rows = [trade(1, 1, 1, 2, "AAA", 90, 1), trade(2, 1, 2, 2, "AAA", 80, 2), trade(3, 1, 3, 3, "ZZZ", 70, 5),
            trade(4, 1, 4, 4, "AAA", 75, 9, "rejected"), trade(5, 1, 5, 5, "AAA", 100, 0)]
    later = [trade(6, 1, 6, 7, "AAA", 10, 50)]
    accounts = spark.createDataFrame([(1, "x", Decimal(100), None, JAN, JAN), (2, "y", Decimal(7), None, JAN, JAN)], SCHEMAS["paper_accounts"])
    versions = spark.createDataFrame([version(1, "a", " aaa"), version(2, "b", "AAA"), version(3, "c", "ccc")], SCHEMAS["coin_versions"])
    facts = [fact(1, 1, 1, 10, rank=5), fact(2, 3, 2, 30, rank=2), fact(3, 4, 1, 11, rank=1)]

    def history(trades, prices):
        ledger = spark.createDataFrame(trades, JOB_TABLES["order_outcomes"])
        got = E.equity_history(ledger, accounts, spark.createDataFrame(prices, SCHEMAS["daily_facts"]), versions, "2026-01-01", "2026-01-06")
        return {(r.account_id, r.snapshot_date.day): (float(r.cash), r.holdings_value, r.equity, r.unpriced_positions) for r in got.collect()}

    expected = {(1, 1): (100, 0, 100, 0), (1, 2): (80, 20, 100, 0), (1, 3): (70, 60, 130, 1), (1, 4): (70, 22, 92, 1),
                (1, 5): (100, 0, 100, 1), (1, 6): (100, 0, 100, 1), **{(2, d): (7, 0, 7, 0) for d in range(1, 7)}}
    assert history(rows, facts) == expected
    assert history(rows + later, facts + [fact(4, 8, 1, 999, rank=1)]) == expected
    assert history([], facts)[1, 6] == (100, 0, 100, 0)


def test_last_day_of_equity_matches_the_account_summary(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    last = {r.account_id: r.cash for r in analytics.equity_history(spark, base).where("snapshot_date = '2026-03-31'").collect()}
    ledger, accounts = analytics._ledger(Warehouse(spark, base)), Warehouse(spark, base).paper_accounts
    assert last == {r.account_id: r.cash for r in L.final_cash(ledger, accounts).collect() if r.account_id in last} and last


@pytest.fixture
def small(spark, tmp_path):
    """A made-up warehouse with repeated facts and a few intraday points, and a folder for jobs."""
    def point(key, coin_key, when, price, loaded):
        return key, coin_key, when, Decimal(price), None, Decimal(key), "market_chart", loaded, None

    rows = {
        "coin_versions": [version(1, "a", current=False), version(2, "a"), version(3, "b")],
        "daily_facts": [fact(1, 1, 1, 10, loaded=at(2)), fact(2, 1, 2, 11, loaded=at(1)), fact(3, 1, 3, 5), fact(4, 1, 9, 5), fact(5, 1, 9, 5)],
        "intraday_facts": [
            point(1, 1, at(1, 10), 5, at(1)), point(2, 2, at(1, 10), 99, at(2)), point(3, 2, at(1, 10, minutes=59), 3, at(1)),
            point(4, 1, at(1, 10, minutes=30), 8, at(1)), point(5, 1, at(1, 11), 7, at(1)), point(6, 8, at(1, 11), 7, at(1))],
    }
    base = str(tmp_path / "base")
    for name, ddl in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), ddl).write.parquet(table_path(base, name))
    return base, str(tmp_path / "out")


def candles(df):
    return {(r.coin_id, r.hour_start.hour): (*map(int, (r.open_price, r.high_price, r.low_price, r.close_price, r.volume_24h_usd)), r.point_count) for r in df.collect()}


def test_candles_outlive_their_points(spark, small):
    base, out = small
    expected = {("a", 10): (5, 8, 3, 3, 3, 3), ("a", 11): (7, 7, 7, 7, 5, 1)}
    assert candles(loading.intraday_candles(spark, base)) == expected
    assert jobs.candles_job(spark, base, out, AS_OF) == 2
    assert jobs.prune_intraday_job(spark, base, out, "2026-01-03T10:30:00Z") == 2  # within the first hour
    for _ in range(2):
        assert candles(loading.intraday_candles(spark, [out, base])) == expected == candles(Warehouse(spark, [out, base]).intraday_candles)
        jobs.candles_job(spark, base, out, AS_OF)
    assert jobs.prune_intraday_job(spark, base, out, "2026-02-01T00:00:00Z") == 4
    assert candles(loading.intraday_candles(spark, [out, base])) == expected


def test_repair_leaves_one_row_per_coin_and_time(spark, small):
    base, out = small
    removed = {(r.fact_table, r.removed_key): (r.kept_key, r.coin_id, r.price_differs) for r in jobs.repair_duplicates_job(spark, base, out, AS_OF).collect()}
    assert removed == {("daily", 1): (2, "a", True), ("daily", 5): (4, None, False), ("intraday", 2): (1, "a", True)}
    after = Warehouse(spark, [out, base])
    assert sorted(r.fact_key for r in after.daily_facts.collect()) == [2, 3, 4]
    assert {r.duplicate_keys for r in H.duplicate_keys(after.daily_facts, after.intraday_facts).collect()} == {0}
    assert jobs.repair_duplicates_job(spark, base, out, AS_OF).count() == 0
    assert Warehouse(spark, [out, base]).daily_facts.count() == 3


def test_reconciliation_outcomes(spark):
    def quote(staging_id, run_id, coin, price, cap=None):
        return staging_id, run_id, "vendor_api", JAN, coin, coin, coin, Decimal(price), cap, 1, None, None, None, None

    staged = [quote(1, 1, "a", "1.000000004"), quote(2, 1, "b", "2"), quote(3, 1, "c", "3", Decimal(9)), quote(4, 2, "a", "9"), quote(5, 3, "d", "4")]
    runs = [(1, "market_snapshot", at(1), None, "succeeded", 1, None, JAN), (2, "market_snapshot", at(1, 13), None, "succeeded", 1, None, JAN),
            (3, "market_snapshot", at(1), None, "succeeded", 1, None, None)]
    facts = [fact(1, 1, 1, 1, rank=1), fact(3, 1, 3, "3.5", rank=None), fact(4, 2, 1, 1, rank=1), fact(5, 1, 77, 1)]
    got = RP.reconcile_facts(*(spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in (
        ("daily_facts", facts), ("coin_versions", [version(1, "a"), version(2, "b"), version(3, "c")]), ("staged_quotes", staged), ("pipeline_runs", runs))))
    assert {(r.coin_id, r.date_key % 100): (r.outcome, r.differing, r.staging_id, r.fact_key) for r in got.collect()} == {
        ("a", 1): ("match", [], 1, 1), ("b", 1): ("missing", [], 2, None), ("a", 2): ("unsourced", [], None, 4),
        ("c", 1): ("differs", ["price_usd", "market_cap_usd", "market_cap_rank"], 3, 3)}


def test_backtest_equals_two_period_screens(spark, data_dir):
    from tickvault.operators.periods import period_stats

    wh = Warehouse(spark, f"{data_dir}/sf0.001")
    rows = {r.snapshot_date: r for r in T.screen_backtest(wh.daily_facts, wh.coin_versions).collect()}
    for day in (dt.date(2026, 1, 20), dt.date(2026, 3, 1)):
        def change(first, last):
            stats = period_stats(wh.daily_facts, wh.coin_versions, day + dt.timedelta(days=first), day + dt.timedelta(days=last))
            return {r.coin_id: r.percent_change for r in stats.collect() if r.percent_change is not None}

        past, following = change(-7, 0), change(0, 7)
        both = {c: following[c] for c in past if c in following}
        picks = [both[c] for c in both if past[c] >= 5]
        row = rows[day]
        assert (row.coin_count, row.pick_count, row.picks_risen) == (len(both), len(picks), sum(p > 0 for p in picks))
        assert row.market_change == pytest.approx(sum(both.values()) / len(both))
        assert row.pick_change == (pytest.approx(sum(picks) / len(picks)) if picks else None)


def test_index_ignores_coins_that_come_and_go(spark):
    versions = spark.createDataFrame([version(1, "a"), version(2, "b")], SCHEMAS["coin_versions"])
    facts = [fact(1, 1, 1, 10, cap=Decimal(300)), fact(2, 2, 1, 20, cap=Decimal(600)), fact(3, 2, 2, 7, cap=Decimal(600)),
             fact(4, 3, 2, 14, cap=Decimal(100)), fact(5, 5, 1, 10, cap=None)]
    got = T.market_index(spark.createDataFrame(facts, SCHEMAS["daily_facts"]), versions).orderBy("snapshot_date").collect()
    assert [(r.snapshot_date.day, r.coin_count, round(r.index_value, 9), r.top_coin_id) for r in got] == [
        (1, 1, 100.0, "a"), (2, 2, 200.0, "a"), (3, 1, 400.0, "b"), (5, 1, 200.0, None)]
    assert got[1].top_share_percent == 50.0 and got[3].total_market_cap is None
