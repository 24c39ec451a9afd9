import datetime as dt
from decimal import Decimal

from tickvault.operators import ledger as L

ORDERS = ("account_id bigint, order_id bigint, placed_at timestamp, symbol string, side string, "
          "quantity decimal(30,8), price decimal(38,18), total_value decimal(20,2)")
ACCOUNTS = "id bigint, initial_cash decimal(20,2)"


def ledger(spark, orders, cash):
    t0 = dt.datetime(2026, 1, 1)
    rows = []
    for i, (acct, sym, side, qty, price) in enumerate(orders):
        q, p = Decimal(qty), (Decimal(price) if price is not None else None)
        total = L.money(q * p) if p is not None else None
        rows.append((acct, i + 1, t0 + dt.timedelta(minutes=i), sym, side, q, p, total))
    accounts = spark.createDataFrame([(a, Decimal(c)) for a, c in cash.items()], ACCOUNTS)
    return L.settle_ledger(spark.createDataFrame(rows, ORDERS), accounts)


def test_rejections(spark):
    out = ledger(spark, [(1, "BTC", "BUY", "1", "20000"), (1, "BTC", "SELL", "1", "20000"), (1, "X", "BUY", "0", "1"),
                         (1, "Y", "BUY", "1", None)], {1: "100"}).orderBy("order_id").collect()
    assert [r.reason for r in out] == ["insufficient_cash", "insufficient_holdings", "invalid_quantity", "unknown_symbol"]
    assert all(r.cash_after == Decimal("100.00") for r in out)


def test_cash_equality_passes(spark):
    out = ledger(spark, [(1, "A", "BUY", "1", "80"), (1, "B", "BUY", "1", "50"), (1, "C", "BUY", "1", "20")],
                 {1: "100"}).orderBy("order_id").collect()
    assert [r.status for r in out] == ["accepted", "rejected", "accepted"] and out[-1].cash_after == Decimal("0.00")


def test_average_cost_depends_on_order(spark):
    lg = ledger(spark, [(1, "A", "BUY", "2", "10"), (1, "A", "SELL", "1", "15"), (1, "A", "BUY", "1", "20")], {1: "1000"})
    pos = L.positions(lg).first()
    assert pos.quantity == Decimal("2.00000000") and abs(pos.average_cost - 15.0) < 1e-12
    assert L.realized_pnl(lg).first().realized_profit == Decimal("5.00")


def test_buy_two_prices_and_round_trip(spark):
    lg = ledger(spark, [(1, "A", "BUY", "1", "20000"), (1, "A", "BUY", "1", "30000"), (2, "B", "BUY", "1", "5"),
                        (2, "B", "SELL", "1", "5")], {1: "100000", 2: "100"})
    pos = {r.account_id: r for r in L.positions(lg).collect()}
    assert abs(pos[1].average_cost - 25000.0) < 1e-9 and 2 not in pos


def test_partial_sell_profit(spark):
    lg = ledger(spark, [(1, "A", "BUY", "1", "20000"), (1, "A", "SELL", "0.5", "30000")], {1: "100000"})
    sell = lg.filter("side = 'SELL'").first()
    assert sell.realized_profit == Decimal("5000.00") and sell.total_value == Decimal("15000.00")


def test_exact_cents_of_product(spark):
    df = spark.createDataFrame([(Decimal("0.00499996"), Decimal("1"))], "q decimal(30,8), p decimal(38,18)")
    assert df.select(L.cents_of_product(df.q, df.p).alias("t")).first().t == Decimal("0.00")


def _replay(priced, initial):
    """Brute-force reference: replay every account's orders with plain Python."""
    out = {}
    by_account = {}
    for r in sorted(priced, key=lambda r: (r["account_id"], r["placed_at"], r["order_id"])):
        by_account.setdefault(r["account_id"], []).append(r)
    for acct, rows in by_account.items():
        cash = initial.get(acct, Decimal("100000.00"))
        pos = {}
        for r in rows:
            q, p, t, s = r["quantity"], r["price"], r["total_value"], r["symbol"]
            held, avg = pos.get(s, (Decimal(0), Decimal(0)))
            if q <= 0:
                status = "invalid_quantity"
            elif p is None:
                status = "unknown_symbol"
            elif r["side"] == "BUY" and t > cash:
                status = "insufficient_cash"
            elif r["side"] == "SELL" and q > held:
                status = "insufficient_holdings"
            else:
                status = None
                if r["side"] == "BUY":
                    cash -= t
                    avg = (held * avg + q * p) / (held + q)
                    held += q
                else:
                    cash += t
                    held -= q
                pos[s] = (held, avg) if held > 0 else (Decimal(0), Decimal(0))
            out[r["order_id"]] = (status, cash)
    return out


def test_fold_matches_brute_force_on_tables(spark, data_dir):
    from tickvault.sources.tables import Warehouse

    wh = Warehouse(spark, f"{data_dir}/sf0.01")
    priced = L.price_orders(wh.trade_orders, wh.staged_quotes, wh.pipeline_runs)
    rows = [r.asDict() for r in priced.collect()]
    initial = {r.id: r.initial_cash for r in wh.paper_accounts.collect()}
    expected = _replay(rows, initial)
    got = {r.order_id: (r.reason, r.cash_after) for r in L.settle_ledger(priced, wh.paper_accounts).collect()}
    assert got == expected
